import itertools
import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from fixcast.llm.bin_patterns import (
    BinPattern,
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from fixcast.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from fixcast.llm.queries import TOKENIZER, packed_sequences
from fixcast.llm.tokens import resolve_tokenizer_path
from fixcast.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    checksum,
    make_documents,
    id_bytes,
    prose,
    read_parquet_rows,
    token_ids,
    with_clashing_columns,
)
from tests.support import rows


def pieces(spark, records):
    return create_local_df(spark, records, "doc_id bigint, piece int, length bigint")


def n_bins(patterns):
    return sum(pattern.n_bins for pattern in patterns)


def pattern_lengths(patterns):
    return sorted(
        sum(map(math.prod, contents))
        for contents, count in patterns
        for _ in range(count)
    )


@cache
def fewest_bins(items, capacity):
    """Return the optimal bin count and the minimum load of the last bin by trying each item in last position."""
    candidates = []
    for i, item in enumerate(items):
        bin_count, load = fewest_bins(items[:i] + items[i + 1 :], capacity)
        candidates.append(
            (bin_count, load + item)
            if load + item <= capacity
            else (bin_count + 1, item)
        )
    return min(candidates, default=(0, capacity))


def sequence_lengths(packed, capacity):
    """Assert that the chunks in each sequence are contiguous and return the sorted token counts per sequence."""
    lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return sorted(lengths.values())


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, pattern_sizes = random.Random(1), Counter()
    for _ in range(1500):
        items = sorted(
            rng.choices(
                range(rng.randrange(1, 9), rng.randrange(12, 31)),
                k=rng.randrange(1, 10),
            )
        )
        fixed, remainder = reduce_by_dominance(Counter(items), 30)
        remaining_items = tuple(sorted(Counter(remainder).elements()))
        assert (
            n_bins(fixed) + fewest_bins(remaining_items, 30)[0]
            == fewest_bins(tuple(items), 30)[0]
        )
        assert sum(pattern_lengths(fixed)) + sum(remaining_items) == sum(items) and all(
            load <= 30 for load in pattern_lengths(fixed)
        )
        pattern_sizes.update(
            sum(count for _, count in pattern.contents) for pattern in fixed
        )
    assert set(pattern_sizes) == {1, 2, 3}


def test_dominance_reduction_matches_textbook_example():
    items = Counter([99, 94, 79, 64, 50, 46, 43, 37, 32, 19, 18, 7, 6, 3])
    assert reduce_by_dominance(items, 100)[0] == [
        BinPattern(((99, 1),), 1),
        BinPattern(((94, 1), (6, 1)), 1),
    ]


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(2)
    for _ in range(200):
        items, bins = rng.choices(rng.sample(range(1, 51), 6), k=80), []
        for item in sorted(items, reverse=True):
            best_load = max((load for load in bins if load + item <= 50), default=0)
            if best_load:
                bins.remove(best_load)
            bins.append(best_load + item)
        assert pattern_lengths(best_fit_decreasing(Counter(items), 50)) == sorted(bins)


def test_plan_for_hundred_billion_items_is_compact_and_near_optimal():
    rng = random.Random(3)
    histogram = {
        length: rng.randrange(10**9) * 100 // (100 + length)
        for length in range(1, 2049)
    }
    patterns = plan_bins(histogram, 2048)
    total_tokens = sum(map(math.prod, histogram.items()))
    assert len(patterns) <= 4 * 2048 and n_bins(patterns) < 1.001 * total_tokens / 2048
    assert (
        sum(count * sum(map(math.prod, contents)) for contents, count in patterns)
        == total_tokens
    )


def test_sequences_contain_token_ids_of_edge_case_long_and_duplicate_documents(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 15, "a " * 16, prose(1, 3000), "twin", "twin"]
    doc_ids = [None, *range(len(texts) - 3), 99, 99]
    docs = with_clashing_columns(make_documents(spark, texts, doc_ids), "ids", "piece")
    packed = pack_chunks(
        tokenize_and_chunk(
            docs, resolve_tokenizer_path(TOKENIZER), end_id=0, capacity=16
        ),
        16,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    packed_rows = packed.collect()
    sequence_lengths(packed_rows, 16)
    chunks = [
        (
            row.doc_id,
            row.start,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in packed_rows
    ]
    assert rows(chunks) == rows(
        (doc_id, 16 * i, id_bytes(chunk))
        for doc_id, text in zip(doc_ids, texts, strict=True)
        for i, chunk in enumerate(itertools.batched(token_ids(text, 0), 16))
    )


def test_packing_skewed_lengths_is_independent_of_row_order(spark):
    records = [(i, 0, 7 if i % 3 else 1 + i % 20) for i in range(600)]
    packed = pack_chunks(
        with_clashing_columns(pieces(spark, records), "rank", "salt", "offset"), 20
    )
    assert sequence_lengths(packed.collect(), 20) == pattern_lengths(
        plan_bins(Counter(row[2] for row in records), 20)
    )
    reordered = pack_chunks(pieces(spark, records[::-1]).repartition(3), 20)
    assert rows(packed.select(*reordered.columns)) == rows(reordered)


def test_packing_distinct_chunks_with_same_id_is_independent_of_row_order(spark):
    schema = "doc_id bigint, piece int, length bigint, ids binary"
    records = [(7 if i % 2 else None, 0, 2, id_bytes([i, 0])) for i in range(200)]
    packed, reordered = (
        pack_chunks(create_local_df(spark, ordering, schema), 10)
        for ordering in (records, records[::-1])
    )
    assert sequence_lengths(packed.collect(), 10) == [10] * 40
    assert rows(packed) == rows(reordered)


def test_rejects_invalid_lengths_and_handles_empty_input(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            pieces(spark, [(1, 0, None), (2, 0, 0), (3, 0, 11), (4, 0, 10)]), 10
        )
    assert (
        pack_chunks(
            tokenize_and_chunk(
                make_documents(spark, []), resolve_tokenizer_path(TOKENIZER), end_id=0
            )
        ).collect()
        == []
    )


def test_query_packs_all_tokens_with_minimal_padding(spark, sample_dir):
    packed_rows = packed_sequences(spark, sample_dir).collect()
    assert rows(row[:5] for row in packed_rows) == rows(
        (document["doc_id"], i, 2048 * i, len(chunk), checksum(chunk))
        for document in read_parquet_rows(sample_dir, "documents")
        for i, chunk in enumerate(
            itertools.batched(token_ids(document["text"], 0), 2048)
        )
    )
    lengths = sequence_lengths(packed_rows, 2048)
    assert len(lengths) <= 1.01 * math.ceil(sum(lengths) / 2048)
