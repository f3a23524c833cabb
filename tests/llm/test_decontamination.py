import random
import re
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from fixcast.llm import decontamination
from fixcast.llm.decontamination import drop_contaminated, find_contamination
from fixcast.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lower,
    prose,
    with_clashing_columns,
)
from tests.support import physical_plan, rows


def make_benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def reference_overlap(text, items, ngram_size):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    doc_words = tokenize(text)
    hit_positions = set()
    hit_item_ids = set()
    for item_id, item_words in [
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ]:
        width = min(ngram_size, len(item_words))
        ngrams = [
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
        ]
        for start in (
            start
            for start in range(len(doc_words))
            if doc_words[start : start + width] in ngrams
        ):
            hit_positions.update(range(start, start + width))
            hit_item_ids.add(item_id)
    return len(doc_words), len(hit_positions), sorted(map(str, hit_item_ids - {None}))


@pytest.mark.parametrize("broadcast_bytes", [2**20, 1200])
def test_single_and_multi_pass_scans_match_brute_force(spark, broadcast_bytes):
    rng = random.Random(3)

    def make_text(n_words):
        return "".join(
            rng.choice(["a", "B", "é", "É", "7"]) + rng.choice([" ", "_", ",\n"])
            for _ in range(n_words)
        )

    items = [(item_id, make_text(rng.randrange(3, 9))) for item_id in range(12)]
    items += [items[0], (20, None), (21, "?!"), (22, "ONE"), (None, "two words")]
    texts = [*EDGE_CASE_TEXTS, *[make_text(rng.randrange(40)) for _ in range(150)]]
    result = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, items), 4, broadcast_bytes
    )
    assert rows(result.select("doc_id", "n_words", "n_hit", "item_ids")) == [
        (doc_id, *reference_overlap(text, items, 4))
        for doc_id, text in enumerate(texts)
    ]


def test_removes_contaminated_spans_from_long_text_without_shuffle(spark):
    passage = prose(1, 12)
    long_text = "é " + prose(2, 400_000)
    docs = make_documents(
        spark,
        [f"{passage.upper()}. {long_text} ({passage})", passage[:30], passage[30:]],
    ).coalesce(1)
    result = find_contamination(docs, make_benchmark(spark, [(1, passage)]))
    assert "Exchange" not in physical_plan(result)
    assert rows(result.select("doc_id", "n_hit", "clean_text")) == [
        (0, 24, f". {long_text} ()"),
        (1, 0, passage[:30]),
        (2, 0, passage[30:]),
    ]


def test_hash_collision_does_not_cause_false_positive():
    def hash_first_word(values, length, multiplier):
        return values[: len(values) - length + 1].astype(np.uint64)

    ngrams = pa.table({"words": [["a", "b"]], "item_ids": [["1"]]})
    empty_spans = pa.array(
        [[], []],
        pa.list_(pa.struct({"first_word": pa.int64(), "end_word": pa.int64()})),
    )
    with patch.object(decontamination, "_rolling_hashes", hash_first_word):
        result = decontamination._scan(
            pa.array(["a x", "a b"]),
            empty_spans,
            *decontamination._build_hash_sets(ngrams),
        )
    assert result.field("n_hit").to_pylist() == [0, 2]


def test_drops_contaminated_documents_regardless_of_ids_and_extra_columns(spark):
    docs = make_documents(
        spark, ["a leak", "a leak", "clean", "clean", None], [1, 1, 1, None, 2]
    )
    docs = with_clashing_columns(docs, "found", "item_ids", "n_hit")
    benchmark = with_clashing_columns(make_benchmark(spark, [(1, "Leak")]), "words")
    assert drop_contaminated(docs, benchmark).collect() == docs.collect()[2:]


def test_empty_inputs_produce_no_matches(spark):
    assert drop_contaminated(
        make_documents(spark, EDGE_CASE_TEXTS), make_benchmark(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
