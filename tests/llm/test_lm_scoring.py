import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from fixcast.llm.key_tables import KeyTable
from fixcast.llm.lm_scoring import score_documents
from fixcast.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lower,
    read_parquet_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import pairwise_auc


def bit_contexts(text, depth):
    """Yield (current byte's bit prefix, preceding bytes in reverse, bit) for each bit of the text and its end marker."""
    data = b"\xff" * depth + ascii_lower(text).encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:bit_index], data[pos - depth : pos][::-1], bits[bit_index])
            for bit_index in range(8)
        )


def log_weighted(events):
    """Compute log Pw, the context tree weighting log probability of (context, bit) pairs, from its definition."""
    bit_counts = Counter()
    log_kt = 0.0
    children = defaultdict(list)
    for context, bit in events:
        log_kt += math.log((bit_counts[bit] + 0.5) / (bit_counts.total() + 1))
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return log_kt
    log_children = sum(map(log_weighted, children.values()))
    return math.log((math.exp(log_kt) + math.exp(log_children)) / 2)


def reference_lm_score(train_texts, text, depth):
    events = defaultdict(list)
    for prefix, context, bit in (
        event for train_text in train_texts for event in bit_contexts(train_text, depth)
    ):
        events[prefix].append((context, bit))
    log_prob = sum(
        log_weighted([*events[prefix], (context, bit)]) - log_weighted(events[prefix])
        for prefix, context, bit in bit_contexts(text, depth)
    )
    counts = Counter(
        token
        for train_text in train_texts
        for token in [*split_words(ascii_lower(train_text)), None]
    )
    tokens = [*split_words(ascii_lower(text)), None]
    base_score = sum(
        math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
        for token in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        counts.total(),
        base_score,
        log_prob / math.log(10),
    )


def scores(docs, *args, **options):
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return list(
        map(
            tuple,
            score_documents(docs, *args, **options)
            .orderBy("doc_id")
            .select(columns)
            .collect(),
        )
    )


@pytest.mark.parametrize("depth, broadcast_bytes", [(2, 0), (4, 400), (6, 2**20)])
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, depth, broadcast_bytes
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *[" ".join(rng.choices(["abra", "Cad", "abba", "é"], k=4)) for _ in range(8)],
    ]
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 3 != 2]
    result = scores(
        make_documents(spark, texts), col("doc_id") % 3 == 2, depth, broadcast_bytes
    )
    assert result == [
        pytest.approx(reference_lm_score(train_texts, text, depth)) for text in texts
    ]


def test_training_and_scoring_include_duplicate_rows_and_null_ids(large_spark):
    texts = ["a b"] * 40
    docs = with_clashing_columns(
        make_documents(large_spark, texts, [None, *[1] * 39]),
        "held_out",
        "score",
        "_row",
    )
    assert (
        scores(docs, col("doc_id") > 5, broadcast_bytes=0)
        == [pytest.approx(reference_lm_score(texts, "a b", 4))] * 40
    )


def test_untrained_model_scores_long_text_at_eight_bits_per_byte(spark):
    (row,) = score_documents(
        make_documents(spark, ["é word " * 400_000]), lit(True)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        800_001,
        0,
        0,
        0,
    )
    assert row.bits_per_byte == pytest.approx(8)


def test_empty_input_returns_no_rows(spark):
    assert scores(make_documents(spark, [])) == []


def test_selects_most_frequent_keys_within_broadcast_limit(spark):
    df = spark.range(1, 5000).selectExpr(
        "id AS key", "id AS occurrences", "1D AS weight"
    )
    top_keys = KeyTable(df, None, ("weight",)).commonest(max_bytes=40_000)
    assert 0 < top_keys.nbytes <= 40_000 and sorted(
        top_keys["key"].to_pylist()
    ) == list(range(5000 - len(top_keys), 5000))


def test_held_out_prose_compresses_well_and_better_than_low_quality_text(
    spark, sample_dir
):
    scores_by_id = {
        row.doc_id: row for row in language_model_scores(spark, sample_dir).collect()
    }
    labels = [
        label
        for label in read_parquet_rows(sample_dir, "labels")
        if scores_by_id[label["doc_id"]].held_out
    ]
    bits = [scores_by_id[label["doc_id"]].bits_per_byte for label in labels]
    quality = [label["quality"] for label in labels]
    assert sorted(bits)[len(bits) // 2] < 2.5
    assert pairwise_auc([-value for value in bits], quality) > 0.5
