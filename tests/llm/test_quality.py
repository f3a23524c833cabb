import re
from collections import Counter

import pytest

from fixcast.llm.quality import (
    QUALITY_METRICS,
    Threshold,
    drop_low_quality,
    evaluate_quality,
)
from fixcast.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    uses_python_udf,
    read_parquet_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import physical_plan, rows

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c", "a b c a b c", "a a a a", "x\n \nx\n \nx \nX"]
    texts.append(prose(1, 60_000) + "\n" + prose(1, 900))
    result = evaluate_quality(make_documents(spark, texts)).select(
        "doc_id", *BASE_METRICS
    )
    assert rows(result) == [
        (doc_id, *reference_base_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_rule_rejects_its_low_quality_example(spark):
    # One synthetic low-quality text per rule.
    texts_by_rule = {
        "too_short": prose(1, 49),
        "repeated_phrases": prose(2, 30, 99) + " " + prose(2, 30, 99),
        "word_length": prose(3) + " " + "x" * 1000,
        "symbols": prose(4).replace(" of ", " of | # "),
        "stop_words": re.sub(r"\b(the|of|and)\b", "", prose(5)),
        "repeated_lines": prose(6) + "\nagain" * 9,
        "bullet_lines": "• " + prose(7).replace("\n", "\n - "),
        "ellipsis_lines": prose(8).replace("\n", "... \n") + "…",
    }
    result = (
        evaluate_quality(make_documents(spark, [*texts_by_rule.values(), prose(9, 50)]))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.failed_rules, row.kept) for row in result] == [
        *[([name], False) for name in texts_by_rule],
        ([], True),
    ]


def test_custom_thresholds_replace_defaults_and_are_inclusive(spark):
    docs = make_documents(spark, ["a #", "a # #", "a # #", None])
    thresholds = [Threshold("symbols", "n_symbols", per="n_words", at_most=0.5)]
    assert rows(drop_low_quality(docs, thresholds)) == [(0, "a #"), (3, None)]
    assert drop_low_quality(docs, []).count() == 4
    with pytest.raises(ValueError, match="measures"):
        Threshold("typo", "n_wrods")


def test_plan_computes_metrics_once_without_udf_or_shuffle(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    for result in (evaluate_quality(docs), drop_low_quality(docs)):
        plan = physical_plan(result).split("FileScan")[0]
        assert (
            not uses_python_udf(result)
            and "Exchange" not in plan
            and plan.count("arrays_zip") == 1
        )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = with_clashing_columns(
        make_documents(spark, [prose(1), prose(1), None], [7, 7, None]),
        "verdict",
        "KEPT",
    )
    result = evaluate_quality(docs)
    assert [(row.kept, row.verdict) for row in result.collect()] == [
        (flag, {"verdict": 1}) for flag in (1, 1, 0)
    ]
    assert set(QUALITY_METRICS) < set(result.columns) and "KEPT" not in result.columns
    assert drop_low_quality(docs).collect() == docs.collect()[:2]
    assert evaluate_quality(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_metrics_and_labels(spark, sample_dir):
    results_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()
    }
    for document in read_parquet_rows(sample_dir, "documents"):
        row = results_by_id[document["doc_id"]]
        assert tuple(row[name] for name in BASE_METRICS) == reference_base_metrics(
            document["text"]
        )
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
    labelled = [
        (results_by_id[label["doc_id"]], label["quality"])
        for label in read_parquet_rows(sample_dir, "labels")
    ]
    label_matches = [
        row.kept == bool(quality) for row, quality in labelled if row.n_words >= 50
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
