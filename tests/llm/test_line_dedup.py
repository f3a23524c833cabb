from fixcast.llm.line_dedup import dedup_lines, drop_shared_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    uses_python_udf,
    with_clashing_columns,
)
from tests.support import rows


def collect_deduplicated(docs, **options):
    return rows(
        dedup_lines(docs, **options).select(
            "doc_id", "n_lines", "n_dropped", "kept_text"
        )
    )


def test_drops_all_occurrences_of_line_reaching_min_documents(any_spark):
    texts = [
        "Menu\nfirst\n\nÉ\ntwice",
        " MENU\t\r\nsecond\n\né\nmenu\ntwice\ntwice",
        "\né\n\x0bmenu",
        "menu",
        None,
    ]
    assert collect_deduplicated(make_documents(any_spark, texts), min_documents=3) == [
        (0, 5, 1, "first\n\nÉ\ntwice"),
        (1, 7, 2, "second\n\né\ntwice\ntwice"),
        (2, 3, 1, "\né"),
        (3, 1, 1, ""),
        (4, 1, 0, ""),
    ]


def test_keeps_lines_shorter_than_min_length(spark):
    docs = make_documents(spark, ["ok\nlonger"] * 2)
    assert collect_deduplicated(docs, min_documents=2, min_length=3) == [
        (0, 2, 1, "ok"),
        (1, 2, 1, "ok"),
    ]


def test_duplicate_ids_count_once_and_keep_per_row_results(spark):
    docs = make_documents(
        spark, ["a\nb", "a\nb", "c\nb\na", "a\nb", "a"], [1, 1, 1, None, 2]
    )
    assert collect_deduplicated(docs, min_documents=3) == [
        (None, 2, 1, "b"),
        (1, 2, 1, "b"),
        (1, 2, 1, "b"),
        (1, 3, 1, "c\nb"),
        (2, 1, 1, ""),
    ]


def test_preserves_unique_lines_in_edge_case_and_long_texts(spark):
    unique_lines = [f"line {i}" for i in range(50_000)]
    texts = [*EDGE_CASE_TEXTS, "shared", "\nshared\n".join(unique_lines)]
    deduplicated = drop_shared_lines(make_documents(spark, texts), min_documents=2)
    assert rows(deduplicated) == list(
        enumerate(
            [*[text or "" for text in EDGE_CASE_TEXTS], "", "\n".join(unique_lines)]
        )
    )


def test_handles_skewed_lines_and_clashing_columns(large_spark):
    texts = [f"everywhere\nown {i}" for i in range(60)] + ["everywhere\nown 0"] * 60
    docs = with_clashing_columns(
        make_documents(large_spark, texts, [*range(60), *[0] * 60]), "dropped", "high"
    )
    deduplicated = drop_shared_lines(docs)
    assert deduplicated.columns == docs.columns and not uses_python_udf(deduplicated)
    assert sorted(row.text for row in deduplicated.collect()) == sorted(
        text.split("\n")[1] for text in texts
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_deduplicated(make_documents(spark, [])) == []
