import pytest

import corpus_pipeline
from fixcast.session import create_local_df
from tests.llm.corpus import checksum, id_bytes, prose, token_ids, with_clashing_columns
from tests.support import rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = prose(100, 15)
FOOTER = "\nAll rights of the footer reserved"


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark = create_local_df(
        spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def make_corpus(spark, records):
    return create_local_df(
        spark,
        [(doc_id, text, None, "web", len(text or "")) for doc_id, text in records],
        DOCUMENT_SCHEMA,
    )


def test_packed_sequences_reflect_every_stage(spark, data_dir):
    clean_texts = {doc_id: prose(doc_id) for doc_id in range(10)}
    records = [(doc_id, text + FOOTER) for doc_id, text in clean_texts.items()]
    records += [
        records[0],
        (20, None),
        (21, "too short"),
        (22, clean_texts[1].upper()),
        (23, f"{prose(23)} {BENCHMARK_ITEM}"),
    ]
    make_corpus(spark, records).write.parquet(f"{data_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, data_dir)
    expected = [
        (doc_id, checksum(token_ids(text, 0))) for doc_id, text in clean_texts.items()
    ]
    assert rows(packed.select("doc_id", "ids_crc32")) == expected


def test_stages_preserve_schema_and_long_text_and_update_n_chars(spark, data_dir):
    texts = {None: prose(50, 30_000), **{doc_id: prose(doc_id) for doc_id in range(9)}}
    docs = with_clashing_columns(
        make_corpus(spark, [(doc_id, text + FOOTER) for doc_id, text in texts.items()]),
        "kept",
        "found",
    )
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == expected_dtypes
    assert rows(docs.select("doc_id", "text", "n_chars")) == [
        (doc_id, text, len(text)) for doc_id, text in texts.items()
    ]


def test_empty_corpus_produces_no_sequences(spark, data_dir):
    make_corpus(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_written_sequences_contain_token_ids_of_cleaned_texts(spark, data_dir):
    clean_texts = {doc_id: prose(doc_id) for doc_id in range(10)}
    records = [(doc_id, text + FOOTER) for doc_id, text in clean_texts.items()]
    records += [(20, None), (21, clean_texts[1]), (22, f"{prose(22)} {BENCHMARK_ITEM}")]
    make_corpus(spark, records).write.parquet(f"{data_dir}/documents.parquet")
    *cleaning_stats, packing_stats = corpus_pipeline.write_training_data(
        spark, data_dir, f"{data_dir}/out"
    ).collect()

    sequences = spark.read.parquet(f"{data_dir}/out/sequences").collect()
    written = [
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in sequences
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], len(row.ids) // 4], strict=True
        )
    ]
    expected_ids = {doc_id: token_ids(text, 0) for doc_id, text in clean_texts.items()}
    assert sorted(written) == [
        (doc_id, id_bytes(expected_ids[doc_id])) for doc_id in clean_texts
    ]
    assert [row.rows for row in cleaning_stats] == [12, 12, 11, 10]
    assert cleaning_stats[-1].chars == sum(map(len, clean_texts.values()))
    assert (packing_stats.rows, packing_stats.tokens) == (
        len(sequences),
        sum(map(len, expected_ids.values())),
    )


def test_cli_reports_missing_tables_and_writes_no_output(
    spark, data_dir, tmp_path, capsys
):
    assert corpus_pipeline.main([data_dir, f"{tmp_path}/out"]) == 1
    assert "documents.parquet" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
