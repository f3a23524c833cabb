import itertools
from pathlib import Path

import pyarrow as pa
import pyarrow.orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fixcast.errors import FixcastError
from fixcast.llm.queries import TOKENIZER, stored_tokens
from fixcast.llm.token_store import find_documents, read_token_store, write_token_store
from fixcast.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    checksum,
    make_documents,
    prose,
    read_parquet_rows,
    token_ids,
    with_clashing_columns,
)
from tests.support import physical_plan, rows, session_with


def make_encoder(name, **options):
    return Encoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"), 2, **options
    )


def encode_texts(encoder, texts):
    chunks = encoder.encode(pa.array(texts, pa.string()))
    return [
        ids[start:end].tolist()
        for _, ids, offsets in chunks
        for start, end in itertools.pairwise(offsets)
    ]


def test_per_word_encoding_matches_library_on_cache_overflow():
    encoder = make_encoder(TOKENIZER, cache_words=5)
    assert encoder.works_by_word
    fragments = [*EDGE_CASE_TEXTS[1:], " ", "'s", "x" * 60, "İ", "É", "word", ".", ", "]
    fragment_strategy = st.one_of(st.text(max_size=4), st.sampled_from(fragments))

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(st.lists(fragment_strategy, max_size=6).map("".join), max_size=4))
    def assert_matches_library(texts):
        assert encode_texts(encoder, texts) == [token_ids(text, 2) for text in texts]

    assert_matches_library()


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    encoder = make_encoder("byte_bpe_50k.json")
    assert not encoder.works_by_word
    assert encode_texts(encoder, EDGE_CASE_TEXTS[1:]) == [
        token_ids(text, 2, "byte_bpe_50k.json") for text in EDGE_CASE_TEXTS[1:]
    ]


def test_unset_tokenizer_dir_raises(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FixcastError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path(TOKENIZER)


def test_token_store_returns_all_rows_in_order_across_shards(spark, tmp_path):
    session = session_with(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"},
    )
    texts = [*EDGE_CASE_TEXTS, "twin", "twin", prose(1, 20_000) * 60]
    doc_ids = [None, *range(-3, len(EDGE_CASE_TEXTS) - 4), 50, 50, 2**40]
    docs = with_clashing_columns(
        make_documents(session, texts[::-1], doc_ids[::-1]), "ids", "shard"
    )
    write_token_store(docs, str(tmp_path), resolve_tokenizer_path(TOKENIZER), end_id=2)

    expected = [token_ids(text, 2) for text in texts]
    offsets = itertools.accumulate(map(len, expected), initial=0)
    assert rows(read_token_store(session, str(tmp_path))) == list(
        zip(doc_ids, offsets, map(len, expected), expected)
    )
    files = [
        pyarrow.orc.ORCFile(path) for path in sorted(tmp_path.glob("tokens/*.orc"))
    ]
    assert (
        len(files) == 3
        and [value for file in files for value in file.read(["doc_id"])[0].to_pylist()]
        == doc_ids
    )


def test_orc_files_have_stripes_and_indexes_and_filters_are_pushed_down(
    spark, tmp_path
):
    docs = make_documents(spark, [prose(seed, 40) for seed in range(4000)])
    write_token_store(
        docs,
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER),
        end_id=2,
        stripe_bytes=2**16,
    )
    path = min(tmp_path.glob("tokens/*.orc"))
    file = pyarrow.orc.ORCFile(path)
    assert (
        file.nstripes > 1
        and file.row_index_stride == 1000
        and file.file_version == "0.12"
    )

    orc = spark._jvm.org.apache.orc.OrcFile
    options = orc.readerOptions(spark._jsc.hadoopConfiguration())
    reader = orc.createReader(spark._jvm.org.apache.hadoop.fs.Path(str(path)), options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert "BLOOM_FILTER" in footer and "DIRECT_V2" in footer

    result = read_token_store(spark, str(tmp_path)).where("doc_id = 1234")
    assert "EqualTo(doc_id,1234)" in physical_plan(
        result
    ) and result.first().ids == token_ids(prose(1234, 40), 2)


def test_lookup_prunes_files_by_doc_id_range(spark, tmp_path):
    session = session_with(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "6"},
    )
    # The 40 rows with doc_id 100 fill the last two of the six shards.
    doc_ids = [None, *range(79), *[100] * 40]
    path = str(tmp_path)
    write_token_store(
        make_documents(session, map(prose, range(120)), doc_ids),
        path,
        resolve_tokenizer_path(TOKENIZER),
        end_id=2,
    )

    stored_rows = rows(read_token_store(session, path).where("doc_id IS NOT NULL"))
    for lookup_ids, n_files in [
        ([3], 1),
        ([3, 3, 70, None], 2),
        ([100], 2),
        ([-1, 2**40], 0),
        ([], 0),
    ]:
        result = find_documents(session, path, lookup_ids)
        assert rows(result) == [row for row in stored_rows if row[0] in lookup_ids]
        assert sum("/tokens/" in file for file in result.inputFiles()) == n_files
    assert "In(doc_id, [3,70])" in physical_plan(find_documents(session, path, [70, 3]))


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(
        make_documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER),
        end_id=2,
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []
    assert find_documents(spark, str(tmp_path), [1]).collect() == []


def test_stored_tokens_query_matches_per_document_encoding(spark, sample_dir):
    docs = sorted(
        (row["doc_id"], token_ids(row["text"], 2))
        for row in read_parquet_rows(sample_dir, "documents")
    )
    offsets = itertools.accumulate([len(ids) for _, ids in docs], initial=0)
    expected = [
        (doc_id, offset, len(ids), checksum(ids))
        for (doc_id, ids), offset in zip(docs, offsets)
    ]
    assert rows(stored_tokens(spark, sample_dir)) == expected
