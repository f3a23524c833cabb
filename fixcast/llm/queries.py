"""Named corpus queries. Each applies one operator to the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
)

from fixcast.llm.decontamination import find_contamination
from fixcast.llm.line_dedup import dedup_lines
from fixcast.llm.lm_scoring import score_documents
from fixcast.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from fixcast.llm.quality import evaluate_quality
from fixcast.llm.simhash import find_near_duplicate_groups
from fixcast.llm.site_templates import extract_main_text
from fixcast.llm.token_store import (
    read_token_store,
    compute_token_checksums,
    write_token_store,
)
from fixcast.llm.tokens import resolve_tokenizer_path
from fixcast.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, evaluate_url_rules
from fixcast.operators.skew import ensure_parallelism
from fixcast.session import create_local_df
from fixcast.sources.scratch import ScratchFolder

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
# Crawl policy rules: (host including subdomains, path prefix, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
_KEYS = {
    "documents": "doc_id",
    "pages": "page_id",
    "benchmark": "item_id",
    "conversations": "conv_id",
}
_BYTES_PER_TASK = 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning a small single file that would otherwise be processed by one task."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return (
        ensure_parallelism(df, _KEYS[name], _BYTES_PER_TASK)
        if len(df.inputFiles()) == 1
        else df
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a hash of the matching item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the crawl policy allows or blocks each page's URL, along with the matching rule."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return evaluate_url_rules(
        pages, create_local_df(spark, URL_RULES, RULE_SCHEMA)
    ).drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on the corpus, holding out one seventh."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_corpus_table(spark, data_dir, "documents"), held_out)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checksum and training sequence position of each tokenized document chunk."""
    return packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack ``docs``, replacing each chunk's token ids with a checksum to avoid shuffling them."""
    return pack_chunks(
        _pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Return ``docs`` as packed sequences of token ids, with each document's offset within them."""
    return assemble_sequences(pack_chunks(_pieces(docs), SEQUENCE_TOKENS))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it is too short or repetitive, and whether it passes all rules."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit(["too_short", "repeated_phrases"])).alias(
            "base_failed"
        ),
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokenized documents to ORC, then read back each document's token stream offset and checksum."""
    path = ScratchFolder(spark, "token-store").path
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        path,
        resolve_tokenizer_path(TOKENIZER),
        end_id=2,
    )
    return compute_token_checksums(read_token_store(spark, path))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of lines shared by ten or more documents and a hash of the remaining text."""
    deduplicated = dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def _pieces(docs: DataFrame) -> DataFrame:
    return tokenize_and_chunk(
        docs, resolve_tokenizer_path(TOKENIZER), end_id=0, capacity=SEQUENCE_TOKENS
    )
