"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count_if, isnull, struct
from xxhash import xxh64_intdigest

from fixcast.llm.buffers import Words, lengths_to_offsets, iter_chunks, concat_ranges
from fixcast.llm.columns import (
    coalesce_to_empty,
    row_key,
    join_findings,
    restore_with_results,
    to_working_frame,
)
from fixcast.llm.hamming_join import find_hamming_edges
from fixcast.operators.graph import connected_components
from fixcast.operators.skew import join_dimensions
from fixcast.sources.scratch import ScratchFolder, materialize

_SEED = 42


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of non-null text as a signed integer.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words`` consecutive words (or all
    words of a shorter text) is joined with spaces and hashed with XXH64. A fingerprint bit is 1 if it is set in more
    than half of the hashes.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        chunk_fingerprints = [
            _majority_bits(*_hash_shingles(texts[rows], shingle_words))
            for rows in iter_chunks(texts)
        ]
        return pa.array(np.concatenate(chunk_fingerprints))

    return fingerprint(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, the ``fingerprint`` of its full ``text``, and its ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected component is labeled with
    its minimum id. Fingerprints are deduplicated first, so any number of exact duplicates adds one row to the join.

    Null, empty or blank text has fingerprint 0 and is matched like any other. Duplicate rows each get a result. Ids
    do not create edges: rows with the same id are grouped by their text, and ``component_id`` is null if all ids in
    the component are null. Empty input returns an empty DataFrame. Other columns are ignored.
    """
    grouped = _with_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    return grouped.select(
        "row.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per component from ``find_near_duplicate_groups``, with its columns unchanged.

    The row with the minimum id is kept, with ties broken by a hash of the text. If both are equal, an arbitrary one
    of the tied rows is kept.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    row_counts = (
        _with_representatives(fingerprints, max_distance)
        .groupBy("row", "leader")
        .count()
    )
    duplicates, stats = ScratchFolder(docs.sparkSession, "duplicates").keep_measured(
        row_counts.where("row != leader OR count > 1").selectExpr(
            "row", "row = leader AS is_leader"
        ),
        n_repeated=count_if("is_leader"),
    )
    flagged_docs = join_findings(
        to_working_frame(docs, row=row_key()), duplicates, fingerprints
    )
    deduplicated = flagged_docs.where("is_leader IS NULL")
    if stats["n_repeated"]:
        deduplicated = deduplicated.union(
            flagged_docs.where("is_leader").dropDuplicates(["row"])
        )
    return restore_with_results(docs, deduplicated)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash(coalesce_to_empty("text"), shingle_words)
    return materialize(
        docs.select(row_key().alias("row"), fingerprint.alias("fingerprint")),
        "fingerprints",
    )


def _with_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add a ``leader`` column containing the row key of each component's representative."""

    def min_row_key(key_col: str) -> Column:
        return F.min(
            struct(isnull(f"{key_col}.doc_id"), col(key_col).alias("identity"))
        )["identity"]

    scratch = ScratchFolder(fingerprints.sparkSession, "simhash")
    distinct_fingerprints = scratch.keep(
        fingerprints.groupBy("fingerprint").agg(min_row_key("row").alias("first"))
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labeled = distinct_fingerprints.join(components, "fingerprint", "left")
    labeled = scratch.keep(
        labeled.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = join_dimensions(
        labeled,
        (
            labeled.groupBy("component").agg(min_row_key("first").alias("leader")),
            "component",
        ),
    )
    return join_dimensions(
        fingerprints, (representatives.select("fingerprint", "leader"), "fingerprint")
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the shingle count per text. Each shingle is a slice of the space-joined words."""
    words = Words.of(texts)
    word_lengths = words.ends - words.starts
    n_words = np.diff(words.bounds)
    joined_words = np.insert(
        words.data[words.in_word], np.cumsum(word_lengths), ord(" ")
    ).tobytes()
    word_offsets = lengths_to_offsets(word_lengths + 1)
    width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    start_indices = concat_ranges(words.bounds[:-1], n_shingles)
    slices = map(
        slice,
        memoryview(word_offsets[start_indices]),
        memoryview(word_offsets[start_indices + np.repeat(width, n_shingles)] - 1),
    )
    hashes = map(
        xxh64_intdigest, map(joined_words.__getitem__, slices), itertools.repeat(_SEED)
    )
    return np.fromiter(hashes, "<u8", len(start_indices)), n_shingles


def _majority_bits(hashes: np.ndarray, n_hashes: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes.

    Builds a histogram for each of the eight bytes, which is cheaper than counting 64 bits individually.
    """
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.int64)
    bin_offsets = np.repeat(256 * np.arange(len(n_hashes)), n_hashes)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(n_hashes)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(bit_counts) > n_hashes[:, None], axis=1)
        .view("<i8")
        .ravel()
    )
