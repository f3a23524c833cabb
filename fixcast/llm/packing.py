"""Best-fit packing: pack whole documents into training sequences, splitting only those that exceed the capacity.

Packing is global. The plan is built from a histogram of chunk lengths, which has at most ``capacity`` entries. Spark
then assigns the chunks of each length to the slots reserved for that length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fixcast.llm.bin_patterns import BinPattern, plan_bins
from fixcast.llm.buffers import (
    binary_array,
    lengths_to_offsets,
    list_array,
    concat_ranges,
)
from fixcast.llm.columns import (
    coalesce_to_empty,
    restore_with_results,
    to_working_frame,
)
from fixcast.llm.tokens import distribute_encoder
from fixcast.session import create_local_df
from fixcast.sources.scratch import materialize

_ID_BYTES = 4
_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, first_offset bigint, copies bigint"


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize ``text`` and return one row per chunk: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document's token ids end with ``end_id`` and are split every ``capacity`` tokens, without truncation. ``ids``
    stores them as little-endian unsigned 32-bit integers. Null or empty text yields only ``end_id``. Each row is
    chunked independently, even if its id is null or duplicated. Empty input returns an empty DataFrame, and other
    columns are ignored.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_path, end_id)

    def split_into_chunks(ids: np.ndarray, doc_offsets: np.ndarray) -> pa.Array:
        n_chunks = -(-np.diff(doc_offsets) // capacity)
        chunk_offsets = np.append(
            concat_ranges(doc_offsets[:-1], n_chunks, step=capacity), len(ids)
        )
        return list_array(
            binary_array(ids.astype("<i4", copy=False), chunk_offsets),
            lengths_to_offsets(n_chunks),
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, doc_offsets in get_encoder().encode(batch["text"]):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "pieces": split_into_chunks(ids, doc_offsets),
                    }
                )

    texts = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8(coalesce_to_empty("text")).alias("text"),
    )
    chunks = texts.mapInArrow(encode_batches, "doc_id bigint, pieces array<binary>")
    return chunks.select("doc_id", posexplode("pieces").alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        expr(f"octet_length(ids) DIV {_ID_BYTES} AS length"),
        "ids",
    )


def pack_chunks(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Raises ``ValueError`` if any ``length`` is null or not between 1 and ``capacity``. Ties between chunks of equal
    length are broken by a hash of all columns except maps and variants, so the result is independent of row order,
    even with null or duplicate ids, and is stable across task retries. Duplicate rows get separate slots, and empty
    input returns an empty DataFrame. Other columns are preserved unless their names collide with an output column.
    """
    df = to_working_frame(chunks, length=col("length").cast("long"))
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    df = materialize(df.withColumn("tie_break", xxhash64(*hashable_cols)), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )

    # Regardless of corpus size, there are at most 4 * capacity patterns of at most sqrt(2 * capacity) distinct lengths.
    slots = create_local_df(
        chunks.sparkSession, _iter_slots(plan_bins(histogram, capacity)), _SLOT_SCHEMA
    )
    ranked = _rank_within_length(df, max(histogram.values(), default=1))
    assignments = ranked.join(broadcast(slots), "length").where(
        "first_rank <= rank AND rank < end_rank"
    )
    return restore_with_results(
        chunks,
        assignments,
        sequence_id=expr("first_sequence + (rank - first_rank) DIV copies"),
        offset=expr("first_offset + (rank - first_rank) % copies * length"),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate chunk ``ids`` per ``sequence_id``, collecting ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _iter_slots(patterns: list[BinPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one ``_SLOT_SCHEMA`` row per pattern and length, with its range of chunk ranks and starting position."""
    n_assigned, first_sequence = Counter(), 0
    for contents, n_bins in patterns:
        offset = 0
        for length, copies in contents:
            yield length, n_assigned[length], n_assigned[
                length
            ] + n_bins * copies, first_sequence, offset, copies
            n_assigned[length] += n_bins * copies
            offset += length * copies
        first_sequence += n_bins


def _rank_within_length(df: DataFrame, max_chunks_per_length: int) -> DataFrame:
    """Rank the n chunks of each length from 0, using two-stage salting to cap window partitions near sqrt(n) rows."""
    salted = df.withColumn(
        "salt", pmod("tie_break", lit(math.isqrt(max_chunks_per_length)))
    )
    cumulative_window = (
        Window.partitionBy("length")
        .orderBy("salt")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucket_sizes = salted.groupBy("length", "salt").count()
    bucket_offsets = bucket_sizes.select(
        "length",
        "salt",
        (F.sum("count").over(cumulative_window) - col("count")).alias("ranks_before"),
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "salt").orderBy("tie_break")
    )
    return salted.join(bucket_offsets, ["length", "salt"]).withColumn(
        "rank", col("ranks_before") + rank_in_bucket - 1
    )
