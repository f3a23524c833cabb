"""Store a tokenised corpus as ORC files sorted by ascending ``doc_id``.

``<path>/tokens`` holds one row per document. ORC stores the ids as a run-length and bit-packed integer stream, in
stripes that can be read in parallel. Row indexes and Bloom filters on ``doc_id`` let a lookup skip files, stripes
and row groups. ``<path>/shards`` has one row per write task with its offset in the global token stream; it is written
last, so its presence marks the store as complete.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exists,
    lit,
    make_valid_utf8,
    xxhash64,
)

from fixcast.llm.buffers import lengths_to_offsets, list_array
from fixcast.llm.columns import coalesce_to_empty
from fixcast.llm.tokens import distribute_encoder
from fixcast.session import create_local_df

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, start_in_shard bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint, start bigint"
_ORC_OPTIONS = {
    "compression": "zstd",
    # This file version uses RLE v2 for integers.
    "orc.write.format": "0.12",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    # Rows are large, so the stripe size has to be checked often.
    "orc.rows.between.memory.checks": "100",
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 16 * 2**20,
) -> None:
    """Tokenise each ``text``, append ``end_id``, and write the token ids to the new directory ``path``.

    A null or empty text encodes to just ``end_id``, and a text is never split across rows. Null ``doc_id`` values sort
    first. Rows with a duplicate ``doc_id`` are all written, ordered by a hash of their text. Empty input produces an
    empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    get_encoder = distribute_encoder(spark, tokenizer_path, end_id)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            for row_slice, ids, offsets in get_encoder().encode(batch["text"]):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "shard": np.full(len(offsets) - 1, shard_id, np.int32),
                        "start_in_shard": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": list_array(ids, offsets),
                    }
                )
                tokens_written += len(ids)

    # Texts are smaller than their token ids, so shuffle and sort first, then encode in the write tasks.
    texts = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8(coalesce_to_empty("text")).alias("text"),
    )
    sort_keys = [col("doc_id"), xxhash64("text")]
    encoded = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_shard, _TOKENS_SCHEMA)
    )
    encoded.write.options(**_ORC_OPTIONS, **{"orc.stripe.size": stripe_bytes}).orc(
        f"{path}/tokens"
    )

    by_shard = _read_tokens(spark, path).groupBy("shard")
    shard_stats = by_shard.agg(
        F.min("doc_id"), F.max("doc_id"), count("*"), F.sum("n_tokens")
    )
    shards = sorted(shard_stats.collect())
    starts = itertools.accumulate([shard[-1] for shard in shards], initial=0)
    shard_index = create_local_df(
        spark, [(*shard, start) for shard, start in zip(shards, starts)], _SHARDS_SCHEMA
    )
    shard_index.coalesce(1).write.orc(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` offset in the global token stream, ``n_tokens`` and ``ids``.

    A filter on ``doc_id`` is pushed down to ORC but still opens every file. Use ``find_documents`` to prune files.
    """
    return _with_global_offsets(_read_tokens(spark, path), _read_shards(spark, path))


def find_documents(
    spark: SparkSession, path: str, doc_ids: Iterable[int | None]
) -> DataFrame:
    """Look up the ``read_token_store`` rows for a small set of ``doc_ids``. Null or unknown ids match nothing.

    Only files of shards whose range covers a requested id are opened, regardless of the size of the store.
    """
    lookup_ids = sorted(set(doc_ids) - {None})
    shards = _read_shards(spark, path)
    first = col("first_doc_id")
    last = col("last_doc_id")
    matching_shards = shards.where(
        exists(
            lit(lookup_ids).cast("array<bigint>"),
            lambda doc_id: doc_id.between(first, last),
        )
    )
    # Spark names each part file after the partition id of its write task, which is also the shard number.
    part_numbers = ",".join(f"{row.shard:05d}" for row in matching_shards.collect())
    tokens = _read_tokens(spark, path, pathGlobFilter=f"part-{{{part_numbers}}}-*")
    return _with_global_offsets(
        tokens.where(col("doc_id").isin(lookup_ids)), matching_shards
    )


def compute_token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` in ``read_token_store`` rows with their CRC-32, computed over little-endian 32-bit integers."""

    def checksum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].flatten().to_numpy().astype("<i4", copy=False)
            offsets = lengths_to_offsets(batch["ids"].value_lengths().to_numpy())
            checksums = [
                zlib.crc32(ids[start:end]) for start, end in itertools.pairwise(offsets)
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    projected = tokens.select("doc_id", "start", "n_tokens", "ids")
    return projected.mapInArrow(
        checksum_batches,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )


def _read_tokens(spark: SparkSession, path: str, **options: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).options(**options).orc(f"{path}/tokens")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards")


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    # Safe to broadcast: the shard index has one small row per write task.
    joined = tokens.join(broadcast(shards.select("shard", "start")), "shard")
    return joined.select(
        "doc_id",
        (col("start") + col("start_in_shard")).alias("start"),
        "n_tokens",
        "ids",
    )
