"""Skew-tolerant joins that stay parallel when a few hot keys hold most of the rows.

A tracking bug, an automated crash reporter or one huge export file can account for a third of a table.
These operators choose a join strategy from measured sizes; the choice never affects the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from fixcast.session import broadcast_threshold, run_concurrently, estimated_bytes
from fixcast.sources.scratch import materialize

# A key with more rows than this setting is split into partitions of that size. For very large tables the
# partition size grows, which caps the partition count at MAX_PIECES and keeps the query plan small.
HOT_KEY_ROWS_CONF = "spark.fixcast.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000
MAX_PIECES = 8_192
_SAMPLES_PER_PARTITION = 100
_MIN_BYTES_PER_ROW = 8
# With this many bytes per core, a scan has enough row groups to keep all cores busy.
_SUFFICIENT_BYTES_PER_CORE = 32 * 2**20


def is_small(rows: DataFrame, parts: int = 1) -> bool:
    """Whether the rows, or each of that many equal parts, are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(rows) <= parts * broadcast_threshold(rows.sparkSession)


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is too small to contain a hot key."""
    return estimated_bytes(rows) <= _get_hot_key_threshold(rows) * _MIN_BYTES_PER_ROW


def sized(
    rows: DataFrame, is_small_enough: Callable[[DataFrame], bool] = is_small
) -> DataFrame:
    """Materialize ``rows`` to get accurate size statistics, unless they are already known to be small enough."""
    return rows if is_small_enough(rows) else materialize(rows, "sized")


def ensure_parallelism(rows: DataFrame, key: str, bytes_per_task: int) -> DataFrame:
    """Repartition a table that Spark would read in too few tasks, ahead of expensive per-row work."""
    size_bytes = estimated_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if not bytes_per_task < size_bytes < cores * _SUFFICIENT_BYTES_PER_CORE:
        return rows
    return rows.repartition(min(cores, math.ceil(size_bytes / bytes_per_task)), key)


def sample_for_partitioning(rows: DataFrame) -> tuple[DataFrame, int] | None:
    """Return a small random sample for planning partitions, and the expected sample size per partition.

    Spark's range partitioning uses the same approach. Returns None if all rows fit in one task.
    """
    if fits_one_task(rows):
        return None
    row_count = rows.count()
    partition_size = max(_get_hot_key_threshold(rows), row_count // MAX_PIECES)
    num_samples = min(partition_size, _SAMPLES_PER_PARTITION)
    return (
        (rows.sample(num_samples / partition_size, seed=0), num_samples)
        if row_count > partition_size
        else None
    )


@dataclass(frozen=True)
class HotKeys:
    """The hashes of keys with too many rows for one task, and the number of partitions each needs."""

    columns: Sequence[str]
    pieces_by_hash: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    @property
    def is_hot(self) -> Column:
        return expr(
            f"{self._hash} IN ({', '.join(f'{key_hash}L' for key_hash in self.pieces_by_hash)})"
        )

    @property
    def pieces(self) -> Column:
        """The number of partitions for a row's key; 1 unless the key is hot."""
        entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.pieces_by_hash.items()
        )
        return when(self.is_hot, expr(f"map({entries})[{self._hash}]")).otherwise(1)

    @property
    def _hash(self) -> str:
        return f"xxhash64({', '.join(self.columns)})"


def find_hot_keys(rows: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Sample ``rows`` to find keys that need more than one partition. There are at most about ``MAX_PIECES``."""
    sampling = sample_for_partitioning(rows.select(*columns))
    if not sampling:
        return HotKeys(columns, {})
    sample, samples_per_partition = sampling
    counts = (
        sample.groupBy(xxhash64(*columns))
        .count()
        .where(col("count") > samples_per_partition)
    )
    return HotKeys(
        columns,
        {
            key: math.ceil(count / samples_per_partition)
            for key, count in sorted(counts.collect())
        },
    )


def salted_join(
    facts: DataFrame, dimension: DataFrame, hot: HotKeys, how: str = "inner"
) -> DataFrame:
    """Join on ``hot.columns``, salting each hot key's fact rows and replicating its dimension row per salt.

    ``how`` can be any join type that drops unmatched dimension rows. The salt depends on a row's
    values and partition but not on row order, so a retried task assigns the same salts.
    """
    if not hot:
        return facts.join(dimension, list(hot.columns), how)
    hashable_cols = [
        name
        for name, dtype in facts.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = pmod(F.hash(spark_partition_id(), *hashable_cols), hot.pieces)
    key_casts = {name: col(name).cast(dict(facts.dtypes)[name]) for name in hot.columns}
    replicated = dimension.withColumns(key_casts).withColumn(
        "_salt", explode(sequence(lit(0), hot.pieces - 1))
    )
    return (
        facts.withColumn("_salt", salt)
        .join(replicated, [*hot.columns, "_salt"], how)
        .drop("_salt")
    )


def salted_shuffle_join(
    facts: DataFrame, dimension: DataFrame, hot: HotKeys
) -> DataFrame:
    """Run ``salted_join`` without broadcasting, so that loops do not collect a new dimension on every iteration."""
    use_hash_join = is_small(
        dimension,
        parts=int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return salted_join(
        facts, dimension.hint("shuffle_hash" if use_hash_join else "merge"), hot
    )


def join_dimensions(
    facts: DataFrame,
    *dimensions: tuple[DataFrame, str | Sequence[str]],
    how: str = "inner",
) -> DataFrame:
    """Join ``facts`` to each ``(dimension, key)``. The join key must be unique within its dimension.

    A dimension is broadcast if it is small enough, either by estimate or after being materialized.
    Otherwise a shuffle join is used and the fact table's hot keys are salted. Fact tables too small
    to have hot keys use a plain join.
    """
    joined = facts
    join_keys = [[key] if isinstance(key, str) else list(key) for _, key in dimensions]
    if fits_one_task(facts):
        for (table, _), key in zip(dimensions, join_keys, strict=True):
            joined = joined.join(table, key, how)
        return joined

    tables = run_concurrently(
        facts.sparkSession, [partial(sized, table) for table, _ in dimensions]
    )
    for table, key in zip(tables, join_keys, strict=True):
        if is_small(table):
            joined = joined.join(broadcast(table), key, how)
        elif is_small(
            table,
            parts=int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ):
            # Each dimension partition fits in a hash table, so a shuffle hash join avoids sorting the facts.
            joined = salted_join(
                joined, table.hint("shuffle_hash"), find_hot_keys(facts, key), how
            )
        else:
            joined = salted_join(joined, table, find_hot_keys(facts, key), how)
    return joined


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of the rows that match ``keys`` on its columns.

    If ``keys`` is small enough to broadcast, a semi join drops unmatched rows in the scan stage, before any shuffle.
    """
    if not is_small(keys):
        return rows
    return rows.join(broadcast(keys), keys.columns, "left_semi").selectExpr(
        *rows.columns
    )


def _get_hot_key_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS))
    )
