"""Data skipping: read only the part of a stored table that can match a small batch of keys.

Joins are not pushed down to Parquet, but range predicates are: files, row groups and pages whose min/max statistics
fall outside the range are skipped. This is effective when the table is roughly sorted by the filter column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, ceil, col, greatest, lit, log2

from fixcast.operators.skew import prefilter_by_keys

MAX_RANGES = 16
# Values are first bucketed by this many leading bits, giving at most about 60,000 buckets over all 64-bit integers.
_LEADING_BITS = 10


def cluster_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Range-partition and sort ``df`` by key, so that each written file and page covers a narrow key range."""
    return df.repartitionByRange(*key_cols).sortWithinPartitions(*key_cols)


def build_range_predicate(keys: DataFrame, column: str) -> Column:
    """Build a predicate of at most ``MAX_RANGES`` ranges matching every value of an integer column, including null."""
    value = col(column)
    shift = greatest(
        lit(0), ceil(log2(F.abs(value.cast("double")) + 1)) - _LEADING_BITS
    ).cast("int")
    grouped = keys.groupBy(shift, call_function("shiftright", value, shift))
    buckets = grouped.agg(
        F.min(value).alias("low"), F.max(value).alias("high")
    ).collect()
    bounds = sorted((row.low, row.high) for row in buckets if row.low is not None)
    predicate = value.isNull() if len(bounds) < len(buckets) else lit(False)
    if bounds:
        indices_by_gap = sorted(
            range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
        )
        starts = [0, *sorted(indices_by_gap[: MAX_RANGES - 1])]
        for start, end in zip(starts, [*starts[1:], len(bounds)], strict=True):
            predicate |= (value >= bounds[start][0]) & (value <= bounds[end - 1][1])
    return predicate


def build_pruning_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps a superset of the rows matching ``keys``, skipping pages by the first key column."""
    predicate = build_range_predicate(keys, keys.columns[0])
    return lambda df: prefilter_by_keys(df.where(predicate), keys)
