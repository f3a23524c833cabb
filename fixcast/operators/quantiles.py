"""Exact quantiles and box plot statistics for groups of any size.

Spark's ``percentile`` holds a group's distinct values in one task. Here values are counted first
and ranked with a running total, which distributes a large group over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, least, when

from fixcast.operators.ordered import GroupOrder, sum_before, sum_overall
from fixcast.operators.skew import fits_one_task, join_dimensions, sized

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each non-null ``value`` per group, materialized unless it fits in one task."""
    return sized(
        df.where("value IS NOT NULL").groupBy(*group_cols, "value").count(),
        fits_one_task,
    )


def exact_quantiles(
    counts: DataFrame,
    group_cols: Sequence[str],
    probabilities: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute each group's size ``n``, named quantiles and any extra aggregates from ``value_counts`` output.

    The quantile for probability p is at position p * (n - 1) of the sorted values, interpolated linearly.
    """
    order = GroupOrder.planned(counts, group_cols, ["value"])
    ranked = order.add(counts, below=sum_before("count"), size=sum_overall("count"))

    def value_at(position: Column) -> Column:
        return F.max(when(col("below") <= position, col("value").cast("double")))

    def interpolate_quantile(probability: float) -> Column:
        position = (col("size") - 1) * probability
        low = value_at(floor(position))
        high = value_at(ceil(position))
        return low + (high - low) * F.max(position % 1)

    quantiles = [
        interpolate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return ranked.groupBy(*group_cols).agg(
        F.sum("count").alias("n"), *quantiles, *extra_aggs
    )


def equal_frequency_boundaries(
    counts: DataFrame, group_cols: Sequence[str], num_bins: int
) -> DataFrame:
    """Return the distinct lower bounds (``value``) of each group's equal-frequency bins, given its ``value_counts``."""
    order = GroupOrder.planned(counts, group_cols, ["value"])
    ranked = order.add(counts, below=sum_before("count"), size=sum_overall("count"))
    bins_before, bins_after = (
        f"(({rank}) * {num_bins} + size - 1) div size"
        for rank in ("below", "below + count")
    )
    return ranked.where(f"{bins_before} < {bins_after}").select(*group_cols, "value")


def box_statistics(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the minimum, maximum, whiskers, quartiles and outlier count of ``value`` per group."""
    counts = value_counts(df, group_cols)
    inlier_value = when(col("side").isNull(), col("value"))
    grouped = _with_outlier_side(counts, counts, group_cols).groupBy(
        *group_cols, "n", *QUARTILES
    )
    return grouped.agg(
        F.min("value").alias("minimum"),
        least(F.min(inlier_value), "q1").alias("whisker_low"),
        greatest(F.max(inlier_value), "q3").alias("whisker_high"),
        F.max("value").alias("maximum"),
        F.sum(when(col("side").isNull(), 0).otherwise(col("count"))).alias("outliers"),
    ).select(
        *group_cols,
        "n",
        "minimum",
        "whisker_low",
        *QUARTILES,
        "whisker_high",
        "maximum",
        "outliers",
    )


def find_outliers(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the rows whose ``value`` is more than 1.5 IQR below Q1 or above Q3, with their ``side``."""
    return (
        _with_outlier_side(df, value_counts(df, group_cols), group_cols)
        .where("side IS NOT NULL")
        .select(*df.columns, "side")
    )


def _with_outlier_side(
    df: DataFrame, counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    side = when(value < q1 - (q3 - q1) * 1.5, "low").when(
        value > q3 + (q3 - q1) * 1.5, "high"
    )
    return join_dimensions(
        df, (exact_quantiles(counts, group_cols, QUARTILES), group_cols)
    ).withColumn("side", side)
