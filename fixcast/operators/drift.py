"""Feature drift metrics between a baseline dataset and a current one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from fixcast.operators.ordered import GroupOrder, sum_before, sum_overall
from fixcast.sources.scratch import materialize


def compute_drift(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute ``old_rows``, ``new_rows``, ``new_nulls``, ``mean_shift`` and ``distance`` for each ``feature``.

    ``distance`` is the exact two-sample Kolmogorov-Smirnov statistic. Both it and ``mean_shift`` ignore nulls, and are
    null if either input has only nulls for the feature. The result is empty if either input is empty.
    """

    def unpivot_features(df: DataFrame, is_new: bool) -> DataFrame:
        numeric = df.select(
            lit(is_new).alias("is_new"), *[col(name).cast("double") for name in columns]
        )
        return numeric.unpivot("is_new", list(columns), "feature", "value")

    by_value = (
        unpivot_features(baseline, False)
        .union(unpivot_features(current, True))
        .groupBy("feature", "value")
    )
    counts = materialize(
        by_value.agg(
            expr("count_if(NOT is_new) AS old"), expr("count_if(is_new) AS new")
        ),
        "values",
    )
    non_null_counts = counts.where("value IS NOT NULL")
    cumulative_counts = GroupOrder.planned(non_null_counts, ["feature"], ["value"]).add(
        non_null_counts,
        old_below=sum_before("old"),
        new_below=sum_before("new"),
        olds=sum_overall("old"),
        news=sum_overall("new"),
    )
    metrics = cumulative_counts.groupBy("feature").agg(
        expr(
            "try_divide(sum(value * new), sum(new)) - try_divide(sum(value * old), sum(old)) AS mean_shift"
        ),
        expr(
            "max(abs(try_divide(new_below + new, news) - try_divide(old_below + old, olds))) AS distance"
        ),
    )
    row_counts = counts.groupBy("feature").agg(
        expr("sum(old) AS old_rows"),
        expr("sum(new) AS new_rows"),
        expr("sum(if(value IS NULL, new, 0)) AS new_nulls"),
    )
    return row_counts.where("old_rows > 0 AND new_rows > 0").join(
        metrics, "feature", "left"
    )
