"""Exploratory feature statistics for box plots and a correlation matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround, count, percentile_approx, posexplode

from fixcast.jobs.features import FEATURES
from fixcast.operators import quantiles, scaling

SUMMARY_COLUMNS = ["label", *FEATURES]


def box_statistics(features: DataFrame) -> DataFrame:
    """Compute the exact quartiles, whiskers and outlier count of each column."""
    return quantiles.box_statistics(_unpivot_features(features), ["feature"])


def outliers(features: DataFrame) -> DataFrame:
    """Return one row per bug and column whose value lies outside the whiskers."""
    return quantiles.find_outliers(_unpivot_features(features), ["feature"])


def approximate_quartiles(features: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Estimate each column's quartiles with mergeable sketches, in one scan and without shuffling raw values."""
    sketch = percentile_approx(
        "value", list(quantiles.QUARTILES.values()), round(1 / rank_error)
    )
    stats = (
        _unpivot_features(features)
        .groupBy("feature")
        .agg(count("*").alias("n"), sketch.alias("quartiles"))
    )
    exploded = stats.select(
        "feature", "n", posexplode("quartiles").alias("index", "value")
    )
    return exploded.selectExpr("feature", "index + 1 AS quartile", "n", "value")


def correlations(features: DataFrame) -> DataFrame:
    """Compute Pearson's ``r`` for every column pair, plus ``r_rounded`` (two decimals, half-even rounding)."""
    return scaling.correlations(features, SUMMARY_COLUMNS).withColumn(
        "r_rounded", bround("r", 2)
    )


def _unpivot_features(features: DataFrame) -> DataFrame:
    return features.unpivot("bug_id", SUMMARY_COLUMNS, "feature", "value")
