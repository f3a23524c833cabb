"""Exploratory statistics for features and fix rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from fixcast.functions.outcomes import is_fixed
from fixcast.jobs import bug_facts, exploration
from fixcast.operators.quantiles import exact_quantiles
from fixcast.plans.features import bug_features
from fixcast.sources.scratch import materialize
from fixcast.sources.tracker import Tracker


def feature_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for the ten features and the label."""
    return exploration.box_statistics(_materialize_features(spark, data_dir))


def feature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bugs that are box plot outliers for each feature."""
    return exploration.outliers(_materialize_features(spark, data_dir))


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per feature, for use when exact ranking is too expensive."""
    return exploration.approximate_quartiles(bug_features(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the ten features and the label."""
    return exploration.correlations(_materialize_features(spark, data_dir))


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten features by absolute correlation with the label."""
    correlations = feature_correlations(spark, data_dir).where(
        "feature_a = 'label' AND feature_b != 'label'"
    )
    rank_expr = "row_number() OVER (PARTITION BY feature_a ORDER BY abs(r) DESC, feature_b) AS place"
    return correlations.selectExpr("feature_b AS feature", "r", rank_expr)


def fix_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fix rate and median time to close of all usable bugs per component, per product and overall."""
    facts = bug_facts.build_bug_facts(Tracker.in_folder(spark, data_dir))
    usable_bugs = facts.where(bug_facts.IS_USABLE)
    group_keys = ["level", "product", "component"]
    stacked = usable_bugs.selectExpr(
        "stack(3, 'component', product, component, 'product', product, '', 'all', '', '') "
        "AS (level, product, component)",
        "closing - opening AS value",
        "outcome",
    )
    counts = stacked.groupBy(*group_keys, "value").agg(
        count("*").alias("count"), count_if(is_fixed()).alias("fixed")
    )
    fixed_count = F.sum("fixed").alias("fixed_bugs")
    group_stats = exact_quantiles(
        materialize(counts, "open-times"),
        group_keys,
        {"median_open_time": 0.5},
        fixed_count,
    )
    return group_stats.selectExpr(
        *group_keys,
        "n AS bugs",
        "fixed_bugs",
        "fixed_bugs / n AS fix_rate",
        "median_open_time",
    )


def _materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(bug_features(spark, data_dir), "features")
