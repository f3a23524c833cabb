"""Queries for feature engineering, categorical encoding and dataset splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fixcast.functions.encoding import OS_FAMILIES, encode, first_keyword, label
from fixcast.functions.outcomes import is_open
from fixcast.jobs import bug_facts, dictionaries
from fixcast.jobs.features import FEATURES, FeatureSet, build_feature_rows
from fixcast.operators.splitting import with_exact_split, with_split
from fixcast.plans.inputs import (
    select_bug_columns,
    derive_bug_tables,
    build_feature_set,
)
from fixcast.sources.scratch import materialize
from fixcast.sources.tracker import Tracker, read_table


def bug_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bug's label and ten numeric features."""
    return build_feature_rows(derive_bug_tables(spark, data_dir))


def standardised_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the ten features to zero mean and unit population variance over all bugs."""
    return build_feature_set(spark, data_dir).standardised.select(
        "bug_id", "label", *FEATURES
    )


def train_only_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardised features with rates and scaling fitted on the training set only."""
    features = FeatureSet.fitted_on_train(derive_bug_tables(spark, data_dir))
    return features.standardised.select("bug_id", "split", "label", *FEATURES)


def bug_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each bug to the training (50%), cross-validation (25%) or test (25%) set."""
    return with_split(_load_labels(spark, data_dir))


def exact_size_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the bugs into sets of exactly 50%, 25% and 25%."""
    return with_exact_split(materialize(_load_labels(spark, data_dir), "labels"))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lookup tables that assign codes to products and components in order of first appearance."""
    return dictionaries.fit_category_codes(
        select_bug_columns(spark, data_dir, "bug_id", *dictionaries.FIELDS)
    )


def encode_with_stored_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode open bugs' current product and component with codes fitted on closed bugs; unseen values map to null."""
    tracker = Tracker.in_folder(spark, data_dir)
    open_bugs = tracker.reports.where(is_open()).select("bug_id")
    enriched = open_bugs.join(
        bug_facts.get_current_product_and_component(tracker), "bug_id", "left"
    )
    return dictionaries.with_category_codes(enriched, category_codes(spark, data_dir))


def os_family_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each operating system log entry to its OS family keyword and code."""
    os_log = read_table(spark, data_dir, "op_sys_log").select(
        "bug_id", "changed_at", "what"
    )
    matched = os_log.withColumn("keyword", first_keyword(col("what"), OS_FAMILIES))
    return matched.withColumn("code", encode(col("keyword"), OS_FAMILIES, default=0))


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_bug_columns(spark, data_dir, "bug_id", "outcome").select(
        "bug_id", label()
    )
