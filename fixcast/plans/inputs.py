"""Shared input loaders for the named queries.

``data_dir`` is a directory of tracker tables. Read-only queries also accept a warehouse path,
in which case they use its stored bug tables without rereading the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fixcast.jobs.bug_facts import build_bug_facts, build_bug_rows
from fixcast.jobs.build import BugTables, build
from fixcast.jobs.features import FeatureSet
from fixcast.sources.tracker import Tracker, fingerprint
from fixcast.sources.warehouse import Warehouse


def select_bug_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Select ``columns`` from the bugs table lazily, without materializing it."""
    if warehouse := Warehouse.find(spark, data_dir):
        return BugTables.stored(warehouse).bugs.select(*columns)
    return build_bug_rows(build_bug_facts(Tracker.in_folder(spark, data_dir)), columns)


def derive_bug_tables(spark: SparkSession, data_dir: str) -> BugTables:
    """Return the bugs table, materialized for reuse, and the success rates computed from it."""
    if warehouse := Warehouse.find(spark, data_dir):
        return BugTables.stored(warehouse)
    return BugTables.derived(Tracker.in_folder(spark, data_dir))


def build_feature_set(spark: SparkSession, data_dir: str) -> FeatureSet:
    """Build the feature set in scratch storage, with rates and scaling fitted on all bugs."""
    return FeatureSet.fitted_on_all(derive_bug_tables(spark, data_dir))


def build_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> Warehouse:
    """Build and return the warehouse at ``target`` from the tables in ``data_dir``."""
    warehouse = Warehouse.open(spark, target)
    build(Tracker.in_folder(spark, data_dir), warehouse, fingerprint(spark, data_dir))
    return warehouse


def get_or_build_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Open ``data_dir`` if it is a warehouse; otherwise build a temporary warehouse from it."""
    return Warehouse.find(spark, data_dir) or build_warehouse(spark, data_dir)
