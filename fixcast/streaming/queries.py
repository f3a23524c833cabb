"""Named queries that replay the tracker's stored tables through a streaming job and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from fixcast.sources.tracker import Tracker
from fixcast.sources.warehouse import Warehouse
from fixcast.streaming import jobs, triage
from fixcast.streaming.landing import replay


def stream_latest_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bug's latest resolution, resolver and closing time, computed from its change stream."""
    warehouse = replay(
        data_dir, ["resolution_log"], jobs.latest_resolution, Warehouse.open(spark)
    )
    return warehouse.read(jobs.LATEST_RESOLUTIONS)


def stream_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bug's assignment and watcher counts, computed from two change streams."""
    warehouse = replay(
        data_dir,
        ["assigned_to_log", "cc_log"],
        jobs.activity_counts,
        Warehouse.open(spark),
    )
    return warehouse.read(jobs.ACTIVITY_COUNTS)


def stream_creation_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bug's product and OS at filing time by joining three streams."""
    table_names = ["bug_reports", "product_log", "op_sys_log"]
    return replay(
        data_dir, table_names, jobs.creation_match, Warehouse.open(spark)
    ).read(jobs.CREATION_MATCHES)


def stream_triage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each open bug's fix probability, scored with a saved model as its report arrives."""
    warehouse = Warehouse.open(spark)
    triage.fit_and_save_model(Tracker.in_folder(spark, data_dir), warehouse)
    return replay(data_dir, ["bug_reports"], triage.triage_scores, warehouse).read(
        triage.SCORES
    )


def stream_weekly_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly change counts per resolution from a stream with late and duplicate rows."""
    warehouse = replay(
        data_dir, ["resolution_log"], jobs.weekly_resolutions, Warehouse.open(spark)
    )
    return warehouse.read(jobs.WEEKLY_RESOLUTIONS)
