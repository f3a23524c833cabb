"""Point-in-time and change history queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    sequence,
    trim,
    unix_date,
)

from fixcast.functions import dates
from fixcast.functions.text import ascii_lower
from fixcast.jobs import bug_facts
from fixcast.jobs.track_record import with_history_features
from fixcast.operators.changelog import (
    drop_null_timestamps,
    build_value_intervals,
    get_values_as_of,
)
from fixcast.operators.skew import join_dimensions
from fixcast.sources.tracker import SINGLE_VALUE_LOGS, Tracker, read_table

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def past_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each closed bug, summarise the bugs its assignee-reporter pair had closed as of filing time."""
    return with_history_features(
        bug_facts.get_complete_closed_bugs(Tracker.in_folder(spark, data_dir)), ["pair"]
    ).selectExpr(
        "bug_id",
        *bug_facts.PAIR_KEYS,
        "pair_bugs AS past_social",
        "pair_fixed AS past_fixed",
        "pair_last_closing AS last_closing",
    )


def past_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each closed bug's assignee and reporter success rates as of filing time."""
    return with_history_features(
        bug_facts.get_complete_closed_bugs(Tracker.in_folder(spark, data_dir)),
        ["assignee", "reporter"],
    ).selectExpr(
        "bug_id",
        "assignee_bugs",
        "try_divide(assignee_fixed, assignee_bugs) AS assignee_rate",
        "reporter_bugs",
        "try_divide(reporter_fixed, reporter_bugs) AS reporter_rate",
    )


def distinct_people_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each bug's distinct assignees, watchers and addresses in both roles, ignoring ASCII case."""
    logs = Tracker.in_folder(spark, data_dir).logs(["assigned_to_log", "cc_log"])
    exploded = logs.selectExpr(
        "bug_id", "log_name", "explode_outer(split(what, ',')) AS piece"
    )
    addresses = exploded.withColumn("address", trim(ascii_lower(col("piece"))))
    roles = addresses.groupBy("bug_id", "address").agg(
        expr("bool_or(address != '' AND log_name = 'assigned_to_log') AS assigned"),
        expr("bool_or(address != '' AND log_name = 'cc_log') AS watching"),
    )
    return roles.groupBy("bug_id").agg(
        count_if("assigned").alias("assignees"),
        count_if("watching").alias("watchers"),
        expr("count_if(assigned AND watching) AS watching_assignees"),
    )


def approx_distinct_watchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each component's distinct watcher count, per year and overall.

    The yearly HyperLogLog sketches are merged for the overall count, so the log is scanned only once.
    """
    tracker = Tracker.in_folder(spark, data_dir)
    components = (
        bug_facts.get_latest_components(tracker)
        .where("component IS NOT NULL")
        .drop("moved_at")
    )
    entries = join_dimensions(
        drop_null_timestamps(tracker.table("cc_log")).where("what != ''").drop("who"),
        (components, "bug_id"),
    )
    yearly_sketches = entries.groupBy(
        "component", dates.utc_year(col("changed_at")).alias("year")
    ).agg(
        count("*").alias("entries"),
        hll_sketch_agg("what", _SKETCH_BITS).alias("sketch"),
    )
    period_sketches = yearly_sketches.withColumn(
        "period", expr("explode(array(string(year), 'all'))")
    )
    return period_sketches.groupBy("component", "period").agg(
        F.sum("entries").alias("entries"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("watchers"),
    )


def bug_state_after_one_week(
    spark: SparkSession, data_dir: str, age: int = dates.WEEK
) -> DataFrame:
    """Return a snapshot of each bug's fields ``age`` seconds after it was filed."""
    tracker = Tracker.in_folder(spark, data_dir)
    reports = tracker.reports.where("opening IS NOT NULL")
    snapshot_times = reports.select("bug_id", (col("opening") + age).alias("as_of"))
    log_by_field = {
        log_name.removesuffix("_log"): log_name for log_name in SINGLE_VALUE_LOGS
    }
    return snapshot_times.join(
        get_values_as_of(tracker.logs(SINGLE_VALUE_LOGS), snapshot_times, log_by_field),
        "bug_id",
        "left",
    )


def field_value_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the change logs to validity intervals for point-in-time field lookups."""
    logs = Tracker.in_folder(spark, data_dir).logs(SINGLE_VALUE_LOGS)
    intervals = build_value_intervals(logs, ["bug_id", "log_name"])
    return intervals.selectExpr(
        "log_name", "bug_id", "interval_no", "value", "valid_from", "valid_to"
    )


def monthly_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bug count and mean time in status for each status at the start of every month.

    Intervals covering the same month range are pre-aggregated before being exploded into one row per month.
    """
    status_log = read_table(spark, data_dir, "status_log")
    max_log_month = status_log.agg(dates.month_number(F.max("changed_at"))).scalar()
    first_month = dates.month_number(col("valid_from") - 1) + 1
    last_month = coalesce(dates.month_number(col("valid_to") - 1), max_log_month)
    intervals = build_value_intervals(status_log).where("value IS NOT NULL")
    month_ranges = (
        intervals.select(
            col("value").alias("status"),
            first_month.alias("first"),
            last_month.alias("last"),
            "valid_from",
        )
        .groupBy("status", "first", "last")
        .agg(
            count("*").alias("bugs"),
            F.sum(col("valid_from").cast("decimal(20,0)")).alias("starts"),
        )
        .where("first <= last")
    )
    exploded = month_ranges.withColumn("month", explode(sequence("first", "last")))
    monthly_rows = exploded.withColumn("month_start", dates.month_start(col("month")))
    total_age = unix_date("month_start").cast("decimal(10,0)") * dates.DAY * col(
        "bugs"
    ) - col("starts")
    return monthly_rows.groupBy("month_start", "status").agg(
        F.sum("bugs").alias("bugs"),
        (F.sum(total_age).cast("double") / F.sum("bugs")).alias("mean_age"),
    )
