"""Data quality checks and profiling for the bug tracker tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from fixcast.functions.outcomes import is_closed_non_duplicate, is_fixed, is_open
from fixcast.jobs import bug_facts
from fixcast.jobs.build import QUARANTINED_BUGS, BugTables
from fixcast.operators.changelog import drop_null_timestamps
from fixcast.operators.constraints import audit_constraints, find_orphan_keys
from fixcast.operators.profile import profile_tables
from fixcast.operators.skew import join_dimensions
from fixcast.plans.inputs import get_or_build_warehouse
from fixcast.session import create_local_df
from fixcast.sources.scratch import materialize
from fixcast.sources.tracker import LOGS, Tracker

# Reasons a report is excluded from the bugs table, in filter order, followed by "kept".
ATTRITION_CATEGORIES = [
    "open",
    "duplicate",
    "incomplete",
    "no_activity",
    "no_snapshot",
    "no_component",
    "same_pair",
    "kept",
]


def creation_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed bugs whose duplicate filing rows would cause join fan-out, flagging conflicting values."""
    tracker = Tracker.in_folder(spark, data_dir)
    duplicates = bug_facts.get_filing_snapshots(tracker).where(
        bug_facts.HAS_DUPLICATE_FILING
    )
    conflicts = [
        f"({name} IS NOT NULL AND ({name}_nulls > 0 OR {name} != {name}_least))"
        for name in ("product", "os")
    ]
    return duplicates.join(
        bug_facts.get_complete_closed_bugs(tracker), bug_facts.FILING_JOIN_KEYS
    ).selectExpr(
        "bug_id",
        "product_rows",
        "os_rows",
        "product_rows * os_rows AS key_rows",
        f"{' OR '.join(conflicts)} AS conflicting",
    )


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bug and column that would violate a NOT NULL constraint of the bug tables."""
    tracker = Tracker.in_folder(spark, data_dir)
    facts = (
        bug_facts.get_resolved_reports(tracker)
        .join(bug_facts.get_latest_components(tracker), "bug_id", "left")
        .join(
            bug_facts.get_filing_snapshots(tracker), bug_facts.FILING_JOIN_KEYS, "left"
        )
    )
    return (
        bug_facts.find_constraint_violations(facts)
        .where("rule = 'not_null'")
        .drop("rule")
    )


def quarantined_bugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bugs quarantined by the build, with the column and rule of each violation."""
    return get_or_build_warehouse(spark, data_dir).read(QUARANTINED_BUGS)


def bug_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, duplicate keys, rows with nulls and missing keys in each stored bug table."""
    return audit_constraints(
        BugTables.stored(get_or_build_warehouse(spark, data_dir)).constraints()
    )


def accounts_without_rates(tables: BugTables) -> DataFrame:
    """Return accounts that are referenced by bugs but missing from the rate table for their role."""
    assignees, reporters = (
        find_orphan_keys(tables.bugs, rates, f"{role}_id", "bug_id").selectExpr(
            f"'{role}' AS role",
            f"{role}_id AS person_id",
            "children AS bugs",
            "first_child AS first_bug_id",
        )
        for role, rates in (
            ("assignee", tables.assignees),
            ("reporter", tables.reporters),
        )
    )
    return assignees.union(reporters)


def orphan_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range, per log, of each bug that has log rows but no report."""
    tracker = Tracker.in_folder(spark, data_dir)
    grouped_logs = tracker.logs().groupBy("log_name", "bug_id")
    log_stats = grouped_logs.agg(
        count("*").alias("row_count"),
        F.min("changed_at").alias("first_at"),
        F.max("changed_at").alias("last_at"),
    )
    return log_stats.join(tracker.reports, "bug_id", "left_anti").select(
        log_stats.columns
    )


def bug_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports dropped at each step of building the bugs table, with the share of fixed bugs.

    Sums +1/-1 deltas to avoid joining reports back to their pairs. All closed non-duplicate reports start as
    incomplete; complete bugs then move to a later step, and each pair's first bug moves from there to "kept".
    """
    tracker = Tracker.in_folder(spark, data_dir)
    step_numbers = {
        category: number
        for number, category in enumerate(ATTRITION_CATEGORIES, start=1)
    }
    initial_step = (
        when(is_open(), step_numbers["open"])
        .when(is_closed_non_duplicate(), step_numbers["incomplete"])
        .otherwise(step_numbers["duplicate"])
    )
    closed_step = (
        when(~expr(bug_facts.HAS_ACTIVITY), step_numbers["no_activity"])
        .when(~expr(bug_facts.HAS_SNAPSHOT), step_numbers["no_snapshot"])
        .when(~expr(bug_facts.IS_PAIR_ELIGIBLE), step_numbers["no_component"])
        .otherwise(step_numbers["same_pair"])
    )
    facts = bug_facts.build_bug_facts(tracker).where(bug_facts.IS_COMPLETE)
    closed_bugs = facts.select(
        "bug_id",
        *bug_facts.REQUIRED_COLUMNS,
        "component",
        closed_step.alias("step"),
        is_fixed().alias("fixed"),
    )
    closed_bugs = materialize(closed_bugs, "fates")
    retained_bugs = bug_facts.get_first_bug_per_pair(
        closed_bugs, "step", "fixed"
    ).where(col("step") == step_numbers["same_pair"])

    deltas = [
        create_local_df(
            spark,
            [(number, 0, False) for number in step_numbers.values()],
            "step int, bugs bigint, fixed boolean",
        ),
        tracker.reports.select(initial_step, lit(1), is_fixed("current_resolution")),
        closed_bugs.selectExpr(
            f"stack(2, {step_numbers['incomplete']}, -1, step, 1)", "fixed"
        ),
        retained_bugs.selectExpr(
            f"stack(2, step, -1, {step_numbers['kept']}, 1)", "fixed"
        ),
    ]
    deltas_by_step = reduce(DataFrame.union, deltas).groupBy("step")
    totals = deltas_by_step.agg(
        F.sum("bugs").alias("bugs"), expr("sum(if(fixed, bugs, 0)) AS fixed_bugs")
    )
    category = element_at(lit(ATTRITION_CATEGORIES), col("step")).alias("fate")
    fixed_share = try_divide("fixed_bugs", "bugs").alias("fixed_share")
    return totals.select("step", category, "bugs", "fixed_bugs", fixed_share)


def report_log_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports whose status or resolution matches none of the latest rows in that field's log."""
    tracker = Tracker.in_folder(spark, data_dir)

    def find_mismatches(field: str) -> DataFrame:
        reports = tracker.reports.selectExpr(
            "bug_id", f"current_{field} AS report_value"
        )
        changes = join_dimensions(
            drop_null_timestamps(tracker.table(f"{field}_log")).drop("who"),
            (reports, "bug_id"),
        )
        latest_changes = changes.groupBy("bug_id").agg(
            F.max(struct("changed_at", "what")).alias("latest"),
            expr("max(changed_at) FILTER (WHERE what <=> report_value)").alias(
                "agreed_at"
            ),
        )
        joined = reports.join(latest_changes, "bug_id", "left")
        return joined.where(
            "agreed_at IS NULL OR agreed_at < latest.changed_at"
        ).selectExpr(
            "bug_id",
            f"'{field}' AS field",
            "if(latest IS NULL, 'no_history', 'differs') AS kind",
            "report_value",
            "latest.what AS logged_value",
            "latest.changed_at AS logged_at",
        )

    return find_mismatches("status").union(find_mismatches("resolution"))


def overturned_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label stability: the distribution of final outcomes per first resolution, and the mean delay to closing."""
    tracker = Tracker.in_folder(spark, data_dir)
    resolutions = drop_null_timestamps(tracker.table("resolution_log")).where(
        "what != ''"
    )
    first_resolutions = resolutions.groupBy("bug_id").agg(
        expr("min(struct(changed_at, what)) AS first")
    )
    return (
        bug_facts.get_complete_closed_bugs(tracker)
        .join(first_resolutions, "bug_id")
        .groupBy(expr("first.what AS first_resolution"), "outcome")
        .agg(
            expr("count(*) AS bugs"),
            expr("avg(closing - first.changed_at) AS mean_delay"),
        )
        .withColumn(
            "share", expr("bugs / sum(bugs) OVER (PARTITION BY first_resolution)")
        )
    )


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every report and log column for duplicates, nulls, empty strings, distinct values and lengths."""
    tracker = Tracker.in_folder(spark, data_dir)
    return profile_tables(
        {name: tracker.table(name) for name in ("bug_reports", *LOGS)}
    )


def field_change_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes to closed bugs by field and author role. Values set by the assignee risk target leakage."""
    tracker = Tracker.in_folder(spark, data_dir)
    bugs = bug_facts.get_complete_closed_bugs(tracker).select(
        "bug_id", *bug_facts.REQUIRED_COLUMNS
    )
    changed_by = col("who")
    author_role = (
        when(changed_by.isNull(), "unknown")
        .when(
            (changed_by == col("reporter_id")) & (col("changed_at") == col("opening")),
            "filing",
        )
        .when(changed_by == col("assignee_id"), "assignee")
        .when(changed_by == col("reporter_id"), "reporter")
        .otherwise("other")
    )
    changes = join_dimensions(tracker.logs().drop("what"), (bugs, "bug_id"))
    counts_per_bug = changes.groupBy(
        "log_name", author_role.alias("author"), "bug_id"
    ).count()
    totals = counts_per_bug.groupBy("log_name", "author").agg(
        F.sum("count").alias("changes"), count("*").alias("bugs")
    )
    return totals.withColumn(
        "share", col("changes") / F.sum("changes").over(Window.partitionBy("log_name"))
    )
