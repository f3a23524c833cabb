"""Aggregate reports and change logs into one row per bug.

Every log is aggregated before it is joined, so each join sees at most one row per key regardless
of history length. Logs aggregated by the same key share one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fixcast.functions.outcomes import is_closed_non_duplicate
from fixcast.operators.changelog import get_latest_change, get_latest_value
from fixcast.sources.tracker import Tracker

INPUT_LOGS = (
    "resolution_log",
    "assigned_to_log",
    "cc_log",
    "product_log",
    "op_sys_log",
    "component_log",
)
PAIR_KEYS = ["assignee_id", "reporter_id"]
FILING_JOIN_KEYS = ["bug_id", "reporter_id", "opening"]
REQUIRED_COLUMNS = ["opening", "reporter_id", "assignee_id"]
CLOSED_COLUMNS = [
    "bug_id",
    "outcome",
    "opening",
    "closing",
    "reporter_id",
    "assignee_id",
]
BUG_COLUMNS = [
    *CLOSED_COLUMNS,
    "assignments",
    "cc",
    "product",
    "os",
    "component",
    "social",
]

# SQL predicates on the output of ``build_bug_facts``.
IS_COMPLETE = (
    "(opening IS NOT NULL AND reporter_id IS NOT NULL AND assignee_id IS NOT NULL)"
)
HAS_ACTIVITY = "(assignments IS NOT NULL)"
HAS_SNAPSHOT = (
    "(product IS NOT NULL AND os IS NOT NULL AND product_rows = 1 AND os_rows = 1)"
)
HAS_DUPLICATE_FILING = "(product_rows > 1 OR os_rows > 1)"
IS_PAIR_ELIGIBLE = f"({IS_COMPLETE} AND component IS NOT NULL)"
IS_USABLE = f"({IS_PAIR_ELIGIBLE} AND {HAS_ACTIVITY} AND {HAS_SNAPSHOT})"


def get_closed_reports(tracker: Tracker) -> DataFrame:
    """Return closed, non-duplicate reports with their resolution as ``outcome``."""
    reports_df = tracker.reports.where(is_closed_non_duplicate())
    return reports_df.selectExpr(
        "bug_id", "current_resolution AS outcome", "opening", "reporter AS reporter_id"
    )


def get_latest_resolutions(tracker: Tracker) -> DataFrame:
    """Return the time and author of each bug's latest resolution. The author is treated as the assignee."""
    return get_latest_change(tracker.table("resolution_log"), "who").toDF(
        "bug_id", "closing", "assignee_id"
    )


def get_resolved_reports(tracker: Tracker) -> DataFrame:
    """Join closed reports to their latest resolutions. ``REQUIRED_COLUMNS`` may still contain nulls."""
    return (
        get_closed_reports(tracker)
        .join(get_latest_resolutions(tracker), "bug_id")
        .selectExpr(*CLOSED_COLUMNS)
    )


def get_complete_closed_bugs(tracker: Tracker) -> DataFrame:
    """Return resolved reports with no nulls in ``REQUIRED_COLUMNS``."""
    return get_resolved_reports(tracker).where(IS_COMPLETE)


def count_bug_activity(tracker: Tracker) -> DataFrame:
    """Count ``assignments`` and watchers (``cc``, excluding the filing row) for each bug present in both logs."""
    assignments_df = tracker.table("assigned_to_log").selectExpr(
        "bug_id", "1 AS assigned", "NULL AS watched"
    )
    watchers_df = tracker.table("cc_log").selectExpr(
        "bug_id", "NULL AS assigned", "int(what IS NOT NULL) AS watched"
    )
    return (
        assignments_df.union(watchers_df)
        .groupBy("bug_id")
        .agg(expr("sum(assigned) AS assignments"), expr("sum(watched) - 1 AS cc"))
        .where("assignments IS NOT NULL AND cc IS NOT NULL")
    )


def get_filing_snapshots(tracker: Tracker) -> DataFrame:
    """Aggregate product and OS log entries by bug, account and second, keeping groups that have both.

    Joining on ``FILING_JOIN_KEYS`` gives each bug's state at filing time. ``product`` and ``os`` hold the
    maximum value, each with a minimum (``_least``), row count (``_rows``) and null count (``_nulls``).
    """
    logs_df = tracker.logs(["product_log", "op_sys_log"]).selectExpr(
        "bug_id",
        "who AS reporter_id",
        "changed_at AS opening",
        "what",
        "log_name = 'product_log' AS is_product",
    )
    aggregations = [
        expr(agg_expr)
        for field, predicate in (("product", "is_product"), ("os", "NOT is_product"))
        for agg_expr in (
            f"max(if({predicate}, what, NULL)) AS {field}",
            f"min(if({predicate}, what, NULL)) AS {field}_least",
            f"count_if({predicate}) AS {field}_rows",
            f"count_if({predicate} AND what IS NULL) AS {field}_nulls",
        )
    ]
    return (
        logs_df.groupBy(*FILING_JOIN_KEYS)
        .agg(*aggregations)
        .where("product_rows > 0 AND os_rows > 0")
    )


def get_latest_components(tracker: Tracker) -> DataFrame:
    """Return each bug's latest ``component`` and the time of that change (``moved_at``)."""
    return get_latest_change(tracker.table("component_log"), "what").toDF(
        "bug_id", "moved_at", "component"
    )


def get_current_product_and_component(tracker: Tracker) -> DataFrame:
    """Return the current ``product`` and ``component`` for each bug present in either log."""
    product_df, component_df = (
        get_latest_value(tracker.table(f"{name}_log"), name)
        for name in ("product", "component")
    )
    return product_df.join(component_df, "bug_id", "full")


def build_bug_facts(tracker: Tracker) -> DataFrame:
    """Left-join resolved reports to their filing snapshots, latest components and activity counts."""
    return (
        get_closed_reports(tracker)
        .join(
            get_filing_snapshots(tracker).drop("product_least", "os_least"),
            FILING_JOIN_KEYS,
            "left",
        )
        .join(get_latest_resolutions(tracker), "bug_id")
        .join(get_latest_components(tracker), "bug_id", "left")
        .join(count_bug_activity(tracker), "bug_id", "left")
    )


def get_first_bug_per_pair(facts_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the lowest-id bug per assignee-reporter pair, with the pair's bug count as ``social``."""
    first_bug = expr(f"min_by(struct({', '.join(columns)}), bug_id) AS first")
    pairs_df = (
        facts_df.where(IS_PAIR_ELIGIBLE)
        .groupBy(*PAIR_KEYS)
        .agg(first_bug, expr("count(*) AS social"))
    )
    return pairs_df.selectExpr(*PAIR_KEYS, "first.*", "social")


def build_bug_rows(
    facts_df: DataFrame, columns: Sequence[str] = BUG_COLUMNS
) -> DataFrame:
    """Build the bugs table from each pair's first bug, provided it has activity counts and a filing snapshot.

    Catalyst cannot prune columns inside the ``min_by`` struct, so request only those needed.
    """
    struct_fields = [name for name in columns if name not in (*PAIR_KEYS, "social")]
    return (
        get_first_bug_per_pair(facts_df, *struct_fields, f"{IS_USABLE} AS usable")
        .where("usable")
        .selectExpr(*columns)
    )


def find_constraint_violations(facts_df: DataFrame) -> DataFrame:
    """Return one row per violation, with its ``bug_id``, ``column_name`` and ``rule`` (``not_null`` or ``unique``).

    ``facts_df`` is the output of ``get_resolved_reports`` joined to any other inputs of ``build_bug_facts``.
    Only rules for the columns present are checked. Missing history alone is not a violation.
    """
    predicates = {(name, "not_null"): f"{name} IS NULL" for name in REQUIRED_COLUMNS}
    if "product" in facts_df.columns:
        predicates["product", "not_null"] = f"{IS_COMPLETE} AND product_nulls > 0"
        predicates["os", "not_null"] = f"{IS_COMPLETE} AND os_nulls > 0"
        predicates["bug_id", "unique"] = f"{IS_COMPLETE} AND {HAS_DUPLICATE_FILING}"
    if "component" in facts_df.columns:
        predicates["component", "not_null"] = (
            f"{IS_COMPLETE} AND moved_at IS NOT NULL AND component IS NULL"
        )
    checks = ", ".join(
        f"'{column}', '{rule}', {predicate}"
        for (column, rule), predicate in predicates.items()
    )
    invalid_df = facts_df.where(" OR ".join(predicates.values()))
    results_df = invalid_df.selectExpr(
        "bug_id",
        f"stack({len(predicates)}, {checks}) AS (column_name, rule, is_broken)",
    )
    return results_df.where("is_broken").drop("is_broken")
