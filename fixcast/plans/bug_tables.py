"""Queries for the bug tables and their intermediate transformations."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from fixcast.jobs import bug_facts, build, rates
from fixcast.jobs.adhoc import run_query
from fixcast.jobs.build import BugTables
from fixcast.operators.skew import join_dimensions
from fixcast.plans.inputs import (
    select_bug_columns,
    build_warehouse,
    get_or_build_warehouse,
)
from fixcast.sources.scratch import materialize, scratch_scope
from fixcast.sources.tracker import Tracker, fingerprint
from fixcast.sources.warehouse import Warehouse

BUGS_WITH_RATES_QUERY = "SELECT * FROM bugs_with_rates"


def closed_bugs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return closed, non-duplicate bugs with their latest resolution time and resolver.

    Bugs without an opening time, a reporter or a resolver are quarantined in ``target``.
    """
    facts = bug_facts.get_resolved_reports(Tracker.in_folder(spark, data_dir))
    return _materialize_and_quarantine(facts, "closed_bugs", target).where(
        bug_facts.IS_COMPLETE
    )


def bug_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the assignment and watcher log rows for each closed bug."""
    tracker = Tracker.in_folder(spark, data_dir)
    return bug_facts.count_bug_activity(tracker).join(
        bug_facts.get_complete_closed_bugs(tracker), "bug_id", "left_semi"
    )


def creation_snapshot(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each closed bug's product and operating system as of filing time.

    Bugs with multiple filing rows, or a null value in one, are quarantined in ``target``.
    """
    tracker = Tracker.in_folder(spark, data_dir)
    facts = bug_facts.get_complete_closed_bugs(tracker).join(
        bug_facts.get_filing_snapshots(tracker), bug_facts.FILING_JOIN_KEYS
    )
    materialized = _materialize_and_quarantine(
        facts.drop("outcome", "closing"), "creation_snapshot", target
    )
    return materialized.where(bug_facts.HAS_SNAPSHOT).select("bug_id", "product", "os")


def latest_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bug's latest component and the timestamp of that change."""
    latest = bug_facts.get_latest_components(Tracker.in_folder(spark, data_dir))
    return latest.selectExpr("bug_id", "component", "moved_at AS changed_at")


def pair_collaborations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the closed bug count per assignee-reporter pair, with the pair's first bug and its component.

    Bugs whose latest component is null are quarantined in ``target``.
    """
    tracker = Tracker.in_folder(spark, data_dir)
    facts = bug_facts.get_complete_closed_bugs(tracker).join(
        bug_facts.get_latest_components(tracker), "bug_id"
    )
    materialized = _materialize_and_quarantine(
        facts.drop("outcome", "closing"), "pair_collaborations", target
    )
    return bug_facts.get_first_bug_per_pair(materialized, "bug_id", "component")


def build_bug_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and validate the bugs table and both rate tables, then return each bug with its rates."""
    return BugTables.stored(build_warehouse(spark, data_dir, target)).with_rates()


def rebuild_bug_tables_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise build recovery: stop after the bugs table, resume, rerun, and return the result."""
    tracker = Tracker.in_folder(spark, data_dir)
    source_fingerprint = fingerprint(spark, data_dir)
    target = Warehouse.open(spark).path
    build.build(
        tracker, Warehouse(spark, target), source_fingerprint, stop_after="bugs"
    )
    build.build(tracker, Warehouse(spark, target), source_fingerprint)
    build.build(tracker, Warehouse(spark, target), source_fingerprint)
    return BugTables.stored(Warehouse(spark, target)).with_rates()


def person_success_rates(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the assignee and reporter fix rate tables and return their union."""
    warehouse = Warehouse.open(spark, target)
    with scratch_scope(), warehouse.change() as change:
        build.store_rates(
            change,
            materialize(
                select_bug_columns(spark, data_dir, *bug_facts.PAIR_KEYS, "outcome"),
                "bugs",
            ),
        )
    assignees, reporters = (
        warehouse.read(table)
        .select(lit(role).alias("role"), "*")
        .withColumnRenamed(f"{role}_id", "person_id")
        for role, table in build.RATE_TABLES.items()
    )
    return assignees.union(reporters)


def all_closed_bug_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bugs table from all usable closed bugs, without deduplicating by assignee-reporter pair."""
    facts = bug_facts.build_bug_facts(Tracker.in_folder(spark, data_dir)).where(
        bug_facts.IS_PAIR_ELIGIBLE
    )
    facts = materialize(facts, "facts")
    pair_counts = facts.groupBy(*bug_facts.PAIR_KEYS).agg(count("*").alias("social"))
    usable_bugs = facts.where(bug_facts.IS_USABLE)
    dimensions = [
        rates.build_rate_dimension(rates.success_rates(usable_bugs, role), role)
        for role in rates.ROLES
    ]
    enriched = join_dimensions(
        usable_bugs, (pair_counts, bug_facts.PAIR_KEYS), *dimensions
    )
    return enriched.select(*bug_facts.BUG_COLUMNS, *rates.RATE_COLUMNS)


def query_bug_tables(
    spark: SparkSession, data_dir: str, query: str = BUGS_WITH_RATES_QUERY
) -> DataFrame:
    """Run SQL over the stored ``bugs``, ``assignees`` and ``reporters`` tables, building them first if needed."""
    return run_query(get_or_build_warehouse(spark, data_dir), query)


def _materialize_and_quarantine(
    facts: DataFrame, step: str, target: str | None
) -> DataFrame:
    """Materialize ``facts``, write constraint violations to ``quarantined_<step>``, and return all rows."""
    facts = materialize(facts, step)
    with Warehouse.open(facts.sparkSession, target).change() as change:
        change.replace(
            replace(build.QUARANTINED_BUGS, name=f"quarantined_{step}"),
            bug_facts.find_constraint_violations(facts),
        )
    return facts
