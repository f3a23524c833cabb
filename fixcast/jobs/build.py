"""Build the bugs, assignees and reporters tables used by all downstream analysis."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fixcast.errors import MissingTableError
from fixcast.jobs import bug_facts, rates
from fixcast.operators.constraints import KeyedTable, enforce_constraints
from fixcast.operators.pruning import cluster_by_key
from fixcast.sources.scratch import materialize, scratch_scope
from fixcast.sources.tracker import Tracker
from fixcast.sources.warehouse import Transaction, Table, Warehouse

_log = logging.getLogger(__name__)

BUGS = Table(
    "bugs",
    "bug_id bigint, outcome string, opening bigint, closing bigint, reporter_id bigint, assignee_id bigint, "
    "assignments bigint, cc bigint, product string, os string, component string, social bigint",
    ("bug_id",),
)
ASSIGNEES = rates.rate_table("assignees", "assignee")
REPORTERS = rates.rate_table("reporters", "reporter")
RATE_TABLES = {"assignee": ASSIGNEES, "reporter": REPORTERS}
QUARANTINED_BUGS = Table(
    "quarantined_bugs",
    "bug_id bigint, column_name string, rule string",
    ("bug_id", "column_name"),
)
# Change log aggregates for each closed bug. Persisted only when the tables will be refreshed later.
BUG_FACTS = Table(
    "bug_facts",
    "bug_id bigint, outcome string, opening bigint, closing bigint, reporter_id bigint, assignee_id bigint, "
    "assignments bigint, cc bigint, product string, product_rows bigint, product_nulls bigint, "
    "os string, os_rows bigint, os_nulls bigint, component string, moved_at bigint",
    ("bug_id",),
)

STAGES = ("bugs", "rates", "checks")


@dataclass(frozen=True)
class BugTables:
    """The bugs table (one row per bug) and the assignee and reporter success rate tables."""

    bugs: DataFrame
    assignees: DataFrame
    reporters: DataFrame

    @classmethod
    def stored(cls, warehouse: Warehouse) -> BugTables:
        """Read the tables from the warehouse. Raises unless the latest build completed, to prevent partial reads."""
        if get_completed_stage_source(warehouse) is None:
            raise MissingTableError(
                f"There is no finished build of the bug tables in {warehouse.path}."
            )
        return _read_bug_tables(warehouse)

    @classmethod
    def derived(cls, tracker: Tracker) -> BugTables:
        """Compute the tables directly from the tracker, for one-off analysis without a warehouse."""
        bugs_df = materialize(
            bug_facts.build_bug_rows(bug_facts.build_bug_facts(tracker)), "bugs"
        )
        return cls(
            bugs_df,
            rates.success_rates(bugs_df, "assignee"),
            rates.success_rates(bugs_df, "reporter"),
        )

    def with_rates(self) -> DataFrame:
        """Join each bug to its assignee and reporter success rates."""
        return rates.with_rates(self.bugs, self.assignees, self.reporters)

    def constraints(self) -> list[KeyedTable]:
        """Return the table constraints: unique keys, no nulls, and foreign keys from bugs to the rate tables."""
        return [
            KeyedTable(BUGS.name, self.bugs, "bug_id"),
            KeyedTable(
                ASSIGNEES.name, self.assignees, "assignee_id", children=self.bugs
            ),
            KeyedTable(
                REPORTERS.name, self.reporters, "reporter_id", children=self.bugs
            ),
        ]


def get_completed_stage_source(
    warehouse: Warehouse, stage: str = STAGES[-1]
) -> str | int | None:
    """Return the source version of the warehouse's build, or None if no build has completed ``stage``."""
    progress = warehouse.mark("build", {})
    return progress["source"] if stage in progress.get("done", []) else None


def mark_stage_complete(
    txn: Transaction, source_version: str | int, stage: str
) -> None:
    """Record all stages up to and including ``stage`` as complete for ``source_version``."""
    txn.mark(
        "build",
        {"source": source_version, "done": list(STAGES[: STAGES.index(stage) + 1])},
    )


def build(
    tracker: Tracker,
    warehouse: Warehouse,
    source_version: str | int,
    stop_after: str = STAGES[-1],
    keep_facts: bool = False,
) -> list[str]:
    """Run the pending ``STAGES`` up to and including ``stop_after``, and return their names.

    Each stage commits its tables and completion marker in one transaction, so an interrupted build
    resumes where it stopped and rerunning a completed build is a no-op. ``source_version`` identifies
    the state of the input (see ``tracker.fingerprint``); a different value triggers a full rebuild.
    """
    progress = warehouse.mark("build", {})
    num_completed = (
        len(progress["done"]) if progress.get("source") == source_version else 0
    )
    pending_stages = STAGES[num_completed : STAGES.index(stop_after) + 1]
    for stage in pending_stages:
        _log.info("Running the %s stage of the build in %s", stage, warehouse.path)
        with scratch_scope(), warehouse.change() as txn:
            txn.create(BUGS, ASSIGNEES, REPORTERS, QUARANTINED_BUGS)
            if stage == "bugs":
                _store_bugs(
                    txn,
                    materialize(bug_facts.build_bug_facts(tracker), "facts"),
                    keep_facts,
                )
            elif stage == "rates":
                store_rates(txn, warehouse.read(BUGS))
            else:
                enforce_constraints(_read_bug_tables(warehouse).constraints())
            mark_stage_complete(txn, source_version, stage)
    return list(pending_stages)


def store_rates(txn: Transaction, bugs_df: DataFrame) -> None:
    """Overwrite both rate tables with success rates computed from ``bugs_df``."""
    for role, table in RATE_TABLES.items():
        txn.replace(table, rates.success_rates(bugs_df, role))


def _store_bugs(txn: Transaction, facts_df: DataFrame, keep_facts: bool) -> None:
    if keep_facts:
        txn.replace(BUG_FACTS, cluster_by_key(facts_df, "bug_id"))
    txn.replace(BUGS, bug_facts.build_bug_rows(facts_df))
    txn.replace(QUARANTINED_BUGS, bug_facts.find_constraint_violations(facts_df))


def _read_bug_tables(warehouse: Warehouse) -> BugTables:
    return BugTables(
        warehouse.read(BUGS), warehouse.read(ASSIGNEES), warehouse.read(REPORTERS)
    )
