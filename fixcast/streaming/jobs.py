"""Streaming job definitions. Each is run by ``landing.start`` and incrementally updates a warehouse table.

Rows can arrive out of order and arbitrarily late, so no watermarks are used.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from fixcast.functions.dates import week_start
from fixcast.functions.outcomes import is_closed_non_duplicate
from fixcast.jobs import bug_facts, load, merge, rates
from fixcast.operators.changelog import get_latest_change, drop_null_timestamps
from fixcast.operators.pruning import cluster_by_key
from fixcast.sources.scratch import materialize
from fixcast.sources.tracker import STORED_REPORTS, Tracker
from fixcast.sources.warehouse import Transaction, Table, Warehouse
from fixcast.streaming.sink import build_warehouse_writer

LATEST_RESOLUTIONS = Table(
    "latest_resolutions",
    "bug_id bigint, closing bigint, assignee_id bigint, resolution string",
    ("bug_id",),
)
ACTIVITY_COUNTS = Table(
    "activity_counts", "bug_id bigint, assignments bigint, cc bigint", ("bug_id",)
)
CREATION_MATCHES = Table(
    "creation_matches", "bug_id bigint, product string, os string, opening bigint"
)
WEEKLY_RESOLUTIONS = Table(
    "weekly_resolutions",
    "week_start date, resolution string, changes bigint, first_at bigint, last_at bigint",
    ("week_start", "resolution"),
)
REPORTER_RATES = rates.rate_table("live_reporter_rates", "reporter")


def csv_ingest(streams: Tracker, warehouse: Warehouse) -> DataStreamWriter:
    """Ingest incoming files into the typed, rejected-record and quarantined-line tables.

    All lines of a file must arrive in the same micro-batch.
    """
    with warehouse.change() as txn:
        txn.create(
            *load.TYPED_TABLES.values(), load.REJECTED_RECORDS, load.QUARANTINED_LINES
        )
    return build_warehouse_writer(
        streams.table("export_lines"), warehouse, "csv_ingest", load.load_lines
    )


def latest_resolution(streams: Tracker, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each bug's latest resolution, resolver and closing time."""
    latest_df = get_latest_change(streams.table("resolution_log"), "who", "what")
    return _build_upsert_writer(
        latest_df.toDF(*LATEST_RESOLUTIONS.columns), warehouse, LATEST_RESOLUTIONS
    )


def activity_counts(streams: Tracker, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the assignment and watcher counts of each bug that has rows in both logs."""
    return _build_upsert_writer(
        bug_facts.count_bug_activity(streams), warehouse, ACTIVITY_COUNTS
    )


def weekly_resolutions(streams: Tracker, warehouse: Warehouse) -> DataStreamWriter:
    """Count the distinct resolution changes per week and resolution. Late rows update their week's aggregates."""
    changes_df = _deduplicate_stream(
        drop_null_timestamps(streams.table("resolution_log")).where("what != ''")
    )
    weekly_groups = changes_df.groupBy(week_start(col("changed_at")), "what")
    counts_df = weekly_groups.agg(count("*"), F.min("changed_at"), F.max("changed_at"))
    return _build_upsert_writer(
        counts_df.toDF(*WEEKLY_RESOLUTIONS.columns), warehouse, WEEKLY_RESOLUTIONS
    )


def creation_match(streams: Tracker, warehouse: Warehouse) -> DataStreamWriter:
    """Append a bug's product and OS at filing time once its report and both initial log entries have arrived."""

    def read_log(log_name: str, value_col: str) -> DataFrame:
        log_df = streams.table(log_name).dropna()
        return log_df.selectExpr(
            "bug_id", "who AS reporter", "changed_at AS opening", f"what AS {value_col}"
        )

    join_keys = ["bug_id", "reporter", "opening"]
    reports_df = streams.reports.select(join_keys)
    matched_df = reports_df.join(
        _deduplicate_stream(read_log("product_log", "product")), join_keys
    ).join(_deduplicate_stream(read_log("op_sys_log", "os")), join_keys)
    with warehouse.change() as txn:
        txn.create(CREATION_MATCHES)
    return build_warehouse_writer(
        matched_df,
        warehouse,
        CREATION_MATCHES.name,
        lambda txn, batch_df: txn.append(CREATION_MATCHES, batch_df),
    )


def success_rates(streams: Tracker, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert incoming reports into the warehouse and maintain each reporter's success rate.

    A newer report retracts the contribution of its previous version. Both tables are updated in one
    commit, and each micro-batch reads only the affected key ranges of each table.
    """

    def select_closed_outcomes(reports_df: DataFrame) -> DataFrame:
        closed_df = reports_df.where(
            is_closed_non_duplicate() & col("reporter").isNotNull()
        )
        return closed_df.selectExpr(
            "reporter AS reporter_id", "current_resolution AS outcome"
        )

    def process_batch(txn: Transaction, lines_df: DataFrame) -> None:
        records = load.accepted_records(lines_df, ["reports"])
        changes_df = materialize(
            merge.report_changes(txn.before.read(STORED_REPORTS), records), "reports"
        )
        rates_df = txn.before.read(REPORTER_RATES)
        updated_rates_df = rates.compute_updated_rates(
            rates_df,
            select_closed_outcomes(changes_df.select("old.*")),
            select_closed_outcomes(changes_df),
            "reporter",
        )
        txn.upsert(STORED_REPORTS, changes_df)
        txn.upsert(REPORTER_RATES, updated_rates_df, deleted=col("total") == 0)

    if not warehouse.has(REPORTER_RATES):
        initial_rates_df = rates.success_rates(
            select_closed_outcomes(warehouse.read(STORED_REPORTS)), "reporter"
        )
        with warehouse.change() as txn:
            txn.replace(REPORTER_RATES, cluster_by_key(initial_rates_df, "reporter_id"))
    return build_warehouse_writer(
        streams.table("export_lines"), warehouse, REPORTER_RATES.name, process_batch
    )


def _build_upsert_writer(
    aggregated_df: DataFrame, warehouse: Warehouse, table: Table
) -> DataStreamWriter:
    """Build a writer that upserts the rows of a streaming aggregation updated by each micro-batch."""
    with warehouse.change() as txn:
        txn.create(table)
    writer = build_warehouse_writer(
        aggregated_df,
        warehouse,
        table.name,
        lambda txn, batch_df: txn.upsert(table, batch_df),
    )
    return writer.outputMode("update")


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, keeping the first occurrence of each row.

    Streaming deduplication has no map-side combine and would shuffle all duplicates of a row to one
    task, so each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()
