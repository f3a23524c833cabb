"""Write a stream to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fixcast.sources.scratch import scratch_scope
from fixcast.sources.warehouse import Transaction, Warehouse


def build_warehouse_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch(txn, batch_df)`` and commits its writes with the batch ID.

    Writes are idempotent: a batch that Spark replays after a restart is skipped if its ID is already
    committed. The checkpoint is stored inside the warehouse, so it cannot be paired with the wrong one.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = Warehouse(batch_df.sparkSession, warehouse.path)
        if batch_id <= snapshot.mark(f"stream {stream_name}", -1):
            # Stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), snapshot.change() as txn:
            process_batch(txn, batch_df)
            txn.mark(f"stream {stream_name}", batch_id)

    return stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{warehouse.path}/_streams/{stream_name}"
    )
