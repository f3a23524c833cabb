"""Run the streaming jobs on a landing directory, or replay stored tables through them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fixcast.session import run_concurrently, estimated_bytes
from fixcast.sources.files import Folder
from fixcast.sources.scratch import ScratchFolder, scratch_scope
from fixcast.sources.tracker import SCHEMAS, Tracker, read_table
from fixcast.sources.warehouse import Warehouse

StreamJob = Callable[[Tracker, Warehouse], DataStreamWriter]

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_MIN_BYTES_PER_PARTITION = 500_000
_STREAM_SETTINGS = {
    # With isolation on, every query start would recompile its generated code and launch its own Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # There are no watermarks, so state is never evicted. RocksDB keeps it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# An availableNow query runs maintenance on its state stores and unloads them after each micro-batch.
_CATCH_UP_SETTINGS = {
    **_STREAM_SETTINGS,
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def start(
    job: StreamJob,
    landing_dir: str,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start or resume a job on the Parquet files that arrive under ``<landing_dir>/<table>/``.

    The job runs every ``trigger_interval`` or, if that is unset, processes the available data and stops.
    The first run permanently fixes the number of state ``partitions``, by default the session's shuffle
    partition count. A multi-file delivery should be staged elsewhere and moved in as one directory.
    """
    session = _create_isolated_session(
        warehouse.spark, _STREAM_SETTINGS if trigger_interval else _CATCH_UP_SETTINGS
    )
    if partitions:
        session.conf.set(_SHUFFLE_PARTITIONS_CONF, partitions)

    def read_stream(table_name: str) -> DataFrame:
        Folder(session, f"{landing_dir}/{table_name}").create()
        return session.readStream.schema(SCHEMAS[table_name]).parquet(
            f"{landing_dir}/{table_name}", recursiveFileLookup=True
        )

    writer = job(Tracker(read_stream), Warehouse(session, warehouse.path))
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def replay(
    data_dir: str,
    table_names: Sequence[str],
    job: StreamJob,
    warehouse: Warehouse,
    deliveries: int = 3,
) -> Warehouse:
    """Replay stored tables through a job that has not run on this warehouse, and return the updated warehouse.

    The rows arrive unchanged but out of order, in several deliveries. The job runs once per delivery with
    an availableNow trigger, as under a scheduler, so it resumes from its checkpoint every time.
    Spark never coalesces small state partitions, so small tables get fewer of them.
    """
    spark = warehouse.spark
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    total_bytes = sum(map(estimated_bytes, tables.values()))
    partitions = min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)),
        2 + total_bytes // _MIN_BYTES_PER_PARTITION,
    )
    with scratch_scope():
        staging = ScratchFolder(spark, "staging")
        landing = ScratchFolder(spark, "landing")
        run_concurrently(
            spark,
            [
                partial(_write_deliveries, df, deliveries, staging / name)
                for name, df in tables.items()
            ],
        )
        for delivery_id in range(deliveries):
            for name in table_names:
                source_dir, target_dir = Folder(spark, staging / name), Folder(
                    spark, landing / name
                )
                target_dir.create()
                if source_dir.has(f"delivery={delivery_id}"):
                    target_dir.receive(
                        source_dir / f"delivery={delivery_id}", str(delivery_id)
                    )
            start(
                job, landing.path, warehouse, partitions=partitions
            ).awaitTermination()
    return Warehouse(spark, warehouse.path)


def _create_isolated_session(
    spark: SparkSession, defaults: Mapping[str, str]
) -> SparkSession:
    """Create a session with the configuration of ``spark``, using ``defaults`` for unset keys."""
    session = spark.newSession()
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if session.conf.get(key, None) != value:
            # A builder can set configs such as spark.checkpoint.dir on a running session, but conf.set rejects them.
            session._jconf.setConfString(key, value)
    return session


def _write_deliveries(rows: DataFrame, deliveries: int, path: str) -> None:
    """Hash-partition rows into one directory per delivery, keeping the lines of each export file together."""
    hash_cols = ["file_id"] if "file_id" in rows.columns else rows.columns
    assigned_df = rows.withColumn(
        "delivery", pmod(xxhash64(*hash_cols), lit(deliveries))
    )
    assigned_df.write.partitionBy("delivery").parquet(path)
