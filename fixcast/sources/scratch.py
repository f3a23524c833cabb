"""Materialize intermediate results in the cluster's shared checkpoint directory.

A result used by several plans is written once as Parquet. This truncates its lineage, protects against
executor loss, enables column pruning for each reader, and gives Catalyst accurate size statistics.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fixcast.errors import FixcastError
from fixcast.sources.files import ManagedFolder

_SCOPE: ContextVar[list[ScratchFolder]] = ContextVar(
    "scratch folders of the current scope"
)
# Sending a partition smaller than a TCP segment to a Python worker can stall for 40 ms, longer than a short task takes.
_PADDING_BYTES = 2**16


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else one in Spark's warehouse if all executors share that."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if (
        warehouse_dir.startswith(("file:", "/"))
        and spark.sparkContext.master.split("[")[0] != "local"
    ):
        raise FixcastError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"{warehouse_dir.rstrip('/')}/fixcast-checkpoints"


class ScratchFolder(ManagedFolder):
    """A private temporary directory, deleted when the enclosing ``scratch_scope`` or the application exits."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, checkpoint_root(spark), f"fixcast-{label}")
        self.remove_at_exit()
        _SCOPE.get([]).append(self)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and return a DataFrame that reads it back."""
        path = self / uuid.uuid4().hex
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_measured(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Materialize ``df`` like ``keep``, computing aggregate metrics in the same pass."""
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        return self.keep(df.observe(observation, *metric_columns)), observation.get


class Checkpoints:
    """Rolling checkpoints for an iterative algorithm. Each is deleted as soon as the next is written."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._label = label
        self._latest = None

    def keep(self, df: DataFrame) -> DataFrame:
        previous, self._latest = self._latest, ScratchFolder(self._spark, self._label)
        checkpointed_df = self._latest.keep(df)
        if previous:
            previous.remove()
        return checkpointed_df


class CachedCheckpoints:
    """``Checkpoints`` for RDDs that are read repeatedly. The last checkpoint is deleted on context exit.

    Every state is cached, and one is checkpointed every ``interval`` iterations. Lost partitions are
    recomputed from the latest checkpoint.
    """

    def __init__(self, spark: SparkSession, label: str, interval: int = 1):
        self._spark = spark
        self._label = label
        self._interval = interval
        self._held, self._since_stored = ExitStack(), []

    def __enter__(self) -> CachedCheckpoints:
        return self

    def __exit__(self, *exc_info) -> None:
        self._held.close()

    def keep(self, rdd: RDD) -> RDD:
        """Return a lazily cached copy of ``rdd``, checkpointing it if due."""
        state = rdd.map(lambda item: (item, bytes(_PADDING_BYTES)))
        if len(self._since_stored) % self._interval == 0:
            state, self._since_stored = self._stored(state), []
        elif len(self._since_stored) > 1:
            self._since_stored[-2].unpersist()
        self._since_stored.append(state)
        self._held.callback(state.unpersist)
        return state.persist(StorageLevel.MEMORY_AND_DISK_DESER).keys()

    def _stored(self, rdd: RDD) -> RDD:
        with self._held.pop_all():
            folder = ScratchFolder(self._spark, self._label)
            self._held.callback(folder.remove)
            rdd.saveAsPickleFile(folder / "items", batchSize=1)
        return self._spark.sparkContext.pickleFile(folder / "items", minPartitions=1)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch directories created in the block on exit. Use for jobs that write their results elsewhere."""
    folders: list[ScratchFolder] = []
    token = _SCOPE.set(folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch directory and return a DataFrame that reads it back."""
    return ScratchFolder(df.sparkSession, label).keep(df)
