"""Checkpoint storage for each stage of a corpus job, so that an interrupted job can resume."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fixcast.errors import FixcastError
from fixcast.sources.files import Folder, ManagedFolder
from fixcast.sources.scratch import scratch_scope

# Spark's readers skip files whose names start with an underscore.
_ORIGIN_FILE = "_origin.json"
_TOTALS_FILE = "_totals.json"


class StageStore:
    """A store of Parquet tables under ``path`` that are committed atomically and never overwritten.

    ``origin`` is any JSON-serializable value that identifies the job and its input. Raises ``FixcastError`` if the
    directory is non-empty and its stored origin is missing or different. Only one job may write to it at a time.
    """

    def __init__(self, spark: SparkSession, path: str, origin: object):
        self._folder = Folder(spark, path)
        origin_json = json.dumps(origin)
        if not self._folder.names():
            self._folder.publish_text(_ORIGIN_FILE, origin_json)
        if (
            not self._folder.has(_ORIGIN_FILE)
            or self._folder.read_text(_ORIGIN_FILE) != origin_json
        ):
            raise FixcastError(
                f"{path} holds files that were not made from this input. Choose a new folder."
            )

    def table(
        self, name: str, compute: Callable[[], DataFrame], **metrics: Column
    ) -> DataFrame:
        """Read the named table. If it is missing, compute and write it first, observing ``metrics`` in the same pass."""
        spark = self._folder.spark
        if not self._folder.has(name):
            staging_dir = ManagedFolder(spark, self._folder.path, "_draft")
            observation = Observation()
            try:
                with scratch_scope():
                    metric_cols = [
                        metric.alias(metric_name)
                        for metric_name, metric in metrics.items()
                    ]
                    compute().observe(observation, *metric_cols).write.parquet(
                        staging_dir / name
                    )
                Folder(spark, staging_dir / name).publish_text(
                    _TOTALS_FILE, json.dumps(observation.get)
                )
                self._folder.receive(staging_dir / name, name)
            finally:
                staging_dir.remove()
        return spark.read.parquet(self._folder / name)

    def totals(self, name: str) -> dict:
        """Return the aggregate metrics recorded when the table was written."""
        return json.loads(self._folder.read_text(f"{name}/{_TOTALS_FILE}"))
