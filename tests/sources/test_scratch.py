from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from fixcast.errors import FixcastError
from fixcast.session import run_concurrently
from fixcast.sources.scratch import (
    CachedCheckpoints,
    ScratchFolder,
    checkpoint_root,
    materialize,
    scratch_scope,
)


def first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    assert first_input_file(materialize(spark.range(3), "test")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_deletes_only_its_own_files_across_threads(spark):
    outer_file = first_input_file(materialize(spark.range(3), "test"))
    with scratch_scope():
        scoped_files = run_concurrently(
            spark, [lambda: first_input_file(materialize(spark.range(3), "test"))] * 2
        )
        assert all(file.exists() for file in scoped_files)
    assert outer_file.exists() and not any(file.exists() for file in scoped_files)


def test_cluster_checkpoint_root_falls_back_to_shared_warehouse_and_rejects_local_dir():
    def mock_cluster_session(warehouse_dir):
        session = Mock(
            **{
                "sparkContext.master": "yarn",
                "sparkContext.getCheckpointDir.return_value": None,
            }
        )
        session.conf = {"spark.sql.warehouse.dir": warehouse_dir}
        return session

    assert (
        checkpoint_root(mock_cluster_session("hdfs:///tables"))
        == "hdfs:///tables/fixcast-checkpoints"
    )
    with pytest.raises(FixcastError, match="spark.checkpoint.dir"):
        checkpoint_root(mock_cluster_session("file:/home/someone/spark-warehouse"))


def test_keep_measured_collects_metrics_during_write(spark):
    stored_df, metrics = ScratchFolder(spark, "test").keep_measured(
        spark.range(5), total=F.sum("id")
    )
    assert (stored_df.count(), metrics) == (5, {"total": 10})


def test_evicted_states_are_recomputed_from_last_checkpoint(spark):
    state, states = spark.sparkContext.parallelize([0, 10], 2), []
    with CachedCheckpoints(spark, "test", interval=3) as checkpoints:
        for _ in range(6):
            state = checkpoints.keep(state.map(lambda value: value + 1))
            states.append(state)
            state.count()
        cached_rdds = [state.prev for state in states if state.prev.is_cached]
        assert len(cached_rdds) == 2
        for rdd in cached_rdds:
            rdd.unpersist(blocking=True)
        assert sorted(state.collect()) == [6, 16]
