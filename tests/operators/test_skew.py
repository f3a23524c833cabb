import pytest
from pyspark.sql.functions import spark_partition_id

from fixcast.operators import skew
from fixcast.session import create_local_df
from tests.support import LARGE_TABLE_SETTINGS, physical_plan, rows, session_with

FACTS = (
    [(7, "copy")] * 200
    + [(7, str(n)) for n in range(100)]
    + [(None, "none")] * 50
    + [(n, "x") for n in range(600)]
)


def tables(spark):
    dimension = create_local_df(
        spark, [(n, -n) for n in range(0, 700, 7)] + [(None, 1)], "key int, value int"
    )
    return create_local_df(spark, FACTS, "key bigint, note string"), dimension


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_dimensions_matches_plain_join(any_spark, how):
    facts, dimension = tables(any_spark)
    assert rows(skew.join_dimensions(facts, (dimension, "key"), how=how)) == rows(
        facts.join(dimension, "key", how)
    )


@pytest.mark.parametrize(
    "threshold, join",
    [
        ("1m", "BroadcastHashJoin"),
        ("1500b", "ShuffledHashJoin"),
        ("-1", "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_measured_dimension_size(spark, threshold, join):
    session = session_with(
        spark,
        {**LARGE_TABLE_SETTINGS, "spark.sql.autoBroadcastJoinThreshold": threshold},
    )
    facts, dimension = tables(session)
    joined = skew.join_dimensions(facts, (dimension, "key"), how="left")
    assert join in physical_plan(joined)
    assert rows(joined) == rows(facts.join(dimension, "key", "left"))


def test_finds_hot_keys_including_null(large_spark):
    facts, _ = tables(large_spark)
    hot_keys = skew.find_hot_keys(facts, ["key"])
    assert rows(
        facts.where(hot_keys.is_hot).select("key", hot_keys.pieces).distinct()
    ) == [(None, 5), (7, 26)]


def test_hot_join_key_does_not_cause_partition_skew(spark):
    settings = {
        **LARGE_TABLE_SETTINGS,
        skew.HOT_KEY_ROWS_CONF: "1000",
        "spark.sql.adaptive.enabled": "false",
    }
    session = session_with(spark, settings)
    facts = session.range(150_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    joined = skew.join_dimensions(facts, (session.range(150_000).toDF("key"), "key"))
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 150_000
    assert max(partition_sizes) < 150_000 / 5


def test_salt_bucket_count_is_bounded(large_spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_PIECES", 10)
    hot_keys = skew.find_hot_keys(
        large_spark.range(900).selectExpr("id % 3 AS key"), ["key"]
    )
    assert sorted(hot_keys.pieces_by_hash.values()) == [4, 4, 4]


def test_prefilter_does_not_drop_or_duplicate_matching_rows(any_spark):
    facts, _ = tables(any_spark)
    filtered_df = skew.prefilter_by_keys(
        facts, create_local_df(any_spark, [(7,), (7,), (9,)], "key bigint")
    )
    assert rows(filtered_df.where("key IN (7, 9)")) == rows(
        facts.where("key IN (7, 9)")
    )


def test_ensure_parallelism_repartitions_only_when_needed(spark):
    single_partition_df = spark.range(10_000, numPartitions=1)
    assert (
        skew.ensure_parallelism(single_partition_df, "id", bytes_per_task=10**9)
        is single_partition_df
    )
    repartitioned_df = skew.ensure_parallelism(
        single_partition_df, "id", bytes_per_task=100
    )
    assert (
        repartitioned_df.select(spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )
