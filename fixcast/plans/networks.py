"""Graph queries over bug reassignments and collaborations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from fixcast.functions.outcomes import is_fixed
from fixcast.jobs import bug_facts
from fixcast.operators.changelog import build_value_intervals
from fixcast.operators.graph import connected_components, page_rank
from fixcast.operators.skew import join_dimensions
from fixcast.sources.scratch import materialize
from fixcast.sources.tracker import Tracker


def reassignment_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reassignment, bug and fixed bug counts and the mean wait for each directed edge between assignees."""
    tracker = Tracker.in_folder(spark, data_dir)
    edge_keys = ["from_address", "to_address"]
    per_bug = (
        _extract_reassignments(tracker)
        .groupBy(*edge_keys, "bug_id")
        .agg(count("*").alias("n"), F.sum("wait").alias("wait"))
    )
    fixed_bugs = (
        bug_facts.get_complete_closed_bugs(tracker)
        .where(is_fixed())
        .select("bug_id", "outcome")
    )
    edges = join_dimensions(
        materialize(per_bug, "handovers"), (fixed_bugs, "bug_id"), how="left"
    ).groupBy(*edge_keys)
    return edges.agg(
        F.sum("n").alias("handovers"),
        count("*").alias("bugs"),
        count("outcome").alias("fixed_bugs"),
        (F.sum("wait") / F.sum("n")).alias("mean_wait"),
    )


def reassignment_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score developers and queues by PageRank on the reassignment graph to show where bugs tend to end up."""
    edges = (
        _extract_reassignments(Tracker.in_folder(spark, data_dir))
        .groupBy("from_address", "to_address")
        .count()
    )
    return page_rank(edges.toDF("source", "target", "weight")).toDF(
        "address", "received", "passed_on", "score"
    )


def collaboration_groups(
    spark: SparkSession, data_dir: str, min_shared_bugs: int = 3
) -> DataFrame:
    """Find connected components in the graph of assignee-reporter pairs with at least ``min_shared_bugs`` bugs."""
    tracker = Tracker.in_folder(spark, data_dir)
    bugs = bug_facts.get_complete_closed_bugs(tracker).join(
        bug_facts.get_latest_components(tracker), "bug_id"
    )
    pair_counts = (
        bugs.where(bug_facts.IS_PAIR_ELIGIBLE).groupBy(*bug_facts.PAIR_KEYS).count()
    )
    frequent_pairs = pair_counts.where(col("count") >= min_shared_bugs).where(
        "assignee_id != reporter_id"
    )
    edges = frequent_pairs.select(
        greatest(*bug_facts.PAIR_KEYS).alias("source"),
        least(*bug_facts.PAIR_KEYS).alias("target"),
    )
    edges = materialize(edges.distinct(), "links")

    node_components = connected_components(edges)
    degrees = (
        edges.selectExpr("explode(array(source, target)) AS node")
        .groupBy("node")
        .count()
    )
    component_sizes = node_components.groupBy("component").agg(
        count("*").alias("group_size")
    )
    return (
        join_dimensions(node_components, (component_sizes, "component"))
        .join(degrees, "node")
        .selectExpr(
            "node AS person_id",
            "count AS partners",
            "component AS group_id",
            "group_size",
        )
    )


def _extract_reassignments(tracker: Tracker) -> DataFrame:
    """Return one row per direct reassignment, with ``wait`` as the seconds spent with the previous assignee."""
    intervals = build_value_intervals(tracker.table("assigned_to_log")).where(
        "value != '' AND next_value != ''"
    )
    return intervals.selectExpr(
        "bug_id",
        "value AS from_address",
        "next_value AS to_address",
        "double(valid_to - valid_from) AS wait",
    )
