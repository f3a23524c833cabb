"""PageRank and connected components over edge tables with the columns ``source`` and ``target``.

Both write intermediate state to the shared checkpoint folder, which truncates lineage and limits
recomputation after an executor is lost. High-degree nodes are salted in joins and pre-aggregated in shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from fixcast.errors import ConvergenceError
from fixcast.operators.skew import find_hot_keys, join_dimensions, salted_join
from fixcast.sources.scratch import ScratchFolder, materialize

_STEPS_PER_CHECK, _MAX_CHECKS = 6, 60


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.0005
) -> DataFrame:
    """Compute the ``incoming`` weight, ``outgoing`` weight and PageRank ``score`` of each ``node``.

    Scores propagate along edges in proportion to ``weight``, which must be positive; dangling nodes
    distribute their score over all nodes. If an iteration changes no score by more than a fraction s
    of the base score (teleport plus dangling mass), each score has a relative error of at most 2s.
    Iteration stops once this bound is within ``tolerance``.
    """
    spark = edges.sparkSession
    edges = materialize(edges, "edges")
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, incoming, outgoing)"
    )
    nodes, metrics = ScratchFolder(spark, "nodes").keep_measured(
        endpoints.groupBy("node").agg(
            F.sum("incoming").alias("incoming"), F.sum("outgoing").alias("outgoing")
        ),
        total=count("*"),
        stranded=count_if(col("outgoing") == 0),
    )
    num_nodes = metrics["total"]
    if not num_nodes:
        return nodes.withColumn("score", lit(0.0))

    # Zero-weight self-loops keep every node in the result and expose its previous score.
    weighted = join_dimensions(
        edges, (nodes.selectExpr("node AS source", "outgoing"), "source")
    )
    links = materialize(
        weighted.selectExpr(
            "source AS node",
            "target",
            "weight / outgoing AS share",
            "NULL AS is_dead_end",
        ).union(nodes.selectExpr("node", "node", "0D", "outgoing = 0")),
        "links",
    )
    hot_keys = find_hot_keys(links, ["node"])
    scores = nodes.select("node", lit(1.0).alias("score"))
    checkpoint = ScratchFolder(spark, "scores")
    for _ in range(_MAX_CHECKS):
        base_score = (
            (1 - damping) * metrics["total"] + damping * metrics["stranded"]
        ) / num_nodes
        for _ in range(_STEPS_PER_CHECK):
            contributions = salted_join(links, scores.select("node", "score"), hot_keys)
            scores = contributions.groupBy(col("target").alias("node")).agg(
                expr(f"{base_score!r}D + {damping!r}D * sum(share * score) AS score"),
                expr("sum(if(is_dead_end IS NULL, 0, score)) AS before"),
                expr("bool_or(is_dead_end) AS is_dead_end"),
            )
        previous_checkpoint = checkpoint
        checkpoint = ScratchFolder(spark, "scores")
        scores, metrics = checkpoint.keep_measured(
            scores,
            total=F.sum("score"),
            stranded=expr("sum(if(is_dead_end, score, 0))"),
            moved=expr("max(abs(score - before))"),
        )
        previous_checkpoint.remove()
        if 2 * metrics["moved"] <= tolerance * (base_score - metrics["moved"]):
            return nodes.join(
                scores.select("node", (col("score") / metrics["total"]).alias("score")),
                "node",
            )
    raise ConvergenceError(
        f"PageRank did not settle in {_STEPS_PER_CHECK * _MAX_CHECKS} steps."
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that is connected to another with the smallest node id in its ``component``.

    Alternating large-star and small-star steps (Kiveris et al., 2014) turn each component into a star
    centred on its smallest node. The edge count never grows, and each round at least halves a chain.
    """
    spark = edges.sparkSession
    checkpoint = ScratchFolder(spark, "stars")
    canonical_edges = edges.selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    edges = checkpoint.keep(canonical_edges.where("high != low").distinct())
    while not _is_star_forest(edges):
        previous_checkpoint = checkpoint
        checkpoint = ScratchFolder(spark, "stars")
        edges = checkpoint.keep(_small_star(checkpoint.keep(_large_star(edges))))
        previous_checkpoint.remove()
    roots = edges.selectExpr("low AS node", "low AS component").distinct()
    return roots.union(edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS inner"))
        .where("inner")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )
    joined = join_dimensions(
        edges.withColumnRenamed("low", "node"), (min_neighbours, "node"), how="left"
    )
    return joined.selectExpr("high", "coalesce(smallest, node) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of those neighbours."""
    joined = join_dimensions(
        edges, (edges.groupBy("high").agg(F.min("low").alias("smallest")), "high")
    )
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()
