"""Find edges between 64-bit fingerprints within a small Hamming distance, using a binary trie self-join.

The join traverses node pairs down the trie, accumulates the Hamming distance between their prefixes, and prunes a pair
as soon as it exceeds the budget. A constant budget of k would prune nothing near the root, so a fingerprint is treated
as a ring of k + 1 blocks: for any two within k bits, some block starts a rotation whose first j blocks differ in fewer
than j bits, for every j (the cycle lemma). Joining the k + 1 rotated tries under this increasing budget loses no edges.

Spark expands the top of the tries until each node pair fits in one task. Tasks traverse the remaining levels locally.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from fixcast.llm.binary_trie import BITS, Trie, max_prefix_distance, find_spanning_edges
from fixcast.operators.skew import join_dimensions
from fixcast.sources.scratch import ScratchFolder

# A node pair is keyed by its trie's rotation, its depth, the XOR of the two prefixes, and the smaller prefix.
_NODE_PAIR_KEYS = ["rotation", "depth", "differing", "prefix"]
_BITS_PER_STEP = 4


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, task_rows: int = 250_000
) -> DataFrame:
    """Return edges (``source``, ``target``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be materialized and unique on ``fingerprint``. No task receives a node pair with more than
    ``task_rows`` fingerprints, and each returns fewer edges than it has fingerprints, no matter how similar they are.
    """
    if not 0 <= max_distance < BITS or task_rows < 2:
        raise ValueError(
            f"The distance must lie between 0 and {BITS - 1} bits, and a task needs two rows."
        )
    spark = fingerprints.sparkSession
    scratch = ScratchFolder(spark, "trie")
    n_tries = max_distance + 1
    depth = BITS // n_tries
    n_rows = 0
    small_pairs = []
    rotations = explode(
        lit([block * BITS // n_tries for block in range(n_tries)])
    ).alias("rotation")
    members = fingerprints.select(
        "fingerprint", rotations, lit(0).cast("long").alias("differing")
    )
    while True:
        members = _assign_node_pairs(members, depth)
        has_smaller_prefix = _prefix(depth) == col("prefix")
        is_complete_pair = (col("differing") == 0) | (
            F.min(has_smaller_prefix) != F.max(has_smaller_prefix)
        )
        sizes = members.groupBy(*_NODE_PAIR_KEYS).agg(
            count("*").alias("size"), is_complete_pair.alias("is_whole")
        )
        is_large = col("size") > task_rows
        pairs, metrics = scratch.keep_measured(
            sizes.where("is_whole AND size > 1"),
            n_large=count_if(is_large),
            n_rows=F.sum("size"),
        )
        n_rows += metrics["n_rows"] or 0
        members = join_dimensions(members, (pairs, _NODE_PAIR_KEYS))
        small_pairs.append(
            members.where(~is_large).select(*_NODE_PAIR_KEYS, "fingerprint")
        )
        if not metrics["n_large"]:
            break
        next_depth = min(depth + _BITS_PER_STEP, BITS)
        members = _expand_to_depth(
            scratch.keep(members.where(is_large)), depth, next_depth, max_distance
        )
        depth = next_depth

    def join_pairs(table: pa.Table) -> pa.Table:
        return _traverse_node_pairs(table, max_distance)

    n_tasks = max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / task_rows))
    bucketed = reduce(DataFrame.union, small_pairs).withColumn(
        "task", pmod(xxhash64(*_NODE_PAIR_KEYS), lit(n_tasks))
    )
    return bucketed.groupBy("task").applyInArrow(
        join_pairs, "source bigint, target bigint"
    )


def _prefix(depth: int) -> Column:
    rotated = expr(
        f"shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, {BITS} - rotation)"
    )
    return shiftleft(shiftrightunsigned(rotated, BITS - depth), BITS - depth)


def _assign_node_pairs(members: DataFrame, depth: int) -> DataFrame:
    """Assign each fingerprint to the pair of its own node and the node whose prefix differs by ``differing``."""
    smaller = least(_prefix(depth), _prefix(depth).bitwiseXOR(col("differing")))
    return members.select(
        "fingerprint",
        "rotation",
        "differing",
        lit(depth).alias("depth"),
        smaller.alias("prefix"),
    )


def _expand_to_depth(
    members: DataFrame, depth: int, next_depth: int, max_distance: int
) -> DataFrame:
    """Explode each member into one row per XOR mask of the next bits that stays within the distance budget."""
    flips = explode(sequence(lit(0).cast("long"), lit(2 ** (next_depth - depth) - 1)))
    differing = col("differing").bitwiseOR(shiftleft("flips", BITS - next_depth))
    expanded = members.withColumn("flips", flips).withColumn("differing", differing)
    return expanded.where(
        bit_count("differing") <= max_prefix_distance(next_depth, max_distance)
    )


def _traverse_node_pairs(table: pa.Table, max_distance: int) -> pa.Table:
    """Finish the traversal for all of a task's node pairs in a single batch."""
    fingerprints = table["fingerprint"].to_numpy()
    rotation = table["rotation"].to_numpy().astype(np.uint64)
    keys = (
        fingerprints.view(np.uint64) << rotation
        | fingerprints.view(np.uint64) >> (BITS - rotation) % BITS
    )
    pair_keys = np.array([table[name].to_numpy() for name in _NODE_PAIR_KEYS])
    order = np.lexsort([keys, *pair_keys])
    _, depth, differing, _ = pair_keys = pair_keys[:, order]
    trie = Trie.of(
        keys[order], has_next=(pair_keys[:, 1:] == pair_keys[:, :-1]).all(axis=0)
    )
    # For a node paired with itself, join the two branches of each of its forks. For two distinct
    # nodes, only their common parent fork is needed.
    forks = trie.forks
    first_key = trie.first[forks]
    forks_to_join = forks[
        (differing[first_key] == 0) | (trie.depth[forks] < depth[first_key])
    ]
    source, target = find_spanning_edges(
        trie, forks_to_join, fingerprints[order], max_distance
    )
    return pa.table({"source": source, "target": target})
