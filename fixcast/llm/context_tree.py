"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

A byte is coded as eight binary decisions. Each of the 255 possible decisions has a tree whose nodes are the preceding
bytes, nearest first. A node's counts give the Krichevsky-Trofimov (KT) probability Pe of the bits seen there, and its
weighted probability is Pw = (Pe + the product of its children's Pw) / 2. The probability of the next bit is a mixture
of the estimates at all depths, in which a node gets the fraction Pe / (2 Pw) of the weight left by its ancestors.

Pe depends only on counts, not on order, so byte n-gram counts determine the whole model. An n-gram is packed into an
integer, most significant byte first: the coded byte, the byte before it, and so on. Node ids use the same encoding,
with the decision (a 1, then the bits decided so far) in place of the coded byte. A node's parent is ``node >> 8``.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from fixcast.llm.buffers import to_lowercase_bytes
from fixcast.llm.key_tables import KeyTable, count_keys
from fixcast.sources.scratch import ScratchFolder

# UTF-8 never uses this byte. It terminates each text and pads the context before its start.
BOUNDARY = 0xFF
# Tasks weight the subtrees below two bytes of context. The 255 * 256 nodes above them are weighted on the driver.
_SUBTREE_DEPTH = 2
_MAX_DEPTH = 6
_GRAMS_PER_TASK = 250_000


def build_code_length_table(texts: DataFrame, depth: int) -> KeyTable:
    """Compute ``code_bits`` for each byte of ``text`` given the preceding ``depth`` bytes.

    Rows marked ``held_out`` are excluded from training.
    """
    if not _SUBTREE_DEPTH <= depth <= _MAX_DEPTH:
        raise ValueError(
            f"The depth must lie between {_SUBTREE_DEPTH} and {_MAX_DEPTH} bytes."
        )
    spark = texts.sparkSession
    ngram_extractor = partial(_extract_ngrams, depth=depth)
    scratch = ScratchFolder(spark, "context-tree")
    ngrams, metrics = scratch.keep_measured(
        count_keys(texts, ngram_extractor, "bigint"), n_grams=F.count("*")
    )

    # A subtree holds each distinct n-gram once, regardless of how frequent its context is.
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(metrics["n_grams"] / _GRAMS_PER_TASK),
    )
    subtree = shiftright("key", 8 * (depth - _SUBTREE_DEPTH)) % 256**_SUBTREE_DEPTH
    by_task = ngrams.withColumn("task", pmod(xxhash64(subtree), lit(n_tasks))).groupBy(
        "task"
    )

    def compute_subtree_roots(table: pa.Table) -> pa.Table:
        return pa.concat_tables(
            pa.table(_weigh_subtrees(table, depth, bit)[0]._asdict())
            for bit in range(8)
        )

    roots = by_task.applyInArrow(
        compute_subtree_roots,
        "node bigint, zeros double, ones double, log_weighted double",
    )
    parents = (
        roots.groupBy(shiftright("node", 8))
        .sum("zeros", "ones", "log_weighted")
        .toArrow()
    )
    top_probs, subtree_weights = _weigh_top_levels(
        *[column.to_numpy() for column in parents.columns]
    )

    def compute_code_lengths(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy()
        code_bits = np.zeros(len(table))
        for bit in range(8):
            leaves, is_one = _get_leaves_and_bits(keys, depth, bit)
            parent = leaves >> 8 * (depth - 1)
            prob_one = (
                top_probs[parent]
                + subtree_weights[parent] * _weigh_subtrees(table, depth, bit)[1]
            )
            code_bits -= np.log2(np.where(is_one, prob_one, 1 - prob_one))
        return table.select(["key", "occurrences"]).append_column(
            "code_bits", [code_bits]
        )

    code_lengths = by_task.applyInArrow(
        compute_code_lengths, "key bigint, occurrences bigint, code_bits double"
    )
    return KeyTable(scratch.keep(code_lengths), ngram_extractor, ("code_bits",))


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Return one n-gram per lowercased byte and per end-of-text marker, along with each text's offsets."""
    data, offsets = to_lowercase_bytes(texts)
    terminated = np.insert(np.frombuffer(data, np.uint8), offsets[1:], BOUNDARY)
    offsets = offsets + np.arange(len(offsets))
    padded = np.concatenate([np.full(7, BOUNDARY, np.uint8), terminated])
    ngrams = (
        np.ndarray(len(terminated), "<u8", padded, strides=1)
        >> np.uint64(8 * (7 - depth))
    ).view(np.int64)
    for position in range(depth):
        near_start = (offsets[:-1] + position)[position < np.diff(offsets)]
        ngrams[near_start] |= 256 ** (depth - position) - 1
    return pa.array(ngrams), offsets


class _TreeLevel(NamedTuple):
    """The nodes at one depth, with their counts and log Pw."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray

    @property
    def estimate(self) -> np.ndarray:
        """The Krichevsky-Trofimov probability that the next bit is 1."""
        return (self.ones + 0.5) / (self.zeros + self.ones + 1)


def _aggregate_level(
    nodes: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_children: np.ndarray | None,
) -> tuple[_TreeLevel, np.ndarray, np.ndarray]:
    """Aggregate the inputs by node. Return the level, each input's index in it, and each node's mixture weight."""
    nodes, node_idx = np.unique(nodes, return_inverse=True)
    zeros = np.bincount(node_idx, zeros)
    ones = np.bincount(node_idx, ones)
    log_kt = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )
    if log_children is None:
        return _TreeLevel(nodes, zeros, ones, log_kt), node_idx, np.ones(len(nodes))
    log_total = np.logaddexp(log_kt, np.bincount(node_idx, log_children))
    return (
        _TreeLevel(nodes, zeros, ones, log_total - math.log(2)),
        node_idx,
        np.exp(log_kt - log_total),
    )


def _get_leaves_and_bits(
    ngrams: np.ndarray, depth: int, bit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's leaf node and bit value for the given bit of its coded byte."""
    byte, context = np.divmod(ngrams, 256**depth)
    return ((256 + byte) >> (8 - bit)) * 256**depth + context, (byte >> (7 - bit)) & 1


def _weigh_subtrees(
    table: pa.Table, depth: int, bit: int
) -> tuple[_TreeLevel, np.ndarray]:
    """Return the subtree roots for one bit position, and each n-gram's probability of a 1 within its subtree."""
    (leaves, is_one), count = (
        _get_leaves_and_bits(table["key"].to_numpy(), depth, bit),
        table["count"].to_numpy(),
    )
    level, node_idx, _ = _aggregate_level(
        leaves, count * (1 - is_one), count * is_one, None
    )
    prob_one = level.estimate[node_idx]
    for _ in range(depth - _SUBTREE_DEPTH):
        level, parent_idx, weights = _aggregate_level(level.node >> 8, *level[1:])
        node_idx = parent_idx[node_idx]
        prob_one += weights[node_idx] * (level.estimate[node_idx] - prob_one)
    return level, prob_one


def _weigh_top_levels(*sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return what each depth-1 node and its root contribute to the probability of a 1, and the remaining weight."""
    level, _, weights = _aggregate_level(*sums)
    roots, root, root_weights = _aggregate_level(level.node >> 8, *level[1:])
    top_probs = np.zeros(256**2)
    subtree_weights = np.zeros(256**2)
    top_probs[level.node] = (root_weights * roots.estimate)[root] + (
        1 - root_weights[root]
    ) * weights * level.estimate
    subtree_weights[level.node] = (1 - root_weights[root]) * (1 - weights)
    return top_probs, subtree_weights


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, distinct), float)[inverse]
