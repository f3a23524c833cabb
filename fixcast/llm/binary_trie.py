"""Per-task kernel of the trie self-join: vectorized traversal of path-compressed binary tries in flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BITS = 64
_PAIRS_PER_STEP = 2**16


def max_prefix_distance(depth: int, max_distance: int) -> int:
    """Return the Hamming distance allowed in the first ``depth`` bits: the number of blocks they span, minus one."""
    return max(0, (depth * (max_distance + 1) - 1) // BITS)


class Trie(NamedTuple):
    """Tries over runs of sorted keys. Node i < n is the leaf for key i; node n + i is the branch node after key i.

    A node spans the keys ``first`` to ``last``, which share a prefix of ``depth`` bits.
    """

    keys: np.ndarray
    forks: np.ndarray
    depth: np.ndarray
    first: np.ndarray
    last: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, has_next: np.ndarray) -> Trie:
        """Build the tries. ``has_next[i]`` is true if keys i and i + 1 share a run. Keys must be unique per run."""
        n_keys = len(keys)
        suffix_masks = keys[1:] ^ keys[:-1]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_masks |= suffix_masks >> np.uint64(shift)
        depth = np.concatenate(
            [np.full(n_keys, BITS), BITS - np.bitwise_count(suffix_masks)]
        )
        first, last, left, right = np.tile(np.arange(len(depth)) % n_keys, (4, 1))
        node_by_start = np.arange(n_keys)
        node_by_end = np.arange(n_keys)
        branch_nodes = n_keys + np.flatnonzero(has_next)
        # Build bottom-up: each branch node merges the largest adjacent subtree on either side.
        for level in np.unique(depth[branch_nodes])[::-1]:
            nodes = branch_nodes[depth[branch_nodes] == level]
            left[nodes], right[nodes] = (
                node_by_end[nodes - n_keys],
                node_by_start[nodes - n_keys + 1],
            )
            first[nodes], last[nodes] = first[left[nodes]], last[right[nodes]]
            node_by_start[first[nodes]] = node_by_end[last[nodes]] = nodes
        return cls(keys, branch_nodes, depth, first, last, left, right)


def find_spanning_edges(
    trie: Trie, branch_nodes: np.ndarray, vertex_ids: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Join the two subtrees of each branch node and link each vertex to the minimum ID in its connected component.

    Traversal is depth-first in bounded batches. Node pairs whose keys are all already connected are pruned.
    """
    distance_limits = np.array(
        [max_prefix_distance(depth, max_distance) for depth in range(BITS + 1)]
    )
    prefix_masks = np.array(
        [2**BITS - 2 ** (BITS - depth) for depth in range(BITS + 1)], np.uint64
    )
    vertex_ids, vertex_by_key = np.unique(vertex_ids, return_inverse=True)
    groups = np.arange(len(vertex_ids))
    group_by_node = np.arange(len(trie.depth))
    key_by_node = trie.keys[trie.first]
    stack = [(trie.left[branch_nodes], trie.right[branch_nodes])]
    matches = []
    n_matches = 0
    while stack:
        nodes_a, nodes_b = stack.pop()
        if len(nodes_a) > _PAIRS_PER_STEP:
            stack.append((nodes_a[_PAIRS_PER_STEP:], nodes_b[_PAIRS_PER_STEP:]))
            nodes_a = nodes_a[:_PAIRS_PER_STEP]
            nodes_b = nodes_b[:_PAIRS_PER_STEP]
        shallower = np.where(
            trie.depth[nodes_a] <= trie.depth[nodes_b], nodes_a, nodes_b
        )
        deeper, depth = nodes_a + nodes_b - shallower, trie.depth[shallower]
        distance = np.bitwise_count(
            (key_by_node[nodes_a] ^ key_by_node[nodes_b]) & prefix_masks[depth]
        )
        is_candidate = (distance <= distance_limits[depth]) & (
            group_by_node[nodes_a] != group_by_node[nodes_b]
        )

        is_match = is_candidate & (depth == BITS)
        should_expand = is_candidate & (depth < BITS)
        matches.append(vertex_by_key[np.stack([nodes_a[is_match], nodes_b[is_match]])])
        n_matches += matches[-1].shape[1]
        if should_expand.any():
            shallower = shallower[should_expand]
            deeper = deeper[should_expand]
            stack.append(
                (
                    np.concatenate([trie.left[shallower], trie.right[shallower]]),
                    np.concatenate([deeper, deeper]),
                )
            )
        if n_matches > len(vertex_ids) // 4 or not stack:
            groups = _union_groups(groups, np.concatenate(matches, axis=1))
            matches = []
            n_matches = 0
            group_by_node = _get_node_groups(trie, groups[vertex_by_key])
    is_non_root = groups != np.arange(len(vertex_ids))
    return vertex_ids[is_non_root], vertex_ids[groups[is_non_root]]


def _union_groups(groups: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Run vectorized union-find, labeling each element with the minimum element of its connected component."""
    while (edges := groups[edges[:, groups[edges[0]] != groups[edges[1]]]]).size:
        np.minimum.at(groups, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(groups, groups[groups]):
            groups = groups[groups]
    return groups


def _get_node_groups(trie: Trie, group_by_key: np.ndarray) -> np.ndarray:
    """Return the group shared by each node's keys, or a unique negative sentinel if they span several groups."""
    run_ids = np.cumsum(np.diff(group_by_key, prepend=0) != 0)
    is_uniform = run_ids[trie.first] == run_ids[trie.last]
    return np.where(
        is_uniform, group_by_key[trie.first], -1 - np.arange(len(trie.depth))
    )
