import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fixcast.llm.hamming_join import find_hamming_edges
from fixcast.llm.queries import near_duplicates
from fixcast.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from fixcast.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lower,
    prose,
    read_parquet_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import SHORT_JOB_SETTINGS, evaluate, rows, session_with


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        2**bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(2**bit)) > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    ).tolist()


def reference_connected_components(n_nodes, edges):
    parents = list(range(n_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def flip_random_bits(rng, value, n_bits):
    return value ^ sum(2**bit for bit in rng.sample(range(64), n_bits))


def assert_links_match_brute_force(spark, fingerprints, max_distance, **options):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = find_hamming_edges(
        create_local_df(spark, zip(signed), "fingerprint bigint"),
        max_distance,
        **options,
    ).collect()
    node_ids = {value: i for i, value in enumerate(signed)}
    components = reference_connected_components(
        len(fingerprints),
        [(node_ids[source], node_ids[target]) for source, target in edges],
    )
    assert components == reference_connected_components(
        len(fingerprints), find_close_pairs(fingerprints, max_distance)
    )
    return edges


def test_fingerprints_match_reference_on_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS[1:], "a b c d", "a b c d e", prose(1, 400_000)]
    assert [value % 2**64 for value in evaluate(spark, simhash, texts)] == list(
        map(fingerprint, texts)
    )


@pytest.mark.parametrize("max_distance", [0, 1, 4, 7])
def test_hamming_join_matches_brute_force_at_distance_boundary(spark, max_distance):
    rng = random.Random(max_distance)
    seeds = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(1000)]]
    fingerprints = {
        *seeds,
        *[
            flip_random_bits(rng, seed, max_distance + rng.randrange(2))
            for seed in seeds
        ],
    }
    assert_links_match_brute_force(spark, sorted(fingerprints), max_distance)


def test_dense_cluster_produces_few_edges(spark):
    rng = random.Random(1)
    fingerprints = sorted(
        {flip_random_bits(rng, 12345, rng.randrange(4)) for _ in range(1500)}
    )
    assert len(assert_links_match_brute_force(spark, fingerprints, 4)) < 5 * len(
        fingerprints
    )


def test_distributed_traversal_of_oversized_nodes_preserves_connectivity(spark):
    rng = random.Random(2)
    seeds = [rng.getrandbits(50) for _ in range(200)]
    fingerprints = sorted({*seeds, *[flip_random_bits(rng, seed, 4) for seed in seeds]})
    assert_links_match_brute_force(
        session_with(spark, SHORT_JOB_SETTINGS), fingerprints, 4, task_rows=20
    )


def test_grouping_handles_nulls_and_duplicate_ids(spark):
    docs = make_documents(
        spark,
        [None, " ", prose(1), prose(1), prose(1), prose(2), prose(3)],
        [9, 8, None, 5, 5, 9, None],
    )
    groups = find_near_duplicate_groups(
        with_clashing_columns(docs, "fingerprint", "leader")
    ).drop("fingerprint")
    assert rows(groups) == [
        (None, None),
        (None, 5),
        (5, 5),
        (5, 5),
        (8, 8),
        (9, 8),
        (9, 9),
    ]
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_keeps_one_row_per_group_with_skewed_groups(large_spark):
    original = prose(1, 4000)
    texts = [
        original + " appended",
        original.upper(),
        prose(2),
        prose(2),
        prose(3),
        *[prose(4)] * 60,
    ]
    docs = with_clashing_columns(
        make_documents(large_spark, texts, [2, 1, 3, 3, 3, *range(10, 70)]), "is_leader"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(1, original.upper()), (3, prose(2)), (3, prose(3)), (10, prose(4))]
    assert rows(deduplicated.select("doc_id", "text")) == rows(expected)


def test_query_matches_all_pairs_comparison(spark, sample_dir):
    docs = sorted(
        read_parquet_rows(sample_dir, "documents"),
        key=lambda document: document["doc_id"],
    )
    fingerprints = [fingerprint(document["text"]) for document in docs]
    roots = reference_connected_components(len(docs), find_close_pairs(fingerprints, 4))
    assert rows(near_duplicates(spark, sample_dir)) == [
        (document["doc_id"], f"{value:016x}", docs[root]["doc_id"])
        for document, value, root in zip(docs, fingerprints, roots, strict=True)
    ]
