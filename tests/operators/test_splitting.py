import hashlib
from collections import Counter

import pytest

from fixcast.operators.splitting import with_exact_split, with_split
from fixcast.session import create_local_df
from tests.support import rows


def test_bucket_is_derived_from_hash_of_seed_and_id(spark):
    bug_ids = [-5, 0, 2**63 - 1, *range(1, 50)]
    buckets = {
        bug_id: int(hashlib.md5(f"29:{bug_id}".encode()).hexdigest()[:8], 16) % 4
        for bug_id in bug_ids
    }
    expected = [
        (bug_id, bucket, ["train", "train", "cv", "test"][bucket])
        for bug_id, bucket in buckets.items()
    ]
    assert rows(
        with_split(create_local_df(spark, zip(bug_ids), "bug_id bigint"))
    ) == sorted(expected)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 7, 39_603])
def test_exact_splits_have_exact_sizes(spark, size):
    counts = Counter(
        dict(
            with_exact_split(spark.range(size).toDF("bug_id"))
            .groupBy("split")
            .count()
            .collect()
        )
    )
    n_held_out = size - size // 2
    assert (counts["train"], counts["cv"], counts["test"]) == (
        size // 2,
        n_held_out // 2,
        n_held_out - n_held_out // 2,
    )


def test_exact_splits_depend_on_seed_but_not_row_order(spark):
    bugs = spark.range(-1000, 1000).selectExpr("id * 1000000007 AS bug_id")
    assignments = rows(with_exact_split(bugs))
    assert assignments == rows(
        with_exact_split(bugs.orderBy(-bugs.bug_id).repartition(3))
    )
    assert assignments != rows(with_exact_split(bugs, seed=30))
    for name in ("train", "cv", "test"):
        is_negative = [bug_id < 0 for bug_id, split in assignments if split == name]
        assert sum(is_negative) / len(is_negative) == pytest.approx(0.5, abs=0.06)
