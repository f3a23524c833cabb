import random

import numpy as np
import pytest

from fixcast.operators.drift import compute_drift
from fixcast.operators.pruning import MAX_RANGES, build_range_predicate
from fixcast.session import create_local_df
from tests.support import rows


def make_values_df(spark, values):
    return create_local_df(spark, zip(values), "value bigint")


def test_range_predicate_covers_all_keys_and_excludes_wide_gaps(spark):
    rng = random.Random(1)
    keys = [
        None,
        -(2**63),
        2**63 - 1,
        0,
        *[10**9 + rng.randrange(10**8) for _ in range(300)],
    ]
    predicate = build_range_predicate(make_values_df(spark, keys), "value")
    assert rows(
        make_values_df(spark, [*keys, 5, 10**8, 2 * 10**9, -7]).where(predicate)
    ) == rows(zip(keys))
    assert str(predicate).count(">=") <= MAX_RANGES
    assert (
        make_values_df(spark, keys)
        .where(build_range_predicate(make_values_df(spark, []), "value"))
        .isEmpty()
    )


def test_drift_matches_brute_force_ks_statistic(any_spark):
    rng = np.random.default_rng(1)
    baseline = rng.integers(0, 90, 400)
    current = rng.integers(10, 99, 150)
    ks_statistic = max(
        abs((baseline <= threshold).mean() - (current <= threshold).mean())
        for threshold in range(99)
    )
    result = compute_drift(
        make_values_df(any_spark, baseline.tolist()),
        make_values_df(any_spark, [None, *current.tolist()]),
        ["value"],
    )
    assert rows(result) == [
        (
            "value",
            400,
            151,
            1,
            pytest.approx(current.mean() - baseline.mean()),
            pytest.approx(ks_statistic),
        )
    ]


def test_drift_is_null_for_all_null_input_and_empty_for_empty_input(spark):
    assert rows(
        compute_drift(
            make_values_df(spark, [1]), make_values_df(spark, [None]), ["value"]
        )
    ) == [("value", 1, 1, 1, None, None)]
    assert compute_drift(
        make_values_df(spark, [1]), make_values_df(spark, []), ["value"]
    ).isEmpty()
