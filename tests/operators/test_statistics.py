import numpy as np
import pytest

from fixcast.operators import quantiles
from fixcast.operators.moments import GroupedMoments
from fixcast.operators.scaling import Scaler, correlations
from fixcast.session import create_local_df
from tests.support import rows

GROUPS = {
    "skewed": np.random.default_rng(1).lognormal(size=301).tolist(),
    "repeats": [0.0] * 90 + [1.0] * 9 + [-4.0],
    "gap": [1.0, 2.0, 3.0, 100.0],
    "single": [7.0],
}


def make_long_df(spark):
    records = [
        (name, value) for name, group in GROUPS.items() for value in [*group, None]
    ]
    return create_local_df(spark, records, "name string, value double")


def reference_box_statistics(group):
    values = np.array(group)
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    inliers = values[
        (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
    ]
    whiskers = min(inliers.min(), q1), max(inliers.max(), q3)
    return (
        len(values),
        values.min(),
        whiskers[0],
        q1,
        median,
        q3,
        whiskers[1],
        values.max(),
        len(values) - len(inliers),
    )


def test_box_statistics_match_numpy(any_spark):
    result = {
        name: stats
        for name, *stats in quantiles.box_statistics(
            make_long_df(any_spark), ["name"]
        ).collect()
    }
    assert result == {
        name: pytest.approx(reference_box_statistics(group))
        for name, group in GROUPS.items()
    }


def test_all_non_median_values_are_outliers_when_iqr_is_zero(spark):
    outliers = quantiles.find_outliers(make_long_df(spark), ["name"]).where(
        "name = 'repeats'"
    )
    assert rows(outliers) == [("repeats", -4.0, "low")] + [("repeats", 1.0, "high")] * 9


def test_pooled_moments_match_moments_of_union(spark):
    moments = GroupedMoments.of(make_long_df(spark).toDF("name", "x"), ["x"], ["name"])
    pooled = moments.where(lambda group: group.name != "gap").pooled()["x"]
    values = GROUPS["skewed"] + GROUPS["repeats"] + GROUPS["single"]
    assert (pooled.count, pooled.mean, pooled.variance) == pytest.approx(
        (402, np.mean(values), np.var(values))
    )


def test_scaler_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = create_local_df(
        spark, [(1, 0.1), (3, 0.1), (None, 0.1)] * 7, "x bigint, constant double"
    ).repartition(5)
    scaled = Scaler.fit(df, df.columns).apply(df).distinct()
    assert rows(scaled) == [
        (None, 0.0),
        (pytest.approx(-1), 0.0),
        (pytest.approx(1), 0.0),
    ]


def test_correlations_are_numerically_stable_with_large_offset(spark):
    x, noise = np.random.default_rng(2).integers(0, 100, (2, 200))
    records = [
        (a + 10**12, b - a, 0.1)
        for a, b in zip(x.tolist(), noise.tolist(), strict=True)
    ]
    df = create_local_df(spark, records, "x bigint, y bigint, constant double")
    result = {(a, b): r for a, b, r in correlations(df, df.columns).collect()}
    assert (
        result["x", "y"]
        == result["y", "x"]
        == pytest.approx(np.corrcoef(x, noise - x)[0, 1], rel=1e-5)
    )
    assert result["x", "x"] == 1
    assert [r for pair, r in result.items() if "constant" in pair] == [None] * 5
