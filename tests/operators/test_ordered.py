import random

from fixcast.operators import ordered
from fixcast.session import create_local_df
from tests.support import rows

SCHEMA = "team string, major double, minor bigint, value bigint"


def make_rows():
    rng = random.Random(3)
    teams = (
        ["big"] * 300
        + ["other big"] * 100
        + [f"small {n % 40}" for n in range(100)]
        + [""]
    )
    majors = [-1e300, -0.1, 0.0, 0.1, 0.1 + 2e-17, 1 / 3, 5.0]
    return [
        (
            team,
            rng.choice(majors),
            2**62 + index,
            rng.choice([None, None, rng.randint(-9, 9)]),
        )
        for index, team in enumerate(teams)
    ]


def reference_running_values(records):
    for team in {row[0] for row in records}:
        group = sorted(row for row in records if row[0] == team)
        values = [row[3] for row in group]
        non_null = [value for value in values if value is not None]
        for index, row in enumerate(group):
            preceding = [value for value in values[:index] if value is not None]
            lag = (values[index - 1],) if index else None
            lead = (values[index + 1],) if index + 1 < len(group) else None
            yield *row, sum(preceding), sum(non_null) if non_null else None, max(
                preceding, default=None
            ), lag, lead


def test_running_values_match_reference(any_spark):
    records = make_rows()
    result = ordered.with_running_values(
        create_local_df(any_spark, records, SCHEMA),
        ["team"],
        ["major", "minor"],
        before=ordered.sum_before("value"),
        overall=ordered.sum_overall("value"),
        highest=ordered.max_before("value"),
        previous=ordered.previous_row("value"),
        following=ordered.next_row("value"),
    )
    assert rows(result) == rows(reference_running_values(records))


def test_window_partition_size_is_bounded(large_spark):
    df = create_local_df(large_spark, make_rows(), SCHEMA)
    order = ordered.GroupOrder.planned(df, ["team"], ["major", "minor"])
    assert (
        max(
            row["count"]
            for row in order.ranged(df).groupBy("team", "_range").count().collect()
        )
        == 12
    )


def test_small_groups_are_not_split_into_ranges(large_spark):
    df = large_spark.range(500).selectExpr("id % 100 AS team", "id")
    assert not ordered.GroupOrder.planned(df, ["team"], ["id"]).cuts


def test_group_can_span_thousands_of_ranges(large_spark):
    df = large_spark.range(30_000).selectExpr("int(id > 5) AS team", "id")
    ranked = ordered.with_running_values(
        df, ["team"], ["id"], earlier=ordered.sum_before("1")
    )
    assert ranked.where("earlier = id - 6 * team").count() == 30_000
