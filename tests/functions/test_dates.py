from datetime import date, timedelta

from fixcast.functions import dates
from tests.support import evaluate

# Boundary values around the epoch and the start of a Monday, a new year and a leap day.
TIMESTAMPS = [
    boundary + offset
    for boundary in (0, 1_000_080_000, 1_009_843_200, 1_078_012_800)
    for offset in (-1, 0, 1)
]
DATES = [date(1970, 1, 1) + timedelta(days=ts // 86_400) for ts in TIMESTAMPS]


def test_date_and_year_use_utc(spark):
    assert evaluate(spark, dates.utc_date, TIMESTAMPS, "bigint") == DATES
    assert evaluate(spark, dates.utc_year, TIMESTAMPS, "bigint") == [
        day.year for day in DATES
    ]


def test_weeks_start_on_monday(spark):
    assert evaluate(spark, dates.week_start, TIMESTAMPS, "bigint") == [
        day - timedelta(day.weekday()) for day in DATES
    ]


def test_month_number_converts_to_first_day_of_month(spark):
    month_starts = evaluate(
        spark,
        lambda ts: dates.month_start(dates.month_number(ts)),
        [*TIMESTAMPS, None],
        "bigint",
    )
    assert month_starts == [*[day.replace(day=1) for day in DATES], None]
