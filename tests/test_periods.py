"""Verify validity period operators against a day-by-day reference implementation."""

import random
from datetime import date, timedelta
from itertools import groupby

import pytest

from supplyloom.operators import periods

pytestmark = pytest.mark.usefixtures("many_partitions")

# The range spans the Unix epoch to cover both negative and positive day numbers.
DAYS = [date(1969, 11, 20) + timedelta(n) for n in range(90)]
KEYS = "abcdef"
PERIOD_SCHEMA = "key string, valid_from date, valid_to date, value int"


def random_periods(seed, count):
    rng = random.Random(seed)
    period_rows = []
    for _ in range(count):
        start = rng.choice(DAYS[:60])
        end = start + timedelta(rng.choice([0, 1, 2, 7, 25]))
        period_rows.append(
            (rng.choice(KEYS[:-1] + "aa"), start, end, rng.randrange(50))
        )
    return sorted(period_rows + period_rows[:5])


def days_in_range(start, end):
    return [day for day in DAYS if start <= day <= end]


def periods_covering_day(rows, key, day):
    return [row for row in rows if row[0] == key and row[1] <= day <= row[2]]


def summarise_covered_days(rows, agg_func):
    return [
        (key, day, agg_func(covering_periods))
        for key in KEYS
        for day in DAYS
        if (covering_periods := periods_covering_day(rows, key, day))
    ]


def expand_to_days(timeline):
    return sorted(
        (key, day, value)
        for key, *period, value in timeline
        for day in days_in_range(*period)
    )


@pytest.fixture
def rows():
    return random_periods(seed=3, count=70) + [("f", DAYS[10], date.max, 9)]


def test_trim_overlaps_assigns_each_day_to_earliest_period(spark, rows):
    trimmed = periods.trim_overlaps(
        spark.createDataFrame(rows, PERIOD_SCHEMA), ["key"], ["value"]
    )
    assert expand_to_days(trimmed.collect()) == summarise_covered_days(
        rows, lambda covering: min(covering)[3]
    )


def test_count_covering_periods(spark, rows):
    counts = periods.count_covering_periods(
        spark.createDataFrame(rows, PERIOD_SCHEMA), ["key"], "cover"
    )
    assert expand_to_days(counts.collect()) == summarise_covered_days(rows, len)


def test_find_overlaps_counts_days_covered_by_any_earlier_row(spark, rows):
    result = periods.find_overlaps(
        spark.createDataFrame(rows, PERIOD_SCHEMA), ["key"], "value"
    )
    overlap_counts = [
        (
            *row,
            sum(
                bool(periods_covering_day(rows[:index], row[0], day))
                for day in days_in_range(row[1], row[2])
            ),
        )
        for index, row in enumerate(rows)
    ]
    assert sorted(map(tuple, result.collect())) == sorted(
        row for row in overlap_counts if row[-1]
    )


def test_add_max_valid_value(spark, rows):
    rows.append(("e", date.min, date.max, 20))
    days_df = spark.createDataFrame(
        [(k, d) for k in KEYS for d in DAYS], "key string, day date"
    )
    periods_df = spark.createDataFrame(rows, PERIOD_SCHEMA)
    result = periods.add_max_valid_value(days_df, periods_df, ["key"], "day", "value")
    expected = [
        (
            key,
            day,
            max((row[3] for row in periods_covering_day(rows, key, day)), default=None),
        )
        for key in KEYS
        for day in DAYS
    ]
    assert sorted(map(tuple, result.collect())) == expected


def test_split_periods_by_overlay_returns_maximal_intervals(spark):
    base_periods = random_periods(seed=4, count=30) + [("f", DAYS[0], DAYS[5], 1)]
    overlay = random_periods(seed=5, count=40) + [("b", DAYS[50], date.max, 0)]
    input_dfs = (
        spark.createDataFrame(rows, PERIOD_SCHEMA) for rows in (base_periods, overlay)
    )
    expected = []
    for key, start, end, value in base_periods:
        flagged_days = [
            (bool(periods_covering_day(overlay, key, day)), day)
            for day in days_in_range(start, end)
        ]
        for in_overlay, run in groupby(flagged_days, lambda item: item[0]):
            run_days = [day for _, day in run]
            expected.append((key, run_days[0], run_days[-1], value, in_overlay))
    actual = periods.split_periods_by_overlay(*input_dfs, ["key"], "during").collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
