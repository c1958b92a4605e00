"""Verify distributed row numbers, ranks and running totals against in-memory results."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, count, desc

from supplyloom.operators import ordering, profiling

pytestmark = pytest.mark.usefixtures("many_partitions")

GROUPS = ["hot", "hot", "hot", "a", "b", "", None]


@pytest.fixture
def rows(spark):
    rng = random.Random(2)
    data = [(n, rng.choice(GROUPS), rng.randrange(-20, 60)) for n in range(600)]
    return spark.createDataFrame(data, "id int, team string, score int")


def collect_by_team(df):
    collected = df.collect()
    return [[row for row in collected if row.team == team] for team in set(GROUPS)]


def test_global_row_numbers_are_consecutive(rows):
    numbered_rows = ordering.add_row_number(rows, "number", ["score", "id"]).collect()
    sorted_rows = sorted(numbered_rows, key=lambda row: (row.score, row.id))
    assert [row.number for row in sorted_rows] == list(range(1, 601))


@pytest.mark.parametrize("broadcast_limit", ["-1", "10mb"])
def test_row_numbers_restart_in_each_group(rows, settings, broadcast_limit):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    for team in collect_by_team(
        ordering.add_row_number(rows, "number", ["score"], within=["team"])
    ):
        team.sort(key=lambda row: row.number)
        assert [row.number for row in team] == list(range(1, len(team) + 1))
        assert [row.score for row in team] == sorted(row.score for row in team)


@pytest.mark.parametrize("most_rows", [0, 150, 600])
def test_row_numbers_are_independent_of_window_size_threshold(
    rows, monkeypatch, most_rows
):
    monkeypatch.setattr(ordering, "MOST_ROWS_PER_WINDOW", most_rows)
    sizes = rows.groupBy("team").agg(count("*").alias("row_count"))
    teams = collect_by_team(
        ordering.add_row_number_by_group(
            rows, "number", ["score", "id"], ["team"], sizes
        )
    )
    assert sum(map(len, teams)) == 600
    for team in teams:
        team.sort(key=lambda row: (row.score, row.id))
        assert [row.number for row in team] == list(range(1, len(team) + 1))


def test_ties_share_a_rank(rows):
    for team in collect_by_team(
        ordering.add_rank(rows, "place", [desc("score")], within=["team"])
    ):
        assert all(
            row.place == 1 + sum(other.score > row.score for other in team)
            for row in team
        )


def test_running_total(rows):
    for team in collect_by_team(
        ordering.add_running_total(rows, "so_far", "score", ["id"], within=["team"])
    ):
        team.sort(key=lambda row: row.id)
        assert [row.so_far for row in team] == list(
            accumulate(row.score for row in team)
        )


def test_exact_statistics_match_numpy(rows):
    non_null_df = rows.dropna().withColumn("score", col("score").cast("double"))
    quantiles = {"lowest": 0.0, "third": 1 / 3, "median": 0.5, "highest": 1.0}
    collected = non_null_df.collect()
    for stats in profiling.compute_exact_statistics(
        non_null_df, "team", "score", quantiles
    ).collect():
        scores = [row.score for row in collected if row.team == stats.team]
        for name, quantile in quantiles.items():
            assert stats[name] == pytest.approx(np.quantile(scores, quantile))
        assert (stats.mean, stats.std) == pytest.approx(
            (np.mean(scores), np.std(scores, ddof=1))
        )
