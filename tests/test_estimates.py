"""Tests for sketch error bounds and model accuracy on held-out data."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from supplyloom.operators import relations, spend
from supplyloom.operators.joins import stack
from supplyloom.plans.logistics import jobs as logistics
from supplyloom.plans.planning import jobs as planning
from supplyloom.plans.procurement import jobs as procurement
from supplyloom.sources.schemas import SCHEMAS
from supplyloom.statements import load_statement
from tests.comparing import assert_same_rows, connect_duckdb
from tests.rough_tables import generate_dirty_rows
from tests.sample_rows import header, line, collect_sorted, purchase

FIRST_WEEK = date(2025, 11, 30)


@pytest.fixture(params=["sample_dir", "rough_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_values_by_group(folder, sql):
    """Return the sorted values of a query's last column, grouped by the other columns."""
    groups = defaultdict(list)
    for *key, value in connect_duckdb(folder).execute(sql).fetchall():
        groups[tuple(key)].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def assert_near_ranks(estimates, levels, values):
    assert list(estimates) == sorted(estimates)
    for estimate, level in zip(estimates, levels, strict=True):
        assert estimate in values
        assert bisect_left(values, estimate) <= (level + 0.005) * len(values)
        assert bisect_right(values, estimate) >= (level - 0.005) * len(values)


def assert_quartiles_accurate(spark, folder):
    sql = "SELECT material_category, line_total_incl_tax AS v FROM po_item WHERE v IS NOT NULL"
    exact = query_values_by_group(folder, sql)
    for row in procurement.approx_purchase_quartiles(spark, folder).collect():
        values = exact.pop(row[:1])
        assert row[1:4] == (len(values), values[0], values[-1])
        assert_near_ranks(row[4:], [0.25, 0.5, 0.75], values)
    assert not exact


def test_purchase_quartiles(spark, folder):
    assert_quartiles_accurate(spark, folder)


def test_quartiles_for_group_larger_than_sketch(spark, given):
    rng = random.Random(1)
    rows = [purchase("A", f"{rng.lognormvariate(10, 2):.2f}") for _ in range(60_000)]
    assert_quartiles_accurate(spark, given(po_item=rows))


def test_lead_time_quantiles(spark, folder):
    exact = query_values_by_group(
        folder,
        """SELECT carrier_name, transportation_mode,
            (epoch_us(actual_arrival_timestamp) - epoch_us(order_timestamp)) // 3600000000
        FROM shipment_item JOIN (SELECT DISTINCT * FROM order_header) USING (order_id)
        WHERE actual_arrival_timestamp >= order_timestamp""",
    )
    for row in logistics.approx_delivery_lead_times(spark, folder).collect():
        hours = exact.pop(row[:2])
        assert row.line_count == len(hours)
        assert_near_ranks(row[3:], [0.5, 0.9, 0.99], hours)
    assert not exact


def test_distinct_counts(spark, folder):
    sql = """
        SELECT label, count(*), count(DISTINCT nullif(purchase_order_id, '')),
            count(DISTINCT nullif(supplier_id, '')),
            count(DISTINCT [supplier_id, material_id])
                FILTER (supplier_id <> '' AND material_id <> '')
        FROM po_item,
            unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) t (label)
        WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1"""
    approx_rows = sorted(procurement.approx_purchase_distincts(spark, folder).collect())
    exact_rows = connect_duckdb(folder).execute(sql).fetchall() or [("all", 0, 0, 0, 0)]
    for actual, expected in zip(approx_rows, exact_rows, strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_distinct_counts_ignore_duplicates_and_row_order(spark):
    lines = spark.range(40_000, numPartitions=1).selectExpr(
        "DATE '2025-01-01' + int(id div 30000 * 365) AS order_date",
        "string(id) AS purchase_order_id",
        "string(id % 7001) AS supplier_id",
        "string(id % 3) AS material_id",
    )
    duplicated = lines.union(lines).repartition(5).sortWithinPartitions("supplier_id")
    baseline, actual = (
        collect_sorted(spend.estimate_distinct_counts(df)) for df in (lines, duplicated)
    )
    assert actual == [
        (label, 2 * line_count, *estimates)
        for label, line_count, *estimates in baseline
    ]


def test_demand_forecast_is_comparable_to_baseline_on_holdout_weeks(
    spark, folder, output
):
    sql = """SELECT product_id, location_id, order_timestamp::DATE, coalesce(quantity, 0)::DOUBLE
        FROM order_item JOIN (SELECT DISTINCT * FROM order_header) USING (order_id)
        WHERE product_id IS NOT NULL AND location_id IS NOT NULL AND order_timestamp IS NOT NULL"""
    demand = defaultdict(lambda: defaultdict(float))
    for product, site, day, quantity in connect_duckdb(folder).execute(sql).fetchall():
        demand[product, site][(day - FIRST_WEEK).days // 7] += quantity
    weeks = [FIRST_WEEK + timedelta(weeks=offset) for offset in range(4)]
    expected = [
        (*key, week)
        for key, series in demand.items()
        if min(series) < 0
        for week in weeks
    ]
    predicted = planning.learn_demand_quantiles(spark, folder, output.folder).collect()
    assert sorted(row[:3] for row in predicted) == sorted(expected)

    def pinball_loss(actual, quantiles):
        errors = zip((0.1, 0.5, 0.9), (actual - quantile for quantile in quantiles))
        return (
            sum(max(level * error, (level - 1) * error) for level, error in errors) / 3
        )

    model_loss = baseline_loss = 0
    for row in predicted:
        assert 0 <= row.p10 <= row.p50 <= row.p90
        series = demand[row[:2]]
        actual, history = series[weeks.index(row.forecast_week)], sorted(
            series[n] for n in range(-104, 0)
        )
        model_loss += pinball_loss(actual, row[3:]) / len(predicted)
        baseline_loss += pinball_loss(
            actual, [max(history[n - 1], 0) for n in (11, 52, 94)]
        ) / len(predicted)
    assert len(predicted) < 400 or model_loss <= 1.1 * baseline_loss
    [(_, *reported_losses)] = output.read("demand_forecast_losses").fillna(0).collect()
    assert reported_losses == pytest.approx([model_loss, baseline_loss])
    assert output.read("learnt_demand_forecast").schema == SCHEMAS["demand_forecast"]


def test_seasonal_forecast_does_not_leak_future_orders(spark, given):
    def run_forecast(last_week):
        days = [FIRST_WEEK + timedelta(weeks=n, days=3) for n in range(-156, last_week)]
        quantities = [
            100 if day > FIRST_WEEK else 30 if day.month == 12 else 5 for day in days
        ]
        folder = given(
            order_header=[header(day, day) for day in days],
            order_item=[line(day, quantity) for day, quantity in zip(days, quantities)],
        )
        return collect_sorted(planning.learn_demand_quantiles(spark, folder))

    without_future_orders = run_forecast(last_week=0)
    assert without_future_orders == run_forecast(last_week=4)
    assert {row[-1] for row in without_future_orders} == {30}


def test_forecast_uses_full_order_history(spark, given):
    days = [date(2022, 1, 5) + timedelta(weeks=week) for week in range(30)]
    folder = given(
        order_header=[header(d, d) for d in days], order_item=[line(d, 5) for d in days]
    )
    forecast = planning.learn_demand_quantiles(
        spark, folder, first_week=date(2026, 6, 7), weeks=1
    )
    assert collect_sorted(forecast, "p10", "p50", "p90") == [(0, 0, 5)]


def area_under_roc(predictions):
    negatives = sorted(score for score, late in predictions if late is False)
    doubled_ranks = [
        bisect_left(negatives, s) + bisect_right(negatives, s)
        for s, late in predictions
        if late
    ]
    return sum(doubled_ranks) / 2 / len(doubled_ranks) / len(negatives)


def test_late_receipt_model_outperforms_supplier_late_rate_baseline(
    spark, sample_dir, output
):
    sql = """
        WITH lines AS (
            SELECT DISTINCT *, received_date > expected_delivery_date AS late FROM po_item
            WHERE expected_delivery_date IS NOT NULL
        ), settled AS (
            SELECT * FROM lines WHERE order_date < '2025-07-01' AND received_date < '2025-07-01'
        )
        SELECT purchase_order_id, line_number, late, coalesce(
            (SELECT avg(late::INTEGER) FROM settled s WHERE s.supplier_id = l.supplier_id),
            (SELECT avg(late::INTEGER) FROM settled))
        FROM lines l WHERE order_date >= '2025-07-01' ORDER BY 1, 2"""
    baseline = connect_duckdb(sample_dir).execute(sql).fetchall()
    scores = sorted(
        procurement.learn_late_receipts(spark, sample_dir, output.folder).collect()
    )
    assert [row[:3] for row in scores] == [row[:3] for row in baseline]
    model_auc, baseline_auc = (
        area_under_roc([(r[3], r[2]) for r in rows]) for rows in (scores, baseline)
    )
    assert model_auc > baseline_auc
    metrics = output.read("late_receipt_evaluation").collect()
    auc_by_scorer = {row.scorer: row.area_under_roc for row in metrics}
    assert auc_by_scorer == pytest.approx(
        {"late_probability": model_auc, "baseline": baseline_auc}
    )
    open_lines = procurement.score_open_purchases(
        spark, sample_dir, model_dir=metrics[0].model_dir
    )
    rescored = {row[:2]: row.late_probability for row in open_lines.collect()}
    assert all(
        rescored[row[:2]] == row.late_probability
        for row in scores
        if row.was_late is None
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, given):
    def predict_probabilities(received_date):
        rows = generate_dirty_rows("po_item", seed=4)
        for row in rows:
            if row["order_date"] and row["order_date"] >= date(2025, 7, 1):
                row["received_date"] = received_date
        scores = procurement.learn_late_receipts(spark, given(po_item=rows))
        return collect_sorted(scores.drop("was_late"))

    assert predict_probabilities(date(2020, 1, 1)) == predict_probabilities(
        date(2030, 1, 1)
    )


def test_open_lines_from_late_supplier_have_highest_risk(spark, given):
    def make_purchase(order_id, supplier_id, month, received_day=None):
        dates = dict(
            order_date=date(2025, month, 1), expected_delivery_date=date(2025, month, 8)
        )
        received = received_day and date(2025, month, received_day)
        return purchase(
            order_id, supplier_id=supplier_id, received_date=received, **dates
        )

    history = [
        make_purchase(f"{supplier} {n}", supplier, n % 6 + 1, day)
        for supplier, day in [("slow", 20), ("quick", 8)]
        for n in range(60)
    ]
    open_lines = [
        make_purchase(name, name, 7) for name in ("quick", "new", "slow", "slow")
    ]
    scores = procurement.score_open_purchases(
        spark, given(po_item=history + open_lines)
    )
    by_risk = scores.orderBy("late_probability").collect()
    assert [row.supplier_id for row in by_risk] == ["quick", "new", "slow"]
    assert by_risk[0].late_probability < 0.2 and by_risk[-1].late_probability > 0.8


def test_late_probability_defaults_to_half_without_history(spark, given):
    first_purchase = purchase(
        "A", order_date="2025-08-01", expected_delivery_date="2025-08-08"
    )
    scores = procurement.learn_late_receipts(spark, given(po_item=[first_purchase]))
    assert collect_sorted(scores) == [("A", 1, None, 0.5)]


def test_supply_relation_changes_are_exact_at_low_cardinality(spark, folder):
    exact = (
        connect_duckdb(folder)
        .execute(load_statement("exact_supply_relation_changes"))
        .fetchall()
    )
    assert_same_rows(
        procurement.approx_supply_relation_changes(spark, folder).collect(), exact
    )


def test_supply_relation_sketches_bound_size_and_error_at_high_cardinality(
    spark, output
):
    ranges = {
        "2024-12": (0, 1_000_000),
        "2025-01": (900_000, 1_500_000),
        "2025-02": (5, 1_000_000),
    }
    ids = "string(id div 1000) AS supplier_id", "string(id % 1000) AS material_id"
    lines = stack(
        spark.range(*ranges[m]).selectExpr(*ids, f"DATE '{m}' order_date")
        for m in ranges
    )
    sketches = output.write("sketches", relations.build_monthly_sketches(lines))
    assert sketches.agg(F.max(length("sketch"))).first()[0] < 2 << 20
    estimates = {
        row[:2]: row[2:] for row in relations.compare_periods(sketches).collect()
    }
    periods = dict(before=("2025-01", "2025-01"), after=("2025-02", "2026-01"))
    estimates["spans"] = procurement.compare_supply_periods(
        sketches=sketches, **periods
    ).first()
    exact = {
        ("2024-12", "2025-01"): (100_000, 500_000, 900_000),
        ("2024-12", "2025-02"): (999_995, 0, 5),
        ("2025-01", "2025-02"): (100_000, 899_995, 500_000),
        ("2024", "2025"): (999_995, 500_000, 5),
        "spans": (100_000, 899_995, 500_000),
    }
    assert estimates.keys() == exact.keys()
    for pair, counts in exact.items():
        assert tuple(estimates[pair]) == pytest.approx(counts, abs=0.005 * sum(counts))
