"""Tests for price lookup and price lists derived from master data."""

from datetime import date
from decimal import Decimal

import pytest

from supplyloom.operators import periods
from supplyloom.operators.pricing import SWEEP_CONFIG_KEY, PriceSchedule
from supplyloom.plans.pricing import jobs
from supplyloom.statements import load_statement
from tests.comparing import assert_matches_sql
from tests.sample_rows import header, line, collect_sorted, price


def prices_for(spark, given, conditions, orders):
    folder = given(
        price_condition=conditions,
        order_header=[
            header(n, customer_id=customer) for n, (customer, _) in enumerate(orders)
        ],
        order_item=[line(n, pricing_date=day) for n, (_, day) in enumerate(orders)],
    )
    priced_lines = collect_sorted(
        jobs.priced_order_lines(spark, folder), "order_id", "selling_price_ex_tax"
    )
    return [amount for _, amount in priced_lines]


def test_earlier_period_takes_precedence_on_overlap(spark, given):
    conditions = [
        price(900, "2024-01-01", "2024-01-31", "A"),
        price(950, "2024-01-01", "2024-01-01", "A"),
        price(950, "2024-02-01", "2025-12-31", "A"),
    ]
    days = ["2024-01-01", "2024-01-15", "2024-01-31", "2024-02-01", "2026-01-01"]
    actual = prices_for(spark, given, conditions, [("A", day) for day in days])
    assert actual == [950, 900, 900, 950, None]


def test_missing_dealer_price_falls_back_to_default(spark, given):
    conditions = [
        price(1000, "2024-01-01"),
        price(900, "2024-01-01", "2024-06-30", "A"),
    ]
    orders = [
        ("A", "2024-06-30"),
        ("A", "2024-07-01"),
        (None, "2024-06-30"),
        ("A", "2023-12-31"),
    ]
    assert prices_for(spark, given, conditions, orders) == [900, 1000, 1000, None]


def test_discount_rate_tolerance_is_inclusive(spark, given):
    rates = ["0.1001", "0.1002", None]
    conditions = [
        price(900, list_price_ex_tax=1000, discount_rate=rate) for rate in rates
    ]
    folder = given(price_condition=conditions)
    findings = collect_sorted(
        jobs.discount_rate_audit(spark, folder), "stated_rate", "reason"
    )
    assert findings == [(Decimal("0.1002"), "mismatch"), (None, "not_checkable")]


def test_price_versions_apply_schedule_and_report_id_collisions(spark, given, output):
    # The first two pairs both concatenate to 'P-A-B', so they hash to the same ID.
    pairs = [("P", "A-B"), ("P-A", "B"), ("P", "C")]
    terms = dict(list_price_ex_tax=4400, discount_rate="0.25")
    conditions = [price(1, product_id=p, customer_id=c, **terms) for p, c in pairs]
    folder = given(price_condition=conditions)
    schedule = PriceSchedule(
        ((date(2030, 1, 1), date.max),), Decimal("1.1"), years_back=1
    )
    versions = jobs.price_versions(spark, folder, output.folder, schedule=schedule)
    assert (
        collect_sorted(versions, "list_price_ex_tax", "selling_price_ex_tax")
        == [(4000, 3000)] * 3
    )
    assert (
        collect_sorted(output.read("price_id_collisions"), "product_id", "customer_id")
        == pairs[:2]
    )


def test_inverted_periods_are_stored_as_violations(spark, given, output):
    conditions = [
        price(1, "2025-02-01", "2025-01-31"),
        price(2, price_type="promotional"),
    ]
    jobs.price_condition_check(spark, given(price_condition=conditions), output.folder)
    assert collect_sorted(
        output.read("inverted_price_conditions"), "price_condition_id"
    ) == [("PC-1",)]
    assert collect_sorted(output.read("price_condition_totals")) == [(2, 1, 1, 0.5)]


@pytest.mark.parametrize("job", [jobs.priced_order_lines, jobs.price_match_violations])
def test_sweep_lookup_matches_sql_without_range_join(spark, rough_dir, settings, job):
    settings({SWEEP_CONFIG_KEY: "true"})
    result = job(spark, rough_dir)
    assert_matches_sql(result, load_statement(job.__name__), rough_dir)
    plan_nodes = result._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [node for node in plan_nodes if "Join " in node and "valid_" in node]


@pytest.mark.parametrize("count", [2, 1500])
def test_forward_fill_joins_one_row_per_line_for_any_period_count(spark, count):
    period_days = 1500 // count
    date_expr = "date_from_unix_date(int({}))".format
    bounds = (
        f"{date_expr(f'id * {period_days}')} valid_from",
        f"valid_from + {period_days - 1} valid_to",
    )
    timeline = spark.range(count).selectExpr("1 AS key", *bounds, "id AS price")
    lines = spark.range(30_000).selectExpr(
        "1 AS key", f"{date_expr('id % 1500')} AS day"
    )
    joined = lines.join(
        periods.forward_fill_timeline(lines, timeline, ["key"], "day"), ["key", "day"]
    )
    assert (
        joined.count()
        == joined.filter(f"price = unix_date(day) div {period_days}").count()
        == 30_000
    )
