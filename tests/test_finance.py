"""Tests for revenue and profit reports and the gold tables."""

import shutil
from decimal import Decimal
from pathlib import Path

import pytest

from supplyloom.plans.finance import jobs as finance
from supplyloom.plans.gold import jobs as gold
from supplyloom.plans.gold.tables import GOLD_TABLES
from supplyloom.sources.bronze import Bronze
from supplyloom.statements import load_statement
from tests.comparing import assert_matches_sql
from tests.rough_tables import write_table
from tests.sample_rows import stock_count, header, line, collect_sorted, price, purchase


@pytest.fixture
def small_company(given):
    january = dict(payment_period="2025-01")
    return given(
        order_header=[header("1"), header("1")],
        order_item=[
            line("1", 3),
            line("1", 1, product_id="Q"),
            line("1", product_id="unpriced"),
            line("no header"),
        ],
        price_condition=[price(250, list_price_ex_tax=50), price(250, product_id="Q")],
        po_item=[purchase("a", 300, product_id="P"), purchase("b", 80, "indirect")],
        payroll=[
            dict(department="manufacturing", base_salary=90, allowances=10, **january),
            dict(base_salary=70, **january),
        ],
        transport_cost=[
            dict(cost_type="freight", cost_amount=35, billing_date="2025-02-28"),
            dict(cost_type="expedite", cost_amount=15, billing_date="2025-02-28"),
        ],
        inventory_record=[
            stock_count("2025-01", 3, snapshot_date="2025-01-31"),
            stock_count("2025-02", 3, snapshot_date="2025-02-28"),
        ],
    )


def test_cost_profit_report(spark, small_company, output):
    report = finance.cost_profit_report(
        spark, small_company, output.folder, tax_rate=Decimal(0)
    )
    items = {row.item: row[1:] for row in report.collect()}
    assert items["revenue"] == (1000, 1.0, None)
    assert items["direct_materials"] == (300, 0.3, 0.5)
    assert items["cogs"] == (450, 0.45, None)
    assert items["sga"] == (150, 0.15, None)
    assert items["gross_profit"] == (550, 0.55, None)
    assert items["operating_profit"] == (400, 0.4, None)
    assert collect_sorted(output.read("skipped_order_lines")) == [(2, 1, 1)]


@pytest.mark.parametrize("tables", ["rough_dir", "empty_dir"])
def test_reports_built_together_match_reference_sql(spark, request, output, tables):
    folder = request.getfixturevalue(tables)
    finance.build_finance_reports(spark, folder, output.folder)
    reports = {path.name for path in Path(output.folder).iterdir()} - {
        "monthly_cost_blocks"
    }
    assert len(reports) == 5
    for name in reports:
        assert_matches_sql(output.read(name), load_statement(name), folder)


def test_expenses_are_allocated_by_revenue(spark, small_company):
    result = gold.ebitda_by_product(spark, small_company)
    actual = collect_sorted(
        result, "product_id", "revenue", "operating_expenses", "ebitda"
    )
    assert actual == [("P", 825, 187.5, 337.5), ("Q", 275, 62.5, 212.5)]


def test_products_are_classified_by_item_master_predicate(spark, given):
    folder = given(
        order_header=[header("1")],
        order_item=[line("1", 3), line("1", 1, product_id="unknown")],
        price_condition=[price(100), price(100, product_id="unknown")],
        item_master=[dict(product_id="P", item_hierarchy="PHEV/suv")],
    )
    assert collect_sorted(gold.ev_share(spark, folder), "ev_sales_share") == [(0,)]
    share_with_phev = gold.ev_share(
        spark, folder, electric="item_hierarchy RLIKE '^(PH)?EV/'"
    )
    assert collect_sorted(share_with_phev, "ev_sales_share") == [(0.75,)]


def test_inventory_rotation_is_null_for_month_without_purchases(spark, small_company):
    rotation = collect_sorted(gold.inventory_rotation(spark, small_company))
    assert rotation == [("2025-01", 300, 150, 15.0), ("2025-02", 0, 150, None)]


def test_emergency_transport_share_is_grouped_by_billing_month(spark, small_company):
    shares = gold.emergency_transport_share(spark, small_company)
    assert collect_sorted(shares) == [("2025-02", 50, 15, 0.3)]


@pytest.mark.parametrize("name", GOLD_TABLES)
def test_gold_table_reads_exactly_its_declared_inputs(spark, rough_dir, name):
    files = getattr(gold, name)(spark, rough_dir).inputFiles()
    assert {Path(path).stem for path in files} == set(GOLD_TABLES[name].inputs)


def test_refresh_is_idempotent_and_rewrites_only_affected_partitions(
    spark, given, output
):
    base_dir = given(
        order_header=[
            header("jan"),
            header("feb", "2025-02-01"),
            header("undated", None),
        ],
        price_condition=[price("0.05")],
    )

    def apply_batch(delivery_id, *order_ids):
        lines = Bronze(spark, given(order_item=list(map(line, order_ids)))).order_item
        return gold.refresh_gold_months(
            spark, base_dir, output.folder, new_lines=lines, delivery_id=delivery_id
        )

    first_run = apply_batch("first", "jan", "feb", "undated")
    apply_batch("second", "feb")
    replayed = apply_batch("second", "feb")
    # Each line is worth 0.055; rounding February's two lines before summing would give 0.12.
    assert collect_sorted(replayed) == [
        ("2025-01", "P", Decimal("0.06"), False),
        ("2025-02", "P", Decimal("0.11"), True),
    ]
    [unchanged_file] = set(first_run.inputFiles()) & set(replayed.inputFiles())
    assert "year_month=2025-01" in unchanged_file
