"""Gold restatement recomputes stale months, writes only changed ones and matches a full rebuild."""

import pytest
from supplyloom.plans.gold.layer import MonthFilteredBronze
from supplyloom.plans.gold.tables import GOLD_TABLES
from supplyloom.runtime import run_in_parallel
from supplyloom.sources.bronze import SALES_TABLES, Bronze
from supplyloom.statements import load_statement
from tests.comparing import assert_matches_sql
from tests.rough_tables import write_table
from tests.sample_rows import stock_count, header, line, collect_sorted, price, purchase

JAN = "2025-01"
FEB = "2025-02"
MAR = "2025-03"
APR = "2025-04"
REVENUE_TABLES = {
    name for name, spec in GOLD_TABLES.items() if set(SALES_TABLES) <= set(spec.inputs)
}


@pytest.fixture
def company():
    """Return three months of bronze rows by table. The March order has a January pricing date."""
    delivery_fields = dict(promised_delivery_date="2025-06-01")
    return dict(
        order_header=[header(month, f"{month}-15") for month in (JAN, FEB, MAR)],
        order_item=[
            line(JAN, **delivery_fields),
            line(FEB, 2, f"{FEB}-15"),
            line(MAR, 3),
            line("lost"),
        ],
        price_condition=[
            price(100, f"{JAN}-01", f"{JAN}-31", list_price_ex_tax=5),
            price(200, f"{FEB}-01", list_price_ex_tax=7),
        ],
        item_master=[dict(product_id="P", product_name="Alvo")],
        partner_master=[dict(partner_id="S", partner_name="Steel")],
        po_item=[
            purchase("A", 10, supplier_id="S"),
            purchase("B", 20, order_date=f"{FEB}-20"),
        ],
        inventory_record=[
            stock_count(m, 1, snapshot_date=f"{m}-28") for m in (JAN, FEB)
        ],
        transport_cost=[
            dict(cost_id=m, cost_amount=9, billing_date=f"{m}-28") for m in (JAN, FEB)
        ],
        payroll=[
            dict(payroll_id=m, payment_period=m, base_salary=4)
            for m in (JAN, "", "2025/2")
        ],
    )


def stored_files(output):
    return {
        (name, path) for name in GOLD_TABLES for path in output.read(name).inputFiles()
    }


def assert_matches_full_rebuild(output, input_dir):
    def assert_table_matches(name):
        assert_matches_sql(output.read(name), load_statement(name), input_dir)

    run_in_parallel(output.spark, assert_table_matches, GOLD_TABLES)


def test_month_filter_reads_only_stale_months(spark, given, company, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    bronze = Bronze(spark, given(**company))
    february_bronze = MonthFilteredBronze(bronze, dict.fromkeys(company, {FEB}))
    assert collect_sorted(february_bronze.order_item, "order_id") == [(FEB,)]
    null_month_bronze = MonthFilteredBronze(bronze, {"order_item": {None}})
    assert collect_sorted(null_month_bronze.order_item, "order_id") == [("lost",)]
    plan = february_bronze.po_item._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_date,2025-02-01)" in plan
