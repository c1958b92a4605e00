"""Tests for stock coverage, derived stock history and the month-end close."""

from datetime import date

from supplyloom.plans.inventory import jobs
from tests.sample_rows import stock_count, header, line, collect_sorted, shipped, update


def test_stock_is_replenished_to_one_month_of_supply(spark, given):
    demands = {"busy": [10, 0, 4, 9], "late": [0, 20, 0, 0], "returns": [0, -5, 0, 1]}
    folder = given(
        order_header=[header(month, f"2025-0{month + 1}-01") for month in range(4)],
        order_item=[
            line(month, quantity, product_id=product)
            for product, quantities in demands.items()
            for month, quantity in enumerate(quantities)
            if quantity
        ],
    )
    history = jobs.stock_roll_forward(
        spark, folder, first_month="2025-01", last_month="2025-04"
    )
    closing = [
        row[-1]
        for row in collect_sorted(history, "product_id", "year_month", "closing_stock")
    ]
    assert closing == [10, 8, 4, 9] + [13, 20, 18, 16] + [13, 16, 14, 13]


def test_sufficiency_validation_reports_monthly_status_and_summary(
    spark, given, output
):
    folder = given(
        order_header=[header("1")],
        order_item=[line("1", q, product_id=p) for p, q in zip("abcd", [5, 5, 5, 0])],
        inventory_record=[
            stock_count("2025-01", 5, "a", inventory_status="available"),
            stock_count("2025-01", 4, "b", inventory_status="available"),
            stock_count("2025-01", 9, "b", inventory_status="damaged"),
        ],
    )
    coverage = jobs.inventory_sufficiency_validation(
        spark, folder, output.folder, statuses=["available"]
    )
    assert collect_sorted(coverage, "product_id", "status", "shortage") == [
        ("a", "sufficient", None),
        ("b", "insufficient", 1),
        ("c", "no_inventory_data", None),
        ("d", "zero_demand", None),
    ]
    assert collect_sorted(output.read("inventory_sufficiency_summary")) == [
        (4, 1, 1, 1, 1, 0.25, False)
    ]
    assert collect_sorted(
        output.read("inventory_sufficiency_violations"), "product_id"
    ) == [("b",), ("c",)]


def test_current_stock_uses_latest_update(spark, given, output):
    folder = given(
        order_header=[header("1")],
        order_item=[line("1", 5, product_id=product) for product in "abc"],
        inventory_record=[
            update("2025-01-02", 3, "a"),
            update("2025-01-01", 9, "a"),
            update("2025-01-01", 5, "c"),
        ],
    )
    coverage = jobs.current_inventory_validation(
        spark, folder, output.folder, month="2025-01"
    )
    actual = collect_sorted(coverage, "product_id", "sufficient", "shortage")
    assert actual == [("a", False, 2), ("b", False, 5), ("c", True, 0)]
    assert collect_sorted(output.read("current_cover_totals")) == [(3, 1, 2, 7)]
    assert collect_sorted(output.read("current_stock_summary")) == [(2, 8, 4.0, 3, 5)]


def test_rerunning_month_end_close_rewrites_only_that_partition(spark, given, output):
    records = [
        stock_count("2025-11", 1),
        stock_count("2025-12", 2),
        update("2025-12-31 23:59:59", 3),
    ]
    folder = given(inventory_record=[*records, update("2026-01-01", 4)])
    first_run, rerun = (
        jobs.close_inventory_month(spark, folder, output.folder) for _ in range(2)
    )
    history = collect_sorted(rerun, "year_month", "inventory_quantity", "snapshot_date")
    assert history == [("2025-11", 1, None), ("2025-12", 3, date(2025, 12, 31))]
    assert collect_sorted(first_run) == collect_sorted(rerun)
    november_file, feed_file = sorted(
        set(first_run.inputFiles()) & set(rerun.inputFiles())
    )
    [rewritten_file] = set(rerun.inputFiles()) - {november_file, feed_file}
    assert "month=2025-11" in november_file and "month=2025-12" in rewritten_file


def test_ledger_handles_missing_stock_counts_and_computes_aging(spark, given):
    def make_shipment(month, quantity):
        return shipped(
            month, "1", quantity, location_id="L", actual_ship_timestamp=f"{month}-09"
        )

    stock_by_month = {"2025-01": 10, "2025-03": 3, "2025-04": 6, "2025/05": 1}
    shipped_by_month = {
        "2024-12": 50,
        "2025-01": 2,
        "2025-02": 1,
        "2025-03": 4,
        "2025-05": 70,
    }
    folder = given(
        inventory_record=[stock_count(*entry) for entry in stock_by_month.items()] * 2,
        shipment_item=[make_shipment(*entry) for entry in shipped_by_month.items()] * 2,
    )
    assert [
        row[2:] for row in collect_sorted(jobs.stock_movement_ledger(spark, folder))
    ] == [
        ("2025-01", None, 0, 2, 12, 0, 10, 0),
        ("2025-03", "2025-01", 10, 5, 0, 2, 3, 0),
        ("2025-04", "2025-03", 3, 0, 3, 0, 6, 3),
    ]
