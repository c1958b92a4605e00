"""Integration tests for jobs run in sequence on the same directory. All test data is synthetic."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from supplyloom.plans.bom import jobs as bom
from supplyloom.plans.dashboard import jobs as dashboard
from supplyloom.plans.exports.jobs import export_table
from supplyloom.plans.gold import jobs as gold
from supplyloom.plans.ingest import jobs as ingest
from supplyloom.plans.inventory import jobs as inventory
from supplyloom.plans.planning import jobs as planning
from supplyloom.plans.procurement import jobs as procurement
from supplyloom.plans.sales import jobs as sales
from supplyloom.sources import files
from supplyloom.sources.bronze import Bronze
from supplyloom.sources.output import Output
from supplyloom.sources.schemas import PART_SCHEMAS, SchemaError, schema_of
from supplyloom.streaming import jobs as streaming
from supplyloom.streaming.upserts import Pace
from tests.rough_tables import write_csv, write_table
from tests.sample_rows import (
    bom_row,
    stock_count,
    header,
    line,
    collect_sorted,
    price,
    purchase,
    update,
)


@pytest.fixture
def lake(given):
    """A bronze directory that the jobs read from and write to."""
    return given()


@pytest.fixture
def load(spark, tmp_path, lake):
    """Return a helper that writes one row to a new CSV file and ingests it into bronze."""

    def ingest_row(table, row):
        extract_dir = tmp_path / "extracts" / table
        columns = list(dict.fromkeys([*schema_of(table).names, *row]))
        write_csv(
            extract_dir / f"{len(list(extract_dir.glob('*')))}.csv", columns, [row]
        )
        ingest.ingest_bronze_csv(spark, str(extract_dir.parent), lake, tables=[table])

    return ingest_row


def test_ingestion_appends_after_in_place_correction(spark, lake, load):
    load("order_item", line("A", 0))
    sales.fix_minimum_order_quantity(spark, lake, lake)
    load("order_item", line("B", 0))
    assert collect_sorted(Bronze(spark, lake).order_item, "order_id", "quantity") == [
        ("A", 1),
        ("B", 0),
    ]


def test_in_place_corrections_are_idempotent(spark, given):
    lake = given(
        order_item=[line("A", 0), line("A", 0), line("B", 2)],
        bom_master=[bom_row("BOM-A-B-S1-001", "P", "bolt")],
    )
    lake_output, snapshots = Output(spark, lake), []
    for _ in range(2):
        sales.fix_minimum_order_quantity(spark, lake, lake)
        bom.fix_bom_ids(spark, lake, lake)
        tables = ["order_item", "bom_master", "raised_order_lines", "renamed_bom_ids"]
        snapshots.append([collect_sorted(lake_output.read(table)) for table in tables])
    assert snapshots[0] == snapshots[1]
    assert snapshots[1][2:] == [
        [("A", "1", "P", 0, 1)] * 2,
        [("BOM-A-B-S1-001", "BOM-A-B-001")],
    ]
    assert lake_output.read("order_item").columns == schema_of("order_item").names


def test_rerun_layers_and_exports_are_directly_readable_without_duplicates(
    spark, given, output
):
    for total in (1, 2):
        input_dir = given(po_item=[purchase("A", total)])
        ingest.build_silver_layer(spark, input_dir, output.folder, tables=["po_item"])
        gold.build_gold_layer(spark, input_dir, output.folder)
        dashboard.export_aggregate_csv(spark, input_dir, output.folder)
        export_table(rows=output.read("ebitda"), target=output.path("kpi"))
    silver_path, kpi_path, export_path = map(
        output.path, ("po_item", "kpi", "aggregate_export")
    )
    assert collect_sorted(spark.read.parquet(silver_path), "line_total_incl_tax") == [
        (2,)
    ]
    assert collect_sorted(spark.read.parquet(kpi_path), "ebitda") == [(-2,)]
    assert collect_sorted(spark.read.csv(export_path, header=True), "value_sum") == [
        ("2.00",)
    ]


def test_gold_layer_reflects_each_incremental_load(spark, lake, load, output):
    for order_id in "AB":
        load("po_item", purchase(order_id, 5))
        gold.build_gold_layer(spark, lake, output.folder)
    assert collect_sorted(output.read("ebitda"), "ebitda") == [(-10,)]


def test_merge_updates_previously_ingested_lines(spark, given, lake, load):
    def merge_receipt(row):
        updates_df = Bronze(spark, given(po_item=[row])).po_item
        procurement.merge_purchase_receipts(spark, lake, delivery=updates_df)

    load("po_item", purchase("A", 1))
    merge_receipt(purchase("A", 10))
    load("po_item", purchase("B", 2))
    merge_receipt(purchase("B", 20))
    assert collect_sorted(Bronze(spark, lake).po_item, "line_total_incl_tax") == [
        (10,),
        (20,),
    ]


def test_month_end_close_updates_stock_reports(spark, lake, load):
    def get_december_stock():
        return collect_sorted(
            inventory.inventory_sufficiency_validation(spark, lake), "stock"
        )

    write_table(Path(lake), "order_header", [header("1", "2025-12-05")])
    write_table(Path(lake), "order_item", [line("1", 3)])
    load("inventory_record", update("2025-12-20", 4))
    assert get_december_stock() == [(None,)]
    inventory.close_inventory_month(spark, lake, lake)
    assert get_december_stock() == [(4,)]
    load("inventory_record", stock_count("2025-12", 100))
    load("inventory_record", update("2025-12-31", 2))
    inventory.close_inventory_month(spark, lake, lake)
    assert get_december_stock() == [(2,)]


def test_assemble_bronze_preserves_extra_header_and_line_columns(spark, lake, load):
    for table in PART_SCHEMAS:
        write_table(Path(lake), table, [])
    load("po_header", dict(purchase_order_id="A", approver="finance"))
    load("po_line", dict(purchase_order_id="A", project_code="X1"))
    ingest.assemble_bronze(spark, lake, lake)
    extra_fields = collect_sorted(
        Output(spark, lake).read("po_item"), "other_fields", "header_other_fields"
    )
    assert extra_fields == [('{"project_code":"X1"}', '{"approver":"finance"}')]


def test_material_plan_accepts_learned_forecast(spark, given, output):
    order_dates = [
        date(2025, 11, 26) - timedelta(weeks=weeks_ago) for weeks_ago in range(30)
    ]
    input_dir = given(
        order_header=[header(order_date, order_date) for order_date in order_dates],
        order_item=[line(order_date, 5) for order_date in order_dates],
        bom_master=[bom_row("1", "P", "wheel", 4)],
    )
    planning.learn_demand_quantiles(spark, input_dir, output.folder)
    forecast_df = output.read("learnt_demand_forecast")
    plan_df = planning.net_material_plan(spark, input_dir, forecast=forecast_df)
    assert collect_sorted(plan_df) == [("S000000", "wheel", 4 * 5 * 4, 1)]


def test_stream_rejects_missing_source_or_invalid_schema(spark, tmp_path, output):
    with pytest.raises(SchemaError, match="no feed"):
        streaming.stream_emergency_transport(spark, str(tmp_path), output.folder)
    write_table(tmp_path / "transport_cost.parquet", "order_header", [header("1")])
    with pytest.raises(SchemaError, match="cost_id is missing"):
        streaming.stream_emergency_transport(spark, str(tmp_path), output.folder)


def test_streaming_revenue_skips_lines_processed_before_header(
    spark, tmp_path, output, monkeypatch
):
    write_table(tmp_path, "price_condition", [price(100)])
    write_table(
        tmp_path / "order_header.parquet", "order_header", [header("other")], "first"
    )
    for file_name in ("first", "second"):
        write_table(
            tmp_path / "order_item.parquet", "order_item", [line("new")], file_name
        )
    original_create = files.create

    def create_and_write_header(*args):
        original_create(*args)
        write_table(
            tmp_path / "order_header.parquet", "order_header", [header("new")], "second"
        )

    monkeypatch.setattr(files, "create", create_and_write_header)
    trigger = Pace(files_per_batch=1)
    revenue_df = streaming.stream_revenue_by_area(
        spark, str(tmp_path), output.folder, pace=trigger
    )
    assert collect_sorted(revenue_df, "priced_lines", "revenue") == [(1, 110)]
