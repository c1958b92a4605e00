"""Tests that reports and extracts are written to the requested paths in portable formats."""

import codecs
import csv
from pathlib import Path

import pyarrow.parquet
import pytest

from supplyloom.plans.dashboard.jobs import export_aggregate_csv
from supplyloom.plans.exports.jobs import export_source_extracts, export_table
from supplyloom.sources import files
from supplyloom.sources.bronze import Bronze
from supplyloom.sources.schemas import PART_SCHEMAS
from tests.rough_tables import generate_dirty_rows
from tests.sample_rows import header, purchase
from tests.stopping import stopped_before


def read_csv(*paths):
    rows = []
    for path in paths:
        assert path.read_bytes().startswith(codecs.BOM_UTF8)
        with path.open(encoding="utf-8-sig", newline="") as stream:
            rows += csv.DictReader(stream)
    return rows


def test_exported_values_round_trip_through_external_reader(spark, given, output):
    rows = generate_dirty_rows("shipment_item", seed=5)
    options = dict(extracts=["shipment_item", "payroll"])
    export_source_extracts(spark, given(shipment_item=rows), output.folder, **options)

    def format_value(value):
        if hasattr(value, "microsecond"):
            return value.isoformat(" ", "microseconds")
        return (
            ""
            if value is None
            else f"{value:.4f}" if hasattr(value, "quantize") else str(value)
        )

    columns = PART_SCHEMAS["shipment_line"].names
    actual = read_csv(*Path(output.folder, "MES", "shipment_item").glob("*.csv"))
    expected = [[(name, format_value(row[name])) for name in columns] for row in rows]
    assert sorted(list(row.items()) for row in actual) == sorted(expected)
    [empty_extract] = Path(output.folder, "HR", "payroll").glob("*.csv")
    assert empty_extract.read_text("utf-8-sig").startswith("payroll_id,")


@pytest.mark.parametrize("file_names", [{}, {"order_header": "orders [1].csv"}])
def test_rerun_or_restart_overwrites_previous_extract(spark, given, output, file_names):
    def export_orders(*ids):
        folder = given(order_header=list(map(header, ids)))
        options = dict(extracts=["order_header"], file_names=file_names)
        export_source_extracts(spark, folder, output.folder, **options)

    def read_exported_ids():
        path = Path(
            output.folder, "ERP", file_names.get("order_header", "order_header")
        )
        rows = read_csv(path) if file_names else read_csv(*path.glob("*.csv"))
        return sorted(row["order_id"] for row in rows)

    export_orders("A", "B")
    with stopped_before(files, "move"):
        export_orders("C")
    assert read_exported_ids() == ["A", "B"]
    export_orders("D")
    assert read_exported_ids() == ["D"]
    assert len(list(Path(output.folder, "ERP", "_replaced").glob("order*"))) == 1


def test_exports_aggregate_to_single_named_file(spark, given, output):
    export_aggregate_csv(
        spark, given(po_item=[purchase("A", 5)]), output.folder, name="spend.csv"
    )
    lines = Path(output.folder, "spend.csv").read_text().splitlines()
    assert lines[1:] == [",2025-01,1,5.00,5.0,5.00,5.00"]


def test_report_is_standard_parquet_even_when_empty(spark, given, output):
    headers = Bronze(spark, given(order_header=[header("A"), header("B")])).order_header
    for count in (2, 0, 1):
        output.write("report", headers.limit(count), partition_by="location_id")
        assert pyarrow.parquet.read_table(output.path("report")).num_rows == count
        assert output.read("report").count() == count


def test_export_rejects_target_containing_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        export_table(rows=spark.range(1), target=str(tmp_path))
