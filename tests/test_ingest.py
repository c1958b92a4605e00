"""Tests for ingesting and cleaning CSV extracts. All file contents are synthetic."""

import codecs
import csv
import gzip
import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from supplyloom.plans.ingest import jobs
from supplyloom.sources import csv_files
from supplyloom.sources.bronze import Bronze
from supplyloom.sources.inbox import Inbox
from supplyloom.sources.output import Output
from supplyloom.sources.schemas import SCHEMAS, SchemaError
from tests.comparing import assert_same_rows
from tests.rough_tables import FREE_TEXT, generate_dirty_rows, write_csv
from tests.sample_rows import collect_sorted
from tests.stopping import stopped_at

ITEM_HEADER = (
    "order_id,line_number,product_id,quantity,promised_delivery_date,pricing_date\n"
)


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "in box+1"
    (folder / "order_item").mkdir(parents=True)
    return folder


@pytest.fixture
def load_items(spark, inbox, output):
    def load():
        jobs.ingest_bronze_csv(spark, str(inbox), output.folder, tables=["order_item"])
        return sorted(row.order_id for row in output.read("order_item").collect())

    return load


def test_ingest_preserves_values_across_file_layouts(spark, inbox, output):
    names = ["order_item", "po_item", "partner_master"]
    tables = {name: generate_dirty_rows(name, seed=7) for name in names}
    for name, rows in tables.items():
        columns = SCHEMAS[name].names
        folder = inbox / name
        write_csv(
            folder / "a.csv", columns, rows[0::3], "utf-8-sig", quoting=csv.QUOTE_ALL
        )
        write_csv(folder / "b [1].csv", columns[::-1], rows[1::3], lineterminator="\n")
        write_csv(folder / "月次" / "c.CSV", ["undeclared", *columns], rows[2::3])
    totals = jobs.ingest_bronze_csv(spark, str(inbox), output.folder, tables=names)
    by_column = {row[:2]: row[2:] for row in totals.collect()}
    numbers = [row["line_number"] for row in tables["po_item"]]
    assert by_column["po_item", "line_number"] == (
        len(numbers),
        0,
        0,
        None,
        sum(numbers),
    )
    strings = [row["line_number"] for row in tables["order_item"]]
    assert by_column["order_item", "line_number"] == (
        len(strings),
        0,
        0,
        len("".join(strings)),
        None,
    )
    for name, rows in tables.items():
        expected = [
            [None if value == "" else value for value in row.values()] for row in rows
        ]
        assert_same_rows(Bronze(spark, output.folder).table(name).collect(), expected)


def test_undeclared_and_aliased_columns_are_preserved(spark, inbox, output, tmp_path):
    columns = [name.removeprefix("job_") for name in SCHEMAS["payroll"].names]
    rows = [
        {"payroll_id": "A", "position": "manager", "備考.1": "a,b"},
        {"payroll_id": "B"},
    ]
    write_csv(inbox / "payroll" / "1.csv", [*columns, "備考.1"], rows)
    jobs.ingest_bronze_csv(spark, str(inbox), output.folder, tables=["payroll"])
    silver = Output(spark, str(tmp_path / "silver"))
    jobs.build_silver_layer(spark, output.folder, silver.folder, tables=["payroll"])
    for layer in (output, silver):
        actual = collect_sorted(
            layer.read("payroll"), "payroll_id", "job_position", "other_fields"
        )
        assert actual == [("A", "manager", '{"備考.1":"a,b"}'), ("B", None, None)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_file_is_split_even_with_multiline_fields(
    spark, tmp_path, settings, line_end
):
    settings({"spark.sql.files.maxPartitionBytes": "1kb"})
    for name, text in [("flat.csv", 'a,"b"'), ("tall.csv", 'a\n"b"')]:
        rows = [dict(id=str(number), text=text) for number in range(500)]
        write_csv(
            tmp_path / name, ["id", "text"], rows, "utf-8-sig", lineterminator=line_end
        )
        loaded = csv_files.read_text(
            spark, csv_files.inspect_files(spark, [str(tmp_path / name)])
        )
        actual = loaded.selectExpr(
            "id", "text", "spark_partition_id() AS task"
        ).collect()
        assert_same_rows([row[:2] for row in actual], [row.values() for row in rows])
        assert len({row.task for row in actual}) > 1


def test_unparsable_rows_are_quarantined(inbox, output, load_items):
    lines = [
        "ok,1,P,1.50000,,",
        "a,1,P,n/a,,",
        "b,1,P,1.00005,,",
        "c,1,P,1,2025,2025-02-30",
        "d,1",
    ]
    (inbox / "order_item" / "day 1+2.csv").write_text(ITEM_HEADER + "\n".join(lines))
    assert load_items() == ["ok"]
    rejected = output.read("order_item_rejected").collect()
    assert all(row.source_file.endswith("/day 1+2.csv") for row in rejected)
    assert {
        json.loads(row.record)["order_id"]: row.reject_reason for row in rejected
    } == {
        "a": "unparsable quantity",
        "b": "unparsable quantity",
        "c": "unparsable promised_delivery_date; unparsable pricing_date",
        "d": "wrong number of fields",
    }


def test_missing_column_fails_load_until_file_is_fixed(inbox, load_items):
    path = inbox / "order_item" / "short.csv"
    path.write_text("order_id,line_number\nA,1\n")
    with pytest.raises(SchemaError, match="short.csv: no column product_id, quantity"):
        load_items()
    path.write_text(ITEM_HEADER + "A,1,P,1,,\n")
    assert load_items() == ["A"]


@pytest.mark.parametrize(
    "table", ["order_item_files", "order_item", "order_item_rejected"]
)
def test_files_are_loaded_exactly_once_after_commit_failure(
    inbox, output, load_items, table
):
    (inbox / "order_item" / "1.csv").write_text(
        ITEM_HEADER + "A,1,P,1,,\nbad,1,P,x,,\n"
    )
    with stopped_at(f"/{table}/_commits"):
        load_items()
    (inbox / "order_item" / "2.csv").write_text(ITEM_HEADER + "B,1,P,1,,\n")
    assert load_items() == load_items() == ["A", "B"]
    assert output.read("order_item_rejected").count() == 1


def test_backlog_is_loaded_in_batches(inbox, output):
    for name in "ABC":
        (inbox / "order_item" / f"{name}.csv").write_text(
            f"{ITEM_HEADER}{name},1,P,1,,\n"
        )
    table = output.table("order_item")
    backlog = Inbox(
        str(inbox / "order_item"), SCHEMAS["order_item"], table, files_per_load=2
    )
    with stopped_at("order_item/_commits/000002"):
        backlog.load(table.append)
    assert collect_sorted(table.read(), "order_id") == [("A",), ("B",)]
    backlog.load(table.append)
    assert collect_sorted(table.read(), "order_id") == [("A",), ("B",), ("C",)]


def test_empty_inbox_creates_empty_table(inbox, load_items):
    assert load_items() == []
    (inbox / "order_item" / "1.csv").write_text(ITEM_HEADER + "A,1,P,1,,\n")
    assert load_items() == ["A"]


def test_older_forecast_does_not_overwrite_newer_forecast(spark, tmp_path, output):
    def ingest_forecast(snapshot_date, *weeks):
        rows = [
            dict(
                product_id="P",
                site_id="S",
                forecast_week=week,
                snapshot_date=snapshot_date,
            )
            | dict(p10=1, p50=p50, p90=9)
            for week, p50 in weeks
        ]
        write_csv(
            tmp_path / "in" / f"{snapshot_date}.csv",
            SCHEMAS["demand_forecast"].names,
            rows,
        )
        stored = jobs.ingest_forecast_csv(spark, str(tmp_path / "in"), output.folder)
        return {str(row.forecast_week): row.p50 for row in stored.collect()}

    assert ingest_forecast("2025-06-03", ("2025-06-08", 5), ("2025-07-06", 10)) == {
        "2025-06-08": 5
    }
    merged = ingest_forecast(
        "2025-05-03", ("2025-06-08", 2), ("2025-07-06", 3), ("2025-05-04", None)
    )
    assert merged == {"2025-06-08": 5, "2025-07-06": 3}
    rejected = output.read("current_forecast_rejected").collect()
    reasons = sorted(row.reject_reason for row in rejected)
    assert reasons == ["crossed quantiles", "missing quantile"]


def test_encoding_is_detected_from_entire_file(spark, tmp_path, output, settings):
    settings({"spark.sql.files.maxPartitionBytes": "2kb"})
    # The file ends with characters whose second byte in CP932 is a backslash.
    cp932_values = ["filler"] * 1000 + ['ソ"表,\n能', " ①髙 "]
    folder = tmp_path / "in"
    write_csv(
        folder / "1.csv",
        ["id", "text"],
        [dict(id=1, text=t) for t in cp932_values],
        "cp932",
    )
    utf8_rows = [dict(id=2, text=text) for text in FREE_TEXT]
    write_csv(folder / "2.csv", ["text", "id"], utf8_rows, "utf-8-sig")
    write_csv(folder / "3.csv", ["id", "備考.1"], [{"id": 3, "備考.1": "表"}], "cp932")
    (folder / "4.csv").write_bytes(b"id,text\n4,fine\n4,\x81\x20\n")
    loaded = jobs.load_csv_folder(spark, str(folder), output.folder)
    expected = [("1", text, None) for text in cp932_values] + [("3", None, "表")]
    expected += [("2", text or None, None) for text in FREE_TEXT]
    assert loaded.columns == ["id", "text", "備考.1"]
    assert_same_rows(loaded.collect(), expected)
    [unreadable] = output.read("unreadable_files").collect()
    assert unreadable.source_file.endswith("4.csv") and "cp932" in unreadable.reason


def test_corrupt_files_do_not_block_valid_files(spark, tmp_path, output):
    contents = {
        "packed.csv.gz": gzip.compress('id,text\n1,"表\n"\n'.encode("cp932")),
        "old line ends.csv": b"id,text\r2,b\r",
        "header only.csv": b"id,text",
        "empty.csv": b"",
        "empty but for the mark.csv": codecs.BOM_UTF8,
        "blank header.csv": b"\r6,f\r",
        "open quote.csv": b'id,"te\nxt\n3,c\n',
        "no table.csv": b"x" * 200_000,
        "twice.csv": b"id,ID\n4,d\n",
        "reserved.csv": b"id,Write\n5,e\n",
    }
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / name).write_bytes(content)
    loaded = jobs.load_csv_folder(spark, str(tmp_path / "in"), output.folder)
    assert collect_sorted(loaded) == [("1", "表\n"), ("2", "b")]
    reasons = {
        Path(path).stem: reason
        for path, reason in collect_sorted(output.read("unreadable_files"))
    }
    assert reasons == {
        "empty": "the file is empty",
        "empty but for the mark": "the file is empty",
        "blank header": "there is no header",
        "open quote": "the header has an unclosed quote",
        "no table": "field larger than field limit (131072)",
        "twice": "the header names a column twice",
        "reserved": "the column name write is reserved",
    }
    with pytest.raises(SchemaError, match="no folder"):
        jobs.load_csv_folder(spark, str(tmp_path / "elsewhere"), output.folder)


@pytest.mark.parametrize("load", ["folder", "bronze", "forecast"])
def test_every_file_and_row_is_loaded_or_reported(spark, tmp_path, output, load):
    columns = SCHEMAS["demand_forecast"].names
    folder = tmp_path / "_in" / "demand_forecast"
    fields = dict(site_id="S", p10=1, p50=1, p90=1, forecast_week="2025-06-01")
    for name in ["a.csv", "_b.csv", "c.Csv", ".d/e.csv", "f.txt", "_SUCCESS"]:
        write_csv(
            folder / name, columns, [dict(fields, product_id=name)], lineterminator="\n"
        )
    with (folder / "a.csv").open("a") as stream:
        stream.write("long" + "," * len(columns) + "extra\n")
    if load == "folder":
        jobs.load_csv_folder(spark, str(folder), output.folder, files_per_load=1)
        tables = "csv_rows", "malformed_rows", "unreadable_files"
    elif load == "bronze":
        jobs.ingest_bronze_csv(
            spark, str(folder.parent), output.folder, tables=[folder.name]
        )
        tables = (
            "demand_forecast",
            "demand_forecast_rejected",
            "demand_forecast_passed_over",
        )
    else:
        jobs.ingest_forecast_csv(spark, str(folder), output.folder)
        tables = (
            "current_forecast",
            "current_forecast_rejected",
            "current_forecast_passed_over",
        )
    loaded, rejected, skipped = map(output.read, tables)
    # Inbox loads skip hidden files because they are treated as still being written.
    expected_files = {"a.csv", "c.Csv", *["_b.csv"] * (load == "folder")}
    assert collect_sorted(loaded, "product_id") == sorted(
        (name,) for name in expected_files
    )
    assert ["extra" in row.record for row in rejected.collect()] == [True]
    skipped_files = {Path(row.source_file).name for row in skipped.collect()}
    assert skipped_files == {"_b.csv", "e.csv", "f.txt"} - expected_files


def test_silver_cleaning_is_idempotent(spark, rough_dir, output, tmp_path):
    tables = ["order_item", "item_master", "price_condition", "inventory_record"]
    for _ in range(2):
        stats = jobs.build_silver_layer(
            spark, rough_dir, output.folder, tables=tables
        ).collect()
    rerun = jobs.build_silver_layer(
        spark, output.folder, str(tmp_path / "again"), tables=tables
    )
    assert all(
        row.rows_changed > 0 and row.rows_written == row.rows_read for row in stats
    )
    expected = [
        (name, read, 0, written, nulls) for name, read, _, written, nulls in stats
    ]
    assert_same_rows(rerun.collect(), expected)
    assert "2025-12" in {row.year_month for row in output.read("order_item").collect()}


def test_assembles_bronze_tables_from_split_extracts(spark, given, output):
    po_fields = dict(purchase_order_number="N1", order_date=date(1970, 1, 3))
    parts_dir = given(
        shipment_header=[
            dict(shipment_id="S1", customer_id=c) for c in ("D1", "D1", "D2", None)
        ],
        shipment_line=[
            dict(shipment_id="S1", order_id="A"),
            dict(shipment_id="S2", order_id="B"),
        ],
        po_header=[
            dict(po_fields, purchase_order_id=po_id)
            for po_id in ("P1", "P1", "P2", "P2")
        ],
        po_line=[dict(purchase_order_id="P1", line_number=n) for n in (1, 2, 3)],
        monthly_inventory=[dict(year_month="2025-11", inventory_quantity=Decimal(4))],
        current_inventory=[dict(inventory_quantity=Decimal(5))],
        trading_partner=[dict(partner_id="D1", partner_type="dealer")],
        location_master=[
            dict(location_id=location_id, location_type="warehouse")
            for location_id in ("L1", "D1")
        ],
    )
    totals = {
        row[:2]: row[2:]
        for row in jobs.assemble_bronze(spark, parts_dir, output.folder).collect()
    }
    assert totals["po_item", "order_date"] == (3, 0, 1, 6)
    assert totals["shipment_item", "customer_id"] == (2, 1, 1, 2)
    expected_issues = {
        ("shipment_lines_without_header", "order_id"): ["B"],
        ("shipment_headers_without_lines", "shipment_id"): [],
        ("po_headers_without_lines", "purchase_order_id"): ["P2"],
        ("shared_order_numbers", "purchase_order_id"): ["P1", "P2"],
        ("locations_left_out", "location_id"): ["D1"],
    }
    for (table, column), expected_ids in expected_issues.items():
        assert [
            value for [value] in collect_sorted(output.read(table), column)
        ] == expected_ids
    bronze = Bronze(spark, output.folder)
    shipments = bronze.shipment_item.select("order_id", "customer_id")
    assert_same_rows(shipments.collect(), [("A", "D1"), ("B", None)])
    stock = bronze.inventory_record.select("record_type", "inventory_quantity")
    assert dict(stock.collect()) == {"month_end": 4, "current": 5}
    partners = bronze.partner_master.select(
        "partner_id", "partner_type", "partner_category"
    )
    assert_same_rows(
        partners.collect(), [("D1", "dealer", None), ("L1", "location", "warehouse")]
    )
