"""Tests for running jobs from the command line."""

import codecs
import inspect
from datetime import date
from decimal import Decimal
from pathlib import Path
from typing import get_type_hints

import pytest

from supplyloom import cli
from supplyloom.operators.pricing import PriceSchedule
from supplyloom.operators.shipping import Tariff
from supplyloom.streaming.upserts import Pace
from tests.sample_rows import header, line, collect_sorted, price, purchase


def test_every_job_is_documented_in_help_and_readme(capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    usage = capsys.readouterr().out
    for name, job in cli.discover_jobs().items():
        assert inspect.getdoc(job) and name in usage and f"`{name}`" in readme


def test_parses_settings_from_json():
    tariff = cli.parse_option_value(
        '{"base_fares": {"rail": 9}, "expedite_rate": 0.1}', Tariff, None
    )
    assert tariff == Tariff({"rail": 9}, expedite_rate=Decimal("0.1"))
    schedule = cli.parse_option_value(
        '{"periods": [["2030-01-01", "9999-12-31"]]}', PriceSchedule, None
    )
    assert schedule.periods == ((date(2030, 1, 1), date.max),)
    assert cli.parse_option_value('{"every_seconds": 60}', Pace, None) == Pace(
        every_seconds=60
    )
    assert cli.parse_option_value("none", Decimal | None, None) is None
    with pytest.raises(ValueError, match="unknown settings"):
        cli.parse_option_value('{"fares": {}}', Tariff, None)


def test_result_is_written_under_job_name_and_can_be_exported(
    spark, given, output, tmp_path
):
    folder = given(
        order_header=[header("1")], order_item=[line("1")], price_condition=[price(100)]
    )
    dir_args = ["--input-dir", folder, "--output-dir", output.folder]
    assert cli.main(["ebitda", *dir_args, "--tax-rate", "0.08"]) == 0
    assert collect_sorted(output.read("ebitda"), "revenue") == [(108,)]
    table_args = ["--rows", output.path("ebitda")]
    target_dir = tmp_path / "plain"
    assert collect_sorted(spark.read.parquet(table_args[1]), "revenue") == [(108,)]
    cli.main(
        [
            "export_table",
            *table_args,
            "--target",
            str(target_dir),
            "--file-format",
            "csv",
        ]
    )
    assert "2025-01,108.00" in next(target_dir.glob("*.csv")).read_text()
    utf8_bom_path = tmp_path / "marked.csv"
    cli.main(
        [
            "export_table",
            *table_args,
            "--target",
            str(utf8_bom_path),
            "--file-format",
            "csv-bom",
        ]
    )
    assert utf8_bom_path.read_bytes().startswith(codecs.BOM_UTF8 + b"year_month,")


def test_tables_are_passed_as_paths(spark, given, output):
    batch_path = f"{given(po_item=[purchase('A')])}/po_item.parquet"
    cli.main(
        [
            "append_new_purchase_lines",
            "--output-dir",
            output.folder,
            "--batch",
            batch_path,
        ]
    )
    assert output.read("po_item").count() == 1


def test_strict_mode_exits_nonzero_on_failed_check(spark, given, output):
    dir_args = [
        "--input-dir",
        given(order_header=[header("1")]),
        "--output-dir",
        output.folder,
    ]
    assert (
        cli.main(["order_shipment_validation", *dir_args, "--strict"])
        == cli.EXIT_CHECK_FAILED
    )


def test_strict_mode_exits_nonzero_on_shortage_or_violation(spark, given, output):
    folder = given(order_header=[header("1")], order_item=[line("1")])
    dir_args = ["--input-dir", folder, "--output-dir", output.folder]
    for job in ("inventory_sufficiency_validation", "price_match_violations"):
        assert cli.main([job, *dir_args, "--strict"]) == cli.EXIT_CHECK_FAILED
    assert cli.main(["price_match_violations", *dir_args]) == 0
    assert cli.main(["inverted_price_periods", *dir_args, "--strict"]) == 0


def test_reports_invalid_input_without_traceback(spark, tmp_path, capsys):
    assert cli.main(["ebitda", "--input-dir", str(tmp_path)]) == cli.EXIT_BAD_INPUT
    assert "no table 'order_header'" in capsys.readouterr().err
    for invalid_args in (["--tax-rate", "ten"], ["--strict"]):
        with pytest.raises(SystemExit, match=str(cli.EXIT_BAD_INPUT)):
            cli.main(["ebitda", "--input-dir", str(tmp_path), *invalid_args])


def test_option_defaults_round_trip_through_help_format():
    for job in cli.discover_jobs().values():
        type_hints = get_type_hints(job)
        for name, parameter in inspect.signature(job).parameters.items():
            if (default := parameter.default) is not parameter.empty:
                assert (
                    cli.parse_option_value(
                        cli.format_option_value(default), type_hints[name], None
                    )
                    == default
                )
