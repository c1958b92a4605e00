"""Tests for schema drift: promoting undeclared fields to columns. All data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, posexplode

from supplyloom.operators import drift
from supplyloom.plans.ingest import jobs
from supplyloom.sources.schemas import SCHEMAS
from tests.executed_plans import recorded_plans
from tests.rough_tables import write_csv
from tests.sample_rows import header, collect_sorted


@pytest.fixture
def promote(spark, output):
    def run(*json_strings, **options):
        df = spark.range(1).select(
            posexplode(lit(list(json_strings))).alias("id", "other_fields")
        )
        job_kwargs = dict(rows=df, key=["id"], year="2020 + id", **options)
        return collect_sorted(
            jobs.promote_drifted_fields(spark, output.folder, **job_kwargs)
        )

    return run


def test_infers_most_frequent_type_and_quarantines_conflicts(promote, output):
    assert promote(
        '{"due": "1970-01-03", "qty": 1.5, "a": {"b": {"c": {"d\\".\'": true}}}, "none": null}',
        '{"due": "2023-02-30", "qty": "7", "a": {"b": {}}}',
        '{"due": 5, "qty": -2e2, "note": ""}',
        "[1]",
        None,
    ) == [
        ("a_b_c_d\".'", "text", 1, 0, 2020, 2020, 4),
        ("due", "date", 1, 2, 2020, 2022, 2),
        ("note", "text", 1, 0, 2022, 2022, 0),
        ("qty", "number", 2, 1, 2020, 2022, -198.5),
    ]
    promoted_rows = collect_sorted(output.read("promoted_rows"), "id", "due", "qty")
    assert promoted_rows[:3] == [
        (0, date(1970, 1, 3), 1.5),
        (1, None, None),
        (2, None, -200),
    ]
    assert len(promoted_rows) == 5 and collect_sorted(
        output.read("promoted_rows_conflicts")
    ) == [
        (1, "due", "text", "2023-02-30"),
        (1, "qty", "text", "7"),
        (2, "due", "number", "5"),
        (3, None, "unreadable", "[1]"),
    ]


def test_preserves_precision_and_resolves_column_name_collisions(promote, output):
    long_decimal = "12345678901234567890.123456789012345678"
    promote(
        f'{{"n": {long_decimal}, "ID": 1, "t": {{"r": 1}}, "t_r": 2}}',
        '{"t_r": 3, "huge": 1e300}',
    )
    promoted_rows = collect_sorted(
        output.read("promoted_rows"), "id", "n", "ID_1", "t_r", "huge"
    )
    assert promoted_rows == [
        (0, Decimal(long_decimal), 1, 1, None),
        (1, None, None, 3, 1e300),
    ]
    assert collect_sorted(output.read("promoted_rows_conflicts")) == [
        (0, "t_r", "number", "2")
    ]
    assert promote("{}") == [] and output.read("promoted_rows").count() == 1
    with pytest.raises(ValueError, match="more than 1 different"):
        promote('{"a": 1, "b": 2}', most_fields=1)


def test_promotes_column_added_in_later_extract(spark, tmp_path, output):
    columns = SCHEMAS["order_header"].names
    landing_dir = tmp_path / "in" / "order_header"
    write_csv(landing_dir / "1.csv", columns, [header("A", "2024-05-01")])
    write_csv(
        landing_dir / "2.csv",
        [*columns, "承認日"],
        [header("B") | {"承認日": "1970-01-02"}],
    )
    jobs.ingest_bronze_csv(
        spark, str(landing_dir.parent), output.folder, tables=["order_header"]
    )
    job_kwargs = dict(
        rows=output.read("order_header"), key=["order_id"], year="year(order_timestamp)"
    )
    report_df = jobs.promote_drifted_fields(spark, output.folder, **job_kwargs)
    assert collect_sorted(report_df) == [("承認日", "date", 1, 0, 2025, 2025, 1)]


def test_each_pass_parses_json_once_and_skips_unneeded_type_checks(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    json_strings = ['{"sound": 1, "mixed": 2}', '{"sound": 3, "mixed": "pending"}']
    df = spark.range(2).withColumn(
        "other_fields", lit(json_strings)[col("id").cast("int")]
    )
    with recorded_plans(spark) as plans:
        fields = drift.infer_fields(df, lit(2025))
        assert collect_sorted(drift.promote_fields(df, fields), "sound", "mixed") == [
            (1, 2),
            (3, None),
        ]
        assert collect_sorted(drift.find_type_conflicts(df, ["id"], fields)) == [
            (1, "mixed", "text", "pending")
        ]
    assert [plan.count("parseJson(") for plan in plans] == [1, 1, 1]
    assert [plan.count("schemaOfVariant(") for plan in plans] == [1, 2, 1]


def test_infers_numeric_type_from_plain_and_scientific_notation(spark):
    expected_types = {
        "0": "decimal(38,0)",
        "-0.0500": "decimal(38,2)",
        "0.0000000001": "decimal(38,10)",
        "-1.25e-7": "decimal(38,9)",
        "1.5e37": "decimal(38,0)",
        "1.5e38": "double",
        "-1e999": "double",
        "-" + "9" * 38: "decimal(38,0)",
        "9" * 39: "double",
    }
    json_string = (
        "{" + ", ".join(f'"{number}": {number}' for number in expected_types) + "}"
    )
    fields = drift.infer_fields(
        spark.range(1).withColumn("other_fields", lit(json_string)), lit(2025)
    )
    assert {field.name: field.column_type for field in fields} == expected_types
