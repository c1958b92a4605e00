"""Tests for aggregating and profiling user-selected tables and columns."""

from datetime import datetime

import pytest

from supplyloom.operators import profiling
from supplyloom.plans.dashboard import jobs
from tests.sample_rows import line, collect_sorted


@pytest.mark.parametrize(
    "choice",
    [
        dict(table="invoices"),
        dict(category="colour"),
        dict(value="material_name"),
        dict(time="quantity"),
        dict(aggregates=["sum", "mode"]),
    ],
)
def test_rejects_invalid_options(spark, empty_dir, choice):
    with pytest.raises(ValueError, match="choose from"):
        jobs.export_aggregate_csv(spark, empty_dir, **choice)


def test_export_has_fixed_column_order(spark, given):
    options = dict(
        table="order_item", category="product_id", value="quantity", time="pricing_date"
    )
    folder = given(order_item=[line("1", 2), line("2", 5)])
    export_df = jobs.export_aggregate_csv(
        spark, folder, aggregates=["max", "count"], **options
    )
    assert export_df.columns == ["category", "year_month", "value_count", "value_max"]
    assert collect_sorted(export_df) == [("P", "2025-01", 2, 5)]


def test_detects_date_columns_by_name_only(spark):
    df = spark.createDataFrame(
        [("2024/02/29",) * 2, ("不明",) * 2], ["備考", "出荷.日付"]
    )
    coerced_df = jobs.coerce_date_columns(rows=df)
    assert collect_sorted(coerced_df) == [
        ("2024/02/29", datetime(2024, 2, 29)),
        ("不明", None),
    ]


def test_profiling_handles_special_characters_in_column_names(spark):
    df = spark.sql("SELECT 1.5 AS `a.b`, int(NULL) AS `it's`, 'x' AS `c``d`")
    summary_df = profiling.describe_numeric(df)
    stats = collect_sorted(summary_df, "value_count", "column_name", "median", "std")
    assert stats == [(0, "it's", None, None), (1, "a.b", 1.5, None)]
    assert collect_sorted(profiling.value_counts(df)) == [("c`d", "x", 1, 1)]


def test_infers_column_type_only_if_all_values_conform(spark, output):
    columns = {
        "count": (["7", "-12", None], "bigint"),
        "単価.円": (["1", "0.125", "-3.5"], "decimal(38,3)"),
        "day": (["2024-02-29", None, "2025-01-01"], "date"),
        "moment": (["2025-03-09 02:30:00", "2025-01-01", None], "timestamp_ntz"),
        "postcode": (["1000001", "0600001", None], "string"),
        "no such day": (["2025-01-01", "2025-02-30", None], "string"),
        "too long": (["1", "9" * 19, None], "string"),
        "unfilled": ([None] * 3, "string"),
    }
    rows = list(zip(*(values for values, _ in columns.values())))
    df = spark.createDataFrame(rows, ", ".join(f"`{name}` string" for name in columns))
    report_df = jobs.infer_column_types(spark, output.folder, rows=df, table="imported")
    expected = {name: dtype for name, (_, dtype) in columns.items()}
    assert dict(collect_sorted(report_df, "column_name", "inferred_type")) == expected
    assert dict(output.read("imported").dtypes) == expected
    summary_df = jobs.describe_numeric(spark, output.folder, table="imported")
    assert collect_sorted(summary_df, "column_name", "median") == [
        ("count", -2.5),
        ("単価.円", 0.125),
    ]


def test_every_file_is_profiled_or_reported_as_unreadable(spark, tmp_path, output):
    # The file contents are synthetic.
    contents = {
        ".numbers.csv": (
            "n,n,write\n" + "".join(f"{n},1e{n % 2},\n" for n in range(13))
        ).encode(),
        "月次/_旧.csv": '名\r\n"ソ\n"\r\n表\r\n"ソ\n"\r\n表\r\n'.encode("cp932"),
        "header only.csv": b"a\n",
        "_broken.csv": b"\x81\x20",
    }
    for name, content in contents.items():
        (tmp_path / "in" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    profile_df = jobs.profile_csv_folder(
        spark, str(tmp_path / "in"), output.folder, files_per_load=3
    )
    base_columns = "file_name", "column_name", "kind", "row_count", "value_count"
    assert collect_sorted(
        profile_df,
        *base_columns,
        "mean",
        "q3",
        "distinct_count",
        "top_value",
        "top_count",
    ) == [
        (".numbers.csv", "n", "number", 13, 13, 6, 9, None, None, None),
        (".numbers.csv", "n.1", "text", 13, 13, None, None, 2, "1e0", 7),
        (".numbers.csv", "write", "empty", 13, 0, None, None, None, None, None),
        ("header only.csv", "a", "empty", 0, 0, None, None, None, None, None),
        ("月次/_旧.csv", "名", "text", 4, 4, None, None, 2, "ソ\n", 2),
    ]
    preview_df = output.read("file_previews").filter("file_name = '.numbers.csv'")
    assert dict(collect_sorted(preview_df, "row_number", "fields.n")) == {
        n + 1: str(n) for n in range(10)
    }
    frequencies = collect_sorted(
        output.read("text_frequencies"), "column_value", "frequency"
    )
    assert frequencies == [("1e0", 7), ("1e1", 6), ("ソ\n", 2), ("表", 2)]
    assert collect_sorted(output.read("unreadable_files"), "file_name") == [
        ("_broken.csv",)
    ]
