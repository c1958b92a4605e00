"""Table writes are atomic, are idempotent per delivery and never delete existing files."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from supplyloom.sources import tables
from supplyloom.sources.bronze import Bronze
from supplyloom.sources.folders import write_csv
from supplyloom.sources.schemas import SCHEMAS, SchemaError, conform_to_schema
from supplyloom.sources.tables import Delivery, Table
from tests.rough_tables import FREE_TEXT
from tests.sample_rows import collect_sorted
from tests.stopping import stopped_at


@pytest.fixture
def frame(spark):
    def make_df(*rows):
        values = ", ".join(
            f"({part!r}, {number})".replace("None", "NULL") for part, number in rows
        )
        return spark.sql(
            f"SELECT string(part) AS part, n FROM VALUES {values} AS rows (part, n)"
        )

    return make_df


def numbers(df):
    return sorted(row.n for row in df.collect())


def test_replace_preserves_snapshot_for_existing_readers(output, frame):
    table = output.table("t")
    before_df = table.replace(frame(("a", 1)))
    table.replace(frame(("a", 2)))
    assert (numbers(before_df), numbers(table.read())) == ([1], [2])


def test_readers_never_see_mixed_versions(spark, output, frame):
    table = output.table("t", partition_by="part")
    for version in (1, 2):
        table.replace(frame(("a", version), ("b", 10 * version)))
    assert collect_sorted(output.read("t"), "part", "n") == [("a", 2), ("b", 20)]
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.path)


def test_file_count_and_commit_size_stay_bounded_over_many_appends(output, frame):
    table = output.table("t", partition_by="part")
    for batch_id in range(100):
        table.append(frame(("ab"[batch_id % 2], batch_id)), Delivery("feed", batch_id))
    assert numbers(table.read()) == list(range(100))
    assert len(table.read().inputFiles()) < 2 * tables.SMALL_APPENDS
    assert (
        max(path.stat().st_size for path in Path(table.path, "_commits").glob("*.json"))
        < 1000
    )


def test_compaction_rewrites_only_small_appends_and_recovers_from_failure(
    spark, output, monkeypatch
):
    monkeypatch.setattr(tables, "SMALL_APPENDS", 2)
    monkeypatch.setattr(tables, "SMALL_BYTES", 10_000)
    table = output.table("t")
    single_row_df = spark.sql("SELECT -1L AS id")
    large_files = set(table.replace(spark.range(10_000)).inputFiles())
    table.append(single_row_df, Delivery("feed", 0))
    with stopped_at("_commits/000004"):
        table.append(single_row_df, Delivery("feed", 1))
    for batch_id in (1, 2):
        table.append(single_row_df, Delivery("feed", batch_id))
    assert table.read().count() == 10_003
    assert len(set(table.read().inputFiles()) ^ large_files) == 2


def test_uncommitted_write_is_not_visible(output, frame):
    table = output.table("t")
    with stopped_at("t/_commits"):
        table.replace(frame(("a", 1)))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(frame(("a", 2)))
    assert numbers(table.read()) == [2]


def test_append_is_idempotent_per_delivery_after_rewrite(output, frame):
    table = output.table("t")
    table.append(frame(("a", 1)), Delivery("feed", 0))
    table.append(frame(("a", 2)).select("n", "part"), Delivery("feed", 1))
    table.rewrite(table.read())
    table.append(frame(("a", 1)), Delivery("feed", 0))
    assert numbers(table.read()) == [1, 2]


def test_append_rejects_mismatched_columns(output, frame):
    table = output.table("t")
    table.append(frame(("a", 1)))
    with pytest.raises(ValueError, match="part"):
        table.append(frame(("a", 1)).drop("part"))


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path / "odd [name] 100%"), partition_by="part")
    before_df = table.replace(frame(("kept", 1), ("a/b {c}", 2), (None, 3)))
    changes_df = frame(("a/b {c}", 20), (None, 30), ("new", 40))
    assert len(table.partitions_of(changes_df).inputFiles()) == 2
    table.merge(changes_df, lambda target_df, source_df: target_df.union(source_df))
    after_df = table.read()
    assert numbers(after_df) == [1, 2, 3, 20, 30, 40]
    [unchanged_file] = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "part=kept" in unchanged_file


def test_unpartitioned_table_is_merged_in_full(output, frame):
    table = output.table("t")
    table.append(frame(("a", 1)))
    table.append(frame(("b", 2)))
    table.merge(
        frame(("a", 3)), lambda target_df, source_df: target_df.union(source_df)
    )
    assert numbers(table.read()) == [1, 2, 3]


def test_replacing_partition_with_empty_dataframe_clears_it(output, frame):
    table = output.table("t", partition_by="part")
    table.replace(frame(("2025-11", 1), ("2025-12", 2)))
    table.replace_partitions(frame(("2025-12", 0)), frame(("x", 0)).limit(0))
    assert numbers(table.read()) == [1]


def test_csv_round_trip_preserves_free_text(spark, output):
    rows = list(enumerate(text for text in FREE_TEXT if text)) + [(-1, None)]
    stored_df = write_csv(
        spark.createDataFrame(rows, "n int, text string"), output.path("t")
    )
    assert sorted(map(tuple, stored_df.collect())) == sorted(rows)


def test_inputs_are_validated_against_schema(spark, rough_dir):
    headers_df = Bronze(spark, rough_dir).order_header
    invalid_df = headers_df.drop("customer_id").withColumn(
        "order_id", headers_df.order_timestamp
    )
    with pytest.raises(
        SchemaError, match="order_id is timestamp_ntz.*customer_id is missing"
    ):
        conform_to_schema(invalid_df, "order_header")
    reordered_df = headers_df.selectExpr("1 AS extra", *reversed(headers_df.columns))
    conformed_df = conform_to_schema(reordered_df, "order_header")
    assert (conformed_df.schema[:-1], conformed_df.columns[-1]) == (
        SCHEMAS["order_header"],
        "extra",
    )
    with pytest.raises(ValueError, match="unknown table"):
        Bronze(spark, rough_dir).table("orders")
