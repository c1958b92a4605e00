"""Tests for splitting multiline CSV files into byte ranges. All data is synthetic."""

import csv
import io
import random
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from supplyloom.plans.ingest import jobs
from supplyloom.sources import csv_files, csv_ranges
from supplyloom.sources.bronze import Bronze
from supplyloom.sources.schemas import SCHEMAS
from tests.comparing import assert_same_rows
from tests.rough_tables import generate_dirty_rows, write_csv
from tests.test_lost_executors import losing_shuffle_output

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def read_in_file_order(spark, path):
    """Return the file's rows as field lists, its malformed records, and the parsing task count."""
    df = csv_files.read_as_maps(spark, csv_files.inspect_files(spark, [f"file:{path}"]))
    records_df = df.selectExpr(
        "position", "map_values(fields)", "malformed", "spark_partition_id()"
    )
    _, fields, malformed, partition_ids = zip(*sorted(records_df.collect()))
    return list(fields), list(filter(None, malformed)), len(set(partition_ids))


@settings(max_examples=500, database=None, deadline=None)
@given(st.text('a,"\n', max_size=30))
def test_record_boundaries_match_sequential_parser(text):
    content = f"{text}\n"
    reader = csv.reader(io.StringIO(content + "last\n"))
    expected = [reader.line_num for _ in reader][:-1]
    end_offsets, in_quotes = csv_ranges._find_line_ends(content.encode(), ord("\n"), 0)
    assert [content[: end + 1].count("\n") for end in end_offsets] == expected
    assert in_quotes == (content.count("\n") not in expected)


@settings(max_examples=500, database=None, deadline=None)
@given(
    st.text('a,"\r\n\ufeff', min_size=1, max_size=40),
    st.integers(1, 8),
    st.integers(0, 8),
)
def test_results_are_independent_of_chunk_size(text, chunk_bytes, start):
    stream = pa.BufferReader(text.encode())
    terminator = ord("\n")

    def read():
        batches = csv_ranges._iter_record_batches(
            stream, "a.csv", 0, stream.size(), terminator
        )
        rows = [row for batch in batches for row in batch.to_pylist()]
        return rows, csv_ranges._summarize_range(stream, start, start + 20, terminator)

    expected = read()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(csv_ranges, "PIECE_BYTES", chunk_bytes)
        assert read() == expected


def test_task_peak_memory_is_fraction_of_range_size():
    num_records = 200_000
    stream = pa.BufferReader(
        (b'1,"' + b"x" * 40 + b"\n" + b"y" * 40 + b'"\n') * num_records
    )
    range_args = 0, stream.size(), ord("\n")
    tracemalloc.start()
    try:
        assert csv_ranges._summarize_range(stream, *range_args)["leaves"] == [
            False,
            False,
        ]
        assert tracemalloc.get_traced_memory()[1] < stream.size() / 4
        assert (
            sum(map(len, csv_ranges._iter_record_batches(stream, "a.csv", *range_args)))
            == num_records
        )
        assert tracemalloc.get_traced_memory()[1] < stream.size() / 4
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("closed", [True, False])
def test_multi_chunk_record_is_buffered_only_once(closed):
    long_record = b'1,"' + (b"x" * 127 + b"\n") * 100_000
    expected = (
        [b"id,text", long_record + b'"', b"2,y"]
        if closed
        else [b"id,text", long_record]
    )
    stream = pa.BufferReader(b"\n".join(expected))
    initial_arrow_bytes = pa.total_allocated_bytes()
    # Warm up Arrow so its lazy imports are excluded from the memory measurement.
    list(csv_ranges._iter_record_batches(stream, "a.csv", 0, 8, ord("\n")))
    tracemalloc.start()
    try:
        batches = list(
            csv_ranges._iter_record_batches(
                stream, "a.csv", 0, stream.size(), ord("\n")
            )
        )
        peak_bytes = (
            tracemalloc.get_traced_memory()[1]
            + pa.total_allocated_bytes()
            - initial_arrow_bytes
        )
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * stream.size()
    assert pa.Table.from_batches(batches)["record"].to_pylist() == expected


@pytest.mark.parametrize(
    ("name", "encoding", "line_end"),
    [
        ("a.csv", "utf-8-sig", "\n"),
        ("_b 100%.csv", "cp932", "\r\n"),
        (".c.csv", "utf-8", "\r"),
    ],
)
def test_ranges_may_start_anywhere_in_a_record(
    spark, tmp_path, settings, name, encoding, line_end
):
    rng = random.Random(0)
    raw_fields = [
        '5" disk',
        '"ソ,""表""\n"',
        '"\n\n"',
        '"1,2\n3,4"',
        '""',
        "x",
        '"""\n"""',
        '",\n,"',
    ]
    lines = [f"{i},{rng.choice(raw_fields)}" for i in range(150)]
    lines.insert(70, 'long,"' + 'x,""y""\n' * 100 + "z" * 500 + '"')
    content = line_end.join(['"id",text', *lines])
    (tmp_path / name).write_bytes(content.encode(encoding))
    _, *expected = csv.reader(io.StringIO(content, newline=""))
    settings({MAX_PARTITION_BYTES_KEY: "197"})
    rows, malformed, num_tasks = read_in_file_order(spark, tmp_path / name)
    assert rows == [[field or None for field in row] for row in expected]
    assert num_tasks > 8 and not malformed


def test_split_and_unsplit_reads_report_same_malformed_rows(spark, tmp_path, settings):
    path = tmp_path / "a.csv"
    path.write_text("id,text\n" + '1,"a\nb"\n\n2\n3,"c\n",extra\n 4 , é\uffff \n' * 20)
    rows, malformed, num_tasks = read_in_file_order(spark, path)
    settings({MAX_PARTITION_BYTES_KEY: "150"})
    assert read_in_file_order(spark, path)[:2] == (rows, malformed)
    assert (len(rows), len(malformed), num_tasks) == (80, 40, 1)


@pytest.mark.parametrize("name", ["a.csv", "_a.csv"])
def test_column_name_may_contain_line_break(spark, tmp_path, name):
    (tmp_path / name).write_bytes(
        '"単価\r\n(円)",5" disk\r\n1,2\r\n'.encode("utf-8-sig")
    )
    rows = jobs.load_csv_folder(spark, str(tmp_path)).collect()
    assert [row.asDict() for row in rows] == [{"単価\r\n(円)": "1", '5" disk': "2"}]


def test_large_extract_is_split_across_tasks(spark, tmp_path, output, settings):
    rows = generate_dirty_rows("po_item", seed=3)
    path = Path(tmp_path, "in", "po_item", "all.csv")
    write_csv(path, SCHEMAS["po_item"].names, rows, "utf-8-sig")
    settings({MAX_PARTITION_BYTES_KEY: "16kb"})
    assert read_in_file_order(spark, path)[2] > 3
    with losing_shuffle_output(spark):
        jobs.ingest_bronze_csv(
            spark, str(tmp_path / "in"), output.folder, tables=["po_item"]
        )
    expected = [
        [None if value == "" else value for value in row.values()] for row in rows
    ]
    assert_same_rows(Bronze(spark, output.folder).po_item.collect(), expected)


def test_large_extract_is_read_in_bounded_arrow_batches(
    spark, tmp_path, output, settings, monkeypatch
):
    rows = [dict(order_id=str(i), customer_id="x\n" * 200) for i in range(8000)]
    path = Path(tmp_path, "in", "order_header", "all.csv")
    write_csv(path, SCHEMAS["order_header"].names, rows)
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def checked_map_in_arrow(self, func, schema):
        def enforce_batch_size_limit(batches):
            for batch in func(batches):
                if batch.nbytes > 1 << 20:
                    raise MemoryError(f"a batch of {batch.nbytes} bytes")
                yield batch

        return original_map_in_arrow(self, enforce_batch_size_limit, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", checked_map_in_arrow)
    settings({MAX_PARTITION_BYTES_KEY: "2mb"})
    jobs.ingest_bronze_csv(
        spark, str(tmp_path / "in"), output.folder, tables=["order_header"]
    )
    loaded_rows = (
        output.read("order_header").select("order_id", "customer_id").collect()
    )
    assert_same_rows(loaded_rows, [list(row.values()) for row in rows])
