"""Tests for writing and reading WARC archives. All pages are synthetic."""

import base64
import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard

from supplyloom.llm import warc
from supplyloom.llm.seekable_zstd import FrameReader, FrameWriter
from tests.llm.texts import EDGE_CASE_TEXTS, LONG_TEXT
from tests.sample_rows import collect_sorted
from tests.test_lost_executors import losing_shuffle_output

PAGE_SCHEMA = "page_id long, url string, html string"
NESTED_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\né"
ROWS = [
    (5, "http://example.com/a", NESTED_WARC_RECORD),
    *[(2, "http://example.com/b c\r\nWARC-Type: é", NESTED_WARC_RECORD)] * 2,
    (None, "http://example.com/", NESTED_WARC_RECORD),
    (3, None, None),
    (4, "", ""),
    (6, "http://example.com/long", LONG_TEXT),
    *(
        (page_id, "http://example.com/", html)
        for page_id, html in enumerate(EDGE_CASE_TEXTS[2:], 10)
    ),
]


@pytest.fixture(scope="module")
def archive(spark, table, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archive")
    with losing_shuffle_output(spark):
        warc.write_archive(table(ROWS, PAGE_SCHEMA), str(archive_dir), frame_bytes=2000)
    (archive_dir / "lost attempt.warc.zst").write_bytes(b"half")
    return str(archive_dir)


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, archive):
    captures_df = warc.list_captures(warc.read_archive(spark, archive)).filter(
        "nvl(page_id, 0) < 10"
    )
    size = len(NESTED_WARC_RECORD.encode())
    assert collect_sorted(
        captures_df, "page_id", "payload_bytes", "record_type", "refers_to"
    ) == [
        (2, size, "response", None),
        (2, size, "revisit", 2),
        (3, 0, "response", None),
        (4, 0, "revisit", 3),
        (5, size, "revisit", 2),
        (6, len(LONG_TEXT), "response", None),
        (None, size, "revisit", 2),
    ]
    digest = base64.b32encode(
        hashlib.sha1(NESTED_WARC_RECORD.encode()).digest()
    ).decode()
    assert captures_df.filter("page_id = 5").first().payload_digest == digest


def test_payloads_round_trip_via_scan_id_lookup_and_standard_zstd_decoder(
    spark, archive
):
    records = {
        row.record_id: row.asDict()
        for row in warc.read_archive(spark, archive).collect()
    }
    payloads = {record["payload"] for record in records.values()} - {None}
    assert len(records) == len(ROWS) and payloads == {
        (html or "").encode() for *_, html in ROWS
    }
    urls = {record["page_id"]: record["url"] for record in records.values()}
    assert (urls[2], urls[3]) == (
        "http://example.com/b%20c%0D%0AWARC-Type:%20%C3%A9",
        "about:blank",
    )

    record_ids = sorted(records)[::2]
    lookup_df = spark.createDataFrame(
        [(record_id,) for record_id in [*record_ids, *record_ids, None, "x"]],
        ["record_id"],
    )
    fetched = warc.fetch_records(lookup_df, archive).orderBy("record_id").collect()
    assert [row.asDict() for row in fetched] == [
        records[record_id] for record_id in record_ids
    ]

    streamed = {}
    for [bundle] in (
        spark.read.parquet(f"{archive}/index").select("bundle").distinct().collect()
    ):
        with zstandard.open(Path(archive, bundle)) as stream:
            streamed |= {
                record["record_id"]: record
                for record in warc.parse_records(stream.read())
            }
    assert streamed == records


def test_respects_revisit_size_threshold_and_handles_empty_input(
    spark, table, tmp_path
):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    for name, pages, expected in [
        ("some", rows, [None, None, None, 3]),
        ("none", [], []),
    ]:
        warc.write_archive(
            table(pages, PAGE_SCHEMA), str(tmp_path / name), revisit_from_bytes=3
        )
        captures_df = warc.list_captures(warc.read_archive(spark, str(tmp_path / name)))
        assert [
            row.refers_to for row in captures_df.orderBy("page_id").collect()
        ] == expected


def test_seek_table_indexes_every_frame():
    sink = pa.BufferOutputStream()
    writer = FrameWriter(sink, frame_bytes=5)
    locations = [writer.add(record) for record in (b"ab", b"cde", b"f", b"too long")]
    writer.finish()
    content = sink.getvalue().to_pybytes()
    assert locations == [(0, 0), (0, 2), (1, 0), (2, 0)]
    assert content.endswith(bytes.fromhex("03000000 00 b1ea928f"))
    assert list(FrameReader(pa.BufferReader(content))) == [b"abcde", b"f", b"too long"]
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(pa.BufferReader(content[:-1]))


def test_rejects_corrupt_records():
    _, record = warc._build_record(
        "2025-01-01T00:00:00Z", "key", dict(id=1, url=""), b"body", 0, None
    )
    for corrupt_record in (
        record.replace(b"body", b"Body"),
        record[:-6],
        b"junk" + record,
    ):
        with pytest.raises(ValueError):
            list(warc.parse_records(corrupt_record))
