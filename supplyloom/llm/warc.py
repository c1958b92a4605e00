"""Read and write web archives (WARC 1.1) as seekable Zstandard bundles.

A folder contains one bundle per write task and an ``index`` Parquet table that maps each record id
to its bundle, frame and byte range within that frame. Each task attempt writes to a unique file
name and Spark commits index rows from only one attempt, so orphaned files from a lost executor are
never read.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import lru_cache
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    rank,
    row_number,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from supplyloom.llm import cluster
from supplyloom.llm.cluster import id_as_long, text_or_empty
from supplyloom.llm.seekable_zstd import FrameReader, FrameWriter
from supplyloom.runtime import checkpoint
from supplyloom.sources import files

UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_END_OF_HEADERS = b"\r\n\r\n"
_HTTP_HEADERS = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 8 << 20
_INDEX_SCHEMA = "record_id string, bundle string, frame long, offset long, length long"
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    revisit_from_bytes: int = 0,
    frame_bytes: int = 256 << 10,
    captured_at: datetime = UNKNOWN_TIME,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one WARC record per row to a new folder and return its index.

    Payloads of at least ``revisit_from_bytes`` bytes are deduplicated: the row with the smallest id
    is stored as a response and the rest as revisit records that refer to it. Null ids sort last,
    ties go to the smaller URL, and duplicate rows become revisits too. Null HTML is an empty
    payload. A missing URL becomes ``about:blank``, and invalid URI characters are percent-encoded.
    The id is stored in the ``Page-ID`` extension field; other columns are not stored.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        if first_batch is None:
            return
        with cluster.get_filesystem(folder).open_output_stream(
            bundle_name, compression=None
        ) as sink:
            writer = FrameWriter(sink, frame_bytes)
            for batch in chain([first_batch], batches):
                entries = []
                for row in batch.to_pylist():
                    record_id, record = _build_record(date, **row)
                    frame, offset = writer.add(record)
                    location = {"frame": frame, "offset": offset, "length": len(record)}
                    entries.append(
                        {"record_id": record_id, "bundle": bundle_name, **location}
                    )
                yield pa.RecordBatch.from_pylist(entries)
            writer.finish()

    page_id = id_as_long(id_col)
    page = struct(
        page_id.isNull().alias("last"),
        page_id.alias("id"),
        text_or_empty(url_col).alias("url"),
    )
    payload = text_or_empty(html_col).cast("binary")
    hashed_pages = pages.select(
        page.alias("page"), payload.alias("payload"), sha2(payload, 256).alias("key")
    )
    files.create_empty_folder(spark, folder)
    with cluster.Scratch(spark) as scratch:
        groups = hashed_pages.groupBy("key").agg(
            F.min("page").alias("first"), count("*").alias("size")
        )
        joined = cluster.salted_join(hashed_pages, scratch.table(groups), "key", "page")
        window = Window.partitionBy("key", "salt").orderBy("page")
        duplicate_index = row_number().over(window) - rank().over(window)
        is_revisit = (length("payload") >= revisit_from_bytes) & (
            (col("page") != col("first")) | (duplicate_index > 0)
        )
        revisited = when(is_revisit, col("first")).alias("revisited")
        records = joined.select(
            "key", "page", "payload", duplicate_index.alias("repeat"), revisited
        )
        records.mapInArrow(write_bundle, _INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return _read_index(spark, folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records in a folder, verifying response payloads against their digests.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_digest``,
    ``refers_to`` (revisits only) and ``payload`` (responses only).
    """
    folder = files.qualify_path(spark, folder)

    def read_records(batch: pa.RecordBatch) -> Iterator[dict]:
        for bundle_name in batch["bundle"].to_pylist():
            with cluster.get_filesystem(folder).open_input_file(bundle_name) as source:
                for frame in FrameReader(source):
                    yield from parse_records(frame)

    bundles = checkpoint(_read_index(spark, folder).select("bundle").distinct())
    repartitioned = bundles.repartition(max(bundles.count(), 1))
    return cluster.map_batches(
        repartitioned,
        lambda b: _batch_records(read_records(b)),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def fetch_records(record_ids: DataFrame, folder: str) -> DataFrame:
    """Fetch the record for each distinct ``record_id``, decompressing only the required frames.

    Null and unknown ids are ignored. The output schema matches ``read_archive``.
    """
    spark = record_ids.sparkSession
    folder = files.qualify_path(spark, folder)

    def read_records(batch: pa.RecordBatch) -> Iterator[dict]:
        for bundle_name, entries in groupby(
            batch.to_pylist(), lambda entry: entry["bundle"]
        ):
            with cluster.get_filesystem(folder).open_input_file(bundle_name) as source:
                read_frame = lru_cache(maxsize=1)(FrameReader(source).__getitem__)
                for entry in entries:
                    start = entry["offset"]
                    yield from parse_records(
                        read_frame(entry["frame"])[start : start + entry["length"]]
                    )

    locations = _read_index(spark, folder).join(
        record_ids.select("record_id").distinct(), "record_id"
    )
    sorted_locations = locations.repartition("bundle").sortWithinPartitions(
        "bundle", "frame"
    )
    return cluster.map_batches(
        sorted_locations,
        lambda b: _batch_records(read_records(b)),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def list_captures(records: DataFrame) -> DataFrame:
    """Return each record's ``page_id``, full payload size, payload digest and record type.

    For a revisit, ``refers_to`` is the page id of the original response.
    """
    captures = checkpoint(
        records.selectExpr(
            "coalesce(refers_to, record_id) AS response",
            *("record_id", "page_id", "payload_digest", "record_type"),
            "bigint(length(payload)) AS stored_bytes",
        )
    )
    is_revisit = col("record_type") == "revisit"
    responses = captures.groupBy("response").agg(
        F.max("stored_bytes").alias("payload_bytes"),
        F.max(when(~is_revisit, col("page_id"))).alias("response_page"),
        count("*").alias("size"),
    )
    return cluster.salted_join(
        captures, checkpoint(responses), "response", "record_id"
    ).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type"),
        when(is_revisit, col("response_page")).alias("refers_to"),
    )


def parse_records(data: bytes) -> Iterator[dict]:
    """Parse records from uncompressed WARC bytes. Raises ``ValueError`` on corrupt data."""
    position = 0
    while position < len(data):
        start = data.index(_END_OF_HEADERS, position) + len(_END_OF_HEADERS)
        version, *lines = data[position:start].decode().rstrip().split("\r\n")
        fields = {
            name.lower(): value.strip()
            for name, value in (x.split(":", 1) for x in lines)
        }
        end = start + int(fields.get("content-length", "missing"))
        if not version.startswith("WARC/") or not data.startswith(_END_OF_HEADERS, end):
            raise ValueError(f"damaged record at offset {position}")
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        payload = None
        if fields["warc-type"] == "response":
            payload = data[start:end].partition(_END_OF_HEADERS)[2]
            if digest and digest != _sha1(payload):
                raise ValueError(
                    f"the payload of {fields['warc-record-id']} is damaged"
                )
        yield {
            "record_id": fields["warc-record-id"],
            "record_type": fields["warc-type"],
            "page_id": int(fields["page-id"]) if "page-id" in fields else None,
            "url": fields.get("warc-target-uri"),
            "payload_digest": digest,
            "refers_to": fields.get("warc-refers-to"),
            "payload": payload,
        }
        position = end + len(_END_OF_HEADERS)


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(files.escape_glob(f"{folder}/index"))


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(page: dict) -> str:
    return quote(page["url"], _URI_SAFE_CHARS) or "about:blank"


def _record_id(key: str, page: dict, repeat: int) -> str:
    """Return a deterministic id, so retries reproduce it and revisits can derive their response's."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((key, page['id'], page['url'], repeat))).urn}>"


def _build_record(
    date: str, key: str, page: dict, payload: bytes, repeat: int, revisited: dict | None
) -> tuple[str, bytes]:
    block = (
        _HTTP_HEADERS % len(payload) + _END_OF_HEADERS + (b"" if revisited else payload)
    )
    fields = {
        "WARC-Type": "revisit" if revisited else "response",
        "WARC-Record-ID": _record_id(key, page, repeat),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisited:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(key, revisited, 0)
        fields["WARC-Refers-To-Target-URI"] = _target_uri(revisited)
        fields["WARC-Refers-To-Date"] = date
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    record = _END_OF_HEADERS.join(["\r\n".join(lines).encode(), block, b""])
    return fields["WARC-Record-ID"], record


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffer_bytes += 1024 + len(record["payload"] or b"")
        if buffer_bytes > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
