"""Split CSV files with multiline fields into complete records, using many tasks per file.

Whether a line break ends a record depends on every preceding quote, so Spark reads such a file in
a single task. Here each task scans one byte range for both possible initial states: outside and
inside quotes. A prefix scan over these small summaries resolves the actual state, and with it the
offset of the range's first record. A second pass reads from that offset to the next range's.

Only odd-length runs of quotes matter. At the start of a field, such a run toggles the quote state.
Anywhere else it either closes the field or is a literal character, as in ``5" disk``, and both
cases reset the state to outside quotes. The state at any byte is therefore the parity of the
toggles since the last reset.

Quotes, commas and line endings are single bytes that never occur inside another character in
UTF-8, CP932 or Shift-JIS, so files can be split before they are decoded.
"""

import codecs
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, when

from supplyloom import runtime
from supplyloom.sources import files

MAX_RANGE_BYTES = 32 << 20
# A task reads its range in chunks and holds a few copies of the current one outside the JVM heap.
PIECE_BYTES = 256 << 10
MAX_RECORD_BYTES = 1 << 30

_OUTSIDE, _INSIDE = 0, 1
_IS_FIELD_DELIMITER = np.isin(np.arange(256), list(b",\r\n"))
_SUMMARY_SCHEMA = "path string, size long, start long, leaves array<boolean>, first_record array<long>"
_RECORD_SCHEMA = "path string, block_start long, record binary"


def get_range_bytes(spark: SparkSession) -> int:
    """Return the bytes per task: Spark's maximum partition size, capped at ``MAX_RANGE_BYTES``."""
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return min(max_partition_bytes, MAX_RANGE_BYTES)


def records(
    spark: SparkSession, sizes: Mapping[str, int], line_end: str = "\n"
) -> DataFrame:
    """Read each undecoded ``record``, without its line ending, from the files in ``sizes``.

    Order is preserved within a ``block_start``. Block 0 contains only the file's first record.
    """
    runtime.ship_library(spark)
    range_bytes = get_range_bytes(spark)
    terminator = ord(line_end)

    def summarize_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with files.open_in_task(row["path"]) as stream:
                summary = _summarize_range(
                    stream, row["start"], row["start"] + range_bytes, terminator
                )
            yield pa.RecordBatch.from_pylist([row | summary])

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["end"] - row["start"] > range_bytes + MAX_RECORD_BYTES:
                raise ValueError(
                    "{path}: a quote after byte {start} is never closed".format(**row)
                )
            with files.open_in_task(row["path"]) as stream:
                yield from _iter_record_batches(
                    stream, row["path"], row["start"], row["end"], terminator
                )

    # Small files share a task; large files get one task per range.
    num_tasks = max(
        sum(sizes.values()) // range_bytes,
        min(len(sizes), spark.sparkContext.defaultParallelism),
    )
    files_df = spark.createDataFrame(
        pa.table({"path": list(sizes), "size": list(sizes.values())})
    )
    ranges_df = files_df.selectExpr(
        "*", f"explode(sequence(0L, size - 1, {range_bytes}L)) AS start"
    )
    summaries_df = ranges_df.repartition(num_tasks).mapInArrow(
        summarize_ranges, _SUMMARY_SCHEMA
    )
    return runtime.checkpoint(_spans(summaries_df).repartition(num_tasks)).mapInArrow(
        read_records, _RECORD_SCHEMA
    )


def first_record(file_prefix: bytes) -> bytes | None:
    """Return the first record without its line feed, or None if it has an unclosed quote."""
    content = _strip_bom_and_blank_lines(file_prefix) + b"\n"
    line_ends, _ = _find_line_ends(content, ord("\n"), _OUTSIDE)
    return content[: line_ends[0]] if len(line_ends) else None


def _strip_bom_and_blank_lines(file_prefix: bytes) -> bytes:
    return file_prefix.removeprefix(codecs.BOM_UTF8).lstrip(b"\r\n")


def _spans(summaries_df: DataFrame) -> DataFrame:
    """Return the ``start`` and ``end`` offsets covering the records that begin in each range.

    Window partitions hold one small row per range, or about 30,000 rows for a 1 TB file.
    """
    file_window = Window.partitionBy("path").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    end_states = col("leaves").cast("array<int>")
    from_outside = end_states[_OUTSIDE]
    from_inside = end_states[_INSIDE]
    toggle_count = coalesce(F.sum(from_outside).over(preceding_window), lit(0))
    # A range with the same end state for both initial states discards all preceding toggles.
    count_at_reset = F.max(when(from_outside == from_inside, col("flips"))).over(
        preceding_window
    )
    state = ((col("flips") - coalesce(count_at_reset, lit(0))) % 2).cast("int")
    return (
        summaries_df.withColumn("flips", toggle_count)
        .select("path", "size", col("first_record")[state].alias("start"))
        .filter("start BETWEEN 0 AND size - 1")
        .select(
            "path",
            "start",
            coalesce(lead("start").over(file_window), "size").alias("end"),
        )
    )


def _summarize_range(
    stream: pa.NativeFile, start: int, end: int, terminator: int
) -> dict[str, list]:
    """Return the final quote state and first record offset (or -1) for each initial state."""
    aligned_start, aligned_end = (
        _find_next_line_start(stream, position, terminator) for position in (start, end)
    )
    end_states, record_starts = [False, start > 0], [aligned_start, aligned_end]
    for position, content in _iter_chunks(
        stream, aligned_start, aligned_end, terminator
    ):
        scans = {
            state: _find_line_ends(content, terminator, int(state))
            for state in set(end_states)
        }
        if len(line_ends := scans[end_states[_INSIDE]][0]):
            record_starts[_INSIDE] = min(
                record_starts[_INSIDE], position + int(line_ends[0]) + 1
            )
        end_states = [scans[state][1] for state in end_states]
    first_offsets = [
        position if position < aligned_end else -1 for position in record_starts
    ]
    return {"leaves": end_states, "first_record": first_offsets if start else [0, 0]}


def _iter_chunks(
    stream: pa.NativeFile, start: int, end: int, terminator: int
) -> Iterator[tuple[int, bytes]]:
    """Yield line-aligned chunks with their offsets, skipping bytes before the first record."""
    before_first_record = not start
    while start < end:
        stop = min(
            _find_next_line_start(stream, min(start + PIECE_BYTES, end), terminator),
            end,
        )
        if stop <= start:
            raise EOFError(f"a file shrank below {end} bytes while it was read")
        content = stream.read_at(stop - start, start)
        if before_first_record:
            content = (
                content.lstrip(b"\r\n")
                if start
                else _strip_bom_and_blank_lines(content)
            )
            before_first_record = not content
        if content:
            yield stop - len(content), content
        start = stop


def _find_next_line_start(stream: pa.NativeFile, position: int, terminator: int) -> int:
    """Return the first line start at or after ``position``, so no run of quotes is split."""
    while 0 < position < stream.size():
        lookahead = stream.read_at(1 << 16, position - 1)
        if (index := lookahead.find(terminator)) >= 0:
            return position + index
        position += len(lookahead)
    return min(position, stream.size())


def _find_line_ends(
    content: bytes, terminator: int, state: int
) -> tuple[np.ndarray, bool]:
    """Return the unquoted line ends in a line-aligned chunk, and whether it ends inside quotes."""
    data = np.frombuffer(content, np.uint8)
    run_bounds = np.flatnonzero(np.diff(data == ord('"'), prepend=False, append=False))
    odd_run_starts = run_bounds[::2][(run_bounds[1::2] - run_bounds[::2]) % 2 == 1]
    is_toggle = (odd_run_starts == 0) | _IS_FIELD_DELIMITER[data[odd_run_starts - 1]]
    toggle_counts = state + np.cumsum(is_toggle)
    in_quotes = np.append(
        state, (toggle_counts - np.maximum.accumulate(toggle_counts * ~is_toggle)) % 2
    )
    line_ends = np.flatnonzero(data == terminator)
    return line_ends[
        in_quotes[np.searchsorted(odd_run_starts, line_ends)] == _OUTSIDE
    ], bool(in_quotes[-1])


def _iter_records(
    stream: pa.NativeFile, start: int, end: int, terminator: int
) -> Iterator[pa.Array]:
    """Yield the records that end in each chunk of a range, buffering only the incomplete one.

    After an unclosed quote the buffer takes the rest of the file, so it is extended in place
    rather than copied.
    """
    in_quotes, buffer = False, bytearray()
    for _, content in _iter_chunks(stream, start, end, terminator):
        line_ends, in_quotes = _find_line_ends(content, terminator, int(in_quotes))
        record_ends = len(buffer) + line_ends - np.arange(len(line_ends))
        buffer.extend(np.delete(np.frombuffer(content, np.uint8), line_ends))
        if len(record_ends):
            yield _split_records(buffer, record_ends)
            buffer = buffer[record_ends[-1] :]
    yield _split_records(buffer, np.array([len(buffer)]))


def _split_records(content: bytearray, record_ends: np.ndarray) -> pa.Array:
    """Split ``content`` at ``record_ends`` into a zero-copy array, dropping empty records."""
    offsets = np.union1d([0], record_ends).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _iter_record_batches(
    stream: pa.NativeFile, path: str, start: int, end: int, terminator: int
) -> Iterator[pa.RecordBatch]:
    record_count = 0
    for record_array in filter(len, _iter_records(stream, start, end, terminator)):
        yield pa.record_batch(
            {
                "path": pa.repeat(path, len(record_array)),
                "block_start": np.maximum(
                    start, record_count + np.arange(len(record_array)) > 0
                ),
                "record": record_array,
            }
        )
        record_count += len(record_array)
