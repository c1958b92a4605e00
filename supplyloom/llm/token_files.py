"""Bit-packed binary token files that use the minimum bit width for the vocabulary.

Each file stores a sequence of documents. All integers are little-endian. The layout is:

- blocks of bit-packed token ids, least significant bit first, each block byte-aligned;
- the block table: each block's token offset plus the end offset, then the matching byte offsets;
- the document table: each document's token offset plus the end offset, then the document ids,
  then a null mask with one byte per document (1 if its id is null);
- the footer: block count, document count, bits per token id and magic bytes.

Offsets and document ids are 64-bit integers. The ``manifest`` Parquet table records the files in a
folder and their order. Each task attempt writes to a unique file name and Spark commits manifest
rows from only one attempt, so orphaned files from a lost executor are never read.
"""

import struct
import uuid
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from supplyloom.llm import cluster
from supplyloom.llm.arrays import Ragged, lengths_to_offsets, slice_by_size
from supplyloom.llm.cluster import id_as_long, text_or_empty
from supplyloom.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    Vocabulary,
    ids_column,
    ids_type,
)
from supplyloom.operators.ordering import add_running_total
from supplyloom.sources import files

IDS_PER_BLOCK = 1 << 16
FILE_TEXT_BYTES = 256 << 20
READ_BATCH_IDS = 1 << 21

_FOOTER = struct.Struct("<QQB7s")
_MAGIC = b"TOKBIT1"


def bits_needed(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every id in the vocabulary."""
    return max(vocabulary_size - 1, 1).bit_length()


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack token ids using ``bits`` bits per id."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << bits:
        raise ValueError(f"an id does not fit into {bits} bits")
    id_groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    id_groups.ravel()[: len(ids)] = ids
    packed = np.zeros((len(id_groups), bits + 8), np.uint8)
    for lane, (words, shift) in enumerate(_iter_lanes(packed, bits)):
        words |= id_groups[:, lane] << shift
    return packed[:, :bits].tobytes()[: -(-len(ids) * bits // 8)]


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """Decode the first ``count`` token ids from the output of ``pack``."""
    id_groups = np.empty((-(-count // 8), 8), np.int32)
    packed = np.zeros((len(id_groups), bits + 8), np.uint8)
    n_bytes = len(id_groups) * bits
    packed[:, :bits] = np.frombuffer(
        data[:n_bytes].ljust(n_bytes, b"\0"), np.uint8
    ).reshape(-1, bits)
    for lane, (words, shift) in enumerate(_iter_lanes(packed, bits)):
        id_groups[:, lane] = (words >> shift) & np.uint64((1 << bits) - 1)
    return id_groups.ravel()[:count]


def _iter_lanes(
    packed: np.ndarray, bits: int
) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Yield a uint64 view and bit shift for each of the eight ids packed into ``bits`` bytes."""
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        yield packed[:, byte_offset : byte_offset + 8].view("<u8")[:, 0], np.uint64(
            shift
        )


class TokenFile:
    """Random-access reader for a token file. Reads only the metadata and the requested ids."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() - _FOOTER.size
        footer = source.read_at(_FOOTER.size, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        n_blocks, n_docs, self.bits, _ = _FOOTER.unpack(footer)
        counts = [n_blocks + 1, n_blocks + 1, n_docs + 1, n_docs]
        tables_size = 8 * sum(counts) + n_docs
        tables = source.read_at(tables_size, footer_offset - tables_size)
        arrays = np.split(
            np.frombuffer(tables, "<i8", sum(counts)), np.cumsum(counts[:-1])
        )
        self._block_starts, self._block_bytes, self.starts, doc_ids = arrays
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(tables, bool, offset=8 * sum(counts))
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in the range ``[start, end)``, relative to this file."""
        if not 0 <= start <= end <= self.starts[-1]:
            raise IndexError(f"the file has no ids {start} to {end}")
        chunks = [np.zeros(0, np.int32)]
        while start < end:
            block = np.searchsorted(self._block_starts, start, "right") - 1
            stop = min(end, self._block_starts[block + 1])
            group_index, n_skipped = divmod(int(start - self._block_starts[block]), 8)
            count = n_skipped + int(stop - start)
            offset = self._block_bytes[block] + group_index * self.bits
            data = self._source.read_at(-(-count * self.bits // 8), offset)
            chunks.append(unpack(data, self.bits, count)[n_skipped:])
            start = stop
        return np.concatenate(chunks)


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents into a new folder, in ascending document id order; return the manifest.

    If set, ``end_id`` is appended to every document. Null or empty text produces no other tokens.
    Null document ids sort first, ties are broken by text, and rows are not deduplicated. The
    manifest has ``file``, ``n_docs``, ``n_tokens`` and ``start``, the file's global token offset.
    """
    spark = docs.sparkSession
    cluster.configure_session(spark)
    folder = files.qualify_path(spark, folder)
    bits = bits_needed(max(vocabulary.size, (end_id or 0) + 1))
    n_partitions = cluster.estimate_task_count(
        spark, cluster.total_text_bytes(docs, text_col), FILE_TEXT_BYTES
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        file_name = f"{TaskContext.get().partitionId():09d}-{uuid.uuid4().hex}.tokens"
        fs = cluster.get_filesystem(folder)
        with fs.open_output_stream(file_name) as sink:
            n_docs, n_tokens = _write_file(
                sink, chain([first_batch], batches), vocabulary, end_id, bits
            )
        yield pa.record_batch(
            {"file": [file_name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
        )

    texts = docs.select(
        id_as_long(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    sorted_texts = texts.repartitionByRange(n_partitions, "id").sortWithinPartitions(
        "id", "text"
    )
    files.create_empty_folder(spark, folder)
    with cluster.Scratch(spark) as scratch:
        file_stats = sorted_texts.mapInArrow(
            write_partition, "file string, n_docs long, n_tokens long"
        )
        end_offsets = add_running_total(
            scratch.table(file_stats), "end", "n_tokens", ["file"]
        )
        manifest = end_offsets.withColumn("start", col("end") - col("n_tokens")).drop(
            "end"
        )
        manifest.write.parquet(f"{folder}/manifest")
    return _read_manifest(spark, folder)


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read all documents in a folder as ``doc_id``, ``start`` (global token offset) and ``ids``.

    ``file`` and ``position`` locate each document for ``read_token_spans``. With ``as_bytes``,
    ``ids`` is a binary column of little-endian unsigned 32-bit integers instead of an array.
    """
    folder = files.qualify_path(spark, folder)

    def read_files(manifest_batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for entry in manifest_batch.to_pylist():
            with cluster.get_filesystem(folder).open_input_file(
                entry["file"]
            ) as source:
                reader = TokenFile(source)
                for doc_slice in slice_by_size(np.diff(reader.starts), READ_BATCH_IDS):
                    starts = reader.starts[doc_slice.start : doc_slice.stop + 1]
                    ids = Ragged(reader.read(starts[0], starts[-1]), starts - starts[0])
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids[doc_slice],
                            "start": entry["start"] + starts[:-1],
                            "ids": ids_column(ids, as_bytes),
                            "file": pa.repeat(entry["file"], len(starts) - 1),
                            "position": starts[:-1],
                        }
                    )

    manifest = _read_manifest(spark, folder)
    repartitioned = manifest.repartition(max(manifest.count(), 1))
    schema = (
        f"doc_id long, start long, ids {ids_type(as_bytes)}, file string, position long"
    )
    return cluster.map_batches(repartitioned, read_files, schema)


def read_token_spans(spans: DataFrame, folder: str) -> DataFrame:
    """Read the ``ids`` of each (``file``, ``position``, ``length``) span without a full scan.

    Rows with a null in any of these columns are dropped. An out-of-bounds span raises an error.
    """
    folder = files.qualify_path(spans.sparkSession, folder)

    def read_spans(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_slice in slice_by_size(batch["length"].to_numpy(), READ_BATCH_IDS):
            ids = []
            for file_name, file_spans in groupby(
                batch[row_slice].to_pylist(), lambda span: span["file"]
            ):
                with cluster.get_filesystem(folder).open_input_file(
                    file_name
                ) as source:
                    reader = TokenFile(source)
                    ids += (
                        reader.read(s["position"], s["position"] + s["length"])
                        for s in file_spans
                    )
            yield batch[row_slice].append_column(
                "ids", pa.array(ids, pa.list_(pa.int32()))
            )

    typed_spans = spans.selectExpr(
        "file", "bigint(position) AS position", "bigint(length) AS length"
    )
    sorted_spans = typed_spans.dropna().sortWithinPartitions("file", "position")
    schema = "file string, position long, length long, ids array<int>"
    return cluster.map_batches(sorted_spans, read_spans, schema)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(files.escape_glob(f"{folder}/manifest"))


def _write_file(
    sink: pa.NativeFile,
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_id: int | None,
    bits: int,
) -> tuple[int, int]:
    """Encode documents into an open file and return the document and token counts."""
    block_lengths, block_bytes, doc_lengths, doc_ids = [], [], [], []
    for batch in batches:
        doc_ids += batch["id"].to_pylist()
        for texts in Ragged.of_texts(batch["text"]).slices(ENCODE_BATCH_BYTES):
            ids = vocabulary.encode(texts, end_id)
            doc_lengths.append(ids.lengths)
            for start in range(0, len(ids.values), IDS_PER_BLOCK):
                block = ids.values[start : start + IDS_PER_BLOCK]
                block_lengths.append(len(block))
                block_bytes.append(sink.write(pack(block, bits)))
    starts = lengths_to_offsets(np.concatenate(doc_lengths))
    filled_doc_ids = np.array([doc_id or 0 for doc_id in doc_ids])
    for table in (
        lengths_to_offsets(block_lengths),
        lengths_to_offsets(block_bytes),
        starts,
        filled_doc_ids,
    ):
        sink.write(table.astype("<i8").tobytes())
    sink.write(bytes(doc_id is None for doc_id in doc_ids))
    sink.write(_FOOTER.pack(len(block_lengths), len(doc_ids), bits, _MAGIC))
    return len(doc_ids), int(starts[-1])
