"""Best-fit packing of documents into training sequences (after Ding et al., 2024).

Chunks are hash-partitioned into groups, each packed by one task using best-fit decreasing. Nearly
full bins are final. Each remaining bin becomes a single item, and adjacent groups pool these items
and repack them, level by level, until one group is left or no more bins can be merged.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from supplyloom.llm import cluster
from supplyloom.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from supplyloom.llm.cluster import id_as_long, text_or_empty
from supplyloom.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    Vocabulary,
    ids_column,
    ids_type,
)
from supplyloom.runtime import checkpoint, measured

GROUP_SIZE, FAN_IN, NEARLY_FULL = 50_000, 8, 0.99

_CHUNK_METADATA_COLUMNS = ("doc_id", "start", "offset", "length")
_PLACEMENT_SCHEMA = "item long, bin long, offset long, residual long, group long"


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int | None = None,
    as_bytes: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents into chunks with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` tokens are split; every chunk but the first is full. A
    null or empty text yields one chunk containing only ``end_id``, or no chunk if that is unset.
    Duplicate rows and null ids are chunked like any other row. Other columns are dropped. With
    ``as_bytes``, token ids are encoded as little-endian uint32 bytes instead of an array.
    """
    if capacity < 1:
        raise ValueError("a sequence must have room for an id")

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = vocabulary.encode(Ragged.of_texts(batch["text"]), end_id)
        chunk_counts = -(-ids.lengths // capacity)
        doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        chunk_idx = concat_ranges(0, chunk_counts)
        end = ids.lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
        start = np.maximum(end - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": ids_column(
                    Ragged(ids.values, lengths_to_offsets(end - start)), as_bytes
                ),
            }
        )

    texts = docs.select(
        id_as_long(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    schema = (
        f"doc_id long, piece int, start long, length long, ids {ids_type(as_bytes)}"
    )
    return cluster.map_batches(texts, chunk_batch, schema, ENCODE_BATCH_BYTES)


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    group_size: int = GROUP_SIZE,
    fan_in: int = FAN_IN,
    nearly_full: float = NEARLY_FULL,
) -> DataFrame:
    """Bin-pack rows by ``length`` into few sequences, adding ``sequence_id`` and ``offset``.

    Offsets are contiguous from 0. Every row is placed, including duplicates; a null length counts
    as 0, and a length below 0 or above ``capacity`` is an error. Placement among rows of equal
    length is unspecified. All columns are passed through, except that the two new columns overwrite
    existing columns of the same name.

    Bins with a fill ratio below ``nearly_full`` are repacked at the next level, unless even the
    smallest such bin would not fit into them. A task packs about ``group_size`` items at every
    level: ``fan_in`` or more groups pool their items, and oversized pools are repartitioned.
    """
    item_col = cluster.unique_column_name(chunks, "item")
    with cluster.Scratch(chunks.sparkSession) as scratch:
        unplaced = chunks.drop("sequence_id", "offset")
        indexed = scratch.table(
            unplaced.withColumn(item_col, monotonically_increasing_id())
        )
        items = indexed.selectExpr(
            f"{item_col} AS item", "coalesce(bigint(length), 0) AS length"
        )
        placements = _compute_placements(
            items, capacity, scratch, group_size, fan_in, nearly_full
        )
        return checkpoint(
            indexed.join(placements.withColumnRenamed("item", item_col), item_col).drop(
                item_col
            )
        )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int
) -> DataFrame:
    """Aggregate packed chunks into one row per ``sequence_id``, with padded ``ids`` and metadata.

    ``doc_ids``, ``starts``, ``offsets`` and ``lengths`` describe the chunks in order. Null ``ids``
    are treated as empty, a null ``doc_id`` is preserved, and empty input yields no sequences.
    """
    ids = coalesce("ids", array()).alias("ids")
    chunk = struct("offset", "length", "doc_id", "start", ids)
    # Repartition first: partial aggregation would sort all token ids again and save nothing.
    by_sequence = packed_chunks.repartition("sequence_id").groupBy("sequence_id")
    sequences = by_sequence.agg(sort_array(collect_list(chunk)).alias("pieces"))
    sequences = sequences.withColumn("ids", flatten("pieces.ids"))
    padded_ids = concat("ids", array_repeat(lit(pad_id), capacity - size("ids")))
    metadata_cols = (
        col(f"pieces.{name}").alias(f"{name}s") for name in _CHUNK_METADATA_COLUMNS
    )
    return sequences.select("sequence_id", padded_ids.alias("ids"), *metadata_cols)


def pack_sequences(chunks: DataFrame, pad_id: int, capacity: int) -> DataFrame:
    """Combine ``pack_chunks`` and ``assemble_sequences`` for the output of ``chunk_documents``.

    Packing uses only lengths. A full chunk is already a sequence, so its ids are never shuffled.
    """
    indexed = measured(chunks.withColumn("item", monotonically_increasing_id()))
    is_full = col("length") == capacity
    with cluster.Scratch(chunks.sparkSession) as scratch:
        items = indexed.filter(~is_full).select("item", "length")
        placements = measured(_compute_placements(items, capacity, scratch))
    packed_chunks = indexed.filter(~is_full).join(
        placements.hint("shuffle_hash"), "item"
    )
    full_chunks = indexed.filter(is_full).withColumn("offset", lit(0).cast("long"))
    full_chunks = full_chunks.select(
        "item", "ids", *map(array, _CHUNK_METADATA_COLUMNS)
    )
    return assemble_sequences(packed_chunks, pad_id, capacity).union(full_chunks)


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin that can hold it.

    Returns each item's bin id (the index of the bin's first item) and its offset within that bin.
    """
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r is set while some bin has a remaining capacity of exactly r.
    free_space_mask = 0
    bins, offsets = [], []
    for index, length in enumerate(lengths):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, index
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def _compute_placements(
    items: DataFrame,
    capacity: int,
    scratch: cluster.Scratch,
    group_size: int = GROUP_SIZE,
    fan_in: int = FAN_IN,
    nearly_full: float = NEARLY_FULL,
) -> DataFrame:
    """Compute the ``sequence_id`` and ``offset`` of each ``item`` from its ``length``."""
    if not 2 <= fan_in <= group_size:
        raise ValueError("fan_in must lie between 2 and group_size")
    pack_group = partial(_pack_group, capacity, nearly_full)
    count = items.count()
    levels = []
    items = items.withColumn("pool", lit(0))
    num_pools = 1
    while True:
        groups_per_pool = max(math.ceil(count / (num_pools * group_size)), 1)
        bucket = pmod(xxhash64("item", lit(len(levels))), lit(groups_per_pool))
        groups = items.withColumn(
            "group", col("pool") * groups_per_pool + bucket
        ).groupBy("group")
        levels.append(
            scratch.table(
                groups.applyInArrow(lambda table: pack_group(table), _PLACEMENT_SCHEMA)
            )
        )
        if num_pools * groups_per_pool == 1:
            break
        min_residual = levels[-1].agg(coalesce(F.min("residual"), lit(0))).first()[0]
        residuals = levels[-1].filter(col("residual") <= capacity - min_residual)
        previous_count, count = count, residuals.count()
        if count < 2 or count == previous_count:
            break
        merge_factor = max(fan_in, num_pools * groups_per_pool * group_size // count)
        items = residuals.selectExpr(
            "item", "residual AS length", f"group div {merge_factor} AS pool"
        )
        num_pools = math.ceil(num_pools * groups_per_pool / merge_factor)
    return _resolve_placements(levels).toDF("item", "sequence_id", "offset")


def _pack_group(capacity: int, nearly_full: float, items: pa.Table) -> pa.Table:
    """Pack one group. A bin takes the id of its first item, which represents it at the next level."""
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    item_ids = items["item"].to_numpy()
    lengths = items["length"].to_numpy()
    if lengths[0] > capacity or lengths[-1] < 0:
        raise ValueError(f"lengths must lie between 0 and {capacity}")
    bins, offsets = pack_best_fit(lengths.tolist(), capacity)
    loads = np.bincount(bins, lengths, len(item_ids)).astype(np.int64)
    is_final = (np.array(bins) != np.arange(len(item_ids))) | (
        loads >= nearly_full * capacity
    )
    return pa.table(
        {
            "item": item_ids,
            "bin": item_ids[bins],
            "offset": pa.array(offsets, pa.int64()),
            "residual": pa.array(loads, mask=is_final),
            "group": items["group"],
        }
    )


def _resolve_placements(levels: list[DataFrame]) -> DataFrame:
    """Resolve each chunk's final bin and sum its offsets across all packing levels."""
    placements = levels[-1].select("item", "bin", "offset")
    for level in reversed(levels[:-1]):
        joined = level.join(placements.toDF("bin", "outer_bin", "shift"), "bin", "left")
        placements = joined.selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    return placements
