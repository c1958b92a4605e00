"""Substring deduplication across a corpus, with a count-min sketch as a prefilter.

Documents are shuffled once into blocks of a few megabytes, and each block is read three times:

1. Each block counts its windows in a count-min sketch, and the sketches are summed. The merged
   sketch grows with the corpus, so it is sharded and never collected in one place: a block sends
   each shard the counters it incremented there, and receives those whose total is at least 2.
2. A window whose counters are all at least 2 is a duplicate candidate. Counters only overestimate,
   so there are no false negatives. Only candidates are grouped, by a 126-bit digest of their words,
   to find the first occurrence of each.
3. The words covered by all other occurrences are removed.

Counters and digests are deduplicated within each block before the shuffle, which limits skew: even
a passage shared by a third of all documents contributes at most one record per block to a key.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from supplyloom.functions.columns import quoted
from supplyloom.llm import cluster
from supplyloom.llm.arrays import (
    Ragged,
    Words,
    mix64,
    generate_odd_multipliers,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from supplyloom.llm.cluster import id_as_long, text_or_empty
from supplyloom.llm.parcels import FAN_OUT, PAYLOAD_SCHEMA, RecordShuffler

BLOCK_BYTES = 4 << 20
COUNTERS_PER_SHARD = 1 << 24
SKETCH_ROWS = 2

_RESULT_SCHEMA = "text binary, n_words long, n_removed long, removed_spans array<struct<start long, end long>>"
_MAX_ID = np.iinfo(np.int64).max
_DIGEST_KEY_SPACE = 1 << 62


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 50,
    counters_per_byte: float = 1.25,
    fan_out: int = FAN_OUT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove all words covered by a ``window``-word sequence that occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Occurrences are ordered
    by id (nulls last), then by position in the document, and duplicates are detected on the original
    input. Rows with equal ids are separate documents in an unspecified order, so only one copy of a
    duplicate row keeps its passages. Null texts and texts under ``window`` words are unchanged.

    All rows and columns are returned. Whitespace is preserved except within and after removed spans.
    ``n_words`` and ``n_removed`` count input words, and ``removed_spans`` lists the removed spans as
    half-open ranges of word indices; these three replace existing columns with the same names.
    ``counters_per_byte`` sets the sketch width and ``fan_out`` sets the shuffle fan-out (see
    ``parcels``). Both affect performance only, never the result.
    """
    if window < 1:
        raise ValueError("a window needs a word")
    spark = docs.sparkSession
    total_bytes = cluster.total_text_bytes(docs, text_col)
    cluster.configure_session(spark)
    width = max(int(counters_per_byte * total_bytes), 1)
    num_shards = cluster.estimate_task_count(
        spark, SKETCH_ROWS * width, COUNTERS_PER_SHARD
    )
    finder = _DuplicateWindowFinder(
        window,
        width,
        num_shards,
        cluster.estimate_task_count(spark, total_bytes, BLOCK_BYTES),
        fan_out,
    )

    passthrough_cols = [name for name in docs.columns if name != text_col]
    doc_hash = xxhash64(id_as_long(id_col), text_or_empty(text_col))
    input_df = docs.select(
        pmod(doc_hash, lit(finder.blocks)).cast("int").alias("block"),
        coalesce(id_as_long(id_col), lit(_MAX_ID)).alias("id"),
        col(quoted(text_col)).cast("string").cast("binary").alias("text"),
        struct(*map(quoted, passthrough_cols)).alias("others"),
    )
    blocks = cluster.group_round_robin(input_df, "block")

    def apply_and_shuffle(grouped, func, shuffler: RecordShuffler):
        return shuffler.deliver(grouped.applyInArrow(func, PAYLOAD_SCHEMA))

    sketches = apply_and_shuffle(
        blocks, lambda block: finder.sketch(block), finder.counts
    )
    estimates = apply_and_shuffle(
        sketches, lambda payloads: finder.merge(payloads), finder.answers
    )
    candidates = apply_and_shuffle(
        blocks.cogroup(estimates), lambda a, b: finder.suspects(a, b), finder.digests
    )
    duplicates = apply_and_shuffle(
        candidates, lambda payloads: finder.group(payloads), finder.answers
    )
    schema = StructType.fromDDL(_RESULT_SCHEMA).add(input_df.schema["others"])
    # Passthrough timestamps arrive in the session time zone but must be returned in UTC.
    arrow_schema = to_arrow_schema(schema)
    deduped_df = blocks.cogroup(duplicates).applyInArrow(
        lambda a, b: finder.cut(a, b).cast(arrow_schema), schema
    )

    added_cols = ["n_words", "n_removed", "removed_spans"]
    columns = {
        name: col("others")[name]
        for name in docs.columns
        if name.lower() not in added_cols
    }
    columns[text_col] = col("text").cast("string")
    return deduped_df.select(
        *(column.alias(name) for name, column in columns.items()), *added_cols
    )


class _DocumentBlock:
    """A block's documents in sorted order, with words and windows indexed across the block."""

    def __init__(self, rows: pa.Table, window: int):
        self.rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.window = window
        self.texts = Ragged.of_texts(self.rows["text"])
        self.words = Words.of(self.texts)
        window_counts = np.maximum(np.diff(self.words.offsets) - window + 1, 0)
        self.window_starts = concat_ranges(self.words.offsets[:-1], window_counts)

    def window_hashes(self, num_halves: int) -> list[np.ndarray]:
        """Compute one or both 64-bit halves of each window's digest."""
        word_hashes = self.words.hashes()
        digest_halves = []
        num_windows = max(len(word_hashes) - self.window + 1, 0)
        for half in range(num_halves):
            sums = np.zeros(num_windows, np.uint64)
            term = np.empty(num_windows, np.uint64)
            for offset, multiplier in enumerate(
                generate_odd_multipliers(self.window, half * self.window)
            ):
                sums += np.multiply(
                    word_hashes[offset : offset + num_windows], multiplier, out=term
                )
            digest_halves.append(mix64(sums[self.window_starts]))
            word_hashes = mix64(word_hashes)
        return digest_halves


@dataclass(frozen=True)
class _DuplicateWindowFinder:
    """Executor-side steps of the deduplication, configured with the sketch dimensions."""

    window: int
    width: int
    shards: int
    blocks: int
    fan_out: int = FAN_OUT

    @property
    def shard_size(self) -> int:
        return -(-SKETCH_ROWS * self.width // self.shards)

    @property
    def counts(self) -> RecordShuffler:
        """Shuffler to shards for ``(2 * counter_index + (count > 1), block)`` records."""
        return RecordShuffler(self.shards, 2 * self.shard_size, 2, self.fan_out)

    @property
    def digests(self) -> RecordShuffler:
        """Shuffler to shards for ``(high, low, id, block, start, is_known_duplicate)`` records."""
        return RecordShuffler(
            self.shards, -(-_DIGEST_KEY_SPACE // self.shards), 6, self.fan_out
        )

    @property
    def answers(self) -> RecordShuffler:
        """Shuffler to blocks for ``(block, counter_index)`` or ``(block, window_start)`` records."""
        return RecordShuffler(self.blocks, 1, 2, self.fan_out, sorted_fields=2)

    def counters(self, hashes: np.ndarray, row: int) -> np.ndarray:
        """Return each window's counter index in one row of the sketch."""
        column = mix64(hashes + generate_odd_multipliers(SKETCH_ROWS)[row]) % np.uint64(
            self.width
        )
        return column.view(np.int64) + row * self.width

    def sketch(self, rows: pa.Table) -> pa.Table:
        """Build a block's sparse sketch, containing only its non-zero counters."""
        block = _DocumentBlock(rows, self.window)
        [hashes] = block.window_hashes(1)
        counters = np.concatenate(
            [self.counters(hashes, row) for row in range(SKETCH_ROWS)]
        )
        unique_counters, counts = np.unique(counters, return_counts=True)
        records = np.broadcast_arrays(2 * unique_counters + (counts > 1), block.number)
        return self.counts.send(np.stack(records), block.number)

    def merge(self, sketches: pa.Table) -> pa.Table:
        """Sum one shard of all sketches and send each block its counters that total at least 2."""
        shard, (entries, blocks) = sketches["box"][0].as_py(), self.counts.open(
            sketches
        )
        local_idx = (entries >> 1) - shard * self.shard_size
        totals = np.zeros(self.shard_size, np.uint32)
        np.add.at(totals, local_idx, (1 + (entries & 1)).astype(np.uint32))
        is_repeated = totals[local_idx] > 1
        return self.answers.send(
            np.stack([blocks[is_repeated], entries[is_repeated] >> 1]), shard
        )

    def suspects(self, rows: pa.Table, estimates: pa.Table) -> pa.Table:
        """Send the block's first occurrence of each candidate window to the shard for its digest.

        Later occurrences in the block are known duplicates and simply pass through a single shard.
        """
        block = _DocumentBlock(rows, self.window)
        high, low = block.window_hashes(2)
        candidates = self.estimated_repeated(high, estimates)
        candidates = candidates[np.lexsort((low[candidates], high[candidates]))]
        high = high[candidates]
        low = low[candidates]
        starts = block.window_starts[candidates]
        is_known_duplicate = ~run_start_mask(high, low)
        high[is_known_duplicate], low[is_known_duplicate] = (
            generate_odd_multipliers(1, block.number),
            0,
        )
        ids = block.rows["id"].to_numpy()[
            np.searchsorted(block.words.offsets, starts, "right") - 1
        ]
        digests = high.view(np.int64) % _DIGEST_KEY_SPACE, low.view(np.int64)
        records = np.broadcast_arrays(
            *digests, ids, block.number, starts, is_known_duplicate
        )
        return self.digests.send(np.stack(records), block.number)

    def group(self, candidates: pa.Table) -> pa.Table:
        """Group one shard's candidates by digest and send each block its duplicate window starts."""
        high, low, ids, blocks, starts, is_known_duplicate = self.digests.open(
            candidates
        )
        order = np.lexsort((blocks, ids, low, high))
        duplicates = order[
            ~run_start_mask(high[order], low[order]) | (is_known_duplicate[order] == 1)
        ]
        shard = candidates["box"][0].as_py()
        return self.answers.send(
            np.stack([blocks[duplicates], starts[duplicates]]), shard
        )

    def cut(self, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Return the block's documents with the words covered by duplicate windows removed."""
        block = _DocumentBlock(rows, self.window)
        words = block.words
        texts = block.texts
        starts = np.sort(self.answers.open(duplicates)[1])
        doc_idx = np.searchsorted(words.offsets, starts, "right") - 1
        is_new_span = run_start_mask(doc_idx)
        is_new_span[1:] |= np.diff(starts) > self.window
        doc_idx = doc_idx[is_new_span]
        span_starts = starts[is_new_span]
        span_ends = starts[np.roll(is_new_span, -1)] + self.window

        next_word_starts = np.append(words.starts, len(texts.values))[span_ends]
        byte_ends = np.minimum(next_word_starts, texts.offsets[doc_idx + 1])
        byte_bounds = np.stack([words.starts[span_starts], byte_ends], axis=1).ravel()
        segment_lengths = np.diff(byte_bounds, prepend=0, append=len(texts.values))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        span_offsets = np.searchsorted(doc_idx, np.arange(len(texts.offsets)))
        deduped_texts = Ragged(
            texts.values[keep_mask],
            texts.offsets - lengths_to_offsets(segment_lengths[1::2])[span_offsets],
        )
        has_text = block.rows["text"].is_valid()
        word_bounds = [
            span_starts - words.offsets[doc_idx],
            span_ends - words.offsets[doc_idx],
        ]
        removed_spans = pa.StructArray.from_arrays(word_bounds, ["start", "end"])
        return pa.table(
            {
                "text": pc.if_else(
                    has_text, deduped_texts.to_binary().cast("binary"), None
                ),
                "n_words": np.diff(words.offsets),
                "n_removed": np.diff(
                    lengths_to_offsets(span_ends - span_starts)[span_offsets]
                ),
                "removed_spans": pa.ListArray.from_arrays(
                    pa.array(span_offsets, pa.int32()), removed_spans
                ),
                "others": block.rows["others"],
            }
        )

    def estimated_repeated(self, hashes: np.ndarray, estimates: pa.Table) -> np.ndarray:
        """Return the indices of windows counted at least twice in every row of the merged sketch."""
        repeated_counters = np.append(np.sort(self.answers.open(estimates)[1]), _MAX_ID)
        candidates = np.arange(len(hashes))
        for row in range(SKETCH_ROWS):
            counters = self.counters(hashes[candidates], row)
            candidates = candidates[
                repeated_counters[np.searchsorted(repeated_counters, counters)]
                == counters
            ]
        return candidates
