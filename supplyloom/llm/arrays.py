"""Vectorised array helpers for processing batches of texts without per-word Python loops."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1 << 20

# Tab, line feed, vertical tab, form feed, carriage return and space.
IS_WHITESPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values bijectively using the SplitMix64 finaliser."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def generate_odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate deterministic, pseudorandom odd 64-bit multipliers."""
    return mix64(
        np.arange(seed + 1, seed + count + 1, dtype=np.uint64) * GOLDEN_RATIO
    ) | np.uint64(1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.arange(offsets[-1])
    indices += np.repeat(starts - offsets[:-1], lengths)
    return indices


def offsets_to_run_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def find_runs(values: np.ndarray) -> list[tuple[int, slice]]:
    """Return a ``(value, slice)`` pair for each distinct value in a sorted array."""
    bounds = [*np.flatnonzero(run_start_mask(values)).tolist(), len(values)]
    return [
        (int(values[start]), slice(start, end))
        for start, end in zip(bounds, bounds[1:])
    ]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build byte rows from an Arrow string or binary array. Nulls become empty rows."""
        binary_array = texts.cast(pa.large_binary()).fill_null(b"")
        if isinstance(binary_array, pa.ChunkedArray):
            binary_array = binary_array.combine_chunks()
        if not len(binary_array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = binary_array.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array, missing: int = 0) -> "Ragged":
        """Build rows from Arrow lists. Null lists are empty; null elements become ``missing``."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().fill_null(missing).to_numpy(), lengths_to_offsets(lengths)
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows."""
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the rows at the given indices."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def then(self, other: "Ragged") -> "Ragged":
        """Concatenate these rows with the rows of ``other``."""
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def slices(self, limit: int = SLICE_BYTES) -> Iterator["Ragged"]:
        """Yield consecutive batches of whole rows with about ``limit`` values each."""
        for row_slice in slice_by_size(self.lengths, limit):
            offsets = self.offsets[row_slice.start : row_slice.stop + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_binary(self) -> pa.Array:
        """Convert byte rows to an Arrow binary array (zero-copy)."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 that starts at each byte position."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


class Words(NamedTuple):
    """Word spans for a batch of texts. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, separators: np.ndarray = IS_WHITESPACE) -> "Words":
        """Tokenise texts into maximal runs of non-separator bytes."""
        is_word_byte = ~separators[texts.values]
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        lengths = np.flatnonzero(is_word_byte > continues_word[1:]) + 1 - starts
        return cls(
            texts.values, starts, lengths, np.searchsorted(starts, texts.offsets)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunks = sliding_uint64(self.data)
        hashes = mix64(
            chunks[self.starts] & LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        long_word_idx = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_chunks = chunks[self.starts[word_idx] + byte_offsets]
        tail_chunks &= LOW_BYTE_MASKS[
            np.minimum(self.lengths[word_idx] - byte_offsets, 8)
        ]
        np.add.at(
            hashes,
            word_idx,
            mix64(mix64(tail_chunks) + byte_offsets.astype(np.uint64) * GOLDEN_RATIO),
        )
        return mix64(hashes + self.lengths.astype(np.uint64) * GOLDEN_RATIO)
