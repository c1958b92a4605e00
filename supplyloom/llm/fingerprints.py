"""Locality-sensitive document fingerprints using a quartile digest, based on Oliver et al. (2013).

Six triplets from each five-byte sliding window are hashed into buckets. The digest has a three-byte
header encoding the text length and the quartile ratios, followed by two bits per bucket encoding
the quartile of its count. Small edits change the quartile of only a few buckets.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import unhex

from supplyloom.functions.columns import ColumnOrName, as_column
from supplyloom.llm import cluster
from supplyloom.llm.arrays import (
    Ragged,
    generate_odd_multipliers,
    lengths_to_offsets,
    slice_by_size,
)

BUCKET_BITS = 9
BUCKETS = 1 << BUCKET_BITS
HEADER_BYTES = 3
DIGEST_BYTES = HEADER_BYTES + BUCKETS // 4

# Weights of the bucket, length and quartile-ratio terms in the distance between two digests.
BODY_SHARE = 0.85
LENGTH_SHARE = 0.1
SPREAD_SHARE = 0.05

_WINDOW_BYTES = 5
_STEPS_PER_DOUBLING = 8
_COUNT_CHUNK_SIZE = 1 << 16
_CODE_SHIFTS = np.array([6, 4, 2, 0], np.uint8)
# Each triplet combines the window's last byte with two others and has its own hash multiplier.
_TRIPLETS = list(
    zip(
        combinations(range(_WINDOW_BYTES - 1), 2),
        generate_odd_multipliers(6).astype(np.uint32),
    )
)


def fingerprint(text: ColumnOrName) -> Column:
    """Return the digest of the full text as a 262-character hex string.

    There is no minimum text length, and null is treated as an empty string. The digest depends only
    on the text, so identical texts have identical fingerprints.
    """

    def digest_batch(texts: pa.Array) -> pa.Array:
        text_bytes = Ragged.of_texts(texts)
        slices = slice_by_size(text_bytes.lengths + BUCKETS, _COUNT_CHUNK_SIZE)
        digests = (_digests(Ragged.of_texts(texts[chunk])) for chunk in slices)
        return pa.array(
            [row.tobytes().hex() for chunk in digests for row in chunk], pa.string()
        )

    return cluster.batch_udf(digest_batch, "string")(as_column(text).cast("string"))


def difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the distance between two fingerprints, from 0 (equal) to 1; null if either is invalid.

    The distance is a weighted sum of the normalized L1 distance between the bucket quartile codes,
    the log ratio of the lengths (capped at a factor of four), and the difference in quartile ratios.
    """

    def compare_batch(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        (a, a_valid), (b, b_valid) = _parse_digests(left_digests), _parse_digests(
            right_digests
        )
        codes_a = _unpack_codes(a)
        codes_b = _unpack_codes(b)
        max_sum = np.maximum(codes_a, codes_b).sum(axis=1, dtype=np.int64)
        min_sum = np.minimum(codes_a, codes_b).sum(axis=1, dtype=np.int64)
        header_diff = np.abs(a[:, :HEADER_BYTES].astype(np.int64) - b[:, :HEADER_BYTES])
        distance = (
            BODY_SHARE * (max_sum - min_sum) / np.maximum(max_sum, 1)
            + LENGTH_SHARE
            * np.minimum(header_diff[:, 0] / (2 * _STEPS_PER_DOUBLING), 1)
            + SPREAD_SHARE * header_diff[:, 1:].mean(axis=1) / 255
        )
        return pa.array(np.minimum(distance, 1), mask=~(a_valid & b_valid))

    compare_udf = cluster.batch_udf(compare_batch, "double")
    return compare_udf(unhex(as_column(left)), unhex(as_column(right)))


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the similarity of two fingerprints, defined as one minus their ``difference``."""
    return 1 - difference(left, right)


def _bucket_counts(texts: Ragged) -> np.ndarray:
    """Count the triplets in each bucket for each text. Texts are left-padded with zeros."""
    padding = _WINDOW_BYTES - 1
    n_texts = len(texts.lengths)
    padded = np.insert(texts.values, np.repeat(texts.offsets[:-1], padding), 0)
    # Windows that end in a text's padding are counted in an extra row, which is discarded.
    run_offsets = lengths_to_offsets(
        np.stack([texts.lengths, np.full(n_texts, padding)], axis=1).ravel()
    )
    row_offsets = (
        np.stack([np.arange(n_texts), np.full(n_texts, n_texts)], axis=1).ravel()
        * BUCKETS
    )
    counts = np.zeros((n_texts + 1) * BUCKETS, np.int64)
    for start in range(0, len(padded) - padding, _COUNT_CHUNK_SIZE):
        chunk = padded[start : start + _COUNT_CHUNK_SIZE + padding].astype(np.uint32)
        n_windows = len(chunk) - padding
        bucket_base = np.repeat(
            row_offsets, np.diff(np.clip(run_offsets, start, start + n_windows))
        )
        last = chunk[padding:] | (1 << 24)
        middle = chunk << 8
        first = chunk << 16
        for (a, b), multiplier in _TRIPLETS:
            hashes = (
                first[a : a + n_windows] | middle[b : b + n_windows] | last
            ) * multiplier
            hashes ^= hashes >> 15
            hashes *= multiplier
            counts += np.bincount(
                bucket_base + (hashes >> (32 - BUCKET_BITS)), minlength=len(counts)
            )
    return counts.reshape(-1, BUCKETS)[:n_texts]


def _digests(texts: Ragged) -> np.ndarray:
    counts = _bucket_counts(texts)
    quartiles = np.sort(counts, axis=1)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    codes = (counts[:, None, :] > quartiles[:, :, None]).sum(axis=1, dtype=np.uint8)
    body = np.bitwise_or.reduce(
        codes.reshape(len(counts), -1, 4) << _CODE_SHIFTS, axis=2
    )
    log_length = np.log2(texts.lengths + 1) * _STEPS_PER_DOUBLING
    quartile_ratios = 255 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    return np.column_stack(
        [log_length.astype(np.uint8), quartile_ratios.astype(np.uint8), body]
    )


def _parse_digests(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one row per digest, and a mask of the rows with a valid length."""
    rows = Ragged.of_texts(digests)
    valid = rows.lengths == DIGEST_BYTES
    parsed = np.zeros((len(digests), DIGEST_BYTES), np.uint8)
    parsed[valid] = rows.take(np.flatnonzero(valid)).values.reshape(-1, DIGEST_BYTES)
    return parsed, valid


def _unpack_codes(digests: np.ndarray) -> np.ndarray:
    return (digests[:, HEADER_BYTES:, None] >> _CODE_SHIFTS & 3).reshape(
        len(digests), BUCKETS
    )
