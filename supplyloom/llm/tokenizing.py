"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import re
from functools import lru_cache
from itertools import chain
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from supplyloom.llm import cluster
from supplyloom.llm.arrays import (
    IS_WHITESPACE,
    Ragged,
    lengths_to_offsets,
    slice_by_size,
)
from supplyloom.sources import files

MAX_VOCABULARY_BYTES = 128 << 20
MAX_CACHE_BYTES = 32 << 20
CACHE_IDLE_SECONDS = 15
ENCODE_BATCH_BYTES = 4 << 20

# Pre-tokenizer split pattern for vocabularies that drop whitespace and use end-of-word markers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COLLAPSE_SPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# Matches a space followed by UTF-8 encoded ASCII or Latin-1 letters.
_PLAIN_WORD_PATTERN = r"^ ([A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+$"
_SEPARATOR = "|"
_LEADING_SYMBOLS_PATTERN = re.compile(r"[<|\[]*")

_BYTES = np.arange(256)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in _BYTES])
_IS_PUNCTUATION = np.array(
    [32 < byte < 127 and not bytes([byte]).isalnum() for byte in _BYTES]
)
# In UTF-8, all non-ASCII whitespace starts with one of these four bytes.
_IS_NEVER_WHITESPACE = (_BYTES > 32) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])

_pending_timers: list[Timer] = []


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file, raising if too large to broadcast. Paths starting with '/' are local."""
    path = f"file:{path}" if path.startswith("/") else path
    fs, hadoop_path = files.resolve_path(spark, path)
    if fs.getFileStatus(hadoop_path).getLen() > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return files.read_bytes(spark, path)


def ids_type(as_bytes: bool) -> str:
    """Return the Spark SQL type of the ``ids_column`` output."""
    return "binary" if as_bytes else "array<int>"


def ids_column(ids: Ragged, as_bytes: bool) -> pa.Array:
    """Convert token ids to an Arrow list array, or to little-endian uint32 binary if ``as_bytes``."""
    if not as_bytes:
        return ids.to_lists()
    data = ids.values.astype("<u4").view(np.uint8)
    return Ragged(data, 4 * ids.offsets).to_binary().cast("binary")


class Vocabulary:
    """A tokenizer that is broadcast to the executors, so they need no copy of the vocabulary file.

    No special tokens are added. A literal special token in the text maps to its own id, as in
    ``tokenizers``. With ``special_as_text`` it is encoded as ordinary text instead, which prevents
    documents from injecting an end-of-text token.
    """

    def __init__(self, spark: SparkSession, path: str, special_as_text: bool = False):
        self.special_as_text = special_as_text
        definition = read_vocabulary(spark, path).decode()
        self.size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: Ragged, end_id: int | None) -> Ragged:
        """Encode UTF-8 texts inside a Spark task, appending ``end_id`` to each if given."""
        ids = _get_encoder(self._definition.value, self.special_as_text).encode(texts)
        _schedule_cache_eviction()
        if end_id is None:
            return ids
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], end_id),
            lengths_to_offsets(ids.lengths + 1),
        )

    def ids(self, text: Column, end_id: int | None = None) -> Column:
        """Encode a text column as token id arrays. Null text yields only ``end_id``, if given."""

        def encode_batch(texts: pa.Array) -> pa.Array:
            chunks = Ragged.of_texts(texts).slices(ENCODE_BATCH_BYTES)
            return pa.concat_arrays(
                [self.encode(chunk, end_id).to_lists() for chunk in chunks]
            )

        return cluster.batch_udf(encode_batch, "array<int>")(text)


@lru_cache(maxsize=1)
def _get_encoder(definition: str, special_as_text: bool) -> "_Encoder":
    return _Encoder(definition, special_as_text)


def _schedule_cache_eviction() -> None:
    """Evict the encoder once idle: workers are reused, and the next job may need the memory."""
    while _pending_timers:
        _pending_timers.pop().cancel()
    timer = Timer(CACHE_IDLE_SECONDS, _get_encoder.cache_clear)
    timer.daemon = True
    timer.start()
    _pending_timers.append(timer)


class _Encoder:
    """Wraps a tokenizer with a per-word cache while producing identical token ids."""

    def __init__(self, definition: str, special_as_text: bool = False):
        # A task has one core, and each extra tokenizer thread would allocate its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = special_as_text
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _respects_word_boundaries(json.loads(definition))
        special_tokens = (
            []
            if special_as_text
            else self.tokenizer.get_added_tokens_decoder().values()
        )
        # Detect special tokens by their leading symbols, which unlike letters have no case variants.
        self.special_starts = {
            _LEADING_SYMBOLS_PATTERN.match(token.content)[0] for token in special_tokens
        }
        self.words = pa.array([], pa.large_binary())
        self.ids = Ragged(np.zeros(0, np.int32), np.zeros(1, np.int64))

    def encode(self, texts: Ragged) -> Ragged:
        if not self.by_word:
            return self._ask_library(texts.to_binary())
        bypass_cache = np.zeros(len(texts.lengths), bool)
        for prefix in self.special_starts:
            bypass_cache |= np.array(
                pc.match_substring_regex(texts.to_binary(), re.escape(prefix)), bool
            )
        if not bypass_cache.any():
            return self._by_word(texts)
        plain_ids = self._by_word(
            Ragged.of_texts(texts.to_binary().filter(~bypass_cache))
        )
        all_ids = plain_ids.then(
            self._ask_library(texts.to_binary().filter(bypass_cache))
        )
        return all_ids.take(np.argsort(np.argsort(bypass_cache, kind="stable")))

    def _by_word(self, texts: Ragged) -> Ragged:
        boundaries = _find_word_boundaries(texts)
        dict_encoded = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _recall(self, distinct_words: pa.Array) -> Ragged:
        """Look up token ids, caching misses. A full cache evicts its newer (likely rarer) half."""
        if self.words.nbytes > MAX_CACHE_BYTES:
            keep_indices = np.arange(len(self.words) // 2)
            self.words, self.ids = self.words.take(keep_indices), self.ids.take(
                keep_indices
            )
        positions = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_rows = np.full(len(distinct_words), -1)
        cache_rows[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(cache_rows < 0)
        is_plain = np.array(
            pc.match_substring_regex(distinct_words.take(misses), _PLAIN_WORD_PATTERN),
            bool,
        )
        for indices, encode_fn in (misses[is_plain], self._ask_in_bulk), (
            misses[~is_plain],
            self._ask_library,
        ):
            words = distinct_words.take(indices)
            cache_rows[indices] = len(self.words) + np.arange(len(indices))
            self.words, self.ids = pa.concat_arrays([self.words, words]), self.ids.then(
                encode_fn(words)
            )
        pa.default_memory_pool().release_unused()
        return self.ids.take(cache_rows)

    def _ask_in_bulk(self, words: pa.Array) -> Ragged:
        """Encode plain words 100 per input text, each followed by a single-token separator."""
        word_bytes = Ragged.of_texts(words)
        offsets = lengths_to_offsets(word_bytes.lengths + 1)
        delimited = np.insert(
            word_bytes.values, word_bytes.offsets[1:], ord(_SEPARATOR)
        )
        texts = Ragged(delimited, np.append(offsets[:-1:100], offsets[-1]))
        ids = self._ask_library(texts.to_binary()).values
        separators = np.flatnonzero(ids == ids[-1:])
        if len(separators) != len(words) or len(self.tokenizer.encode(_SEPARATOR)) != 1:
            return self._ask_library(words)
        return Ragged(
            np.delete(ids, separators), np.append(0, separators - np.arange(len(words)))
        )

    def _ask_library(self, texts: pa.Array) -> Ragged:
        ids: list[list[int]] = []
        for row_slice in slice_by_size(Ragged.of_texts(texts).lengths, 1 << 14):
            decoded = [
                text.decode(errors="replace") for text in texts[row_slice].to_pylist()
            ]
            encodings = self.tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            ids += (encoding.ids for encoding in encodings)
        lengths = np.fromiter(map(len, ids), np.int64)
        return Ragged(
            np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(lengths)
        )


def _find_word_boundaries(texts: Ragged) -> np.ndarray:
    """Return byte offsets of text boundaries, spaces before words and punctuation after letters."""
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: max(len(data) - 1, 0)] = (
        IS_WHITESPACE[data[:-1]] & _IS_NEVER_WHITESPACE[data[1:]]
    )
    # Trailing whitespace never starts a word, regardless of how the next text begins.
    is_boundary[texts.offsets[1:] - 1] = False
    is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & _IS_PUNCTUATION[data[1:]]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _respects_word_boundaries(definition: dict) -> bool:
    """Return whether splitting at ``_find_word_boundaries`` is known to leave tokens unchanged."""

    def get_steps(component: str, list_key: str) -> list[dict]:
        return (
            definition[component].get(list_key, [definition[component]])
            if definition[component]
            else []
        )

    def splits_words(step: dict) -> bool:
        if step["type"] == "ByteLevel":
            return step["use_regex"]
        keeps_matches = step.get("behavior") == "Removed" and step.get("invert")
        return keeps_matches and step["pattern"] == {"Regex": _WORD_PATTERN}

    def is_split_safe(step: dict) -> bool:
        if step["type"] == "ByteLevel":
            return not step.get("add_prefix_space", True)
        return step["type"] in ("NFC", "Lowercase") or splits_words(step)

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    drops_space = bool(pre_tokenizers) and pre_tokenizers[0]["type"] == "Split"
    normalizers = get_steps("normalizer", "normalizers")
    return (
        bool(pre_tokenizers and splits_words(pre_tokenizers[0]))
        and all(
            is_split_safe(s) or (drops_space and s == _COLLAPSE_SPACE_NORMALIZER)
            for s in normalizers + pre_tokenizers
        )
        and all(token["special"] for token in definition["added_tokens"])
        and not definition["model"].get("dropout")
    )
