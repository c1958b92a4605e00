"""SentencePiece segmentation sampling for subword regularisation (Kudo, 2018), and decoding.

Sampling uses forward filtering and backward sampling on a lattice that has an edge for every piece
match in the text. The forward pass sums the weights of all paths up to each position. The backward
pass then samples pieces from last to first, selecting a full path in proportion to its weight.

Pieces never cross word boundaries, so the forward pass runs once per distinct word in a batch, and
both passes are vectorised across words. Text without spaces is split into words at positions that
no piece spans, which does not change the distribution.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from supplyloom.functions.columns import quoted
from supplyloom.llm import cluster
from supplyloom.llm.arrays import (
    GOLDEN_RATIO,
    Ragged,
    mix64,
    lengths_to_offsets,
    offsets_to_run_indices,
    concat_ranges,
)
from supplyloom.llm.tokenizing import read_vocabulary

_SPACE_BYTE = ord(" ")
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_NO_PIECE = -1
_LONG_WORD_BYTES = 64


def sample_pieces(
    docs: DataFrame,
    model_path: str,
    alpha: float = 0.2,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``piece_ids``, a segmentation sampled in proportion to ``probability ** alpha``.

    The result depends only on ``seed``, the row's key and its text, not on partitioning or retries.
    Duplicate rows get the same pieces, and null is a valid key. Null or empty text yields no
    pieces. Text is not normalised, and anything no piece covers is encoded as bytes, so the model
    must have byte fallback. Unigram model scores are used as log probabilities. BPE model scores
    are ranks, which are converted to probabilities using Zipf's law. An existing ``piece_ids``
    column is replaced.
    """
    model = _broadcast_model(docs, model_path)

    def sample_batch(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        lattice = _load_lattice(model.value)
        row_seeds = seeds.to_numpy().view(np.uint64)
        sampled = []
        for chunk in Ragged.of_texts(texts).slices():
            num_rows = len(chunk.lengths)
            sampled.append(
                lattice.sample(chunk, row_seeds[:num_rows], alpha).to_lists()
            )
            row_seeds = row_seeds[num_rows:]
        return pa.concat_arrays(sampled)

    row_seed = xxhash64(col(quoted(key_col)).cast("string"), lit(seed).cast("long"))
    # Mark as nondeterministic, or Spark re-evaluates it for each Python UDF that consumes the ids.
    sample_udf = cluster.batch_udf(sample_batch, "array<int>").asNondeterministic()
    return docs.withColumn(
        "piece_ids", sample_udf(cluster.text_or_empty(text_col), row_seed)
    )


def decode_pieces(
    rows: DataFrame, model_path: str, ids_col: str = "piece_ids"
) -> DataFrame:
    """Add ``decoded``, the exact text that ``sample_pieces`` encoded as the given ids.

    Null or empty arrays decode to an empty string. Control pieces and null elements are skipped,
    and an out-of-vocabulary id raises an error. An existing ``decoded`` column is replaced.
    """
    model = _broadcast_model(rows, model_path)

    def decode_batch(ids: pa.Array) -> pa.Array:
        lattice = _load_lattice(model.value)
        chunks = Ragged.of_lists(ids, missing=lattice.silent).slices()
        return pa.concat_arrays(
            [lattice.decode(chunk).to_binary() for chunk in chunks]
        ).cast("binary")

    decode_udf = cluster.batch_udf(decode_batch, "binary")
    return rows.withColumn("decoded", decode_udf(col(quoted(ids_col))).cast("string"))


def _broadcast_model(rows: DataFrame, path: str):
    return rows.sparkSession.sparkContext.broadcast(
        read_vocabulary(rows.sparkSession, path)
    )


@lru_cache(maxsize=1)
def _load_lattice(model: bytes) -> "Lattice":
    return Lattice(SentencePieceProcessor(model_proto=model))


class Lattice:
    """Index of a model's pieces for looking up all pieces that end at a given text position."""

    def __init__(self, model: SentencePieceProcessor):
        vocab_size = model.get_piece_size()
        self.byte_pieces = np.array(
            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], "i4"
        )
        if not all(map(model.is_byte, self.byte_pieces.tolist())):
            raise ValueError("lossless encoding needs a model with byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_to_id = {
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ").encode(): piece_id
            for piece_id in range(vocab_size)
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        if any(b" " in piece_bytes.lstrip(b" ") for piece_bytes in piece_to_id):
            raise ValueError("pieces must not run from one word into the next")
        id_to_bytes = [b""] * vocab_size
        for piece_bytes, piece_id in piece_to_id.items():
            id_to_bytes[piece_id] = piece_bytes
        for byte, piece_id in enumerate(self.byte_pieces):
            id_to_bytes[piece_id] = bytes([byte])
        self.silent = model.unk_id()
        self.spellings = Ragged.of_texts(pa.array(id_to_bytes))
        self.lengths = self.spellings.lengths
        self.log_probabilities = _log_probabilities(model, list(piece_to_id.values()))
        self._index_by_ending(piece_to_id)

    def _index_by_ending(self, piece_to_id: dict[bytes, int]) -> None:
        """Build a trie of reversed pieces and link each piece to its longest proper suffix piece."""
        nodes = {b"": 0}
        self.shorter = np.full(len(self.lengths), _NO_PIECE, np.int32)
        for piece_bytes, piece_id in piece_to_id.items():
            for start in reversed(range(len(piece_bytes))):
                nodes.setdefault(piece_bytes[start:], len(nodes))
                if start and piece_bytes[start:] in piece_to_id:
                    self.shorter[piece_id] = piece_to_id[piece_bytes[start:]]
        self.piece_at = np.array(
            [piece_to_id.get(suffix, _NO_PIECE) for suffix in nodes], np.int32
        )
        self.steps = np.zeros(256 * len(nodes), np.min_scalar_type(len(nodes)))
        for suffix, node in nodes.items():
            if suffix:
                self.steps[256 * nodes[suffix[1:]] + suffix[0]] = node

    def sample(self, texts: Ragged, seeds: np.ndarray, alpha: float) -> Ragged:
        """Sample piece ids for each text, adding the standard leading space to non-empty texts."""
        non_empty = texts.lengths > 0
        data = np.insert(texts.values, texts.offsets[:-1][non_empty], _SPACE_BYTE)
        offsets = lengths_to_offsets(texts.lengths + non_empty)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == _SPACE_BYTE) & (data[:-1] != _SPACE_BYTE)
        is_boundary[offsets] = True
        is_boundary[self._unspanned(Ragged(data, np.flatnonzero(is_boundary)))] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded_words = Ragged(data, word_offsets).to_binary().dictionary_encode()
        distinct_words = Ragged.of_texts(encoded_words.dictionary)

        weights = alpha * self.log_probabilities
        longest, end_nodes = self._longest_pieces(distinct_words)
        log_sums = self._filter_forward(
            longest, end_nodes, distinct_words.lengths, weights
        )

        # Derive a separate random number for each position of each text.
        text_idx = offsets_to_run_indices(np.searchsorted(word_offsets, offsets))
        streams = (mix64(seeds) - offsets[:-1].view(np.uint64) * GOLDEN_RATIO)[text_idx]
        node = end_nodes[encoded_words.indices.to_numpy()]
        position = word_offsets[1:]
        sampled = np.full(len(data), _NO_PIECE, np.int32)
        while len(node):
            random_bits = mix64(
                streams + position.view(np.uint64) * GOLDEN_RATIO
            ) >> np.uint64(11)
            piece = self._draw(
                node, random_bits.view(np.int64) * 2.0**-53, longest, log_sums, weights
            )
            node = node - self.lengths[piece]
            position = position - self.lengths[piece]
            sampled[position] = piece
            active = np.flatnonzero(longest[node] != _NO_PIECE)
            node = node[active]
            position = position[active]
            streams = streams[active]
        starts = np.flatnonzero(sampled != _NO_PIECE)
        return Ragged(sampled[starts], np.searchsorted(starts, offsets))

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of piece ids to bytes and strip the leading space."""
        if len(ids.values) and not 0 <= ids.values.min() <= ids.values.max() < len(
            self.lengths
        ):
            raise ValueError("an id is outside the vocabulary")
        piece_bytes = self.spellings.take(ids.values)
        texts = Ragged(piece_bytes.values, piece_bytes.offsets[ids.offsets])
        has_prefix = texts.lengths > 0
        has_prefix[has_prefix] = (
            texts.values[texts.offsets[:-1][has_prefix]] == _SPACE_BYTE
        )
        data = np.delete(texts.values, texts.offsets[:-1][has_prefix])
        return Ragged(data, lengths_to_offsets(texts.lengths - has_prefix))

    def _unspanned(self, words: Ragged) -> np.ndarray:
        """Return the positions in long words that no piece spans, which are safe split points."""
        long_word_idx = np.flatnonzero(words.lengths > _LONG_WORD_BYTES)
        longest, _ = self._longest_pieces(words.take(long_word_idx))
        ends = concat_ranges(
            words.offsets[long_word_idx] + 1, words.lengths[long_word_idx]
        )
        starts = ends - self.lengths[longest[longest != _NO_PIECE]]
        min_starts = np.minimum.accumulate(starts[::-1])[::-1]
        return min_starts[min_starts == ends - 1]

    def _longest_pieces(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest piece ending at each node, and the end node of each word.

        Each word has a start node, where no piece ends, and one node after each of its bytes.
        """
        data = np.insert(words.values, words.offsets[:-1], 0)
        end_nodes = lengths_to_offsets(words.lengths + 1)[1:] - 1
        longest = self.byte_pieces[data]
        longest[end_nodes - words.lengths] = _NO_PIECE
        in_word = longest != _NO_PIECE
        node = np.flatnonzero(in_word)
        state, depth = np.zeros(len(node), np.int64), 0
        while len(node):
            state = self.steps[256 * state + data[node - depth]].astype(np.int64)
            piece = self.piece_at[state]
            matched = np.flatnonzero(piece != _NO_PIECE)
            longest[node[matched]] = piece[matched]
            depth += 1
            active = np.flatnonzero((state != 0) & in_word[node - depth])
            node, state = node[active], state[active]
        return longest, end_nodes

    def _filter_forward(
        self,
        longest: np.ndarray,
        end_nodes: np.ndarray,
        lengths: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return the log of the total weight of all paths from the word's start to each node."""
        log_sums = np.zeros(len(longest))
        node = end_nodes - lengths
        while len(node):
            node = node + 1
            piece = longest[node]
            total = log_sums[node - self.lengths[piece]] + weights[piece]
            edge = np.arange(len(node))
            while len(active := np.flatnonzero(self.shorter[piece] != _NO_PIECE)):
                edge = edge[active]
                piece = self.shorter[piece[active]]
                path_weight = (
                    log_sums[node[edge] - self.lengths[piece]] + weights[piece]
                )
                total[edge] = np.logaddexp(total[edge], path_weight)
            log_sums[node] = total
            node, end_nodes = node[node < end_nodes], end_nodes[node < end_nodes]
        return log_sums

    def _draw(
        self,
        node: np.ndarray,
        uniform: np.ndarray,
        longest: np.ndarray,
        log_sums: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Sample one piece ending at each node, in proportion to its share of the path weight."""
        sampled, row = longest[node], np.arange(len(node))
        piece = sampled
        while len(row):
            uniform -= np.exp(
                log_sums[node - self.lengths[piece]] + weights[piece] - log_sums[node]
            )
            piece = self.shorter[piece]
            active = np.flatnonzero((uniform >= 0) & (piece != _NO_PIECE))
            row = row[active]
            node = node[active]
            piece = piece[active]
            uniform = uniform[active]
            sampled[row] = piece
        return sampled


def _log_probabilities(
    model: SentencePieceProcessor, normal_ids: list[int]
) -> np.ndarray:
    """Return each piece's log probability. Byte pieces are only a fallback and get the minimum."""
    scores = np.array([model.get_score(piece_id) for piece_id in normal_ids])
    are_ranks = np.array_equal(scores, scores.round())
    if are_ranks:
        ranks = np.arange(1.0, len(normal_ids) + 1)
        scores = -np.log(ranks * np.sum(1 / ranks))
    log_probs = np.full(model.get_piece_size(), scores.min())
    log_probs[normal_ids] = scores
    return log_probs
