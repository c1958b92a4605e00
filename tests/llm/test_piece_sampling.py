"""Tests for subword sampling: distribution, reproducibility and lossless decoding."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from supplyloom.llm import piece_sampling
from supplyloom.llm.arrays import Ragged
from supplyloom.llm.piece_sampling import Lattice, decode_pieces, sample_pieces
from tests.llm.texts import EDGE_CASE_TEXTS, LONG_TEXT
from tests.sample_rows import collect_sorted


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return str(tokenizer_dir / "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def lattice(model):
    return Lattice(model)


def sample_segmentations(lattice, texts, alpha):
    seeds = np.arange(len(texts), dtype=np.uint64)
    return lattice.sample(Ragged.of_texts(pa.array(texts, pa.string())), seeds, alpha)


@pytest.mark.parametrize(
    ("text", "alpha"), [("unrelated", 0.3), ("a  tea", 0.1), ("then", 0.0)]
)
def test_segmentations_follow_expected_distribution(model, lattice, text, alpha):
    def iter_segmentations(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if piece_id := model.piece_to_id(suffix[:end]):
                yield from (
                    (piece_id, *tail) for tail in iter_segmentations(suffix[end:])
                )

    paths = iter_segmentations(f" {text}".replace(" ", "\N{LOWER ONE EIGHTH BLOCK}"))
    weights = {
        ids: math.exp(alpha * lattice.log_probabilities[list(ids)].sum())
        for ids in paths
    }
    observed = Counter(
        tuple(ids.tolist())
        for ids in sample_segmentations(lattice, [text] * 40_000, alpha).rows()
    )
    assert len(weights) > 5 and set(observed) <= set(weights)
    for ids, weight in weights.items():
        expected = 40_000 * weight / sum(weights.values())
        assert abs(observed[ids] - expected) < 5 * math.sqrt(expected) + 2


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ab\n▁é"), min_size=1))
def test_arbitrary_text_round_trips(model, lattice, texts):
    ids = sample_segmentations(lattice, texts, 0.1)
    assert [row.tobytes().decode() for row in lattice.decode(ids).rows()] == texts
    assert [model.decode(row.tolist()) for row in ids.rows()] == texts


def test_splitting_long_words_does_not_change_samples(lattice, monkeypatch):
    texts = ["在庫の回転期間と価格表。internationalisation" * 40, "short", "x" * 300]
    split_samples = sample_segmentations(lattice, texts, 0.2)
    words = Ragged.of_texts(pa.array(texts[:1]))
    assert np.diff(lattice._unspanned(words)).max() < 30
    monkeypatch.setattr(piece_sampling, "_LONG_WORD_BYTES", 10**9)
    assert (
        split_samples.values.tolist()
        == sample_segmentations(lattice, texts, 0.2).values.tolist()
    )


def test_edge_case_rows_round_trip(table, path):
    docs = table(
        [(None, text) for text in [*EDGE_CASE_TEXTS, LONG_TEXT, "a" * 5000]] * 2
    )
    rows = decode_pieces(sample_pieces(docs, path), path).collect()
    assert [row.decoded for row in rows] == [row.text or "" for row in rows]
    assert rows[: len(rows) // 2] == rows[len(rows) // 2 :]
    assert rows[0].piece_ids == [] and rows[0].key == "other"
    assert decode_pieces(sample_pieces(table([]), path), path).isEmpty()
    edge_case_df = table([(None,), ([1, None, 264, 2],)], "ids array<int>")
    assert collect_sorted(decode_pieces(edge_case_df, path, "ids"), "decoded") == [
        ("",),
        ("a",),
    ]


def test_sampling_depends_on_key_and_seed_but_not_on_partitioning(table, path):
    def collect_samples(docs, seed):
        return collect_sorted(
            sample_pieces(docs, path, seed=seed), "doc_id", "piece_ids"
        )

    docs = table((n, "internationalisation notwithstanding " * 10) for n in range(20))
    baseline = collect_samples(docs, 0)
    assert (
        baseline == collect_samples(docs.repartition(3), 0) != collect_samples(docs, 1)
    )
    assert len({tuple(ids) for _, ids in baseline}) == 20
