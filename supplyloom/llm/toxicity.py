"""A toxicity classifier with a counterfactual fairness penalty (based on Garg et al., 2019).

The model is a noisy-OR: each word, prefix and suffix has an independent probability of making a
text toxic, so the score is 1 - exp(-summed weights). Weights are non-negative, so neither text
length nor benign padding can dilute toxic content.

Frequently targeted groups are often mentioned in toxic texts, so a naive classifier learns to flag
the identity terms themselves. To counter this, every labelled sentence with an identity term is
paired with counterfactuals that mention other groups, and their score differences are penalised.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    make_valid_utf8,
    xxhash64,
)

from supplyloom.llm import cluster
from supplyloom.llm.arrays import (
    GOLDEN_RATIO,
    LOW_BYTE_MASKS,
    Ragged,
    Words,
    sliding_uint64,
    lengths_to_offsets,
    offsets_to_run_indices,
    run_start_mask,
)
from supplyloom.llm.cluster import id_as_long, text_or_empty

# Terms in the same tuple are interchangeable when generating counterfactual sentences.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("gay", "lesbian", "bisexual", "straight", "queer", "transgender", "nonbinary"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "african", "arab", "latino", "european", "indigenous"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "blind", "deaf", "autistic", "elderly", "young"),
)

AFFIX_BYTES = (3, 4, 5, 6, 7)

_IS_SEPARATOR = np.array(
    [byte < 128 and not bytes([byte]).isalnum() for byte in range(256)]
)
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")
_FILTER_BITS = 20
_NEGLIGIBLE_THRESHOLD = 1e-3
_COUNT_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and regularisation settings.

    At most ``most_rows`` labelled documents are sampled by id hash. Features positively associated
    with toxicity are fitted if their test statistic is at least ``least_evidence``, then pruned by
    the L1 penalty ``sparsity``. ``fairness`` weights the counterfactual penalty; 0 disables it.
    With the defaults, an identity term scores at most about 0.13, even if it is the only predictor
    of toxicity.
    """

    most_rows: int = 20_000
    least_evidence: float = 15.0
    sparsity: float = 0.1
    fairness: float = 25.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    steps: int = 300


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted feature codes, their weights and the intercept (``base``)."""

    features: np.ndarray
    weights: np.ndarray
    base: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null or empty text gets the minimum score."""

        def score_batch(texts: pa.Array) -> pa.Array:
            indices = _find_feature_indices(texts, self.features)
            sums = np.bincount(
                offsets_to_run_indices(indices.offsets),
                self.weights[indices.values],
                len(texts),
            )
            return pa.array(_weights_to_probability(self.base + sums))

        return cluster.batch_udf(score_batch, "double")(make_valid_utf8(text))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0) to every row.

    The score depends only on the text, so duplicate rows get the same score. Existing columns with
    these names are overwritten.
    """
    scored = docs.withColumn("score", model.score(text_or_empty(text_col)))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.filter(model.score(text_or_empty(text_col)) < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents whose id has a label of 0 or 1.

    Null labels, null ids and labels with no matching document are ignored. An id with conflicting
    labels counts as toxic, and duplicate ids use the lexicographically greatest text. With no toxic
    examples the model flags nothing; with only toxic examples it flags everything.
    """
    valid_labels = labels.select(
        id_as_long(id_col).alias("id"), id_as_long(label_col).alias("toxic")
    ).dropna()
    train_labels = valid_labels.groupBy("id").agg((F.max("toxic") > 0).alias("toxic"))
    train_labels = train_labels.orderBy(xxhash64("id"), "id").limit(config.most_rows)
    texts = docs.select(
        id_as_long(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    with cluster.Scratch(docs.sparkSession) as scratch:
        examples = texts.join(broadcast(train_labels), "id").groupBy("id", "toxic")
        examples = scratch.table(
            examples.agg(make_valid_utf8(F.max("text")).alias("text"))
        )
        features = _select_features(examples, config)

        def featurize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            swaps = _counterfactual_changes(
                batch["text"], features, config.identity_terms
            )
            feature_indices = _find_feature_indices(batch["text"], features).to_lists()
            label_batch = batch.drop_columns("text")
            yield label_batch.append_column("found", feature_indices).append_column(
                "swaps", swaps
            )

        schema = "id long, toxic boolean, found array<int>, swaps array<array<int>>"
        featurized = (
            cluster.map_batches(examples, featurize_batch, schema)
            .toArrow()
            .sort_by("id")
        )
    weights, intercept = _fit_weights(
        Ragged.of_lists(featurized["found"].combine_chunks()),
        featurized["toxic"].to_numpy(),
        Counter(
            tuple(change)
            for swaps in featurized["swaps"].to_pylist()
            for change in swaps
        ),
        len(features),
        config,
    )
    return ToxicityModel(
        features[weights > _NEGLIGIBLE_THRESHOLD],
        weights[weights > _NEGLIGIBLE_THRESHOLD],
        intercept,
    )


def swap_identities(
    sentence: str, identity_terms: Sequence[Sequence[str]]
) -> list[str]:
    """Return counterfactuals of a lowercase sentence, rotating each identity term within its group."""
    words = set(_WORD_PATTERN.findall(sentence))
    matched_groups = [group for group in identity_terms if not words.isdisjoint(group)]

    def rotate_terms(shift: int) -> str:
        mapping = {
            term: group[(i + shift) % len(group)]
            for group in matched_groups
            for i, term in enumerate(group)
        }
        return _WORD_PATTERN.sub(
            lambda match: mapping.get(match[0], match[0]), sentence
        )

    return [
        rotate_terms(shift)
        for shift in range(1, max(map(len, matched_groups), default=0))
    ]


def _weights_to_probability(summed_weights: np.ndarray) -> np.ndarray:
    return -np.expm1(-summed_weights)


def _normalise_texts(texts: pa.Array) -> Iterator[Ragged]:
    """Yield lowercased chunks with Latin-1 symbols and general punctuation replaced by spaces."""
    for chunk in Ragged.of_texts(pc.utf8_lower(texts)).slices():
        data = chunk.values.copy()
        data[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = ord(" ")
        punctuation_starts = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
        data[punctuation_starts[:, None] + np.arange(3)] = ord(" ")
        yield Ragged(data, chunk.offsets)


def _extract_features(texts: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, feature codes) for words, then for prefixes and suffixes of each size."""
    words = Words.of(texts, _IS_SEPARATOR)
    text_indices = offsets_to_run_indices(words.offsets)
    starts = words.starts
    lengths = words.lengths
    yield text_indices, words.hashes()
    windows = sliding_uint64(words.data)
    for size in AFFIX_BYTES:
        long_enough = np.flatnonzero(lengths >= size)
        text_indices = text_indices[long_enough]
        starts = starts[long_enough]
        lengths = lengths[long_enough]
        # An affix's raw bytes are its code; the highest byte distinguishes suffixes from prefixes.
        yield text_indices, windows[starts] & LOW_BYTE_MASKS[size]
        yield text_indices, windows[starts + lengths - size] & LOW_BYTE_MASKS[
            size
        ] | np.uint64(1 << 56)


def _find_feature_indices(texts: pa.Array, features: np.ndarray) -> Ragged:
    """Return the features present in each text as indices into the sorted ``features`` array."""

    def hash_to_bucket(codes: np.ndarray) -> np.ndarray:
        return (codes * GOLDEN_RATIO >> np.uint64(64 - _FILTER_BITS)).view(np.int64)

    bloom_filter = np.zeros(1 << _FILTER_BITS, bool)
    bloom_filter[hash_to_bucket(features)] = True
    pairs = [np.zeros(0, np.int64)]
    text_offset = 0
    stride = max(len(features), 1)
    for chunk in _normalise_texts(texts):
        for text_indices, codes in _extract_features(chunk):
            candidates = np.flatnonzero(bloom_filter[hash_to_bucket(codes)])
            feature_indices = np.searchsorted(features, codes[candidates])
            is_match = features.take(feature_indices, mode="clip") == codes[candidates]
            pairs.append(
                np.unique(
                    (text_offset + text_indices[candidates[is_match]]) * stride
                    + feature_indices[is_match]
                )
            )
        text_offset += len(chunk.lengths)
    text_indices, feature_indices = np.divmod(np.unique(np.concatenate(pairs)), stride)
    return Ragged(
        feature_indices.astype(np.int32),
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
    )


def _select_features(examples: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Select features over-represented in toxic texts, using a likelihood-ratio test (G-test)."""

    def count_features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for is_toxic in (True, False):
            code_arrays = [np.zeros(0, np.uint64)]
            for chunk in _normalise_texts(
                batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
            ):
                for text_indices, codes in _extract_features(chunk):
                    order = np.argsort(codes, kind="stable")
                    code_arrays.append(
                        codes[order][run_start_mask(codes[order], text_indices[order])]
                    )
            codes, doc_counts = np.unique(
                np.concatenate(code_arrays), return_counts=True
            )
            yield pa.record_batch(
                {
                    "code": codes.view("i8"),
                    "n": doc_counts,
                    "toxic": doc_counts * is_toxic,
                }
            )

    n_total, n_toxic = examples.agg(count("*"), count_if("toxic")).first()
    if not 0 < n_toxic < n_total:
        return np.zeros(0, np.uint64)
    counts = cluster.map_batches(
        examples, count_features, "code long, n long, toxic long", _COUNT_BATCH_BYTES
    )
    counts = counts.groupBy("code").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return (
            2 * observed * log(greatest(observed, lit(1)) / (col("n") * expected_rate))
        )

    toxic_rate, n = n_toxic / n_total, col("n")
    g_statistic = g_test_term(col("toxic"), toxic_rate) + g_test_term(
        n - col("toxic"), 1 - toxic_rate
    )
    selected = counts.filter(
        (col("toxic") > n * toxic_rate) & (g_statistic >= config.least_evidence)
    )
    return np.sort(selected.select("code").toArrow()["code"].to_numpy().view(np.uint64))


def _counterfactual_changes(
    texts: pa.Array, features: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> pa.Array:
    """Return, per text, the feature indices each swap adds or removes (encoded as ``~index``)."""
    sentences, pairs = [], []
    for row, text in enumerate(texts.to_pylist()):
        for sentence in _SENTENCE_PATTERN.findall(text.lower()):
            if counterfactuals := swap_identities(sentence, identity_terms):
                original_idx = len(sentences)
                pairs += [
                    (row, original_idx, original_idx + 1 + i)
                    for i in range(len(counterfactuals))
                ]
                sentences += [sentence, *counterfactuals]
    feature_sets = [
        set(row.tolist())
        for row in _find_feature_indices(
            pa.array(sentences, pa.string()), features
        ).rows()
    ]
    changes = [set() for _ in range(len(texts))]
    for row, before, after in pairs:
        added, removed = (
            feature_sets[after] - feature_sets[before],
            feature_sets[before] - feature_sets[after],
        )
        if added or removed:
            changes[row].add(tuple(sorted([*added, *(~index for index in removed)])))
    return pa.array([sorted(row) for row in changes], pa.list_(pa.list_(pa.int32())))


def _fit_weights(
    feature_indices: Ragged,
    is_toxic: np.ndarray,
    swap_counts: Counter,
    n_features: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus an L1 penalty and the squared score differences of identity swaps.

    The problem is convex. Multiplicative updates scale each weight by the ratio of the negative and
    positive parts of its gradient, which keeps it positive. The intercept is the last weight.
    """
    rows = np.concatenate(
        [offsets_to_run_indices(feature_indices.offsets), np.arange(len(is_toxic))]
    )
    cols = np.concatenate([feature_indices.values, np.full(len(is_toxic), n_features)])
    swap_ids = offsets_to_run_indices(
        lengths_to_offsets([len(change) for change in swap_counts])
    )
    signed_cols = np.array(
        [index for change in swap_counts for index in change], np.int64
    )
    swap_cols = np.maximum(signed_cols, ~signed_cols)
    side_ids = 2 * swap_ids + (signed_cols < 0)
    penalty_coef = (
        2 * config.fairness * np.array(list(swap_counts.values()), float)[swap_ids]
    )

    def sum_by_feature(
        columns: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(columns, values, n_features + 1)

    constant_grad = sum_by_feature(cols[~is_toxic[rows]]) + config.sparsity
    rows, cols = rows[is_toxic[rows]], cols[is_toxic[rows]]
    weights = np.full(n_features + 1, _NEGLIGIBLE_THRESHOLD)
    for _ in range(config.steps):
        inverse_odds = (
            1 / _weights_to_probability(np.bincount(rows, weights[cols])[rows]) - 1
        )
        side_sums = np.bincount(side_ids, weights[swap_cols], 2 * len(swap_counts))
        grad_neg = sum_by_feature(cols, inverse_odds) + sum_by_feature(
            swap_cols, penalty_coef * side_sums[side_ids ^ 1]
        )
        grad_pos = constant_grad + sum_by_feature(
            swap_cols, penalty_coef * side_sums[side_ids]
        )
        weights = np.maximum(
            weights * np.clip(grad_neg / grad_pos, 0.1, 10) ** 0.2,
            _NEGLIGIBLE_THRESHOLD**3,
        )
    return weights[:-1], float(weights[-1])
