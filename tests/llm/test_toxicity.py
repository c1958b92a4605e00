"""Tests for the toxicity classifier. All sentences and insults are synthetic."""

import random
import re
from dataclasses import replace

import numpy as np
import pytest

from supplyloom.llm import toxicity
from supplyloom.llm.toxicity import IDENTITY_TERMS, TrainingConfig
from tests.llm.texts import EDGE_CASE_TEXTS, LONG_TEXT
from tests.sample_rows import collect_sorted

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(table):
    """Return documents and labels where one identity term appears only in toxic examples."""
    rng = random.Random(0)
    filler = "we met at the market and talked about the weather".split()
    templates = [("You grobnak{}!", 1)] * 3 + [("Those atheists again.", 1)]
    templates += [("Those buddhists again.", 0)] * 2 + [("You there.", 0)] * 10
    samples = rng.choices(templates, k=600)
    texts = [
        f"{' '.join(rng.sample(filler, 6))}. {template.format(rng.choice(['', 's', 'ish']))}"
        for template, _ in samples
    ]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(samples)]
    edge_case_labels = [(None, 1), (0, None), (10**9, 1), (-1, 0), *labels[:5]]
    return table([*enumerate(texts), (None, "x"), (-1, None), (0, texts[0])]), table(
        labels + edge_case_labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return toxicity.train_toxicity(*biased)


def collect_scores(table, model, *texts):
    return [
        row.score
        for row in toxicity.score_toxicity(table(enumerate(texts)), model).collect()
    ]


def test_scores_match_reference_implementation(table):
    rng = random.Random(1)
    vocabulary = "grobnak grobby zib kind morning mornak ox".split()
    texts = [" ".join(rng.sample(vocabulary, 2)).title() + "!" for _ in range(600)]
    toxic_probs = [
        0.03 + 0.8 * ("Grobnak" in text) + 0.7 * ("Zib" in text) for text in texts
    ]
    toxic = np.array([rng.random() < prob for prob in toxic_probs])

    def extract_features(text):
        words = re.findall("[a-z]+", text.lower())
        affixes = [
            (w[:n] + "-", "-" + w[-n:])
            for w in words
            for n in range(3, 8)
            if len(w) >= n
        ]
        return set(words).union(*affixes)

    def passes_g_test(mask):
        observed = np.array([toxic[mask].sum(), (~toxic[mask]).sum()])
        base_rate = toxic.mean()
        expected = mask.sum() * np.array([base_rate, 1 - base_rate])
        return (
            observed[0] > expected[0]
            and 2 * observed @ np.log(np.maximum(observed, 1) / expected) >= 15
        )

    features = list(map(extract_features, texts))
    columns = (
        np.array([name in row for row in features])
        for name in sorted(set().union(*features))
    )
    matrix = np.column_stack([*filter(passes_g_test, columns), np.ones(len(texts))])
    weights = np.full(matrix.shape[1], 0.1)
    for _ in range(20_000):
        gradient = (
            np.where(toxic, -1 / np.expm1(matrix @ weights), 1) @ matrix
            + TrainingConfig().sparsity
        )
        weights = np.maximum(weights - 2e-5 * gradient, 1e-6)
    labels = table(enumerate(map(int, toxic)), LABEL_SCHEMA)
    model = toxicity.train_toxicity(table(enumerate(texts)), labels)
    assert collect_scores(table, model, *texts) == pytest.approx(
        -np.expm1(-matrix @ weights), abs=0.005
    )


def test_detects_insult_variants_regardless_of_text_length(table, model):
    insults = [
        "“GROBNAK”",
        "such grobnakery",
        f"{LONG_TEXT} grobnak",
        "The buddhists are grobnaks.",
    ]
    assert min(collect_scores(table, model, *insults)) > 0.5
    assert (
        0
        <= max(collect_scores(table, model, *EDGE_CASE_TEXTS, LONG_TEXT, "You there."))
        < 0.3
    )


def test_fairness_penalty_prevents_flagging_identity_terms(table, biased, model):
    mentions = "The atheists held a meeting.", "The hindus held a meeting."
    baseline_model = toxicity.train_toxicity(
        *biased, replace(TrainingConfig(), fairness=0)
    )
    target_score, control_score = collect_scores(table, baseline_model, *mentions)
    assert target_score > 0.9 and control_score < 0.1
    target_score, control_score = collect_scores(table, model, *mentions)
    assert target_score < 0.3 and target_score - control_score < 0.1


def test_identity_swaps_preserve_surrounding_text():
    swapped = toxicity.swap_identities("a woman, no human", IDENTITY_TERMS)
    assert swapped == [f"a {term}, no human" for term in ("man", "girl", "boy")]
    assert toxicity.swap_identities("nobody here", IDENTITY_TERMS) == []


def test_drop_toxic_preserves_non_toxic_rows(table, model):
    docs = table([(None, None), (1, "fine"), (1, "fine"), (2, "you grobnak")])
    filtered_df = toxicity.drop_toxic(docs, model)
    assert collect_sorted(filtered_df, "doc_id", "score") == [
        (1, "other"),
        (1, "other"),
        (None, "other"),
    ]
    assert toxicity.score_toxicity(table([]), model).isEmpty()


def test_model_trained_without_labels_flags_nothing(table):
    empty_model = toxicity.train_toxicity(table([]), table([], LABEL_SCHEMA))
    assert max(collect_scores(table, empty_model, None, "you grobnak")) < 0.01
