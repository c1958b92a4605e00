"""Tests that fingerprints depend only on the text and that similarity decreases with edits."""

import math
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from supplyloom.llm.arrays import generate_odd_multipliers
from supplyloom.llm.fingerprints import difference, fingerprint, fingerprint_similarity
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    LONG_TEXT,
    replace_random_words,
    random_words,
)


def reference_fingerprint(text):
    """Return a text's header (log length and two quartile ratios) and each bucket's quartile code."""
    data = bytes(4) + (text or "").encode()
    counts = [0] * 512
    triplets = list(
        zip(combinations(range(4), 2), generate_odd_multipliers(6).tolist())
    )
    for start in range(len(data) - 4):
        for (a, b), multiplier in triplets:
            code = int.from_bytes(
                [1, data[start + a], data[start + b], data[start + 4]]
            )
            code = code * multiplier % 2**32
            counts[(code ^ code >> 15) * multiplier % 2**32 >> 23] += 1
    *lower, upper = quartiles = sorted(counts)[127:511:128]
    header = [
        int(8 * math.log2(len(data) - 3)),
        *(255 * q // max(upper, 1) for q in lower),
    ]
    return header, [sum(count > q for q in quartiles) for count in counts]


def test_digests_and_differences_match_reference(table):
    base_text = " ".join(random_words(0, 300))
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(replace_random_words(random_words(0, 300), 0, 30)),
        " ".join(random_words(1, 8000)),
    ]
    columns = fingerprint("text"), difference(
        fingerprint("text"), fingerprint(lit(base_text))
    )
    base_header, base_codes = reference_fingerprint(base_text)
    for text, (digest, score) in zip(
        texts, table(enumerate(texts)).select(*columns).collect()
    ):
        header, codes = reference_fingerprint(text)
        assert (
            digest == bytes(header).hex() + f"{int(''.join(map(str, codes)), 4):0256x}"
        )
        length_diff, *ratio_diffs = (abs(a - b) for a, b in zip(header, base_header))
        body_diff = sum(abs(a - b) for a, b in zip(codes, base_codes)) / sum(
            map(max, codes, base_codes)
        )
        assert score == pytest.approx(
            0.85 * body_diff + min(length_diff, 16) / 160 + sum(ratio_diffs) / 10_200
        )


def test_fingerprint_depends_only_on_full_text(table, settings):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, LONG_TEXT + "z" * 5000, "b", *EDGE_CASE_TEXTS]
    docs_df = table((None, text) for text in texts)
    digests = [row[0] for row in docs_df.select(fingerprint("text")).collect()]
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    assert digests == [row[0] for row in docs_df.select(fingerprint("text")).collect()]
    assert {len(digest) for digest in digests} == {262}
    assert (
        len(set(digests))
        == len(set(zip(digests, (text or "" for text in texts))))
        == 12
    )
    assert table([]).select(fingerprint("text")).isEmpty()


def test_similarity_decreases_with_more_edits(table):
    words = random_words(0, 400)
    versions = [
        replace_random_words(words, 0, num_edits) for num_edits in (0, 2, 20, 150, 400)
    ] + [["short"], []]
    docs_df = table(enumerate(map(" ".join, versions)))
    base_digest = fingerprint(lit(" ".join(words)))
    scores_df = docs_df.select(
        fingerprint_similarity(base_digest, fingerprint("text")),
        difference(fingerprint("text"), base_digest),
    )
    similarities, distances = zip(*scores_df.collect())
    assert similarities[0] == 1 and similarities[1] > 0.9 and similarities[-1] >= 0
    assert (
        list(similarities)
        == sorted(set(similarities), reverse=True)
        == [1 - value for value in distances]
    )


def test_difference_is_null_for_invalid_fingerprints(table):
    invalid_df = table(enumerate([None, "", "abcd", "not hex"]))
    assert {
        row[0]
        for row in invalid_df.select(difference("text", fingerprint("text"))).collect()
    } == {None}
