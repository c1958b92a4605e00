"""Tests for fill-in-the-middle against a string-based reference, and the Fenwick tree against prefix sums."""

import hashlib
import random
import re
import struct

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from supplyloom.llm.fenwick import FenwickTree
from supplyloom.llm.infilling import (
    InfillingConfig,
    fill_in_middle,
    restore_original_text,
)
from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, LONG_TEXT
from tests.sample_rows import collect_sorted

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S*\s+|\S+",
    "character": r"(?s).",
}
RESULT_COLUMNS = ["n_units", "form", "prefix_chars", "middle_chars", "output"]


def reference_infill(doc_id, text, config):
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).digest()
    *split_hashes, sample_hash, order_hash = struct.unpack(">4I", digest[:16])
    if (
        not text
        or any(map(text.count, config.markers))
        or sample_hash % 100 >= config.percent
    ):
        return len(units), "plain", None, None, text
    start, end = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    prefix, suffix, middle = map(
        "".join, (units[:start], units[end:], units[start:end])
    )
    p, s, m = map(str.__add__, config.markers, (prefix, suffix, middle))
    form, output = (
        ("spm", s + p + m)
        if order_hash % 100 < config.spm_percent
        else ("psm", p + s + m)
    )
    return len(units), form, len(prefix), len(middle), output


@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9)), min_size=1, max_size=70)
)
def test_fenwick_tree_matches_prefix_sums(counts):
    tree = FenwickTree(np.array(counts))
    prefix_sums = np.cumsum([(0, 0), *counts], axis=0)
    assert (tree.totals_before(np.arange(len(prefix_sums))) == prefix_sums).all()
    ranks = np.arange(prefix_sums[-1, 0] + 1)
    blocks, totals = tree.descend(0, ranks)
    assert (blocks == np.searchsorted(prefix_sums[1:, 0], ranks)).all() and (
        totals == prefix_sums[blocks]
    ).all()


@pytest.mark.parametrize(
    "settings",
    [
        InfillingConfig(seed=7),
        InfillingConfig("word", percent=70, spm_percent=20, block_bytes=3),
        InfillingConfig(
            "character", markers=("[pre]", "[suf]", "[mid]"), block_bytes=7
        ),
    ],
    ids=lambda settings: settings.unit,
)
def test_output_matches_reference_and_round_trips(table, settings):
    rng = random.Random(0)
    fragments = [
        "\n",
        "\r\n",
        " ",
        "a",
        "é",
        "😀",
        "<",
        "<P",
        "S>",
        "M",
        ">",
        "[mid",
        "]",
        "x" * 300,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    rows = [
        *enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                LONG_TEXT,
                LONG_TEXT.replace(" ", "\n"),
                "a<S>b",
            ],
            -5,
        )
    ]
    rows += [(None, "no\nkey\n"), rows[3]]
    docs_df = table(rows)
    result_df = fill_in_middle(docs_df, settings)
    assert result_df.columns == docs_df.columns + RESULT_COLUMNS
    actual = result_df.select(
        "doc_id", *RESULT_COLUMNS, restore_original_text("output", "form", settings)
    ).collect()
    expected = [
        (doc_id, *reference_infill(doc_id, text or "", settings), text or "")
        for doc_id, text in rows
    ]
    assert_same_rows(actual, expected)
    assert {row.form for row in actual} == {"plain", "psm", "spm"}


def test_handles_column_collisions_empty_input_and_invalid_config(table):
    docs_df = table([(1, None, 5, 6)], "doc_id long, text string, cuts int, form int")
    assert collect_sorted(fill_in_middle(docs_df), "text", "cuts", "form") == [
        (None, 5, "plain")
    ]
    assert fill_in_middle(table([])).isEmpty()
    for markers in (("##", "<S>", "<M>"), ("<P>", "<P>", "<M>"), ("", "b", "c")):
        with pytest.raises(ValueError, match="overlap"):
            InfillingConfig(markers=markers)
