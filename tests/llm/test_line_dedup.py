"""Tests for line-level deduplication across documents."""

import random

from supplyloom.llm.line_dedup import remove_common_lines
from tests.comparing import assert_same_rows
from tests.executed_plans import recorded_plans
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, LONG_TEXT
from tests.sample_rows import collect_sorted


def assert_matches_brute_force(table, rows, min_documents, min_chars):
    docs = table(rows)
    deduped_df = remove_common_lines(docs, min_documents, min_chars)
    assert deduped_df.columns == [*docs.columns, "n_lines", "n_dropped"]
    expected = []
    for (doc_id, text), kept_lines in zip(
        rows, brute_force.deduplicate_lines(rows, min_documents, min_chars)
    ):
        n_lines = (text or "").count("\n") + 1
        expected.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                n_lines,
                n_lines - len(kept_lines),
                "other",
            )
        )
    actual_df = deduped_df.select("doc_id", "text", "n_lines", "n_dropped", "source")
    assert_same_rows(actual_df.collect(), expected)


def test_keeps_common_line_only_in_last_document(table):
    rows = [
        (1, "own\n \tALL Rights Reserved é\r\nshort\n"),
        (
            2,
            "all rights reserved é\nshort\nin two documents only\nin two documents only",
        ),
        (3, "all rights reserved É\nshort\nin two documents only"),
        (4, "All rights reserved é"),
        (5, "all rights reserved é\nall rights reserved é"),
    ]
    assert collect_sorted(
        remove_common_lines(table(rows)), "doc_id", "text", "n_lines", "n_dropped"
    ) == [
        (1, "own\nshort\n", 4, 1),
        (2, "short\nin two documents only\nin two documents only", 4, 1),
        (*rows[2], 3, 0),
        (4, "", 1, 1),
        (*rows[4], 2, 0),
    ]


def test_skewed_line_frequencies_match_brute_force(table, many_partitions):
    rng = random.Random(0)
    lines = [
        *filter(None, EDGE_CASE_TEXTS),
        *(f"line {i}" for i in range(400)),
        *["HOT"] * 200,
    ]
    texts = ("\n".join(rng.choices(lines, k=rng.randrange(8))) for _ in range(500))
    assert_matches_brute_force(table, list(enumerate(texts, -20)), 3, 3)


def test_handles_null_ids_duplicate_rows_and_long_texts(table):
    multiline = "\n".join(f"line {i}" for i in range(200_000))
    rows = [
        (None, "a\nb"),
        (None, "b\nc"),
        (1, "a"),
        (1, "a"),
        (1, "a\nd"),
        (2, "d"),
        (2, "d"),
    ]
    rows += [
        (3, None),
        (4, ""),
        (5, "\n"),
        (6, multiline),
        (7, multiline[::-1][::2] + multiline),
        (8, LONG_TEXT),
    ]
    assert_matches_brute_force(table, rows, 2, 0)
    assert_matches_brute_force(table, [], 3, 20)


def test_supports_custom_column_names_and_avoids_python_udfs(spark, table):
    schema = "n long, `t.t` string, lines int, dropped int, n_lines int"
    docs = table([(1, "x", 7, 8, 9), (2, "x", 7, 8, 9)], schema)
    with recorded_plans(spark) as plans:
        deduped_df = remove_common_lines(docs, 2, 1, id_col="n", text_col="t.t")
        actual = collect_sorted(deduped_df, "n", "`t.t`", "lines", "dropped", "n_lines")
    assert actual == [(1, "", 7, 8, 1), (2, "x", 7, 8, 1)]
    assert plans and not any(
        node in plan for plan in plans for node in ("EvalPython", "InArrow")
    )
