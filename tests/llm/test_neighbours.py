"""Tests for pairing each document with the next one in descending ID order."""

from supplyloom.llm.neighbours import with_next_row_values
from tests.llm.texts import LONG_TEXT
from tests.sample_rows import collect_sorted


def test_next_row_follows_descending_ids_and_wraps_around(table):
    ids = [2**62 + 1, 2**62, *range(300, -50, -7), None]
    paired_df = with_next_row_values(
        table((doc_id, str(doc_id)) for doc_id in ids), ["text"]
    )
    next_texts = map(str, ids[1:] + ids[:1])
    assert dict(collect_sorted(paired_df, "doc_id", "next_text")) == dict(
        zip(ids, next_texts)
    )


def test_handles_duplicate_rows_column_collisions_and_tiny_tables(table):
    docs = table(
        [(2, LONG_TEXT, 0), *[(1, None, 0)] * 2],
        "doc_id long, text string, next_text int",
    )
    paired_df = with_next_row_values(docs, ["text"])
    assert paired_df.columns == docs.columns
    assert collect_sorted(paired_df, "doc_id", "next_text", "key") == [
        (1, LONG_TEXT, "other"),
        (1, None, "other"),
        (2, None, "other"),
    ]
    assert collect_sorted(
        with_next_row_values(table([(None, "")]), ["text"]), "next_text"
    ) == [("",)]
    assert with_next_row_values(table([]), ["text"]).isEmpty()
