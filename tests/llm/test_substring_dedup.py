"""Tests for substring deduplication against a brute-force set of all windows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from supplyloom.llm import substring_dedup
from supplyloom.llm.parcels import RecordShuffler
from supplyloom.llm.substring_dedup import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, LONG_TEXT, random_words
from tests.sample_rows import collect_sorted
from tests.test_lost_executors import losing_shuffle_output


@pytest.mark.parametrize(
    ("window", "counters_per_byte", "fan_out"),
    [(1, 1.25, 8), (6, 1.25, 2), (6, 0, 8), (20, 0.05, 3)],
)
def test_finds_all_duplicates_at_any_sketch_size(
    spark, table, window, counters_per_byte, fan_out
):
    rng = random.Random(window)
    texts = ["".join(rng.choices("abc \n", k=rng.randrange(400))) for _ in range(150)]
    texts += [" ".join(rng.choices("xyz", k=60)) for _ in range(30)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "again " * 100,
        LONG_TEXT,
        f"new {LONG_TEXT[-3000:]} {LONG_TEXT[:500]}",
    ]
    texts = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    with losing_shuffle_output(spark):
        actual = remove_duplicate_substrings(
            table(texts.items()), window, counters_per_byte, fan_out
        ).collect()
    assert {
        row.doc_id: brute_force.words(row.text) for row in actual
    } == brute_force.deduplicate_spans(texts, window)
    for row in actual:
        words = brute_force.words(texts[row.doc_id])
        removed_indices = {i for span in row.removed_spans for i in range(*span)}
        assert (row.n_words, row.n_removed) == (len(words), len(removed_indices))
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        assert remaining_words == brute_force.words(row.text)


def test_preserves_text_outside_removed_spans(table):
    rows = [
        (1, " a b\nc "),
        (2, "x\n\na  b c\ty\n"),
        (None, "a b c"),
        (3, None),
        *[(4, "p q r")] * 2,
    ]
    docs = table(rows)
    deduped_df = remove_duplicate_substrings(docs, window=3)
    assert set(deduped_df.columns) == {*docs.columns, "n_removed", "removed_spans"}
    assert collect_sorted(deduped_df, "doc_id", "text", "n_words", "block") == [
        (1, " a b\nc ", 3, "other"),
        (2, "x\n\ny\n", 5, "other"),
        (3, None, 0, "other"),
        (4, "", 3, "other"),
        (4, "p q r", 3, "other"),
        (None, "", 3, "other"),
    ]
    assert remove_duplicate_substrings(table([])).isEmpty()


def test_other_columns_of_any_type_are_passed_through(spark):
    values = [
        "NULL",
        "timestamp'2025-03-09 03:30'",
        "map('a', array(1.50))",
        "double('nan') > 0",
    ]
    docs = spark.sql(f"SELECT 1 AS id, 'a b' AS body, {', '.join(values)}")
    deduped_df = remove_duplicate_substrings(docs, id_col="id", text_col="body")
    assert deduped_df.first()[: len(docs.columns)] == docs.first()


def test_texts_are_shuffled_once(table):
    deduped_df = remove_duplicate_substrings(table([(1, "a b"), (2, "a b")]), window=1)
    deduped_df.collect()
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert plan.count("ReusedExchange") == 2 and "hashpartitioning" not in plan


def test_sketch_has_low_false_positive_rate():
    finder = substring_dedup._DuplicateWindowFinder(
        window=5, width=160_000, shards=1, blocks=2
    )
    blocks = [
        pa.table(
            {
                "block": [n],
                "id": [n],
                "text": [" ".join(random_words(n, 10_000) + random_words("both", 104))],
            }
        )
        for n in range(2)
    ]
    estimates = finder.merge(pa.concat_tables(map(finder.sketch, blocks)))
    [hashes] = substring_dedup._DocumentBlock(blocks[0], 5).window_hashes(1)
    is_candidate = np.isin(
        np.arange(len(hashes)), finder.estimated_repeated(hashes, estimates[:1])
    )
    assert is_candidate[-100:].all() and np.mean(is_candidate[:-100]) < 0.03


def test_shuffler_round_trips_int64_records_and_limits_fan_out():
    shuffler = RecordShuffler(
        boxes=1000, keys_per_box=10, fields=3, fan_out=10, sorted_fields=2
    )
    records = np.random.default_rng(0).integers(-(2**63), 2**63, (3, 5000))
    records[0] %= 10_000
    batches = shuffler.send(records, sender=123)
    assert batches["box"].to_pylist() == list(range(23, 1000, 100))
    assert sorted(shuffler.open(batches).T.tolist()) == sorted(records.T.tolist())
