"""Tests for exact deduplication, the cuckoo filter and the incremental digest index."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from supplyloom.llm import exact_dedup
from supplyloom.llm.cuckoo import CuckooFilter
from supplyloom.llm.exact_dedup import DigestIndex
from tests.executed_plans import recorded_plans
from tests.llm.texts import LONG_TEXT
from tests.sample_rows import collect_sorted

ROWS = [
    (1, "a"),
    (5, "a"),
    (5, "a"),
    (None, "a"),
    (2, "a "),
    (3, None),
    (4, ""),
    (None, "b"),
]
ROWS += [(6, LONG_TEXT), (7, LONG_TEXT), (8, LONG_TEXT + ".")]


def test_keeps_largest_id_per_duplicate_group(table):
    result_df = exact_dedup.find_exact_duplicates(table(ROWS))
    assert collect_sorted(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (1, 5, 4, False),
        (2, 2, 1, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
        *[(5, 5, 4, True)] * 2,
        (6, 7, 2, False),
        (7, 7, 2, True),
        (8, 8, 1, True),
        (None, 5, 4, False),
        (None, None, 1, True),
    ]
    assert (
        result_df.filter("doc_id = 8").first().digest
        == hashlib.sha256(f"{LONG_TEXT}.".encode()).digest()
    )


def test_duplicate_groups_match_brute_force_on_random_rows(table):
    rng = random.Random(0)
    rows = [
        (n, rng.choice([None, "", "hot", str(rng.randrange(500))])) for n in range(2000)
    ]
    groups = [
        [n for n, other in rows if (other or "") == (text or "")] for _, text in rows
    ]
    result_df = exact_dedup.find_exact_duplicates(table(rows)).select(
        "doc_id", "keep_id", "group_size"
    )
    assert sorted(result_df.collect()) == [
        (n, max(ids), len(ids)) for n, ids in enumerate(groups)
    ]


def test_drop_duplicates_keeps_one_row_per_text_and_all_columns(table):
    docs_df = table(ROWS)
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted(deduped_df, "doc_id", "key") == [
        (n, "other") for n in (2, 4, 5, 7, 8, None)
    ]
    assert exact_dedup.find_exact_duplicates(table([])).isEmpty()


def test_drop_duplicates_preserves_values_of_retained_row(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    docs_df = spark.range(200, numPartitions=3).selectExpr(
        "nullif(string(id % 5), '0') AS body",
        "id * 37 % 200 AS number",
        "timestamp'2025-03-09 03:30' + make_dt_interval(id) AS seen",
        "map('a', array(id * 1.50)) AS tags",
        "NULL AS nothing",
    )
    expected_by_text = {row.body: row for row in docs_df.orderBy("number").collect()}
    deduped_df = exact_dedup.drop_exact_duplicates(
        docs_df, id_col="number", text_col="body"
    )
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(deduped_df.collect(), key=str) == sorted(
        expected_by_text.values(), key=str
    )
    assert exact_dedup.drop_exact_duplicates(
        docs_df.limit(0), "number", "body"
    ).isEmpty()


def test_drop_duplicates_uses_no_join_or_window_for_repeated_row(
    spark, many_partitions
):
    duplicated_df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS doc_id")
    with recorded_plans(spark) as plans:
        rows = exact_dedup.drop_exact_duplicates(
            duplicated_df.selectExpr("*", "string(doc_id) AS text")
        ).collect()
    assert len(rows) == len(set(rows)) == 20_001
    assert plans and not any("Join" in plan or "Window" in plan for plan in plans)


def test_skewed_group_is_spread_across_partitions(spark, many_partitions, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    rows = (
        exact_dedup.find_exact_duplicates(docs_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    hot_key_rows = [row for row in rows if row.group_size > 1]
    assert sum(row.kept for row in rows) == 20_001
    assert {(row.keep_id, row.group_size) for row in hot_key_rows} == {(29_997, 10_000)}
    assert len({row.task for row in hot_key_rows}) > 1


def test_filter_hits_are_verified_against_content():
    def get_group_sizes(*entries):
        rows = [
            dict(digest=d, content=c, keep_id=n, size=1)
            for n, (d, c) in enumerate(entries)
        ]
        [deduped_batch] = exact_dedup._deduplicate_bucket(
            pa.RecordBatch.from_pylist([row]) for row in rows
        )
        return deduped_batch["size"].to_pylist()

    # Synthetic digests that collide in the cuckoo filter.
    digest_a = b"same key" + b"1" * 24
    digest_b = b"same key" + b"2" * 24
    assert get_group_sizes((digest_a, b"a"), (digest_b, b"b"), (digest_a, b"a")) == [
        2,
        1,
    ]
    with pytest.raises(ValueError, match="share a digest"):
        get_group_sizes((digest_a, b"a"), (digest_a, b"b"))


def test_cuckoo_filter_removes_only_deleted_keys():
    keys = np.arange(100_000, dtype=np.uint64)
    cuckoo_filter = CuckooFilter.from_bytes(CuckooFilter.holding(keys).to_bytes())
    assert (
        cuckoo_filter.contains(keys).all()
        and cuckoo_filter.contains(keys + np.uint64(10**6)).mean() < 0.001
    )
    cuckoo_filter.delete(keys[::2])
    assert len(cuckoo_filter) == 50_000 and cuckoo_filter.contains(keys[1::2]).all()
    assert cuckoo_filter.contains(keys[::2]).mean() < 0.001
    with pytest.raises(KeyError):
        CuckooFilter().delete(keys[:1])


def test_cuckoo_filter_is_unchanged_when_insert_overflows():
    cuckoo_filter = CuckooFilter(256)
    keys = np.arange(1024, dtype=np.uint64)
    assert cuckoo_filter.insert(keys[:900])
    snapshot = cuckoo_filter.to_bytes()
    assert not cuckoo_filter.insert(keys[900:]) and cuckoo_filter.to_bytes() == snapshot


def test_digest_index_tracks_inserts_and_deletes(spark, table, tmp_path):
    def collect_filters(index):
        return [CuckooFilter.from_bytes(row.filter) for row in index.filters.collect()]

    initial_index = DigestIndex.empty(spark, buckets=2).insert(
        table([(1, "a"), (2, "a"), (None, None)])
    )
    expanded_index = initial_index.insert(
        table([(3, "a"), *((n, f"text {n}") for n in range(10, 1010))])
    )
    assert sum(map(len, collect_filters(expanded_index))) == 1002
    assert min(len(cuckoo.slots) for cuckoo in collect_filters(expanded_index)) > len(
        CuckooFilter().slots
    )
    expanded_index.delete(table([(n, "") for n in (1, 3, 10, None, 5000)])).save(
        str(tmp_path / "index")
    )
    reloaded_index = DigestIndex.load(spark, str(tmp_path / "index"))
    assert sum(map(len, collect_filters(reloaded_index))) == 1000
    query_df = table(enumerate(["a", "", "text 10", "text 11", "new"]))
    assert collect_sorted(reloaded_index.unseen(query_df), "text") == [
        ("",),
        ("new",),
        ("text 10",),
    ]
    assert reloaded_index.insert(query_df).unseen(query_df).isEmpty()
