"""Tests for near-duplicate detection and connected components, using an all-pairs reference."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from supplyloom.llm import cluster, components, near_dedup, prefix_filter
from supplyloom.llm.arrays import Ragged
from supplyloom.llm.cluster import Scratch
from supplyloom.llm.near_dedup import (
    LSHForestConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    LONG_TEXT,
    replace_random_words,
    make_templated_text,
    random_words,
)
from tests.sample_rows import collect_sorted
from tests.test_lost_executors import losing_shuffle_output


def make_near_duplicate_corpus():
    """Build a large cluster straddling the threshold, a long chain, and texts sharing a passage."""
    base = random_words("base", 120)
    passage = random_words("passage", 60)
    chain_words = random_words("road", 400)
    texts = [replace_random_words(base, seed, 1 + seed % 10) for seed in range(300)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 10)]
    texts += [passage + random_words(seed, 12) for seed in range(150)]
    texts += [
        passage + replace_random_words(random_words(seed, 12), seed, 4)
        for seed in range(0, 150, 10)
    ]
    texts += [
        random_words(f"edge {n}", 51)[:size]
        for n in range(10)
        for size in (51, 41 - n % 2)
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        LONG_TEXT.upper() + " more",
        "É",
        "é",
    ]
    texts += [make_templated_text(seed, choices=5) for seed in range(200)]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts, -5))


@pytest.mark.parametrize("crowd_tiles", [1, 1000])
def test_dense_clusters_match_brute_force(
    spark, table, many_partitions, settings, crowd_tiles
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    texts = make_near_duplicate_corpus()
    config = LSHForestConfig(
        shingle_words=2, leaf_size=4, tile_size=32, crowd_tiles=crowd_tiles
    )
    with losing_shuffle_output(spark, every_seconds=2):
        actual = find_near_duplicates(table(texts.items()), config).collect()
    assert {row.doc_id: row[1:3] for row in actual} == brute_force.near_copies(texts, 2)
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)


def pairs_in_buckets(spark, sets, labels):
    """Return the total number of within-bucket pairs and a mapping from node to buckets."""
    rows = [
        (node, labels[node], sorted(map(hash, shingles)))
        for node, shingles in enumerate(sets)
    ]
    nodes_df = spark.createDataFrame(
        rows, "node long, label long, shingles array<long>"
    )
    node_buckets = {}
    with Scratch(spark) as scratch:
        members = prefix_filter.buckets(nodes_df, 80, scratch).collect()
    for bucket, node in members:
        node_buckets.setdefault(node, set()).add(bucket)
    return (
        sum(math.comb(size, 2) for size in Counter(row[0] for row in members).values()),
        node_buckets,
    )


def test_prefix_filter_keeps_only_nodes_with_enough_cross_component_overlap(spark):
    passage = random_words("passage", 80)
    suffixes = [
        [],
        random_words(2, 20),
        random_words(3, 21),
        random_words(4, 30),
        random_words(4, 31),
        random_words(6, 30),
        random_words(6, 31),
    ]
    _, node_buckets = pairs_in_buckets(
        spark, [passage + words for words in suffixes], [0, 1, 2, 3, 3, 5, 6]
    )
    assert set(node_buckets) == {0, 1, 5, 6}


@pytest.mark.parametrize("pairs_per_row", [-(10**6), prefix_filter.PAIRS_PER_ROW])
def test_similar_sets_share_a_bucket_at_any_depth(spark, monkeypatch, pairs_per_row):
    monkeypatch.setattr(prefix_filter, "PAIRS_PER_ROW", pairs_per_row)
    rng = random.Random(0)
    sets = [set(rng.sample(range(18), rng.randint(1, 16))) for _ in range(400)]
    _, node_buckets = pairs_in_buckets(spark, sets, range(400))
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        assert (
            100 * len(left & right) < 80 * len(left | right)
            or node_buckets[a] & node_buckets[b]
        )


def test_prefix_filter_prunes_most_pairs_of_templated_texts(spark, monkeypatch):
    monkeypatch.setattr(prefix_filter, "PAIRS_PER_ROW", 1)
    sets = [brute_force.shingles(make_templated_text(seed), 2) for seed in range(1000)]
    assert pairs_in_buckets(spark, sets, range(1000))[0] < 0.15 * math.comb(1000, 2)


def test_parity_distance_is_lower_bound_on_symmetric_difference():
    sets = [
        np.unique(np.random.default_rng(n).integers(9000, size=n * n))
        for n in range(60)
    ]
    bitmaps = near_dedup.parities([shingles.astype(np.uint64) for shingles in sets])
    for a, b in combinations(range(60), 2):
        distance = len(np.setxor1d(sets[a], sets[b]))
        assert (
            min(distance / 2, 500)
            <= np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum()
            <= distance
        )


@pytest.mark.parametrize("most_keys", [cluster.BROADCAST_KEYS, 0])
def test_handles_null_and_duplicate_ids(table, monkeypatch, most_keys):
    monkeypatch.setattr(cluster, "BROADCAST_KEYS", most_keys)
    a, b, c = (" ".join(random_words(seed, 100)) for seed in "abc")
    rows = [
        (1, a),
        (1, a),
        (None, f"{a} z"),
        (2, f"{a} y"),
        (2, b),
        (None, c),
        (3, None),
        (4, None),
    ]
    docs = table(rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted(deduped_df, "doc_id", "text") == sorted(
        [*rows[:2], *rows[4:]], key=str
    )


def test_empty_table_has_no_near_duplicates(table):
    assert find_near_duplicates(table([])).isEmpty()


def test_signature_agreement_estimates_jaccard_similarity():
    config = LSHForestConfig(shingle_words=1)
    texts = [
        " ".join(random_words(seed, 100)[part])
        for seed in range(400)
        for part in np.s_[:90, 10:]
    ]
    signatures = config.signatures(
        config.shingle_sets(Ragged.of_texts(pa.array(texts)))
    )
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert abs(agreement.mean() - 0.8) < 0.01 and agreement.std() < 0.03


def test_components_of_long_paths_and_large_stars(
    spark, many_partitions, settings, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 16)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (700, 700),
    ]
    with Scratch(spark) as scratch:
        actual = components.find_component_roots(
            spark.createDataFrame(edges, "a long, b long"), scratch
        ).collect()
    star_roots = dict.fromkeys([*range(501, 600), 999], 500)
    assert dict(actual) == dict.fromkeys(range(1, 100), 0) | star_roots
