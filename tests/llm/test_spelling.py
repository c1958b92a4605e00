"""Tests for spelling variant detection against an all-pairs reference."""

import random
from functools import reduce
from itertools import combinations, permutations
from operator import or_

import pytest

from supplyloom.llm import spelling
from supplyloom.llm.cluster import Scratch
from supplyloom.llm.spelling import PartEnumConfig
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.sample_rows import collect_sorted

SCHEMES = [
    PartEnumConfig(),
    PartEnumConfig(2, 3, bucket_size=1),
    PartEnumConfig(3, 1, bucket_size=10**6),
]


def collect_variant_groups(table, counts, **kwargs):
    vocabulary_df = table(counts, "word string, n long")
    return spelling.group_variants(vocabulary_df, **kwargs).collect()


@pytest.mark.parametrize(
    "scheme", [*SCHEMES, PartEnumConfig(1, 7), PartEnumConfig(5, 2)]
)
def test_every_dimension_pair_is_excluded_by_some_mask(scheme):
    masks = scheme.masks()
    assert reduce(or_, masks) == -1
    for a, b in combinations(range(spelling.DIMENSIONS), 2):
        assert any(not mask & (1 << a | 1 << b) for mask in masks)


@pytest.mark.parametrize("scheme", SCHEMES)
def test_dense_vocabulary_matches_brute_force(table, scheme):
    rng = random.Random(1)
    words = ("".join(rng.choices("abé😀", k=rng.randint(1, 8))) for _ in range(1500))
    counts = {word: round(2 ** rng.uniform(0, 9)) for word in words}
    actual = collect_variant_groups(table, counts.items(), scheme=scheme)
    assert_same_rows(actual, brute_force.spelling_variants(counts))


def test_resolves_variants_to_roots_and_breaks_ties_by_code_point(table):
    chain = {"x" * length: 2**length for length in range(1, 12)}
    tied = {"colour": 3, "colouré": 6, "colourz": 6, "color": 5}
    actual = {
        row.word: row[1:]
        for row in collect_variant_groups(table, (chain | tied).items())
    }
    assert {actual[word][1] for word in chain} == {"x" * 11}
    assert actual["colour"] == ("colourz", "colourz", 3, 3, 6)
    assert actual["color"] == (None, "color", 5, 1, None)


def test_splits_oversized_anagram_buckets_before_join(spark, table):
    anagrams = [
        ("sharedfront" + "".join(letters), 3) for letters in permutations("abcdef")
    ]
    words_df = table(anagrams, "word string, n long").select("word", "n")
    scheme = PartEnumConfig(bucket_size=30)
    signatures_df = spelling._generate_signatures(
        words_df.withColumn("vector", spelling._letter_vector()), scheme
    )
    with Scratch(spark) as scratch:
        sizes_df = (
            spelling._split_oversized_buckets(signatures_df, scheme, scratch)
            .groupBy("bucket")
            .count()
        )
        assert sizes_df.agg({"count": "max"}).first()[0] <= 30


def test_handles_edge_case_vocabularies(table):
    long_word = "ab" * 6000
    rows = [(None, 5), ("", 5), ("a", None), ("b", 0), ("c", 1), ("c", 1), ("d", 4)]
    rows += [(long_word, 1), (long_word[:7001] + long_word[7002:], 2), ("ba" * 6000, 9)]
    counts = {"c": 2, "d": 4} | dict(rows[-3:])
    assert_same_rows(
        collect_variant_groups(table, rows), brute_force.spelling_variants(counts)
    )
    assert collect_variant_groups(table, []) == []
    with pytest.raises(ValueError, match="more frequent"):
        collect_variant_groups(table, [], ratio=1)


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(table):
    rows = [
        (1, "ÉCOLE, école; Écolex ÉCOLE1 abc"),
        (None, "ÉcoleĀécole"),
        (2, None),
        (3, ""),
    ]
    words_df = spelling.extract_words(table(rows + rows[1:2]), min_length=4)
    assert collect_sorted(spelling.count_words(words_df, 5, 3)) == [
        ("École", 4),
        ("école", 3),
    ]
    assert collect_sorted(spelling.count_words(words_df, 6, 1)) == [("Écolex", 1)]
    assert spelling.count_words(spelling.extract_words(table([]))).isEmpty()
