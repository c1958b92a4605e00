"""Group spelling variants using PartEnum signatures (Arasu et al., 2006).

Each word is encoded as a binary vector with a dimension for the first "a", the second "a", and so
on. One edit changes at most two dimensions. The dimensions are partitioned into parts, and a word
gets one signature for each way of omitting as many parts as could differ. Words at edit distance 1
therefore share a signature: an equi-join on signatures finds them all, and each match is verified.

Anagrams have identical signatures, so buckets can be skewed. Oversized buckets are split before the
join without losing matches, because one edit leaves the first or second half of a word unchanged.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnotnull,
    least,
    length,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from supplyloom.llm import cluster
from supplyloom.llm.cluster import Scratch, ascii_lower, id_as_long, text_or_empty
from supplyloom.operators.joins import lookup_join, stack
from supplyloom.runtime import checkpoint, checkpoint_and_count

# Body of a regex character class: ASCII letters and the upper quarter of Latin-1.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"

HAMMING_DISTANCE = 2
DIMENSIONS = 64
# Edit distance takes quadratic time, so longer substrings are halved before comparison.
_MAX_COMPARISON_LENGTH = 4096


@dataclass(frozen=True)
class PartEnumConfig:
    """PartEnum signature parameters. They affect how work is distributed, never the result.

    The dimensions are split into ``partitions`` of ``parts`` each. More parts give more signatures
    and fewer false positives. At most ``bucket_size`` words share a join key, unless they all
    differ in only one position.
    """

    partitions: int = 1
    parts: int = 4
    bucket_size: int = 256

    def __post_init__(self):
        if self.partitions < 1 or self.parts <= self.left_out or self.bucket_size < 1:
            raise ValueError(
                "a signature must keep a part, and a bucket must hold a word"
            )

    @property
    def left_out(self) -> int:
        """Parts omitted per signature: similar vectors differ in no more in at least one partition."""
        return HAMMING_DISTANCE // self.partitions

    def masks(self) -> list[int]:
        """Return a bitmask of the dimensions each signature keeps, as a signed long."""
        bits = [1 << dimension for dimension in range(DIMENSIONS - 1)] + [
            -1 << DIMENSIONS - 1
        ]
        total_parts = self.partitions * self.parts
        part_masks = [sum(bits[offset::total_parts]) for offset in range(total_parts)]
        partitions = (
            part_masks[offset :: self.partitions] for offset in range(self.partitions)
        )
        num_kept = self.parts - self.left_out
        return [
            sum(subset)
            for partition in partitions
            for subset in combinations(partition, num_kept)
        ]


def extract_words(
    docs: DataFrame,
    min_length: int = 1,
    letters: str = LATIN_LETTERS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Only A to Z are lower-cased. Null and empty texts yield no rows, duplicate input rows are not
    deduplicated, and other columns are dropped.
    """
    matches = regexp_extract_all(
        text_or_empty(text_col), lit(f"[{letters}]{{{min_length},}}"), 0
    )
    words_df = docs.select(
        id_as_long(id_col).alias("doc_id"), explode(matches).alias("word")
    )
    return words_df.withColumn("word", ascii_lower(col("word")))


def count_words(
    occurrences_df: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    word_col: str = "word",
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its row count ``n``."""
    counts_df = occurrences_df.groupBy(text_or_empty(word_col).alias("word")).agg(
        count("*").alias("n")
    )
    # A separate length predicate would be pushed below the aggregation and evaluated on every row.
    return counts_df.filter(
        least(length("word") - min_length, col("n") - min_count) >= 0
    )


def group_variants(
    vocabulary_df: DataFrame,
    ratio: int = 2,
    scheme: PartEnumConfig = PartEnumConfig(),
    word_col: str = "word",
    count_col: str = "n",
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each distinct ``word``.

    Two words are neighbours if they differ by one inserted, deleted or replaced code point, and
    ``n_near`` counts a word's neighbours. The canonical ``form`` is the most frequent neighbour,
    with ties broken by code-point order, if it is at least ``ratio`` times as frequent as the word.
    Otherwise ``form`` and ``form_n`` are null. ``root`` is the last word in the chain of forms.

    Counts of duplicate words are summed, treating null as 0. Null and empty words, and words without
    a positive count, are filtered out. Words may be of any length. Other columns are dropped.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    input_df = vocabulary_df.select(
        text_or_empty(word_col).alias("word"), id_as_long(count_col).alias("n")
    )
    with Scratch(vocabulary_df.sparkSession) as scratch:
        totals_df = (
            input_df.groupBy("word")
            .agg(F.sum("n").alias("n"))
            .filter("word != '' AND n > 0")
        )
        words_df = scratch.table(totals_df.withColumn("vector", _letter_vector()))
        pairs_df = _find_near_pairs(
            _split_oversized_buckets(
                _generate_signatures(words_df, scheme), scheme, scratch
            )
        )
        forms_df = scratch.table(
            words_df.drop("vector").join(
                _select_canonical_forms(pairs_df, ratio), "word", "left"
            )
        )
        resolved_df = forms_df.join(_resolve_roots(forms_df, scratch), "word", "left")
        root = "coalesce(root, word) AS root"
        n_near = "coalesce(n_near, 0) AS n_near"
        return checkpoint(
            resolved_df.selectExpr("word", "form", root, "n", n_near, "form_n")
        )


def _letter_vector() -> Column:
    """Return the vector of ``word`` XOR-folded into a long, which never increases Hamming distance.

    Each additional occurrence of a letter is offset by another 26 bits.
    """
    occurrences = "sequence(1L, length(word) - length(replace(word, letter)))"
    bit = f"shiftleft(1L, int((ascii(letter) + 26 * occurrence) % {DIMENSIONS}))"
    with_letter = (
        f"aggregate({occurrences}, vector, (bits, occurrence) -> bits ^ {bit})"
    )
    letters = "array_distinct(split(word, ''))"
    return expr(f"aggregate({letters}, 0L, (vector, letter) -> {with_letter})")


def _generate_signatures(words_df: DataFrame, scheme: PartEnumConfig) -> DataFrame:
    """Return one row per word, signature and ``size`` (the length of a pair's shorter word).

    All words in a ``bucket`` share a prefix of length ``head`` and a suffix of length ``tail``.
    """
    masks = array(*(lit(mask).cast("long") for mask in scheme.masks()))
    # Repartition first: the input is small relative to its exploded size and would get too few tasks.
    repartitioned_df = words_df.repartition(
        cluster.get_shuffle_partitions(words_df.sparkSession), "word"
    )
    sized_df = repartitioned_df.withColumn(
        "size", expr("explode(array(length(word), length(word) - 1))")
    )
    return sized_df.withColumn("mask", explode(masks)).selectExpr(
        *sized_df.columns,
        "xxhash64(size, mask, vector & mask) AS bucket",
        "0 AS head",
        "0 AS tail",
    )


def _split_oversized_buckets(
    signatures_df: DataFrame, scheme: PartEnumConfig, scratch: Scratch
) -> DataFrame:
    """Split oversized buckets by halving the unmatched substring, repeating until none remain.

    Only the oversized bucket keys are materialised; the rows are cheaper to recompute than to store.
    """
    is_oversized = (
        f"count > {scheme.bucket_size} OR count > 1 AND open > {_MAX_COMPARISON_LENGTH}"
    )
    final_dfs = []
    while True:
        splittable_df = signatures_df.selectExpr(
            "bucket", "size - head - tail AS open"
        ).filter("open > 1")
        oversized_df = (
            splittable_df.groupBy("bucket", "open")
            .count()
            .filter(is_oversized)
            .select("bucket")
        )
        oversized_df, num_oversized = checkpoint_and_count(
            oversized_df, store=scratch.table
        )
        if not num_oversized:
            return stack([*final_dfs, signatures_df])
        final_dfs.append(
            cluster.join_with_keys(signatures_df, oversized_df, "bucket", "anti")
        )
        signatures_df = _split_by_halves(
            cluster.join_with_keys(signatures_df, oversized_df, "bucket", "semi")
        )


def _split_by_halves(signatures_df: DataFrame) -> DataFrame:
    """Emit each row twice, bucketed by the first and the second half of its unmatched substring."""
    left_len = "int((size - head - tail) div 2)"
    right_len = "int((size - head - tail + 1) div 2)"
    halves = f"""stack(2,
        xxhash64(bucket, 0, left(word, head + {left_len})), head + {left_len}, tail,
        xxhash64(bucket, 1, right(word, tail + {right_len})), head, tail + {right_len}
    ) AS (bucket, head, tail)"""
    return signatures_df.selectExpr("word", "n", "vector", "size", halves)


def _find_near_pairs(signatures_df: DataFrame) -> DataFrame:
    """Self-join on bucket and return the verified (``word``, ``near``) pairs with their counts."""

    def unmatched_sql(alias: str) -> str:
        return f"substring({alias}.word, a.head + 1, length({alias}.word) - a.head - a.tail)"

    prefix, suffix = (
        f"{func}(a.word, int(a.size div 2))" for func in ("left", "right")
    )
    # CASE fixes the evaluation order, so cheap checks run before expensive ones.
    is_match = f"""CASE
        WHEN bit_count(a.vector ^ b.vector) > {HAMMING_DISTANCE} THEN false
        WHEN length(b.word) = a.size AND a.word >= b.word THEN false
        WHEN NOT (startswith(b.word, {prefix}) OR endswith(b.word, {suffix})) THEN false
        WHEN levenshtein({unmatched_sql("a")}, {unmatched_sql("b")}, 1) != 1 THEN false
        ELSE startswith(b.word, left(a.word, a.head)) AND endswith(b.word, right(a.word, a.tail))
    END"""
    shorter_df = signatures_df.filter("length(word) = size").alias("a")
    pairs_df = shorter_df.join(signatures_df.alias("b").hint("merge"), "bucket").filter(
        is_match
    )
    both_directions = "stack(2, a.word, a.n, b.word, b.n, b.word, b.n, a.word, a.n)"
    directed_df = pairs_df.selectExpr(f"{both_directions} AS (word, n, near, near_n)")
    return directed_df.repartition("word").distinct()


def _select_canonical_forms(pairs_df: DataFrame, ratio: int) -> DataFrame:
    """Return ``n_near``, ``form`` and ``form_n`` for each word that has neighbours."""
    top_neighbour = F.min(
        struct((-col("near_n")).alias("rank"), "near", "near_n")
    ).alias("first")
    return (
        pairs_df.groupBy("word", "n")
        .agg(count("*").alias("n_near"), top_neighbour)
        .withColumn(
            "first", when(col("first.near_n") >= ratio * col("n"), col("first"))
        )
        .selectExpr("word", "n_near", "first.near AS form", "first.near_n AS form_n")
    )


def _resolve_roots(forms_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Find the ``root`` of each word with a form by pointer jumping, doubling the hops each pass."""
    roots_df = forms_df.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    changed = True
    while changed:
        next_hop_df = roots_df.selectExpr("word AS root", "root AS further")
        joined_df = lookup_join(roots_df, next_hop_df, ["root"])
        joined_df, changed = checkpoint_and_count(
            joined_df, isnotnull("further"), scratch.table
        )
        roots_df = joined_df.selectExpr("word", "coalesce(further, root) AS root")
    return roots_df
