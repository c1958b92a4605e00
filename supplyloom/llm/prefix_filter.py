"""Split a large group of sets into small buckets so that every similar pair still shares a bucket.

This applies prefix filtering (Chaudhuri et al., 2006) with the position filter (Xiao et al., 2008)
recursively. Shingles are ordered globally, rarest first. Two similar sets can differ in only a few
shingles, so their first common shingle is in the prefix of both, and both are assigned to its
bucket. An oversized bucket is split on the second common shingle, and so on, while splitting is
cheaper than comparing its members pairwise. It is never cheaper for sets that are truly similar,
because they would collide again in every new bucket.

Shingles that occur in exactly the same sets, as in a shared passage, merge into one weighted token.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from supplyloom.llm import cluster
from supplyloom.llm.cluster import Scratch
from supplyloom.operators.joins import stack
from supplyloom.runtime import checkpoint_and_count

# Split a bucket only if that eliminates more than this many candidate pairs per generated row.
PAIRS_PER_ROW = 8
MAX_LEVELS = 8


def buckets(sets_df: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Return (``bucket``, ``node``) rows from rows of ``node``, ``label`` and distinct ``shingles``.

    Any two nodes with different labels and Jaccard similarity of at least ``percent`` share a bucket.
    """
    token_lists_df = scratch.table(_build_token_lists(sets_df, scratch))
    final_dfs = []
    rows = token_lists_df.selectExpr(
        "node", "0L bucket", "0 passed", "0L common", "0L smallest"
    )
    for level in range(MAX_LEVELS):
        members = scratch.table(_split_buckets(rows, token_lists_df, percent))
        should_split = col("divide") & lit(level < MAX_LEVELS - 1)
        stats_df = _compute_bucket_stats(members, percent).withColumn(
            "divide", should_split
        )
        stats_df, num_to_split = checkpoint_and_count(
            stats_df, col("divide"), scratch.table
        )
        rows = cluster.salted_join(members, stats_df, "bucket", "node")
        rows = rows.filter(_within_missing_limit_sql("lacking", "smallest", percent))
        final_dfs.append(rows.filter("NOT divide").select("bucket", "node"))
        rows = rows.filter("divide").select(
            "node", "bucket", "passed", "common", "smallest"
        )
        if not num_to_split:
            break
    return stack(final_dfs)


def _within_missing_limit_sql(num_missing: str, min_size: str, percent: int) -> str:
    """Return a SQL predicate for whether a set of size ``n`` can still reach the threshold.

    The other set has at least ``min_size`` shingles and lacks ``num_missing`` of this set's.
    """
    return f"""100 * (n - ({num_missing})) >= {percent} * n
        AND {100 + percent} * (n - ({num_missing})) >= {percent} * (n + {min_size})"""


def _build_token_lists(sets_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Build each node's sorted token list. Single-label shingles rank first but are omitted."""
    sized_df = sets_df.withColumn("n", size("shingles").cast("long"))
    exploded_df = sized_df.select(
        "node", "label", "n", explode("shingles").alias("shingle")
    )
    shingle_stats_df = exploded_df.groupBy("shingle").agg(
        count("*").alias("size"),
        bit_xor(xxhash64("node")).alias("token"),
        (F.min("label") < F.max("label")).alias("shared"),
    )
    shared_df = scratch.table(shingle_stats_df.filter("shared").drop("shared"))
    tokens_df = cluster.salted_join(
        exploded_df, shared_df, "shingle", "node"
    ).repartition("node")
    weighted_df = tokens_df.groupBy("node", "label", "n", "size", "token").agg(
        expr("count(*) weight")
    )
    suffix_weight = (
        "sum(weight) OVER (PARTITION BY node ORDER BY size DESC, token DESC)"
    )
    positioned_df = weighted_df.selectExpr("*", f"n - {suffix_weight} AS place")
    token_list = sort_array(collect_list(struct("place", "token", "weight"))).alias(
        "tokens"
    )
    return positioned_df.groupBy("node", "label", "n").agg(token_list)


def _split_buckets(
    rows: DataFrame, token_lists_df: DataFrame, percent: int
) -> DataFrame:
    """Explode each row into one sub-bucket per token that could be its next match with another set.

    ``passed`` counts the node's tokens consumed so far. Of their shingles, ``common`` are shared by
    the whole bucket, and ``lacking`` counts those missing from the row's candidates in that bucket.
    ``next_rows`` is the number of rows another split would produce, and ``probe`` is the token of
    one of those rows, chosen at random.
    """

    def prefix_tokens_sql(min_size: str) -> str:
        in_prefix = _within_missing_limit_sql("t.place - common", min_size, percent)
        return f"filter(slice(tokens, passed + 1, size(tokens)), t -> {in_prefix})"

    joined_df = rows.join(token_lists_df, "node").selectExpr(
        "*", f"size({prefix_tokens_sql('n')}) AS reach"
    )
    return joined_df.selectExpr(
        "*", f"posexplode({prefix_tokens_sql('smallest')}) AS (step, next)"
    ).selectExpr(
        *("node", "label", "n", "xxhash64(bucket, next.token) AS bucket"),
        "passed + step + 1 AS passed",
        "next.place - common AS lacking",
        "common + next.weight AS common",
        "greatest(reach - step - 1, 1) AS next_rows",
        "get(tokens, passed + step + 1 + pmod(hash(node, next), next_rows)).token AS probe",
    )


def _compute_bucket_stats(members: DataFrame, percent: int) -> DataFrame:
    """Return ``size``, the ``smallest`` set size and a ``divide`` flag per multi-label bucket.

    The collision rate of the probes estimates how many sub-buckets a pair would share after a
    split. A bucket cannot be split once its ``common`` shingles alone meet the threshold, because a
    similar pair then need not share any other shingle.
    """
    probe_stats_df = members.groupBy("bucket", "probe").agg(
        count("*").alias("rows"),
        expr(
            f"count_if({_within_missing_limit_sql('lacking', 'n', percent)}) AS likely"
        ),
        F.sum("next_rows").alias("next_rows"),
        F.min("n").alias("n"),
        F.max("common").alias("common"),
        F.min("label").alias("low"),
        F.max("label").alias("high"),
    )
    collisions = (
        "sum(double(rows) * (rows - 1)) * pow(sum(next_rows), 2) / pow(sum(rows), 4)"
    )
    pairs_saved = f"double(sum(likely)) * sum(rows) / 2 * (1 - {collisions})"
    saves_work = f"{pairs_saved} > {PAIRS_PER_ROW} * sum(next_rows)"
    should_split = f"{saves_work} AND 100 * max(common) < {percent} * min(n)"
    agg_exprs = (
        "sum(rows) size",
        "min(n) smallest",
        "min(low) < max(high) mixed",
        f"{should_split} divide",
    )
    return (
        probe_stats_df.groupBy("bucket")
        .agg(*map(expr, agg_exprs))
        .filter("mixed")
        .drop("mixed")
    )
