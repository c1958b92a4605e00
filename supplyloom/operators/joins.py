"""Join and union helpers that tolerate key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    concat,
    explode,
    expr,
    lit,
    pmod,
    raise_error,
    sequence,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from supplyloom.functions.columns import get_columns_by_type

# Maximum Bloom filter size in 64-bit words, capped so that it can always be broadcast.
BLOOM_FILTER_WORDS = 1 << 20
# Column metadata key indicating that the table is bucketed by this column, with no oversized bucket.
BUCKETED = "bucketed"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join a potentially skewed ``df`` to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join read
    directly from a shuffle. A lookup table just grouped by the same keys would keep its
    partitioning and prevent that, so a redundant hash predicate forces a separate shuffle. Spark
    still broadcasts the lookup table if it is small enough at runtime. The predicate is omitted
    when both sides are bucketed, as bucketed tables have no skewed keys.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    predicates = [f"{key} = {right_key}" for key, right_key in right_keys.items()]
    if not all(BUCKETED in side.schema[keys[0]].metadata for side in (lookup_df, df)):
        predicates.append(
            f"hash(string({keys[0]})) = hash(string({right_keys[keys[0]]}))"
        )
    condition = expr(" AND ".join(predicates))
    if where is not None:
        condition &= where
    return df.join(lookup_df.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, num_salts: int = 32
) -> DataFrame:
    """Inner join on a low-cardinality key, salted by a hash of ``spread_by`` to reduce skew."""
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), lit(num_salts)))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_with_table_name(named_dfs: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Union per-table results, tagging each row with its source ``table_name``."""
    return stack(
        df.select(lit(name).alias("table_name"), "*") for name, df in named_dfs
    )


def merge_totals_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum every numeric column of the DataFrames per key, defaulting missing totals to 0.

    Equivalent to a null-safe full outer join of the totals, in a single pre-aggregated shuffle.
    """
    union_df = stack(dfs)
    measures = [
        name for name in get_columns_by_type(union_df, NumericType) if name not in keys
    ]
    return union_df.groupBy(*keys).agg(
        *(expr(f"coalesce(sum({m}), 0) AS {m}") for m in measures)
    )


def flag_key_exists(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true if the row's key occurs in ``lookup_df`` at least once."""
    distinct_keys_df = (
        lookup_df.select(*keys).distinct().withColumn(flag_col, lit(True))
    )
    return lookup_join(df, distinct_keys_df, keys).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def flag_key_might_exist(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Approximate ``flag_key_exists`` without shuffling ``df``, allowing false positives.

    The lookup keys are broadcast as a Bloom filter that sets three bits per key. The false positive
    rate is under 1% for five million keys and about 20% for twenty million.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(BLOOM_FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    one = lit(1).cast("bigint")
    bitmask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", one, p) for p in bit_positions),
    )
    bloom_filter_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    probed_df = df.join(broadcast(bloom_filter_df), word_index == col("_word"), "left")
    might_exist = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed_df.withColumn(flag_col, might_exist).drop("_word", "_bits")


def require_unique_value_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Deduplicate a settings table to one ``value`` per ``key``, failing the job on conflicts."""
    conflict_error = raise_error(
        concat(lit(f"more than one {value} is given for "), key)
    )
    unique_value = when(F.min(value) == F.max(value), F.min(value)).otherwise(
        conflict_error
    )
    return df.dropna(subset=[key, value]).groupBy(key).agg(unique_value.alias(value))


def labels(spark: SparkSession, column: str, values: Iterable[str]) -> DataFrame:
    """Create one row per label, so that reports can include labels with no matching data."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )
