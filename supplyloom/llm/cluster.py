"""Spark utilities for the text operators: Arrow UDFs, scratch tables and skewed joins."""

import math
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from supplyloom.functions.columns import quoted
from supplyloom.llm.arrays import Ragged, slice_by_size
from supplyloom.operators.joins import flag_key_might_exist
from supplyloom.runtime import new_scratch_path, ship_library
from supplyloom.sources import files

# Maximum number of id or digest rows to broadcast (tens of megabytes).
BROADCAST_KEYS = 1_000_000

# Each batch has several copies outside the JVM heap, so Spark's 64 MB default is expensive.
BATCH_BYTES = 7 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def id_as_long(name: str) -> Column:
    """Return the named id column cast to long."""
    return col(quoted(name)).cast("long")


def text_or_empty(name: str) -> Column:
    """Return the named text column with nulls replaced by empty strings."""
    return coalesce(col(quoted(name)).cast("string"), lit(""))


def source_row_key(id_col: str, text_col: str) -> Column:
    """Build a join key that identifies a row's text, even if its id is null or not unique."""
    return struct(
        id_as_long(id_col).alias("id"),
        xxhash64(text_or_empty(text_col)).alias("text_hash"),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters A to Z, using the much faster ``lower`` for pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def configure_session(spark: SparkSession) -> None:
    """Configure a session for Python tasks on long texts, keeping any batch size already set."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    ship_library(spark)


def batch_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` with one Arrow array per argument."""
    configure_session(SparkSession.active())

    def process_batch(*columns):
        return func(*columns)

    return arrow_udf(process_batch, return_type)


def map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str | StructType,
    max_text_bytes: int | None = None,
) -> DataFrame:
    """Flat-map ``func`` over the non-empty Arrow batches of ``rows``.

    If ``max_text_bytes`` is set, batches are first split into slices with roughly that many bytes
    in the ``text`` column.
    """
    configure_session(rows.sparkSession)

    def process_partition(batches):
        for batch in filter(len, batches):
            if max_text_bytes is None:
                yield from func(batch)
                continue
            for batch_slice in slice_by_size(
                Ragged.of_texts(batch["text"]).lengths, max_text_bytes
            ):
                yield from func(batch[batch_slice])

    return rows.mapInArrow(process_partition, schema)


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it collides with no column of ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, total: int, per_task: int) -> int:
    """Return enough tasks to utilize the cluster and limit each to about ``per_task`` of ``total``."""
    return max(get_shuffle_partitions(spark), math.ceil(total / per_task))


def group_round_robin(rows: DataFrame, number: str) -> GroupedData:
    """Group by a zero-based int column, assigning the groups to partitions round-robin.

    Hash partitioning so few keys would leave a third of the tasks idle and give others four groups.
    """
    return rows.repartitionById(
        get_shuffle_partitions(rows.sparkSession), number
    ).groupBy(number)


def total_text_bytes(rows: DataFrame, text_col: str) -> int:
    """Return the total size of the text column in bytes."""
    return rows.agg(F.sum(octet_length(text_or_empty(text_col)))).first()[0] or 0


class Scratch:
    """Context manager for intermediate tables in a new shared directory that is deleted on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._tables = 0

    def __enter__(self) -> "Scratch":
        configure_session(self.spark)
        return self

    def __exit__(self, *_) -> None:
        filesystem, path = files.resolve_path(self.spark, self._folder)
        filesystem.delete(path, True)

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet. The result is immutable and survives executor loss."""
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(files.escape_glob(path))


def join_with_keys(
    rows: DataFrame, keys_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join large rows to a materialized key table with an inner, "semi" or "anti" join.

    A small key table is broadcast. Otherwise only a fixed-size Bloom filter is broadcast, and only
    the rows that pass it are shuffled. As the filter saturates, this degrades to a shuffle join.
    """
    if keys_df.count() <= BROADCAST_KEYS:
        return rows.join(broadcast(keys_df), key, how)
    wrapped_df = rows.select(col(key).alias("key"), struct("*").alias("row"))
    flagged_df = flag_key_might_exist(
        wrapped_df, keys_df.select(col(key).alias("key")), ["key"], "maybe"
    )
    joined_df = flagged_df.filter("maybe").select("row.*").join(keys_df, key, how)
    if how == "anti":
        return joined_df.unionByName(flagged_df.filter("NOT maybe").select("row.*"))
    return joined_df


def salted_join(
    rows: DataFrame, groups_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Join each row to its group's single row, salting each group in proportion to its ``size``.

    ``groups_df`` should be materialized, as it is read three times. Only groups larger than the
    average partition are salted. There are fewer of those than partitions, so their keys can be
    broadcast. The result has an extra ``salt`` column, which is equal for rows of a group that
    have the same ``spread_by`` value.
    """
    total = groups_df.agg(F.sum("size")).first()[0] or 0
    rows_per_partition = max(total / get_shuffle_partitions(rows.sparkSession), 1.0)
    num_salts = ceil(col("size") / rows_per_partition)
    hot_keys_df = groups_df.filter(num_salts > 1).select(key, num_salts.alias("salts"))
    salt = pmod(xxhash64(spread_by), coalesce("salts", lit(1)))
    salted_df = (
        rows.join(broadcast(hot_keys_df), key, "left")
        .withColumn("salt", salt)
        .drop("salts")
    )
    replicated_df = groups_df.withColumn(
        "salt", explode(sequence(lit(0).cast("long"), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "salt"])


def get_filesystem(directory: str) -> fs.FileSystem:
    """Return a task-side filesystem rooted at ``directory``, a path from ``files.qualify_path``."""
    filesystem, path = files.resolve_path_in_task(directory)
    return fs.SubTreeFileSystem(path, filesystem)
