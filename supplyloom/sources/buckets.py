"""Co-bucketed storage for header and line tables, so they can be joined without a shuffle.

All tables of a document type are bucketed by document ID into the same number of buckets, with one
sorted file per bucket. A single task reads a whole bucket, so a document that exceeds the target
bucket size is stored in the unbucketed ``oversize`` directory of every table instead::

    order_item/buckets/part-..._00007.c000.snappy.parquet
    order_item/oversize/part-....parquet
    order_item/_buckets.json     bucket key, bucket count and schema

Other tools can load all rows by reading the directory recursively.
"""

import json
import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from supplyloom.operators.joins import BUCKETED, stack
from supplyloom.runtime import run_in_parallel, measured
from supplyloom.sources import files, folders

ROWS_PER_BUCKET = 4_000_000
# Spark allows at most 100,000 buckets by default.
MAX_BUCKETS = 1 << 16

_BUCKET_METADATA_FILE = "_buckets.json"


class Bucketed(NamedTuple):
    """A table's bucketed and oversize rows. Tables with the same ``run`` share oversize keys."""

    buckets: DataFrame
    oversize: DataFrame | None
    run: str

    def all_rows(self) -> DataFrame:
        """Return the full table. If it has oversize documents, joins on it require a shuffle."""
        return (
            self.buckets
            if self.oversize is None
            else stack([self.oversize, self.buckets])
        )


def write_bucketed_tables(
    tables_by_path: Mapping[str, DataFrame],
    key: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> None:
    """Overwrite each path with its table, co-bucketing all tables by ``key``.

    The bucket count is a power of two sized for the largest table, and is at least the cluster's
    default parallelism, up to ``MAX_BUCKETS``.
    """
    spark = next(iter(tables_by_path.values())).sparkSession
    max_row_count = max(
        run_in_parallel(spark, lambda df: df.count(), tables_by_path.values())
    )
    min_buckets = max(
        math.ceil(max_row_count / rows_per_bucket),
        spark.sparkContext.defaultParallelism,
    )
    num_buckets = min(1 << (min_buckets - 1).bit_length(), MAX_BUCKETS)
    key_counts = (
        stack(df.select(key) for df in tables_by_path.values()).groupBy(key).count()
    )
    # There are at most num_buckets oversize documents per table, so their IDs can be broadcast.
    oversize_counts = key_counts.filter(
        col("count") > max(rows_per_bucket, max_row_count / num_buckets)
    )
    oversize_keys = broadcast(
        measured(oversize_counts.select(col(key).alias("_oversize")))
    )
    join_condition = col(key).eqNullSafe(col("_oversize"))
    shared_metadata = dict(
        key=key,
        count=num_buckets,
        oversize=not oversize_keys.isEmpty(),
        run=uuid.uuid4().hex,
    )

    def write_table(path: str) -> None:
        df = tables_by_path[path].withMetadata(key, {})
        with folders.replacing(spark, path) as target_dir, _temp_table_name(
            spark
        ) as table_name:
            if shared_metadata["oversize"]:
                df.join(oversize_keys, join_condition, "left_semi").write.parquet(
                    f"{target_dir}/oversize"
                )
                df = df.join(oversize_keys, join_condition, "left_anti")
            writer = (
                df.repartition(num_buckets, key)
                .write.bucketBy(num_buckets, key)
                .sortBy(key)
            )
            writer.saveAsTable(
                table_name,
                "parquet",
                path=files.qualify_path(spark, f"{target_dir}/buckets"),
            )
            metadata_json = json.dumps(
                shared_metadata | {"schema": df.schema.jsonValue()}
            )
            files.create(
                spark, f"{target_dir}/{_BUCKET_METADATA_FILE}", metadata_json.encode()
            )

    run_in_parallel(spark, write_table, tables_by_path)


def is_bucketed(spark: SparkSession, path: str) -> bool:
    """Return whether ``write_bucketed_tables`` has finished writing a table at ``path``."""
    return files.exists(spark, f"{path}/{_BUCKET_METADATA_FILE}")


def read(spark: SparkSession, path: str) -> Bucketed:
    """Read a bucketed table from any session, without requiring an existing catalog entry."""
    metadata = json.loads(files.read_bytes(spark, f"{path}/{_BUCKET_METADATA_FILE}"))
    key = metadata["key"]
    schema = StructType.fromJson(metadata["schema"]).toNullable()
    location = (
        files.qualify_path(spark, f"{path}/buckets")
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet LOCATION '{location}'
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {metadata["count"]} BUCKETS"""
        )
        bucketed_df = spark.table(table_name).withMetadata(key, {BUCKETED: True})
    if not metadata["oversize"]:
        return Bucketed(bucketed_df, None, metadata["run"])
    oversize_df = spark.read.schema(schema).parquet(
        files.escape_glob(f"{path}/oversize")
    )
    return Bucketed(bucketed_df, oversize_df, metadata["run"])


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. Dropping an external table keeps its files.
    """
    table_name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
