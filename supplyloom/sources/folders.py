"""Write reports and exports as plain Parquet or CSV at exactly the requested path.

Spark's overwrite mode deletes the old output before the new one is complete. Here a rerun stages
its output in a sibling ``_drafts`` folder and then swaps it in. Nothing is deleted: the previous
output is archived under ``_replaced``.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from supplyloom.sources import files

logger = logging.getLogger(__name__)

# RFC 4180 with a header line; spaces, quotes, backslashes and line breaks survive a round trip.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an unused path to write to; its contents are at ``path`` once the block succeeds."""
    if files.exists(spark, path):
        yield (draft := _unique_sibling_path(path, "_drafts"))
        _replace_folder(spark, draft, path)
    else:
        yield path
    logger.info("stored %s", path)


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a Parquet folder with ``rows`` and read them back."""
    spark = rows.sparkSession
    with replacing(spark, path) as target:
        if partition_by:
            rows.hint("rebalance", partition_by).write.parquet(
                target, partitionBy=partition_by
            )
        # An empty partitioned write produces no files, so readers could not infer the schema.
        if not (partition_by and has_parquet_data(spark, target)):
            rows.write.parquet(target, mode="append")
    stored_df = spark.read.schema(rows.schema).parquet(files.escape_glob(path))
    return stored_df.to(rows.schema.toNullable()) if partition_by else stored_df


def write_csv(
    rows: DataFrame, path: str, byte_order_mark: bool = False, one_file: bool = False
) -> DataFrame:
    """Overwrite a folder with ``rows`` as UTF-8 CSV files with headers, and read them back.

    Nulls and empty strings are both written as empty fields. Without ``byte_order_mark``,
    spreadsheet programs garble Japanese text. With ``one_file``, ``path`` is the file itself and a
    single task writes all rows, so use it only for data small enough for a single reader.
    """
    spark = rows.sparkSession
    output_df = with_byte_order_mark(rows) if byte_order_mark else rows
    writer = (output_df.repartition(1) if one_file else output_df).write
    writer = writer.options(**CSV_OPTIONS, emptyValue="")
    if one_file:
        writer.csv(draft := _unique_sibling_path(path, "_drafts"))
        [part_file] = (
            name for name in files.list_names(spark, draft) if name.endswith(".csv")
        )
        _replace_folder(spark, f"{draft}/{part_file}", path)
    else:
        with replacing(spark, path) as target:
            writer.csv(target)
    return (
        spark.read.schema(rows.schema)
        .options(**CSV_OPTIONS)
        .csv(files.escape_glob(path))
    )


def with_byte_order_mark(rows: DataFrame) -> DataFrame:
    """Prefix the first column name with a BOM, so every CSV file with a header starts with one."""
    first_column, *other_columns = rows.columns
    return rows.toDF("\N{ZERO WIDTH NO-BREAK SPACE}" + first_column, *other_columns)


def has_parquet_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` directly contains Parquet files or partition directories."""
    return files.glob_exists(spark, f"{files.escape_glob(path)}/{{*.parquet,*=*}}")


def _unique_sibling_path(path: str, folder: str) -> str:
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}{folder}/{name}-{uuid.uuid4().hex[:12]}"


def _replace_folder(spark: SparkSession, draft: str, path: str) -> None:
    if files.exists(spark, path):
        files.move(spark, path, _unique_sibling_path(path, "_replaced"))
    files.move(spark, draft, path)
