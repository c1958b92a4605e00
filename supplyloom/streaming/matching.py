"""Watermarked stream-stream left outer join of document lines with their headers.

Both sides are buffered in Spark's state store and evicted on timeout, so state size depends on the
input rate rather than total history. Watermarks use the micro-batch timestamp, which is stable
across replays. Business dates are unsuitable: they may be null, years old or mistyped, and Spark
silently drops rows behind the watermark. Processing time is monotonic, so no row is ever late.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from supplyloom.sources import files

# Number of salt buckets per document's lines; the header is replicated to every bucket.
SALT_BUCKETS = 8


def join_headers_with_timeout(
    lines_df: DataFrame,
    headers_df: DataFrame,
    join_key: str,
    timeout: timedelta,
    num_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Emit each line exactly once, with its header's non-key columns and a ``has_header`` flag.

    A line is emitted as soon as both it and its header have arrived within ``timeout`` of each
    other. Otherwise it is emitted unmatched once both streams have advanced past it by twice the
    timeout, so nothing expires while either stream is stalled. Duplicate headers do not reset the
    timeout while a line could still match both copies. Null keys never match. ``num_buckets`` must
    not change across restarts.
    """
    if timeout <= timedelta(0) or num_buckets < 1:
        raise ValueError("patience and spread must be positive")
    interval = f"{timeout.total_seconds():f} seconds"
    salt = pmod(xxhash64(struct("*")), lit(num_buckets)).cast("int")
    left_df = lines_df.select(
        col(join_key).alias("id"), salt.alias("slot"), struct("*").alias("line")
    )
    left_df = left_df.withColumn("line_at", current_timestamp()).withWatermark(
        "line_at", interval
    )

    right_df = headers_df.select(
        col(join_key).alias("header_id"), struct("*").alias("header")
    )
    right_df = right_df.dropna(subset="header_id").withColumn(
        "header_at", current_timestamp()
    )
    right_df = right_df.withWatermark(
        "header_at", interval
    ).dropDuplicatesWithinWatermark(["header_id"])
    right_df = right_df.withColumn(
        "header_slot", explode(sequence(lit(0), lit(num_buckets - 1)))
    )

    join_condition = f"""id = header_id AND slot = header_slot
        AND header_at >= line_at - INTERVAL {interval} AND header_at <= line_at + INTERVAL {interval}"""
    header_columns = [
        col("header")[name].alias(name)
        for name in headers_df.columns
        if name != join_key
    ]
    has_header = col("header_id").isNotNull().alias("has_header")
    return left_df.join(right_df, expr(join_condition), "left_outer").select(
        "line.*", *header_columns, has_header
    )


def read_pending_lines(spark: SparkSession, checkpoint_path: str) -> DataFrame | None:
    """Read unmatched lines from the state store, or return None if no batch has committed yet."""
    if not files.glob_exists(
        spark, f"{files.escape_glob(checkpoint_path)}/commits/[0-9]*"
    ):
        return None
    reader = spark.read.format("statestore").option(
        "storeName", "left-keyWithIndexToValue"
    )
    return (
        reader.load(checkpoint_path).filter("NOT value.matched").select("value.line.*")
    )
