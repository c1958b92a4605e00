"""Pair each document with the next one by id, without a single-partition global sort."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lead,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from supplyloom.functions.columns import quoted
from supplyloom.llm import cluster

_MIN_ID = -(1 << 63)


def with_next_row_values(
    docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id"
) -> DataFrame:
    """Add ``next_<column>`` columns with the values of the next row in descending id order.

    The order wraps around: the smallest id is followed by the largest, and a single row by itself.
    Null ids sort last, and ties are broken by a hash of the values. All rows and columns are passed
    through, except that the new columns overwrite existing columns of the same name.

    The ids alone are split into one range per shuffle partition, and only the upper bounds are
    collected to the driver. Rows are then shuffled once, with the largest-id row of each range
    replicated to the next higher range so that ``lead`` works across partition boundaries.
    """
    num_partitions = cluster.get_shuffle_partitions(docs.sparkSession)
    key = coalesce(cluster.id_as_long(id_col), lit(_MIN_ID)).alias("key")
    key_ranges = (
        docs.select(key)
        .repartitionByRange(num_partitions, "key")
        .groupBy(spark_partition_id())
    )
    upper_bounds = np.array(
        sorted(bound for _, bound in key_ranges.agg(F.max("key")).collect()), np.int64
    )

    def assign_partitions(keys: pa.Array) -> pa.Array:
        primary = np.searchsorted(upper_bounds, keys.to_numpy()).astype(np.int32)
        replica = pa.array(
            (primary + 1) % len(upper_bounds),
            mask=upper_bounds[primary] != keys.to_numpy(),
        )
        return pa.StructArray.from_arrays([primary, replica], ["home", "visited"])

    values = struct(*map(quoted, columns)).alias("values")
    other_cols = [name for name in docs.columns if name not in columns]
    df = docs.select(key, values, struct(*map(quoted, other_cols)).alias("others"))
    df = df.withColumn(
        "places", cluster.batch_udf(assign_partitions, "home int, visited int")("key")
    )
    explode_expr = "posexplode(array(places.home, places.visited)) AS (guest, at)"
    replicated = df.selectExpr("key", "values", "others", explode_expr).filter(
        "at IS NOT NULL"
    )
    window = Window.partitionBy("at").orderBy("guest", desc("key"), xxhash64("values"))
    paired = replicated.repartitionById(num_partitions, "at").withColumn(
        "next", lead("values").over(window)
    )
    next_cols = {f"next_{name}": col("next")[name] for name in columns}
    input_cols = {
        name: col("others" if name in other_cols else "values")[name]
        for name in docs.columns
    }
    return paired.filter("guest = 0").select(
        *(v.alias(k) for k, v in (input_cols | next_cols).items())
    )
