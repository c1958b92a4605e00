"""Row numbers, ranks and running totals without sorting a whole group in one task.

Rows are range-partitioned and the partitions are sorted in parallel. A cumulative sum over just
the partition sizes then gives each partition its starting offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from supplyloom.functions.columns import ColumnOrName
from supplyloom.runtime import checkpoint, measured

# Groups up to this size can use a plain window, as they are a small part of what one task sorts.
MOST_ROWS_PER_WINDOW = 100_000

_SLICE_KEY = ["_group", "_slice"]
_WORKING_COLUMNS = [*_SLICE_KEY, "_position", "_first_position", "_before"]


def get_first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group in the given order.

    Spark plans this as a window group limit on both sides of the shuffle, so each input partition
    emits one row per key and a hot key cannot overload a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def add_row_id(rows: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a unique ID to distinguish duplicate rows, checkpointed to stay stable across retries."""
    return checkpoint(rows.withColumn(name, monotonically_increasing_id()))


def add_row_number(
    rows: DataFrame,
    name: str,
    order: Sequence[ColumnOrName],
    within: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Add a gapless row number starting at 1, globally or per ``within`` group.

    Tied rows go to the same partition, so end ``order`` with a unique column if ties are common.
    """
    row_number = col("_before") + col("_position") - col("_first_position") + 1
    return (
        _range_partition_with_offsets(rows, order, within, lit(1))
        .withColumn(name, row_number)
        .drop(*_WORKING_COLUMNS)
    )


def add_row_number_by_group(
    rows: DataFrame,
    name: str,
    order: Sequence[ColumnOrName],
    within: Sequence[str],
    group_sizes: DataFrame,
) -> DataFrame:
    """Like ``add_row_number`` for high-cardinality groups, given each ``row_count`` in ``group_sizes``.

    With many groups, the offsets are too large to broadcast and joining them would reshuffle all
    rows. Small groups use a window instead, in a single shuffle; only large groups are
    range-partitioned.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(*within).orderBy(*order)).cast("bigint")
    )
    group_key = struct(*within)
    large_keys_df = group_sizes.filter(col("row_count") > MOST_ROWS_PER_WINDOW).select(
        group_key.alias("_large")
    )
    if large_keys_df.isEmpty():
        return rows.withColumn(name, row_number)
    large_keys_df = measured(large_keys_df)
    join_condition = group_key == col("_large")
    small_groups_df = rows.join(large_keys_df, join_condition, "left_anti").withColumn(
        name, row_number
    )
    large_groups_df = add_row_number(
        rows.join(large_keys_df, join_condition, "left_semi"), name, order, within
    )
    return small_groups_df.unionByName(large_groups_df)


def add_rank(
    rows: DataFrame,
    name: str,
    order: Sequence[ColumnOrName],
    within: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Add a rank with SQL ``RANK`` semantics: ties share a rank and leave a gap after it."""
    rank = col("_before") + F.rank().over(
        Window.partitionBy(*_SLICE_KEY).orderBy(*order)
    )
    return (
        _range_partition_with_offsets(rows, order, within, lit(1))
        .withColumn(name, rank)
        .drop(*_WORKING_COLUMNS)
    )


def add_running_total(
    rows: DataFrame,
    name: str,
    value_col: str,
    order: Sequence[ColumnOrName],
    within: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Add the cumulative sum of the non-null column ``value_col``, including the current row."""
    running_window = Window.partitionBy(*_SLICE_KEY).orderBy("_position")
    running_total = col("_before") + F.sum(value_col).over(running_window)
    partitioned_df = _range_partition_with_offsets(rows, order, within, col(value_col))
    return partitioned_df.withColumn(name, running_total).drop(*_WORKING_COLUMNS)


def get_top_n(
    rows: DataFrame, count: int, order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Return the top ``count`` rows, numbered from 1. Each task emits only its local top rows."""
    top_df = rows.orderBy(*order).limit(count)
    return top_df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def _range_partition_with_offsets(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    within: Sequence[ColumnOrName],
    weight: Column,
) -> DataFrame:
    """Range-partition and sort rows, adding their group's total ``weight`` in earlier partitions.

    Range boundaries are sampled, so the checkpoint ensures that both sides of the offset join see
    the same partitions.
    """
    sorted_df = rows.repartitionByRange(*within, *order).sortWithinPartitions(
        *within, *order
    )
    partitioned_df = checkpoint(
        sorted_df.withColumns(
            {
                "_group": struct(*within) if within else lit(0),
                "_slice": spark_partition_id(),
                "_position": monotonically_increasing_id(),
            }
        )
    )
    partition_sizes_df = partitioned_df.groupBy(*_SLICE_KEY).agg(
        F.sum(weight).alias("_size"), F.min("_position").alias("_first_position")
    )
    cumulative_size = F.sum("_size").over(
        Window.partitionBy("_group").orderBy("_slice")
    )
    offsets_df = partition_sizes_df.withColumn(
        "_before", cumulative_size - col("_size")
    ).drop("_size")
    return partitioned_df.join(measured(offsets_df), _SLICE_KEY)
