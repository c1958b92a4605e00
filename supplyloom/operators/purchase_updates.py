"""Incremental appends and upserts of purchase lines, with reports of what changed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from supplyloom.functions.amounts import money, total, units
from supplyloom.functions.dates import year_month
from supplyloom.functions.ids import id_block
from supplyloom.operators.joins import (
    lookup_join,
    flag_key_exists,
    merge_totals_by_key,
    stack,
)
from supplyloom.operators.purchase_orders import LINE_KEY

ORDER_BLOCK_COLUMN = "order_block"


def with_block(lines: DataFrame) -> DataFrame:
    """Add the partition column, derived from the order ID so date corrections do not change it."""
    return lines.withColumn(ORDER_BLOCK_COLUMN, id_block("purchase_order_id"))


def filter_new_order_lines(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the batch lines, including duplicates, whose purchase order is not yet stored."""
    existing_order_ids = stored.select("purchase_order_id").distinct()
    return lookup_join(batch, existing_order_ids, ["purchase_order_id"], "left_anti")


def build_append_report(
    before: DataFrame, batch: DataFrame, after: DataFrame
) -> DataFrame:
    """Report row counts (before, added, skipped, after) and the final amount per material type."""
    counts = merge_totals_by_key(
        ["material_type"],
        before.selectExpr("material_type", "1 AS rows_before"),
        batch.selectExpr("material_type", "1 AS rows_sent"),
        after.selectExpr("material_type", "1 AS rows_after", "line_total_incl_tax"),
    )
    rows_added = col("rows_after") - col("rows_before")
    return counts.select(
        "material_type",
        "rows_before",
        rows_added.alias("rows_added"),
        (col("rows_sent") - rows_added).alias("rows_skipped"),
        "rows_after",
        money("line_total_incl_tax").alias("amount_after"),
    )


def upsert(
    stored: DataFrame, delivered: DataFrame, delivered_keys: DataFrame
) -> DataFrame:
    """Deduplicate the ``delivered`` lines and upsert them into ``stored`` by line key."""
    unchanged = stored.join(delivered_keys.select(*LINE_KEY), LINE_KEY, "left_anti")
    return stack([unchanged, delivered.distinct()])


def build_merge_report(
    before: DataFrame, delivered_keys: DataFrame, after: DataFrame
) -> DataFrame:
    """Report stored, received, inserted and updated lines per order month after an upsert."""
    month = year_month("order_date").alias("year_month")
    stored_totals = after.groupBy(month).agg(
        count("*").alias("line_count"),
        count("received_date").alias("received_lines"),
        units(total("received_quantity")).alias("received_quantity"),
    )
    replaced_lines = before.join(
        delivered_keys.select(*LINE_KEY), LINE_KEY, "left_semi"
    )
    change_flags = flag_key_exists(
        delivered_keys, replaced_lines, LINE_KEY, "known"
    ).select(month, expr("int(NOT known) AS inserted"), expr("int(known) AS updated"))
    return merge_totals_by_key(["year_month"], stored_totals, change_flags).select(
        "year_month",
        "line_count",
        "inserted",
        "updated",
        "received_lines",
        "received_quantity",
    )
