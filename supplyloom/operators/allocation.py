"""Allocate each location's available stock to its open order lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, greatest, least, lit, when

from supplyloom.functions.amounts import null_to_zero, units
from supplyloom.operators import fulfilment, inventory, ordering
from supplyloom.operators.fulfilment import PRODUCT_LINE_KEY
from supplyloom.operators.joins import lookup_join, merge_totals_by_key
from supplyloom.operators.orders import PRODUCT_LOCATION_KEY, left_join_headers


def get_available_stock(records: DataFrame) -> DataFrame:
    """Return ``stock`` per product and location whose latest update shows available inventory."""
    latest = inventory.latest_updates(inventory.get_valid_stock_updates(records))
    available = latest.filter(
        "inventory_status = 'available' AND inventory_quantity > 0"
    )
    return available.select(
        *PRODUCT_LOCATION_KEY, col("inventory_quantity").alias("stock")
    )


def classify_order_lines(
    items: DataFrame, headers: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Return each order line with its location and ``outcome``: 'open', or why it is skipped."""
    lines = left_join_headers(
        fulfilment.compute_open_quantities(items, shipments), headers, "location_id"
    )
    outcome = (
        when(~col("has_header"), "no_header")
        .when(col("location_id").isNull(), "no_location")
        .when(col("product_id").isNull(), "no_product")
        .when(col("open_quantity") <= 0, "nothing_open")
        .otherwise("open")
    )
    return lines.withColumn("outcome", outcome).drop("has_header")


def allocate_stock(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Allocate stock to open lines per product and location, earliest promised delivery first."""
    order_by = [asc_nulls_last("promised_delivery_date"), "order_id", "line_number"]
    open_lines = lines.filter(col("outcome") == "open")
    demand = ordering.add_running_total(
        open_lines,
        "wanted_so_far",
        "open_quantity",
        order_by,
        within=PRODUCT_LOCATION_KEY,
    )
    remaining_stock = null_to_zero("stock") - (
        col("wanted_so_far") - col("open_quantity")
    )
    allocated = units(greatest(least("open_quantity", remaining_stock), lit(0)))
    return lookup_join(demand, stock, PRODUCT_LOCATION_KEY).select(
        *PRODUCT_LINE_KEY,
        "location_id",
        "promised_delivery_date",
        "open_quantity",
        allocated.alias("allocated"),
        units(col("open_quantity") - allocated).alias("backordered"),
    )


def compute_stock_balances(allocations: DataFrame, stock: DataFrame) -> DataFrame:
    """Return the remaining stock and backordered units per product and location."""
    return merge_totals_by_key(PRODUCT_LOCATION_KEY, stock, allocations).select(
        *PRODUCT_LOCATION_KEY,
        units(col("stock") - col("allocated")).alias("stock_left"),
        units("backordered").alias("backordered"),
    )
