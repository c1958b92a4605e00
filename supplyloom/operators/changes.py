"""Detect the months affected by a new extract, using digests instead of a copy of the previous one.

Each input is aggregated into cells: groups of rows with an order-independent digest. A fact cell
belongs to a month and records the master data it depends on: a ``topic`` such as the selling
price, a ``subject`` such as a product, and a date range. A master cell has no month and records
the topic and subject it defines. A month is affected if one of its fact cells has changed, or if it
depends on a master cell that has changed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, trunc

from supplyloom.functions.columns import quoted
from supplyloom.functions.dates import valid_month_or_null, year_month
from supplyloom.functions.products import map_codes
from supplyloom.operators import inventory, orders
from supplyloom.operators.joins import lookup_join, stack
from supplyloom.operators.pricing import LIST_PRICE, SELLING_PRICE

# The master table that defines each topic.
MASTER_TABLE_BY_TOPIC = {
    SELLING_PRICE: "price_condition",
    LIST_PRICE: "price_condition",
    "product": "item_master",
    "supplier": "partner_master",
}


def hash_columns(columns: Sequence[str]) -> Column:
    """Hash the columns along with a null flag for each, because Spark's hash skips nulls."""
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, columns))
    return expr(f"CAST(xxhash64({hash_args}) AS decimal(28,0))")


def digest(columns: Sequence[str]) -> Column:
    """Aggregate the columns into a checksum that changes on any insert, update or delete.

    Hashes are summed because XOR would let two duplicate rows cancel out.
    """
    return F.sum(hash_columns(columns))


def order_line_cells(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute digests of order lines with headers by order month, product and pricing month."""
    lines = _join_line_hashes_to_headers(items, headers, ["product_id", "pricing_date"])
    dependencies = {SELLING_PRICE: "product_id", "product": "product_id"}
    return _build_fact_cells(
        lines, year_month("order_timestamp"), dependencies, "pricing_date"
    )


def shipment_cells(shipments: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute digests of shipped quantities and timestamps by order month."""
    tracked_columns = [
        "order_id",
        "line_number",
        "product_id",
        "quantity",
        "actual_ship_timestamp",
    ]
    lines = _join_line_hashes_to_headers(
        shipments.select(*tracked_columns), headers, []
    )
    return _build_fact_cells(
        lines.drop("customer_id", "location_id"), year_month("order_timestamp"), {}
    )


def purchase_cells(po_items: DataFrame) -> DataFrame:
    """What was bought, charged and received, by order month, product and supplier."""
    purchases = po_items.select(
        *(
            "purchase_order_id",
            "order_date",
            "supplier_id",
            "product_id",
            "material_id",
        ),
        *("material_name", "material_type", "line_total_incl_tax"),
        *("expected_delivery_date", "received_date"),
    )
    dependencies = {"product": "product_id", "supplier": "supplier_id"}
    return _build_fact_cells(purchases, year_month("order_date"), dependencies)


def stock_cells(records: DataFrame) -> DataFrame:
    """Compute digests of month-end inventory by month, product and snapshot month."""
    dependencies = {LIST_PRICE: "product_id", "product": "product_id"}
    snapshots = inventory.get_month_end_records(records)
    return _build_fact_cells(
        snapshots, col("year_month"), dependencies, "snapshot_date"
    )


def pay_cells(payroll: DataFrame) -> DataFrame:
    """Compute digests of gross pay by payment period."""
    gross_pay = payroll.select(
        "payment_period", "base_salary", "overtime_pay", "allowances"
    )
    return _build_fact_cells(gross_pay, col("payment_period"), {})


def transport_cells(costs: DataFrame) -> DataFrame:
    """Compute digests of transport costs by billing month."""
    billed_costs = costs.select("billing_date", "cost_type", "cost_amount")
    return _build_fact_cells(billed_costs, year_month("billing_date"), {})


def price_cells(prices: DataFrame) -> DataFrame:
    """Compute separate digests of selling and list prices by product and validity period."""
    stack_args = ", ".join(
        f"'{price}', {price}" for price in (SELLING_PRICE, LIST_PRICE)
    )
    period_exprs = "valid_from AS first_day", "valid_to AS last_day"
    price_exprs = (
        f"stack(2, {stack_args}) AS (topic, price)",
        "price_condition_id",
        "customer_id",
    )
    return (
        prices.selectExpr("product_id AS subject", *period_exprs, *price_exprs)
        .groupBy("topic", "subject", "first_day", "last_day")
        .agg(digest(["price", *price_exprs[1:]]).alias("digest"))
    )


def product_cells(products: DataFrame) -> DataFrame:
    """Compute a digest per product over all columns, as any of them may define a vehicle class."""
    return _build_master_cells(products, "product", "product_id")


def supplier_cells(partners: DataFrame) -> DataFrame:
    """Compute a digest of each partner's name."""
    return _build_master_cells(
        partners.select("partner_id", "partner_name"), "supplier", "partner_id"
    )


def find_affected_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two sets of cells and return each affected ``source`` and ``month`` with its ``cause``.

    The cause is the source itself or a master table. A null month represents all rows whose month
    is unknown or malformed.
    """
    combined = stack(
        [before.withColumn("side", lit(-1)), after.withColumn("side", lit(1))]
    )
    changed = (
        combined.groupBy(*after.columns)
        .agg(F.sum("side").alias("side"))
        .filter("side != 0")
    )
    is_master = col("source").isin(*MASTER_TABLE_BY_TOPIC.values())
    fact_changes = changed.filter(~is_master).selectExpr(
        "source", "month", "source AS cause"
    )
    master_changes = changed.filter(is_master).selectExpr(
        "topic", "subject", "first_day AS valid_from", "last_day AS valid_to"
    )
    overlaps = expr("(valid_from > last_day OR valid_to < first_day) IS NOT TRUE")
    dependents = lookup_join(
        after.filter(~is_master),
        master_changes,
        ["topic", "subject"],
        "left_semi",
        overlaps,
    )
    cause = map_codes("topic", MASTER_TABLE_BY_TOPIC).alias("cause")
    return stack([fact_changes, dependents.select("source", "month", cause)]).distinct()


def _join_line_hashes_to_headers(
    lines: DataFrame, headers: DataFrame, extra_keys: Sequence[str]
) -> DataFrame:
    """Join lines to their headers, hashing them first so little more than the keys is shuffled."""
    line_hashes = lines.groupBy("order_id", *extra_keys).agg(
        digest(lines.columns).alias("lines")
    )
    return orders.left_join_headers(line_hashes, headers, *headers.columns[1:])


def _build_fact_cells(
    df: DataFrame,
    month: Column,
    dependencies: Mapping[str, str],
    date_column: str | None = None,
) -> DataFrame:
    """``dependencies`` maps topics to subject columns; ``date_column`` holds the lookup date."""
    lookup_date = col(date_column) if date_column else lit(None).cast("date")
    stack_args = [f"'{topic}', {column}" for topic, column in dependencies.items()] or [
        "'', ''"
    ]
    unpivot_expr = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (topic, subject)"
    )
    month_columns = valid_month_or_null(month).alias("month"), trunc(
        lookup_date, "month"
    ).alias("used_in")
    date_range = F.min(lookup_date).alias("first_day"), F.max(lookup_date).alias(
        "last_day"
    )
    cells = df.select("*", *month_columns).selectExpr("*", unpivot_expr)
    cells = cells.groupBy("month", "topic", "subject", "used_in")
    return cells.agg(*date_range, digest(df.columns).alias("digest")).drop("used_in")


def _build_master_cells(df: DataFrame, topic: str, key: str) -> DataFrame:
    cell_key = lit(topic).alias("topic"), col(key).alias("subject")
    return df.groupBy(*cell_key).agg(digest(df.columns).alias("digest"))
