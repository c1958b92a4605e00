"""Reconciliation of shipments against orders: coverage, quantities, dates and status."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnull, lit, when

from supplyloom.functions.amounts import null_to_zero, total, units
from supplyloom.operators.audits import AuditResult, run_audit, summarize_checks
from supplyloom.operators.joins import (
    lookup_join,
    flag_key_exists,
    merge_totals_by_key,
    stack,
)
from supplyloom.operators.orders import deduplicate_headers, join_headers
from supplyloom.operators.shipping import delivery_status
from supplyloom.runtime import measured

ORDER_LINE_KEY = ["order_id", "line_number"]
PRODUCT_LINE_KEY = [*ORDER_LINE_KEY, "product_id"]
SHIPMENT_LINE_KEY = ["shipment_id", *ORDER_LINE_KEY]
CHECKS = ("coverage", "line_quantity", "product_quantity", "ship_after_order")


def union_orders_and_shipments(
    items: DataFrame, shipments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union order and shipment rows into one schema for aggregation. Supports streaming inputs."""
    return stack(
        [
            items.selectExpr(*keys, "quantity AS ordered", "1L AS order_rows"),
            shipments.selectExpr(*keys, "quantity AS shipped", "1L AS shipment_rows"),
        ]
    )


def compare_quantities(
    items: DataFrame, shipments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum ``ordered`` and ``shipped`` units for each key in the order lines. Matching is null-safe."""
    totals = merge_totals_by_key(
        keys, union_orders_and_shipments(items, shipments, keys)
    )
    return totals.filter(col("order_rows") > 0).select(
        *keys, units("ordered").alias("ordered"), units("shipped").alias("shipped")
    )


def compare_product_quantities(
    items: DataFrame, headers: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Compare quantities by order and product, ignoring line numbers, for orders with a header."""
    return join_headers(
        compare_quantities(items, shipments, ["order_id", "product_id"]), headers
    )


def find_quantity_mismatches(quantities: DataFrame) -> DataFrame:
    """Return rows where shipped and ordered differ; under-delivery has a negative ``difference``."""
    difference = units(col("shipped") - col("ordered"))
    return quantities.withColumn("difference", difference).filter(difference != 0)


def progress() -> Column:
    """Derive a line's fulfilment status from aggregated ``union_orders_and_shipments`` output."""
    ordered = col("ordered")
    shipped = col("shipped")
    return (
        when(col("order_rows") == 0, "not_ordered")
        .when(shipped == ordered, "complete")
        .when(shipped > ordered, "over")
        .when(col("shipment_rows") == 0, "open")
        .otherwise("partial")
    )


def order_book(headers: DataFrame, items: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return each order header with its order line and shipment totals.

    Every step groups or joins on ``order_id``, so tables bucketed by it are never shuffled.
    """
    order_totals = items.groupBy("order_id").agg(
        count_distinct("line_number").alias("lines"),
        F.sum("quantity").alias("ordered"),
        F.min("promised_delivery_date").alias("first_promise"),
    )
    shipment_totals = shipments.groupBy("order_id").agg(
        count_distinct("shipment_id").alias("shipments"),
        F.sum("quantity").alias("shipped"),
        F.max("actual_ship_timestamp").alias("last_departure"),
    )
    orders = deduplicate_headers(
        headers, "order_timestamp", "location_id", "customer_id"
    )
    return (
        orders.join(order_totals, "order_id", "left")
        .join(shipment_totals, "order_id", "left")
        .select(
            *orders.columns,
            *(null_to_zero(name).alias(name) for name in ("lines", "shipments")),
            *(units(null_to_zero(name)).alias(name) for name in ("ordered", "shipped")),
            "first_promise",
            "last_departure",
        )
    )


def coverage(headers: DataFrame, shipments: DataFrame, *columns: str) -> DataFrame:
    """Return each order with the given header columns and a ``has_shipment`` flag."""
    shipped_orders = (
        shipments.select("order_id").distinct().withColumn("has_shipment", lit(True))
    )
    orders = deduplicate_headers(headers, *columns).join(
        shipped_orders, "order_id", "left"
    )
    return orders.fillna(False, "has_shipment")


def check_shipment_times(headers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Flag shipments that predate their order as ``too_early``, dropping pairs missing a timestamp."""
    order_shipments = shipments.groupBy("order_id", "shipment_id").agg(
        F.min("shipment_timestamp").alias("shipment_timestamp")
    )
    timestamps_df = join_headers(order_shipments, headers, "order_timestamp")
    too_early = col("shipment_timestamp") < col("order_timestamp")
    return timestamps_df.withColumn("too_early", too_early).filter(
        too_early.isNotNull()
    )


def reconcile(
    items: DataFrame, headers: DataFrame, shipments: DataFrame
) -> tuple[AuditResult, DataFrame]:
    """Return the results of all four checks, with an 'overall' row, and one row of input counts.

    Each table is read once. A single aggregation computes totals per order line and per
    order-shipment pair, and every check reuses it. Violations include their keys and the compared
    values.
    """
    orders = measured(deduplicate_headers(headers, "order_timestamp"))
    totals = _aggregate_lines_and_shipments(items, orders, shipments)
    totals = measured(totals.withColumn("is_line", isnull("shipment_id")), "is_line")
    lines = totals.filter("is_line")
    order_shipments = totals.filter("NOT is_line")
    is_ordered = col("order_rows") > 0
    quantity_columns = [units(name).alias(name) for name in ("ordered", "shipped")]
    product_totals = merge_totals_by_key(
        ["order_id", "product_id"], lines.filter("has_header")
    )
    timestamps_df = order_shipments.select(
        "order_id", "shipment_id", "shipment_timestamp", "order_timestamp"
    )
    coverage_df = flag_key_exists(
        orders.select("order_id"), order_shipments, ["order_id"], "has_shipment"
    )
    is_mismatch = col("ordered") != col("shipped")
    check_specs = (
        (coverage_df, ~col("has_shipment")),
        (
            lines.filter(is_ordered).select(*PRODUCT_LINE_KEY, *quantity_columns),
            is_mismatch,
        ),
        (
            product_totals.filter(is_ordered).select(
                "order_id", "product_id", *quantity_columns
            ),
            is_mismatch,
        ),
        (timestamps_df.dropna(), expr("shipment_timestamp < order_timestamp")),
    )
    checks_df = stack(
        df.withColumns({"check_name": lit(name), "fails": failure_condition})
        for name, (df, failure_condition) in zip(CHECKS, check_specs)
    ).drop("has_shipment")
    summary, violations = run_audit(checks_df, col("fails"), by=["check_name"])
    input_counts = merge_totals_by_key(
        [],
        orders.selectExpr("1L AS orders"),
        lines.selectExpr(
            "order_rows AS order_lines", "shipment_rows AS shipment_lines"
        ),
        order_shipments.select("shipment_id").distinct().selectExpr("1L AS shipments"),
    ).select("orders", "order_lines", "shipments", "shipment_lines")
    return (
        AuditResult(summarize_checks(summary, CHECKS), violations.drop("fails")),
        input_counts,
    )


def _aggregate_lines_and_shipments(
    items: DataFrame, orders: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Aggregate to one row per order line (null ``shipment_id``) and one per order-shipment pair."""
    expanded_shipments = shipments.selectExpr(
        "order_id",
        """stack(2,
            line_number, product_id, quantity, 1L, NULL, NULL,
            NULL, NULL, NULL, NULL, shipment_id, shipment_timestamp
        ) AS (line_number, product_id, shipped, shipment_rows, shipment_id, shipment_timestamp)""",
    )
    order_lines = items.selectExpr(
        *PRODUCT_LINE_KEY, "quantity AS ordered", "1L AS order_rows"
    )
    sums = [
        total(name).alias(name)
        for name in ("ordered", "shipped", "order_rows", "shipment_rows")
    ]
    totals = stack([order_lines, expanded_shipments]).groupBy(
        *PRODUCT_LINE_KEY, "shipment_id"
    )
    totals = totals.agg(*sums, F.min("shipment_timestamp").alias("shipment_timestamp"))
    return totals.join(orders.withColumn("has_header", lit(True)), "order_id", "left")


def compute_open_quantities(items: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return each order line's earliest promised date and ``open_quantity`` (ordered minus shipped)."""
    order_lines = items.selectExpr(
        *PRODUCT_LINE_KEY, "quantity", "promised_delivery_date", "1 AS listed"
    )
    lines = stack(
        [order_lines, shipments.selectExpr(*PRODUCT_LINE_KEY, "-quantity AS quantity")]
    )
    lines = lines.groupBy(*PRODUCT_LINE_KEY).agg(
        F.min("promised_delivery_date").alias("promised_delivery_date"),
        units(total("quantity")).alias("open_quantity"),
        count("listed").alias("order_rows"),
    )
    return lines.filter("order_rows > 0").drop("order_rows")


def find_split_orders(items: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return orders with more than one shipment, with their first and last ship timestamps."""
    line_counts = items.groupBy("order_id").agg(count("*").alias("order_lines"))
    shipment_stats = shipments.groupBy("order_id").agg(
        count_distinct("shipment_id").alias("shipments"),
        F.min("actual_ship_timestamp").alias("first_shipped"),
        F.max("actual_ship_timestamp").alias("last_shipped"),
    )
    return line_counts.join(shipment_stats.filter(col("shipments") > 1), "order_id")


def add_promised_date(
    shipments: DataFrame, items: DataFrame, *columns: str
) -> DataFrame:
    """Return distinct shipment lines with ``columns`` and the earliest promised date as ``promise``."""
    promised_dates = items.groupBy(*ORDER_LINE_KEY).agg(
        F.min("promised_delivery_date").alias("promise")
    )
    return lookup_join(
        shipments.select(*SHIPMENT_LINE_KEY, *columns).distinct(),
        promised_dates,
        ORDER_LINE_KEY,
    )


def audit_statuses(items: DataFrame, shipments: DataFrame) -> AuditResult:
    """Validate each shipment line's stored status against its arrival and earliest promised date."""
    lines = add_promised_date(
        shipments, items, "actual_arrival_timestamp", "delivery_status"
    )
    arrival = col("actual_arrival_timestamp")
    promised_date = col("promise")
    expected_status = when(
        arrival.isNull() | promised_date.isNotNull(),
        delivery_status(arrival, promised_date),
    )
    stored_status = col("delivery_status").alias("stored_status")
    statuses = lines.select(
        *SHIPMENT_LINE_KEY, stored_status, expected_status.alias("expected_status")
    )
    return run_audit(statuses, expr("coalesce(stored_status, '') != expected_status"))
