"""Jobs that reconcile shipments with orders, build and price shipments, and match invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, year

from supplyloom.functions.amounts import total
from supplyloom.operators import fulfilment, profiling, shipping
from supplyloom.operators.shipping import Tariff
from supplyloom.plans import quality_check
from supplyloom.runtime import checkpoint
from supplyloom.sources.bronze import ORDER_TABLES, Bronze
from supplyloom.sources.folders import write_csv
from supplyloom.sources.output import Output


@quality_check("NOT passed")
def order_shipment_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile shipments with orders on coverage, quantities and dates.

    Returns one pass/fail row per check plus an 'overall' row. The checks are that every order has a
    shipment, quantities match per line and per product, and no shipment predates its order. Also
    writes each violation to ``order_shipment_violations`` and the input row counts to
    ``order_shipment_record_counts``.
    """
    source_dfs = Bronze(spark, input_dir).tables(*ORDER_TABLES, "shipment_item")
    audit, record_counts = fulfilment.reconcile(*source_dfs)
    written = Output(spark, output_dir).write_all(
        order_shipment_validation=audit.summary,
        order_shipment_violations=audit.violations,
        order_shipment_record_counts=record_counts,
    )
    return written["order_shipment_validation"]


@quality_check()
def line_quantity_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find order lines that are under-shipped, over-shipped or unshipped.

    Returns one row per order, line and product; ``difference`` is shipped minus ordered quantity.
    Duplicate rows are summed on both sides. Shipments with no matching order line are excluded.
    """
    items, shipments = Bronze(spark, input_dir).tables("order_item", "shipment_item")
    quantities = fulfilment.compare_quantities(
        items, shipments, fulfilment.PRODUCT_LINE_KEY
    )
    return fulfilment.find_quantity_mismatches(quantities)


@quality_check()
def product_quantity_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find under-shipped or over-shipped products per order, aggregated across its lines.

    A line-level mismatch that does not appear here is only a posting error: the customer received
    the ordered quantity. Orders without a header are excluded.
    """
    source_dfs = Bronze(spark, input_dir).tables(*ORDER_TABLES, "shipment_item")
    return fulfilment.find_quantity_mismatches(
        fulfilment.compare_product_quantities(*source_dfs)
    )


@quality_check()
def orders_without_shipment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the backlog of orders that have no shipment.

    Each order appears once, with its timestamp, location and customer.
    """
    source_dfs = Bronze(spark, input_dir).tables("order_header", "shipment_item")
    coverage = fulfilment.coverage(
        *source_dfs, "order_timestamp", "location_id", "customer_id"
    )
    return coverage.filter(~col("has_shipment")).drop("has_shipment")


@quality_check()
def shipments_before_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find shipments that predate one of their orders, and return both timestamps.

    One of the two must be wrong. The shipment timestamp is the earliest across its lines.
    """
    headers, shipments = Bronze(spark, input_dir).tables(
        "order_header", "shipment_item"
    )
    return (
        fulfilment.check_shipment_times(headers, shipments)
        .filter("too_early")
        .drop("too_early")
    )


def split_shipments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find orders that were delivered in more than one shipment.

    Each row includes the order's line count, shipment count, and first and last departure times.
    """
    return fulfilment.find_split_orders(
        *Bronze(spark, input_dir).tables("order_item", "shipment_item")
    )


@quality_check()
def delivery_status_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find shipment lines whose recorded status contradicts their arrival and promised times.

    The expected status is 'in_transit' until arrival, then 'delayed' or 'delivered' based on the
    order line's earliest promised date. Arrived lines without a promised date cannot be checked.
    Also writes the counts of checked, failed and uncheckable lines to ``delivery_status_summary``.
    """
    items, shipments = Bronze(spark, input_dir).tables("order_item", "shipment_item")
    audit = fulfilment.audit_statuses(items, shipments)
    written = Output(spark, output_dir).write_all(
        delivery_status_audit=audit.violations, delivery_status_summary=audit.summary
    )
    return written["delivery_status_audit"]


@quality_check("finding != 'ok'")
def freight_invoice_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile carrier invoices with shipments.

    Flags shipments that are unknown, unbilled, billed twice or expedited unnecessarily. Returns one
    row per shipment in either table, with the first applicable ``finding`` or 'ok'. Resent invoice
    lines are deduplicated; freight billed again under a new ID is 'billed_twice'.
    """
    costs, shipments = Bronze(spark, input_dir).tables(
        "transport_cost", "shipment_item"
    )
    return shipping.match_invoices(costs, shipments)


def approx_delivery_lead_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate percentiles of order-to-arrival hours per carrier and transport mode.

    The p50, p90 and p99 come from quantile sketches. Each is an observed value with a rank error of
    at most 0.5% of the line count. Lines that arrive before their order timestamp are excluded.
    """
    group_cols = ["carrier_name", "transportation_mode"]
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    lines = shipping.compute_lead_times(
        *Bronze(spark, input_dir).tables("shipment_item", "order_header")
    )
    stats = profiling.compute_approximate_quantiles(
        lines, group_cols, "lead_hours", quantiles
    )
    return stats.select(*group_cols, col("value_count").alias("line_count"), *quantiles)


def transport_charges(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tariff: Tariff = Tariff()
) -> DataFrame:
    """Apply the tariff to each shipment to generate numbered freight and emergency cost lines.

    Freight is the transport mode's base fare plus a per-vehicle rate; delayed shipments incur a
    surcharge on it. Lines are billed at the end of the following month and numbered consecutively
    within each year. Writes the lines as CSV to ``transport_charges``, counts and sums per cost
    type and per year to ``transport_charge_totals``, and shipments that cannot be priced to
    ``skipped_shipments``.
    """
    output = Output(spark, output_dir)
    quotes = checkpoint(
        shipping.quote_freight(Bronze(spark, input_dir).shipment_item, tariff)
    )
    lines = shipping.cost_lines(quotes, tariff)
    write_csv(lines, output.path("transport_charges"))
    grouped = lines.withColumn("billing_year", year("billing_date")).groupingSets(
        [["cost_type"], ["billing_year"]], "cost_type", "billing_year"
    )
    output.write_all(
        transport_charge_totals=grouped.agg(
            count("*").alias("line_count"), total("cost_amount").alias("amount")
        ),
        skipped_shipments=quotes.filter(col("skip_reason").isNotNull()).drop("freight"),
    )
    return lines.select(
        "shipment_id",
        "cost_type",
        "cost_id",
        "location_id",
        "cost_amount",
        "billing_date",
    )


def shipments_from_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    plan: DataFrame
) -> DataFrame:
    """Split order lines into numbered partial shipments according to a delivery ``plan``.

    Each line's quantity is divided into equal integer parts, with the remainder added to the last
    delivery. Writes ``planned_shipment_header`` and ``planned_shipment_line``. See
    ``shipping.split_into_deliveries`` for the plan's schema.
    """
    output = Output(spark, output_dir)
    deliveries = checkpoint(
        shipping.split_into_deliveries(Bronze(spark, input_dir).order_item, plan)
    )
    shipments = output.write(
        "planned_shipment_header", shipping.build_shipment_headers(deliveries)
    )
    return output.write(
        "planned_shipment_line", shipping.shipment_lines(deliveries, shipments)
    )
