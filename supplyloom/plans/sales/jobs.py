"""Jobs for order frequency and volume analysis, and for sales order validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if

from supplyloom.functions.amounts import total
from supplyloom.operators import fulfilment, orders
from supplyloom.operators.fulfilment import PRODUCT_LINE_KEY
from supplyloom.operators.joins import require_unique_value_per_key
from supplyloom.plans import quality_check
from supplyloom.plans.ingest.documents import DOCUMENT_TABLES, store_in_buckets
from supplyloom.runtime import measured
from supplyloom.sources.bronze import ORDER_TABLES, Bronze
from supplyloom.sources.output import Output


def dealer_order_frequency(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each dealer's order frequency, with its region for domestic/overseas comparison.

    Returns one row per customer with dated orders. The mean covers only months with orders. Also
    writes the underlying ``dealer_monthly_orders`` and the overall ``order_totals``.
    """
    bronze = Bronze(spark, input_dir)
    output = Output(spark, output_dir)
    monthly_orders = orders.count_orders_per_customer_month(bronze.order_header)
    monthly_orders = output.write("dealer_monthly_orders", monthly_orders)
    total_aggs = [
        total("orders").alias("orders"),
        count_distinct("year_month").alias("months"),
    ]
    written = output.write_all(
        dealer_order_frequency=orders.compute_order_frequency(
            monthly_orders, bronze.partner_master
        ),
        order_totals=monthly_orders.agg(*total_aggs),
    )
    return written["dealer_order_frequency"]


def dealer_cadence_review(
    spark: SparkSession,
    input_dir: str,
    *,
    domestic_target: tuple[int, int] = (4, 8),
    overseas_target: tuple[int, int] = (1, 2),
) -> DataFrame:
    """Compare each dealer's monthly order counts with the target range for its region.

    Covers every month from the first to the last order across all dealers, including months
    without orders. ``longest_run_below`` and ``silent_months`` identify lapsing or inactive
    dealers. ``verdict`` is based on the mean over the months in which the dealer ordered.
    """
    headers, partners = Bronze(spark, input_dir).tables(
        "order_header", "partner_master"
    )
    targets = {"domestic": domestic_target, "overseas": overseas_target}
    return orders.cadence(headers, partners, targets)


def location_month_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate orders, lines, units and average order and line sizes per location and month.

    Orders without lines are included; undated orders are excluded. This volume drives factory
    overtime.
    """
    return orders.location_month_volume(*Bronze(spark, input_dir).tables(*ORDER_TABLES))


def silver_order_book(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``order_book``: each cleaned order with its line and shipment totals.

    Runs in a single pass with no shuffle on the output of ``bucket_silver_documents``. Any other
    input is first cleaned and bucketed into the output directory, where later jobs can reuse it.
    Duplicate lines are summed, and an order without lines or shipments has totals of 0.
    """
    silver = Bronze(spark, input_dir)
    output = Output(spark, output_dir)
    table_names = DOCUMENT_TABLES["order_id"]
    if not all(map(silver.is_bucketed, table_names)):
        store_in_buckets(silver, output, "order_id")
        silver = Bronze(spark, output.folder)
    return output.write(
        "order_book", silver.per_document(fulfilment.order_book, *table_names)
    )


def order_size_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the distribution of orders by line count, along with the units on those lines.

    Returns one row per line count. Orders with no lines usually indicate a broken extract.
    """
    return orders.compute_order_size_distribution(
        *Bronze(spark, input_dir).tables(*ORDER_TABLES)
    )


def sellable_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the products each dealer may order, based on dealer region and product market.

    Domestic dealers get domestic models and overseas dealers get export models. Returns one row
    per dealer and product, excluding those with an unknown region or market.
    """
    partners, products = Bronze(spark, input_dir).tables(
        "partner_master", "item_master"
    )
    return orders.sellable_products(partners, products)


@quality_check()
def region_mismatch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find order lines where the product's market doesn't match the customer's region.

    Lines with an unknown customer region or product market are not reported.
    """
    tables = Bronze(spark, input_dir).tables(
        *ORDER_TABLES, "item_master", "partner_master"
    )
    return orders.find_market_mismatches(*tables)


@quality_check()
def inactive_partner_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find orders whose customer or location was not valid on the order date or is now inactive.

    Returns one row per order and ``role``, with the ``reason``. Unknown partners are reported by
    ``referential_integrity`` instead.
    """
    headers, partners = Bronze(spark, input_dir).tables(
        "order_header", "partner_master"
    )
    return orders.find_orders_with_inactive_partner(headers, partners)


def fix_minimum_order_quantity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    minimums: Mapping[str, int] = orders.MINIMUM_ORDER_QUANTITIES,
    dealer_minimums: DataFrame | None = None,
) -> DataFrame:
    """Raise order quantities to the minimum for the dealer's region, which defaults to 1.

    Zero and negative quantities are also raised; nulls are unchanged. If provided,
    ``dealer_minimums`` (``customer_id``, ``minimum``) replaces the regional minimums. Writes the
    corrected ``order_item``, appends the changed lines with their old quantities to
    ``raised_order_lines``, and writes this run's counts to ``minimum_quantity_changes``. The
    output directory may be the same as the input directory.
    """
    bronze = Bronze(spark, input_dir)
    output = Output(spark, output_dir)
    if dealer_minimums is None:
        minimums_by_dealer = orders.build_minimums_by_region(
            bronze.partner_master, minimums
        )
    else:
        minimums_by_dealer = require_unique_value_per_key(
            dealer_minimums, "customer_id", "minimum"
        )
    adjusted = orders.apply_minimum_quantities(
        bronze.whole("order_item"), bronze.order_header, minimums_by_dealer
    )
    adjusted = measured(adjusted)
    report = adjusted.select(*PRODUCT_LINE_KEY, "old_quantity", "quantity", "changed")
    output.log_changes("raised_order_lines", report.filter("changed").drop("changed"))
    output.table("order_item").rewrite(adjusted.drop("old_quantity", "changed"))
    count_aggs = [
        count_if("changed").alias("changed_lines"),
        count("*").alias("all_lines"),
    ]
    output.write("minimum_quantity_changes", report.agg(*count_aggs))
    return report
