"""Jobs that validate stock coverage, derive and estimate stock levels, and run the month-end close.

Demand is the ordered quantity per product, ordering location and order month. Month-end stock comes
from stock counts; current stock is the latest update in the feed for each product-location pair.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from supplyloom.as_of import FIRST_MONTH, CURRENT_MONTH
from supplyloom.functions.dates import previous_month
from supplyloom.operators import allocation, inventory, orders, profiling
from supplyloom.operators.assembly import align_to_stored_schema
from supplyloom.operators.audits import count_outcomes
from supplyloom.operators.inventory import COUNTED_MONTH
from supplyloom.operators.joins import labels
from supplyloom.plans import quality_check
from supplyloom.runtime import checkpoint, run_in_parallel, measured
from supplyloom.sources.bronze import ORDER_TABLES, Bronze
from supplyloom.sources.output import Output


@quality_check("status IN ('insufficient', 'no_inventory_data')")
def inventory_sufficiency_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Check that month-end stock covers demand for each product, location and month.

    The status is 'sufficient', 'insufficient' (with a ``shortage``), 'no_inventory_data' if there
    is no stock count, or 'zero_demand' if the order lines net to zero. All stock statuses are
    included unless ``statuses`` is given. Also writes the overall result to
    ``inventory_sufficiency_summary``, and the months with a shortage or no stock count to
    ``inventory_sufficiency_violations``.
    """
    bronze = Bronze(spark, input_dir)
    output = Output(spark, output_dir)
    coverage = output.write(
        "inventory_sufficiency", _compute_monthly_cover(bronze, statuses)
    )
    is_uncovered = col("status").isin(*inventory.UNCOVERED_STATUSES)
    output.write_all(
        inventory_sufficiency_summary=inventory.summarize_monthly_coverage(coverage),
        inventory_sufficiency_violations=coverage.filter(is_uncovered),
    )
    return coverage


def sufficiency_by_pair(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute how often stock covered demand for each product and location.

    Only months with demand are included, and a month without a stock count is treated as not
    covered. A low rate indicates a chronic shortage rather than a one-off.
    """
    return inventory.summarize_coverage_by_product_location(
        _compute_monthly_cover(Bronze(spark, input_dir))
    )


def stock_turnover_days(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    target: tuple[int, int] = (35, 50),
) -> DataFrame:
    """Compute the days of supply of month-end stock and compare them with a target range.

    Returns one row per product, location and month with positive demand and a stock count. Turnover
    days are 30 * stock / demand, classified as 'below', 'within' or 'above' the inclusive
    ``target`` range. Also writes the mean, minimum and maximum to ``stock_turnover_summary``.
    """
    output = Output(spark, output_dir)
    coverage = _compute_monthly_cover(Bronze(spark, input_dir))
    turnover = output.write(
        "stock_turnover_days", inventory.turnover_days(coverage, target)
    )
    output.write(
        "stock_turnover_summary", profiling.summarize_column(turnover, "turnover_days")
    )
    return turnover


@quality_check("NOT sufficient")
def current_inventory_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    month: str = CURRENT_MONTH,
) -> DataFrame:
    """Check that current stock covers the current month's demand for each product and location.

    Returns one row per product-location pair ordered in that month. If a pair is missing from the
    feed, its entire demand is a shortage. Also writes ``current_cover_totals``, and summary
    statistics for all stock to ``current_stock_summary``.
    """
    items, headers, records = Bronze(spark, input_dir).tables(
        *ORDER_TABLES, "inventory_record"
    )
    output = Output(spark, output_dir)
    stock = checkpoint(inventory.current_stock(records))
    demand = orders.compute_demand_for_month(items, headers, month)
    coverage = output.write("current_cover", inventory.current_cover(demand, stock))
    output.write_all(
        current_cover_totals=inventory.current_cover_totals(coverage),
        current_stock_summary=profiling.summarize_column(stock, "stock"),
    )
    return coverage


def current_stock_estimate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    month: str = CURRENT_MONTH,
) -> DataFrame:
    """Estimate current stock from this month's orders and last month's stock count.

    Intended for sites without a live feed. A product-location pair with demand is assumed to hold
    one month's supply; other pairs fall back to last month's count. ``basis`` records which rule
    applied, and pairs with neither are omitted. Overwrites ``current_stock_estimate``.
    """
    items, headers, records, products = Bronze(spark, input_dir).tables(
        *ORDER_TABLES, "inventory_record", "item_master"
    )
    demand = orders.compute_demand_for_month(items, headers, month)
    month_end_stock = inventory.compute_month_end_stock(records)
    previous_stock = month_end_stock.filter(col("year_month") == previous_month(month))
    estimate = inventory.estimate_current_stock(demand, previous_stock, products)
    return Output(spark, output_dir).write("current_stock_estimate", estimate)


def stock_roll_forward(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    first_month: str = FIRST_MONTH,
    last_month: str = previous_month(CURRENT_MONTH),
    idle_opening: Decimal = Decimal(15),
    idle_decay: Decimal = Decimal(2),
) -> DataFrame:
    """Simulate month-end stock assuming that every site keeps one month's supply.

    Writes ``derived_stock_history`` with one row per month in the range for each product-location
    pair ever ordered. Stock decreases by the month's demand and is replenished to at least that
    demand. In a month without demand it decreases by ``idle_decay``, floored at 0. A pair without
    demand in the first month starts at ``idle_opening``.
    """
    demand = orders.compute_monthly_demand(
        *Bronze(spark, input_dir).tables(*ORDER_TABLES)
    )
    filled_demand = inventory.fill_missing_months(demand, first_month, last_month)
    history = inventory.roll_stock_forward(filled_demand, idle_opening, idle_decay)
    return Output(spark, output_dir).write("derived_stock_history", history)


def allocate_stock_to_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Allocate each location's available stock to open order lines, earliest promised date first.

    Returns one row per line that is not fully shipped, with its allocated and backordered
    quantities. Stock comes from the latest update, provided its status is available. Writes
    ``stock_allocations``, ``allocation_balances`` per product and location, and the number of
    excluded lines by reason to ``allocation_counts``.
    """
    bronze = Bronze(spark, input_dir)
    output = Output(spark, output_dir)
    *source_dfs, records = bronze.tables(
        *ORDER_TABLES, "shipment_item", "inventory_record"
    )
    inputs = allocation.classify_order_lines(
        *source_dfs
    ), allocation.get_available_stock(records)
    lines, stock = run_in_parallel(spark, measured, inputs)
    allocations = output.write(
        "stock_allocations", allocation.allocate_stock(lines, stock)
    )
    output.write_all(
        allocation_balances=allocation.compute_stock_balances(allocations, stock),
        allocation_counts=count_outcomes(order_line=lines),
    )
    return allocations


def stock_movement_ledger(
    spark: SparkSession, input_dir: str, *, fresh_months: int = 3
) -> DataFrame:
    """Reconcile each month-end count with the previous one and the shipments between them.

    Returns one row per product, location and month with a stock count. Closing stock minus opening
    stock plus shipments is reported as ``implied_receipts`` if positive and ``unexplained_loss`` if
    negative. Months without a count roll into the next count; a pair's first count has an opening
    stock of 0 and covers only its own month. ``aged_stock`` is the stock in excess of receipts in
    the last ``fresh_months`` months. Resent rows are deduplicated.
    """
    source_dfs = Bronze(spark, input_dir).tables("inventory_record", "shipment_item")
    return inventory.build_movement_ledger(*source_dfs, fresh_months)


def close_inventory_month(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    month: str = CURRENT_MONTH,
) -> DataFrame:
    """Snapshot current stock into the month-end stock history and return the full history.

    The latest update up to month end for each product-location pair is written to
    ``inventory_record`` as that month's count. The first run initializes the table from the input;
    if the output and input directories are the same, the stock reports pick up the new counts.
    Later runs overwrite only the closed month's partition, so closing a month is idempotent.
    """
    records = Bronze(spark, input_dir).whole("inventory_record")
    table = Output(spark, output_dir).table(
        "inventory_record", partition_by=COUNTED_MONTH
    )
    existing = table.read() if table.exists() else records.drop(COUNTED_MONTH)
    if COUNTED_MONTH not in existing.columns:
        existing = table.rewrite(inventory.with_counted_month(existing))
    snapshot = inventory.build_month_end_snapshot(records, month).withColumn(
        "record_type", lit("month_end")
    )
    table.replace_partitions(
        labels(spark, COUNTED_MONTH, [month]),
        align_to_stored_schema(existing, snapshot),
    )
    return inventory.get_month_end_records(table.read())


def _compute_monthly_cover(
    bronze: Bronze, statuses: Sequence[str] | None = None
) -> DataFrame:
    items, headers, records = bronze.tables(*ORDER_TABLES, "inventory_record")
    month_end_stock = inventory.compute_month_end_stock(records, statuses)
    return inventory.compute_monthly_coverage(
        orders.compute_monthly_demand(items, headers), month_end_stock
    )
