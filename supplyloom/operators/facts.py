"""Additive sales, purchase, payroll and transport totals that feed every KPI and report.

Each function aggregates its source by ``keys``, which may include ``year_month``: the month of the
order, purchase order, pay period or carrier invoice, respectively. Undated rows have a null month.
With no keys, the result is a single row covering all dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from supplyloom.functions.amounts import total, sum_where
from supplyloom.functions.dates import year_month
from supplyloom.operators import pricing

SKIPPED_LINE_COLUMNS = ["lines_without_header", "lines_without_price"]


def gross_pay() -> Column:
    """Return a payroll record's cost to the company, before deductions."""
    return expr(
        "zeroifnull(base_salary) + zeroifnull(overtime_pay) + zeroifnull(allowances)"
    )


def sales(
    items: DataFrame,
    headers: DataFrame,
    effective_prices: DataFrame,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate pre-tax ``net_sales`` and priced and skipped line counts by line or header columns."""
    headers = headers.withColumn("year_month", year_month("order_timestamp"))
    header_keys = [key for key in keys if key not in (*items.columns, "customer_id")]
    lines = pricing.price_lines(items, headers, effective_prices, *header_keys)
    return lines.groupBy(*keys).agg(
        total("net_sales").alias("net_sales"),
        count(pricing.SELLING_PRICE).alias("priced_lines"),
        expr("count_if(price_source = 'no_header') AS lines_without_header"),
        expr("count_if(price_source = 'unpriced') AS lines_without_price"),
    )


def priced(sales_totals: DataFrame) -> DataFrame:
    """Filter ``sales`` output to rows with at least one priced line and drop the count columns."""
    return sales_totals.filter("priced_lines > 0").drop(
        "priced_lines", *SKIPPED_LINE_COLUMNS
    )


def count_skipped_lines(sales_totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count priced order lines and, for each reason, the lines excluded from revenue."""
    counts = (
        total(name).alias(name) for name in ["priced_lines", *SKIPPED_LINE_COLUMNS]
    )
    return sales_totals.groupBy(*keys).agg(*counts)


def purchases(po_items: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum tax-inclusive ``direct_materials`` and ``indirect_materials``, regardless of status."""
    amount_column = "line_total_incl_tax"
    return (
        po_items.filter("material_type IN ('direct', 'indirect')")
        .withColumn("year_month", year_month("order_date"))
        .groupBy(*keys)
        .agg(
            sum_where(amount_column, "material_type = 'direct'").alias(
                "direct_materials"
            ),
            sum_where(amount_column, "material_type = 'indirect'").alias(
                "indirect_materials"
            ),
            expr("count_if(material_type = 'direct') AS direct_lines"),
        )
    )


def pay(payroll: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum gross pay into ``manufacturing_pay`` and ``other_pay``."""
    is_manufacturing = "department <=> 'manufacturing'"
    return (
        payroll.withColumns(
            {"year_month": col("payment_period"), "gross_pay": gross_pay()}
        )
        .groupBy(*keys)
        .agg(
            sum_where("gross_pay", is_manufacturing).alias("manufacturing_pay"),
            sum_where("gross_pay", f"NOT {is_manufacturing}").alias("other_pay"),
        )
    )


def transport(costs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate total ``transport`` cost, ``freight`` and ``expedite`` subtotals, and row count."""
    return (
        costs.withColumn("year_month", year_month("billing_date"))
        .groupBy(*keys)
        .agg(
            total("cost_amount").alias("transport"),
            sum_where("cost_amount", "cost_type = 'freight'").alias("freight"),
            sum_where("cost_amount", "cost_type = 'expedite'").alias("expedite"),
            count("*").alias("cost_rows"),
        )
    )
