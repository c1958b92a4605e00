"""Profit and loss statements and transport cost ratios, built from the ``facts`` totals.

This module includes manufacturing pay and transport in cost of goods sold (COGS). The EBITDA tables
in ``kpis`` use a different convention, where COGS covers direct materials only.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, substring, when

from supplyloom.functions.amounts import (
    HIGH_PRECISION_TYPE,
    TAX_RATE,
    money,
    safe_divide,
    add_tax,
)
from supplyloom.operators import facts
from supplyloom.operators.joins import merge_totals_by_key

COST_COLUMNS = (
    "direct_materials",
    "indirect_materials",
    "manufacturing_pay",
    "other_pay",
    "transport",
)
PROFIT_COLUMNS = ("cogs", "sga", "gross_profit", "operating_profit")


def aggregate_by_year(monthly_totals: DataFrame) -> DataFrame:
    """Roll up monthly totals by ``year``, excluding undated rows."""
    with_year_df = monthly_totals.withColumn(
        "year", substring("year_month", 1, 4).try_cast("int")
    )
    return merge_totals_by_key(["year"], with_year_df.filter("year IS NOT NULL"))


def add_profit_columns(totals: DataFrame, tax_rate: Decimal = TAX_RATE) -> DataFrame:
    """Add revenue and ``PROFIT_COLUMNS`` to totals that contain net sales and ``COST_COLUMNS``.

    Costs are recorded including tax, so revenue is grossed up to the same basis.
    """
    revenue = add_tax("net_sales", tax_rate)
    cogs = expr("direct_materials + manufacturing_pay + transport").cast(
        HIGH_PRECISION_TYPE
    )
    sga = expr("indirect_materials + other_pay").cast(HIGH_PRECISION_TYPE)
    return totals.withColumns(
        {
            "revenue": revenue,
            "cogs": cogs,
            "sga": sga,
            "gross_profit": revenue - cogs,
            "operating_profit": revenue - cogs - sga,
        }
    )


def unpivot_report_lines(profit_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``add_profit_columns`` output to one row per line item, with revenue and cost shares."""
    line_items = ("revenue", *COST_COLUMNS, *PROFIT_COLUMNS)
    denominators = [col("revenue").alias("all_revenue"), expr("cogs + sga AS all_cost")]
    wide_df = profit_df.select(
        *keys,
        *denominators,
        *(col(item).cast(HIGH_PRECISION_TYPE) for item in line_items),
    )
    is_cost_item = col("item").isin(*COST_COLUMNS)
    return wide_df.unpivot(
        [*keys, "all_revenue", "all_cost"], list(line_items), "item", "amount"
    ).select(
        *keys,
        "item",
        money("amount").alias("amount"),
        safe_divide("amount", "all_revenue").alias("revenue_share"),
        when(is_cost_item, safe_divide("amount", "all_cost")).alias("cost_share"),
    )


def build_monthly_statement(profit_df: DataFrame) -> DataFrame:
    """Build a rounded monthly statement from ``add_profit_columns`` output, excluding undated rows."""
    return profit_df.filter(col("year_month").isNotNull()).select(
        "year_month",
        *(money(item).alias(item) for item in ("revenue", *PROFIT_COLUMNS)),
        safe_divide("operating_profit", "revenue").alias("operating_margin"),
    )


def monthly_cost_blocks(profit_df: DataFrame) -> DataFrame:
    """Select rounded revenue and ``COST_COLUMNS`` from the dated rows of ``add_profit_columns``."""
    amounts = (money(item).alias(item) for item in ("revenue", *COST_COLUMNS))
    return profit_df.filter(col("year_month").isNotNull()).select(
        "year_month", *amounts
    )


def compute_transport_ratios(profit_df: DataFrame) -> DataFrame:
    """Compute transport and expedite cost ratios from ``add_profit_columns`` output."""
    procurement = col("direct_materials") + col("indirect_materials")
    return profit_df.select(
        safe_divide("transport", "revenue").alias("transport_to_revenue"),
        safe_divide("transport", "cogs").alias("transport_to_cogs"),
        safe_divide("transport", procurement).alias("transport_to_procurement"),
        safe_divide("expedite", "transport").alias("expedite_to_transport"),
        safe_divide("expedite", "revenue").alias("expedite_to_revenue"),
    )


def summarize_transport_by_year(yearly_totals: DataFrame) -> DataFrame:
    """Return transport cost, with freight and expedite shares, for each ``year`` with invoices."""
    return yearly_totals.filter("cost_rows > 0").select(
        col("year").alias("billing_year"),
        "cost_rows",
        money("transport").alias("total"),
        money("freight").alias("freight"),
        money("expedite").alias("expedite"),
        safe_divide("freight", "transport").alias("freight_share"),
        safe_divide("expedite", "transport").alias("expedite_share"),
    )


def compute_cost_to_serve(
    customer_sales: DataFrame,
    shipments: DataFrame,
    costs: DataFrame,
    tax_rate: Decimal = TAX_RATE,
) -> DataFrame:
    """Compare each customer's revenue with the transport cost of its shipments.

    A shipment with multiple customers is attributed to the lowest customer ID.
    """
    shipment_customers = shipments.groupBy("shipment_id").agg(
        F.min("customer_id").alias("customer_id")
    )
    shipment_costs = facts.transport(costs, ["shipment_id"]).join(
        shipment_customers, "shipment_id"
    )
    customer_totals = merge_totals_by_key(
        ["customer_id"],
        facts.priced(customer_sales),
        shipment_costs.drop("shipment_id"),
    )
    revenue = add_tax("net_sales", tax_rate)
    return customer_totals.filter(col("customer_id").isNotNull()).select(
        "customer_id",
        money(revenue).alias("revenue"),
        money("transport").alias("transport_cost"),
        money("expedite").alias("expedite_cost"),
        safe_divide("transport", revenue).alias("transport_to_revenue"),
    )
