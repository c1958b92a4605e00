"""Profit reports and transport cost analyses.

Revenue is quantity times the price effective on the line's pricing date, plus tax, because costs
are recorded including tax. Cost of goods sold is direct materials, factory payroll and transport;
selling, general and administrative cost (``sga``) is indirect materials and all other payroll.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from supplyloom.functions.amounts import TAX_RATE
from supplyloom.operators import facts, finance, pricing
from supplyloom.operators.joins import merge_totals_by_key
from supplyloom.runtime import checkpoint
from supplyloom.sources.bronze import SALES_TABLES, Bronze
from supplyloom.sources.output import Output


def cost_profit_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tax_rate: Decimal = TAX_RATE,
) -> DataFrame:
    """Build the main report: revenue, five cost categories and profit across all dates.

    Returns ten rows. Each line item includes its share of revenue, and each cost category also its
    share of total cost. Writes ``cost_profit_report`` and ``skipped_order_lines``, which counts the
    lines excluded from revenue because of a missing header or price.
    """
    totals = checkpoint(merge_totals_by_key([], *_totals(Bronze(spark, input_dir))))
    written = Output(spark, output_dir).write_all(
        cost_profit_report=finance.unpivot_report_lines(
            finance.add_profit_columns(totals, tax_rate)
        ),
        skipped_order_lines=facts.count_skipped_lines(totals),
    )
    return written["cost_profit_report"]


def cost_profit_by_year(
    spark: SparkSession, input_dir: str, *, tax_rate: Decimal = TAX_RATE
) -> DataFrame:
    """Break down the main report by year to show how the cost structure changes.

    Undated sales and costs are excluded, so the yearly totals may sum to less than the main report.
    """
    yearly_totals = finance.aggregate_by_year(
        _compute_monthly_totals(Bronze(spark, input_dir))
    )
    return finance.unpivot_report_lines(
        finance.add_profit_columns(yearly_totals, tax_rate), ["year"]
    )


def monthly_profit_and_loss(
    spark: SparkSession, input_dir: str, *, tax_rate: Decimal = TAX_RATE
) -> DataFrame:
    """Compute monthly profit and loss, with factory payroll and transport in cost of goods sold.

    Sales and purchases are assigned to their order month, payroll to its pay period and transport
    to its billing month, usually a month after shipping. Undated rows are excluded.
    """
    totals = _compute_monthly_totals(Bronze(spark, input_dir))
    return finance.build_monthly_statement(finance.add_profit_columns(totals, tax_rate))


def transport_cost_ratios(
    spark: SparkSession, input_dir: str, *, tax_rate: Decimal = TAX_RATE
) -> DataFrame:
    """Compute the ratios of transport and emergency transport cost to revenue and other costs.

    Returns one row across all dates, showing whether logistics cost is proportionate to the
    business.
    """
    totals = merge_totals_by_key([], *_totals(Bronze(spark, input_dir)))
    return finance.compute_transport_ratios(
        finance.add_profit_columns(totals, tax_rate)
    )


def transport_cost_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate transport cost by billing year, with the freight and emergency transport shares.

    Insurance, customs and unknown cost types count only toward the total, so the shares may sum to
    less than 1.
    """
    costs = Bronze(spark, input_dir).transport_cost.filter("billing_date IS NOT NULL")
    yearly_totals = facts.transport(
        costs.withColumn("year", year("billing_date")), ["year"]
    )
    return finance.summarize_transport_by_year(yearly_totals)


def build_finance_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tax_rate: Decimal = TAX_RATE,
) -> DataFrame:
    """Write the five profit and transport reports from a single pass over the six input tables.

    Pricing the order lines dominates each report's runtime, so it is done once here, which also
    keeps the reports consistent. Each report is written under its job's name. Returns
    ``monthly_cost_blocks``: revenue and the five cost categories per month.
    """
    totals = checkpoint(_compute_monthly_totals(Bronze(spark, input_dir)))
    monthly, yearly, overall = (
        finance.add_profit_columns(df, tax_rate)
        for df in (
            totals,
            finance.aggregate_by_year(totals),
            merge_totals_by_key([], totals),
        )
    )
    written = Output(spark, output_dir).write_all(
        cost_profit_report=finance.unpivot_report_lines(overall),
        cost_profit_by_year=finance.unpivot_report_lines(yearly, ["year"]),
        monthly_profit_and_loss=finance.build_monthly_statement(monthly),
        transport_cost_ratios=finance.compute_transport_ratios(overall),
        transport_cost_by_year=finance.summarize_transport_by_year(yearly),
        monthly_cost_blocks=finance.monthly_cost_blocks(monthly),
    )
    return written["monthly_cost_blocks"]


def dealer_cost_to_serve(
    spark: SparkSession, input_dir: str, *, tax_rate: Decimal = TAX_RATE
) -> DataFrame:
    """Compare each dealer's revenue with the transport and emergency cost of serving it.

    Returns one row per customer with revenue or cost, across all dates. Invoice lines are
    attributed to the customer on their shipment; lines with no matching shipment are unattributed.
    """
    items, headers, prices, shipments, costs = Bronze(spark, input_dir).tables(
        *SALES_TABLES, "shipment_item", "transport_cost"
    )
    sales = facts.sales(
        items, headers, pricing.resolve_effective_prices(prices), ["customer_id"]
    )
    return finance.compute_cost_to_serve(sales, shipments, costs, tax_rate)


def _totals(bronze: Bronze, keys: Sequence[str] = ()) -> list[DataFrame]:
    """Return sales, purchase, payroll and transport totals grouped by ``keys``."""
    items, headers, prices, po_items, payroll, costs = bronze.tables(
        *SALES_TABLES, "po_item", "payroll", "transport_cost"
    )
    return [
        facts.sales(items, headers, pricing.resolve_effective_prices(prices), keys),
        facts.purchases(po_items, keys),
        facts.pay(payroll, keys),
        facts.transport(costs, keys),
    ]


def _compute_monthly_totals(bronze: Bronze) -> DataFrame:
    sales, *costs = _totals(bronze, ["year_month"])
    return merge_totals_by_key(["year_month"], facts.priced(sales), *costs)
