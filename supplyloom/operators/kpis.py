"""Monthly KPI tables.

``sales``, ``purchases`` and ``payroll`` are aggregates from ``facts`` at the KPI's grain or finer,
so one scan of a source can feed many tables. Rows without a month are excluded. As the final step,
monetary amounts are rounded to two decimal places and ratios to six.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, expr, lit

from supplyloom.functions.amounts import (
    HIGH_PRECISION_TYPE,
    TAX_RATE,
    money,
    null_to_zero,
    prorate,
    safe_divide,
    rounded_ratio,
    total,
    sum_where,
    units,
    add_tax,
)
from supplyloom.functions.dates import year_month
from supplyloom.functions.ids import empty_to_null
from supplyloom.functions.products import IS_ELECTRIC_SQL, IS_SAFETY_EQUIPPED_SQL
from supplyloom.operators import facts, fulfilment, orders
from supplyloom.operators.inventory import DAYS_PER_MONTH
from supplyloom.operators.joins import lookup_join, merge_totals_by_key

MONTH_KEY = ["year_month"]
PRODUCT_MONTH_KEY = ["year_month", "product_id"]
MARKET_KEY = ["region", "country"]

# Output column names (revenue, share) for each variant of ``revenue_share``.
EV_COLUMNS = ("ev_revenue", "ev_sales_share")
SAFETY_COLUMNS = ("safety_equipped_revenue", "safety_equipment_adoption_rate")

_HAS_SALES_OR_PURCHASES = "product_id != '' AND priced_lines + direct_lines > 0"


def _compute_margins(
    keys: Sequence[str], tax_rate: Decimal, *totals: DataFrame
) -> DataFrame:
    """Merge ``totals`` by key, drop null months, and add unrounded revenue and gross margin."""
    revenue = add_tax("net_sales", tax_rate)
    margin = revenue - col("direct_materials").cast(HIGH_PRECISION_TYPE)
    merged_df = merge_totals_by_key(keys, *totals).filter("year_month IS NOT NULL")
    return merged_df.withColumns({"revenue": revenue, "margin": margin})


def _sum_operating_expenses() -> Column:
    return expr("indirect_materials + manufacturing_pay + other_pay").cast(
        HIGH_PRECISION_TYPE
    )


def _build_ebitda_columns(expenses: Column) -> list[Column]:
    return [
        money("revenue").alias("revenue"),
        money("margin").alias("gross_margin_amount"),
        money(expenses).alias("operating_expenses"),
        money(col("margin") - expenses).alias("ebitda"),
    ]


def gross_margin_by_product(
    sales: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    tax_rate: Decimal = TAX_RATE,
) -> DataFrame:
    """Compute revenue and the gross margin rate after direct materials, per month and product."""
    margins_df = _compute_margins(PRODUCT_MONTH_KEY, tax_rate, sales, purchases).filter(
        _HAS_SALES_OR_PURCHASES
    )
    return orders.add_product_columns(margins_df, products, "product_name").select(
        *PRODUCT_MONTH_KEY,
        "product_name",
        money("revenue").alias("revenue"),
        rounded_ratio("margin", "revenue").alias("gross_margin_rate"),
    )


def ebitda(
    sales: DataFrame,
    purchases: DataFrame,
    payroll: DataFrame,
    tax_rate: Decimal = TAX_RATE,
) -> DataFrame:
    """Compute monthly EBITDA as revenue minus direct materials, indirect materials and payroll."""
    margins_df = _compute_margins(
        MONTH_KEY, tax_rate, facts.priced(sales), purchases, payroll
    )
    return margins_df.select(
        *MONTH_KEY, *_build_ebitda_columns(_sum_operating_expenses())
    )


def ebitda_by_product(
    sales: DataFrame,
    purchases: DataFrame,
    payroll: DataFrame,
    products: DataFrame,
    tax_rate: Decimal = TAX_RATE,
) -> DataFrame:
    """Compute EBITDA per month and product, allocating expenses in proportion to revenue."""
    # Each window partition has one row per product, plus one for amounts with no product.
    month_window = Window.partitionBy(*MONTH_KEY)
    monthly_totals = {
        "month_sales": F.sum("net_sales").over(month_window),
        "month_expenses": F.sum(_sum_operating_expenses()).over(month_window),
    }
    allocated_df = (
        _compute_margins(PRODUCT_MONTH_KEY, tax_rate, sales, purchases, payroll)
        .withColumns(monthly_totals)
        .filter(_HAS_SALES_OR_PURCHASES)
        .withColumn("expenses", prorate("month_expenses", "net_sales", "month_sales"))
    )
    enriched_df = orders.add_product_columns(allocated_df, products, "product_name")
    return enriched_df.select(
        *PRODUCT_MONTH_KEY, "product_name", *_build_ebitda_columns(col("expenses"))
    )


def revenue_share(
    sales: DataFrame,
    selected_products: DataFrame,
    output_cols: tuple[str, str],
    area_cols: Sequence[str] = (),
    tax_rate: Decimal = TAX_RATE,
) -> DataFrame:
    """Compute the selected products' revenue and share of the total, per month and ``area_cols``.

    ``output_cols`` names the revenue column and the share column, in that order.
    """
    selected_df = selected_products.select("product_id", lit(True).alias("chosen"))
    valid_sales_df = facts.priced(sales).filter(col("year_month").isNotNull())
    revenue_df = (
        lookup_join(valid_sales_df, selected_df, ["product_id"])
        .groupBy(*MONTH_KEY, *area_cols)
        .agg(
            add_tax(total("net_sales"), tax_rate).alias("whole"),
            add_tax(sum_where("net_sales", "chosen"), tax_rate).alias("part"),
        )
    )
    return revenue_df.select(
        *MONTH_KEY,
        *area_cols,
        money("whole").alias("total_revenue"),
        money("part").alias(output_cols[0]),
        rounded_ratio("part", "whole").alias(output_cols[1]),
    )


def unit_share_by_market(
    items: DataFrame,
    headers: DataFrame,
    products: DataFrame,
    partners: DataFrame,
    is_electric_sql: str = IS_ELECTRIC_SQL,
    is_safety_equipped_sql: str = IS_SAFETY_EQUIPPED_SQL,
) -> DataFrame:
    """Compute electric and safety-equipped shares of ordered units per month and customer country."""
    product_flags_df = products.withColumns(
        {"electric": expr(is_electric_sql), "safe": expr(is_safety_equipped_sql)}
    )
    lines_df = orders.add_product_columns(items, product_flags_df, "electric", "safe")
    customer_units_df = (
        orders.join_headers(
            lines_df, orders.filter_dated_headers(headers), "year_month", "customer_id"
        )
        .groupBy("year_month", "customer_id")
        .agg(
            total("quantity").alias("total_units"),
            sum_where("quantity", "electric").alias("ev_units"),
            sum_where("quantity", "safe").alias("safety_units"),
        )
    )
    market_units_df = orders.add_customer_columns(
        customer_units_df, partners, *MARKET_KEY
    ).drop("customer_id")
    return merge_totals_by_key([*MONTH_KEY, *MARKET_KEY], market_units_df).select(
        *MONTH_KEY,
        *MARKET_KEY,
        *(
            units(name).alias(name)
            for name in ("total_units", "ev_units", "safety_units")
        ),
        rounded_ratio("ev_units", "total_units").alias("ev_unit_share"),
        rounded_ratio("safety_units", "total_units").alias("safety_unit_share"),
    )


def inventory_rotation(
    stock_value: DataFrame, purchases: DataFrame, keys: Sequence[str] = tuple(MONTH_KEY)
) -> DataFrame:
    """Compute days of inventory on hand, using the month's direct purchases as COGS."""
    stock_df = stock_value.groupBy(*keys).agg(total("inventory_value").alias("stock"))
    cogs_df = purchases.groupBy(*keys).agg(F.sum("direct_materials").alias("cogs"))
    return stock_df.join(cogs_df, list(keys), "left").select(
        *keys,
        money(null_to_zero("cogs")).alias("monthly_cogs"),
        money("stock").alias("inventory_value"),
        rounded_ratio(col("stock") * DAYS_PER_MONTH, "cogs").alias(
            "inventory_rotation_period"
        ),
    )


def inventory_rotation_by_product(
    stock_value: DataFrame, purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute ``inventory_rotation`` per month and product."""
    rotation_df = inventory_rotation(stock_value, purchases, PRODUCT_MONTH_KEY)
    measures = rotation_df.columns[len(PRODUCT_MONTH_KEY) :]
    enriched_df = orders.add_product_columns(rotation_df, products, "product_name")
    return enriched_df.select(*PRODUCT_MONTH_KEY, "product_name", *measures)


def on_time_shipping(
    items: DataFrame, headers: DataFrame, shipments: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the share of lines shipped in full by the promised date, per order month and product."""
    line_key = fulfilment.PRODUCT_LINE_KEY
    lines_df = (
        items.filter(col("product_id").isNotNull())
        .groupBy(*line_key)
        .agg(
            total("quantity").alias("ordered"),
            F.min("promised_delivery_date").alias("promise"),
        )
    )
    # Pre-aggregate by ship timestamp so that duplicates of a resent row cannot skew the join.
    shipped_df = shipments.groupBy(*line_key, "actual_ship_timestamp").agg(
        total("quantity").alias("sent")
    )
    is_on_time = expr(
        "sum(sent) FILTER (WHERE actual_ship_timestamp <= promise) >= max(ordered)"
    )
    flagged_df = (
        lines_df.join(shipped_df, line_key, "left")
        .groupBy(*line_key)
        .agg(is_on_time.alias("on_time"))
    )
    counts_df = (
        orders.join_headers(
            flagged_df, orders.filter_dated_headers(headers), "year_month"
        )
        .groupBy(*PRODUCT_MONTH_KEY)
        .agg(
            count("*").alias("orders_received"),
            count_if("on_time").alias("orders_shipped"),
        )
    )
    return orders.add_product_columns(counts_df, products, "product_name").select(
        *PRODUCT_MONTH_KEY,
        "product_name",
        "orders_received",
        "orders_shipped",
        rounded_ratio("orders_shipped", "orders_received").alias(
            "on_time_delivery_rate"
        ),
    )


def on_time_by_carrier(items: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute on-time shipping and arrival rates per ship month, carrier and transportation mode."""
    carrier_key = ["carrier_name", "transportation_mode"]
    ship_col = "actual_ship_timestamp"
    arrival_col = "actual_arrival_timestamp"
    counts_df = (
        fulfilment.add_promised_date(
            shipments, items, *carrier_key, ship_col, arrival_col
        )
        .filter(f"{ship_col} IS NOT NULL AND promise IS NOT NULL")
        .groupBy(year_month(ship_col).alias("year_month"), *carrier_key)
        .agg(
            count("*").alias("shipped_lines"),
            expr(f"count_if({ship_col} <= promise) AS shipped_in_time"),
            count(arrival_col).alias("arrived_lines"),
            expr(f"count_if({arrival_col} <= promise) AS arrived_in_time"),
        )
    )
    return counts_df.withColumns(
        {
            "on_time_shipping_rate": rounded_ratio("shipped_in_time", "shipped_lines"),
            "on_time_arrival_rate": rounded_ratio("arrived_in_time", "arrived_lines"),
        }
    )


def aggregate_stock_and_service(
    sales: DataFrame, stock_value: DataFrame, items: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Sum net sales, stock value, shipped lines and on-time lines per month and product."""
    ship_col = "actual_ship_timestamp"
    shipped_df = fulfilment.add_promised_date(
        shipments, items, "product_id", ship_col
    ).select(
        year_month(ship_col).alias("year_month"),
        "product_id",
        expr("1L AS shipped_lines"),
        expr(f"bigint({ship_col} <= promise) AS on_time_lines"),
    )
    stock_df = stock_value.withColumn(
        "inventory_value", col("inventory_value").cast(HIGH_PRECISION_TYPE)
    )
    totals_df = merge_totals_by_key(
        PRODUCT_MONTH_KEY, facts.priced(sales), stock_df, shipped_df
    )
    return totals_df.dropna(subset=PRODUCT_MONTH_KEY)


def compute_stock_and_service_kpis(
    totals: DataFrame, keys: Sequence[str], tax_rate: Decimal = TAX_RATE
) -> DataFrame:
    """Compute the stock-to-revenue ratio and on-time rate from ``aggregate_stock_and_service`` output."""
    revenue = add_tax("net_sales", tax_rate)
    return merge_totals_by_key(keys, totals).select(
        *keys,
        money(revenue).alias("revenue"),
        money("inventory_value").alias("inventory_value"),
        safe_divide("inventory_value", revenue).alias("stock_to_revenue"),
        "shipped_lines",
        "on_time_lines",
        safe_divide("on_time_lines", "shipped_lines").alias("on_time_rate"),
    )


def on_time_receiving(
    po_items: DataFrame, partners: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the share of purchase orders received on time per order month, supplier, part and product."""
    keys = ["year_month", "supplier_id", "part_id", "product_id"]
    is_on_time = expr("received_date <= expected_delivery_date").eqNullSafe(True)
    purchase_orders_df = (
        po_items.filter(col("order_date").isNotNull())
        .groupBy(
            year_month("order_date").alias("year_month"),
            empty_to_null("supplier_id").alias("supplier_id"),
            empty_to_null("material_id").alias("part_id"),
            empty_to_null("product_id").alias("product_id"),
            "purchase_order_id",
        )
        .agg(
            bool_and(is_on_time).alias("on_time"),
            F.min("material_name").alias("part_name"),
        )
    )
    counts_df = purchase_orders_df.groupBy(*keys).agg(
        F.min("part_name").alias("part_name"),
        count("*").alias("purchase_orders_count"),
        count_if("on_time").alias("receipts_count"),
    )
    suppliers_df = partners.selectExpr(
        "partner_id AS supplier_id", "partner_name AS supplier_name"
    )
    enriched_df = lookup_join(counts_df, suppliers_df, ["supplier_id"])
    compliance_rate = rounded_ratio("receipts_count", "purchase_orders_count")
    return orders.add_product_columns(enriched_df, products, "product_name").select(
        *keys,
        "supplier_name",
        "part_name",
        "product_name",
        "purchase_orders_count",
        "receipts_count",
        compliance_rate.alias("inbound_lead_time_compliance_rate"),
    )


def emergency_transport_share(costs: DataFrame) -> DataFrame:
    """Compute emergency transport's share of total transport cost per billing month."""
    return facts.transport(
        costs.filter(col("billing_date").isNotNull()), MONTH_KEY
    ).select(
        *MONTH_KEY,
        money("transport").alias("transportation_cost_total"),
        money("expedite").alias("emergency_transportation_cost_total"),
        rounded_ratio("expedite", "transport").alias(
            "emergency_transportation_cost_share"
        ),
    )
