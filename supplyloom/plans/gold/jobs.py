"""Gold layer jobs: individual tables, a restartable full build, and incremental monthly refreshes.

Revenue is quantity times the price effective on the line's pricing date, plus tax, attributed to
the order month. Lines with no header, price or order timestamp are excluded. Cost of goods sold
(COGS) is the amount charged for direct materials, attributed to the purchase order month.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from supplyloom.as_of import CURRENT_MONTH
from supplyloom.functions.amounts import TAX_RATE, money, add_tax
from supplyloom.functions.dates import in_month
from supplyloom.functions.products import IS_ELECTRIC_SQL, IS_SAFETY_EQUIPPED_SQL
from supplyloom.operators import facts, inventory, kpis, orders, pricing
from supplyloom.operators.joins import merge_totals_by_key
from supplyloom.plans.gold.layer import GoldLayer, diff_monthly_totals
from supplyloom.plans.gold.tables import GoldTables, KpiRules
from supplyloom.runtime import checkpoint
from supplyloom.sources.bronze import ORDER_TABLES, Bronze
from supplyloom.sources.output import Output
from supplyloom.sources.schemas import declared_columns
from supplyloom.sources.tables import Delivery


def gross_margin_by_product(
    spark: SparkSession, input_dir: str, *, tax_rate: Decimal = TAX_RATE
) -> DataFrame:
    """Compute monthly revenue and gross margin rate (after direct materials) per product.

    Returns one row per month and product with sales or parts purchases. The rate is null in a
    month with purchases but no revenue.
    """
    return _create_gold_tables(spark, input_dir, tax_rate=tax_rate).build(
        "gross_margin_by_product"
    )


def ebitda(
    spark: SparkSession, input_dir: str, *, tax_rate: Decimal = TAX_RATE
) -> DataFrame:
    """Compute monthly revenue, gross margin, operating expenses and EBITDA.

    Returns one row per month with any sales, purchases or payroll. Operating expenses are indirect
    materials plus payroll. Unlike ``monthly_profit_and_loss``, this treats factory payroll as an
    operating expense and excludes transport costs.
    """
    return _create_gold_tables(spark, input_dir, tax_rate=tax_rate).build("ebitda")


def ebitda_by_product(
    spark: SparkSession, input_dir: str, *, tax_rate: Decimal = TAX_RATE
) -> DataFrame:
    """Compute monthly EBITDA per product, allocating operating expenses in proportion to revenue.

    Returns one row per month and product with sales or parts purchases. Expenses cannot be
    allocated in a month without revenue, so expenses and EBITDA are null for that month.
    """
    return _create_gold_tables(spark, input_dir, tax_rate=tax_rate).build(
        "ebitda_by_product"
    )


def ev_share(
    spark: SparkSession,
    input_dir: str,
    *,
    tax_rate: Decimal = TAX_RATE,
    electric: str = IS_ELECTRIC_SQL,
) -> DataFrame:
    """Compute the monthly revenue share of electric vehicles.

    ``electric`` is a SQL predicate on the item master. Unknown and unclassified products count
    toward total revenue only.
    """
    return _create_gold_tables(
        spark, input_dir, tax_rate=tax_rate, electric=electric
    ).build("ev_share")


def ev_share_by_area(
    spark: SparkSession,
    input_dir: str,
    *,
    tax_rate: Decimal = TAX_RATE,
    electric: str = IS_ELECTRIC_SQL,
) -> DataFrame:
    """Compute the monthly revenue share of electric vehicles per location.

    Same as ``ev_share``, grouped by the location that took the order. Orders with a null location
    form their own group.
    """
    return _create_gold_tables(
        spark, input_dir, tax_rate=tax_rate, electric=electric
    ).build("ev_share_by_area")


def ev_share_by_market(
    spark: SparkSession,
    input_dir: str,
    *,
    tax_rate: Decimal = TAX_RATE,
    electric: str = IS_ELECTRIC_SQL,
) -> DataFrame:
    """Compute the monthly revenue share of electric vehicles by dealer region and country.

    Revenue is attributed to the destination market, regardless of which location took the order.
    """
    return _create_gold_tables(
        spark, input_dir, tax_rate=tax_rate, electric=electric
    ).ev_share(kpis.MARKET_KEY)


def safety_share(
    spark: SparkSession,
    input_dir: str,
    *,
    tax_rate: Decimal = TAX_RATE,
    safety_equipped: str = IS_SAFETY_EQUIPPED_SQL,
) -> DataFrame:
    """Compute the monthly revenue share of vehicles with advanced safety equipment.

    ``safety_equipped`` is a SQL predicate on the item master. Unknown and unclassified products
    count toward total revenue only.
    """
    gold = _create_gold_tables(
        spark, input_dir, tax_rate=tax_rate, safety_equipped=safety_equipped
    )
    return gold.build("safety_share")


def safety_share_by_area(
    spark: SparkSession,
    input_dir: str,
    *,
    tax_rate: Decimal = TAX_RATE,
    safety_equipped: str = IS_SAFETY_EQUIPPED_SQL,
) -> DataFrame:
    """Compute the monthly revenue share of vehicles with advanced safety equipment per location.

    Same as ``safety_share``, grouped by the location that took the order. Orders with a null
    location form their own group.
    """
    gold = _create_gold_tables(
        spark, input_dir, tax_rate=tax_rate, safety_equipped=safety_equipped
    )
    return gold.build("safety_share_by_area")


def safety_share_by_market(
    spark: SparkSession,
    input_dir: str,
    *,
    tax_rate: Decimal = TAX_RATE,
    safety_equipped: str = IS_SAFETY_EQUIPPED_SQL,
) -> DataFrame:
    """Compute the monthly revenue share of safety-equipped vehicles by dealer region and country.

    Revenue is attributed to the destination market, regardless of which location took the order.
    """
    gold = _create_gold_tables(
        spark, input_dir, tax_rate=tax_rate, safety_equipped=safety_equipped
    )
    return gold.safety_share(kpis.MARKET_KEY)


def unit_share_by_market(
    spark: SparkSession,
    input_dir: str,
    *,
    electric: str = IS_ELECTRIC_SQL,
    safety_equipped: str = IS_SAFETY_EQUIPPED_SQL,
) -> DataFrame:
    """Compute monthly unit shares of electric and safety-equipped vehicles by region and country.

    Counting units keeps expensive models from dominating and includes unpriced order lines.
    Unknown customers are grouped under a null region and country.
    """
    tables = Bronze(spark, input_dir).tables(
        *ORDER_TABLES, "item_master", "partner_master"
    )
    return kpis.unit_share_by_market(*tables, electric, safety_equipped)


def inventory_rotation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute days of inventory from month-end stock at list prices and the month's COGS.

    Returns one row per month with a stock count. Stock of every status is valued at the default
    list price on the count date, falling back to the highest dealer price and then to 0. Assumes a
    30-day month.
    """
    return _create_gold_tables(spark, input_dir).build("inventory_rotation")


def inventory_rotation_by_product(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly days of inventory per product.

    Same as ``inventory_rotation``, for each product in the stock count. The value is null if the
    product had no parts purchases that month.
    """
    return _create_gold_tables(spark, input_dir).build("inventory_rotation_by_product")


def current_inventory_rotation(
    spark: SparkSession, input_dir: str, *, month: str = CURRENT_MONTH
) -> DataFrame:
    """Compute days of inventory per product for a month that has no stock count yet.

    Uses the latest stock feed updates in place of the month-end count, to preview the rows that
    ``inventory_rotation_by_product`` will return for that month.
    """
    inventory_records, prices, po_items, products = Bronze(spark, input_dir).tables(
        "inventory_record", "price_condition", "po_item", "item_master"
    )
    stock_value = inventory.stock_value(
        inventory.build_month_end_snapshot(inventory_records, month), prices
    )
    purchases = facts.purchases(
        po_items.filter(in_month("order_date", month)), kpis.PRODUCT_MONTH_KEY
    )
    return kpis.inventory_rotation_by_product(stock_value, purchases, products)


def on_time_shipping(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the monthly share of each product's order lines shipped on time and in full.

    Lines are attributed to their order month, so the rate never exceeds 1. Partial shipments are
    summed. Lines that have no promised time or have not shipped yet do not count as on time.
    """
    return _create_gold_tables(spark, input_dir).build("on_time_shipping")


def on_time_by_carrier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly on-time departure and arrival rates by carrier and transport mode.

    Unlike ``on_time_shipping``, this counts shipment lines by departure month. A gap between the
    two rates indicates delays in transit. Lines with no departure or promised time are excluded.
    """
    return kpis.on_time_by_carrier(
        *Bronze(spark, input_dir).tables("order_item", "shipment_item")
    )


def stock_and_service_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tax_rate: Decimal = TAX_RATE,
) -> DataFrame:
    """Report each product's month-end inventory-to-revenue ratio and on-time shipping rate.

    Together they show whether holding more stock improves service levels. Each shipment line is
    counted once, in its departure month, and is on time if it departed by its order line's earliest
    promised time. Also writes the same metrics across all products to
    ``stock_and_service_by_month``.
    """
    gold = _create_gold_tables(spark, input_dir)
    order_items, shipments = gold.bronze.tables("order_item", "shipment_item")
    sales = gold.sales(kpis.PRODUCT_MONTH_KEY)
    stock_value = gold.stock_value()
    totals = checkpoint(
        kpis.aggregate_stock_and_service(sales, stock_value, order_items, shipments)
    )
    written_tables = Output(spark, output_dir).write_all(
        stock_and_service_report=kpis.compute_stock_and_service_kpis(
            totals, kpis.PRODUCT_MONTH_KEY, tax_rate
        ),
        stock_and_service_by_month=kpis.compute_stock_and_service_kpis(
            totals, kpis.MONTH_KEY, tax_rate
        ),
    )
    return written_tables["stock_and_service_report"]


def on_time_receiving(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the monthly share of purchase orders received on time by supplier, part and product.

    An order is on time if all its lines for that part and product were received by the expected
    date; a missing date does not count as on time. Null IDs form their own groups.
    """
    return _create_gold_tables(spark, input_dir).build("on_time_receiving")


def emergency_transport_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute emergency transport cost as a share of total monthly transport cost.

    Returns one row per billing month. Emergency transport has the cost type 'expedite'. Credit
    notes are included.
    """
    return _create_gold_tables(spark, input_dir).build("emergency_transport_share")


def build_gold_layer(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: KpiRules = KpiRules(),
) -> DataFrame:
    """Write all twelve gold tables and return their monthly row counts and control totals.

    An interrupted run resumes with the unfinished tables. Subsequent runs rewrite only the months
    affected by inserted, updated or deleted input rows; ``stale_months`` logs these months and the
    cause. ``skipped_order_lines`` counts the lines excluded from revenue.
    """
    layer = GoldLayer(Bronze(spark, input_dir), Output(spark, output_dir), rules)
    return layer.update().drop("digest")


def restate_gold_layer(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    rules: KpiRules = KpiRules(),
) -> DataFrame:
    """Restate the stored gold tables from a corrected extract and report which months changed.

    Corrections are detected automatically. The result matches a full rebuild, but only affected
    months are recomputed and only changed months are written. Returns one row per table and month
    present before or after the run. ``change`` is 'added', 'removed', 'changed' or 'unchanged'
    relative to the last completed run, and a missing month has totals of 0. ``gold_restatement``
    stores these rows for the latest extract that affected any month.
    """
    layer = GoldLayer(Bronze(spark, input_dir), Output(spark, output_dir), rules)
    previous = layer.summary.read() if layer.summary.exists() else None
    current = layer.update()
    return diff_monthly_totals(
        current.limit(0) if previous is None else previous, current
    )


def refresh_gold_months(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    new_lines: DataFrame,
    delivery_id: str,
    tax_rate: Decimal = TAX_RATE,
) -> DataFrame:
    """Merge a batch of order lines into ``monthly_product_revenue``, rewriting only their months.

    Previously loaded lines are not reread: the table stores unrounded net sales, so incremental
    updates match a full rebuild. The merge is idempotent per ``delivery_id``. ``refreshed`` flags
    the months rewritten by this delivery.
    """
    keys = kpis.PRODUCT_MONTH_KEY
    delivery = Delivery(delivery_id)

    def merge_revenue(*dfs: DataFrame) -> DataFrame:
        totals = merge_totals_by_key(
            keys, *(df.select(*keys, "net_sales") for df in dfs)
        )
        revenue = money(add_tax("net_sales", tax_rate))
        return totals.withColumns({"revenue": revenue, "written_by": lit(delivery_id)})

    table = Output(spark, output_dir).table(
        "monthly_product_revenue", partition_by="year_month"
    )
    if not table.includes(delivery):
        headers, prices = Bronze(spark, input_dir).tables(
            "order_header", "price_condition"
        )
        order_items = declared_columns(new_lines, "order_item")
        headers = orders.filter_headers_for_items(
            order_items, orders.filter_dated_headers(headers)
        )
        sales = facts.sales(
            order_items, headers, pricing.resolve_effective_prices(prices), keys
        )
        table.merge(checkpoint(facts.priced(sales)), merge_revenue, delivery)
    is_refreshed = (col("written_by") == delivery_id).alias("refreshed")
    return table.read().select(*keys, "revenue", is_refreshed)


def _create_gold_tables(
    spark: SparkSession, input_dir: str, **rules: object
) -> GoldTables:
    return GoldTables(Bronze(spark, input_dir), KpiRules(**rules))
