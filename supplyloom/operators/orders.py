"""Sales order operators: header joins, demand, order frequency and market validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    when,
    year,
)

from supplyloom.functions.amounts import (
    QUANTITY_TYPE,
    null_to_zero,
    safe_divide,
    total,
    units,
)
from supplyloom.functions.dates import in_month, year_month
from supplyloom.functions.products import (
    REGION_MARKETS,
    product_market,
    region_market,
    map_codes,
)
from supplyloom.operators.joins import lookup_join, salted_join

PRODUCT_LOCATION_KEY = ["product_id", "location_id"]

# Minimum order quantity for dealers, by region. All other customers have a minimum of one unit.
MINIMUM_ORDER_QUANTITIES = {"overseas": 5}


def deduplicate_headers(headers: DataFrame, *columns: str) -> DataFrame:
    """Return one row per order with the given columns; duplicate headers are always identical."""
    return headers.select("order_id", *columns).distinct()


def filter_headers_for_items(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Keep the headers that ``items`` references; a small batch avoids shuffling the rest."""
    return lookup_join(
        headers, items.select("order_id").distinct(), ["order_id"], "left_semi"
    )


def join_headers(items: DataFrame, headers: DataFrame, *columns: str) -> DataFrame:
    """Inner join order lines to the given header columns."""
    return lookup_join(
        items, deduplicate_headers(headers, *columns), ["order_id"], "inner"
    )


def left_join_headers(items: DataFrame, headers: DataFrame, *columns: str) -> DataFrame:
    """Left join order lines to the given header columns and add a ``has_header`` flag."""
    unique_headers = deduplicate_headers(headers, *columns).withColumn(
        "has_header", lit(True)
    )
    joined = lookup_join(items, unique_headers, ["order_id"])
    return joined.withColumn("has_header", col("has_header").isNotNull())


def add_customer_columns(
    df: DataFrame, partners: DataFrame, *columns: str
) -> DataFrame:
    """Look up partner columns by ``customer_id``; unmatched rows get nulls."""
    customers = partners.select(col("partner_id").alias("customer_id"), *columns)
    return lookup_join(df, customers, ["customer_id"])


def add_product_columns(df: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    """Look up product columns by ``product_id``; unmatched rows get nulls."""
    return lookup_join(df, products.select("product_id", *columns), ["product_id"])


def filter_dated_headers(headers: DataFrame) -> DataFrame:
    """Keep headers with a non-null order timestamp and add ``year_month``."""
    dated_headers = headers.filter(col("order_timestamp").isNotNull())
    return dated_headers.withColumn("year_month", year_month("order_timestamp"))


def get_demand_lines(items: DataFrame, headers: DataFrame, *columns: str) -> DataFrame:
    """Return the lines that count as demand: those with a product, location and order timestamp."""
    valid_headers = filter_dated_headers(headers).filter(col("location_id").isNotNull())
    valid_items = items.filter(col("product_id").isNotNull())
    return join_headers(valid_items, valid_headers, "location_id", *columns)


def compute_monthly_demand(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Sum ordered units per product, location and order month."""
    lines = get_demand_lines(items, headers, "year_month")
    return lines.groupBy(*PRODUCT_LOCATION_KEY, "year_month").agg(
        units(total("quantity")).alias("demand")
    )


def compute_demand_for_month(
    items: DataFrame, headers: DataFrame, month: str
) -> DataFrame:
    """Sum ordered units per product and location for the given month."""
    lines = get_demand_lines(items, headers.filter(in_month("order_timestamp", month)))
    return lines.groupBy(*PRODUCT_LOCATION_KEY).agg(
        units(total("quantity")).alias("demand")
    )


def compute_order_sizes(
    items: DataFrame, headers: DataFrame, *columns: str
) -> DataFrame:
    """Return each order's header columns, ``line_count`` and ``units`` (null without lines)."""
    sizes = items.groupBy("order_id").agg(
        count("*").alias("line_count"), F.sum("quantity").alias("units")
    )
    return deduplicate_headers(headers, *columns).join(sizes, "order_id", "left")


def compute_order_size_distribution(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Aggregate order counts and units by the number of lines per order."""
    return (
        compute_order_sizes(items, headers)
        .groupBy(null_to_zero("line_count").alias("lines_per_order"))
        .agg(count("*").alias("order_count"), units(total("units")).alias("units"))
        .withColumn(
            "units_per_line",
            safe_divide("units", expr("order_count * lines_per_order")),
        )
    )


def location_month_volume(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Orders, lines and units per location and month; orders without lines count too."""
    return (
        compute_order_sizes(
            items, filter_dated_headers(headers), "location_id", "year_month"
        )
        .groupBy("location_id", "year_month")
        .agg(
            count("*").alias("order_count"),
            total("line_count").alias("line_count"),
            units(total("units")).alias("units"),
        )
        .withColumn("lines_per_order", safe_divide("line_count", "order_count"))
        .withColumn("units_per_line", safe_divide("units", "line_count"))
    )


def count_orders_per_customer_month(headers: DataFrame) -> DataFrame:
    """Count distinct orders per customer and month."""
    valid_headers = filter_dated_headers(headers).filter(col("customer_id").isNotNull())
    orders = deduplicate_headers(valid_headers, "customer_id", "year_month")
    return orders.groupBy("customer_id", "year_month").agg(count("*").alias("orders"))


def compute_order_frequency(
    monthly_orders: DataFrame, partners: DataFrame
) -> DataFrame:
    """Compute each customer's order frequency from ``count_orders_per_customer_month`` output."""
    customers = monthly_orders.groupBy("customer_id").agg(
        F.sum("orders").alias("order_count"),
        count("*").alias("active_months"),
        F.max("orders").alias("peak_month_orders"),
    )
    return add_customer_columns(customers, partners, "region").select(
        "customer_id",
        "region",
        "order_count",
        "active_months",
        safe_divide("order_count", "active_months").alias("orders_per_month"),
        "peak_month_orders",
    )


def cadence(
    headers: DataFrame, partners: DataFrame, targets: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Count each dealer's months below, within and above its region's target order range.

    Empty months are never materialized: below-target runs are gaps between months on or above it.
    """
    if not all(
        0 <= min_orders <= max_orders for min_orders, max_orders in targets.values()
    ):
        raise ValueError(
            "a target runs from its least to its most orders, and from 0 at least"
        )
    order_ts = col("order_timestamp")
    dated_headers = filter_dated_headers(headers).withColumn(
        "month", year(order_ts) * 12 + F.month(order_ts)
    )
    first_month, last_month = dated_headers.agg(F.min("month"), F.max("month")).first()
    first_month, last_month = (
        (1, 0) if first_month is None else (first_month, last_month)
    )
    target_ranges = {region: lit(list(target)) for region, target in targets.items()}
    min_orders, max_orders = (map_codes("region", target_ranges)[i] for i in (0, 1))
    dealers = partners.filter(
        (col("partner_type") == "dealer") & col("region").isin(*targets)
    )
    dealers = dealers.select(col("partner_id").alias("customer_id"), "region")

    monthly_groups = deduplicate_headers(dated_headers, "customer_id", "month").groupBy(
        "customer_id", "month"
    )
    dealer_months = dealers.join(
        monthly_groups.agg(count("*").alias("orders")), "customer_id", "left"
    )
    order_count = col("orders")
    month_before_start = lit(first_month - 1)
    qualifying_month = when(order_count >= min_orders, col("month"))
    window = Window.partitionBy("customer_id").orderBy("month")
    prev_qualifying_month = F.max(qualifying_month).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    dealer_months = dealer_months.withColumn(
        "gap",
        qualifying_month - coalesce(prev_qualifying_month, month_before_start) - 1,
    )
    months_below = when(
        min_orders > 0, last_month - first_month + 1 - count(qualifying_month)
    ).otherwise(0)
    months_above = count_if(order_count > max_orders)
    longest_gap = greatest(
        F.max("gap"), last_month - coalesce(F.max(qualifying_month), month_before_start)
    )
    verdict = (
        when(count(order_count) == 0, "no_orders")
        .when(F.sum(order_count) < min_orders * count(order_count), "below")
        .when(F.sum(order_count) > max_orders * count(order_count), "above")
        .otherwise("within")
    )
    return dealer_months.groupBy("customer_id", "region").agg(
        months_below.alias("months_below"),
        (last_month - first_month + 1 - months_below - months_above).alias(
            "months_within"
        ),
        months_above.alias("months_above"),
        when(min_orders > 0, longest_gap)
        .otherwise(0)
        .cast("bigint")
        .alias("longest_run_below"),
        (last_month - coalesce(F.max("month"), month_before_start))
        .cast("bigint")
        .alias("silent_months"),
        verdict.alias("verdict"),
    )


def sellable_products(partners: DataFrame, products: DataFrame) -> DataFrame:
    """Pair each dealer with every product in its region's market."""
    dealers = partners.filter(col("partner_type") == "dealer").select(
        col("partner_id").alias("customer_id"), region_market().alias("market")
    )
    product_markets = products.select("product_id", product_market().alias("market"))
    dealer_products = salted_join(
        dealers, product_markets, "market", spread_by="customer_id"
    )
    return dealer_products.select("customer_id", "product_id", "market")


def find_market_mismatches(
    items: DataFrame, headers: DataFrame, products: DataFrame, partners: DataFrame
) -> DataFrame:
    """Return order lines where the product's market differs from the customer's."""
    markets = products.select("product_id", product_market().alias("market"))
    known_markets = markets.filter(col("market").isin(*REGION_MARKETS.values()))
    orders = add_customer_columns(
        deduplicate_headers(headers, "customer_id"), partners, "region"
    )
    lines = lookup_join(
        lookup_join(items, known_markets, ["product_id"], "inner"),
        orders,
        ["order_id"],
        "inner",
    )
    return lines.filter(col("market") != region_market()).select(
        "order_id", "line_number", "product_id", "customer_id", "market", "region"
    )


def find_orders_with_inactive_partner(
    headers: DataFrame, partners: DataFrame
) -> DataFrame:
    """Return each order and ``role`` whose partner is inactive or was invalid on the order date."""
    order_partners = deduplicate_headers(
        headers, "order_timestamp", "customer_id", "location_id"
    ).selectExpr(
        "order_id",
        "date(order_timestamp) AS order_date",
        "stack(2, 'customer', customer_id, 'location', location_id) AS (role, partner_id)",
    )
    reason = (
        when(expr("order_date < valid_from"), "not_yet_valid")
        .when(expr("order_date > valid_to"), "no_longer_valid")
        .when(col("is_active") == "inactive", "inactive")
    )
    matched = lookup_join(order_partners, partners, ["partner_id"], "inner")
    return matched.select(*order_partners.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def build_minimums_by_region(
    partners: DataFrame, minimums: Mapping[str, int] = MINIMUM_ORDER_QUANTITIES
) -> DataFrame:
    """Build the per-dealer lookup table for ``apply_minimum_quantities`` from regional minimums."""
    dealers = partners.filter(col("partner_type") == "dealer")
    minimum = map_codes("region", minimums).cast(QUANTITY_TYPE).alias("minimum")
    return dealers.select(col("partner_id").alias("customer_id"), minimum).dropna()


def apply_minimum_quantities(
    items: DataFrame, headers: DataFrame, minimums: DataFrame
) -> DataFrame:
    """Raise quantities to the customer's ``minimum`` or 1; add ``old_quantity`` and ``changed``."""
    orders = lookup_join(
        deduplicate_headers(headers, "customer_id"), minimums, ["customer_id"], "inner"
    )
    order_minimums = orders.selectExpr("order_id", "minimum AS _minimum")
    quantity = col("quantity")
    minimum = greatest("_minimum", lit(1))
    is_below_minimum = (quantity < minimum).eqNullSafe(True)
    updated_columns = {
        "old_quantity": quantity,
        "quantity": when(is_below_minimum, minimum)
        .otherwise(quantity)
        .cast(QUANTITY_TYPE),
        "changed": is_below_minimum,
    }
    return (
        lookup_join(items, order_minimums, ["order_id"])
        .withColumns(updated_columns)
        .drop("_minimum")
    )
