"""Spend analysis and supplier performance metrics based on purchase order lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from supplyloom.functions.amounts import money, safe_divide, total, sum_where, units
from supplyloom.functions.dates import year_month
from supplyloom.functions.ids import map_by_prefix, empty_to_null, is_non_empty
from supplyloom.operators import ordering
from supplyloom.operators.joins import labels, lookup_join, merge_totals_by_key
from supplyloom.operators.purchase_orders import deduplicate_lines
from supplyloom.runtime import checkpoint

# Maps material ID prefixes to part categories; the first match is used.
PART_CATEGORIES = (
    ("ENG-", "Engine Parts"),
    ("TRN-", "Transmission Parts"),
    ("ECU-", "Electronic Control Units"),
    ("BAT-", "Battery Components"),
    ("MTR-", "Motor Components"),
    ("INV-", "Inverter Components"),
    ("MAT-", "Raw Materials"),
    ("CMP-", "Electronic Components"),
    ("EXH-", "Exhaust Parts"),
    ("MFL-", "Muffler Parts"),
    ("ARM-", "Suspension Arms"),
    ("INT-", "Interior Parts"),
    ("SUS-", "Suspension Systems"),
)
OTHER_PARTS = "Other Parts"

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_LG_K = 14


def _amount() -> Column:
    return money(total("line_total_incl_tax"))


def _build_spend_aggregates() -> list[Column]:
    return [count("*").alias("line_count"), _amount().alias("amount")]


def get_part_category(rules: Sequence[tuple[str, str]] = PART_CATEGORIES) -> Column:
    """Map the ``material_id`` prefix to a part category."""
    return map_by_prefix("material_id", rules, OTHER_PARTS)


def filter_by_material_type(po_items: DataFrame, material_type: str) -> DataFrame:
    """Filter lines by material type: 'direct' (used in vehicles) or 'indirect' (supplies)."""
    return po_items.filter(col("material_type") == material_type)


def summarize_extract_health(po_items: DataFrame) -> DataFrame:
    """Return one row of sanity-check metrics on an extract's size, amounts, dates and keys."""
    return po_items.agg(
        count("*").alias("row_count"),
        count_if(col("material_type") == "direct").alias("direct_rows"),
        count_if(~is_non_empty("material_id")).alias("empty_material_id"),
        count_if(~is_non_empty("product_id")).alias("empty_product_id"),
        count_distinct(empty_to_null("supplier_id")).alias("suppliers"),
        count_distinct(empty_to_null("material_id")).alias("materials"),
        _amount().alias("total_amount"),
        safe_divide(_amount(), count("*")).alias("mean_amount"),
        F.min("ship_date").alias("first_ship_date"),
        F.max("ship_date").alias("last_ship_date"),
    )


def summarize_by_material_type(po_items: DataFrame) -> DataFrame:
    """Aggregate spend by material type and indirect spend by category, with their shares."""
    material_type = col("material_type")
    category = when(
        material_type == "indirect", coalesce("material_category", lit("unknown"))
    )
    spend = checkpoint(
        po_items.filter(material_type.isin("direct", "indirect"))
        .groupBy(material_type, category.alias("category"))
        .agg(*_build_spend_aggregates())
    )
    direct, indirect = (
        filter_by_material_type(spend, name).agg(total("amount")).scalar()
        for name in ("direct", "indirect")
    )
    denominator = when(col("breakdown") == "type", direct + indirect).otherwise(
        indirect
    )
    return (
        spend.selectExpr(
            "*",
            "stack(2, 'type', material_type, 'category', category) AS (breakdown, label)",
        )
        .filter(col("label").isNotNull())
        .groupBy("breakdown", "label")
        .agg(F.sum("line_count").alias("line_count"), F.sum("amount").alias("amount"))
        .withColumns(
            {
                "share": safe_divide("amount", denominator),
                "ratio_to_direct": safe_divide("amount", direct),
            }
        )
    )


def summarize_by_purchase_order(po_items: DataFrame) -> DataFrame:
    """Return the line count and total amount per purchase order."""
    return po_items.groupBy("purchase_order_id").agg(*_build_spend_aggregates())


def summarize_by_part_category(
    po_items: DataFrame, rules: Sequence[tuple[str, str]] = PART_CATEGORIES
) -> DataFrame:
    """Return the line count, distinct material count and total amount per part category."""
    material_spend = po_items.groupBy("material_id").agg(*_build_spend_aggregates())
    return material_spend.groupBy(get_part_category(rules).alias("category")).agg(
        F.sum("line_count").alias("line_count"),
        count_if(is_non_empty("material_id")).alias("materials"),
        F.sum("amount").alias("amount"),
    )


def summarize_by_product(po_items: DataFrame) -> DataFrame:
    """Return the line count and total amount per product the materials were purchased for."""
    return (
        po_items.filter(is_non_empty("product_id"))
        .groupBy("product_id")
        .agg(*_build_spend_aggregates())
    )


def get_most_purchased_products(po_items: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` products by purchase line count, breaking ties by lowest ID."""
    order_by = [desc("line_count"), "product_id"]
    top_products = ordering.get_top_n(
        summarize_by_product(po_items), n, order_by, "place"
    )
    return top_products.select("product_id", "place", "line_count", "amount")


def compute_unit_costs(po_items: DataFrame, order_items: DataFrame) -> DataFrame:
    """Compute the purchase cost per ordered unit for products with both purchases and orders."""
    ordered_units = order_items.groupBy("product_id").agg(
        units(total("quantity")).alias("ordered_units")
    )
    joined = summarize_by_product(po_items).join(
        ordered_units.filter(col("ordered_units") > 0), "product_id"
    )
    return joined.select(
        "product_id",
        col("line_count").alias("purchase_lines"),
        col("amount").alias("purchase_amount"),
        "ordered_units",
        safe_divide("amount", "ordered_units").alias("cost_per_unit"),
    )


def estimate_order_costs(order_items: DataFrame, unit_costs: DataFrame) -> DataFrame:
    """Estimate the component cost per order and product from ``compute_unit_costs`` output."""
    quantity = units(total("quantity")).alias("quantity")
    order_quantities = order_items.groupBy("order_id", "product_id").agg(quantity)
    joined = lookup_join(
        order_quantities,
        unit_costs.select("product_id", "cost_per_unit"),
        ["product_id"],
        "inner",
    )
    return joined.withColumn("estimated_cost", col("quantity") * col("cost_per_unit"))


def supplier_scorecard(po_items: DataFrame, partners: DataFrame) -> DataFrame:
    """Compute spend, on-time rate and fill rate per supplier and year.

    Cancelled orders are excluded.
    """
    keys = ["supplier_id", "order_year"]
    lines = (
        po_items.filter(~col("order_status").eqNullSafe("cancelled"))
        .filter("supplier_id IS NOT NULL AND order_date IS NOT NULL")
        .selectExpr(
            "supplier_id",
            "year(order_date) AS order_year",
            "purchase_order_id",
            "line_number",
            "line_total_incl_tax",
            "quantity",
            "received_quantity",
            "datediff(received_date, expected_delivery_date) AS days_late",
        )
        .distinct()
    )
    is_received = "days_late IS NOT NULL"
    received_lines = count("days_late")
    fill_rate = safe_divide(
        sum_where("received_quantity", is_received), sum_where("quantity", is_received)
    )
    total_days_late = sum_where("days_late", "days_late > 0")
    scores = checkpoint(
        lines.groupBy(*keys).agg(
            count_distinct("purchase_order_id").alias("purchase_orders"),
            _amount().alias("spend"),
            received_lines.alias("received_lines"),
            safe_divide(expr("count_if(days_late <= 0)"), received_lines).alias(
                "on_time_rate"
            ),
            safe_divide(total_days_late, received_lines).alias("mean_days_late"),
            fill_rate.alias("fill_rate"),
        )
    )
    yearly_spend = scores.groupBy("order_year").agg(F.sum("spend").alias("year_spend"))
    categories = partners.selectExpr("partner_id AS supplier_id", "partner_category")
    return lookup_join(
        lookup_join(scores, categories, ["supplier_id"]), yearly_spend, ["order_year"]
    ).select(
        *keys,
        "partner_category",
        "purchase_orders",
        "spend",
        safe_divide("spend", "year_spend").alias("spend_share"),
        "received_lines",
        "on_time_rate",
        "mean_days_late",
        "fill_rate",
    )


def estimate_distinct_counts(po_items: DataFrame) -> DataFrame:
    """Estimate distinct orders, suppliers and supplier-material pairs by month, year and overall.

    HyperLogLog sketches are built once per month, then unioned for the yearly and overall counts.
    """

    def estimate_cardinality(name: str) -> Column:
        # The estimate of a sketch that has never been merged depends on insertion order.
        # Unioning it with itself makes the result depend only on the set of values.
        merged = hll_union_agg(name)
        return hll_sketch_estimate(hll_union(merged, merged)).alias(name)

    has_both_ids = is_non_empty("supplier_id") & is_non_empty("material_id")
    sketch_inputs = {
        "purchase_orders": empty_to_null("purchase_order_id"),
        "suppliers": empty_to_null("supplier_id"),
        "supplier_materials": when(
            has_both_ids, xxhash64("supplier_id", "material_id")
        ),
    }
    monthly_sketches = (
        po_items.filter(col("order_date").isNotNull())
        .groupBy(year_month("order_date").alias("month"))
        .agg(
            count("*").alias("line_count"),
            *(
                hll_sketch_agg(value, _SKETCH_LG_K).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )
    period_sketches = monthly_sketches.selectExpr(
        "*", "explode(array(month, left(month, 4), 'all')) AS period_label"
    )
    estimates = period_sketches.groupBy("period_label").agg(
        F.sum("line_count").alias("line_count"),
        *map(estimate_cardinality, sketch_inputs),
    )
    overall_label = labels(po_items.sparkSession, "period_label", ["all"])
    return merge_totals_by_key(["period_label"], estimates, overall_label)


def build_location_ledger(po_items: DataFrame) -> DataFrame:
    """Compute ordered, received and paid amounts and closing balances per location and month.

    Each line posts its amount once per event, and the balances are running totals of the postings.
    """
    date_cols = ["order_date", "received_date", "payment_date"]
    valid_items = po_items.filter(
        "order_date IS NOT NULL AND NOT order_status <=> 'cancelled'"
    )
    lines = deduplicate_lines(
        valid_items, "location_id", "material_type", "line_total_incl_tax", *date_cols
    )

    def build_event(name: str, *required_dates: str) -> Column:
        has_occurred = expr(
            " AND ".join(f"{date_col} IS NOT NULL" for date_col in required_dates)
        )
        month = when(has_occurred, year_month(greatest("order_date", *required_dates)))
        return struct(lit(name).alias("event"), month.alias("year_month"))

    events = array(
        build_event("ordered", "order_date"),
        build_event("received", "received_date"),
        build_event("paid", "payment_date"),
        build_event("settled", "received_date", "payment_date"),
    )
    posting_rules = {
        "spend": "event = 'ordered'",
        "direct_spend": "event = 'ordered' AND material_type = 'direct'",
        "indirect_spend": "event = 'ordered' AND material_type = 'indirect'",
        "received_amount": "event = 'received'",
        "paid_amount": "event = 'paid'",
        "settled": "event = 'settled'",
    }
    postings = lines.select("*", inline(events)).filter("year_month IS NOT NULL")
    monthly_totals = postings.groupBy("location_id", "year_month").agg(
        *(
            money(sum_where("line_total_incl_tax", rule)).alias(name)
            for name, rule in posting_rules.items()
        )
    )
    running_window = Window.partitionBy("location_id").orderBy("year_month")
    balance_deltas = {
        "on_order": "spend - received_amount",
        "payable": "received_amount - settled",
    }
    balances = {
        name: money(F.sum(expr(delta)).over(running_window))
        for name, delta in balance_deltas.items()
    }
    return monthly_totals.withColumns(balances).drop("settled")
