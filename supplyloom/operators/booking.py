"""Convert draft purchase lines into numbered orders that match the purchase table schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    substring_index,
    when,
)

from supplyloom.functions.amounts import money, null_to_zero, total
from supplyloom.operators import materials, ordering
from supplyloom.operators.fulfilment import ORDER_LINE_KEY
from supplyloom.operators.joins import lookup_join, merge_totals_by_key, stack
from supplyloom.operators.materials import PurchaseTerms, purchase_order_id
from supplyloom.runtime import measured
from supplyloom.sources.schemas import schema_of

CURRENCY = "JPY"

# Identifies the sales order line and BOM row that a purchase line was booked for.
REQUIREMENT_KEY = ["sales_order_id", "sales_line_number", "bom_id"]

_PURCHASE_ORDER_KEY = ["order_date", "location_id", "supplier_id"]


def rename_sales_keys(requirements: DataFrame) -> DataFrame:
    """Rename the sales keys of component requirements so they don't collide with purchase keys."""
    return requirements.withColumnsRenamed(
        {**dict(zip(ORDER_LINE_KEY, REQUIREMENT_KEY)), "site_id": "location_id"}
    )


def mark_already_booked(
    priced_requirements: DataFrame, journal: DataFrame
) -> DataFrame:
    """Mark one requirement as 'booked_before' for each journal line with its key and quantity.

    An order line may recur with the same or a different quantity, and each row is a separate
    requirement. Row numbers are only needed for groups of duplicates that are partially booked.
    """
    match_key = [*REQUIREMENT_KEY, "quantity"]
    sides = priced_requirements.selectExpr(
        *match_key, "1 AS needed"
    ), journal.selectExpr(*match_key, "1 AS booked")
    with_counts = lookup_join(
        priced_requirements, merge_totals_by_key(match_key, *sides), match_key, "inner"
    )
    is_partially_booked = expr("booked BETWEEN 1 AND needed - 1")
    duplicates = ordering.add_row_id(with_counts.filter(is_partially_booked))
    numbered = ordering.add_row_number(duplicates, "occurrence", ["row_id"], match_key)
    outcome = expr("if(coalesce(occurrence, 1) <= booked, 'booked_before', outcome)")
    marked = stack([with_counts.filter(~is_partially_booked), numbered]).withColumn(
        "outcome", outcome
    )
    return marked.select(*priced_requirements.columns)


def get_max_order_number(*tables: DataFrame) -> int:
    """Return the highest numeric suffix (after the last dash) of any purchase order id, or 0."""
    suffix = substring_index("purchase_order_id", "-", -1)
    number = when(suffix.rlike(r"\A[0-9]+\z"), suffix.try_cast("decimal(38,0)"))
    ids = stack(df.select("purchase_order_id") for df in tables)
    return int(ids.agg(null_to_zero(F.max(number))).first()[0])


def build_po_lines(
    drafts: DataFrame,
    partners: DataFrame,
    last_number: int,
    terms: PurchaseTerms = PurchaseTerms(),
) -> DataFrame:
    """Build ``po_item`` rows plus ``REQUIREMENT_KEY``, one order per date, location and supplier.

    Order numbers continue from ``last_number`` in that sort order. ``drafts`` is read several
    times. Unless an order is very large, the lines are shuffled only once: the join to orders
    reuses the partitioning from line numbering. Category and amounts are recomputed from ``terms``
    instead of being carried through the shuffle.
    """
    order_total = total("line_total_incl_tax").alias("order_total_incl_tax")
    totals = measured(
        drafts.groupBy(*_PURCHASE_ORDER_KEY).agg(
            order_total, count("*").alias("row_count")
        )
    )
    orders = ordering.add_row_number(
        totals.drop("row_count"), "number", _PURCHASE_ORDER_KEY
    )
    orders = terms.with_delivery_date(orders, partners)
    suppliers = partners.selectExpr(
        "partner_id AS supplier_id", "partner_name AS supplier_name"
    )
    order_number = col("number") + lit(str(last_number)).cast("decimal(38,0)")
    orders = lookup_join(orders, suppliers, ["supplier_id"])
    orders = orders.withColumn("purchase_order_id", purchase_order_id(order_number))
    sort_columns = ["product_id", "material_id", "quantity", *REQUIREMENT_KEY]
    lines = ordering.add_row_number_by_group(
        drafts, "line_number", sort_columns, _PURCHASE_ORDER_KEY, totals
    )
    lines = materials.add_category_and_amounts(
        lines.join(orders, _PURCHASE_ORDER_KEY, "left"), terms
    )
    constants = {
        "material_type": "direct",
        "currency": CURRENCY,
        "order_status": "confirmed",
        "receiving_status": "pending",
        "line_tax_rate": terms.tax_rate,
        "line_shipping_fee_incl_tax": 0,
        "line_discount_incl_tax": 0,
    }
    lines = lines.withColumns({name: lit(value) for name, value in constants.items()})
    return _conform_to_schema(lines, "po_item", *REQUIREMENT_KEY)


def build_po_headers(lines: DataFrame) -> DataFrame:
    """Build one ``po_header`` row per order in the output of ``build_po_lines``."""
    header_columns = {
        "purchase_order_number": col("purchase_order_id"),
        "account_group": lit("production"),
    }
    return _conform_to_schema(
        lines.filter("line_number = 1").withColumns(header_columns), "po_header"
    )


def summary(lines: DataFrame) -> DataFrame:
    """Summarize the output of ``build_po_lines`` in one row: counts, total and date range."""
    return lines.agg(
        count_if(col("line_number") == 1).alias("orders"),
        count("*").alias("lines"),
        money(total("line_total_incl_tax")).alias("total_incl_tax"),
        count_distinct("supplier_id").alias("suppliers"),
        count_distinct("location_id").alias("locations"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def _conform_to_schema(df: DataFrame, table: str, *extra_columns: str) -> DataFrame:
    """Cast to the table's schema, filling missing columns with null; keep ``extra_columns``."""
    schema = schema_of(table)
    filled = df.withColumns(
        dict.fromkeys(set(schema.names) - set(df.columns), lit(None))
    )
    return filled.select(
        *(col(field.name).cast(field.dataType) for field in schema), *extra_columns
    )
