"""Material requirements planning: derive component purchases from vehicle orders and forecasts.

These operators use a single-level bill of materials (BOM); see ``bom_graph`` for multi-level BOMs.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    date_add,
    date_sub,
    desc,
    expr,
    lit,
    row_number,
    when,
    year,
)

from supplyloom.functions.amounts import (
    TAX_RATE,
    money,
    null_to_zero,
    safe_divide,
    total,
    truncate,
    units,
)
from supplyloom.functions.dates import to_calendar_date
from supplyloom.functions.ids import zero_pad
from supplyloom.functions.products import map_codes
from supplyloom.operators import ordering
from supplyloom.operators.fulfilment import ORDER_LINE_KEY
from supplyloom.operators.joins import lookup_join, stack
from supplyloom.operators.orders import left_join_headers
from supplyloom.operators.purchase_orders import compute_line_amounts
from supplyloom.operators.spend import filter_by_material_type, get_part_category
from supplyloom.runtime import measured

MAIN_PLANT = "S000000"
BOM_KEY = ["product_id", "site_id"]
DRAFT_KEY = ["supplier_id", "site_id", "order_date"]


@dataclass(frozen=True)
class PurchaseTerms:
    """Lead time, transit time, payment terms and tax rate for purchase orders.

    ``lead_days`` runs from order to delivery and includes ``transit_days``. ``payment_days`` runs
    from delivery to payment.

    ``lead_days_by_category`` overrides ``lead_days`` for suppliers of the listed categories.
    """

    lead_days: int = 7
    lead_days_by_category: Mapping[str, int] = field(default_factory=dict)
    transit_days: int = 2
    payment_days: int = 30
    tax_rate: Decimal = TAX_RATE

    def with_delivery_date(self, df: DataFrame, partners: DataFrame) -> DataFrame:
        """Add ``expected_delivery_date`` based on each row's order date and supplier lead time."""
        if not self.lead_days_by_category:
            return df.withColumn(
                "expected_delivery_date", date_add("order_date", self.lead_days)
            )
        category_lead_days = map_codes(
            "partner_category", self.lead_days_by_category
        ).cast("int")
        overrides_df = partners.select(
            col("partner_id").alias("supplier_id"), category_lead_days.alias("days")
        )
        delivery_date = date_add("order_date", coalesce("days", lit(self.lead_days)))
        joined_df = lookup_join(
            df, overrides_df.filter("days IS NOT NULL"), ["supplier_id"]
        )
        return joined_df.withColumn("expected_delivery_date", delivery_date).drop(
            "days"
        )


@dataclass(frozen=True)
class Plants:
    """Mapping from ``location_id`` to manufacturing ``site_id``, defaulting to the main plant."""

    site_map: DataFrame
    main_plant: str = MAIN_PLANT

    @classmethod
    def from_partners(
        cls, partners: DataFrame, main_plant: str = MAIN_PLANT
    ) -> "Plants":
        """Create a mapping in which each manufacturing plant maps to itself."""
        plants_df = partners.filter(col("partner_category") == "manufacturing_plant")
        site_map = plants_df.selectExpr(
            "partner_id AS location_id", "partner_id AS site_id"
        )
        return cls(site_map, main_plant)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the manufacturing ``site_id`` for each row's ``location_id``."""
        joined_df = lookup_join(df, self.site_map, ["location_id"])
        return joined_df.withColumn(
            "site_id", coalesce("site_id", lit(self.main_plant))
        )


def build_production_lines(
    items: DataFrame, headers: DataFrame, bom: DataFrame, plants: Plants
) -> DataFrame:
    """Enrich each order line with its plant, order date, BOM size (``bill_size``) and ``outcome``.

    The outcome is 'processed' or a rejection reason: 'no_header', 'no_date' or 'no_bill'.
    """
    headers_df = plants.assign(headers).withColumn(
        "order_date", to_calendar_date("order_timestamp")
    )
    lines_df = left_join_headers(items, headers_df, "site_id", "order_date")
    outcome = (
        when(~col("has_header"), "no_header")
        .when(col("order_date").isNull(), "no_date")
        .when(col("bill_size").isNull(), "no_bill")
        .otherwise("processed")
    )
    bom_sizes_df = bom.groupBy(*BOM_KEY).agg(count("*").alias("bill_size"))
    return lookup_join(lines_df, bom_sizes_df, BOM_KEY).select(
        *ORDER_LINE_KEY,
        *BOM_KEY,
        "quantity",
        "order_date",
        "bill_size",
        outcome.alias("outcome"),
    )


def explode_component_requirements(lines: DataFrame, bom: DataFrame) -> DataFrame:
    """Explode processed lines into one row per BOM row, with the whole-unit ``quantity`` to buy."""
    return _compute_purchase_quantity(
        lookup_join(
            _filter_processed_lines(lines), _select_components(bom), BOM_KEY, "inner"
        )
    )


def build_numbered_requirements(lines: DataFrame, bom: DataFrame) -> DataFrame:
    """Like ``explode_component_requirements``, with a gapless sequence ``number``.

    Requirements are numbered by order, line, BOM row and quantity. Only the input lines are sorted,
    and they need a ``row_id`` as a tiebreaker. A running total of BOM sizes gives each line its
    starting offset, and each requirement adds its position in the BOM. If several rows have the
    same order line key, their requirements interleave: each BOM row reserves one number per
    duplicate of its product, and the duplicates take those numbers in quantity order.
    """
    bom_position = row_number().over(Window.partitionBy(*BOM_KEY).orderBy("bom_id"))
    components_df = _select_components(bom).withColumn("place", bom_position)
    sort_order = [*ORDER_LINE_KEY, "product_id", null_to_zero("quantity"), "row_id"]
    offsets_df = ordering.add_running_total(
        _filter_processed_lines(lines), "end", "bill_size", sort_order
    )
    offsets_df = offsets_df.withColumn("start", col("end") - col("bill_size"))

    line_window = Window.partitionBy(*ORDER_LINE_KEY)
    duplicate_keys_df = measured(
        offsets_df.groupBy(*ORDER_LINE_KEY, *BOM_KEY)
        .agg(count("*").alias("copies"), F.min("start").alias("first"))
        .withColumn("line_rows", F.sum("copies").over(line_window))
        .withColumn("line_start", F.min("first").over(line_window))
        .filter("line_rows > 1")
    )
    range_end = col("line_start") + F.sum("copies").over(line_window.orderBy("bom_id"))
    ranges_df = lookup_join(
        duplicate_keys_df, components_df, BOM_KEY, "inner"
    ).withColumn("last", range_end)
    rank_sql = "((start - first) div bill_size)"
    interleaved_number = expr(
        f"last - if(component_quantity_per < 0, {rank_sql}, copies - 1 - {rank_sql})"
    )
    numbered_duplicates_df = lookup_join(
        offsets_df, ranges_df, [*ORDER_LINE_KEY, *BOM_KEY], "inner"
    ).withColumn("number", interleaved_number)

    unique_lines_df = offsets_df.join(
        duplicate_keys_df.select(*ORDER_LINE_KEY), ORDER_LINE_KEY, "left_anti"
    )
    sequential_number = col("start") + col("place")
    numbered_unique_df = lookup_join(
        unique_lines_df, components_df, BOM_KEY, "inner"
    ).withColumn("number", sequential_number)
    return _compute_purchase_quantity(
        stack([numbered_unique_df, numbered_duplicates_df])
    )


def _filter_processed_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("outcome") == "processed").drop("outcome")


def _select_components(bom: DataFrame) -> DataFrame:
    material_id = col("component_product_id").alias("material_id")
    return bom.select(
        *BOM_KEY, "bom_id", material_id, "component_quantity_per", "supplier_id"
    )


def _compute_purchase_quantity(exploded_df: DataFrame) -> DataFrame:
    required_qty = null_to_zero(
        truncate(col("quantity") * col("component_quantity_per"))
    )
    return exploded_df.withColumn("quantity", required_qty).drop(
        "component_quantity_per", "bill_size"
    )


def purchase_order_id(number: Column) -> Column:
    """Format a purchase order ID from the year of ``order_date`` and the zero-padded ``number``."""
    return concat_ws("-", lit("PO"), year("order_date"), zero_pad(number, 6))


def schedule_purchases(
    requirements: DataFrame, partners: DataFrame, terms: PurchaseTerms = PurchaseTerms()
) -> DataFrame:
    """Create a purchase order with ship and delivery dates per ``build_numbered_requirements`` row."""
    return terms.with_delivery_date(requirements, partners).select(
        purchase_order_id(col("number")).alias("purchase_order_id"),
        *ORDER_LINE_KEY,
        *BOM_KEY,
        "bom_id",
        "material_id",
        "quantity",
        "order_date",
        "expected_delivery_date",
        date_sub("expected_delivery_date", terms.transit_days).alias("ship_date"),
    )


def get_latest_prices(po_items: DataFrame) -> DataFrame:
    """Return each material's latest unit price, breaking same-day ties by lowest price."""
    prices_df = po_items.select(
        "material_id", "order_date", "unit_price_ex_tax"
    ).dropna()
    sort_order = [desc("order_date"), "unit_price_ex_tax"]
    return ordering.get_first_per_group(prices_df, ["material_id"], sort_order).drop(
        "order_date"
    )


def compute_weighted_average_prices(po_items: DataFrame) -> DataFrame:
    """Compute the quantity-weighted average ``unit_cost`` of each direct material."""
    priced_df = filter_by_material_type(po_items, "direct").filter(
        "quantity > 0 AND unit_price_ex_tax IS NOT NULL"
    )
    weighted_avg = safe_divide(
        F.sum(col("quantity") * col("unit_price_ex_tax")), F.sum("quantity")
    )
    return priced_df.groupBy("material_id").agg(weighted_avg.alias("unit_cost"))


def price_requirements(requirements: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the unit price and an ``outcome``: 'drafted', or why the requirement cannot be ordered."""
    outcome = (
        when(col("supplier_id").isNull(), "no_supplier")
        .when(col("unit_price_ex_tax").isNull(), "no_price")
        .when(col("quantity") <= 0, "no_quantity")
        .otherwise("drafted")
    )
    return lookup_join(requirements, prices, ["material_id"]).withColumn(
        "outcome", outcome
    )


def build_draft_lines(
    priced_requirements: DataFrame, terms: PurchaseTerms = PurchaseTerms()
) -> DataFrame:
    """Convert orderable requirements to purchase order lines with a category and amounts."""
    orderable_df = priced_requirements.filter(col("outcome") == "drafted")
    return add_category_and_amounts(orderable_df.drop("outcome"), terms)


def add_category_and_amounts(lines: DataFrame, terms: PurchaseTerms) -> DataFrame:
    """Derive each purchase line's category and amounts from its material, quantity and unit price."""
    amounts = compute_line_amounts(
        col("quantity"), col("unit_price_ex_tax"), terms.tax_rate
    )
    return lines.withColumns({"material_category": get_part_category(), **amounts})


def build_draft_headers(
    lines: DataFrame, partners: DataFrame, terms: PurchaseTerms = PurchaseTerms()
) -> DataFrame:
    """Build one purchase order header per supplier, site and day, with totals and due dates."""
    subtotal = total("line_subtotal_ex_tax")
    tax = total("line_tax_amount")
    totals_df = lines.groupBy(*DRAFT_KEY).agg(
        count("*").alias("line_count"),
        money(subtotal).alias("subtotal_ex_tax"),
        money(tax).alias("tax_amount"),
        money(subtotal + tax).alias("total_incl_tax"),
    )
    payment_date = date_add("expected_delivery_date", terms.payment_days)
    return terms.with_delivery_date(totals_df, partners).withColumn(
        "payment_date", payment_date
    )


def compute_build_quantities(
    forecasts: DataFrame, stock: DataFrame, plants: Plants, weeks_of_supply: int
) -> DataFrame:
    """Compute whole vehicles to build per product and plant so each site has ``weeks_of_supply``.

    Each site's median weekly forecast is netted against its own stock. Surplus stock is not
    transferred between sites.
    """
    forecast_df = forecasts.withColumnRenamed("site_id", "location_id")
    shortfalls_df = (
        forecast_df.join(stock, ["product_id", "location_id"], "left")
        .withColumn(
            "missing",
            ceil(col("p50") * weeks_of_supply - null_to_zero("stock")).cast("bigint"),
        )
        .filter(col("missing") > 0)
    )
    plant_shortfalls_df = plants.assign(shortfalls_df)
    return plant_shortfalls_df.groupBy(*BOM_KEY).agg(
        F.sum("missing").alias("build_quantity")
    )


def filter_complete_bom_rows(bom: DataFrame) -> DataFrame:
    """Drop BOM rows with a null component or quantity."""
    return bom.dropna(subset=["component_product_id", "component_quantity_per"])


def plan_component_requirements(
    build_quantities: DataFrame, bom: DataFrame
) -> DataFrame:
    """Sum the required quantity per plant and component from ``compute_build_quantities`` output."""
    required_qty = col("build_quantity") * col("component_quantity_per")
    return (
        lookup_join(filter_complete_bom_rows(bom), build_quantities, BOM_KEY, "inner")
        .groupBy(col("site_id").alias("plant_id"), "component_product_id")
        .agg(
            units(F.sum(required_qty)).alias("required_quantity"),
            count_distinct("product_id").alias("products"),
        )
    )
