"""Purchase order amount calculation, validation and rescaling."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    expr,
    inline,
    lit,
    when,
)

from supplyloom.functions.amounts import (
    PRICE_TYPE,
    RATE_TYPE,
    TAX_RATE,
    money,
    null_to_zero,
    total,
    truncate,
    truncated_divide,
)
from supplyloom.functions.ids import map_by_prefix, is_non_empty
from supplyloom.functions.products import map_codes
from supplyloom.operators.audits import AuditResult, run_audit
from supplyloom.operators.joins import lookup_join

LINE_KEY = ["purchase_order_id", "line_number"]

AMOUNT_COLUMNS = (
    "unit_price_ex_tax",
    "line_subtotal_incl_tax",
    "line_subtotal_ex_tax",
    "line_tax_amount",
    "line_shipping_fee_incl_tax",
    "line_discount_incl_tax",
    "line_total_incl_tax",
    "reference_price_ex_tax",
)

# Expected (min, max) unit price in yen by material ID prefix. The longest matching prefix
# takes precedence, so the empty prefix is the default for all other materials.
PRICE_BANDS = {
    "ENG-": (300_000, 700_000),
    "TRN-": (80_000, 200_000),
    "ECU-": (30_000, 80_000),
    "BAT-": (30_000, 80_000),
    "MTR-": (100_000, 250_000),
    "INV-": (50_000, 120_000),
    "MAT-": (500, 2_000),
    "CMP-": (50, 200),
    "ARM-": (20_000, 40_000),
    "INT-": (20_000, 100_000),
    "INT-SEAT-": (20_000, 80_000),
    "": (20_000, 50_000),
}

# Agreed order-to-delivery lead time in days, by supplier category.
LEAD_DAYS = {"tier1_supplier": 7, "tier2_supplier": 14}

# Part price multiplier for each vehicle class, relative to the average.
CLASS_FACTORS = {
    "premium": Decimal("1.5"),
    "suv": Decimal("1.2"),
    "compact": Decimal("0.8"),
}


def deduplicate_lines(po_items: DataFrame, *columns: str) -> DataFrame:
    """Return one row per purchase line with the given columns; duplicates are always identical."""
    return po_items.select(*LINE_KEY, *columns).distinct()


def compute_line_amounts(
    quantity: Column,
    unit_price: Column,
    tax_rate: Column | Decimal,
    surcharge: Column | int = 0,
) -> dict[str, Column]:
    """Compute a line's amounts with tax in whole yen; ``surcharge`` is shipping minus discount."""
    subtotal = F.round(quantity * unit_price, 2)
    tax = truncate(subtotal * tax_rate)
    return {
        "line_subtotal_ex_tax": money(subtotal),
        "line_tax_amount": money(tax),
        "line_subtotal_incl_tax": money(subtotal + tax),
        "line_total_incl_tax": money(subtotal + tax + surcharge),
    }


def compute_order_totals(
    po_items: DataFrame, tax_rate: Decimal = TAX_RATE
) -> DataFrame:
    """Aggregate lines into header totals and reconcile them with the stated order total."""
    lines = deduplicate_lines(
        po_items,
        "line_subtotal_ex_tax",
        "line_shipping_fee_incl_tax",
        "line_tax_amount",
        "line_discount_incl_tax",
        "line_total_incl_tax",
        "order_total_incl_tax",
    )
    shipping_ex_tax = truncated_divide(
        total("line_shipping_fee_incl_tax"), lit(1 + tax_rate)
    )
    computed_total = total("line_total_incl_tax")
    headers = lines.groupBy("purchase_order_id").agg(
        count("*").alias("line_count"),
        money(total("line_subtotal_ex_tax")).alias("subtotal_ex_tax"),
        money(shipping_ex_tax).alias("shipping_fee_ex_tax"),
        money(total("line_tax_amount")).alias("tax_amount"),
        money(total("line_discount_incl_tax")).alias("discount_incl_tax"),
        money(computed_total).alias("total_incl_tax"),
        money(F.max("order_total_incl_tax") - computed_total).alias("difference"),
    )
    return headers.withColumn("consistent", col("difference").eqNullSafe(0))


def audit_amounts(po_items: DataFrame) -> AuditResult:
    """Recompute line amounts from quantity, price and tax rate; report mismatches as violations."""
    inputs = col("quantity"), col("unit_price_ex_tax"), col("line_tax_rate")
    surcharge = null_to_zero("line_shipping_fee_incl_tax") - null_to_zero(
        "line_discount_incl_tax"
    )
    computed = compute_line_amounts(*inputs, surcharge)
    is_checkable = col("computed_line_total_incl_tax").isNotNull()
    differences = concat(
        *(expr(f"""if({name} <=> computed_{name}, array(), array(named_struct(
                    'column_name', '{name}', 'stored_amount', {name},
                    'computed_amount', computed_{name})))""") for name in computed)
    )
    lines = po_items.withColumns(
        {f"computed_{name}": value for name, value in computed.items()}
    )
    lines = lines.withColumn("differences", when(is_checkable, differences))
    has_mismatch = array_size("differences") > 0
    summary, invalid_lines = run_audit(
        deduplicate_lines(lines, "differences"), has_mismatch
    )
    return AuditResult(summary, invalid_lines.select(*LINE_KEY, inline("differences")))


def find_out_of_band_prices(
    po_items: DataFrame, bands: Mapping[str, tuple[int, int]] = PRICE_BANDS
) -> DataFrame:
    """Return lines whose unit price is outside the band for their material ID prefix."""
    sorted_prefixes = sorted(bands, key=len, reverse=True)

    def get_bound(index: int) -> Column:
        rules = [(prefix, bands[prefix][index]) for prefix in sorted_prefixes]
        return map_by_prefix("material_id", rules, None).cast(PRICE_TYPE)

    bounds = {"band_min": get_bound(0), "band_max": get_bound(1)}
    with_bounds = po_items.filter(is_non_empty("material_id")).withColumns(bounds)
    outliers = with_bounds.filter("unit_price_ex_tax NOT BETWEEN band_min AND band_max")
    return deduplicate_lines(outliers, "material_id", "unit_price_ex_tax", *bounds)


def compute_lead_time_compliance(
    po_items: DataFrame, partners: DataFrame, lead_days: Mapping[str, int] = LEAD_DAYS
) -> DataFrame:
    """Count orders per supplier category by how planned lead time compares with the agreed one.

    Each order uses the longest planned lead time of its lines. Orders without dates are excluded.
    """
    planned_days = F.max(datediff("expected_delivery_date", "order_date")).alias(
        "planned_days"
    )
    lead_times = po_items.groupBy("purchase_order_id", "supplier_id").agg(planned_days)
    categories = partners.selectExpr("partner_id AS supplier_id", "partner_category")
    excess_days = col("planned_days") - col("agreed_days")
    return (
        lookup_join(
            lead_times.dropna(subset="planned_days"), categories, ["supplier_id"]
        )
        .withColumn("agreed_days", map_codes("partner_category", lead_days).cast("int"))
        .groupBy("partner_category", "agreed_days")
        .agg(
            count("*").alias("purchase_orders"),
            count_if(excess_days == 0).alias("as_agreed"),
            count_if(excess_days < 0).alias("shorter"),
            count_if(excess_days > 0).alias("longer"),
            avg("planned_days").alias("mean_planned_days"),
        )
    )


def rescale(po_items: DataFrame, factor: Column | Decimal) -> DataFrame:
    """Multiply each amount by ``factor`` and truncate to whole yen; totals are not recomputed."""
    return po_items.withColumns(
        {name: truncate(col(name) * factor).cast(PRICE_TYPE) for name in AMOUNT_COLUMNS}
    )


def rescale_by_product(po_items: DataFrame, factors: DataFrame) -> DataFrame:
    """Apply ``rescale`` with each product's ``factor`` (default 1), which is kept in the output."""
    with_factor = lookup_join(
        po_items, factors.filter(is_non_empty("product_id")), ["product_id"]
    )
    with_factor = with_factor.withColumn(
        "factor", coalesce("factor", lit(1)).cast(RATE_TYPE)
    )
    return rescale(with_factor, col("factor"))


def build_factors_by_class(
    products: DataFrame, class_factors: Mapping[str, Decimal] = CLASS_FACTORS
) -> DataFrame:
    """Build a factor table for ``rescale_by_product`` from each product's vehicle class."""
    return products.select(
        "product_id", map_codes("item_group", class_factors).alias("factor")
    )
