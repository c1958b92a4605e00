"""Bill of materials (BOM) maintenance: summaries, id and name cleanup, and standard components."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    left,
    length,
    lit,
    min_by,
    replace,
    size,
    struct,
    substring_index,
)

from supplyloom.functions.amounts import QUANTITY_TYPE, null_to_zero
from supplyloom.functions.ids import drop_id_segment, split_id, is_non_empty, zero_pad
from supplyloom.functions.products import is_vehicle, map_codes
from supplyloom.operators import ordering
from supplyloom.operators.joins import lookup_join

# "Assembly process": the phrase that the ERP appends to the product name in ``bom_name``.
PROCESS_PHRASE = " 組立工程"

# The interior and suspension components of each vehicle class, with their quantities.
CLASS_COMPONENTS = {
    "compact": (
        ("INT-SEAT-COMPACT", 4),
        ("INT-DASHBOARD-COMPACT", 1),
        ("SUS-STRUT-COMPACT", 2),
    ),
    "minivan": (
        ("INT-SEAT-MINIVAN", 7),
        ("INT-DASHBOARD-MINIVAN", 1),
        ("SUS-STRUT-MINIVAN", 2),
    ),
    "suv": (("INT-SEAT-SUV", 5), ("INT-DASHBOARD-SUV", 1), ("SUS-STRUT-SUV", 2)),
    "premium": (
        ("INT-SEAT-PREMIUM", 5),
        ("INT-DASHBOARD-PREMIUM", 1),
        ("SUS-STRUT-PREMIUM", 2),
    ),
}

ClassComponents = Mapping[str, Sequence[tuple[str, Decimal]]]


def summarize_bom_by_product(bom: DataFrame) -> DataFrame:
    """Count rows, distinct direct components and distinct sites per product."""
    return (
        bom.filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            count("*").alias("bom_rows"),
            count("component_product_id").alias("component_rows"),
            count_distinct("component_product_id").alias("components"),
            count_distinct("site_id").alias("sites"),
        )
    )


def summarize_bom(bom: DataFrame) -> DataFrame:
    """Return one row with the counts of rows, distinct products and distinct components."""
    return bom.agg(
        count("*").alias("bom_rows"),
        count_distinct("product_id").alias("products"),
        count_distinct("component_product_id").alias("components"),
    )


def summarize_component_usage(bom: DataFrame) -> DataFrame:
    """Count rows and distinct parents, sites and suppliers per component; flag critical ones."""
    return (
        bom.filter(col("component_product_id").isNotNull())
        .groupBy("component_product_id")
        .agg(
            count("*").alias("bom_rows"),
            count_distinct("product_id").alias("parents"),
            count_distinct("site_id").alias("sites"),
            count_distinct("supplier_id").alias("suppliers"),
            expr("bool_or(is_critical <=> 'yes') AS critical"),
        )
    )


def drop_site_from_ids(bom: DataFrame) -> DataFrame:
    """Turn 'BOM-AAA-B11-S1-001' into 'BOM-AAA-B11-001', recording ``old_bom_id``."""
    return bom.withColumns(
        {
            "old_bom_id": col("bom_id"),
            "bom_id": drop_id_segment("bom_id", position=4, of=5),
        }
    )


def count_id_collisions(renamed_bom: DataFrame) -> DataFrame:
    """For each row from ``drop_site_from_ids``, count the rows that share its new id."""
    id_counts = renamed_bom.groupBy("bom_id").agg(count("*").alias("shared_by"))
    return lookup_join(renamed_bom, id_counts, ["bom_id"]).selectExpr(
        "old_bom_id AS bom_id",
        "bom_id AS new_bom_id",
        "bom_id != old_bom_id AS changed",
        "shared_by",
    )


def shorten_names(
    bom: DataFrame, products: DataFrame, code_length: int = 3
) -> DataFrame:
    """Drop the process phrase and replace a leading vehicle name with its code; flag ``changed``.

    To avoid a cross join, each distinct name is truncated to the few lengths that vehicle names
    have, and these prefixes are equi-joined to the vehicles. Ties go to the lowest product id.
    """
    vehicles = products.filter(is_vehicle() & is_non_empty("product_name"))
    vehicles = vehicles.selectExpr(
        "product_name AS beginning", "product_id AS vehicle_id"
    )
    prefix_lengths = vehicles.agg(collect_set(length("beginning"))).scalar()
    stripped_bom = bom.withColumn("_text", replace("bom_name", lit(PROCESS_PHRASE)))
    names = (
        stripped_bom.select("_text")
        .distinct()
        .withColumn("length", explode(prefix_lengths))
    )
    code = left("vehicle_id", lit(code_length))
    shortened = concat(code, expr("substr(_text, length + 1)"))
    short_names = (
        names.withColumn("beginning", left("_text", "length"))
        .join(vehicles, "beginning")
        .groupBy("_text")
        .agg(min_by(shortened, "vehicle_id").alias("_short"))
    )
    new_name = coalesce("_short", "_text")
    return (
        lookup_join(stripped_bom, short_names, ["_text"])
        .withColumns(
            {"bom_name": new_name, "changed": ~new_name.eqNullSafe(col("bom_name"))}
        )
        .drop("_text", "_short")
    )


def build_missing_class_components(
    bom: DataFrame, products: DataFrame, components: ClassComponents = CLASS_COMPONENTS
) -> DataFrame:
    """Build BOM rows for the class components that a product is missing at its first site.

    New ids continue from the highest numeric suffix among the existing ids.
    """
    kits = {
        item_group: array(
            *(
                struct(
                    lit(component).alias("component_product_id"),
                    lit(quantity).cast(QUANTITY_TYPE).alias("component_quantity_per"),
                    lit(position).alias("place"),
                )
                for position, (component, quantity) in enumerate(kit)
            )
        )
        for item_group, kit in components.items()
    }
    required = products.select(
        "product_id", "product_name", inline(map_codes("item_group", kits))
    )
    bom_with_site = bom.filter(col("site_id").isNotNull())
    first_rows = ordering.get_first_per_group(bom_with_site, ["product_id"], ["bom_id"])
    first_sites = first_rows.select("product_id", "site_id", "production_process_id")
    join_key = ["product_id", "site_id", "component_product_id"]
    component_ids = [component for kit in components.values() for component, _ in kit]
    existing = (
        bom.filter(col("component_product_id").isin(component_ids))
        .select(*join_key)
        .distinct()
    )
    missing = required.join(first_sites, "product_id").join(
        existing, join_key, "left_anti"
    )
    id_suffix = zero_pad(col("number") + _get_max_id_suffix(bom).scalar(), 3)
    name_prefix = concat(coalesce("product_name", "product_id"), lit(PROCESS_PHRASE))
    new_rows = ordering.add_row_number(
        missing, "number", ["product_id", "place"]
    ).withColumns(
        {
            "bom_id": concat_ws("-", lit("BOM"), "product_id", "site_id", id_suffix),
            "bom_name": concat_ws(" - ", name_prefix, "component_product_id"),
            "component_quantity_uom": lit("EACHES"),
        }
    )
    return new_rows.to(bom.schema)


def _get_max_id_suffix(bom: DataFrame) -> DataFrame:
    suffix = substring_index("bom_id", "-", -1)
    with_numeric_suffix = bom.filter(
        (size(split_id("bom_id")) >= 4) & suffix.rlike(r"\A[0-9]+\z")
    )
    return with_numeric_suffix.agg(
        null_to_zero(F.max(suffix.try_cast("decimal(38,0)")))
    )
