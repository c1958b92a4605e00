"""Jobs that profile, correct, extend and traverse bills of materials (BOMs)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from supplyloom.operators import bom, bom_graph, materials, orders
from supplyloom.operators.bom import ClassComponents
from supplyloom.plans import quality_check
from supplyloom.runtime import measured
from supplyloom.sources.bronze import ORDER_TABLES, Bronze
from supplyloom.sources.output import Output


def bom_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the size of each product's BOM.

    Returns one row per parent, across all sites and one level deep. More component rows than
    components means that some are listed at multiple sites or duplicated. Also writes the overall
    ``bom_totals``.
    """
    bom_master = Bronze(spark, input_dir).bom_master
    written = Output(spark, output_dir).write_all(
        bom_profile=bom.summarize_bom_by_product(bom_master),
        bom_totals=bom.summarize_bom(bom_master),
    )
    return written["bom_profile"]


def component_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how widely each component is used and how many suppliers provide it.

    Returns one row per component, based on the BOMs that list it directly. Single-sourced critical
    parts with many parents are where a missed delivery stops the most production lines.
    """
    return bom.summarize_component_usage(Bronze(spark, input_dir).bom_master)


def fix_bom_ids(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove the site segment from BOM IDs and report the resulting ID collisions.

    Only IDs with five dash-separated segments change: the fourth is removed. Writes the corrected
    ``bom_master`` and logs the old and new IDs to ``renamed_bom_ids``.
    """
    renamed = bom.drop_site_from_ids(Bronze(spark, input_dir).whole("bom_master"))
    output = Output(spark, output_dir)
    changes = renamed.filter("bom_id != old_bom_id")
    output.log_changes("renamed_bom_ids", changes.select("old_bom_id", "bom_id"))
    output.table("bom_master").rewrite(renamed.drop("old_bom_id"))
    return bom.count_id_collisions(renamed)


def fix_bom_names(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Shorten BOM names to the vehicle code and component.

    Removes the assembly process phrase and replaces a leading vehicle name with the first three
    characters of its product ID. Names are matched literally. Writes the corrected ``bom_master``.
    """
    bronze = Bronze(spark, input_dir)
    shortened = measured(
        bom.shorten_names(bronze.whole("bom_master"), bronze.item_master)
    )
    Output(spark, output_dir).table("bom_master").rewrite(shortened.drop("changed"))
    return shortened.select("bom_id", "bom_name", "changed")


def extend_bom(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    components: ClassComponents = bom.CLASS_COMPONENTS,
) -> DataFrame:
    """Append each vehicle class's standard components to the stored ``bom_master``.

    New rows use the site of the product's lowest BOM ID and are numbered after the highest existing
    ID. The first run initializes the table from the input. Components already listed are skipped,
    so the job is idempotent. Returns all rows, with the new ones flagged as ``added``.
    """
    bronze = Bronze(spark, input_dir)
    table = Output(spark, output_dir).table("bom_master")
    bom_master = (
        table.read() if table.exists() else table.replace(bronze.whole("bom_master"))
    )
    new_rows = bom.build_missing_class_components(
        bom_master, bronze.item_master, components
    )
    table.append(new_rows)
    output_cols = [
        "bom_id",
        "product_id",
        "site_id",
        "component_product_id",
        "component_quantity_per",
    ]
    existing_rows = bom_master.select(*output_cols, lit(False).alias("added"))
    return existing_rows.unionByName(
        new_rows.select(*output_cols, lit(True).alias("added"))
    )


def multi_level_bom(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten each finished product's multi-level BOM into its purchased components.

    Returns one row per site, top-level product and purchased component, with the quantity per unit,
    the number of paths to the component and the longest path length. Products that contain a cycle
    cannot be flattened and are written to ``bom_roots_with_loops``.
    """
    flattened = bom_graph.flatten(Bronze(spark, input_dir).bom_master)
    written = Output(spark, output_dir).write_all(
        multi_level_bom=flattened.components,
        bom_roots_with_loops=flattened.looping_roots,
    )
    return written["multi_level_bom"]


@quality_check("on_loop")
def bom_levels_and_loops(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each item's planning level in each site's BOMs and detect cycles.

    Returns one row per site and item. ``low_level_code`` is the item's maximum depth below any
    product, so planning level by level collects all demand for an item before planning the item
    itself. It is null for items in or below a cycle.
    """
    return bom_graph.compute_levels_and_cycles(Bronze(spark, input_dir).bom_master)


def bom_cost_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up the material cost of every product and assembly per site from purchase prices.

    A purchased component costs its quantity-weighted average price across all direct purchases. A
    component with no purchases costs 0 and sets ``fully_priced`` to false on all its ancestors.
    Ancestors of a cycle get no cost.
    """
    bom_master, po_items = Bronze(spark, input_dir).tables("bom_master", "po_item")
    return bom_graph.roll_up_costs(
        bom_master, materials.compute_weighted_average_prices(po_items)
    )


def critical_supplier_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the products, sites and ordered vehicles that depend on each supplier's critical parts.

    Returns one row per supplier. A product or assembly at a site depends on a supplier if one of
    the supplier's critical parts appears at any level of its BOM. It is counted once, regardless of
    the number of paths.
    """
    items, headers, bom_master = Bronze(spark, input_dir).tables(
        *ORDER_TABLES, "bom_master"
    )
    order_lines = orders.join_headers(items, headers, "location_id")
    return bom_graph.compute_supplier_exposure(
        bom_graph.find_supplier_dependencies(bom_master), order_lines
    )
