"""Graph algorithms for bills of materials (BOMs) of any depth, including those with cycles.

One site may hold much of the graph, so no site is ever loaded into a single task. Each operator
iteratively joins across all sites, one level per iteration, and checkpoints between iterations.
Converging paths are aggregated at every level, so cost scales with edges rather than paths.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_distinct, lit, struct, when

from supplyloom.functions.amounts import total, units
from supplyloom.operators.joins import lookup_join, flag_key_exists, stack
from supplyloom.runtime import checkpoint, checkpoint_and_count, measured

ITEM_KEY = ["site_id", "item_id"]
PARENT_KEY = ["site_id", "parent"]
COMPONENT_KEY = ["site_id", "component"]


class TopologicalLayers(NamedTuple):
    """Each parent's height above its deepest leaf, and the edges that lead into a cycle."""

    heights: DataFrame
    tallest: int
    looping_links: DataFrame


class BomHierarchy(NamedTuple):
    """The edges of parents that cannot reach a cycle, and the parents that can.

    In both, ``is_assembly`` marks a parent that is itself a component. Edges also have the
    parent's ``height`` and ``to_assembly``, which is false for an edge to a purchased component.
    """

    links: DataFrame
    tallest: int
    looping_parents: DataFrame


class FlattenedBom(NamedTuple):
    """Purchased components per finished product, and the finished products that contain a cycle."""

    components: DataFrame
    looping_roots: DataFrame


def links(bom: DataFrame) -> DataFrame:
    """Return the complete BOM rows as edges from ``parent`` to ``component`` at a site."""
    edges = bom.selectExpr(
        "site_id",
        "product_id AS parent",
        "component_product_id AS component",
        "component_quantity_per",
        "supplier_id",
        "is_critical",
    )
    return edges.dropna(subset=[*PARENT_KEY, "component", "component_quantity_per"])


def aggregate_edges(bom: DataFrame) -> DataFrame:
    """Return one edge per site, parent and component, with its total quantity and row count."""
    grouped = links(bom).groupBy(*PARENT_KEY, "component")
    quantity_per_parent = F.sum("component_quantity_per").cast("double")
    return checkpoint(
        grouped.agg(
            quantity_per_parent.alias("per_parent"), F.count("*").alias("link_rows")
        )
    )


def compute_topological_layers(edges: DataFrame) -> TopologicalLayers:
    """Layer the graph bottom-up by iteratively removing the edges that point to a leaf.

    A parent's ``height`` is the iteration that removes its last edge. Edges that are never removed
    lead into a cycle, and their parents have a null height. ``edges`` is read several times.
    """
    remaining = edges.select(*PARENT_KEY, "component")
    edge_count = None
    layers = []
    while edge_count != 0:
        non_leaf_edges, non_leaf_count = checkpoint_and_count(
            _filter_edges_to_assemblies(remaining)
        )
        if non_leaf_count == edge_count:
            break
        layers.append(
            remaining.select(*PARENT_KEY, lit(len(layers) + 1).alias("stage"))
        )
        remaining = non_leaf_edges
        edge_count = non_leaf_count
    all_layers = stack(
        [*layers, remaining.select(*PARENT_KEY, lit(None).cast("int").alias("stage"))]
    )
    height = when(F.count("stage") == F.count("*"), F.max("stage"))
    return TopologicalLayers(
        all_layers.groupBy(*PARENT_KEY).agg(height.alias("height")),
        len(layers),
        remaining,
    )


def build_hierarchy(bom: DataFrame) -> BomHierarchy:
    """Prepare the BOM for bottom-up traversal from the purchased components."""
    edges = aggregate_edges(bom)
    layers = compute_topological_layers(edges)
    parents = checkpoint(
        flag_key_exists(
            layers.heights, _reverse_edges(edges), PARENT_KEY, "is_assembly"
        )
    )
    acyclic_edges = lookup_join(
        edges, parents.filter("height IS NOT NULL"), PARENT_KEY, "inner"
    )
    assemblies = parents.selectExpr(
        "site_id", "parent AS component", "true AS to_assembly"
    )
    flagged_edges = lookup_join(acyclic_edges, assemblies, COMPONENT_KEY).fillna(
        False, "to_assembly"
    )
    return BomHierarchy(
        checkpoint(flagged_edges), layers.tallest, parents.filter("height IS NULL")
    )


def flatten(bom: DataFrame) -> FlattenedBom:
    """Compute total quantity, path count and maximum depth per root and purchased component."""
    hierarchy = build_hierarchy(bom)
    leaf_values = hierarchy.links.filter("NOT to_assembly").selectExpr(
        "*",
        "component AS component_product_id",
        "per_parent AS quantity_per_unit",
        "link_rows AS path_count",
        "1 AS max_depth",
    )
    measures = {
        "quantity_per_unit": (col("quantity_per_unit") * col("per_parent"), F.sum),
        "path_count": (col("path_count") * col("link_rows"), F.sum),
        "max_depth": (col("max_depth") + 1, F.max),
    }
    totals = _roll_up(hierarchy, leaf_values, measures, ["component_product_id"])

    def select_roots(df: DataFrame) -> DataFrame:
        roots = df.filter("NOT is_assembly").drop("is_assembly", "height")
        return roots.withColumnRenamed("parent", "product_id")

    return FlattenedBom(select_roots(totals), select_roots(hierarchy.looping_parents))


def roll_up_costs(bom: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each parent's material cost from the ``unit_cost`` per purchased ``material_id``.

    Unpriced components cost 0 and set ``fully_priced`` to false. Both columns are null for parents
    that can reach a cycle.
    """
    hierarchy = build_hierarchy(bom)
    prices = prices.withColumnRenamed("material_id", "component")
    leaf_costs = lookup_join(
        hierarchy.links.filter("NOT to_assembly"), prices, ["component"]
    ).selectExpr(
        "*",
        "per_parent * coalesce(unit_cost, 0) AS material_cost",
        "unit_cost IS NOT NULL AS fully_priced",
    )
    measures = {
        "material_cost": (col("material_cost") * col("per_parent"), F.sum),
        "fully_priced": (col("fully_priced"), bool_and),
    }
    costs = stack(
        [
            _roll_up(hierarchy, checkpoint(leaf_costs), measures),
            hierarchy.looping_parents,
        ]
    )
    return costs.selectExpr("site_id", "parent AS product_id", *measures)


def compute_levels_and_cycles(bom: DataFrame) -> DataFrame:
    """Return each item's low-level code (maximum depth below a root) and if it is in a cycle."""
    edges = checkpoint(links(bom).select(*PARENT_KEY, "component").distinct())
    reverse_layers = compute_topological_layers(_reverse_edges(edges))
    # Pruning from the other direction too leaves only the edges in or between cycles.
    candidate_edges = compute_topological_layers(
        _reverse_edges(reverse_layers.looping_links)
    ).looping_links
    item_levels = stack(
        [
            edges.selectExpr("site_id", "parent AS item_id", "0 AS level"),
            reverse_layers.heights.selectExpr(
                "site_id", "parent AS item_id", "height AS level"
            ),
            find_items_in_cycles(candidate_edges).withColumn("on_loop", lit(True)),
        ]
    )
    return item_levels.groupBy(*ITEM_KEY).agg(
        when(F.count("level") == F.count("*"), F.max("level")).alias("low_level_code"),
        (F.count("on_loop") > 0).alias("on_loop"),
    )


def find_items_in_cycles(edges: DataFrame) -> DataFrame:
    """Find the items that are in a cycle, without computing the transitive closure.

    Each item is labelled with its minimum ancestor (``above``) and descendant (``below``). Items in
    one cycle share both labels, so edges whose endpoints differ are dropped. If the two labels are
    equal, the edge is in a cycle through that item. Unresolved edges are relabelled next iteration.
    """
    cycle_items = [edges.limit(0).select(*PARENT_KEY)]
    unresolved, unresolved_count = checkpoint_and_count(edges)
    while unresolved_count:
        labels = _find_min_ancestor_and_descendant(unresolved)
        parent_labels = labels.withColumnRenamed("item_id", "parent")
        component_labels = labels.withColumnRenamed("item_id", "component")
        same_label_edges = lookup_join(
            lookup_join(unresolved, parent_labels, PARENT_KEY, "inner"),
            component_labels,
            [*COMPONENT_KEY, "above", "below"],
            "left_semi",
        )
        in_cycle = col("above") == col("below")
        # A plain checkpoint would propagate Spark's size estimate, which these self-joins raise to
        # a higher power each iteration, until computing the estimate takes longer than the job.
        same_label_edges, unresolved_count = checkpoint_and_count(
            same_label_edges, ~in_cycle, store=measured
        )
        cycle_items.append(same_label_edges.filter(in_cycle).select(*PARENT_KEY))
        unresolved = same_label_edges.filter(~in_cycle).drop("above", "below")
    return stack(cycle_items).distinct().withColumnRenamed("parent", "item_id")


def find_supplier_dependencies(bom: DataFrame) -> DataFrame:
    """Each site, product and supplier such that the product holds a critical part of theirs."""
    all_edges = links(bom)
    edges = checkpoint(
        _filter_edges_to_assemblies(
            all_edges.select(*PARENT_KEY, "component")
        ).distinct()
    )
    critical_edges = all_edges.filter("is_critical = 'yes' AND supplier_id IS NOT NULL")
    visited = critical_edges.select(
        *PARENT_KEY, "supplier_id", lit(0).alias("distance")
    ).distinct()
    for distance in count(1):
        frontier = visited.filter(col("distance") == distance - 1)
        reached = edges.join(
            frontier.withColumnRenamed("parent", "component"), COMPONENT_KEY
        )
        reached = reached.select(
            *PARENT_KEY, "supplier_id", lit(distance).alias("distance")
        )
        grouped = visited.unionByName(reached).groupBy(*PARENT_KEY, "supplier_id")
        visited, added_count = checkpoint_and_count(
            grouped.agg(F.min("distance").alias("distance")),
            col("distance") == distance,
        )
        if not added_count:
            return visited.selectExpr("site_id", "parent AS product_id", "supplier_id")


def compute_supplier_exposure(dependencies: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each supplier's dependent product-site pairs and sites, and sum their ordered units."""
    demand = lines.groupBy("product_id", col("location_id").alias("site_id"))
    demand = demand.agg(F.sum("quantity").alias("ordered"))
    return (
        lookup_join(dependencies, demand, ["product_id", "site_id"])
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("dependent_pairs"),
            count_distinct("site_id").alias("sites"),
            units(total("ordered")).alias("exposed_units"),
        )
    )


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("site_id", "component AS parent", "parent AS component")


def _filter_edges_to_assemblies(edges: DataFrame) -> DataFrame:
    parents = edges.selectExpr("site_id", "parent AS component").distinct()
    return lookup_join(edges, parents, COMPONENT_KEY, "left_semi")


def _roll_up(
    hierarchy: BomHierarchy,
    leaf_values: DataFrame,
    measures: Mapping[str, tuple[Column, Callable[[str], Column]]],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate measures per parent and ``extra_keys``: assemblies bottom-up, then other parents.

    ``leaf_values`` holds the values on edges to purchased components. ``measures`` maps each column
    to an expression for an assembly's contribution along an edge, and to its aggregate function.
    """
    keys = [*PARENT_KEY, "is_assembly", *extra_keys]
    aggregations = [
        agg_func(name).alias(name) for name, (_, agg_func) in measures.items()
    ]
    contributions = [value.alias(name) for name, (value, _) in measures.items()]
    level_totals: list[DataFrame] = []

    def aggregate_level(condition: str) -> DataFrame:
        inputs = [leaf_values.filter(condition).select(*keys, *measures)]
        if level_totals:
            child_totals = (
                stack(level_totals)
                .drop("is_assembly")
                .withColumnRenamed("parent", "component")
            )
            assembly_edges = hierarchy.links.filter(condition).filter("to_assembly")
            inputs.append(
                assembly_edges.join(child_totals, COMPONENT_KEY).select(
                    *keys, *contributions
                )
            )
        return stack(inputs).groupBy(*keys).agg(*aggregations)

    for height in range(1, hierarchy.tallest):
        level_totals.append(
            checkpoint(aggregate_level(f"is_assembly AND height = {height}"))
        )
    return stack(
        [
            *level_totals,
            aggregate_level(f"NOT is_assembly OR height = {hierarchy.tallest}"),
        ]
    )


def _find_min_ancestor_and_descendant(edges: DataFrame) -> DataFrame:
    """Find each item's minimum ancestor and descendant, including itself, by label propagation.

    Items are ranked by a hash of their id. If ranked by id, a chain of cycles numbered from both
    ends would shrink by only two cycles per iteration instead of splitting into short segments.
    """
    neighbours = edges.selectExpr(
        "site_id",
        "stack(2, parent, component, true, component, parent, false) AS (item_id, next, downward)",
    )
    rank = "concat(xxhash64(item_id), ' ', item_id)"
    labels = neighbours.selectExpr(
        *ITEM_KEY, f"{rank} AS above", f"{rank} AS below"
    ).distinct()
    while True:
        messages = lookup_join(neighbours, labels, ITEM_KEY, "inner").selectExpr(
            "site_id",
            "next AS item_id",
            "if(downward, above, NULL) AS above",
            "if(downward, NULL, below) AS below",
        )
        previous_labels = labels.withColumn("before", struct("above", "below"))
        min_labels = [F.min(name).alias(name) for name in ("above", "below", "before")]
        labels, changed_count = checkpoint_and_count(
            stack([previous_labels, messages]).groupBy(*ITEM_KEY).agg(*min_labels),
            col("before") != struct("above", "below"),
        )
        labels = labels.drop("before")
        if not changed_count:
            return labels
