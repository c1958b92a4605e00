"""Supplier-material relations as Theta sketches: hash samples supporting union and intersection.

A sketch retains the smallest hashes of its period's relations. Sampling is therefore consistent
across sketches, so their intersections and differences estimate those of the full sets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    length,
    substring,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from supplyloom.functions.dates import first_day, year_month
from supplyloom.functions.ids import is_non_empty
from supplyloom.operators.joins import stack
from supplyloom.runtime import checkpoint

# A sketch retains 2 ** 17 to 2 ** 18 hashes, or 2 MB at most. An estimate's standard error is
# then under 0.3% of the union of both periods' relations, and lower for a small subset of it.
SKETCH_LG_NOM_ENTRIES = 17


def build_monthly_sketches(
    po_items: DataFrame, lg_nom_entries: int = SKETCH_LG_NOM_ENTRIES
) -> DataFrame:
    """Build a ``sketch`` of relations per ``year_month``, skipping lines missing an ID or date."""
    is_complete = (
        is_non_empty("supplier_id")
        & is_non_empty("material_id")
        & isnotnull("order_date")
    )
    sketch = theta_sketch_agg(xxhash64("supplier_id", "material_id"), lg_nom_entries)
    by_month = po_items.filter(is_complete).groupBy(
        year_month("order_date").alias("year_month")
    )
    return by_month.agg(sketch.alias("sketch"))


def compare_periods(
    sketches: DataFrame, lg_nom_entries: int = SKETCH_LG_NOM_ENTRIES
) -> DataFrame:
    """Estimate relations ``kept``, ``gained`` and ``lost`` from each month or year to later ones.

    Pairs are built from period labels only, so that step is bounded by the number of calendar
    periods. The sketches are joined afterwards.
    """
    years = sketches.groupBy(substring("year_month", 1, 4).alias("period"))
    years = years.agg(theta_union_agg("sketch", lg_nom_entries).alias("sketch"))
    periods = checkpoint(
        stack([sketches.selectExpr("year_month AS period", "sketch"), years])
    )
    granularity_window = Window.partitionBy(length("period")).orderBy("period")
    later_periods = collect_list("period").over(
        granularity_window.rowsBetween(1, Window.unboundedFollowing)
    )
    pairs = periods.select("period", later_periods.alias("later"))
    return (
        pairs.selectExpr("period AS from_period", "explode(later) AS to_period")
        .join(periods.toDF("from_period", "before"), "from_period")
        .join(periods.toDF("to_period", "after"), "to_period")
        .select(
            "from_period", "to_period", *_estimate_changes(col("before"), col("after"))
        )
    )


def compare_month_ranges(
    sketches: DataFrame,
    before: tuple[str, str],
    after: tuple[str, str],
    lg_nom_entries: int = SKETCH_LG_NOM_ENTRIES,
) -> DataFrame:
    """Return one row of estimated changes between two inclusive (start, end) month ranges."""

    def union_sketches(start_month: str, end_month: str) -> Column:
        if first_day(start_month) > first_day(end_month):
            raise ValueError(f"{start_month} is after {end_month}")
        sketch_in_range = when(
            col("year_month").between(start_month, end_month), col("sketch")
        )
        return theta_union_agg(sketch_in_range, lg_nom_entries)

    return sketches.agg(
        *_estimate_changes(union_sketches(*before), union_sketches(*after))
    )


def _estimate_changes(before: Column, after: Column) -> list[Column]:
    change_sketches = {
        "kept": theta_intersection(before, after),
        "gained": theta_difference(after, before),
        "lost": theta_difference(before, after),
    }
    return [
        theta_sketch_estimate(sketch).alias(name)
        for name, sketch in change_sketches.items()
    ]
