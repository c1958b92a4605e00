"""Target stock optimization that balances holding cost against shortage cost."""

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    ceil,
    col,
    collect_list,
    desc_nulls_first,
    explode,
    expr,
    greatest,
    lag,
    lit,
    max_by,
    row_number,
    sqrt,
    struct,
    transform,
    try_divide,
)

from supplyloom.functions.amounts import RATE_TYPE, null_to_zero, total, sum_where
from supplyloom.functions.statistics import normal_loss
from supplyloom.operators import forecasts, inventory, ordering
from supplyloom.operators.forecasts import PRODUCT_SITE_KEY
from supplyloom.operators.joins import lookup_join
from supplyloom.runtime import checkpoint, measured

# The stockout probabilities that planners may choose from.
STOCKOUT_TOLERANCES = (
    Decimal("0.001"),
    Decimal("0.05"),
    Decimal("0.1"),
    Decimal("0.3"),
)

# Distance from p10 to p90 of a normal distribution, in standard deviations.
STDDEVS_P10_TO_P90 = 2.5631


@dataclass(frozen=True)
class UnitCosts:
    """Holding and shortage costs, in yen per vehicle."""

    holding: float = 5_000
    shortage: float = 200_000


def compute_cost_options(
    demand_forecast: DataFrame, costs: UnitCosts = UnitCosts(), cover_weeks: int = 1
) -> DataFrame:
    """Compute target stock and expected cost per product, site and stockout tolerance.

    The lowest-cost option for each product and site is flagged as ``cheapest``.

    Demand follows the latest valid forecast and is independent across the ``cover_weeks`` weeks.
    It is assumed normal around p50, so the expected shortfall has a closed form and needs no
    simulation.
    """
    terms = {
        "cover_weeks": cover_weeks,
        "holding": costs.holding,
        "shortage": costs.shortage,
    }
    literal_cols = {name: lit(value) for name, value in terms.items()}
    return _compute_option_costs(
        _get_latest_valid_forecasts(demand_forecast).withColumns(literal_cols)
    )


def compute_cost_options_by_terms(
    demand_forecast: DataFrame, stock_terms: DataFrame
) -> DataFrame:
    """Like ``compute_cost_options``, but with per-product weeks and costs from ``stock_terms``.

    Products without valid terms are excluded.
    """
    required_cols = [
        "lead_weeks",
        "cycle_weeks",
        "unit_holding_cost",
        "unit_shortage_cost",
    ]
    is_valid = " AND ".join(
        ["subject_type = 'product'", *(f"{name} >= 0" for name in required_cols)]
    )
    terms = stock_terms.filter(is_valid).selectExpr(
        "subject_id AS product_id",
        "bigint(lead_weeks) + cycle_weeks AS cover_weeks",
        "double(unit_holding_cost) AS holding",
        "double(unit_shortage_cost) AS shortage",
    )
    terms = terms.filter("cover_weeks > 0")
    return _compute_option_costs(
        lookup_join(
            _get_latest_valid_forecasts(demand_forecast), terms, ["product_id"], "inner"
        )
    )


def _get_latest_valid_forecasts(demand_forecast: DataFrame) -> DataFrame:
    return forecasts.get_furthest_week_forecasts(
        demand_forecast.filter("0 <= p10 AND p10 <= p50 AND p50 <= p90")
    )


def _compute_option_costs(forecast_with_terms: DataFrame) -> DataFrame:
    cover_weeks = col("cover_weeks")
    stddev_scale = sqrt("cover_weeks")
    demand = forecast_with_terms.select(
        *PRODUCT_SITE_KEY,
        "holding",
        "shortage",
        (col("p50") * cover_weeks).cast("double").alias("expected"),
        (expr("p90 - p50") * stddev_scale).alias("upside"),
        (expr("p90 - p10") * stddev_scale / STDDEVS_P10_TO_P90).alias("deviation"),
        explode(lit(list(STOCKOUT_TOLERANCES)).cast(f"array<{RATE_TYPE}>")).alias(
            "stockout_tolerance"
        ),
    )
    safety_stock = (0.5 - col("stockout_tolerance")) / 0.4 * col("upside")
    shortfall = null_to_zero(col("deviation") * normal_loss("z"))
    holding_cost = col("target_stock") * col("holding")
    cost_window = Window.partitionBy(*PRODUCT_SITE_KEY).orderBy(
        "total_cost", "stockout_tolerance"
    )
    return (
        demand.withColumns(
            {
                "target_stock": col("expected") + safety_stock,
                "z": try_divide(safety_stock, "deviation"),
            }
        )
        .select(
            *PRODUCT_SITE_KEY,
            "stockout_tolerance",
            "target_stock",
            holding_cost.alias("holding_cost"),
            (holding_cost + shortfall * col("shortage")).alias("total_cost"),
        )
        .withColumn("cheapest", row_number().over(cost_window) == 1)
    )


def get_declared_capacity(stock_terms: DataFrame) -> DataFrame:
    """Return the capacity, in whole vehicles, of each site that declares one in its terms."""
    sites = stock_terms.filter("subject_type = 'site' AND capacity_units IS NOT NULL")
    return sites.selectExpr(
        "subject_id AS site_id", "greatest(bigint(capacity_units), 0) AS capacity"
    )


def estimate_capacity(records: DataFrame) -> DataFrame:
    """Estimate site ``capacity`` from mean month-end stock, as a proxy for unknown yard sizes."""
    month_end_records = inventory.get_month_end_records(records).filter(
        col("year_month").isNotNull()
    )
    monthly_stock = month_end_records.groupBy(
        col("location_id").alias("site_id"), "year_month"
    )
    monthly_stock = monthly_stock.agg(total("inventory_quantity").alias("stock"))
    capacity = greatest(ceil(avg("stock")).cast("bigint"), lit(0))
    return monthly_stock.groupBy("site_id").agg(capacity.alias("capacity"))


def optimize_within_capacity(options: DataFrame, capacity: DataFrame) -> DataFrame:
    """Select one option per product and site, minimizing total cost within site capacity.

    ``options`` is the output of ``compute_cost_options``. Target stock is rounded up to whole
    parking ``spaces``. A site without a ``capacity`` row is unconstrained. If even the smallest
    options exceed a site's capacity, they are selected and ``fits`` is false.

    This is a multiple-choice knapsack problem, solved exactly in two steps: allocate spaces
    greedily by cost saved per space, then search the few swaps that could still lower the cost.
    """
    options = checkpoint(_get_best_option_per_size(options))
    sites = options.groupBy("site_id").agg(
        sum_where("spaces", "saving IS NULL").alias("least_spaces"),
        F.max("span").alias("widest_span"),
    )
    sites = measured(sites.join(capacity, "site_id", "left"))
    allocation = checkpoint(_allocate_greedily(options, sites))
    swaps = _select_best_swaps(_find_candidate_swaps(options, allocation, sites))
    selected = allocation.join(swaps, PRODUCT_SITE_KEY, "left").select(
        *PRODUCT_SITE_KEY, (col("spaces") + null_to_zero("more_spaces")).alias("spaces")
    )
    return lookup_join(
        options.join(selected, [*PRODUCT_SITE_KEY, "spaces"]), sites, ["site_id"]
    ).select(
        "site_id",
        "product_id",
        "stockout_tolerance",
        "target_stock",
        "spaces",
        "holding_cost",
        "total_cost",
        "cheapest",
        "capacity",
        expr("capacity IS NULL OR least_spaces <= capacity AS fits"),
    )


def _get_best_option_per_size(options: DataFrame) -> DataFrame:
    """Keep the cheapest option per product, site and space count, and add its marginal saving.

    ``saving`` is the minimum cost saved per extra space relative to any smaller option, so the
    option beats all smaller ones while a space is valued below that. It is null for the smallest
    option.
    """
    with_spaces = options.withColumn("spaces", ceil("target_stock"))
    best_options = ordering.get_first_per_group(
        with_spaces, [*PRODUCT_SITE_KEY, "spaces"], ["total_cost", "stockout_tolerance"]
    )
    preceding_window = (
        Window.partitionBy(*PRODUCT_SITE_KEY)
        .orderBy("spaces")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    savings = transform(
        "leaner",
        lambda option: (option.total_cost - col("total_cost"))
        / (col("spaces") - option.spaces),
    )
    span = null_to_zero(col("spaces") - array_min("leaner.spaces"))
    return (
        best_options.withColumn(
            "leaner",
            collect_list(struct("spaces", "total_cost")).over(preceding_window),
        )
        .withColumns({"saving": array_min(savings), "span": span})
        .drop("leaner")
    )


def _allocate_greedily(options: DataFrame, sites: DataFrame) -> DataFrame:
    """Start from the smallest options and upgrade by saving per space while capacity allows."""
    size_window = Window.partitionBy(*PRODUCT_SITE_KEY).orderBy("spaces")
    max_remaining_saving = F.max("saving").over(
        size_window.rowsBetween(0, Window.unboundedFollowing)
    )
    steps = (
        options.withColumn("best_ahead", max_remaining_saving)
        .filter("saving IS NULL OR saving > 0 AND saving = best_ahead")
        .withColumn("extra", col("spaces") - lag("spaces", default=0).over(size_window))
        .select(*PRODUCT_SITE_KEY, "spaces", "total_cost", "saving", "extra")
    )
    order_by = [desc_nulls_first("saving"), "product_id", "spaces"]
    cumulative_steps = ordering.add_running_total(
        steps, "filled", "extra", order_by, within=["site_id"]
    )
    accepted_steps = lookup_join(cumulative_steps, sites, ["site_id"])
    accepted_steps = accepted_steps.filter(
        "saving IS NULL OR capacity IS NULL OR filled <= capacity"
    )
    return accepted_steps.groupBy(*PRODUCT_SITE_KEY).agg(
        F.max("spaces").alias("spaces"),
        max_by("total_cost", "spaces").alias("total_cost"),
    )


def _find_candidate_swaps(
    options: DataFrame, allocation: DataFrame, sites: DataFrame
) -> DataFrame:
    """Find the single-product option swaps that an optimal solution may need.

    If no product's options differ by more than W spaces, any 2W swaps that fit the spare capacity
    contain a subset with zero net change in spaces, which cannot improve on the greedy allocation.
    An optimum therefore needs fewer than 2W swaps, all among the 2W cheapest of each size. This
    bounds the search to 4W^2 candidates per site, regardless of the number of products.
    """
    used_capacity = allocation.groupBy("site_id").agg(F.sum("spaces").alias("used"))
    constrained_sites = sites.join(used_capacity, "site_id").selectExpr(
        "site_id", "widest_span", "capacity - used AS spare"
    )
    constrained_sites = constrained_sites.filter("spare > 0 AND spare < widest_span")
    current = allocation.withColumnsRenamed(
        {"spaces": "spaces_now", "total_cost": "cost_now"}
    )
    swaps = lookup_join(options, constrained_sites, ["site_id"], "inner").join(
        current, PRODUCT_SITE_KEY
    )
    swaps = swaps.filter("spaces != spaces_now").selectExpr(
        *PRODUCT_SITE_KEY,
        "spare",
        "widest_span",
        "spaces - spaces_now AS more_spaces",
        "total_cost - cost_now AS more_cost",
    )
    ranked = ordering.add_row_number(
        swaps, "place", ["more_cost", "product_id"], within=["site_id", "more_spaces"]
    )
    return ranked.filter("place <= 2 * widest_span")


def _select_best_swaps(candidates: DataFrame) -> DataFrame:
    """Select each site's cheapest set of swaps within spare capacity, at most one per product."""

    def solve_knapsack(site_swaps):
        products, space_deltas, cost_deltas, spare_capacity = (
            site_swaps[name].to_numpy()
            for name in ("product_id", "more_spaces", "more_cost", "spare")
        )
        size_order = np.argsort(space_deltas)
        # Pareto frontier of partial solutions, by increasing space and decreasing cost.
        # Dominated solutions are pruned.
        spaces = np.zeros(1, "int64")
        costs = np.zeros(1)
        backpointers = []
        for product in np.unique(products):
            swap_indices = size_order[products[size_order] == product]
            all_spaces = np.add.outer([0, *space_deltas[swap_indices]], spaces).ravel()
            all_costs = np.add.outer([0, *cost_deltas[swap_indices]], costs).ravel()
            sort_order = np.lexsort((all_costs, all_spaces))
            running_min_cost = np.minimum.accumulate(all_costs[sort_order])
            frontier = sort_order[np.diff(running_min_cost, prepend=np.inf) < 0]
            backpointers.append((swap_indices, *np.divmod(frontier, len(spaces))))
            spaces = all_spaces[frontier]
            costs = all_costs[frontier]
        is_selected = np.zeros(len(products), bool)
        state = np.searchsorted(spaces, spare_capacity[0], side="right") - 1
        for swap_indices, choices, previous_states in reversed(backpointers):
            if choices[state]:
                is_selected[swap_indices[choices[state] - 1]] = True
            state = previous_states[state]
        return site_swaps.filter(is_selected).select(
            ["product_id", "site_id", "more_spaces"]
        )

    schema = "product_id string, site_id string, more_spaces bigint"
    return candidates.groupBy("site_id").applyInArrow(solve_knapsack, schema)
