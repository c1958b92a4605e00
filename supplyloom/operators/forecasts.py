"""Operators for weekly demand forecasts expressed as p10, p50 and p90 quantiles."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    dayofweek,
    desc,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from supplyloom.functions.amounts import null_to_zero, safe_divide, total, units
from supplyloom.functions.dates import date_literal, week_start
from supplyloom.operators import orders
from supplyloom.operators.ordering import get_first_per_group

PRODUCT_SITE_KEY = ["product_id", "site_id"]
FORECAST_WEEK_KEY = [*PRODUCT_SITE_KEY, "forecast_week"]
SNAPSHOT_KEY = [*FORECAST_WEEK_KEY, "snapshot_date"]
QUANTILES = ["p10", "p50", "p90"]


def get_quantile_error() -> Column:
    """Return the reason a forecast's quantiles are invalid, or null if they are valid."""
    is_missing = expr("p10 IS NULL OR p50 IS NULL OR p90 IS NULL")
    is_crossed = expr("p10 > p50 OR p50 > p90")
    return when(is_missing, "missing quantile").when(is_crossed, "crossed quantiles")


def get_latest_snapshots(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast snapshot for each product, site and week."""
    return get_first_per_group(forecasts, FORECAST_WEEK_KEY, [desc("snapshot_date")])


def get_furthest_week_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest snapshot of the furthest forecast week for each product and site."""
    return get_first_per_group(
        forecasts, PRODUCT_SITE_KEY, [desc("forecast_week"), desc("snapshot_date")]
    )


def percentile(p: int | Decimal) -> Column:
    """Estimate demand at percentile ``p`` by linear inter- or extrapolation from p50 and p10 or p90."""
    tail_quantile = col("p10" if p <= 50 else "p90")
    return col("p50") + (tail_quantile - col("p50")) * (abs(Decimal(p) - 50) / 40)


def interpolate_percentiles(
    forecasts: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Evaluate each forecast at ``percentiles``; ``interpolated`` is null outside 10 to 90."""
    points = [
        struct(
            lit(p).alias("percentile"),
            percentile(p).cast("decimal(24,5)").alias("value"),
        )
        for p in percentiles
    ]
    distinct_forecasts = forecasts.select(*SNAPSHOT_KEY, *QUANTILES).distinct()
    return distinct_forecasts.select(*SNAPSHOT_KEY, inline(array(*points))).selectExpr(
        *SNAPSHOT_KEY,
        "percentile",
        "if(percentile BETWEEN 10 AND 90, value, NULL) AS interpolated",
        "value AS extrapolated",
    )


def extend_horizon(forecasts: DataFrame, weeks: int) -> DataFrame:
    """Carry the furthest forecast of each product and site forward for ``weeks`` more weeks."""
    if weeks < 1:
        raise ValueError("the horizon must be at least one week")
    weeks_ahead = explode(sequence(lit(1), lit(weeks)))
    return (
        get_furthest_week_forecasts(forecasts)
        .withColumn("weeks_ahead", weeks_ahead)
        .selectExpr(
            *PRODUCT_SITE_KEY,
            "weeks_ahead",
            "date_add(forecast_week, 7 * weeks_ahead) AS forecast_week",
            "forecast_week AS source_week",
            *QUANTILES,
        )
    )


def compute_accuracy(
    forecasts: DataFrame, items: DataFrame, headers: DataFrame, last_week: date
) -> DataFrame:
    """Score the last forecast issued before each week against actual orders, per product and site."""
    eligible_forecasts = forecasts.dropna(subset=QUANTILES).filter(
        "snapshot_date < forecast_week"
    )
    eligible_forecasts = eligible_forecasts.filter(
        col("forecast_week") <= date_literal(last_week)
    )
    # Planners start weeks on Sunday, but orders are aggregated for every week start day in the data.
    week_start_days = eligible_forecasts.agg(
        collect_set(dayofweek("forecast_week"))
    ).scalar()
    first_week = eligible_forecasts.agg(F.min("forecast_week")).scalar()
    recent_headers = headers.filter(to_date("order_timestamp") >= first_week)
    actuals = (
        orders.get_demand_lines(items, recent_headers, "order_timestamp")
        .withColumn("weekday", explode(week_start_days))
        .groupBy(
            "product_id",
            col("location_id").alias("site_id"),
            week_start("order_timestamp", col("weekday")).alias("forecast_week"),
        )
        .agg(F.sum("quantity").alias("actual"))
    )
    actual = null_to_zero("actual")
    absolute_error = total(F.abs(actual - col("p50")))
    weeks_within_interval = count_if(actual.between(col("p10"), col("p90")))
    return (
        get_latest_snapshots(eligible_forecasts)
        .join(actuals, FORECAST_WEEK_KEY, "left")
        .groupBy(*PRODUCT_SITE_KEY)
        .agg(
            count("*").alias("week_count"),
            units(total(actual)).alias("actual_units"),
            units(total("p50")).alias("forecast_units"),
            units(absolute_error).alias("absolute_error"),
            safe_divide(absolute_error, total(actual)).alias("error_share"),
            safe_divide(weeks_within_interval, count("*")).alias("coverage"),
        )
    )
