"""Weekly demand quantile forecasts per product and site.

Demand is intermittent: most product-site pairs sell nothing in most weeks, so a smooth curve fits
poorly. Each pair instead uses the empirical distribution F of its full weekly history. A single
pair is too sparse to show seasonality, so a factor s per calendar month is estimated across the
network. A week with factor s is modelled as the maximum of s ordinary weeks, F(x)**s, so its
quantile q is the pair's unadjusted quantile q**(1/s).
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    get,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from supplyloom.functions.amounts import null_to_zero, total
from supplyloom.functions.dates import date_literal, week_start
from supplyloom.functions.statistics import pinball_loss
from supplyloom.operators import orders
from supplyloom.operators.forecasts import PRODUCT_SITE_KEY, FORECAST_WEEK_KEY
from supplyloom.sources.schemas import SCHEMAS

QUANTILE_LEVELS = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# A pair's history covers all weeks since its first order, zero-padded to at least this many.
MIN_HISTORY_WEEKS = 26
# Lookback window for the baseline, which uses unadjusted quantiles.
BASELINE_WEEKS = 104
# Each monthly factor is smoothed with a prior worth this many average weeks.
_PRIOR_WEEKS = 2


def aggregate_weekly_demand(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Ordered units per product, site and ``week`` from Sunday; weeks without lines have no row."""
    lines = orders.get_demand_lines(items, headers, "order_timestamp")
    site = col("location_id").alias("site_id")
    week = week_start("order_timestamp").alias("week")
    return lines.groupBy("product_id", site, week).agg(
        total("quantity").alias("demand")
    )


def compute_seasonal_factors(history: DataFrame, first_week: date) -> dict[int, float]:
    """Compute each calendar month's network-wide weekly demand relative to the average week."""
    positive_df = history.filter(col("demand") > 0)
    volumes = dict(
        positive_df.groupBy("week").agg(F.sum("demand").cast("double")).collect()
    )
    if not volumes:
        return dict.fromkeys(range(1, 13), 1.0)
    num_weeks = (first_week - min(volumes)).days // 7
    weeks = [first_week - timedelta(weeks=offset + 1) for offset in range(num_weeks)]
    average = sum(volumes.get(week, 0) for week in weeks) / num_weeks
    factors = {}
    for month in range(1, 13):
        ratios = [
            volumes.get(week, 0) / average
            for week in weeks
            if _month_of_week(week) == month
        ]
        factors[month] = (sum(ratios) + _PRIOR_WEEKS) / (len(ratios) + _PRIOR_WEEKS)
    return factors


def forecast(demand: DataFrame, first_week: date, horizon_weeks: int) -> DataFrame:
    """Forecast the mean and quantiles for ``horizon_weeks`` starting on the Sunday ``first_week``.

    Only earlier weeks are used. The ``baseline_*`` columns hold a naive forecast for comparison.
    """
    if first_week.isoweekday() != 7 or horizon_weeks < 1:
        raise ValueError("a forecast starts on a Sunday and covers at least one week")
    history = demand.filter(col("week") < date_literal(first_week))
    factors = compute_seasonal_factors(history, first_week)
    history_weeks = (datediff(date_literal(first_week), F.min("week")) / 7).cast("int")
    baseline_start = date_literal(first_week - timedelta(weeks=BASELINE_WEEKS))
    product_site_df = history.groupBy(*PRODUCT_SITE_KEY).agg(
        greatest(history_weeks, lit(MIN_HISTORY_WEEKS)).alias("week_count"),
        _collect_positive_demands(lit(True)).alias("busy_weeks"),
        _collect_positive_demands(col("week") >= baseline_start).alias(
            "baseline_weeks"
        ),
    )
    horizon = [
        struct(
            date_literal(week).alias("forecast_week"),
            lit(factors[_month_of_week(week)]).alias("season"),
        )
        for week in (
            first_week + timedelta(weeks=offset) for offset in range(horizon_weeks)
        )
    ]
    seasonal_factor = col("season")
    week_count = col("week_count")
    mean = (
        aggregate("busy_weeks", lit(0.0), lambda acc, x: acc + x)
        / week_count
        * seasonal_factor
    )
    return product_site_df.select("*", inline(array(*horizon))).select(
        *FORECAST_WEEK_KEY,
        mean.alias("mean"),
        *(
            _quantile(
                "busy_weeks", week_count, F.pow(level, 1 / seasonal_factor)
            ).alias(name)
            for name, level in QUANTILE_LEVELS.items()
        ),
        *(
            _quantile("baseline_weeks", lit(BASELINE_WEEKS), level).alias(
                f"baseline_{name}"
            )
            for name, level in QUANTILE_LEVELS.items()
        ),
    )


def compute_pinball_losses(forecast_df: DataFrame, demand: DataFrame) -> DataFrame:
    """Return one row with the mean pinball loss of the forecast and baseline against actuals."""
    joined_df = forecast_df.join(
        demand.withColumnRenamed("week", "forecast_week"), FORECAST_WEEK_KEY, "left"
    )

    def mean_loss(prefix: str) -> Column:
        losses = [
            pinball_loss(null_to_zero("demand"), col(prefix + n), q)
            for n, q in QUANTILE_LEVELS.items()
        ]
        return avg(sum(losses) / len(losses))

    return joined_df.agg(
        count("*").alias("forecasts"),
        mean_loss("").alias("pinball_loss"),
        mean_loss("baseline_").alias("baseline_pinball_loss"),
    )


def to_demand_forecast(forecast_df: DataFrame, snapshot_date: date) -> DataFrame:
    """Convert ``forecast`` output to the ``demand_forecast`` schema used by the planning jobs."""
    schema = SCHEMAS["demand_forecast"]
    date_columns = {
        "forecast_start_dttm": col("forecast_week"),
        "forecast_end_dttm": date_add("forecast_week", 6),
        "snapshot_date": date_literal(snapshot_date),
    }
    return forecast_df.withColumns(date_columns).to(schema)


def _month_of_week(week: date) -> int:
    return (week + timedelta(days=3)).month


def _collect_positive_demands(condition: Column) -> Column:
    """Aggregate function: collect the positive demands of matching weeks, in descending order."""
    positive_demand = when(condition & (col("demand") > 0), col("demand"))
    return sort_array(collect_list(positive_demand.cast("double")), asc=False)


def _quantile(demands_col: str, week_count: Column, level: Column | float) -> Column:
    """Return the quantile over ``week_count`` weeks, treating weeks not in ``demands_col`` as 0."""
    descending_index = week_count - ceil(week_count * level)
    return coalesce(get(demands_col, descending_index.cast("int")), lit(0.0))
