"""Operators for validity periods with inclusive bounds, where ``valid_from <= valid_to``.

Every window runs over a key's distinct dates after aggregation, so partition size is bounded by
the date range rather than the key's row count. No operator compares periods pairwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    struct,
    when,
)

from supplyloom.operators.joins import lookup_join, stack
from supplyloom.operators.ordering import add_row_id

PERIOD_COLUMNS = ["valid_from", "valid_to"]

# Years 1 to 9999 span fewer than 2**22 days.
_BLOCK_LEVELS = 22


def point_in_time_join(
    df: DataFrame, timeline: DataFrame, keys: Sequence[str], as_of_date: Column
) -> DataFrame:
    """Left join each row to the values valid on ``as_of_date`` in a non-overlapping timeline.

    Each row is compared with every period of its key. For many, use ``forward_fill_timeline``.
    """
    is_valid = as_of_date.between(col("valid_from"), col("valid_to"))
    return lookup_join(df, timeline, keys, where=is_valid).drop(*PERIOD_COLUMNS)


def forward_fill_timeline(
    dates: DataFrame, timeline: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return a non-overlapping timeline's values for each distinct key and date that it covers.

    Lookup dates and period starts are unioned and sorted, then each period is forward-filled until
    the next. This takes one step per date and per period rather than one per pair. Callers can
    equi-join the result on key and date, which matches at most one row.
    """
    value_columns = [
        name for name in timeline.columns if name not in (*keys, *PERIOD_COLUMNS)
    ]
    period = struct("valid_to", *value_columns).alias("period")
    period_starts = timeline.select(*keys, col("valid_from").alias(date_col), period)
    lookup_dates = (
        dates.select(*keys, date_col).dropna().distinct().withColumn("asked", lit(True))
    )
    window = Window.partitionBy(*keys).orderBy(date_col, asc_nulls_first("asked"))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest_period = last("period", ignorenulls=True).over(running_window)
    filled = stack([period_starts, lookup_dates]).withColumn("period", latest_period)
    covered = filled.filter(col("asked") & (col(date_col) <= col("period.valid_to")))
    return covered.select(*keys, date_col, "period.*").drop("valid_to")


def trim_overlaps(
    periods: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Assign each day to the first period covering it, ordered by start, end and ``value_columns``.

    The result covers the same days without overlap, so joining facts to it never fans out.
    """
    trimmed = _get_first_per_end_date(periods, keys, value_columns).selectExpr(
        *keys,
        "greatest(first.valid_from, covered_to + 1) AS valid_from",
        "valid_to",
        *(f"first.{name}" for name in value_columns),
    )
    return trimmed.filter("valid_from <= valid_to")


def find_overlaps(
    periods: DataFrame, keys: Sequence[str], tiebreaker_col: str
) -> DataFrame:
    """Return periods that overlap an earlier one, with the overlap length in ``overlap_days``."""
    periods_with_id = add_row_id(periods)
    first_periods = _get_first_per_end_date(
        periods_with_id, keys, [tiebreaker_col, "row_id"]
    )
    is_first = col("row_id") == col("first.row_id")
    covered_to = when(is_first, col("covered_to")).otherwise(col("valid_to"))
    overlap_days = datediff(least(covered_to, "valid_to"), "valid_from") + 1
    return (
        lookup_join(periods_with_id, first_periods, [*keys, "valid_to"], "inner")
        .filter(covered_to >= col("valid_from"))
        .select(*periods.columns, overlap_days.alias("overlap_days"))
    )


def count_covering_periods(
    periods: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Build a non-overlapping timeline of how many periods cover each day, omitting gaps."""
    changes = _compute_coverage_changes(periods, keys)
    end = date_sub(lead("day").over(_window_by_day(keys)), 1)
    return changes.select(
        *keys,
        col("day").alias("valid_from"),
        end.alias("valid_to"),
        col("cover").alias(count_col),
    ).filter(col(count_col) > 0)


def split_periods_by_overlay(
    periods: DataFrame, overlay: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Split each period into maximal runs inside (``flag_col`` is true) and outside ``overlay``."""
    window = _window_by_day(keys)
    transitions = (
        _compute_coverage_changes(overlay, keys)
        .withColumn("inside", col("cover") > 0)
        .withColumn("was_inside", lag("inside").over(window))
        .filter("inside IS DISTINCT FROM was_inside")
        .withColumn("next_day", lead("day").over(window))
    )
    # Each key's runs cover all dates without gaps or overlaps; a null bound is open-ended.
    runs = transitions.selectExpr(
        *keys,
        """inline(array_compact(array(
            named_struct('run_from', day, 'run_to', next_day - 1, 'inside', inside),
            if(was_inside IS NULL,
               named_struct('run_from', date(NULL), 'run_to', day - 1, 'inside', false), NULL)
        )))""",
    )
    start = greatest("valid_from", "run_from")
    end = least("valid_to", "run_to")
    return (
        lookup_join(periods, runs, keys, where=start <= end)
        .withColumns(
            {"valid_from": start, "valid_to": end, flag_col: expr("inside IS TRUE")}
        )
        .drop("run_from", "run_to", "inside")
    )


def add_max_valid_value(
    df: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
) -> DataFrame:
    """Add the maximum ``value_col`` valid on ``date_col``, or null. Input rows must be distinct.

    A range join to overlapping periods would be quadratic. Instead, dates are bucketed into
    aligned blocks of 1, 2, 4, ... days. A period is covered by its first and last full block of
    each size, and a date falls in one block of each size, so an equi-join is sufficient.
    """
    level_expr = f"explode(sequence(0, {_BLOCK_LEVELS - 1})) AS level"
    unique_periods = periods.groupBy(*keys, *PERIOD_COLUMNS).agg(
        F.max(value_col).alias(value_col)
    )
    block_ranges = unique_periods.selectExpr("*", level_expr).selectExpr(
        *keys,
        value_col,
        "level",
        "shiftright(unix_date(valid_from) - 1, level) + 1 AS first_block",
        "shiftright(unix_date(valid_to) + 1, level) - 1 AS last_block",
    )
    blocks = (
        block_ranges.filter("first_block <= last_block")
        .withColumn("block", explode(array("first_block", "last_block")))
        .groupBy(*keys, "level", "block")
        .agg(F.max(value_col).alias(value_col))
    )
    probes = df.selectExpr("*", level_expr)
    probes = probes.selectExpr(
        "*", f"shiftright(unix_date({date_col}), level) AS block"
    )
    joined = lookup_join(probes, blocks, [*keys, "level", "block"])
    return joined.groupBy(*df.columns).agg(F.max(value_col).alias(value_col))


def _window_by_day(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy("day")


def _compute_coverage_changes(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count active periods (``cover``) on each ``day`` that is a start date or follows an end."""
    deltas = periods.selectExpr(
        *keys, "stack(2, valid_from, 1, valid_to + 1, -1) AS (day, step)"
    )
    daily_deltas = deltas.groupBy(*keys, "day").agg(F.sum("step").alias("step"))
    return daily_deltas.withColumn("cover", F.sum("step").over(_window_by_day(keys)))


def _get_first_per_end_date(
    periods: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the ``first`` row per key and end date, and the latest preceding end (``covered_to``).

    Later rows with the same end date are contained in the first, so they cover no additional days.
    """
    first_row = F.min(struct("valid_from", *order_by)).alias("first")
    window = Window.partitionBy(*keys).orderBy("first.valid_from", "valid_to")
    covered_to = F.max("valid_to").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.groupBy(*keys, "valid_to")
        .agg(first_row)
        .withColumn("covered_to", covered_to)
    )
