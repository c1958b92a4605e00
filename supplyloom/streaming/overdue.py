"""Alerts for overdue order lines, implemented with keyed state and event-time timers.

Late data may correct any alert, so state can never be evicted and would outgrow the executors. It
is persisted in tables instead, partitioned by order ID block. Each partition has one timer: the
next promised date that one of its lines is due to miss. A micro-batch reads and evaluates only the
partitions that contain its rows or whose timer has fired.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from supplyloom.functions.amounts import total, sum_where, units
from supplyloom.functions.ids import id_block
from supplyloom.operators import ordering
from supplyloom.operators.fulfilment import ORDER_LINE_KEY
from supplyloom.operators.joins import lookup_join, stack
from supplyloom.runtime import checkpoint
from supplyloom.sources.output import Output
from supplyloom.sources.tables import HIDDEN_PARTITION as BLOCK
from supplyloom.sources.tables import Delivery

PROMISED_DATE_COLUMN = "promised_delivery_date"

_METRIC_COLUMNS = [PROMISED_DATE_COLUMN, "ordered", "shipped_in_time", "cleared_at"]
_TIMER_COLUMNS = ["block", "due", "clock"]


def movements(items_df: DataFrame, shipments_df: DataFrame) -> DataFrame:
    """Union order rows and dispatched shipments. ``left_at`` is null for order rows."""
    ordered_df = items_df.select(*ORDER_LINE_KEY, "quantity", PROMISED_DATE_COLUMN)
    shipped_df = shipments_df.selectExpr(
        *ORDER_LINE_KEY, "quantity", "actual_ship_timestamp AS left_at"
    )
    return stack([ordered_df, shipped_df.dropna(subset="left_at")]).withColumn(
        BLOCK, id_block("order_id")
    )


def totals(*parts: DataFrame) -> DataFrame:
    """Aggregate ``movements`` per line into one order row and one row per ship timestamp."""
    grouped = stack(parts).groupBy(BLOCK, *ORDER_LINE_KEY, "left_at")
    return grouped.agg(
        units(total("quantity")).alias("quantity"),
        F.min(PROMISED_DATE_COLUMN).alias(PROMISED_DATE_COLUMN),
    )


def short_lines(state: DataFrame) -> DataFrame:
    """Return the lines in ``totals`` output that are not fully shipped by their promised date.

    These lines become overdue as soon as that date passes.
    """
    lines_df = state.filter(
        f"left_at IS NULL AND quantity > 0 AND {PROMISED_DATE_COLUMN} IS NOT NULL"
    )
    lines_df = lines_df.selectExpr(
        *ORDER_LINE_KEY, PROMISED_DATE_COLUMN, "quantity AS ordered"
    )
    timeline_df = lookup_join(
        state.drop(PROMISED_DATE_COLUMN), lines_df, ORDER_LINE_KEY, "inner"
    )
    on_time_quantity = units(
        sum_where("quantity", f"left_at <= {PROMISED_DATE_COLUMN}")
    ).alias("shipped_in_time")
    line_totals_df = timeline_df.groupBy(BLOCK, *lines_df.columns).agg(on_time_quantity)
    shortfall_df = checkpoint(line_totals_df.filter("ordered > shipped_in_time"))

    shipments_df = state.select(*ORDER_LINE_KEY, "left_at", "quantity")
    late_df = lookup_join(
        shipments_df,
        shortfall_df,
        ORDER_LINE_KEY,
        "inner",
        expr(f"left_at > {PROMISED_DATE_COLUMN}"),
    )
    late_df = ordering.add_running_total(
        late_df, "shipped_late", "quantity", ["left_at"], ORDER_LINE_KEY
    )
    fulfilled_by_line = late_df.filter(
        "shipped_in_time + shipped_late >= ordered"
    ).groupBy(*ORDER_LINE_KEY)
    cleared_df = fulfilled_by_line.agg(F.min("left_at").alias("cleared_at"))
    return shortfall_df.join(cleared_df, ORDER_LINE_KEY, "left").select(
        *ORDER_LINE_KEY, *_METRIC_COLUMNS, BLOCK
    )


def events(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two alert snapshots into 'raised', 'cleared', 'corrected' and 'withdrawn' events."""
    previous_df, current_df = (
        df.select(*ORDER_LINE_KEY, struct(*_METRIC_COLUMNS).alias(name))
        for name, df in (("was", before), ("now", after))
    )
    event_expr = """CASE WHEN was IS NULL THEN 'raised' WHEN now IS NULL THEN 'withdrawn'
        WHEN was.cleared_at IS NULL AND now.cleared_at IS NOT NULL THEN 'cleared'
        ELSE 'corrected' END AS event"""
    changed_df = previous_df.join(current_df, ORDER_LINE_KEY, "full").filter(
        "was IS DISTINCT FROM now"
    )
    events_df = changed_df.selectExpr(
        event_expr, *ORDER_LINE_KEY, "coalesce(now, was) AS figures"
    )
    return events_df.select("event", *ORDER_LINE_KEY, "figures.*")


class OverdueMonitor:
    """Manages the overdue alert tables and updates them for each micro-batch."""

    def __init__(self, output: Output):
        self.state = output.table("_line_movements", BLOCK)
        self.events = output.table("overdue_alert_events")
        self.alerts = output.table("overdue_alerts", BLOCK)
        self.timers = output.table("_alert_timers")

    def take_in(self, batch: DataFrame, delivery: Delivery) -> None:
        """Process a micro-batch from ``movements``.

        Timers are committed last, so that a replay fires the same timers.
        """
        batch = checkpoint(totals(batch))
        self.state.merge(batch, totals, delivery)
        incoming_df = batch.selectExpr(
            BLOCK, f"{PROMISED_DATE_COLUMN} AS due", "left_at AS clock"
        )
        timers_df = (
            self.timers.read()
            if self.timers.exists()
            else incoming_df.toDF(*_TIMER_COLUMNS).limit(0)
        )
        timers_df = timers_df.toDF(*incoming_df.columns)
        max_event_time_str = (
            timers_df.union(incoming_df).selectExpr("string(max(clock))").first()[0]
        )
        max_event_time = lit(max_event_time_str).cast("timestamp_ntz")
        triggered_df = timers_df.filter(col("due") < max_event_time).union(incoming_df)
        partitions_df = checkpoint(triggered_df.select(BLOCK).distinct())

        shortfall_df = checkpoint(short_lines(self.state.partitions_of(partitions_df)))
        is_overdue = (col(PROMISED_DATE_COLUMN) < max_event_time).eqNullSafe(True)
        alerts_df = shortfall_df.filter(is_overdue)
        existing_alerts_df = (
            self.alerts.partitions_of(partitions_df)
            if self.alerts.exists()
            else alerts_df.limit(0)
        )
        events_df = events(existing_alerts_df, alerts_df).withColumn(
            "batch", lit(delivery.sequence)
        )
        self.events.append(events_df.withColumn("clock", max_event_time), delivery)
        self.alerts.replace_partitions(partitions_df, alerts_df, delivery)

        next_timers_df = (
            stack([partitions_df, shortfall_df.filter(~is_overdue)])
            .groupBy(BLOCK)
            .agg(F.min(PROMISED_DATE_COLUMN))
        )
        unchanged_timers_df = timers_df.join(partitions_df, BLOCK, "left_anti").drop(
            "clock"
        )
        self.timers.replace(
            unchanged_timers_df.union(next_timers_df)
            .select("*", max_event_time)
            .toDF(*_TIMER_COLUMNS),
            delivery,
        )
