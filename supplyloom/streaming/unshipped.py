"""Alerts for order lines with no on-time shipment, using keyed state with event-time timeouts.

Each line's state holds its earliest promised date, its first ship time and an alert flag. It is
kept in Spark's state store and times out first at the promised date and then for eviction, so the
state covers only the last few months of lines rather than the full history.

A Python call costs far more than evaluating a line, so adjacent lines share a grouping key and its
earliest timeout. Lines in a group differ only in the last two characters of the order id and the
last one of the line number. If those are digits, a group has at most 1,000 lines for any order size.

A watermark drops late rows. Here only separate tick rows carry an event time, and they are filtered
out after advancing the watermark, so every data row updates its line's state however late it is.
"""

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, timestamp_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from supplyloom.operators.fulfilment import ORDER_LINE_KEY
from supplyloom.operators.joins import stack

# Timestamps are local-time microseconds, to avoid time zone conversion. This sentinel means null.
_MAX_TIMESTAMP = 2**63 - 1
_DAY_MS = 86_400_000

_TIME_COLUMNS = ["promise", "left_at"]
_LINE_SCHEMA = "order_id string, line_number string, promise long, left_at long"
_NOTICE_SCHEMA = f"{_LINE_SCHEMA}, notice string"
_STATE_SCHEMA = f"lines array<struct<{_LINE_SCHEMA}, alerted boolean>>"


def build_notice_stream(
    items_df: DataFrame, shipments_df: DataFrame, grace_days: int, memory_days: int
) -> DataFrame:
    """Build a stream of each order line's ``notice`` with its promised date and first ship time.

    The watermark trails the latest ship time by ``grace_days`` and has millisecond precision. Ship
    dates after tomorrow are treated as typos and do not advance it. A notice is 'raised' once when
    the watermark passes the line's earliest promised date and nothing had shipped by that date, and
    'withdrawn' if a late row shows that something had. State is evicted when the watermark is
    ``memory_days`` past the promised date or, if there is none, the first ship time. A line with no
    state whose promised date is already older than that may have been evaluated before, so it is
    marked 'too_late' unless it shipped on time.
    """
    if min(grace_days, memory_days) < 0:
        raise ValueError("grace_days and memory_days cannot be negative")
    watermarked_df = _preaggregate_earliest_times(items_df, shipments_df).withWatermark(
        "tick", f"{grace_days} days"
    )
    prefix_exprs = (
        "left(order_id, length(order_id) - 2)",
        "left(line_number, length(line_number) - 1)",
    )
    group_key = concat_ws(" ", *map(expr, prefix_exprs))
    grouped_lines = (
        watermarked_df.where("tick IS NULL")
        .withColumn("neighbours", group_key)
        .groupBy("neighbours")
    )
    notices_df = grouped_lines.applyInPandasWithState(
        _make_state_update_func(memory_days),
        _NOTICE_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return notices_df.select(
        *ORDER_LINE_KEY,
        "notice",
        _micros_to_timestamp_ntz("promise").alias("promised_delivery_date"),
        _micros_to_timestamp_ntz("left_at").alias("first_left_at"),
    )


def _make_state_update_func(memory_days: int) -> Callable[..., Iterator[pd.DataFrame]]:
    """Return the function that updates a group's state and emits notices on new rows or timeout."""
    retention_ms = memory_days * _DAY_MS
    columns = [*ORDER_LINE_KEY, *_TIME_COLUMNS]

    def update_state(
        _, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_lines = (
            {row[:2]: row[2:] for row in map(tuple, state.get[0])}
            if state.exists
            else {}
        )
        lines = dict(stored_lines)
        for pdf in batches:
            for row in zip(*(pdf[name].tolist() for name in columns)):
                *times, alerted = lines.get(
                    row[:2], (_MAX_TIMESTAMP, _MAX_TIMESTAMP, False)
                )
                lines[row[:2]] = *map(min, times, row[2:]), alerted

        # The watermark is 0 until the first shipment, and a timeout must be greater than that.
        watermark_ms = state.getCurrentWatermarkMs()
        notices = []
        retained_lines = []
        timeouts = []
        for line_key, (promised_at, shipped_at, alerted) in lines.items():
            due_ms = max(promised_at // 1000, 1)
            expiry_ms = (
                max(
                    (shipped_at if promised_at == _MAX_TIMESTAMP else promised_at)
                    // 1000,
                    1,
                )
                + retention_ms
            )
            unshipped = shipped_at > promised_at
            overdue = unshipped and due_ms < watermark_ms
            if overdue != alerted:
                too_late = line_key not in stored_lines and expiry_ms < watermark_ms
                notice = (
                    "withdrawn" if alerted else "too_late" if too_late else "raised"
                )
                notices.append((*line_key, promised_at, shipped_at, notice))
            if expiry_ms >= watermark_ms:
                retained_lines.append((*line_key, promised_at, shipped_at, overdue))
                timeouts.append(due_ms if unshipped and not overdue else expiry_ms)
        if retained_lines:
            state.update((retained_lines,))
            state.setTimeoutTimestamp(min(timeouts))
        else:
            state.remove()
        if notices:
            yield pd.DataFrame(notices, columns=[*columns, "notice"], dtype=object)

    return update_state


def _preaggregate_earliest_times(
    items_df: DataFrame, shipments_df: DataFrame
) -> DataFrame:
    """Reduce each Arrow batch to the earliest ``promise`` and ``left_at`` per line and a ``tick`` row.

    A stream cannot be aggregated before its stateful operator, so this map-side aggregation prevents
    skew from shuffling all rows of a heavily repeated line to one task.
    """
    promised_df = items_df.selectExpr(
        *ORDER_LINE_KEY, "promised_delivery_date AS promise"
    )
    shipped_df = shipments_df.selectExpr(
        *ORDER_LINE_KEY, "actual_ship_timestamp AS left_at"
    )
    shipped_df = shipped_df.withColumn(
        "tick", expr("if(date(left_at) <= current_date() + 1, left_at, NULL)")
    )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            earliest = (
                pa.table(batch)
                .group_by(ORDER_LINE_KEY)
                .aggregate([(t, "min") for t in _TIME_COLUMNS])
            )
            lines = {name: earliest[name] for name in ORDER_LINE_KEY}
            lines |= {
                t: earliest[f"{t}_min"].cast(pa.int64()).fill_null(_MAX_TIMESTAMP)
                for t in _TIME_COLUMNS
            }
            tick = {
                "tick": pa.array([pc.max(batch["tick"]).value], pa.int64()).drop_null()
            }
            combined = pa.concat_tables(
                [pa.table(lines), pa.table(tick)], promote_options="default"
            )
            yield from combined.to_batches()

    events_df = stack([promised_df, shipped_df]).dropna("all", subset=_TIME_COLUMNS)
    aggregated_df = events_df.mapInArrow(
        aggregate_batches, f"{_LINE_SCHEMA}, tick long"
    )
    return aggregated_df.withColumn("tick", timestamp_micros("tick"))


def _micros_to_timestamp_ntz(micros_col: str) -> Column:
    interval_expr = f"INTERVAL 1 MICROSECOND * nullif({micros_col}, {_MAX_TIMESTAMP})"
    return expr(f"TIMESTAMP_NTZ '1970-01-01' + {interval_expr}")
