"""Streaming jobs. Each resumes from its checkpoint when restarted with the same output folder.

Results are independent of row order and micro-batch boundaries, and late data is never dropped.
The last two jobs trade these guarantees for bounded state, and report rows that arrive too late.
Static tables must be populated before the streaming rows that depend on them arrive.
"""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from supplyloom.functions.amounts import TAX_RATE, money, rounded_ratio, units, add_tax
from supplyloom.functions.dates import year_month
from supplyloom.functions.ids import LOCATIONS_PER_BLOCK, id_block
from supplyloom.operators import facts, fulfilment, inventory, orders, pricing
from supplyloom.operators.joins import merge_totals_by_key, stack
from supplyloom.runtime import checkpoint
from supplyloom.sources.bronze import ORDER_TABLES, Bronze
from supplyloom.sources.output import Output
from supplyloom.sources.tables import Delivery
from supplyloom.streaming import intake, matching, overdue, unshipped
from supplyloom.streaming.upserts import (
    Pace,
    upsert_stream,
    get_checkpoint_path,
    run_stateful,
    run_steps,
)

AREA_MONTH_KEY = ["year_month", "location_id"]


def stream_current_inventory(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert the latest stock update for each product and location into ``current_stock``.

    Updates are ordered by event time, so a late older update has no effect. Ties are broken by
    highest quantity, then lowest status. Updates with a null timestamp or quantity are ignored.
    """

    def add_partition_column(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "location_block", id_block("location_id", LOCATIONS_PER_BLOCK)
        )

    records_df = Bronze(spark, input_dir).stream(
        "inventory_record", pace.files_per_batch
    )
    table = Output(spark, output_dir).table(
        "current_stock", partition_by="location_block"
    )
    updates_df = inventory.get_valid_stock_updates(records_df)
    result_df = upsert_stream(
        table, updates_df, add_partition_column, inventory.latest_updates, pace
    )
    return result_df.drop("location_block")


def stream_revenue_by_area(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tax_rate: Decimal = TAX_RATE,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally aggregate order lines into ``revenue_by_area`` by month and location.

    Lines are priced as in the batch reports, using a price snapshot taken at job start. Lines that
    arrive before their header are dropped, so deliver headers first. The table also stores
    unrounded net sales, so rounding errors don't accumulate across micro-batches.
    """
    bronze = Bronze(spark, input_dir)
    prices_df = checkpoint(pricing.resolve_effective_prices(bronze.price_condition))

    def aggregate_sales(batch_df: DataFrame) -> DataFrame:
        headers_df = orders.filter_headers_for_items(
            batch_df, Bronze(spark, input_dir).order_header
        )
        sales_df = facts.sales(batch_df, headers_df, prices_df, AREA_MONTH_KEY)
        dated_df = sales_df.filter(col("year_month").isNotNull()).drop(
            "lines_without_header"
        )
        return checkpoint(
            dated_df.withColumnRenamed("lines_without_price", "unpriced_lines")
        )

    def merge_totals(df: DataFrame) -> DataFrame:
        totals_df = merge_totals_by_key(AREA_MONTH_KEY, df.drop("revenue"))
        return totals_df.withColumn("revenue", money(add_tax("net_sales", tax_rate)))

    table = Output(spark, output_dir).table(
        "revenue_by_area", partition_by="year_month"
    )
    lines_df = bronze.stream("order_item", pace.files_per_batch)
    return upsert_stream(table, lines_df, aggregate_sales, merge_totals, pace).drop(
        "net_sales"
    )


def stream_emergency_transport(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update each location's monthly cost share in ``emergency_transport`` as invoices arrive.

    The table has one row per billing month and location, so that heavy use of emergency transport
    is visible before month-end close. Invoice lines are deduplicated by ``cost_id``, however late
    a duplicate arrives. Lines without a billing date are dropped.
    """

    def aggregate_costs(batch_df: DataFrame) -> DataFrame:
        return facts.transport(batch_df, AREA_MONTH_KEY).select(
            *AREA_MONTH_KEY,
            col("cost_rows").alias("cost_lines"),
            money("transport").alias("total_cost"),
            money("expedite").alias("expedite_cost"),
        )

    def merge_totals(df: DataFrame) -> DataFrame:
        totals_df = merge_totals_by_key(AREA_MONTH_KEY, df.drop("expedite_share"))
        return totals_df.withColumn(
            "expedite_share", rounded_ratio("expedite_cost", "total_cost")
        )

    costs_df = Bronze(spark, input_dir).stream("transport_cost", pace.files_per_batch)
    dated_df = costs_df.filter(col("billing_date").isNotNull()).drop(
        "shipment_id", "currency"
    )
    table = Output(spark, output_dir).table(
        "emergency_transport", partition_by="year_month"
    )
    return upsert_stream(
        table, dated_df, aggregate_costs, merge_totals, pace, once_per="cost_id"
    )


def stream_order_fulfilment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert each order line's status into ``order_fulfilment`` from the order and shipment feeds.

    The status is 'open', 'partial', 'complete' or 'over', or 'not_ordered' if only shipments have
    arrived. The feeds are unioned and aggregated rather than joined, so a shipment may arrive
    before its order or years after it.
    """
    key_columns = fulfilment.ORDER_LINE_KEY

    def add_partition_column(df: DataFrame) -> DataFrame:
        return df.withColumn("order_block", id_block("order_id"))

    def merge_totals(df: DataFrame) -> DataFrame:
        totals_df = merge_totals_by_key(key_columns, df).select(
            *key_columns,
            units("ordered").alias("ordered"),
            units("shipped").alias("shipped"),
            fulfilment.progress().alias("fulfilment"),
            "order_rows",
            "shipment_rows",
        )
        return add_partition_column(totals_df)

    bronze = Bronze(spark, input_dir)
    streams = (
        bronze.stream(name, pace.files_per_batch)
        for name in ("order_item", "shipment_item")
    )
    table = Output(spark, output_dir).table(
        "order_fulfilment", partition_by="order_block"
    )
    result_df = upsert_stream(
        table,
        fulfilment.union_orders_and_shipments(*streams, key_columns),
        add_partition_column,
        merge_totals,
        pace,
    )
    return result_df.drop("order_rows", "shipment_rows", "order_block")


def stream_order_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    expiry_days: int = 90,
    tax_rate: Decimal = TAX_RATE,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest orders from separate header and line feeds, validating and pricing each line once.

    A line is buffered in ``held_order_lines`` until its header arrives. Its status is 'waiting', or
    'expired' once the latest order is more than ``expiry_days`` past its pricing date. However late
    the header arrives, the line then moves to ``accepted_order_lines``, or to
    ``refused_order_lines`` as 'not_dealer', 'unknown_product' or 'unpriced'. Master data and prices
    are snapshotted at job start. ``intake_progress`` records the released and held line counts for
    each micro-batch. Returns all lines.
    """
    bronze = Bronze(spark, input_dir)
    order_intake = intake.OrderIntake(
        bronze, Output(spark, output_dir), expiry_days, tax_rate
    )
    streams = (bronze.stream(name, pace.files_per_batch) for name in ORDER_TABLES)
    run_steps(
        intake.union_order_feeds(*streams),
        order_intake.take_in,
        order_intake.held,
        pace,
    )
    return order_intake.all_lines()


def stream_overdue_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain one row in ``overdue_alerts`` per order line not fully shipped by its promised date.

    Event time is the latest ship timestamp in the shipment feed. An alert is raised once event time
    passes the promised date, even if no new rows arrive for that line, and ``cleared_at`` is set
    when the remaining quantity ships. Late data corrects or withdraws the alert.
    ``overdue_alert_events`` logs each change exactly once for downstream notifications.
    """
    bronze = Bronze(spark, input_dir)
    monitor = overdue.OverdueMonitor(Output(spark, output_dir))
    streams = (
        bronze.stream(name, pace.files_per_batch)
        for name in ("order_item", "shipment_item")
    )
    run_steps(overdue.movements(*streams), monitor.take_in, monitor.timers, pace)
    return monitor.alerts.read()


def stream_priced_lines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    patience_hours: float = 72.0,
    tax_rate: Decimal = TAX_RATE,
    pace: Pace = Pace(),
) -> DataFrame:
    """Join the order line and header streams, pricing each match once and reporting unmatched lines.

    A line and its header may arrive in either order, up to ``patience_hours`` apart. Matched lines
    are appended to ``priced_lines`` as 'priced' or 'unpriced', using a price snapshot taken at job
    start. Unmatched lines are 'waiting', and move permanently to ``expired_lines`` once both feeds
    have advanced by twice that timeout. Older state is evicted; use ``stream_order_intake`` if
    headers can arrive later. Returns all lines.
    """
    bronze = Bronze(spark, input_dir)
    output = Output(spark, output_dir)
    prices_df = checkpoint(pricing.resolve_effective_prices(bronze.price_condition))
    priced_table = output.table("priced_lines")
    expired_table = output.table("expired_lines")
    items_df, headers_df = (
        bronze.stream(name, pace.files_per_batch) for name in ORDER_TABLES
    )

    def write_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        expired_table.append(
            batch_df.filter("NOT has_header").select(*items_df.columns), delivery
        )
        lines_df = pricing.price_joined_lines(batch_df.filter("has_header"), prices_df)
        derived_columns = {
            "year_month": year_month("order_timestamp"),
            "status": expr("if(price_source = 'unpriced', 'unpriced', 'priced')"),
            "revenue": money(add_tax("net_sales", tax_rate)),
        }
        priced_table.append(
            lines_df.withColumns(derived_columns).drop(
                "place", "has_header", "net_sales"
            ),
            delivery,
        )

    # Include the file row index in the salt so that even duplicate lines are spread across tasks.
    indexed_df = items_df.withColumn(
        "place", items_df.metadataColumn("_metadata")["row_index"]
    )
    timeout = timedelta(hours=patience_hours)
    joined_df = matching.join_headers_with_timeout(
        indexed_df, headers_df, "order_id", timeout
    )
    run_stateful(joined_df, write_batch, priced_table, pace)
    result_dfs = [
        priced_table.read(),
        expired_table.read().withColumn("status", lit("expired")),
    ]
    if (
        pending_df := matching.read_pending_lines(
            spark, get_checkpoint_path(priced_table)
        )
    ) is not None:
        result_dfs.append(checkpoint(pending_df).withColumn("status", lit("waiting")))
    line_columns = (
        *fulfilment.ORDER_LINE_KEY,
        "product_id",
        "customer_id",
        "location_id",
        "year_month",
    )
    return stack(result_dfs).select(*line_columns, "status", "revenue")


def stream_unshipped_lines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    grace_days: int = 1,
    memory_days: int = 180,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append to ``unshipped_notices`` each order line with no shipments by its promised date.

    A notice is 'raised' once, when the shipment feed is more than ``grace_days`` past the promised
    date, even if no new rows arrive for that line. It is 'withdrawn' if late data shows an on-time
    shipment. State is retained for ``memory_days``; order rows that arrive after that are reported
    as 'too_late'. For partial shipments and arbitrarily late data, use ``stream_overdue_alerts``.
    """
    bronze = Bronze(spark, input_dir)
    table = Output(spark, output_dir).table("unshipped_notices")
    streams = (
        bronze.stream(name, pace.files_per_batch)
        for name in ("order_item", "shipment_item")
    )
    run_stateful(
        unshipped.build_notice_stream(*streams, grace_days, memory_days),
        table.append,
        table,
        pace,
    )
    return table.read()
