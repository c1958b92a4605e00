"""Outbound logistics: shipment creation, tariff pricing and carrier invoice reconciliation."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_format,
    expr,
    lit,
    struct,
    when,
    year,
)

from supplyloom.functions.amounts import money, total, truncate, units, truncated_divide
from supplyloom.functions.dates import (
    billing_date,
    to_calendar_date,
    whole_hours_between,
)
from supplyloom.functions.ids import zero_pad
from supplyloom.functions.products import map_codes
from supplyloom.operators import ordering
from supplyloom.operators.joins import lookup_join, merge_totals_by_key
from supplyloom.operators.orders import join_headers

DELIVERY_KEY = ["order_id", "delivery_no"]


@dataclass(frozen=True)
class Tariff:
    """Base fares by transport mode and per-vehicle rate in yen, plus the delay surcharge rate."""

    base_fares: Mapping[str, int] = field(
        default_factory=lambda: {"road": 50_000, "sea": 100_000, "air": 200_000}
    )
    per_unit: int = 20_000
    expedite_rate: Decimal = Decimal("0.4")
    currency: str = "JPY"


def delivery_status(arrived_at: Column, promised_at: Column) -> Column:
    """Return 'in_transit' if not yet arrived, 'delayed' if it arrived late, else 'delivered'."""
    return (
        when(arrived_at.isNull(), "in_transit")
        .when(arrived_at > promised_at, "delayed")
        .otherwise("delivered")
    )


def split_into_deliveries(items: DataFrame, plan: DataFrame) -> DataFrame:
    """Allocate each order line's quantity across its order's planned deliveries.

    ``plan`` has a row per ``order_id`` and ``delivery_no`` from 1 to ``delivery_count``, with
    ``carrier_code``, ``transportation_mode``, ``ship_timestamp`` and ``arrival_timestamp``.
    Each delivery gets an equal integer quantity and the last also gets the remainder. Rows with
    zero quantity are dropped.
    """
    lines = (
        items.groupBy("order_id", "line_number", "product_id")
        .agg(
            F.sum("quantity").alias("ordered"),
            F.min("promised_delivery_date").alias("promise"),
        )
        .filter(col("ordered") > 0)
    )
    ordered_qty = col("ordered")
    delivery_count = col("delivery_count")
    base_qty = truncated_divide(truncate(ordered_qty), delivery_count)
    quantity = when(col("delivery_no") < delivery_count, base_qty).otherwise(
        ordered_qty - base_qty * (delivery_count - 1)
    )
    status = delivery_status(col("arrival_timestamp"), col("promise"))
    return (
        lookup_join(lines, plan, ["order_id"], "inner")
        .withColumns({"quantity": units(quantity), "delivery_status": status})
        .filter(col("quantity") > 0)
        .drop("ordered", "promise", "delivery_count")
    )


def build_shipment_headers(delivery_lines: DataFrame) -> DataFrame:
    """Build one shipment header per non-empty delivery, numbered per carrier, mode and day."""
    timestamp_cols = ["ship_timestamp", "arrival_timestamp"]
    partition_cols = ["carrier_code", "transportation_mode", "ship_day"]
    deliveries = (
        delivery_lines.select(
            *DELIVERY_KEY, "carrier_code", "transportation_mode", *timestamp_cols
        )
        .distinct()
        .withColumn(
            "ship_day", date_format(to_calendar_date("ship_timestamp"), "yyyyMMdd")
        )
    )
    return ordering.add_row_number(
        deliveries, "number", DELIVERY_KEY, within=partition_cols
    ).select(
        concat_ws("-", *partition_cols, zero_pad("number", 3)).alias("shipment_id"),
        *DELIVERY_KEY,
        "carrier_code",
        "transportation_mode",
        *timestamp_cols,
    )


def shipment_lines(delivery_lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Join the lines from ``split_into_deliveries`` to the IDs from ``build_shipment_headers``."""
    return lookup_join(
        delivery_lines,
        shipments.select(*DELIVERY_KEY, "shipment_id"),
        DELIVERY_KEY,
        "inner",
    ).select(
        "order_id",
        "line_number",
        "product_id",
        "delivery_no",
        "shipment_id",
        "quantity",
        "ship_timestamp",
        "delivery_status",
    )


def quote_freight(shipments: DataFrame, tariff: Tariff) -> DataFrame:
    """Return one row per shipment with its ``freight``, or a ``skip_reason`` if it is unbillable.

    Mode, status, timestamp and location are taken from the shipment's first line.
    """
    attribute_cols = [
        "transportation_mode",
        "delivery_status",
        "shipment_timestamp",
        "location_id",
    ]
    first_line = F.min(struct("order_id", "line_number", *attribute_cols))
    shipment_totals = shipments.groupBy("shipment_id").agg(
        first_line.alias("first_line"), total("quantity").alias("vehicles")
    )
    base_fare = map_codes("transportation_mode", tariff.base_fares)
    missing_timestamp = col("shipment_timestamp").isNull()
    return shipment_totals.select("shipment_id", "first_line.*", "vehicles").select(
        "shipment_id",
        *attribute_cols,
        money(base_fare + col("vehicles") * tariff.per_unit).alias("freight"),
        when(missing_timestamp, "no_timestamp")
        .when(base_fare.isNull(), "unknown_mode")
        .alias("skip_reason"),
    )


def cost_lines(quotes: DataFrame, tariff: Tariff) -> DataFrame:
    """Build invoice lines in the ``transport_cost`` schema, numbered within each billing year."""
    surcharge = money(truncate(col("freight") * tariff.expedite_rate))
    charges = (
        quotes.filter(col("skip_reason").isNull())
        .withColumn("expedite", when(col("delivery_status") == "delayed", surcharge))
        .unpivot(
            ["shipment_id", "location_id", "shipment_timestamp"],
            ["freight", "expedite"],
            "cost_type",
            "cost_amount",
        )
        .filter(col("cost_amount").isNotNull())
        .withColumn("billing_year", year(billing_date("shipment_timestamp")))
    )
    sort_keys = ["shipment_timestamp", "shipment_id", col("cost_type") == "expedite"]
    return ordering.add_row_number(
        charges, "number", sort_keys, within=["billing_year"]
    ).select(
        concat_ws("-", lit("COST"), "billing_year", zero_pad("number", 3)).alias(
            "cost_id"
        ),
        "shipment_id",
        "location_id",
        "cost_type",
        "cost_amount",
        lit(tariff.currency).alias("currency"),
        billing_date("shipment_timestamp").alias("billing_date"),
    )


def match_invoices(costs: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return the billed amount and first failed check, if any, for each shipment in either input."""
    invoice_lines = costs.filter(col("shipment_id").isNotNull())
    invoice_lines = invoice_lines.select(
        "cost_id", "shipment_id", "cost_type", "cost_amount"
    ).distinct()
    shipment_totals = merge_totals_by_key(
        ["shipment_id"],
        invoice_lines.selectExpr(
            "shipment_id",
            "cost_amount",
            "int(cost_type = 'freight') AS freight_lines",
            "int(cost_type = 'expedite') AS expedite_lines",
        ),
        shipments.selectExpr(
            "shipment_id",
            "1 AS shipped_lines",
            "int(delivery_status = 'delayed') AS delayed_lines",
        ),
    )
    finding = (
        when(col("shipped_lines") == 0, "unknown_shipment")
        .when(col("freight_lines") == 0, "unbilled")
        .when(col("freight_lines") > 1, "billed_twice")
        .when(
            expr("expedite_lines > 0 AND delayed_lines = 0"), "expedite_without_delay"
        )
        .otherwise("ok")
    )
    return shipment_totals.select(
        "shipment_id",
        "freight_lines",
        money("cost_amount").alias("billed_amount"),
        finding.alias("finding"),
    )


def compute_lead_times(shipments: DataFrame, headers: DataFrame) -> DataFrame:
    """Return shipment lines that arrived at or after order time, with elapsed ``lead_hours``."""
    arrived = shipments.filter(col("actual_arrival_timestamp").isNotNull())
    return (
        join_headers(arrived, headers, "order_timestamp")
        .filter("actual_arrival_timestamp >= order_timestamp")
        .withColumn(
            "lead_hours",
            whole_hours_between("order_timestamp", "actual_arrival_timestamp"),
        )
    )
