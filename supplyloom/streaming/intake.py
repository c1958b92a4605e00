"""Join the order line and order header streams, regardless of which side arrives first.

A watermarked join would evict expired lines, but a header must release its lines however late it
arrives. Both sides are therefore persisted, partitioned by order ID block: the headers seen so far
and the unmatched lines. A micro-batch reads only the partitions that contain its orders.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, datediff, lit, when

from supplyloom.functions.amounts import money, add_tax
from supplyloom.functions.ids import id_block
from supplyloom.operators import pricing
from supplyloom.operators.joins import flag_key_exists, stack
from supplyloom.runtime import checkpoint, run_in_parallel
from supplyloom.sources.bronze import Bronze
from supplyloom.sources.output import Output
from supplyloom.sources.schemas import schema_of
from supplyloom.sources.tables import HIDDEN_PARTITION as BLOCK
from supplyloom.sources.tables import Delivery

OUTPUT_COLUMNS = [
    "order_id",
    "line_number",
    "product_id",
    "customer_id",
    "status",
    "revenue",
]

_LINE_COLUMNS = schema_of("order_item").names
_HEADER_COLUMNS = ["order_id", "customer_id"]
_PRICING_COLUMNS = ["price_condition_id", pricing.SELLING_PRICE, "revenue"]


def union_order_feeds(items_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Union the line and header feeds, adding ``is_header`` and the partition column."""
    tagged_dfs = items_df.selectExpr("*", "false AS is_header"), headers_df.selectExpr(
        "*", "true is_header"
    )
    return stack(tagged_dfs).drop("location_id").withColumn(BLOCK, id_block("order_id"))


class OrderIntake:
    """Manages the order intake tables and updates them for each micro-batch."""

    def __init__(
        self, bronze: Bronze, output: Output, expiry_days: int, tax_rate: Decimal
    ):
        self.spark = output.spark
        self.expiry_days = expiry_days
        self.tax_rate = tax_rate
        prices_df, partners_df, products_df = bronze.tables(
            "price_condition", "partner_master", "item_master"
        )
        dealers_df = partners_df.filter("partner_type = 'dealer'").selectExpr(
            "partner_id AS customer_id"
        )
        lookup_dfs = (
            pricing.resolve_effective_prices(prices_df),
            dealers_df,
            products_df.select("product_id"),
        )
        self._prices, self._dealers, self._products = run_in_parallel(
            self.spark, checkpoint, lookup_dfs
        )
        self.headers = output.table("_order_headers", BLOCK)
        self.held = output.table("held_order_lines", BLOCK)
        self.accepted = output.table("accepted_order_lines")
        self.refused = output.table("refused_order_lines")
        self.progress = output.table("intake_progress")

    def take_in(self, batch_df: DataFrame, delivery: Delivery) -> None:
        """Process a micro-batch from ``union_order_feeds``.

        Held lines are committed last, so that a replay validates the same lines.
        """
        batch_df = checkpoint(batch_df)
        max_event_time = self._clock(batch_df)
        is_expired = (
            datediff(max_event_time.cast("date"), "pricing_date") > self.expiry_days
        )
        lines_df = batch_df.filter("NOT is_header").select(*_LINE_COLUMNS, BLOCK)
        partitions_df = batch_df.select(BLOCK)
        headers_df = (
            batch_df.filter("is_header").select(*_HEADER_COLUMNS, BLOCK).distinct()
        )
        existing_headers_df = headers_df.limit(0)
        unaffected_dfs = []
        if self.held.exists():
            held_df = self.held.read().withColumn(BLOCK, id_block("order_id"))
            expiring_df = held_df.filter((col("status") == "waiting") & is_expired)
            partitions_df = checkpoint(
                partitions_df.union(expiring_df.select(BLOCK)).distinct()
            )
            lines_df = stack(
                [lines_df, self.held.partitions_of(partitions_df).drop("status")]
            )
            existing_headers_df = self.headers.partitions_of(batch_df)
            unaffected_dfs = [held_df.join(partitions_df, BLOCK, "anti")]
        headers_df = checkpoint(
            headers_df.join(existing_headers_df, "order_id", "anti")
        )
        validated_df = checkpoint(
            self._judged(lines_df, stack([existing_headers_df, headers_df]), is_expired)
        )

        batch_id = lit(delivery.sequence).alias("batch")
        matched_df = (
            validated_df.filter("has_header")
            .drop("has_header", BLOCK)
            .select("*", batch_id)
        )
        counts_df = stack([validated_df, *unaffected_dfs]).agg(
            batch_id, *_status_counts(), max_event_time.alias("clock")
        )
        appends = [
            (self.headers, headers_df),
            (self.accepted, matched_df.filter("status = 'accepted'")),
            (
                self.refused,
                matched_df.filter("status != 'accepted'").drop(*_PRICING_COLUMNS),
            ),
            (self.progress, counts_df),
        ]
        run_in_parallel(
            self.spark, lambda entry: entry[0].append(entry[1], delivery), appends
        )
        unmatched_df = validated_df.filter("NOT has_header").select(
            *_LINE_COLUMNS, "status", BLOCK
        )
        self.held.replace_partitions(partitions_df, unmatched_df, delivery)

    def all_lines(self) -> DataFrame:
        """Return every order line received so far, with its status."""
        tables = self.accepted, self.refused, self.held
        return stack(table.read() for table in tables).select(*OUTPUT_COLUMNS)

    def _clock(self, batch_df: DataFrame) -> Column:
        """Return the latest order timestamp seen, collected as a string to avoid time zone shifts."""
        timestamp_dfs = [batch_df.selectExpr("order_timestamp AS clock")]
        timestamp_dfs += [self.progress.read()] if self.progress.exists() else []
        return lit(
            stack(timestamp_dfs).selectExpr("string(max(clock))").first()[0]
        ).cast("timestamp_ntz")

    def _judged(
        self, lines_df: DataFrame, headers_df: DataFrame, is_expired: Column
    ) -> DataFrame:
        priced_df = pricing.price_lines(lines_df, headers_df, self._prices)
        priced_df = flag_key_exists(
            priced_df, self._dealers, ["customer_id"], "is_dealer"
        )
        priced_df = flag_key_exists(
            priced_df, self._products, ["product_id"], "is_product"
        )
        status = (
            when(~col("has_header"), when(is_expired, "expired").otherwise("waiting"))
            .when(~col("is_dealer"), "not_dealer")
            .when(~col("is_product"), "unknown_product")
            .when(col("price_source") == "unpriced", "unpriced")
            .otherwise("accepted")
        )
        derived_columns = {
            "status": status,
            "revenue": money(add_tax("net_sales", self.tax_rate)),
        }
        selected_columns = (
            *_LINE_COLUMNS,
            "customer_id",
            "status",
            *_PRICING_COLUMNS,
            "has_header",
            BLOCK,
        )
        return priced_df.withColumns(derived_columns).select(*selected_columns)


def _status_counts() -> list[Column]:
    """Return aggregate expressions that count accepted, refused, waiting and expired lines."""
    status = col("status")
    category = when(status.isin("accepted", "waiting", "expired"), status).otherwise(
        "refused"
    )
    return [
        count_if(category == name).alias(name)
        for name in ("accepted", "refused", "waiting", "expired")
    ]
