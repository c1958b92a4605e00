"""Vehicle inventory: current and month-end stock, valuation and demand coverage."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    greatest,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    to_date,
    try_element_at,
    when,
)

from supplyloom.functions.amounts import (
    null_to_zero,
    safe_divide,
    total,
    sum_where,
    units,
)
from supplyloom.functions.dates import (
    date_literal,
    first_day,
    last_day,
    valid_month_or_null,
    year_month,
)
from supplyloom.operators import pricing
from supplyloom.operators.joins import merge_totals_by_key
from supplyloom.operators.ordering import get_first_per_group
from supplyloom.operators.orders import PRODUCT_LOCATION_KEY, add_product_columns

DAYS_PER_MONTH = 30
PRODUCT_LOCATION_MONTH_KEY = [*PRODUCT_LOCATION_KEY, "year_month"]
HISTORY_COLUMNS = [
    *PRODUCT_LOCATION_MONTH_KEY,
    "inventory_status",
    "inventory_quantity",
    "snapshot_date",
]
SUFFICIENCY_STATUSES = (
    "sufficient",
    "insufficient",
    "no_inventory_data",
    "zero_demand",
)
UNCOVERED_STATUSES = ("insufficient", "no_inventory_data")
COUNTED_MONTH = "counted_month"


def with_counted_month(records: DataFrame) -> DataFrame:
    """Add the partition column: the month for month-end records, null for all other rows."""
    is_month_end = col("record_type") == "month_end"
    return records.withColumn(
        COUNTED_MONTH, when(is_month_end, valid_month_or_null("year_month"))
    )


def get_month_end_records(records: DataFrame) -> DataFrame:
    """Return the monthly stock history, one record per product, location, month and status."""
    return records.filter(col("record_type") == "month_end").select(*HISTORY_COLUMNS)


def compute_month_end_stock(
    records: DataFrame, statuses: Sequence[str] | None = None
) -> DataFrame:
    """Sum ``stock`` per product, location and month, optionally counting only ``statuses``."""
    is_usable = (
        lit(True) if statuses is None else col("inventory_status").isin(*statuses)
    )
    grouped = (
        get_month_end_records(records)
        .withColumn("usable", is_usable)
        .groupBy(*PRODUCT_LOCATION_MONTH_KEY)
    )
    return grouped.agg(units(sum_where("inventory_quantity", "usable")).alias("stock"))


def get_valid_stock_updates(records: DataFrame) -> DataFrame:
    """Return the current-stock records that have both a quantity and a timestamp.

    Each record holds the full stock of a product and location at that time, not a delta.
    """
    current_df = records.filter(col("record_type") == "current")
    valid_df = current_df.filter(
        "inventory_quantity IS NOT NULL AND last_updated_timestamp IS NOT NULL"
    )
    return valid_df.select(
        *PRODUCT_LOCATION_KEY,
        "inventory_quantity",
        "inventory_status",
        "last_updated_timestamp",
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per product and location.

    Ties are broken by highest quantity, then lowest status.
    """
    latest_first = [
        desc("last_updated_timestamp"),
        desc("inventory_quantity"),
        asc_nulls_last("inventory_status"),
    ]
    return get_first_per_group(updates, PRODUCT_LOCATION_KEY, latest_first)


def current_stock(records: DataFrame) -> DataFrame:
    """Return the ``stock`` of each product and location from its latest update."""
    latest_df = latest_updates(get_valid_stock_updates(records))
    return latest_df.select(
        *PRODUCT_LOCATION_KEY, col("inventory_quantity").alias("stock")
    )


def build_month_end_snapshot(records: DataFrame, month: str) -> DataFrame:
    """Build the history rows for ``month`` from the latest stock updates as of month end."""
    month_end = date_literal(last_day(month))
    as_of_df = get_valid_stock_updates(records).filter(
        to_date("last_updated_timestamp") <= month_end
    )
    snapshot_columns = {"year_month": lit(month), "snapshot_date": month_end}
    return (
        latest_updates(as_of_df).withColumns(snapshot_columns).select(*HISTORY_COLUMNS)
    )


def stock_value(history: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute ``inventory_value`` per month, product and snapshot date.

    Stock is valued at the list price on the snapshot date, or at 0 if there is none.
    """
    stock_df = (
        history.filter(col("year_month").isNotNull())
        .groupBy("year_month", "product_id", "snapshot_date")
        .agg(total("inventory_quantity").alias("stock"))
    )
    value = col("stock") * null_to_zero("list_price")
    priced_df = pricing.add_list_price(stock_df, prices, "snapshot_date")
    return priced_df.select("year_month", "product_id", value.alias("inventory_value"))


def compute_monthly_coverage(
    demand: DataFrame, month_end_stock: DataFrame
) -> DataFrame:
    """Join monthly demand to ``compute_month_end_stock`` output; add ``status`` and ``shortage``."""
    demand_qty = col("demand")
    stock_qty = col("stock")
    status = (
        when(demand_qty == 0, "zero_demand")
        .when(stock_qty.isNull(), "no_inventory_data")
        .when(stock_qty < demand_qty, "insufficient")
        .otherwise("sufficient")
    )
    shortage = units(when(status == "insufficient", demand_qty - stock_qty))
    joined_df = demand.join(month_end_stock, PRODUCT_LOCATION_MONTH_KEY, "left")
    return joined_df.withColumns({"status": status, "shortage": shortage})


def summarize_monthly_coverage(coverage: DataFrame) -> DataFrame:
    """Return one row with the count per status, the sufficiency rate and a ``passed`` flag."""
    status = col("status")
    return coverage.agg(
        count("*").alias("checked"),
        *(count_if(status == name).alias(name) for name in SUFFICIENCY_STATUSES),
        safe_divide(count_if(status == "sufficient"), count("*")).alias(
            "sufficiency_rate"
        ),
        (count_if(status.isin(*UNCOVERED_STATUSES)) == 0).alias("passed"),
    )


def summarize_coverage_by_product_location(coverage: DataFrame) -> DataFrame:
    """Count the months with sufficient and insufficient stock per product and location.

    Zero-demand months are excluded. Months without inventory data count as insufficient.
    """
    is_sufficient = col("status") == "sufficient"
    return (
        coverage.filter(col("status") != "zero_demand")
        .groupBy(*PRODUCT_LOCATION_KEY)
        .agg(
            count("*").alias("demand_months"),
            count_if(is_sufficient).alias("sufficient_months"),
            count_if(~is_sufficient).alias("insufficient_months"),
        )
        .withColumn(
            "sufficiency_rate", safe_divide("sufficient_months", "demand_months")
        )
    )


def turnover_days(
    coverage: DataFrame, target_days: tuple[int, int] = (35, 50)
) -> DataFrame:
    """Compute days of supply at month end and classify it against the ``target_days`` range."""
    demand_qty = col("demand")
    stock_days = col("stock") * DAYS_PER_MONTH
    band = (
        when(stock_days < demand_qty * target_days[0], "below")
        .when(stock_days > demand_qty * target_days[1], "above")
        .otherwise("within")
    )
    return coverage.filter((demand_qty > 0) & col("stock").isNotNull()).select(
        *PRODUCT_LOCATION_MONTH_KEY,
        "demand",
        "stock",
        safe_divide(stock_days, demand_qty).alias("turnover_days"),
        band.alias("target_band"),
    )


def current_cover(demand: DataFrame, stock: DataFrame) -> DataFrame:
    """Compare one month's demand with ``current_stock`` output.

    If a product and location has no stock record, its shortage is the full demand.
    """
    net_demand = col("demand") - col("stock")
    shortage = when(net_demand.isNull(), col("demand")).otherwise(
        greatest(net_demand, lit(0))
    )
    return demand.join(stock, PRODUCT_LOCATION_KEY, "left").withColumns(
        {"sufficient": (net_demand <= 0).eqNullSafe(True), "shortage": units(shortage)}
    )


def current_cover_totals(coverage: DataFrame) -> DataFrame:
    """Aggregate ``current_cover`` output into a single summary row."""
    return coverage.agg(
        count("*").alias("pairs_checked"),
        count_if("sufficient").alias("sufficient"),
        count_if(~col("sufficient")).alias("insufficient"),
        total("shortage").alias("total_shortage"),
    )


def estimate_current_stock(
    demand: DataFrame, previous_stock: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate current stock when there is no stock feed.

    Uses one month's demand where it is positive, and last month's stock otherwise.
    """
    merged_df = merge_totals_by_key(
        PRODUCT_LOCATION_KEY,
        demand,
        previous_stock.select(*PRODUCT_LOCATION_KEY, "stock"),
    )
    has_demand = col("demand") > 0
    stocked_df = merged_df.filter(has_demand | (col("stock") > 0))
    return add_product_columns(stocked_df, products, "product_name").select(
        *PRODUCT_LOCATION_KEY,
        coalesce("product_name", "product_id").alias("product_name"),
        when(has_demand, col("demand"))
        .otherwise(col("stock"))
        .alias("inventory_quantity"),
        when(has_demand, "demand").otherwise("previous_stock").alias("basis"),
    )


def fill_missing_months(
    demand: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Return one row per product, location and month in the range, filling missing demand with 0.

    Includes every product and location in ``demand``, even if it has no orders in the range.
    """
    if first_day(first_month) > first_day(last_month):
        raise ValueError(f"{first_month} is after {last_month}")
    month_starts = sequence(
        date_literal(first_day(first_month)),
        date_literal(first_day(last_month)),
        expr("INTERVAL 1 MONTH"),
    )
    # The map size is bounded by the number of months in the range.
    in_range = col("year_month").between(first_month, last_month)
    entries = collect_list(when(in_range, struct("year_month", "demand")))
    demand_map_df = demand.groupBy(*PRODUCT_LOCATION_KEY).agg(
        map_from_entries(entries).alias("by_month")
    )
    return demand_map_df.withColumn("month", explode(month_starts)).select(
        *PRODUCT_LOCATION_KEY,
        year_month("month").alias("year_month"),
        units(null_to_zero(try_element_at("by_month", year_month("month")))).alias(
            "demand"
        ),
        F.last_day("month").alias("snapshot_date"),
    )


def roll_stock_forward(
    monthly_demand: DataFrame,
    default_opening_stock: Decimal = Decimal(15),
    idle_decay: Decimal = Decimal(2),
) -> DataFrame:
    """Simulate month-end stock from ``fill_missing_months`` output, replenishing to cover demand.

    In a month without demand, stock falls by ``idle_decay`` units. Opening stock is the first
    month's demand, or ``default_opening_stock`` if it has none. Each month closes at
    ``max(opening - outflow, floor)``, where the floor is its demand and at least 0. In closed form,
    this is cumulative supply minus cumulative outflow, where supply is the maximum required so far
    to keep stock at the floor. Two running aggregates therefore replace a month-by-month loop.
    """
    running_window = Window.partitionBy(*PRODUCT_LOCATION_KEY).orderBy("snapshot_date")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    demand_qty = col("demand")
    has_demand = demand_qty > 0
    cumulative_outflow = F.sum(
        when(has_demand, demand_qty).otherwise(demand_qty + idle_decay)
    ).over(running_window)
    opening_stock = first(
        when(has_demand, demand_qty).otherwise(default_opening_stock)
    ).over(running_window)
    required_supply = F.max(greatest(demand_qty, lit(0)) + col("outflow")).over(
        running_window
    )
    closing_stock = greatest("opening", required_supply) - col("outflow")
    return monthly_demand.withColumns(
        {"outflow": cumulative_outflow, "opening": opening_stock}
    ).select(
        *PRODUCT_LOCATION_MONTH_KEY,
        "demand",
        units(closing_stock).alias("closing_stock"),
        "snapshot_date",
    )


def build_movement_ledger(
    records: DataFrame, shipments: DataFrame, aging_months: int = 3
) -> DataFrame:
    """Reconcile each month-end stock count with the previous one and the shipments in between.

    Assumes FIFO, so closing stock in excess of the receipts of the last ``aging_months`` calendar
    months is aged. The windows run after aggregation, over the months of each product and location.
    """
    counts_df = records.filter(col("record_type") == "month_end").distinct()
    counts_df = counts_df.selectExpr(
        *PRODUCT_LOCATION_MONTH_KEY, "inventory_quantity AS closing", "1 AS counts"
    )
    line_key = ["shipment_id", "order_id", "line_number"]
    ship_col = "actual_ship_timestamp"
    shipped_df = shipments.select(
        *line_key,
        *PRODUCT_LOCATION_KEY,
        "quantity",
        year_month(ship_col).alias("year_month"),
    )
    shipped_df = shipped_df.distinct().selectExpr(
        *PRODUCT_LOCATION_MONTH_KEY, "quantity AS sent"
    )
    valid_dfs = (
        df.filter(valid_month_or_null("year_month").isNotNull())
        for df in (counts_df, shipped_df)
    )
    month_index = expr("12 * int(left(year_month, 4)) + int(right(year_month, 2))")
    month_window = Window.partitionBy(*PRODUCT_LOCATION_KEY).orderBy("month")
    aging_window = month_window.rangeBetween(1 - aging_months, 0)
    period_columns = {
        "previous_month": lag("year_month").over(month_window),
        "opening": null_to_zero(lag("closing").over(month_window)),
        "shipped": coalesce(
            col("sent_so_far") - lag("sent_so_far").over(month_window), "sent"
        ),
    }
    net_inflow = expr("closing - opening + shipped")
    zero = lit(0)
    receipts = greatest(net_inflow, zero)
    measures = {
        "opening": "opening",
        "shipped": "shipped",
        "implied_receipts": receipts,
        "unexplained_loss": greatest(-net_inflow, zero),
        "closing": "closing",
        "aged_stock": greatest(
            col("closing") - F.sum(receipts).over(aging_window), zero
        ),
    }
    return (
        merge_totals_by_key(PRODUCT_LOCATION_MONTH_KEY, *valid_dfs)
        .withColumn("month", month_index)
        .withColumn("sent_so_far", F.sum("sent").over(month_window))
        .filter("counts > 0")
        .withColumns(period_columns)
        .select(
            *PRODUCT_LOCATION_MONTH_KEY,
            "previous_month",
            *(units(v).alias(k) for k, v in measures.items()),
        )
    )
