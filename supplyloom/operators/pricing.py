"""Price master operators: effective price lookup, validation and price list generation.

A condition applies to one customer or, if the customer is null or 'DEFAULT', to everyone without a
customer-specific price. Overlaps are resolved once on the price side, so pricing a fact table takes
two joins that each match at most one row.

These joins scan every period for a line's product and customer, which is fastest when prices change
a few times a year. If they change daily, set ``SWEEP_CONFIG_KEY`` to true: every job then gets the
same prices from a sorted forward fill, whose cost per line does not grow with the period count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from supplyloom.functions.amounts import (
    PRICE_TYPE,
    RATE_TYPE,
    null_to_zero,
    safe_divide,
    truncate,
    truncated_divide,
)
from supplyloom.functions.dates import date_literal, coalesce_end_date
from supplyloom.functions.ids import surrogate_key
from supplyloom.operators import periods
from supplyloom.operators.joins import lookup_join
from supplyloom.operators.orders import left_join_headers
from supplyloom.operators.periods import PERIOD_COLUMNS

DEFAULT_CUSTOMER = "DEFAULT"
PRICE_KEY = ["product_id", "customer_id"]
LIST_PRICE = "list_price_ex_tax"
SELLING_PRICE = "selling_price_ex_tax"
SWEEP_CONFIG_KEY = "spark.supplyloom.sweepPrices"


@dataclass(frozen=True)
class PriceSchedule:
    """Settings for deflating the current price to the first period and revising it per period."""

    periods: tuple[tuple[date, date], ...] = (
        (date(2022, 1, 1), date(2023, 12, 31)),
        (date(2024, 1, 1), date(2025, 12, 31)),
    )
    yearly_rise: Decimal = Decimal("1.03")
    years_back: int = 3
    revision: Decimal = Decimal("1.06")

    def factor(self, version: int) -> Fraction:
        """Return the exact ratio of a version's price to the current price."""
        return (
            Fraction(self.revision) ** version
            / Fraction(self.yearly_rise) ** self.years_back
        )


def _is_default_customer() -> Column:
    return col("customer_id") == DEFAULT_CUSTOMER


def _customer_or_default() -> Column:
    return coalesce("customer_id", lit(DEFAULT_CUSTOMER))


def is_inverted() -> Column:
    """Check whether a period ends before it starts; never true for an open-ended period."""
    return col("valid_from") > col("valid_to")


def get_valid_conditions(prices: DataFrame) -> DataFrame:
    """Return conditions valid on at least one day, with null customers and end dates filled in."""
    filled_columns = {
        "customer_id": _customer_or_default(),
        "valid_to": coalesce_end_date("valid_to"),
    }
    return prices.withColumns(filled_columns).filter(~is_inverted())


def resolve_effective_prices(
    prices: DataFrame, price_col: str = SELLING_PRICE
) -> DataFrame:
    """Return at most one price per product, customer and day, preferring the earliest period."""
    conditions = get_valid_conditions(prices).filter(col(price_col).isNotNull())
    return periods.trim_overlaps(
        conditions, PRICE_KEY, ["price_condition_id", price_col]
    )


def find_inverted_conditions(prices: DataFrame) -> DataFrame:
    """Return conditions that end before they start, with the difference in ``days_inverted``."""
    days_inverted = datediff("valid_from", "valid_to").alias("days_inverted")
    output_columns = [
        "price_condition_id",
        *PRICE_KEY,
        "price_type",
        *PERIOD_COLUMNS,
        days_inverted,
    ]
    return prices.filter(is_inverted()).select(*output_columns)


def find_overlapping_conditions(prices: DataFrame) -> DataFrame:
    """Return conditions that overlap an earlier one for the same product and customer."""
    conditions = get_valid_conditions(prices).select(
        "price_condition_id", *PRICE_KEY, *PERIOD_COLUMNS
    )
    return periods.find_overlaps(conditions, PRICE_KEY, "price_condition_id")


def _lookup_with_default_fallback(
    lines: DataFrame,
    timeline: DataFrame,
    value_columns: Sequence[str],
    sweep: bool = False,
) -> DataFrame:
    """Add the ``value_columns`` valid on each line's pricing date, and its ``price_source``."""
    dealer_timeline = timeline.filter(~_is_default_customer()).withColumnsRenamed(
        {c: f"own_{c}" for c in value_columns}
    )
    default_timeline = timeline.filter(_is_default_customer()).drop("customer_id")
    sweep = (
        sweep
        or lines.sparkSession.conf.get(SWEEP_CONFIG_KEY, "false").lower() == "true"
    )
    input_lines = lines
    has_header = col("has_header")
    date_col = "pricing_date"
    for prices, keys in (dealer_timeline, PRICE_KEY), (
        default_timeline,
        ["product_id"],
    ):
        if sweep:
            daily_prices = periods.forward_fill_timeline(
                input_lines.select(*PRICE_KEY, date_col).distinct(),
                prices,
                keys,
                date_col,
            )
            lines = lookup_join(
                lines, daily_prices, [*keys, date_col], where=has_header
            )
        else:
            lines = periods.point_in_time_join(
                lines, prices, keys, when(has_header, col(date_col))
            )
    has_dealer_price = col(f"own_{value_columns[0]}").isNotNull()
    price_source = (
        when(~col("has_header"), "no_header")
        .when(has_dealer_price, "dealer")
        .when(col(value_columns[0]).isNotNull(), "default")
        .otherwise("unpriced")
    )
    resolved_columns = {
        c: when(has_dealer_price, col(f"own_{c}")).otherwise(col(c))
        for c in value_columns
    }
    return lines.withColumns({"price_source": price_source, **resolved_columns}).drop(
        *(f"own_{c}" for c in value_columns)
    )


def price_lines(
    items: DataFrame,
    headers: DataFrame,
    effective_prices: DataFrame,
    *header_columns: str,
    sweep: bool = False,
) -> DataFrame:
    """Price order lines using ``resolve_effective_prices`` output and add pre-tax ``net_sales``.

    No line is dropped: ``price_source`` is 'dealer', 'default', 'unpriced' or 'no_header', and
    the last two have null price and sales. Enable ``sweep`` when prices change very often.
    """
    lines = left_join_headers(items, headers, "customer_id", *header_columns)
    return price_joined_lines(lines, effective_prices, sweep)


def price_joined_lines(
    lines: DataFrame, effective_prices: DataFrame, sweep: bool = False
) -> DataFrame:
    """Like ``price_lines``, for lines that already have ``customer_id`` and ``has_header``."""
    priced_lines = _lookup_with_default_fallback(
        lines, effective_prices, [SELLING_PRICE, "price_condition_id"], sweep
    )
    return priced_lines.withColumn(
        "net_sales", null_to_zero("quantity") * col(SELLING_PRICE)
    )


def find_ambiguous_lines(
    items: DataFrame, headers: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return order lines that match no price condition or more than one."""
    conditions = get_valid_conditions(prices).filter(col(SELLING_PRICE).isNotNull())
    coverage = periods.count_covering_periods(conditions, PRICE_KEY, "candidates")
    lines = left_join_headers(items, headers, "customer_id")
    candidate_count = null_to_zero("candidates")
    reason = (
        when(~col("has_header"), "no_header")
        .when(candidate_count == 0, "no_price")
        .otherwise("several_prices")
    )
    return (
        _lookup_with_default_fallback(lines, coverage, ["candidates"])
        .filter(candidate_count != 1)
        .select(
            "order_id",
            "line_number",
            "product_id",
            "pricing_date",
            candidate_count.alias("candidates"),
            reason.alias("reason"),
        )
    )


def add_list_price(df: DataFrame, prices: DataFrame, date_col: str) -> DataFrame:
    """Add the default list price on ``date_col``, falling back to the highest dealer list price.

    For goods with no customer. Rows must be distinct. ``list_price`` is null if no price is valid.
    """
    default_prices = resolve_effective_prices(prices, LIST_PRICE).filter(
        _is_default_customer()
    )
    default_prices = default_prices.select(
        "product_id", *PERIOD_COLUMNS, col(LIST_PRICE).alias("list_price")
    )
    dealer_prices = get_valid_conditions(prices).filter(
        ~_is_default_customer() & col(LIST_PRICE).isNotNull()
    )
    df = periods.add_max_valid_value(
        df, dealer_prices, ["product_id"], date_col, LIST_PRICE
    )
    df = periods.point_in_time_join(df, default_prices, ["product_id"], col(date_col))
    return df.withColumn("list_price", coalesce("list_price", LIST_PRICE)).drop(
        LIST_PRICE
    )


def count_conditions(prices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count total, inverted and promotional conditions, optionally grouped by ``by``."""
    counts = (
        prices.withColumn("customer_id", _customer_or_default())
        .groupBy(*by)
        .agg(
            count("*").alias("conditions"),
            count_if(is_inverted()).alias("inverted"),
            count_if(col("price_type") == "promotional").alias("promotional"),
        )
    )
    return counts.withColumn(
        "promotional_share", safe_divide("promotional", "conditions")
    )


def find_discount_violations(
    prices: DataFrame, tolerance: Decimal = Decimal("0.0001")
) -> DataFrame:
    """Return conditions whose stated discount cannot be checked or does not match their prices."""
    list_price = col(LIST_PRICE)
    stated_rate = col("discount_rate")
    discount_amount = list_price - col(SELLING_PRICE)
    computed_rate = safe_divide(discount_amount, list_price)
    # Compare yen amounts rather than rates, so that a difference equal to the tolerance passes.
    is_mismatch = (
        F.abs(discount_amount - stated_rate * list_price)
        > F.abs(list_price) * tolerance
    )
    reason = when(computed_rate.isNull() | stated_rate.isNull(), "not_checkable").when(
        is_mismatch, "mismatch"
    )
    return prices.select(
        "price_condition_id",
        *PRICE_KEY,
        "valid_from",
        stated_rate.alias("stated_rate"),
        computed_rate.alias("computed_rate"),
        reason.alias("reason"),
    ).filter(col("reason").isNotNull())


def build_dated_price_list(
    prices: DataFrame, schedule: PriceSchedule = PriceSchedule()
) -> DataFrame:
    """Build one price per dealer, product and schedule period, with a deterministic surrogate key.

    Each dealer-product pair uses its highest list price as the current price and its lowest rate
    as the discount.
    """
    base_prices = (
        prices.filter(~_is_default_customer())
        .groupBy(*PRICE_KEY)
        .agg(
            F.max(LIST_PRICE).alias("base"),
            null_to_zero(F.min("discount_rate")).cast(RATE_TYPE).alias("discount_rate"),
        )
        .filter(col("base").isNotNull())
    )
    base_price = col("base")
    discounted_price = base_price * (1 - col("discount_rate"))

    def scale_price(price: Column, version: int) -> Column:
        factor = schedule.factor(version)
        numerator = price * Decimal(factor.numerator)
        return truncated_divide(numerator, lit(Decimal(factor.denominator))).cast(
            PRICE_TYPE
        )

    versions = [
        struct(
            date_literal(start).alias("valid_from"),
            date_literal(end).alias("valid_to"),
            surrogate_key("PC-", *PRICE_KEY, date_literal(start)).alias(
                "price_condition_id"
            ),
            scale_price(base_price, version).alias(LIST_PRICE),
            scale_price(discounted_price, version).alias(SELLING_PRICE),
        )
        for version, (start, end) in enumerate(schedule.periods)
    ]
    return base_prices.select(*PRICE_KEY, inline(array(*versions)), "discount_rate")


def overlay_campaigns(
    prices: DataFrame, discount_factor: Decimal = Decimal(2)
) -> DataFrame:
    """Split standard periods by the same dealer's campaigns and scale the discount during them."""
    conditions = get_valid_conditions(prices)
    standard_conditions = conditions.filter(col("price_type") == "standard")
    campaigns = conditions.filter(col("price_type") == "promotional")
    base_conditions = standard_conditions.dropna(subset=[LIST_PRICE, "discount_rate"])
    in_campaign = col("during")
    standard_rate = col("discount_rate")
    rate = (
        when(in_campaign, standard_rate * discount_factor)
        .otherwise(standard_rate)
        .cast(RATE_TYPE)
    )
    return periods.split_periods_by_overlay(
        base_conditions, campaigns, PRICE_KEY, "during"
    ).select(
        col("price_condition_id").alias("base_condition_id"),
        *PRICE_KEY,
        *PERIOD_COLUMNS,
        when(in_campaign, "promotional").otherwise("standard").alias("price_type"),
        rate.alias("discount_rate"),
        truncate(col(LIST_PRICE) * (1 - rate)).cast(PRICE_TYPE).alias(SELLING_PRICE),
    )
