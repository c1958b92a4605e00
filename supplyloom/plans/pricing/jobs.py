"""Jobs that price order lines, validate the price master and derive price lists from it.

Validity periods are inclusive at both ends, and a null bound is open-ended. A condition with a null
or 'DEFAULT' customer applies to all customers without a customer-specific price.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from supplyloom.functions.amounts import TAX_RATE, money, add_tax
from supplyloom.operators import integrity, pricing
from supplyloom.operators.pricing import PriceSchedule
from supplyloom.plans import quality_check
from supplyloom.sources.bronze import ORDER_TABLES, SALES_TABLES, Bronze
from supplyloom.sources.output import Output
from supplyloom.sources.schemas import declared_columns


def priced_order_lines(
    spark: SparkSession, input_dir: str, *, tax_rate: Decimal = TAX_RATE
) -> DataFrame:
    """Price each order line as of its pricing date, using the dealer price or else the default.

    This is the line-level detail for all revenue figures. No line is dropped or duplicated:
    ``price_source`` is 'dealer', 'default', 'unpriced' or 'no_header', and the last two have no
    revenue.
    """
    items, headers, prices = Bronze(spark, input_dir).tables(*SALES_TABLES)
    return _select_output_columns(
        pricing.price_lines(items, headers, pricing.resolve_effective_prices(prices)),
        tax_rate,
    )


def reprice_order_lines(
    spark: SparkSession,
    input_dir: str,
    *,
    price_list: DataFrame,
    tax_rate: Decimal = TAX_RATE,
) -> DataFrame:
    """Reprice each order line using an alternative ``price_list``, which may change daily.

    The list uses the ``price_condition`` schema and may hold, for example, prices indexed to an
    exchange rate. Rules and output columns match ``priced_order_lines``. Prices are looked up with
    a sort-based as-of join, so the cost per line does not depend on the number of price periods.
    """
    items, headers = Bronze(spark, input_dir).tables(*ORDER_TABLES)
    prices = pricing.resolve_effective_prices(
        declared_columns(price_list, "price_condition")
    )
    return _select_output_columns(
        pricing.price_lines(items, headers, prices, sweep=True), tax_rate
    )


def disjoint_price_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve overlaps in the price master to at most one price per product, customer and day.

    The period with the earliest start takes precedence; ties are broken by earliest end, lowest ID
    and then lowest price. Later periods are trimmed, or dropped if fully covered. Order lines are
    priced against this table.
    """
    return pricing.resolve_effective_prices(Bronze(spark, input_dir).price_condition)


@quality_check()
def overlapping_price_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find conditions that overlap an earlier condition for the same product and customer.

    ``overlap_days`` counts the days covered by any earlier condition, so a duplicate row overlaps
    completely. Adjacent periods do not count as overlapping.
    """
    return pricing.find_overlapping_conditions(Bronze(spark, input_dir).price_condition)


@quality_check()
def inverted_price_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find conditions that end before they start and are therefore silently ignored in pricing.

    ``days_inverted`` helps distinguish swapped dates from a mistyped year.
    """
    return pricing.find_inverted_conditions(Bronze(spark, input_dir).price_condition)


@quality_check()
def price_match_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find order lines that do not match exactly one valid price.

    The reason is 'no_header', 'no_price' or 'several_prices'. Default conditions count as
    ``candidates`` only if no dealer-specific condition is valid on that day.
    """
    return pricing.find_ambiguous_lines(*Bronze(spark, input_dir).tables(*SALES_TABLES))


@quality_check()
def discount_rate_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find conditions whose recorded discount rate is inconsistent with list and selling prices.

    A difference greater than 0.0001 is a 'mismatch'. A condition is 'not_checkable' if a price or
    the rate is missing, or the list price is 0.
    """
    return pricing.find_discount_violations(Bronze(spark, input_dir).price_condition)


@quality_check("inverted > 0")
def price_condition_check(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count conditions, inverted periods (end before start) and campaigns per dealer.

    Also writes ``inverted_price_conditions``, and table-wide counts to ``price_condition_totals``.
    """
    prices = Bronze(spark, input_dir).price_condition
    written = Output(spark, output_dir).write_all(
        price_condition_check=pricing.count_conditions(prices, by=["customer_id"]),
        price_condition_totals=pricing.count_conditions(prices),
        inverted_price_conditions=prices.filter(pricing.is_inverted()),
    )
    return written["price_condition_check"]


def price_versions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    schedule: PriceSchedule = PriceSchedule(),
) -> DataFrame:
    """Build an effective-dated ``price_list`` per dealer, back-calculated from current prices.

    The current price is the highest list price for the product and dealer. It is deflated to the
    first period of the ``schedule``, increased for each later period, and only then truncated to
    whole yen. IDs are short hashes and can collide; affected rows are written to
    ``price_id_collisions``.
    """
    output = Output(spark, output_dir)
    prices = Bronze(spark, input_dir).price_condition
    price_list = output.write(
        "price_list", pricing.build_dated_price_list(prices, schedule)
    )
    output.write(
        "price_id_collisions",
        integrity.find_rows_with_duplicate_key(price_list, "price_condition_id"),
    )
    return price_list


def promotion_overlay(
    spark: SparkSession, input_dir: str, *, discount_factor: Decimal = Decimal(2)
) -> DataFrame:
    """Split standard price periods at campaign boundaries and apply the campaign discount.

    Returns one row per standard period and contiguous date range inside or outside the campaigns
    for the same dealer and product. During a campaign, the discount is multiplied by
    ``discount_factor``.
    """
    return pricing.overlay_campaigns(
        Bronze(spark, input_dir).price_condition, discount_factor
    )


def _select_output_columns(priced_lines: DataFrame, tax_rate: Decimal) -> DataFrame:
    return priced_lines.select(
        "order_id",
        "line_number",
        "product_id",
        "customer_id",
        "price_source",
        "price_condition_id",
        "selling_price_ex_tax",
        money(add_tax("net_sales", tax_rate)).alias("revenue"),
    )
