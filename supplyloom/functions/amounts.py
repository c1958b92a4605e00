"""Exact decimal arithmetic for monetary amounts and quantities.

Amounts stay decimal from the scan to the result and are rounded once, at the end. Spark reduces
the scale when a result type would exceed 38 digits of precision, so sums are narrowed to
``HIGH_PRECISION_TYPE`` before they are combined with taxed amounts.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, expr, lit, nullif, try_divide

from supplyloom.functions.columns import ColumnOrName, as_column

PRICE_TYPE = "decimal(18,2)"
QUANTITY_TYPE = "decimal(18,4)"
RATE_TYPE = "decimal(9,4)"
HIGH_PRECISION_TYPE = "decimal(34,10)"

TAX_RATE = Decimal("0.1")


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return null_to_zero(F.sum(value))


def sum_where(value: str, condition: str) -> Column:
    """Aggregate function: return ``total`` over rows matching a condition. Both arguments are SQL.

    A FILTER clause skips non-matching rows, whereas ``sum(when(...))`` does decimal arithmetic for
    every row.
    """
    return expr(f"coalesce(sum({value}) FILTER (WHERE {condition}), 0)")


def money(value: ColumnOrName) -> Column:
    """Round an amount half up to two decimal places for reporting."""
    return as_column(value).cast("decimal(38,2)")


def units(value: ColumnOrName) -> Column:
    """Round a quantity to four decimal places for reporting."""
    return as_column(value).cast("decimal(38,4)")


def truncate(value: Column) -> Column:
    """Truncate a decimal to an integer, toward zero."""
    return value.cast("bigint")


def truncated_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient truncated toward zero: 4400 / 1.1 is 4000, not 3999."""
    return call_function("div", dividend, divisor)


def add_tax(net: ColumnOrName, tax_rate: Decimal = TAX_RATE) -> Column:
    """Add consumption tax to a net amount, without rounding."""
    return (as_column(net).cast("decimal(30,6)") * (1 + tax_rate)).cast(
        HIGH_PRECISION_TYPE
    )


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the unrounded ratio, or null if the divisor is 0."""
    return try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def rounded_ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return a KPI ratio rounded half up to six places in decimal, or null if the divisor is 0."""
    decimal_type = "decimal(38,10)"
    quotient = try_divide(
        as_column(dividend).cast(decimal_type), as_column(divisor).cast(decimal_type)
    )
    return F.round(quotient, 6).cast("double")


def prorate(amount: ColumnOrName, part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``amount * part / whole`` to ten decimal places, or null if ``whole`` is 0.

    The product of two company-wide sums overflows a decimal, and rounding the ratio first would be
    off by whole yen. This therefore uses two-step long division on values in millionths of a yen.
    """
    integer_type = "decimal(38,0)"
    scale_factor = 10**6
    base = 10**10
    amount, part, whole = (
        (as_column(value) * scale_factor).cast(integer_type)
        for value in (amount, part, whole)
    )
    whole = nullif(whole, lit(0))
    low_digits = amount % base
    high_product = ((amount - low_digits) / base).cast(integer_type) * part
    remainder = high_product % whole
    quotient = (high_product - remainder) / whole * base + (
        remainder * base + low_digits * part
    ) / whole
    return (quotient.cast("decimal(31,4)") * Decimal("0.000001")).cast(
        HIGH_PRECISION_TYPE
    )
