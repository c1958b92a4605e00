"""Date expressions. Timestamps are timezone-naive local times; the session time zone is ignored."""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_sub,
    dayofweek,
    expr,
    lit,
    pmod,
    regexp_replace,
    substring,
    when,
)

from supplyloom.functions.columns import ColumnOrName, as_column

SUNDAY = 1

ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
ISO_TIMESTAMP_PATTERN = ISO_DATE_PATTERN + r"([ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?)?"
_YEAR_FIRST_DATE_PATTERN = (
    r"^\s*(\d{4})[-/.年](\d{1,2})[-/.月](\d{1,2})日?([ T]\d{1,2}:[\d:.]+)?\s*\z"
)


def date_literal(day: date) -> Column:
    """Return a date literal column."""
    return lit(day.isoformat()).cast("date")


def coalesce_end_date(valid_to: ColumnOrName) -> Column:
    """Return the end date of a validity period, replacing null with 9999-12-31."""
    return coalesce(valid_to, date_literal(date.max))


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def year_month(timestamp: ColumnOrName) -> Column:
    """Format a date or timestamp as YYYY-MM."""
    return substring(to_calendar_date(timestamp).cast("string"), 1, 7)


def valid_month_or_null(text: ColumnOrName) -> Column:
    """Return the text if it is a valid YYYY-MM month, else null, so it is a safe directory name."""
    text = as_column(text)
    return when(text.rlike(r"\A\d{4}-(0[1-9]|1[0-2])\z"), text)


def first_day(month: str) -> date:
    """Return the first day of a YYYY-MM month."""
    day = datetime.strptime(month, "%Y-%m").date()
    if day.isoformat()[:7] != month:
        raise ValueError(f"a month is written YYYY-MM, not {month!r}")
    return day


def last_day(month: str) -> date:
    """Return the last day of a YYYY-MM month."""
    return (first_day(month) + timedelta(days=31)).replace(day=1) - timedelta(days=1)


def previous_month(month: str) -> str:
    """Return the month before a YYYY-MM month."""
    return (first_day(month) - timedelta(days=1)).isoformat()[:7]


def in_month(timestamp: ColumnOrName, month: str) -> Column:
    """Check whether a date or timestamp is in the month, using a range for predicate pushdown."""
    return to_calendar_date(timestamp).between(
        date_literal(first_day(month)), date_literal(last_day(month))
    )


def in_months(timestamp: str, months: Collection[str | None]) -> Column:
    """Like ``in_month``, for any of several months. None matches a null or malformed month."""
    date_ranges = (
        f"DATE '{m}' AND last_day(DATE '{m}')" for m in sorted(filter(None, months))
    )
    matches = expr(
        " OR ".join(f"date({timestamp}) BETWEEN {bounds}" for bounds in date_ranges)
        or "false"
    )
    return (
        matches | valid_month_or_null(year_month(timestamp)).isNull()
        if None in months
        else matches
    )


def month_string_in_months(
    text: ColumnOrName, months: Collection[str | None]
) -> Column:
    """Like ``in_months``, for a month stored as a string. The result is never null."""
    matches = as_column(text).isNotNull() & as_column(text).isin(
        sorted(filter(None, months))
    )
    return matches | valid_month_or_null(text).isNull() if None in months else matches


def week_start(timestamp: ColumnOrName, weekday: Column | int = SUNDAY) -> Column:
    """Return the latest ``weekday`` (1 is Sunday, 7 is Saturday) on or before ``timestamp``."""
    day = to_calendar_date(timestamp)
    return date_sub(day, pmod(dayofweek(day) - weekday, lit(7)))


def billing_date(shipped: ColumnOrName) -> Column:
    """Return the carrier billing date: the last day of the month after shipment."""
    return F.last_day(add_months(to_calendar_date(shipped), 1))


def whole_hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole hours between two timestamps."""
    return (as_column(end) - as_column(start)).cast("interval hour").cast("bigint")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a year-first date with an optional time. Invalid input, such as 2023/02/30, gives null.

    The date may be written with dashes, slashes, dots or as 2023年2月28日.
    """
    text = as_column(text)
    iso_text = regexp_replace(text, _YEAR_FIRST_DATE_PATTERN, "$1-$2-$3$4")
    return when(
        text.rlike(_YEAR_FIRST_DATE_PATTERN), iso_text.try_cast("timestamp_ntz")
    )
