"""Bronze-to-silver cleaning rules. They are idempotent: reapplying them changes no value."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import StringType

from supplyloom.functions.amounts import total, sum_where
from supplyloom.functions.columns import get_columns_by_type, quoted
from supplyloom.functions.dates import (
    coalesce_end_date,
    valid_month_or_null,
    year_month,
)
from supplyloom.functions.products import product_market
from supplyloom.sources.schemas import schema_of

# The date column from which each fact table's month is derived.
MONTH_SOURCE_DATE_COLUMNS = {
    "order_header": "order_timestamp",
    "order_item": "pricing_date",
    "shipment_item": "shipment_timestamp",
    "transport_cost": "billing_date",
    "po_item": "order_date",
    "demand_forecast": "forecast_week",
}
# The month column of each table that stores its month as a string.
MONTH_SOURCE_TEXT_COLUMNS = {
    "payroll": "payment_period",
    "inventory_record": "year_month",
}

_AUDIT_COLUMNS = ("bronze_rows", "was_cleaned")


def build_cleaning_expressions(df: DataFrame) -> dict[str, Column]:
    """Build expressions to trim strings, null out blanks, fill end dates and normalize markets."""
    string_columns = get_columns_by_type(df, StringType)
    cleaned = {
        name: expr(f"nullif(trim({quoted(name)}), '')") for name in string_columns
    }
    if "valid_to" in df.columns:
        cleaned["valid_to"] = coalesce_end_date("valid_to")
    if "import_export_group" in cleaned:
        cleaned["import_export_group"] = product_market(cleaned["import_export_group"])
    return cleaned


def to_silver(df: DataFrame, table: str) -> DataFrame:
    """Clean a bronze table, deduplicate order headers, and add ``year_month`` to dated facts.

    Each row records how many ``bronze_rows`` it represents and whether it ``was_cleaned``. Facts
    also get the partition column ``month``, which is null where ``year_month`` is malformed.
    """
    df = (
        _deduplicate_headers(df) if table == "order_header" else _add_unit_row_count(df)
    )
    cleaned = build_cleaning_expressions(df)
    unchanged_flags = [
        value.eqNullSafe(col(quoted(name))) for name, value in cleaned.items()
    ]
    silver = df.withColumns(
        {**cleaned, "was_cleaned": ~reduce(operator.and_, unchanged_flags)}
    )
    if table in MONTH_SOURCE_DATE_COLUMNS:
        month = year_month(MONTH_SOURCE_DATE_COLUMNS[table])
        return silver.withColumns({"year_month": month, "month": month})
    if table in MONTH_SOURCE_TEXT_COLUMNS:
        month_text = col(MONTH_SOURCE_TEXT_COLUMNS[table])
        return silver.withColumns(
            {"year_month": month_text, "month": valid_month_or_null(month_text)}
        )
    return silver


def compute_silver_counts(silver: DataFrame, table: str) -> DataFrame:
    """Return one row counting rows read, changed and written, and nulls in the declared columns."""
    null_count = expr(
        " + ".join(f"int({name} IS NULL)" for name in schema_of(table).names)
    )
    return silver.agg(
        total("bronze_rows").alias("rows_read"),
        sum_where("bronze_rows", "was_cleaned").alias("rows_changed"),
        count("*").alias("rows_written"),
        total(null_count).alias("null_values"),
    )


def _add_unit_row_count(df: DataFrame) -> DataFrame:
    return df.withColumn("bronze_rows", lit(1).cast("bigint"))


def _deduplicate_headers(headers: DataFrame) -> DataFrame:
    grouped = headers.groupBy(
        *(quoted(name) for name in headers.columns if name not in _AUDIT_COLUMNS)
    )
    return grouped.agg(count("*").alias("bronze_rows"))
