"""Build bronze tables from source system tables and incoming batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit

from supplyloom.functions.columns import quoted
from supplyloom.operators.integrity import find_rows_with_duplicate_key
from supplyloom.operators.inventory import COUNTED_MONTH, with_counted_month
from supplyloom.operators.joins import (
    lookup_join,
    flag_key_might_exist,
    merge_totals_by_key,
    stack,
)
from supplyloom.operators.ordering import get_first_per_group
from supplyloom.operators.purchase_updates import ORDER_BLOCK_COLUMN, with_block
from supplyloom.runtime import measured
from supplyloom.sources.schemas import conform_to_schema, schema_of

# Bronze partition columns, mapped to the functions that derive them.
_PARTITION_COLUMN_BUILDERS = {
    ORDER_BLOCK_COLUMN: with_block,
    COUNTED_MONTH: with_counted_month,
}

# Source tables fully contained in a combined table, mapped to (combined table, row filter).
EMBEDDED_TABLES = {
    "shipment_line": ("shipment_item", "true"),
    "po_line": ("po_item", "true"),
    "trading_partner": ("partner_master", "NOT partner_type <=> 'location'"),
    "monthly_inventory": ("inventory_record", "record_type = 'month_end'"),
    "current_inventory": ("inventory_record", "record_type = 'current'"),
}
_HEADER_PREFIX = "header_"


def align_to_stored_schema(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Extend ``new_rows`` with the columns that merges and corrections added to ``stored``."""
    aligned = stack([stored.limit(0), new_rows])
    for column, derive in _PARTITION_COLUMN_BUILDERS.items():
        aligned = derive(aligned) if column in stored.columns else aligned.drop(column)
    return aligned


def extract_embedded_table(combined: DataFrame, embedded_table: str) -> DataFrame:
    """Extract one of ``EMBEDDED_TABLES`` from the combined table that contains it."""
    table, condition = EMBEDDED_TABLES[embedded_table]
    extra_columns = set(schema_of(table).names) - set(schema_of(embedded_table).names)
    header_columns = [
        name for name in combined.columns if name.startswith(_HEADER_PREFIX)
    ]
    return combined.filter(condition).drop(*extra_columns, *header_columns)


def flatten(
    lines: DataFrame, headers: DataFrame, table: str, header_table: str
) -> DataFrame:
    """Left join lines to headers on the first header column; unmatched lines get null fields.

    Conflicting headers are deduplicated to the one that sorts first, so the join never fans out.
    Header columns outside the declared schema get the prefix ``header_``.
    """
    header_columns, target_columns = (
        set(schema_of(name).names) for name in (header_table, table)
    )
    renames = {
        name: _HEADER_PREFIX + name
        for name in headers.columns
        if name not in header_columns
    }
    headers = headers.drop(*(header_columns - target_columns)).withColumnsRenamed(
        renames
    )
    join_key, *fields = headers.columns
    order_by = [asc_nulls_last(quoted(name)) for name in fields]
    return conform_to_schema(
        lookup_join(
            lines, get_first_per_group(headers, [join_key], order_by), [join_key]
        ),
        table,
    )


def find_unmatched(lines: DataFrame, headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines without a header, and the distinct headers without lines.

    The odd ids are found from the ids alone, and only rows that pass a Bloom filter of them move.
    """
    join_key = headers.columns[:1]
    sides = lines.selectExpr(*join_key, "1 AS lines"), headers.selectExpr(
        *join_key, "1 AS headers"
    )
    key_counts = merge_totals_by_key(join_key, *sides)
    unmatched_ids = measured(
        key_counts.filter("lines = 0 OR headers = 0").select(*join_key)
    )

    def filter_unmatched(df: DataFrame) -> DataFrame:
        candidates = (
            flag_key_might_exist(df, unmatched_ids, join_key, "_odd")
            .filter("_odd")
            .drop("_odd")
        )
        return candidates.join(unmatched_ids, join_key, "left_semi")

    return filter_unmatched(lines), filter_unmatched(headers).distinct()


def shared_order_numbers(po_headers: DataFrame) -> DataFrame:
    """Return the purchase orders that share a ``purchase_order_number`` with another order."""
    order_numbers = (
        po_headers.select("purchase_order_number", "purchase_order_id")
        .dropna()
        .distinct()
    )
    return find_rows_with_duplicate_key(order_numbers, "purchase_order_number")


def build_inventory_records(monthly: DataFrame, current: DataFrame) -> DataFrame:
    """Union the month-end history and the current-stock feed into ``inventory_record``."""
    sources = {"month_end": monthly, "current": current}
    records = stack(
        df.withColumn("record_type", lit(record_type))
        for record_type, df in sources.items()
    )
    return conform_to_schema(records, "inventory_record")


def merge_locations_into_partners(
    partners: DataFrame, locations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``partner_master`` with locations added, and those excluded for an id collision."""
    partner_ids = partners.select(col("partner_id").alias("location_id"))
    renames = {
        "location_id": "partner_id",
        "location_name": "partner_name",
        "location_type": "partner_category",
    }
    new_partners = (
        locations.join(partner_ids, "location_id", "left_anti")
        .drop("city")
        .withColumnsRenamed(renames)
    )
    master = stack([partners, new_partners.withColumn("partner_type", lit("location"))])
    return master, locations.join(partner_ids, "location_id", "left_semi")
