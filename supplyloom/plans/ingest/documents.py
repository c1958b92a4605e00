"""Bucketing of silver tables that share a join key."""

from supplyloom.operators.cleaning import to_silver
from supplyloom.sources import buckets
from supplyloom.sources.bronze import Bronze
from supplyloom.sources.output import Output

# Document ID column -> the tables that use it as a join key.
DOCUMENT_TABLES = {
    "order_id": ("order_header", "order_item", "shipment_item"),
    "purchase_order_id": ("po_header", "po_item"),
    "shipment_id": ("shipment_header", "transport_cost"),
}


def store_in_buckets(
    bronze: Bronze,
    output: Output,
    key: str,
    rows_per_bucket: int = buckets.ROWS_PER_BUCKET,
) -> None:
    """Clean the tables of one document type and write them bucketed by its ID column, ``key``."""
    table_names = DOCUMENT_TABLES[key]
    bronze.tables(*table_names)
    silver_by_path = {
        output.path(name): to_silver(bronze.whole(name), name) for name in table_names
    }
    buckets.write_bucketed_tables(silver_by_path, key, rows_per_bucket)
