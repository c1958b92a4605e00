"""Skewed copies of the realistic tables, in which one hot key has a third of the rows."""

from pathlib import Path

import pyarrow.parquet

from supplyloom.sources.schemas import SCHEMAS
from tests.comparing import connect_duckdb

PRODUCT = "'ALV-B11'"
DEALER = "'DLR-0000000'"
SITE = "'S000000'"
ORDER = "'SO-2022-000001236'"

# Per case and table: the column hashed to select the hot rows, and the SQL values assigned to them.
# ``n`` is the row number.
SKEWED_VALUES = {
    "one dealer, product and supplier": {
        "order_header": ("order_id", dict(customer_id=DEALER, location_id=SITE)),
        "order_item": ("n", dict(product_id=PRODUCT)),
        "price_condition": (
            "n",
            dict(
                product_id=PRODUCT,
                customer_id=DEALER,
                valid_from="DATE '2022-01-01' + n % 997",
                valid_to="DATE '2022-01-01' + n % 997 + n % 37",
            ),
        ),
        "inventory_record": ("n", dict(product_id=PRODUCT, location_id=SITE)),
        "po_item": (
            "purchase_order_id",
            dict(supplier_id="'SPL-0000000'", product_id=PRODUCT),
        ),
    },
    "one document": {
        "order_item": ("n", dict(order_id=ORDER, line_number="n::VARCHAR")),
        "shipment_item": (
            "n",
            dict(order_id=ORDER, shipment_id="'S'", line_number="'L' || n"),
        ),
        "po_item": ("n", dict(purchase_order_id="'P'", line_number="n")),
    },
}
# In the third case, duplicates of a single row make up a third of each of these tables.
DUPLICATED_TABLES = (
    "order_header",
    "order_item",
    "shipment_item",
    "transport_cost",
    "po_item",
)
SKEW_CASES = [*SKEWED_VALUES, "one row resent"]


def skewed_rows_sql(case: str, table: str) -> str:
    """Return the DuckDB query that generates a table's rows for the given skew case."""
    if case not in SKEWED_VALUES and table in DUPLICATED_TABLES:
        return f"""FROM {table} UNION ALL SELECT resent.* FROM (FROM {table} LIMIT 1) resent,
            (SELECT unnest(range(count(*) // 2)) FROM {table})"""
    if table not in SKEWED_VALUES.get(case, {}):
        return f"FROM {table}"
    hash_col, hot_values = SKEWED_VALUES[case][table]
    replace_exprs = [
        f"if(hash({hash_col}) % 3 = 0, {v}, {name}) AS {name}"
        for name, v in hot_values.items()
    ]
    return f"""SELECT * EXCLUDE (n) REPLACE ({", ".join(replace_exprs)})
        FROM (SELECT *, (row_number() OVER ())::INTEGER AS n FROM {table})"""


def write_skewed_tables(source_dir: str, output_dir: Path, case: str) -> str:
    """Write all twelve tables, each split into enough files that several tasks read the hot rows.

    Spark splits a skewed partition by map task, so it cannot split rows that a single task read.
    """
    connection = connect_duckdb(source_dir)
    for table in SCHEMAS:
        connection.execute(
            f"COPY ({skewed_rows_sql(case, table)}) TO '{output_dir}/whole.parquet'"
        )
        rows = pyarrow.parquet.read_table(output_dir / "whole.parquet")
        rows_per_file = max(1000, len(rows) // 16 + 1)
        table_dir = output_dir / f"{table}.parquet"
        table_dir.mkdir()
        for start in range(0, len(rows), rows_per_file):
            pyarrow.parquet.write_table(
                rows.slice(start, rows_per_file), table_dir / f"{start}.parquet"
            )
    return str(output_dir)
