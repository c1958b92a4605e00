"""Generate small, deliberately dirty bronze tables. All values are synthetic.

IDs, dates and amounts are drawn from small pools, so duplicate keys, overlapping periods, zero
sums and boundary values are common. Only constraints guaranteed by the source systems hold.
"""

import csv
import random
from datetime import date, datetime, time
from decimal import Decimal
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField

from supplyloom.sources import schemas

VEHICLES = ["ALV-B11", "ALV-D11", "BRQ-K12", "brq-k12", "CDV-N13", "", " ALV-B11"]
PARTS = [
    "ENG-1",
    "INT-SEAT-SUV",
    "INT-2",
    "MAT-3",
    "eng-1",
    "MRO-4",
    "SUS-STRUT-COMPACT",
]
ASSEMBLIES = ["ASM-1", "ASM-2", "ASM-3", "ASM-4"]
SITES = ["S000000", "S000001", "S000002", "s000001", ""]
CUSTOMERS = ["DLR-1", "DLR-2", "DLR-3", "dlr-1", "CUS-1", ""]
SUPPLIERS = ["SPL-1", "SPL-2", "SPL-3", "spl-1", ""]
NAMES = ["Alvo", "Alvo (+)", "Alvo 標準", "alvo", "Bren.*", ""]
FREE_TEXT = [
    *(
        "plain",
        "",
        "  ",
        " padded ",
        "NA",
        "null",
        "#first",
        "a,b",
        'say "hi"',
        '"',
        "end\\",
    ),
    *("two\nlines", "two\r\nlines", "tab\t", "価格表ソ", "😀 é"),
    *("return\r", "\ufeffmarked", "nul\0", '""', '\\"', "\n"),
]
DAYS = [
    date.fromisoformat(day)
    for day in (
        *(
            "2021-12-31",
            "2022-01-01",
            "2022-02-28",
            "2024-02-29",
            "2024-12-01",
            "2024-12-31",
        ),
        *(
            "2025-01-01",
            "2025-03-09",
            "2025-06-30",
            "2025-07-01",
            "2025-10-14",
            "2025-10-15",
        ),
        *(
            "2025-11-29",
            "2025-11-30",
            "2025-12-01",
            "2025-12-21",
            "2025-12-31",
            "2026-01-01",
        ),
    )
]
TIMES = [time(0), time(2, 30), time(17), time(23, 59, 59, 999_999)]
MONTHS = ["2022-01", "2024-12", "2025-10", "2025-11", "2025-12", "", "2025/11"]

VALUES_BY_COLUMN = {
    "order_id": [f"SO-{number}" for number in range(70)] + ["so-1", " SO-1", ""],
    "shipment_id": [f"SH-{number}" for number in range(60)] + [""],
    "purchase_order_id": [
        f"PO-{year}-{n:09d}" for year in (2024, 2025) for n in range(40)
    ]
    + [""],
    "price_condition_id": [f"PC-{number}" for number in range(90)],
    "cost_id": [f"TC-{number}" for number in range(400)],
    "payroll_id": [f"PAY-{number}" for number in range(400)],
    "employee_id": [f"EMP-{site}-MAN-1" for site in SITES] + ["EMP", "-S000000"],
    "partner_id": sorted(
        {*SITES, *CUSTOMERS, *SUPPLIERS} - {"dlr-1", "spl-1", "s000001"}
    ),
    "bom_id": [
        template.format(number)
        for number in range(40)
        for template in (
            "BOM-A-B-S1-{:03d}",
            "BOM-A-B--{:03d}",
            "BOM-A-9{}",
            "BOM-A-B-S-{}-R2",
        )
    ],
    "product_id": VEHICLES,
    "material_id": [*PARTS, ""],
    "location_id": SITES,
    "site_id": SITES,
    "customer_id": CUSTOMERS,
    "supplier_id": SUPPLIERS,
    "product_name": NAMES,
    "bom_name": [f"{name} 組立工程 - Alvo 組立工程" for name in NAMES] + NAMES,
    "item_group": ["compact", "minivan", "suv", "premium", "component", "SUV"],
    "item_hierarchy": ["EV/suv", "EV/compact", "HEV/suv", "PHEV/suv", "ev/suv", "EV"],
    "detail_category": ["ADAS", "standard", "adas"],
    "import_export_group": [
        "domestic",
        "export",
        "国内市場向け",
        "海外市場向け",
        " 海外市場向け",
    ],
    "partner_type": ["dealer", "dealer", "location", "supplier", "Dealer"],
    "partner_category": ["manufacturing_plant", "warehouse", "tier1_supplier"],
    "region": ["domestic", "overseas", "overseas", "Overseas"],
    "country": ["JP", "NA", ""],
    "price_type": [
        "standard",
        "standard",
        "promotional",
        "dealer_special",
        "Promotional",
    ],
    "is_critical": ["yes", "no", "Yes"],
    "transportation_mode": ["road", "sea", "air", "rail"],
    "delivery_status": ["pending", "in_transit", "delivered", "delayed", ""],
    "cost_type": ["freight", "freight", "expedite", "Expedite", "customs"],
    "record_type": ["month_end", "month_end", "current", "Current"],
    "inventory_status": ["available", "reserved", "damaged", ""],
    "material_type": ["direct", "direct", "indirect", "Direct", ""],
    "material_category": ["Cabin", "unknown", "direct", *FREE_TEXT],
    "order_status": ["confirmed", "received", "cancelled", "Cancelled"],
    "department": ["manufacturing", "Manufacturing", "sales", "R&D"],
    "year_month": MONTHS,
    "payment_period": MONTHS,
    "valid_to": [*DAYS, *DAYS[-6:], date.max, date.max],
    "item_master.product_id": [*VEHICLES[:3], "CDV-N13", "", *PARTS[:4], *ASSEMBLIES],
    "price_condition.customer_id": [*CUSTOMERS, "DEFAULT"],
    "bom_master.product_id": [*VEHICLES, *VEHICLES[:3], *ASSEMBLIES, *ASSEMBLIES],
    "bom_master.component_product_id": [*PARTS, *ASSEMBLIES],
    "order_header.order_id": [f"SO-{number}" for number in range(80)] + [" SO-1", ""],
    "shipment_header.shipment_id": [f"SH-{number}" for number in range(70)] + [""],
    "po_header.purchase_order_id": [f"PO-2025-{n:09d}" for n in range(60)]
    + ["PO-99x", "77", "PO-"],
    "subject_id": [*VEHICLES[:5], *SITES],
    "subject_type": ["product", "site"],
    "order_item.line_number": ["1", "2", "10"],
    "shipment_item.line_number": ["1", "2", "10", "01"],
}
VALUES_BY_TYPE = {
    schemas.TEXT: FREE_TEXT,
    schemas.INTEGER: [1, 2, 3, 10, -1],
    schemas.DATE: DAYS,
    schemas.TIMESTAMP: [
        datetime.combine(day, time_of_day) for day in DAYS for time_of_day in TIMES
    ],
    schemas.QUANTITY: [
        Decimal(text) for text in "0 1 1 2 3 5 -1 0.5 2.3333 7 60.0025".split()
    ],
    schemas.RATE: [Decimal(text) for text in "0 0.1 0.08 0.0501 -0.05 0.75".split()],
    schemas.MONEY: [
        Decimal(text)
        for text in "0 0.05 1.5 3 950 1000 -1000 4400 20000 80000.01 1234567.89".split()
    ],
}

# Per table: rows to generate, deduplication key, and additional non-null columns.
TABLE_SPECS = {
    "order_header": (130, ["order_id"], []),
    "order_item": (400, [], ["order_id", "line_number"]),
    "item_master": (40, ["product_id"], []),
    "partner_master": (40, ["partner_id"], []),
    "price_condition": (350, [], ["price_condition_id", "product_id", "valid_from"]),
    "bom_master": (260, ["bom_id"], []),
    "shipment_item": (400, ["shipment_id", "order_id", "line_number"], []),
    "transport_cost": (150, ["cost_id"], []),
    "inventory_record": (600, [], ["product_id", "location_id", "record_type"]),
    "po_item": (350, ["purchase_order_id", "line_number"], []),
    "payroll": (150, ["payroll_id"], []),
    "demand_forecast": (
        700,
        ["product_id", "site_id", "forecast_week", "snapshot_date"],
        [],
    ),
    "shipment_header": (70, ["shipment_id"], []),
    "po_header": (100, ["purchase_order_id"], []),
    "location_master": (12, ["location_id"], []),
    "stock_terms": (30, ["subject_id"], ["subject_type"]),
}
TABLES_WITHOUT_DUPLICATES = (
    "item_master",
    "partner_master",
    "bom_master",
    "location_master",
    "stock_terms",
)


def write_table(
    folder: Path, table: str, rows: list[dict], file_stem: str | None = None
) -> None:
    """Write rows to a Parquet file. Missing columns are null; any value may be passed as a string."""
    schema = to_arrow_schema(schemas.schema_of(table))
    string_columns = {
        column: [None if row.get(column) is None else str(row[column]) for row in rows]
        for column in schema.names
    }
    folder.mkdir(parents=True, exist_ok=True)
    arrow_table = pyarrow.table(string_columns).cast(schema)
    pyarrow.parquet.write_table(arrow_table, folder / f"{file_stem or table}.parquet")


def write_csv(path, columns, rows, encoding="utf-8", **dialect):
    """Write rows to a CSV file with a header row."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding=encoding, newline="") as stream:
        writer = csv.DictWriter(stream, columns, **dialect)
        writer.writeheader()
        writer.writerows(rows)


def generate_dirty_rows(table: str, seed: int) -> list[dict]:
    """Generate dirty rows for one table, deterministically for a given seed."""
    rng = random.Random(f"{table} {seed}")
    (num_rows, key_columns, non_null_columns), schema = TABLE_SPECS[
        table
    ], schemas.schema_of(table)

    def sample_value(field: StructField) -> object:
        if field.name not in key_columns + non_null_columns and rng.random() < 0.07:
            return None
        choices = VALUES_BY_COLUMN.get(f"{table}.{field.name}") or VALUES_BY_COLUMN.get(
            field.name
        )
        return rng.choice(choices or VALUES_BY_TYPE[field.dataType])

    rows = [
        {field.name: sample_value(field) for field in schema} for _ in range(num_rows)
    ]
    if table == "shipment_item":
        shared_columns = ("order_id", "line_number", "product_id", "quantity")
        for shipment_row, order_row in zip(
            rows[::2], generate_dirty_rows("order_item", seed)
        ):
            shipment_row.update({name: order_row[name] for name in shared_columns})
    if key_columns:
        rows = list(
            {tuple(row[name] for name in key_columns): row for row in rows}.values()
        )
    if table not in TABLES_WITHOUT_DUPLICATES:
        rows += rng.choices(rows, k=num_rows // 8)
    rng.shuffle(rows)
    return rows


def write_dirty_tables(folder: Path, seed: int) -> str:
    """Generate and write all dirty tables, and return the folder path."""
    for table in TABLE_SPECS:
        write_table(folder, table, generate_dirty_rows(table, seed))
    return str(folder)
