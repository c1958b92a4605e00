"""Validation of coded columns, such as types and statuses, against their allowed values.

String comparisons are exact everywhere, so a purchase with type 'Direct' is silently excluded from
every KPI. This check reports such values and suggests corrections; it does not modify the data.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, lit

from supplyloom.functions.products import MARKET_LABELS
from supplyloom.operators.profiling import compute_value_frequencies

CodeLists = Mapping[str, Sequence[str]]

# Allowed values for each coded column, in any table that has it. Amounts are summed without
# currency conversion, so JPY is the only allowed currency.
CODE_LISTS = {
    "currency": ("JPY",),
    "import_export_group": ("domestic", "export", *MARKET_LABELS),
    "partner_type": (
        "supplier",
        "dealer",
        "customer",
        "logistics_provider",
        "location",
    ),
    "is_active": ("active", "inactive"),
    "region": ("domestic", "overseas"),
    "price_type": ("standard", "promotional", "volume_discount", "dealer_special"),
    "is_critical": ("yes", "no"),
    "transportation_mode": ("road", "sea", "air"),
    "delivery_status": ("pending", "in_transit", "delivered", "delayed"),
    "cost_type": ("freight", "expedite", "insurance", "customs"),
    "record_type": ("month_end", "current"),
    "inventory_status": ("available", "reserved", "damaged"),
    "material_type": ("direct", "indirect"),
    "order_status": ("submitted", "confirmed", "received", "cancelled"),
    "shipping_status": ("pending", "in_transit", "delivered"),
    "receiving_status": ("pending", "received", "rejected"),
    "department": ("manufacturing", "sales", "R&D", "administration"),
    "employment_type": ("full_time", "part_time", "contract", "temporary"),
}


def find_unknown_codes(df: DataFrame, code_lists: CodeLists = CODE_LISTS) -> DataFrame:
    """Return each ``code`` missing from its code list, with its ``row_count``. Nulls are ignored.

    ``likely_code`` is the allowed code, if any, that differs only in case or surrounding spaces.
    """
    allowed_codes = from_json(
        lit(json.dumps(dict(code_lists))), "map<string,array<string>>"
    )
    return (
        compute_value_frequencies(
            df, [name for name in df.columns if name in code_lists]
        )
        .withColumn("listed", allowed_codes[col("column_name")])
        .filter("NOT array_contains(listed, column_value)")
        .selectExpr(
            "column_name",
            "column_value AS code",
            "frequency AS row_count",
            "get(filter(listed, c -> lower(c) = lower(trim(column_value))), 0) AS likely_code",
        )
    )
