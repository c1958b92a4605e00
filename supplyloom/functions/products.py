"""Classification rules for the item master."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from supplyloom.functions.columns import ColumnOrName, as_column

VEHICLE_CLASSES = ("compact", "minivan", "suv", "premium")

# SQL predicates on the item master: battery electric (excluding hybrids), and fitted with advanced
# safety equipment.
IS_ELECTRIC_SQL = "startswith(item_hierarchy, 'EV/')"
IS_SAFETY_EQUIPPED_SQL = "detail_category = 'ADAS'"

# The Japanese labels that source systems use for the two markets.
MARKET_LABELS = {"国内市場向け": "domestic", "海外市場向け": "export"}

# Maps each dealer region to the market whose products it may order.
REGION_MARKETS = {"domestic": "domestic", "overseas": "export"}


def is_vehicle() -> Column:
    """Check whether the item is a finished vehicle rather than an assembly or component."""
    return col("item_group").isin(*VEHICLE_CLASSES)


def map_codes(code: ColumnOrName, mapping: Mapping) -> Column:
    """Look up a code in a small constant mapping. Unmapped codes give null."""
    code = as_column(code)
    return coalesce(
        *(when(code == key, value) for key, value in mapping.items()), lit(None)
    )


def product_market(group: ColumnOrName = "import_export_group") -> Column:
    """Return the product's market, translating Japanese labels and passing other values through."""
    return coalesce(map_codes(group, MARKET_LABELS), group)


def region_market(region: ColumnOrName = "region") -> Column:
    """Return the market for a partner's region, or null if the region is unknown."""
    return map_codes(region, REGION_MARKETS)
