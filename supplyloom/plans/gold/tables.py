"""Definitions of the twelve gold tables: their bronze inputs and transformations."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame

from supplyloom.functions.amounts import TAX_RATE
from supplyloom.functions.products import IS_ELECTRIC_SQL, IS_SAFETY_EQUIPPED_SQL
from supplyloom.operators import facts, inventory, kpis, orders, pricing
from supplyloom.operators.kpis import MARKET_KEY, MONTH_KEY, PRODUCT_MONTH_KEY
from supplyloom.runtime import checkpoint
from supplyloom.sources.bronze import ORDER_TABLES, SALES_TABLES, Bronze
from supplyloom.sources.tables import HIDDEN_PARTITION

LOCATION_KEY = ["location_id"]


class GoldTableSpec(NamedTuple):
    """A gold table's bronze inputs, and the column summed per month as its control total.

    All tables are partitioned by month. Free-text months are unsafe as directory names, so tables
    with such a source use a hidden partition column, and all malformed months share one partition.
    """

    inputs: tuple[str, ...]
    control: str
    partition_by: str = "year_month"


_CLASSIFIED_SALES_INPUTS = (*SALES_TABLES, "item_master")
_PROFIT_INPUTS = (*SALES_TABLES, "po_item", "payroll")
_STOCK_INPUTS = ("inventory_record", "price_condition", "po_item")
_STOCK_WITH_ITEM_INPUTS = (*_STOCK_INPUTS, "item_master")
_RECEIPT_INPUTS = ("po_item", "partner_master", "item_master")

GOLD_TABLES = {
    "gross_margin_by_product": GoldTableSpec(
        (*_CLASSIFIED_SALES_INPUTS, "po_item"), "revenue"
    ),
    "ebitda": GoldTableSpec(_PROFIT_INPUTS, "ebitda", HIDDEN_PARTITION),
    "ebitda_by_product": GoldTableSpec(
        (*_PROFIT_INPUTS, "item_master"), "ebitda", HIDDEN_PARTITION
    ),
    "ev_share": GoldTableSpec(_CLASSIFIED_SALES_INPUTS, "ev_revenue"),
    "ev_share_by_area": GoldTableSpec(_CLASSIFIED_SALES_INPUTS, "ev_revenue"),
    "safety_share": GoldTableSpec(_CLASSIFIED_SALES_INPUTS, "safety_equipped_revenue"),
    "safety_share_by_area": GoldTableSpec(
        _CLASSIFIED_SALES_INPUTS, "safety_equipped_revenue"
    ),
    "inventory_rotation": GoldTableSpec(
        _STOCK_INPUTS, "inventory_value", HIDDEN_PARTITION
    ),
    "inventory_rotation_by_product": GoldTableSpec(
        _STOCK_WITH_ITEM_INPUTS, "inventory_value", HIDDEN_PARTITION
    ),
    "on_time_shipping": GoldTableSpec(
        (*ORDER_TABLES, "shipment_item", "item_master"), "orders_shipped"
    ),
    "on_time_receiving": GoldTableSpec(_RECEIPT_INPUTS, "receipts_count"),
    "emergency_transport_share": GoldTableSpec(
        ("transport_cost",), "emergency_transportation_cost_total"
    ),
}


@dataclass(frozen=True)
class KpiRules:
    """The revenue tax rate, and the SQL predicates that classify products in the item master."""

    tax_rate: Decimal = TAX_RATE
    electric: str = IS_ELECTRIC_SQL
    safety_equipped: str = IS_SAFETY_EQUIPPED_SQL


@dataclass
class GoldTables:
    """Builds gold tables as lazy DataFrames directly from bronze, with one method per table."""

    bronze: Bronze
    rules: KpiRules = KpiRules()

    def build(self, name: str) -> DataFrame:
        """Validate the input schemas and build the named gold table."""
        self.bronze.tables(*GOLD_TABLES[name].inputs)
        return getattr(self, name)()

    def sales(self, keys: Sequence[str]) -> DataFrame:
        items, headers, prices = self.bronze.tables(*SALES_TABLES)
        if set(keys) & set(MARKET_KEY):
            headers = orders.add_customer_columns(
                headers, self.bronze.partner_master, *MARKET_KEY
            )
        return facts.sales(
            items, headers, pricing.resolve_effective_prices(prices), keys
        )

    def purchases(self, keys: Sequence[str]) -> DataFrame:
        return facts.purchases(self.bronze.po_item, keys)

    def pay(self) -> DataFrame:
        return facts.pay(self.bronze.payroll, MONTH_KEY)

    def stock_value(self) -> DataFrame:
        month_end_records = inventory.get_month_end_records(
            self.bronze.inventory_record
        )
        return inventory.stock_value(month_end_records, self.bronze.price_condition)

    def gross_margin_by_product(self) -> DataFrame:
        totals = self.sales(PRODUCT_MONTH_KEY), self.purchases(PRODUCT_MONTH_KEY)
        return kpis.gross_margin_by_product(
            *totals, self.bronze.item_master, self.rules.tax_rate
        )

    def ebitda(self) -> DataFrame:
        totals = self.sales(MONTH_KEY), self.purchases(MONTH_KEY), self.pay()
        return kpis.ebitda(*totals, self.rules.tax_rate)

    def ebitda_by_product(self) -> DataFrame:
        totals = (
            self.sales(PRODUCT_MONTH_KEY),
            self.purchases(PRODUCT_MONTH_KEY),
            self.pay(),
        )
        return kpis.ebitda_by_product(
            *totals, self.bronze.item_master, self.rules.tax_rate
        )

    def ev_share(self, area_keys: Sequence[str] = ()) -> DataFrame:
        return self._share(self.rules.electric, kpis.EV_COLUMNS, area_keys)

    def ev_share_by_area(self) -> DataFrame:
        return self.ev_share(LOCATION_KEY)

    def safety_share(self, area_keys: Sequence[str] = ()) -> DataFrame:
        return self._share(self.rules.safety_equipped, kpis.SAFETY_COLUMNS, area_keys)

    def safety_share_by_area(self) -> DataFrame:
        return self.safety_share(LOCATION_KEY)

    def inventory_rotation(self) -> DataFrame:
        return kpis.inventory_rotation(self.stock_value(), self.purchases(MONTH_KEY))

    def inventory_rotation_by_product(self) -> DataFrame:
        totals = self.stock_value(), self.purchases(PRODUCT_MONTH_KEY)
        return kpis.inventory_rotation_by_product(*totals, self.bronze.item_master)

    def on_time_shipping(self) -> DataFrame:
        return kpis.on_time_shipping(
            *self.bronze.tables(*ORDER_TABLES, "shipment_item", "item_master")
        )

    def on_time_receiving(self) -> DataFrame:
        return kpis.on_time_receiving(*self.bronze.tables(*_RECEIPT_INPUTS))

    def emergency_transport_share(self) -> DataFrame:
        return kpis.emergency_transport_share(self.bronze.transport_cost)

    def _share(
        self, condition: str, output_columns: tuple[str, str], area_keys: Sequence[str]
    ) -> DataFrame:
        sales = self.sales([*PRODUCT_MONTH_KEY, *area_keys])
        matching_products = self.bronze.item_master.filter(condition)
        return kpis.revenue_share(
            sales, matching_products, output_columns, area_keys, self.rules.tax_rate
        )


@dataclass
class SharedGoldTables(GoldTables):
    """Builds multiple gold tables, aggregating each source once at the finest grain needed.

    Aggregates are computed and cached on first use, so a resumed run skips any it does not need.
    """

    _locks: dict = field(default_factory=dict, init=False)
    _totals: dict[str, DataFrame] = field(default_factory=dict, init=False)

    def sales(self, keys: Sequence[str]) -> DataFrame:
        return self._once(super().sales, [*PRODUCT_MONTH_KEY, *LOCATION_KEY])

    def purchases(self, keys: Sequence[str]) -> DataFrame:
        return self._once(super().purchases, PRODUCT_MONTH_KEY)

    def pay(self) -> DataFrame:
        return self._once(super().pay)

    def stock_value(self) -> DataFrame:
        return self._once(super().stock_value)

    def totals(self) -> list[Callable[[], DataFrame]]:
        """Return callables that precompute the shared aggregates before the tables are built."""
        return [
            lambda: self.sales([]),
            lambda: self.purchases([]),
            self.pay,
            self.stock_value,
        ]

    def _once(self, compute: Callable[..., DataFrame], *args: object) -> DataFrame:
        cache_key = compute.__name__
        with self._locks.setdefault(cache_key, Lock()):
            if cache_key not in self._totals:
                self._totals[cache_key] = checkpoint(compute(*args))
            return self._totals[cache_key]
