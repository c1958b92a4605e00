"""Integrity checks for bronze tables: orphan foreign keys, duplicate keys and inconsistent headers."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    struct,
    to_json,
    when,
)

from supplyloom.functions.amounts import total, sum_where
from supplyloom.operators.audits import add_pass_rate
from supplyloom.operators.joins import labels, lookup_join, flag_key_might_exist, stack
from supplyloom.runtime import measured

TableLoader = Callable[[str], DataFrame]

_RELATION_KEY = ["relation", "key"]


class ParentKey(NamedTuple):
    """The column that a foreign key references, optionally filtered by a SQL condition."""

    table: str
    column: str
    condition: str = "true"

    def key(self) -> Column:
        """Return the parent key value, or null if the row does not match the condition."""
        return when(expr(self.condition), col(self.column))


class ForeignKey(NamedTuple):
    """A column whose values must exist in ``parent``, unless they are null or in ``blanks``."""

    table: str
    column: str
    parent: ParentKey
    blanks: tuple[str, ...] = ("",)

    @property
    def name(self) -> str:
        """The relation name used in reports."""
        return f"{self.table}.{self.column}"

    def key(self) -> Column:
        """Return the foreign key value, or null if it is blank."""
        value = col(self.column)
        return when(~value.isin(*self.blanks), value)


_PARTNERS = ParentKey("partner_master", "partner_id")
_LOCATIONS = ParentKey("partner_master", "partner_id", "partner_type = 'location'")
_DEALERS = ParentKey("partner_master", "partner_id", "partner_type = 'dealer'")
_PRODUCTS = ParentKey("item_master", "product_id")
_ORDERS = ParentKey("order_header", "order_id")
_SHIPMENTS = ParentKey("shipment_item", "shipment_id")

FOREIGN_KEYS = (
    ForeignKey("order_header", "location_id", _LOCATIONS),
    ForeignKey("order_header", "customer_id", _DEALERS),
    ForeignKey("order_item", "order_id", _ORDERS),
    ForeignKey("order_item", "product_id", _PRODUCTS),
    ForeignKey("price_condition", "product_id", _PRODUCTS),
    ForeignKey("price_condition", "customer_id", _PARTNERS, blanks=("", "DEFAULT")),
    ForeignKey("bom_master", "product_id", _PRODUCTS),
    ForeignKey("bom_master", "component_product_id", _PRODUCTS),
    ForeignKey("bom_master", "site_id", _LOCATIONS),
    ForeignKey("bom_master", "supplier_id", _PARTNERS),
    ForeignKey("shipment_item", "order_id", _ORDERS),
    ForeignKey("transport_cost", "shipment_id", _SHIPMENTS),
    ForeignKey("po_item", "supplier_id", _PARTNERS),
)
MASTER_FOREIGN_KEYS = tuple(
    fk for fk in FOREIGN_KEYS if fk.parent not in (_ORDERS, _SHIPMENTS)
)

PRIMARY_KEYS = {
    "order_header": ("order_id",),
    "order_item": ("order_id", "line_number"),
    "price_condition": ("price_condition_id",),
    "shipment_item": ("shipment_id", "order_id", "line_number"),
    "transport_cost": ("cost_id",),
    "po_item": ("purchase_order_id", "line_number"),
    "payroll": ("payroll_id",),
}


def count_foreign_key_matches(
    load_table: TableLoader, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count ``child_rows`` per relation for each orphan ``key``, for ``empty`` keys and for valid keys.

    Child and parent keys of all relations are matched in a single aggregation, which reads only key
    columns and shuffles each key once per input partition.
    """
    child_dfs = _select_child_keys(load_table, foreign_keys)
    key_dfs = [
        *(df.selectExpr(*_RELATION_KEY, "1 AS child_rows") for df in child_dfs),
        *(
            df.selectExpr(*_RELATION_KEY, "true AS listed")
            for df in _select_parent_keys(load_table, foreign_keys)
        ),
        labels(child_dfs[0].sparkSession, "relation", [fk.name for fk in foreign_keys]),
    ]
    by_key = stack(key_dfs).groupBy(*_RELATION_KEY)
    by_key = by_key.agg(
        total("child_rows").alias("child_rows"), F.max("listed").alias("listed")
    )
    orphan_key = when(col("listed").isNull(), col("key")).alias("key")
    by_match_status = by_key.groupBy(
        "relation", col("key").isNull().alias("empty"), orphan_key
    )
    return by_match_status.agg(F.sum("child_rows").alias("child_rows"))


def summarize_foreign_keys(match_counts: DataFrame) -> DataFrame:
    """Summarize ``count_foreign_key_matches`` output as counts and a pass rate per relation."""
    summary = match_counts.groupBy("relation").agg(
        sum_where("child_rows", "empty").alias("empty_keys"),
        sum_where("child_rows", "NOT empty").alias("checked"),
        sum_where("child_rows", "key IS NOT NULL").alias("orphans"),
        count("key").alias("orphan_keys"),
    )
    return add_pass_rate(summary, failed="orphans")


def find_foreign_key_violations(
    load_table: TableLoader,
    match_counts: DataFrame,
    foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with orphan keys and the rows with empty keys, each as a JSON ``record``.

    A Bloom filter of the orphan keys drops valid rows during the scan. Only the rows that pass it
    are joined to the exact keys, and rows with empty keys are never shuffled.
    """
    orphan_keys = measured(match_counts.select(*_RELATION_KEY).dropna())
    candidates = measured(
        stack(
            flag_key_might_exist(df, orphan_keys, _RELATION_KEY, "suspect")
            .filter("suspect OR key IS NULL")
            .select(
                *_RELATION_KEY,
                to_json(struct(*df.columns[len(_RELATION_KEY) :])).alias("record"),
            )
            for df in _select_child_keys(load_table, foreign_keys)
        )
    )
    orphans = candidates.filter("key IS NOT NULL").join(
        orphan_keys, _RELATION_KEY, "left_semi"
    )
    return orphans, candidates.filter("key IS NULL").drop("key")


def suggest_orphan_key_matches(
    load_table: TableLoader, foreign_keys: Sequence[ForeignKey] = MASTER_FOREIGN_KEYS
) -> DataFrame:
    """Return each orphan ``key`` with its ``child_rows`` and a suggested ``likely_key``.

    The suggestion is the parent key that matches when case and surrounding spaces are ignored or,
    failing that, when the orphan's last character is also dropped. It is null if there is no match
    or the match is ambiguous. Normalized keys are equi-joined, which avoids a cross join between
    orphans and parent keys.
    """
    normalized_key = "lower(trim(key))"
    parent_keys = stack(
        df.select(*_RELATION_KEY)
        for df in _select_parent_keys(load_table, foreign_keys)
    )
    parent_lookup = parent_keys.groupBy(
        "relation", expr(f"{normalized_key} AS spelling")
    ).agg(count("*").alias("namesakes"), F.min("key").alias("listed_key"))
    key_variants = (
        f"array({normalized_key}, left({normalized_key}, length({normalized_key}) - 1))"
    )
    orphans = count_foreign_key_matches(load_table, foreign_keys).filter(
        "key IS NOT NULL"
    )
    orphans = orphans.selectExpr(
        "*", f"posexplode({key_variants}) AS (distance, spelling)"
    )
    best_match = min_by(
        expr("if(namesakes = 1, listed_key, NULL)"),
        expr("if(namesakes > 0, distance, NULL)"),
    )
    joined_df = lookup_join(orphans, parent_lookup, ["spelling", "relation"])
    return joined_df.groupBy(*_RELATION_KEY, "child_rows").agg(
        best_match.alias("likely_key")
    )


def _select_parent_keys(
    load_table: TableLoader, foreign_keys: Sequence[ForeignKey]
) -> list[DataFrame]:
    return _select_keys_by_table(
        load_table, [(fk.parent.table, fk.name, fk.parent.key()) for fk in foreign_keys]
    )


def _select_child_keys(
    load_table: TableLoader, foreign_keys: Sequence[ForeignKey]
) -> list[DataFrame]:
    return _select_keys_by_table(
        load_table, [(fk.table, fk.name, fk.key()) for fk in foreign_keys]
    )


def _select_keys_by_table(
    load_table: TableLoader, key_specs: Sequence[tuple[str, str, Column]]
) -> list[DataFrame]:
    """Scan each table once, exploding every row into one row per (table, relation, key) spec."""
    structs_by_table: dict[str, list[Column]] = {}
    for table, relation, key in key_specs:
        key_struct = struct(lit(relation).alias("relation"), key.alias("key"))
        structs_by_table.setdefault(table, []).append(key_struct)
    return [
        load_table(name).select(inline(array(*structs)), "*")
        for name, structs in structs_by_table.items()
    ]


def find_duplicate_keys(
    load_table: TableLoader, primary_keys: Mapping[str, Sequence[str]] = PRIMARY_KEYS
) -> DataFrame:
    """Return duplicate primary keys; ``versions`` greater than 1 means that the rows conflict.

    Duplicates are detected from the key columns alone. Only their rows are then compared in full.
    """
    join_keys = ["table_name", "key_parts"]
    keyed_dfs = [
        load_table(name).select(
            lit(name).alias("table_name"),
            array(*(col(column).cast("string") for column in key_columns)).alias(
                "key_parts"
            ),
            "*",
        )
        for name, key_columns in primary_keys.items()
    ]
    key_counts = (
        stack(df.select(*join_keys) for df in keyed_dfs).groupBy(*join_keys).count()
    )
    duplicate_keys = measured(key_counts.filter(col("count") > 1))
    versions = stack(
        df.join(duplicate_keys, join_keys).distinct().select(*join_keys, "count")
        for df in keyed_dfs
    )
    return (
        versions.groupBy(*join_keys)
        .agg(F.max("count").alias("copies"), count("*").alias("versions"))
        .selectExpr(
            "table_name",
            "array_join(key_parts, '|') AS key_value",
            "copies",
            "versions",
        )
    )


def find_rows_with_duplicate_key(df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` value occurs more than once."""
    duplicate_keys = df.groupBy(key).count().filter(col("count") > 1)
    return lookup_join(df, duplicate_keys, [key], "left_semi")


def find_inconsistent_headers(
    lines: DataFrame, document_key: str, header_columns: Sequence[str]
) -> DataFrame:
    """Return documents whose lines have conflicting or missing header values.

    ``finding`` is 'conflicting' if the lines have more than one distinct header. Otherwise it is
    'lost' if the header is missing from all lines, or 'partly_lost' if it is missing from some.
    """
    is_header_missing = " AND ".join(f"{name} IS NULL" for name in header_columns)
    versions = lines.groupBy(
        col(document_key).alias("document_id"), *header_columns
    ).count()
    documents = versions.groupBy("document_id").agg(
        F.sum("count").alias("line_rows"),
        sum_where("count", is_header_missing).alias("rows_without_header"),
        count_if(~expr(is_header_missing)).alias("header_versions"),
    )
    finding = (
        when(col("header_versions") > 1, "conflicting")
        .when(col("header_versions") == 0, "lost")
        .when(col("rows_without_header") > 0, "partly_lost")
    )
    return documents.withColumn("finding", finding).filter("finding IS NOT NULL")
