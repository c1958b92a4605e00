"""Jobs that validate key constraints and business rules across the bronze tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from supplyloom.operators import audits, codes, integrity, orders, pricing, profiling
from supplyloom.operators.codes import CodeLists
from supplyloom.operators.integrity import ForeignKey, TableLoader
from supplyloom.operators.joins import stack, union_with_table_name
from supplyloom.plans import quality_check
from supplyloom.runtime import checkpoint
from supplyloom.sources.bronze import SALES_TABLES, Bronze
from supplyloom.sources.output import Output
from supplyloom.sources.schemas import (
    PO_HEADER_COLUMNS,
    SCHEMAS,
    SHIPMENT_HEADER_COLUMNS,
)


@quality_check("NOT passed")
def referential_integrity(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check every declared foreign key for orphan rows and empty keys.

    Returns one row per foreign key. An order's customer must be a dealer and its location a
    company site; a price's customer is optional. Also writes ``orphan_rows``, ``empty_key_rows``
    and an ``integrity_verdict`` that passes only if no foreign key has orphans.
    """
    load_table = _get_table_resolver(Bronze(spark, input_dir), integrity.FOREIGN_KEYS)
    match_counts = checkpoint(integrity.count_foreign_key_matches(load_table))
    orphan_rows, empty_key_rows = integrity.find_foreign_key_violations(
        load_table, match_counts
    )
    summary = integrity.summarize_foreign_keys(match_counts)
    written = Output(spark, output_dir).write_all(
        referential_integrity=summary,
        integrity_verdict=audits.compute_overall_status(summary),
        orphan_rows=orphan_rows,
        empty_key_rows=empty_key_rows,
    )
    return written["referential_integrity"]


@quality_check()
def mistyped_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find product and partner IDs missing from the master tables and suggest corrections.

    Returns one row per foreign key and orphan ID, with the number of rows a correction would
    recover. An ID is suggested only if it is the sole match. No data is modified.
    """
    foreign_keys = integrity.MASTER_FOREIGN_KEYS
    return integrity.suggest_orphan_key_matches(
        _get_table_resolver(Bronze(spark, input_dir), foreign_keys), foreign_keys
    )


@quality_check()
def duplicate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate primary keys, distinguishing exact duplicates from conflicting versions.

    Returns one row per table and key, with its row count (``copies``) and distinct row count
    (``versions``). Exact duplicates inflate sums; conflicts must be resolved in the source system.
    """
    bronze = Bronze(spark, input_dir)
    bronze.tables(*integrity.PRIMARY_KEYS)
    return integrity.find_duplicate_keys(bronze.table)


@quality_check()
def document_header_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find shipments and purchase orders whose header is missing or inconsistent across lines.

    Lines without a header have no date or partner, so they drop out of every monthly aggregate.
    Returns one row per affected document, with the number of affected rows.
    """
    shipments, po_items = Bronze(spark, input_dir).tables("shipment_item", "po_item")
    shipment_violations = integrity.find_inconsistent_headers(
        shipments, "shipment_id", SHIPMENT_HEADER_COLUMNS
    )
    po_violations = integrity.find_inconsistent_headers(
        po_items, "purchase_order_id", PO_HEADER_COLUMNS
    )
    return union_with_table_name(
        [("shipment_item", shipment_violations), ("po_item", po_violations)]
    )


@quality_check()
def unknown_codes(
    spark: SparkSession, input_dir: str, *, code_lists: CodeLists = codes.CODE_LISTS
) -> DataFrame:
    """Find types, statuses and currencies missing from the code lists and suggest corrections.

    Reports match codes exactly, so these rows are silently dropped or counted as 'other'. Returns
    one row per table, column and value.
    """
    tables_with_codes = [
        name for name, schema in SCHEMAS.items() if set(schema.names) & set(code_lists)
    ]
    return union_with_table_name(
        (name, codes.find_unknown_codes(df, code_lists))
        for name, df in zip(
            tables_with_codes, Bronze(spark, input_dir).tables(*tables_with_codes)
        )
    )


def empty_fields(
    spark: SparkSession, input_dir: str, *, tables: Sequence[str] = tuple(SCHEMAS)
) -> DataFrame:
    """Profile the completeness of every string column, counting nulls and blanks separately.

    Returns one row per table and column. A sudden drop in ``filled_share`` suggests a broken
    extract.
    """
    dfs = Bronze(spark, input_dir).tables(*tables)
    return union_with_table_name(zip(tables, map(profiling.empty_fields, dfs)))


@quality_check("NOT passed")
def sales_data_checklist(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate sales data before publishing revenue, with one row per rule and an 'overall' row.

    Orders and prices must reference known partners and products. Price periods must not be
    inverted or overlap. Each line must have exactly one price and match its dealer's market.
    """
    bronze = Bronze(spark, input_dir)
    items, headers, prices, *masters = bronze.tables(
        *SALES_TABLES, "item_master", "partner_master"
    )
    market_mismatches = orders.find_market_mismatches(items, headers, *masters)
    rules = {
        "periods_run_forward": (prices, pricing.find_inverted_conditions(prices)),
        "periods_do_not_overlap": (prices, pricing.find_overlapping_conditions(prices)),
        "one_price_per_line": (
            items,
            pricing.find_ambiguous_lines(items, headers, prices),
        ),
        "product_suits_market": (items, market_mismatches),
    }
    counts = [
        df.selectExpr(f"'{name}' AS check_name", f"count(*) AS {count_col}")
        for name, rule_dfs in rules.items()
        for count_col, df in zip(("checked", "failed"), rule_dfs)
    ]
    sales_tables = ("order_header", "order_item", "price_condition")
    foreign_keys = [fk for fk in integrity.FOREIGN_KEYS if fk.table in sales_tables]
    fk_summary = integrity.summarize_foreign_keys(
        integrity.count_foreign_key_matches(bronze.table, foreign_keys)
    )
    counts.append(
        fk_summary.selectExpr("relation AS check_name", "checked", "orphans AS failed")
    )
    return audits.summarize_checks(stack(counts), list(rules))


def _get_table_resolver(
    bronze: Bronze, foreign_keys: Sequence[ForeignKey]
) -> TableLoader:
    bronze.tables(
        *{name for fk in foreign_keys for name in (fk.table, fk.parent.table)}
    )
    return bronze.table
