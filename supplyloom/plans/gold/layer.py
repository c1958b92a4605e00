"""Incrementally update the gold tables to match a full rebuild, rewriting only affected months.

Three metadata tables are stored alongside them::

    _digests         the digest cells of the last processed extract; see ``operators.changes``
    stale_months     the months of each gold table affected by each revision, and the cause
    gold_months      the row count, control total and digest of each stored month

An extract that affects any month creates a new revision. Its stale months are logged before its
digests overwrite the previous ones, and each table is committed atomically with its revision
number. A run can therefore be interrupted at any point and resumed, even with a different extract.
"""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lit,
    when,
    xxhash64,
)

from supplyloom.functions.amounts import money
from supplyloom.functions.dates import (
    month_string_in_months,
    in_months,
    valid_month_or_null,
)
from supplyloom.operators import changes, facts
from supplyloom.operators.cleaning import (
    MONTH_SOURCE_TEXT_COLUMNS,
    MONTH_SOURCE_DATE_COLUMNS,
)
from supplyloom.operators.joins import (
    lookup_join,
    merge_totals_by_key,
    stack,
    union_with_table_name,
)
from supplyloom.operators.kpis import MONTH_KEY
from supplyloom.plans.gold.tables import GOLD_TABLES, KpiRules, SharedGoldTables
from supplyloom.runtime import checkpoint, checkpoint_and_count, run_in_parallel
from supplyloom.sources.bronze import ORDER_TABLES, SALES_TABLES, Bronze
from supplyloom.sources.output import Output
from supplyloom.sources.tables import HIDDEN_PARTITION, Delivery, Table

SKIPPED_LINES_TABLE = "skipped_lines_by_month"
TABLE_INPUTS = {name: spec.inputs for name, spec in GOLD_TABLES.items()} | {
    SKIPPED_LINES_TABLE: SALES_TABLES
}

# Source -> (digest cell builder, input tables). Header changes are detected through their lines.
_CELL_BUILDERS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "order_item": (changes.order_line_cells, ORDER_TABLES),
    "shipment_item": (changes.shipment_cells, ("shipment_item", "order_header")),
    "po_item": (changes.purchase_cells, ("po_item",)),
    "inventory_record": (changes.stock_cells, ("inventory_record",)),
    "payroll": (changes.pay_cells, ("payroll",)),
    "transport_cost": (changes.transport_cells, ("transport_cost",)),
    "price_condition": (changes.price_cells, ("price_condition",)),
    "item_master": (changes.product_cells, ("item_master",)),
    "partner_master": (changes.supplier_cells, ("partner_master",)),
}
_REVISION = "revision"

# A set of months, where a None element represents all unknown or malformed months.
Months = Collection[str | None]


class MonthFilteredBronze(Bronze):
    """A view of the bronze tables that filters selected fact tables to the given months."""

    def __init__(self, bronze: Bronze, months_by_table: dict[str, Months]):
        super().__init__(bronze.spark, bronze.folder)
        self._bronze = bronze
        self._months = months_by_table

    def whole(self, name: str) -> DataFrame:
        df = self._bronze.whole(name)
        months = self._months.get(name)
        if months is None or name in changes.MASTER_TABLE_BY_TOPIC.values():
            return df
        if name in MONTH_SOURCE_TEXT_COLUMNS:
            return df.filter(
                month_string_in_months(MONTH_SOURCE_TEXT_COLUMNS[name], months)
            )
        if name not in ("order_item", "shipment_item"):
            return df.filter(in_months(MONTH_SOURCE_DATE_COLUMNS[name], months))
        # Order and shipment lines use their order's month, which is unknown without a header.
        header_filter = in_months("order_timestamp", months)
        join_type = "left_semi"
        if None in months:
            header_filter = ~header_filter
            join_type = "left_anti"
        order_ids = (
            self._bronze.order_header.filter(header_filter)
            .select("order_id")
            .distinct()
        )
        return lookup_join(df, order_ids, ["order_id"], join_type)


class GoldLayer:
    """Keeps the twelve gold tables in an output directory in sync with a bronze extract."""

    def __init__(self, bronze: Bronze, output: Output, rules: KpiRules):
        self.spark = bronze.spark
        self.bronze = bronze
        self.output = output
        self.rules = rules
        self.summary = output.table("gold_months")
        self._digests = output.table("_digests")
        self._log = output.table("stale_months")

    def update(self) -> DataFrame:
        """Bring all tables up to date and return ``gold_months``."""
        # Fingerprint before opening the tables, so that a file arriving in between is not missed.
        fingerprints = self.bronze.fingerprints("order_header", *_CELL_BUILDERS)
        self.bronze.tables(*fingerprints)
        if self._digests.exists():
            self._take_in(fingerprints)
            stale_months = dict(
                zip(
                    TABLE_INPUTS,
                    run_in_parallel(self.spark, self._stale_months, TABLE_INPUTS),
                )
            )
            gold = SharedGoldTables(self._needed_for(stale_months), self.rules)
        else:
            stale_months, gold = dict.fromkeys(TABLE_INPUTS), SharedGoldTables(
                self.bronze, self.rules
            )
            initial_tasks = [*gold.totals(), partial(self._take_in, fingerprints)]
            run_in_parallel(self.spark, lambda task: task(), initial_tasks)
        stale_tables = [
            name for name, months in stale_months.items() if months is None or months
        ]
        run_in_parallel(
            self.spark,
            lambda name: self._restate(name, stale_months[name], gold),
            stale_tables,
        )
        if not self.summary.includes(self._revision()):
            self._summarise()
        return self.summary.read()

    def _revision(self, ahead: int = 0) -> Delivery:
        return Delivery(_REVISION, (self._log.last_of(_REVISION) or 0) + ahead)

    def _take_in(self, fingerprints: dict[str, int]) -> None:
        """Recompute digests for sources whose files have changed, and log the affected months."""
        extract = Delivery(f"{self.rules} on {fingerprints}")
        if self._digests.includes(extract):
            return
        old_cells, known_fingerprints = None, set()
        if self._digests.exists():
            old_cells = self._digests.read()
            known_fingerprints = set(
                old_cells.select("source", "files").distinct().collect()
            )

        def get_source_cells(source: str) -> DataFrame:
            build_cells, table_names = _CELL_BUILDERS[source]
            source_fingerprint = str([fingerprints[name] for name in table_names])
            if (source, source_fingerprint) in known_fingerprints:
                return old_cells.filter(col("source") == source)
            lineage_columns = {"source": lit(source), "files": lit(source_fingerprint)}
            return build_cells(*self.bronze.tables(*table_names)).withColumns(
                lineage_columns
            )

        # Every cell includes a hash of the rules, so changing the rules invalidates every month.
        new_cells = stack(run_in_parallel(self.spark, get_source_cells, _CELL_BUILDERS))
        new_cells = new_cells.withColumn("rules", xxhash64(lit(str(self.rules))))
        if old_cells is not None:
            new_cells = checkpoint(new_cells)
            affected_months = changes.find_affected_months(
                old_cells.drop("files"), new_cells.drop("files")
            )
            stale_df, stale_count = checkpoint_and_count(
                _map_affected_months_to_tables(affected_months)
            )
            if stale_count:
                revision = self._revision(ahead=1)
                self._log.append(
                    stale_df.withColumn(_REVISION, lit(revision.sequence)), revision
                )
        self._digests.replace(new_cells, extract)

    def _stale_months(
        self, name: str, target_table: Table | None = None
    ) -> Months | None:
        """Return a table's stale months as of the latest revision, or None if it was never built."""
        applied_revision = (target_table or self.output.table(name)).last_of(_REVISION)
        if applied_revision is None:
            return None
        if applied_revision == self._revision().sequence:
            return set()
        log_entries = self._log.read().filter(
            f"table_name = '{name}' AND {_REVISION} > {applied_revision}"
        )
        return {
            month for [month] in log_entries.select("year_month").distinct().collect()
        }

    def _needed_for(self, stale_months: dict[str, Months | None]) -> Bronze:
        """Return a bronze view with each source filtered to the months its dependent tables need."""
        months_by_source = {}
        for source in ("order_header", *_CELL_BUILDERS):
            required_months = [
                stale_months[name]
                for name, inputs in TABLE_INPUTS.items()
                if source in inputs
            ]
            months_by_source[source] = (
                None if None in required_months else set().union(*required_months)
            )
        return MonthFilteredBronze(self.bronze, months_by_source)

    def _restate(
        self, name: str, months: Months | None, gold: SharedGoldTables
    ) -> None:
        """Recompute a table's stale months and overwrite the partitions that changed."""
        if name == SKIPPED_LINES_TABLE:
            table = self.output.table(name)
            df = facts.count_skipped_lines(gold.sales([]), MONTH_KEY)
            table.replace(_replace_months(table.read, df, months), self._revision())
            return
        table = self.output.table(name, GOLD_TABLES[name].partition_by)
        df = gold.build(name)
        with_partition = partial(_add_partition_column, table.partition_by)
        if months is None:
            table.replace(with_partition(df), self._revision())
            return
        is_stale = month_string_in_months("year_month", months)
        df = checkpoint(with_partition(df.filter(is_stale)))
        changed_partitions = _find_changed_partitions(
            with_partition(table.read().filter(is_stale)), df, table.partition_by
        )
        join_condition = col(table.partition_by).eqNullSafe(col("differing"))
        df = df.join(changed_partitions.toDF("differing"), join_condition, "left_semi")
        table.replace_partitions(changed_partitions, df, self._revision())

    def _summarise(self) -> None:
        """Write the revision's reports. ``gold_months`` is last, as it marks the run complete."""
        summaries = run_in_parallel(self.spark, self._summary_of, GOLD_TABLES)
        monthly_totals = merge_totals_by_key(
            ["table_name", *MONTH_KEY],
            union_with_table_name(zip(GOLD_TABLES, summaries)),
        )
        reports = {
            "skipped_order_lines": facts.count_skipped_lines(
                self.output.read(SKIPPED_LINES_TABLE)
            )
        }
        if self.summary.exists():
            monthly_totals = checkpoint(monthly_totals)
            reports["gold_restatement"] = diff_monthly_totals(
                self.summary.read(), monthly_totals
            )
        self.output.write_all(**reports)
        self.summary.replace(monthly_totals, self._revision())

    def _summary_of(self, name: str) -> DataFrame:
        """Return the metrics to sum into a table's ``gold_months`` rows, reading only stale months."""
        df = self.output.read(name)
        months = self._stale_months(name, self.summary)
        metrics = df.select(
            "year_month",
            lit(1).alias("row_count"),
            money(GOLD_TABLES[name].control).alias("control_total"),
            changes.hash_columns(df.columns).alias("digest"),
        )

        def read_previous_summary() -> DataFrame:
            return (
                self.summary.read().filter(col("table_name") == name).drop("table_name")
            )

        return _replace_months(read_previous_summary, metrics, months)


def diff_monthly_totals(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two snapshots of ``gold_months`` and classify the change per table and month."""
    keys = ["table_name", "year_month"]
    previous_totals = previous.selectExpr(
        *keys, "control_total AS previous_total", "digest AS was"
    )
    change_expr = """CASE WHEN was IS NULL THEN 'added' WHEN digest IS NULL THEN 'removed'
        WHEN was = digest THEN 'unchanged' ELSE 'changed' END AS change"""
    metric_exprs = (
        f"coalesce({c}, 0) AS {c}"
        for c in ("row_count", "control_total", "previous_total")
    )
    return current.join(previous_totals, keys, "full").selectExpr(
        *keys, change_expr, *metric_exprs
    )


def _map_affected_months_to_tables(affected_months: DataFrame) -> DataFrame:
    """Map each affected month to the tables whose inputs include both its source and its cause."""
    dependent_tables = (
        when(col("source").isin(*inputs) & col("cause").isin(*inputs), name)
        for name, inputs in TABLE_INPUTS.items()
    )
    table_name = explode(array_compact(array(*dependent_tables))).alias("table_name")
    return affected_months.select(
        table_name, col("month").alias("year_month"), "cause"
    ).distinct()


def _add_partition_column(partition_by: str, rows: DataFrame) -> DataFrame:
    if partition_by == HIDDEN_PARTITION:
        return rows.withColumn(partition_by, valid_month_or_null("year_month"))
    return rows


def _find_changed_partitions(
    existing_df: DataFrame, new_df: DataFrame, partition_by: str
) -> DataFrame:
    """Return the partitions whose contents differ or that exist in only one DataFrame."""
    digest = changes.digest(new_df.columns).alias("digest")
    partition_digests = stack(
        df.groupBy(partition_by).agg(digest) for df in (existing_df, new_df)
    )
    unmatched = (
        partition_digests.groupBy(partition_by, "digest").count().filter("count = 1")
    )
    return checkpoint(unmatched.select(partition_by))


def _replace_months(
    read_existing: Callable[[], DataFrame], new_df: DataFrame, months: Months | None
) -> DataFrame:
    """Replace the existing rows in ``months`` with those of ``new_df``; None replaces all rows."""
    if months is None:
        return new_df
    is_stale = month_string_in_months("year_month", months)
    return stack([read_existing().filter(~is_stale), new_df.filter(is_stale)])
