"""Jobs that ingest source CSV extracts into typed bronze tables and build the silver layer."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from supplyloom.functions.amounts import total
from supplyloom.functions.dates import year_month
from supplyloom.operators import assembly, cleaning, drift, forecasts, profiling
from supplyloom.operators.joins import stack, union_with_table_name
from supplyloom.plans.ingest.documents import DOCUMENT_TABLES, store_in_buckets
from supplyloom.runtime import checkpoint, run_in_parallel, measured
from supplyloom.sources import buckets, csv_files
from supplyloom.sources.bronze import Bronze
from supplyloom.sources.inbox import Inbox
from supplyloom.sources.output import Output
from supplyloom.sources.schemas import SCHEMAS, declared_columns, schema_of
from supplyloom.sources.tables import Delivery, Table

ALL_TABLES = tuple(SCHEMAS)


def ingest_bronze_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tables: Sequence[str] = ALL_TABLES,
) -> DataFrame:
    """Load new CSV files under ``<input_dir>/<table>/`` into typed bronze tables without cleaning.

    Columns are matched by name, empty fields become null, and undeclared columns are kept as JSON
    in ``other_fields``. No file is loaded twice. Rows with an unparsable value are quarantined in
    ``<table>_rejected``. Empty, hidden and non-CSV files are skipped and listed in
    ``<table>_passed_over``. A file missing a declared column aborts the load of its table. Returns
    control totals for every declared column, for reconciliation with the source system.
    """
    output = Output(spark, output_dir)

    def ingest_table(name: str) -> DataFrame:
        table = output.take_over(name)
        inbox = Inbox(f"{input_dir}/{name}", schema_of(name), table)
        inbox.load(partial(_append, table))
        rejected_count = inbox.rejects.read().agg(count("*")).scalar()
        control_totals = profiling.compute_control_totals(
            declared_columns(table.read(), name)
        )
        return control_totals.withColumns(
            {"table_name": lit(name), "rejected_rows": rejected_count}
        )

    return stack(run_in_parallel(spark, ingest_table, tables)).select(
        "table_name",
        "column_name",
        "row_count",
        "rejected_rows",
        "null_count",
        "text_length",
        "number_sum",
    )


def ingest_forecast_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the new forecast files in ``input_dir`` into ``current_forecast``.

    Keeps the most recently issued forecast per product, site and week, regardless of file arrival
    order. Rows with missing or crossed quantiles are quarantined in ``current_forecast_rejected``.
    Empty, hidden and non-CSV files are skipped and listed in ``current_forecast_passed_over``.
    """
    table = Output(spark, output_dir).table(
        "current_forecast", partition_by="year_month"
    )

    def keep_latest(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return forecasts.get_latest_snapshots(existing_df.unionByName(incoming_df))

    def upsert(rows: DataFrame, delivery: Delivery) -> None:
        updates_df = checkpoint(
            rows.withColumn("year_month", year_month("forecast_week"))
        )
        table.merge(updates_df, keep_latest, delivery)

    Inbox(
        input_dir, SCHEMAS["demand_forecast"], table, forecasts.get_quantile_error()
    ).load(upsert)
    return table.read().select(
        *forecasts.SNAPSHOT_KEY, "mean", *forecasts.QUANTILES, "region_id"
    )


def load_csv_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_load: int = csv_files.FILES_PER_LOAD,
) -> DataFrame:
    """Load all CSV files in a directory into ``csv_rows`` as strings, detecting their encodings.

    Each file is read with the first of UTF-8, CP932 and Shift-JIS that decodes it completely. Files
    whose names start with '_' or '.' are included. Files that cannot be loaded are listed in
    ``unreadable_files`` and do not fail the job. Rows whose field count differs from the header are
    written verbatim to ``malformed_rows``.
    """
    loaded_dfs, unreadable_dfs = [], []
    for batch in csv_files.inspect_folder(spark, input_dir, files_per_load):
        inspection = batch.named({})
        loaded_dfs.append(measured(csv_files.read_text(spark, inspection)))
        unreadable_dfs.append(csv_files.report(spark, inspection.unreadable))
    raw_df = stack(loaded_dfs)
    written_tables = Output(spark, output_dir).write_all(
        csv_rows=raw_df.filter("malformed IS NULL").drop("malformed"),
        malformed_rows=raw_df.selectExpr("source_file", "malformed AS record").dropna(),
        unreadable_files=stack(unreadable_dfs),
    )
    return written_tables["csv_rows"].drop("source_file")


def assemble_bronze(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join separately delivered headers, locations and stock feeds into four combined tables.

    The inputs are the eight parts in ``schemas.PART_SCHEMAS``. If the directory has no table for
    lines, trading partners or a stock feed, that part is extracted from its combined table, which
    then picks up the newer headers and locations. Also writes data quality reports: lines without
    a header, headers without lines, ``shared_order_numbers`` and ``locations_left_out``. A rerun
    overwrites all tables. Returns counts and a control total for every declared column of the four
    combined tables.
    """
    read_part = Bronze(spark, input_dir).part
    output = Output(spark, output_dir)
    partners, excluded_locations = assembly.merge_locations_into_partners(
        read_part("trading_partner"), read_part("location_master")
    )
    inventory_records = assembly.build_inventory_records(
        read_part("monthly_inventory"), read_part("current_inventory")
    )
    tables = {"partner_master": partners, "inventory_record": inventory_records}
    quality_reports = {
        "locations_left_out": excluded_locations,
        "shared_order_numbers": assembly.shared_order_numbers(read_part("po_header")),
    }
    for doc_type in ("shipment", "po"):
        lines = read_part(f"{doc_type}_line")
        headers = read_part(f"{doc_type}_header")
        tables[f"{doc_type}_item"] = assembly.flatten(
            lines, headers, f"{doc_type}_item", f"{doc_type}_header"
        )
        report_names = (
            f"{doc_type}_lines_without_header",
            f"{doc_type}_headers_without_lines",
        )
        quality_reports.update(
            zip(report_names, assembly.find_unmatched(lines, headers))
        )

    def write_and_checksum(name: str) -> DataFrame:
        written_df = output.table(name).replace(tables[name])
        return profiling.compute_column_checksums(declared_columns(written_df, name))

    output.write_all(**quality_reports)
    return union_with_table_name(
        zip(tables, run_in_parallel(spark, write_and_checksum, tables))
    )


def promote_drifted_fields(
    spark: SparkSession,
    output_dir: str | None = None,
    *,
    rows: DataFrame,
    key: Sequence[str] = ("purchase_order_id", "line_number"),
    year: str = "delivery_year",
    table: str = "promoted_rows",
    most_fields: int = drift.MAX_FIELDS,
) -> DataFrame:
    """Handle schema drift by promoting each undeclared field in ``other_fields`` to a typed column.

    Fields are inferred from all rows at any nesting depth, and nested names are joined with '_'.
    Each field gets the most common type among its values: 'number', 'date' or 'text'. Values of
    other types are null in ``table`` and are written to ``<table>_conflicts`` with their row's
    ``key``. A rerun overwrites both tables. Returns one row per field with its counts, a control
    total of the written column, and the first and last ``year`` in which it appeared. ``year`` can
    be any SQL expression, such as ``year(order_date)``.
    """
    output = Output(spark, output_dir)
    fields = drift.infer_fields(rows, expr(year), most_fields)
    results = {
        table: drift.promote_fields(rows, fields),
        f"{table}_conflicts": drift.find_type_conflicts(rows, key, fields),
    }
    return drift.report(output.write_all(**results)[table], fields)


def build_silver_layer(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tables: Sequence[str] = ALL_TABLES,
) -> DataFrame:
    """Write a cleaned copy of each bronze table, with fact tables partitioned by month.

    Trims strings, converts empty strings to null, ends open-ended validity periods on 9999-12-31,
    translates Japanese market labels and deduplicates resent order headers. All input schemas are
    validated before anything is written, and a rerun overwrites the output. Returns per-table
    counts of rows read, modified and written, and of null values written.
    """
    bronze = Bronze(spark, input_dir)
    output = Output(spark, output_dir)
    bronze.tables(*tables)

    def build_table(name: str) -> DataFrame:
        silver_df = cleaning.to_silver(bronze.whole(name), name)
        written_df = output.write(
            name, silver_df, "month" if "month" in silver_df.columns else None
        )
        return cleaning.compute_silver_counts(written_df, name)

    return union_with_table_name(
        zip(tables, run_in_parallel(spark, build_table, tables))
    )


def bucket_silver_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    documents: Sequence[str] = tuple(DOCUMENT_TABLES),
    rows_per_bucket: int = buckets.ROWS_PER_BUCKET,
) -> DataFrame:
    """Write silver headers and lines bucketed and sorted by join key, so joins avoid a shuffle.

    The tables are cleaned as in ``build_silver_layer`` and can replace its output. For downstream
    jobs, an order's header, lines and shipments are then co-located in the same task. Returns each
    table's row count, document count and the row count of its largest document.
    """
    bronze = Bronze(spark, input_dir)
    output = Output(spark, output_dir)
    bucket_keys = {name: key for key in documents for name in DOCUMENT_TABLES[key]}
    bronze.tables(*bucket_keys)

    def compute_table_stats(name: str) -> DataFrame:
        rows_per_document = output.read(name).groupBy(bucket_keys[name]).count()
        return rows_per_document.agg(
            lit(bucket_keys[name]).alias("bucketed_by"),
            total("count").alias("row_count"),
            count("*").alias("documents"),
            F.max("count").alias("largest_document"),
        )

    write_bucketed = partial(
        store_in_buckets, bronze, output, rows_per_bucket=rows_per_bucket
    )
    run_in_parallel(spark, write_bucketed, documents)
    return union_with_table_name(
        zip(bucket_keys, run_in_parallel(spark, compute_table_stats, bucket_keys))
    )


def _append(table: Table, rows: DataFrame, delivery: Delivery) -> None:
    table.append(
        assembly.align_to_stored_schema(table.read(), rows) if table.exists() else rows,
        delivery,
    )
