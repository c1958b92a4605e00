"""Jobs that produce statistics, frequency tables, chart series and exports for a given table.

``table`` may be any table in the input folder: a bronze table, a job's output or an imported file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, substr, substring_index

from supplyloom.functions.columns import get_columns_by_type, quoted
from supplyloom.functions.ids import empty_to_null
from supplyloom.operators import profiling
from supplyloom.operators.joins import lookup_join, stack, union_with_table_name
from supplyloom.runtime import checkpoint, measured
from supplyloom.sources import csv_files, files
from supplyloom.sources.bronze import Bronze
from supplyloom.sources.folders import write_csv
from supplyloom.sources.output import Output
from supplyloom.sources.schemas import SCHEMAS


def describe_numeric(
    spark: SparkSession, input_dir: str, *, table: str = "po_item"
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column.

    Nulls are ignored. Uses the sample standard deviation and interpolates quartiles between
    adjacent values.
    """
    return profiling.describe_numeric(Bronze(spark, input_dir).unchecked(table))


def value_counts(
    spark: SparkSession, input_dir: str, *, table: str = "shipment_item"
) -> DataFrame:
    """Build a ranked frequency table for every string column of a table.

    Returns one row per column and non-null value, including ID columns. Ties share a rank.
    """
    return profiling.value_counts(Bronze(spark, input_dir).unchecked(table))


def date_coverage(
    spark: SparkSession, input_dir: str, *, tables: Sequence[str] = tuple(SCHEMAS)
) -> DataFrame:
    """Report the date range of every date column to help identify stale extracts."""
    return union_with_table_name(
        (name, profiling.compute_date_ranges(df))
        for name, df in zip(tables, Bronze(spark, input_dir).tables(*tables))
        if get_columns_by_type(df, *profiling.TIME_TYPES)
    )


def stacked_series(
    spark: SparkSession,
    input_dir: str,
    *,
    table: str = "payroll",
    x: str = "payment_period",
    series: Sequence[str] = ("base_salary", "overtime_pay", "allowances"),
) -> DataFrame:
    """Sum numeric columns by ``x`` and reshape them for a grouped or stacked bar chart.

    Returns one row per ``x`` value and series. Series are stacked in the given order, each starting
    where the previous one ends.
    """
    return profiling.stacked_series(
        Bronze(spark, input_dir).unchecked(table), x, series
    )


def export_aggregate_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "po_item",
    category: str = "material_category",
    value: str = "line_total_incl_tax",
    time: str = "order_date",
    aggregates: Sequence[str] = profiling.AGGREGATES,
    name: str = "aggregate_export",
) -> DataFrame:
    """Aggregate a value by category and month and export the result as CSV under ``name``.

    Writes a single file if ``name`` ends in .csv, and a folder of files otherwise. Rows with no
    category or date form their own groups. Unknown or unsupported columns and aggregates are
    rejected before anything is written. Returns the exported data, read back from the files.
    """
    df = Bronze(spark, input_dir).unchecked(table)
    summary = profiling.aggregate_by_month(df, category, value, time, aggregates)
    return write_csv(
        summary, Output(spark, output_dir).path(name), one_file=name.endswith(".csv")
    )


def profile_csv_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    preview_rows: int = 10,
    files_per_load: int = csv_files.FILES_PER_LOAD,
) -> DataFrame:
    """Load every CSV file in a folder as a separate table and profile each of its columns.

    Encodings, columns and types are inferred from the content, and any file name is accepted.
    Columns of plain numbers get mean, standard deviation, min, max and exact quartiles; other
    columns get a distinct count and the most frequent value. Duplicate header names are numbered.

    Writes ``file_rows``, ``file_previews`` (the first rows of each file), ``text_frequencies`` and
    ``unreadable_files`` (with failure reasons). A row with too few or too many fields is profiled
    using the fields that fit, and its raw text is kept in ``file_rows.malformed``.
    """
    output = Output(spark, output_dir)
    column_key = ["file_name", "column_name"]
    batches = [
        (
            csv_files.read_as_maps(spark, inspection),
            csv_files.headers(spark, inspection),
            csv_files.report(spark, inspection.unreadable),
        )
        for inspection in csv_files.inspect_folder(spark, input_dir, files_per_load)
    ]
    rows, headers, unreadable = (
        _replace_path_with_file_name(stack(dfs), input_dir) for dfs in zip(*batches)
    )
    rows = output.write("file_rows", rows)
    cells = rows.selectExpr(
        "file_name", "explode(fields) AS (column_name, column_value)", "1 AS n"
    )
    grouped = stack([cells, headers]).groupBy(*column_key, "column_value")
    frequencies = measured(grouped.agg(count("n").alias("frequency")))
    profile = output.write(
        "column_profiles", profiling.profile_text_columns(frequencies, column_key)
    )
    text_columns = profile.filter("kind = 'text'").select(*column_key)
    output.write_all(
        text_frequencies=lookup_join(
            frequencies.dropna(), text_columns, column_key, "left_semi"
        ),
        file_previews=_get_first_rows_per_file(rows, preview_rows),
        unreadable_files=unreadable,
    )
    return profile


def coerce_date_columns(
    *, rows: DataFrame, words: Sequence[str] = profiling.DATE_COLUMN_KEYWORDS
) -> DataFrame:
    """Convert string columns with date-like names to timestamps; unparseable values become null.

    Columns are selected by name only. Dates must be year-first, with dashes, slashes or dots, or in
    Japanese notation.
    """
    return profiling.coerce_dates(rows, words)


def infer_column_types(
    spark: SparkSession,
    output_dir: str | None = None,
    *,
    rows: DataFrame,
    table: str = "typed_rows",
) -> DataFrame:
    """Infer types for the string columns of an imported table and cast them.

    A column is cast to a number, date or timestamp only if all its values parse as that type, so
    the cast is lossless. Writes the typed rows as ``table`` for use by the other jobs in this
    module, and returns one row per string column with its inferred type.
    """
    inferred_types = checkpoint(profiling.infer_narrowest_types(rows))
    cast_cols = {
        name: col(quoted(name)).cast(data_type)
        for name, data_type in inferred_types.select(
            "column_name", "inferred_type"
        ).collect()
    }
    Output(spark, output_dir).write(table, rows.withColumns(cast_cols))
    return inferred_types


def _replace_path_with_file_name(rows: DataFrame, folder: str) -> DataFrame:
    """Replace the full ``source_file`` path with a ``file_name`` relative to ``folder``."""
    relative_path = substr(
        "source_file", lit(len(files.qualify_path(rows.sparkSession, folder)) + 2)
    )
    file_name = coalesce(
        empty_to_null(relative_path), substring_index("source_file", "/", -1)
    )
    return rows.select(file_name.alias("file_name"), "*").drop("source_file")


def _get_first_rows_per_file(rows: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows of each file, sorting only positions rather than full rows."""
    row_number = F.row_number().over(
        Window.partitionBy("file_name").orderBy("position")
    )
    numbered = rows.select("file_name", "position", row_number.alias("row_number"))
    first_positions = measured(numbered.filter(col("row_number") <= n))
    return rows.join(first_positions, ["file_name", "position"]).select(
        "file_name", "row_number", "fields"
    )
