"""Jobs that export tables to the exact paths that external systems expect."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from supplyloom.operators import profiling
from supplyloom.operators.joins import stack
from supplyloom.runtime import run_in_parallel
from supplyloom.sources import files, folders
from supplyloom.sources.bronze import Bronze
from supplyloom.sources.output import Output
from supplyloom.sources.schemas import declared_columns


class ExtractSpec(NamedTuple):
    """An extract's source system and the bronze table, or table part, that it contains."""

    system: str
    table: str


EXTRACTS = {
    "order_header": ExtractSpec("ERP", "order_header"),
    "order_item": ExtractSpec("ERP", "order_item"),
    "item_master": ExtractSpec("ERP", "item_master"),
    "price_condition": ExtractSpec("ERP", "price_condition"),
    "bom_master": ExtractSpec("ERP", "bom_master"),
    "partner_master": ExtractSpec("ERP", "partner_master"),
    "location_master": ExtractSpec("ERP", "location_master"),
    "po_header": ExtractSpec("P2P", "po_header"),
    "po_item": ExtractSpec("P2P", "po_line"),
    "shipment_header": ExtractSpec("MES", "shipment_header"),
    "shipment_item": ExtractSpec("MES", "shipment_line"),
    "transport_cost": ExtractSpec("TMS", "transport_cost"),
    "payroll": ExtractSpec("HR", "payroll"),
    "current_inventory": ExtractSpec("WMS", "current_inventory"),
    "inventory_month": ExtractSpec("WMS", "monthly_inventory"),
}
FORMATS = ("parquet", "csv", "csv-bom")


def export_source_extracts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    extracts: Sequence[str] = tuple(EXTRACTS),
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Export bronze data as the six source systems' CSV extracts, with headers and lines separate.

    Each extract is written to the folder ``<system>/<extract>`` as UTF-8 files with a byte-order
    mark and header row. Extracts listed in ``file_names`` are instead written as the single file
    ``<system>/<name>``. Nulls and empty strings become empty fields; all other values are
    preserved. A rerun fully replaces each extract. Returns counts and a control total for every
    column, read back from the files.
    """
    bronze = Bronze(spark, input_dir)
    output = Output(spark, output_dir)
    names = file_names or {}
    if unknown := {*extracts, *names} - set(EXTRACTS):
        raise ValueError(
            f"unknown extracts {sorted(unknown)}; choose from {', '.join(EXTRACTS)}"
        )

    def load_extract(extract: str) -> tuple[str, DataFrame]:
        table = EXTRACTS[extract].table
        return extract, declared_columns(bronze.part(table), table)

    def write_extract(entry: tuple[str, DataFrame]) -> DataFrame:
        extract, df = entry
        relative_path = f"{EXTRACTS[extract].system}/{names.get(extract, extract)}"
        written = folders.write_csv(
            df, output.path(relative_path), True, one_file=extract in names
        )
        return profiling.compute_export_totals(written).select(
            lit(relative_path).alias("folder"), "*"
        )

    return stack(
        run_in_parallel(
            spark, write_extract, run_in_parallel(spark, load_extract, extracts)
        )
    )


def export_table(
    *, rows: DataFrame, target: str, file_format: str = "parquet"
) -> DataFrame:
    """Export any stored job output to ``target`` as plain Parquet or CSV with a header row.

    The 'csv-bom' format starts each file with a byte-order mark, without which spreadsheet programs
    garble Japanese text. A CSV target ending in .csv is written as a single file. A previous export
    is overwritten; a non-empty folder that is not a previous export raises ``FileExistsError``.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"cannot write {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    target = target.rstrip("/")
    is_single_file = file_format != "parquet" and target.endswith(".csv")
    existing_names = (
        [] if is_single_file else files.list_names(rows.sparkSession, target)
    )
    if existing_names and not {"_SUCCESS", "_temporary"} & set(existing_names):
        raise FileExistsError(f"{target} holds something other than an earlier export")
    if file_format == "parquet":
        return folders.write_parquet(rows, target)
    return folders.write_csv(rows, target, file_format == "csv-bom", is_single_file)
