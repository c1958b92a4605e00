"""Read access to the tables in a job's input directory."""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64

from supplyloom.operators import assembly
from supplyloom.operators.joins import stack
from supplyloom.runtime import run_in_parallel
from supplyloom.sources import buckets, files
from supplyloom.sources.output import read_stored
from supplyloom.sources.schemas import (
    SchemaError,
    conform_to_schema,
    declared_columns,
    schema_of,
)
from supplyloom.sources.tables import Table

# Tables that are usually read together, in the argument order that operators expect.
ORDER_TABLES = ("order_item", "order_header")
SALES_TABLES = (*ORDER_TABLES, "price_condition")

_NO_FILES_ERROR_CLASS = "UNABLE_TO_INFER_SCHEMA"
# By default, a file stream skips files more than a week older than the newest one, and moving a
# file preserves its modification time.
_UNLIMITED_FILE_AGE = "100000d"


def _table_property(name: str) -> property:
    return property(lambda bronze: bronze.table(name), doc=f"The {name} table.")


class Bronze:
    """Reader for a directory of bronze tables that validates each schema on first access.

    A table is either stored under its name by a load or correction job, or provided as a plain
    Parquet file or directory named ``<name>.parquet``. The stored table takes precedence.
    """

    order_header = _table_property("order_header")
    order_item = _table_property("order_item")
    item_master = _table_property("item_master")
    partner_master = _table_property("partner_master")
    price_condition = _table_property("price_condition")
    bom_master = _table_property("bom_master")
    shipment_item = _table_property("shipment_item")
    transport_cost = _table_property("transport_cost")
    inventory_record = _table_property("inventory_record")
    po_item = _table_property("po_item")
    payroll = _table_property("payroll")
    demand_forecast = _table_property("demand_forecast")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return the named table with only its declared columns."""
        return declared_columns(self.whole(name), name)

    def tables(self, *names: str) -> list[DataFrame]:
        """Return several tables, listing their files and validating their schemas in parallel."""
        run_in_parallel(self.spark, self.whole, sorted(set(names) - set(self._opened)))
        return [self.table(name) for name in names]

    def whole(self, name: str) -> DataFrame:
        """Return the table including undeclared columns, for jobs that rewrite it."""
        if name not in self._opened:
            schema_of(name)
            self._opened[name] = conform_to_schema(self.unchecked(name), name)
        return self._opened[name]

    def part(self, name: str) -> DataFrame:
        """Like ``whole``, but fall back to extracting an embedded table from its combined table."""
        if name in assembly.EMBEDDED_TABLES and self._find(name) is None:
            return assembly.extract_embedded_table(
                self.whole(assembly.EMBEDDED_TABLES[name][0]), name
            )
        return self.whole(name)

    def per_document(
        self, operator: Callable[..., DataFrame], *names: str
    ) -> DataFrame:
        """Apply an operator that processes each document independently to the named tables.

        Co-bucketed tables are not shuffled, even if they contain oversize documents: those are
        passed through the operator separately and the results are unioned.
        """
        if all(map(self.is_bucketed, names)):
            bucketed_tables = [
                buckets.read(self.spark, f"{self.folder}/{name}") for name in names
            ]
            bucketed_dfs, oversize_dfs, run_ids = zip(*bucketed_tables)
            if len(set(run_ids)) == 1:
                input_groups = (
                    [bucketed_dfs]
                    if oversize_dfs[0] is None
                    else [bucketed_dfs, oversize_dfs]
                )
                return stack(
                    operator(*map(declared_columns, dfs, names)) for dfs in input_groups
                )
        return operator(*self.tables(*names))

    def is_bucketed(self, name: str) -> bool:
        """Return whether the table is bucketed and has not since been corrected in place."""
        path = f"{self.folder}/{name}"
        return (
            buckets.is_bucketed(self.spark, path)
            and not Table(self.spark, path).exists()
        )

    def unchecked(self, name: str) -> DataFrame:
        """Read any table in the directory without schema validation, e.g. another job's output."""
        if (df := self._find(name)) is not None:
            return df
        available_tables = ", ".join(files.list_names(self.spark, self.folder)).replace(
            ".parquet", ""
        )
        hint = (
            f"choose from {available_tables}"
            if available_tables
            else "the folder is empty or missing"
        )
        raise SchemaError(f"no table {name!r} in {self.folder}; {hint}")

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Stream the Parquet files arriving in ``<name>.parquet``, using the declared schema.

        A stream would wait indefinitely on a wrong path and read missing columns as null, so the
        source path must exist and any existing files are validated against the schema first.
        """
        source_path = f"{self.folder}/{name}.parquet"
        if not files.exists(self.spark, source_path):
            raise SchemaError(f"there is no feed {source_path}")
        try:
            conform_to_schema(
                self.spark.read.parquet(files.escape_glob(source_path)), name
            )
        except AnalysisException as exc:
            if exc.getCondition() != _NO_FILES_ERROR_CLASS:
                raise
        reader = self.spark.readStream.schema(schema_of(name)).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        # Unlike a plain path, a glob pattern can refer to a single file as well as a directory.
        pattern = f"{files.escape_glob(self.folder)}/{{{name}.parquet}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)

    def fingerprints(self, *names: str) -> dict[str, int]:
        """Hash each table's file metadata to detect changes without reading file contents."""

        def hash_file_metadata(name: str) -> DataFrame:
            reader = self.spark.read.format("binaryFile").option(
                "recursiveFileLookup", True
            )
            # File listing skips a stored table's hidden directories unless they are named.
            path_patterns = f"{name},{name}/_commits/*.json,{name}.parquet"
            files_df = reader.load(
                f"{files.escape_glob(self.folder)}/{{{path_patterns}}}"
            )
            digest = xxhash64("path", "length", "modificationTime")
            return files_df.select(lit(name).alias("name"), digest.alias("digest"))

        file_digests = stack(run_in_parallel(self.spark, hash_file_metadata, names))
        table_digests = file_digests.groupBy("name").agg(bit_xor("digest"))
        return dict.fromkeys(names, 0) | dict(table_digests.collect())

    def _find(self, name: str) -> DataFrame | None:
        stored_df = read_stored(self.spark, f"{self.folder}/{name}")
        parquet_name = f"{name}.parquet"
        if stored_df is None and files.exists(
            self.spark, f"{self.folder}/{parquet_name}"
        ):
            return self.spark.read.parquet(
                files.escape_glob(f"{self.folder}/{parquet_name}")
            )
        return stored_df
