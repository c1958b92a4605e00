"""Read and write the datasets in a job's output folder."""

from pyspark.sql import DataFrame, SparkSession

from supplyloom import runtime
from supplyloom.sources import buckets, files, folders
from supplyloom.sources.tables import Table


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the table, bucketed documents or plain Parquet at ``path``; None if there is none."""
    if (table := Table(spark, path)).exists():
        return table.read()
    if buckets.is_bucketed(spark, path):
        return buckets.read(spark, path).all_rows()
    return (
        spark.read.parquet(files.escape_glob(path))
        if folders.has_parquet_data(spark, path)
        else None
    )


class Output:
    """A job's output folder; defaults to a new folder in shared scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/")
            if folder
            else runtime.new_scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the path of the named result or table."""
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a stored result or table."""
        if (df := read_stored(self.spark, self.path(name))) is None:
            raise FileNotFoundError(f"nothing is stored at {self.path(name)}")
        return df

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the named result with a plain Parquet folder and read it back."""
        return folders.write_parquet(df, self.path(name), partition_by)

    def write_all(self, **results: DataFrame) -> dict[str, DataFrame]:
        """Overwrite several independent results in parallel and read them back."""
        stored_dfs = runtime.run_in_parallel(
            self.spark, lambda item: self.write(*item), results.items()
        )
        return dict(zip(results, stored_dfs))

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return the named table in this folder, whether or not it exists yet."""
        return Table(self.spark, self.path(name), partition_by)

    def take_over(self, name: str, partition_by: str | None = None) -> Table:
        """Return a table to append to, migrating any result at its path into its first version."""
        table = self.table(name, partition_by)
        if (
            not table.exists()
            and (existing_df := read_stored(self.spark, table.path)) is not None
        ):
            with folders.replacing(self.spark, table.path) as target:
                Table(self.spark, target).replace(existing_df)
        return table

    def log_changes(self, name: str, changes_df: DataFrame) -> None:
        """Append the changes not yet in the table. Call this before applying a correction."""
        table = self.table(name)
        table.append(
            changes_df.exceptAll(table.read()) if table.exists() else changes_df
        )
