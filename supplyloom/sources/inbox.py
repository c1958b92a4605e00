"""Incremental, exactly-once ingestion of CSV files from a landing folder."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, to_json, when
from pyspark.sql.types import StructType

from supplyloom.sources import csv_files
from supplyloom.sources.schemas import SOURCE_COLUMN_NAMES
from supplyloom.sources.tables import Delivery, Table

logger = logging.getLogger(__name__)

StoreCallback = Callable[[DataFrame, Delivery], object]


@dataclass(frozen=True)
class Inbox:
    """Loads new files from ``folder`` into ``target``.

    Files are recorded in a ledger under a load number before any of their rows are written, and
    each table tracks the load numbers it has committed. An interrupted load is retried with exactly
    the same files. A backlog is split into several loads, so a failure repeats at most one of them.
    ``problem`` is an optional validation expression: a row's reject reason, or null if it is valid.
    """

    folder: str
    schema: StructType
    target: Table
    problem: Column | None = None
    files_per_load: int = csv_files.FILES_PER_LOAD

    @property
    def ledger(self) -> Table:
        """The table of files registered for ingestion so far."""
        return Table(self.target.spark, f"{self.target.path}_files")

    @property
    def rejects(self) -> Table:
        """The table of rejected rows, with source file, reject reason and raw fields."""
        return Table(self.target.spark, f"{self.target.path}_rejected")

    @property
    def passed_over(self) -> Table:
        """The table of files skipped by the last load, with the reason for each."""
        return Table(self.target.spark, f"{self.target.path}_passed_over")

    def load(self, store: StoreCallback) -> None:
        """Pass new files' valid rows to ``store``, which must read them once into ``target``."""
        files_df = csv_files.find(self.target.spark, self.folder)
        for load_number in count(self._finish_last_load(store) + 1):
            if load_number > 1:
                pending_df = files_df.join(
                    self.ledger.read(), "source_file", "left_anti"
                )
            else:
                pending_df = files_df
            batch_df = pending_df.orderBy("source_file").limit(self.files_per_load)
            if paths := _collect_paths(batch_df):
                logger.info("loading %d new files from %s", len(paths), self.folder)
                inspection = self._inspect(paths)
                self.ledger.append(batch_df.withColumn("load_number", lit(load_number)))
                self._store(inspection, load_number, store)
            if len(paths) < self.files_per_load:
                break
        if not self.rejects.exists():
            self._store(self._inspect([]), 0, store)
        self.passed_over.replace(csv_files.passed_over(self.target.spark, self.folder))

    def _finish_last_load(self, store: StoreCallback) -> int:
        """Retry the last load if it was interrupted; return its number, or 0 if there was none."""
        if not self.ledger.exists():
            return 0
        ledger_df = self.ledger.read()
        load_number = ledger_df.agg(F.max("load_number")).first()[0]
        if not self.rejects.includes(_delivery_for_load(load_number)):
            retry_paths = _collect_paths(
                ledger_df.filter(col("load_number") == load_number)
            )
            self._store(self._inspect(retry_paths), load_number, store)
        return load_number

    def _inspect(self, paths: Sequence[str]) -> csv_files.Inspection:
        inspection = csv_files.inspect_files(self.target.spark, paths).named(
            SOURCE_COLUMN_NAMES
        )
        inspection.require(self.schema.names)
        return inspection

    def _parse(self, inspection: csv_files.Inspection) -> DataFrame:
        text_df = csv_files.read_text(self.target.spark, inspection)
        if not inspection.layouts:
            text_df = text_df.selectExpr(
                "*", *(f"'' AS {name}" for name in self.schema.names)
            )
        parsed_df = csv_files.parse_with_schema(text_df, self.schema)
        if self.problem is None:
            return parsed_df
        return parsed_df.withColumn(
            "reject_reason", coalesce("reject_reason", self.problem)
        )

    def _store(
        self, inspection: csv_files.Inspection, load_number: int, store: StoreCallback
    ) -> None:
        """Write the valid rows, then the rejected rows, rereading only the files that had any."""
        delivery = _delivery_for_load(load_number)
        is_rejected = col("reject_reason").isNotNull()
        if not self.target.includes(delivery):
            observation = Observation()
            files_with_rejects = collect_set(
                when(is_rejected, col("source_file"))
            ).alias("faulty_files")
            parsed_df = (
                self._parse(inspection)
                .drop("record")
                .observe(observation, files_with_rejects)
            )
            store(
                parsed_df.filter(~is_rejected).drop("source_file", "reject_reason"),
                delivery,
            )
            inspection = inspection.only(observation.get["faulty_files"])
        rejected_df = self._parse(inspection).filter(is_rejected)
        reject_columns = [
            "source_file",
            "reject_reason",
            to_json("record").alias("record"),
        ]
        self.rejects.append(rejected_df.select(*reject_columns), delivery)


def _delivery_for_load(load_number: int) -> Delivery:
    return Delivery("csv", load_number)


def _collect_paths(files_df: DataFrame) -> list[str]:
    return [row.source_file for row in files_df.select("source_file").collect()]
