"""Incrementally updated tables with atomic, idempotent writes that survive failures and replays.

Every write is an ordinary Spark write to a new folder, and becomes visible once a small commit file
references it::

    po_item/_data/write=000001-5f2c81d0/part-....parquet
    po_item/_data/write=000002-0b7e44a9/part-....parquet
    po_item/_commits/000002.json     lists the folders in the current snapshot

Files are never deleted, and a table supports one writer at a time. Outputs that are always fully
overwritten do not need a commit log; see ``folders``.
"""

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from supplyloom.functions.columns import quoted
from supplyloom.sources import files

# Reserved column name: Spark's partition discovery infers it from each write's subfolder.
WRITE_COLUMN = "write"
# Internal partition column, dropped by ``Table.read``.
HIDDEN_PARTITION = "_partition"
# Compact a partition's last SMALL_APPENDS appends when each is smaller than SMALL_BYTES.
SMALL_APPENDS, SMALL_BYTES = 8, 32 << 20

# Spark's partition name for null and empty values.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Delivery(NamedTuple):
    """Idempotency key for a write. A feed uses a fixed name and an increasing sequence number."""

    name: str
    sequence: int = 0


class _Commit(NamedTuple):
    number: int
    partition_by: str | None
    deliveries: dict[str, int]
    folders: list[str]
    schema: dict | None = None

    def includes(self, delivery: Delivery | None) -> bool:
        return (
            delivery is not None
            and self.deliveries.get(delivery.name, -1) >= delivery.sequence
        )


@dataclass(frozen=True)
class Table:
    """A Parquet table backed by a commit log. ``partition_by`` takes effect on full writes.

    A write whose ``delivery`` is already committed is a no-op. Full overwrites return the table's
    contents; incremental writes don't, to avoid listing all of its files on every call.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return files.exists(self.spark, self._commit_path(1))

    def includes(self, delivery: Delivery) -> bool:
        """Return whether the delivery has already been committed."""
        return self._latest().includes(delivery)

    def last_of(self, feed_name: str) -> int | None:
        """Return the feed's last committed sequence number, if any."""
        return self._latest().deliveries.get(feed_name)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        snapshot = self._latest()
        if not snapshot.number:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        return self._scan(snapshot, snapshot.folders).drop(HIDDEN_PARTITION)

    def partitions_of(self, changes_df: DataFrame) -> DataFrame:
        """Read the partitions affected by ``changes_df`` without listing files in the others."""
        snapshot = self._latest()
        return (
            self._scan(snapshot, _find_affected_folders(snapshot, changes_df))
            if snapshot.number
            else changes_df.limit(0)
        )

    def replace(self, rows: DataFrame, delivery: Delivery | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and reset its delivery history."""
        return self.rewrite(rows, delivery, remember=False)

    def rewrite(
        self, rows: DataFrame, delivery: Delivery | None = None, remember: bool = True
    ) -> DataFrame:
        """Overwrite the table with ``rows``, keeping its delivery history if ``remember`` is set."""
        if not (snapshot := self._latest()).includes(delivery):
            empty_snapshot = _Commit(
                snapshot.number,
                self.partition_by,
                snapshot.deliveries if remember else {},
                [],
            )
            self._commit(empty_snapshot, [], rows, delivery)
        return self.read()

    def append(self, rows: DataFrame, delivery: Delivery | None = None) -> None:
        """Append ``rows`` by column name. Only consecutive small appends are ever compacted."""
        if not (snapshot := self._latest()).includes(delivery):
            snapshot = self._commit(snapshot, [], rows, delivery)
            if small_folders := self._small_appends(snapshot):
                self._commit(
                    snapshot,
                    small_folders,
                    self._scan(snapshot, small_folders).hint("rebalance"),
                )

    def replace_partitions(
        self,
        partitions_df: DataFrame,
        rows: DataFrame,
        delivery: Delivery | None = None,
    ) -> None:
        """Overwrite the partitions present in ``partitions_df`` with ``rows``, even if empty."""
        if not (snapshot := self._latest()).includes(delivery):
            self._commit(
                snapshot,
                _find_affected_folders(snapshot, partitions_df),
                rows,
                delivery,
            )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        delivery: Delivery | None = None,
    ) -> None:
        """Upsert by rewriting the affected partitions as ``merge_fn(existing_df, changes_df)``.

        Other partitions are neither read nor written. Rows must not move between partitions, so
        partition by part of the key. ``changes_df`` is evaluated twice; checkpoint it if it is
        expensive to compute.
        """
        if not (snapshot := self._latest()).includes(delivery):
            affected_folders = _find_affected_folders(snapshot, changes_df)
            existing_df = (
                self._scan(snapshot, affected_folders)
                if snapshot.number
                else changes_df.limit(0)
            )
            self._commit(
                snapshot, affected_folders, merge_fn(existing_df, changes_df), delivery
            )

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/_commits/{number:06d}.json"

    def _data(self, folder: str = "") -> str:
        """Return a data path. The underscore hides it from readers that would mix versions."""
        return f"{self.path}/_data/{folder}"

    def _latest(self) -> _Commit:
        """Find the latest commit by exponential search, relying on contiguous commit numbers."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._commit_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if not latest_number:
            return _Commit(0, self.partition_by, {}, [])
        payload = json.loads(
            files.read_bytes(self.spark, self._commit_path(latest_number))
        )
        return _Commit(*map(payload.get, _Commit._fields))

    def _scan(self, snapshot: _Commit, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(snapshot.schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data())
        paths = [files.escape_glob(self._data(folder)) for folder in folders]
        return reader.parquet(*paths).selectExpr(*map(quoted, schema.names))

    def _small_appends(self, snapshot: _Commit) -> list[str]:
        """Return the trailing small folders to compact in partitions the last write appended to."""
        folders_by_partition = defaultdict(list)
        small_folders = []
        for folder in snapshot.folders:
            folders_by_partition[_partition(folder)].append(folder)
        for recent_folders in (
            folders[-SMALL_APPENDS:] for folders in folders_by_partition.values()
        ):
            if len(recent_folders) == SMALL_APPENDS and recent_folders[-1].startswith(
                _folder_prefix(snapshot.number)
            ):
                if all(
                    files.size(self.spark, self._data(folder)) < SMALL_BYTES
                    for folder in recent_folders
                ):
                    small_folders += recent_folders
        return small_folders

    def _commit(
        self,
        snapshot: _Commit,
        replaced_folders: list[str],
        rows: DataFrame,
        delivery: Delivery | None = None,
    ) -> _Commit:
        """Write ``rows`` to a new folder and commit it in place of ``replaced_folders``."""
        rows = _align_schema(snapshot, rows)
        removed_folders = set(replaced_folders)
        new_folders = [
            folder := _folder_prefix(snapshot.number + 1) + uuid.uuid4().hex[:8]
        ]
        if snapshot.partition_by:
            # Rebalance to split large partitions across tasks and coalesce small ones into few files.
            rebalanced_df = rows.hint("rebalance", snapshot.partition_by)
            rebalanced_df.write.parquet(
                self._data(folder), partitionBy=snapshot.partition_by
            )
            names = files.list_names(self.spark, self._data(folder))
            new_folders = [f"{folder}/{name}" for name in names if "=" in name]
        else:
            rows.write.parquet(self._data(folder))
        commit = snapshot._replace(
            number=snapshot.number + 1,
            deliveries=snapshot.deliveries | dict([delivery] if delivery else []),
            folders=[
                existing
                for existing in snapshot.folders
                if existing not in removed_folders
            ]
            + new_folders,
            schema=rows.schema.jsonValue(),
        )
        payload = json.dumps(commit._asdict()).encode()
        files.create(self.spark, self._commit_path(commit.number), payload)
        return commit


def _align_schema(snapshot: _Commit, rows: DataFrame) -> DataFrame:
    """Align ``rows`` to the stored column order and types. New columns are null in older files."""
    if WRITE_COLUMN in map(str.lower, rows.columns):
        raise ValueError(f"the column name {WRITE_COLUMN} is reserved")
    if not snapshot.schema:
        return rows
    schema = StructType.fromJson(snapshot.schema)
    if missing_columns := set(schema.names) - set(rows.columns):
        raise ValueError(
            f"columns of the stored table are missing: {sorted(missing_columns)}"
        )
    new_fields = [field for field in rows.schema if field.name not in schema.names]
    return rows.to(StructType([*schema, *new_fields]).toNullable())


def _folder_prefix(number: int) -> str:
    return f"{WRITE_COLUMN}={number:06d}-"


def _partition(folder: str) -> str:
    """Return a folder's partition value, or an empty string if the table is unpartitioned."""
    return unquote(folder.partition("/")[2].partition("=")[2])


def _find_affected_folders(snapshot: _Commit, changes_df: DataFrame) -> list[str]:
    if not (snapshot.partition_by and snapshot.folders):
        return snapshot.folders
    partition_rows = (
        changes_df.select(col(snapshot.partition_by).cast("string"))
        .distinct()
        .collect()
    )
    affected_partitions = {row[0] or _HIVE_DEFAULT_PARTITION for row in partition_rows}
    return [
        folder
        for folder in snapshot.folders
        if _partition(folder) in affected_partitions
    ]
