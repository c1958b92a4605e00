"""Exactly-once streaming upserts into a stored table.

The feeds have unbounded lateness, so no watermark could ever evict a key. Running totals are
therefore kept in the target table rather than in executor state: each micro-batch is aggregated
and merged into only the affected partitions. The table records the batch id in the same commit,
so a batch that is replayed after a failure is detected and skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from supplyloom.functions.ids import id_block
from supplyloom.operators.joins import stack
from supplyloom.runtime import checkpoint
from supplyloom.sources.tables import Delivery, Table


@dataclass(frozen=True)
class Pace:
    """Files per micro-batch and trigger interval; with no interval, process available data and stop."""

    files_per_batch: int = 1000
    every_seconds: int | None = None


def upsert_stream(
    table: Table,
    stream_df: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    aggregate: Callable[[DataFrame], DataFrame],
    pace: Pace = Pace(),
    once_per: str | None = None,
) -> DataFrame:
    """Upsert the stream into ``table`` and return the table's contents when the stream stops.

    ``prepare`` turns a micro-batch into updates that include the table's partition column.
    ``aggregate`` reduces the union of existing rows and updates to one table row per key. If
    ``once_per`` is set, rows are deduplicated using that id column. The checkpoint is stored inside
    the table's directory, so the two always move together.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery = Delivery("stream", batch_id)
        if table.includes(delivery):
            return
        if once_per:
            seen_keys = Table(table.spark, f"{table.path}/_seen", partition_by="block")
            batch_df = _deduplicate_across_batches(
                batch_df, once_per, seen_keys, delivery
            )
        table.merge(
            prepare(batch_df),
            lambda existing, updates: aggregate(stack([existing, updates])),
            delivery,
        )

    run_batches(stream_df, merge_batch, table, pace)
    if not table.exists():
        return table.replace(aggregate(prepare(empty_batch(stream_df))))
    return table.read()


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: Table,
    pace: Pace,
) -> None:
    """Call ``process_batch`` with each micro-batch and its id, checkpointing inside ``table``."""
    writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", get_checkpoint_path(table))
    if pace.every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{pace.every_seconds} seconds")
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_steps(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Delivery], None],
    final_table: Table,
    pace: Pace,
) -> None:
    """Like ``run_batches``, where ``write_batch`` commits each batch to several tables in sequence.

    A batch is complete once it is committed to ``final_table``. Until then a restart replays it, and
    tables that already have it skip it. If no batch arrives, all tables are created from an empty one.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not final_table.includes(delivery := Delivery("stream", batch_id + 1)):
            write_batch(batch_df, delivery)

    run_batches(stream_df, process_batch, final_table, pace)
    process_batch(empty_batch(stream_df), -1)


def run_stateful(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Delivery], None],
    final_table: Table,
    pace: Pace,
) -> None:
    """Like ``run_steps``, for a stream using Spark's state store and an append-only ``write_batch``.

    A replayed batch is computed even if all tables have it, because that is what commits its state.
    """
    empty_df = empty_batch(stream_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The union rebinds the rows to the job's session, because the stream's session disables AQE.
        materialized_df = empty_df.union(checkpoint(batch_df))
        if not materialized_df.isEmpty():
            write_batch(materialized_df, Delivery("stream", batch_id + 1))

    run_batches(stream_df, process_batch, final_table, pace)
    if not final_table.exists():
        write_batch(empty_df, Delivery("stream"))


def get_checkpoint_path(table: Table) -> str:
    """Return the checkpoint location of the stream that writes to ``table``."""
    return f"{table.path}/_stream"


def empty_batch(stream_df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the stream's schema."""
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet()


def _deduplicate_across_batches(
    batch_df: DataFrame, key_col: str, seen_keys: Table, delivery: Delivery
) -> DataFrame:
    """Return the distinct rows whose key is in no earlier batch, and add their keys to ``seen_keys``.

    A streaming ``dropDuplicates`` would send all duplicates of a row to one task. Here they are
    combined before the shuffle. Keys are stored with their batch id, so a replay returns the same rows.
    """
    tagged_df = batch_df.withColumns(
        {"block": id_block(key_col), "batch": lit(delivery.sequence)}
    )
    prior_keys_df = seen_keys.partitions_of(tagged_df).filter(
        col("batch") < delivery.sequence
    )
    new_rows_df = checkpoint(
        tagged_df.distinct().join(prior_keys_df.select(key_col), key_col, "left_anti")
    )
    seen_keys.append(new_rows_df.select(key_col, "batch", "block"), delivery)
    return new_rows_df.drop("batch", "block")
