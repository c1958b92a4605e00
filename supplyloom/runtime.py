"""Spark runtime utilities: session setup, shared scratch storage and concurrent actions."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from supplyloom.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

# Tuning only: these settings do not affect results.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition on one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Skip whole-stage codegen for methods too large to JIT-compile, e.g. when parsing a wide CSV.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Treat single-file buckets as sorted, so joins don't sort them again.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # List a table's monthly partitions on the driver instead of launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reduce planning overhead in jobs that run many similar queries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 12

_applications_with_library: set[str] = set()
_ship_library_lock = Lock()


def session_builder(app_name: str = "supplyloom") -> SparkSession.Builder:
    """Return a session builder with the recommended settings; the caller sets master and sizing."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def get_scratch_dir(spark: SparkSession) -> str:
    """The scratch folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="supplyloom-")
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    zip_buffer = io.BytesIO()
    with _ship_library_lock:
        if sc.applicationId in _applications_with_library or not package_dir.is_dir():
            return
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = files.qualify_path(
            spark, f"{new_scratch_path(spark, package_dir.name)}.zip"
        )
        files.create(spark, path, zip_buffer.getvalue())
        sc.addPyFile(path)
        _applications_with_library.add(sc.applicationId)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared scratch directory, so the data survives executor loss."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_count(
    rows: DataFrame,
    condition: Column | None = None,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count them, or those matching ``condition``, in the same pass."""
    observation = Observation()
    match_count = count_if(lit(True) if condition is None else condition).alias(
        "matching"
    )
    materialized = store(rows.observe(observation, match_count))
    return materialized, observation.get["matching"]


def measured(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared scratch directory.

    Unlike a checkpoint, the table has size statistics when later joins are planned. If it is under
    the session's broadcast threshold, Spark broadcasts it without first shuffling the other side.
    The table is deleted when the application exits.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path, partitionBy=partition_by)
    fs, hadoop_path = files.resolve_path(rows.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small ones don't leave the cluster idle."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
