"""File utilities for any file system that Spark can read. None of them deletes anything."""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to PyArrow's, for the file systems that Python tasks can also open.
TASK_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a glob pattern."""
    filesystem, hadoop_path = resolve_path(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, suitable for comparing paths."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children; empty if it does not exist."""
    filesystem, hadoop_path = resolve_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def walk(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the qualified path and size of every file, including hidden files."""
    filesystem, hadoop_path = resolve_path(spark, path)
    for status in filesystem.listStatus(hadoop_path):
        if status.isDirectory():
            yield from walk(spark, status.getPath().toString())
        else:
            yield status.getPath().toString(), status.getLen()


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    """Read a small file in full, or the first ``limit`` bytes of a file of any size."""
    filesystem, hadoop_path = resolve_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )
    finally:
        stream.close()


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically; raise ``FileExistsError`` if it already exists."""
    filesystem, hadoop_path = resolve_path(spark, path)
    _, temp_path = resolve_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within a file system; fail if ``target`` already exists."""
    filesystem, target_path = resolve_path(spark, target)
    if filesystem.exists(target_path):
        raise FileExistsError(target)
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(resolve_path(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


def resolve_path_in_task(path: str) -> tuple[fs.FileSystem, str]:
    """Like ``resolve_path``, but for Python tasks; expects a path in ``qualify_path`` form."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{TASK_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )


def open_in_task(path: str) -> pa.NativeFile:
    """Open a file for random-access reads in a Python task."""
    filesystem, file_path = resolve_path_in_task(path)
    return filesystem.open_input_file(file_path)


def create_empty_folder(spark: SparkSession, path: str) -> None:
    """Create an output folder; fail if it already exists and is not empty."""
    if list_names(spark, path):
        raise FileExistsError(path)
    filesystem, hadoop_path = resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)
