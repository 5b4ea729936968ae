"""Directory and marker file utilities for any Hadoop-compatible file system."""

import bisect
import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output path exists, so that jobs can fail fast."""
    if exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def count_numbered_files(spark: SparkSession, directory: str) -> int:
    """Count files named 1, 2, 3, ... using exponential search to avoid a directory listing."""

    def is_missing(number: int) -> bool:
        return not exists(spark, posixpath.join(directory, str(number)))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect.bisect_left(
        range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)


def rename_path(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Rename a file or directory. The target path must not exist."""
    require_absent(spark, target_path)
    make_folder(spark, posixpath.dirname(target_path) or ".")
    fs, hadoop_path = _resolve_hadoop_path(spark, source_path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target_path)[1]):
        raise OSError(f"could not rename {source_path} to {target_path}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete only that directory on exit."""
    temp_dir = posixpath.join(parent, f"temporary-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_marker(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON marker file."""
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    rename_path(spark, temp_path, path)


def read_marker(spark: SparkSession, path: str) -> Any:
    """Read a JSON marker file written by ``write_marker``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
