"""Path and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def join_uri(base_uri: str, *names: str) -> str:
    """Append path segments to a base URI."""
    return "/".join([str(base_uri).rstrip("/"), *names])


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    return file_system.exists(path)


def names(spark: SparkSession, uri: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    statuses = file_system.listStatus(path) if file_system.exists(path) else []
    return [status.getPath().getName() for status in statuses]


def make_folder(spark: SparkSession, uri: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    file_system.mkdirs(path)


def write_text(spark: SparkSession, uri: str, text: str) -> None:
    """Create a small text file atomically."""
    temp_uri = join_uri(uri.rpartition("/")[0], f"_{uuid.uuid4().hex}")
    file_system, path = _resolve_hadoop_path(spark, temp_uri)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())
    rename(spark, temp_uri, uri)


def rename(spark: SparkSession, uri: str, new_uri: str) -> None:
    """Move a file or directory to an unused path, creating parent directories as needed."""
    (file_system, path), (_, new_path) = _resolve_hadoop_path(
        spark, uri
    ), _resolve_hadoop_path(spark, new_uri)
    file_system.mkdirs(new_path.getParent())
    if not file_system.rename(path, new_path):
        raise OSError(f"could not rename {uri} to {new_uri}")


def remove(spark: SparkSession, uri: str) -> None:
    """Recursively delete a directory. Use only on directories the caller has just created."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    file_system.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, uri: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a URI; PySpark has no public API for it."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
