"""File system helpers for tables, using the session's Hadoop configuration."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme, so that it resolves the same way on every node."""
    file_system, path = resolve(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def glob_files(spark: SparkSession, pattern: str) -> list[tuple[list[str], float]]:
    """Return the path components and modification time (Unix seconds) of each file matching a glob pattern."""
    file_system, path = resolve(spark, pattern)
    statuses = file_system.globStatus(path) or ()
    return [
        (status.getPath().toString().split("/"), status.getModificationTime() / 1000)
        for status in statuses
    ]


def create_folder(spark: SparkSession, location: str) -> bool:
    """Create the folder if it doesn't exist, and return whether it was created."""
    file_system, path = resolve(spark, location)
    return not file_system.exists(path) and file_system.mkdirs(path)


def create_empty_file(spark: SparkSession, location: str) -> None:
    """Create an empty file, which is an atomic operation on any file system."""
    file_system, path = resolve(spark, location)
    file_system.createNewFile(path)
