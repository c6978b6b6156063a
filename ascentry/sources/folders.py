"""File utilities for any Hadoop-compatible file system that Spark is configured to access."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``(FileSystem, Path)`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names in a folder; none if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def find_last_name(spark: SparkSession, folder: str, suffix: str) -> str | None:
    """Return the last name in sort order with ``suffix``, without fetching others from the JVM."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    file_system, pattern = resolve_hadoop_path(spark, f"{escaped_folder}/*{suffix}")
    sorted_matches = file_system.globStatus(pattern)
    return sorted_matches[-1].getPath().getName() if sorted_matches else None


def create_folder(spark: SparkSession, path: str) -> str:
    """Make a folder that does not exist yet, and return the URI by which Arrow knows it."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")
    file_system.mkdirs(hadoop_path)
    return (
        file_system.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a text file on the driver. Intended for files of a few kilobytes."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a text file atomically. Raises if the path already exists."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. Raises if the target already exists."""
    file_system, destination = resolve_hadoop_path(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(f"{target} already exists")
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(resolve_hadoop_path(spark, source)[1], destination):
        raise OSError(f"could not move {source} to {target}")
