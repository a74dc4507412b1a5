"""Hadoop FileSystem helpers for operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.isDirectory(hadoop_path)


def make_directory(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = locate(spark, folder)
    fs.mkdirs(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the `_SUCCESS` marker of a fully committed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, or return an empty string if it does not exist."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
