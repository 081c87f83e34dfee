"""Helpers for small config and marker files on any Hadoop-compatible file system."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data_files(spark: SparkSession, directory: str) -> DataFrame:
    """List the ``path`` of each non-empty file Spark would load, without reading its contents."""
    files_df = spark.read.format("binaryFile").load(directory).where(col("length") > 0)
    return files_df.select(col("_metadata.file_path").alias("path"))


def get_folder_size_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a new JSON file. An existing file is never overwritten."""
    write_bytes(spark, path, json.dumps(content).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by :func:`write_json`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers can never observe a partial write."""
    write_bytes(spark, path, b"")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file. An existing file is never overwritten."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
