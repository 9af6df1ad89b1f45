"""Folders of the shared workspace, whatever file system it lies on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    files, folder = _open(spark, path)
    return [x.getPath().getName() for x in files.listStatus(folder)] if files.exists(folder) else []


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run created (never a caller's path)."""
    files, folder = _open(spark, path)
    files.delete(folder, True)
