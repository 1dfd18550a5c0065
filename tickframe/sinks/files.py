"""Folders on the file system that a path names, local or shared."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as it knows it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def folder_exists(spark: SparkSession, path: str) -> bool:
    files, found = file_system(spark, path)
    return files.exists(found)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below ``path``; none if it does not exist."""
    files, found = file_system(spark, path)
    return sorted(child.getPath().getName() for child in files.listStatus(found)) if files.exists(found) else []
