"""Small file-system queries through Hadoop's FileSystem, valid for any cluster storage."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when the path exists and is a folder."""
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists."""
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run under a name of its own."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)
