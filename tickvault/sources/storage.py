"""Existence checks and listings for table folders on any Hadoop file system.

Warehouse folders, job outputs and stream state may live on a local disk, HDFS
or an object store. These helpers ask the file system that Spark itself uses
for the path (from the session's Hadoop configuration), so the same code runs
on a laptop and on a cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside folder ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def has_rows(spark: SparkSession, path: str) -> bool:
    """A written folder holds data (a job that added nothing leaves only its success marker)."""
    return any(not n.startswith(("_", ".")) for n in list_names(spark, path))
