"""Shared helpers: whole-text columns, intermediate tables and dense numbering."""

from __future__ import annotations

import gc
import os
import uuid
from itertools import count as itertools_count
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.session import scratch_path

# Runs of characters other than the space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base, "documents.parquet"))


class Scratch:
    """Intermediate tables of one operator call, under the shared checkpoint folder.

    ``save`` computes a plan once and reads it back, so that later steps see the
    same rows and survive lost executors. ``drop`` deletes a table that this
    object wrote, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
        self.written: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self.written.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        path = f"{self.folder}/{name}"
        if path in self.written:
            self.written.remove(path)
            target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def dense_number(df: DataFrame, group: str, key: Column, name: str, per_part: int = 50_000) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, with no group in one task.

    ``key`` must differ between the rows of a group. Rows are dealt to parts by
    its hash, numbered within each part, and shifted by the sizes of the group's
    earlier parts. ``df`` must be stored or otherwise stable, since it is read twice.
    """
    total = df.count()
    parts = max(1, -(-total // per_part))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(key, F.lit(7)), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_rows"))
        .select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    )
    local = F.row_number().over(Window.partitionBy(group, "_part").orderBy(key))
    return (
        dealt.withColumn("_local", local).join(offsets, [group, "_part"])
        .withColumn(name, F.col("_before") + F.col("_local") - 1)
        .drop("_part", "_local", "_before")
    )


def free_names(df: DataFrame, count: int) -> list[str]:
    """Names for ``count`` helper columns that no column of ``df`` has, whatever its case."""
    taken = {c.lower() for c in df.columns}
    return list(islice((name for i in itertools_count() if (name := f"_helper{i}") not in taken), count))


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so when the driver's garbage collection finds that no plan refers to
    them, which may be long after a large step; this asks for a collection now.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
