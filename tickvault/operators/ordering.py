"""Global numbering and top-k helpers.

``global_position`` numbers every row of a DataFrame in a total order without
moving the data into one partition: rows are range-partitioned on the order
keys, numbered inside each partition, and shifted by the row counts of the
preceding partitions (one small row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_position(df: DataFrame, order: list[Column], name: str = "position", dtype: str = "int") -> DataFrame:
    """Add a 1-based ``name`` column following ``order``, which must be a total order.

    ``dtype`` is the type of the position: ``int`` for page and report
    positions, ``bigint`` where positions number stored keys.

    Range boundaries come from a sample, so planning the same range partitioning
    twice can deal the rows differently. The dealt rows are therefore written once,
    with their partition and their number in it, and the partition sizes are counted
    from what was written. Inside a sorted partition ``monotonically_increasing_id``
    counts rows in order (its low 33 bits are the row index).
    """
    from tickvault.session import materialize

    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + 1), "numbered")
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running count before it is that partition's offset.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast(dtype))
        .drop("_part", "_local", "_offset")
    )


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k. A distributed top-k; only k rows meet."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def pick_first(value: Column, keys: list[Column], where: Column | None = None) -> Column:
    """Aggregate: ``value`` of the row with the smallest ``keys``, compared left to right.

    For a descending key pass its negation. Rows where ``where`` is not true are
    skipped; with no rows left the result is NULL. Partial results are made before
    the shuffle, so a large group is reduced first; the ordering struct makes Spark
    sort the rows of each partition by group.
    """
    key = F.struct(*keys)
    if where is not None:
        key = F.when(where, key)
    return F.min_by(value, key)
