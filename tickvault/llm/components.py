"""Connected components of a large graph, as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.common import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``edges`` (a, b bigint) -> one row per linked node: (node, component), the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. The number of
    steps grows with the logarithm of the longest chain. Each step is written, so
    a lost executor costs one step, and a node with very many neighbours meets
    only a one-row side in a join, which adaptive execution can split.
    """
    current = scratch.save(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges-0"
    )
    before, step = None, 0
    while True:
        both = current.union(current.select("v", "u"))
        nearest = scratch.save(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), f"nearest-{step}")
        larger = both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = F.min("v").alias("m")
        smaller = larger.join(larger.groupBy("u").agg(lowest), "u")
        moved = smaller.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        step += 1
        new = scratch.save(moved.union(smaller.select("u", F.col("m").alias("v"))).distinct(), f"edges-{step}")
        state = new.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        scratch.drop(f"edges-{step - 1}")
        scratch.drop(f"nearest-{step - 1}")
        current = new
        if state == before:
            break
        before = state
    star = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return star.union(star.select("component", "component").distinct())
