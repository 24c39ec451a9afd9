"""Exact top-k vectors by inner product, pruned by segment means and deviations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def segments(vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Per vector and segment, mean and standard deviation, each times the root of the segment's length."""
    cuts = np.linspace(0, vectors.shape[1], count + 1).astype(int)
    parts = [vectors[:, a:b] for a, b in zip(cuts, cuts[1:]) if b > a]
    root = np.sqrt([p.shape[1] for p in parts])
    return np.stack([p.mean(1) for p in parts], 1) * root, np.stack([p.std(1) for p in parts], 1) * root


def best_of_block(query_ids, queries, ids, vectors, k: int, levels=(1, 4, 16)) -> list[tuple[int, int, int]]:
    """(query id, vector id, score) of each query's ``k`` highest inner products in the block, its own id left out.

    Squared distance is |q|^2 + |x|^2 - 2qx, and a distance is at least that of the
    segment means and deviations; so qx is at most the products of means plus those
    of deviations. From coarse to fine segments, vectors whose bound is below the
    k-th best score known are dropped; the survivors are scored exactly.
    """
    wide = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, queries.shape[1]) >= 2.0**53
    exact = np.int64 if wide else np.float64
    whole_q, whole_x = queries.astype(exact), vectors.astype(exact)
    levels = [n for n in levels if n <= queries.shape[1]]
    known = [(segments(queries.astype(float), n), segments(vectors.astype(float), n)) for n in levels]
    found = []
    for i, own in enumerate(query_ids):
        left = np.flatnonzero(ids != own)
        floor = None
        for (mean_q, dev_q), (mean_x, dev_x) in known:
            if len(left) <= k:
                break
            bound = mean_x[left] @ mean_q[i] + dev_x[left] @ dev_q[i]
            top = left[np.argpartition(-bound, k - 1)[:k]]
            least = (whole_x[top] @ whole_q[i]).min()
            floor = least if floor is None else max(floor, least)
            left = left[bound * (1 + 1e-9 * np.sign(bound)) + 1e-6 >= floor]
        scores = whole_x[left] @ whole_q[i]
        order = np.lexsort((ids[left], -scores))[:k]
        found += [(int(own), int(ids[left[j]]), int(scores[j])) for j in order]
    return found


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, query_rows: int = 1024, vector_rows: int = 16384) -> DataFrame:
    """Each query's ``k`` vectors with the highest inner product: query_id, rank, vec_id, score.

    Both frames hold vec_id and ``vector``, an array of whole numbers. Queries and
    vectors are dealt to blocks, and every pair of blocks is one task of bounded
    size. Equal scores go to the smaller vec_id. Rows without id, without vector or
    with a null component take no part; vectors of another length than the query's
    are not compared with it; repeated query ids count once.
    """
    whole = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    vectors = vectors.where(whole).select("vec_id", "vector", F.size("vector").alias("width"))
    queries = queries.where(whole).select("vec_id", "vector", F.size("vector").alias("width")).dropDuplicates(["vec_id"])
    query_blocks = max(1, -(-queries.count() // query_rows))
    vector_blocks = max(1, -(-vectors.count() // vector_rows))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    asked = dealt(queries, "q", query_blocks, "v", vector_blocks)
    held = dealt(vectors, "v", vector_blocks, "q", query_blocks)

    def search(ask: pd.DataFrame, hold: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(ask) and len(hold):
            found = best_of_block(ask["vec_id"].to_numpy(), np.stack(ask["vector"]), hold["vec_id"].to_numpy(), np.stack(hold["vector"]), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    best = asked.groupBy("width", "q", "v").cogroup(held.groupBy("width", "q", "v")).applyInPandas(
        search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
