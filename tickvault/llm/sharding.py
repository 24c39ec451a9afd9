"""Deal documents into shards of near equal size by vector bin packing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.common import WORD, Scratch, dense_number

MEASURES = ["size", "tokens", "rows"]
# How much each measure counts when a group looks for a shard: the size decides, the others follow.
PULL = np.array([8.0, 1.0, 1.0])


def place(items: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Shard of each item: largest first, where the dot product with the shard's residual capacity is highest.

    ``items`` has one row per item and ``room`` one per shard, both in shares of
    a whole shard. ``room`` is reduced in place; a shard over its share has negative room.
    """
    shard = np.zeros(len(items), np.int32)
    for i in np.argsort(-items[:, 0], kind="stable"):
        shard[i] = best = int(np.argmax(room @ (items[i] * PULL)))
        room[best] -= items[i]
    return shard


def shard_documents(docs: DataFrame, shards: int = 40, overhead: int = 16, part_items: int = 8192) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, tokens, text_crc32, shard and slot.

    Size is the text's UTF-8 bytes plus ``overhead``; tokens are words. Documents
    of equal text stay in one shard, unless their group holds more than a whole
    shard: such a group is split into slices of an eighth of one. The items that hold over
    1/256 of a shard (at most 512 per shard) are placed first; the rest is dealt to
    tasks of about ``part_items``, each of which fills its part of the room left.
    Slots number a shard's rows from 0 without gaps. A null text counts as an
    empty one, repeated rows are documents of their own, and an empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "shards")
    text = F.coalesce("text", F.lit(""))
    measured = scratch.save(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", (F.octet_length(text) + F.lit(overhead)).cast("bigint").alias("size"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("tokens"), F.lit(1).cast("bigint").alias("rows"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
    ), "measured")
    sums = [F.sum(m).alias(m) for m in MEASURES]
    total = measured.agg(*[F.greatest(F.coalesce(F.sum(m), F.lit(0)), F.lit(1)).alias(m) for m in MEASURES]).first()
    whole = np.array([total[m] for m in MEASURES], float) / shards

    # Groups over a whole shard in any measure: at most 3 per shard.
    share = F.greatest(*[F.col(m) / F.lit(float(w)) for m, w in zip(MEASURES, whole)])
    large = measured.groupBy("text_key").agg(*sums).where(share > 1).select("text_key", F.ceil(share * 8).alias("slices"))
    sliced = measured.join(F.broadcast(large), "text_key", "left").withColumn(
        "slice", F.coalesce(F.pmod(F.xxhash64("row"), F.col("slices")), F.lit(0))
    ).drop("slices")
    sliced = scratch.save(sliced, "sliced")
    items = scratch.save(sliced.groupBy("text_key", "slice").agg(*sums).withColumn("heavy", share > 1 / 256), "items")

    heavy = items.where("heavy").orderBy("text_key", "slice").toPandas()
    room = np.ones((shards, len(MEASURES)))
    light = items.where("not heavy")
    count, *sizes = light.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(m), F.lit(0)) for m in MEASURES]).first()
    heavy["shard"] = place(heavy[MEASURES].to_numpy(float) / whole, room)
    parts = max(1, -(-count // part_items))
    left = np.array(sizes, float) / whole

    def fill(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["text_key", "slice"])
        own = part[MEASURES].to_numpy(float) / whole
        # This part's share of the room, measure by measure.
        part["shard"] = place(own, room * (own.sum(0) / np.maximum(left, 1e-12)))
        return part[["text_key", "slice", "shard"]]

    placed = light.groupBy(F.pmod(F.xxhash64("text_key", "slice", F.lit(3)), F.lit(parts)).alias("part")).applyInPandas(
        fill, "text_key bigint, slice bigint, shard int"
    )
    first = spark.createDataFrame(
        [(int(k), int(s), int(x)) for k, s, x in heavy[["text_key", "slice", "shard"]].itertuples(index=False)],
        "text_key bigint, slice bigint, shard int",
    )
    shard_of = scratch.save(placed.union(first), "placed")
    dealt = scratch.save(sliced.join(shard_of, ["text_key", "slice"]), "dealt")
    return dense_number(dealt, "shard", F.col("row"), "slot").select("doc_id", "size", "tokens", "text_crc32", "shard", "slot")
