"""Mix sources of documents to target weights by capped water-filling."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.common import WORD, Scratch, free_names


def water_fill(sizes: np.ndarray, weights: np.ndarray, budget: float, max_epochs: float) -> np.ndarray:
    """Share ``budget`` by weight; clamp what exceeds ``max_epochs`` times a source's size and share the excess again."""
    most = sizes * max_epochs
    target = np.zeros(len(sizes))
    free = weights > 0
    left = min(budget, most[free].sum())
    while free.any() and left > 0:
        share = left * weights / weights[free].sum()
        over = free & (share >= most)
        if not over.any():
            target[free] = share[free]
            break
        target[over] = most[over]
        left -= most[over].sum()
        free &= ~over
    return target


def repeats(sizes: np.ndarray, ticket: np.ndarray, epochs: float) -> np.ndarray:
    """How often each document is taken so that the words taken come to ``epochs`` times all words.

    Every document is taken ``floor(epochs)`` times. For the fraction, documents
    are passed from longest to shortest with a running account of the words still
    owed, and one is taken once more when enough are owed, by its random ``ticket``
    (0 to 1). The account never exceeds the current document, so it ends within the
    length of the shortest.
    """
    whole = int(np.floor(epochs))
    taken = np.full(len(sizes), whole, np.int32)
    part, owed = epochs - whole, 0.0
    if part > 0:
        for i in np.lexsort((ticket, -sizes)):
            owed += part * sizes[i]
            if owed > sizes[i] * (0.25 + ticket[i] / 2):
                owed -= sizes[i]
                taken[i] += 1
    return taken


def mix_sources(
    docs: DataFrame, weights: Sequence[float], budget_ratio: float = 1.5, max_epochs: float = 2.0, seed: int = 42,
    slice_rows: int = 4096,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, source, size (words), source_size, target and copies.

    The sources in code point order, null last, take ``weights`` in turn. The
    budget is ``budget_ratio`` times all words; no source gets more than
    ``max_epochs`` times its own, and no document more copies than that. A large
    source is dealt to slices of about ``slice_rows`` documents, each sampled to the
    source's ratio. The sample depends on doc_id and ``seed`` alone. A null text has no
    words; a table without words takes nothing beyond whole epochs.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    sized = scratch.save(
        docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint").alias("size")), "sized"
    )
    turn = list(map(float, weights))

    def targets(sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values("place")
        share = np.resize(turn, len(sources))
        size = sources["source_size"].to_numpy(float)
        return sources.assign(target=water_fill(size, share, budget_ratio * size.sum(), max_epochs))

    # One row per source.
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    sources = sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    aims = scratch.save(
        sources.groupBy().applyInPandas(targets, "source string, source_size bigint, rows bigint, place int, target double")
        .withColumn("slices", F.ceil(F.col("rows") / slice_rows)).withColumnRenamed("source", "name"), "aims"
    )
    dealt = sized.join(aims, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "size", "source_size", "target",
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("slices")).alias("slice"),
        (F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(1 << 30)) / (1 << 30)).alias("ticket"),
    )

    def sample(part: pd.DataFrame) -> pd.DataFrame:
        size, target = part["source_size"].iloc[0], part["target"].iloc[0]
        copies = repeats(part["size"].to_numpy(float), part["ticket"].to_numpy(), target / size if size else 0.0)
        return part.drop(columns=["slice", "ticket"]).assign(copies=copies)

    return dealt.groupBy("source", "slice").applyInPandas(
        sample, "doc_id bigint, source string, size bigint, source_size bigint, target double, copies int"
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float], budget_ratio: float = 1.5, max_epochs: float = 2.0, seed: int = 42) -> DataFrame:
    """``docs`` with every document repeated as often as the mix takes it, and left out where it takes none.

    Rows that share a doc_id all get the largest number of copies found for it.
    """
    own, copies, copy = free_names(docs, 3)
    mix = mix_sources(docs, weights, budget_ratio, max_epochs, seed).groupBy(F.col("doc_id").alias(own)).agg(F.max("copies").alias(copies))
    joined = docs.join(mix.where(F.col(copies) > 0), F.col("doc_id").eqNullSafe(F.col(own)))
    return joined.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*[docs[c] for c in docs.columns])
