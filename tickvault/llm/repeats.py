"""Remove passages that also start earlier, by grouping text positions by hashes.

Two positions hold the same window when their next ``length`` bytes are equal.
Positions are grouped in three steps, and one leaves as soon as it is alone in its group:

1. The first key is the gram of ``GRAM`` bytes with the lowest hash within the
   window. Equal windows choose the same gram, and neighbouring windows mostly share
   it, so a run of windows costs one row instead of one row for each byte.
2. The second key is the run's whole text. A run found in an earlier document is
   repeated in full.
3. Only runs that share a gram but differ in text are compared window by window, by a hash of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.common import Scratch, release_shuffles

GRAM = 48
MIX = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1 << 20  # bytes looked at together; places within a block fit 20 bits
PLACE = np.uint64(BLOCK - 1)

digest = xxhash.xxh3_64_intdigest


def gram_hashes(octets: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes at each place, made from hashes of half as many bytes."""
    values, width = octets.astype(np.uint64) + np.uint64(1), 1
    while width < gram:
        step = min(width, gram - width)
        left = values[:-step]
        values = (left ^ (left >> np.uint64(29))) * (MIX + np.uint64(2 * width)) + values[step:]
        width += step
    return (values ^ (values >> np.uint64(32))) * MIX


def runs(text: bytes, length: int, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows that choose the same gram: first window, number of windows, gram hash."""
    gram = min(gram, max(1, length // 2))
    span = length - gram + 1
    found = []
    for base in range(0, len(text) - length + 1, BLOCK - length):
        block = np.frombuffer(text, np.uint8, min(BLOCK, len(text) - base), base)
        hashes = gram_hashes(block, gram)
        low, width = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64), 1
        while width < span:
            step = min(width, span - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        chosen = (low & PLACE).astype(np.int64)[: BLOCK - length]
        first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
        found.append((first + base, np.diff(np.r_[first, len(chosen)]), hashes[chosen[first]].astype(np.int64)))
    if not found:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip(*found)))


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of half-open spans as maximal runs."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    opens = np.r_[True, starts[1:] > reach[:-1]] if len(starts) else np.zeros(0, bool)
    return starts[opens], reach[np.r_[np.flatnonzero(opens)[1:] - 1, len(starts) - 1]] if len(starts) else reach


def _per_document(docs: DataFrame, work: Callable, schema: str, marks: DataFrame | None = None) -> DataFrame:
    """Run ``work(doc_id, bytes, marks of the document)`` and gather the column lists it returns."""
    names, given = [part.split()[0] for part in schema.split(", ")], marks is not None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held, rows = [], 0
            for row in batch.itertuples(index=False):
                held.append(work(row.doc_id, (row.text or "").encode("utf-8", "surrogatepass"), row.marks if given else None))
                rows += len(held[-1][1])
                if rows > 200_000:
                    yield pd.DataFrame({n: np.concatenate(c) for n, c in zip(names, zip(*held))})
                    held, rows = [], 0
            if rows:
                yield pd.DataFrame({n: np.concatenate(c) for n, c in zip(names, zip(*held))})

    rows = docs.select("doc_id", "text").where("doc_id is not null")
    if given:
        # The lists of marks are the smaller side and are hashed; the texts are not sorted.
        rows = rows.join(marks.groupBy("doc_id").agg(F.collect_set("start").alias("marks")).hint("shuffle_hash"), "doc_id")
    return rows.mapInPandas(run, schema)


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, start, stop): byte spans covered by windows of ``length`` bytes that also start earlier.

    Earlier is a smaller doc_id, or the same document and a smaller start. Spans
    may overlap. Windows never cross documents. Each step is written, so that its
    shuffle files can go and a lost executor costs no more than one step.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "repeats")

    def step(df: DataFrame, name: str) -> DataFrame:
        saved = scratch.save(df, name)
        release_shuffles(spark)
        return saved

    def list_grams(doc_id, text, _):
        first, _, gram = runs(text, length)
        return np.full(len(first), doc_id), first, gram

    grams = _per_document(docs, list_grams, "doc_id bigint, start bigint, gram bigint")
    shared = step(grams.groupBy("gram").count().where("count > 1").select("gram"), "grams")
    marked = step(grams.join(shared, "gram").select("doc_id", "start"), "marked")
    scratch.drop("grams")

    def list_runs(doc_id, text, marks):
        first, count, gram = runs(text, length)
        here = np.isin(first, np.asarray(marks))
        first, count, gram = first[here], count[here], gram[here]
        key = np.array([digest(text[a:a + n + length - 1]) for a, n in zip(first.tolist(), count.tolist())], np.uint64).astype(np.int64)
        # A run that the document itself has had before is repeated already.
        again = np.ones(len(key), bool)
        again[np.unique(key, return_index=True)[1]] = False
        return np.full(len(first), doc_id), first, count, gram, key, again

    found = step(_per_document(docs, list_runs, "doc_id bigint, start bigint, windows bigint, gram bigint, key bigint, again boolean", marked), "runs")
    scratch.drop("marked")
    once = found.where("not again")
    # Runs that several documents hold, with the first of them; all others are their own first.
    held = step(once.groupBy("key").agg(F.min("doc_id").alias("owner"), F.count(F.lit(1)).alias("n")).where("n > 1").select("key", "owner"), "held")
    judged = step(once.join(held, "key", "left").select("doc_id", "start", "windows", "gram", (F.col("owner") < F.col("doc_id")).alias("later")), "judged")
    whole = judged.where("later").union(found.where("again").select("doc_id", "start", "windows", "gram", "again"))
    whole = step(whole.select("doc_id", "start", (F.col("start") + F.col("windows") + length - 1).alias("stop")), "whole")
    scratch.drop("runs")
    scratch.drop("held")

    firsts = judged.where("later is null or not later")
    mixed = firsts.groupBy("gram").count().where("count > 1").select("gram")
    open_runs = step(firsts.join(mixed, "gram").select("doc_id", "start"), "open")
    scratch.drop("judged")

    def list_windows(doc_id, text, marks):
        first, count, _ = runs(text, length)
        here = np.isin(first, np.asarray(marks))
        starts = np.concatenate([np.arange(a, a + n) for a, n in zip(first[here], count[here])] or [np.zeros(0, int)]).astype(np.int64)
        key = np.array([digest(text[a:a + length]) for a in starts.tolist()], np.uint64).astype(np.int64)
        again = np.ones(len(key), bool)
        again[np.unique(key, return_index=True)[1]] = False
        return np.full(len(starts), doc_id), starts, key, again

    windows = step(_per_document(docs, list_windows, "doc_id bigint, start bigint, key bigint, again boolean", open_runs), "windows")
    owners = step(windows.groupBy("key").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last").select("key", "owner"), "owners")
    later = windows.join(owners, "key").where("owner < doc_id").select("doc_id", "start").union(windows.where("again").select("doc_id", "start"))
    return step(whole.union(later.select("doc_id", "start", (F.col("start") + length).alias("stop"))), "spans")


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and the remaining bytes as ``kept``.

    Removes every byte covered by ``length`` bytes that also start earlier in the
    input. The text counts as UTF-8 bytes and a null text as empty; what remains may
    split a character. Texts shorter than ``length`` stay whole, as do rows without
    doc_id. doc_id should be unique: equal repeated rows get equal results and are
    not compared with each other. An empty table gives an empty result.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))
    spans = spans.select("doc_id", F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, stops in batch.itertuples(index=False):
                octets = (text or "").encode("utf-8", "surrogatepass")
                if starts is None:
                    rows.append((doc_id, len(octets), 0, 0, octets))
                    continue
                begin, end = merged(np.asarray(starts), np.minimum(np.asarray(stops), len(octets)))
                kept = b"".join(octets[a:b] for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(octets)]))
                rows.append((doc_id, len(octets), len(octets) - len(kept), len(begin), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.select("doc_id", "text").join(spans.hint("shuffle_hash"), "doc_id", "left")
    return joined.mapInPandas(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
