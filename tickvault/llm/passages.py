"""Remove word passages that an earlier document holds, by backward search in compressed indexes.

The corpus is dealt to index shards by content, so that a document is searched only
where its passages can be found:

1. Every window of words chooses the gram with the lowest hash in it. Equal windows
   choose the same gram, and neighbouring windows mostly share it; they form a run.
2. Runs whose gram occurs once in the corpus match nothing. Of the others, equal runs
   count as one, with the text of the smallest document that holds them, and are dealt to shards by their gram.
3. Each shard builds an index of its runs and streams them through it. For every
   window the index gives the smallest document that holds the same words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.common import Scratch, release_shuffles
from tickvault.llm.fm_index import Index

ODD = np.uint64(0x9E3779B97F4A7C15)
ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text; only the space and the characters tab to carriage return separate them."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def runs(words: list[bytes], length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows that choose the same gram: first window, number of windows, hash of the gram, hash of the run."""
    windows = len(words) - length + 1
    if windows < 1:
        return (np.zeros(0, np.int64),) * 4
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    grams = np.zeros(len(words) - gram + 1, np.uint64)
    for i in range(gram):
        grams = (grams ^ (grams >> np.uint64(31))) * ODD + hashes[i:i + len(grams)]
    grams = (grams ^ (grams >> np.uint64(32))) * ODD
    lowest, chosen = grams[:windows].copy(), np.arange(windows)
    for i in range(1, length - gram + 1):
        lower = grams[i:i + windows] < lowest
        lowest = np.where(lower, grams[i:i + windows], lowest)
        chosen = np.where(lower, np.arange(i, i + windows), chosen)
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    count = np.diff(np.r_[first, windows])
    # Sums of word hashes, each times a power of an odd number for its place, give a run's hash from two of them.
    sums = np.r_[np.uint64(0), np.cumsum(hashes * np.multiply.accumulate(np.full(len(words), ODD)))]
    back = np.multiply.accumulate(np.full(len(words), ODD_INVERSE))
    whole = (sums[first + count + length - 1] - sums[first]) * back[first]
    return first, count, grams[chosen[first]].view(np.int64), whole.view(np.int64)


def first_holders(passages: pd.DataFrame, length: int) -> list[np.ndarray]:
    """For each window of each passage (text, owner), the least owner of a passage that holds the same words."""
    split = [text.split() for text in passages["text"]]
    sizes = np.array([len(words) for words in split])
    numbers: dict[bytes, int] = {}
    text = np.zeros(int(sizes.sum()) + len(sizes), np.int64)  # a 0 ends each passage
    starts = np.r_[0, np.cumsum(sizes + 1)[:-1]]
    for start, words in zip(starts.tolist(), split):
        text[start:start + len(words)] = [numbers.setdefault(w, len(numbers) + 1) for w in words]
    del split
    owner = np.repeat(passages["owner"].to_numpy(), sizes + 1)
    index = Index(text, owner, len(numbers) + 1, length)
    windows = sizes - length + 1
    ends = np.repeat(starts + length - 1, windows) + np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    # Every window finds itself; only those that stand at another place too can have an earlier holder.
    matched, found = index.statistics(text, ends, others=2)
    least, whole = owner[ends], matched == length
    least[whole] = index.least_owner(found[whole])
    return np.split(least, np.cumsum(windows)[:-1])


def _per_document(docs: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Run ``work(row)`` on every document and gather the lists of columns it returns, a bounded number of rows at a time."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held, rows = [], 0
            for row in batch.itertuples(index=False):
                held.append(work(row))
                rows += len(held[-1][0])
                if rows > 50_000:
                    yield pd.DataFrame({n: np.concatenate(c) for n, c in zip(names, zip(*held))})
                    held, rows = [], 0
            if rows:
                yield pd.DataFrame({n: np.concatenate(c) for n, c in zip(names, zip(*held))})

    return docs.mapInPandas(run, schema)


def shared_windows(docs: DataFrame, length: int, scratch: Scratch, shard_words: int, crowd: int) -> DataFrame:
    """(doc_id, starts): the windows of each document whose words a document with a smaller id holds too."""
    gram = max(1, length // 3)  # shorter grams make longer and fewer runs, but stand in more documents by chance
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")

    def step(df: DataFrame, name: str) -> DataFrame:
        saved = scratch.save(df, name)
        release_shuffles(docs.sparkSession)
        return saved

    def list_grams(row):
        first, _, chosen, whole = runs(words_of(row.text), length, gram)
        return np.full(len(first), row.doc_id), first, chosen, whole

    grams = step(_per_document(docs, list_grams, "doc_id bigint, start int, gram bigint, run bigint"), "grams")
    shared = step(grams.groupBy("gram").count().where("count > 1").select("gram"), "shared")
    found = step(grams.join(shared, "gram"), "found")
    scratch.drop("grams")

    def list_texts(row):
        words = words_of(row.text)
        first, count, chosen, whole = runs(words, length, gram)
        here = np.isin(first, row.starts)
        texts = [b" ".join(words[a:a + n + length - 1]) for a, n in zip(first[here].tolist(), count[here].tolist())]
        return np.full(len(texts), row.doc_id), chosen[here], whole[here], np.array(texts, object)

    firsts = found.groupBy("gram", "run").agg(F.min(F.struct("doc_id", "start")).alias("first")).select("first.*")
    marked = docs.join(firsts.groupBy("doc_id").agg(F.collect_set("start").alias("starts")).hint("shuffle_hash"), "doc_id")
    distinct = step(_per_document(marked, list_texts, "owner bigint, gram bigint, run bigint, text binary"), "distinct")

    # A gram with very many different runs would fill one shard. Their windows are
    # taken one by one and dealt by all their words; equal windows still meet.
    crowded = step(distinct.groupBy("gram").count().where(F.col("count") > crowd).select("gram"), "crowded")
    words = F.split(F.col("text").cast("string"), " ")
    pieces = distinct.join(crowded, "gram", "left_semi").withColumn("words", words).select(
        "gram", "run", "owner", F.posexplode(F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda i: F.array_join(F.slice("words", i, length), " "))).alias("at", "piece"))
    pieces = step(pieces.withColumn("piece_id", F.xxhash64("piece")), "pieces")
    alone = pieces.groupBy("piece_id", "piece").agg(F.min("owner").alias("owner"))
    dealt = distinct.join(crowded, "gram", "left_anti").withColumn("single", F.lit(False)).unionByName(alone.select(
        F.col("piece_id").alias("gram"), F.col("piece_id").alias("run"), F.col("piece").cast("binary").alias("text"), "owner", F.lit(True).alias("single")))
    shards = max(1, -(-(distinct.agg(F.sum(F.length("text"))).first()[0] or 0) // (6 * shard_words)))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"gram": group["gram"], "run": group["run"], "single": group["single"], "holders": first_holders(group, length)})

    held = step(dealt.withColumn("shard", F.pmod(F.xxhash64("gram"), F.lit(shards))).groupBy("shard").applyInPandas(
        search, "gram bigint, run bigint, single boolean, holders array<bigint>"), "held")
    scratch.drop("distinct")
    windows = held.where("single").select(F.col("gram").alias("piece_id"), F.col("holders")[0].alias("holder"))
    rejoined = pieces.join(windows, "piece_id").groupBy("gram", "run").agg(F.array_sort(F.collect_list(F.struct("at", "holder"))).alias("h"))
    holders = held.where("not single").drop("single").unionByName(rejoined.select("gram", "run", F.col("h.holder").alias("holders")))

    later = F.filter(F.transform("holders", lambda h, i: F.when(h < F.col("doc_id"), F.col("start") + i)), lambda s: s.isNotNull())
    starts = found.select("gram", "run", "doc_id", "start").join(holders, ["gram", "run"]).select("doc_id", later.alias("starts")).where(F.size("starts") > 0)
    return step(starts.groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts")), "starts")


def remove_shared(docs: DataFrame, length: int = 13, shard_words: int = 500_000, crowd: int = 5_000) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed and the remaining words, joined by spaces, as ``kept``.

    Removes every word covered by ``length`` words in a row that also stand in a
    document with a smaller doc_id; all are judged on the input. Words end at spaces
    and the characters tab to carriage return, and are compared as they are. A null
    text has no words, and shorter texts stay whole, as do rows without doc_id. Rows
    that share a doc_id are not compared with each other and lose the same places. Further columns are
    ignored, and an empty table gives an empty result. ``shard_words`` bounds what
    one task indexes; a gram in more than ``crowd`` different runs is spread over shards.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    starts = shared_windows(docs, length, scratch, shard_words, crowd)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, marks in batch.itertuples(index=False):
                words = words_of(text)
                change = np.zeros(len(words) + 1, np.int64)
                if marks is not None:
                    marks = marks[marks + length <= len(words)]
                    np.add.at(change, marks, 1)
                    np.add.at(change, marks + length, -1)
                stay = np.cumsum(change)[:-1] == 0
                kept = words if stay.all() else [words[i] for i in np.flatnonzero(stay)]
                rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"])

    joined = docs.select("doc_id", "text").join(starts.hint("shuffle_hash"), "doc_id", "left")
    return joined.mapInPandas(run, "doc_id bigint, n_words bigint, n_removed bigint, kept binary")
