"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.common import Scratch, free_names
from tickvault.llm.components import connected_components

BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """64-bit SimHash of a text: bit set where over half of its shingles' XXH64 values have it.

    Only A-Z are lower-cased; words are separated by ASCII white space. A text
    shorter than one shingle counts as one shingle of all its words; one without
    words (or null) has fingerprint 0. Memory does not grow with the text's hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros((8, 8), dtype=np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for start in range(0, total, CHUNK):
        stop = min(total, start + CHUNK)
        hashes = np.fromiter((digest(join(words[i:i + shingle]), seed) for i in range(start, stop)), "<u8", stop - start)
        octets = hashes.view(np.uint8).reshape(-1, 8)
        for k in range(8):
            ones[k] += np.bincount(octets[:, k], minlength=256) @ BITS_OF_BYTE
    return int(np.packbits((2 * ones > total).ravel(), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint bigint) for every row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle, seed) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": prints.astype(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, fingerprint bigint")


def _components(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Merge the labels (smallest member index) of the linked rows a[i], b[i]."""
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        new = new[label]
        if np.array_equal(new, label):
            return label
        label = new


def trie_links(keys: np.ndarray, fixed: int, budget: int, step: int = 3) -> np.ndarray:
    """Components of the sorted distinct ``keys`` under "equal in the first ``fixed`` bits and at most ``budget`` bits apart".

    The keys are read as a binary trie. Pairs of nodes go down together, ``step``
    levels at a time, adding up the bits in which they differ, and are dropped
    beyond the budget. The budget is raised one bit at a time: a pair whose two
    nodes already lie in one component can add no link and is dropped as well, so
    dense groups of copies do not cost the square of their size. Returns for each
    key the index of the first key of its component.
    """
    n = len(keys)
    label = np.arange(n)
    # Nodes of each level: the first key of each distinct prefix.
    depths = [*range(fixed, 64, step), 64]
    starts = []
    for depth in depths:
        prefix = keys >> np.uint64(64 - depth) if depth else np.zeros(n, np.uint64)
        starts.append(np.flatnonzero(np.r_[True, prefix[1:] != prefix[:-1]]))
    children = [np.searchsorted(starts[k + 1], np.r_[starts[k], n]) for k in range(len(depths) - 1)]
    for allowed in range(1, budget + 1):
        a = b = np.arange(len(starts[0]))
        apart = np.zeros(len(a), np.int64)
        for k in range(len(depths) - 1):
            low, high = np.minimum.reduceat(label, starts[k]), np.maximum.reduceat(label, starts[k])
            settled = (low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b])
            a, b, apart = a[~settled], b[~settled], apart[~settled]
            first, width = children[k][:-1], np.diff(children[k])
            count = width[a] * width[b]
            pair = np.repeat(np.arange(len(a)), count)
            place = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
            left, right = first[a[pair]] + place // width[b[pair]], first[b[pair]] + place % width[b[pair]]
            shift = np.uint64(64 - depths[k + 1])
            mask = np.uint64((1 << (depths[k + 1] - depths[k])) - 1)
            nodes = starts[k + 1]
            differ = ((keys[nodes[left]] ^ keys[nodes[right]]) >> shift) & mask
            apart = apart[pair] + np.bitwise_count(differ)
            keep = (left <= right) & (apart <= allowed)
            a, b, apart = left[keep], right[keep], apart[keep]
        if len(a):
            label = _components(n, a, b, label)
    return label


def link_fingerprints(distinct: DataFrame, max_bits: int, part_rows: int = 8192, hot_rows: int = 2048) -> DataFrame:
    """Edges (a, b) that connect all rows of ``distinct`` (fingerprint, node) within ``max_bits`` of each other.

    Fingerprints at most ``max_bits`` apart agree in one of ``max_bits + 1`` blocks
    of bits, so each block in turn leads the trie and its value deals the rows to
    tasks. A value held by more than ``hot_rows`` fingerprints is dealt in pairs of
    slices, so every two of its rows still meet in some task. Each task returns at
    most one edge per row.
    """
    blocks = max_bits + 1
    bounds = [64 * k // blocks for k in range(blocks + 1)]
    rows = distinct.count()
    parts = max(1, -(-rows // part_rows))
    turned = [
        F.struct(F.lit(k).alias("block"), F.lit(hi - lo).alias("fixed"),
                 F.expr(f"(fingerprint << {lo}) | shiftrightunsigned(fingerprint, {64 - lo})").alias("key")
                 if lo else F.col("fingerprint").alias("key"))
        for k, (lo, hi) in enumerate(zip(bounds, bounds[1:]))
    ]
    led = distinct.select("node", F.explode(F.array(*turned)).alias("t")).select("node", "t.*")
    led = led.withColumn("value", F.expr("shiftrightunsigned(key, 64 - fixed)"))
    hot = (led.groupBy("block", "value").count().where(F.col("count") > hot_rows)
           .select("block", "value", F.ceil(F.col("count") / hot_rows).cast("int").alias("slices")))
    dealt = (
        led.join(hot, ["block", "value"], "left")
        .withColumn("slice", F.pmod(F.xxhash64("node"), F.col("slices")))
        .withColumn("other", F.explode(F.when(F.col("slices").isNull(), F.array(F.lit(None).cast("int")))
                                       .otherwise(F.expr("sequence(0, slices - 1)"))))
        .where("other is null or other <> slice")
        .withColumn("part", F.when(F.col("other").isNull(), F.struct(
            F.pmod(F.xxhash64("value"), F.lit(parts)).alias("p"), F.lit(-1).cast("bigint").alias("i"), F.lit(-1).cast("bigint").alias("j")
        )).otherwise(F.struct(F.col("value").alias("p"), F.least("slice", "other").alias("i"), F.greatest("slice", "other").alias("j"))))
        .select("block", "part.*", "fixed", "key", "node")
    )

    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(key=group["key"].to_numpy().astype(np.uint64)).sort_values("key")
        nodes = group["node"].to_numpy()
        label = trie_links(group["key"].to_numpy(), int(group["fixed"].iloc[0]), max_bits)
        linked = label != np.arange(len(label))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[label[linked]]})

    return dealt.groupBy("block", "p", "i", "j").applyInPandas(join, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, seed: int = 42) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id reachable over links, the document
    itself included. Equal fingerprints collapse before the join, so any number
    of exact copies costs one row. Null texts count as empty, and all texts
    without words share fingerprint 0. Repeated rows repeat in the result, an
    empty table gives an empty one, and rows without doc_id keep a null
    component unless a document with an id shares their fingerprint.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.save(fingerprints(docs, shingle, seed), "prints")
    distinct = scratch.save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct")
    edges = link_fingerprints(distinct.where("node is not null"), max_bits)
    joined = connected_components(edges, scratch)
    classes = distinct.join(joined, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    classes = scratch.save(classes, "classes")
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame, shingle: int = 4, max_bits: int = 4, seed: int = 42) -> DataFrame:
    """``docs`` with one document of each near-duplicate group left: the one with the smallest doc_id.

    Groups go by text alone, so rows without doc_id and different texts under one
    doc_id lose only near duplicates. A row without doc_id stays if its whole group has none.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    print_of = F.pandas_udf(lambda texts: pd.Series([fingerprint(t, shingle, seed) for t in texts], dtype="uint64").astype("int64"), "bigint")
    digest = F.xxhash64("text")
    prints = scratch.save(docs.select("doc_id", digest.alias("digest"), print_of("text").alias("fingerprint")), "prints")
    # Fingerprints are the nodes here: ids may be missing or shared.
    distinct = scratch.save(prints.select("fingerprint", F.col("fingerprint").alias("node")).distinct(), "distinct")
    joined = connected_components(link_fingerprints(distinct, max_bits), scratch)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
    group, own, own_digest = free_names(docs, 3)
    first = (
        prints.join(joined, F.col("fingerprint") == F.col("node"), "left")
        .groupBy(F.coalesce("component", "fingerprint").alias(group)).agg(F.min(order).alias("first"))
        .select(group, F.col("first.doc_id").alias(own), F.col("first.digest").alias(own_digest))
    )
    first = scratch.save(first, "first")
    kept = docs.join(first, (digest == F.col(own_digest)) & F.col("doc_id").eqNullSafe(F.col(own)))
    # Equal texts under one doc_id all match their group's first row.
    return kept.dropDuplicates([group]).select(*docs.columns)
