"""Compress vectors to short codes: one codebook entry for each part, found over a trie of the distinct parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickvault.llm.common import Scratch
from tickvault.llm.vectors import squared_distances, stacked


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry (the lower index of equals) and squared distance of each of the sorted, distinct ``parts``.

    The parts are read as a trie, one component a level. A node holds its prefix's
    squared distance to every entry, so parts with a common prefix share that work.
    The walk is depth first; children with a single part below them are finished
    together with all their remaining components.
    """
    width = parts.shape[1]
    best, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    open_nodes = [(0, len(parts), 0, np.zeros(len(entries), np.int64))]
    while open_nodes:
        start, stop, depth, above = open_nodes.pop()
        values = parts[start:stop, depth]
        firsts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
        sizes = np.diff(np.r_[firsts, len(values)])
        reached = above + (values[firsts][:, None] - entries[:, depth]) ** 2
        alone = sizes == 1
        leaves = start + firsts[alone]
        total = reached[alone]
        if depth + 1 < width:
            total = total + squared_distances(parts[leaves, depth + 1:], entries[:, depth + 1:])
        best[leaves] = total.argmin(1)
        distance[leaves] = total[np.arange(len(leaves)), best[leaves]]
        shared = np.flatnonzero(~alone)[::-1]
        open_nodes += [(start + firsts[i], start + firsts[i] + sizes[i], depth + 1, reached[i]) for i in shared]
    return best, distance


def coded(rows: np.ndarray, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per part position: distinct parts, how often each occurs, nearest entry, distance, and each row's distinct part."""
    for part, entries in zip(np.split(rows, len(codebooks), axis=1), codebooks):
        distinct, place, times = np.unique(part, axis=0, return_inverse=True, return_counts=True)
        yield distinct, times, *nearest_entries(distinct, entries), place.ravel()


def moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the floor of its parts' mean; an unused one stays. Tasks send weighted sums only."""
    parts, count, width = codebooks.shape

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, count, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                for position, (distinct, times, best, _, _) in enumerate(coded(stacked(batch["vector"]), codebooks)):
                    np.add.at(sums[position], best, np.c_[distinct * times[:, None], times])
        used = np.flatnonzero(np.repeat(sums[:, :, -1] > 0, width + 1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], ["place", "total"])

    sums = np.zeros(parts * count * (width + 1), object)
    for row in vectors.mapInArrow(tally, "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total")).collect():
        sums[row.place] = row.total
    sums = sums.reshape(parts, count, width + 1)
    used = sums[:, :, -1] > 0
    new = codebooks.copy()
    new[used] = (sums[used][:, :-1] // sums[used][:, -1:]).astype(np.int64)
    return new


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """Codebooks (part, entry, component) cut from the vectors with the smallest ids."""
    rows = [r.vector for r in vectors.orderBy("vec_id", "vector").limit(entries).select("vector").collect()]
    width = len(rows[0]) // parts if rows else 0
    rows = [r for r in rows if len(r) == width * parts]
    return np.array(rows, np.int64).reshape(len(rows), parts, width).swapaxes(0, 1)


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``vector`` replaced by ``code`` and ``error``, and the codebooks that the codes refer to.

    ``vectors`` holds vec_id, ``vector`` (array<bigint>, its length a multiple of
    ``parts``) and any further columns, which are kept. A code has two hex digits for
    each part: the index of its entry, of at most 256. The error is the squared
    distance to the entries. Codebooks start from the smallest ids and are moved
    ``rounds`` times to the means of their parts. Rows with a null id, vector or
    component, or of another length than the vector with the smallest id, are
    left out; repeated rows each count. An empty table gives an empty result.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hex digits for each part, so a codebook has 1 to 256 entries")
    scratch = Scratch(vectors.sparkSession, "codes")
    whole = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    vectors = scratch.save(vectors.where(whole), "vectors")
    codebooks = first_codebooks(vectors, parts, entries)
    vectors = vectors.where(F.size("vector") == codebooks.shape[0] * codebooks.shape[2] if codebooks.size else F.lit(False))
    for _ in range(rounds if codebooks.size else 0):
        codebooks = moved(vectors, codebooks)

    kept = [c for c in vectors.columns if c != "vector"]
    digits = np.array([f"{i:02x}" for i in range(256)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                code, error = np.full(batch.num_rows, "", dtype=f"U{2 * parts}"), np.zeros(batch.num_rows, np.int64)
                for _, _, best, distance, place in coded(stacked(batch["vector"]), codebooks):
                    code, error = np.char.add(code, digits[best[place]]), error + distance[place]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(code.tolist(), pa.string()), pa.array(error)], [*kept, "code", "error"])

    schema = StructType([vectors.schema[c] for c in kept] + [StructField("code", StringType()), StructField("error", LongType())])
    return scratch.save(vectors.mapInArrow(encode, schema), "coded"), codebooks
