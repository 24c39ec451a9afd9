"""Centroid clustering over zone maps: blocks of vectors along a Hilbert curve, each with its bounding box."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.common import Scratch
from tickvault.llm.vectors import squared_distances, stacked

BLOCK_SCHEMA = "ids array<bigint>, vectors array<bigint>, low array<bigint>, high array<bigint>"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (numbers below 2**bits) on the Hilbert curve, as rows of key bytes.

    Each axis is turned and reflected into the frame of the cell it lies in, bit by
    bit from the top, and the bits of all axes are then interleaved (Skilling 2004).
    """
    axes = cells.T.astype(np.uint32)
    for level in range(bits - 1, 0, -1):
        below = np.uint32((1 << level) - 1)
        for axis in axes:
            upper = (axis >> np.uint32(level)) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below).astype(np.uint32)
            axes[0] ^= np.where(upper, below, swapped).astype(np.uint32)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros(axes.shape[1], np.uint32)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> np.uint32(level)) & 1, np.uint32((1 << level) - 1), np.uint32(0))
    axes ^= turn
    planes = [(axes >> np.uint32(level)) & 1 for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to some vector in the box from ``low`` to ``high``.

    A centroid is out when its distance to the box exceeds another's distance to the box's farthest corner.
    """
    gap = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    far = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((gap * gap).sum(1) <= (far * far).sum(1).min())


def zone_blocks(vectors: DataFrame, block_rows: int = 256, bits: int = 2) -> DataFrame:
    """Blocks of neighbouring vectors: ids, their components in a row, and the least and greatest of each component.

    Vectors are ordered along the Hilbert curve through a grid of 2**bits cells a
    component. Equal places are dealt by a hash of the id, so copies of one vector
    spread over tasks.
    """
    ends = vectors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    least, span = ends[0] or 0, (ends[1] or 0) - (ends[0] or 0) + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = ((stacked(batch["vector"]) - least).astype(float) * (1 << bits) / span).astype(np.uint32)
                keys = [k.tobytes() for k in hilbert_keys(np.minimum(cells, (1 << bits) - 1), bits)]
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(keys, pa.binary())], ["vec_id", "vector", "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = []
            for start in range(0, batch.num_rows, block_rows):
                part = batch.slice(start, block_rows)
                rows = stacked(part["vector"])
                blocks.append({"ids": part["vec_id"].to_numpy(), "vectors": rows.ravel(), "low": rows.min(0), "high": rows.max(0)})
            if blocks:
                yield pa.RecordBatch.from_pylist(blocks, pa.schema([(n, pa.list_(pa.int64())) for n in ("ids", "vectors", "low", "high")]))

    placed = vectors.select("vec_id", "vector").mapInArrow(place, "vec_id bigint, vector array<bigint>, place binary")
    spread = F.xxhash64("vec_id")
    return placed.repartitionByRange("place", spread).sortWithinPartitions("place", spread).mapInArrow(cut, BLOCK_SCHEMA)


def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block: ids, vectors, number of each vector's nearest centroid (the smaller of equals), squared distance."""
    for ids, flat, low, high in zip(*(batch[name] for name in ("ids", "vectors", "low", "high"))):
        ids, low, high = (np.asarray(x.values) for x in (ids, low, high))
        rows = np.asarray(flat.values).reshape(len(ids), -1)
        near = candidates(low, high, centroids)
        distance = squared_distances(rows, centroids[near])
        best = distance.argmin(1)
        yield ids, rows, near[best], distance[np.arange(len(ids)), best]


def first_centroids(vectors: DataFrame, count: int, order: Column) -> np.ndarray:
    """The ``count`` vectors that come first in ``order``."""
    return np.array([r.vector for r in vectors.orderBy(order, "vec_id", "vector").limit(count).select("vector").collect()], np.int64)


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean; one without vectors stays.

    Tasks send sums, not vectors: one row for each centroid and component.
    """
    count, width = centroids.shape

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, width + 1), np.int64)
        for batch in batches:
            for _, rows, best, _ in assigned(batch, centroids):
                for cluster in np.unique(best):
                    own = rows[best == cluster]
                    sums[cluster] += np.r_[own.sum(0), len(own)]
        used = np.flatnonzero(np.repeat(sums[:, -1] > 0, width + 1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], ["place", "total"])

    totals = blocks.mapInArrow(tally, "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total")).collect()
    known = {r.place: r.total for r in totals}
    new = centroids.copy()
    for cluster in range(count):
        start = cluster * (width + 1)
        rows = known.get(start + width, 0)
        if rows:
            new[cluster] = [known[start + i] // rows for i in range(width)]
    return new


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int = 10) -> DataFrame:
    """Lloyd's clustering in exact whole numbers, started from the rows of ``centroids``.

    ``vectors`` holds vec_id and ``vector`` (array<bigint>). Returns a row for each:
    vec_id, cluster, distance (squared), cluster_inertia and inertia (distance summed
    over its cluster and over all), and centroid_sha256 of its centroid's components
    joined by commas. Equal distances go to the smaller number. Rows with a null
    id, vector or component, or another length than the centroids', take no part;
    repeated rows each count; further columns are ignored. An empty table, or no
    centroids, gives an empty result.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "clusters")
    width = centroids.shape[1] if len(centroids) else 0
    whole = F.col("vec_id").isNotNull() & (F.size("vector") == width) & ~F.exists("vector", lambda x: x.isNull())
    vectors = vectors.where(whole if width else F.lit(False))
    blocks = scratch.save(zone_blocks(vectors), "blocks")
    for _ in range(rounds if width else 0):
        after = moved(blocks, centroids)
        if (after == centroids).all():
            break
        centroids = after

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, best, distance in assigned(batch, centroids):
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(best.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    labelled = scratch.save(blocks.mapInArrow(label, "vec_id bigint, cluster int, distance bigint"), "labelled")
    scratch.drop("blocks")
    inertia = dict(labelled.groupBy("cluster").agg(F.sum("distance")).collect())
    about = [(c, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c in inertia]
    # One row for each centroid.
    known = spark.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return labelled.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
