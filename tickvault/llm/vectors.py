"""Embeddings as exact whole numbers: scaling, stacking and squared distances."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, column: str, scale: int) -> DataFrame:
    """``rows`` with ``column`` replaced by ``vector``: floor(scale * x) of each component x as array<bigint>.

    Rows without vec_id, without vector, or with a null or non-finite component are left out.
    """
    odd = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    return rows.where(F.col("vec_id").isNotNull() & F.col(column).isNotNull() & ~odd).select(*[c for c in rows.columns if c != column], whole)


def stacked(column: pa.Array) -> np.ndarray:
    """An Arrow list column of equally long vectors as one matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def squared_distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row to each point; the true values must be below 2**63."""
    top = max(float(np.abs(rows).max(initial=0)), float(np.abs(points).max(initial=0)))
    # Products of doubles run in a fast library and are exact while every sum stays below 2**53.
    kind = np.float64 if 4 * rows.shape[1] * top * top < 2.0**53 else np.int64
    a, b = rows.astype(kind), points.astype(kind)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)
