import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickvault.llm import clustering, codes
from tickvault.llm.vectors import squared_distances, whole_vectors


def test_hilbert_neighbours_touch():
    cells = np.array([(x, y, z) for x in range(4) for y in range(4) for z in range(4)])
    keys = [k.tobytes() for k in clustering.hilbert_keys(cells, 2)]
    path = cells[np.argsort(np.array(keys, object), kind="stable")]
    assert len(set(keys)) == 64 and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_boxes_keep_every_nearest_centroid():
    rng = np.random.default_rng(1)
    for _ in range(50):
        rows, centroids = rng.integers(-20, 20, (30, 3)) + rng.integers(-40, 40, 3), rng.integers(-50, 50, (12, 3))
        nearest = squared_distances(rows, centroids).argmin(1)
        assert set(nearest) <= set(clustering.candidates(rows.min(0), rows.max(0), centroids))
    big = np.array([[2**29 + 1, -(2**29)]])
    assert squared_distances(big, -big)[0, 0] == 4 * ((2**29 + 1) ** 2 + 2**58)


def nearest(rows, points):
    distance = ((rows[:, None] - points[None]) ** 2).sum(2)
    return distance.argmin(1), distance.min(1)


def table(spark, rows):
    odd = [(900, None, 1), (901, [1, None], 1), (902, [1, 2], None), (None, rows[0].tolist(), 1)]
    return spark.createDataFrame([(i, v.tolist(), i % 3 if i % 4 else None) for i, v in enumerate(rows)] + odd, "vec_id bigint, vector array<bigint>, low int")


def test_clusters_match_plain_rounds(spark):
    rng = np.random.default_rng(2)
    rows = rng.integers(-300, 300, (600, 6))
    rows[100:300] = rows[7]
    centroids = rows[[3, 7, 7, 20, 31]].copy()
    vectors = table(spark, rows)
    got = clustering.cluster_vectors(vectors, centroids, 4).toPandas().sort_values("vec_id")
    for _ in range(4):
        best, _ = nearest(rows, centroids)
        centroids = np.array([rows[best == c].sum(0) // (best == c).sum() if (best == c).any() else centroids[c] for c in range(5)])
    best, distance = nearest(rows, centroids)
    assert got["vec_id"].tolist() == list(range(600)) and got["cluster"].tolist() == best.tolist() and got["distance"].tolist() == distance.tolist()
    assert set(got["inertia"]) == {distance.sum()} and got["cluster_inertia"].tolist() == [distance[best == c].sum() for c in best]
    assert got["centroid_sha256"].iloc[0] == hashlib.sha256(",".join(map(str, centroids[best[0]])).encode()).hexdigest()
    assert clustering.cluster_vectors(vectors.limit(0), centroids).count() == 0
    first = clustering.first_centroids(vectors.where("vec_id < 9"), 20, -F.col("vec_id"))
    assert first.tolist() == rows[8::-1].tolist()


@pytest.mark.parametrize("spread", [3, 300])
def test_codes_match_plain_rounds(spark, spread):
    rng = np.random.default_rng(spread)
    rows = rng.integers(-spread, spread, (500, 8))
    rows[200:260] = rows[1]
    vectors = table(spark, rows)
    coded, codebooks = codes.compress_vectors(vectors, 2, 40, 3)
    got = coded.toPandas().sort_values("vec_id")
    books = [rows[:40, :4], rows[:40, 4:]]
    for _ in range(3):
        for p, part in enumerate((rows[:, :4], rows[:, 4:])):
            best, _ = nearest(part, books[p])
            books[p] = np.array([part[best == e].sum(0) // (best == e).sum() if (best == e).any() else books[p][e] for e in range(40)])
    (a, far_a), (b, far_b) = nearest(rows[:, :4], books[0]), nearest(rows[:, 4:], books[1])
    assert codebooks.tolist() == [books[0].tolist(), books[1].tolist()]
    assert got["code"].tolist() == [f"{x:02x}{y:02x}" for x, y in zip(a, b)] and got["error"].tolist() == (far_a + far_b).tolist()
    assert got["low"].isna().sum() == 125 and codes.compress_vectors(vectors.limit(0))[0].count() == 0


def test_whole_vectors_drop_what_is_not_finite(spark):
    rows = [(1, [0.5, -0.3]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, [None, 1.0]), (5, None), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, e array<float>")
    assert [(r.vec_id, r.vector) for r in whole_vectors(table, "e", 10).collect()] == [(1, [5, -4])]
