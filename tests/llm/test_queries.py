"""The queries over tables of a folder, against plain versions with the same parameters."""

import hashlib
import os
import zlib

import numpy as np
import pytest

import corpus_pipeline
from tickvault.llm import queries

ODD_VECTORS = [(9001, None, 1), (9002, [float("nan")] * 64, 1), (9003, [float("inf")] * 64, 1), (9004, [None] * 64, 2)]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(7)
    rows = rng.normal(0, 0.2, (400, 64)).astype(np.float32)
    rows[100:130] = rows[3]
    return rows


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory, vectors):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, v.tolist(), i % 4 if i % 5 else None) for i, v in enumerate(vectors)] + ODD_VECTORS
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def whole(vectors, scale):
    return np.floor(vectors.astype(float) * scale).astype(np.int64)


def test_nearest_vectors(spark, base, vectors):
    scores = whole(vectors, 256) @ whole(vectors, 256).T
    expected = [(q, rank, x, scores[q, x]) for q in range(0, 400, 50)
                for rank, x in enumerate(sorted((x for x in range(400) if x != q), key=lambda x: (-scores[q, x], x))[:5], 1)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, base).collect())) == expected


def nearest(rows, points):
    distance = ((rows[:, None] - points[None]) ** 2).sum(2)
    return distance.argmin(1), distance.min(1)


def means(rows, best, old):
    return np.array([rows[best == k].sum(0) // (best == k).sum() if (best == k).any() else old[k] for k in range(len(old))])


def test_vector_clusters(spark, base, vectors):
    rows = whole(vectors, 1024)
    centroids = rows[sorted(range(400), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]]
    for _ in range(10):
        centroids = means(rows, nearest(rows, centroids)[0], centroids)
    best, distance = nearest(rows, centroids)
    got = queries.vector_clusters(spark, base).toPandas().sort_values("vec_id")
    assert got["cluster"].tolist() == best.tolist() and got["distance"].tolist() == distance.tolist() and set(got["inertia"]) == {distance.sum()}
    assert got["centroid_sha256"].tolist() == [hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest() for c in best]


def test_vector_codes(spark, base, vectors):
    parts = np.split(whole(vectors, 1024), 4, axis=1)
    books = [p[:256] for p in parts]
    for _ in range(4):
        books = [means(p, nearest(p, b)[0], b) for p, b in zip(parts, books)]
    found = [nearest(p, b) for p, b in zip(parts, books)]
    codes, error = ["".join(f"{best[i]:02x}" for best, _ in found) for i in range(400)], sum(distance for _, distance in found)
    label = np.array([i % 4 if i % 5 else -1 for i in range(400)])
    got = queries.vector_codes(spark, base).toPandas().sort_values("vec_id")
    assert got["code"].tolist() == codes and got["error"].tolist() == error.tolist()
    assert got["label_error"].tolist() == [error[label == x].sum() for x in label]
    assert set(got["codebooks_sha256"]) == {hashlib.sha256(",".join(map(str, np.array(books).ravel())).encode()).hexdigest()}


def made_up_documents():
    """Invented text: plain documents, a toxic one in five, near copies, and a line that many share."""
    rng = np.random.default_rng(8)
    words = [a + b + c for a in ("ka", "lo", "mi", "ru", "se", "ta") for b in ("ban", "der", "fil", "gor", "hun") for c in "aeio"]
    shared = "this line of greeting stands at the top of many pages here"
    rows = []
    for i in range(300):
        text = " ".join(rng.choice(words, 60))
        rows.append((i, f"grumblefool {text}" if i % 5 == 0 else f"{shared}\n{text}", "en", "xyz"[i % 3], len(text)))
    rows += [(1000 + i, rows[i][1], "en", "x", rows[i][4]) for i in range(1, 40)]
    return rows, shared


def test_documents_through_their_queries_and_the_pipeline(spark, tmp_path):
    from tokenizers import Tokenizer

    base = str(tmp_path)
    rows, shared = made_up_documents()
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id bigint, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    text = {r[0]: r[1] for r in rows}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in queries.packed_sequences(spark, base).where("doc_id % 50 = 1").collect():
        ids = [*tokenizer.encode(text[r.doc_id], add_special_tokens=False).ids, 2][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())

    docs = queries.documents(spark, base)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, base)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    toxicity, lines, single = kept.values()
    clean = {i for i, t in text.items() if "grumblefool" not in t}
    assert set(toxicity) == clean == set(lines) and toxicity[1] == text[1]
    # The copies lose their lines, and one of the emptied documents stays.
    assert sum(t.startswith(shared) for t in lines.values()) == 1 and all(lines[i] == "" for i in clean if i >= 1000)
    assert set(single) == {i for i in clean if i < 1000} | {1001}
    pieces = corpus_pipeline.run(spark, base)
    packed = pieces.groupBy("sequence_id").sum("length").toPandas()
    assert set(r.doc_id for r in pieces.select("doc_id").collect()) <= set(single) and packed["sum(length)"].max() <= 1024
