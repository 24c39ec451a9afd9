"""Sharding, mixing, packing, fingerprints, vectors and classifiers against plain versions and odd rows."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickvault.llm import mixing, packing, quality, sharding, spots, topk, toxicity
from tickvault.llm.labelled import held_out

SCHEMA = "doc_id bigint, text string, source string, size int, shard string, length int"
ODD = [(1, None, None, 1, "a", 1), (2, "", "x", 1, "a", 1), (3, "one two", "x", 1, "a", 1), (3, "one two", "x", 1, "a", 1),
       (4, "word " * 3000, "y", 1, "a", 1), (5, "The END of the <|endoftext|> ünï 's\n\n  x", "é", 1, "a", 1)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def test_shards_are_even_and_gapless(spark, odd):
    rng = random.Random(1)
    rows = [(i, "copy " * 40 if i % 3 == 0 else "x" * rng.randrange(1, 4000)) for i in range(3000)]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), 8, part_items=500).toPandas()
    load = got.groupby("shard")["size"].sum()
    assert len(load) == 8 and load.max() < 1.01 * load.min()
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    assert dict(zip(got.doc_id, got["size"])) == {i: len(t) + 16 for i, t in rows}
    few = sharding.shard_documents(odd, 2)
    assert few.count() == len(ODD) and sharding.shard_documents(odd.limit(0), 2).count() == 0


def test_equal_texts_share_a_shard_up_to_its_size(spark):
    rows = [(i, "same text " * 9 if i < 22 else f"own text {i} " * 9) for i in range(100)]  # most of one shard of 25 rows
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), 4).toPandas()
    assert got[got["doc_id"] < 22]["shard"].nunique() == 1
    every = sharding.shard_documents(spark.createDataFrame([(i, "same") for i in range(100)], "doc_id bigint, text string"), 4).toPandas()
    assert every["shard"].nunique() == 4


def test_grades_read_text_without_spaces_to_its_end():
    grader = quality.Grader(np.zeros(1 << 12), np.zeros(1))
    start = "語" * 500
    assert dict(zip(*grader.features(start))) != dict(zip(*grader.features(start + "###" * 200)))
    assert max(map(len, grader.seen)) <= 64


def test_water_filling_reshares_the_excess():
    target = mixing.water_fill(np.array([10.0, 100.0, 100.0]), np.array([3.0, 1.0, 2.0]), 150, 2.0)
    assert target.tolist() == pytest.approx([20, 130 / 3, 260 / 3])
    assert mixing.water_fill(np.zeros(2), np.ones(2), 0, 2.0).tolist() == [0, 0]


def test_mix_meets_its_targets(spark, odd):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 300), rng.choice("abc") if i % 7 else None) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.mix_sources(docs, [3, 1, 2], slice_rows=100).toPandas()
    taken = (got["copies"] * got["size"]).groupby(got["source"].fillna("none")).sum()
    target = got.groupby(got["source"].fillna("none"))["target"].first()
    assert (abs(taken - target) < 0.01 * target).all() and got["copies"].max() <= 2
    assert taken.sum() == pytest.approx(1.5 * got["size"].sum(), rel=0.01)
    assert mixing.mix_sources(odd, [3, 1, 2]).count() == len(ODD) and mixing.mix_sources(odd.limit(0), [1]).count() == 0
    assert set(mixing.mixed_documents(odd, [3, 1, 2]).columns) == set(odd.columns)


def test_packing_round_trip(spark, odd):
    from tokenizers import Tokenizer

    files = [os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{kind}") for kind in ("json", "tiktoken")]
    got = packing.pack_documents(odd, *files).toPandas()
    tokenizer = Tokenizer.from_file(files[0])
    wanted = sorted((r[0], [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2]) for r in ODD)
    found = []
    for doc_id, pieces in got.sort_values(["doc_id", "piece"]).groupby("doc_id"):
        copies = (pieces["piece"] == 0).sum()
        ids = [np.frombuffer(b, "<u4").tolist() for b in pieces["ids"]]
        found += [(doc_id, sum(ids[k::copies], [])) for k in range(copies)]
    assert sorted(found) == wanted
    for _, held in got.sort_values("offset").groupby("sequence_id"):
        assert held["offset"].tolist() == [0, *held["length"].cumsum()[:-1]] and held["length"].sum() <= 1024
    assert packing.pack_documents(odd.limit(0), *files).count() == 0


def test_local_search_empties_bins():
    lengths = np.array([6, 4, 5, 5, 3, 7])
    bins = packing.local_search(lengths, np.array([0, 1, 1, 2, 2, 3]), 10)
    fill = np.bincount(bins, lengths)
    assert fill.max() <= 10 and (fill > 0).sum() == 3
    rng = np.random.default_rng(0)
    lengths = rng.integers(200, 900, 600)
    first = packing.best_fit(lengths, 1024)
    after = packing.local_search(lengths, first, 1024)
    assert np.bincount(after, lengths).max() <= 1024 and len(set(after)) <= len(set(first))


def test_nearest_vectors_match_all_products(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-200, 200, (300, 8))
    vectors[50:90] = vectors[10]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, [1, None]), (402, [5, 5])]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    got = {}
    for r in topk.top_k(table, table.where("vec_id % 50 = 0"), 5, query_rows=3, vector_rows=40).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    scores = vectors @ vectors.T
    for q in range(0, 300, 50):
        assert got[q] == [(x, scores[q, x]) for x in sorted((x for x in range(300) if x != q), key=lambda x: (-scores[q, x], x))[:5]]
    assert set(got) == set(range(0, 300, 50)) and topk.top_k(table.limit(0), table, 5).count() == 0


def test_spot_fingerprints(spark):
    rows = [(i, "the old house of stone and the river was near to a forest " * 3 + f"the number{i} of it" if i else None) for i in range(0, 40, 4)]
    got = {r.doc_id: r for r in spots.compare_edited(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    import hashlib

    text = {i: t or "" for i, t in rows}
    ids = sorted(text)
    for k, i in enumerate(ids):
        third = len(text[i]) // 3
        edited = text[i][: len(text[i]) - third] + text[ids[k - 1]][:third]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and 0 <= got[i].near_next <= 1
    sets = spark.createDataFrame([(i, t) for i, t in rows if t], "doc_id bigint, text string").select(
        "doc_id", spots.spot_signatures(F.col("text")).alias("signatures"))
    known = {r.doc_id: set(r.signatures) for r in sets.collect()}
    pairs = {(a, b) for a in known for b in known if a < b and known[a] != known[b] and len(known[a] & known[b]) >= 0.8 * len(known[a] | known[b])}
    assert {(r.a, r.b) for r in spots.similar_documents(sets).collect()} == pairs


def test_classifiers_on_held_out_documents(spark):
    # Made-up insults and junk for the test.
    rng = random.Random(5)
    plain = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    rows, labels = [], []
    for i in range(900):
        words = [rng.choice(plain) for _ in range(40)]
        toxic, grade = i % 4 == 0, i % 3
        if toxic:
            words[rng.randrange(40)] = rng.choice(["grumblefool", "grumblehead"])
        words = [w + "###" if rng.random() < (0.8, 0.3, 0)[grade] else w for w in words]
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic), grade))
    docs = spark.createDataFrame([*rows, (2000, None), (2001, "")], "doc_id bigint, text string")
    marks = spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int")
    held = [i for i, *_ in labels if zlib.crc32(str(i).encode()) % 5 == 0]
    tagged = {r.doc_id: r for r in toxicity.score_documents(docs, toxicity.fit_tagger(docs, marks)).collect()}
    assert sum((tagged[i].score >= 0.5) == (i % 4 == 0) for i in held) >= 0.95 * len(held)
    hit = next(i for i in held if i % 4 == 0)
    assert all("grumble" in rows[hit][1][s.start:s.stop] for s in tagged[hit].spans) and tagged[2000].score < 0.5
    graded = {r.doc_id: r for r in quality.grade_documents(docs, quality.fit_grader(docs, marks)).collect()}
    assert np.mean([abs(graded[i].expected_grade - i % 3) for i in held]) < 0.5 and len(graded) == 902
    nothing = marks.where("toxic > 5")
    assert toxicity.score_documents(docs, toxicity.fit_tagger(docs, nothing)).where("score >= 0.5").count() == 0


def test_grades_rest_on_all_of_8000_ratings(spark):
    ids = spark.range(11_000).select(F.col("id").alias("doc_id")).where(~held_out()).orderBy(F.xxhash64("doc_id")).limit(8000).collect()
    # Only the last ratings of the sample have the upper grade.
    rows = [(r.doc_id, "fine words" if k < 6000 else "other signs", int(k >= 6000)) for k, r in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    grader = quality.fit_grader(docs, docs.select("doc_id", "quality"))
    assert grader.above("other signs")[0] > 0.9 and grader.above("fine words")[0] < 0.1


def test_documents_that_share_a_passage_are_no_copies(spark):
    # Made-up words and a made-up insult for the test; the passage has the lowest hash of all three-word sequences.
    word = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    passage = spark.range(200_000).select(F.min_by(word, F.xxhash64(word, F.lit("of"), F.lit("it")))).first()[0] + " of it"
    rng = random.Random(6)
    rows = []
    for i in range(100):
        own = ["".join(rng.choices("klmnopqrst", k=8)) for _ in range(30)]
        rows.append((i, " ".join([passage, *own, "grumblefool"] if i % 4 == 0 else own), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    assert toxicity.fit_tagger(docs, docs.select("doc_id", "toxic")).weigh("grumblefool") > 0


def test_toxic_words_in_text_without_spaces():
    # A made-up insult for the test.
    tagger = toxicity.Tagger({"grumblefool": 12.0, "gru-": 1.0}, scale=(-4.0, 8.0))
    for plain, sign in (("word", ","), ("word", "/"), ("天気は晴れです", "")):
        clean = sign.join([plain] * 100)
        toxic = sign.join([clean, "grumblefool", clean])
        assert tagger.tag(toxic)[0] > 0.5 > tagger.tag(clean)[0] and tagger.tag(toxic)[1] == [(0, len(toxic))]
        assert not any(len(t) >= 200 for t in tagger.seen)
    assert tagger.tag("/".join(f"gru{chr(97 + i)}" for i in range(26)) * 9)[0] < 0.5


def test_long_runs_of_common_words(spark):
    text = "the of " * 200_000 + "old house stands"
    row = spark.createDataFrame([(text,)], "text string").select(spots.spot_signatures(F.col("text")).alias("s")).first()
    assert len(row.s) > 0
