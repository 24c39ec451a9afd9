import random

import numpy as np
import pytest

from tickvault.llm import passages
from tickvault.llm.fm_index import Index, WaveletMatrix


def plain(rows, length):
    """Judge every window against the windows of all documents with a smaller id."""
    windows, result = {}, {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - length + 1):
            key = tuple(words[i:i + length])
            windows[key] = min(doc_id, windows.get(key, doc_id))
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - length + 1):
            if windows[tuple(words[i:i + length])] < doc_id:
                gone.update(range(i, i + length))
        result[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone))
    return result


@pytest.mark.parametrize(("length", "crowd"), [(5, 5_000), (13, 5_000), (13, 3)])
def test_matches_every_window_judged_alone(spark, length, crowd):
    rng = random.Random(length)
    vocabulary = ["été", "a b", "x", "the", "of", "ß", "\x1c", *"defghijklm"]
    passage = [rng.choice(vocabulary) for _ in range(80)]
    rows = [(7, None), (3, ""), (4, "short text"), (50, "a " * 200), (51, "a " * 100 + "b " * 100), (52, "a\tb\n" * 90)]
    for i in range(60, 140):
        own = [rng.choice(vocabulary) for _ in range(rng.randrange(60))]
        start = rng.randrange(40)
        rows.append((i, " ".join([*own, *passage[start:start + rng.randrange(60)], *own[::-1]])))
    rows += [(200 + i, rows[-1][1]) for i in range(5)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1, b"x") for i, t in rows], "doc_id bigint, text string, start int, gram binary")
    got = {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in passages.remove_shared(docs, length, shard_words=300, crowd=crowd).collect()}
    assert got == plain(rows, length)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in passages.remove_shared(docs).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, 20)]
    assert passages.remove_shared(docs.limit(0)).count() == 0


def test_index_finds_what_a_scan_finds():
    rng = np.random.default_rng(3)
    text = np.r_[rng.integers(0, 6, 699), 0]
    owner = rng.integers(0, 50, 700)
    matrix = WaveletMatrix(text, 6)
    for place in (0, 1, 63, 64, 65, 699, 700):
        assert matrix.count(np.arange(6), np.full(6, place)).tolist() == [int((text[:place] == s).sum()) for s in range(6)]
    index = Index(text, owner, 6, 4)
    streamed = rng.integers(1, 6, 300)
    ends = np.arange(3, 300)
    length, found = index.statistics(streamed, ends)
    for end, n, low in zip(ends, length, found):
        places = {k: [i for i in range(700 - k + 1) if (text[i:i + k] == streamed[end - k + 1:end + 1]).all()] for k in range(1, 5)}
        assert n == max(k for k in places if places[k])
        if n == 4:
            assert index.least_owner(np.array([low]))[0] == min(owner[i] for i in places[4])
