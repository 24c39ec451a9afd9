import random

import pytest

from tickvault.llm import repeats


def plain(rows, length):
    """Judge every window against a set of all earlier ones."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        octets = (text or "").encode()
        covered = [False] * len(octets)
        for i in range(len(octets) - length + 1):
            window = octets[i:i + length]
            if window in seen:
                covered[i:i + length] = [True] * length
            seen.add(window)
        spans = sum(c and (i == 0 or not covered[i - 1]) for i, c in enumerate(covered))
        result[doc_id] = (len(octets), sum(covered), spans, bytes(b for b, c in zip(octets, covered) if not c))
    return result


@pytest.mark.parametrize("length", [20, 100])
def test_matches_every_window_judged_alone(spark, length):
    rng = random.Random(length)
    words = ["ab", "été", "x", "quite-long-word", "the", "of", "ß"]
    passage = " ".join(rng.choice(words) for _ in range(60))
    rows = [(7, None), (3, ""), (4, "short"), (50, "a" * 700), (51, "a" * 350 + "b" * 350), (52, "ab" * 300)]
    for i in range(60, 110):
        own = " ".join(f"{rng.choice(words)}{rng.randrange(40)}" for _ in range(rng.randrange(80)))
        start = rng.randrange(100)
        rows.append((i, own + passage[start:start + rng.randrange(250)] + own[::-1] + (own if i % 3 else "")))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, start int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs, length).collect()}
    assert got == plain(rows, length)


def test_runs_cover_every_window_across_blocks():
    text = bytes(random.Random(1).randbytes(repeats.BLOCK + 5000))
    first, count, _ = repeats.runs(text, 100)
    assert first[0] == 0 and (first[1:] == first[:-1] + count[:-1]).all() and first[-1] + count[-1] == len(text) - 99


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "q" * 300), (1, "word " * 50), (1, "word " * 50), (2, "word " * 50)], "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in repeats.remove_repeats(docs).collect())
    assert got == [(0, 0), (1, 245), (1, 245), (2, 250)]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
