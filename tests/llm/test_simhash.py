import itertools

import numpy as np
import pytest
import xxhash

from tickvault.llm import simhash


def plain_fingerprint(text):
    """The fingerprint rule bit by bit."""
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        low = low.replace(c, " ")
    words = [w for w in low.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits):
    """Smallest reachable id by comparing every pair."""
    label = dict.fromkeys(prints)
    for d in prints:
        label[d] = d
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if bin(prints[a] ^ prints[b]).count("1") <= bits and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


@pytest.mark.parametrize("text", [None, "", " \n\t", "one", "A b C d E f g H\x0bi", "ÄÖ ü ß x y z " * 40, "a b c d " * 30000])
def test_fingerprint_rule(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_trie_components_match_all_pairs():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    near = [int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), False)) for c in centres for _ in range(25)]
    keys = np.unique(np.array(near, dtype=np.uint64))
    expected = plain_components(dict(enumerate(map(int, keys))), 4)
    assert simhash.trie_links(keys, 0, 4).tolist() == [expected[i] for i in range(len(keys))]


@pytest.mark.parametrize("hot_rows", [2048, 5])
def test_links_connect_the_same_components(spark, hot_rows):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 5, dtype=np.uint64)
    prints = {}
    for c in centres:
        for _ in range(30):
            value = int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), False))
            prints.setdefault(value, len(prints))
    signed = [(v - (1 << 64) if v >> 63 else v, i) for v, i in prints.items()]
    edges = simhash.link_fingerprints(spark.createDataFrame(signed, "fingerprint bigint, node bigint"), 4, 16, hot_rows)
    from tickvault.llm.common import Scratch
    from tickvault.llm.components import connected_components

    found = {i: i for i in prints.values()}
    found |= {r.node: r.component for r in connected_components(edges, Scratch(spark, "test")).collect()}
    assert found == plain_components({i: v for v, i in prints.items()}, 4)


def test_chain_of_links_is_one_component(spark):
    from tickvault.llm.common import Scratch
    from tickvault.llm.components import connected_components

    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(edges, Scratch(spark, "test")).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(1, None, "x"), (2, "", "x"), (3, text, None), (4, text.upper(), "y"), (4, text.upper(), "y"), (9, "short text", "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    got = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(1, 1), (2, 1), (3, 3), (4, 3), (4, 3), (9, 9)]
    assert sorted(r.doc_id for r in simhash.keep_first(docs).collect()) == [1, 3, 9]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_missing_and_shared_ids_lose_only_near_duplicates(spark):
    a, b, c, d, e = (" ".join(f"{name}{i}" for i in range(200)) for name in "abcde")
    rows = [(None, a), (None, b), (None, b), (None, c), (5, c), (7, c), (7, d), (7, e), (7, e), (8, d)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((r.text[0], r.doc_id) for r in simhash.keep_first(docs).collect())
    assert got == [("a", None), ("b", None), ("c", 5), ("d", 7), ("e", 7)]
    assert simhash.keep_first(docs.limit(0)).count() == 0
