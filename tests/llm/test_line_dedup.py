import random

from tickvault.llm import line_dedup


def plain(rows, threshold=0.8):
    """Compare every line with all earlier ones."""
    seen, result = [], {}
    for doc_id, text in sorted(rows):
        kept = []
        for line in text.split("\n"):
            words = {w for w in line.split(" ") if w}
            similar = bool(words) and any(len(words & s) >= threshold * len(words | s) - 1e-9 for s in seen)
            if not similar:
                kept.append(line)
            if words:
                seen.append(words)
        result[doc_id] = "\n".join(kept)
    return result


def test_matches_all_pairs(spark):
    rng = random.Random(2)
    words = [f"w{'x' * (i % 7)}{i}" for i in range(400)] + ["the", "of"] * 100
    base = [[rng.choice(words) for _ in range(rng.randrange(1, 40))] for _ in range(40)]
    rows = []
    for i in range(120):
        lines = []
        for _ in range(rng.randrange(1, 6)):
            line = list(rng.choice(base))
            for _ in range(rng.randrange(5)):
                line[rng.randrange(len(line))] = rng.choice(words)
            lines.append(" ".join(line))
        rows.append((i, "\n".join(lines)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs).collect()}
    assert got == plain(rows)
    assert sum(map(len, got.values())) < sum(len(t) for _, t in rows)


def test_frequent_rare_words(spark, monkeypatch):
    """Lines whose rare words many lines hold are settled by a first guess; the result stays that of all pairs."""
    monkeypatch.setattr(line_dedup, "FREQUENT", 3)
    rng = random.Random(5)
    bases = [[f"b{i}w{j}" for j in range(size)] for i, size in enumerate((9, 12, 30, 31))]
    rows = []
    for i in range(80):
        lines = []
        for _ in range(3):
            line = list(rng.choice(bases))
            for _ in range(rng.randrange(4)):
                line[rng.randrange(len(line))] = f"x{rng.randrange(60)}"
            lines.append(" ".join(line[rng.randrange(3):]))
        rows.append((i, "\n".join(lines)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in line_dedup.dedup_lines(docs).collect()} == plain(rows)


def test_odd_rows(spark):
    line = "one two three four five six"
    rows = [(None, line, 1), (1, None, 2), (2, "", 3), (3, f"{line}\n\nshort\n{line}", 4), (4, f"short\n{line} ", 5), (5, line, 6), (5, line, 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, line int")
    got = sorted((r.doc_id or 0, r.text, r.line) for r in line_dedup.dedup_lines(docs).where("doc_id is null or doc_id <> 1").collect())
    assert got == [(0, line, 1), (2, "", 3), (3, f"{line}\n\nshort", 4), (4, "", 5), (5, "", 6), (5, "", 6)]
    assert line_dedup.dedup_lines(docs).where("text is null").count() == 1
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def test_short_and_unspaced_lines(spark):
    row, unspaced = "\t".join(map(str, range(300))), "東京都の天気は晴れです。" * 20
    rows = [(1, f"Read more\n{row}\n{unspaced}\na b c d"), (2, f"new\nRead more\n\n{row}\n \n{unspaced}"), (3, "Read less\n\na b c d e\nab ab")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs).collect()}
    assert got == {1: rows[0][1], 2: "new\n\n ", 3: "Read less\n\nab ab"} == plain(rows)
