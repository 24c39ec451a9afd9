"""Operators that return their input's rows keep further columns, whatever their names."""

import pytest

from tickvault.llm import line_dedup, mixing, simhash, toxicity

NAMES = ["_id", "_group", "_copies", "_lines", "_removed", "_digest", "_HELPER0", "_helper1", "line", "first", "copies", "fingerprint", "node"]


@pytest.mark.parametrize("stage", [
    line_dedup.dedup_lines, simhash.keep_first, lambda docs: mixing.mixed_documents(docs, [1], 1.0, 1.0),
    lambda docs: toxicity.clean_documents(docs, toxicity.Tagger({"grumblefool": 12.0}, scale=(-4.0, 8.0)))])
def test_further_columns_are_kept(spark, stage):
    texts = ["the first document has its own words", "another one speaks of something else entirely", None]
    rows = [(i, text, "x", *[i * 100 + k for k in range(len(NAMES))]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id bigint, text string, source string", *[f"`{n}` int" for n in NAMES]]))
    got = {r[0]: tuple(r) for r in stage(docs).collect()}
    assert {0, 1} <= set(got) and all(row == rows[i] for i, row in got.items())
