"""Grade documents with an ordinal cumulative-link regression on hashed text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pandas as pd
import xxhash
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tickvault.llm.common import Scratch
from tickvault.llm.labelled import labelled_sample

LONGEST = 64  # characters of a token
CLASSES = ((re.compile(r"[^\W\d_]+"), ""), (re.compile(r"\d+"), "0"))


def shape(token: str) -> str:
    """How a token is written: upper case (A), capitalised (Aa), other letters (a), digits (0), and its other signs."""
    letters = "".join(c for c in token if c.isalpha())
    case = "" if not letters else "A" if letters.isupper() and len(letters) > 1 else "Aa" if letters[0].isupper() else "a"
    for pattern, sign in CLASSES:
        token = pattern.sub(sign, token)
    return case + token


@dataclass
class Grader:
    """``P(grade <= k) = logistic(thresholds[k] - weights . x)`` with one weight vector for all grades."""

    weights: np.ndarray
    thresholds: np.ndarray
    seen: dict[str, tuple[int, int]] = field(default_factory=dict, repr=False)

    def places(self, token: str) -> tuple[int, int]:
        """Hash buckets of a token's word and of its shape; bucket 0 is kept for repeated words."""
        found = self.seen.get(token)
        if found is None:
            if len(self.seen) > 1_000_000:
                self.seen.clear()
            room = len(self.weights) - 1
            found = self.seen[token] = tuple(
                1 + xxhash.xxh64_intdigest(x.encode("utf-8", "surrogatepass")) % room for x in ("w" + token.lower(), "s" + shape(token)))
        return found

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Buckets and their shares of the text's tokens."""
        tokens = text.split()
        if tokens and len(max(tokens, key=len)) > LONGEST:
            # Text without white space is read in pieces, all of it.
            tokens = [t[i:i + LONGEST] for t in tokens for i in range(0, len(t), LONGEST)]
        if not tokens:
            return np.zeros(0, int), np.zeros(0)
        # Every distinct token is hashed once.
        codes, distinct = pd.factorize(np.array(tokens, dtype=object))
        counts = np.bincount(codes)
        buckets = np.array([self.places(t) for t in distinct])
        repeated = sum(map(eq, tokens, tokens[1:]))
        return np.r_[0, buckets[:, 0], buckets[:, 1]], np.r_[repeated, counts, counts] / len(tokens)

    def above(self, text: str) -> np.ndarray:
        """Probability of a grade above each threshold."""
        places, shares = self.features(text)
        return 1 / (1 + np.exp(self.thresholds - self.weights[places] @ shares))


def pack(rows: Iterator[Row]) -> Iterator[tuple[np.ndarray, ...]]:
    """All hashed documents of a partition as one block: row, place and share of each feature, and the rows' grades."""
    held = [(np.frombuffer(r.places, np.int32), np.frombuffer(r.shares, np.float32), r.label) for r in rows]
    if held:
        places, shares, grade = zip(*held)
        row = np.repeat(np.arange(len(held), dtype=np.int32), [len(p) for p in places])
        yield row, np.concatenate(places), np.concatenate(shares), np.array(grade)


def slopes(block: tuple[np.ndarray, ...], weights: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Slope of a block's log-likelihood in each weight, then in each threshold."""
    row, place, share, grade = block
    size, grades = len(grade), len(thresholds) + 1
    pull = np.bincount(row, weights[place] * share, size)
    edge = np.r_[-np.inf, thresholds, np.inf]
    with np.errstate(over="ignore"):
        at = 1 / (1 + np.exp(-(edge[None] - pull[:, None])))
    low, high = at[np.arange(size), grade], at[np.arange(size), grade + 1]
    chance = np.maximum(high - low, 1e-12)
    dlow, dhigh = low * (1 - low) / chance, high * (1 - high) / chance
    return np.r_[
        np.bincount(place, (dlow - dhigh)[row] * share, len(weights)),
        np.bincount(grade, dhigh, grades)[:-1] - np.bincount(grade, dlow, grades)[1:],
    ]


def fit_grades(blocks: RDD, counts: np.ndarray, width: int, rounds: int = 300, rate: float = 0.5, decay: float = 1e-5) -> Grader:
    """Fit weights and ordered thresholds by gradient steps on the likelihood of the grades in ``blocks``.

    ``counts`` has the number of documents of each grade. Every step sums the blocks'
    slopes, so the driver holds weights only.
    """
    total = counts.sum()
    weights = np.zeros(width)
    below = (counts.cumsum()[:-1] / total).clip(1e-3, 1 - 1e-3)
    thresholds = np.log(below / (1 - below))
    speed, speed_t = np.full(width, 1e-10), np.full(len(thresholds), 1e-10)
    for _ in range(rounds):
        model = blocks.context.broadcast((weights, thresholds))
        slope, slope_t = np.split(blocks.map(lambda block, model=model: slopes(block, *model.value)).reduce(np.add) / total, [width])
        model.destroy()
        slope = slope - decay * weights
        speed += slope**2
        speed_t += slope_t**2
        weights += rate * slope / np.sqrt(speed)
        thresholds = np.maximum.accumulate(thresholds + 0.1 * slope_t / np.sqrt(speed_t))
    return Grader(weights, thresholds)


def fit_grader(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 8000, width: int = 1 << 16) -> Grader:
    """Fit on the graded ratings (doc_id, ``label`` from 0 up) of at most ``max_rows`` documents.

    The sample's hashed words stay in Spark, in blocks of at least about 500 documents.
    Any number of grades is allowed; with fewer than two, every document gets the grade seen.
    """
    spark = docs.sparkSession
    sample = Scratch(spark, "quality").save(labelled_sample(docs, labels, label, max_rows), "sample")
    blank = Grader(np.zeros(width), np.zeros(0))
    seen = {r.grade: r["count"] for r in sample.groupBy(F.greatest("label", F.lit(0)).alias("grade")).count().collect()}
    counts = np.array([seen.get(k, 0) for k in range(max(seen, default=0) + 1)])
    if len(counts) < 2:
        return blank

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                places, shares = blank.features(text)
                places, own = np.unique(places, return_inverse=True)
                rows.append((places.astype(np.int32).tobytes(), np.bincount(own, shares, len(places)).astype(np.float32).tobytes()))
            yield pd.DataFrame(rows, columns=["places", "shares"]).assign(label=batch["label"].clip(lower=0).to_numpy())

    parts = int(max(1, min(spark.sparkContext.defaultParallelism, counts.sum() // 500)))
    hashed = sample.mapInPandas(run, "places binary, shares binary, label int").repartition(parts)
    blocks = hashed.rdd.mapPartitions(pack).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_grades(blocks, counts, width)
    finally:
        blocks.unpersist()


def grade_documents(docs: DataFrame, grader: Grader, grade: int = 1, least: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: doc_id, expected_grade, tail (chance of ``grade`` or more) and keep (tail at least ``least``).

    Whole texts are read. Null and empty texts are graded by the thresholds alone;
    repeated rows repeat; an empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(grader)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            above = [model.value.above(t or "") for t in batch["text"]]
            tail = np.array([1.0 if grade < 1 else a[grade - 1] if len(a) >= grade else 0.0 for a in above], float)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "expected_grade": np.array([a.sum() for a in above], float), "tail": tail, "keep": tail >= least})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, expected_grade double, tail double, keep boolean")
