"""Tag toxic spans with a linear-chain conditional random field and score documents by its marginals."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.common import Scratch
from tickvault.llm.labelled import labelled_sample

# Thai to Lao, Burmese, Khmer, kana, and Chinese characters: written without spaces, so other letters next to them are words of their own.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
LETTERS = re.compile(rf"[^\W\d_{UNSPACED}]+|(?:(?=[{UNSPACED}])[^\W\d_])+")
STEMS = (3, 4, 5, 6)
REACH = 4  # tokens on each side of a tagged word in a training window
LONG = 200  # characters from which a token is text without white space
GAPS = 512  # runs of plain tokens beyond this length have forgotten what came before


def units(word: str) -> list[str]:
    """The parts of a lower-case word that can carry a weight: its stems (``ab-``) and the word itself."""
    return [word[:n] + "-" for n in STEMS if len(word) >= n] + [word]


@dataclass
class Tagger:
    """Weights of the field: per word part, plain-token bias and transitions between clean (0) and toxic (1)."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -6.0
    moves: tuple = ((0.0, 0.0), (0.0, 0.0))
    scale: tuple = (-4.0, 0.0)  # intercept and slope from the noisy-or of the marginals to the document's score
    seen: dict[str, float] = field(default_factory=dict, repr=False)

    def weigh(self, token: str) -> float:
        """Weight of a raw token for the toxic state beyond the bias; 0 for plain tokens.

        Short tokens are weighed by all their letter runs and remembered. Long ones are
        text without white space and weigh as much as their heaviest run, so that
        chance stems in long codes do not add up.
        """
        if len(token) >= LONG:
            return max((self.weigh_runs([run]) for run in set(LETTERS.findall(token.lower()))), default=0.0)
        found = self.seen.get(token)
        if found is None:
            if len(self.seen) > 1_000_000:
                self.seen.clear()
            found = self.seen[token] = self.weigh_runs(LETTERS.findall(token.lower()))
        return found

    def weigh_runs(self, runs: list[str]) -> float:
        return sum(self.weights.get(u, 0.0) for u in sorted({u for run in runs for u in units(run)}))

    def marginals(self, extra: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the tokens that carry weight, and each one's probability to be toxic.

        Forward-backward over the whole text. A run of plain tokens is one power of
        the same matrix, so only weighted tokens cost a step.
        """
        places = np.flatnonzero(extra)
        if not len(places):
            return places, np.zeros(0)
        powers = self.powers()
        gaps = np.minimum(np.diff(places, prepend=-1) - 1, GAPS)
        tail = min(len(extra) - 1 - int(places[-1]), GAPS)
        moves = np.exp(np.array(self.moves))
        forward = np.zeros((len(places), 2))
        state = np.ones(2)
        for i, gap in enumerate(gaps):
            state = state @ powers[gap] @ (moves if places[i] else np.eye(2))
            state = state * (1.0, np.exp(min(50.0, extra[places[i]] + self.bias)))
            state = forward[i] = state / state.sum()
        backward = np.ones((len(places), 2))
        state = powers[tail] @ np.ones(2)
        for i in range(len(places) - 1, -1, -1):
            backward[i] = state / state.sum()
            emit = backward[i] * (1.0, np.exp(min(50.0, extra[places[i]] + self.bias)))
            state = powers[gaps[i]] @ (moves @ emit)
        both = forward * backward
        return places, both[:, 1] / both.sum(1)

    def powers(self) -> np.ndarray:
        if not hasattr(self, "_powers"):
            step = np.exp(np.array(self.moves)) * (1.0, np.exp(self.bias))
            table = [np.eye(2)]
            for _ in range(GAPS):
                table.append(table[-1] @ step)
                table[-1] = table[-1] / table[-1].sum()
            self._powers = np.array(table)
        return self._powers

    def tag(self, text: str) -> tuple[float, list[tuple[int, int]]]:
        """The document's score and the character spans of tokens more likely toxic than not."""
        tokens = text.split()
        places, toxic = self.marginals(np.fromiter(map(self.weigh, tokens), float, len(tokens)))
        any_toxic = -np.expm1(np.log1p(-np.minimum(toxic, 1 - 1e-12)).sum()) if len(toxic) else 0.0
        score = 1 / (1 + np.exp(-(self.scale[0] + self.scale[1] * any_toxic)))
        spans: list[tuple[int, int]] = []
        marked = set(places[toxic >= 0.5].tolist())
        if marked:
            last = -2
            for k, match in enumerate(re.finditer(r"\S+", text)):
                if k in marked:
                    spans = [*spans[:-1], (spans[-1][0], match.end())] if last == k - 1 else [*spans, match.span()]
                    last = k
        return float(score), spans


def fit_chain(features: np.ndarray, toxic: np.ndarray, count: int, rounds: int = 150, rate: float = 0.3, decay: float = 1e-4):
    """Weights, bias and transitions of greatest likelihood for labelled token windows.

    ``features`` (windows, tokens, parts) holds numbers of word parts, ``count`` where
    there is none; ``toxic`` (windows, tokens) holds the token labels.
    """
    size, length, _ = features.shape
    theta = np.zeros(count + 1 + 1 + 4)  # parts, padding, bias, transitions
    theta[count + 1] = -2.0
    speed = np.full(len(theta), 1e-8)
    pairs = toxic[:, :-1] * 2 + toxic[:, 1:]
    for _ in range(rounds):
        emit = np.zeros((size, length, 2))
        emit[:, :, 1] = theta[features].sum(2) + theta[count + 1]
        move = theta[-4:].reshape(2, 2)
        ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, length):
            ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + move, axis=1) + emit[:, t]
        for t in range(length - 2, -1, -1):
            behind[:, t] = np.logaddexp.reduce(move + (emit[:, t + 1] + behind[:, t + 1])[:, None], axis=2)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        single = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None])
        joint = np.exp(ahead[:, :-1, :, None] + move + (emit[:, 1:] + behind[:, 1:])[:, :, None] - total[:, None, None, None])
        off = toxic - single
        slope = np.zeros_like(theta)
        slope[: count + 1] = np.bincount(features.ravel(), np.repeat(off.ravel(), features.shape[2]), count + 1)
        slope[count + 1] = off.sum()
        slope[-4:] = np.bincount(pairs.ravel().astype(int), minlength=4) - joint.sum((0, 1)).ravel()
        slope = slope / size - decay * theta
        slope[count] = 0.0
        speed += slope**2
        theta += rate * slope / np.sqrt(speed)
    return theta[:count], float(theta[count + 1]), theta[-4:].reshape(2, 2)


def stems(length: int) -> Column:
    """The stems of one length of the column ``words``."""
    return F.transform(F.filter("words", lambda w: F.length(w) >= length), lambda w: F.concat(F.substring(w, 1, length), F.lit("-")))


def fit_tagger(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_units: int = 4096, windows: int = 4) -> Tagger:
    """Fit the field from document labels (doc_id, toxic) on at most ``max_rows`` labelled documents.

    A token counts as toxic when its document is labelled so and the token has a word
    part that is found, among the sampled documents, nearly only in toxic ones. For
    that count, copies count once: documents that share the lowest hash of their
    three-word sequences, and half of all these sequences. Each document gives up to ``windows`` windows of tokens. With
    no toxic label every document gets the same low score.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    sample = scratch.save(labelled_sample(docs, labels, "toxic", max_rows), "sample")
    sequence = sample.select("label", F.regexp_extract_all(F.lower("text"), F.lit(rf"[\p{{L}}&&[^{UNSPACED}]]+|[\p{{L}}&&[{UNSPACED}]]+"), F.lit(0)).alias("words"))
    triples = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    sequence = sequence.withColumn("triples", F.array_distinct(triples)).withColumn("low", F.coalesce(F.array_min("triples"), F.lit(0)))
    first = sequence.groupBy("label", "low").agg(F.max("triples").alias("first"))
    copy = 3 * F.size(F.array_intersect("triples", "first")) >= F.size("triples") + F.size("first")
    single = (
        sequence.join(first, ["label", "low"]).withColumn("own", F.when(~copy, F.xxhash64("triples")))
        .groupBy("label", "low", "own").agg(F.array_distinct(F.max("words")).alias("words"))
    )
    counted = single.select("label", F.explode(F.array_distinct(F.concat("words", *map(stems, STEMS)))).alias("unit")).groupBy("unit").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    sizes = single.agg(F.coalesce(F.sum("label"), F.lit(0)), F.coalesce(F.sum(1 - F.col("label")), F.lit(0))).first()
    if not sizes[0]:
        return Tagger()
    least = max(2, sizes[0] // 200)
    rare = (F.col("toxic") >= least) & (F.col("clean") * 19.0 * sizes[0] <= F.col("toxic") * float(max(1, sizes[1])))
    chosen = [r.unit for r in counted.where(rare).orderBy(F.desc("toxic"), "unit").limit(max_units).collect()]
    number = {u: i for i, u in enumerate(sorted(chosen))}
    count, parts = len(number), len(STEMS) + 1

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["label"]):
                tokens = text.split()
                known = [[number[u] for run in LETTERS.findall(t.lower())[:1] for u in units(run) if u in number] for t in tokens]
                hits = [i for i, found in enumerate(known) if found]
                for centre in hits[:windows] or [len(tokens) // 2]:
                    span = [known[i] if 0 <= i < len(tokens) else [] for i in range(centre - REACH, centre + REACH + 1)]
                    rows.append(([x for found in span for x in (*found, *[count] * (parts - len(found)))], [int(bool(f) and label > 0) for f in span]))
            yield pd.DataFrame(rows, columns=["features", "tags"])

    cuts = sample.mapInPandas(cut, "features array<int>, tags array<int>").toPandas()
    shape = (len(cuts), 2 * REACH + 1)
    weights, bias, moves = fit_chain(np.stack(cuts["features"]).reshape(*shape, parts), np.stack(cuts["tags"]).astype(float), count)
    tagger = Tagger(dict(zip(sorted(chosen), weights.tolist())), bias, tuple(map(tuple, moves.tolist())), (0.0, 1.0))

    # From the noisy-or of the marginals to a probability: one logistic curve over the sampled documents.
    raw = score_documents(sample, tagger).select("doc_id", "score").join(sample.select("doc_id", "label"), "doc_id").toPandas()
    noisy, label = np.log(raw["score"] / (1 - raw["score"])).to_numpy(), (raw["label"] > 0).to_numpy(float)
    level, slope = 0.0, 1.0
    for _ in range(50):  # Newton steps with a light pull to zero
        p = 1 / (1 + np.exp(-(level + slope * noisy)))
        w = p * (1 - p)
        g = np.array([(label - p).sum() - level * 0.1, ((label - p) * noisy).sum() - slope * 0.1])
        h = np.array([[w.sum() + 0.1, (w * noisy).sum()], [(w * noisy).sum(), (w * noisy**2).sum() + 0.1]])
        level, slope = np.array([level, slope]) + np.linalg.solve(h, g)
    tagger.scale = (float(level), float(slope))
    tagger.seen.clear()
    return tagger


def score_documents(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """One row per row of ``docs``: doc_id, score (0 to 1) and the character spans tagged as toxic.

    The whole text is read. Null and empty texts get the score of a text without
    toxic words and no spans; repeated rows repeat; an empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = model.value
        for batch in batches:
            found = [own.tag(t or "") for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "score": [s for s, _ in found],
                "spans": [[{"start": a, "stop": b} for a, b in spans] for _, spans in found],
            })

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, score double, spans array<struct<start: int, stop: int>>")


def clean_documents(docs: DataFrame, tagger: Tagger, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents whose score reaches ``threshold``."""
    model = docs.sparkSession.sparkContext.broadcast(tagger)
    score = F.pandas_udf(lambda texts: texts.map(lambda t: model.value.tag(t or "")[0]).astype(float), "double")
    return docs.where(score("text") < threshold)
