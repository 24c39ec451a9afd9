"""Prepare a document corpus for language-model training.

Documents that a tagger finds toxic go, lines that nearly repeat an earlier line
are removed, one document of each group of near duplicates stays, the sources are
mixed to target weights, and the result is packed into token sequences. Each stage
takes (spark, docs, base) and works on all that the one before it kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickvault.llm import line_dedup, mixing, packing, simhash, toxicity
from tickvault.llm.common import Scratch, documents
from tickvault.llm.queries import labels, tokenizer_files


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the tagger, learnt from the labels in ``base``, does not score as toxic."""
    return toxicity.clean_documents(docs, toxicity.fit_tagger(docs, labels(spark, base)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return line_dedup.dedup_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return simhash.keep_first(docs, 4, 4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return mixing.mixed_documents(docs, [3, 1, 2], 1.5, 2.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pieces of documents with their token ids, sequence and place in it."""
    return packing.pack_documents(docs, *tokenizer_files(), 1024, 2)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_to_weights),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents in ``base``; each stage's result is written before the next one reads it."""
    scratch = Scratch(spark, "corpus")
    docs = documents(spark, base)
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, base), f"stage-{number}")
        if number:
            scratch.drop(f"stage-{number - 1}")
    return docs
