"""The operators applied with production parameters to the tables of a folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm import clustering, codes, line_dedup, mixing, packing, passages, quality, repeats, sharding, simhash, spots, topk, toxicity
from tickvault.llm.common import documents
from tickvault.llm.labelled import held_out
from tickvault.llm.vectors import whole_vectors


def tokenizer_files(folder: str | None = None) -> tuple[str, str]:
    """Paths of the byte-level vocabulary and its merge ranks in ``folder`` (default: TOKENIZER_DIR)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "byte_bpe_50k.tiktoken")


def vector_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard out of 40, shards being near equal in bytes."""
    return sharding.shard_documents(documents(spark, base), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "tokens")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pieces in sequences of 1024 tokens, with a checksum of the ids in place of the ids."""
    return packing.pack_documents(documents(spark, base), *tokenizer_files(), 1024, 2, F.crc32("ids").alias("ids_crc32")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of 150% of all words takes from each document, its sources weighted 3, 1, 2 in turn."""
    return mixing.mix_sources(documents(spark, base), [3, 1, 2], 1.5, 2.0).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint over four-word shingles and its group of near duplicates (4 bits)."""
    return simhash.near_duplicates(documents(spark, base), 4, 4)


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding, in whole 256ths of each component."""
    rows = spark.read.parquet(os.path.join(base, "embeddings.parquet"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = rows.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return topk.top_k(scaled, scaled.where("vec_id % 50 = 0"), 5)


def labels(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base, "labels.parquet"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity score and toxic spans, learnt from the labels that are not held out."""
    docs = documents(spark, base)
    scored = toxicity.score_documents(docs, toxicity.fit_tagger(docs, labels(spark, base)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def quality_grades(spark: SparkSession, base: str) -> DataFrame:
    """Every document's expected quality grade and whether it is selected, learnt from the labels that are not held out."""
    docs = documents(spark, base)
    return quality.grade_documents(docs, quality.fit_grader(docs, labels(spark, base)))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the bytes of 100-byte passages that also start earlier."""
    return repeats.remove_repeats(documents(spark, base), 100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def distinct_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without the lines that nearly repeat an earlier line."""
    return line_dedup.dedup_lines(documents(spark, base)).select("doc_id", "text")


def spot_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Every document's spot-signature fingerprint, compared with its edited text's and the next document's."""
    return spots.compare_edited(documents(spark, base))


def embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The embeddings in whole 1024ths of each component."""
    return whole_vectors(spark.read.parquet(os.path.join(base, "embeddings.parquet")), "embedding", 1024)


def shared_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the words of 13-word passages that a document with a smaller id holds."""
    return passages.remove_shared(documents(spark, base), 13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Eight clusters of the 64-component embeddings after ten rounds, started from vectors picked by a hash of their id."""
    vectors = embeddings(spark, base).where(F.size("vector") == 64)
    picked = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    return clustering.cluster_vectors(vectors, clustering.first_centroids(vectors, 8, picked), 10)


def vector_codes(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding as a four-byte code, with its error and that of all embeddings with its label."""
    coded, codebooks = codes.compress_vectors(embeddings(spark, base), 4, 256, 4)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
