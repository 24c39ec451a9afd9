"""Document fingerprints from spot signatures: chains of content words that follow common words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.common import Scratch, release_shuffles

# Common words of English, French, German and Spanish that open a chain and are skipped within it.
ANCHORS = (
    "the of and to in is that for was with "
    "le la les et des une est dans que pour "
    "der die das und ist den von mit ein nicht "
    "el los las una por con del se no y"
).split()


def spot_signatures(text: Column, anchors: list[str] = ANCHORS, chain: int = 2) -> Column:
    """The set of a text's spot signatures, as sorted 32-bit numbers.

    Each anchor opens a chain of the next ``chain`` content words; anchors in between
    are skipped. Case and signs other than letters and digits do not count. In a text with
    fewer than four chains every word is a signature; a null text counts as empty.
    """
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    words = F.regexp_replace(words, " {2,}", " ")
    # " the old man of the sea " becomes " ^old man ^sea ". Each word is replaced on its
    # own: a repeated group would recurse once for each word of a long run.
    marked = F.regexp_replace(F.regexp_replace(words, rf"(?<= )(?:{'|'.join(anchors)}) ", "^"), r"\^+", "^")
    chains = F.regexp_extract_all(marked, F.lit(r"\^(?=([^ ]+(?: [^ ]+){%d}) )" % (chain - 1)), F.lit(1))
    chains = F.when(F.size(chains) >= 4, chains).otherwise(F.split(F.trim(words), " "))
    return F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.xxhash64(F.translate(c, "^", "")).bitwiseAND(0xFFFFFFFF))))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 where their lengths alone keep it below ``least``."""
    shared = F.size(F.array_intersect(a, b))
    exact = shared / (F.size(a) + F.size(b) - shared)
    if least <= 0:
        return exact
    return F.when(F.least(F.size(a), F.size(b)) >= least * F.greatest(F.size(a), F.size(b)) - 1e-9, exact).otherwise(0.0)


def as_text(signatures: Column) -> Column:
    """A signature set as one string, eight hex digits for each signature."""
    return F.array_join(F.transform(signatures, lambda s: F.lower(F.lpad(F.hex(s), 8, "0"))), "")


def similar_documents(sets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs (a, b, likeness) of ``sets`` (doc_id, signatures) that are similar and differ; a < b.

    Equal sets are represented by their smallest doc_id. Sets are partitioned by
    length: each partition spans a factor of ``threshold``, so similar sets lie in the
    same or in neighbouring partitions. There, only sets that share one of their
    first signatures are compared.
    """
    single = sets.where(F.size("signatures") > 0).groupBy("signatures").agg(F.min("doc_id").alias("doc_id"))
    size = F.size("signatures")
    single = single.withColumn("part", F.floor(F.log(size.cast("double")) / F.log(F.lit(1 / threshold))))
    first = F.slice("signatures", 1, size - F.ceil(size * threshold - 1e-9).cast("int") + 1)
    posted = single.withColumn("signature", F.explode(first))
    near = posted.withColumn("part", F.explode(F.array(F.col("part"), F.col("part") + 1)))
    a, b = posted.alias("a"), near.alias("b")
    found = a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.signature") == F.col("b.signature")) & (F.col("a.doc_id") != F.col("b.doc_id")))
    return (
        found.select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b"),
                     likeness(F.col("a.signatures"), F.col("b.signatures"), threshold).alias("likeness"))
        .where(F.col("likeness") >= threshold - 1e-9).distinct()
    )


def next_documents(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """(doc_id, next_id, n_chars): the next smaller doc_id of each, after the smallest the largest."""
    sized = docs.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.length(F.coalesce("text", F.lit("")))).cast("bigint").alias("n_chars"))
    ranged = scratch.save(sized.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "ranged")
    # One row per range: where the range below it ends.
    ends = ranged.groupBy("part").agg(F.max("doc_id").alias("end"))
    below = ends.select("part", F.coalesce(
        F.lag("end").over(Window.orderBy("part")), F.max("end").over(Window.partitionBy())).alias("below"))
    before = F.lag("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return scratch.save(
        ranged.withColumn("before", before).join(F.broadcast(below), "part")
        .select("doc_id", F.coalesce("before", "below").alias("next_id"), "n_chars"), "next")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited text, whose last third comes from the next document.

    The edited text replaces the last third of the code points (rounded down) with the
    first as many, or all, of the document with the next smaller doc_id; the largest
    follows the smallest. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the edited text and to
    the next document). Null texts count as empty; rows without doc_id are left out;
    of rows that repeat a doc_id one serves as the next document.
    """
    scratch = Scratch(docs.sparkSession, "spots")
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    links = next_documents(texts, scratch)
    release_shuffles(docs.sparkSession)
    # What a document hands to the one before it: the start of its text, and its signatures.
    asked = links.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("reader"), F.floor(F.col("n_chars") / 3).cast("int").alias("part"))
    handed = texts.join(asked.hint("shuffle_hash"), "doc_id").select(
        F.col("reader").alias("doc_id"), F.substring("text", F.lit(1), F.col("part")).alias("start"), spot_signatures(F.col("text")).alias("next_spots"))
    handed = handed.groupBy("doc_id").agg(F.min(F.struct("start", "next_spots")).alias("next")).select("doc_id", "next.*")
    third = F.floor(F.col("n_chars") / 3).cast("int")
    # Both joins take the same columns of the texts by doc_id, so Spark shuffles the texts once.
    own = texts.join(handed.hint("shuffle_hash"), "doc_id").withColumn("n_chars", F.length("text").cast("bigint"))
    own = own.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third), F.substring("start", F.lit(1), third)))
    own = own.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), spot_signatures(F.col("text")).alias("spots"),
                     spot_signatures(F.col("edited")).alias("edited_spots"), "next_spots")
    return own.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("spots")).alias("fingerprint"), as_text(F.col("edited_spots")).alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"), likeness(F.col("spots"), F.col("next_spots")).alias("near_next"))
