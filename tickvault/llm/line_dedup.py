"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words. Two sets with Jaccard similarity of at least t and
n words in one of them share a word among its rarest ``n - ceil(t n) + 1``, and in the
shorter one among its rarest ``n - ceil(2 t n / (1 + t)) + 1``, so only these are joined. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.common import Scratch, free_names, release_shuffles

COUNTERS = 4  # counts in a row of the frequency table, so that its keys stay few enough to be summed up fast
BUCKETS = COUNTERS << 16
WORDS = 2  # 64-bit numbers that mark a line's words: enough to tell lines of a hundred words apart
SHARES = 4  # shares of all words that are joined one after the other
FREQUENT = 256  # so many lines with the same rare word are compared with each other without a first guess


def rarity(docs: DataFrame) -> Column:
    """An array with a number from 0 to 63 for each hash bucket of words, in the top bits: the logarithm of its count.

    Every word of the corpus is counted; the table has ``BUCKETS`` entries whatever its size.
    """
    words = docs.select(F.explode(F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " ")).alias("word")).where("word <> ''")
    bucket = F.xxhash64("word").bitwiseAND(BUCKETS - 1)
    counted = words.select((bucket.bitwiseAND(BUCKETS // COUNTERS - 1)).alias("row"), F.shiftright(bucket, 16).alias("counter")).groupBy("row").agg(
        *[F.count_if(F.col("counter") == i).alias(f"count{i}") for i in range(COUNTERS)]).toPandas()
    counts = np.ones((COUNTERS, BUCKETS // COUNTERS))
    for i in range(COUNTERS):
        counts[i, counted["row"].to_numpy(int)] = np.maximum(1, counted[f"count{i}"].to_numpy(float))
    ranks = (np.log2(counts) * (63 / np.log2(max(2, counts.max())))).astype(int).ravel()
    return F.split(F.lit(",".join(map(str, ranks.tolist()))), ",").cast("array<tinyint>")


def word_hashes(line: Column) -> Column:
    """The hashes of a line's distinct words."""
    hashes = F.transform(F.split(line, " "), lambda word: F.xxhash64(word))
    return F.array_distinct(F.array_remove(hashes, F.xxhash64(F.lit(""))))


def rarest_first(hashes: Column, ranks: Column) -> Column:
    """Sorted numbers of the words with these hashes: the rank in 6 bits, then 57 bits of the hash."""
    def ranked(key: Column) -> Column:
        rank = F.coalesce(F.get(ranks, key.bitwiseAND(BUCKETS - 1).cast("int")), F.lit(0).cast("tinyint"))
        return F.shiftleft(rank.cast("bigint"), 57).bitwiseOR(F.shiftrightunsigned(key, 7))

    return F.sort_array(F.transform(hashes, ranked))


def bits(number: int) -> Column:
    """One of ``WORDS`` 64-bit numbers in which each of the line's ``hashes`` that belongs to it flips a bit."""
    def flip(found: Column, key: Column) -> Column:
        own = (key if number else F.bitwise_not(key)).bitwiseAND(1)
        return found.bitwiseXOR(F.call_function("shiftleft", own, F.hash(key)))

    return F.aggregate("hashes", F.lit(0).cast("bigint"), flip)


def distinct_words(line: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(line, " "), ""))


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, line): numbers, from 0, of the lines that are similar to an earlier line.

    Earlier is a smaller doc_id, or the same document and a smaller number. Every
    line with an earlier match counts, also when that match is removed itself. Lines
    with equal word sets are represented by the first of them in the join. Lines
    without words are similar to none.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "lines")

    def step(df: DataFrame, name: str) -> DataFrame:
        saved = scratch.save(df, name)
        release_shuffles(spark)
        return saved

    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    ranks = rarity(docs)
    rare = F.slice("keys", 1, F.col("n") - F.ceil(F.col("n") * threshold - 1e-9).cast("int") + 1)
    lines = step(
        docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "words"))
        .select("doc_id", "line", word_hashes(F.col("words")).alias("hashes"))
        .select("doc_id", "line", F.size("hashes").alias("n"), rarest_first(F.col("hashes"), ranks).alias("keys"), *[bits(i).alias(f"bits{i}") for i in range(WORDS)])
        .select("doc_id", "line", "n", F.xxhash64("keys").alias("same"), *[f"bits{i}" for i in range(WORDS)], rare.alias("rare")), "lines").where("n > 0")

    place = F.struct("doc_id", "line")
    equal = step(lines.groupBy("same", "n", "bits0").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("lines"))
                 .where("lines > 1").drop("lines"), "equal")
    judged = lines.join(equal, ["same", "n", "bits0"], "left")
    copies = step(judged.where(place > F.col("first")).select("doc_id", "line"), "copies")
    # One word more or less already makes the shortest lines dissimilar, so only equal sets match them.
    single = step(judged.where((F.col("first").isNull() | (place == F.col("first"))) & (F.col("n") >= threshold * (F.col("n") + 1) - 1e-9))
                  .drop("same", "first"), "single")
    scratch.drop("lines")
    scratch.drop("equal")

    # The shorter of two similar lines has a common word among so many of its rarest words, the longer one among all in "rare".
    rarest = F.col("n") - F.ceil(F.col("n") * (2 * threshold / (1 + threshold)) - 1e-9).cast("int") + 1

    def posted(rows: DataFrame, share: int) -> DataFrame:
        """A row for each rare word of each line, for one of ``SHARES`` shares of all words."""
        return rows.select(*[c for c in rows.columns if c != "rare"], F.posexplode("rare").alias("at", "word")).where(
            F.shiftright("word", 24).bitwiseAND(SHARES - 1) == share)

    def of(side: str, name: str) -> Column:
        return F.col(f"{side}.{name}")

    def before(a: str, b: str, *names: str) -> Column:
        """Whether the columns ``names`` of ``a``, in this order, are less than those of ``b``."""
        first, *rest = names
        less = of(a, first) < of(b, first)
        return less | ((of(a, first) == of(b, first)) & before(a, b, *rest)) if rest else less

    def alike(a: str, b: str) -> Column:
        """Whether lines ``a`` and ``b`` may be similar, given a common word at their places ``at``."""
        total = of(a, "n") + of(b, "n")
        overlap = threshold / (1 + threshold) * total - 1e-9  # words that similar lines share at least
        apart = sum((F.bit_count(of(a, f"bits{i}").bitwiseXOR(of(b, f"bits{i}"))) for i in range(WORDS)), F.lit(0))
        return (
            # Length, position, and words found in one line only (by the bits that they flip).
            (F.least(of(a, "n"), of(b, "n")) >= threshold * F.greatest(of(a, "n"), of(b, "n")) - 1e-9)
            & (F.least(of(a, "n") - of(a, "at"), of(b, "n") - of(b, "at")) >= overlap)
            & (apart <= total - 2 * overlap)
        )

    a, b = F.struct("a.doc_id", "a.line"), F.struct("b.doc_id", "b.line")

    def guess(share: int) -> DataFrame:
        """Lines with the first line of each length that has the same frequent word among its rare ones."""
        rows = step(posted(single, share).join(frequent, "word"), f"frequent-{share}")
        head = F.min(F.struct("doc_id", "line", "at", *[f"bits{i}" for i in range(WORDS)])).alias("head")
        heads = rows.groupBy("word", "n").agg(head).select("word", "n", "head.*")
        return rows.alias("a").join(heads.alias("b"), (of("a", "word") == of("b", "word")) & before("b", "a", "doc_id", "line") & alike("a", "b")).select(
            a.alias("later"), b.alias("earlier"))

    def compare(share: int) -> DataFrame:
        """Open lines with every earlier line that may be similar."""
        rows = posted(judged, share)
        short = rows.where(F.col("at") < rarest)
        swapped = before("a", "b", "doc_id", "line")
        return rows.alias("a").join(
            short.alias("b"), (of("a", "word") == of("b", "word")) & before("b", "a", "n", "doc_id", "line") & alike("a", "b")
            & F.when(swapped, of("b", "open")).otherwise(of("a", "open"))
        ).select(F.when(swapped, b).otherwise(a).alias("later"), F.when(swapped, a).otherwise(b).alias("earlier"))

    def similar(pairs_of: Callable[[int], DataFrame], name: str, read: tuple[str, ...] = ()) -> DataFrame:
        """The later lines of all pairs (later, earlier) whose whole word sets are similar.

        The shares of words are joined one after the other, so that the shuffle files of one share exist at a time.
        The tables ``read`` for the pairs are dropped before the texts are fetched.
        """
        parts = [step(pairs_of(share).distinct(), f"{name}-{share}") for share in range(SHARES)]
        for done in read:
            scratch.drop(done)
        pairs = reduce(DataFrame.union, parts).distinct()
        ends = pairs.select("later.*").union(pairs.select("earlier.*"))
        needed = ends.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
        texts = docs.join(needed.hint("shuffle_hash"), "doc_id").withColumn("text", F.split("text", "\n"))
        sets = step(
            texts.select("doc_id", F.explode(F.transform("lines", lambda i: F.struct(i.alias("line"), F.get("text", i).alias("words")))).alias("own"))
            .select(F.struct("doc_id", "own.line").alias("place"), "own.words", F.size(distinct_words(F.col("own.words"))).alias("n")), f"{name}-sets")
        both = pairs.join(sets.select(F.col("place").alias("later"), F.col("words").alias("x"), F.col("n").alias("nx")), "later").join(
            sets.select(F.col("place").alias("earlier"), F.col("words").alias("y"), F.col("n").alias("ny")), "earlier")
        # Jaccard similarity, written so that the common words are found once for each pair.
        shared = F.size(F.array_intersect(F.array_remove(F.split("x", " "), ""), F.split("y", " ")))
        found = step(both.where(shared * (1 + threshold) >= threshold * (F.col("nx") + F.col("ny")) - 1e-9).select("later.*").distinct(), name)
        for done in (f"{name}-sets", *[f"{name}-{share}" for share in range(SHARES)]):
            scratch.drop(done)
        return found

    # Most lines in large groups of near copies are similar to one of the first lines with the same rare word.
    # This settles the groups with a number of pairs that grows with the lines, not their square.
    held = single.select(F.explode(F.slice("rare", F.lit(1), rarest)).alias("word")).groupBy("word").count()
    frequent = step(held.where(F.col("count") > FREQUENT).select("word"), "frequent")
    removed, judged, read = copies, single.withColumn("open", F.lit(True)), "single"
    if not frequent.isEmpty():
        matched = similar(guess, "matched", tuple(f"frequent-{share}" for share in range(SHARES)))
        removed = copies.union(matched)
        settled = matched.withColumn("settled", F.lit(True))
        judged = step(single.join(settled, ["doc_id", "line"], "left").withColumn("open", F.col("settled").isNull()).drop("settled"), "judged")
        scratch.drop("single")
        read = "judged"
    return step(removed.union(similar(compare, "others", (read,))).distinct(), "removed")


def dedup_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with every line removed from ``text`` that is similar to an earlier line.

    Lines end at line feeds and words at spaces; case and punctuation count. Lines
    without words stay, and so do all documents, with an empty text if need be. Null texts stay null, and rows without doc_id stay as they
    are. Rows that share a doc_id lose the same line numbers.
    """
    own, removed, lines = free_names(docs, 3)
    gone = repeated_lines(docs, threshold).groupBy(F.col("doc_id").alias(own)).agg(F.collect_set("line").alias(removed))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    kept = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    joined = docs.join(gone.hint("shuffle_hash"), F.col("doc_id") == F.col(own), "left")
    text = F.when(F.col(removed).isNull() | F.col("text").isNull(), F.col("text")).otherwise(kept)
    # Only documents that lose a line are split.
    split = F.when(F.col(removed).isNotNull(), F.split("text", "\n"))
    return joined.withColumn(lines, split).withColumn("text", text).select(*docs.columns)
