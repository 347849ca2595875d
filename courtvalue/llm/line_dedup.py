"""Lines that nearly repeat an earlier line, by an exact set-similarity join.

A line's tokens are its distinct words, ordered by rarity. Two lines can only be similar if they share a token
among the first few of both. Lengths, positions of the shared token and a sketch of each set rule out nearly all
other pairs inside the join; the rest are verified on the full sets.

Large groups of near copies would meet in all their pairs there. So each line is first compared with a few lines
before it among those that share one of a few rare tokens. Only lines that repeat none of these are searched for in
the join, among all earlier lines. Of the lines found there the closest is verified first, and the others only if the
closest is not similar. Only Spark's own functions are used.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtvalue.session import new_run_dir, stored

#: Word frequencies are kept for so many groups of words, however many words there are. A power of two.
GROUPS = 32_768

#: Rare tokens by which a line meets lines before it, and how many of the first and of the last of these.
MEETINGS, BEFORE = 6, 3

PLACE = ["doc_id", "line"]


def words_of(line: Column) -> Column:
    spaced = functools.reduce(lambda t, blank: F.replace(t, F.lit(blank), F.lit(" ")), "\t\x0b\f\r", line)
    return F.array_remove(F.split(spaced, " "), "")


def _group(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(GROUPS - 1)).cast("int")


def rarity(docs: DataFrame) -> Column:
    """Array of frequency classes (powers of two) of word groups, counted over all texts, in the highest bits."""
    words = docs.select(F.explode(words_of(F.replace(F.lower("text"), F.lit("\n"), F.lit(" ")))).alias("w"))
    counts = {r.g: r.n for r in words.groupBy(_group(F.xxhash64("w")).alias("g")).agg(F.count("w").alias("n")).collect()}
    classes = ",".join(str(counts.get(g, 0).bit_length() << 56) for g in range(GROUPS))
    return F.split(F.lit(classes), ",").cast("array<long>")


def tokens(words: Column, classes: Column) -> Column:
    """Distinct words as numbers whose order is: rarest group first, then hash."""

    def token(hashed: Column) -> Column:
        return F.coalesce(F.get(classes, _group(hashed)), F.lit(0).cast("long")).bitwiseOR(F.shiftrightunsigned(hashed, 8))

    return F.array_distinct(F.sort_array(F.transform(F.transform(words, lambda w: F.xxhash64(w)), token)))


def lines_of(docs: DataFrame) -> DataFrame:
    """All lines with at least one word: doc_id, line (number from 0) and words."""
    lines = docs.select("doc_id", F.posexplode(F.split(F.lower("text"), "\n")).alias("line", "_t"))
    return lines.where(F.col("_t").rlike(r"[^ \t\x0b\f\r]")).select(*PLACE, words_of(F.col("_t")).alias("words"))


def sketch(tokens: Column, part: int) -> Column:
    """One half of a set's 128-bit sketch. Each token flips one bit, so two sketches differ in at most as many bits as the sets in tokens."""

    def flipped(found: Column, token: Column) -> Column:
        own = F.shiftright(token if part else F.bitwise_not(token), 6).bitwiseAND(F.lit(1).cast("long"))
        return found.bitwiseXOR(F.call_function("shiftleft", own, token.bitwiseAND(F.lit(63)).cast("int")))

    return F.aggregate(tokens, F.lit(0).cast("long"), flipped)


def neighbours(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of a line and the closest of the first and last before it that share a rare token, if their sketches are close."""

    # Changed words are often the rarest, so half of the meetings leave out the first half of the prefix.
    half = F.slice("prefix", F.floor(F.size("prefix") / 2).cast("int") + 1, F.size("prefix"))

    def meeting(k: int) -> Column:
        return F.array_min(F.transform(half if k % 2 else "prefix", lambda t: F.xxhash64(t, F.lit(k))))

    keys = F.array(*[meeting(k) for k in range(MEETINGS)])
    met = sets.select("own", "n", "s0", "s1", F.explode(keys).alias("token"))
    # Near copies have about the same size, so the lines of a frequent token are dealt by size.
    chain = Window.partitionBy("token", F.floor(4 * F.log("n"))).orderBy("own")
    earlier, line = chain.rowsBetween(Window.unboundedPreceding, -1), F.struct("own", "n", "s0", "s1")
    some = [f for k in range(1, BEFORE + 1) for f in (F.lag(line, k).over(chain), F.nth_value(line, k).over(earlier))]
    met = met.select("own", "n", "s0", "s1", F.array(*some).alias("some")).select("own", "n", "s0", "s1", F.explode("some").alias("before"))
    # So many tokens may differ; as some flip the same bit, so many bits are likely to.
    apart = f"{(100 - percent) / (100 + percent)} * (n + before.n)"
    bits = "bit_count(s0 ^ before.s0) + bit_count(s1 ^ before.s1)"
    close = met.where(f"100 * least(n, before.n) >= {percent} * greatest(n, before.n) AND {bits} <= 64 * (1 - exp(-{apart} / 64))")
    return closest(close.selectExpr("before.own AS place_a", "own AS place_b", f"({bits}) / (n + before.n) AS apart"))


def closest(pairs: DataFrame) -> DataFrame:
    """The pair of each ``place_b`` that is least ``apart``; of equal ones the first."""
    least = F.min(F.struct("apart", "place_a")).alias("least")
    return pairs.groupBy("place_b").agg(least).select("least.place_a", "place_b")


def candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of each line without a ``near`` one and all earlier lines that it may be similar to, and how far apart their sketches are."""
    # Lines that have one get a negative size, so they are ruled out within the join and both sides share one shuffle.
    size = F.when(F.col("near").isNull(), F.col("n")).otherwise(-F.col("n")).alias("n")
    rows = sets.select("own.*", size, "s0", "s1", F.posexplode("prefix").alias("at", "token"))
    bits = "(bit_count(a.s0 ^ b.s0) + bit_count(a.s1 ^ b.s1))"
    pairs = rows.alias("a").join(rows.alias("b"), "token").where(
        f"(a.doc_id < b.doc_id OR a.doc_id = b.doc_id AND a.line < b.line)"
        f" AND 100 * least(abs(a.n), b.n) >= {percent} * greatest(abs(a.n), b.n)"
        f" AND {100 + percent} * (least(a.at, b.at) + least(abs(a.n) - a.at, b.n - b.at)) >= {percent} * (abs(a.n) + b.n)"
        f" AND {100 + percent} * {bits} <= {100 - percent} * (abs(a.n) + b.n)"
    )
    return pairs.selectExpr(
        "struct(a.doc_id, a.line) AS place_a", "struct(b.doc_id, b.line) AS place_b", f"{bits} / (abs(a.n) + b.n) AS apart"
    ).distinct()


def similar(pairs: DataFrame, texts: DataFrame, classes: Column, percent: int, folder: str) -> DataFrame:
    """The first similar line of each line in ``pairs``, by the full sets, which are taken from the texts once more."""
    wanted = pairs.select(F.explode(F.array("place_a", "place_b")).alias("p")).select("p.*").distinct()
    wanted = wanted.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list("line").alias("wanted"))
    some = texts.join(wanted, F.col("doc_id") == F.col("id")).withColumn("_lines", F.split(F.lower("text"), "\n"))
    some = some.select("doc_id", F.inline(F.transform("wanted", lambda k: F.struct(k.alias("line"), F.get("_lines", k).alias("_t")))))
    sets = stored(some.select(F.struct(*PLACE).alias("place"), tokens(words_of(F.col("_t")), classes).alias("t")), folder)
    both = pairs.join(sets.toDF("place_a", "t_a"), "place_a").join(sets.toDF("place_b", "t_b"), "place_b")
    common = F.size(F.array_intersect("t_a", "t_b"))
    found = both.where(100 * common >= percent * (F.size("t_a") + F.size("t_b") - common))
    return found.groupBy(F.col("place_b").alias("own")).agg(F.min("place_a").alias("near"))


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Lines whose set of words has a Jaccard similarity of at least ``percent`` with an earlier line.

    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id, line (number from 0 in the text split
    at newlines), and first_doc_id and first_line, an earlier line it repeats. Earlier means a smaller doc_id, then
    a smaller line number; neither case nor the order of words counts. Lines without words are never repeated; null
    texts have no lines. Rows that share a doc_id share its places: a line that repeats in one of them is returned
    for all. Words are compared by 56 bits of their hashes.
    """
    folder = new_run_dir(docs.sparkSession, "repeated-lines")

    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    classes = rarity(texts)
    place = F.struct(*PLACE)
    # A similar line shares so many tokens that one is within this prefix.
    sized = lines_of(texts).select(*PLACE, tokens(F.col("words"), classes).alias("t")).withColumn("n", F.size("t"))
    prefix = F.slice("t", 1, F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") + 1)
    sketches = [sketch(F.col("t"), k).alias(f"s{k}") for k in (0, 1)]
    lines = stored(sized.select(*PLACE, F.xxhash64("t").alias("key"), "n", prefix.alias("prefix"), *sketches), f"{folder}/lines")

    # Lines with equal sets are compared once, as the first of them.
    firsts = lines.groupBy("key").agg(F.min(place).alias("own"), F.count("line").alias("m"), *[F.first(c).alias(c) for c in ("n", "prefix", "s0", "s1")])
    firsts = stored(firsts, f"{folder}/firsts")
    near = stored(similar(stored(neighbours(firsts, percent), f"{folder}/neighbours"), texts, classes, percent, f"{folder}/neighbour-sets"), f"{folder}/near")
    pairs = stored(candidates(firsts.join(near, "own", "left"), percent), f"{folder}/pairs")
    # Nearly every line that repeats one repeats the closest. The others are compared with all they may be similar to.
    best = stored(similar(stored(closest(pairs), f"{folder}/closest"), texts, classes, percent, f"{folder}/closest-sets"), f"{folder}/best")
    rest = stored(pairs.join(best, F.col("place_b") == F.col("own"), "left_anti").select("place_a", "place_b"), f"{folder}/rest")
    near = near.union(best).union(similar(rest, texts, classes, percent, f"{folder}/sets"))

    firsts = firsts.join(near, "own", "left").where("m > 1 OR near IS NOT NULL")
    firsts = firsts.select("key", F.coalesce("near", "own").alias("first"))
    found = lines.select(*PLACE, "key").join(firsts, "key").where(F.col("first") < place)
    return found.select(*PLACE, F.col("first.doc_id").alias("first_doc_id"), F.col("first.line").alias("first_line"))


def without_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The documents without the given lines (doc_id, line); all columns and rows are kept."""
    gone = lines.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line").alias("gone"))
    rows = docs.select(F.struct("*").alias("doc")).join(gone, F.col("doc.doc_id") == F.col("id"), "left")
    kept = F.array_join(F.filter(F.split("doc.text", "\n"), lambda t, i: ~F.array_contains("gone", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(kept)
    return rows.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated lines of the documents table."""
    return repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
