"""Repeated lines, found by an exact set-similarity join.

A line is the set of its five-word shingles. Under any order that all lines share, sets that overlap by
80 % of their union must meet in their front parts, so only those are indexed, and set sizes and the places of
a shared shingle rule out much of what is left. So do 64-bit signatures: a bit of theirs differs only where the
sets do, so too many different bits prove two sets too different. The full sets decide. Hashes give the first order, which costs
no counting. Lines with common shingles in front are indexed again with the rarest ones first; that keeps
common passages out of the index and shows edited copies by the shingles that only they have.

Everything is a DataFrame expression. Equal lines are one row from the first aggregation on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalspark.session import run_dir

WORDS = 5
PERCENT = 80
SPACE = r"[\x20\x09-\x0D]+"

#: Shingles are counted in so many buckets; the counts only order shingles, so sharing one is harmless.
COUNTERS = 1 << 16

#: A shingle that more lines than this have in front is common, and its lines are ordered by rarity.
COMMON = 16


def _lines(documents: DataFrame) -> DataFrame:
    """``doc_id, line, content`` of every line; ``line`` counts from 0."""
    return documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))


def _words(content: Column) -> Column:
    """Hashes of a line's words in lower case."""
    return F.transform(F.array_remove(F.split(F.lower(content), SPACE), ""), lambda word: F.xxhash64(word))


def _shingles(words: Column) -> Column:
    """Distinct hashes of five words in a row; none for lines with fewer words."""
    starts = F.slice(F.sequence(F.lit(0), F.size(words)), F.lit(1), F.greatest(F.size(words) - WORDS + 1, F.lit(0)))
    return F.array_distinct(
        F.transform(starts, lambda at: F.xxhash64(*(F.get(words, at + step) for step in range(WORDS))))
    )


def _digest(words: Column) -> Column:
    """128 bits that stand for a line's words; null for a line without words."""
    return F.when(
        F.size(words) > 0, F.struct(F.xxhash64(words).alias("x"), F.xxhash64(F.lit(1), words).alias("y"))
    )


def _counter(shingle: Column, counters: int = COUNTERS) -> Column:
    return F.pmod(shingle, F.lit(counters)).cast("int")


def _front(shingles: Column, size: Column) -> Column:
    """The part of an ordered set that a similar set must meet with its own front part."""
    return F.slice(shingles, F.lit(1), size - F.ceil(size * PERCENT / 100).cast("int") + 1)


def _signature(shingles: Column) -> Column:
    """One bit for every 64th of all hashes: whether the set has an odd number of shingles there."""
    one = F.lit(1).cast("long")
    return F.aggregate(
        shingles, F.lit(0).cast("long"),
        lambda bits, shingle: bits.bitwiseXOR(
            F.call_function("shiftleft", one, F.pmod(shingle, F.lit(64)).cast("int"))
        ),
    )


def _hot_counters(lines: DataFrame) -> DataFrame:
    """Counters with more than a 65,536th of all front shingles, so fewer than 65,536 rows."""
    counts = lines.select(F.explode("front").alias("shingle")).groupBy(
        _counter(F.col("shingle"), 16 * COUNTERS).alias("counter")
    ).count()
    total = lines.agg(F.sum(F.size("front")).alias("total"))
    limit = F.greatest(F.col("total") / COUNTERS, F.lit(COMMON))
    return counts.join(F.broadcast(total), F.col("count") > limit).select("counter", F.lit(True).alias("hot"))


def _rarity(sets: DataFrame) -> Column:
    """How common the shingles of each counter are: an array of quarter powers of two.

    The driver gets one number for each of the 65,536 counters at any size of the corpus.
    """
    counts = (
        sets.select(F.explode("shingles").alias("shingle"))
        .groupBy(_counter(F.col("shingle")).alias("counter"))
        .count()
        .collect()
    )
    levels = ["0"] * COUNTERS
    for row in counts:
        levels[row["counter"]] = str(int(4 * (row["count"].bit_length() - 1 + _fraction(row["count"]))))
    return F.split(F.lit(",".join(levels)), ",").cast("array<int>")


def _fraction(count: int) -> float:
    return count / (1 << count.bit_length() - 1) - 1


def _rarest_first(shingles: Column, levels: Column) -> Column:
    """Shingles as numbers whose order is the same for all lines: rare ones first, then by hash.

    The level takes the upper byte, so plain numbers are sorted instead of structs.
    """
    return F.sort_array(
        F.transform(
            shingles,
            lambda s: F.shiftleft(F.get(levels, _counter(s)).cast("long"), 55) + F.shiftrightunsigned(s, 9),
        )
    )


def _candidates(firsts: DataFrame, laters: DataFrame) -> DataFrame:
    """Pairs of entries with one shingle that can be similar by size, place and signature: ``first, later``."""
    one, other = firsts.alias("one"), laters.alias("other")
    sizes = F.col("one.size") + F.col("other.size")
    possible = 1 + F.least(
        F.col("one.size") - F.col("one.place") - 1, F.col("other.size") - F.col("other.place") - 1
    )
    different = F.bit_count(F.col("one.signature").bitwiseXOR(F.col("other.signature")))
    return (
        one.join(
            other,
            (F.col("one.shingle") == F.col("other.shingle"))
            & (F.col("one.at") < F.col("other.at"))
            & (100 * F.least("one.size", "other.size") >= PERCENT * F.greatest("one.size", "other.size"))
            & ((100 + PERCENT) * possible >= PERCENT * sizes)
            & ((100 + PERCENT) * different <= (100 - PERCENT) * sizes),
        )
        .select(F.col("one.at").alias("first"), F.col("other.at").alias("later"))
        .distinct()
    )


def _needed(pairs: DataFrame, common: DataFrame) -> DataFrame:
    """Lines whose full sets are needed, together for each document: ``doc_id, wanted``.

    A line is ``paired`` if it is in one of the pairs, and ``common`` if it has an entry with a common shingle.
    """
    paired = pairs.select(F.explode(F.array("first", "later")).alias("at"), F.lit(True).alias("paired"), F.lit(False).alias("common"))
    lines = paired.union(common.select("at", F.lit(False), F.lit(True))).groupBy("at").agg(
        F.max("paired").alias("paired"), F.max("common").alias("common")
    )
    return lines.groupBy(F.col("at.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("at.line", "paired", "common")).alias("wanted")
    )


def _contents(documents: DataFrame, needed: DataFrame) -> DataFrame:
    """The needed lines with their ``content``. Documents are moved once, and lines are picked where these arrive."""
    split = documents.join(needed, "doc_id").select("doc_id", "wanted", F.split("text", "\n").alias("lines"))
    picked = F.transform("wanted", lambda one: F.struct(one, F.get("lines", one["line"]).alias("content")))
    return (
        split.select("doc_id", F.inline(picked).alias("one", "content"))
        .filter("content IS NOT NULL")
        .select(F.struct("doc_id", "one.line").alias("at"), "one.paired", "one.common", "content")
    )


def _matched(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Later lines of the pairs whose full sets are similar: ``at``. Only the sets of the pairs' lines are moved."""
    wanted = pairs.select(F.explode(F.array("first", "later")).alias("at")).distinct()
    own = sets.join(wanted, "at", "left_semi")
    sides = [own.select(F.col("at").alias(k), F.col("shingles").alias(f"{k}_set")) for k in ("first", "later")]
    shared = F.size(F.array_intersect("first_set", "later_set"))
    union = F.size("first_set") + F.size("later_set") - shared
    joined = pairs.join(sides[0], "first").join(sides[1], "later")
    return joined.filter(100 * shared >= PERCENT * union).select(F.col("later").alias("at")).distinct()


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Lines that repeat an earlier line: ``doc_id, line``, with ``line`` counting from 0.

    Lines are in order of document id and place. A line repeats another when it has the same words, in
    lower case, or when the sets of their five-word shingles overlap by 80 % of their union. Lines with
    fewer than five words have no shingles and repeat only equal lines. Lines without words are left alone, and
    so are null texts and rows with a null id. Rows with one id count as one document.
    """
    spark, path = documents.sparkSession, run_dir(documents.sparkSession, "lines")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    lines = kept(
        _lines(documents.filter("doc_id IS NOT NULL"))
        .select("doc_id", "line", _words(F.col("content")).alias("words"))
        .select("doc_id", "line", _digest(F.col("words")).alias("digest"), _shingles(F.col("words")).alias("shingles"))
        .select(
            "doc_id", "line", "digest", F.size("shingles").alias("size"), _signature(F.col("shingles")).alias("signature"),
            F.sort_array("shingles").alias("sorted"),
        )
        .select("doc_id", "line", "digest", "size", "signature", _front(F.col("sorted"), F.col("size")).alias("front")),
        "lines",
    ).filter("digest IS NOT NULL")
    firsts = lines.groupBy("digest").agg(
        F.min(F.struct("doc_id", "line")).alias("at"), F.first("size").alias("size"),
        F.first("signature").alias("signature"), F.first("front").alias("front"),
    )
    # Shingles of hot counters are common without being counted one by one, and are dealt out at random.
    entries = (
        firsts.select("at", "size", "signature", F.posexplode("front").alias("place", "shingle"))
        .withColumn("counter", _counter(F.col("shingle"), 16 * COUNTERS))
        .join(F.broadcast(_hot_counters(lines)), "counter", "left")
        .withColumn("part", F.when(F.col("hot"), F.xxhash64("at")))
    )
    alike = F.count("*").over(Window.partitionBy("shingle", "part"))
    index = kept(
        entries.withColumn("lines", F.when(F.col("hot"), COMMON + 1).otherwise(alike))
        .filter("lines > 1")
        .select("at", "size", "signature", "place", "shingle", "lines"),
        "index",
    )
    seldom = index.filter(F.col("lines") <= COMMON)
    pairs = kept(_candidates(seldom, seldom), "pairs")
    needed = _needed(pairs, index.filter(F.col("lines") > COMMON))
    sets = kept(
        _contents(documents, needed)
        .select("at", "paired", "common", _words(F.col("content")).alias("words"))
        .select("at", "paired", "common", _shingles(F.col("words")).alias("shingles")),
        "sets",
    )
    matched = kept(_matched(pairs, sets.filter("paired")), "matched")

    # Two similar lines that share only common shingles in front are both here, whatever the order.
    crowded = sets.filter("common").select("at", "shingles")
    ordered = crowded.select(
        "at", F.size("shingles").alias("size"), _signature(F.col("shingles")).alias("signature"),
        _rarest_first(F.col("shingles"), _rarity(crowded)).alias("ordered")
    )
    rarest = kept(
        ordered.select("at", "size", "signature", F.posexplode(_front(F.col("ordered"), F.col("size"))).alias("place", "shingle")),
        "rarest",
    )
    # One earlier match is enough, so most lines of a large group only meet the first one of each shingle.
    heads = rarest.groupBy("shingle").agg(F.min(F.struct("at", "size", "place", "signature")).alias("head")).select("shingle", "head.*")
    met = kept(_candidates(heads, rarest), "head_pairs")
    matched = kept(matched.union(_matched(met, crowded)).distinct(), "matched_heads")
    left = rarest.join(matched, "at", "left_anti")
    matched = matched.union(_matched(kept(_candidates(rarest, left), "other_pairs"), crowded))

    verdicts = firsts.select("digest", "at").join(matched.withColumn("repeats", F.lit(True)), "at", "left")
    return (
        lines.select("doc_id", "line", "digest")
        .join(verdicts, "digest")
        .filter("repeats OR at != struct(doc_id, line)")
        .select("doc_id", "line")
    )


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """Documents without the lines that repeat an earlier one; all columns stay.

    Documents that lose all their words are left out. Others, and those that had none, stay.
    """
    lines = repeated_lines(documents).groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    joined = documents.alias("d").join(lines.alias("r"), "doc_id", "left")
    kept = F.filter(
        F.split("d.text", "\n"), lambda _, at: ~F.array_contains(F.col("r.lines"), at)
    )
    text = F.when(F.col("r.lines").isNull(), F.col("d.text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(
        *(text.alias(name) if name == "text" else F.col(f"d.`{name}`") for name in documents.columns),
        F.col("r.lines").isNotNull().alias("_shortened"),
    ).filter(r"NOT _shortened OR text RLIKE '[^\\x20\\x09-\\x0D]'").drop("_shortened")
