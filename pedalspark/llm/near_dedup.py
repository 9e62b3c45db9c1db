"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles. Each register of its sketch keeps the smallest of the set's
exponential hash values on a scale of exponentially growing steps. Registers of two sets merge by
maximum, and they agree about as often as the sets overlap. Documents whose registers agree on a whole
band become candidates; the likelihood of the registers and set sizes rules out clear misses, and the
full sets decide.

Large groups of near copies don't turn into all their pairs. First every document is compared with a few
members that its bands pick at random, which joins most of a group. Documents left outside meet one member
picked by each of their bands. Only then are documents that share a band but are still
in different components compared one by one, and the join itself leaves out those whose registers differ too
often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalspark.llm.components import connected_components
from pedalspark.session import run_dir

BANDS = 42
BAND_REGISTERS = 6  # at a similarity of 0.8, three pairs in a million share no band
REGISTERS = BANDS * BAND_REGISTERS
STEP = 1.001
PARTNERS = 3
TURNS = 2
MARK_BITS = 3
MARK_LONGS = -(-REGISTERS // 64)

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)

SKETCHES = "doc_id bigint, n_shingles bigint, digest binary, registers binary"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_codes(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit codes of a text's distinct word shingles.

    Words are divided by ASCII white space, with A-Z in lower case. A text with fewer than ``words``
    words is one shingle; one without words has none.
    """
    found = (text or "").encode().translate(_LOWER).split()
    if not found:
        return np.zeros(0, np.uint64)
    size = min(words, len(found))
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    shingles = np.full(len(found) - size + 1, size, np.uint64)
    for at in range(size):
        shingles = _mixed(shingles * _PRIME + codes[at : at + len(shingles)])
    return np.unique(shingles)


def sketch(codes: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set with one element at least, as 16-bit numbers.

    Every register has its own hash function. The smallest hash value of the set becomes an exponential
    variable; its register counts the steps of ``STEP`` by which that lies below 1.
    """
    least = np.full(REGISTERS, np.iinfo(np.uint32).max, np.uint32)
    points = (codes >> np.uint64(32)).astype(np.uint32)[:, None]
    for at in range(0, len(points), 1024):
        hashes = points[at : at + 1024] * _FACTORS
        hashes += _OFFSETS
        np.minimum(least, hashes.min(axis=0), out=least)
    values = -np.log1p(-(least + 0.5) / 2**32)
    steps = np.floor(1 - np.log(values) / np.log(STEP))
    # Sets of one element may have values above 1; a shift keeps their registers apart.
    return np.clip(steps + 4000, 0, 65535).astype("<u2")


def estimated_similarity(
    one: np.ndarray, other: np.ndarray, one_size: np.ndarray, other_size: np.ndarray
) -> np.ndarray:
    """Most likely Jaccard similarity of pairs, from their registers and set sizes.

    With shares ``u`` and ``v`` of the two sizes and a similarity ``j``, a register is larger on the
    first side with probability ``u - v * j`` and on the second with ``v - u * j`` (the limit of small
    steps). The slope of the log-likelihood falls with ``j``, so halving an interval finds its maximum.
    """
    first, second = (one > other).sum(1), (one < other).sum(1)
    equal = one.shape[1] - first - second
    u = one_size / (one_size + other_size)
    v = 1 - u
    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(20):
        j = (low + high) / 2
        slope = equal / np.maximum(j, 1e-9)
        slope -= first * v / np.maximum(u - v * j, 1e-9) + second * u / np.maximum(v - u * j, 1e-9)
        low, high = np.where(slope > 0, j, low), np.where(slope > 0, high, j)
    return (low + high) / 2


def sketch_documents(documents: DataFrame, words: int) -> DataFrame:
    """Set size, a digest of the whole set and the registers of every document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, registers = [], [], []
            for text in batch.column(1):
                codes = shingle_codes(text.as_py(), words)
                sizes.append(len(codes))
                digests.append(xxhash.xxh3_128_digest(codes.tobytes()) if len(codes) else None)
                registers.append(sketch(codes).tobytes() if len(codes) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()), pa.array(registers, pa.binary()),
                ],
                ["doc_id", "n_shingles", "digest", "registers"],
            )

    return documents.select("doc_id", "text").mapInArrow(rows, SKETCHES)


def _bands(sketches: DataFrame) -> DataFrame:
    """``bucket, doc_id``: one row for each band, hashed from its registers and its number."""
    width = 2 * BAND_REGISTERS
    numbers = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")
    registers = F.substring("registers", F.col("band") * width + 1, F.lit(width))
    return sketches.select("doc_id", "registers", numbers).select(
        F.xxhash64("band", registers).alias("bucket"), "doc_id"
    )


def _picked(members: DataFrame, turn: int) -> DataFrame:
    """One member of each bucket, another one every ``turn``: ``bucket, partner``.

    A bucket picks the member whose id is smallest after flipping the bits of a number drawn for the
    bucket, so picks differ between the buckets that a group of copies shares.
    """
    mask = F.xxhash64(F.lit(turn), "bucket").bitwiseAND(F.lit(2**62 - 1))
    picked = members.groupBy("bucket").agg(F.min(F.col("doc_id").bitwiseXOR(mask)).alias("flipped"))
    return picked.select("bucket", F.col("flipped").bitwiseXOR(mask).alias("partner"))


def _pairs(frame: DataFrame, one: str, other: str) -> DataFrame:
    return frame.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).distinct()


def _partners(members: DataFrame) -> DataFrame:
    """A few pairs for each document: the picked members that it shares most bands with."""
    shared = members.join(_picked(members, 0), "bucket").filter("doc_id != partner")
    best = Window.partitionBy("doc_id").orderBy(F.desc("count"), "partner")
    pairs = shared.groupBy("doc_id", "partner").count().withColumn("place", F.row_number().over(best))
    return _pairs(pairs.filter(F.col("place") <= PARTNERS), "doc_id", "partner")


def _placed(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members of the buckets that lie in several components: ``bucket, doc_id, component, main``."""
    placed = members.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = (
        placed.groupBy("bucket")
        .agg(F.min("component").alias("main"), F.max("component").alias("last"))
        .filter("main < last")
    )
    return placed.join(mixed.select("bucket", "main"), "bucket")


def _outsiders(placed: DataFrame, turn: int) -> DataFrame:
    """Members outside a bucket's first component, each with the member that this one picks."""
    picked = _picked(placed.filter("component = main"), turn)
    return _pairs(placed.filter("component != main").join(picked, "bucket"), "doc_id", "partner")


def _marks(registers: Column) -> Column:
    """The lowest bits of all registers: ``MARK_LONGS`` numbers for each of ``MARK_BITS`` bits."""

    @F.arrow_udf("array<bigint>")
    def marks(sketches: pa.Array) -> pa.Array:
        values = np.frombuffer(b"".join(sketches.to_pylist()), "<u2").reshape(-1, REGISTERS)
        bits = np.zeros((len(values), MARK_BITS, 64 * MARK_LONGS), np.uint8)
        for bit in range(MARK_BITS):
            bits[:, bit, :REGISTERS] = values >> bit & 1
        packed = np.packbits(bits, axis=2).view("<i8").reshape(-1)
        width = MARK_BITS * MARK_LONGS
        return pa.ListArray.from_arrays(np.arange(0, len(packed) + 1, width, dtype=np.int32), packed)

    return marks(registers)


def _differing(one: str, other: str) -> Column:
    """How many registers of two documents differ in their lowest bits."""
    count = F.lit(0)
    for at in range(MARK_LONGS):
        bits = F.lit(0).cast("long")
        for place in range(at, MARK_BITS * MARK_LONGS, MARK_LONGS):
            bits = bits.bitwiseOR(F.col(one)[place].bitwiseXOR(F.col(other)[place]))
        count += F.bit_count(bits)
    return count


def _apart(placed: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Pairs that share a bucket but not a component, without clear misses.

    Only members outside a bucket's first component look for partners. Registers of sets at the threshold
    are equal with that probability, and others have equal low bits by chance once in ``2 ** MARK_BITS``;
    pairs with five standard errors more differences are left out by the join.
    """
    members = placed.join(sketches.select("doc_id", "n_shingles", "marks"), "doc_id")
    outside = members.filter("component != main").select(
        "bucket",
        *(F.col(name).alias(f"other_{name}") for name in ("doc_id", "component", "n_shingles", "marks")),
    )
    share = (1 - threshold) * (1 - 0.5**MARK_BITS)
    most = REGISTERS * share + 5 * (REGISTERS * share * (1 - share)) ** 0.5
    sizes = ("n_shingles", "other_n_shingles")
    alike = (
        F.expr("component != other_component AND (component = main OR doc_id < other_doc_id)")
        & (F.least(*sizes) >= threshold * F.greatest(*sizes))
        & (_differing("marks", "other_marks") <= most)
    )
    return _pairs(members.join(outside, "bucket").filter(alike), "doc_id", "other_doc_id")


def _likely(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose most likely similarity is less than five standard errors below the threshold."""
    margin = 5 * (threshold * (1 - threshold) / REGISTERS) ** 0.5

    @F.arrow_udf("boolean")
    def likely(one: pa.Array, other: pa.Array, one_size: pa.Array, other_size: pa.Array) -> pa.Array:
        registers = [
            np.frombuffer(b"".join(side.to_pylist()), "<u2").reshape(-1, REGISTERS) for side in (one, other)
        ]
        found = estimated_similarity(*registers, one_size.to_numpy(), other_size.to_numpy())
        return pa.array(found >= threshold - margin)

    sides = [
        sketches.select(F.col("doc_id").alias(k), F.struct("n_shingles", "registers").alias(f"{k}_sketch"))
        for k in ("a", "b")
    ]
    sizes = [F.col(f"{k}_sketch.n_shingles") for k in ("a", "b")]
    return (
        pairs.join(sides[0], "a")
        .join(sides[1], "b")
        .filter(F.least(*sizes) >= threshold * F.greatest(*sizes))
        .filter(likely("a_sketch.registers", "b_sketch.registers", *sizes))
        .select("a", "b")
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets overlap by ``percent`` of their union at least."""

    @F.arrow_udf("boolean")
    def linked(one: pa.Array, other: pa.Array) -> pa.Array:
        found = []
        for left, right in zip(one, other, strict=True):
            codes = [np.frombuffer(side.as_py(), np.uint64) for side in (left, right)]
            shared = len(np.intersect1d(*codes, assume_unique=True))
            found.append(100 * shared >= percent * (len(codes[0]) + len(codes[1]) - shared))
        return pa.array(found, pa.bool_())

    sides = [sets.select(F.col("doc_id").alias(k), F.col("codes").alias(f"{k}_codes")) for k in ("a", "b")]
    joined = pairs.join(sides[0], "a").join(sides[1], "b")
    return joined.filter(linked("a_codes", "b_codes")).select("a", "b")


def _codes(text: Column, words: int) -> Column:
    @F.arrow_udf("binary")
    def codes(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_codes(t.as_py(), words).tobytes() for t in texts], pa.binary())

    return codes(text)


def group_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Which documents are near copies of each other, directly or through others.

    Two documents are linked when their distinct shingles of ``words`` words overlap by ``percent`` of
    their union at least. Returns ``doc_id, n_shingles, component_id, kept``, one row per input row:
    ``component_id`` is the smallest id in the group and ``kept`` marks the document that has it. Null
    texts and texts without words have no shingles and stay alone. Rows with one id and different texts
    can't be told apart and count as linked.

    Documents with equal sets are one from the start. Every stage is written to the shared folder.
    """
    spark, path = documents.sparkSession, run_dir(documents.sparkSession, "near_duplicates")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    sketches = kept(sketch_documents(documents, words), "sketches")
    firsts = sketches.filter("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first"))
    firsts = kept(firsts, "firsts")
    alone = sketches.filter("digest IS NOT NULL").join(
        firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"
    )
    buckets = _bands(alone)
    shared = buckets.groupBy("bucket").agg(F.min("doc_id").alias("x"), F.max("doc_id").alias("y"))
    members = kept(buckets.join(shared.filter("x < y").select("bucket"), "bucket"), "members")
    involved = kept(members.select("doc_id").distinct(), "involved")
    few = alone.join(involved, "doc_id", "left_semi").drop("digest").dropDuplicates(["doc_id"])
    few = kept(few.withColumn("marks", _marks(F.col("registers"))), "few")
    texts = documents.select("doc_id", "text").join(involved, "doc_id", "left_semi")
    sets = kept(
        texts.select("doc_id", _codes(F.col("text"), words).alias("codes")).dropDuplicates(["doc_id"]), "sets"
    )

    def links(pairs: DataFrame, name: str) -> DataFrame:
        return kept(_confirmed(_likely(pairs, few, percent / 100), sets, percent), name)

    found = links(_partners(members), "links_0")
    components = connected_components(found)
    for turn in range(1, TURNS + 1):
        placed = kept(_placed(members, components), f"placed_{turn}")
        pairs = _outsiders(placed, turn) if turn < TURNS else _apart(placed, few, percent / 100)
        more = links(pairs, f"links_{turn}")
        if not more.isEmpty():
            found = found.unionByName(more)
            components = connected_components(found)
    groups = firsts.join(components.withColumnRenamed("node", "first"), "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component_id")
    )
    return (
        sketches.select("doc_id", "n_shingles", "digest")
        .join(groups, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def without_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; all columns stay.

    If several rows have that id, the one with the smallest text stays. Rows without an id are only compared for equal
    texts, of which one stays. Rows that agree in id and text count as one, whatever their other columns hold.
    """
    columns = [f"`{name}`" for name in documents.columns]
    repeated = group_near_duplicates(documents, words, percent).filter(~F.col("kept"))
    left = documents.join(repeated.select("doc_id"), "doc_id", "left_anti").select(*columns)
    path = f"{run_dir(documents.sparkSession, 'near_duplicates')}/shared_ids"
    ids = documents.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL")
    ids.select(F.col("doc_id").alias("shared_id")).write.parquet(path)
    shared = documents.sparkSession.read.parquet(path)
    if shared.isEmpty():
        return left
    same = left["doc_id"].eqNullSafe(shared["shared_id"])
    text = F.coalesce("text", F.lit(""))
    one = F.min_by(F.struct(*columns), text).alias("row")
    again = left.join(shared, same, "left_semi").groupBy("doc_id", F.when(F.col("doc_id").isNull(), text)).agg(one)
    return left.join(shared, same, "left_anti").unionByName(again.select("row.*"))
