"""What each of several document filters removes, in every order in which they can run.

One pass over the UTF-8 bytes of a text drives a transducer with two states, between words and inside
one. Its tables give, for each state and byte, what to count and where a word starts; the words' spans go
into a hash table that compares the bytes of a word with those it meets there, so distinct words are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalspark.session import run_dir

#: The filters by letter, each with the bit that marks a document failing it.
FILTERS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}

LEAST_WORDS = 200
LEAST_DISTINCT = 50  # per cent of the words
MOST_CAPITALS = 2  # per cent of the code points

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#$%&*|"

# What the transducer writes for a byte.
WORD, CAPITAL, POINT, SYMBOL = 1, 2, 4, 8

CHUNK = 4 << 20  # bytes that go through the transducer at once, or one longer text


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte, and the output for each state before it and byte."""
    after = np.ones(256, np.uint8)
    after[list(SPACES)] = 0
    output = np.zeros((2, 256), np.uint8)
    output[0] |= after * np.uint8(WORD)
    output[:, ord("A") : ord("Z") + 1] |= CAPITAL
    output[:, :0x80] |= POINT
    output[:, 0xC0:] |= POINT  # bytes from 0x80 to 0xBF continue a code point
    output[:, list(SYMBOLS)] |= SYMBOL
    return after, output.ravel()


AFTER, OUTPUT = _tables()


def distinct_spans(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which of the byte spans are the first with their bytes within their owner.

    All spans enter an open hash table together. Those that find a slot taken compare themselves with the
    span in it, byte by byte, and move on to the next slot if they differ. ``raw`` has eight bytes more
    than the text.
    """
    words = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))  # eight bytes from every place on
    short = np.minimum(lengths, 8).astype(np.uint64)
    head = words[starts] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - short * np.uint64(8)))
    tail = np.where(lengths > 8, words[starts + np.maximum(lengths - 8, 0)], head)
    mixed = (head ^ (tail * np.uint64(0x9E3779B97F4A7C15))) + lengths.astype(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32)) ^ (owner.astype(np.uint64) << np.uint64(20))) * np.uint64(
        0xD6E8FEB86659FD93
    )
    size = 1 << max(4, int(len(starts) * 2).bit_length())
    slot = (mixed >> np.uint64(32)).astype(np.int64) & (size - 1)
    table = np.full(size, -1, np.int64)
    first = np.zeros(len(starts), bool)
    text = memoryview(raw)
    waiting = np.arange(len(starts))
    while len(waiting):
        free = waiting[table[slot[waiting]] < 0]
        # Backwards, so that of several spans for one slot the earliest stays.
        table[slot[free[::-1]]] = free[::-1]
        there = table[slot[waiting]]
        same = (
            (owner[there] == owner[waiting])
            & (lengths[there] == lengths[waiting])
            & (head[there] == head[waiting])
            & (tail[there] == tail[waiting])
        )
        for at in np.flatnonzero(same & (lengths[waiting] > 16) & (there != waiting)):
            one, other, length = starts[there[at]], starts[waiting[at]], lengths[waiting[at]]
            same[at] = text[one : one + length] == text[other : other + length]
        first[waiting[there == waiting]] = True
        waiting = waiting[~same]
        slot[waiting] = (slot[waiting] + 1) & (size - 1)
    return first


def scan_texts(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Words, distinct words, capitals, code points and symbols of each text.

    ``data`` holds the UTF-8 bytes of all texts, ``bounds`` where each begins and the last one's end.
    """
    found = {name: np.zeros(len(bounds) - 1, np.int64) for name in ("words", "distinct", "capitals", "points", "symbols")}
    if len(data) == 0:
        return found
    filled = np.flatnonzero(np.diff(bounds))
    begins = bounds[filled]
    after = AFTER[data]
    before = np.empty_like(after)
    before[1:] = after[:-1]
    before[begins] = 0
    written = OUTPUT[(before.astype(np.uint16) << 8) | data]
    for name, mark in (("capitals", CAPITAL), ("points", POINT), ("symbols", SYMBOL)):
        found[name][filled] = np.add.reduceat((written & mark) != 0, begins, dtype=np.int64)
    starts = np.flatnonzero(written & WORD)
    # A word goes on where the next byte is in a word without starting one.
    goes_on = np.zeros(len(data), bool)
    goes_on[:-1] = (after[1:] & ~written[1:] & 1).astype(bool)
    lengths = np.flatnonzero(after.astype(bool) & ~goes_on) + 1 - starts
    owner = np.searchsorted(bounds, starts, side="right") - 1
    found["words"] = np.bincount(owner, minlength=len(bounds) - 1)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    first = distinct_spans(padded, starts, lengths, owner)
    found["distinct"] = np.bincount(owner[first], minlength=len(bounds) - 1)
    return found


def failed_filters(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The bits of the filters A to D that each text fails."""
    return (
        (counts["words"] < LEAST_WORDS) * FILTERS["A"]
        + (100 * counts["distinct"] < LEAST_DISTINCT * counts["words"]) * FILTERS["B"]
        + (100 * counts["capitals"] > MOST_CAPITALS * counts["points"]) * FILTERS["C"]
        + (counts["symbols"] > 0) * FILTERS["D"]
    )


def _chunks(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of texts with about ``CHUNK`` bytes together."""
    start = 0
    while start < len(bounds) - 1:
        end = int(np.searchsorted(bounds, bounds[start] + CHUNK, side="right")) - 1
        end = max(end, start + 1)
        yield start, end
        start = end


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch.column(1), "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(data or b"", np.uint8)
        fails, digests = np.zeros(len(texts), np.int32), []
        for start, end in _chunks(bounds):
            own = bounds[start : end + 1]
            fails[start:end] = failed_filters(scan_texts(raw[own[0] : own[-1]], own - own[0]))
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            digests.append(hashlib.blake2b(raw[start:end], digest_size=16).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), batch.column(2), pa.array(fails), pa.array(digests, pa.binary())],
            ["doc_id", "part", "fails", "digest"],
        )


def _orders() -> Column:
    """Every order of the filters, step by step: its name, the step, the filter's bit and those before it."""
    steps = []
    for order in permutations(FILTERS):
        earlier = 0
        for step, letter in enumerate(order, 1):
            steps.append(("".join(order), step, FILTERS[letter], earlier))
            earlier |= FILTERS[letter]
    names = ("filter_order", "step", "own", "earlier")
    return F.array(*(F.struct(*(F.lit(v).alias(n) for v, n in zip(s, names, strict=True))) for s in steps))


def _total(groups: str, value: str, condition) -> Column:
    """The sum of ``value`` over the groups of alike documents for which ``condition`` of their failures holds."""
    return F.aggregate(
        groups, F.lit(0).cast("long"),
        lambda total, g: total + F.when(condition(g["fails"]), g[value]).otherwise(F.lit(0).cast("long")),
    )


def audit_filters(documents: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """How five filters share their removals, for every part of the documents and every order.

    The filters: A under 200 words; B fewer distinct words than half of all; C over 2 % capitals ``A-Z``; D any of
    ``#$%&*|``; E the same text as a document with a smaller id, removed or not. Words are runs of anything
    but ASCII white space.

    Returns for each value of ``part`` (null: empty text), each of the 120 orders and each step: how many
    documents it leaves (``kept``) and removes, how many fail it but went before (``redundant``), how many
    fail nothing else (``unique_fails``), how many removed ones are labelled good or toxic, and ``shapley``,
    the filter's removals summed over all orders.

    Null and empty texts are texts without words, equal to each other. Rows that repeat an id and its text
    count as copies of the first of them. Repeated labels count once, a mark in any of them holds, and documents
    without labels count as neither. No documents give no rows.

    The texts are read once; 16-byte digests and failures go to the shared folder. Of a text's copies only the
    smallest id is looked for, by an aggregate that starts before the shuffle, so a text with a third of all
    documents is gathered nowhere.
    """
    spark = documents.sparkSession
    path = run_dir(spark, "filter_failures")
    documents.select("doc_id", "text", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part")).mapInArrow(
        _scan, "doc_id bigint, part string, fails int, digest binary"
    ).write.parquet(path)
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"),
        F.max((F.col("toxic") == 1).cast("long")).alias("toxic"),
    )
    rows = (
        spark.read.parquet(path)
        .join(marks, "doc_id", "left")
        .select("doc_id", "part", "fails", "digest", F.lit(1).cast("long").alias("n"),
                *(F.coalesce(name, F.lit(0)).alias(name) for name in ("good", "toxic")))
    )
    # Every document counts as a copy first; then the first of each text is taken back and counts as none.
    firsts = rows.groupBy("digest").agg(
        F.min(F.struct("doc_id", "part", "fails", "n", "good", "toxic")).alias("d")
    ).select("d.*")
    copies = F.col("fails").bitwiseOR(F.lit(FILTERS["E"])).alias("fails")
    counted = ("n", "good", "toxic")
    groups = (
        rows.select("part", copies, *counted)
        .unionByName(firsts.select("part", copies, *((-F.col(c)).alias(c) for c in counted)))
        .unionByName(firsts.select("part", "fails", *counted))
        .groupBy("part", "fails")
        .agg(*(F.sum(c).alias(c) for c in counted))
        .groupBy("part")
        .agg(F.collect_list(F.struct("fails", *counted)).alias("groups"))  # 32 of them at most
    )
    own, earlier = F.col("own"), F.col("earlier")

    def has(fails: Column, bits: Column) -> Column:
        return fails.bitwiseAND(bits) != 0

    def removed(fails: Column) -> Column:
        return has(fails, own) & ~has(fails, earlier)

    orders = 120
    # A document that fails k filters goes by each of them in one of k orders.
    shapley = F.aggregate(
        "groups", F.lit(0).cast("long"),
        lambda total, g: total + F.when(
            has(g["fails"], own), (g["n"] * orders / F.bit_count(g["fails"])).cast("long")
        ).otherwise(F.lit(0).cast("long")),
    )
    return groups.select("part", "groups", F.inline(_orders())).select(
        "part", "filter_order", "step",
        _total("groups", "n", lambda f: ~has(f, own.bitwiseOR(earlier))).alias("kept"),
        _total("groups", "n", removed).alias("removed"),
        _total("groups", "n", lambda f: has(f, own) & has(f, earlier)).alias("redundant"),
        _total("groups", "n", lambda f: f == own).alias("unique_fails"),
        _total("groups", "good", removed).alias("good_lost"),
        _total("groups", "toxic", removed).alias("toxic_lost"),
        shapley.alias("shapley"),
    )
