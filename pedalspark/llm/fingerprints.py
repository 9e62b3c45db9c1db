"""Fingerprints that change a little when a text changes a little.

Context-triggered piecewise hashing: a rolling hash over the last bytes decides where a piece ends,
every piece adds one character to a signature, and signatures are compared by edit distance. An edit
moves only the boundaries around it, so the rest of the signature stays. The share of positions that
end a piece halves from one block size to the next; a fingerprint carries two of them, so texts of
somewhat different length stay comparable.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
LONGEST = 64
WINDOW = 7

_LETTERS = np.frombuffer(ALPHABET.encode(), np.uint8)
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the hash base and of its inverse, modulo 2 ** 64."""
    inverse = pow(_BASE, -1, 1 << 64)
    both = []
    for factor in (_BASE, inverse):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def _scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return (values ^ (values >> np.uint64(29))) * _MIX


def _signature(sums: np.ndarray, inverse: np.ndarray, ends: np.ndarray) -> str:
    """One character for every piece between the boundaries and for what follows the last one."""
    ends = np.append(ends[: LONGEST - 1][ends[: LONGEST - 1] < len(sums) - 1], len(sums) - 1)
    starts = np.append(0, ends[:-1])
    pieces = (sums[ends] - sums[starts]) * inverse[starts]
    return _LETTERS[(_scramble(pieces) >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def fingerprint(raw: bytes) -> str:
    """``level:signature:signature at the next level`` of a text's UTF-8 bytes.

    ``level`` is the block size as a power of two: the smallest one whose signature has at most 64
    characters. Where a text repeats itself so that no level is small enough, the last character
    covers all that is left. Equal bytes have equal fingerprints; an empty text has ``0::``.
    """
    if not raw:
        return "0::"
    size = 1 << max(17, len(raw).bit_length())
    power, inverse = _powers(size)
    data = np.frombuffer(raw, np.uint8).astype(np.uint64) + np.uint64(1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(data * power[: len(raw)], out=sums[1:])
    begins = np.maximum(np.arange(1, len(raw) + 1) - WINDOW, 0)
    rolling = _scramble((sums[1:] - sums[begins]) * inverse[begins])
    # A boundary at level n is a boundary at all lower levels too.
    ends = np.flatnonzero(rolling < np.uint64(1 << 62)) + 1
    levels = 64 - np.ceil(np.log2(rolling[ends - 1].astype(np.float64) + 1)).astype(np.int64)
    level = 2
    while level < 40 and np.count_nonzero(levels >= level) >= LONGEST:
        level += 1
    both = [_signature(sums, inverse, ends[levels >= n]) for n in (level, level + 1)]
    return f"{level}:{both[0]}:{both[1]}"


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: 1 less the edit distance per character.

    Signatures are compared at the same block size, or at the one that neighbouring block sizes
    share; texts further apart in length have nothing in common. Runs in the JVM.
    """
    parts = [F.split(value, ":") for value in (one, other)]
    levels = [value[0].cast("int") for value in parts]

    def alike(left: Column, right: Column) -> Column:
        longest = F.greatest(F.length(left), F.length(right))
        return 1 - F.try_divide(F.levenshtein(left, right), longest)

    return (
        F.when(one == other, 1.0)
        .when(levels[0] == levels[1], alike(parts[0][1], parts[1][1]))
        .when(levels[0] + 1 == levels[1], alike(parts[0][2], parts[1][1]))
        .when(levels[0] == levels[1] + 1, alike(parts[0][1], parts[1][2]))
        .otherwise(0.0)
    )


def in_order_with_next(documents: DataFrame, slots: int | None = None) -> DataFrame:
    """Documents in ranges of ascending ids, each range followed by the first one of the next range.

    Returns ``slot, borrowed, doc_id, text``, every slot sorted and whole in one partition, the
    borrowed row last. Reading a partition downwards then shows every document's successor, although
    no task holds more than its ranges; the last range borrows the very first document. Texts are
    shuffled once, and the driver sees two ids for each slot.
    """
    slots = slots or max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2)
    rows = documents.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("doc_id", F.lit(-(2**63))).cast("long").alias("place"),
    )
    shares = [i / slots for i in range(slots)]
    cuts = rows.agg(F.percentile_approx("place", shares, 100 * slots)).first()[0] or []
    cuts = np.unique(np.array(cuts[1:], np.int64))

    @F.arrow_udf("int")
    def slot_of(places: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, places.to_numpy(), side="right"), pa.int32())

    slotted = rows.withColumn("slot", slot_of("place"))
    heads = sorted(tuple(r) for r in slotted.groupBy("slot").agg(F.min("place")).collect())
    firsts = np.array([place for _, place in heads], np.int64)
    before = np.array([slot for slot, _ in heads[-1:] + heads[:-1]], np.int32)

    @F.arrow_udf("array<int>")
    def readers_of(places: pa.Array, own: pa.Array) -> pa.Array:
        at = np.searchsorted(firsts, places.to_numpy(), side="right") - 1
        also = np.where(firsts[at] == places.to_numpy(), before[at], -1).tolist()
        return pa.array(
            [[s] if b < 0 else [s, b] for s, b in zip(own.to_pylist(), also, strict=True)],
            pa.list_(pa.int32()),
        )

    return (
        slotted.select(F.posexplode(readers_of("place", "slot")), "doc_id", "place", "text")
        .withColumnsRenamed({"pos": "borrowed", "col": "slot"})
        .repartitionById(slots, "slot")
        .sortWithinPartitions("slot", "borrowed", "place", "text")
        .select("slot", "borrowed", "doc_id", "text")
    )


def with_next_beginning(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many first characters of ``following``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


FINGERPRINTS = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, next_fingerprint string"
)


def _fingerprint_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting = None
    names = [part.split()[0] for part in FINGERPRINTS.split(", ")]
    for batch in batches:
        done = []
        for slot, borrowed, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if borrowed and waiting is None:
                continue
            mark = fingerprint(text.encode())
            if waiting is not None:
                own_id, own_text, own_mark = waiting
                edited = with_next_beginning(own_text, text).encode()
                digest = hashlib.sha256(edited).hexdigest()
                done.append((own_id, len(own_text), digest, own_mark, fingerprint(edited), mark))
            waiting = None if borrowed else (doc_id, text, mark)
        columns = list(zip(*done, strict=True)) or [[]] * len(names)
        kinds = [pa.int64(), pa.int64()] + [pa.string()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names
        )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints of all documents, and how far they recognise an edit and tell neighbours apart.

    Every document is also fingerprinted with its last quarter replaced by the beginning of the next
    document (by ascending id; the last is followed by the first). Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``, one row per input row.
    A null text counts as empty, null ids come first, and rows with one id are taken in order of text.
    """
    rows = in_order_with_next(documents).mapInArrow(_fingerprint_rows, FINGERPRINTS)
    own = F.col("fingerprint")
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(own, F.col("edited_fingerprint")).alias("near_edited"),
        likeness(own, F.col("next_fingerprint")).alias("near_next"),
    )
