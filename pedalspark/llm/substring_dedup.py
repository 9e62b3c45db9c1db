"""Passages that documents share, found by content-defined chunks.

A gear hash rolls over the bytes and ends a chunk wherever its top bits are zero. Boundaries depend on
the last 16 bytes only, so text that was copied falls into the same chunks again soon after its
beginning, whatever was inserted before it. Chunks are compared by digest; neighbouring repeated chunks
of a document join into one span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalspark.session import run_dir

REACH = 16  # bytes that a boundary depends on, and the shortest chunk
LONGEST = 1024
GEAR = np.random.default_rng(11).integers(0, 1 << 16, 256, dtype=np.uint16)

CHUNKS = "doc_id bigint, ends array<int>, digests array<bigint>"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: every step doubles the hash and adds the new byte's number.

    After 16 doublings a byte has left the 16-bit hash. Sums over 1, 2, 4 and 8 bytes build on each
    other, so four vector steps replace the loop over bytes.
    """
    hashes = GEAR[data]
    for span in (1, 2, 4, 8):
        wider = hashes.copy()
        wider[span:] += hashes[:-span] << np.uint16(span)
        hashes = wider
    return hashes


def chunk_ends(raw: bytes, bits: int = 4) -> list[int]:
    """Where the chunks of a text end; the last one ends with the text.

    A chunk has 16 bytes at least (but for the last), 16 + 2 ** bits on average and 1,024 at most.
    """
    if len(raw) <= REACH:
        return [len(raw)] if raw else []
    hashes = gear_hashes(np.frombuffer(raw, np.uint8))
    ends, last = [], 0
    for end in (np.flatnonzero(hashes >> np.uint16(16 - bits) == 0) + 1).tolist():
        if end - last >= REACH:
            while end - last > LONGEST:
                last += LONGEST
                ends.append(last)
            ends.append(end)
            last = end
    while len(raw) - last > LONGEST:
        last += LONGEST
        ends.append(last)
    return ends if last == len(raw) else [*ends, len(raw)]


def chunk_documents(documents: DataFrame) -> DataFrame:
    """Chunk ends (in UTF-8 bytes) and 64-bit digests of every text: ``doc_id, ends, digests``."""

    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ends, digests = [0], [], []
            for text in batch.column(1):
                raw = (text.as_py() or "").encode()
                own, start = chunk_ends(raw), 0
                for end in own:
                    digests.append(xxhash.xxh3_64_intdigest(raw[start:end]))
                    start = end
                ends += own
                counts.append(len(ends))
            offsets = pa.array(counts, pa.int32())
            numbers = pa.array(np.array(digests, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).cast(pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(ends, pa.int32())),
                    pa.ListArray.from_arrays(offsets, numbers),
                ],
                ["doc_id", "ends", "digests"],
            )

    return documents.select("doc_id", "text").mapInArrow(chunk, CHUNKS)


def shared_passages(documents: DataFrame, least: int = 100) -> DataFrame:
    """Passages that an earlier document (one with a smaller id) has too.

    Returns ``doc_id, start, length, first_doc_ids``: a span in the UTF-8 bytes of the text, and the
    first documents with its chunks. Spans are found in whole chunks, so they lack up to a few words at
    either end; those with fewer than ``least`` bytes are common phrases and left alone. Repetition
    within one document, null or empty texts and null ids yield nothing; rows with one id count as one
    document.

    Chunks are written once to the shared folder. A digest's first and last document are aggregated
    before the shuffle, so a passage in every document costs one row from each task.
    """
    spark = documents.sparkSession
    path = run_dir(spark, "chunks")
    chunk_documents(documents.filter("doc_id IS NOT NULL")).write.parquet(path)
    chunks = spark.read.parquet(path).select(
        "doc_id", "ends", F.posexplode("digests").alias("at", "digest")
    )
    repeated = (
        chunks.groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter("first < last")
        .select("digest", "first")
    )
    start = F.when(F.col("at") == 0, 0).otherwise(F.get("ends", F.col("at") - 1))
    later = (
        chunks.select("doc_id", "digest", start.alias("start"), F.get("ends", "at").alias("end"))
        .join(repeated, "digest")
        .filter("doc_id > first")
    )
    reading = Window.partitionBy("doc_id").orderBy("start")
    begins = F.coalesce(F.lag("end").over(reading) < F.col("start"), F.lit(True))
    return (
        later.withColumn("begins", begins.cast("int"))
        .withColumn("span", F.sum("begins").over(reading))
        .groupBy("doc_id", "span")
        .agg(
            F.min("start").cast("long").alias("start"),
            (F.max("end") - F.min("start")).cast("long").alias("length"),
            F.sort_array(F.collect_set("first")).alias("first_doc_ids"),
        )
        .filter(F.col("length") >= least)
        .drop("span")
    )


def without_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Documents with the given spans (``doc_id, start, length`` in bytes) cut out of their texts.

    Other columns stay as they are, and a document without spans is returned unchanged.
    """
    cuts = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("cuts"))

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept = []
        for text, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            if text is not None and own:
                raw, parts, at = text.encode(), [], 0
                for span in own:
                    parts.append(raw[at : span["start"]])
                    at = span["start"] + span["length"]
                # A chunk may end inside a character; what is left of it goes too.
                text = b"".join([*parts, raw[at:]]).decode(errors="ignore")
            kept.append(text)
        return pa.array(kept, pa.string())

    joined = documents.alias("d").join(cuts.alias("c"), "doc_id", "left")
    return joined.select(
        *(
            cut(F.col("d.text"), F.col("c.cuts")).alias("text") if name == "text" else F.col(f"d.`{name}`")
            for name in documents.columns
        )
    )
