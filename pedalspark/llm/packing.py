"""Packing documents into training sequences so that neighbours in a sequence are alike.

Every document is a hashed vector of its tokens, projected to a few dimensions. A Hilbert curve visits
the cells of that space one next to the other, so sorting by position on the curve puts similar
documents side by side. The sorted documents are laid end to end and cut into sequences; a document
may be cut anywhere, and no token is lost or repeated.

Texts are encoded once; token ids go to the shared folder and through one range shuffle. Each range
fills its own sequences, and what is left at its end is cut into powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalspark.llm.tokens import default_tokenizer, load_encoder, split_long
from pedalspark.session import run_dir

SEQUENCE = 1024
END_OF_DOCUMENT = 0
DIMENSIONS = 3
BITS = 20
SPREAD = 15

ENCODED = "doc_id bigint, place bigint, ids binary"
PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, sequence_tokens bigint"
)


def hilbert_position(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of points with coordinates from 0 to 2 ** bits - 1.

    ``cells`` has a row for each point. Neighbouring positions are neighbouring cells. From the
    highest bit down, the coordinates are turned into the frame of the sub-cube they lie in; their
    interleaved bits, read as a Gray code, are the position.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(len(x)):
            upper = (x[axis] >> level) & 1 == 1
            swapped = np.where(upper, 0, (x[0] ^ x[axis]) & below)
            x[0] = np.where(upper, x[0] ^ below, x[0] ^ swapped)
            x[axis] ^= swapped if axis else 0
    code = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            code = code << 1 | (x[axis] >> level) & 1
    shift = 1
    while shift < bits * len(x):
        code ^= code >> shift
        shift *= 2
    return code


@lru_cache(maxsize=2)
def _directions(size: int, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Where each token id pulls its document; the same in every worker."""
    return np.random.default_rng(7).standard_normal((size, dimensions))


def document_places(ids: list[np.ndarray]) -> np.ndarray:
    """Curve positions of documents given as arrays of token ids, each with one id at least.

    Token ids are hashed to 65,536 features, and a document's vector holds the share of each. Shares
    don't depend on length, so a short text lies near a long one of its kind. ``SPREAD`` and a logistic
    curve spread the projected coordinates, which crowd around zero, over the cells.
    """
    lengths = np.array([len(i) for i in ids])
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    features = np.concatenate(ids).astype(np.int64) * 40503 & 0xFFFF
    sums = np.add.reduceat(_directions(1 << 16)[features], starts, axis=0)
    even = 1 / (1 + np.exp(-SPREAD * sums / lengths[:, None]))
    cells = np.minimum((even * (1 << BITS)).astype(np.int64), (1 << BITS) - 1)
    return hilbert_position(cells)


def encode_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every document and its place on the curve: ``doc_id, place, ids``.

    ``ids`` are little-endian 32-bit numbers and end with id 0; a null text has only that one.
    """
    path = tokenizer or default_tokenizer()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(path)
        for whole in batches:
            for batch in (whole.slice(at, 512) for at in range(0, whole.num_rows, 512)):
                arrays = []
                for text in batch.column(1):
                    parts = encoder(split_long(text.as_py() or "", 1 << 18, path.endswith(".model")))
                    joined = [i for part in parts for i in part] if len(parts) > 1 else parts[0]
                    arrays.append(np.array([*joined, END_OF_DOCUMENT], np.dtype("<u4")))
                places = document_places(arrays)
                ids = pa.array([a.tobytes() for a in arrays], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).cast(pa.int64()), pa.array(places), ids], ["doc_id", "place", "ids"]
                )

    return documents.select("doc_id", "text").mapInArrow(encode, ENCODED)


def _lengths_of_rest(tokens: int) -> list[int]:
    """Powers of two that add up to what is left over, the largest first."""
    return [1 << bit for bit in range(tokens.bit_length() - 1, -1, -1) if tokens >> bit & 1]


def _pack_range(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Lay the documents of a range end to end and cut them into sequences.

    Pieces of the sequence that is being filled wait with their ids until it is full, or until the end
    of the range shows how to cut the rest; nothing else is held.
    """
    from pyspark import TaskContext

    sequence = TaskContext.get().partitionId() << 33
    waiting: list[tuple] = []  # doc_id, start, ids, tokens of the document
    held = 0

    def cut(length: int) -> list[tuple]:
        nonlocal sequence, held, waiting
        rows, offset = [], 0
        while offset < length:
            doc_id, start, ids, total = waiting.pop(0)
            taken = ids[: length - offset]
            if len(taken) < len(ids):
                waiting.insert(0, (doc_id, start + len(taken), ids[len(taken) :], total))
            crc = zlib.crc32(taken.tobytes())
            rows.append((doc_id, start, len(taken), crc, total, sequence, offset, length))
            offset += len(taken)
        sequence, held = sequence + 1, held - length
        return rows

    def table(rows: list[tuple]) -> pa.RecordBatch:
        names = [part.split()[0] for part in PIECES.split(", ")]
        columns = [[row[i] for row in rows] for i in range(len(names))]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    for batch in batches:
        rows: list[tuple] = []
        for doc_id, raw in zip(batch.column(0), batch.column(1), strict=True):
            ids = np.frombuffer(raw.as_py(), np.dtype("<u4"))
            waiting.append((doc_id.as_py(), 0, ids, len(ids)))
            held += len(ids)
            while held >= size:
                rows += cut(size)
        yield table(rows)
    yield table([row for length in _lengths_of_rest(held) for row in cut(length)])


def pack_documents(
    documents: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE, ranges: int | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens, alike documents together.

    Returns one row per piece of a document: ``doc_id``; ``start`` and ``length`` in the document's
    tokens; ``ids_crc32`` of the piece; ``doc_tokens``; ``sequence_id`` and ``offset`` there; and
    ``sequence_tokens``. A null or empty text is one closing token. Repeated rows are packed as often as
    they occur, and copies lie next to each other.
    """
    spark = documents.sparkSession
    path = run_dir(spark, "packing")
    encode_documents(documents, tokenizer).write.option("compression", "zstd").parquet(path)
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        spark.read.parquet(path)
        .repartitionByRange(ranges, "place", "doc_id")
        .sortWithinPartitions("place", "doc_id")
        .select("doc_id", "ids")
        .mapInArrow(lambda batches: _pack_range(batches, size), PIECES)
    )
