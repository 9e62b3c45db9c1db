"""Token counts of whole texts.

Texts reach Python in Arrow batches and only numbers return. A batch is encoded in groups of equal
weight in bytes; a long text is split at places no token reaches across, so that one book doesn't
hold a group's memory. The table needs no shuffle: every partition counts its own rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalspark.llm.tokens import default_tokenizer, load_encoder, split_long


def _groups(texts: Iterable[str], group_chars: int, drop_space: bool) -> Iterator[tuple[list, list]]:
    """Pieces of about ``group_chars`` characters altogether, with each piece's row number."""
    rows, pieces, held = [], [], 0
    for row, text in enumerate(texts):
        for piece in split_long(text, group_chars, drop_space):
            rows.append(row)
            pieces.append(piece)
            held += len(piece)
            if held >= group_chars:
                yield rows, pieces
                rows, pieces, held = [], [], 0
    if pieces:
        yield rows, pieces


def token_count(text: Column, tokenizer: str | None = None, group_chars: int = 1 << 18) -> Column:
    """Number of tokens of each text (null counts as empty), as the file's own library gives it."""
    path = tokenizer or default_tokenizer()

    @F.arrow_udf("bigint")
    def count(column: pa.Array) -> pa.Array:
        encode, totals = load_encoder(path), [0] * len(column)
        texts = (value.as_py() or "" for value in column)
        for rows, pieces in _groups(texts, group_chars, path.endswith(".model")):
            for row, ids in zip(rows, encode(pieces), strict=True):
                totals[row] += len(ids)
        return pa.array(totals, pa.int64())

    return count(text)


def count_tokens(
    documents: DataFrame, tokenizer: str | None = None, limit: int = 1024
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``, one row per input row: repeated rows stay
    repeated, a null id stays null, null text counts as empty, and other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = documents.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(text, tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
