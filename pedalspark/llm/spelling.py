"""Spellings that differ by one letter, grouped under the most common one.

Two words are near if one inserted, deleted or replaced letter makes them equal: then their common prefix
and their common suffix together reach the longer word's length but for one letter. Words are laid out as padded
matrices of code points and compared row against row. An edit lies in one short stretch of the longer
word and leaves the rest as it is, so only words that agree outside such a stretch are laid side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalspark.session import checkpointed, run_dir

RUN = "[A-Za-z\\u00C0-\\u00FF]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

MOST_STRETCHES = 32

NEAR = "word string, n bigint, near bigint, best_n bigint, best string"


def misspelled_runs(documents: DataFrame, one_in: int = 31) -> DataFrame:
    """The letter runs of all texts in lower case, one in ``one_in`` of them without one of its letters: ``word``.

    The lost letters stand for typing errors: whether and where a run loses one depends on a checksum of the document's
    id and the run, so each run of a document is always spelled alike.
    """
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))
    lower = runs.select("doc_id", F.translate("run", CAPITALS, SMALL).alias("run"))
    hashed = lower.withColumn("h", F.crc32(F.encode(F.concat_ws(":", F.col("doc_id").cast("string"), "run"), "UTF-8")))
    at = (F.col("h") % F.length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    return hashed.select(F.when(F.col("h") % one_in == 0, shorter).otherwise(F.col("run")).alias("word"))


def _stretch(longer: Column) -> Column:
    """Letters in a stretch of a word: two, or more where that would make over 32 stretches."""
    return F.greatest(F.lit(2), F.ceil(longer / MOST_STRETCHES)).cast("int")


def _laid_out(words: DataFrame) -> DataFrame:
    """A row for each word, length of the longer partner (its own or one more) and stretch that may hold the edit."""
    length = F.length("word")
    classes = words.withColumn("longer", F.explode(F.array(length, length + 1)))
    size, longer = _stretch(F.col("longer")), F.col("longer")
    last = F.floor((longer - 1) / size).cast("int")
    rows = classes.withColumn("stretch", F.explode(F.sequence(F.lit(0), last)))
    begin = F.col("stretch") * size
    behind = F.greatest(longer - begin - size, F.lit(0))  # letters after the stretch, counted from the end
    return rows.select(
        "word", "n", F.col("longer").cast("int").alias("longer"), F.col("stretch").cast("int").alias("stretch"),
        F.xxhash64("longer", "stretch", F.substring("word", F.lit(1), begin), F.right("word", behind)).alias("rest"),
    )


def _matrices(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, padded behind and in front."""
    left = words.astype(f"U{width}").view(np.uint32).reshape(len(words), width)
    right = left.copy()
    short = left[:, -1] == 0
    right[short, 1:], right[short, 0] = left[short, :-1], 0
    return left, right


def _same_from_start(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many columns agree before the first that differs."""
    differs = one != other
    return np.where(differs.any(1), differs.argmax(1), one.shape[1])


def near_pairs(words: np.ndarray, rest: np.ndarray, stretch: np.ndarray, longer: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places that hold near words, the longer with ``longer`` letters, each for its own stretch only.

    ``rest`` is sorted, and only words with equal values are compared: each with the next, with the one after, and so
    on, until no such words are left.
    """
    left, right = _matrices(words, longer)
    full = left[:, -1] != 0
    size = max(2, -(-longer // MOST_STRETCHES))
    found, apart = [], 1
    at = np.flatnonzero(rest[:-1] == rest[1:])
    while len(at):
        for one in np.array_split(at, 1 + len(at) * longer // (1 << 22)):
            other = one + apart
            prefix = _same_from_start(left[one], left[other])
            suffix = _same_from_start(right[one, ::-1], right[other, ::-1])
            near = (prefix + suffix >= longer - 1) & (full[one] | full[other]) & (prefix // size == stretch[one])
            found.append((one[near], other[near]))
        apart += 1
        at = at[at + apart < len(rest)]
        at = at[rest[at] == rest[at + apart]]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _best_partners(words: np.ndarray, counts: np.ndarray, one: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """For each word in a pair: its number of partners and the most frequent one, the first in order among equals."""
    word, partner = np.concatenate([one, other]), np.concatenate([other, one])
    order = np.lexsort([words[partner], -counts[partner], word])
    word, partner = word[order], partner[order]
    word, begins, near = np.unique(word, return_index=True, return_counts=True)
    best = partner[begins]
    return pa.RecordBatch.from_arrays(
        [pa.array(words[word], pa.string()), pa.array(counts[word]), pa.array(near.astype(np.int64)),
         pa.array(counts[best]), pa.array(words[best], pa.string())],
        ["word", "n", "near", "best_n", "best"],
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare words that agree outside a stretch; rows come sorted by ``longer`` and ``rest``."""
    kept = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if kept is None else [kept, batch]).combine_chunks()
        longer, rest = (table[c].to_numpy() for c in ("longer", "rest"))
        # The last words may have partners in the next batch.
        tail = int(np.argmax((rest == rest[-1]) & (longer == longer[-1]))) if len(rest) else 0
        yield from _compare_whole(table.slice(0, tail))
        kept = table.slice(tail).combine_chunks().to_batches()[0] if tail < len(rest) else None
    if kept is not None:
        yield from _compare_whole(pa.Table.from_batches([kept]))


def _compare_whole(table: pa.Table) -> Iterator[pa.RecordBatch]:
    if len(table) < 2:
        return
    longer, rest = (table[c].to_numpy() for c in ("longer", "rest"))
    same = (rest[1:] == rest[:-1]) & (longer[1:] == longer[:-1])
    grouped = np.flatnonzero(np.append(same, False) | np.insert(same, 0, False))
    if not len(grouped):
        return
    table, longer, rest = table.take(pa.array(grouped)), longer[grouped], rest[grouped]
    counts, stretch = table["n"].to_numpy(), table["stretch"].to_numpy()
    words = np.array(table["word"].to_pylist(), object)
    for size in np.unique(longer):
        own = np.flatnonzero(longer == size)
        one, other = near_pairs(words[own], rest[own], stretch[own], int(size))
        if len(one):
            yield _best_partners(words[own], counts[own], one, other)


def near_words(words: DataFrame) -> DataFrame:
    """The words with near ones: ``word, n_near, best, best_n``, the most frequent near word and its count."""
    laid = _laid_out(words).repartition("rest").sortWithinPartitions("longer", "rest")
    found = laid.select("word", "n", "longer", "stretch", "rest").mapInArrow(_compare, NEAR)
    return (
        found.groupBy("word")
        .agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("m"), "best")).alias("b"))
        .select("word", "n_near", "b.best", (-F.col("b.m")).alias("best_n"))
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to: ``word, root``. ``forms`` has a row for each ``word`` with a ``form``.

    Every turn doubles the way that is followed. A form is ten times as frequent as its word, so no way has more
    than 19 steps, and five turns do for every count.
    """
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = checkpointed(
            roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        )


def group_spellings(words: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Each word that occurs often enough, with the more common spelling that it seems to stand for.

    ``words`` has a row for each occurrence (``word``). A word has ``least_length`` letters and ``least_count``
    occurrences (``n``) at least. Its ``form`` is the most frequent of its near words (the first in code-point order among
    equals) if that occurs ``times`` as often or more, with ``form_n`` its count, else null. ``root`` is the
    last word that the forms lead to from it, the word itself if it has none; ``n_near`` counts its near words.

    Null and short words are left out; no words give no rows. Occurrences are counted before the shuffle, so a
    common word costs each task one row. For words of up to 64 letters, at most some 8,200 distinct ones of the
    letters a-z and those of western Europe agree outside a stretch of two, however many words there are; longer
    words have wider stretches.
    """
    path = run_dir(words.sparkSession, "word_counts")
    words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).filter(
        F.col("n") >= least_count
    ).write.parquet(path)
    counted = words.sparkSession.read.parquet(path)
    is_form = F.col("best_n") >= times * F.col("n")
    formed = checkpointed(
        counted.join(near_words(counted), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best")).alias("form"), F.when(is_form, F.col("best_n")).alias("form_n"),
        )
    )
    roots = follow_forms(formed.filter("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
