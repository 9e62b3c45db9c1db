"""The filter audit against a plain reading of small made-up documents."""

import re
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalspark.llm import filter_audit

DOCUMENT = "doc_id long, text string, source string, good long, n long"
LONG = " ".join(f"word{i}" for i in range(250))
#: Made-up texts: passing all filters, failing one or several, copies, odd rows; ``good`` and ``n`` clash with
#: names that the operator uses.
ROWS = [
    (1, LONG, "a", 1, 1), (2, LONG, "b", 1, 1), (3, LONG + " # x", "a", 1, 1), (4, "same " * 300, "a", 0, 0),
    (5, LONG.upper(), "b", 0, 0), (6, None, "a", 0, 0), (7, "", None, 0, 0), (8, "few WORDS | here", None, 0, 0),
    (9, "few WORDS | here", "b", 0, 0), (10, "é 中🙂 " * 201, "b", 0, 0), (11, "x" * 40_000, "", 0, 0),
    (12, LONG, "a", 1, 1), (13, "long-word-with-one-change-A " * 150 + "long-word-with-one-change-B " * 150, "c", 0, 0),
]
LABELS = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (4, 0, 1), (5, None, 1), (8, 0, None), (12, 1, 0), (99, 1, 1)]


def failures(rows) -> dict:
    seen, found = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found[doc_id] = {
            letter for letter, fails in {
                "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                "E": text in seen,
            }.items() if fails
        }
        seen.add(text)
    return found


def expected(rows, labels) -> dict:
    """Every order run filter by filter."""
    fails, good, toxic = failures(rows), {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    parts, out, removals = defaultdict(list), {}, defaultdict(int)
    for doc_id, _, source, *_ in rows:
        parts[source or ""].append(doc_id)
    for part, ids in parts.items():
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                gone = {i for i in left if letter in fails[i]}
                redundant = sum(letter in fails[i] and i not in left for i in ids)
                left -= gone
                removals[part, letter] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), redundant, sum(fails[i] == {letter} for i in ids), len(gone & good), len(gone & toxic)
                ]
    return {(p, o, s): (*row, removals[p, o[s - 1]]) for (p, o, s), row in out.items()}


def test_audit_follows_every_order(spark):
    documents = spark.createDataFrame(ROWS, DOCUMENT).repartition(3)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(documents, labels).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected(ROWS, LABELS)
    assert len(found) == 600 * 4


def test_no_documents_give_no_rows(spark):
    nothing = spark.createDataFrame([], DOCUMENT)
    assert filter_audit.audit_filters(nothing, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def scanned(texts: list[str]) -> list[tuple]:
    encoded = [t.encode() for t in texts]
    bounds = np.cumsum([0, *map(len, encoded)])
    found = filter_audit.scan_texts(np.frombuffer(b"".join(encoded), np.uint8), bounds)
    return list(zip(*(found[n].tolist() for n in ("words", "distinct", "capitals", "points", "symbols")), strict=True))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab AZ\n\t#|é中🙂\x1f "), max_size=60), max_size=6))
def test_scan_counts_like_patterns(texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t) for t in texts]
    assert scanned(texts) == [
        (len(w), len(set(w)), len(re.findall("[A-Z]", t)), len(t), len(re.findall(r"[#$%&*|]", t)))
        for w, t in zip(words, texts, strict=True)
    ]


@pytest.mark.parametrize("length", [8, 9, 16, 17, 40])
def test_words_that_differ_in_one_byte_are_told_apart(length):
    words = ["a" * i + "b" + "a" * (length - i - 1) for i in range(length)]
    assert scanned([" ".join(words * 3)])[0][:2] == (3 * length, length)
