"""Spelling groups against a comparison of every two words, on small made-up words."""

import random
import zlib
from collections import Counter

import pytest

from pedalspark.llm import spelling


def near(one: str, other: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes the words equal."""
    if one == other or abs(len(one) - len(other)) > 1:
        return False
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other, strict=True)) == 1
    short, long = sorted((one, other), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(words: list) -> dict:
    counts = {w: n for w, n in Counter(w for w in words if w is not None and len(w) >= 7).items() if n >= 2}
    forms, found = {}, {}
    for word, n in counts.items():
        partners = [w for w in counts if near(word, w)]
        best = min(partners, key=lambda w: (-counts[w], w), default=None)
        if best is not None and counts[best] >= 10 * n:
            forms[word] = best
        found[word] = len(partners)
    out = {}
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        out[word] = (form, root, n, found[word], counts.get(form))
    return out


def changed(word: str, rng: random.Random) -> str:
    """``word`` with one letter inserted, deleted or replaced."""
    at, kind = rng.randrange(len(word)), rng.randrange(3)
    return word[:at] + ("" if kind == 0 else rng.choice("abéÿ")) + word[at + (kind != 1) :]


def made_up_words(seed: int) -> list:
    """Words of few letters with chains of ever rarer variants, up to very long ones."""
    rng = random.Random(seed)
    words = [None, "", "short", "aaaaaaa", "aaaaaaa", "aaaaaaaa", "aaaaaaaa", "x" * 3000, "x" * 3000, "x" * 3001, "x" * 3001]
    for length in (7, 7, 8, 9, 12, 31, 33, 70, 90):
        word, often = "".join(rng.choice("abé") for _ in range(length)), 2000
        while often >= 2:
            words += [word] * often
            for _ in range(6):
                words += [changed(word, rng)] * rng.randint(2, max(2, often // 8))
            word, often = changed(word, rng), often // 10
    return words


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_a_comparison_of_all_words(spark, seed):
    words = made_up_words(seed)
    found = spelling.group_spellings(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == expected(words)
    assert len(found) == len({r["word"] for r in found})


def test_runs_lose_letters_by_checksum(spark):
    rows = [(i, f"Straße ÉCOLE don't {'Ab' * (i % 5 + 1)} 12x\n🙂 WORD{i}word") for i in range(200)] + [(900, None), (901, "")]
    letters = spelling.CAPITALS + spelling.SMALL + "".join(map(chr, range(0xC0, 0x100)))
    lower = str.maketrans(spelling.CAPITALS, spelling.SMALL)
    plain = []
    for doc_id, text in rows:
        for run in "".join(c if c in letters else " " for c in text or "").split():
            run = run.translate(lower)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            plain.append(run if h % 31 else run[: h % len(run)] + run[h % len(run) + 1 :])
    found = spelling.misspelled_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(r[0] for r in found.collect()) == Counter(plain)


def test_no_words_give_no_rows(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "word string")).collect() == []
