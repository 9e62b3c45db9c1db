"""Document quality by weak supervision.

Simple rules look at a text's figures and vote good, bad or abstain. How far each rule can be
trusted is not set by hand: expectation-maximisation estimates it from the votes on the whole corpus,
and a document is kept by its posterior probability of being good instead of having to pass all rules.

The texts are measured in one pass without a shuffle. What the estimation needs is the number of
documents per combination of votes, a table whose size the number of rules bounds at any corpus size.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalspark.session import run_dir

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8

#: Letters of scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese kana and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U000323af]+")

#: What is measured of every text; the first five are counts that also stand on their own.
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_short_words", "n_capital_words", "n_exclaims", "n_stops",
    "n_unspaced",
)

INF = float("inf")

#: Rules: name, what must hold to vote good, and what must hold to vote bad (nothing: never), as
#: (part, whole, from, to) with from <= part / whole < to. A rule for one defect says nothing about
#: texts without it, so only rules that see the signs of prose vote good.
RULES = (
    ("symbols", (), (("n_symbols", "n_words", 0.1, INF),)),
    ("exclamations", (), (("n_exclaims", "n_words", 0.2, INF),)),
    ("capitals", (), (("n_capital_words", "n_words", 0.5, INF),)),
    ("repeated_lines", (), (("n_dup_lines", "n_lines", 0.51, INF),)),
    ("repeated_passages", (), (("n_repeat_words", "n_words", 0.3, INF),)),
    ("word_length", (), (("word_chars", "n_words", 12, INF),)),
    (
        "function_words",
        (("n_short_words", "n_words", 0.15, 0.75), ("n_symbols", "n_words", 0, 0.05)),
        (("n_short_words", "n_words", 0, 0.03),),
    ),
    (
        "vocabulary",
        (("n_distinct_words", "n_words", 0.2, INF), ("n_repeat_words", "n_words", 0, 0.1)),
        (("n_distinct_words", "n_words", 0, 0.1),),
    ),
    (
        "sentences",
        (("n_stops", "n_words", 0.01, 0.5), ("n_exclaims", "n_words", 0, 0.1)),
        (("n_stops", "n_words", 0, 0.002),),
    ),
)

#: Rules that take words as divided by spaces. They have no say on texts with a share of ``UNSPACED`` letters
#: from ``UNSPACED_SHARE`` on, and unlike an abstention this counts for neither side.
NEED_SPACES = ("word_length", "function_words", "sentences")
UNSPACED_SHARE = 0.3
NO_SAY = 2


def _repeated(words: list[bytes]) -> int:
    """Words that lie in a window of ``WINDOW`` words found more than once in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(WINDOW):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
            windows ^= windows >> np.uint64(29)
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.flatnonzero(twice), 1)
    np.add.at(edges, np.flatnonzero(twice) + WINDOW, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def measure_text(text: str | None) -> tuple[int, ...]:
    """The figures named in ``MEASURES``; a null text has none of anything."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return (0,) * len(MEASURES)
    packed = raw.translate(None, SPACES)
    chars = len(text) - (len(raw) - len(packed))
    seen, lines, repeated = set(), 0, 0
    for line in raw.split(b"\n"):
        if line and not line.isspace():
            lines += 1
            repeated += line in seen
            seen.add(line)
    return (
        len(words),
        chars,
        len(packed) - len(packed.translate(None, SYMBOLS)),
        repeated,
        _repeated(words),
        lines,
        len(set(words)),
        sum(len(w) <= 3 for w in words),
        sum(map(str.isupper, text.split())),
        raw.count(b"!"),
        raw.count(b".") + raw.count(b"?"),
        # These letters take three bytes at least, so most texts needn't be searched.
        sum(map(len, UNSPACED.findall(text))) if len(raw) > 1.3 * len(text) else 0,
    )


def measures(text: Column) -> Column:
    """``MEASURES`` of each text as a struct of longs."""

    @F.arrow_udf("struct<" + ", ".join(f"{name}: bigint" for name in MEASURES) + ">")
    def measure(column: pa.Array) -> pa.Array:
        rows = [measure_text(value.as_py()) for value in column]
        columns = np.array(rows, np.int64).reshape(-1, len(MEASURES)).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(MEASURES))

    return measure(text)


def rule_votes(figures: Column) -> list[Column]:
    """1 for good, -1 for bad, 0 for an abstention or ``NO_SAY``, by each of ``RULES``."""
    unspaced = F.coalesce(F.try_divide(figures["n_unspaced"], figures["word_chars"]) >= UNSPACED_SHARE, F.lit(False))

    def holds(ranges: tuple) -> Column:
        found = F.lit(bool(ranges))
        for part, whole, low, high in ranges:
            share = F.try_divide(figures[part], figures[whole])
            found = found & (share >= low) & (share < high)
        return found

    return [
        F.when(unspaced & F.lit(name in NEED_SPACES), NO_SAY)
        .when(holds(bad), -1).when(holds(good), 1).otherwise(0).alias(name)
        for name, good, bad in RULES
    ]


@dataclass(frozen=True)
class RuleModel:
    """Log-odds of being good: a prior and each rule's weights for votes of -1, 0 and 1."""

    prior: float
    weights: tuple[tuple[float, float, float], ...]

    def probability(self, figures: Column) -> Column:
        """Posterior probability that a text with these figures is good."""
        odds = F.lit(self.prior)
        for vote, (bad, none, good) in zip(rule_votes(figures), self.weights, strict=True):
            odds = odds + F.when(vote == -1, bad).when(vote == 1, good).when(vote == 0, none).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def estimate_rules(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> RuleModel:
    """Expectation-maximisation over combinations of votes and how many documents cast them.

    For good and for bad documents, it estimates how often each rule votes good, bad or abstains. A
    vote never counts for the other side: rules are better than a coin by construction.
    """
    cast = np.stack([votes == v for v in (-1, 0, 1)], -1).astype(float)
    good = np.where((votes == -1).any(1), 0.1, 0.9)
    prior, weights = 0.0, np.zeros(cast.shape[1:])
    for _ in range(rounds):
        of_good, of_bad = counts * good, counts * (1 - good)
        prior = float(np.log((of_good.sum() + 1) / (of_bad.sum() + 1)))
        in_good, in_bad = (
            (np.einsum("p,prv->rv", mass, cast) + 0.5) / (np.einsum("p,prv->r", mass, cast)[:, None] + 1.5)
            for mass in (of_good, of_bad)
        )
        weights = np.log(in_good / in_bad)
        weights[:, 0], weights[:, 2] = np.minimum(weights[:, 0], 0), np.maximum(weights[:, 2], 0)
        now = 1 / (1 + np.exp(-(prior + np.einsum("rv,prv->p", weights, cast))))
        moved, good = np.abs(now - good).max(initial=0), now
        if moved < 1e-6:
            break
    return RuleModel(prior, tuple(tuple(map(float, w)) for w in weights))


def fit_rules(figures: DataFrame) -> RuleModel:
    """Estimate the rules from a table with a column ``figures`` of ``MEASURES``.

    Documents are counted per combination of votes before anything reaches the driver, which gets
    two times 3 ** 9 rows at most.
    """
    names = [rule[0] for rule in RULES]
    table = figures.select(*rule_votes(F.col("figures"))).groupBy(*names).count().toPandas()
    return estimate_rules(
        table[names].to_numpy(np.int64).reshape(-1, len(names)), table["count"].to_numpy(np.float64)
    )


def base_failed(figures: Column) -> Column:
    """Texts below any use: under 20 words, or over 30 % of the words in repeated passages."""
    words = figures["n_words"]
    return (words < 20) | (100 * figures["n_repeat_words"] > 30 * words)


def judge_documents(documents: DataFrame) -> DataFrame:
    """Figures, posterior quality and verdict of every document.

    Returns ``doc_id``, the first five of ``MEASURES``, ``base_failed``, ``kept`` and ``quality``
    (the posterior probability), one row per input row; a null text has no words and fails. The
    figures are written once to the shared folder and serve both the estimation and the verdicts.
    """
    spark = documents.sparkSession
    path = run_dir(spark, "quality")
    documents.select("doc_id", measures(F.col("text")).alias("figures")).write.parquet(path)
    measured = spark.read.parquet(path)
    figures, model = F.col("figures"), fit_rules(measured)
    quality = model.probability(figures)
    return measured.select(
        "doc_id",
        *(figures[name].alias(name) for name in MEASURES[:5]),
        base_failed(figures).alias("base_failed"),
        (~base_failed(figures) & (quality >= 0.5)).alias("kept"),
        quality.alias("quality"),
    )


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The rows whose text is more likely good than not, with all their columns.

    Short texts may stay; those without words go. Texts are measured twice, for the estimation and for
    the filter: cheaper than a join, which would shuffle every text.
    """
    model = fit_rules(documents.select(measures(F.col("text")).alias("figures")))
    figures = measures(F.col("text"))
    return documents.filter((figures["n_words"] > 0) & (model.probability(figures) >= 0.5))
