"""URL filtering by given rules and by rules mined from what those decide.

A short list of host and path rules judges part of the addresses. Their verdicts are the labels from
which frequent-pattern growth mines combinations of URL tokens that go with one verdict. Mined rules
are pruned by support and confidence and judge the remaining addresses: each rule is filed under its
rarest token, so an address meets only rules it shares that token with.

Everything runs on DataFrame expressions; addresses with the same tokens are judged once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: Verdict, host and path of the rules in use; a longer rule overrides a shorter one.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case; empty without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1)
    return F.translate(found, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def given_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest given rule that fits, as a struct with ``rule`` and ``verdict``, or null.

    A rule fits its host and all subdomains where the path starts with the rule's path. The list is
    part of the expression: it is meant for rules kept by hand, tens to hundreds.
    """
    fitting = [
        F.when(
            ((host == name) | host.endswith("." + name)) & path.startswith(start),
            F.struct(
                F.lit(len(name + start)).alias("length"),
                F.lit(name + start).alias("rule"),
                F.lit(verdict).alias("verdict"),
            ),
        )
        for verdict, name, start in rules
    ]
    return F.array_max(F.array(*fitting))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of an address: each domain it lies in, and each part of its path.

    Digits in path parts count as one, since page numbers are all different; what a number starts with
    is a token of its own.
    """
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda n: F.concat(F.lit("in "), F.array_join(F.slice(labels, -n, n), ".")),
    )
    parts = F.filter(F.split(path, "/"), lambda part: part != "")
    places = F.transform(
        parts,
        lambda part, i: F.concat(
            F.lit("at "), i.cast("string"), F.lit(" "), F.regexp_replace(part, "[0-9]+", "0")
        ),
    )
    numbers = F.transform(
        F.filter(parts, lambda part: part.rlike("^[0-9]")),
        lambda part: F.concat(F.lit("number "), F.substring(part, 1, 1)),
    )
    return F.array_distinct(F.concat(domains, places, numbers))


def mine_rules(
    labelled: DataFrame, min_support: float = 0.005, min_confidence: float = 0.8
) -> DataFrame:
    """Token combinations that go with one verdict, from a table with ``tokens`` and ``verdict``.

    Returns ``tokens, verdict, confidence, support, token``; ``token`` is the rarest of the rule's.
    A combination needs ``min_support`` of the labelled addresses, which also bounds how many there
    can be, and ``min_confidence`` of those that have it must share the verdict.
    """
    marked = labelled.select(
        F.array_append("tokens", F.concat(F.lit("verdict "), F.col("verdict"))).alias("items")
    )
    growth = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    model = growth.fit(marked)
    counts = model.freqItemsets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("token"), "freq"
    )
    rules = model.associationRules.filter(F.col("consequent")[0].startswith("verdict ")).select(
        F.sort_array("antecedent").alias("tokens"),
        F.substring(F.col("consequent")[0], len("verdict ") + 1, 100).alias("verdict"),
        "confidence",
        "support",
    )
    rarest = (
        rules.select("tokens", F.explode("tokens").alias("token"))
        .join(counts, "token")
        .groupBy("tokens")
        .agg(F.min_by("token", F.struct("freq", "token")).alias("token"))
    )
    return rules.join(rarest, "tokens")


def match_rules(patterns: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    """The verdict of mined rules on each distinct ``tokens``; ``default`` where none fits.

    The most confident rule decides, then the one with more tokens, then the better supported one.
    """
    strength = F.struct(
        "rule.confidence", F.size("rule.tokens").alias("size"), "rule.support", "rule.verdict"
    )
    index = rules.select("token", F.struct("tokens", "verdict", "confidence", "support").alias("rule"))
    fitting = (
        patterns.select("tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .filter(F.size(F.array_except("rule.tokens", "tokens")) == 0)
        .groupBy("tokens")
        .agg(F.max(strength).alias("best"))
        .select("tokens", F.col("best.verdict").alias("mined"))
    )
    return patterns.join(fitting, "tokens", "left").select(
        "tokens", F.coalesce("mined", F.lit(default)).alias("mined")
    )


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, default: str = "allow"
) -> DataFrame:
    """Allow or block every page by its address.

    Returns ``page_id, host, path, rule, verdict``, one row per input row; ``rule`` is null where a
    mined rule or, failing that, ``default`` decided. Null addresses and those without ``://`` have an
    empty host and path. Where no address fits a given rule there is nothing to learn from.
    """
    host, path = F.col("host"), F.col("path")
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = parsed.select(
        "page_id", "host", "path",
        given_rule(host, path, rules).alias("given"),
        url_tokens(host, path).alias("tokens"),
    )
    labelled = judged.filter("given IS NOT NULL").select("tokens", "given.verdict")
    open_cases = judged.filter("given IS NULL").select("tokens").distinct()
    if labelled.isEmpty():
        mined = open_cases.withColumn("mined", F.lit(default))
    else:
        mined = match_rules(open_cases, mine_rules(labelled), default)
    return judged.join(mined, "tokens", "left").select(
        "page_id", "host", "path",
        F.col("given.rule").alias("rule"),
        F.coalesce("given.verdict", "mined").alias("verdict"),
    )
