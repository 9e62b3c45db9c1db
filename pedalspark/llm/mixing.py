"""Mixing sources to target weights.

Documents form a tree, such as domain, language and source. A token budget flows from the root to the
leaves by the weights of siblings. A node can't take more than its documents give in the allowed number
of epochs; what it leaves is shared by its siblings first, and only what a whole family can't take goes
to the families beside it. Each leaf then delivers whole epochs and a prefix of one more, in an order
drawn from a seed.

Texts are counted once and never shuffled: leaves are planned on aggregates, and the plan comes back to
the documents as a small table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalspark.llm.token_counts import token_count
from pedalspark.session import run_dir

BUCKET_BITS = 12


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
    total: float | None = None, epochs: int = 2,
) -> DataFrame:
    """Divide ``total`` tokens among leaves with ``levels`` and ``tokens``; adds ``budget``.

    ``weights`` has a weight for each value of a level; values without one weigh 1, and those of weight
    0 get nothing. Without ``total``, as many tokens are handed out as there are.
    """
    taking = leaves.filter("tokens > 0")
    for level in levels:
        taking = taking.withColumn(f"{level}_weight", _weight(F.col(level), weights.get(level, {})))
        taking = taking.filter(F.col(f"{level}_weight") > 0)
    amount = F.lit(float(total)) if total is not None else F.sum("tokens").over(Window.partitionBy())
    plan = taking.withColumns({"room": F.col("tokens") * float(epochs), "budget": amount.cast("double")})
    for depth, level in enumerate(levels):
        parents, own = list(levels[:depth]), list(levels[: depth + 1])
        nodes = plan.groupBy(*own).agg(
            F.sum("room").alias("room"), F.first(f"{level}_weight").alias("weight"),
            F.first("budget").alias("budget"),
        )
        # Fill siblings in the order in which they run full. The level at which the budget is used up
        # is the highest one reached on the way.
        filling = Window.partitionBy(*parents).orderBy(F.col("room") / F.col("weight"), level)
        before = F.coalesce(
            F.sum("room").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
        )
        rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
        reached = nodes.withColumn("reached", (F.col("budget") - before) / rest)
        top = F.max("reached").over(Window.partitionBy(*parents))
        share = F.greatest(F.lit(0.0), F.least("room", F.col("weight") * top))
        shares = reached.select(*own, share.alias("share"))
        plan = plan.join(shares, own).withColumn("budget", F.col("share")).drop("share")
    return plan.select(*levels, "tokens", "budget")


def _weight(value: Column, weights: Mapping[str, float]) -> Column:
    found = F.lit(1.0)
    for name, weight in weights.items():
        found = F.when(value == name, float(weight)).otherwise(found)
    return found


def _draw(seed: int, doc_id: Column) -> Column:
    """Place of a document in the order of epoch ``epochs`` + 1, from 0 to 2 ** 62 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("epochs"), doc_id), 2)


def _last_draws(counted: DataFrame, plan: DataFrame, levels: Sequence[str], seed: int) -> DataFrame:
    """For each leaf, the place up to which its last epoch is taken: ``levels, last``.

    Tokens are summed by ranges of places first. Only the documents of the range in which the budget
    ends are sorted, a 4,096th of a leaf.
    """
    drawn = counted.join(plan, list(levels)).withColumn("place", _draw(seed, F.col("doc_id")))
    drawn = drawn.withColumn("range", F.shiftright("place", 62 - BUCKET_BITS))
    leaf = [F.col(level) for level in levels]
    ranges = drawn.groupBy(*levels, "range").agg(F.sum("tokens").alias("held"), F.first("rest").alias("rest"))
    reading = Window.partitionBy(*leaf).orderBy("range")
    ends = (
        ranges.withColumn("before", F.sum("held").over(reading) - F.col("held"))
        .filter("before < rest AND before + held >= rest")
        .select(*levels, "range", "before")
    )
    within = Window.partitionBy(*leaf).orderBy("place", "doc_id")
    fits = F.col("before") + F.col("tokens") / 2 < F.col("rest")
    below = F.shiftleft("range", 62 - BUCKET_BITS) - 1  # all ranges before this one
    return (
        drawn.join(ends, [*levels, "range"])
        .withColumn("before", F.col("before") + F.sum("tokens").over(within) - F.col("tokens"))
        .groupBy(*levels)
        .agg(F.max(F.when(fits, F.col("place")).otherwise(below)).alias("last"))
    )


def mix_documents(
    documents: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
    total: float | None = None, epochs: int = 2, seed: int = 0, tokenizer: str | None = None,
) -> DataFrame:
    """The documents in the wanted mixture: all their columns, and ``epoch`` counting from 1.

    ``levels`` names the levels of the tree and says how to find a document's value; null values count
    as ``unknown``. A document appears once for each epoch in which it is drawn. The document in which a
    leaf's budget ends is taken if half of it fits, and rows with one id are drawn together. Null texts
    have no tokens and go with their leaf. Where documents have a column ``epoch`` already, the new one gets another
    underscore.
    """
    spark = documents.sparkSession
    names = {level: f"mixed_{level}" for level in levels}
    leaf = [F.coalesce(value.cast("string"), F.lit("unknown")).alias(names[k]) for k, value in levels.items()]
    inner = {names[k]: v for k, v in weights.items()}
    path = run_dir(spark, "mixing")
    counted = documents.select("doc_id", *leaf, token_count(F.col("text"), tokenizer).alias("tokens"))
    counted.write.parquet(f"{path}/counted")
    counted = spark.read.parquet(f"{path}/counted")
    keys = list(names.values())
    leaves = counted.groupBy(*keys).agg(F.sum("tokens").alias("tokens"))
    whole = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    leaf_budgets(leaves, keys, inner, total, epochs).select(
        *keys, whole.alias("epochs"), (F.col("budget") - whole * F.col("tokens")).alias("rest")
    ).write.parquet(f"{path}/budgets")
    budgets = spark.read.parquet(f"{path}/budgets")
    budgets.join(_last_draws(counted, budgets, keys, seed), keys, "left").write.parquet(f"{path}/plan")
    plan = spark.read.parquet(f"{path}/plan")
    epoch = "epoch"
    while epoch in documents.columns:
        epoch += "_"
    drawn = _draw(seed, F.col("row.doc_id")) <= F.coalesce("last", F.lit(-1))
    return (
        documents.select(F.struct("*").alias("row"), *leaf)
        .join(plan, keys)
        .withColumn("copies", (F.col("epochs") + drawn.cast("long")).cast("int"))
        .filter("copies > 0")
        .select("row.*", F.explode(F.sequence(F.lit(1), "copies")).alias(epoch))
    )
