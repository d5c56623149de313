"""Mixing a corpus to target weights by budgets that descend a tree of sources.

The tree's levels are columns, for example domain, language and source.  The
token budget is split among siblings by weight.  A node that cannot fill its
part leaves the shortage to its siblings, and only what a whole subtree lacks
goes to the siblings of its ancestors.  Each leaf then takes whole seeded epochs
and a prefix of the next one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketnet.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """White-space separated words; null has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    """The weight of a node among its siblings; unlisted values weigh 1."""
    weight = F.lit(1.0)
    for value, w in weights.get(level, {}).items():
        if w <= 0:
            raise ValueError("mixing weights must be positive")
        weight = F.when(F.col(level) == value, F.lit(float(w))).otherwise(weight)
    return weight


def _fill(nodes: DataFrame, parent: Sequence[str], level: str) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, none above its ``capacity``.

    Children are taken by capacity per weight.  The common level of the
    children that do not run dry is what the others leave, per weight.
    """
    group = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    order = group.orderBy(F.col("capacity") / F.col("weight"), level)
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    nodes = nodes.withColumn("_level", (F.col("budget") - before) / rest)
    open_level = F.when(F.col("_level") < F.col("capacity") / F.col("weight"), F.col("_level"))
    nodes = nodes.withColumn("_common", F.max(open_level).over(group))
    share = F.coalesce(F.col("_common") * F.col("weight"), F.col("capacity"))
    return nodes.withColumn("budget", F.least("capacity", share)).drop("_level", "_common")


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], total: float, epochs: int
) -> DataFrame:
    """The token budget of every leaf.  ``leaves`` has the levels and ``tokens``."""
    budgets = None
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[: depth - 1])
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * F.lit(float(epochs))).alias("capacity"))
        nodes = nodes.withColumn("weight", _weight(levels[depth - 1], weights))
        nodes = nodes.join(budgets, parent) if parent else nodes.withColumn("budget", F.lit(float(total)))
        budgets = _fill(nodes, parent, levels[depth - 1]).select(*path, "budget")
    return leaves.join(budgets, list(levels))


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    share: float = 1.0,
    epochs: int = 1,
    seed: int = 0,
    epoch_column: str = "epoch",
) -> DataFrame:
    """Draw documents so that the leaves' words follow the target weights.

    ``levels`` names the levels of the tree from the root, each with its
    expression; null counts as the empty string.  ``weights`` holds a weight
    per level and value, 1 where none is given.  ``share`` is the budget as a
    share of the corpus' words, ``epochs`` how often a document may be used.

    Returns the columns of ``docs`` and the epoch (from 0) as ``epoch_column``;
    a column of that name in the input is replaced.  A leaf ends with the document that reaches
    its budget.  Rows that repeat a ``doc_id`` are drawn or left together.
    Documents without words cost nothing and take part in the draw.
    """
    names = list(levels)
    inner = [f"_{i}" for i in range(len(names))]
    weights = {f"_{i}": weights.get(name, {}) for i, name in enumerate(names)}
    keyed = [F.coalesce(levels[name].cast("string"), F.lit("")).alias(key) for name, key in zip(names, inner)]
    slim = stored(docs.select("doc_id", word_count(F.col("text")).alias("tokens"), *keyed))
    leaves = stored(slim.groupBy(*inner).agg(F.sum("tokens").alias("tokens")))
    total = (leaves.agg(F.sum("tokens")).first()[0] or 0) * share

    def drawn(epoch: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, F.col("doc_id")), 1)

    budget = F.round("budget").cast("long")
    whole = F.coalesce(F.expr("cast(try_divide(_budget, tokens) as long)"), F.lit(1))
    plan = leaf_budgets(leaves, inner, weights, total, epochs).withColumn("_budget", budget)
    plan = plan.withColumn("whole", whole).withColumn("rest", F.col("_budget") - F.col("whole") * F.col("tokens"))
    plan = stored(plan.select(*inner, "whole", "rest"))

    # Where a leaf's last epoch ends: first the bucket of draws, then the draw within it.
    open_rows = slim.join(plan.where("rest > 0"), inner).withColumn("draw", drawn(F.col("whole")))
    open_rows = open_rows.withColumn("bucket", F.shiftright("draw", 63 - BUCKET_BITS))
    sums = open_rows.groupBy(*inner, "bucket", "rest").agg(F.sum("tokens").alias("sum"))
    before = Window.partitionBy(*inner).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("sum").over(before), F.lit(0)))
    last = stored(sums.where("before < rest and before + sum >= rest").select(*inner, "bucket", "before"))
    smaller = Window.partitionBy(*inner).orderBy("draw").rangeBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("tokens").over(smaller), F.lit(0))
    cuts = open_rows.join(last, [*inner, "bucket"]).withColumn("start", start).where("start < rest")
    cuts = cuts.groupBy(*inner).agg(F.max("draw").alias("cut"))
    plan = stored(plan.join(cuts, inner, "left"))

    times = F.col("whole") + F.coalesce((drawn(F.col("whole")) <= F.col("cut")).cast("int"), F.lit(0))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != epoch_column]).alias("row"), "doc_id", *keyed)
    rows = rows.join(plan, inner).withColumn("times", times).where("times > 0")
    return rows.select("row", F.explode(F.sequence(F.lit(0), F.col("times").cast("int") - 1)).alias(epoch_column)).select(
        "row.*", epoch_column
    )
