"""Sharding by a hierarchical weighted hash tree.

A document descends from regions to racks to shards.  At each level every child
draws a hashed exponential time divided by its weight, and the earliest wins, so
a child gets its weight's share.  Raising a child's weight moves documents only
into that child, and a change inside one subtree leaves the others as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketnet.llm.tables import number_rows

# regions -> racks -> weights of the shards; shards are numbered in this order
Tree = Sequence[Sequence[Sequence[float]]]

TWO_REGIONS: Tree = (((1.0, 1.0), (1.0, 1.0)), ((1.0, 1.0), (1.0, 1.0)))


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own, so that only the new shard gains documents."""
    return (*tree, ((weight,),))


def _total(node) -> float:
    return float(node) if isinstance(node, (int, float)) else sum(_total(child) for child in node)


def _drawn(key: Column, path: str, children: Sequence) -> Column:
    """The index of the child that wins the weighted draw."""
    times = []
    for i, child in enumerate(children):
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{path}/{i}"), key), 11)
        uniform = (bits.cast("double") + F.lit(0.5)) / F.lit(float(2**53))
        times.append(F.struct((-F.log(uniform) / F.lit(_total(child))).alias("time"), F.lit(i).alias("child")))
    return F.array_min(F.array(*times))["child"] if len(times) > 1 else F.lit(0)


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of a key.  Null keys are all drawn alike.  Weights must be positive."""
    if any(weight <= 0 for region in tree for rack in region for weight in rack):
        raise ValueError("shard weights must be positive")
    first, by_region = 0, []
    for r, region in enumerate(tree):
        by_rack = []
        for k, rack in enumerate(region):
            by_rack.append((_drawn(key, f"{r}/{k}", rack) + F.lit(first)).cast("int"))
            first += len(rack)
        by_region.append(_choose(_drawn(key, str(r), region), by_rack))
    return _choose(_drawn(key, "", tree), by_region)


def _choose(index: Column, branches: Sequence[Column]) -> Column:
    return F.element_at(F.array(*branches), index + 1) if len(branches) > 1 else branches[0]


def shard_documents(docs: DataFrame, tree: Tree = TWO_REGIONS) -> DataFrame:
    """Place every document, and say where it would go with one more shard.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``law``
    ("key": only the id and the tree decide), ``shard``, ``slot`` (gapless from
    0 in each shard) and ``grown_shard``.  A null text counts as empty.
    Repeated rows go to the same shard and take a slot each.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), with_new_shard(tree)).alias("grown_shard"),
    )
    numbered = number_rows(placed, ["shard"], ["doc_id"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, path: str, tree: Tree = TWO_REGIONS) -> None:
    """Write the documents with all their columns into a new folder, one subfolder per shard."""
    docs.withColumn("shard", shard_of(F.col("doc_id"), tree)).write.partitionBy("shard").parquet(path)
