"""Attach item metadata to network nodes.

Unknown items get sentinels rather than nulls, as viewers expect: -1 for every
attribute flag and '' for every name.  A known item keeps its own nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketnet.functions.items import ATTRIBUTE_COLUMNS, NAME_COLUMNS


def enrich_attributes(nodes: DataFrame, attributes: DataFrame, item: str = "item") -> DataFrame:
    """Add the 22 flags of each node's item; all -1 when the item is not listed."""
    attrs = attributes.select(F.col("item").alias("_key"), *ATTRIBUTE_COLUMNS)
    joined = nodes.join(attrs, nodes[item] == attrs["_key"], how="left")
    known = F.col("_key").isNotNull()
    flags = [F.when(known, F.col(c)).otherwise(F.lit(-1.0)).alias(c) for c in ATTRIBUTE_COLUMNS]
    keep = [c for c in nodes.columns if c not in ATTRIBUTE_COLUMNS]
    return joined.select(*keep, *flags)


def search_terms(names: DataFrame) -> DataFrame:
    """Add search_term_1 (non-empty aliases, double-quoted, joined by ' OR ') and search_term_2 (the item)."""
    quoted = F.transform(
        F.filter(F.array(*[F.col(c) for c in NAME_COLUMNS]), lambda x: x != F.lit("")),
        lambda x: F.concat(F.lit('"'), x, F.lit('"')),
    )
    return names.withColumn("search_term_1", F.array_join(quoted, " OR ")).withColumn("search_term_2", F.col("item"))


def enrich_names(nodes: DataFrame, names: DataFrame, item: str = "item") -> DataFrame:
    """Add latin, pinyin, kampo and the two search terms; all '' when the item is not listed."""
    named = search_terms(names).select(
        F.col("item").alias("_key"), *NAME_COLUMNS, "search_term_1", "search_term_2"
    )
    cols = [*NAME_COLUMNS, "search_term_1", "search_term_2"]
    joined = nodes.join(named, nodes[item] == named["_key"], how="left")
    known = F.col("_key").isNotNull()
    keep = [c for c in nodes.columns if c not in cols]
    return joined.select(*keep, *[F.when(known, F.col(c)).otherwise(F.lit("")).alias(c) for c in cols])


def item_catalog(names: DataFrame, attributes: DataFrame, how: str = "left") -> DataFrame:
    """Names joined to attribute flags on the item: the list of items to search the literature for."""
    attrs = attributes.select("item", *ATTRIBUTE_COLUMNS)
    return names.select("item", "type", *NAME_COLUMNS).join(attrs, on="item", how=how)
