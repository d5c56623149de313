"""Display encodings for network viewers.

Node size and font grow linearly with support percent, edge width with lift,
each scaled between the run's minimum and maximum (a run whose values are all
equal gets the lower bound).  Communities map to a fixed palette.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketnet.functions.labels import node_description

# Community colours G0..G20, in order; any further community gets the default.
PALETTE = [
    "#1f77b4", "#ff7f0e", "#2ca02c", "#d62728", "#9467bd", "#8c564b", "#e377c2",
    "#7f7f7f", "#bcbd22", "#17becf", "#aec7e8", "#ffbb78", "#98df8a", "#ff9896",
    "#c5b0d5", "#c49c94", "#f7b6d2", "#c7c7c7", "#dbdb8d", "#9edae5", "#393b79",
]
DEFAULT_COLOUR = "#cccccc"


def _scaled(col: str, by: Sequence[str], low: float, high: float) -> Column:
    w = Window.partitionBy(*by)
    lo, hi = F.min(col).over(w), F.max(col).over(w)
    t = F.when(hi > lo, (F.col(col) - lo) / (hi - lo)).otherwise(F.lit(0.0))
    return F.lit(float(low)) + F.lit(float(high - low)) * t


def node_encoding(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add size 40-80 and font_size 12-20 from support_percent, per run.

    The window holds one run's nodes, at most mean basket size / min_support of them.
    """
    return nodes.withColumn("size", _scaled("support_percent", by, 40, 80)).withColumn(
        "font_size", _scaled("support_percent", by, 12, 20)
    )


def edge_encoding(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add width 1-12 from lift, per run."""
    return edges.withColumn("width", _scaled("lift", by, 1, 12))


def community_colour(community: str = "community") -> Column:
    """Palette colour of a community named G<k>, the default beyond the palette."""
    k = F.regexp_extract(F.col(community), r"^G(\d+)$", 1)
    palette = F.array(*[F.lit(c) for c in PALETTE])
    idx = F.when(k != "", k.cast("int") + 1)
    return F.coalesce(F.try_element_at(palette, idx), F.lit(DEFAULT_COLOUR))


def display_nodes(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compact node elements: id, label, group, percent and popup text."""
    return nodes.select(
        *by,
        F.col("id").cast("string").alias("id"),
        "label",
        F.col("community").alias("group"),
        F.round("support_percent", 4).alias("percent"),
        node_description(F.col("mechanisms")).alias("popup"),
    )


def display_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compact undirected edge elements: endpoints, lift and name 'source-target'.

    Two rules that differ in direction only have the same lift and make one edge.
    """
    ends = edges.groupBy(*by, F.least("source", "target").alias("source"), F.greatest("source", "target").alias("target"))
    return ends.agg(F.max("lift").alias("lift")).select(
        *by,
        F.col("source").cast("string").alias("source"),
        F.col("target").cast("string").alias("target"),
        "lift",
        F.concat_ws("-", "source", "target").alias("name"),
        F.lit(False).alias("directed"),
    )
