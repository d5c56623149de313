"""Connected components of graphs of any size, hubs included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketnet.llm.tables import join_hot, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``u``, ``v``.

    In each round every node moves to the one among itself and its neighbours
    that comes first in a random order, and the edges move along.  Nodes that no
    other moves to vanish, which are a constant share of them, so the rounds grow
    with the logarithm of the graph.  Edges may repeat and may lead back to their
    node.  Edges with a null end are ignored.
    """
    edges = edges.where("u is not null and v is not null")
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    both = stored(both.distinct())
    rounds = []
    while True:
        order = F.xxhash64(F.lit(len(rounds)), "v")
        first = F.min(F.struct(order.alias("order"), F.col("v").alias("to")))
        own = F.struct(F.xxhash64(F.lit(len(rounds)), "u").alias("order"), F.col("u").alias("to"))
        moves = stored(both.groupBy("u").agg(first.alias("first")).select("u", F.least("first", own)["to"].alias("to")))
        rounds.append(moves)
        moved = join_hot(both.where("u < v"), moves, "u").select(F.col("v").alias("u"), F.col("to").alias("v"))
        moved = join_hot(stored(moved), moves, "u").select(F.col("to").alias("u"), "v").where("u != v")
        both = stored(moved.unionByName(moved.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct())
        if both.isEmpty():
            break
    # A node's last stop is that of the node it moved to first; nodes without edges stayed where they were.
    stops = rounds.pop()
    while rounds:
        moves = rounds.pop()
        ends = stops.select(F.col("u").alias("to"), F.col("to").alias("stop"))
        resting = moves.select("to").distinct().join(ends, "to", "left_anti").select("to", F.col("to").alias("stop"))
        stops = stored(join_hot(moves, stored(ends.unionByName(resting)), "to").select("u", F.col("stop").alias("to")))
    smallest = stops.groupBy("to").agg(F.min("u").alias("component"))
    return join_hot(stops, smallest, "to").select(F.col("u").alias("node"), "component")
