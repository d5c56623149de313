"""The item network: node ids, directed rule edges, nodes and the undirected graph.

Node ids come from the item dictionary: the 0-based code-point rank of the
run's frequent items (plus rule endpoints when only the antecedent had to be
frequent).  Ids therefore have gaps in the edge set and change with the
threshold.  The dictionary holds at most mean basket size / min_support items per run, so it is
broadcast into every join here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketnet.storage import stored
from basketnet.operators.baskets import frequent_items, item_dictionary


def rule_endpoints(rules: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct items that appear on either side of a rule: (run keys, item)."""
    return (
        rules.select(*by, F.inline(F.array(F.struct(F.col("lhs").alias("item")), F.struct(F.col("rhs").alias("item")))))
        .distinct()
    )


def network_dictionary(
    freqs: DataFrame, rules: DataFrame, min_support: float, by: Sequence[str] = (), include_endpoints: bool = False
) -> DataFrame:
    """Node ids for a run: frequent items, plus rule endpoints when asked, ranked by code point."""
    items = frequent_items(freqs, min_support, by).select(*by, "item")
    if include_endpoints:
        items = items.unionByName(rule_endpoints(rules, by)).distinct()
    return item_dictionary(items, by)


def network_edges(rules: DataFrame, dictionary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One directed edge per rule: ids, labels, pair count, support percent and lift."""
    ids = stored(dictionary.select(*by, "item", "item_id"))
    src = ids.withColumnRenamed("item", "lhs").withColumnRenamed("item_id", "source")
    dst = ids.withColumnRenamed("item", "rhs").withColumnRenamed("item_id", "target")
    joined = rules.join(src, on=[*by, "lhs"]).join(dst, on=[*by, "rhs"])
    return joined.select(
        *by,
        "source",
        "target",
        F.col("lhs").alias("source_label"),
        F.col("rhs").alias("target_label"),
        "pair_count",
        (F.col("pair_count").cast("double") * F.lit(100.0) / F.col("n_transactions").cast("double")).alias(
            "support_percent"
        ),
        "lift",
    )


def network_nodes(
    rules: DataFrame, dictionary: DataFrame, freqs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Distinct rule endpoints with id, label, basket count and support percent."""
    ends = rule_endpoints(rules, by)
    ids = stored(dictionary.select(*by, "item", "item_id"))
    counts = freqs.select(*by, "item", "count", "n_transactions")
    joined = ends.join(ids, on=[*by, "item"]).join(counts, on=[*by, "item"])
    return joined.select(
        *by,
        F.col("item_id").alias("id"),
        F.col("item").alias("label"),
        F.col("count").cast("long").alias("count"),
        (F.col("count").cast("double") * F.lit(100.0) / F.col("n_transactions").cast("double")).alias(
            "support_percent"
        ),
    )


def undirected_edges(edges: DataFrame, by: Sequence[str] = (), source: str = "source", target: str = "target") -> DataFrame:
    """Collapse directed edges into one unweighted edge per unordered id pair, u < v; self-loops dropped."""
    return (
        edges.filter(F.col(source) != F.col(target))
        .select(*by, F.least(source, target).alias("u"), F.greatest(source, target).alias("v"))
        .distinct()
    )


def attach_communities(nodes: DataFrame, membership: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the community label of each node: membership is (run keys, id, community)."""
    return nodes.join(membership.select(*by, "id", "community"), on=[*by, "id"], how="left")


def network_summary(
    runs: DataFrame,
    rules: DataFrame,
    nodes: DataFrame,
    undirected: DataFrame,
    membership: DataFrame,
    modularity: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Per run: rules, nodes, undirected edges, communities and modularity; zeros for empty runs."""
    def counted(df: DataFrame, name: str, expr=None) -> DataFrame:
        agg = expr if expr is not None else F.count(F.lit(1))
        return df.groupBy(*by).agg(agg.alias(name))

    out = runs.select(*by).distinct()
    for part in (
        counted(rules, "n_rules"),
        counted(nodes, "n_nodes"),
        counted(undirected, "n_edges"),
        counted(membership, "n_communities", F.count_distinct("community")),
    ):
        out = out.join(part, on=list(by), how="left")
    out = out.join(modularity, on=list(by), how="left")
    return out.fillna(0, subset=["n_rules", "n_nodes", "n_edges", "n_communities"]).select(
        *by,
        F.col("n_rules").cast("long"),
        F.col("n_nodes").cast("long"),
        F.col("n_edges").cast("long"),
        F.col("n_communities").cast("long"),
        "modularity",
    )
