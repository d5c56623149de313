"""What the links of an item network say about baskets, texts and saved results.

Two items are linked when a rule leads from one to the other.  Links are few, as
rules are bounded by their thresholds, so they are stored and Spark broadcasts
them while they are small.  Only ``full_network`` has no thresholds; there every
step is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketnet.functions import metrics
from basketnet.functions.text import term_key
from basketnet.operators._keys import number_in_order
from basketnet.operators.baskets import build_baskets, item_frequencies
from basketnet.operators.evidence import term_hits
from basketnet.operators.rules import pair_counts, restrict_items
from basketnet.storage import stored


def undirected_links(rules: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(run keys, item_1, item_2, pair_count, lift): linked items once, item_1 before item_2 by code point."""
    ends = [F.least("lhs", "rhs").alias("item_1"), F.greatest("lhs", "rhs").alias("item_2")]
    return rules.select(*by, *ends, "pair_count", "lift").dropDuplicates([*by, "item_1", "item_2"])


def missing_items(baskets: DataFrame, rules: DataFrame, by: Sequence[str] = (), txn: str = "rx_id") -> DataFrame:
    """The items that rules suggest for each basket and that it lacks.

    Returns (run keys, txn, item, n_rules, confidence, based_on): how many rules
    suggest the item, the highest confidence among them, and the left side of
    that rule, the smallest by code point on ties.  Suggestions for a basket are
    merged before the shuffle, as they come from one row.
    """
    leads_to = F.collect_list(F.struct(F.col("rhs").alias("item"), "confidence")).alias("_leads_to")
    rules = stored(rules.groupBy(*by, F.col("lhs").alias("based_on")).agg(leads_to))
    held = baskets.select(*by, txn, "items", F.explode("items").alias("based_on")).join(rules, [*by, "based_on"])
    lacking = F.filter("_leads_to", lambda rule: ~F.array_contains("items", rule["item"]))
    suggested = held.select(*by, txn, "based_on", F.inline(lacking))
    best = F.min(F.struct((-F.col("confidence")).alias("rank"), "based_on")).alias("_best")
    suggested = suggested.groupBy(*by, txn, "item").agg(F.count(F.lit(1)).alias("n_rules"), best)
    return suggested.select(*by, txn, "item", "n_rules", (-F.col("_best.rank")).alias("confidence"), "_best.based_on")


def linked_triples(baskets: DataFrame, links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Three items of which every two are linked, and how many baskets hold all three.

    Returns (run keys, item_1, item_2, item_3, triple_count, min_pair_count).
    Baskets expand into pairs only; what closes a pair to a linked triple is
    looked up, so triples that are not linked are never formed.
    """
    links = stored(links.select(*by, "item_1", "item_2", "pair_count"))

    def side(first: str, second: str, count: str) -> DataFrame:
        return links.toDF(*by, first, second, count)

    triples = side("item_1", "item_2", "_12").join(side("item_1", "item_3", "_13"), [*by, "item_1"]).where("item_2 < item_3")
    triples = triples.join(side("item_2", "item_3", "_23"), [*by, "item_2", "item_3"])
    names = [*by, "item_1", "item_2", "item_3"]
    triples = stored(triples.select(*names, F.least("_12", "_13", "_23").alias("min_pair_count")))
    closing = stored(triples.groupBy(*by, "item_1", "item_2").agg(F.collect_set("item_3").alias("_closing")))
    members = triples.select(*by, F.explode(F.array("item_1", "item_2", "item_3")).alias("item")).distinct()
    held = restrict_items(baskets, members, by).where(F.size("items") >= 3)
    held = held.select(*by, "items", F.posexplode("items").alias("_at", "item_1"))
    held = held.select(*by, "items", "item_1", F.explode(F.slice("items", F.col("_at") + 2, F.size("items"))).alias("item_2"))
    held = held.join(closing, [*by, "item_1", "item_2"])
    held = held.select(*by, "item_1", "item_2", F.explode(F.array_intersect("items", "_closing")).alias("item_3"))
    counts = held.groupBy(*names).agg(F.count(F.lit(1)).alias("triple_count"))
    return triples.join(counts, names, "left").select(
        *names, F.coalesce("triple_count", F.lit(0)).cast("long").alias("triple_count"), "min_pair_count"
    )


def pair_mentions(aliases: DataFrame, documents: DataFrame) -> DataFrame:
    """(item_1, item_2, n_docs): how many documents mention an alias of both items.

    ``aliases`` is (item, alias) and ``documents`` (doc_id, text).  The items of a
    document are counted in pairs as those of a basket are.
    """
    terms = aliases.select(F.lit("alias").alias("kind"), F.col("item").alias("owner"), term_key("alias").alias("key"))
    hits = term_hits(documents, terms.where("key != ''").distinct())
    mentioned = stored(build_baskets(hits, txn="doc_id", item="owner"))
    return pair_counts(mentioned).toDF("item_1", "item_2", "n_docs")


def links_today(links: DataFrame, baskets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Saved links with what the baskets say about them now.

    ``links`` has the run keys, lhs, rhs, min_support, min_confidence and any
    other columns.  Adds pair_count, lift (null when an item is in no basket) and
    holds: whether the rule lhs -> rhs still meets its minimums, with a lift above 1.
    Links of runs without baskets are left out.
    """
    by = list(by)
    freqs = stored(item_frequencies(baskets, by).select(*by, "item", "count", "n_transactions"))
    members = links.select(*by, F.explode(F.array("lhs", "rhs")).alias("item")).distinct()
    pairs = pair_counts(restrict_items(baskets, members, by), by)
    alone = freqs.join(members, [*by, "item"], "left_semi").select(*by, "item", F.col("item").alias("_other"), "count")
    pairs = stored(pairs.toDF(*by, "_a", "_b", "pair_count").union(alone))
    found = links.join(stored(freqs.select(*by, "n_transactions").distinct()), by)
    for side in ("lhs", "rhs"):
        found = found.join(freqs.select(*by, F.col("item").alias(side), F.col("count").alias(f"{side}_count")), [*by, side], "left")
    found = found.withColumns({"_a": F.least("lhs", "rhs"), "_b": F.greatest("lhs", "rhs")}).join(pairs, [*by, "_a", "_b"], "left")
    found = found.withColumn("pair_count", F.coalesce("pair_count", F.lit(0)).cast("long"))
    found = found.withColumn("lift", metrics.lift("pair_count", "lhs_count", "rhs_count", "n_transactions"))
    supported = F.col("pair_count") >= metrics.min_count(F.col("min_support"), "n_transactions")
    confident = metrics.confidence("pair_count", "lhs_count") > F.col("min_confidence")
    holds = F.col("lift").isNotNull() & supported & confident & (F.col("lift") > 1)
    return found.withColumn("holds", F.coalesce(holds, F.lit(False))).select(*links.columns, "pair_count", "lift", "holds")


def full_network(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every item and every pair that shares a basket, one numbered element per row.

    Returns (run keys, line_no, kind, id, label, source, target, count, lift).  A
    run's nodes come first, by id (the item's rank by code point), then its edges
    by source and target, source < target.  Columns of the other kind are null.
    """
    freqs = item_frequencies(baskets, by).select(*by, "item", "count", "n_transactions")
    nodes = stored(number_in_order(freqs, ["item"], "id", by))
    source = nodes.select(*by, F.col("item").alias("item_a"), F.col("id").alias("source"), F.col("count").alias("_f"), "n_transactions")
    target = nodes.select(*by, F.col("item").alias("item_b"), F.col("id").alias("target"), F.col("count").alias("_g"))
    edges = pair_counts(baskets, by).join(source, [*by, "item_a"]).join(target, [*by, "item_b"])
    edges = edges.select(
        *by, F.lit("edge").alias("kind"), "source", "target", F.col("pair_count").alias("count"),
        metrics.lift("pair_count", "_f", "_g", "n_transactions").alias("lift"),
    )
    nodes = nodes.select(*by, F.lit("node").alias("kind"), "id", F.col("item").alias("label"), "count")
    elements = nodes.unionByName(edges, allowMissingColumns=True)
    elements = elements.withColumns({"_edge": F.col("kind") == "edge", "_from": F.coalesce("id", "source")})
    numbered = number_in_order(elements, ["_edge", "_from", "target"], "_line", by)
    return numbered.select(
        *by, (F.col("_line") + 1).cast("long").alias("line_no"), "kind", F.col("id").cast("long"), "label",
        F.col("source").cast("long"), F.col("target").cast("long"), F.col("count").cast("long"), "lift",
    )
