"""Pair counting and one-to-one association rules.

Pairs are counted straight from the baskets: each basket expands into its
unordered item pairs, which a partial aggregation counts before the shuffle.
Items that cannot take part in a rule at the requested thresholds are removed
from the baskets first, so the expansion only touches candidate items.  With
a minimum support s there are at most (mean basket size / s) candidate items per run, which
bounds both the expansion per basket and every broadcast below.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from basketnet.functions import metrics
from basketnet.operators._keys import attach_per_run
from basketnet.session import ship_with_tasks
from basketnet.storage import stored
from basketnet.operators.baskets import PART_SIZE, basket_totals, bitmap_matrix, item_bitmaps, item_frequencies, itemset_support

ship_with_tasks(__name__)

RULE_COLUMNS = [
    "lhs", "rhs", "n_lhs", "n_rhs", "n_transactions", "lhs_count", "rhs_count", "pair_count",
    "support", "confidence", "lift", "conviction",
]

SUPPORT_BASES = ("pair", "antecedent")
# Itemsets are mined in parts where the least frequent ones are expected in this many baskets.
LEAST_IN_PART = 50
# The last step of mining counts itemsets with about this many items in all at a time.
LAST_STEP_ROWS = 1_000_000


def restrict_items(baskets: DataFrame, keep: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drop from each basket the items not listed in ``keep`` (run keys, item).

    The kept items of a run travel as one array, so ``keep`` must be bounded
    within a run, as frequent-item lists are (at most mean basket size / min_support per run).
    ``array_intersect`` keeps the order of the basket, which stays sorted.
    """
    allowed = keep.groupBy(*by).agg(F.collect_set("item").alias("_keep"))
    joined = attach_per_run(baskets, allowed, by)
    return joined.withColumn("items", F.array_intersect("items", "_keep")).drop("_keep")


def pair_counts(baskets: DataFrame, by: Sequence[str] = (), block: int = 1000) -> DataFrame:
    """(run keys, item_a, item_b, pair_count) for every co-occurring pair, item_a < item_b.

    Items in a basket are sorted, so pairing each position with the positions
    after it yields every unordered pair once, already in code-point order.
    Baskets of more than ``block`` items are cut into blocks.  Each pair of
    blocks is a row of its own, and these rows are dealt to all tasks.
    """
    size = F.size("items")
    short = baskets.filter((size >= 2) & (size <= block))
    long = baskets.filter(size > block)
    last = F.floor((size - 1) / block).cast("int")
    places = F.flatten(
        F.transform(F.sequence(F.lit(0), last), lambda i: F.transform(F.sequence(i, last), lambda j: F.struct(i.alias("i"), j.alias("j"))))
    )
    left, right = (F.slice("items", F.col(f"_at.{side}") * block + 1, F.lit(block)) for side in "ij")
    blocks = long.select(*by, F.explode(places).alias("_at"), "items").select(
        *by, left.alias("_left"), F.when(F.col("_at.i") < F.col("_at.j"), right).alias("_right")
    )
    blocks = blocks.repartition(int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    whole = short.select(*by, F.col("items").alias("_left"), F.lit(None).cast("array<string>").alias("_right"))

    def expanded(rows: DataFrame) -> DataFrame:
        firsts = rows.select(*by, F.posexplode("_left").alias("_pos", "item_a"), "_left", "_right")
        others = F.coalesce("_right", F.slice("_left", F.col("_pos") + 2, F.size("_left")))
        return firsts.select(*by, "item_a", F.explode(others).alias("item_b"))

    pairs = expanded(whole).unionByName(expanded(blocks))
    return pairs.groupBy(*by, "item_a", "item_b").agg(F.count(F.lit(1)).alias("pair_count"))


def attach_item_counts(
    pairs: DataFrame, freqs: DataFrame, by: Sequence[str] = (), small_dictionary: bool = False
) -> DataFrame:
    """Turn unordered pair counts into both rule directions with f(lhs), f(rhs) and N.

    ``freqs`` is the item-frequency table (run keys, item, count, n_transactions).
    With ``small_dictionary`` it holds only candidate items, and its size is
    measured first so that it can be broadcast.
    """
    both = pairs.select(
        *by,
        F.inline(
            F.array(
                F.struct(F.col("item_a").alias("lhs"), F.col("item_b").alias("rhs")),
                F.struct(F.col("item_b").alias("lhs"), F.col("item_a").alias("rhs")),
            )
        ),
        "pair_count",
    )
    lhs = freqs.select(*by, F.col("item").alias("lhs"), F.col("count").alias("lhs_count"), "n_transactions")
    rhs = freqs.select(*by, F.col("item").alias("rhs"), F.col("count").alias("rhs_count"))
    if small_dictionary:
        lhs, rhs = stored(lhs), stored(rhs)
    return both.join(lhs, on=[*by, "lhs"]).join(rhs, on=[*by, "rhs"])


def rule_metrics(counted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Score rules carrying lhs/rhs/pair counts and N with support, confidence, lift and conviction."""
    conf = metrics.confidence("pair_count", "lhs_count")
    return counted.select(
        *by,
        "lhs",
        "rhs",
        F.lit(1).alias("n_lhs"),
        F.lit(1).alias("n_rhs"),
        F.col("n_transactions").cast("long").alias("n_transactions"),
        F.col("lhs_count").cast("long").alias("lhs_count"),
        F.col("rhs_count").cast("long").alias("rhs_count"),
        F.col("pair_count").cast("long").alias("pair_count"),
        metrics.support("pair_count", "n_transactions").alias("support"),
        conf.alias("confidence"),
        metrics.lift("pair_count", "lhs_count", "rhs_count", "n_transactions").alias("lift"),
        metrics.conviction("rhs_count", "n_transactions", conf).alias("conviction"),
    )


def filter_rules(rules: DataFrame, min_confidence: float = 0.2, min_lift: float = 1.0) -> DataFrame:
    """Keep rules with confidence > min_confidence and lift > min_lift, both strict."""
    return rules.filter(
        (F.col("confidence") > F.lit(float(min_confidence))) & (F.col("lift") > F.lit(float(min_lift)))
    )


def candidate_rules(
    baskets: DataFrame,
    by: Sequence[str] = (),
    min_support: float = 0.0,
    min_confidence: float = 0.0,
    support_basis: str = "pair",
    freqs: DataFrame | None = None,
) -> DataFrame:
    """Scored rules meeting the support minimum, before confidence and lift filters.

    ``support_basis='pair'`` requires f(AB) >= ceil(s*N).  ``'antecedent'``
    requires f(A) >= ceil(s*N) and only f(AB) >= 1; the consequent then needs
    f(B) >= f(AB) > c*f(A) >= c*ceil(s*N), which prunes it too when c > 0.
    """
    if support_basis not in SUPPORT_BASES:
        raise ValueError(f"support_basis must be one of {SUPPORT_BASES}")
    freqs = freqs if freqs is not None else item_frequencies(baskets, by)
    threshold = metrics.min_count(min_support, "n_transactions")
    if support_basis == "pair":
        floor_count = threshold
        bounded = min_support > 0
    else:
        floor_count = F.floor(threshold.cast("double") * F.lit(float(min_confidence)))
        bounded = min_support > 0 and min_confidence > 0
    if bounded:
        candidates = freqs.filter(F.col("count") >= floor_count)
        pruned = restrict_items(baskets, candidates.select(*by, "item"), by)
    else:
        candidates, pruned = freqs, baskets
    counted = attach_item_counts(pair_counts(pruned, by), candidates, by, small_dictionary=bounded)
    if support_basis == "pair":
        counted = counted.filter(F.col("pair_count") >= threshold)
    else:
        counted = counted.filter(F.col("lhs_count") >= threshold)
    return rule_metrics(counted, by)


def pair_rules(
    baskets: DataFrame,
    by: Sequence[str] = (),
    min_support: float = 0.005,
    min_confidence: float = 0.2,
    min_lift: float = 1.0,
    support_basis: str = "pair",
    freqs: DataFrame | None = None,
) -> DataFrame:
    """One-to-one rules A -> B with the support minimum, confidence > c and lift > l."""
    scored = candidate_rules(baskets, by, min_support, min_confidence, support_basis, freqs)
    return filter_rules(scored, min_confidence, min_lift)


def all_pair_rules(baskets: DataFrame, by: Sequence[str] = (), freqs: DataFrame | None = None) -> DataFrame:
    """Every co-occurring ordered pair A != B, scored, with no threshold."""
    return candidate_rules(baskets, by, 0.0, 0.0, "pair", freqs)


def parameter_grid(grid: DataFrame) -> DataFrame:
    """Percent settings (support_pct, confidence_pct) as fractions min_support, min_confidence."""
    return grid.select(
        F.col("grid_id").cast("int").alias("grid_id"),
        (F.col("support_pct").cast("double") / F.lit(100.0)).alias("min_support"),
        (F.col("confidence_pct").cast("double") / F.lit(100.0)).alias("min_confidence"),
    )


def loosest_rules(
    baskets: DataFrame,
    grid: DataFrame,
    by: Sequence[str] = (),
    support_basis: str = "pair",
    freqs: DataFrame | None = None,
) -> DataFrame:
    """Scored pairs at the loosest thresholds of a grid, from which ``rules_at_points`` takes every point."""
    loosest = grid.agg(F.min("min_support").alias("s"), F.min("min_confidence").alias("c")).first()
    if loosest is None or loosest["s"] is None:
        raise ValueError("the threshold grid is empty")
    return candidate_rules(baskets, by, float(loosest["s"]), float(loosest["c"]), support_basis, freqs)


def rules_at_points(
    scored: DataFrame, grid: DataFrame, by: Sequence[str] = (), min_lift: float = 1.0, support_basis: str = "pair"
) -> DataFrame:
    """The rules of every grid point (grid_id, min_support, min_confidence), by a join with the grid's few rows."""
    point = F.broadcast(grid.select("grid_id", F.col("min_support").alias("_s"), F.col("min_confidence").alias("_c")))
    supported = F.col("pair_count" if support_basis == "pair" else "lhs_count")
    kept = scored.join(
        point,
        (supported >= metrics.min_count(F.col("_s"), "n_transactions"))
        & (F.col("confidence") > F.col("_c"))
        & (F.col("lift") > F.lit(float(min_lift))),
    )
    return kept.select(*by, "grid_id", *RULE_COLUMNS)


def sweep_rules(
    baskets: DataFrame,
    grid: DataFrame,
    by: Sequence[str] = (),
    min_lift: float = 1.0,
    freqs: DataFrame | None = None,
    support_basis: str = "pair",
) -> DataFrame:
    """Rules for every point of a threshold grid; each (run, grid_id) equals a separate pair_rules run.

    Pairs are counted once, at the loosest thresholds of the grid.
    """
    scored = loosest_rules(baskets, grid, by, support_basis, freqs)
    return rules_at_points(scored, grid, by, min_lift, support_basis)


def itemset_rules(itemsets: DataFrame, n_transactions: int | None = None, by: Sequence[str] = (),
                  totals: DataFrame | None = None) -> DataFrame:
    """Rules from one item to the rest of each frequent itemset of size >= 2.

    ``itemsets`` is (run keys, items sorted, freq).  The rest of an itemset is a
    subset of it and therefore frequent too, so its count comes from the same
    table by an equi-join on the sorted array.  N comes from ``totals`` (run
    keys, n_transactions) or the literal ``n_transactions``.
    """
    multi = itemsets.filter(F.size("items") >= 2)
    sides = multi.select(*by, F.explode("items").alias("lhs"), "items", F.col("freq").alias("pair_count"))
    sides = sides.withColumn("rhs", F.array_remove("items", F.col("lhs")))
    singles = itemsets.filter(F.size("items") == 1).select(
        *by, F.col("items")[0].alias("lhs"), F.col("freq").alias("lhs_count")
    )
    rests = itemsets.select(*by, F.col("items").alias("rhs"), F.col("freq").alias("rhs_count"))
    # Files of sorted sets are far smaller than the sets in memory: never broadcast them.
    joined = sides.join(singles.hint("merge"), on=[*by, "lhs"]).join(rests.hint("merge"), on=[*by, "rhs"])
    if totals is not None:
        joined = attach_per_run(joined, totals, by)
    else:
        joined = joined.withColumn("n_transactions", F.lit(int(n_transactions)).cast("long"))
    return joined.select(
        *by,
        "lhs",
        "rhs",
        F.size("rhs").alias("n_rhs"),
        "n_transactions",
        "lhs_count",
        "rhs_count",
        "pair_count",
        metrics.support("pair_count", "n_transactions").alias("support"),
        metrics.confidence("pair_count", "lhs_count").alias("confidence"),
        metrics.lift("pair_count", "lhs_count", "rhs_count", "n_transactions").alias("lift"),
    )


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.005) -> DataFrame:
    """(items, freq): itemsets of every size with f >= ceil(min_support * N), items sorted by code point."""
    return frequent_itemsets_by_run(baskets, (), min_support)


def frequent_itemsets_by_run(baskets: DataFrame, by: Sequence[str], min_support: float) -> DataFrame:
    """(run keys, items, freq): the frequent itemsets of each run, as if mined alone.

    The baskets of a run are dealt to parts.  A set in m baskets is in m / parts
    baskets of some part at least, so mining each part with that minimum misses
    none.  What the parts find is then counted in all of them.
    """
    by = list(by)
    # Parts are so large that their minimum is not a matter of chance.
    size = max(PART_SIZE, math.ceil(LEAST_IN_PART / min_support)) if min_support > 0 else PART_SIZE
    bitmaps = item_bitmaps(baskets, by, size)
    counts = bitmaps.groupBy(*by, "item").agg(F.sum(F.bitmap_count("bitmap")).alias("count"))
    least = F.greatest(metrics.min_count(min_support, "n_transactions"), F.lit(1)).alias("_least")
    singles = attach_per_run(counts, basket_totals(baskets, by), by).select(*by, "item", "count", least)
    singles = stored(singles.where("count >= _least"))
    n_parts = bitmaps.groupBy(*by).agg(F.count_distinct("part").alias("_parts"))

    def mined(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = pa.Table.from_batches(batches).sort_by("item")
        items, run = part["item"].to_pylist(), key[: len(by)]
        n_parts, least = part["_parts"][0].as_py(), part["_in_part"][0].as_py()
        sets = _sets_of_part(items, bitmap_matrix(part["bitmap"]), least)
        while found := list(islice(sets, 20_000)):
            same = [pa.repeat(value, len(found)) for value in (*run, pa.scalar(n_parts, pa.int64()))]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*found), (pa.list_(pa.string()), pa.int64()))]
            yield pa.record_batch([*same, *columns], [*by, "_parts", "items", "count"])

    in_part = F.ceil(F.col("_least") / F.col("_parts")).alias("_in_part")
    parts = attach_per_run(bitmaps.join(singles, [*by, "item"]), n_parts, by)
    parts = parts.select(*by, "part", "item", "bitmap", "_parts", in_part)
    schema = baskets.select(*by).schema.add("_parts", "long").add("items", ArrayType(StringType())).add("count", "long")
    sets = stored(parts.groupBy(*by, "part").applyInArrow(mined, schema))
    # The counts of a single part are those of its run.
    counted = itemset_support(sets.where("_parts > 1"), bitmaps, by, LAST_STEP_ROWS)
    counted = attach_per_run(counted, singles.select(*by, "_least").distinct(), by).where("count >= _least")
    found = singles.select(*by, F.array("item").alias("items"), "count")
    for larger in (sets.where("_parts = 1"), counted):
        found = found.unionByName(larger.select(*by, "items", "count"))
    return stored(found.select(*by, "items", F.col("count").cast("long").alias("freq")))


def _sets_of_part(items: list[str], bits: np.ndarray, least: int, head: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], int]]:
    """Every set that adds two or more of ``items`` to ``head`` and is in ``least`` baskets, with its count.

    ``bits`` has a row for each item: the baskets that hold it and ``head``.
    """
    for k, item in enumerate(items[:-1]):
        both = bits[k + 1 :] & bits[k]
        counts = np.bitwise_count(both).sum(axis=1)
        often = np.flatnonzero(counts >= least)
        later = [items[k + 1 + i] for i in often]
        yield from (((*head, item, other), n) for other, n in zip(later, counts[often].tolist()))
        if len(later) > 1:
            yield from _sets_of_part(later, both[often], least, (*head, item))


def itemsets_of_size(itemsets: DataFrame, k: int) -> DataFrame:
    """Itemsets with exactly k items."""
    return itemsets.filter(F.size("items") == F.lit(int(k)))


def frequent_pairs(baskets: DataFrame, min_support: float = 0.005, by: Sequence[str] = ()) -> DataFrame:
    """Size-two frequent itemsets counted directly: (run keys, items [a, b], freq)."""
    freqs = item_frequencies(baskets, by)
    threshold = metrics.min_count(min_support, "n_transactions")
    candidates = freqs.filter(F.col("count") >= threshold)
    pruned = restrict_items(baskets, candidates.select(*by, "item"), by)
    counted = attach_per_run(pair_counts(pruned, by), basket_totals(baskets, by), by)
    return counted.filter(F.col("pair_count") >= threshold).select(
        *by, F.array("item_a", "item_b").alias("items"), F.col("pair_count").alias("freq")
    )
