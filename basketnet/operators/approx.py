"""Approximate counts in bounded memory, with stated error bounds.

Frequent items and pairs come from a heavy-hitter sketch that tracks a fixed
number of values.  A count is at most ``3.5 / tracked`` of all counted values
too high or low, and exact while no more than ``0.75 * tracked`` different
values occur.  Distinct values come from a theta sketch, which is exact up to
its size and beyond that has a relative standard error of one over the root of
its size.  Each sketch takes one pass and merges partial results of all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketnet.functions import metrics
from basketnet.operators._keys import attach_per_run
from basketnet.operators.baskets import basket_totals
from basketnet.operators.rules import attach_item_counts, filter_rules, rule_metrics


def heavy_hitters(values: DataFrame, column: str, by: Sequence[str], report: int, tracked: int) -> DataFrame:
    """(run keys, column, count): the ``report`` most frequent values per run, by a sketch of ``tracked`` values."""
    top = values.groupBy(*by).agg(F.expr(f"approx_top_k({column}, {report}, {tracked})").alias("_top"))
    return top.select(*by, F.inline("_top").alias(column, "count"))


def approx_item_frequencies(
    baskets: DataFrame, by: Sequence[str] = (), min_share: float = 0.01, report: int = 10_000, tracked: int = 1 << 16
) -> DataFrame:
    """(run keys, item, count, n_transactions): items in about ``min_share`` or more of a run's baskets; N is exact.

    With baskets of up to 18 items on average, counts are within 0.1 % of N.
    """
    found = heavy_hitters(baskets.select(*by, F.explode("items").alias("item")), "item", by, report, tracked)
    found = attach_per_run(found, basket_totals(baskets, by), by)
    return found.filter(F.col("count") >= F.lit(min_share) * F.col("n_transactions")).select(
        *by, "item", "count", "n_transactions"
    )


def approx_distinct(df: DataFrame, key: str, value: str, log_size: int = 14) -> DataFrame:
    """(key, n): distinct ``value`` per ``key`` from a theta sketch of 2^``log_size`` hashes."""
    sketch = F.expr(f"theta_sketch_estimate(theta_sketch_agg({value}, {log_size}))")
    return df.groupBy(key).agg(sketch.cast("long").alias("n"))


def approx_pair_rules(
    baskets: DataFrame, by: Sequence[str] = (), min_support: float = 0.005, min_confidence: float = 0.2,
    min_lift: float = 1.0, report: int = 100_000, tracked: int = 1 << 19,
) -> DataFrame:
    """Joint-support pair rules from the sketched counts of items and pairs; N is exact.

    With up to 30 pairs per basket on average, a pair's count is within 0.02 %
    of N, which is 4 % of the smallest supported count at 0.5 % support.
    """
    items = baskets.select(*by, F.explode("items").alias("item"))
    positions = F.sequence(F.lit(1), F.size("items"))
    pair = F.flatten(
        F.transform(
            positions,
            lambda i: F.transform(
                F.slice("items", i + 1, F.size("items")),
                lambda other: F.to_json(F.array(F.element_at("items", i), other)),
            ),
        )
    )
    pairs = heavy_hitters(baskets.select(*by, F.explode(pair).alias("pair")), "pair", by, report, tracked)
    both = F.from_json("pair", "array<string>")
    pairs = pairs.select(*by, both[0].alias("item_a"), both[1].alias("item_b"), F.col("count").alias("pair_count"))
    freqs = attach_per_run(heavy_hitters(items, "item", by, report, tracked), basket_totals(baskets, by), by)
    counted = attach_item_counts(pairs, freqs, by)
    counted = counted.filter(F.col("pair_count") >= metrics.min_count(min_support, "n_transactions"))
    rules = filter_rules(rule_metrics(counted, by), min_confidence, min_lift)
    return rules.select(*by, "lhs", "rhs", "support", "confidence", "lift")
