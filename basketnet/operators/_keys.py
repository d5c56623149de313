"""Helpers for joining small tables, such as per-run values, onto large ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketnet.storage import stored


def number_in_order(rows: DataFrame, order: Sequence[str], name: str, by: Sequence[str] = ()) -> DataFrame:
    """Add gapless numbers from 0 in the order of ``order``, for each run, without gathering a run in one task.

    Rows are dealt into ranges and numbered there; each range starts where the
    one before it ends.  Rows with equal ``order`` get different numbers.
    """
    dealt = rows.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    dealt = stored(dealt)
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(*by, "_range").agg(F.count(F.lit(1)).alias("_n"))
    firsts = stored(sizes.select(*by, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")))
    within = F.row_number().over(Window.partitionBy(*by, "_range").orderBy(*order)) - 1
    numbered = dealt.withColumn("_within", within).join(firsts, [*by, "_range"])
    return numbered.withColumn(name, F.col("_first") + F.col("_within")).drop("_range", "_first", "_within")


def attach_per_run(rows: DataFrame, per_run: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join a table with one row per run onto rows carrying the run keys.

    ``per_run`` has one row per value of ``by`` (for example the basket total N
    of each cohort), so a few cohorts are broadcast, while a million export
    files meet their rows in a shuffled join.  Without run keys it holds exactly
    one row, whose values are attached as scalar subqueries (computed once, no join).
    """
    if by:
        return rows.join(stored(per_run), on=list(by), how="inner")
    out = rows
    for c in per_run.columns:
        out = out.withColumn(c, per_run.select(c).scalar())
    return out
