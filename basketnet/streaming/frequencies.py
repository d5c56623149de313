"""Per-cohort item counts kept current while prescription lines stream in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketnet.operators.baskets import usable_lines
from basketnet.session import checkpoint_dir, stable_output
from basketnet.streaming._common import landing_stream, read_epochs, run_available, write_epoch


def item_count_stream(lines: DataFrame) -> DataFrame:
    """Streaming (cohort, item, count) with item null carrying N, the cohort's basket count.

    Every usable line yields its (cohort, rx_id, item) and a basket marker
    (cohort, rx_id, null).  Streaming deduplication keeps each once across
    the whole stream, so a late line adds nothing when its herb is already
    in the prescription, and a new prescription adds one to N.
    """
    usable = usable_lines(lines).filter(F.col("cohort").isNotNull())
    keyed = usable.select("cohort", "rx_id", F.explode(F.array(F.col("item"), F.lit(None).cast("string"))).alias("item"))
    return keyed.dropDuplicates(["cohort", "rx_id", "item"]).groupBy("cohort", "item").agg(F.count(F.lit(1)).alias("count"))


def frequencies_from_counts(counts: DataFrame) -> DataFrame:
    """(cohort, item, count, percent) from the streamed counts and basket markers."""
    totals = counts.filter(F.col("item").isNull()).select("cohort", F.col("count").alias("n"))
    items = counts.filter(F.col("item").isNotNull())
    return items.join(F.broadcast(totals), "cohort").select(
        "cohort", "item", F.col("count").cast("long"),
        (F.col("count").cast("double") * F.lit(100.0) / F.col("n").cast("double")).alias("percent"),
    )


def stream_item_frequencies(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream rx_lines from ``data_dir`` and return the current per-cohort item frequencies."""
    checkpoint_dir(spark)
    out = out or stable_output(spark, "stream_item_frequencies", data_dir)
    table = os.path.join(out, "counts")

    def publish(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, table, epoch)

    run_available(item_count_stream(landing_stream(spark, data_dir, "rx_lines")), publish, os.path.join(out, "checkpoint"), "complete")
    counts = read_epochs(spark, table, only_latest=True)
    if counts is None:
        return spark.createDataFrame([], "cohort string, item string, count bigint, percent double")
    return frequencies_from_counts(counts)
