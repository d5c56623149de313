"""A basket table kept current as daily load batches arrive.

Each batch is appended as an increment: the herbs and line numbers it adds to
every basket.  A basket is the union of its increments, so late lines join the
prescriptions of earlier batches, and applying a batch costs what the batch
holds.  A batch counts once its marker is written and is applied once only,
however often it is sent.

Baskets are dealt into buckets by a hash of their key.  ``compact`` folds the
increments of a bucket into its table once they hold half as many rows as that,
so every row is written again only a few times, and reading stays cheap.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketnet.sinks.attempts import markers, read_finished, write_attempt

KEY = ["cohort", "clinic_code", "rx_id"]
STORED = "cohort string, clinic_code string, rx_id string, items array<string>, line_nos array<int>, last_batch int, bucket int"
BUCKETS = 64


def apply_batches(spark: SparkSession, root: str, lines: DataFrame) -> None:
    """Append the batches in ``lines`` that were not applied yet.

    ``lines`` are usable lines with the basket key, ``line_no``, ``item`` and
    ``batch_id``, and hold each of their batches in whole.
    """
    path = os.path.join(root, "increments")
    done = markers(spark, path)
    if done is not None:
        lines = lines.join(done.select("batch_id").distinct(), "batch_id", "left_anti")
    batches = lines.select("batch_id").distinct()
    if batches.isEmpty():
        return
    increments = lines.groupBy(*KEY, "batch_id").agg(
        F.collect_set("item").alias("items"), F.collect_set("line_no").alias("line_nos")
    )
    bucket = F.pmod(F.xxhash64(*KEY), F.lit(BUCKETS)).cast("int")
    write_attempt(increments.withColumn("bucket", bucket), path, batches)


def _merged(parts: DataFrame) -> DataFrame:
    def union(column: str):
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(column)))).alias(column)

    return parts.groupBy(*KEY, "bucket").agg(union("items"), union("line_nos"), F.max("last_batch").alias("last_batch"))


def _parts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The newest table of each bucket, and the increments that these do not hold yet."""
    compacted = os.path.join(root, "compacted")
    increments = read_finished(spark, os.path.join(root, "increments"), ["batch_id"])
    nothing = spark.createDataFrame([], STORED)
    if increments is None:
        return nothing, nothing
    marks = markers(spark, compacted)
    if marks is None:
        return nothing, increments.withColumnRenamed("batch_id", "last_batch")
    newest = marks.groupBy("bucket").agg(F.max_by("attempt", "marked_at").alias("attempt"))
    held = marks.join(newest, ["bucket", "attempt"]).select("bucket", "batch_id")
    tables = spark.read.parquet(os.path.join(compacted, "data")).join(newest, ["bucket", "attempt"], "left_semi")
    waiting = increments.join(held, ["bucket", "batch_id"], "left_anti").withColumnRenamed("batch_id", "last_batch")
    return tables.drop("attempt"), waiting


def compact(spark: SparkSession, root: str) -> None:
    """Fold the waiting increments into the buckets where they have become many."""
    tables, waiting = _parts(spark, root)
    sizes = tables.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    due = waiting.groupBy("bucket").agg(F.count(F.lit(1)).alias("waiting")).join(sizes, "bucket", "left")
    due = due.where("2 * waiting >= coalesce(n, 0)").select("bucket")
    # At most one row per bucket.
    buckets = [row["bucket"] for row in due.collect()]
    if buckets:
        chosen = F.col("bucket").isin(buckets)
        done = markers(spark, os.path.join(root, "increments")).select("batch_id").distinct()
        units = spark.createDataFrame([(b,) for b in buckets], "bucket int").crossJoin(done)
        merged = _merged(tables.where(chosen).unionByName(waiting.where(chosen)))
        write_attempt(merged, os.path.join(root, "compacted"), units, ["bucket"])


def basket_table(spark: SparkSession, root: str) -> DataFrame:
    """(cohort, clinic_code, rx_id, items, n_lines, last_batch) from everything applied so far."""
    n_lines = F.size("line_nos").cast("long").alias("n_lines")
    tables, waiting = _parts(spark, root)
    return _merged(tables.unionByName(waiting)).select(*KEY, "items", n_lines, F.col("last_batch").cast("int"))
