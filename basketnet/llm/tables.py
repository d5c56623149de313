"""Helpers shared by the corpus operators: stored intermediate tables and row numbers."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketnet.session import checkpoint_dir


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write a table into the shared checkpoint folder and read it back.

    This cuts lineage like a checkpoint and survives lost executors.  The files
    also tell Spark how large the table is, so that it can choose to broadcast.
    """
    path = os.path.join(checkpoint_dir(df.sparkSession), "corpus", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_hot(rows: DataFrame, values: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with a table that has one row per ``key``, where a few keys may hold most of the rows.

    Keys with more than a thousandth of the rows are fewer than 1,000.  Their
    values are broadcast, so that their rows need not meet in one task.
    ``how`` is inner or left.  Both tables are read twice.
    """
    total = rows.count()
    hot = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") * 1000 > total).select(key)
    hot = F.broadcast(stored(values.join(F.broadcast(hot), key, "left_semi")))
    others = rows.join(hot.select(key), key, "left_anti").join(values, key, how)
    return rows.join(hot, key).unionByName(others)


def number_rows(df: DataFrame, by: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Add gapless numbers from 0 within each group ``by``, without gathering a group in one task.

    The rows of a group are dealt into hash buckets of ``order``.  Rows are
    numbered within a bucket, and each bucket starts where the one before it
    ends.  The columns in ``by`` must not be null.  Equal rows get different
    numbers.
    """
    buckets = max(8, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = dealt.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(*by, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy(*by, "_bucket").orderBy(*order)
    return (
        dealt.withColumn("_within", F.row_number().over(within) - 1)
        .join(firsts, [*by, "_bucket"])
        .withColumn(name, F.col("_first") + F.col("_within"))
        .drop("_bucket", "_first", "_within")
    )
