"""Stored tables that later runs, in this session or another, read again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketnet.sinks.attempts import newest_attempt, read_attempt, write_attempt


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame], refresh: bool = False) -> DataFrame:
    """Serve the table stored at ``path``; build and store it first when there is none or on ``refresh``."""
    version = None if refresh else newest_attempt(spark, path)
    if version is None:
        write_attempt(build(), path, spark.range(1).toDF("version"))
        version = newest_attempt(spark, path)
    return read_attempt(spark, path, version)
