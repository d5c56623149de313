"""Concatenating the results of separate runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SchemaMismatch(ValueError):
    """Raised when runs to be concatenated have different schemas."""


def union_runs(frames: Mapping[object, DataFrame], column: str = "iteration") -> DataFrame:
    """Concatenate per-run results, adding ``column`` with each run's key.

    All frames must share one schema (names and types, in order); an empty run
    simply contributes no rows.  The union is lazy: no run is evaluated here.
    """
    if not frames:
        raise ValueError("no runs to concatenate")
    items = list(frames.items())
    schema = items[0][1].schema
    for key, df in items[1:]:
        if df.schema != schema:
            raise SchemaMismatch(f"run {key!r} has schema {df.schema.simpleString()}, expected {schema.simpleString()}")
    tagged = [df.withColumn(column, F.lit(key)) for key, df in items]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out
