"""Intermediate tables as files in the shared checkpoint folder.

Unlike cached tables they hold no memory, survive lost executors and cut
lineage, and their files tell Spark how large they are.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

from basketnet.session import checkpoint_dir

_kept: list[tuple[str, DataFrame, set[str], DataFrame]] = []


def stored(df: DataFrame) -> DataFrame:
    """Write a table and read it back."""
    path = os.path.join(checkpoint_dir(df.sparkSession), "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_once(df: DataFrame) -> DataFrame:
    """Like ``stored``, but the same query over the same files is written only once in a session."""
    session, files = df.sparkSession.sparkContext.applicationId, set(df.inputFiles())
    for app, known, known_files, table in _kept:
        if app == session and known_files == files and known.sameSemantics(df):
            return table
    table = stored(df)
    _kept.append((session, df, files, table))
    return table
