"""Loading the standard table layout: one Parquet dataset per table in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketnet.operators.baskets import usable_lines


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def prescription_items(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Usable prescription lines: ``item`` is drug_name without ASCII spaces, null and '' dropped.

    Only the columns the caller needs are selected, so the Parquet scan reads
    just rx_id, cohort, drug_name and ``extra``.
    """
    lines = read_table(spark, data_dir, "rx_lines").select("rx_id", "cohort", "drug_name", *extra)
    return usable_lines(lines).drop("drug_name")


def cohort_items(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Usable lines of diagnosed prescriptions (null cohort dropped)."""
    return prescription_items(spark, data_dir, extra).filter("cohort IS NOT NULL")
