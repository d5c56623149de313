"""Item metadata: attribute flags, names and aliases, mechanism keywords.

Metadata files are hand-kept tables: header rows repeat inside the data, keys
carry stray spaces or tabs, and a key may be listed again further down with
corrected values.  The readers drop the repeated headers, trim keys and keep
the last row of each key, using the row number recorded at the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketnet.functions.items import ATTRIBUTE_COLUMNS, NAME_COLUMNS, alias_form, is_header_key, trim_blank


def latest_per_key(df: DataFrame, key: str, order_col: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the whole row with the largest ``order_col`` (the last line wins).

    ``max_by`` over a struct aggregates partially before the shuffle, so a
    key repeated many times ships one candidate row per map task.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c != key]
    winner = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order_col)).alias("_row")
    return df.groupBy(key).agg(winner).select(key, *[F.col(f"_row.{c}").alias(c) for c in columns])


def clean_item_attributes(raw: DataFrame, with_row_no: bool = False) -> DataFrame:
    """Attribute rows (drug_name, 22 flags, row_no) -> one row per trimmed item, last row winning."""
    rows = raw.filter(~is_header_key("drug_name", "DRUGNAME")).withColumn("item", trim_blank("drug_name"))
    rows = rows.select("item", *[F.col(c).cast("double").alias(c) for c in ATTRIBUTE_COLUMNS], "row_no")
    out = latest_per_key(rows, "item", "row_no", [*ATTRIBUTE_COLUMNS, "row_no"])
    return out if with_row_no else out.drop("row_no")


def clean_item_names(raw: DataFrame) -> DataFrame:
    """Name rows (type, drug_name, latin, pinyin, kampo, row_no) -> one row per trimmed item.

    Aliases are trimmed of spaces and tabs and each inner space becomes '-';
    a missing alias reads as ''.
    """
    rows = raw.filter(~is_header_key("type", "TYPE")).withColumn("item", trim_blank("drug_name"))
    rows = rows.select("item", "type", *[alias_form(c).alias(c) for c in NAME_COLUMNS], "row_no")
    return latest_per_key(rows, "item", "row_no", ["type", *NAME_COLUMNS])


def clean_keywords(raw: DataFrame, col: str = "keyword") -> DataFrame:
    """Distinct, trimmed, lower-cased keywords; empty ones dropped."""
    kw = F.lower(trim_blank(col))
    return raw.select(kw.alias("keyword")).filter(F.col("keyword").isNotNull() & (F.col("keyword") != "")).distinct()


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with their 1-based position in the file (``row_no``), split-aware."""
    from basketnet.sources.transactions import read_export_lines

    return read_export_lines(spark, path).select(F.col("line").alias("value"), F.col("line_no").alias("row_no"))


def read_item_attributes(spark: SparkSession, path: str) -> DataFrame:
    """Read a comma-delimited attribute file (name, then the 22 flags) and clean it."""
    schema = T.StructType(
        [T.StructField("drug_name", T.StringType())] + [T.StructField(c, T.StringType()) for c in ATTRIBUTE_COLUMNS]
    )
    lines = _numbered_lines(spark, path)
    parsed = lines.select(F.from_csv("value", schema.simpleString()).alias("r"), "row_no").select("r.*", "row_no")
    numeric = parsed.select(
        "drug_name", *[F.expr(f"try_cast(trim({c}) AS DOUBLE)").alias(c) for c in ATTRIBUTE_COLUMNS], "row_no"
    )
    return clean_item_attributes(numeric)


def read_item_names(spark: SparkSession, path: str) -> DataFrame:
    """Read a tab-delimited name file (type, name, latin, pinyin, kampo) and clean it."""
    lines = _numbered_lines(spark, path)
    fields = F.split("value", "\t")
    parsed = lines.select(
        F.get(fields, 0).alias("type"),
        F.get(fields, 1).alias("drug_name"),
        *[F.get(fields, i + 2).alias(c) for i, c in enumerate(NAME_COLUMNS)],
        "row_no",
    )
    return clean_item_names(parsed)


def read_keywords(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyword list, one keyword per line after a header line."""
    lines = _numbered_lines(spark, path).filter(F.col("row_no") > 1)
    return clean_keywords(lines.select(F.get(F.split("value", "\t"), 0).alias("keyword")))
