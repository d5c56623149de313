"""Transaction lines from delimited exports and headed tables.

An export line is stripped of spaces, tabs and CR at both ends and split on a
run of spaces, one comma or one tab.  There is no quoting, so ', ' yields an
empty field.  Field 0 is the transaction and one chosen field the item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketnet.functions.items import strip_spaces, usable
from basketnet.storage import stored

DELIMITER = r" +|,|\t"
HEADER_FIELD = "rx_no"
MIN_FIELDS = 5
LINE_CLASSES = ("header", "blank", "short", "empty_item", "usable")


def split_fields(line: str | Column) -> Column:
    """The fields of a raw line, empty fields kept."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(F.btrim(c, F.lit(" \t\r")), DELIMITER, -1)


def parse_export_lines(lines: DataFrame, item_index: int = 4, line: str = "line") -> DataFrame:
    """Add ``txn_id`` (field 0) and ``item`` (field ``item_index``, null when the line is short), as written."""
    fields = split_fields(line)
    return lines.withColumn("_fields", fields).withColumn("txn_id", F.get(F.col("_fields"), 0)).withColumn(
        "item", F.get(F.col("_fields"), item_index)
    )


def classify_export_lines(lines: DataFrame, item_index: int = 4, line: str = "line") -> DataFrame:
    """Add ``line_class``: header, blank, short, empty_item or usable (first match wins)."""
    parsed = parse_export_lines(lines, item_index, line)
    stripped = F.btrim(F.col(line), F.lit(" \t\r"))
    cls = (
        F.when(F.col("txn_id") == HEADER_FIELD, "header")
        .when(stripped == "", "blank")
        .when(F.size("_fields") < max(MIN_FIELDS, item_index + 1), "short")
        .when((F.col("txn_id") == "") | (F.col("item") == ""), "empty_item")
        .otherwise("usable")
    )
    return parsed.withColumn("line_class", cls)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw export files as (file_name, line_no, line), numbered within each file without a sort.

    A large file is read in several splits.  Lines keep their order inside a
    split, so a line's number is the count of lines in the file's earlier
    splits (a small per-split table, prefix-summed) plus its position in its
    own split; no task ever holds a whole file.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    blocks = raw.groupBy("_file", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    numbered = raw.join(stored(offsets), ["_file", "_block"])
    line_no = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long")
    return numbered.select("file_name", line_no.alias("line_no"), "line")


def read_transactions_text(lines: DataFrame, item_index: int = 4, header: bool = False) -> DataFrame:
    """(file_name, line_no, txn_id, item) for every line; with ``header`` the header line is dropped."""
    parsed = parse_export_lines(lines, item_index)
    if header:
        parsed = parsed.filter(F.col("txn_id") != HEADER_FIELD)
    return parsed.select("file_name", "line_no", "txn_id", "item")


def usable_transactions(lines: DataFrame, item_index: int = 4) -> DataFrame:
    """Only usable lines: (file_name, line_no, txn_id, item)."""
    classified = classify_export_lines(lines, item_index)
    return classified.filter(F.col("line_class") == "usable").select("file_name", "line_no", "txn_id", "item")


def export_quality(lines: DataFrame, item_index: int = 4) -> DataFrame:
    """Per file: line count, one count per class, transactions and repeated usable lines.

    Equal lines of a file are counted together first, so each line is parsed
    and shuffled once.
    """
    distinct = lines.groupBy("file_name", "line").agg(F.count(F.lit(1)).alias("_n"))
    classified = classify_export_lines(distinct, item_index)
    is_usable = F.col("line_class") == "usable"
    counts = [F.sum(F.when(F.col("line_class") == c, F.col("_n")).otherwise(0)).alias(f"n_{c}") for c in LINE_CLASSES]
    return classified.groupBy("file_name").agg(
        F.sum("_n").alias("n_lines"),
        *counts,
        F.count_distinct(F.when(is_usable, F.col("txn_id"))).alias("n_transactions"),
        F.sum(F.when(is_usable, F.col("_n") - 1).otherwise(0)).alias("n_repeated"),
    )


def quarantined_lines(lines: DataFrame, item_index: int = 4) -> DataFrame:
    """Lines that are not usable, with their class."""
    classified = classify_export_lines(lines, item_index)
    return classified.filter(F.col("line_class") != "usable").select("file_name", "line_no", "line", "line_class")


class BadTransactionLine(ValueError):
    """Raised by a strict read on a line without a usable item."""


def read_transactions_csv(
    table: DataFrame, txn_col: str = "rx_id", item_col: str = "drug_name", strict: bool = False
) -> DataFrame:
    """(txn_id, item) from a headed table; the item loses its ASCII spaces.

    Rows whose item is null or empty are dropped, or with ``strict`` the read
    fails on the first such row (checked by one filtered ``limit(1)`` job).
    """
    rows = table.select(F.col(txn_col).alias("txn_id"), strip_spaces(item_col).alias("item"))
    bad = ~usable("item")
    if strict:
        first_bad = rows.filter(bad).limit(1).collect()
        if first_bad:
            raise BadTransactionLine(f"unusable transaction line: {first_bad[0].asDict()}")
        return rows
    return rows.filter(~bad)


def read_transactions_csv_file(
    spark: SparkSession, path: str, txn_col: str, item_col: str, strict: bool = False
) -> DataFrame:
    """(txn_id, item) from UTF-8 CSV files with a header, '"' quotes and '#' comment lines.

    Short lines fail the read in strict mode (``FAILFAST``); otherwise they
    read as nulls and are dropped with the other unusable rows.
    """
    reader = spark.read.options(header="true", quote='"', comment="#", encoding="UTF-8")
    reader = reader.option("mode", "FAILFAST" if strict else "PERMISSIVE")
    return read_transactions_csv(reader.csv(path), txn_col, item_col, strict)
