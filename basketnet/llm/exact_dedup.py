"""Exact deduplication in three combining steps that no hot text can overload.

Equal texts are first merged inside each map task, then within salted digest
groups, and the winners of the salts are merged last.  Each step groups by the
text itself beside its digest, so different texts never merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space that a single blank does not already stand for.
LOOSE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalized(text: Column) -> Column:
    """The text with every run of ASCII white space as one blank; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), LOOSE_SPACE, " ")


def mark_duplicates(docs: DataFrame, salts: int = 16) -> DataFrame:
    """One row per document with the document that stands for its text.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``keep_id`` (smallest id among equal texts), ``group_size``,
    ``kept`` and ``text_sha256``.  Null and empty texts form one group.  Rows
    that repeat an id count as copies, and both are marked kept if the id is
    the smallest.  An empty table gives an empty result.
    """
    texts = docs.select("doc_id", normalized(F.col("text")).alias("text"))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt")
    texts = texts.select("doc_id", "text", F.sha2("text", 256).alias("text_sha256"), salt)
    salted = texts.groupBy("text_sha256", "salt", "text").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("size")
    )
    merged = salted.groupBy("text_sha256", "text").agg(
        F.min("keep_id").alias("keep_id"), F.sum("size").alias("size"), F.collect_set("salt").alias("salts")
    )
    winners = merged.groupBy("text_sha256").agg(
        F.min("keep_id").alias("keep_id"),
        F.sum("size").alias("group_size"),
        F.count(F.lit(1)).alias("texts"),
        F.first("salts").alias("salts"),
    )
    winners = winners.withColumn("salt", F.explode("salts"))
    # The answer travels back by digest, which is only right while each digest stands for one text.
    one_text = F.when(F.col("texts") == 1, F.col("keep_id")).otherwise(
        F.raise_error(F.lit("two different texts share a SHA-256 digest")).cast("long")
    )
    # It goes to each salt of a digest, so that the copies of a widespread text need not meet in one task.
    return (
        texts.select("doc_id", "text_sha256", "salt")
        .join(winners.select("text_sha256", "salt", one_text.alias("keep_id"), "group_size"), ["text_sha256", "salt"])
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without later copies of a text, with all their columns."""
    return docs.join(mark_duplicates(docs).where("kept").select("doc_id").distinct(), "doc_id", "left_semi")
