"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept.  All but the last return the
documents' own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketnet.llm import exact_dedup, mixing, near_dedup, packing, quality
from basketnet.llm.queries import MIX_WEIGHTS, mix_levels
from basketnet.llm.tables import read_table, stored

# How much of the corpus the mix may use.  Without repeats, a mix at full size would be the corpus itself.
MIX_SHARE = 0.9


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_dedup.keep_one_of_each(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents, none twice, so that sources come close to their target weights."""
    unused = "_".join([*docs.columns, "epoch"])
    mixed = mixing.mix(docs, mix_levels(), MIX_WEIGHTS, share=MIX_SHARE, epochs=1, epoch_column=unused)
    return mixed.select(*docs.columns)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_documents),
    ("mixing", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
