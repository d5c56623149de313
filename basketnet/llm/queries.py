"""Ready-made corpus jobs over a folder of tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketnet.llm import (
    chat,
    collocations,
    exact_dedup,
    mixing,
    near_dedup,
    packing,
    pages,
    passages,
    quality,
    sharding,
    vectors,
)
from basketnet.llm.tables import read_table

# English has four parts in the mix and every other language one; long and short
# documents and the sources of a language count the same.
MIX_WEIGHTS = {"lang": {"en": 4.0}}
LONG_WORDS = 500


def mix_levels() -> dict[str, Column]:
    """The tree of sources: form (long or short documents), language, source."""
    form = F.when(mixing.word_count(F.col("text")) >= LONG_WORDS, "long").otherwise("short")
    return {"form": form, "lang": F.col("lang"), "source": F.col("source")}


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many close neighbours each embedding has, and the group that they form."""
    return vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat transcripts for training, without snapshots of conversations that went on."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the one that stands for its text."""
    return exact_dedup.mark_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of what stays."""
    return passages.remove_repeated_passages(read_table(spark, data_dir, "documents"), keep_text=False)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in eight shards, and its shard once there are nine."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents and epochs that give the corpus its target mix at unchanged size, each used up to four times."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mixing.mix(docs, mix_levels(), MIX_WEIGHTS, share=1.0, epochs=4)
    return mixed.select("doc_id", "lang", "source", "n_chars", "epoch")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_pages(read_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document."""
    return quality.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.top_collocations(read_table(spark, data_dir, "documents"))
