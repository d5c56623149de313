"""The whole corpus pipeline, and operators next to plain Python versions of them."""

import collections
import os
import random
import re
import zlib

from corpus_rows import documents
from pyspark.sql import functions as F

import corpus_pipeline
from basketnet.llm import chat, exact_dedup, near_dedup, sharding


def test_conversations_equal_brute_force(spark):
    # Made-up turns of two words, so that many conversations begin alike or are equal.
    rng = random.Random(4)
    talks = {i: [rng.choice("ab") for _ in range(rng.randrange(1, 7))] for i in range(120)}
    rows = [(i, t, "user", text) for i, talk in talks.items() for t, text in enumerate(talk)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    expected = {}
    for i, talk in talks.items():
        copies = [j for j, other in talks.items() if other == talk]
        continued = any(len(other) > len(talk) and other[: len(talk)] == talk for other in talks.values())
        if i == min(copies) and not continued:
            expected[i] = (len(talk), len(copies), "".join(f"<|im_start|>user\n{text}<|im_end|>\n" for text in talk))
    for part_turns in (2, 1000):
        text = collections.defaultdict(str)
        got = chat.format_chats(table, part_turns).orderBy("conv_id", "part").collect()
        for row in got:
            text[row["conv_id"]] += row["text"]
        assert {r["conv_id"]: (r["n_turns"], r["n_copies"], text[r["conv_id"]]) for r in got} == expected


def test_shards_hold_every_document_as_it_is(spark, scratch_dir):
    docs = documents(spark)
    path = os.path.join(scratch_dir, "shards")
    sharding.write_shards(docs, path)
    written = spark.read.parquet(path)
    assert sorted(written.select(*docs.columns).collect(), key=lambda r: r["doc_id"]) == sorted(docs.collect(), key=lambda r: r["doc_id"])
    placed = {r["doc_id"]: r for r in sharding.shard_documents(docs).collect()}
    for row in written.collect():
        text = (row["text"] or "").encode()
        own = placed[row["doc_id"]]
        assert (own["shard"], own["size"], own["text_crc32"]) == (row["shard"], len(text) + 1, zlib.crc32(text))


def test_mixing_stage_keeps_a_column_named_epoch(spark):
    docs = documents(spark)
    mixed = corpus_pipeline.mixed_documents(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {r["epoch"] for r in mixed.collect()} == {"y"}


def test_near_dedup_keeps_whole_rows(spark):
    docs = documents(spark)
    kept = near_dedup.keep_one_of_each(exact_dedup.drop_duplicates(docs))
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert {0, 3, 5, 6, 13} <= ids and not {1, 2, 4, 7, 8} & ids


def test_pipeline_packs_distinct_good_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).where("quality is not null")
    labels = {r["doc_id"]: r["quality"] for r in labels.select("doc_id", F.col("quality").cast("int")).collect()}
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for piece in pieces:
        kept[piece["doc_id"]].append((piece["start"], piece["length"], piece["doc_tokens"]))
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    assert kept and set(kept) <= set(texts)
    for spans in [*kept.values(), *sequences.values()]:
        end = 0
        for start, length, *_ in sorted(spans):
            assert start == end
            end += length
    assert all(sum(length for _, length, _ in spans) == spans[0][2] for spans in kept.values())
    assert all(sum(length for _, length in spans) <= 2048 for spans in sequences.values())
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", texts[i]) for i in kept]
    assert len(set(plain)) == len(plain)
    marked = [labels[i] for i in kept if i in labels]
    assert sum(marked) >= 0.95 * len(marked) > 0
