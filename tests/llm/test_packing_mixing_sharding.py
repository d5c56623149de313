import collections
import os
import zlib

import numpy as np
from corpus_rows import documents, no_documents, sample_texts
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketnet.llm import mixing, packing, sharding


def test_token_pieces_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = collections.defaultdict(list)
    for row in packing.pack_documents(documents(spark), keep_ids=True).collect():
        pieces[row["doc_id"]].append(row)
    sequences = collections.defaultdict(list)
    for doc_id, text in sample_texts().items():
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted(pieces[doc_id], key=lambda r: r["start"])
        assert [i for r in own for i in r["ids"]] == want
        assert [r["start"] for r in own] == list(range(0, len(want), 2048))
        for r in own:
            assert r["doc_tokens"] == len(want) and r["length"] == len(r["ids"])
            assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
            sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    total = 0
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 2048
        total += end
    assert len(sequences) == -(-total // 2048)
    assert packing.pack_documents(no_documents(spark)).count() == 0


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(0, 4), max_size=8), st.integers(0, 40))
def test_a_window_is_filled_as_far_as_possible(counts, room):
    sums = {0}
    for length, n in counts.items():
        sums = {s + k * length for s in sums for k in range(n + 1)}
    chosen = packing.fill_window(counts, room)
    assert all(counts[length] >= used for length, used in chosen.items())
    assert sum(length * used for length, used in chosen.items()) == max(s for s in sums if s <= room)


@settings(max_examples=50, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 500), max_size=30))
def test_the_plan_uses_every_piece_once(counts):
    used = collections.Counter()
    for times, pattern in packing.plan_windows(counts, 64):
        assert sum(length * n for length, n in pattern.items()) <= 64
        used.update({length: times * n for length, n in pattern.items()})
    assert used == collections.Counter(counts)


def levels():
    return {"lang": F.col("lang"), "source": F.col("source")}


def mixed_words(rows):
    out = collections.Counter()
    for r in rows:
        out[r["lang"], r["source"]] += len((r["text"] or "").split())
    return out


def test_leaf_budgets_pass_shortages_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("b", "y", 1000)], "lang string, source string, tokens long"
    )
    budgets = mixing.leaf_budgets(leaves, ["lang", "source"], {}, 800, 1).collect()
    # Language a gets 400: its small source gives 10, its sibling the other 390.
    assert {(r["lang"], r["source"]): r["budget"] for r in budgets} == {
        ("a", "x"): 10, ("a", "y"): 390, ("b", "x"): 200, ("b", "y"): 200,
    }
    budgets = mixing.leaf_budgets(leaves, ["lang", "source"], {"lang": {"a": 3.0}}, 2000, 1).collect()
    # Language a runs dry at 1010, and only then does b take over.
    assert {(r["lang"], r["source"]): r["budget"] for r in budgets} == {
        ("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 495, ("b", "y"): 495,
    }


def test_mix_draws_whole_epochs_and_a_prefix(spark):
    docs = documents(spark).where("doc_id >= 100")
    everything = mixing.mix(docs, levels(), {}, share=1.0, epochs=1).collect()
    assert len(everything) == docs.count() and {r["epoch"] for r in everything} == {0}
    assert set(everything[0].asDict()) == set(docs.columns)
    half = mixing.mix(docs, levels(), {}, share=0.5, epochs=1, seed=3)
    assert 0.5 <= sum(mixed_words(half.collect()).values()) / sum(mixed_words(everything).values()) <= 0.85
    assert sorted(half.collect()) == sorted(mixing.mix(docs.repartition(5), levels(), {}, 0.5, 1, seed=3).collect())
    twice = collections.Counter(r["doc_id"] for r in mixing.mix(docs, levels(), {}, share=2.0, epochs=2).collect())
    assert set(twice.values()) == {2} and len(twice) == docs.count()
    assert mixing.mix(no_documents(spark), levels(), {}).count() == 0


def test_mix_takes_odd_documents(spark):
    got = mixing.mix(documents(spark), levels(), {"source": {"s1": 5.0}}, share=0.7, epochs=3)
    assert {r["doc_id"] for r in got.collect()} <= set(sample_texts())


def test_shards_have_gapless_slots_and_grow_into_the_new_one_only(spark):
    texts = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"), F.lit(1).alias("shard"))
    rows = sharding.shard_documents(texts).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 8)
        assert (r["size"], r["text_crc32"], r["law"]) == (3, zlib.crc32("é".encode()), "key")
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) and 400 < len(s) < 600 for s in slots.values())
    assert 300 < sum(r["grown_shard"] == 8 for r in rows) < 600


def test_weights_move_documents_only_into_the_heavier_subtree(spark):
    before = (((1.0, 1.0), (1.0,)), ((2.0,),))
    after = (((1.0, 1.0), (3.0,)), ((2.0,),))
    moves = spark.range(3000).select(
        sharding.shard_of(F.col("id"), before).alias("a"), sharding.shard_of(F.col("id"), after).alias("b")
    )
    moved = {(r["a"], r["b"]) for r in moves.collect() if r["a"] != r["b"]}
    assert moved and all(b != 3 for _, b in moved)
    assert not {(0, 1), (1, 0)} & moved


def test_odd_documents_are_sharded(spark):
    rows = {r["doc_id"]: r for r in sharding.shard_documents(documents(spark).union(documents(spark))).collect()}
    assert rows[0]["size"] == 1 and rows[0]["text_crc32"] == 0 and len(rows) == len(sample_texts())
    assert sharding.shard_documents(no_documents(spark)).count() == 0
