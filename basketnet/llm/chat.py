"""Chat formatting after collapsing cumulative snapshots.

Chat services often log a conversation again after each turn, so a log holds
many beginnings of the same talk.  Running hashes over the turns identify every
beginning; a conversation that is the beginning of a longer one is left out
before the rest is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PREFIX = ["length", "hash_a", "hash_b"]


def format_chats(turns: DataFrame, part_turns: int = 1000) -> DataFrame:
    """Render the conversations that no longer one continues.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Returns ``conv_id``, ``part``, ``n_turns`` (of the whole
    conversation), ``n_copies`` (equal conversations, of which the smallest id
    is returned) and ``text``.  A conversation has one row for every
    ``part_turns`` turn numbers, so that none has to fit into one task.

    Turns are ordered by number, then role and text; a null number comes
    first.  A turn that is logged twice counts once.  A null role is rendered
    as "unknown", a null text as empty.  "<|" inside a text is written as
    "< |", so that it cannot end a turn.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").distinct()
    turns = turns.withColumn("part", F.floor(F.coalesce("turn", F.lit(-1)) / F.lit(part_turns)))
    content = [F.col("turn").isNull(), "turn", F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    hashed = turns.withColumn("a", F.xxhash64(F.lit(1), *content)).withColumn("b", F.xxhash64(F.lit(2), *content))

    # Hashes of every beginning: what earlier parts hold, and the turns of the same part so far.
    parts = hashed.groupBy("conv_id", "part").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")
    )
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "conv_id",
        "part",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n0"),
        F.coalesce(F.bit_xor("a").over(earlier), F.lit(0)).alias("a0"),
        F.coalesce(F.bit_xor("b").over(earlier), F.lit(0)).alias("b0"),
    )
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = hashed.select(
        "conv_id",
        "part",
        F.count(F.lit(1)).over(so_far).alias("n"),
        F.bit_xor("a").over(so_far).alias("a"),
        F.bit_xor("b").over(so_far).alias("b"),
    )
    beginnings = (
        running.join(starts, ["conv_id", "part"])
        .select(
            (F.col("n0") + F.col("n")).alias("length"),
            F.col("a0").bitwiseXOR(F.col("a")).alias("hash_a"),
            F.col("b0").bitwiseXOR(F.col("b")).alias("hash_b"),
        )
        .groupBy(*PREFIX)
        .agg(F.count(F.lit(1)).alias("n_reached"))
    )
    talks = (
        parts.groupBy("conv_id")
        .agg(F.sum("n").alias("length"), F.bit_xor("a").alias("hash_a"), F.bit_xor("b").alias("hash_b"))
        .groupBy(*PREFIX)
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    )
    # A beginning that more conversations reach than end there is continued by some.
    continued = beginnings.join(talks, PREFIX).where("n_reached > n_copies").select(*PREFIX)
    longest = talks.join(continued, PREFIX, "left_anti").select("conv_id", F.col("length").alias("n_turns"), "n_copies")

    said = F.concat(
        F.lit("<|im_start|>"),
        F.coalesce("role", F.lit("unknown")),
        F.lit("\n"),
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")),
        F.lit("<|im_end|>\n"),
    )
    rendered = (
        turns.withColumn("said", said)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "said"))).alias("said"))
    )
    return rendered.join(longest, "conv_id").select(
        "conv_id", "part", "n_turns", "n_copies", F.array_join(F.col("said.said"), "").alias("text")
    )
