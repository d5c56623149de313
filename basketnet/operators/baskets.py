"""Baskets and item counts: the first stage of every analysis.

A basket is the set of distinct items of one transaction.  Every later count
(item frequency f, pair frequency, the basket total N) is taken over baskets,
so repeated lines and an item listed twice in one transaction change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from basketnet.functions.items import strip_spaces, usable
from basketnet.functions.metrics import min_count
from basketnet.operators._keys import attach_per_run, number_in_order
from basketnet.session import ship_with_tasks
from basketnet.storage import stored

ship_with_tasks(__name__)

# Bitmaps cover about this many baskets each, and this many items are turned into bitmaps at once.
PART_SIZE, ITEMS_AT_ONCE = 131_072, 1024
# Lines whose transactions one task measures.
LINES_PER_TASK = 250_000
# Cells of a presence matrix that one task fills.
CELLS_PER_TASK = 20_000_000


def normalize_items(lines: DataFrame, col: str = "drug_name", out: str = "item") -> DataFrame:
    """Add ``out``: the item name with every ASCII space removed; null and '' stay as they are."""
    return lines.withColumn(out, strip_spaces(col))


def usable_lines(lines: DataFrame, col: str = "drug_name", out: str = "item") -> DataFrame:
    """Normalize the item and drop lines whose item is null or empty."""
    return normalize_items(lines, col, out).filter(usable(out))


def build_baskets(
    lines: DataFrame, by: Sequence[str] = (), txn: str = "rx_id", item: str = "item"
) -> DataFrame:
    """One row per (run keys, transaction): ``items``, the distinct items sorted by code point.

    ``collect_set`` aggregates partially before the shuffle, so a transaction
    with many repeated lines ships each distinct item once per map task.
    Spark orders strings by their UTF-8 bytes, which is code-point order.
    """
    keys = [*by, txn]
    return lines.groupBy(*keys).agg(F.array_sort(F.collect_set(item)).alias("items"))


def basket_totals(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """N per run: the number of baskets, single-item baskets included."""
    return baskets.groupBy(*by).agg(F.count(F.lit(1)).alias("n_transactions"))


def transaction_stats(
    lines: DataFrame, by: Sequence[str] = (), txn: str = "rx_id"
) -> DataFrame:
    """Per run: usable lines (repeats included) and distinct transactions among them."""
    return lines.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(txn).alias("n_transactions"),
    )


def item_frequencies(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per run and item: f (baskets holding it), N and percent = f*100/N.

    The count is a partial aggregation on (run, item), so a hot item costs one
    row per map task in the shuffle; N is attached by a broadcast of one row per run.
    """
    counts = (
        baskets.select(*by, F.explode("items").alias("item"))
        .groupBy(*by, "item")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    out = attach_per_run(counts, basket_totals(baskets, by), by)
    return out.withColumn(
        "percent", F.col("count").cast("double") * F.lit(100.0) / F.col("n_transactions").cast("double")
    )


def frequent_items(freqs: DataFrame, min_support: float, by: Sequence[str] = ()) -> DataFrame:
    """Items with f >= ceil(min_support * N).  There are at most mean basket size / min_support per run."""
    return freqs.filter(F.col("count") >= min_count(min_support, "n_transactions"))


def item_dictionary(items: DataFrame, by: Sequence[str] = (), item: str = "item") -> DataFrame:
    """Number the given items 0, 1, 2, ... per run in code-point order."""
    return number_in_order(items.select(*by, item).distinct(), [item], "item_id", by)


def basket_sizes(lines: DataFrame, txn: str = "rx_id", item: str = "item", by: Sequence[str] = ()) -> DataFrame:
    """Per transaction: n_lines (every usable line) and n_items (distinct items).

    Transactions are dealt to as many tasks as the lines need, so that a task
    holds about ``LINES_PER_TASK`` of them, however many there are.
    """
    n_tasks = max(1, -(-lines.count() // LINES_PER_TASK))
    return lines.select(*by, txn, item).repartition(n_tasks, *by, txn).groupBy(*by, txn).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct(item).alias("n_items")
    )


def basket_matrix(baskets: DataFrame, items: Sequence[str], txn: str = "rx_id", by: Sequence[str] = (), suffix: str = "") -> DataFrame:
    """Transaction-by-item 0/1 presence matrix with one column per listed item, each name ending in ``suffix``.

    Every transaction has a row.  Items are looked up once per basket and kept
    as bits, so that a cell reads its bit instead of comparing names.
    Transactions are dealt evenly to tasks of about ``CELLS_PER_TASK`` cells.
    """
    places = {item: place for place, item in enumerate(dict.fromkeys(items))}
    n_tasks = max(1, -(-baskets.count() * len(items) // CELLS_PER_TASK))
    held = baskets.repartition(n_tasks).select(*by, txn, _presence_bits(list(places))("items").alias("_bits"))
    cells = [F.expr(f"CAST(getbit(get(_bits, {places[item] // 64}), {places[item] % 64}) AS INT)") for item in items]
    return held.select(*by, txn, *cells).toDF(*by, txn, *[f"{item}{suffix}" for item in items])


def _presence_bits(items: list[str]):
    """A function of an array of items: 64-bit words in which bit i tells whether the array holds ``items[i]``."""

    @F.arrow_udf("array<bigint>")
    def bits(baskets: pa.Array) -> pa.Array:
        places = pc.index_in(pc.list_flatten(baskets), pa.array(items, pa.string()))
        known = places.is_valid()
        rows, places = pc.list_parent_indices(baskets).filter(known).to_numpy(), places.filter(known).to_numpy()
        words = np.zeros((len(baskets), -(-len(items) // 64)), np.int64)
        np.bitwise_or.at(words, (rows, places >> 6), np.int64(1) << (places & 63).astype(np.int64))
        ends = pa.array(np.arange(len(baskets) + 1, dtype=np.int32) * words.shape[1])
        return pa.ListArray.from_arrays(ends, pa.array(words.ravel()), mask=baskets.is_null())

    return bits


def sparse_basket_matrix(baskets: DataFrame, dictionary: DataFrame, txn: str = "rx_id") -> DataFrame:
    """The presence matrix as one sparse row per transaction: ``columns`` lists the ids of its items in order.

    Works for any number of items, as they are rows of the dictionary (item, item_id) and never columns.
    Items outside the dictionary are left out; every transaction keeps its row.
    """
    cells = baskets.select(txn, F.explode_outer("items").alias("item")).join(dictionary, "item", "left")
    return cells.groupBy(txn).agg(F.array_sort(F.collect_set("item_id")).alias("columns"))


def item_bitmaps(baskets: DataFrame, by: Sequence[str] = (), size: int = PART_SIZE) -> DataFrame:
    """(run keys, part, item, bitmap): for each item, which baskets of a part hold it.

    The baskets of a run are dealt at random to parts of about ``size``.  The
    bitmaps of a part are equally long.  Parts without the item have no row.
    """
    n_parts = F.ceil(F.col("n_transactions") / F.lit(float(size)))
    rows = attach_per_run(baskets.select(*by, "items"), basket_totals(baskets, by), by)
    rows = rows.select(*by, F.floor(F.rand(1) * n_parts).cast("long").alias("part"), "items")
    keys = rows.select(*by, "part").schema

    def bitmaps(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = pa.concat_arrays([batch.column(len(key)) for batch in batches])
        held = pa.table({"item": pc.list_flatten(lists), "basket": pc.list_parent_indices(lists)}).drop_null()
        items = held["item"].combine_chunks().dictionary_encode()
        codes, numbers = items.indices.to_numpy(), held["basket"].to_numpy()
        for first in range(0, len(items.dictionary), ITEMS_AT_ONCE):
            names = items.dictionary[first : first + ITEMS_AT_ONCE]
            here = (codes >= first) & (codes < first + len(names))
            bits = np.zeros((len(names), -(-len(lists) // 64) * 8), np.uint8)
            np.bitwise_or.at(bits, (codes[here] - first, numbers[here] >> 3), (1 << (numbers[here] & 7)).astype(np.uint8))
            same = [pa.repeat(value, len(names)) for value in key]
            yield pa.record_batch([*same, names, pa.array([row.tobytes() for row in bits], pa.binary())], [*by, "part", "item", "bitmap"])

    return stored(rows.groupBy(*by, "part").applyInArrow(bitmaps, keys.add("item", "string").add("bitmap", "binary")))


def bitmap_matrix(bitmaps: pa.ChunkedArray) -> np.ndarray:
    """Equally long bitmaps as the rows of a matrix of 64-bit words."""
    rows = bitmaps.to_pylist()
    return np.frombuffer(b"".join(rows), np.uint64).reshape(len(rows), -1)


def itemset_support(sets: DataFrame, bitmaps: DataFrame, by: Sequence[str] = (), at_once: int = 1_000_000) -> DataFrame:
    """(run keys, items, count): how many baskets hold all items of each set, from the bitmaps alone.

    Each part counts the sets where its bitmaps are, so that only counts are
    added up between parts.  Sets with about ``at_once`` items in all are
    counted at a time.  Empty sets are left out.  Sets with an unknown item
    count 0.
    """
    by = list(by)
    sets = stored(sets.select(*by, "items").where(F.size("items") > 0).distinct())
    n_items = sets.agg(F.sum(F.size("items"))).first()[0] or 0
    n_blocks = max(1, -(-n_items // max(1, at_once)))
    blocks = sets.withColumn("block", F.pmod(F.xxhash64("items"), F.lit(n_blocks)))
    needed = stored(blocks.select(*by, "block", F.explode("items").alias("item")).distinct())
    packed = stored(blocks.groupBy(*by, "block").agg(F.collect_list("items").alias("sets")))
    parts = stored(bitmaps.select(*by, "part").distinct())
    packed = packed.join(parts, by) if by else packed.crossJoin(parts)
    group = [*by, "part", "block"]

    def counts(key: tuple[pa.Scalar, ...], held: pa.Table, wanted: pa.Table) -> pa.Table:
        lists = wanted["sets"].combine_chunks().flatten()
        bits = bitmap_matrix(held["bitmap"]) if held.num_rows else np.zeros((0, 1), np.uint64)
        bits = np.vstack([bits, np.zeros_like(bits, shape=(1, bits.shape[1]))])  # the last row is for items that no basket holds
        places = pc.index_in(lists.flatten(), held["item"].combine_chunks()).fill_null(len(bits) - 1).to_numpy()
        sizes = lists.value_lengths().to_numpy()
        firsts, found = np.cumsum(sizes) - sizes, np.zeros(len(sizes), np.int64)
        for size in np.unique(sizes):
            alike = np.flatnonzero(sizes == size)
            for some in np.array_split(alike, -(-len(alike) // 256)):
                common = bits[places[firsts[some]]]
                for k in range(1, size):
                    common &= bits[places[firsts[some] + k]]
                found[some] = np.bitwise_count(common).sum(axis=1)
        same = [pa.repeat(value, len(lists)) for value in key[: len(by)]]
        return pa.table([*same, lists, pa.array(found)], [*by, "items", "count"])

    held = bitmaps.join(needed, [*by, "item"]).select(*group, "item", "bitmap").groupBy(*group)
    schema = sets.select(*by).schema.add("items", ArrayType(StringType())).add("count", "long")
    partial = held.cogroup(packed.select(*group, "sets").groupBy(*group)).applyInArrow(counts, schema)
    totals = partial.groupBy(*by, "items").agg(F.sum("count").alias("count"))
    return sets.join(totals, [*by, "items"], "left").select(*by, "items", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def basket_bitmaps(baskets: DataFrame, dictionary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Encode each basket over the item dictionary.

    ``item_ids`` are the sorted dictionary ids of the basket's items (items
    outside the dictionary are left out) and ``bitmap`` sets bit ``id`` for each
    of them, byte ``id // 8`` and bit ``id % 8`` counting from the least
    significant.  The dictionary is joined as a per-run map; for frequent items
    it holds at most mean basket size / min_support entries per run.
    """
    lookup = dictionary.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct("item", "item_id"))).alias("_ids")
    )
    joined = (
        baskets.join(stored(lookup), on=list(by), how="left") if by else attach_per_run(baskets, lookup, by)
    )
    ids = F.array_sort(
        F.filter(
            F.transform("items", lambda x: F.try_element_at(F.coalesce(F.col("_ids"), F.create_map().cast("map<string,bigint>")), x)),
            lambda v: v.isNotNull(),
        )
    )
    with_ids = joined.withColumn("item_ids", ids).drop("_ids")
    return with_ids.withColumn("n_bits", F.size("item_ids")).withColumn("bitmap", _bitmap_bytes("item_ids"))


def _bitmap_bytes(ids_col: str):
    """A little-endian bit set, as bytes, for an array of small non-negative ids."""
    ids = F.col(ids_col)
    n_bytes = (F.floor(F.array_max(ids) / 8) + 1).cast("int")
    byte_values = F.transform(
        F.sequence(F.lit(0), n_bytes - 1),
        lambda i: F.aggregate(
            F.filter(ids, lambda x: F.floor(x / 8) == i),
            F.lit(0).cast("long"),
            lambda acc, x: acc.bitwiseOR(F.pow(F.lit(2), x % 8).cast("long")),
        ),
    )
    hex_digits = F.array_join(F.transform(byte_values, lambda b: F.lpad(F.hex(b), 2, "0")), "")
    return F.when(F.size(ids) > 0, F.unhex(hex_digits)).otherwise(F.lit(b"").cast("binary"))


def decode_bitmap(bitmap_col: str):
    """Inverse of the bitmap encoding: the sorted ids whose bits are set."""
    b = F.col(bitmap_col)
    hexed = F.hex(b)
    positions = F.sequence(F.lit(0).cast("long"), (F.length(b) * 8 - 1).cast("long"))

    def bit_set(i):
        byte = F.conv(F.substring(hexed, (F.floor(i / 8) * 2 + 1).cast("int"), 2), 16, 10).cast("long")
        return byte.bitwiseAND(F.pow(F.lit(2), i % 8).cast("long")) != 0

    return F.when(F.length(b) > 0, F.filter(positions, bit_set)).otherwise(
        F.array().cast("array<bigint>")
    )
