"""Near-duplicate vectors by a pigeonhole join over subspaces.

Unit vectors with a cosine of at least 0.95 lie within a squared distance of
0.1.  The vectors are rotated onto their main axes and split into four blocks of
coordinates, and each block gets a part of that budget in proportion to its
variance.  A close pair must keep within the budget of at least one block, so a
range join per block finds them all, and the full cosine decides.

A block's range join cuts its leading coordinate into slabs and large slabs into
tiles of bounded size.  Only tiles whose slabs are within reach of each other
meet.  A task sees two tiles and returns counts and local groups, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketnet.llm.tables import stored
from basketnet.operators.communities import connected_components
from basketnet.session import ship_with_tasks

ship_with_tasks(__name__)

COSINE = 0.95
BLOCKS = 4
TILE = 4096
SAMPLE = 10_000
ROWS_AT_ONCE = 1024
# Coordinates are rotated and compared as whole numbers of this unit, so that sums of products
# are exact and every task comes to the same verdict on a block.
UNIT = 2.0**-18


class Space:
    """The rotation, the blocks and their budgets, fitted on a sample.  They decide the speed, not the result."""

    def __init__(self, sample: np.ndarray):
        self.dims = sample.shape[1]
        variance, axes = np.linalg.eigh(sample.T @ sample)
        order = np.argsort(-variance)
        self.blocks = [order[b::BLOCKS] for b in range(BLOCKS) if len(order[b::BLOCKS])]
        self.axes = np.rint(axes / UNIT)
        share = np.array([variance[block].sum() for block in self.blocks])
        share = np.maximum(share / share.sum(), 0.01)
        # A little more than the exact budget covers the rounding of coordinates.
        self.budgets = (2 - 2 * COSINE) * share / share.sum() + 1e-3 * (2 - 2 * COSINE)
        self.reach = 2

    def rotated(self, units: np.ndarray) -> np.ndarray:
        return np.rint(np.rint(units / UNIT) @ self.axes * UNIT)

    def slabs(self, units: np.ndarray) -> np.ndarray:
        """The slab of each vector in each block; within a budget, slabs differ by ``reach`` at most."""
        leading = self.rotated(units)[:, [block[0] for block in self.blocks]] * UNIT
        return np.floor(leading / (np.sqrt(self.budgets) / self.reach)).astype(np.int32)


def unit_vectors(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors and the vectors at length one.

    Null, zero and non-finite vectors, those with null components and those of
    another dimension are left out.
    """
    right = np.flatnonzero(column.value_lengths().fill_null(-1).to_numpy() == dims)
    values = column.take(pa.array(right)).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    values = values.reshape(-1, dims)
    largest = np.abs(values).max(axis=1, initial=0)
    good = np.isfinite(largest) & (largest > 0)
    values = values[good] / largest[good][:, None]
    return right[good], values / np.sqrt((values * values).sum(axis=1))[:, None]


def fit_spaces(vectors: DataFrame) -> list[Space]:
    """One space for each dimension that several vectors have, fitted on at most 10,000 of them, drawn by hashed id."""
    sized = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("dims")).count()
    spaces = []
    # One row per dimension, of which there are as many as embedding models.
    for dims, _ in sized.where("count > 1").orderBy("dims").collect():
        sample = vectors.where(F.size("embedding") == dims).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE)
        column = sample.select("embedding").toArrow()["embedding"].combine_chunks()
        _, units = unit_vectors(column, dims)
        spaces.append(Space(units if len(units) else np.eye(dims)))
    return spaces


def linked_groups(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> dict[int, int]:
    """The smallest id that each id reaches through a table of links."""
    ids, at = np.unique(np.concatenate([rows, columns]), return_inverse=True)
    of_row, of_column = at[: len(rows)], at[len(rows) :]
    smallest, none = np.arange(len(ids)), len(ids)
    while True:
        before = smallest.copy()
        np.minimum.at(smallest, of_row, np.where(linked, smallest[of_column], none).min(axis=1, initial=none))
        np.minimum.at(smallest, of_column, np.where(linked, smallest[of_row][:, None], none).min(axis=0, initial=none))
        smallest = smallest[smallest]
        if (smallest == before).all():
            return dict(zip(ids.tolist(), ids[smallest].tolist()))


def compare_tiles(space: Space, block: int, ids: list[np.ndarray], units: list[np.ndarray]) -> list[tuple]:
    """(id, links, smallest id of its local group) for all vectors of two tiles that have links between the tiles.

    A pair is counted only in the first block whose budget it keeps.
    """
    left, right = (space.rotated(x) for x in units)
    squared = space.budgets / UNIT**2

    def near(b: int, rows, columns) -> np.ndarray:
        a, c = left[rows][:, space.blocks[b]], right[columns][:, space.blocks[b]]
        half = (c * c).sum(axis=1) / 2
        return a @ c.T - half >= ((a * a).sum(axis=1) - squared[b])[:, None] / 2

    # Single precision finds the few places worth an exact look.
    a, c = (x[:, space.blocks[block]] * UNIT for x in (left, right))
    a = np.column_stack([a, (a * a).sum(axis=1) / -2, np.ones(len(a))]).astype(np.float32)
    c = np.column_stack([c, np.ones(len(c)), (c * c).sum(axis=1) / -2]).astype(np.float32)
    floor = np.float32(-space.budgets[block] / 2 - 1e-5)
    links, rows_seen, found = [], [], np.zeros(len(c), bool)
    for first in range(0, len(a), ROWS_AT_ONCE):
        close = np.flatnonzero(a[first : first + ROWS_AT_ONCE] @ c.T >= floor)
        rows, columns = np.unique(close // len(c)) + first, np.unique(close % len(c))
        if not len(rows):
            continue
        linked = units[0][rows] @ units[1][columns].T >= COSINE
        linked &= ids[0][rows][:, None] != ids[1][columns]
        linked &= near(block, rows, columns)
        for earlier in range(block):
            linked &= ~near(earlier, rows, columns)
        some = linked.any(axis=1)
        if some.any():
            links.append((columns, linked[some]))
            rows_seen.append(rows[some])
            found[columns[linked.any(axis=0)]] = True
    if not links:
        return []
    rows, columns = np.concatenate(rows_seen), np.flatnonzero(found)
    table = np.zeros((len(rows), len(c)), bool)
    at = 0
    for own, linked in links:
        table[at : at + len(linked), own] = linked
        at += len(linked)
    table = table[:, columns]
    group = linked_groups(table, ids[0][rows], ids[1][columns])
    sides = [(ids[0][rows], table.sum(axis=1))]
    if ids[0] is not ids[1]:
        sides.append((ids[1][columns], table.sum(axis=0)))
    return [(i, n, group[i]) for own, counts in sides for i, n in zip(own.tolist(), counts.tolist())]


def links_by_tile(vectors: DataFrame, space: Space) -> DataFrame:
    """``vec_id``, ``n_links`` and ``reached`` (an id of the same component) from every pair of tiles within reach."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, units = unit_vectors(batch.column(1), space.dims)
            slabs = pa.array(list(space.slabs(units)), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(good)).columns, slabs], ["vec_id", "embedding", "slabs"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = vectors.select("vec_id", "embedding").mapInArrow(place, f"vec_id long, embedding {kind}, slabs array<int>")
    placed = stored(placed)
    spots = placed.select("vec_id", "embedding", F.posexplode("slabs").alias("block", "slab"))
    slabs = spots.groupBy("block", "slab").agg(F.ceil(F.count(F.lit(1)) / F.lit(TILE)).alias("parts"))
    slabs = stored(slabs)
    tiles = slabs.select("block", "slab", F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)).alias("part"))
    ahead = tiles.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(space.reach))))
    ahead = ahead.withColumn("slab_2", F.col("slab") + F.col("ahead"))
    others = tiles.select("block", F.col("slab").alias("slab_2"), F.col("part").alias("part_2"))
    pairs = ahead.join(others, ["block", "slab_2"]).where("ahead > 0 or part <= part_2")
    pairs = pairs.withColumn("pair", F.xxhash64("block", "slab", "part", "slab_2", "part_2"))
    same = (F.col("ahead") == 0) & (F.col("part") == F.col("part_2"))
    seats = pairs.select("block", "slab", "part", "pair", F.lit(0).alias("side")).unionByName(
        pairs.where(~same).select(
            "block", F.col("slab_2").alias("slab"), F.col("part_2").alias("part"), "pair", F.lit(1).alias("side")
        )
    )
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    seated = spots.join(slabs, ["block", "slab"]).withColumn("part", part).join(stored(seats), ["block", "slab", "part"])

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        side = table["side"].to_numpy()
        ids, units = [], []
        for s in np.unique(side):
            mine = table.filter(pa.array(side == s))
            _, own = unit_vectors(mine["embedding"].combine_chunks(), space.dims)
            ids.append(mine["vec_id"].to_numpy())
            units.append(own)
        if len(ids) == 1:
            ids, units = ids * 2, units * 2
        rows = compare_tiles(space, key[1].as_py(), ids, units)
        columns = [pa.array(x, pa.int64()) for x in (zip(*rows) if rows else ([], [], []))]
        return pa.Table.from_arrays(columns, ["vec_id", "n_links", "reached"])

    seated = seated.select("pair", "block", "side", "vec_id", "embedding")
    return seated.groupBy("pair", "block").applyInArrow(compare, "vec_id long, n_links long, reached long")


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Takes ``vec_id`` and ``embedding``; other columns are ignored.  Vectors are
    linked from a cosine of 0.95 on, in double precision.  Vectors that are
    null or zero or hold null or non-finite components link with nothing, and
    the others only with those of their own dimension.  Of rows that repeat a
    ``vec_id``, one is compared and all are returned.
    """
    single = vectors.select("vec_id", "embedding").dropDuplicates(["vec_id"])
    spaces = fit_spaces(vectors)
    alone = vectors.select("vec_id")
    if not spaces:
        return alone.select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        )
    parts = [stored(links_by_tile(single.where(F.size("embedding") == space.dims), space)) for space in spaces]
    found = reduce(DataFrame.unionByName, parts)
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    edges = found.where("vec_id != reached").select(F.col("vec_id").alias("u"), F.col("reached").alias("v")).distinct()
    groups = connected_components(edges).select(F.col("id").alias("vec_id"), F.col("component").alias("component_id"))
    return (
        alone.join(counts, "vec_id", "left")
        .join(groups, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
            (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
        )
    )
