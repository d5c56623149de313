"""Periodic stretches of words, such as a loop that a generator fell into.

A run is a stretch that repeats its first words over and over.  Candidates come
from a grid: for each period, words that far apart are compared at every third
multiple of it, and a long run always holds such a point.  How far a match
extends to both sides is answered by a grammar of the text.

The grammar is built by recompression: equal neighbours become one symbol, then
symbols of a random left half join those of the right half that follow them, and
so on.  Equal parts of the text get equal symbols inside, so two positions are
compared by few symbols, however far they agree.  Words and symbols are 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketnet.llm.words import BYTE_BASE, Chunk, Rolling, mixed, text_chunks, words_of
from basketnet.session import ship_with_tasks

ship_with_tasks(__name__)

MIN_WORDS = 6
MIN_REPEATS = 4
TOP_SYMBOLS = 32
BATCH = 1 << 18


class Step(NamedTuple):
    """How the symbols of one level join into those of the next."""

    blocks: bool  # equal neighbours joined, else pairs
    first: np.ndarray  # for each symbol of the next level its first one here, and the end
    parent: np.ndarray
    starts: np.ndarray


class Grammar:
    """Answers how far a sequence reads the same from two positions on.

    The sequence must end in a symbol that stands nowhere else.
    """

    def __init__(self, symbols: np.ndarray):
        self.names, self.steps = [symbols], []
        while len(self.names[-1]) > TOP_SYMBOLS:
            self._join(blocks=True)
            self._join(blocks=False)

    def _join(self, blocks: bool) -> None:
        names = self.names[-1]
        starts = np.ones(len(names), bool)
        if blocks:
            np.not_equal(names[1:], names[:-1], out=starts[1:])
            if starts.all():
                return
        else:
            left = (mixed(names + np.uint64(len(self.steps))) & np.uint64(1)).astype(bool)
            starts[1:] = ~left[:-1] | left[1:]
        first = np.flatnonzero(starts)
        ends = np.append(first, len(names))
        joined, sizes = names[first], np.diff(ends)
        many = np.flatnonzero(sizes > 1)
        rest = sizes[many].astype(np.uint64) if blocks else names[first[many] + 1]
        joined[many] = mixed(joined[many] + mixed(rest ^ np.uint64(len(self.steps) + 1)))
        self.steps.append(Step(blocks, ends, np.cumsum(starts) - 1, starts))
        self.names.append(joined)

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The number of equal symbols from ``x`` and ``y`` on, for arrays of different positions."""
        start, query = x, np.arange(len(x))
        differ = []
        for names, step in zip(self.names, self.steps):
            # Symbols that begin inside a joined one are compared here; what follows is compared joined.
            same = names[x] == names[y]
            inside = np.flatnonzero(same & ~(step.starts[x] & step.starts[y]))
            left = [step.first[step.parent[at[inside]] + 1] - at[inside] for at in (x, y)]
            move = np.zeros(len(x), np.int64)
            move[inside] = np.minimum(*left)
            x, y = x + move, y + move
            same[inside] = names[x[inside]] == names[y[inside]]
            differ.append((query[~same], x[~same], y[~same]))
            query, x, y = query[same], step.parent[x[same]], step.parent[y[same]]
        names = self.names[-1]
        same = names[x] == names[y]
        while same.any():
            x, y = x + same, y + same
            same = names[x] == names[y]
        for (late, late_x, late_y), names, step in zip(reversed(differ), reversed(self.names[:-1]), reversed(self.steps)):
            # The joined symbols differ; find where within them.
            size = np.minimum(step.first[x + 1] - step.first[x], step.first[y + 1] - step.first[y]) if step.blocks else 1
            x, y = step.first[x], step.first[y]
            move = np.where(names[x] == names[y], size, 0)
            query = np.concatenate([query, late])
            x, y = np.concatenate([x + move, late_x]), np.concatenate([y + move, late_y])
        end = np.empty(len(start), np.int64)
        end[query] = x
        return end - start


def grid_matches(symbols: np.ndarray, longest: int, known: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods at which a run may pass: every run holds one, if its period is at most ``longest``.

    They come in batches.  The caller may write the runs that it found into
    ``known``, first word and period at each place they cover.  Matches that only
    repeat a known run's period are then left out.
    """
    positions, periods, waiting = [], [], 0
    n = len(symbols)
    for period in range(1, longest + 1):
        grid = 3 * period
        at = np.flatnonzero(symbols[: n - period : grid] == symbols[period::grid]) * grid
        if len(at):
            # A run reaches one more period to the left or to the right.
            after, before = np.minimum(at + 2 * period, n - 1), np.maximum(at - period, 0)
            at = at[(symbols[after] == symbols[at]) | (symbols[before] == symbols[at])]
            run, repeat = known
            at = at[(period % repeat[at] != 0) | (run[at] != run[at + period])]
            positions.append(at)
            periods.append(np.full(len(at), period))
            waiting += len(at)
        if waiting and (waiting > BATCH or period == longest):
            yield np.concatenate(positions), np.concatenate(periods)
            positions, periods, waiting = [], [], 0


def find_runs(words: np.ndarray, docs: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and smallest period of every run, in order; ``docs`` numbers the document of each word."""
    sizes = np.bincount(docs, minlength=n_docs)
    # Documents are set apart by symbols that no word equals.
    symbols = np.empty(len(words) + n_docs + 1, np.uint64)
    edges = np.concatenate([[0], np.cumsum(sizes + 1)])
    symbols[edges] = mixed(np.arange(n_docs + 1, dtype=np.uint64) + np.uint64(BYTE_BASE))
    symbols[np.arange(len(words)) + docs + 1] = words
    n, forward, backward = len(symbols), None, None
    found = [np.zeros((3, 0), np.int64)]
    known = np.full((2, n), n)
    for at, period in grid_matches(symbols, int(sizes.max(initial=0)) // MIN_REPEATS, known):
        forward, backward = forward or Grammar(symbols), backward or Grammar(symbols[::-1].copy())
        end = at + period + forward.common(at, at + period)
        start = at - backward.common(n - at, n - at - period)
        long = end - start >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
        runs = np.unique(np.stack([start[long], end[long], period[long]]), axis=1)
        found.append(runs)
        for first, last, repeat in runs.T[np.argsort(-runs[2], kind="stable")]:
            known[:, first:last] = [[first], [repeat]]
    start, end, period = np.unique(np.concatenate(found, axis=1), axis=1)
    # A stretch with a period also has its multiples; the smallest one counts.
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    start, end, period = start[order], end[order], period[order]
    return start - np.searchsorted(edges, start), end - start, period


def without_repeats(chunk: Chunk, starts: np.ndarray, ends: np.ndarray, docs: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The texts of a chunk with only the words to ``keep``, one blank between them."""
    edges = np.zeros(len(chunk.data) + 1, np.int8)
    edges[starts[keep]] = 1
    edges[ends[keep]] -= 1
    kept = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    data, owners = chunk.data.copy(), docs[keep]
    blanks = ends[keep][:-1][owners[1:] == owners[:-1]]
    data[blanks], kept[blanks] = 32, True
    offsets = np.append(0, np.cumsum(kept))[chunk.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[kept]))


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document with its periodic runs, and its text with each run cut down to its first period.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Words are what
    stands between ASCII white space, numbered from 0.  ``runs`` lists ``start``,
    ``length`` and smallest ``period`` of each stretch of at least six words and
    four periods that no neighbouring word prolongs, by start and period.
    ``text`` is what stays, one blank between words.  Null, empty and blank
    texts have no runs and an empty text.  Repeated rows stay.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = Rolling(BYTE_BASE)
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                words = words_of(chunk, letters)
                n_docs = len(chunk.offsets) - 1
                start, length, period = find_runs(words.hashes, words.docs, n_docs)
                repeated = np.zeros(len(words.docs) + 1, np.int64)
                np.add.at(repeated, start + period, 1)
                np.add.at(repeated, start + length, -1)
                text = without_repeats(chunk, words.starts, words.ends, words.docs, np.cumsum(repeated[:-1]) == 0)
                first = np.searchsorted(words.docs, np.arange(n_docs))
                owners = words.docs[start]
                runs = pa.StructArray.from_arrays(
                    [pa.array(values.astype(np.int64)) for values in (start - first[owners], length, period)],
                    fields=list(RUNS.value_type),
                )
                offsets = np.searchsorted(owners, np.arange(n_docs + 1)).astype(np.int32)
                ids = batch.column(0).slice(chunk.first, n_docs)
                runs = pa.ListArray.from_arrays(pa.array(offsets), runs, type=RUNS)
                yield pa.RecordBatch.from_arrays([ids, runs, text], ["doc_id", "runs", "text"])

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
    return docs.select("doc_id", "text").mapInArrow(collapse, schema)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, compared exactly; of equals the first, then the one with the smaller period."""

    def stronger(best: Column, run: Column) -> Column:
        # Runs come by start and period, so an equal one later never replaces an earlier one.
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.reduce(runs, F.get(runs, F.lit(0)), stronger)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and digests of all runs and of the collapsed text.

    Takes the same rows as ``collapse_runs``.  Documents without runs have nulls
    for the strongest one.  ``exponent_milli`` is its number of periods in
    thousandths, rounded down.
    """
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    rows = collapse_runs(docs).withColumn("best", strongest_run(F.col("runs")))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
