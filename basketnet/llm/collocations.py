"""Phrases whose words stand together far more often than chance would have it.

Phrases grow word by word from frequent words.  A phrase that begins with a
prefix can score at most 1000 * words / count of the prefix, so rare prefixes
promise the most and are grown first.  Once a language has enough phrases, only
prefixes that can still reach the last of them are grown, and then the list is
final.

Each step reads the texts again and counts only phrases that continue a chosen
prefix.  The prefixes travel as marks in a table of fixed size.  Where two share
a mark, some phrases are counted needlessly, and an exact join removes them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketnet.llm.tables import stored
from basketnet.llm.words import BYTE_BASE, WORD_BASE, Chunk, Rolling, mixed, text_chunks, words_of
from basketnet.session import ship_with_tasks

ship_with_tasks(__name__)

LONGEST = 5
# Prefixes that can reach this score are grown first.
FIRST_SCORE = 10_000_000
MARK_BITS = 24
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
SEPARATORS = BREAKS | np.isin(np.arange(256), list(b" \t"))
FLUSH = 1 << 20
# Small enough for the arrays of a chunk to stay in the processor's cache.
CHUNK_BYTES = 1 << 18


class Reader:
    """Reads chunks of texts as words in pieces, in lower case."""

    def __init__(self):
        self.letters, self.words = Rolling(BYTE_BASE), Rolling(WORD_BASE)
        self.languages: dict[str, int] = {}

    def language_keys(self, names: list[str]) -> np.ndarray:
        for name in set(names) - self.languages.keys():
            self.languages[name] = int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little")
        return np.array([self.languages[name] for name in names], np.uint64)

    def read(self, chunk: Chunk, languages: np.ndarray) -> Phrases:
        return Phrases(self, chunk, languages)


class Phrases:
    """All phrases of a chunk, given by their first word and their number of words."""

    def __init__(self, reader: Reader, chunk: Chunk, languages: np.ndarray):
        text = chunk.data.tobytes()
        data = np.frombuffer(text.lower(), np.uint8)
        found = words_of(Chunk(chunk.first, data, chunk.offsets), reader.letters, SEPARATORS)
        self.docs, self.rolling = found.docs, reader.words
        self.hashed: dict[int, np.ndarray] = {}
        self.sums, self.languages = reader.words.sums(found.hashes), languages[found.docs]
        n = len(found.docs)
        piece = np.searchsorted(np.flatnonzero(np.frombuffer(text.translate(BREAKS.tobytes()), bool)), found.starts)
        ends = np.flatnonzero((piece[1:] != piece[:-1]) | (found.docs[1:] != found.docs[:-1]))
        ends = np.append(ends, n - 1)[: n or 0]
        self.room = np.repeat(ends, np.diff(np.append(-1, ends))) - np.arange(n) + 1 if n else np.zeros(0, int)
        self.data, self.first, self.sizes = data, found.starts, found.ends - found.starts

    def starts(self, length: int) -> np.ndarray:
        """Where phrases of ``length`` words begin; none crosses the end of a piece."""
        return np.flatnonzero(self.room >= length)

    def keys(self, at: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the phrases with their language."""
        if length not in self.hashed:
            spans = self.sums[length:] - self.sums[:-length]
            spans *= self.rolling.down[: len(spans)]
            self.hashed[length] = mixed(spans + self.languages[: len(spans)])
        return self.hashed[length][at]

    def strings(self, at: np.ndarray, length: int) -> pa.Array:
        """The phrases themselves, with one blank between words."""
        words = at[:, None] + np.arange(length)
        sizes = self.sizes[words]
        sizes[:, :-1] += 1
        after = np.cumsum(sizes).reshape(sizes.shape)
        offsets = np.append(0, after[:, -1])
        source = np.arange(offsets[-1]) + np.repeat((self.first[words] - after + sizes).ravel(), sizes.ravel())
        text = self.data[source]
        text[after[:, :-1] - 1] = 32
        buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text)]
        return pa.Array.from_buffers(pa.large_string(), len(at), buffers)


class Marks:
    """A table of bits that remembers phrases; it may take others for them, but never forgets one."""

    def __init__(self, phrases: DataFrame):
        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader = Reader()
            for batch in batches:
                languages = reader.language_keys(batch.column(0).to_pylist())
                for chunk in text_chunks(batch.column(1), CHUNK_BYTES):
                    text = reader.read(chunk, languages[chunk.first :])
                    first = np.flatnonzero(np.append(True, text.docs[1:] != text.docs[:-1]))
                    sizes = np.diff(np.append(first, len(text.docs)))
                    place = np.concatenate([text.keys(first[sizes == n], n) for n in range(1, LONGEST + 1)])
                    yield pa.RecordBatch.from_arrays([pa.array((place >> np.uint64(64 - MARK_BITS)).view(np.int64))], ["place"])

        place = F.col("place") + 1
        rows = phrases.select("lang", "phrase").mapInArrow(places, "place long")
        rows = rows.groupBy(F.bitmap_bucket_number(place).alias("part"))
        # At most 512 parts of 4 KB, however many phrases there are.
        parts = rows.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
        self.bits = np.zeros(1 << MARK_BITS - 3, np.uint8)
        for part, bits in parts:
            self.bits[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)

    def has(self, keys: np.ndarray) -> np.ndarray:
        place = (keys >> np.uint64(64 - MARK_BITS)).astype(np.int64)
        return (self.bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def tally(rows: pa.Table) -> pa.Table:
    """Each different row once, with its number ``n`` of occurrences.

    Rows are told apart by their hash ``key``, which is faster than by their
    text, and then compared in full.
    """
    codes = rows["key"].combine_chunks().dictionary_encode().indices.to_numpy()
    place = np.zeros(codes.max() + 1, np.int64)
    place[codes] = np.arange(len(codes))
    if rows.equals(rows.take(place[codes])):
        return rows.take(place).append_column("n", pa.array(np.bincount(codes)))
    # Different rows share a key.
    counts = rows.group_by(rows.column_names, use_threads=False).aggregate([([], "count_all")])
    return counts.rename_columns([*rows.column_names, "n"])


def count_phrases(
    docs: DataFrame, lengths: Sequence[int], chosen: Callable[[Phrases, np.ndarray, int], np.ndarray] | None = None
) -> DataFrame:
    """``lang``, ``phrase`` and its number ``n`` of occurrences, for the ``chosen`` phrases of the given lengths."""

    def counted(parts: list[pa.Table], names: list[str]) -> pa.RecordBatch:
        table = tally(pa.concat_tables(parts).combine_chunks())
        languages = pa.array(names, pa.string()).take(table["doc_lang"].combine_chunks())
        columns = [languages, table["phrase"].combine_chunks().cast(pa.string()), table["n"].combine_chunks()]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader()
        for batch in batches:
            coded = batch.column(0).dictionary_encode()
            names, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
            languages = reader.language_keys(names)[codes]
            parts, waiting = [], 0
            for chunk in text_chunks(batch.column(1), CHUNK_BYTES):
                text = reader.read(chunk, languages[chunk.first :])
                for length in lengths:
                    at = text.starts(length)
                    if chosen:
                        at = at[chosen(text, at, length)]
                    if len(at):
                        lang = pa.array(codes[chunk.first + text.docs[at]])
                        keys = pa.array(text.keys(at, length))
                        parts.append(pa.table({"doc_lang": lang, "phrase": text.strings(at, length), "key": keys}))
                        waiting += len(at)
                if waiting > FLUSH:
                    yield counted(parts, names)
                    parts, waiting = [], 0
            if parts:
                yield counted(parts, names)

    rows = docs.mapInArrow(count, "lang string, phrase string, n long")
    return rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def first_words(phrase: str, n: int) -> F.Column:
    return F.substring_index(phrase, " ", n)


def grown(docs: DataFrame, prefixes: DataFrame, common: Marks, least: int) -> list[DataFrame]:
    """All phrases of two words or more that begin with one of the single words ``prefixes``, by length."""
    levels = []
    for length in range(2, LONGEST + 1):
        if prefixes.isEmpty():
            break
        marks = Marks(prefixes)

        def continues(text: Phrases, at: np.ndarray, length: int, marks: Marks = marks) -> np.ndarray:
            known = np.flatnonzero(marks.has(text.keys(at, length - 1)))
            return known[common.has(text.keys(at[known] + length - 1, 1))]

        known = prefixes.select("lang", F.col("phrase").alias("prefix"))
        found = count_phrases(docs, [length], continues).where(F.col("n") >= least)
        found = found.withColumn("prefix", F.substring_index("phrase", " ", length - 1))
        prefixes = stored(found.join(known, ["lang", "prefix"], "left_semi").select("lang", "phrase", "n"))
        levels.append(prefixes)
    return levels


def cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase once for every place ``k`` at which it can be cut into ``first`` and ``rest``."""
    words = F.size(F.split("phrase", " "))
    rows = phrases.withColumn("words", words).withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    first, rest = F.expr("substring_index(phrase, ' ', k)"), F.expr("substring_index(phrase, ' ', k - words)")
    return rows.withColumn("first", first).withColumn("rest", rest).drop("words")


def scored(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """The phrases that no longer one replaces, with the score of their weakest cut.

    ``counts`` has the number of occurrences of all their parts, and of all
    phrases that are one word longer.
    """
    longer = counts.where(F.col("phrase").like("% % %")).withColumn("words", F.size(F.split("phrase", " ")))
    shorter = [F.expr(f"substring_index(phrase, ' ', {side})") for side in ("words - 1", "1 - words")]
    replaced = longer.select("lang", F.explode(F.array(*shorter)).alias("phrase"), "n").distinct()
    rows = cuts(phrases.join(replaced, ["lang", "phrase", "n"], "left_anti")).withColumnRenamed("n", "a")
    rows = rows.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    rows = rows.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    rows = rows.join(totals, "lang")
    a, l, r, n = [f"cast({name} as decimal(16, 0))" for name in ("a", "l", "r", "n")]
    rows = rows.withColumn("score", F.expr(f"1000 * ({a} * {n}) div ({l} * {r})"))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return rows.groupBy("lang", "phrase", "a", "n").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_of_each(rows: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language with their ``rank``; parts of a language are ranked first."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rows = rows.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    rows = rows.where(F.col("rank") <= most)
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return rows.where(F.col("rank") <= most).drop("part")


def top_collocations(docs: DataFrame, most: int = 2000, least: int = 100) -> DataFrame:
    """The ``most`` strongest phrases of two to five words in each language.

    Takes ``lang`` (null: ``und``) and ``text``; other columns are ignored.  A-Z
    count as a-z.  Phrases do not cross ``. , ; : ! ?`` or line ends.  A phrase
    with ``a`` occurrences, at least ``least``, is cut where its parts, with
    ``l`` and ``r`` occurrences, explain it best; its ``score`` is
    1000 * a * n / (l * r), rounded down, with ``n`` words in the language.  A
    phrase is left out if a longer one stands everywhere it does.  Returns
    ``lang``, ``rank`` (by score, occurrences and text), ``phrase``, ``a``,
    ``l``, ``r``, ``n`` and ``score``.  Null and empty texts have no phrases, and
    repeated rows count again.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(count_phrases(docs, [1]))
    totals = stored(words.groupBy("lang").agg(F.sum("n").alias("n")))
    words = stored(words.where(F.col("n") >= least))
    common = Marks(words)
    # Words up to ``limit`` occurrences are grown; those up to ``done`` were grown before.
    limits = totals.select("lang", F.lit(0).cast("long").alias("done"), F.expr(f"1000 * n div {FIRST_SCORE}").alias("limit"))
    phrases, counts = [], [words]
    while True:
        frontier = words.join(limits, "lang").where("n > done and (limit is null or n <= limit)")
        frontier = stored(frontier.select("lang", "phrase", "n"))
        if phrases and frontier.isEmpty():
            return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        levels = grown(docs, frontier, common, least)
        phrases += levels
        counts += levels
        if levels:
            # What the scores still need: the ends of phrases, and phrases with one more word in front.
            new = reduce(DataFrame.unionByName, levels)
            rests, inner = Marks(cuts(new).select("lang", F.col("rest").alias("phrase"))), Marks(new)

            def needed(text: Phrases, at: np.ndarray, length: int, rests: Marks = rests, inner: Marks = inner) -> np.ndarray:
                return rests.has(text.keys(at, length)) | inner.has(text.keys(at + 1, length - 1))

            counts.append(stored(count_phrases(docs, range(2, LONGEST + 1), needed).where(F.col("n") >= least)))
        else:
            phrases.append(words.limit(0))
        known = stored(reduce(DataFrame.unionByName, counts).dropDuplicates(["lang", "phrase"]))
        best = stored(best_of_each(scored(reduce(DataFrame.unionByName, phrases), known, totals), most))
        last = best.where(F.col("rank") == most).select("lang", "score")
        limit = F.when(F.col("score") > 0, F.expr("cast(1000 as decimal(4, 0)) * n div score"))
        reached = frontier.groupBy("lang").agg(F.max("n").alias("reached"))
        done = F.greatest("done", F.coalesce("reached", "done"), F.coalesce("limit", F.lit(0)))
        limits = limits.join(reached, "lang", "left").select("lang", done.alias("done"))
        limits = stored(limits.join(totals, "lang").join(last, "lang", "left").select("lang", "done", limit.alias("limit")))
