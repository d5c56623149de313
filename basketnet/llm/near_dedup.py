"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

A document is a bag of five-word shingles, each weighted by how often it occurs
there and how rare it is in the corpus.  Two documents draw the same sample as
often as their weighted Jaccard similarity says.  Bands of samples bring likely
pairs into the same bucket, and the exact similarity decides which are linked.

Weights lie close together.  A rare shingle counts an eighth more than one that
every text holds, so the copies of a widespread text stay near each other though
every word changed in them is rare.  Two documents with four fifths of their
shingles in common always reach the similarity that links them.

Equal texts are one document here.  A document of which more than a fifth stands
nowhere else has no near-duplicate and leaves its buckets.  The others are
compared with a leader, not all with all.  What the leaders do not join is
compared where it shares a rare shingle: similar documents always share one of
their rarest, so no link between documents that are left is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketnet.llm.tables import stored
from basketnet.llm.words import BYTE_BASE, WORD_BASE, Chunk, Rolling, mixed, text_chunks, words_of
from basketnet.operators.communities import connected_components
from basketnet.session import ship_with_tasks

ship_with_tasks(__name__)

SHINGLE = 5
# Weights of shingles lie between 1 and 1.125.  With 80 of 100 shingles in common, and the others the heaviest,
# two documents have a weighted similarity of 80 / (80 + 20 * 1.125).
IDF_SHARE, TF_SHARE = 0.1, 0.025
SIMILARITY = 0.78
BANDS, ROWS = 16, 3
# Shingles are counted in a table of fixed size, so the rarest share a place and weigh alike at any corpus size.
PLACE_BITS = 18
SHINGLE_BITS = 44
RAREST = 1 / 512
DRAWS = 1 << 16
LEADER_ROUNDS = 2
GROUPS = 64


class Reader:
    """Turns chunks of texts into bags of shingles."""

    def __init__(self):
        self.letters, self.words = Rolling(BYTE_BASE), Rolling(WORD_BASE)

    def text_hashes(self, chunk: Chunk) -> np.ndarray:
        """A hash of all words of each document."""
        words = words_of(chunk, self.letters)
        first = np.searchsorted(words.docs, np.arange(len(chunk.offsets)))
        return self.words.spans(self.words.sums(words.hashes), first[:-1], first[1:])

    def bags(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Document, shingle and count, sorted by document and shingle; and a hash of all words of each document.

        A text of fewer than five words is one shingle; a text without words has none.
        """
        words = words_of(chunk, self.letters)
        sums, docs = self.words.sums(words.hashes), words.docs
        first = np.searchsorted(docs, np.arange(len(chunk.offsets)))
        whole = self.words.spans(sums, first[:-1], first[1:])
        starts = np.flatnonzero(docs[: -SHINGLE + 1] == docs[SHINGLE - 1 :]) if len(docs) >= SHINGLE else np.zeros(0, int)
        short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < SHINGLE))
        hashes = np.concatenate([self.words.spans(sums, starts, starts + SHINGLE), whole[short]])
        owners = np.concatenate([docs[starts], short]).astype(np.uint64)
        keys = np.sort((owners << np.uint64(SHINGLE_BITS)) | (hashes >> np.uint64(64 - SHINGLE_BITS)))
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
        counts = np.diff(np.append(new, len(keys)))
        keys = keys[new]
        shingles = keys & np.uint64((1 << SHINGLE_BITS) - 1)
        return (keys >> np.uint64(SHINGLE_BITS)).astype(np.int64), shingles, counts, whole


def place_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(SHINGLE_BITS - PLACE_BITS)).astype(np.int64)


def without_copies(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the first document of each text."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader()
        for batch in batches:
            whole = [np.zeros(0, np.uint64)] + [reader.text_hashes(chunk) for chunk in text_chunks(batch.column(1))]
            whole = pa.array(np.concatenate(whole).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), whole], ["doc_id", "text_hash"])

    docs = docs.select("doc_id", "text")
    rows = stored(docs.mapInArrow(hashes, "doc_id long, text_hash long"))
    firsts = rows.groupBy("text_hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    copies = rows.join(firsts.where("first_id < last_id"), "text_hash").where("doc_id > first_id")
    return docs.join(stored(copies.select("doc_id")), "doc_id", "left_anti")


def rarity(docs: DataFrame) -> np.ndarray:
    """How rare each place of the shingle table is, from 0 to 1, by the share of all distinct texts with a shingle there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, table, n = Reader(), np.zeros(1 << PLACE_BITS, np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for chunk in text_chunks(batch.column(0)):
                table += np.bincount(place_of(reader.bags(chunk)[1]), minlength=len(table))
        slices = [part.tobytes() for part in np.split(table, 64)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(64), pa.int32()), pa.array([n] * 64, pa.int64()), pa.array(slices, pa.binary())],
            ["slice", "docs", "counts"],
        )

    def add(key: tuple, tables: pa.Table) -> pa.Table:
        total = np.zeros((1 << PLACE_BITS) // 64, np.int64)
        for part in tables["counts"]:
            total += np.frombuffer(part.as_py(), np.int64)
        docs = sum(tables["docs"].to_pylist())
        return pa.table({"slice": [key[0].as_py()], "docs": [docs], "counts": [total.tobytes()]}, schema=fields)

    fields = pa.schema([("slice", pa.int32()), ("docs", pa.int64()), ("counts", pa.binary())])
    schema = "slice int, docs long, counts binary"
    counts = without_copies(docs).select("text").mapInArrow(count, schema).withColumn("part", F.spark_partition_id() % 64)
    counts = counts.groupBy("slice", "part").applyInArrow(add, schema).groupBy("slice").applyInArrow(add, schema)
    # 64 slices of fixed size, however many documents there are.
    rows = sorted(counts.collect())
    if not rows:
        return np.zeros(1 << PLACE_BITS)
    share = np.concatenate([np.frombuffer(row["counts"], np.int64) for row in rows]) / max(rows[0]["docs"], 1)
    return np.log(np.maximum(share, RAREST)) / np.log(RAREST)


def tf_idf(shingles: np.ndarray, counts: np.ndarray, rare: np.ndarray) -> np.ndarray:
    """The weights of a document's shingles: more for rare ones and a little more for repeated ones."""
    return 1 + IDF_SHARE * rare[place_of(shingles)] + TF_SHARE * (1 - 1 / counts)


def _draw_tables() -> tuple[np.ndarray, ...]:
    """Random numbers of the sampling scheme, looked up by hashed shingle: two gamma variables and a uniform one."""
    random = np.random.default_rng(5)
    step = random.gamma(2, 1, DRAWS)
    return tuple(x.astype(np.float32) for x in (step, random.uniform(0, 1, DRAWS), np.log(random.gamma(2, 1, DRAWS))))


def band_keys(docs: np.ndarray, shingles: np.ndarray, weights: np.ndarray, n_docs: int, tables) -> np.ndarray:
    """One key per document and band, from samples of its shingles.

    For each sample a shingle's weight is rounded down to a random grid, and the
    shingle with the smallest resulting time is drawn together with its grid
    point.  Documents without shingles get zeros.
    """
    step, shift, log_time = tables
    keys = np.zeros((n_docs, BANDS), np.uint64)
    if not len(docs):
        return keys
    first = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
    sizes = np.diff(np.append(first, len(docs)))
    log_weight = np.log(weights).astype(np.float32)
    spread = mixed(shingles)
    factors = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for sample, factor in enumerate(factors):
        at = (spread * factor) >> np.uint64(48)
        r, b = step[at], shift[at]
        grid = np.floor(log_weight / r + b)
        time = log_time[at] - r * (grid - b + 1)
        winners = np.flatnonzero(time == np.repeat(np.minimum.reduceat(time, first), sizes))
        winners = winners[np.searchsorted(winners, first)]
        drawn = mixed(spread[winners] + grid[winners].astype(np.int64).view(np.uint64) * np.uint64(WORD_BASE))
        band = sample // ROWS
        keys[docs[first], band] = mixed(keys[docs[first], band] + drawn + np.uint64(sample + 1))
    return keys


def sketches(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``text_hash`` (of its words) and ``bands`` of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, tables = Reader(), _draw_tables()
        for batch in batches:
            whole, bands = [np.zeros(0, np.uint64)], [np.zeros((0, BANDS), np.uint64)]
            for chunk in text_chunks(batch.column(1)):
                owners, shingles, counts, hashes = reader.bags(chunk)
                bands.append(band_keys(owners, shingles, tf_idf(shingles, counts, weights), len(hashes), tables))
                whole.append(hashes)
            bands = pa.array(np.concatenate(bands).ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.concatenate(whole).view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, len(bands) + 1, BANDS, dtype=np.int32), bands),
                ],
                ["doc_id", "text_hash", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, text_hash long, bands array<long>")


def similar(pairs: DataFrame, texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """The pairs ``u``, ``v`` whose texts have a weighted Jaccard similarity of at least 0.78."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader()

        def bags(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            keys, sizes, rows = [], [], []
            for chunk in text_chunks(column):
                owners, shingles, counts, _ = reader.bags(chunk)
                rows.append(owners + chunk.first)
                keys.append(mixed(shingles + mixed(rows[-1].astype(np.uint64) + np.uint64(1))))
                sizes.append(tf_idf(shingles, counts, weights))
            return tuple(map(np.concatenate, (keys, sizes, rows)))

        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                n = batch.num_rows
                (a_keys, a_sizes, a_rows), (b_keys, b_sizes, b_rows) = bags(batch.column(2)), bags(batch.column(3))
                _, a, b = np.intersect1d(a_keys, b_keys, assume_unique=True, return_indices=True)
                shared = np.bincount(a_rows[a], np.minimum(a_sizes[a], b_sizes[b]), minlength=n)
                total = np.bincount(a_rows, a_sizes, minlength=n) + np.bincount(b_rows, b_sizes, minlength=n)
                linked = shared >= SIMILARITY * (total - shared) - 1e-9
                yield batch.select([0, 1]).filter(pa.array(linked))

    texts = texts.select("doc_id", "text")
    both = pairs.join(texts.toDF("v", "v_text"), "v").join(texts.toDF("u", "u_text"), "u")
    return both.select("u", "v", "u_text", "v_text").mapInArrow(compare, "u long, v long")


def shingle_rows(texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """``shingle``, ``doc_id`` and ``weight`` of every shingle of every document."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader()
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for chunk in text_chunks(batch.column(1)):
                owners, shingles, counts, _ = reader.bags(chunk)
                columns = [shingles.view(np.int64), ids[chunk.first + owners], tf_idf(shingles, counts, weights)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["shingle", "doc_id", "weight"])

    return texts.select("doc_id", "text").mapInArrow(spread, "shingle long, doc_id long, weight double")


def shared_weight(texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """For each document, the weight of its shingles that only it has (``own``) and of the others (``shared``)."""
    rows = shingle_rows(texts, weights)
    single = (
        rows.groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"), F.sum("weight").alias("own"))
        .where(F.col("doc_id") == F.col("last"))
        .groupBy("doc_id")
        .agg(F.sum("own").alias("own"))
    )
    total = rows.groupBy("doc_id").agg(F.sum("weight").alias("total"))
    own = F.coalesce("own", F.lit(0.0))
    return total.join(single, "doc_id", "left").select("doc_id", own.alias("own"), (F.col("total") - own).alias("shared"))


def _can_link(a: str, b: str) -> Column:
    """Whether two documents could be similar enough, going by what no other document shares with them.

    They have at most the smaller shared weight in common, and together at
    least the larger one and all that is their own.
    """
    common = F.least(f"{a}.shared", f"{b}.shared")
    union = F.greatest(f"{a}.shared", f"{b}.shared") + F.col(f"{a}.own") + F.col(f"{b}.own")
    return common >= union * F.lit(SIMILARITY - 1e-6)


def rare_pairs(members: DataFrame, texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """Pairs ``u``, ``v`` of documents of different classes that may be similar.

    ``members`` has one row per document with ``class``, ``own`` and ``shared``.
    Each document lists its shingles from rare to common.  Similar documents have
    so much in common that a shingle of both stands within the first 22 % of the
    heavier one's weight and the first 13 % of the lighter one's.  Of those that
    meet there, most are told apart by how their weight is spread over 64 groups of
    shingles: two documents have at most the smaller weight of each group in common.
    """
    rows = stored(shingle_rows(texts.join(members.select("doc_id"), "doc_id", "left_semi"), weights))
    holders = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"))
    before = Window.partitionBy("doc_id").orderBy("holders", "shingle").rowsBetween(Window.unboundedPreceding, -1)
    listed = rows.join(holders, "shingle").withColumn("before", F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    total = F.col("own") + F.col("shared")
    listed = listed.where("holders > 1").join(members, "doc_id").withColumn("total", total)
    depth = F.col("before") / F.col("total") - 1e-6
    group = F.pmod("shingle", F.lit(GROUPS))
    spread = listed.groupBy("doc_id", group.alias("group")).agg(F.sum("weight").alias("weight")).groupBy("doc_id")
    spread = spread.agg(F.map_from_entries(F.collect_list(F.struct("group", "weight"))).alias("held"))
    weights_held = F.transform(F.sequence(F.lit(0), F.lit(GROUPS - 1)), lambda g: F.coalesce(F.try_element_at("held", g.cast("long")), F.lit(0.0)))
    listed = listed.join(stored(spread.select("doc_id", weights_held.alias("spread"))), "doc_id")
    heavy = listed.where(depth <= 1 - SIMILARITY)
    light = listed.where(depth <= 1 - 2 * SIMILARITY / (1 + SIMILARITY))
    ordered = F.struct("l.total", "l.doc_id") < F.struct("h.total", "h.doc_id")
    across = (F.col("l.shingle") == F.col("h.shingle")) & (F.col("l.class") != F.col("h.class")) & ordered
    common = F.aggregate(F.zip_with("l.spread", "h.spread", lambda a, b: F.least(a, b)), F.lit(0.0), lambda total, weight: total + weight)
    enough = common * (1 + SIMILARITY) >= (SIMILARITY - 1e-6) * (F.col("l.total") + F.col("h.total"))
    pairs = light.alias("l").join(heavy.alias("h"), across & _can_link("l", "h") & enough)
    return pairs.select(F.col("l.doc_id").alias("u"), F.col("h.doc_id").alias("v")).distinct()


def _joined(members: DataFrame, links: DataFrame) -> DataFrame:
    """Bucket members with the class that the links found so far give them."""
    classes = connected_components(links).select(F.col("id").alias("doc_id"), F.col("component").alias("class"))
    return members.drop("class").join(classes, "doc_id", "left").withColumn("class", F.coalesce("class", "doc_id"))


def _still_open(members: DataFrame) -> DataFrame:
    """Members of the buckets that hold more than one class."""
    mixed_buckets = members.groupBy("bucket").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a < b")
    return stored(members.join(mixed_buckets.select("bucket"), "bucket", "left_semi"))


def near_links(docs: DataFrame, bags: DataFrame, weights: np.ndarray) -> DataFrame:
    """Links ``u``, ``v`` that join all similar documents that share a bucket into one class.

    ``bags`` has ``doc_id`` and ``bands`` of the documents to compare, one for each text.
    """
    members = bags.select("doc_id", F.posexplode("bands").alias("band", "key"))
    members = members.select("doc_id", F.xxhash64("band", "key").alias("bucket"), F.col("doc_id").alias("class"))
    members = _still_open(members)
    texts = stored(docs.select("doc_id", "text").join(members.select("doc_id").distinct(), "doc_id", "left_semi"))
    shares = stored(shared_weight(texts, weights))
    enough = F.col("shared") >= (SIMILARITY - 1e-6) * (F.col("shared") + F.col("own"))
    shares = shares.where(enough)
    members = _still_open(members.join(shares, "doc_id"))
    links = members.select(F.col("doc_id").alias("u"), F.col("doc_id").alias("v")).limit(0)
    for turn in range(LEADER_ROUNDS):
        if members.isEmpty():
            return links
        # A member with little of its own leads, as it is the most like the others; another one each time.
        chance = F.pmod(F.xxhash64(F.lit(turn), "doc_id"), F.lit(1000)) if turn else F.lit(1)
        rank = (F.col("own") / F.col("shared") + 0.01) * chance
        member = F.struct(rank.alias("rank"), "doc_id", "class", "own", "shared")
        leaders = members.groupBy("bucket").agg(F.min(member).alias("leader")).select("bucket", "leader.*")
        pairs = members.alias("m").join(leaders.alias("l"), "bucket").where(F.col("m.class") != F.col("l.class"))
        pairs = pairs.where(_can_link("m", "l")).select(F.col("m.doc_id").alias("u"), F.col("l.doc_id").alias("v"))
        links = stored(links.unionByName(similar(pairs.distinct(), texts, weights)))
        members = _still_open(_joined(members, links))
    if members.isEmpty():
        return links
    members = stored(members.select("doc_id", "class", "own", "shared").distinct())
    return stored(links.unionByName(similar(rare_pairs(members, texts, weights), texts, weights)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document with its class of near-duplicates.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``class_id`` (smallest id of the class), ``class_size`` and
    ``kept`` (whether the document stands for its class).  Documents are in one
    class if a chain of links joins them.  Texts with equal words are always in
    one class, and so are all null, empty and blank texts.
    """
    weights = rarity(docs)
    bags = stored(sketches(docs, weights))
    firsts = stored(bags.groupBy("text_hash").agg(F.min("doc_id").alias("first_id")))
    distinct = bags.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    distinct = distinct.where(F.exists("bands", lambda key: key != 0)).dropDuplicates(["doc_id"])
    links = near_links(docs, distinct, weights)
    classes = connected_components(links).select(F.col("id").alias("first_id"), "component")
    named = firsts.join(classes, "first_id", "left").select(
        "text_hash", F.coalesce("component", "first_id").alias("class_id")
    )
    rows = bags.select("doc_id", "text_hash").join(named, "text_hash").select("doc_id", "class_id")
    sizes = rows.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return rows.join(sizes, "class_id").select(
        "doc_id", "class_id", "class_size", (F.col("doc_id") == F.col("class_id")).alias("kept")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents that stand for their class, with all their columns."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id").distinct(), "doc_id", "left_semi")
