"""Removal of repeated passages by compacting a de Bruijn graph of word windows.

Every window of 20 consecutive words is an edge of the graph.  Neighbouring
windows that share their smallest group of six words form a path, which travels
as one row with the hash of all its words.  A path that occurs again in whole,
with no other path under the same word group, needs no closer look: its first
occurrence stays and the others go.  Where paths branch, a join brings back the
text at their source coordinates, and their windows are compared one by one.

Copies within a batch of documents are settled there.  What leaves a task holds
each path and each word group at most once per batch, so a passage that stands
in every document is no burden for the task that compares it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketnet.llm.words import BYTE_BASE, WORD_BASE, Rolling, mixed, text_chunks, words_of
from basketnet.session import ship_with_tasks

ship_with_tasks(__name__)

WINDOW = 20
GROUP = 6
SECOND_BASE = 0xD6E8FEB86659FD93
POSITION_BITS = 28
# A path whose fate is open, one that occurred earlier, one that branches, and a note that its word group branches.
PATH, REPEATED, BRANCHING, BRANCH_NOTE = range(4)
PATHS = "key long, content long, doc_id long, start int, n int, kind int"


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if reach < width else values


def seen_earlier(content: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether equal content stands at an earlier place (smaller document, then start) among the given ones."""
    order = np.lexsort((starts, docs, content))
    new = np.ones(len(order), bool)
    new[1:] = content[order[1:]] != content[order[:-1]]
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    earlier = np.empty(len(order), bool)
    earlier[order] = (docs[order] != docs[head]) | (starts[order] != starts[head])
    return earlier


def branches(keys: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Whether a key occurs with more than one content."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.append(True, keys[order[1:]] != keys[order[:-1]]))
    differ = np.minimum.reduceat(content[order], first) != np.maximum.reduceat(content[order], first)
    out = np.empty(len(keys), bool)
    out[order] = np.repeat(differ, np.diff(np.append(first, len(keys))))
    return out


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters, near, far = Rolling(BYTE_BASE), Rolling(WORD_BASE), Rolling(SECOND_BASE)
    low = np.uint64((1 << POSITION_BITS) - 1)
    for batch in batches:
        ids = batch.column(0).to_numpy()
        found = []
        for chunk in text_chunks(batch.column(1)):
            words = words_of(chunk, letters)
            n = len(words.hashes)
            if n < WINDOW:
                continue
            at = np.arange(n - GROUP + 1)
            groups = near.spans(near.sums(words.hashes), at, at + GROUP)
            smallest = window_minimum((groups & ~low) | at.astype(np.uint64), WINDOW - GROUP + 1) & low
            windows = np.flatnonzero(words.docs[: n - WINDOW + 1] == words.docs[WINDOW - 1 :])
            if not len(windows):
                continue
            smallest = smallest[windows].astype(np.int64)
            begins = np.append(True, (smallest[1:] != smallest[:-1]) | (windows[1:] != windows[:-1] + 1))
            begins = np.flatnonzero(begins)
            first, length = windows[begins], np.diff(np.append(begins, len(windows)))
            docs = words.docs[first]
            found.append(
                (
                    groups[smallest[begins]],
                    far.spans(far.sums(words.hashes), first, first + length + WINDOW - 1),
                    ids[chunk.first + docs],
                    first - np.searchsorted(words.docs, docs),
                    length,
                )
            )
        if not found:
            continue
        keys, content, docs, starts, lengths = map(np.concatenate, zip(*found))
        repeated = seen_earlier(content, docs, starts)
        kinds = np.where(repeated, REPEATED, PATH)
        fresh = np.flatnonzero(~repeated)
        branching = fresh[branches(keys[fresh], content[fresh])]
        kinds[branching] = BRANCHING
        notes = np.unique(keys[branching])
        # Neighbouring paths of one fate become one row and need no common place any more.
        settled = kinds != PATH
        joined = settled[1:] & (kinds[1:] == kinds[:-1]) & (docs[1:] == docs[:-1])
        joined &= starts[1:] == starts[:-1] + lengths[:-1]
        heads = np.flatnonzero(np.append(True, ~joined))
        lengths = np.add.reduceat(lengths, heads)
        keys = np.where(settled, mixed(docs.astype(np.uint64)), keys)[heads]
        none = np.zeros(len(notes), np.int64)
        columns = [
            np.concatenate([keys, notes]).view(np.int64),
            np.concatenate([content[heads].view(np.int64), none]),
            np.concatenate([docs[heads], none]),
            np.concatenate([starts[heads], none]).astype(np.int32),
            np.concatenate([lengths, none]).astype(np.int32),
            np.concatenate([kinds[heads], none + BRANCH_NOTE]).astype(np.int32),
        ]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["key", "content", "doc_id", "start", "n", "kind"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters, near, far = Rolling(BYTE_BASE), Rolling(WORD_BASE), Rolling(SECOND_BASE)
    for batch in batches:
        ids, spans = batch.column(0).to_numpy(), batch.column(2)
        owner = np.repeat(np.arange(len(ids)), spans.value_lengths().to_numpy())
        span_starts, span_lengths = (x.to_numpy() for x in spans.flatten().flatten())
        found = []
        for chunk in text_chunks(batch.column(1)):
            words = words_of(chunk, letters)
            mine = slice(*np.searchsorted(owner, [chunk.first, chunk.first + len(chunk.offsets) - 1]))
            lengths = span_lengths[mine].astype(np.int64)
            inner = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            starts = np.repeat(span_starts[mine], lengths) + inner
            docs = np.repeat(owner[mine], lengths)
            at = starts + np.searchsorted(words.docs, docs - chunk.first)
            hashes = [x.spans(x.sums(words.hashes), at, at + WINDOW).view(np.int64) for x in (near, far)]
            found.append((*hashes, ids[docs], starts))
        if found:
            key, content, docs, starts = map(np.concatenate, zip(*found))
            repeated = seen_earlier(content, docs, starts)
            key = np.where(repeated, mixed(docs.astype(np.uint64)).view(np.int64), key)
            kinds = np.where(repeated, REPEATED, PATH).astype(np.int32)
            columns = [key, content, docs, starts.astype(np.int32), np.ones(len(key), np.int32), kinds]
            yield pa.RecordBatch.from_arrays(
                list(map(pa.array, columns)), ["key", "content", "doc_id", "start", "n", "kind"]
            )


def _mark_repeats(paths: DataFrame) -> DataFrame:
    """Paths whose content stands at an earlier place become repeated."""
    same = Window.partitionBy("key", "content").orderBy("doc_id", "start")
    place = F.struct("doc_id", "start")
    later = (F.col("kind") == PATH) & (place != F.first(place).over(same))
    return paths.repartition("key").withColumn("kind", F.when(later, REPEATED).otherwise(F.col("kind")))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: (start, n) of the windows in it that also start earlier in the corpus."""
    texts = docs.select("doc_id", "text")
    group = Window.partitionBy("key")
    open_path = (F.col("kind") == PATH) & (
        (F.min("content").over(group) != F.max("content").over(group)) | (F.max("kind").over(group) == BRANCH_NOTE)
    )
    # Settled paths are spread by document; only open paths and notes share a key with others.
    paths = _mark_repeats(texts.mapInArrow(_paths, PATHS)).withColumn("open", open_path)
    paths = paths.where(F.col("open") | F.col("kind").isin(REPEATED, BRANCHING))
    span = F.struct("start", "n")
    unclear = paths.where(F.col("open") | (F.col("kind") == BRANCHING))
    unclear = unclear.groupBy("doc_id").agg(F.collect_list(span).alias("spans"))
    windows = _mark_repeats(texts.join(unclear, "doc_id").mapInArrow(_windows, PATHS))
    repeated = paths.where(F.col("kind") == REPEATED).select("doc_id", "start", "n")
    repeated = repeated.unionByName(windows.where(F.col("kind") == REPEATED).select("doc_id", "start", "n"))
    return repeated.groupBy("doc_id").agg(F.collect_list(span).alias("spans"))


def remove_repeated_passages(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Remove every word that a repeated window of 20 words covers.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Words are what
    stands between ASCII white space.  The first occurrence of a window stays:
    the one in the document with the smallest id, and there the first.
    Windows are judged on the input, not on what is left.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the
    kept words, joined by blanks, as UTF-8) and, with ``keep_text``, those
    words as ``text``.  Null and empty texts have no words.  Rows that repeat a
    ``doc_id`` with its text do not count as repetition of each other.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                n = len(words)
                if spans.is_valid:
                    starts, lengths = (x.to_numpy() for x in spans.values.flatten())
                    change = np.zeros(n + 1, np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + lengths + WINDOW - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                left = b" ".join(words)
                rows.append((n, n - len(words), hashlib.sha256(left).hexdigest(), left.decode() if keep_text else None))
            if rows:
                n_words, n_removed, digests, texts = zip(*rows)
                columns = [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digests)]
                names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
                if keep_text:
                    columns.append(pa.array(texts, pa.string()))
                    names.append("text")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + (", text string" if keep_text else "")
    return docs.select("doc_id", "text").join(repeated_spans(docs), "doc_id", "left").mapInArrow(cut, schema)
