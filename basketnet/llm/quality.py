"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad.  A line's features, those of its two
neighbours and the state of the line before decide how likely each state is.
Forward-backward sums give each line's probability of being good, and a
document's quality is their mean, weighted by line length.

Labels come per document, so training gives each line the label of its
document.  The model learns from a bounded sample of labelled documents and
scores every document in whole.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketnet.llm.words import BYTE_BASE, Chunk, Rolling, text_chunks, words_of
from basketnet.session import ship_with_tasks

ship_with_tasks(__name__)

# Byte classes: lower-case and non-ASCII letters, capitals, digits, white space,
# sentence marks, exclamation and question marks, other symbols, and UTF-8
# continuation bytes, which are no character of their own.
LETTER, CAPITAL, DIGIT, SPACE, MARK, SHOUT, SYMBOL, CONTINUED = range(8)


def _byte_classes() -> np.ndarray:
    kinds = np.full(256, SYMBOL, np.uint8)
    kinds[ord("a") : ord("z") + 1] = LETTER
    kinds[0xC0:] = LETTER
    kinds[0x80:0xC0] = CONTINUED
    kinds[ord("A") : ord("Z") + 1] = CAPITAL
    kinds[ord("0") : ord("9") + 1] = DIGIT
    kinds[[32, 9, 10, 11, 12, 13]] = SPACE
    kinds[list(b".,;:'\"()-")] = MARK
    kinds[list(b"!?")] = SHOUT
    return kinds


BYTE_CLASS = _byte_classes()


# Per line: shares of six kinds of characters and of two kinds of words, and two lengths.
LINE_FEATURES = 10


class Lines(NamedTuple):
    """Features of lines, their lengths in characters, and how many each document has."""

    features: np.ndarray
    sizes: np.ndarray
    per_doc: np.ndarray


class Model(NamedTuple):
    """Weights of the line features for the good state, and scores of each pair of states in a row."""

    weights: np.ndarray
    steps: np.ndarray


def lines_of(chunk: Chunk, rolling: Rolling) -> Lines:
    """Every document has at least one line, which may be empty."""
    breaks = np.flatnonzero(chunk.data == 10) + 1
    starts = np.sort(np.concatenate([chunk.offsets[:-1], breaks]))
    ends = np.append(starts[1:], len(chunk.data))
    docs = np.searchsorted(chunk.offsets[:-1], breaks - 1, side="right") - 1
    per_doc = 1 + np.bincount(docs, minlength=len(chunk.offsets) - 1)

    n = len(starts)
    line = np.repeat(np.arange(n), ends - starts)
    kinds = np.bincount(line * 8 + BYTE_CLASS[chunk.data], minlength=8 * n).reshape(n, 8).astype(float)
    size = kinds[:, :CONTINUED].sum(1)
    words = words_of(chunk, rolling)
    said_again = np.zeros(len(words.hashes), bool)
    said_again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.docs[1:] == words.docs[:-1])
    at = line[words.starts]
    n_words = np.bincount(at, minlength=n)
    again = np.bincount(at, said_again, minlength=n)
    # Symbols that stand alone, such as the separators of a list of links.
    alone = (words.ends - words.starts == 1) & (BYTE_CLASS[chunk.data[words.starts]] == SYMBOL)
    separators = np.bincount(at, alone, minlength=n)
    own = np.column_stack(
        [
            *(5 * kinds[:, k] / np.maximum(size, 1) for k in range(CAPITAL, CONTINUED)),
            5 * again / np.maximum(n_words, 1),
            5 * separators / np.maximum(n_words, 1),
            np.log1p(size) / 5,
            np.minimum(size / np.maximum(n_words, 1), 30) / 10,
        ]
    )
    # A neighbour that is missing counts as one like the line itself.
    first = np.zeros(n, bool)
    first[np.cumsum(per_doc) - per_doc] = True
    last = np.append(first[1:], True)
    before, after = own.copy(), own.copy()
    before[~first], after[~last] = own[np.flatnonzero(~first) - 1], own[np.flatnonzero(~last) + 1]
    return Lines(np.column_stack([np.ones(n), own, before, after]), size, per_doc)


def good_lines(model: Model, features: np.ndarray, per_doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of each pair of states in a row.

    All documents advance together, one line at a time, longest first.
    """
    good = 1 / (1 + np.exp(-np.clip(features @ model.weights, -30, 30)))
    own = np.column_stack([1 - good, good])
    step = np.exp(model.steps)
    order = np.argsort(-per_doc, kind="stable")
    first = (np.cumsum(per_doc) - per_doc)[order]
    active = np.searchsorted(-per_doc[order], -np.arange(per_doc.max(initial=0)), side="left")
    forward, backward = own.copy(), np.ones_like(own)
    forward /= forward.sum(1, keepdims=True)
    for t in range(1, len(active)):
        here = first[: active[t]] + t
        reached = (forward[here - 1] @ step) * own[here]
        forward[here] = reached / reached.sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        here = first[: active[t]] + t
        ahead = own[here] * backward[here]
        both = forward[here - 1][:, :, None] * step * ahead[:, None, :]
        pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
        reached = ahead @ step.T
        backward[here - 1] = reached / reached.sum(1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(1), pairs


def fit(features: np.ndarray, per_doc: np.ndarray, labels: np.ndarray, rounds: int = 300) -> Model:
    """Maximize the conditional likelihood of the line states by gradient steps with momentum scaling."""
    states = np.repeat(labels, per_doc)
    inner = np.repeat(labels, per_doc - 1)
    seen = np.diag([np.sum(inner == 0), np.sum(inner == 1)]).astype(float)
    n = max(len(states), 1)
    values = np.zeros(features.shape[1] + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for i in range(1, rounds + 1):
        model = Model(values[:-4], values[-4:].reshape(2, 2))
        good, pairs = good_lines(model, features, per_doc)
        slope = np.concatenate([features.T @ (states - good), (seen - pairs).ravel()]) / n - 1e-4 * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + 0.1 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return Model(values[:-4], values[-4:].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame, max_per_label: int = 3000) -> Model:
    """Fit the model on at most ``max_per_label`` documents of either label, drawn by hashed id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows without a
    quality are ignored.  Without labelled documents every score is one half.
    """
    labels = labels.select("doc_id", "quality")
    drawn = [
        labels.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_label) for q in (0, 1)
    ]
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")

    def measure(batches):
        rolling = Rolling(BYTE_BASE)
        for batch in batches:
            quality = batch.column(1).to_numpy(zero_copy_only=False)
            for chunk in text_chunks(batch.column(0)):
                lines = lines_of(chunk, rolling)
                ends = np.cumsum(lines.per_doc)
                rows = [lines.features[e - n : e].ravel() for e, n in zip(ends, lines.per_doc)]
                own = quality[chunk.first : chunk.first + len(rows)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, pa.int32()), pa.array(rows, pa.list_(pa.float64()))], ["quality", "features"]
                )

    sample = texts.select("text", F.col("quality").cast("int")).mapInArrow(measure, "quality int, features array<double>")
    sample = sample.toArrow()
    width = 1 + 3 * LINE_FEATURES
    features = np.concatenate([np.zeros(0), *(x.values.to_numpy() for x in sample["features"])]).reshape(-1, width)
    per_doc = np.array([len(x.values) // width for x in sample["features"]], dtype=int)
    return fit(features, per_doc, sample["quality"].to_numpy())


def quality(text: Column, model: Model) -> Column:
    """The quality of whole texts from 0 to 1; null counts as empty, which is one empty line."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rolling, scores = Rolling(BYTE_BASE), [np.zeros(0)]
        for chunk in text_chunks(texts):
            lines = lines_of(chunk, rolling)
            good, _ = good_lines(model, lines.features, lines.per_doc)
            doc = np.repeat(np.arange(len(lines.per_doc)), lines.per_doc)
            size = lines.sizes + 1
            scores.append(np.bincount(doc, good * size) / np.bincount(doc, size))
        return pa.array(np.clip(np.concatenate(scores), 0, 1), pa.float64())

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Documents that training leaves out, a third of all by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that has not seen the held-out third.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a
    score of one half on).  Repeated rows get the same score.
    """
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least one half, with all their columns."""
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(quality(F.col("text"), model) >= 0.5)
