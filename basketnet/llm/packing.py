"""Packing tokenized documents into fixed windows by minimum bin slack.

Documents are cut into full windows and one remainder each.  How many remainders
of each length exist is all that the plan needs: at most one count per length,
however large the corpus.  For the longest remainder left, a subset-sum search
over bit sets finds the multiset of other lengths that fills its window best.
That pattern is used as often as the counts allow, then the next is sought.
The pieces find their places by their number within their length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketnet.llm.tables import number_rows, stored
from basketnet.session import ship_with_tasks

ship_with_tasks(__name__)

WINDOW = 2048
END_OF_DOCUMENT = 1
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
# How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_encoder(ranks_file: str):
    """The byte-level BPE encoder of a rank file, whose next free id marks the end of a text."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


def token_pieces(docs: DataFrame, ranks_file: str, window: int = WINDOW, keep_ids: bool = False) -> DataFrame:
    """Tokenize whole documents and cut them every ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32``
    (of the ids as little-endian 32-bit integers) and ``doc_tokens``; with
    ``keep_ids`` also the ``ids``.  Each document ends with token 1, so a null
    or empty text gives one piece of one token.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(ranks_file)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows, kept = [], []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = encoder.encode(text.as_py() or "", allowed_special="all")
                    ids.append(END_OF_DOCUMENT)
                    ids = np.array(ids, dtype="<u4")
                    for start in range(0, len(ids), window):
                        piece = ids[start : start + window]
                        rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
                        if keep_ids:
                            kept.append(piece.astype(np.int32))
                columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                if keep_ids:
                    columns.append(pa.array(kept, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = PIECES + (", ids array<int>" if keep_ids else "")
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def fill_window(counts: Mapping[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length come closest to ``room`` without passing it.

    Bit ``t`` of a set says that some choice of pieces has ``t`` tokens.  One
    set per length is kept to find the choice again from its total.
    """
    reach, steps = 1, []
    for length in sorted((x for x, n in counts.items() if n and x <= room), reverse=True):
        steps.append((length, reach))
        left, chunk = min(counts[length], room // length), 1
        while left:
            chunk = min(chunk, left)
            reach |= reach << (chunk * length)
            left -= chunk
            chunk *= 2
        reach &= (1 << (room + 1)) - 1
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, earlier in reversed(steps):
        used = 0
        while not earlier >> (total - used * length) & 1:
            used += 1
        if used:
            chosen[length] = used
            total -= used * length
    return chosen


def plan_windows(counts: Mapping[int, int], window: int = WINDOW) -> list[tuple[int, dict[int, int]]]:
    """Patterns that use up all pieces: how often each is filled, and its pieces by length."""
    left = {length: n for length, n in counts.items() if n}
    plan = []
    while left:
        longest = max(left)
        left[longest] -= 1
        pattern = fill_window(left, window - longest)
        left[longest] += 1
        pattern[longest] = pattern.get(longest, 0) + 1
        times = min(left[length] // used for length, used in pattern.items())
        plan.append((times, pattern))
        for length, used in pattern.items():
            left[length] -= times * used
            if not left[length]:
                del left[length]
    return plan


def _places(plan: Sequence[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each pattern and length: the numbers of the pieces it takes and where they go."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for times, pattern in plan:
        offset = 0
        for length, used in sorted(pattern.items(), reverse=True):
            first = taken.get(length, 0)
            taken[length] = first + times * used
            rows.append((length, first, taken[length], used, sequence, offset))
            offset += used * length
        sequence += times
    return rows


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``window`` tokens.

    Takes ``doc_id``, ``start`` and ``length`` and keeps all other columns.
    Offsets in a sequence have no gaps; what is left of a window is padding.
    Repeated rows get a place each.  An empty table gives an empty result.
    """
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    schema = "length long, first long, last long, used long, sequence long, place long"
    # At most a few patterns per length, whatever the size of the corpus.
    places = F.broadcast(pieces.sparkSession.createDataFrame(_places(plan_windows(counts, window)), schema))
    numbered = number_rows(pieces, ["length"], ["doc_id", "start"], "number").alias("p")
    here = (
        (F.col("p.length") == F.col("w.length"))
        & (F.col("p.number") >= F.col("w.first"))
        & (F.col("p.number") < F.col("w.last"))
    )
    nth = F.col("p.number") - F.col("w.first")
    return numbered.join(places.alias("w"), here).select(
        *[F.col(f"p.{c}") for c in pieces.columns],
        (F.col("w.sequence") + F.floor(nth / F.col("w.used"))).alias("sequence_id"),
        (F.col("w.place") + nth % F.col("w.used") * F.col("p.length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, ranks_file: str | None = None, window: int = WINDOW, keep_ids: bool = False):
    """Tokenize and pack whole documents; see ``token_pieces`` and ``pack`` for the columns."""
    return pack(stored(token_pieces(docs, ranks_file or default_ranks_file(), window, keep_ids)), window)
