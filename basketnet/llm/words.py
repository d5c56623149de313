"""Hashes of all words of a batch of texts, computed on whole byte buffers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from basketnet.session import ship_with_tasks

ship_with_tasks(__name__)

CHUNK_BYTES = 1 << 20
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F


class Chunk(NamedTuple):
    """Some whole documents of a batch: their bytes and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """The words of a chunk: hash, document (counted in the chunk) and first and last byte."""

    hashes: np.ndarray
    docs: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split a text column into runs of whole documents of about ``chunk_bytes``; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1)
        last = min(last, len(texts))
        yield Chunk(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Hashes of any spans of a sequence, from running sums of its values times powers of a base."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.zeros(0, np.uint64)

    def sums(self, values: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(values):
            size = 2 * len(values) + 1024
            self.up, self.down = powers(self.base, size), powers(self.inverse, size)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], out=sums[1:])
        return sums

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((sums[ends] - sums[starts]) * self.down[starts])


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def words_of(chunk: Chunk, rolling: Rolling, separators: np.ndarray = IS_SPACE) -> Words:
    """All words of a chunk; words are what stands between ``separators``, by default ASCII white space."""
    inside = ~separators[chunk.data]
    after, before = np.zeros_like(inside), np.zeros_like(inside)
    after[1:], before[:-1] = inside[:-1], inside[1:]
    filled = chunk.offsets[:-1] < chunk.offsets[1:]
    after[chunk.offsets[:-1][filled]] = False
    before[chunk.offsets[1:][filled] - 1] = False
    starts, ends = np.flatnonzero(inside & ~after), np.flatnonzero(inside & ~before) + 1
    hashes = rolling.spans(rolling.sums(BYTE_VALUES[chunk.data]), starts, ends)
    return Words(hashes, np.searchsorted(chunk.offsets, starts, side="right") - 1, starts, ends)
