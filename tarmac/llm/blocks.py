"""Whole-batch text scanning with numpy.

A column of texts is viewed as one flat UTF-8 byte buffer, so splitting into
words, hashing words and hashing runs of words are a few array operations per
batch instead of a Python loop per document.  Batches are cut into slices of
bounded size first; one document is never split, so a slice holds either at most
``SLICE_BYTES`` of text or a single longer document.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
# White space that separates words: the space and the ASCII controls tab to carriage return.
SPACES = (0x20, *range(0x09, 0x0E))
_MULTIPLIER = 0x9E3779B97F4A7C15


class Texts(NamedTuple):
    """Texts of one slice: ``data`` are their bytes, text i spans ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of one slice in order; text i owns words ``first[i]:first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def view(column: pa.Array) -> Texts:
    """The flat bytes of a string or binary column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(flat[at[0] : at[-1]], at - at[0]) if len(column) else Texts(flat[:0], np.zeros(1, np.int64))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Consecutive rows of the batches with about ``limit`` bytes of text each."""
    for batch in batches:
        offsets = view(batch.column(column)).offsets
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
            part = batch.slice(row, end - row)
            yield part, view(part.column(column))
            row = end


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Tables whose products are the powers ``0 .. n`` of ``base``: of the low 12 bits of the exponent and of the rest."""
    low = np.full(4096, np.uint64(base))
    high = np.full((n >> 12) + 1, np.uint64(pow(base, 4096, 1 << 64)))
    low[0] = high[0] = 1
    return np.cumprod(low), np.cumprod(high)


class Runs:
    """Hashes of any run of consecutive symbols, from prefix sums.

    The hash of symbols ``s .. e`` is a polynomial in an odd number modulo 2^64,
    finished by :func:`mix`; equal runs have equal hashes wherever they lie.
    """

    def __init__(self, symbols: np.ndarray, seed: int = 0):
        n = len(symbols)
        odd = int(mix(np.array([2 * seed + 1]))[0]) | 5
        low, high = _powers(odd, n)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((high[:, None] * low).ravel()[:n] * symbols, out=self.sums[1:])
        self.low, self.high = _powers(pow(odd, -1, 1 << 64), n)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        shifted = (self.sums[end] - self.sums[start]) * self.low[start & 4095] * self.high[start >> 12]
        return mix(shifted + (end - start).astype(np.uint64))


def byte_symbols(data: np.ndarray, seed: int = 0) -> np.ndarray:
    """A random-looking 64-bit number for each byte."""
    return mix(np.arange(256, dtype=np.uint64) * np.uint64(_MULTIPLIER) + np.uint64(2 * seed + 1))[data]


def split_words(texts: Texts, separators: Collection[int] = SPACES) -> Words:
    """Maximal runs of bytes other than the separators, by default white space."""
    data, offsets = texts
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(start, end, np.searchsorted(start, offsets))


def word_hashes(texts: Texts, words: Words, seed: int = 0) -> np.ndarray:
    return Runs(byte_symbols(texts.data, seed), seed).hash(words.start, words.end)


def windows(words: Words, size: int) -> np.ndarray:
    """Index of the first word of every window of ``size`` words that lies in one text."""
    at = np.arange(len(words.start))
    return at[at + size <= np.repeat(words.first[1:], np.diff(words.first))]


def shingles(texts: Texts, size: int = 5, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """``(owner, hash)`` of every run of ``size`` words; a text with fewer words has one run of them all."""
    words = split_words(texts)
    runs = Runs(word_hashes(texts, words, seed), seed + 1)
    at = windows(words, size)
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < size))
    start = np.concatenate([at, words.first[short]])
    end = np.concatenate([at + size, words.first[short + 1]])
    owner = np.concatenate([words.owner()[at], short])
    return owner, runs.hash(start, end)


def per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``mask`` over each text."""
    out = np.zeros(len(offsets) - 1, np.int64)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(mask, offsets[full], dtype=np.int32)
    return out


def covered(at: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` symbols lie in a window of ``size`` symbols starting at one of ``at``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + size, -1)
    return np.cumsum(change[:-1]) > 0


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    out = np.empty(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out
