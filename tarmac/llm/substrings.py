"""Substring de-duplication with compressed FM-indexes.

Each shard of candidate passages gets an FM-index: the Burrows-Wheeler transform of its
words in a wavelet matrix of packed bits.  Passages are streamed through it from their
ends backwards.  At each step the index tells how often the words read so far occur in
the shard, which gives the passage's matching statistics; stretches of at least
``size`` words with another occurrence are reported.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.blocks import Texts, per_text
from tarmac.llm.passages import Symbols, digests, remove_repeats, words_of


class BitRanks:
    """Packed bits with a running count per 64 of them."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 + -len(bits) % 64, bool)), bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, end: np.ndarray) -> np.ndarray:
        """Set bits before each position."""
        word = end >> 6
        mask = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FmIndex:
    """Counts the occurrences of symbol strings in a text by backward search.

    ``text`` holds symbols from 1 up, with 0 after every passage.
    """

    def __init__(self, text: np.ndarray):
        self.size = len(text)
        ends = text == 0
        # Rank of every suffix, by doubling the compared length; each 0 ranks for itself, so all end up different.
        rank = np.where(ends, np.cumsum(ends) - 1, text + ends.sum()).astype(np.uint64)
        step = 1
        while True:
            following = np.zeros_like(rank)
            following[:-step] = rank[step:]
            values, rank = np.unique((rank << np.uint64(32)) | following, return_inverse=True)
            rank = rank.astype(np.uint64)
            if len(values) == len(text):
                break
            step *= 2
        order = np.empty(len(text), np.int64)
        order[rank.astype(np.int64)] = np.arange(len(text))
        level = text[order - 1]
        highest = int(text.max())
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=highest + 1))])
        self.levels = []
        for bit in reversed(range(highest.bit_length())):
            ones = (level >> bit) & 1 == 1
            self.levels.append((bit, BitRanks(ones), len(level) - int(ones.sum())))
            level = np.concatenate([level[~ones], level[ones]])
        symbols = np.arange(highest + 1)
        self.origin = self._descend(symbols, np.zeros(highest + 1, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ranks, zeros in self.levels:
            ones = ranks.ones(at)
            at = np.where((symbol >> bit) & 1 == 1, zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the strings with ``symbol`` put before them."""
        base = self.smaller[symbol] - self.origin[symbol]
        both = self._descend(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        return base + both[: len(symbol)], base + both[len(symbol) :]


def repeated_stretches(symbols: Symbols, once: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of at least ``size`` symbols of the segments ``once`` that occur again in the shard."""
    length = np.diff(symbols.first)
    _, code = np.unique(symbols.value, return_inverse=True)
    text = np.zeros(len(code) + len(length), np.int64)
    shift = np.repeat(np.arange(len(length)), length)
    text[np.arange(len(code)) + shift] = code + 1
    index = FmIndex(text)

    lane = np.flatnonzero(once)
    start = symbols.first[lane] + lane
    end = start + length[lane]
    at, low, high = end.copy(), np.zeros(len(lane), np.int64), np.full(len(lane), index.size)
    found = []
    while len(lane):
        new_low, new_high = index.extend(text[at - 1], low, high)
        again = new_high - new_low > 1
        at = at - again
        stop = ~again | (at == start)
        report = stop & (end - at >= size)
        found.append(np.stack([lane[report], at[report] - lane[report], end[report] - lane[report]]))
        # The next window that may be repeated: one further left than the stretch, or without the last symbol.
        end = np.where(stop, np.where(report, at - 1 + size, end - 1), end)
        done = (end - start < size) | (stop & again)
        low, high = np.where(stop, 0, new_low), np.where(stop, index.size, new_high)
        at = np.where(stop, end, at)
        lane, start, end, at, low, high = (x[~done] for x in (lane, start, end, at, low, high))
    segment, first, last = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    return segment, first, last


def kept_words(texts: Texts, symbols: Symbols, repeated: np.ndarray) -> pa.RecordBatch:
    data = texts.data.tobytes()
    words = [data[a:b] for a, b in zip(symbols.start[~repeated], symbols.end[~repeated])]
    removed = per_text(repeated, symbols.first)
    count = np.diff(symbols.first)
    bounds = np.concatenate([[0], np.cumsum(count - removed)])
    kept = (b" ".join(words[a:b]) for a, b in zip(bounds, bounds[1:]))
    return pa.RecordBatch.from_arrays([pa.array(count), pa.array(removed), digests(kept)], ["n_words", "n_removed", "kept_sha256"])


def repeated_word_passages(docs: DataFrame, size: int = 35) -> DataFrame:
    """Remove every word that lies in a passage of ``size`` words occurring again in the corpus.

    Takes ``doc_id, text`` (other columns are ignored) and returns ``doc_id, n_words,
    n_removed, kept_sha256``, one row per input row; the digest is of the kept words joined
    by spaces.  Words are runs of characters other than white space, compared as they are;
    a null or empty text has none.  An occurrence in the same document, or in a repeated
    row, counts; passages are judged on the input, so all their copies go.
    """
    return remove_repeats(
        docs, words_of, size, max(1, size // 4), repeated_stretches, kept_words, "n_words bigint, n_removed bigint, kept_sha256 string"
    )
