"""Repeated byte strings by a depth-limited radix sort of suffixes.

Suffixes need to be ordered only as far as the shortest match to be removed.  The sort goes
from the most significant digit, a block of 64 bytes, to the least; after each pass,
suffixes alone in their group are done, and those that still share a group at the full
depth are exactly the repeated windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.blocks import Texts, per_text
from tarmac.llm.passages import Symbols, bytes_of, digests, remove_repeats

DIGIT = 64


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(order, number, shared)``: positions by key, each one's group number, and whether others are in its group."""
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.ones(len(keys) + 1, bool)
    new[1:-1] = ranked[1:] != ranked[:-1]
    return order, np.cumsum(new[:-1]).astype(np.uint64), ~(new[:-1] & new[1:])


def shifted(values: np.ndarray, step: int) -> np.ndarray:
    """The value ``step`` positions further on; 0 past the end."""
    out = np.zeros_like(values)
    out[:-step] = values[step:]
    return out


def digit_ranks(data: np.ndarray, width: int) -> np.ndarray:
    """Rank of the ``width`` bytes (a power of two) at each position."""
    rank, step = data, 1
    while step < width:
        if step < 8:  # up to 8 bytes fit into one number
            rank = (rank << np.uint64(8 * step)) | shifted(rank, step)
        else:
            rank = (rank << np.uint64(32)) | shifted(rank, step)
        step *= 2
        if step >= 8 or step == width:
            order, number, _ = groups(rank)
            rank = np.empty_like(number)
            rank[order] = number
    return rank


def repeated_windows(symbols: Symbols, once: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``size`` bytes in the segments ``once`` that occur again in the shard."""
    at = np.arange(len(symbols.value))
    at = at[at + size <= np.repeat(symbols.first[1:], np.diff(symbols.first))]
    digit = min(DIGIT, 1 << (size.bit_length() - 1))
    ranks = digit_ranks(symbols.value, digit)
    group = np.zeros(len(at), np.uint64)
    # The last digit may overlap the one before it.
    for depth in [*range(0, size - digit, digit), size - digit]:
        order, group, shared = groups((group << np.uint64(32)) | ranks[at + depth])
        at, group = at[order[shared]], group[shared]
    at = np.sort(at)
    segment = np.searchsorted(symbols.first, at, "right") - 1
    wanted = once[segment]
    at, segment = at[wanted], segment[wanted]
    # Neighbouring windows make one stretch.
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (segment[1:] != segment[:-1])
    start = np.flatnonzero(new)
    last = np.append(start[1:], len(at)) - 1
    return segment[start], at[start], at[last] + size if len(at) else at


def kept_bytes(texts: Texts, symbols: Symbols, removed: np.ndarray) -> pa.RecordBatch:
    first = np.zeros(len(removed), bool)
    first[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    starts = removed & (first | ~np.concatenate([[False], removed[:-1]])) if len(removed) else removed
    count, n_removed = np.diff(texts.offsets), per_text(removed, texts.offsets)
    bounds = np.concatenate([[0], np.cumsum(count - n_removed)])
    kept = texts.data[~removed].tobytes()
    return pa.RecordBatch.from_arrays(
        [pa.array(count), pa.array(n_removed), pa.array(per_text(starts, texts.offsets)), digests(kept[a:b] for a, b in zip(bounds, bounds[1:]))],
        ["n_bytes", "n_removed", "n_spans", "kept_sha256"],
    )


def repeated_byte_strings(docs: DataFrame, size: int = 200) -> DataFrame:
    """Remove every byte that lies in a string of ``size`` bytes occurring again in the corpus.

    Takes ``doc_id, text`` (other columns are ignored) and returns ``doc_id, n_bytes,
    n_removed, n_spans, kept_sha256``, one row per input row, over the UTF-8 bytes of the
    text; a null text counts as empty.  ``n_spans`` counts the removed stretches.  An
    occurrence in the same document, overlapping or not, or in a repeated row, counts;
    strings are judged on the input, so all their copies go.
    """
    return remove_repeats(
        docs, bytes_of, size, max(1, size // 5), repeated_windows, kept_bytes, "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    )
