"""Quality rules: keep documents whose letter and word usage looks like their language.

Every document gets two histograms: its characters by class (lower case, upper
case, digit, white space, line end, sentence marks, brackets and quotes, other
marks, non-ASCII) and its words by common word.  References are the summed
histograms of all documents of a language.  A document is rejected when the
Jensen-Shannon distance (base 2, 0 to 1) to its reference is above a threshold.
Small samples stray from any reference by chance, so the allowed distance grows
with ``noise / sqrt(n)`` and documents below a minimum length are not judged
by it.

Words are counted in a fixed number of hash bins, so the references have one
size whatever the corpus; the heaviest bins of a language are its common words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.blocks import (
    Runs,
    byte_symbols,
    covered,
    mix,
    per_text,
    repeated,
    slices,
    split_words,
    windows,
    word_hashes,
)

BINS = 4096
CLASSES = 9
SYMBOLS = b"#*$%&|<>"


def char_classes() -> np.ndarray:
    """Class of each byte; continuation bytes of a UTF-8 character have class -1."""
    out = np.full(256, 7)
    out[list(range(ord("a"), ord("z") + 1))] = 0
    out[list(range(ord("A"), ord("Z") + 1))] = 1
    out[list(range(ord("0"), ord("9") + 1))] = 2
    out[[0x20, 0x09, 0x0B, 0x0C, 0x0D]] = 3
    out[0x0A] = 4
    out[list(b".,;:?!'-")] = 5
    out[list(b'()[]{}"/')] = 6
    out[0x80:0xC0] = -1
    out[0xC0:] = 8
    return out


def histograms(texts, words) -> tuple[np.ndarray, np.ndarray]:
    """Characters by class per text, and the hash bin of every word (lower-cased ASCII, marks at its ends kept out)."""
    classes = char_classes()[texts.data]
    chars = np.stack([per_text(classes == k, texts.offsets) for k in range(CLASSES)], axis=1)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    letter = np.zeros(256, bool)
    letter[97:123] = letter[65:91] = letter[128:] = True
    symbols = np.where(letter[texts.data], byte_symbols(lower[texts.data]), np.uint64(0))
    return chars, (Runs(symbols).hash(words.start, words.end) % np.uint64(BINS)).astype(np.int64)


def _language(batch: pa.RecordBatch) -> list[str]:
    return [x or "" for x in batch.column("lang").to_pylist()]


def language_references(docs: DataFrame) -> DataFrame:
    """``(lang, chars, words)``: histograms summed over all documents of each language.

    Each task sends one row per language it met.  A missing language counts as ''.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch, texts in slices(batches):
            words = split_words(texts)
            chars, bins = histograms(texts, words)
            names, index = np.unique(np.array(_language(batch), object), return_inverse=True)
            used = np.bincount(index[words.owner()] * BINS + bins, minlength=len(names) * BINS).reshape(-1, BINS)
            for k, name in enumerate(names):
                total[name] = total.get(name, 0) + np.concatenate([chars[index == k].sum(0), used[k]])
        if total:
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(list(total), CLASSES + BINS), pa.string()),
                    pa.array(np.tile(np.arange(CLASSES + BINS), len(total)), pa.int32()),
                    pa.array(np.concatenate(list(total.values())), pa.int64()),
                ],
                ["lang", "bin", "n"],
            )

    counts = docs.select("lang", "text").mapInArrow(count, "lang string, bin int, n bigint")
    return counts.groupBy("lang", "bin").agg(F.sum("n").alias("n"))


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance between each row of counts ``p`` and the row of ``q`` beside it."""
    p = p / np.maximum(p.sum(1, keepdims=True), 1)
    q = q / np.maximum(q.sum(1, keepdims=True), 1)
    m = (p + q) / 2

    def part(a):
        return np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(m > 0, m, 1)), 0).sum(1)

    return np.sqrt(np.maximum((part(p) + part(q)) / 2, 0))


def quality_rules(
    docs: DataFrame,
    max_char_distance: float = 0.2,
    max_word_distance: float = 0.43,
    noise: float = 0.7,
    min_judged_words: int = 30,
    common_words: int = 40,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Per document, its surface counts and whether it is kept.

    Takes ``doc_id, text, lang`` (other columns are ignored) and returns
    ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, char_distance, word_distance``, one row per input row.
    A document fails at once with fewer than ``min_words`` words or more than
    ``max_repeat_percent`` percent of its words in 8-word windows that occur twice
    in it.  A null or empty text has no words and fails; a null language has
    a reference of its own; distances are null below ``min_judged_words``.

    The references hold one histogram per language and travel to the tasks with
    the function; the number of languages bounds their size.
    """
    rows = language_references(docs).collect()
    reference: dict[str, np.ndarray] = {}
    for lang, position, n in rows:
        reference.setdefault(lang, np.zeros(CLASSES + BINS, np.int64))[position] = n
    common = {k: np.argsort(-v[CLASSES:], kind="stable")[:common_words] for k, v in reference.items()}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_symbol = np.zeros(256, bool)
        is_symbol[list(SYMBOLS)] = True
        for batch, texts in slices(batches):
            data, offsets = texts
            words = split_words(texts)
            owner = words.owner()
            n_words = np.diff(words.first)
            n = len(offsets) - 1
            # Characters inside words: all but white space and UTF-8 continuation bytes.
            inside = np.cumsum(np.bincount(words.start, minlength=len(data) + 1) - np.bincount(words.end, minlength=len(data) + 1))[:-1]
            word_chars = per_text((inside > 0) & ((data & 0xC0) != 0x80), offsets)
            # Lines: equal keys of one text beyond the first are duplicates.
            edges = np.zeros(len(data) + 1, bool)
            edges[offsets] = True
            breaks = np.flatnonzero(data == 10)
            start = np.unique(np.concatenate([np.flatnonzero(edges)[:-1] if len(data) else [], breaks + 1]).astype(np.int64))
            start = start[start < len(data)]
            end = np.concatenate([start[1:], [len(data)]]).astype(np.int64)[: len(start)]
            end = end - ((end > start) & (data[np.maximum(end - 1, 0)] == 10))
            holds = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
            start, end = start[holds], end[holds]
            text_of = np.searchsorted(offsets, start, "right") - 1
            key = Runs(byte_symbols(data)).hash(start, end) ^ mix(text_of.astype(np.uint64) + np.uint64(1))
            order = np.argsort(key)
            again = np.flatnonzero(key[order][1:] == key[order][:-1]) + 1
            n_dup_lines = np.bincount(text_of[order[again]], minlength=n)
            # Words in 8-word windows that occur twice in their text.
            at = windows(words, 8)
            key = Runs(word_hashes(texts, words), 1).hash(at, at + 8) ^ mix(owner[at].astype(np.uint64) + np.uint64(1))
            n_repeat = per_text(covered(at[repeated(key)], 8, len(owner)), words.first)
            base_failed = (n_words < min_words) | (100 * n_repeat > max_repeat_percent * n_words)

            chars, bins = histograms(texts, words)
            langs = np.array(_language(batch), object)
            char_distance, word_distance = np.full(n, np.nan), np.full(n, np.nan)
            for lang in set(langs):
                own = langs == lang
                ref, top = reference[lang], common[lang]
                place = np.full(BINS, len(top))
                place[top] = np.arange(len(top))
                number = np.cumsum(own) - 1
                mine = own[owner]
                used = np.bincount(number[owner[mine]] * (len(top) + 1) + place[bins[mine]], minlength=own.sum() * (len(top) + 1)).reshape(-1, len(top) + 1)
                whole = np.concatenate([ref[CLASSES:][top], [ref[CLASSES:].sum() - ref[CLASSES:][top].sum()]])
                char_distance[own] = distance(chars[own], ref[None, :CLASSES])
                word_distance[own] = distance(used, whole[None, :])
            slack = noise / np.sqrt(np.maximum(n_words, 1))
            judged = n_words >= min_judged_words
            strange = judged & ((char_distance > max_char_distance + slack) | (word_distance > max_word_distance + slack))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    *(pa.array(x, pa.int64()) for x in (n_words, word_chars, per_text(is_symbol[data], offsets), n_dup_lines, n_repeat)),
                    pa.array(base_failed),
                    pa.array(~base_failed & ~strange),
                    pa.array(char_distance, mask=~judged),
                    pa.array(word_distance, mask=~judged),
                ],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "char_distance", "word_distance"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "lang").mapInArrow(
        judge,
        f"doc_id {id_type}, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "base_failed boolean, kept boolean, char_distance double, word_distance double",
    )
