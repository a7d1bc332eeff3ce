"""Passages that occur more than once in a corpus, found without comparing texts pairwise.

A passage is a window of ``size`` symbols (words or bytes).  Its anchor is the run of
``gram`` symbols with the smallest hash in it, so equal windows have equal anchors
wherever they stand.  Consecutive windows with the same anchor form a segment, and
only segments whose anchor occurs again can hold a repeated window.  Equal segments
are counted by digest.  The distinct ones go, with their text, to the shard of
their anchor, where an index decides about every window.  Where a very common passage
gives one anchor more segments than a shard holds, these are cut into fewer
windows with longer anchors until they fit.

The anchors need a few bytes for every dozen words, so most of a corpus is never
shuffled for the search, and exact copies of a text are indexed once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.blocks import Runs, Texts, mix, slices, split_words, view, word_hashes
from tarmac.sources.tables import fresh_location

# Symbols indexed together in one shard.
SHARD_SYMBOLS = 1 << 20
# Text taken at once: where every byte is a symbol, the arrays over them take about 80 times as much.
SLICE_BYTES = 1 << 19
PLACE_BITS = 24


class Symbols(NamedTuple):
    """Symbols of several texts: text i owns ``first[i]:first[i + 1]``; a symbol spans bytes ``start:end``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    value: np.ndarray


def words_of(texts: Texts) -> Symbols:
    words = split_words(texts)
    return Symbols(words.first, words.start, words.end, word_hashes(texts, words))


def bytes_of(texts: Texts) -> Symbols:
    at = np.arange(len(texts.data) + 1)
    return Symbols(texts.offsets, at[:-1], at[1:], texts.data.astype(np.uint64))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[: n - width + 1], forward[width - 1 : n])


def segments(symbols: Symbols, size: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, digest, first window, number of windows, place of the anchor)`` of all segments, in order."""
    n = len(symbols.value)
    if n < size:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    runs = Runs(symbols.value, 3)
    at = np.arange(n - gram + 1)
    grams = runs.hash(at, at + gram)
    # The place in the low bits separates equal grams and tells which one is the anchor; the leftmost wins.
    low = np.uint64((1 << PLACE_BITS) - 1)
    smallest = sliding_minimum((grams & ~low) | (at.astype(np.uint64) & low), size - gram + 1)
    window = np.arange(n - size + 1)
    window = window[window + size <= np.repeat(symbols.first[1:], np.diff(symbols.first))[: len(window)]]
    chosen = smallest[window]
    new = np.ones(len(window), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (window[1:] != window[:-1] + 1)
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, len(window)))
    first = window[start]
    place = first + ((chosen[start] - first.astype(np.uint64)) & low).astype(np.int64)
    return grams[place], runs.hash(first, first + count + size - 1), first, count, place


def lengthen_anchors(symbols: Symbols, size: int, gram: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut segments into blocks of at most ``width`` windows: ``(anchor, digest, first window, number of windows)``.

    A window's block follows from how far its old anchor lies from its start, so equal
    windows fall into equal blocks.  The new anchor is all that the windows of a block share.
    """
    _, _, first, count, place = segments(symbols, size, gram)
    segment = np.repeat(np.arange(len(first)), count)
    window = first[segment] + np.arange(len(segment)) - np.repeat(np.cumsum(count) - count, count)
    block = (place[segment] - window) // width
    new = np.ones(len(window), bool)
    new[1:] = (block[1:] != block[:-1]) | (segment[1:] != segment[:-1])
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, len(window)))
    first, block, place = window[start], block[start], place[segment[start]]
    runs = Runs(symbols.value, 5)
    shared = runs.hash(place - block * width, place - (block + 1) * width + 1 + size)
    return mix(shared + block.astype(np.uint64)), runs.hash(first, first + count + size - 1), first, count


def split_crowded(
    pieces: DataFrame, symbols_of: Callable[[Texts], Symbols], size: int, gram: int, limit: int
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Segments whose anchors have too many of them for one shard, as ones that fit.

    Takes and returns ``anchor, row, first, once, piece``, and returns besides them the
    stretches ``row, first, end`` found to be repeated on the way.  Blocks of one
    window are their own anchors, so the last step leaves none over.
    """
    schema = "anchor bigint, digest bigint, row bigint, first int, n int, once boolean, piece binary"
    fitting, repeated, width = [], [], size - gram + 1
    while width > 1:
        width = -(-width // 4)

        def cut(batches: Iterator[pa.RecordBatch], width: int = width) -> Iterator[pa.RecordBatch]:
            for batch, texts in slices(batches, "piece", SLICE_BYTES):
                symbols = symbols_of(texts)
                anchor, digest, first, count = lengthen_anchors(symbols, size, gram, width)
                source = np.searchsorted(symbols.first, first, "right") - 1
                data = texts.data.tobytes()
                ends = zip(symbols.start[first], symbols.end[first + count + size - 2])
                old = batch.select(["row", "first", "once"]).take(pa.array(source))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor.astype(np.int64)),
                        pa.array(digest.astype(np.int64)),
                        old.column("row"),
                        pa.array(old.column("first").to_numpy() + first - symbols.first[source], pa.int32()),
                        pa.array(count, pa.int32()),
                        old.column("once"),
                        pa.array([data[a:b] for a, b in ends], pa.binary()),
                    ],
                    ["anchor", "digest", "row", "first", "n", "once", "piece"],
                )

        blocks = pieces.mapInArrow(cut, schema).checkpoint()
        counts = blocks.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("uses"), F.min(F.struct("row", "first")).alias("at"))
        sizes = counts.groupBy("anchor").agg(F.count(F.lit(1)).alias("distinct"))
        counted = blocks.join(counts, ["anchor", "digest"])
        repeated.append(counted.where("uses > 1").select("row", "first", (F.col("first") + F.col("n") + size - 1).alias("end")))
        left = counted.where(F.struct("row", "first") == F.col("at")).withColumn("once", F.col("once") & (F.col("uses") == 1))
        left = left.join(sizes.where(F.col("distinct") > 1), "anchor").checkpoint()
        crowded = F.col("distinct") * (size + width) > limit
        fitting.append(left.where(~crowded).select("anchor", "row", "first", "once", "piece"))
        pieces = left.where(crowded)
        if pieces.isEmpty():
            break
    return fitting, repeated


def remove_repeats(
    docs: DataFrame,
    symbols_of: Callable[[Texts], Symbols],
    size: int,
    gram: int,
    repeated_windows: Callable[[Symbols, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]],
    summarise: Callable[[Texts, Symbols, np.ndarray], pa.RecordBatch],
    summary: str,
) -> DataFrame:
    """Mark every symbol that lies in a window occurring more than once.

    ``repeated_windows(symbols, once, size)`` is the index: given the segments of a shard
    and which of them occur once, it returns ``(segment, first, end)`` of the repeated
    stretches in those.  ``summarise(texts, symbols, repeated)`` makes the result columns
    of the schema ``summary``.  Returns ``doc_id`` and these, one row per row of ``docs``.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, limit=SLICE_BYTES):
            symbols = symbols_of(texts)
            anchor, digest, first, count, _ = segments(symbols, size, gram)
            text = np.searchsorted(symbols.first, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor.astype(np.int64)),
                    pa.array(digest.astype(np.int64)),
                    batch.column("row").take(pa.array(text)),
                    pa.array(first - symbols.first[text], pa.int32()),
                    pa.array(count, pa.int32()),
                ],
                ["anchor", "digest", "row", "first", "n"],
            )

    path = fresh_location(spark, "segments")
    docs.select("text", "row").mapInArrow(cut, "anchor bigint, digest bigint, row bigint, first int, n int").write.parquet(path)
    found = spark.read.parquet(path)
    again = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("uses")).where(F.col("uses") > 1).select("anchor").checkpoint()
    found = found.join(again, "anchor").checkpoint()
    distinct = found.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("uses"), F.min(F.struct("row", "first", "n")).alias("at")
    ).checkpoint()
    copied = distinct.where(F.col("uses") > 1).select("anchor", "digest")
    whole = found.join(copied, ["anchor", "digest"]).select("row", "first", (F.col("first") + F.col("n") + size - 1).alias("end"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, limit=SLICE_BYTES):
            symbols = symbols_of(texts)
            lists = batch.column("wanted")
            parts = lists.flatten()
            text = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(lists.offsets)))
            first = parts.field("first").to_numpy() + symbols.first[text]
            start, end = symbols.start[first], symbols.end[first + parts.field("n").to_numpy() + size - 2]
            data = texts.data.tobytes()
            piece = pa.array([data[a:b] for a, b in zip(start, end)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [parts.field("anchor"), batch.column("row").take(pa.array(text)), parts.field("first"), parts.field("once"), piece],
                ["anchor", "row", "first", "once", "piece"],
            )

    def wanted_of(chosen: DataFrame) -> DataFrame:
        wanted = chosen.select("at.*", "anchor", (F.col("uses") == 1).alias("once"))
        return wanted.groupBy("row").agg(F.collect_list(F.struct("anchor", "first", "n", "once")).alias("wanted"))

    def pieces_of(wanted: DataFrame) -> DataFrame:
        # With the same columns as in the last join, so that the texts are shuffled once for both.
        return docs.join(wanted, "row").mapInArrow(extract, "anchor bigint, row bigint, first int, once boolean, piece binary")

    sizes = distinct.groupBy("anchor").agg(F.sum(F.col("at.n") + size).alias("symbols"))
    crowded = F.col("symbols") > SHARD_SYMBOLS
    n_symbols, n_crowded = sizes.agg(F.sum("symbols"), F.count_if(crowded)).first()
    n_shards = 1 + (n_symbols or 0) // SHARD_SYMBOLS
    if n_crowded:
        crowd = sizes.where(crowded).select("anchor").checkpoint()
        # As a stored table its size is known, so that a small one is broadcast and the texts are not shuffled for it.
        path = fresh_location(spark, "crowded")
        wanted_of(distinct.join(crowd, "anchor")).write.parquet(path)
        fitting, repeated = split_crowded(pieces_of(spark.read.parquet(path)), symbols_of, size, gram, SHARD_SYMBOLS)
        pieces = reduce(DataFrame.unionByName, fitting, pieces_of(wanted_of(distinct.join(crowd, "anchor", "left_anti"))))
        whole = reduce(DataFrame.unionByName, repeated, whole)
    else:
        pieces = pieces_of(wanted_of(distinct))

    def index(table: pa.Table) -> pa.Table:
        symbols = symbols_of(view(table.column("piece")))
        once = table.column("once").to_numpy()
        segment, first, end = repeated_windows(symbols, once, size)
        offset = table.column("first").to_numpy()[segment] - symbols.first[segment]
        return pa.table(
            {
                "row": table.column("row").take(pa.array(segment)),
                "first": pa.array(first + offset, pa.int32()),
                "end": pa.array(end + offset, pa.int32()),
            }
        )

    shard = F.pmod(F.xxhash64("anchor"), F.lit(n_shards))
    partial = pieces.groupBy(shard.alias("shard")).applyInArrow(index, "row bigint, first int, end int")
    spans = whole.unionByName(partial).groupBy("row").agg(F.collect_set(F.struct("first", "end")).alias("spans"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, limit=SLICE_BYTES):
            symbols = symbols_of(texts)
            lists = batch.column("spans")
            parts = lists.flatten()
            text = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(lists.offsets)))
            change = np.zeros(len(symbols.value) + 1, np.int64)
            np.add.at(change, parts.field("first").to_numpy() + symbols.first[text], 1)
            np.add.at(change, parts.field("end").to_numpy() + symbols.first[text], -1)
            result = summarise(texts, symbols, np.cumsum(change[:-1]) > 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *result.columns], ["doc_id", *result.schema.names])

    none = F.array().cast("array<struct<first:int,end:int>>")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(spans, "row", "left").select("doc_id", "text", F.coalesce("spans", none).alias("spans")).mapInArrow(
        apply, f"doc_id {id_type}, {summary}"
    )


def digests(parts: Iterator[bytes]) -> pa.Array:
    return pa.array([hashlib.sha256(part).hexdigest() for part in parts], pa.string())
