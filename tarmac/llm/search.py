"""Ranked lexical search with hashed max-sketches.

A document's sketch is a short vector: each term adds its impact (how much its frequency
weighs in a document of that length) to the coordinate that the term hashes to, and a
coordinate keeps the largest impact.  For a query, the sum of its terms' weights times
their coordinates is then never below the document's true score.  One matrix product
gives these bounds for a batch of documents and all queries.  Documents are scored
exactly in descending order of their bounds, until no bound reaches the lowest score
among the best found so far.

Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z
are lower-cased.  They are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.blocks import Texts, slices, split_words, word_hashes
from tarmac.sources.tables import fresh_location, shared_dir

SEPARATORS = [b for b in range(128) if not chr(b).isalnum()]
# Queries and query terms handled in one pass over the documents, and documents in one batch.
BLOCK_QUERIES = 1024
BLOCK_TERMS = 1 << 20
BATCH_DOCS = 1024
PAIRS = 1 << 16
# Above the relative rounding error of a bound in single precision.
SLACK = np.float32(1.00001)


class Queries(NamedTuple):
    """A block of queries; query i has the terms ``vocabulary[terms[first[i]:first[i + 1]]]``, each with its weight."""

    vocabulary: np.ndarray
    first: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class Best:
    """The ``k`` highest scores of each query so far; equal scores by ascending document id."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.scores = np.zeros((n_queries, k), np.int64)
        self.docs = np.full((n_queries, k), np.iinfo(np.int64).max)

    def least(self) -> np.ndarray:
        """The score that a document must reach to enter."""
        return np.maximum(self.scores[:, -1], 1)

    def add(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        touched = np.unique(query)
        rows = np.concatenate([np.repeat(touched, self.k), query])
        docs = np.concatenate([self.docs[touched].ravel(), doc])
        scores = np.concatenate([self.scores[touched].ravel(), score])
        order = np.lexsort((docs, -scores, rows))
        rows, docs, scores = rows[order], docs[order], scores[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        top = place < self.k
        self.scores[rows[top], place[top]] = scores[top]
        self.docs[rows[top], place[top]] = docs[top]


def text_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(owner, term, count)``: the text and hash of every term, and each text's number of terms."""
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A") : ord("Z") + 1] += 32
    texts = Texts(lower[texts.data], texts.offsets)
    words = split_words(texts, SEPARATORS)
    return words.owner(), word_hashes(texts, words).view(np.int64), np.diff(words.first)


def frequencies(owner: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ``(owner, term)`` in that order, and how often each occurs."""
    order = np.lexsort((term, owner))
    owner, term = owner[order], term[order]
    new = np.ones(len(term), bool)
    new[1:] = (term[1:] != term[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return owner[at], term[at], np.diff(np.append(at, len(term)))


def document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(term, n_docs, n_terms)`` per slice; the row without a term has the documents and terms of the whole slice."""
    for _, texts in slices(batches):
        owner, term, count = text_terms(texts)
        term, n_docs = np.unique(frequencies(owner, term)[1], return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([pa.array(term, pa.int64()), pa.nulls(1, pa.int64())]),
                pa.array(np.append(n_docs, np.count_nonzero(count)), pa.int64()),
                pa.array(np.append(np.zeros(len(term), np.int64), count.sum()), pa.int64()),
            ],
            ["term", "n_docs", "n_terms"],
        )


def query_terms(queries: DataFrame) -> DataFrame:
    """Distinct ``(item_id, term)``."""
    item_type = queries.schema["item_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            owner, term, _ = text_terms(texts)
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(owner)), pa.array(term)], ["item_id", "term"])

    return queries.select("item_id", "text").mapInArrow(run, f"item_id {item_type}, term bigint").distinct()


class Searcher:
    """Searches batches of documents for a block of queries."""

    def __init__(self, queries: Queries, n_docs: int, n_terms: int, k: int, width: int):
        self.queries, self.n_docs, self.n_terms, self.width = queries, n_docs, n_terms, width
        self.best = Best(len(queries.first) - 1, k)
        # Only the coordinates that a query looks up are kept of a sketch.
        hashed = self.coordinate(queries.vocabulary)
        used, column = np.unique(hashed, return_inverse=True)
        self.column = np.full(width, -1)
        self.column[used] = np.arange(len(used))
        self.lookup = np.zeros((len(used), len(queries.first) - 1), np.float32)
        owner = np.repeat(np.arange(len(queries.first) - 1), np.diff(queries.first))
        np.add.at(self.lookup, (column[queries.terms], owner), queries.weights.astype(np.float32))

    def coordinate(self, term: np.ndarray) -> np.ndarray:
        return term & (self.width - 1)

    def exact(self, doc: np.ndarray, query: np.ndarray, keys: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """Scores of pairs; ``keys`` are ``document * vocabulary + term`` of every term found, ascending."""
        q = self.queries
        n = np.diff(q.first)[query]
        entry = np.repeat(q.first[query], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        key = np.repeat(doc, n) * len(q.vocabulary) + q.terms[entry]
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        score = np.where(keys[at] == key, impacts[at] * q.weights[entry], 0)
        return np.add.reduceat(score, np.cumsum(n) - n)

    def add(self, ids: np.ndarray, texts: Texts) -> None:
        owner, term, count = text_terms(texts)
        column = self.column[self.coordinate(term)]
        owner, term, tf = frequencies(owner[column >= 0], term[column >= 0])
        if not len(owner):
            return
        m = 10 + 90 * count[owner] * self.n_docs // self.n_terms
        impacts = 1_000_000_000 * tf // (1000 * tf + 8 * m)
        sketch = np.zeros((len(ids), len(self.lookup)), np.float32)
        np.maximum.at(sketch, (owner, self.column[self.coordinate(term)]), impacts.astype(np.float32))
        bounds = (sketch @ self.lookup * SLACK).T

        vocabulary = self.queries.vocabulary
        at = np.minimum(np.searchsorted(vocabulary, term), len(vocabulary) - 1)
        known = vocabulary[at] == term
        if not known.any():
            return
        keys, impacts = owner[known] * len(vocabulary) + at[known], impacts[known]
        # Each query takes its next documents by descending bound, twice as many each time.
        order = np.argsort(-bounds, axis=1, kind="stable")
        start, step = 0, self.best.k
        while start < len(ids):
            next_docs = order[:, start : start + step]
            reached = np.take_along_axis(bounds, next_docs, axis=1) >= self.best.least()[:, None]
            query, place = np.nonzero(reached)
            if not len(query):
                break
            doc = next_docs[query, place]
            score = np.concatenate([self.exact(doc[i : i + PAIRS], query[i : i + PAIRS], keys, impacts) for i in range(0, len(doc), PAIRS)])
            enters = score >= self.best.least()[query]
            self.best.add(query[enters], ids[doc[enters]], score[enters])
            start, step = start + step, step * 2


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10, width: int = 1 << 14) -> DataFrame:
    """The ``k`` documents that match each query best.

    Takes ``docs(doc_id, text)`` and ``queries(item_id, text)``; other columns are ignored.
    Returns ``item_id, rank, doc_id, score``, equal scores by ascending ``doc_id``; only
    scores above 0 count.  A term that few documents hold weighs more, and each query
    term counts once.  Query rows that share an ``item_id`` are one query; document rows
    that share a ``doc_id`` are ranked each for itself.  Documents without an id count
    in the statistics only.  Null texts have no terms.  ``width`` is the number of sketch
    coordinates, a power of two; it changes the speed, not the result.

    Queries go to the tasks in blocks of bounded size, one pass over the documents each.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    wanted = query_terms(queries).checkpoint()
    counts = docs.select("text").mapInArrow(document_frequencies, "term bigint, n_docs bigint, n_terms bigint")
    looked_up = wanted.select("term").unionByName(spark.createDataFrame([(None,)], "term bigint")).distinct()
    found = counts.join(looked_up.withColumnRenamed("term", "query_term"), F.col("term").eqNullSafe(F.col("query_term")), "left_semi")
    found = found.groupBy("term").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_terms").alias("n_terms")).checkpoint()
    item_type = queries.schema["item_id"].dataType.simpleString()
    totals = found.where(F.col("term").isNull()).first()
    if totals is None or not totals["n_docs"]:
        return spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id bigint, score bigint")
    n_docs, n_terms = totals["n_docs"], totals["n_terms"]

    weight = F.floor(1000 * F.ln(F.lit(2.0 * n_docs + 2) / (2 * F.col("n_docs") + 1)))
    weighted = wanted.join(found, "term").select("item_id", "term", weight.alias("weight")).where(F.col("weight") > 0).checkpoint()
    n_entries, n_items = weighted.agg(F.count(F.lit(1)), F.count_distinct(F.struct("item_id"))).first()
    n_blocks = max(1, math.ceil(n_entries / BLOCK_TERMS), math.ceil(n_items / BLOCK_QUERIES))
    path = fresh_location(spark, "search")
    for block in range(n_blocks):
        part = weighted.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block)
        names = part.groupBy("item_id").agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("terms")).collect()
        entries = [entry for row in names for entry in row["terms"]]
        vocabulary, terms = np.unique(np.array([e["term"] for e in entries], np.int64), return_inverse=True)
        first = np.cumsum([0, *(len(row["terms"]) for row in names)])
        searched = Queries(vocabulary, first, terms, np.array([e["weight"] for e in entries], np.int64))

        def search(batches: Iterator[pa.RecordBatch], searched: Queries = searched) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(searched, n_docs, n_terms, k, width)
            pieces = (batch.slice(i, BATCH_DOCS) for batch in batches for i in range(0, batch.num_rows, BATCH_DOCS))
            for batch, texts in slices(pieces):
                searcher.add(batch.column("doc_id").to_numpy(zero_copy_only=False), texts)
            query, place = np.nonzero(searcher.best.scores)
            values = (query, searcher.best.docs[query, place], searcher.best.scores[query, place])
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in values], ["at", "doc_id", "score"])

        items = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(names)], f"at bigint, item_id {item_type}")
        scored = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
        best = scored.mapInArrow(search, "at bigint, doc_id bigint, score bigint")
        # The names are one bounded block of queries.
        best.join(F.broadcast(items), "at").select("item_id", "doc_id", "score").write.mode("append").parquet(path)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = spark.read.parquet(path).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
