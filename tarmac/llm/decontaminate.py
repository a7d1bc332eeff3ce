"""Benchmark decontamination: find test items that lie inside longer documents.

Jaccard similarity cannot see a short item inside a long document, so the search
is for containment: the share of the item's word shingles that the document holds.
Items are partitioned by size, and each gets a MinHash sketch: its shingles of
smallest hash, as many as the largest item of its partition may miss and one
more.  A document that holds enough of an item therefore holds at least one
shingle of its sketch, so the sketch finds every match, however long the
document; exact containment then confirms it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.blocks import shingles, slices, view

# Text of the items searched for in one pass over the documents.
BLOCK_BYTES = 16 << 20


def sketch_size(n_shingles: np.ndarray, containment: float) -> np.ndarray:
    """Sketch length for items of the given sizes; sizes up to the same power of two share one."""
    upper = 2.0 ** np.ceil(np.log2(np.maximum(n_shingles, 1)))
    return np.floor((1 - containment) * upper + 1e-9).astype(np.int64) + 1


def item_tables(texts: list[str | None], containment: float, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(hashes, items, in_sketch, sizes)``: each item's distinct shingles ordered by hash, which of them form its sketch, and its number of them."""
    owner, key = shingles(view(pa.array(texts, pa.string())), size)
    order = np.lexsort((key, owner))
    owner, key = owner[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
    owner, key = owner[new], key[new]
    sizes = np.bincount(owner, minlength=len(texts))
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    in_sketch = place < sketch_size(sizes, containment)[owner]
    order = np.argsort(key, kind="stable")
    return key[order], owner[order], in_sketch[order], sizes


def contained_items(docs: DataFrame, items: DataFrame, containment: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """Pairs of a document and a test item of which it holds at least ``containment``.

    Takes ``docs(doc_id, text)`` and ``items(item_id, text)``; other columns are
    ignored.  Returns ``doc_id, item_id, n_shingles, n_found, containment``, one row
    per pair of rows.  Words are runs of characters other than white space, compared
    as they are.  A text of fewer than ``shingle_words`` words counts as one
    shingle, so such an item matches only a document of the same words.
    Null and empty texts match nothing.

    Items go to the tasks in blocks of bounded size, one pass over the documents
    for each; a benchmark of up to 16 MB needs one pass.
    """
    items = items.select("item_id", "text")
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(n_bytes / BLOCK_BYTES))
    types = {c: f.schema[c].dataType.simpleString() for f, c in ((docs, "doc_id"), (items, "item_id"))}
    schema = f"doc_id {types['doc_id']}, at int, n_shingles bigint, n_found bigint, containment double"

    def search(block: list) -> DataFrame:
        hashes, owners, in_sketch, sizes = item_tables([r["text"] for r in block], containment, shingle_words)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filled = np.zeros(1 << 20, bool)
            filled[(hashes >> np.uint64(44)).astype(np.int64)] = True
            for batch, texts in slices(batches):
                doc, key = shingles(texts, shingle_words)
                likely = filled[(key >> np.uint64(44)).astype(np.int64)]
                doc, key = doc[likely], key[likely]
                low, high = np.searchsorted(hashes, key), np.searchsorted(hashes, key, "right")
                n = high - low
                # One row per document shingle and item that has it.
                entry = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                pair = np.repeat(doc, n) * len(sizes) + owners[entry]
                candidate = np.isin(pair, pair[in_sketch[entry]])
                found = np.unique(np.stack([pair[candidate], entry[candidate]]), axis=1)[0]
                pair, n_found = np.unique(found, return_counts=True)
                item = pair % len(sizes)
                enough = n_found >= containment * sizes[item] - 1e-9
                pair, n_found, item = pair[enough], n_found[enough], item[enough]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(pair // len(sizes))),
                        pa.array(item, pa.int32()),
                        pa.array(sizes[item], pa.int64()),
                        pa.array(n_found, pa.int64()),
                        pa.array(n_found / sizes[item], pa.float64()),
                    ],
                    ["doc_id", "at", "n_shingles", "n_found", "containment"],
                )

        names = docs.sparkSession.createDataFrame(
            [(k, r["item_id"]) for k, r in enumerate(block)], f"at int, item_id {types['item_id']}"
        )
        found = docs.select("doc_id", "text").mapInArrow(run, schema)
        # The names are one bounded block of items.
        return found.join(F.broadcast(names), "at").select("doc_id", "item_id", "n_shingles", "n_found", "containment")

    blocks = (items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == k).collect() for k in range(n_blocks))
    return reduce(DataFrame.unionByName, (search(block) for block in blocks))
