"""Mixing sources to target weights by pivotal dependent rounding.

Each source has a target number of words, so each of its documents should be
taken ``target / source size`` times: a whole number of copies plus a fraction.
The fractions are rounded together.  A document trades probability with the
smaller ones of its group, up or down at random and with the words expected
from the group unchanged, until one of them reaches 0 or 1.  One fraction is left
in each group; those of up to ``GROUP`` groups are combined in the next round, as
in a reduction tree, until one is left per source.  The words taken from a source
hence differ from its target by about one small document.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.ranking import number_rows
from tarmac.sources.tables import shared_dir

GROUP = 2048
WORD = r"[^\x20\x09-\x0D]+"


def settle(size: np.ndarray, share: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Round all fractions but at most one, keeping each one's expectation and the total of ``size * share``."""
    share = share.copy()
    empty = size == 0
    share[empty] = rng.random(empty.sum()) < share[empty]
    live = np.flatnonzero((share > 0) & (share < 1))
    live = live[np.argsort(-size[live], kind="stable")]
    while len(live) > 1:
        one, rest = live[0], live[1:]
        pool = size[rest].sum()
        up = min((1 - share[one]) * size[one], share[rest].min() * pool)
        down = min(share[one] * size[one], (1 - share[rest].max()) * pool)
        moved = up if rng.random() * (up + down) < down else -down
        share[one] += moved / size[one]
        share[rest] -= moved / pool
        near = np.round(share[live])
        share[live] = np.where(np.abs(share[live] - near) < 1e-9, near, share[live])
        live = live[(share[live] > 0) & (share[live] < 1)]
    return share


def source_targets(sizes: DataFrame, total_share: float = 1.5, max_repeat: float = 2.0, weights: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """Add ``target`` to sources ``(source, source_size)``: words to take from each.

    Sources in code-point order (null last) get ``weights`` in turn and share
    ``total_share`` times all words.  No target exceeds ``max_repeat`` times its
    source; what is cut off goes to the others by weight until none is above.
    """
    numbered = number_rows(sizes, [("source", False)], "position", start=0)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    table = numbered.withColumn("weight", F.get(cycle, (F.col("position") % len(weights)).cast("int")))
    cap = F.col("source_size") * max_repeat
    per_weight, previous = 0.0, -1.0
    while per_weight > previous:
        capped = cap < F.col("weight") * per_weight
        everything, held, free = table.agg(
            F.sum("source_size"), F.sum(F.when(capped, cap).otherwise(0.0)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if not free:
            break
        previous, per_weight = per_weight, max(per_weight, (everything * total_share - held) / free)
    return table.select("source", "source_size", "n_docs", F.least(cap, F.col("weight") * per_weight).alias("target"))


def mix_sources(docs: DataFrame, total_share: float = 1.5, max_repeat: float = 2.0, weights: tuple[float, ...] = (3, 1, 2), seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Takes ``doc_id, text, source`` (other columns are ignored) and returns ``doc_id,
    size, source_size, target, taken, source, copies``, one row per input row.
    ``size`` counts words (runs of characters other than white space; a null
    text has none), ``taken`` is ``size * copies``.  Documents without a source form
    a source of their own.  The same rows and ``seed`` give the same mix.
    """
    shared_dir(docs.sparkSession)
    sized = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    ).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    targets = source_targets(sources, total_share, max_repeat, weights).checkpoint()
    n_sources, largest = targets.agg(F.count(F.lit(1)), F.max("n_docs")).first()
    looked_up = F.broadcast(targets) if n_sources < 100_000 else targets
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same_source = sized["source"].eqNullSafe(looked_up["source"])
    rows = sized.join(looked_up, same_source).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sized["source"],
        F.floor(rate).alias("copies"),
        (rate - F.floor(rate)).alias("share"),
        F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.ceil(F.col("n_docs") / GROUP)).alias("chunk"),
    )

    def round_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("doc_id", "ascending"), ("share", "ascending")])
        size, share, copies, chunk = (group.column(c).to_numpy() for c in ("size", "share", "copies", "chunk"))
        rng = np.random.default_rng([seed, int(chunk[0]), int(size[0]), len(size)])
        share = settle(size.astype(np.float64), share, rng)
        new = {"copies": copies + (share == 1), "share": np.where(share == 1, 0.0, share), "chunk": chunk // GROUP}
        for name, values in new.items():
            group = group.set_column(group.schema.get_field_index(name), name, pa.array(values))
        return group

    done, chunks = [], largest or 1
    while chunks > 1 or not done:
        chunks = math.ceil(chunks / GROUP)
        rows = rows.groupBy("source", "chunk").applyInArrow(round_group, rows.schema).checkpoint()
        done.append(rows.where(F.col("share") == 0))
        rows = rows.where(F.col("share") > 0)
    last = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(1 << 30)) / float(1 << 30) < F.col("share")
    out = rows.withColumn("copies", F.col("copies") + last.cast("long"))
    for part in done:
        out = out.unionByName(part)
    return out.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
