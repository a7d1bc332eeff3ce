"""Ranking, top-k, arg-extreme and scaling over aggregated rows.

These run on scorecards (one row per carrier, airport, route or period), whose
size is bounded by the number of distinct keys, never by flight rows.  A
global ordering therefore costs one small exchange; top-k cuts use
``orderBy().limit()``, which Spark plans as a per-partition top-k followed by a
merge of at most k rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.sources.tables import shared_dir


def order_columns(by: Sequence[tuple[str, bool]]) -> list[Column]:
    """``(column, descending)`` pairs as sort expressions; nulls sort last."""
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in by]


def rank_rows(df: DataFrame, by: Sequence[tuple[str, bool]], name: str = "rank") -> DataFrame:
    """Add a 1-based position after sorting; ties must be broken by ``by`` itself."""
    window = Window.orderBy(*order_columns(by))
    return df.select(F.row_number().over(window).alias(name), *df.columns)


def number_rows(df: DataFrame, by: Sequence[tuple[str, bool]], name: str = "rank", start: int = 1) -> DataFrame:
    """Like :func:`rank_rows` for any number of rows: no task sees more than its part of the order.

    The rows are sorted into ranges, one per partition, and stored in the checkpoint
    folder; a row's number is its place in its partition plus the rows of the
    partitions before.
    """
    shared_dir(df.sparkSession)
    place = F.monotonically_increasing_id()  # partition << 33 | place
    ranged = df.orderBy(*order_columns(by)).select(place.alias("_place"), *df.columns).checkpoint()
    partition = F.shiftright("_place", 33).alias("_partition")
    counts = ranged.groupBy(partition).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_partition")) - F.col("_n") + start
    # One row per partition, so its size is bounded by the shuffle partitions.
    offsets = F.broadcast(counts.select("_partition", before.alias("_before")))
    in_partition = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return ranged.select("*", partition).join(offsets, "_partition").select((F.col("_before") + in_partition).alias(name), *df.columns)


def top_k(df: DataFrame, k: int, by: Sequence[tuple[str, bool]], name: str = "rank") -> DataFrame:
    """The first ``k`` rows in the given order, numbered from 1."""
    return rank_rows(df.orderBy(*order_columns(by)).limit(k), by, name)


def limit_rows(df: DataFrame, by: Sequence[tuple[str, bool]], max_rows: int = 0) -> DataFrame:
    """Rows in the given order, cut to ``max_rows`` unless it is 0."""
    ordered = df.orderBy(*order_columns(by))
    return ordered.limit(max_rows) if max_rows and max_rows > 0 else ordered


def arg_extreme(label: str | Column, value: str | Column, *keys: str | Column, largest: bool = True) -> Column:
    """Aggregate: ``label`` of the row with the highest (or lowest) ``value``.

    Rows with a null value are skipped; a tie goes to the smallest ``keys``.
    """
    v = F.col(value) if isinstance(value, str) else value
    ks = [F.col(k) if isinstance(k, str) else k for k in keys]
    ordering = F.struct(-v if largest else v, *ks)
    lab = F.col(label) if isinstance(label, str) else label
    return F.min_by(lab, F.when(v.isNotNull(), ordering))


def scale_to_max(c: str, span: float, floor: float) -> Column:
    """``c / max(c) * span + floor`` with the maximum over all rows of the frame."""
    biggest = F.max(F.col(c)).over(Window.partitionBy())
    return F.col(c) / biggest * F.lit(float(span)) + F.lit(float(floor))

