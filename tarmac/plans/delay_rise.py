"""Which flights explain a worse year: a greedy search through combinations of carrier, airport, month and hour."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.sources.tables import shared_dir

PARTS = ("airline", "origin_airport", "month", "dep_hour")
# Flights and minutes of arrival delay, of the year before and of the year itself.
MEASURES = ("flights_before", "delay_before", "flights", "delay")


def _combinations(cells: DataFrame) -> DataFrame:
    """Totals of every combination of one to four fixed parts; unfixed parts are null."""
    totals = cells.cube(*PARTS).agg(*[F.sum(m).alias(m) for m in MEASURES])
    return totals.where(_n_fixed() > 0)


def _n_fixed() -> Column:
    return reduce(Column.__add__, (F.col(p).isNotNull().cast("int") for p in PARTS))


def delay_rise_causes(f: DataFrame, year: int = 2016, min_flights: int = 500, picks: int = 20) -> DataFrame:
    """Up to ``picks`` combinations where delay rose most against the year before, no flight counted twice.

    Takes cleaned flights with ``dep_hour``.  A combination's ``extra_minutes`` are its
    delay beyond what its flights would have had at the mean of the year before.  Each
    pick has the most of them per square root of its flights, among flights that
    no earlier pick covers, and at least ``min_flights`` of those in each year.

    Flights are folded once into cells that fix all four parts.  Combinations that are too small
    are dropped for good, since picks only take flights away; after a pick, what
    its cells held is subtracted from the others, so each cell is folded twice at most.
    """
    shared_dir(f.sparkSession)
    known = f.where((F.col("cancelled") == 0) & F.col("year").isin(year - 1, year))
    for part in PARTS:
        known = known.where(F.col(part).isNotNull())
    now = F.col("year") == year
    cells = known.groupBy(*PARTS).agg(
        F.count_if(~now).alias("flights_before"),
        F.sum(F.when(~now, F.col("arrival_delay")).otherwise(0.0)).alias("delay_before"),
        F.count_if(now).alias("flights"),
        F.sum(F.when(now, F.col("arrival_delay")).otherwise(0.0)).alias("delay"),
    )
    cells = cells.checkpoint()
    large = (F.col("flights_before") >= min_flights) & (F.col("flights") >= min_flights)
    left = _combinations(cells).where(large).checkpoint()
    extra = F.col("delay") - F.col("flights") * F.col("delay_before") / F.col("flights_before")
    order = [F.desc(extra / F.sqrt("flights")), _n_fixed(), *[F.asc_nulls_last(p) for p in PARTS]]
    found = []
    while len(found) < picks:
        best = left.where(extra > 0).orderBy(*order).select(*PARTS, "flights", extra.alias("extra_minutes")).first()
        if best is None:
            break
        found.append((len(found) + 1, *best))
        covered = reduce(Column.__and__, (F.col(p) == best[p] for p in PARTS if best[p] is not None))
        taken = _combinations(cells.where(covered)).select(*PARTS, *[(-F.col(m)).alias(m) for m in MEASURES])
        cells = cells.where(~covered)
        # Combinations that were dropped before must not come back with what is taken from them.
        rest = left.unionByName(taken).groupBy(*PARTS).agg(*[F.sum(m).alias(m) for m in MEASURES])
        left = rest.where(large).checkpoint()
    schema = "position int, airline string, origin_airport string, month int, dep_hour int, flights bigint, extra_minutes double"
    return f.sparkSession.createDataFrame(found, schema)
