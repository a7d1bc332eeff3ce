"""Sketch-based summaries: delay quantiles and distinct counts per carrier.

Both use Spark's mergeable sketches (Greenwald-Khanna quantile summaries and
HyperLogLog++), so each task builds a small sketch, only sketches are
shuffled, and memory does not grow with the flights per carrier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def approx_delay_quantiles(f: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per carrier, operated flights: exact count and approximate p50, p90 and p99 of arrival delay.

    With ``accuracy`` a, each returned value's rank is within ``flights / a``
    of the requested rank.
    """
    operated = f.where(F.col("cancelled") == 0)
    g = operated.groupBy("airline_name").agg(
        F.count(F.lit(1)).alias("flights"),
        F.percentile_approx("arrival_delay", list(QUANTILES), accuracy).alias("q"),
    )
    return g.select(
        "airline_name", "flights", *[F.col("q")[i].alias(f"p{int(round(q * 100))}") for i, q in enumerate(QUANTILES)]
    )


def approx_distinct_counts(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per raw carrier code: exact rows and approximate distinct tails, routes and flight numbers."""
    o, d = F.col("ORIGIN_AIRPORT"), F.col("DESTINATION_AIRPORT")
    pair = F.when(o.isNotNull() & d.isNotNull(), F.struct(o, d))
    return flights.groupBy(F.col("AIRLINE").alias("airline")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.approx_count_distinct("TAIL_NUMBER", rsd).alias("tails"),
        F.approx_count_distinct(pair, rsd).alias("routes"),
        F.approx_count_distinct("FLIGHT_NUMBER", rsd).alias("flight_numbers"),
    )
