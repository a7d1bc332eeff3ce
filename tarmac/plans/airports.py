"""Origin-airport scorecards, rankings and summaries.

Airports are aggregated first and joined to the airport lookup afterwards:
Catalyst does not move an aggregate below a join, so the join sees one row
per airport instead of one per flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.labels import airport_label
from tarmac.operators.filters import min_volume
from tarmac.operators.measures import stable_mean, summarize, with_rates
from tarmac.operators.ranking import arg_extreme, rank_rows, scale_to_max, top_k


def airport_details(airports: DataFrame) -> DataFrame:
    """The airport lookup with lower-case names, keyed by ``iata_code``."""
    return airports.select(
        F.col("IATA_CODE").cast("string").alias("iata_code"),
        F.col("AIRPORT").cast("string").alias("airport"),
        F.col("CITY").cast("string").alias("city"),
        F.col("STATE").cast("string").alias("state"),
        F.col("LATITUDE").cast("double").alias("latitude"),
        F.col("LONGITUDE").cast("double").alias("longitude"),
    ).where(F.col("iata_code").isNotNull())


def origin_measures(f: DataFrame) -> DataFrame:
    """Per non-null origin airport: departures, on-time, cancellations, mean departure delay and rates."""
    card = summarize(f, ["origin_airport"], ["flights", "on_time", "cancellations", "avg_dep"])
    return with_rates(card).withColumnRenamed("origin_airport", "iata_code")


def airport_scorecard(f: DataFrame, airports: DataFrame, min_flights: int = 500) -> DataFrame:
    """Origin airports with at least ``min_flights`` departures, with airport details; ranked by on-time rate.

    Codes missing from the lookup stay, with null details.
    """
    card = min_volume(origin_measures(f), min_flights)
    joined = card.join(airport_details(airports), on="iata_code", how="left")
    cols = joined.select(
        "iata_code",
        "flights",
        "on_time",
        "cancellations",
        "avg_dep",
        "otp_pct",
        "cancel_pct",
        "airport",
        "city",
        "state",
        "latitude",
        "longitude",
    )
    return rank_rows(cols, [("otp_pct", True), ("iata_code", False)])


def airport_summary(scorecard: DataFrame) -> DataFrame:
    """One row over qualifying airports: count, best on-time and most delayed airport, means, total."""
    return scorecard.agg(
        F.count(F.lit(1)).alias("airports"),
        arg_extreme("iata_code", "otp_pct", "iata_code").alias("best_otp_airport"),
        F.max("otp_pct").alias("best_otp"),
        arg_extreme("iata_code", "avg_dep", "iata_code").alias("worst_delay_airport"),
        F.max("avg_dep").alias("worst_avg_dep"),
        stable_mean("otp_pct").alias("mean_otp_pct"),
        F.coalesce(F.sum("flights"), F.lit(0).cast("long")).alias("total_flights"),
    )


def state_delay_ranking(scorecard: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` states whose qualifying airports have the highest mean departure delay, per airport."""
    states = (
        scorecard.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("airports"), stable_mean("avg_dep").alias("avg_dep"))
    )
    return top_k(states, k, [("avg_dep", True), ("state", False)]).select("rank", "state", "airports", "avg_dep")


def _airport_list(scorecard: DataFrame, k: int, descending: bool) -> DataFrame:
    cols = scorecard.select("iata_code", "airport", "city", "flights", "avg_dep", "otp_pct")
    return top_k(cols, k, [("avg_dep", descending), ("iata_code", False)])


def least_delayed_airports(scorecard: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` qualifying airports with the lowest mean departure delay."""
    return _airport_list(scorecard, k, descending=False)


def most_delayed_airports(scorecard: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` qualifying airports with the highest mean departure delay."""
    return _airport_list(scorecard, k, descending=True)


def busiest_airports_otp(scorecard: DataFrame, k: int = 20, target: float = 75.0) -> DataFrame:
    """On-time rate of the ``k`` busiest airports, worst first, against a target."""
    busiest = scorecard.orderBy(F.col("flights").desc(), F.col("iata_code").asc()).limit(k)
    cols = busiest.select(
        "iata_code",
        airport_label("iata_code", "city").alias("label"),
        "flights",
        "otp_pct",
        (F.col("otp_pct") >= F.lit(float(target))).alias("meets_target"),
    )
    return rank_rows(cols, [("otp_pct", False), ("iata_code", False)])


def airport_volume_vs_delay(scorecard: DataFrame, k: int = 60) -> DataFrame:
    """Volume and mean departure delay of the ``k`` busiest airports, with a bubble size."""
    busiest = top_k(
        scorecard.select("iata_code", "city", "flights", "avg_dep"), k, [("flights", True), ("iata_code", False)]
    )
    return busiest.select("rank", "iata_code", "city", "flights", "avg_dep", scale_to_max("flights", 40, 5).alias("size"))
