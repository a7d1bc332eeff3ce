"""Directed route scorecards, top lists, sampling and corridor volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.labels import route_label
from tarmac.operators.filters import min_volume
from tarmac.operators.measures import route_reliability, stable_mean, summarize, with_rates
from tarmac.operators.ranking import arg_extreme, scale_to_max, top_k

PAIR = ("origin_airport", "destination_airport")


def route_scorecard(f: DataFrame, min_flights: int = 50) -> DataFrame:
    """Directed routes with at least ``min_flights`` flights: volume, rates, delay, distance, reliability."""
    card = summarize(f, list(PAIR), ["flights", "on_time", "cancellations", "avg_arr", "avg_dist"])
    card = min_volume(with_rates(card), min_flights)
    return card.select(
        *PAIR,
        route_label(*PAIR).alias("route"),
        "flights",
        "on_time",
        "cancellations",
        "avg_arr",
        "avg_dist",
        "otp_pct",
        "cancel_pct",
        route_reliability().alias("rri"),
    )


def route_summary(scorecard: DataFrame) -> DataFrame:
    """One row over qualifying routes: count, most punctual and most delayed route, mean distance."""
    return scorecard.agg(
        F.count(F.lit(1)).alias("routes"),
        arg_extreme("route", "otp_pct", *PAIR).alias("best_otp_route"),
        F.max("otp_pct").alias("best_otp"),
        arg_extreme("route", "avg_arr", *PAIR).alias("most_delayed_route"),
        F.max("avg_arr").alias("most_delayed_avg_arr"),
        stable_mean("avg_dist").alias("mean_avg_dist"),
    )


LIST_COLUMNS = ("origin_airport", "destination_airport", "route", "flights", "otp_pct", "avg_arr", "rri")


def _route_list(scorecard: DataFrame, k: int, by: str, columns=LIST_COLUMNS) -> DataFrame:
    return top_k(scorecard.select(*columns), k, [(by, True), ("origin_airport", False), ("destination_airport", False)])


def most_punctual_routes(scorecard: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` routes with the highest rounded on-time rate."""
    return _route_list(scorecard, k, "otp_pct")


def most_delayed_routes(scorecard: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` routes with the highest mean arrival delay."""
    return _route_list(scorecard, k, "avg_arr")


def busiest_routes(scorecard: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` routes with the most flights."""
    return _route_list(scorecard, k, "flights")


def most_reliable_routes(scorecard: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` routes with the highest reliability index."""
    cols = (*PAIR, "route", "flights", "otp_pct", "avg_arr", "cancel_pct", "avg_dist", "rri")
    return _route_list(scorecard, k, "rri", cols)


def sample_routes(scorecard: DataFrame, n: int = 200, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``min(n, rows)`` routes without replacement.

    Routes are ordered by a seeded hash of their key, so the same seed and data
    give the same routes whatever the partitioning.
    """
    key = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in PAIR])
    picked = scorecard.orderBy(key, *PAIR).limit(n)
    return picked.select(*PAIR, "route", "flights", "avg_dist", "avg_arr", scale_to_max("flights", 20, 4).alias("size"))


def route_carrier_share(f: DataFrame) -> DataFrame:
    """Each carrier's share of the flights on every directed route, with its rank on the route.

    Flights are counted per (route, carrier) first; the share and rank then
    come from a window partitioned by route over those counts, so a busy
    route holds one row per carrier, never its flights.
    """
    keys = [*PAIR, "airline_name"]
    counts = summarize(f, keys, ["flights"])
    route = Window.partitionBy(*PAIR)
    ranked = Window.partitionBy(*PAIR).orderBy(F.col("flights").desc(), F.col("airline_name").asc())
    return counts.select(
        *keys,
        "flights",
        (F.col("flights") / F.sum("flights").over(route) * F.lit(100.0)).alias("share_pct"),
        F.row_number().over(ranked).alias("carrier_rank"),
    )


def route_volumes(f: DataFrame) -> DataFrame:
    """Flights per directed airport pair, every pair, cancelled flights included."""
    return summarize(f, list(PAIR), ["flights"])


def top_corridors(volumes: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` busiest directed pairs with a line opacity scaled to the busiest."""
    top = top_k(volumes, k, [("flights", True), ("origin_airport", False), ("destination_airport", False)])
    biggest = F.max("flights").over(Window.partitionBy())
    opacity = F.lit(0.15) + F.lit(0.65) * (F.col("flights") / biggest)
    return top.select("rank", *PAIR, "flights", opacity.alias("opacity"))


def corridor_endpoints(corridors: DataFrame) -> DataFrame:
    """Distinct airport codes at either end of the given corridors."""
    ends = corridors.select(F.explode(F.array(*[F.col(c) for c in PAIR])).alias("iata_code"))
    return ends.where(F.col("iata_code").isNotNull()).distinct()
