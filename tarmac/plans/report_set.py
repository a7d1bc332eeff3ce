"""A chosen set of reports over one stored table of prepared flights."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.plans import airlines, airports, delays, routes


def report_set(
    f: DataFrame,
    lookup: DataFrame,
    order: str = "otp_pct",
    airline: str | None = None,
    month: int | None = 7,
    min_airport_flights: int = 100,
    min_route_flights: int = 10,
) -> DataFrame:
    """Five ranked reports in one list of ``report, rank, item, flights, value``.

    Carriers ranked by ``order``; the most delayed airports and most punctual routes
    with at least so many flights; carriers by delay severity in ``month``; and
    the delay causes of one carrier in that month, by default the first
    carrier by name that operated a flight.  ``lookup`` holds the airports' details.
    """
    if airline is None:
        airline = f.where(F.col("cancelled") == 0).agg(F.min("airline_name")).first()[0]
    ranked_by = "avg_arr" if order == "avg_arr" else "otp_pct"
    delayed = airports.most_delayed_airports(airports.airport_scorecard(f, lookup, min_airport_flights))
    causes = delays.delay_pareto(f, airline, month).withColumn("flights", F.lit(None).cast("long"))
    reports = {
        "airline_ranking": (airlines.airline_ranking(airlines.airline_scorecard(f), order), "airline_name", ranked_by),
        "most_delayed_airports": (delayed, "iata_code", "avg_dep"),
        "most_punctual_routes": (routes.most_punctual_routes(routes.route_scorecard(f, min_route_flights)), "route", "otp_pct"),
        "delay_severity_index": (delays.delay_severity_index(f, month=month), "airline_name", "dsi"),
        "delay_pareto": (causes, "cause", "minutes"),
    }
    parts = [
        rows.select(F.lit(name).alias("report"), "rank", F.col(item).alias("item"), "flights", F.col(value).cast("double").alias("value"))
        for name, (rows, item, value) in reports.items()
    ]
    return reduce(DataFrame.unionByName, parts)
