"""Map layers: airports with coordinates, state roll-ups and corridor segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.filters import drop_incomplete, min_volume, within_bounds
from tarmac.operators.measures import stable_mean
from tarmac.operators.ranking import arg_extreme, scale_to_max, top_k
from tarmac.plans.airports import airport_details, origin_measures

# Mainland map box, edges included.
LATITUDE_RANGE = (15.0, 75.0)
LONGITUDE_RANGE = (-180.0, -50.0)

METRICS = ("avg_dep", "otp_pct", "cancel_pct", "flights")


def mapped_airports(airports: DataFrame, lat=LATITUDE_RANGE, lon=LONGITUDE_RANGE) -> DataFrame:
    """Airports with both coordinates inside the box."""
    return within_bounds(drop_incomplete(airport_details(airports), ["latitude", "longitude"]), lat, lon)


def geo_airports(f: DataFrame, airports: DataFrame, min_flights: int = 200, metric: str = "avg_dep") -> DataFrame:
    """Origin airports on the map with at least ``min_flights`` departures, a chosen metric and a bubble size."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; choose one of {METRICS}")
    card = min_volume(origin_measures(f), min_flights)
    joined = card.join(mapped_airports(airports), on="iata_code", how="inner")
    return joined.select(
        "iata_code",
        "airport",
        "city",
        "state",
        "latitude",
        "longitude",
        "flights",
        "on_time",
        "cancellations",
        "avg_dep",
        "otp_pct",
        "cancel_pct",
        F.col(metric).cast("double").alias("value"),
        scale_to_max("flights", 45, 5).alias("size"),
    )


def geo_airports_by_metric(
    f: DataFrame, airports: DataFrame, min_flights: int = 200, metrics: tuple[str, ...] = ("otp_pct", "cancel_pct", "flights")
) -> DataFrame:
    """The map layer once for each of ``metrics``, from one pass over the flights."""
    layer = geo_airports(f, airports, min_flights)
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    rows = layer.drop("value").select("*", F.inline(values))
    return rows.select(
        "metric", "iata_code", "airport", "city", "state", "latitude", "longitude", "flights", "value", "size"
    )


def geo_summary(layer: DataFrame) -> DataFrame:
    """One row over the map layer: count, most delayed, most punctual and busiest airport."""
    return layer.agg(
        F.count(F.lit(1)).alias("airports"),
        arg_extreme("iata_code", "avg_dep", "iata_code").alias("worst_delay_airport"),
        F.max("avg_dep").alias("worst_avg_dep"),
        arg_extreme("iata_code", "otp_pct", "iata_code").alias("best_otp_airport"),
        F.max("otp_pct").alias("best_otp"),
        arg_extreme("iata_code", "flights", "iata_code").alias("busiest_airport"),
        F.max("flights").alias("busiest_flights"),
    )


def state_rollup(layer: DataFrame) -> DataFrame:
    """Per state of the map layer: airports, unweighted mean delay and on-time rate, total departures."""
    return (
        layer.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("airports"),
            stable_mean("avg_dep").alias("avg_dep"),
            stable_mean("otp_pct").alias("otp_pct"),
            F.sum("flights").alias("flights"),
        )
    )


def corridor_ends(f: DataFrame, airports: DataFrame, min_flights: int = 200) -> DataFrame:
    """Every directed pair with its flights and the map status of both ends, from one pass over the flights.

    The flights are counted once per (origin, destination).  Each pair then
    becomes two endpoint records; a window per airport gives every record its
    airport's departures (the flights of all pairs leaving it), the map lookup
    is joined by airport, and a regroup by pair brings both ends together.
    An end is mapped when it is a map-layer airport: inside the box, both
    coordinates known, and at least ``min_flights`` departures.  Windows and
    joins run on pair rows, whose number is bounded by the airports, not by
    the flights.
    """
    pairs = f.groupBy("origin_airport", "destination_airport").agg(F.count(F.lit(1)).alias("flights"))
    ends = pairs.select(
        "origin_airport",
        "destination_airport",
        "flights",
        F.explode(
            F.array(
                F.struct(F.lit("o").alias("side"), F.col("origin_airport").alias("iata_code")),
                F.struct(F.lit("d").alias("side"), F.col("destination_airport").alias("iata_code")),
            )
        ).alias("end"),
    ).select("origin_airport", "destination_airport", "flights", "end.side", "end.iata_code")
    departures = F.sum(F.when(F.col("side") == "o", F.col("flights"))).over(Window.partitionBy("iata_code"))
    ends = ends.select("*", F.coalesce(departures, F.lit(0)).alias("departures"))
    located = ends.join(mapped_airports(airports).select("iata_code", "city", "latitude", "longitude"), "iata_code", "left")
    mapped = F.col("latitude").isNotNull() & (F.col("departures") >= min_flights)

    def side(name: str, value) -> F.Column:
        return F.max(F.when(F.col("side") == name, value))

    return located.groupBy("origin_airport", "destination_airport").agg(
        F.max("flights").alias("flights"),
        *[
            side(s, v).alias(f"{prefix}_{n}")
            for s, prefix in (("o", "origin"), ("d", "destination"))
            for n, v in (
                ("mapped", mapped),
                ("city", F.col("city")),
                ("latitude", F.col("latitude")),
                ("longitude", F.col("longitude")),
                ("departures", F.col("departures")),
            )
        ],
    )


def _top_corridor_ends(f: DataFrame, airports: DataFrame, k: int, min_flights: int) -> DataFrame:
    known = corridor_ends(f, airports, min_flights).where(
        F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull()
    )
    top = top_k(known, k, [("flights", True), ("origin_airport", False), ("destination_airport", False)])
    opacity = F.lit(0.15) + F.lit(0.65) * (F.col("flights") / F.max("flights").over(Window.partitionBy()))
    return top.select("*", opacity.alias("opacity"))


def corridor_segments(f: DataFrame, airports: DataFrame, k: int = 30, min_flights: int = 200) -> DataFrame:
    """The ``k`` busiest corridors whose both ends are map-layer airports, with both ends' coordinates.

    The cut to ``k`` and the opacity scaling come first, so fewer than ``k``
    corridors may remain.
    """
    top = _top_corridor_ends(f, airports, k, min_flights)
    return top.where(F.col("origin_mapped") & F.col("destination_mapped")).select(
        "rank",
        "origin_airport",
        "destination_airport",
        "flights",
        "opacity",
        "origin_latitude",
        "origin_longitude",
        "destination_latitude",
        "destination_longitude",
    )


def corridor_airports(f: DataFrame, airports: DataFrame, k: int = 30, min_flights: int = 200) -> DataFrame:
    """Map-layer airports at either end of the ``k`` busiest corridors, with coordinates and departures."""
    top = _top_corridor_ends(f, airports, k, min_flights)
    ends = top.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.col(f"{p}_airport").alias("iata_code"),
                        F.col(f"{p}_mapped").alias("mapped"),
                        F.col(f"{p}_city").alias("city"),
                        F.col(f"{p}_latitude").alias("latitude"),
                        F.col(f"{p}_longitude").alias("longitude"),
                        F.col(f"{p}_departures").alias("flights"),
                    )
                    for p in ("origin", "destination")
                ]
            )
        ).alias("end")
    ).select("end.*")
    return ends.where(F.col("mapped")).drop("mapped").distinct()
