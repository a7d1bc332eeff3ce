"""Which airports the five-digit codes of a feed stand for, found by the distances of their routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.labels import parse_number
from tarmac.sources.tables import shared_dir

DIGIT_CODE = "^[0-9]{5}$"
ENDS = ("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
EARTH_MILES = 3958.8


def _routes(flights: DataFrame) -> DataFrame:
    """``(a, b, miles)`` of every flown pair of airports, in both directions."""
    miles = parse_number(F.col("DISTANCE").cast("string"))
    pairs = flights.select(F.array_sort(F.array(*ENDS)).alias("ends"), F.round(miles).cast("int").alias("miles"))
    pairs = pairs.where((F.col("miles") > 0) & (F.col("ends")[0] != F.col("ends")[1]))
    known = pairs.groupBy("ends").agg(F.mode("miles", True).alias("miles"))
    both = F.explode(F.array("ends", F.reverse("ends"))).alias("ends")
    return known.select("miles", both).select(F.col("ends")[0].alias("a"), F.col("ends")[1].alias("b"), "miles")


def _band(latitude: Column) -> Column:
    """Bands of five degrees, of a latitude in radians."""
    return F.floor(F.degrees(latitude) / 5)


def _miles_apart() -> Column:
    """Distance on the globe between ``lat, lon`` and ``other_lat, other_lon``."""
    cosine = F.sin("lat") * F.sin("other_lat") + F.cos("lat") * F.cos("other_lat") * F.cos(F.col("lon") - F.col("other_lon"))
    return F.acos(F.least(F.lit(1.0), cosine)) * EARTH_MILES


def _best(votes: DataFrame, least_share: float) -> DataFrame:
    """``(code, iata_code)`` pairs that are each other's clear favourite; ``votes(code, iata_code, agree, routes)``."""
    of_code = Window.partitionBy("code").orderBy(F.desc("agree"), "iata_code")
    of_airport = Window.partitionBy("iata_code").orderBy(F.desc("agree"), "code")
    ranked = votes.withColumns(
        {
            "place": F.row_number().over(of_code),
            "next": F.coalesce(F.lead("agree").over(of_code), F.lit(0)),
            "airport_place": F.row_number().over(of_airport),
            "airport_next": F.coalesce(F.lead("agree").over(of_airport), F.lit(0)),
        }
    )
    clear = (F.col("agree") > F.col("next")) & (F.col("agree") > F.col("airport_next"))
    first = (F.col("place") == 1) & (F.col("airport_place") == 1)
    return ranked.where(first & clear & (F.col("agree") >= least_share * F.col("routes"))).select("code", "iata_code")


def recover_airport_codes(flights: DataFrame, airports: DataFrame, min_routes: int = 12, max_rounds: int = 12) -> DataFrame:
    """Every digit code with its rows (``flights``) and the letter code it stands for, null where the data do not settle it.

    The lengths of a busy airport's routes tell it apart, whatever its code.  From these
    first matches the others follow: a code's routes to airports that are known by now must be as
    long as those of its letter code, as flown or, for pairs never flown, by coordinates.
    All steps work on one row per route.
    """
    shared_dir(flights.sparkSession)
    digit = {end: F.coalesce(F.col(end).rlike(DIGIT_CODE), F.lit(False)) for end in ENDS}
    coded = flights.where(digit[ENDS[0]] | digit[ENDS[1]])
    codes = F.array_distinct(F.array(*[F.when(digit[end], F.col(end)) for end in ENDS]))
    rows = coded.select(F.explode(codes).alias("code")).where(F.col("code").isNotNull()).groupBy("code").agg(F.count(F.lit(1)).alias("flights"))
    routes = _routes(flights).checkpoint()
    is_code = F.col("a").rlike(DIGIT_CODE), F.col("b").rlike(DIGIT_CODE)
    unknown = routes.where(is_code[0] & is_code[1]).select(F.col("a").alias("code"), F.col("b").alias("other"), "miles")
    flown = routes.where(~is_code[0] & ~is_code[1]).select(F.col("a").alias("iata_code"), F.col("b").alias("other_iata"), "miles")
    places = airports.where(F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull()).select(
        F.col("IATA_CODE").alias("iata_code"), F.radians("LATITUDE").alias("lat"), F.radians("LONGITUDE").alias("lon")
    )
    places = places.withColumn("band", _band(F.col("lat")))

    # Busy airports, by the lengths that their routes share.
    lengths = unknown.select("code", "miles").distinct()
    n_lengths = lengths.groupBy("code").agg(F.count(F.lit(1)).alias("routes")).where(F.col("routes") >= min_routes)
    shared = lengths.join(flown.select("iata_code", "miles").distinct(), "miles").groupBy("code", "iata_code").agg(F.count(F.lit(1)).alias("agree"))
    settled = _best(shared.join(n_lengths, "code"), 0.75).checkpoint()

    n_settled = settled.count()
    for _ in range(max_rounds):
        open_routes = unknown.join(settled.select("code"), "code", "left_anti")
        # One end is known now.
        half = open_routes.join(settled.select(F.col("code").alias("other"), F.col("iata_code").alias("other_iata")), "other").checkpoint()
        # By coordinates: airports in the bands of latitude that a route of that length can reach.
        here = half.join(places.withColumnsRenamed({"iata_code": "other_iata", "lat": "other_lat", "lon": "other_lon"}).drop("band"), "other_iata")
        reach = F.col("miles") / EARTH_MILES + 0.001
        bands = F.explode(F.sequence(_band(F.col("other_lat") - reach), _band(F.col("other_lat") + reach)))
        near = here.withColumn("band", bands).join(places, "band").where(F.abs(_miles_apart() - F.col("miles")) <= 1.5)
        fitting = half.join(flown, ["other_iata", "miles"]).select("code", "other", "iata_code").union(near.select("code", "other", "iata_code"))
        free = fitting.distinct().join(settled.select("iata_code"), "iata_code", "left_anti")
        votes = free.groupBy("code", "iata_code").agg(F.count(F.lit(1)).alias("agree"))
        n_routes = half.groupBy("code").agg(F.count(F.lit(1)).alias("routes"))
        new = _best(votes.join(n_routes, "code"), 0.9)
        settled = settled.unionByName(new).checkpoint()
        before, n_settled = n_settled, settled.count()
        if n_settled == before:
            break
    return rows.join(settled, "code", "left").select(F.col("code").alias("digit_code"), "iata_code", "flights")


def with_letter_codes(flights: DataFrame, codes: DataFrame) -> DataFrame:
    """The flights with recovered codes in place of digit codes; codes that are not settled stay."""
    known = codes.where(F.col("iata_code").isNotNull())
    out = flights
    for end in ENDS:
        letters = known.select(F.col("digit_code").alias("_digits"), F.col("iata_code").alias("_letters"))
        out = out.join(letters, F.col(end) == F.col("_digits"), "left").withColumn(end, F.coalesce("_letters", end)).drop("_digits", "_letters")
    return out
