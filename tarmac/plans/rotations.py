"""Late arrivals followed from leg to leg through an aircraft's day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LATE_MINUTES = 15


def _minutes(name: str) -> Column:
    """A delay whose NaN counts as missing, since Spark orders NaN above every number."""
    return F.nanvl(name, F.lit(None))


def _late(name: str) -> Column:
    return F.coalesce(F.col(name) > LATE_MINUTES, F.lit(False))


def late_aircraft_propagation(legs: DataFrame) -> DataFrame:
    """Per airport: late arrivals that began there, and the legs and minutes they passed on.

    A leg is knocked on if it departed late and the aircraft's leg before it on the same
    day arrived late at this airport; it inherits the smaller of both delays.  A
    late arrival that is not knocked on is a root, and the knocked-on legs right after
    it belong to it.  A leg of an unknown aircraft stands alone.
    """
    # Legs of unknown aircraft are spread by their own ids instead of meeting in one group.
    day = ["tail_number", "day", "alone"]
    rows = legs.select(
        F.col("TAIL_NUMBER").alias("tail_number"),
        F.to_date("SCHEDULED_DEPARTURE").alias("day"),
        F.when(F.col("TAIL_NUMBER").isNull(), F.col("LEG_ID")).alias("alone"),
        F.col("SCHEDULED_DEPARTURE").alias("scheduled_departure"),
        F.col("LEG_ID").alias("leg_id"),
        F.col("ORIGIN_AIRPORT").alias("origin_airport"),
        F.col("DESTINATION_AIRPORT").alias("destination_airport"),
        _minutes("DEPARTURE_DELAY").alias("departure_delay"),
        _minutes("ARRIVAL_DELAY").alias("arrival_delay"),
    )
    order = Window.partitionBy(*day).orderBy("scheduled_departure", "leg_id")
    rows = rows.withColumns(
        {"came_from": F.lag("destination_airport").over(order), "came_late": F.lag("arrival_delay").over(order)}
    )
    follows = F.col("tail_number").isNotNull() & F.coalesce(F.col("came_from") == F.col("origin_airport"), F.lit(False))
    rows = rows.withColumn("knocked_on", follows & _late("came_late") & _late("departure_delay"))
    # A chain is a leg that is not knocked on with the knocked-on legs right after it.
    rows = rows.withColumn("chain", F.count_if(~F.col("knocked_on")).over(order))
    root = ~F.col("knocked_on") & _late("arrival_delay")
    inherited = F.when(F.col("knocked_on"), F.least("came_late", "departure_delay"))
    chains = rows.groupBy(*day, "chain").agg(
        F.max(F.when(root, F.col("origin_airport"))).alias("origin_airport"),
        F.count_if("knocked_on").alias("passed_on"),
        F.coalesce(F.sum(inherited), F.lit(0.0)).alias("minutes"),
    )
    return chains.where(F.col("origin_airport").isNotNull()).groupBy("origin_airport").agg(
        F.count(F.lit(1)).alias("roots"),
        F.sum("passed_on").alias("knocked_on_legs"),
        F.sum("minutes").alias("inherited_minutes"),
        F.max("passed_on").alias("longest_chain"),
    )


def recurring_rotations(legs: DataFrame, min_days: int = 10) -> DataFrame:
    """Strings of airports that aircraft fly on at least ``min_days`` dates, and the delay gained along them.

    A rotation is a stretch of two or more legs that follow each other in an aircraft's day,
    each from where the one before ended.  An aircraft's day is a handful of legs, so its
    stretches are listed in place and only counted across tasks.
    """
    day = F.to_date("SCHEDULED_DEPARTURE")
    leg = F.struct(
        F.col("SCHEDULED_DEPARTURE").alias("at"),
        F.col("LEG_ID").alias("id"),
        F.col("ORIGIN_AIRPORT").alias("origin"),
        F.col("DESTINATION_AIRPORT").alias("destination"),
        _minutes("DEPARTURE_DELAY").alias("departure_delay"),
        _minutes("ARRIVAL_DELAY").alias("arrival_delay"),
    )
    days = legs.where(F.col("TAIL_NUMBER").isNotNull()).groupBy("TAIL_NUMBER", day.alias("day")).agg(F.sort_array(F.collect_list(leg)).alias("legs"))
    numbered = days.select("day", "legs", F.posexplode("legs").alias("first", "leg"))
    # The legs that continue from each leg without a break in place.
    rest = F.slice("legs", F.col("first") + 2, F.size("legs"))
    joined = F.transform(rest, lambda leg, i: leg["origin"] == F.get("legs", F.col("first") + i)["destination"])
    unbroken = F.coalesce(F.nullif(F.array_position(joined, False), F.lit(0)) - 1, F.size(joined))
    numbered = numbered.select("day", "leg", F.slice(rest, 1, unbroken.cast("int")).alias("next"))
    stretches = numbered.select("day", "leg", "next", F.explode(F.sequence(F.lit(1), F.size("next"))).alias("n")).where(F.size("next") > 0)
    last = F.get("next", F.col("n") - 1)
    airports = F.concat(
        F.array("leg.origin", "leg.destination"), F.transform(F.slice("next", 1, F.col("n")), lambda leg: leg["destination"])
    )
    gain = last["arrival_delay"] - F.col("leg.departure_delay")
    on_day = stretches.groupBy(airports.alias("airports"), "day").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum(gain).alias("gain"), F.count(gain).alias("gains")
    )
    rotations = on_day.groupBy("airports").agg(
        F.count(F.lit(1)).alias("days"), F.sum("occurrences").alias("occurrences"), F.try_divide(F.sum("gain"), F.sum("gains")).alias("avg_delay_gain")
    )
    return rotations.where(F.col("days") >= min_days)
