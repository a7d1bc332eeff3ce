"""Departure delays forecast an hour ahead from what is known by then about the aircraft and the airport."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.plans.rotations import LATE_MINUTES

AHEAD = 60
LOOK_BACK = 180
MINUTES_A_DAY = 24 * 60
FEATURES = ("aircraft_known", "aircraft_so_far", "aircraft_age", "airport_so_far", "hour", "month")


def _timed(legs: DataFrame) -> DataFrame:
    """Legs with their scheduled minute ``at`` and delay, where NaN counts as missing."""
    at = F.col("SCHEDULED_DEPARTURE")
    return legs.select(
        F.col("LEG_ID").alias("leg_id"),
        F.col("TAIL_NUMBER").alias("tail_number"),
        F.col("ORIGIN_AIRPORT").alias("airport"),
        F.to_date(at).alias("day"),
        (F.unix_date(F.to_date(at)) * MINUTES_A_DAY + F.hour(at) * 60 + F.minute(at) + F.second(at) / 60).alias("at"),
        F.nanvl("DEPARTURE_DELAY", F.lit(None)).alias("delay"),
    )


def with_aircraft_delay(legs: DataFrame) -> DataFrame:
    """Add ``aircraft_delay`` and ``aircraft_at``: the delay so far, at the cut-off, of the aircraft's latest known leg that day, and its time.

    Known legs and cut-offs are put in one order of time per aircraft and day; each cut-off
    takes the last leg before it.  Legs of unknown aircraft are spread by their ids.
    """
    alone = F.when(F.col("tail_number").isNull(), F.col("leg_id"))
    known = legs.where(F.col("delay").isNotNull()).select(
        "tail_number", "day", alone.alias("alone"), F.col("at").alias("time"), F.struct("at", "delay").alias("known"), F.lit(None).cast("struct<leg_id:bigint,airport:string,at:double,delay:double>").alias("asked"), F.col("leg_id").alias("tie")
    )
    asked = legs.select(
        "tail_number", "day", alone.alias("alone"), (F.col("at") - AHEAD).alias("time"), F.lit(None).cast("struct<at:double,delay:double>").alias("known"), F.struct("leg_id", "airport", "at", "delay").alias("asked"), F.lit(None).cast("bigint").alias("tie")
    )
    order = Window.partitionBy("tail_number", "day", "alone").orderBy("time", F.col("asked").isNotNull(), "tie").rowsBetween(Window.unboundedPreceding, 0)
    last = F.when(F.col("tail_number").isNotNull(), F.last("known", ignorenulls=True).over(order))
    rows = known.unionByName(asked).withColumn("last", last).where(F.col("asked").isNotNull())
    so_far = F.when(F.col("last").isNotNull(), F.least(F.col("last.delay"), F.col("time") - F.col("last.at")))
    return rows.select("asked.*", "day", so_far.alias("aircraft_delay"), (F.col("time") - F.col("last.at")).alias("aircraft_age"))


def with_airport_delay(legs: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``airport_delay``: the mean delay so far of known legs from the same airport in the hours before the cut-off.

    A late leg's delay so far grows by the minute until it has left.  The sum over many legs is
    therefore a straight line between the times at which a leg appears, leaves or is too old,
    and running sums of its changes give it at every cut-off, with no pairs of legs.  An
    airport's days are handled apart; legs late in the day also go to the next one.
    """
    at, delay = F.col("at"), F.col("delay")
    grows = delay > 0
    leaves = grows & (delay < LOOK_BACK)

    def change(time: Column, legs: int, slope: Column, level: Column) -> Column:
        return F.struct(time.alias("time"), F.lit(legs).alias("legs"), slope.cast("double").alias("slope"), level.cast("double").alias("level"))

    day = F.floor(at / MINUTES_A_DAY)
    start = F.when(grows, -(at - F.col("on_day") * MINUTES_A_DAY)).otherwise(delay)
    changes = F.array(
        change(at, 1, grows.cast("int"), start),
        change(at + delay, 0, F.lit(-1), delay - start),
        change(at + LOOK_BACK, -1, -(grows & ~leaves).cast("int"), -F.when(leaves, delay).otherwise(start)),
    )
    changes = F.filter(changes, lambda c: (c["legs"] != 0) | leaves)
    days = F.when(F.floor((at + LOOK_BACK) / MINUTES_A_DAY) > day, F.array(day, day + 1)).otherwise(F.array(day))
    dealt = known.where(delay.isNotNull()).select("airport", "at", "delay", F.explode(days).alias("on_day"))
    events = dealt.select("airport", "on_day", F.inline(changes)).groupBy("airport", "on_day", "time").agg(
        F.sum("legs").alias("legs"), F.sum("slope").alias("slope"), F.sum("level").alias("level")
    )
    cut_off = at - AHEAD
    asked = legs.select("airport", F.floor(cut_off / MINUTES_A_DAY).alias("on_day"), cut_off.alias("time"), F.struct("*").alias("asked"))
    order = Window.partitionBy("airport", "on_day").orderBy("time", F.col("asked").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    minute = F.col("time") - F.col("on_day") * MINUTES_A_DAY
    total = F.sum("slope").over(order) * minute + F.sum("level").over(order)
    rows = events.unionByName(asked, allowMissingColumns=True)
    rows = rows.withColumns({"n": F.sum("legs").over(order), "total": total}).where(F.col("asked").isNotNull())
    return rows.select("asked.*", F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("airport_delay"))


def known_before_departure(legs: DataFrame) -> DataFrame:
    """Per leg: ``leg_id, year, delay, aircraft_delay, airport_delay`` and the other features, as known an hour before."""
    timed = _timed(legs)
    return with_airport_delay(with_aircraft_delay(timed), timed).select(
        "leg_id",
        F.year("day").alias("year"),
        "delay",
        "aircraft_delay",
        "airport_delay",
        F.col("aircraft_delay").isNotNull().cast("double").alias("aircraft_known"),
        F.coalesce("aircraft_delay", F.lit(0.0)).alias("aircraft_so_far"),
        F.coalesce("aircraft_age", F.lit(-1.0)).alias("aircraft_age"),
        F.coalesce("airport_delay", F.lit(0.0)).alias("airport_so_far"),
        F.floor(F.pmod("at", F.lit(MINUTES_A_DAY)) / 60).cast("double").alias("hour"),
        F.month("day").cast("double").alias("month"),
    )


def learn_late_departures(known: DataFrame, path: str) -> None:
    """Fit the chance of a late departure on departed legs of :func:`known_before_departure` and store the model."""
    departed = known.where(F.col("delay").isNotNull()).withColumn("label", (F.col("delay") > LATE_MINUTES).cast("double"))
    steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"), GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=1)]
    Pipeline(stages=steps).fit(departed).write().save(path)


def forecast_late_departures(known: DataFrame, path: str) -> DataFrame:
    """``leg_id, aircraft_delay, airport_delay, late_probability`` by the model stored at ``path``."""
    scored = PipelineModel.load(path).transform(known)
    return scored.select("leg_id", "aircraft_delay", "airport_delay", vector_to_array("probability")[1].alias("late_probability"))
