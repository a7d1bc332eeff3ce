"""Streaming versions of the network KPIs, daily carrier punctuality and
hourly airport delays, and alerts on late aircraft.

Each keeps its running totals in Spark's state store and writes changed
groups to a changelog table (see ``changelog``).  None of them sets a
watermark: flights may arrive weeks after later dates, and every row must
count, so state is kept for every key.  The keys are small sets
(carrier by airport, carrier by day, airport by hour), so the state grows
with the calendar, not with the flights.  Only the alerts keep legs in their
state, by aircraft and day, because a leg may come late between two others.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.network import finish_network_kpis, network_partials
from tarmac.plans.prepare import prepare_flights
from tarmac.plans.rotations import LATE_MINUTES
from tarmac.streaming.changelog import BATCH_FILES, latest_rows, run_changelog, stream_source


def _folders(state_dir: str) -> tuple[str, str]:
    return os.path.join(state_dir, "changes"), os.path.join(state_dir, "checkpoint")


def stream_network_kpis(
    spark: SparkSession,
    source_dir: str,
    airlines: DataFrame,
    state_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int = BATCH_FILES,
) -> DataFrame:
    """Process every flight file that has arrived and return the network KPI row so far.

    The stream keeps one running row per (carrier code, origin airport); the
    KPI row is folded from those, so distinct counts stay exact.
    """
    raw = stream_source(spark, source_dir, file_glob, max_files_per_trigger)
    partials = network_partials(prepare_flights(raw, airlines))
    changes, checkpoint = _folders(state_dir)
    run_changelog(partials, changes, checkpoint, name=None)
    return finish_network_kpis(latest_rows(spark, changes, ["airline", "origin_airport"]))


def stream_daily_carrier_otp(
    spark: SparkSession,
    source_dir: str,
    airlines: DataFrame,
    state_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int = BATCH_FILES,
) -> DataFrame:
    """Per flight date and carrier code: flights, on-time flights and on-time percent, late rows included."""
    raw = stream_source(spark, source_dir, file_glob, max_files_per_trigger)
    prepared = prepare_flights(raw, airlines, extra_columns=("DAY",))
    # An impossible date gives a null date instead of stopping the stream.
    midnight = F.try_make_timestamp_ntz(F.col("year"), F.col("month"), F.col("day"), F.lit(0), F.lit(0), F.lit(0))
    dated = prepared.select(
        midnight.cast("date").alias("flight_date"),
        "airline",
        "otp_flag",
    )
    daily = dated.groupBy("flight_date", "airline").agg(
        F.count(F.lit(1)).alias("flights"), F.sum(F.col("otp_flag").cast("long")).alias("on_time")
    )
    changes, checkpoint = _folders(state_dir)
    run_changelog(daily, changes, checkpoint)
    latest = latest_rows(spark, changes, ["flight_date", "airline"])
    otp = F.rint(F.lit(1000.0) * F.col("on_time") / F.col("flights")) / F.lit(10.0) + F.lit(0.0)
    return latest.select("flight_date", "airline", "flights", "on_time", otp.alias("otp_pct"))


def departure_time(year="YEAR", month="MONTH", day="DAY", hhmm="SCHEDULED_DEPARTURE"):
    """Scheduled departure as a local timestamp: the date plus HHMM (2400 is next day 00:00)."""
    hours = (F.col(hhmm) / 100).cast("int")
    minutes = F.col(hhmm) % 100
    midnight = F.try_make_timestamp_ntz(F.col(year), F.col(month), F.col(day), F.lit(0), F.lit(0), F.lit(0))
    return midnight + F.make_dt_interval(F.lit(0), hours, minutes, F.lit(0))


def stream_hourly_airport_delays(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int = BATCH_FILES,
    window_length: str = "3 hours",
    slide: str = "1 hour",
) -> DataFrame:
    """Sliding windows per origin airport: departures, operated ones and their mean departure delay."""
    raw = stream_source(spark, source_dir, file_glob, max_files_per_trigger)
    timed = raw.where(F.col("SCHEDULED_DEPARTURE").isNotNull() & F.col("ORIGIN_AIRPORT").isNotNull()).select(
        F.col("ORIGIN_AIRPORT").alias("origin_airport"),
        departure_time().alias("event_time"),
        F.col("CANCELLED"),
        F.col("DEPARTURE_DELAY"),
    )
    timed = timed.where(F.col("event_time").isNotNull())
    operated = ~F.col("CANCELLED").eqNullSafe(F.lit(1))
    delay = F.col("DEPARTURE_DELAY")
    usable = operated & delay.isNotNull() & ~F.isnan(delay)
    windows = timed.groupBy("origin_airport", F.window("event_time", window_length, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(operated).alias("operated"),
        F.avg(F.when(usable, delay)).alias("avg_dep_delay"),
    )
    flat = windows.select(
        "origin_airport",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "flights",
        "operated",
        "avg_dep_delay",
    )
    changes, checkpoint = _folders(state_dir)
    run_changelog(flat, changes, checkpoint)
    return latest_rows(spark, changes, ["origin_airport", "window_start"]).select(
        "origin_airport", "window_start", "window_end", "flights", "operated", "avg_dep_delay"
    )


def alerts_of_day(legs: Column) -> Column:
    """Runs of two or more late legs in an aircraft's ordered day, as ``array<struct<...>>`` named like the alert columns."""

    def late(leg: Column) -> Column:
        return F.coalesce(leg["arrival_delay"] > LATE_MINUTES, F.lit(False))

    def alert(leg: Column, i: Column) -> Column:
        """The alert of the run that starts at this leg; null if none does."""
        rest = F.slice(legs, i + 1, F.size(legs))
        in_time = F.array_position(F.transform(rest, lambda x: late(x)), False).cast("int")
        length = F.when(in_time == 0, F.size(rest)).otherwise(in_time - 1)
        run, after = F.slice(rest, 1, length), F.slice(rest, length + 1, F.size(rest))
        goes_on = (i > 0) & late(F.get(legs, i - 1))
        return F.when(
            ~goes_on & (length > 1),
            F.struct(
                F.get(run, F.lit(1))["leg_id"].alias("leg_id"),
                F.get(run, F.lit(1))["at"].alias("raised_at"),
                length.cast("long").alias("late_legs"),
                F.array_max(F.transform(run, lambda x: x["arrival_delay"])).alias("worst_delay"),
                F.get(run, length - 1)["destination"].alias("last_airport"),
                F.exists(after, lambda x: F.coalesce(x["arrival_delay"] <= LATE_MINUTES, F.lit(False))).alias("recovered"),
            ),
        )

    return F.filter(F.transform(legs, alert), lambda a: a.isNotNull())


def stream_aircraft_alerts(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int = BATCH_FILES,
) -> DataFrame:
    """Aircraft that arrived late twice or more in a row within a day, and whether they recovered.

    Each batch of legs that arrives writes the alerts of the aircraft days it touches anew,
    so an alert is out as soon as its second late leg is in, and a leg that comes late corrects
    it.  The result holds the latest alerts of every aircraft and day.
    """
    raw = stream_source(spark, source_dir, file_glob, max_files_per_trigger)
    leg = F.struct(
        F.col("SCHEDULED_DEPARTURE").alias("at"),
        F.col("LEG_ID").alias("leg_id"),
        F.col("DESTINATION_AIRPORT").alias("destination"),
        F.nanvl("ARRIVAL_DELAY", F.lit(None)).alias("arrival_delay"),
    )
    day = F.to_date("SCHEDULED_DEPARTURE").alias("day")
    days = raw.where(F.col("TAIL_NUMBER").isNotNull()).groupBy(F.col("TAIL_NUMBER").alias("tail_number"), day).agg(F.sort_array(F.collect_list(leg)).alias("legs"))
    changes, checkpoint = _folders(state_dir)
    run_changelog(days.select("tail_number", "day", alerts_of_day(F.col("legs")).alias("alerts")), changes, checkpoint)
    latest = latest_rows(spark, changes, ["tail_number", "day"])
    return latest.select("tail_number", F.inline("alerts")).select(
        "leg_id", "tail_number", "raised_at", "late_legs", "worst_delay", "last_airport", "recovered"
    )
