"""Airports day by day: lasting changes of punctuality, departure peaks, and stored delay summaries."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MINUTES_A_DAY = 24 * 60
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Above this size of a sketch its rank error stays well below half a percent.
SKETCH_SIZE = 2000


def flight_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The flight's date; null if there is no such day."""
    midnight = F.try_make_timestamp_ntz(F.col(year), F.col(month), F.col(day), F.lit(0), F.lit(0), F.lit(0))
    return midnight.cast("date")


# Level shifts


def cut_levels(n: np.ndarray, on_time: np.ndarray, min_days: int, penalty: float) -> list[int]:
    """First days of the levels into which a series of daily counts is cut at the least total cost.

    A level costs ``penalty`` plus the spread of its daily shares around its own share, in
    units of the variance of one flight.  Works from the last day back, so
    that of equally good cuts the fewest and then the earliest are found.
    """
    share = on_time.sum() / n.sum()
    days = len(n)
    if share in (0, 1) or days < 2 * min_days:
        return [0]
    flights, good = np.append(0, np.cumsum(n)), np.append(0, np.cumsum(on_time))
    squares = np.append(0, np.cumsum(on_time**2 / n))
    cost = np.full(days + 1, np.inf)
    levels = np.zeros(days + 1, np.int64)
    following = np.full(days + 1, days)
    cost[days] = 0
    for first in range(days - min_days, -1, -1):
        ends = np.arange(first + min_days, days + 1)
        spread = squares[ends] - squares[first] - (good[ends] - good[first]) ** 2 / (flights[ends] - flights[first])
        total = penalty + spread / (share * (1 - share)) + cost[ends]
        # Equal up to rounding.
        best = np.flatnonzero(total <= total.min() * (1 + 1e-12) + 1e-9)
        end = ends[best[np.argmin(levels[ends[best]])]]
        cost[first], levels[first], following[first] = total.min(), levels[end] + 1, end
    cuts = [0]
    while following[cuts[-1]] < days:
        cuts.append(int(following[cuts[-1]]))
    return cuts


def airport_level_shifts(f: DataFrame, min_days: int = 28, penalty: float = 13.0) -> DataFrame:
    """Dates on which an airport's daily on-time share moved to a new lasting level.

    Takes cleaned flights with ``day`` and ``otp_flag``.  They are folded to one row per airport and
    day first, so a task holds an airport's calendar, not its flights.  Returns a row per
    level but the first, with the shares (in percent) before and after.
    """
    dated = f.select("origin_airport", flight_date().alias("day"), "otp_flag").where(
        F.col("origin_airport").isNotNull() & F.col("day").isNotNull()
    )
    daily = dated.groupBy("origin_airport", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("otp_flag").cast("long").alias("on_time"))

    def shifts(airport: pa.Table) -> pa.Table:
        airport = airport.sort_by("day")
        n, on_time = (airport.column(c).to_numpy().astype(np.float64) for c in ("n", "on_time"))
        cuts = cut_levels(n, on_time, min_days, penalty)
        share = 100 * np.add.reduceat(on_time, cuts) / np.add.reduceat(n, cuts)
        first = airport.take(pa.array(cuts[1:], pa.int64()))
        days = np.diff([*cuts, len(n)])[1:]
        columns = (first.column("origin_airport"), first.column("day"), pa.array(days, pa.int64()), pa.array(share[:-1]), pa.array(share[1:]))
        return pa.table(list(columns), ["origin_airport", "shift_date", "days", "otp_before", "otp_after"])

    schema = "origin_airport string, shift_date date, days bigint, otp_before double, otp_after double"
    return daily.groupBy("origin_airport").applyInArrow(shifts, schema)


# Departure peaks


def distinct_rows(rows: DataFrame, *columns: Column) -> DataFrame:
    """The given columns once for each distinct row; only they and a 128-bit digest of the row are shuffled."""
    # Hashes skip nulls, so each column is hashed with whether it is null.
    values = [part for c in rows.columns for part in (F.col(c), F.isnull(c))]
    digest = [F.xxhash64(*values).alias("_h1"), F.xxhash64(*reversed(values)).alias("_h2")]
    return rows.select(*columns, *digest).distinct().drop("_h1", "_h2")


def airport_departure_peaks(flights: DataFrame, minutes: int = 15) -> DataFrame:
    """The busiest ``minutes`` of actual departures per airport and day, from raw flights.

    Each departure opens a window that ends ``minutes`` later and may run past midnight.
    Departures at the same time are counted first.  An airport's days are handled apart; those
    just after midnight also go to the day before, whose windows may reach them.
    """
    hhmm, delay = F.col("SCHEDULED_DEPARTURE"), F.col("DEPARTURE_DELAY")
    exists = (hhmm == 2400) | (hhmm.between(0, 2359) & (hhmm % 100 < 60))
    flown = ~F.col("CANCELLED").eqNullSafe(1) & exists & delay.isNotNull() & ~F.isnan(delay) & F.col("ORIGIN_AIRPORT").isNotNull()
    midnight = F.unix_date(flight_date("YEAR", "MONTH", "DAY")) * F.lit(MINUTES_A_DAY)
    time = midnight + F.floor(hhmm / 100) * 60 + hhmm % 100 + delay
    departed = distinct_rows(flights.where(flown), F.col("ORIGIN_AIRPORT").alias("origin_airport"), time.alias("time"))
    counts = departed.where(F.col("time").isNotNull()).groupBy("origin_airport", "time").agg(F.count(F.lit(1)).alias("n"))
    day = F.floor(F.col("time") / MINUTES_A_DAY)
    days = F.when(F.col("time") - day * MINUTES_A_DAY < minutes, F.array(day, day - 1)).otherwise(F.array(day))
    dealt = counts.select("*", day.alias("own_day"), F.explode(days).alias("day"))
    # Seconds, since a window's bounds are whole numbers.
    second = F.round(F.col("time") * 60).cast("long")
    window = Window.partitionBy("origin_airport", "day").orderBy(second).rangeBetween(0, minutes * 60 - 1)
    opened = dealt.withColumn("in_window", F.sum("n").over(window)).where(F.col("day") == F.col("own_day"))
    peaks = opened.groupBy("origin_airport", "day").agg(
        F.sum("n").alias("departures"),
        F.max(F.struct("in_window", (-second).alias("earliest"))).alias("peak"),
    )
    start = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (-F.col("peak.earliest")).cast("decimal(18,6)"))
    return peaks.select(
        "origin_airport",
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        "departures",
        F.col("peak.in_window").alias("peak_departures"),
        (F.lit("1970-01-01").cast("timestamp_ntz") + start).alias("peak_start"),
    )


# Delays of any period


def summarise_days(f: DataFrame, path: str, days: Iterable[date] | None = None) -> None:
    """Store a summary of arrival delays per airport and day, in a folder per day.

    Takes cleaned flights with ``day``.  With ``days`` only their flights are read and only
    their summaries replaced; a day without flights left keeps none.  A summary is a
    quantile sketch, whose size does not grow with the flights.
    """
    dated = f.withColumn("flight_date", flight_date())
    if days is not None:
        days = sorted(set(days))
        dated = dated.where(F.col("flight_date").isin(*days))
    known = dated.where((F.col("cancelled") == 0) & F.col("origin_airport").isNotNull() & F.col("flight_date").isNotNull())
    summaries = known.groupBy("flight_date", "origin_airport").agg(
        F.count(F.lit(1)).alias("flights"), F.kll_sketch_agg_double("arrival_delay", SKETCH_SIZE).alias("delays")
    )
    # A day's summaries are one small file.
    writer = summaries.repartition("flight_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("flight_date").parquet(path)
    if days is not None:
        filled = {r[0] for r in known.select("flight_date").distinct().collect()}
        for day in (d for d in days if d not in filled):
            summaries.drop("flight_date").limit(0).write.mode("overwrite").parquet(f"{path}/flight_date={day}")


def delays_of_periods(spark: SparkSession, path: str, periods: list[tuple[date, date]]) -> DataFrame:
    """Flights and quantiles of arrival delay per airport and period, both ends included, from stored summaries alone."""
    stored = spark.read.schema("origin_airport string, flights bigint, delays binary, flight_date date").parquet(path)
    bounds = F.array(*[F.struct(F.lit(a).alias("period_start"), F.lit(b).alias("period_end")) for a, b in periods])
    asked = F.filter(bounds, lambda p: F.col("flight_date").between(p["period_start"], p["period_end"]))
    merged = (
        stored.select("*", F.inline(asked))
        .groupBy("period_start", "period_end", "origin_airport")
        .agg(F.sum("flights").alias("flights"), F.kll_merge_agg_double("delays", SKETCH_SIZE).alias("delays"))
    )
    quantiles = [F.kll_sketch_get_quantile_double("delays", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("period_start", "period_end", "origin_airport", "flights", *quantiles)
