"""Calendar trends: month, quarter, weekday, hour, season and the month-by-weekday heat map.

Both years fall in the same month, quarter or weekday group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.labels import SEASONS, day_name, month_name
from tarmac.functions.rounding import mean_percent, r1
from tarmac.operators.measures import summarize, with_rates

TREND_MEASURES = ["flights", "on_time", "cancellations", "avg_arr"]


def monthly_overview(f: DataFrame) -> DataFrame:
    """Per month: flights, unrounded on-time percent and mean arrival delay over all flights."""
    g = (
        f.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            mean_percent("otp_flag").alias("otp_pct"),
            F.avg("arrival_delay").alias("avg_arr"),
        )
    )
    return g.select("month", month_name("month").alias("month_name"), "flights", "otp_pct", "avg_arr")


def monthly_trend(f: DataFrame) -> DataFrame:
    """Per month: volume, on-time and cancellation rates, mean arrival delay."""
    g = with_rates(summarize(f, ["month"], TREND_MEASURES))
    return g.select("month", month_name("month").alias("month_name"), *TREND_MEASURES, "otp_pct", "cancel_pct")


def quarterly_trend(f: DataFrame) -> DataFrame:
    """Per quarter label: volume, on-time and cancellation rates, mean arrival delay."""
    return with_rates(summarize(f, ["quarter"], TREND_MEASURES))


def weekday_trend(f: DataFrame, target: float = 75.0) -> DataFrame:
    """Per weekday with its full name: volume, on-time rate, cancellations, delay; against a target."""
    g = with_rates(summarize(f, ["day_of_week"], TREND_MEASURES))
    return g.select(
        "day_of_week",
        day_name("day_of_week", full=True).alias("day_name"),
        *TREND_MEASURES,
        "otp_pct",
        (F.col("otp_pct") >= F.lit(float(target))).alias("meets_target"),
    )


def hourly_trend(f: DataFrame) -> DataFrame:
    """Per scheduled departure hour (unknown left out, 24 kept): flights, on-time, delay, rate."""
    g = with_rates(summarize(f.where(F.col("dep_hour") >= 0), ["dep_hour"], ["flights", "on_time", "avg_arr"]))
    return g.select("dep_hour", "flights", "on_time", "avg_arr", "otp_pct")


def seasonal_trend(f: DataFrame, target: float = 75.0) -> DataFrame:
    """All four seasons in calendar order; a season without flights has null measures."""
    g = with_rates(summarize(f, ["season"], TREND_MEASURES))
    spark = f.sparkSession
    seasons = spark.createDataFrame(
        [(i + 1, name) for i, (name, _) in enumerate(SEASONS)], "position int, season string"
    )
    joined = seasons.join(g, on="season", how="left")
    return joined.select(
        "position",
        "season",
        *TREND_MEASURES,
        "otp_pct",
        "cancel_pct",
        (F.col("otp_pct") >= F.lit(float(target))).alias("meets_target"),
    )


def month_weekday_delay(f: DataFrame) -> DataFrame:
    """Month by weekday mean arrival delay, one decimal; seven weekday columns, empty cells null."""
    days = list(range(1, 8))
    grid = (
        f.where(F.col("month").isNotNull())
        .groupBy("month")
        .pivot("day_of_week", days)
        .agg(F.avg("arrival_delay"))
    )
    return grid.select(
        "month", month_name("month").alias("month_name"), *[r1(F.col(str(d))).alias(f"d{d}") for d in days]
    )
