"""Network-wide headline figures over prepared flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.labels import DELAY_CLASSES
from tarmac.functions.rounding import percent, r1, round_exact
from tarmac.operators.measures import count_rows, total

NETWORK_KPI_COLUMNS = (
    "flights",
    "on_time",
    "cancellations",
    "diversions",
    "delayed",
    "otp_pct",
    "cancel_pct",
    "divert_pct",
    "delayed_pct",
    "carriers",
    "origins",
    "avg_arr",
    "avg_dep",
)


def network_partials(f: DataFrame) -> DataFrame:
    """Additive KPI parts per (carrier code, origin airport).

    The result has one row per pair that occurs, so it stays small however many
    flights there are; distinct carriers and origins are counted from it
    without a second pass over the flights.  It is also valid on a stream.
    """
    operated = F.col("cancelled") == 0
    return f.groupBy("airline", "origin_airport").agg(
        count_rows().alias("flights"),
        total("otp_flag").alias("on_time"),
        total("cancelled").alias("cancellations"),
        total("diverted").alias("diversions"),
        F.count_if(operated & (F.col("arrival_delay") > 15)).alias("delayed"),
        F.count_if(operated).alias("operated"),
        F.sum(F.when(operated, F.col("arrival_delay"))).alias("arr_sum"),
        F.sum(F.when(operated, F.col("departure_delay"))).alias("dep_sum"),
    )


def finish_network_kpis(partials: DataFrame) -> DataFrame:
    """Fold KPI parts into the one-row network summary."""
    totals = partials.agg(
        total("flights").alias("flights"),
        total("on_time").alias("on_time"),
        total("cancellations").alias("cancellations"),
        total("diversions").alias("diversions"),
        total("delayed").alias("delayed"),
        total("operated").alias("operated"),
        F.sum("arr_sum").alias("arr_sum"),
        F.sum("dep_sum").alias("dep_sum"),
        F.count_distinct("airline").alias("carriers"),
        F.count_distinct("origin_airport").alias("origins"),
    )
    return totals.select(
        "flights",
        "on_time",
        "cancellations",
        "diversions",
        "delayed",
        round_exact(percent("on_time", "flights"), 2).alias("otp_pct"),
        round_exact(percent("cancellations", "flights"), 2).alias("cancel_pct"),
        round_exact(percent("diversions", "flights"), 2).alias("divert_pct"),
        percent("delayed", "flights").alias("delayed_pct"),
        "carriers",
        "origins",
        r1(F.try_divide("arr_sum", "operated")).alias("avg_arr"),
        r1(F.try_divide("dep_sum", "operated")).alias("avg_dep"),
    )


def network_kpis(f: DataFrame) -> DataFrame:
    """One row: volume, punctuality, delays, cancellations, diversions, carriers, airports."""
    return finish_network_kpis(network_partials(f))


def flight_status_mix(f: DataFrame) -> DataFrame:
    """On time, delayed, cancelled and diverted counts with shares of their sum.

    Diverted flights are also on time or delayed, so the four overlap.
    """
    counts = f.agg(
        total("otp_flag").alias("on_time"),
        F.count_if((F.col("cancelled") == 0) & (F.col("arrival_delay") > 15)).alias("delayed"),
        total("cancelled").alias("cancelled"),
        total("diverted").alias("diverted"),
    )
    rows = counts.select(
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("position"), F.lit("On Time").alias("status"), F.col("on_time").alias("flights")),
                F.struct(F.lit(2).alias("position"), F.lit("Delayed").alias("status"), F.col("delayed").alias("flights")),
                F.struct(
                    F.lit(3).alias("position"), F.lit("Cancelled").alias("status"), F.col("cancelled").alias("flights")
                ),
                F.struct(F.lit(4).alias("position"), F.lit("Diverted").alias("status"), F.col("diverted").alias("flights")),
            )
        )
    )
    denominator = F.sum("flights").over(Window.partitionBy())
    return rows.select("position", "status", "flights", percent(F.col("flights"), denominator).alias("share_pct"))


def delay_category_distribution(f: DataFrame) -> DataFrame:
    """Operated flights per arrival-delay class, all five classes, empty ones as 0."""
    labels = [label for _, label in DELAY_CLASSES]
    operated = f.where(F.col("cancelled") == 0)
    counts = operated.agg(*[F.count_if(F.col("delay_cat") == lab).alias(f"c{i}") for i, lab in enumerate(labels)])
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"), F.lit(lab).alias("delay_cat"), F.col(f"c{i}").alias("flights")
                    )
                    for i, lab in enumerate(labels)
                ]
            )
        )
    )
