"""Cancellation headline, reasons, breakdowns and hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.labels import cancel_description, day_name, known_cancel_reason, month_name
from tarmac.functions.rounding import percent
from tarmac.operators.measures import summarize, with_rates
from tarmac.operators.ranking import arg_extreme, rank_rows


def cancellation_kpis(f: DataFrame) -> DataFrame:
    """One row: cancellations, their rate, weather and carrier shares, and the month with most of them.

    Worked from one small per-month aggregate so the flights are read once.
    """
    cancelled = F.col("cancelled") == 1
    reason = F.col("cancellation_reason")
    by_month = f.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(cancelled).alias("cancellations"),
        F.count_if(cancelled & (reason == "B")).alias("weather"),
        F.count_if(cancelled & (reason == "A")).alias("carrier"),
    )
    row = by_month.agg(
        F.coalesce(F.sum("rows"), F.lit(0).cast("long")).alias("rows"),
        F.coalesce(F.sum("cancellations"), F.lit(0).cast("long")).alias("cancellations"),
        F.sum("weather").alias("weather"),
        F.sum("carrier").alias("carrier"),
        arg_extreme(
            "month", F.when(F.col("month").isNotNull() & (F.col("cancellations") > 0), F.col("cancellations")), "month"
        ).alias("worst_month"),
    )
    return row.select(
        "cancellations",
        percent("cancellations", "rows").alias("cancel_pct"),
        percent("weather", "cancellations").alias("weather_pct"),
        percent("carrier", "cancellations").alias("carrier_pct"),
        month_name("worst_month").alias("worst_month"),
    )


def cancellation_reasons(f: DataFrame) -> DataFrame:
    """Cancelled flights by decoded reason (A-D only) with shares among them, largest first."""
    labelled = f.where(F.col("cancelled") == 1).select(known_cancel_reason("cancellation_reason").alias("reason"))
    counts = labelled.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("cancellations"))
    shares = counts.select(
        "reason", "cancellations", percent("cancellations", F.sum("cancellations").over(Window.partitionBy())).alias("share_pct")
    )
    return rank_rows(shares, [("cancellations", True), ("reason", False)], name="position")


def _cancellation_rates(f: DataFrame, keys: list[str]) -> DataFrame:
    return with_rates(summarize(f, keys, ["flights", "cancellations"]))


def cancellations_by_airline(f: DataFrame) -> DataFrame:
    """Cancellations and rate per carrier, lowest rate first."""
    return rank_rows(_cancellation_rates(f, ["airline_name"]), [("cancel_pct", False), ("airline_name", False)])


def cancellations_by_month(f: DataFrame) -> DataFrame:
    """Cancellations and rate per calendar month."""
    g = _cancellation_rates(f, ["month"])
    return g.select("month", month_name("month").alias("month_name"), "flights", "cancellations", "cancel_pct")


def cancellations_by_weekday(f: DataFrame) -> DataFrame:
    """Cancellations and rate per day of the week."""
    g = _cancellation_rates(f, ["day_of_week"])
    return g.select("day_of_week", day_name("day_of_week").alias("day_name"), "flights", "cancellations", "cancel_pct")


def cancellation_hierarchy(f: DataFrame) -> DataFrame:
    """Cancellations by carrier, then by reason (unknown is ``Other``), with percent of parent.

    Carrier rows carry a null reason.  Built with a rollup over the small
    carrier-by-reason counts.
    """
    leaves = (
        f.where(F.col("cancelled") == 1)
        .select("airline_name", cancel_description("cancellation_reason", other="Other").alias("reason"))
        .where(F.col("airline_name").isNotNull())
        .groupBy("airline_name", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    tree = leaves.rollup("airline_name", "reason").agg(
        F.sum("n").alias("cancellations"), F.grouping_id().alias("level")
    )
    tree = tree.where(F.col("level") < 3)
    carrier_total = F.max(F.when(F.col("level") == 1, F.col("cancellations"))).over(Window.partitionBy("airline_name"))
    grand_total = F.sum(F.when(F.col("level") == 1, F.col("cancellations"))).over(Window.partitionBy())
    parent = F.when(F.col("level") == 1, grand_total).otherwise(carrier_total)
    return tree.select("airline_name", "reason", "cancellations", percent("cancellations", parent).alias("pct_of_parent"))
