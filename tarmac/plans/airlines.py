"""Carrier scorecards, rankings and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.formatting import format_scorecard
from tarmac.functions.labels import first_word
from tarmac.functions.rounding import r1, r2
from tarmac.operators.measures import CAUSES, carrier_reliability, stable_mean, summarize, with_rates
from tarmac.operators.ranking import arg_extreme, rank_rows

CAUSE_MEANS = tuple(f"avg_{c}" for c, _ in CAUSES)


def airline_scorecard(f: DataFrame) -> DataFrame:
    """Per carrier name over all flights: volume, rates, mean delays, reliability; ranked by on-time rate."""
    card = summarize(
        f, ["airline_name"], ["flights", "on_time", "cancellations", "avg_arr", "avg_dep", *CAUSE_MEANS]
    )
    card = with_rates(card).withColumn("reliability", carrier_reliability())
    return rank_rows(card, [("otp_pct", True), ("airline_name", False)])


def airline_otp_leaderboard(f: DataFrame) -> DataFrame:
    """Carriers from worst to best on-time rate."""
    card = with_rates(summarize(f, ["airline_name"], ["flights", "on_time"]))
    return rank_rows(card, [("otp_pct", False), ("airline_name", False)], name="position")


def airline_summary(scorecard: DataFrame) -> DataFrame:
    """One row over a carrier scorecard: best and worst carrier, unweighted means, total flights."""
    return scorecard.agg(
        F.count(F.lit(1)).alias("carriers"),
        first_word(arg_extreme("airline_name", "otp_pct", "airline_name")).alias("best_carrier"),
        F.max("otp_pct").alias("best_otp"),
        first_word(arg_extreme("airline_name", "otp_pct", "airline_name", largest=False)).alias("worst_carrier"),
        F.min("otp_pct").alias("worst_otp"),
        stable_mean("otp_pct").alias("mean_otp_pct"),
        stable_mean("avg_arr").alias("mean_avg_arr"),
        F.coalesce(F.sum("flights"), F.lit(0).cast("long")).alias("total_flights"),
    )


RANKINGS = {
    "avg_arr": [("avg_arr", True), ("airline_name", False)],
    "otp_pct": [("otp_pct", True), ("airline_name", False)],
    "otp_pct_ascending": [("otp_pct", False), ("airline_name", False)],
}


def airline_ranking(scorecard: DataFrame, by: str = "avg_arr") -> DataFrame:
    """Carriers ranked by mean arrival delay (most delayed first) or by on-time rate."""
    if by not in RANKINGS:
        raise ValueError(f"unknown ranking {by!r}; choose one of {sorted(RANKINGS)}")
    cols = scorecard.select("airline_name", "flights", "otp_pct", "avg_arr", "cancel_pct", "reliability")
    return rank_rows(cols, RANKINGS[by])


def airline_ranking_by_otp(scorecard: DataFrame) -> DataFrame:
    """The carriers in both orders of on-time rate; ``best_first`` tells which, ``rank`` the place in it."""
    orders = (airline_ranking(scorecard, by).withColumn("best_first", F.lit(by == "otp_pct")) for by in ("otp_pct", "otp_pct_ascending"))
    best, worst = orders
    both = best.unionByName(worst)
    return both.select("best_first", *[c for c in both.columns if c != "best_first"])


def airline_cause_matrix(f: DataFrame) -> DataFrame:
    """Carrier by cause matrix of mean delay minutes per flight, to one decimal."""
    return f.groupBy("airline_name").agg(*[r1(F.avg(c)).alias(c[: -len("_delay")]) for c, _ in CAUSES])


def airline_cause_means(f: DataFrame) -> DataFrame:
    """One row per carrier and cause with the unrounded mean minutes per flight."""
    wide = f.groupBy("airline_name").agg(*[F.avg(c).alias(label) for c, label in CAUSES])
    return wide.unpivot("airline_name", [F.col(f"`{label}`") for _, label in CAUSES], "cause", "avg_minutes")


# On-time bands: lower bounds (inclusive) of the middle and top band.
OTP_BANDS = (60.0, 80.0)


def otp_target_status(t: DataFrame, target: float = 80.0, rate: str = "otp_pct") -> DataFrame:
    """Add ``meets_target`` (rate at least ``target``) and ``band`` (0 below 60, 1 below 80, 2 from 80)."""
    otp = F.col(rate)
    low, high = OTP_BANDS
    band = F.when(otp < low, 0).when(otp < high, 1).when(otp >= high, 2)
    return t.select("*", (otp >= F.lit(float(target))).alias("meets_target"), band.alias("band"))


def carrier_otp_targets(f: DataFrame, target: float = 80.0) -> DataFrame:
    """Carrier on-time rate against a target, with a three-level band."""
    card = with_rates(summarize(f, ["airline_name"], ["flights", "on_time"]))
    return otp_target_status(card, target).select("airline_name", "flights", "otp_pct", "meets_target", "band")


def carrier_monthly_scorecard(f: DataFrame) -> DataFrame:
    """Carrier scorecard per year and month, with the change in on-time rate from the previous month.

    The previous month is the calendar month before (December before January);
    when the carrier has no row there, the change is null.  The window runs
    over aggregated carrier-month rows, partitioned by carrier.
    """
    card = with_rates(
        summarize(f, ["airline_name", "year", "month"], ["flights", "on_time", "cancellations", "avg_arr"])
    )
    index = F.col("year") * 12 + F.col("month")
    w = Window.partitionBy("airline_name").orderBy(index)
    prev_index = F.lag(index).over(w)
    prev_otp = F.lag("otp_pct").over(w)
    change = F.when(prev_index == index - 1, F.col("otp_pct") - prev_otp)
    return card.select(
        "airline_name",
        "year",
        "month",
        "flights",
        "on_time",
        "cancellations",
        "avg_arr",
        "otp_pct",
        "cancel_pct",
        change.alias("otp_change"),
    )


# Report columns of the carrier table: output name, source column and text format.
SCORECARD_DISPLAY = {
    "rank": ("rank", None),
    "airline": ("airline_name", None),
    "flights": ("flights", "count"),
    "otp": ("otp_pct", "percent1"),
    "avg_arr_delay": ("avg_arr", "minutes"),
    "avg_dep_delay": ("avg_dep", "minutes"),
    "cancel": ("cancel_pct", "percent2"),
    "reliability": ("reliability", "decimal1"),
}


def airline_scorecard_display(scorecard: DataFrame) -> DataFrame:
    """The carrier scorecard rendered as report text, one line per carrier."""
    return format_scorecard(scorecard, SCORECARD_DISPLAY)


def airline_month_cancellations(f: DataFrame) -> DataFrame:
    """Carrier by month matrix of cancellation rates; twelve columns, empty cells 0."""
    months = list(range(1, 13))
    grid = (
        f.where(F.col("month").between(1, 12))
        .groupBy("airline_name")
        .pivot("month", months)
        .agg(F.avg("cancelled"))
    )
    cells = [F.coalesce(r2(F.col(str(m)) * F.lit(100.0)), F.lit(0.0)).alias(f"m{m}") for m in months]
    return grid.select("airline_name", first_word("airline_name").alias("short_name"), *cells)
