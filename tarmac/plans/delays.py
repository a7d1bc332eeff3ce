"""Delay analytics over operated flights, optionally sliced by carrier and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.labels import month_name
from tarmac.functions.rounding import mean_percent, percent, r2
from tarmac.operators.filters import operated_flights, slice_flights, valid_hours
from tarmac.operators.measures import CAUSES, top_labelled
from tarmac.operators.ranking import rank_rows

# Arrival-delay limits in minutes for the severity shares.
SEVERITY_LIMITS = (15, 60, 120)
# Severity index weights for mean delay and the three shares, in that order.
SEVERITY_WEIGHTS = (0.4, 0.3, 0.2, 0.1)


def sliced_flights(f: DataFrame, airline: str | None = None, month: int | None = None) -> DataFrame:
    """Operated flights (diverted included), optionally for one carrier name and month."""
    return slice_flights(operated_flights(f), airline, month)


def _cause_minutes(f: DataFrame) -> DataFrame:
    return f.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c, _ in CAUSES])


def _cause_total():
    expr = None
    for c, _ in CAUSES:
        expr = F.col(c) if expr is None else expr + F.col(c)
    return expr


def delay_kpis(f: DataFrame, airline: str | None = None, month: int | None = None) -> DataFrame:
    """One row: flights, mean delay, share over 15 minutes, top cause with its share, total cause minutes."""
    s = sliced_flights(f, airline, month)
    row = s.agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("arrival_delay").alias("avg_arr"),
        mean_percent(F.col("arrival_delay") > 15).alias("pct_over_15"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c, _ in CAUSES],
    )
    top = top_labelled([(F.col(c), label) for c, label in CAUSES])
    return row.select(
        "flights",
        "avg_arr",
        "pct_over_15",
        top["label"].alias("top_cause"),
        F.coalesce(percent(top["value"], _cause_total()), F.lit(0.0)).alias("top_cause_pct"),
        _cause_total().alias("total_cause_minutes"),
    )


def delay_kpis_by_slice(f: DataFrame) -> DataFrame:
    """The delay headline for every carrier and month filter at once, including "all".

    One pass over operated flights with grouping sets (carrier and month,
    carrier, month, everything).  A null ``airline_name`` or ``month`` means
    every carrier or every month; flights whose own carrier or month is missing
    count in those rows only.  Each row equals ``delay_kpis`` with that
    filter, so a filtered view is a lookup instead of a new job; a filter
    with no operated flights has no row (``delay_kpis`` gives its empty
    headline).
    """
    # The sets multiply one small row per carrier and month, not the flights.
    small = operated_flights(f).groupBy("airline_name", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("arrival_delay").alias("arr"),
        F.count_if(F.col("arrival_delay") > 15).alias("late"),
        *[F.sum(c).alias(c) for c, _ in CAUSES],
    )
    sets = [["airline_name", "month"], ["airline_name"], ["month"], []]
    g = small.groupingSets(sets, "airline_name", "month").agg(
        F.sum("n").alias("flights"),
        F.try_divide(F.sum("arr"), F.sum("n")).alias("avg_arr"),
        (F.try_divide(F.sum("late"), F.sum("n")) * F.lit(100.0)).alias("pct_over_15"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c, _ in CAUSES],
        *[(F.grouping(c) == 0).alias(f"own_{c}") for c in ("airline_name", "month")],
    )
    g = g.where(~(F.col("own_airline_name") & F.col("airline_name").isNull()) & ~(F.col("own_month") & F.col("month").isNull()))
    top = top_labelled([(F.col(c), label) for c, label in CAUSES])
    return g.select(
        "airline_name",
        "month",
        "flights",
        "avg_arr",
        "pct_over_15",
        top["label"].alias("top_cause"),
        F.coalesce(percent(top["value"], _cause_total()), F.lit(0.0)).alias("top_cause_pct"),
        _cause_total().alias("total_cause_minutes"),
    )


def delay_kpis_for(f: DataFrame, choices: DataFrame) -> DataFrame:
    """The delay headline for each chosen ``(airline, month)``; a choice without flights gives the empty headline."""
    slices = delay_kpis_by_slice(f).withColumnsRenamed({"airline_name": "_name", "month": "_month"})
    joined = choices.join(slices, (F.col("airline") == F.col("_name")) & (F.col("month") == F.col("_month")), "left")
    empty = {"flights": 0, "top_cause": CAUSES[0][1], "top_cause_pct": 0.0, "total_cause_minutes": 0.0}
    return joined.drop("_name", "_month").fillna(empty)


def delay_cause_share(f: DataFrame, airline: str | None = None, month: int | None = None) -> DataFrame:
    """Five rows: total minutes per cause and percent of all cause minutes (0 on a zero total)."""
    sums = _cause_minutes(sliced_flights(f, airline, month))
    rows = sums.select(
        _cause_total().alias("total"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("position"), F.lit(label).alias("cause"), F.col(c).alias("minutes"))
                    for i, (c, label) in enumerate(CAUSES)
                ]
            )
        ),
    )
    divisor = F.when(F.col("total") == 0, F.lit(1.0)).otherwise(F.col("total"))
    return rows.select("position", "cause", "minutes", (F.col("minutes") / divisor * F.lit(100.0)).alias("pct"))


def delay_pareto(f: DataFrame, airline: str | None = None, month: int | None = None) -> DataFrame:
    """Causes by descending minutes with scaled minutes, hours and cumulative percent."""
    share = delay_cause_share(f, airline, month)
    ranked = rank_rows(share, [("minutes", True), ("position", False)])
    running = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return ranked.select(
        "rank",
        "cause",
        "minutes",
        (F.col("minutes") / F.lit(3600.0)).alias("scaled_minutes"),
        (F.col("minutes") / F.lit(60.0)).alias("hours"),
        percent(F.sum("minutes").over(running), F.sum("minutes").over(everything)).alias("cum_pct"),
    )


def delay_causes_by_airline(f: DataFrame, airline: str | None = None, month: int | None = None) -> DataFrame:
    """Mean minutes of each cause per operated flight, by carrier."""
    return sliced_flights(f, airline, month).groupBy("airline_name").agg(*[F.avg(c).alias(c) for c, _ in CAUSES])


def delay_causes_by_month(f: DataFrame, airline: str | None = None, month: int | None = None) -> DataFrame:
    """Mean minutes of each cause per operated flight, by calendar month."""
    s = sliced_flights(f, airline, month).where(F.col("month").isNotNull())
    g = s.groupBy("month").agg(*[F.avg(c).alias(c) for c, _ in CAUSES])
    return g.select("month", month_name("month").alias("month_name"), *[c for c, _ in CAUSES])


def delay_by_hour(f: DataFrame, airline: str | None = None, month: int | None = None) -> DataFrame:
    """Operated flights and mean arrival delay by scheduled departure hour (unknown hour left out)."""
    s = valid_hours(sliced_flights(f, airline, month))
    return s.groupBy("dep_hour").agg(F.count(F.lit(1)).alias("flights"), F.avg("arrival_delay").alias("avg_arr"))


def delay_severity_index(f: DataFrame, airline: str | None = None, month: int | None = None) -> DataFrame:
    """Per carrier: shares beyond 15, 60 and 120 minutes and a weighted severity index, ranked."""
    s = sliced_flights(f, airline, month)
    arr = F.col("arrival_delay")
    g = s.groupBy("airline_name").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("arrival_delay").alias("avg_arr"),
        *[mean_percent(arr > F.lit(n)).alias(f"pct{n}") for n in SEVERITY_LIMITS],
    )
    w_mean, w15, w60, w120 = SEVERITY_WEIGHTS
    dsi = r2(
        F.col("avg_arr") * F.lit(w_mean)
        + F.col("pct15") * F.lit(w15)
        + F.col("pct60") * F.lit(w60)
        + F.col("pct120") * F.lit(w120)
    )
    return rank_rows(g.withColumn("dsi", dsi), [("dsi", True), ("airline_name", False)])


def operating_airlines(f: DataFrame) -> DataFrame:
    """Sorted carrier names with at least one operated flight: the valid carrier filter values."""
    names = f.where(F.col("cancelled") == 0).select("airline_name").where(F.col("airline_name").isNotNull()).distinct()
    return rank_rows(names, [("airline_name", False)], name="position")
