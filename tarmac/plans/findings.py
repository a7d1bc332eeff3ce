"""Findings and the executive report.

Both read the flights once, in one linear plan.  The flights are first
folded into a small aggregate per (carrier code, carrier name, origin,
month); grouping sets over that aggregate then give, in one more pass, a row
per carrier name, per month, per carrier code, per origin and one for the
whole network, tagged by grouping id; a final one-row aggregate picks the
best and worst carrier, the peak month, the distinct counts and the top cause
from those tagged rows.  No branch is joined back, so nothing is read twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.labels import month_name
from tarmac.functions.rounding import percent, r1
from tarmac.operators.measures import FINDINGS_CAUSES, top_labelled, total
from tarmac.operators.ranking import arg_extreme

CAUSE_COLUMNS = tuple(c for c, _ in FINDINGS_CAUSES)
SUMMED = ("flights", "on_time", "cancellations", "arr_sum", "operated", "op_arr_sum", "op_dep_sum", *CAUSE_COLUMNS)
KEYS = ("airline_name", "month", "airline", "origin_airport")
# Grouping ids of the grouping sets over KEYS (a set bit marks a key left out).
BY_CARRIER_NAME, BY_MONTH, BY_CARRIER_CODE, BY_ORIGIN, WHOLE = 0b0111, 0b1011, 0b1101, 0b1110, 0b1111


def findings_parts(f: DataFrame) -> DataFrame:
    """Additive parts per carrier code, carrier name, origin and month."""
    operated = F.col("cancelled") == 0
    return f.groupBy("airline", "airline_name", "origin_airport", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        total("otp_flag").alias("on_time"),
        total("cancelled").alias("cancellations"),
        F.sum("arrival_delay").alias("arr_sum"),
        F.count_if(operated).alias("operated"),
        F.sum(F.when(operated, F.col("arrival_delay"))).alias("op_arr_sum"),
        F.sum(F.when(operated, F.col("departure_delay"))).alias("op_dep_sum"),
        *[F.sum(c).alias(c) for c in CAUSE_COLUMNS],
    )


def findings_sets(f: DataFrame) -> DataFrame:
    """The parts regrouped per carrier name, month, carrier code, origin and overall, tagged by ``gid``."""
    parts = findings_parts(f)
    sets = [[k] for k in KEYS] + [[]]
    return parts.groupingSets(sets, *KEYS).agg(F.grouping_id().alias("gid"), *[F.sum(c).alias(c) for c in SUMMED])


def _in(gid: int, key: str | None = None) -> Column:
    cond = F.col("gid") == gid
    return cond & F.col(key).isNotNull() if key else cond


def _whole(c: str) -> Column:
    return F.max(F.when(_in(WHOLE), F.col(c)))


def _carrier_pick(rounded: bool, largest: bool) -> Column:
    rate = percent("on_time", "flights")
    otp = r1(rate) if rounded else rate
    return arg_extreme("airline_name", F.when(_in(BY_CARRIER_NAME, "airline_name"), otp), "airline_name", largest=largest)


def _carrier_rate(rounded: bool, largest: bool) -> Column:
    rate = percent("on_time", "flights")
    otp = F.when(_in(BY_CARRIER_NAME, "airline_name"), r1(rate) if rounded else rate)
    return F.max(otp) if largest else F.min(otp)


def _peak_month() -> Column:
    mean_arr = F.when(_in(BY_MONTH, "month"), F.col("arr_sum") / F.col("flights"))
    return month_name(arg_extreme("month", mean_arr, "month"))


def _top_cause(row: DataFrame) -> tuple[Column, Column]:
    all_minutes = None
    for c in CAUSE_COLUMNS:
        all_minutes = F.col(c) if all_minutes is None else all_minutes + F.col(c)
    top = top_labelled([(F.col(c), label) for c, label in FINDINGS_CAUSES])
    return top["label"], percent(top["value"], all_minutes)


def key_findings(f: DataFrame) -> DataFrame:
    """One row: best and worst carrier by rounded on-time rate and their gap, top cause, peak month."""
    row = findings_sets(f).agg(
        _carrier_pick(rounded=True, largest=True).alias("best_carrier"),
        _carrier_rate(rounded=True, largest=True).alias("best_otp"),
        _carrier_pick(rounded=True, largest=False).alias("worst_carrier"),
        _carrier_rate(rounded=True, largest=False).alias("worst_otp"),
        _peak_month().alias("peak_month"),
        *[_whole(c).alias(c) for c in CAUSE_COLUMNS],
    )
    top_cause, top_cause_pct = _top_cause(row)
    return row.select(
        "best_carrier",
        "best_otp",
        "worst_carrier",
        "worst_otp",
        (F.col("best_otp") - F.col("worst_otp")).alias("otp_gap"),
        top_cause.alias("top_cause"),
        top_cause_pct.alias("top_cause_pct"),
        "peak_month",
    )


def executive_report(f: DataFrame) -> DataFrame:
    """One-row executive summary, unrounded: volume, reach, punctuality, carriers, peak month, top cause."""
    row = findings_sets(f).agg(
        F.coalesce(_whole("flights"), F.lit(0).cast("long")).alias("flights"),
        F.count(F.when(_in(BY_CARRIER_CODE, "airline"), F.lit(1))).alias("airlines"),
        F.count(F.when(_in(BY_ORIGIN, "origin_airport"), F.lit(1))).alias("airports"),
        *[_whole(c).alias(c) for c in ("on_time", "cancellations", "operated", "op_arr_sum", "op_dep_sum")],
        _carrier_pick(rounded=False, largest=True).alias("best_carrier"),
        _carrier_pick(rounded=False, largest=False).alias("worst_carrier"),
        _peak_month().alias("peak_month"),
        *[_whole(c).alias(c) for c in CAUSE_COLUMNS],
    )
    top_cause, top_cause_pct = _top_cause(row)
    return row.select(
        "flights",
        "airlines",
        "airports",
        percent("on_time", "flights").alias("otp_pct"),
        percent("cancellations", "flights").alias("cancel_pct"),
        F.try_divide("op_arr_sum", "operated").alias("avg_arr"),
        F.try_divide("op_dep_sum", "operated").alias("avg_dep"),
        "best_carrier",
        "worst_carrier",
        "peak_month",
        top_cause.alias("top_cause"),
        top_cause_pct.alias("top_cause_pct"),
    )


def executive_report_text(report: DataFrame) -> DataFrame:
    """The executive summary as a short text of three paragraphs, figures to two decimals."""

    def number(c: str, places: int = 2) -> F.Column:
        return F.coalesce(F.format_number(F.col(c), places), F.lit("unknown"))

    def name(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit("unknown"))

    volume = F.format_string(
        "%s flights by %s airlines left from %s airports.", number("flights", 0), number("airlines", 0), number("airports", 0)
    )
    punctuality = F.format_string(
        "%s percent of them arrived on time and %s percent were cancelled. Flights that operated left %s minutes late "
        "and arrived %s minutes late on average. Arrivals were latest in %s.",
        *(number(c) for c in ("otp_pct", "cancel_pct", "avg_dep", "avg_arr")),
        name("peak_month"),
    )
    reasons = F.format_string(
        "%s was the most punctual carrier and %s the least. The largest share of delay minutes, %s percent, is put down to: %s.",
        name("best_carrier"),
        name("worst_carrier"),
        number("top_cause_pct"),
        name("top_cause"),
    )
    return report.select(F.concat_ws("\n\n", volume, punctuality, reasons).alias("report"))
