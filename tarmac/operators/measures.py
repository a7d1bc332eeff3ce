"""Named flight measures and the grouped summary every scorecard is built on.

A scorecard is: pick a population, drop rows whose group key is null, group,
aggregate the named measures, then add rounded rates.  Aggregation runs in
two phases (map-side partial, then final), so a hub airport or a dominant
carrier is combined inside each task before the shuffle and its skew never
reaches a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.rounding import percent, r1, r2

# Cause columns in the order delay reports list them, with their labels.
CAUSES = (
    ("airline_delay", "Airline"),
    ("weather_delay", "Weather"),
    ("late_aircraft_delay", "Late Aircraft"),
    ("air_system_delay", "Air System"),
    ("security_delay", "Security"),
)

# Cause order and labels used by the findings report.
FINDINGS_CAUSES = (
    ("late_aircraft_delay", "Late Aircraft"),
    ("air_system_delay", "Air System"),
    ("airline_delay", "Carrier"),
    ("weather_delay", "Weather"),
    ("security_delay", "Security"),
)


def count_rows() -> Column:
    return F.count(F.lit(1))


def total(c: str | Column) -> Column:
    """Sum of an integer column as bigint; 0 over no rows."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col.cast("long")), F.lit(0).cast("long"))


def measure(name: str) -> Column:
    """Aggregate expression for a named measure."""
    if name == "flights":
        return count_rows().alias(name)
    if name == "on_time":
        return total("otp_flag").alias(name)
    if name == "cancellations":
        return total("cancelled").alias(name)
    if name == "diversions":
        return total("diverted").alias(name)
    if name == "avg_arr":
        return F.avg("arrival_delay").alias(name)
    if name == "avg_dep":
        return F.avg("departure_delay").alias(name)
    if name == "avg_dist":
        return F.avg("distance").alias(name)
    if name.startswith("avg_") and name.endswith("_delay"):
        return F.avg(name[len("avg_") :]).alias(name)
    raise ValueError(f"unknown measure {name!r}")


def summarize(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Group non-null keys and aggregate the named measures."""
    keyed = df
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    return keyed.groupBy(*keys).agg(*[measure(m) for m in measures])


def stable_mean(c: str) -> Column:
    """Aggregate: plain mean of a double column, the same on any partitioning.

    Sums of doubles depend on their order, and Spark's order follows the partitioning.
    Decimals (here with 15 places) add up exactly in any order, also map-side, so
    no task gathers the values.
    """
    value = F.col(c).try_cast("decimal(28,15)")
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def otp_pct(places: int = 1) -> Column:
    """On-time percent from ``on_time`` and ``flights``, rounded half to even."""
    rounder = r1 if places == 1 else r2
    return rounder(percent("on_time", "flights"))


def cancel_pct() -> Column:
    """Cancellation percent from ``cancellations`` and ``flights``, to two places."""
    return r2(percent("cancellations", "flights"))


def with_rates(df: DataFrame, otp_places: int = 1) -> DataFrame:
    """Add ``otp_pct`` and ``cancel_pct`` where their counts are present."""
    cols = []
    if "on_time" in df.columns:
        cols.append(otp_pct(otp_places).alias("otp_pct"))
    if "cancellations" in df.columns:
        cols.append(cancel_pct().alias("cancel_pct"))
    return df.select("*", *cols)


def carrier_reliability() -> Column:
    """Carrier reliability from the rounded rates: R1(otp*0.5 - max(avg_arr,0)*0.3 - cancel*2)."""
    return r1(
        F.col("otp_pct") * F.lit(0.5)
        - F.greatest(F.col("avg_arr"), F.lit(0.0)) * F.lit(0.3)
        - F.col("cancel_pct") * F.lit(2.0)
    )


def route_reliability() -> Column:
    """Route reliability index: R1(otp*0.6 - cancel*3 - max(avg_arr,0)*0.2)."""
    return r1(
        F.col("otp_pct") * F.lit(0.6)
        - F.col("cancel_pct") * F.lit(3.0)
        - F.greatest(F.col("avg_arr"), F.lit(0.0)) * F.lit(0.2)
    )


def top_labelled(values: Sequence[tuple[Column, str]]) -> Column:
    """Struct ``(value, label)`` of the largest value; ties go to the earlier entry.

    Null when every value is null.
    """
    candidates = [
        F.when(v.isNotNull(), F.struct(v.alias("value"), F.lit(-i).alias("order"), F.lit(label).alias("label")))
        for i, (v, label) in enumerate(values)
    ]
    return F.greatest(*candidates)
