"""Carriers compared like for like, against all flights from the same airports, months and hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PEERS = ("origin_airport", "month", "dep_hour")


def airline_like_for_like(f: DataFrame) -> DataFrame:
    """Per carrier: on-time flights, those expected from its flights' peers, and the gap in percent.

    Peers of a flight are all flights from its airport in its month (of any year) and
    scheduled hour.  The flights are counted per carrier and peer group first, so the
    comparison works on counts.  Flights without an origin are left out.
    """
    known = f.where(F.col("origin_airport").isNotNull() & F.col("airline_name").isNotNull())
    counts = known.groupBy("airline_name", *PEERS).agg(F.count(F.lit(1)).alias("n"), F.sum("otp_flag").alias("on_time"))
    peers = Window.partitionBy(*PEERS)
    expected = F.col("n") * F.sum("on_time").over(peers) / F.sum("n").over(peers)
    card = counts.withColumn("expected", expected).groupBy("airline_name").agg(
        F.sum("n").alias("flights"), F.sum("on_time").alias("on_time"), F.sum("expected").alias("expected_on_time")
    )
    gap = F.lit(100.0) * (F.col("on_time") - F.col("expected_on_time")) / F.col("flights")
    return card.withColumn("gap_pct", gap)
