"""Streams: the final result equals the batch answer, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.plans import network
from tarmac.sources.tables import read_airlines, read_flights
from tarmac.streaming import jobs as streams

from helpers import same_rows


@pytest.fixture(scope="module")
def split_source(spark, sf001):
    """The small flights table cut into four files, written in two arrivals."""
    root = tempfile.mkdtemp(prefix="stream-source-")
    flights = read_flights(spark, sf001)
    parts = flights.randomSplit([1.0, 1.0, 1.0, 1.0], seed=7)
    first, second = os.path.join(root, "in"), os.path.join(root, "later")
    for i, p in enumerate(parts):
        p.coalesce(1).write.parquet(os.path.join(first if i < 2 else second, f"part{i}"))
    return root, first, second


def _arrive(spark, source, later):
    # Move the later files into the watched folder by copying their parquet parts.
    for sub in sorted(os.listdir(later)):
        for name in os.listdir(os.path.join(later, sub)):
            if name.endswith(".parquet"):
                with open(os.path.join(later, sub, name), "rb") as src, open(os.path.join(source, f"{sub}-{name}"), "wb") as dst:
                    dst.write(src.read())


def test_network_kpis_survive_restart(spark, sf001, split_source):
    root, first, later = split_source
    source = tempfile.mkdtemp(prefix="watched-", dir=root)
    for sub in sorted(os.listdir(first)):
        for name in os.listdir(os.path.join(first, sub)):
            if name.endswith(".parquet"):
                with open(os.path.join(first, sub, name), "rb") as s, open(os.path.join(source, f"{sub}-{name}"), "wb") as d:
                    d.write(s.read())
    state = tempfile.mkdtemp(prefix="state-", dir=root)
    airlines = read_airlines(spark, sf001)
    partial = streams.stream_network_kpis(spark, source, airlines, state, max_files_per_trigger=1).first()
    assert 0 < partial.flights < read_flights(spark, sf001).count()
    _arrive(spark, source, later)
    # Compact the log between runs; later reads use the snapshot plus newer batches.
    from tarmac.streaming.changelog import compact_changelog

    covered = compact_changelog(spark, os.path.join(state, "changes"), ["airline", "origin_airport"])
    assert covered is not None and covered >= 1
    final = streams.stream_network_kpis(spark, source, airlines, state, max_files_per_trigger=1)
    again = streams.stream_network_kpis(spark, source, airlines, state, max_files_per_trigger=1)
    batch = network.network_kpis(jobs.prepared(spark, sf001))
    assert same_rows([tuple(final.first())], [tuple(batch.first())]) is None
    assert same_rows([tuple(again.first())], [tuple(batch.first())]) is None


def test_daily_carrier_otp_equals_batch(spark, sf001):
    result = jobs.stream_daily_carrier_otp(spark, sf001)
    f = jobs.prepared(spark, sf001)
    from pyspark.sql import functions as F

    raw = read_flights(spark, sf001)
    assert result.agg(F.sum("flights")).first()[0] == f.count()
    assert raw.select("YEAR", "MONTH", "DAY", "AIRLINE").distinct().count() == result.count()
    r = result.collect()
    assert all(0.0 <= x.otp_pct <= 100.0 for x in r)


def test_hourly_windows_cover_each_row_three_times(spark, sf001):
    result = jobs.stream_hourly_airport_delays(spark, sf001)
    raw = read_flights(spark, sf001).where("SCHEDULED_DEPARTURE IS NOT NULL AND ORIGIN_AIRPORT IS NOT NULL")
    from pyspark.sql import functions as F

    assert result.agg(F.sum("flights")).first()[0] == 3 * raw.count()
    lengths = result.select(((F.unix_timestamp(F.col("window_end").cast("timestamp")) - F.unix_timestamp(F.col("window_start").cast("timestamp"))) / 3600).alias("h")).distinct().collect()
    assert [r.h for r in lengths] == [3.0]


def test_hourly_windows_survive_restart(spark, sf001, split_source):
    import duckdb

    from tarmac.plans.reference_sql import reference_sql

    root, first, later = split_source
    source = tempfile.mkdtemp(prefix="watched-hourly-", dir=root)
    for sub in sorted(os.listdir(first)):
        for name in os.listdir(os.path.join(first, sub)):
            if name.endswith(".parquet"):
                with open(os.path.join(first, sub, name), "rb") as s, open(os.path.join(source, f"{sub}-{name}"), "wb") as d:
                    d.write(s.read())
    state = tempfile.mkdtemp(prefix="state-hourly-", dir=root)
    streams.stream_hourly_airport_delays(spark, source, state, max_files_per_trigger=1).count()
    _arrive(spark, source, later)
    result = streams.stream_hourly_airport_delays(spark, source, state, max_files_per_trigger=1)
    con = duckdb.connect()
    for t in ("flights", "airlines", "airports", "risks"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    expected = con.execute(reference_sql("stream_hourly_airport_delays")).fetchall()
    assert same_rows([tuple(r) for r in result.collect()], expected, rel=0.0) is None


def test_alerts_are_corrected_by_late_legs_and_survive_restarts(spark, sf01, tmp_path):
    legs = spark.read.parquet(f"{sf01}/legs.parquet")
    source, state = str(tmp_path), str(tmp_path / "state")
    seen = []
    for part in range(3):
        legs.where(F.pmod("LEG_ID", F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{source}/legs.parquet")
        seen.append({tuple(r) for r in jobs.stream_aircraft_alerts(spark, source, state_dir=state).collect()})
    again = jobs.stream_aircraft_alerts(spark, source, state_dir=state).collect()
    assert seen[0] and seen[0] - seen[2] and len(again) == len(seen[2])
    assert {tuple(r) for r in again} == seen[2] == {tuple(r) for r in jobs.stream_aircraft_alerts(spark, sf01).collect()}
