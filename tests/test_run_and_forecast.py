"""Reports from a stored table, and the forecast of late arrivals."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.plans import forecast
from tarmac.sources import sinks, tables

from helpers import same_rows


def rows(frame):
    return [tuple(r) for r in frame.collect()]


def test_reports_need_only_the_stored_table(spark, odd, tmp_path):
    stored = os.path.join(str(tmp_path), "prepared")
    sinks.write_prepared(jobs.prepared(spark, odd), stored)
    only_airports = str(tmp_path)
    tables.read_airports(spark, odd).write.parquet(tables.table_path(only_airports, "airports"))
    from_stored = jobs.report_run(spark, only_airports, prepared_path=stored)
    assert same_rows(rows(jobs.report_run(spark, odd)), rows(from_stored)) is None
    ranking = from_stored.where("report = 'airline_ranking'").select("rank", "item", "flights", "value")
    expected = jobs.airline_ranking_by_otp(spark, odd).select("airline_name", "flights", "otp_pct")
    assert {r[1:] for r in rows(ranking)} == set(rows(expected))
    by_delay = jobs.report_run(spark, only_airports, prepared_path=stored, order="avg_arr").where("report = 'airline_ranking'")
    assert rows(by_delay.select("rank", "item")) == rows(jobs.airline_ranking(spark, odd).select("rank", "airline_name"))


def test_forecast_beats_the_yearly_share(spark, sf01):
    card = jobs.late_arrival_forecast(spark, sf01).toPandas()
    assert card["flights"].sum() >= 10_000
    assert ((card["expected_late"] >= 0) & (card["expected_late"] <= card["flights"])).all()
    learned = tables.read_flights(spark, sf01).where("YEAR = 2015 AND coalesce(CANCELLED, 0) = 0 AND coalesce(DIVERTED, 0) = 0")
    share = learned.agg(F.avg(F.coalesce((F.nanvl("ARRIVAL_DELAY", F.lit(0.0)) > 15).cast("int"), F.lit(0)))).first()[0]

    def error(expected):
        return ((card["late"] - expected) ** 2 / card["flights"]).sum()

    assert error(card["expected_late"]) <= 0.95 * error(card["flights"] * share)


def test_forecast_ignores_the_outcome(spark, tmp_path):
    # Flight counts made up for this test.
    counts = spark.createDataFrame(
        [("AA", 1, 8, 100, 10), ("AA", 1, 20, 100, 60), ("BB", 1, 8, 50, 5)], "airline string, month int, dep_hour int, flights long, late long"
    )
    path = os.path.join(str(tmp_path), "model")
    forecast.learn_late_arrivals(counts, path)
    first = {r[:3]: r[5] for r in rows(forecast.forecast_late_arrivals(counts, path))}
    other = {r[:3]: r[5] for r in rows(forecast.forecast_late_arrivals(counts.withColumn("late", F.lit(0)), path))}
    assert first == other
    assert first["AA", 1, 20] == pytest.approx(60, abs=3)
    new = counts.limit(1).withColumn("airline", F.lit("ZZ")).withColumn("dep_hour", F.lit(None).cast("int"))
    assert 0 < rows(forecast.forecast_late_arrivals(new, path))[0][5] < 100
