"""Laws the reports must satisfy on the dirty tables, and invariance under repartitioning."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.functions.rounding import r1, r2, round_exact
from tarmac.plans import airlines, cancellations, delays, network, quality, routes
from tarmac.sources.tables import read_airlines, read_airports, read_flights

from helpers import same_rows


@pytest.fixture(scope="module")
def prepared(spark, odd):
    return jobs.prepared(spark, odd)


def test_status_counts_cover_every_flight(prepared):
    k = network.network_kpis(prepared).first()
    assert k.on_time + k.delayed + k.cancellations == k.flights


def test_delay_classes_add_up_to_operated(prepared):
    classes = network.delay_category_distribution(prepared).agg(F.sum("flights")).first()[0]
    assert classes == prepared.where("cancelled = 0").count()


def test_cause_shares_and_pareto(prepared):
    shares = delays.delay_cause_share(prepared).agg(F.sum("pct")).first()[0]
    assert shares == pytest.approx(100.0)
    pareto = delays.delay_pareto(prepared).orderBy("rank").collect()
    assert pareto[-1].cum_pct == pytest.approx(100.0)
    assert all(a.minutes >= b.minutes for a, b in zip(pareto, pareto[1:]))


def test_severity_shares_are_nested(prepared):
    for r in delays.delay_severity_index(prepared).collect():
        assert r.pct15 >= r.pct60 >= r.pct120


def test_cancellation_hierarchy_totals(prepared):
    rows = cancellations.cancellation_hierarchy(prepared).collect()
    carriers = {r.airline_name: r.cancellations for r in rows if r.reason is None}
    leaves = {}
    for r in rows:
        if r.reason is not None:
            leaves[r.airline_name] = leaves.get(r.airline_name, 0) + r.cancellations
    assert leaves == carriers
    assert sum(carriers.values()) == prepared.where("cancelled = 1").count()


def test_copies_add_up_to_rows(spark, odd):
    raw = read_flights(spark, odd)
    deduped = quality.deduplicated_flights(raw)
    assert deduped.agg(F.sum("copies")).first()[0] == raw.count()
    assert deduped.count() == raw.distinct().count()


def test_flights_are_dealt_before_copies_are_counted(spark, odd, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 100)
    raw = read_flights(spark, odd)
    deduped = quality.deduplicated_flights(raw)
    plan = deduped._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")
    assert f", {min(200, 1 + raw.count() // 100)})" in plan


def test_quality_report_deals_flights_before_counting_copies(spark, odd):
    report = quality.raw_flight_quality(read_flights(spark, odd), read_airlines(spark, odd), read_airports(spark, odd))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("REPARTITION_BY_NUM") :].split("FileScan")[0]


@pytest.mark.parametrize(
    "build",
    [
        airlines.airline_scorecard,
        lambda f: airlines.airline_summary(airlines.airline_scorecard(f)),
        lambda f: routes.route_scorecard(f, min_flights=20),
        lambda f: routes.route_summary(routes.route_scorecard(f, min_flights=20)),
        network.network_kpis,
        delays.delay_severity_index,
    ],
)
def test_results_do_not_depend_on_partitioning(prepared, build):
    a = [tuple(r) for r in build(prepared).collect()]
    b = [tuple(r) for r in build(prepared.repartition(13)).collect()]
    assert same_rows(a, b, rel=0.0) is None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=200))
def test_rounding_matches_numpy_and_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(r1("x").alias("a"), r2("x").alias("b"), round_exact("x", 2).alias("c")).collect()
    for v, row in zip(values, got):
        assert row.a == np.rint(v * 10.0) / 10.0 + 0.0
        assert row.b == np.rint(v * 100.0) / 100.0 + 0.0
        assert row.c == round(v, 2) + 0.0


def test_delay_slices_equal_filtered_headlines(prepared):
    slices = {(r.airline_name, r.month): tuple(r)[2:] for r in delays.delay_kpis_by_slice(prepared).collect()}
    name = prepared.where("cancelled = 0").select("airline_name").first()[0]
    for airline, month in ((None, None), (name, None), (None, 7), (name, 7)):
        expected = tuple(delays.delay_kpis(prepared, airline=airline, month=month).first())
        assert same_rows([slices[(airline, month)]], [expected]) is None


def test_route_carrier_shares_add_up(prepared):
    rows = routes.route_carrier_share(prepared).collect()
    by_route = {}
    for r in rows:
        by_route.setdefault((r.origin_airport, r.destination_airport), []).append(r)
    for members in by_route.values():
        assert sum(m.share_pct for m in members) == pytest.approx(100.0)
        assert sorted(m.carrier_rank for m in members) == list(range(1, len(members) + 1))
    volumes = {(r.origin_airport, r.destination_airport): r.flights for r in routes.route_volumes(prepared).collect()}
    assert {k: sum(m.flights for m in v) for k, v in by_route.items()} == volumes
