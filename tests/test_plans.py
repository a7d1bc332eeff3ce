"""Physical plans: no Python in the row path, lookups broadcast, scans pruned."""

from __future__ import annotations

import pytest

from tarmac import jobs
from tarmac.plans.reference_sql import available

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
SKIP = {"prepare_flights", "incremental_month_load", "export_dataset_files", "executive_report",
        "stream_network_kpis", "stream_daily_carrier_otp", "stream_hourly_airport_delays"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in available() if n not in SKIP])
def test_no_python_in_plan(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_lookup_join_is_broadcast_and_scan_pruned(spark, sf001):
    plan = _plan(jobs.network_kpis(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan
    scan = [line for line in plan.splitlines() if "flights.parquet" in line or "ReadSchema" in line]
    assert scan
    assert "TAIL_NUMBER" not in plan and "FLIGHT_NUMBER" not in plan


def test_airports_join_after_aggregation(spark, sf001):
    df = jobs.airport_scorecard(spark, sf001, min_flights=1)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # The lookup join sits above the aggregate, so it sees one row per airport.
    assert plan.index("Join") < plan.index("Aggregate")


def _final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name",
    ["key_findings", "executive_report", "raw_flight_quality", "corridor_segments", "corridor_airports", "network_kpis"],
)
def test_flights_read_once(spark, sf001, name):
    if name == "executive_report":
        from tarmac.plans import findings

        df = findings.executive_report(jobs.prepared(spark, sf001))
    else:
        df = getattr(jobs, name)(spark, sf001)
    plan = _final_plan(df)
    scans = [line for line in plan.splitlines() if "FileScan" in line and "flights.parquet" in line]
    assert len(scans) == 1, plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
