"""Sketch results against exact answers, within their stated error."""

from __future__ import annotations

from tarmac import jobs
from tarmac.sources.tables import read_flights


def test_delay_quantiles_rank_error(spark, odd):
    result = {r.airline_name: r for r in jobs.approx_delay_quantiles(spark, odd).collect()}
    exact = {}
    for r in jobs.prepared(spark, odd).where("cancelled = 0").select("airline_name", "arrival_delay").collect():
        exact.setdefault(r.airline_name, []).append(r.arrival_delay)
    assert set(result) == set(exact)
    for name, values in exact.items():
        values.sort()
        n = len(values)
        row = result[name]
        assert row.flights == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} is not a delay of {name}"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n


def test_distinct_counts_within_five_percent(spark, odd):
    result = {r.airline: r for r in jobs.approx_distinct_counts(spark, odd).collect()}
    raw = read_flights(spark, odd).collect()
    exact = {}
    for r in raw:
        e = exact.setdefault(r.AIRLINE, [0, set(), set(), set()])
        e[0] += 1
        if r.TAIL_NUMBER is not None:
            e[1].add(r.TAIL_NUMBER)
        if r.ORIGIN_AIRPORT is not None and r.DESTINATION_AIRPORT is not None:
            e[2].add((r.ORIGIN_AIRPORT, r.DESTINATION_AIRPORT))
        if r.FLIGHT_NUMBER is not None:
            e[3].add(r.FLIGHT_NUMBER)
    assert set(result) == set(exact)
    checks = []
    for code, (n, tails, routes, numbers) in exact.items():
        row = result[code]
        assert row.flights == n
        for est, truth in ((row.tails, len(tails)), (row.routes, len(routes)), (row.flight_numbers, len(numbers))):
            checks.append(abs(est - truth) <= 0.05 * truth)
    assert sum(checks) >= 0.95 * len(checks)
