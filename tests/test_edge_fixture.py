"""A ten-flight table whose every figure can be worked out by hand.

It covers on-time and delay-class boundaries (15, 16, 60, 61, 120, 121
minutes), a 2400 departure, a missing departure time, junk distance, a null
origin, numeric airport codes, null flags and a carrier missing from the
lookup.
"""

from __future__ import annotations

import pytest

from tarmac.plans import airlines, delays, network, routes
from tarmac.plans.prepare import prepare_flights

from helpers import airlines_frame, flight, flights_frame

CAUSES = ("AIRLINE_DELAY", "WEATHER_DELAY", "LATE_AIRCRAFT_DELAY", "AIR_SYSTEM_DELAY", "SECURITY_DELAY")


def _row(month, dow, carrier, origin, dest, sched, dep, arr, dist, cancelled, diverted, reason, causes):
    values = dict(
        MONTH=month,
        DAY_OF_WEEK=dow,
        AIRLINE=carrier,
        ORIGIN_AIRPORT=origin,
        DESTINATION_AIRPORT=dest,
        SCHEDULED_DEPARTURE=sched,
        DEPARTURE_DELAY=dep,
        ARRIVAL_DELAY=arr,
        DISTANCE=dist,
        CANCELLED=cancelled,
        DIVERTED=diverted,
        CANCELLATION_REASON=reason,
    )
    if causes is not None:
        values.update(dict(zip(CAUSES, [float(c) for c in causes])))
    return flight(**values)


# Made-up flights for the test; carriers, airports and numbers are invented.
_ROWS = [
    _row(1, 1, "AA", "XXA", "XXB", 5, -2.0, -5.0, "100", 0, 0, None, None),
    _row(1, 2, "AA", "XXA", "XXB", 930, 10.0, 15.0, "100", 0, 0, None, (15, 0, 0, 0, 0)),
    _row(3, 3, "AA", "XXA", "XXB", 2359, 20.0, 16.0, "100", 0, 0, None, (0, 0, 0, 16, 0)),
    _row(3, 4, "AA", "XXA", "XXB", 2400, None, None, "100", 1, 0, "B", None),
    _row(6, 5, "BB", "XXB", "XXA", 1200, 50.0, 60.0, "100", 0, 0, None, (0, 60, 0, 0, 0)),
    _row(6, 6, "BB", "XXB", "XXA", 1700, 70.0, 61.0, "100", 0, 0, None, (0, 0, 60, 0, 1)),
    _row(9, 7, "BB", "XXB", "XXC", 1800, 110.0, 120.0, "junk", 0, 0, None, (0, 0, 120, 0, 0)),
    _row(12, 1, "BB", "XXB", "XXC", None, 130.0, 121.0, "300", 0, 0, None, (121, 0, 0, 0, 0)),
    _row(12, 2, "ZZ", "10001", "XXA", 600, 8.0, None, "500", None, 1, None, None),
    _row(12, 3, "ZZ", None, "XXA", 700, None, None, "500", 1, None, None, None),
]
# Number the rows so results can be put back in fixture order.
ROWS = [dict(r, FLIGHT_NUMBER=i + 1) for i, r in enumerate(_ROWS)]


@pytest.fixture(scope="module")
def prepared(spark):
    raw = flights_frame(spark, ROWS)
    lookup = airlines_frame(spark, [("AA", "Alpha Air"), ("BB", "Alpha Express")])
    return prepare_flights(raw, lookup, extra_columns=("FLIGHT_NUMBER",)).cache()


def test_derived_columns(prepared):
    rows = prepared.orderBy("flight_number").select(
        "otp_flag", "delay_cat", "dep_hour", "cancel_desc", "airline_name", "route"
    ).collect()
    assert [r.otp_flag for r in rows] == [1, 1, 0, 0, 0, 0, 0, 0, 1, 0]
    assert [r.delay_cat for r in rows] == [
        "On Time",
        "Minor 1-15m",
        "Moderate 16-60m",
        "On Time",
        "Moderate 16-60m",
        "Severe 61-120m",
        "Severe 61-120m",
        "Critical >120m",
        "On Time",
        "On Time",
    ]
    assert [r.dep_hour for r in rows] == [0, 9, 23, 24, 12, 17, 18, -1, 6, 7]
    assert [r.cancel_desc for r in rows] == ["Not Cancelled"] * 3 + ["Weather"] + ["Not Cancelled"] * 6
    assert [r.airline_name for r in rows][-2:] == ["ZZ", "ZZ"]
    assert rows[-1].route is None


def test_network_kpis(prepared):
    k = network.network_kpis(prepared).first()
    assert (k.flights, k.on_time, k.delayed, k.cancellations, k.diversions) == (10, 3, 5, 2, 1)
    assert (k.carriers, k.origins) == (3, 3)
    assert (k.avg_arr, k.avg_dep) == (48.5, 49.5)
    assert (k.otp_pct, k.cancel_pct, k.divert_pct, k.delayed_pct) == (30.0, 20.0, 10.0, 50.0)


def test_status_mix_counts_diverted_twice(prepared):
    rows = network.flight_status_mix(prepared).orderBy("position").collect()
    assert [(r.status, r.flights) for r in rows] == [("On Time", 3), ("Delayed", 5), ("Cancelled", 2), ("Diverted", 1)]
    assert sum(r.flights for r in rows) == 11
    assert sum(r.share_pct for r in rows) == pytest.approx(100.0)


def test_airline_scorecard(prepared):
    rows = {r.airline_name: r for r in airlines.airline_scorecard(prepared).collect()}
    got = {n: (r.otp_pct, r.cancel_pct, r.avg_arr) for n, r in rows.items()}
    assert got == {"Alpha Air": (50.0, 25.0, 6.5), "Alpha Express": (0.0, 0.0, 90.5), "ZZ": (50.0, 50.0, 0.0)}
    # Ties on on-time rate break on the name.
    assert [r.airline_name for r in sorted(rows.values(), key=lambda r: r["rank"])] == [
        "Alpha Air",
        "ZZ",
        "Alpha Express",
    ]


def test_airline_summary_first_words_collide(prepared):
    s = airlines.airline_summary(airlines.airline_scorecard(prepared)).first()
    assert (s.best_carrier, s.best_otp, s.worst_carrier, s.worst_otp) == ("Alpha", 50.0, "Alpha", 0.0)
    assert s.total_flights == 10 and s.carriers == 3


def test_delay_cause_minutes(prepared):
    rows = delays.delay_cause_share(prepared).orderBy("position").collect()
    assert [(r.cause, r.minutes) for r in rows] == [
        ("Airline", 136.0),
        ("Weather", 60.0),
        ("Late Aircraft", 180.0),
        ("Air System", 16.0),
        ("Security", 1.0),
    ]
    assert sum(r.pct for r in rows) == pytest.approx(100.0)
    k = delays.delay_kpis(prepared).first()
    assert (k.top_cause, k.total_cause_minutes) == ("Late Aircraft", 393.0)
    pareto = delays.delay_pareto(prepared).orderBy("rank").collect()
    assert pareto[-1].cum_pct == pytest.approx(100.0)
    assert [r.cause for r in pareto][:2] == ["Late Aircraft", "Airline"]


def test_route_scorecard(prepared):
    rows = routes.route_scorecard(prepared, min_flights=1).collect()
    assert len(rows) == 4 and sum(r.flights for r in rows) == 9
    xc = [r for r in rows if r.route == "XXB → XXC"][0]
    assert xc.avg_dist == 150.0


def test_delay_severity_index(prepared):
    rows = {r.airline_name: r for r in delays.delay_severity_index(prepared).collect()}
    e = rows["Alpha Express"]
    assert (e.pct15, e.pct60, e.pct120, e.dsi) == (100.0, 75.0, 25.0, 83.7)
    for r in rows.values():
        assert r.pct15 >= r.pct60 >= r.pct120
