"""Empty input, no cancellations, zero cause minutes and missing cells."""

from __future__ import annotations

import pytest

from tarmac.plans import airlines, airports, cancellations, delays, findings, network, trends
from tarmac.plans.prepare import prepare_flights

from helpers import airlines_frame, flight, flights_frame


@pytest.fixture(scope="module")
def lookup(spark):
    return airlines_frame(spark, [("AA", "Alpha Air")])


@pytest.fixture(scope="module")
def empty(spark, lookup):
    return prepare_flights(flights_frame(spark, []), lookup)


@pytest.fixture(scope="module")
def one_flight(spark, lookup):
    # A made-up flight for the test.
    rows = [flight(MONTH=7, DAY_OF_WEEK=3, ORIGIN_AIRPORT="XXA", DESTINATION_AIRPORT="XXB", ARRIVAL_DELAY=5.0,
                   DEPARTURE_DELAY=1.0, CANCELLED=0, DIVERTED=0, SCHEDULED_DEPARTURE=800, DISTANCE="10")]
    return prepare_flights(flights_frame(spark, rows), lookup)


def test_network_kpis_on_no_rows(empty):
    k = network.network_kpis(empty).first()
    assert (k.flights, k.on_time, k.cancellations, k.diversions, k.delayed, k.carriers, k.origins) == (0,) * 7
    assert (k.otp_pct, k.cancel_pct, k.divert_pct, k.delayed_pct, k.avg_arr, k.avg_dep) == (None,) * 6


def test_status_mix_on_no_rows(empty):
    rows = network.flight_status_mix(empty).orderBy("position").collect()
    assert [r.flights for r in rows] == [0, 0, 0, 0]
    assert all(r.share_pct is None for r in rows)


def test_delay_classes_always_five(one_flight):
    rows = network.delay_category_distribution(one_flight).orderBy("position").collect()
    assert [(r.delay_cat, r.flights) for r in rows] == [
        ("On Time", 0), ("Minor 1-15m", 1), ("Moderate 16-60m", 0), ("Severe 61-120m", 0), ("Critical >120m", 0)
    ]


def test_delay_kpis_on_no_rows(empty):
    k = delays.delay_kpis(empty).first()
    assert (k.flights, k.total_cause_minutes, k.top_cause, k.top_cause_pct) == (0, 0.0, "Airline", 0.0)
    assert k.avg_arr is None and k.pct_over_15 is None


def test_zero_cause_minutes(one_flight):
    rows = delays.delay_cause_share(one_flight).collect()
    assert [r.pct for r in rows] == [0.0] * 5
    assert all(r.cum_pct is None for r in delays.delay_pareto(one_flight).collect())


def test_cancellation_kpis_without_cancellations(one_flight, empty):
    k = cancellations.cancellation_kpis(one_flight).first()
    assert (k.cancellations, k.cancel_pct, k.weather_pct, k.carrier_pct, k.worst_month) == (0, 0.0, None, None, None)
    e = cancellations.cancellation_kpis(empty).first()
    assert (e.cancellations, e.cancel_pct) == (0, None)
    assert cancellations.cancellation_reasons(one_flight).count() == 0


def test_seasons_always_four(one_flight):
    rows = trends.seasonal_trend(one_flight).orderBy("position").collect()
    assert [r.season for r in rows] == ["Winter", "Spring", "Summer", "Fall"]
    assert [r.flights for r in rows] == [None, None, 1, None]
    assert rows[0].meets_target is None and rows[2].meets_target is True


def test_pivots_keep_all_columns(one_flight):
    grid = trends.month_weekday_delay(one_flight)
    assert grid.columns == ["month", "month_name"] + [f"d{d}" for d in range(1, 8)]
    r = grid.first()
    assert r.d3 == 5.0 and r.d1 is None
    cancels = airlines.airline_month_cancellations(one_flight)
    assert cancels.columns == ["airline_name", "short_name"] + [f"m{m}" for m in range(1, 13)]
    c = cancels.first()
    assert [c[f"m{m}"] for m in range(1, 13)] == [0.0] * 12


def test_summaries_on_no_rows(spark, empty):
    s = airlines.airline_summary(airlines.airline_scorecard(empty)).first()
    assert (s.carriers, s.total_flights, s.best_carrier, s.mean_otp_pct) == (0, 0, None, None)
    ap = spark.createDataFrame([], "IATA_CODE string, AIRPORT string, CITY string, STATE string, LATITUDE double, LONGITUDE double")
    a = airports.airport_summary(airports.airport_scorecard(empty, ap)).first()
    assert (a.airports, a.total_flights, a.best_otp_airport) == (0, 0, None)
    f = findings.key_findings(empty).first()
    assert tuple(f) == (None,) * 8


def test_threshold_is_inclusive(spark, lookup):
    rows = [flight(ORIGIN_AIRPORT="XXA", DESTINATION_AIRPORT="XXB", ARRIVAL_DELAY=0.0, CANCELLED=0)] * 3
    f = prepare_flights(flights_frame(spark, rows), lookup)
    ap = spark.createDataFrame([("XXA", "Field A", None, None, None, None)],
                               "IATA_CODE string, AIRPORT string, CITY string, STATE string, LATITUDE double, LONGITUDE double")
    assert airports.airport_scorecard(f, ap, min_flights=3).count() == 1
    assert airports.airport_scorecard(f, ap, min_flights=4).count() == 0


def test_duplicate_lookup_code_multiplies_rows(spark):
    rows = [flight(AIRLINE="U0", ARRIVAL_DELAY=1.0, CANCELLED=0)]
    lookup = airlines_frame(spark, [("U0", "Old Name"), ("U0", "New Name"), (None, "No Code")])
    f = prepare_flights(flights_frame(spark, rows), lookup)
    assert sorted(r.airline_name for r in f.collect()) == ["New Name", "Old Name"]
