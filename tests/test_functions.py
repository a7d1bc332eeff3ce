"""Rounding, parsing and label expressions at their boundaries."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tarmac.functions import labels as L
from tarmac.functions.rounding import decimal_text, r1, r2, round_exact


def _one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("v")).first().v


@pytest.mark.parametrize(
    "value, one, two",
    [(6.25, 6.2, 6.25), (0.25, 0.2, 0.25), (0.35, 0.4, 0.35), (-0.04, 0.0, -0.04), (2.675, 2.7, 2.68), (None, None, None)],
)
def test_half_even_on_binary_value(spark, value, one, two):
    assert _one(spark, r1("x"), value, "x double") == one
    assert _one(spark, r2("x"), value, "x double") == two


def test_negative_zero_becomes_zero(spark):
    v = _one(spark, r1("x"), -0.04, "x double")
    assert str(v) == "0.0"


def test_exact_rounding_matches_python_round(spark):
    values = [i / 7 * 3.3 for i in range(-50, 50)] + [1.005, 2.675, 0.125, 0.375]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.v for r in df.select(round_exact("x", 2).alias("v")).collect()]
    assert got == [round(v, 2) + 0.0 for v in values]


def test_decimal_text(spark):
    df = spark.createDataFrame([(1234567.0, -0.04, 0.25)], "a double, b double, c double")
    r = df.select(decimal_text("a", "#,##0").alias("a"), decimal_text("b", "0.0").alias("b"), decimal_text("c", "0.0").alias("c")).first()
    assert (r.a, r.b, r.c) == ("1,234,567", "-0.0", "0.2")


@pytest.mark.parametrize(
    "hhmm, hour", [(5, 0), (930, 9), (2359, 23), (2400, 24), (0, 0), (None, -1), (1200, 12)]
)
def test_departure_hour(spark, hhmm, hour):
    assert _one(spark, L.departure_hour("x"), hhmm, "x int") == hour


@pytest.mark.parametrize(
    "text, value",
    [("812", 812.0), ("812.0", 812.0), ("1,042", None), ("unknown", None), ("NaN", None), ("", None), ("-", None), ("n/a", None), (None, None)],
)
def test_parse_number(spark, text, value):
    assert _one(spark, L.parse_number("x"), text, "x string") == value


def test_clean_measure_turns_nan_and_null_to_zero(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (3.0,)], "x double")
    assert [r.v for r in df.select(L.clean_measure("x").alias("v")).collect()] == [0.0, 0.0, 3.0]


@pytest.mark.parametrize(
    "delay, label",
    [(-1.0, "On Time"), (0.0, "On Time"), (1.0, "Minor 1-15m"), (15.0, "Minor 1-15m"), (16.0, "Moderate 16-60m"),
     (60.0, "Moderate 16-60m"), (61.0, "Severe 61-120m"), (120.0, "Severe 61-120m"), (121.0, "Critical >120m")],
)
def test_delay_category(spark, delay, label):
    assert _one(spark, L.delay_category("x"), delay, "x double") == label


@pytest.mark.parametrize("month, name, season, quarter", [(1, "Jan", "Winter", "Q1"), (3, "Mar", "Spring", "Q1"),
                                                           (6, "Jun", "Summer", "Q2"), (9, "Sep", "Fall", "Q3"),
                                                           (12, "Dec", "Winter", "Q4"), (13, None, None, None),
                                                           (None, None, None, None)])
def test_calendar_labels(spark, month, name, season, quarter):
    df = spark.createDataFrame([(month,)], "m int")
    r = df.select(L.month_name("m").alias("a"), L.season("m").alias("b"), L.quarter("m").alias("c")).first()
    assert (r.a, r.b, r.c) == (name, season, quarter)


def test_labels_and_lookups(spark):
    df = spark.createDataFrame([("A", 1, "Ab Cd", "X1", None), ("x", 7, " Lead", "X2", "Town")], "r string, d int, n string, c string, city string")
    rows = df.select(
        L.cancel_description("r").alias("desc"),
        L.day_name("d").alias("short"),
        L.day_name("d", full=True).alias("full"),
        L.first_word("n").alias("word"),
        L.airport_label("c", "city").alias("label"),
        L.route_label("c", F.lit(None).cast("string")).alias("route"),
    ).collect()
    assert tuple(rows[0]) == ("Carrier", "Mon", "Monday", "Ab", "X1 · ", None)
    assert tuple(rows[1]) == ("Not Cancelled", "Sun", "Sunday", "Lead", "X2 · Town", None)


def test_departure_hour_shortcut_agrees_with_padded_text(spark):
    values = list(range(-1200, 12000, 7)) + [None, 99999, 123456, -5, -99]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    got = [r.h for r in df.select(L.departure_hour("x").alias("h")).collect()]

    def padded(v):
        if v is None:
            return -1
        try:
            return int(str(int(v)).zfill(4)[:2])
        except ValueError:
            return -1

    assert got == [padded(v) for v in values]


def test_format_scorecard(spark):
    from tarmac.functions.formatting import format_scorecard

    df = spark.createDataFrame([(1234567, 81.25, 4.44, 1.555, "X")], "n long, otp double, arr double, c double, name string")
    row = format_scorecard(
        df,
        {"name": ("name", None), "n": ("n", "count"), "otp": ("otp", "percent1"), "arr": ("arr", "minutes"), "c": ("c", "percent2")},
    ).first()
    assert tuple(row) == ("X", "1,234,567", "81.2%", "4.4 min", "1.55%")
    with pytest.raises(ValueError):
        format_scorecard(df, {"n": ("n", "nope")})


def test_otp_target_status_bands(spark):
    from tarmac.plans.airlines import otp_target_status

    df = spark.createDataFrame([(59.9,), (60.0,), (79.9,), (80.0,), (None,)], "otp_pct double")
    rows = otp_target_status(df, target=75.0).collect()
    assert [(r.band, r.meets_target) for r in rows] == [(0, False), (1, False), (1, True), (2, True), (None, None)]


def test_filters(spark):
    from tarmac.operators import filters

    df = spark.createDataFrame(
        [(0, "A", 1, 3, 15.0, -180.0), (1, "B", 2, -1, 75.0, -50.0), (0, "A", 2, 24, 14.9, -50.1), (0, None, 1, 5, None, 0.0)],
        "cancelled int, airline_name string, month int, dep_hour int, latitude double, longitude double",
    )
    assert filters.operated_flights(df).count() == 3
    assert filters.cancelled_flights(df).count() == 1
    assert filters.slice_flights(df, airline="A", month=2).count() == 1
    assert filters.slice_flights(df).count() == 4
    assert filters.valid_hours(df).count() == 3
    assert filters.drop_incomplete(df, ["airline_name", "latitude"]).count() == 3
    assert filters.within_bounds(df).count() == 2
    assert filters.min_volume(spark.createDataFrame([(5,), (4,)], "flights long"), 5).count() == 1


def test_cause_matrix_long_form(spark):
    from tarmac.plans.airlines import airline_cause_means
    from tarmac.operators.measures import CAUSES

    df = spark.createDataFrame(
        [("X", 10.0, 0.0, 5.0, 0.0, 1.0), ("X", 0.0, 0.0, 0.0, 0.0, 0.0)],
        "airline_name string, airline_delay double, weather_delay double, late_aircraft_delay double, "
        "air_system_delay double, security_delay double",
    )
    rows = {r.cause: r.avg_minutes for r in airline_cause_means(df).collect()}
    means = {"airline_delay": 5.0, "weather_delay": 0.0, "late_aircraft_delay": 2.5, "air_system_delay": 0.0, "security_delay": 0.5}
    assert rows == {label: means[column] for column, label in CAUSES}


def test_stable_mean_ignores_partitioning(spark):
    from tarmac.operators.measures import stable_mean

    values = [(0.1 * i + 1e-7 * (i % 13),) for i in range(2000)] + [(None,)]
    df = spark.createDataFrame(values, "x double")
    means = {df.repartition(n).agg(stable_mean("x")).first()[0] for n in (1, 3, 8, 17)}
    assert len(means) == 1
    known = [v for (v,) in values if v is not None]
    assert means.pop() == math.fsum(known) / len(known)
    empty = spark.createDataFrame([], "x double").agg(stable_mean("x")).first()[0]
    assert empty is None
