"""Helpers for comparing result rows and building small flight frames."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMA = (
    "YEAR int, MONTH int, DAY int, DAY_OF_WEEK int, AIRLINE string, FLIGHT_NUMBER int, TAIL_NUMBER string, "
    "ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, SCHEDULED_DEPARTURE int, DEPARTURE_TIME int, "
    "DEPARTURE_DELAY double, ARRIVAL_DELAY double, DISTANCE string, DIVERTED int, CANCELLED int, "
    "CANCELLATION_REASON string, AIR_SYSTEM_DELAY double, SECURITY_DELAY double, AIRLINE_DELAY double, "
    "LATE_AIRCRAFT_DELAY double, WEATHER_DELAY double"
)


def flight(**values) -> dict:
    """A raw flight row with every column present; unspecified ones are null."""
    names = [part.strip().split(" ")[0] for part in RAW_SCHEMA.split(",")]
    row = dict.fromkeys(names)
    row.update({"YEAR": 2015, "MONTH": 1, "DAY": 1, "DAY_OF_WEEK": 4, "AIRLINE": "AA", "FLIGHT_NUMBER": 1})
    row.update(values)
    return row


def flights_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [part.strip().split(" ")[0] for part in RAW_SCHEMA.split(",")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], RAW_SCHEMA)


def airlines_frame(spark: SparkSession, pairs) -> DataFrame:
    return spark.createDataFrame(list(pairs), "IATA_CODE string, AIRLINE string")


def normalise(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, round(v, 6) if isinstance(v, float) else v) for v in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> str | None:
    """None when both row lists hold the same rows in any order (doubles within ``rel``), else a message."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} != {len(right)}"
    a = sorted((tuple(normalise(v) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(normalise(v) for v in r) for r in right), key=_sort_key)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > rel * max(1.0, abs(u)):
                    return f"rows differ: {x} != {y}"
            elif u != v:
                return f"rows differ: {x} != {y}"
    return None
