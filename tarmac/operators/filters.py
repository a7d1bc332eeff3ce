"""Populations and row filters shared by the reports.

All are plain predicates, so Catalyst pushes them into the scan of a stored
prepared table (partition filters on year and month, row-group filters on
the rest).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def operated_flights(f: DataFrame) -> DataFrame:
    """Flights that were not cancelled; diverted flights stay."""
    return f.where(F.col("cancelled") == 0)


def cancelled_flights(f: DataFrame) -> DataFrame:
    """Cancelled flights."""
    return f.where(F.col("cancelled") == 1)


def slice_flights(f: DataFrame, airline: str | None = None, month: int | None = None) -> DataFrame:
    """Optional exact match on carrier name and on month; ``None`` keeps everything."""
    out = f
    if airline is not None:
        out = out.where(F.col("airline_name") == F.lit(airline))
    if month is not None:
        out = out.where(F.col("month") == F.lit(int(month)))
    return out


def valid_hours(f: DataFrame) -> DataFrame:
    """Rows with a known scheduled hour (hour 24 stays)."""
    return f.where(F.col("dep_hour") >= 0)


def min_volume(t: DataFrame, n: int, column: str = "flights") -> DataFrame:
    """Aggregated rows with at least ``n`` flights."""
    return t.where(F.col(column) >= n)


def drop_incomplete(t: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no null in the given columns."""
    return t.dropna(subset=list(columns))


def within_bounds(
    t: DataFrame,
    lat: tuple[float, float] = (15.0, 75.0),
    lon: tuple[float, float] = (-180.0, -50.0),
    lat_col: str = "latitude",
    lon_col: str = "longitude",
) -> DataFrame:
    """Rows whose coordinates lie in the box, edges included."""
    return t.where(F.col(lat_col).between(*lat) & F.col(lon_col).between(*lon))
