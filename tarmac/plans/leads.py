"""Airports whose delays regularly come before those of other airports."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Airports per block; a task compares the hours of two blocks.
BLOCK_AIRPORTS = 64


def strengths(x: np.ndarray, y: np.ndarray, lag: int, min_hours: int) -> tuple[np.ndarray, np.ndarray]:
    """``(strength, hours)`` of every column of ``x`` with every column of ``y`` ``lag`` rows later; NaN marks missing hours."""
    x, y = x[: len(x) - lag], y[lag:]
    has_x, has_y = (~np.isnan(v) for v in (x, y))
    x, y, has_x, has_y = np.nan_to_num(x), np.nan_to_num(y), has_x.astype(float), has_y.astype(float)
    n = has_x.T @ has_y
    sum_x, sum_y = x.T @ has_y, has_x.T @ y
    with np.errstate(divide="ignore", invalid="ignore"):
        spread_x, spread_y = (x**2).T @ has_y - sum_x**2 / n, has_x.T @ y**2 - sum_y**2 / n
        r = (x.T @ y - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y)
    # A series that does not vary has a spread of 0 but for rounding.
    defined = (n >= min_hours) & (spread_x > 1e-9 * n) & (spread_y > 1e-9 * n)
    return np.where(defined, r * np.sqrt(n), -np.inf), n.astype(np.int64)


def airport_delay_leads(legs: DataFrame, max_lag: int = 6, min_hours: int = 500, min_strength: float = 4.0) -> DataFrame:
    """Pairs of airports where unusual delay at the first comes hours before unusual delay at the second.

    An airport's deviation is its mean departure delay in an hour against its usual one at
    that hour of day.  Deviations are correlated at lags of 0 to ``max_lag`` hours; a lead must be
    clear, stronger than at lag 0 and stronger than the other way round.

    The legs are folded to one row per airport and hour.  Airports are dealt to blocks, and each
    pair of blocks is one task of matrix products.
    """
    delay = F.nanvl("DEPARTURE_DELAY", F.lit(None))
    hour = F.unix_date(F.to_date("SCHEDULED_DEPARTURE")) * 24 + F.hour("SCHEDULED_DEPARTURE")
    levels = legs.where(delay.isNotNull()).groupBy(F.col("ORIGIN_AIRPORT").alias("airport"), hour.alias("hour")).agg(F.avg(delay).alias("level"))
    usual = F.avg("level").over(Window.partitionBy("airport", F.pmod("hour", F.lit(24))))
    deviations = levels.where(F.col("airport").isNotNull()).select("airport", "hour", (F.col("level") - usual).alias("deviation"))
    n_blocks = max(1, -(-deviations.select("airport").distinct().count() // BLOCK_AIRPORTS))
    own = F.pmod(F.xxhash64("airport"), F.lit(n_blocks))
    # Every block meets every other one and itself once.
    pairs = F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    dealt = deviations.select("*", own.alias("block"), F.inline(pairs))

    def compare(group: pa.Table) -> pa.Table:
        names, column = np.unique(group.column("airport").to_pylist(), return_inverse=True)
        hours = group.column("hour").to_numpy()
        series = np.full((hours.max() - hours.min() + 1 + max_lag, len(names)), np.nan)
        series[hours - hours.min(), column] = group.column("deviation").to_numpy()
        block = np.zeros(len(names), np.int64)
        block[column] = group.column("block").to_numpy()
        low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
        leaders, followers = np.flatnonzero(block == low), np.flatnonzero(block == high)
        forward, hours_forward = zip(*(strengths(series[:, leaders], series[:, followers], lag, min_hours) for lag in range(max_lag + 1)))
        back, hours_back = zip(*(strengths(series[:, followers], series[:, leaders], lag, min_hours) for lag in range(max_lag + 1)))
        out: list[tuple] = []
        directions = [(leaders, followers, forward, hours_forward, back)]
        if low != high:
            directions.append((followers, leaders, back, hours_back, forward))
        for first, second, strength, n, reverse in directions:
            later, other = np.stack(strength[1:]), np.stack(reverse[1:]).max(axis=0).T
            lag, best = later.argmax(axis=0), later.max(axis=0)
            leads = (best >= min_strength) & (best > strength[0]) & (best > other) & (first[:, None] != second[None, :])
            for i, j in zip(*np.nonzero(leads)):
                k = int(lag[i, j]) + 1
                out.append((names[first[i]], names[second[j]], k, int(n[k][i, j]), float(best[i, j])))
        fields = zip(("leader", "follower", "lag_hours", "hours", "strength"), (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.float64()))
        schema = pa.schema(list(fields))
        return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in out], schema)

    schema = "leader string, follower string, lag_hours int, hours bigint, strength double"
    return dealt.groupBy("low", "high").applyInArrow(compare, schema)
