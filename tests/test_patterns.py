"""Searches for causes, leads, shifts and weak points against plain versions of their definitions."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tarmac import jobs
from tarmac.plans import airport_days, nowcast
from tarmac.plans.airport_days import cut_levels
from tarmac.plans.delay_rise import PARTS
from tarmac.plans.leads import airport_delay_leads
from tarmac.plans.network_graph import critical_airports

LEGS = (
    "LEG_ID long, TAIL_NUMBER string, AIRLINE string, ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, "
    "SCHEDULED_DEPARTURE timestamp_ntz, DEPARTURE_DELAY double, ARRIVAL_DELAY double"
)


def rows(frame):
    return [tuple(r) for r in frame.collect()]


def test_delay_rise_matches_counting_anew_after_each_pick(spark, sf01):
    found = rows(jobs.delay_rise_causes(spark, sf01, min_flights=100, picks=8))
    left = jobs._cleaned(spark, sf01).where("cancelled = 0 AND origin_airport IS NOT NULL").select("year", *PARTS, "arrival_delay").toPandas()
    for position in range(1, 9):
        best = []
        for n in range(1, 5):
            for parts in itertools.combinations(PARTS, n):
                sums = left.groupby(["year", *parts])["arrival_delay"].agg(["size", "sum"])
                both = sums.loc[2016].join(sums.loc[2015], rsuffix="_before", how="inner").reset_index()
                both = both[(both["size"] >= 100) & (both["size_before"] >= 100)]
                extra = both["sum"] - both["size"] * both["sum_before"] / both["size_before"]
                for i in both.index[extra > 0]:
                    key = tuple(both.at[i, p] if p in parts else None for p in PARTS)
                    order = [(v is None, 0 if v is None else v) for v in key]
                    best.append((-extra[i] / math.sqrt(both.at[i, "size"]), n, order, key, both.at[i, "size"], extra[i]))
        *_, key, flights, extra = min(best)
        assert found[position - 1][:6] == (position, *key, flights)
        assert found[position - 1][6] == pytest.approx(extra)
        covered = np.logical_and.reduce([left[p] == v for p, v in zip(PARTS, key) if v is not None])
        left = left[~covered]


def test_levels_match_trying_every_cut():
    rng = np.random.default_rng(3)
    for case in range(60):
        days = int(rng.integers(5, 15))
        n = rng.integers(1, 40, days).astype(float)
        on_time = np.minimum(n, rng.binomial(40, np.where(np.arange(days) < days // 2, 0.3, 0.6)).astype(float)) if case else np.ones(days) * n // 2
        share = on_time.sum() / n.sum()
        best = []
        for k in range(days // 3):
            for cuts in itertools.combinations(range(3, days), k):
                bounds = [0, *cuts, days]
                if min(np.diff(bounds)) < 3:
                    continue
                total = 0.0
                for a, b in zip(bounds, bounds[1:]):
                    own = on_time[a:b].sum() / n[a:b].sum()
                    total += 2 + (n[a:b] * (on_time[a:b] / n[a:b] - own) ** 2).sum() / (share * (1 - share))
                best.append((round(total, 7), k, cuts))
        expected = min(best)[2] if 0 < share < 1 and days >= 6 else ()
        assert tuple(cut_levels(n, on_time, 3, 2.0)[1:]) == expected


def test_level_shifts_find_a_made_up_change(spark, sf01):
    found = rows(jobs.airport_level_shifts(spark, sf01))
    assert found and all(r[2] >= 28 and 0 <= r[3] <= 100 and r[3] != r[4] for r in found)


def test_period_delays_are_within_their_error_and_days_can_be_replaced(spark, sf01, tmp_path):
    f = jobs._cleaned(spark, sf01)
    path = str(tmp_path / "summaries")
    airport_days.summarise_days(f, path)
    day = date(2016, 7, 1)
    airport_days.summarise_days(f.where("origin_airport < 'M'"), path, [day])
    flights = f.where("cancelled = 0 AND origin_airport IS NOT NULL").select("year", "month", "day", "origin_airport", "arrival_delay").toPandas()
    flights["date"] = pd.to_datetime(flights[["year", "month", "day"]], errors="coerce").dt.date
    flights = flights[(flights["date"] != day) | (flights["origin_airport"] < "M")]
    found = rows(airport_days.delays_of_periods(spark, path, list(jobs.EXAMPLE_PERIODS)))
    expected = {}
    for start, end in jobs.EXAMPLE_PERIODS:
        inside = flights[(flights["date"] >= start) & (flights["date"] <= end)]
        expected |= {(start, end, airport): delays.to_numpy() for airport, delays in inside.groupby("origin_airport")["arrival_delay"]}
    assert {r[:3] for r in found} == set(expected)
    for *key, n, p50, p90, p99 in found:
        delays = expected[tuple(key)]
        assert n == len(delays)
        for q, value in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert (delays < value).sum() <= (q + 0.01) * n and (delays <= value).sum() >= (q - 0.01) * n
    airport_days.summarise_days(f.limit(0), path, [day])
    assert rows(airport_days.delays_of_periods(spark, path, [(day, day)])) == []


def made_up_legs(rng, hours, airports):
    """Hourly legs in which A's delays return at B two hours later."""
    start = datetime(2015, 1, 1)
    shock = [rng.choice([0, 0, 0, 60]) for _ in range(hours + 2)]
    out = []
    for hour in range(hours):
        for airport in airports:
            if rng.random() < 0.9:
                delay = {"A": shock[hour + 2], "B": shock[hour]}.get(airport, 0) + rng.randint(-9, 9)
                out.append((len(out), None, "X", airport, "Z", start + timedelta(hours=hour, minutes=rng.randint(0, 59)), float(delay) if rng.random() < 0.95 else None, None))
    return out


def test_leads_match_pairwise_correlation(spark, monkeypatch):
    monkeypatch.setattr("tarmac.plans.leads.BLOCK_AIRPORTS", 2)
    legs = made_up_legs(random.Random(5), 700, "ABCDE")
    found = {r[:2]: r[2:] for r in rows(airport_delay_leads(spark.createDataFrame(legs, LEGS), min_hours=300, min_strength=1.0))}
    frame = pd.DataFrame([(leg[3], leg[5].replace(minute=0), leg[6]) for leg in legs], columns=["airport", "hour", "delay"]).dropna()
    level = frame.groupby(["airport", "hour"])["delay"].mean().unstack(0)
    deviation = level - level.groupby(level.index.hour).transform("mean")
    strength = {}
    for a, b in itertools.permutations("ABCDE", 2):
        for lag in range(7):
            both = pd.concat([deviation[a], deviation[b].shift(-lag)], axis=1).dropna()
            strength[a, b, lag] = (both.corr().iloc[0, 1] * math.sqrt(len(both)), len(both))
    expected = {}
    for a, b in itertools.permutations("ABCDE", 2):
        best, lag = max((strength[a, b, lag][0], -lag) for lag in range(1, 7))
        if best >= 1 and best > strength[a, b, 0][0] and best > max(strength[b, a, k][0] for k in range(1, 7)):
            expected[a, b] = (-lag, strength[a, b, -lag][1], pytest.approx(best))
    assert found == expected and found["A", "B"][0] == 2


def test_critical_airports_match_closing_each(spark):
    rng = random.Random(7)
    links = [("HUB", f"S{k}") for k in range(4)] + [("S0", "T0"), ("HUB", "R0"), ("R0", "R1"), ("R1", "HUB"), ("Q0", "Q1"), ("Q1", "Q2")]
    flights = [pair if rng.random() < 0.5 else pair[::-1] for pair in links for _ in range(3)]
    flights += [("S1", "S2"), ("S2", "S2"), ("S2", "S2"), ("S2", "S2"), (None, "HUB"), ("T0", None)]
    got = set(rows(critical_airports(spark.createDataFrame(flights, "ORIGIN_AIRPORT string, DESTINATION_AIRPORT string"), min_flights=3)))
    neighbours = defaultdict(set)
    for a, b in links:
        neighbours[a].add(b)
        neighbours[b].add(a)

    def part(start, closed):
        seen, todo = {start}, [start]
        while todo:
            for n in neighbours[todo.pop()] - seen - {closed}:
                seen.add(n)
                todo.append(n)
        return frozenset(seen)

    expected = set()
    for closed in neighbours:
        sizes = sorted(len(p) for p in {part(n, closed) for n in neighbours[closed]})
        if len(sizes) > 1:
            expected.add((closed, len(sizes), sum(sizes[:-1])))
    assert got == expected and ("HUB", 5, 5) in got


def test_known_delays_match_looking_back_from_each_leg(spark):
    rng = random.Random(11)
    start = datetime(2015, 3, 1, 20)
    legs = []
    for i in range(500):
        delay = rng.choice([None, float("nan"), -5.0, 0.0, 7.0, 30.0, 95.0, 179.0, 180.0, 400.0])
        legs.append((i, rng.choice(["N1", "N2", "N3", None]), "X", rng.choice("AB"), "C", start + timedelta(minutes=rng.randint(0, 2500)), delay, None))
    got = {r["leg_id"]: (r["aircraft_delay"], r["airport_delay"]) for r in nowcast.known_before_departure(spark.createDataFrame(legs, LEGS)).collect()}

    def minutes(span):
        return span.total_seconds() / 60

    for i, tail, _, airport, _, at, *_ in legs:
        cut_off = at - timedelta(minutes=60)
        known = [(o[5], o[0], min(o[6], minutes(cut_off - o[5])), o) for o in legs if o[5] <= cut_off and o[6] is not None and not math.isnan(o[6])]
        own = [k for k in known if tail and k[3][1] == tail and k[0].date() == at.date()]
        near = [k[2] for k in known if k[3][3] == airport and minutes(cut_off - k[0]) < 180]
        assert got[i][0] == (max(own)[2] if own else None)
        assert got[i][1] == (pytest.approx(sum(near) / len(near), abs=1e-9) if near else None)


def test_nowcast_beats_the_yearly_share(spark, data_root):
    from tarmac.sources.tables import read_table

    folder = f"{data_root}/sf0.1"
    card = jobs.departure_delay_nowcast(spark, folder).toPandas().set_index("leg_id")
    legs = read_table(spark, folder, "legs").selectExpr("LEG_ID", "year(SCHEDULED_DEPARTURE) AS year", "DEPARTURE_DELAY").toPandas().set_index("LEG_ID")
    assert set(card.index) == set(legs.index[legs["year"] == 2016])
    departed = legs[legs["DEPARTURE_DELAY"].notna()]
    late = (departed["DEPARTURE_DELAY"] > 15).astype(float)
    share, outcome = late[departed["year"] == 2015].mean(), late[departed["year"] == 2016]
    assert ((card["late_probability"][outcome.index] - outcome) ** 2).mean() <= 0.9 * ((share - outcome) ** 2).mean()


def test_recovered_codes_agree_with_route_lengths(spark, sf01, tmp_path):
    from tarmac.plans.airport_codes import _routes
    from tarmac.sources.tables import read_flights

    path = str(tmp_path / "flights")
    codes = jobs.recover_airport_codes(spark, sf01, path).toPandas()
    known = codes[codes["iata_code"].notna()]
    assert known["flights"].sum() >= 0.95 * codes["flights"].sum() and known["iata_code"].is_unique
    raw, stored = read_flights(spark, sf01), spark.read.parquet(path)
    assert stored.count() == raw.count() and stored.columns == raw.columns
    digits = "ORIGIN_AIRPORT RLIKE '^[0-9]{5}$' OR DESTINATION_AIRPORT RLIKE '^[0-9]{5}$'"
    assert codes["flights"].max() <= raw.where(digits).count() and stored.where(digits).count() <= 0.05 * raw.where(digits).count()
    letters = _routes(raw).withColumnRenamed("miles", "as_flown")
    both = _routes(stored.where("YEAR = 2015 AND MONTH = 10")).join(letters, ["a", "b"])
    assert both.count() > 1000 and both.where("abs(miles - as_flown) > 1").count() == 0
