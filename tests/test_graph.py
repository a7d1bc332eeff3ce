"""Graph jobs against plain brute-force versions on small graphs and real routes."""

from __future__ import annotations

import numpy as np
import pytest

from tarmac import jobs
from tarmac.operators.graph import connected_components, inner_nodes, two_hop_reach, weighted_pagerank
from tarmac.plans.network_graph import airport_hub_rank, route_network_components
from tarmac.sources.tables import read_flights


def _edges(spark, triples):
    return spark.createDataFrame(triples, "src string, dst string, weight long")


def _pagerank_dense(nodes, triples, d=0.85, tol=1e-13):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, t, x in triples:
        w[idx[s], idx[t]] += x
    out = w.sum(axis=1)
    score = np.full(n, 1.0 / n)
    while True:
        dangling = score[out == 0].sum()
        share = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        new = (1 - d) / n + d * (score @ share + dangling / n)
        if np.abs(new - score).max() < tol:
            return dict(zip(nodes, new))
        score = new


def test_pagerank_small_graph_with_dangling_node(spark):
    triples = [("A", "B", 3), ("A", "C", 1), ("B", "C", 2), ("C", "A", 5), ("C", "D", 1), ("E", "A", 1)]
    nodes = ["A", "B", "C", "D", "E"]
    got = {r.node: r.score for r in weighted_pagerank(spark.createDataFrame([(n,) for n in nodes], "node string"), _edges(spark, triples)).collect()}
    want = _pagerank_dense(nodes, triples)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for n in nodes:
        assert got[n] == pytest.approx(want[n], abs=1e-9)


def _airports(spark, data_dir):
    """Codes in either column, whether or not the other one is known."""
    rows = read_flights(spark, data_dir).select("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").distinct().collect()
    return sorted({code for row in rows for code in row if code is not None})


def test_airport_beside_a_missing_origin_is_a_node(spark):
    flights = spark.createDataFrame([("A", "B"), (None, "C")], "ORIGIN_AIRPORT string, DESTINATION_AIRPORT string")
    assert {r.iata_code: r.size for r in route_network_components(flights).collect()} == {"A": 2, "B": 2, "C": 1}
    assert {r.iata_code for r in airport_hub_rank(flights).collect()} == {"A", "B", "C"}


def test_pagerank_reports_missing_convergence(spark):
    nodes = spark.createDataFrame([("A",), ("B",), ("C",)], "node string")
    with pytest.raises(RuntimeError, match="after 10 iterations"):
        weighted_pagerank(nodes, _edges(spark, [("A", "B", 1), ("B", "A", 1), ("C", "A", 1)]), max_iterations=10, tolerance=1e-15)


def test_hub_rank_on_routes(spark, sf001):
    result = jobs.airport_hub_rank(spark, sf001).collect()
    raw = read_flights(spark, sf001).where("ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL")
    triples = [(r[0], r[1], r[2]) for r in raw.groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").count().collect()]
    nodes = _airports(spark, sf001)
    want = _pagerank_dense(nodes, triples)
    assert len(result) == len(nodes)
    for r in result:
        assert r.score == pytest.approx(want[r.iata_code], abs=1e-9)
    ordered = sorted(result, key=lambda r: r.position)
    assert [r.position for r in ordered] == list(range(1, len(nodes) + 1))
    assert all(a.score >= b.score for a, b in zip(ordered, ordered[1:]))


def _components(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_small(spark):
    pairs = [("b", "a"), ("c", "b"), ("x", "y"), ("z", "z"), ("m", "n"), ("n", "m")]
    nodes = sorted({p for pair in pairs for p in pair} | {"lonely"})
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(pairs, "src string, dst string")).collect()}
    want = _components(nodes, pairs)
    assert got == {n: c for n, (c, _) in want.items()}


def test_components_on_routes(spark, sf001):
    result = {r.iata_code: (r.component, r.size) for r in jobs.route_network_components(spark, sf001).collect()}
    raw = read_flights(spark, sf001).where("ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL")
    pairs = [(r[0], r[1]) for r in raw.select("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").distinct().collect()]
    nodes = _airports(spark, sf001)
    assert result == _components(nodes, pairs)


def _two_hop(pairs):
    out = {}
    for a, b in pairs:
        out.setdefault(a, set()).add(b)
    result = {}
    for a, direct in out.items():
        reach = set(direct)
        for b in direct:
            reach |= out.get(b, set())
        reach.discard(a)
        result[a] = (len(direct), len(reach))
    return result


def test_two_hop_small(spark):
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "a"), ("d", "a"), ("b", "e")]
    got = {r.src: (r.one_leg, r.two_legs) for r in two_hop_reach(spark.createDataFrame(pairs, "src string, dst string")).collect()}
    assert got == _two_hop(pairs)


def test_two_leg_reach_on_routes(spark, sf001):
    result = {r.iata_code: (r.one_leg, r.two_legs) for r in jobs.airport_two_leg_reach(spark, sf001).collect()}
    f = jobs.prepared(spark, sf001).where("cancelled = 0 AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL")
    pairs = [(r[0], r[1]) for r in f.select("origin_airport", "destination_airport").distinct().collect()]
    assert result == _two_hop(pairs)
    assert all(two >= one for one, two in result.values())


def test_only_nodes_that_others_hang_on_are_inner(spark):
    ring = [(k, (k + 1) % 6) for k in range(6)]
    links = [(a, b) for a in range(10, 30) for b in range(10, 30) if a != b] + [(29, 40), (40, 29), (40, 41), (41, 40)] + ring + [(b, a) for a, b in ring]
    roots = spark.createDataFrame([(10,), (0,)], "node long")
    found = {r["node"] for r in inner_nodes(roots, spark.createDataFrame(links, "src long, dst long")).collect()}
    assert found == {10, 29, 40, 0, 1, 2, 5} or found == {10, 29, 40, 0, 1, 4, 5}
