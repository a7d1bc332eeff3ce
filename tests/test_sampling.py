"""The route sample: exact size, no repeats, and the same routes however the data is partitioned."""

from __future__ import annotations

from tarmac import jobs
from tarmac.plans import routes


def test_sample_size_and_repeatability(spark, sf01):
    card = jobs.route_scorecard(spark, sf01)
    total = card.count()
    first = routes.sample_routes(card, n=40).collect()
    again = routes.sample_routes(card.repartition(7), n=40).collect()
    assert len(first) == min(40, total)
    keys = [(r.origin_airport, r.destination_airport) for r in first]
    assert len(set(keys)) == len(keys)
    assert sorted(keys) == sorted((r.origin_airport, r.destination_airport) for r in again)
    assert max(r.size for r in first) == 24.0
    everything = routes.sample_routes(card, n=10 * total).count()
    assert everything == total
    other = routes.sample_routes(card, n=40, seed=7).collect()
    assert sorted(keys) != sorted((r.origin_airport, r.destination_airport) for r in other)
