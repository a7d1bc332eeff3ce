"""Ranked search against scoring every document for every query, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from tarmac.llm import search
from tarmac.llm.search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def terms(text):
    return [t.translate(UPPER) for t in TERM.findall(text or "")]


def expected(docs, items, k):
    tf = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in tf), sum(c.total() for _, c in tf)
    df = Counter(t for _, c in tf for t in c)
    queries = defaultdict(set)
    for item, text in items:
        queries[item] |= set(terms(text))
    out = {}
    for item, wanted in queries.items():
        scored = []
        for i, c in tf:
            m = 10 + 90 * c.total() * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if c[t]
            )
            if score > 0 and i is not None:
                scored.append((-score, i))
        for rank, (score, i) in enumerate(sorted(scored)[:k], 1):
            out[item, rank] = (i, -score)
    return out


def made_up(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abEÉß9", k=rng.randint(1, 4))) for _ in range(400)]

    def text(n):
        return "".join(w + rng.choice([" ", "\n", "-", "_", ". ", "\x7f"]) for w in rng.choices(words, weights=range(1, 401), k=n))

    docs = [(i, text(rng.choice([1, 5, 50, 300]))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, " .-"), (None, text(20)), (7, text(30)), (403, text(300_000))]
    docs += [(500 + i, "same Words here") for i in range(30)]
    items = [(i, text(rng.choice([1, 4, 40]))) for i in range(25)]
    items += [(30, None), (31, "unheard0of"), (32, "SAME words"), (3, text(5)), (3, text(5)), (None, text(6))]
    return docs, items


def check(spark, docs, items, k=10, **options):
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, term string").repartition(5)
    queries = spark.createDataFrame([(*q, 1) for q in items], "item_id long, text string, rank int")
    found = ranked_search(frame, queries, k, **options).collect()
    assert {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in found} == expected(docs, items, k)
    assert len(found) == len({(r["item_id"], r["rank"]) for r in found})


def test_matches_scoring_everything(spark):
    docs, items = made_up(1)
    check(spark, docs, items)


def test_few_coordinates_and_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_QUERIES", 10)
    docs, items = made_up(2)
    check(spark, docs, items, k=3, width=64)


def test_empty_tables(spark):
    docs, items = made_up(3)
    check(spark, [(1, None)], items)
    check(spark, docs[:5], [(1, "")])
