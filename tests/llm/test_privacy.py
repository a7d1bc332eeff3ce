"""Personal data scans; every address and number here is made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from tarmac.llm import privacy
from tarmac.llm.privacy import find_personal_data

SCHEMA = "doc_id long, text string, base string, score int"
RULES = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
)


def luhn(number):
    digits = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in digits) % 10 == 0


def valid(kind, match):
    number = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 12 <= len(number) <= 19 and luhn(number)
    return kind == "email" or 9 <= len(number) <= 15


def base_spans(text):
    found = [(m.start(), k, m.end()) for k, (kind, p) in enumerate(RULES) for m in re.finditer(p, text) if valid(kind, m[0])]
    return [f"{RULES[k][0]}:{start}:{end}" for start, k, end in sorted(found)]


def card(rng):
    number = "4" + "".join(rng.choices("0123456789", k=14))
    return next(number + c for c in "0123456789" if luhn(number + c))


def phone(rng):
    return f"{rng.randint(1, 99)} ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}"


def scan(spark, texts, **options):
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    return [r for r in sorted(find_personal_data(frame, **options).collect(), key=lambda r: r["doc_id"])]


def test_rules_match_their_definition(spark):
    rng = random.Random(1)
    pieces = ["a.b@c.org", "x@y", "@d.e", "1.2.3.4", "300.1.1.1", "+1 (171) 555-2028", "+12 3", "4111 1111-1111 1111", "4111111111111112", "é", "𝄞", " ", " ", ".", "-", "\n", "7", "999", "("]
    texts = ["".join(rng.choices(pieces, k=14)) for _ in range(300)] + [None, "", "7" * 3_000, "a." * 1_100_000 + "@b.c 1.2.3.4"]
    for text, row in zip(texts, scan(spark, texts)):
        spans = base_spans(text or "") if text is None or len(text) < 10**6 else [f"email:0:{len(text) - 8}", f"ip:{len(text) - 7}:{len(text)}"]
        assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest(), text
        assert [row[f"n_{kind}"] for kind, _ in RULES] == [sum(s.startswith(kind) for s in spans) for kind, _ in RULES]
        assert set(spans) <= set(row["spans"].split(",")) | {""}


def test_trees_add_the_forms_that_rules_miss(spark):
    rng = random.Random(2)
    texts = [f"call +{phone(rng)} or pay with {card(rng)} for order {rng.randint(10**8, 10**15)}, see 2019-{rng.randint(10, 12)}-{rng.randint(10, 28)} now" for _ in range(200)]
    plain = [phone(rng) for _ in range(40)]
    dotted = [".".join(re.findall("....", card(rng))) for _ in range(40)]
    ids = [str(rng.randint(10**8, 10**11)) for _ in range(40)]
    texts += [f"call {number} today" for number in plain] + [f"pay with {number} today" for number in dotted] + [f"order {number} today" for number in ids]
    found = scan(spark, texts)
    assert all(r["spans"] == ",".join(base_spans(t)) for t, r in zip(texts[:200], found))
    assert [r["spans"] for r in found[200:240]] == [f"phone:5:{5 + len(n)}" for n in plain]
    # The rule for cards may find the start of a dotted number as an address; the rest are whole.
    assert sum(r["spans"].endswith(f"card:9:{9 + len(n)}") for n, r in zip(dotted, found[240:280])) >= 38
    assert {r["spans"] for r in found[280:]} == {""}


def test_trees_learn_from_every_example(spark, monkeypatch):
    learned = []

    class Recorder(privacy.GBTClassifier):
        def fit(self, table):
            learned.append({r["label"]: (r["n"], r["weight"]) for r in table.groupBy("label").agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).collect()})
            return super().fit(table)

    monkeypatch.setattr(privacy, "GBTClassifier", Recorder)
    row = F.col("id")
    labelled = spark.range(80_000).select((row % 4 == 0).cast("double").alias("label"), F.when(row % 4 == 0, 12.0).otherwise(row % 7).alias("digits"), row.alias("start"), row.alias("doc_id"))
    score, threshold = privacy.fit_scorer(labelled, ["digits"], 0.99)
    held_out = labelled.where(F.pmod(F.xxhash64("digits", "start", "doc_id"), F.lit(4)) == 0).groupBy("label").count().collect()
    assert {r["label"]: learned[0][r["label"]][0] + r["count"] for r in held_out} == {0.0: 60_000, 1.0: 20_000}
    assert abs(learned[0][0.0][1] - learned[0][1.0][1]) < 1e-3
    accepted = labelled.withColumn("score", F.expr(score.replace("p.", ""))).where(F.col("score") >= threshold)
    assert accepted.groupBy("label").count().collect() == [(1.0, 20_000)]
