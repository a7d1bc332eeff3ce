"""Secret scans; every key and password here is made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pytest

from tarmac.llm.secrets import find_secrets

BASE = (
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, lambda m: len(m[2]) >= 6),
    ("access", "AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 20),
    ("hex", "[0-9a-f]+", 0, lambda m: len(m[0]) >= 24),
)
WORDS = "the password of this account was changed by our support team after several failed requests for information".split()
SCHEMA = "doc_id long, text string, base string, random string, spans int"


def base_spans(text):
    found = [(m.start(), k, m.end()) for k, (_, p, flags, ok) in enumerate(BASE) for m in re.finditer(p, text, flags) if ok(m)]
    return [f"{BASE[k][0]}:{start}:{end}" for start, k, end in sorted(found)]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def scan(spark, texts):
    frame = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    return {r["doc_id"]: r for r in find_secrets(frame).collect()}


@pytest.fixture(scope="module")
def ordinary():
    rng = random.Random(0)
    return [prose(rng, 200) + f" call_{rng.choice(WORDS)}_{rng.choice(WORDS)} order-{rng.randint(10**5, 10**9)}" for _ in range(60)]


def test_rules_match_their_definition(spark, ordinary):
    rng = random.Random(1)
    pieces = ["token=token=abcdefgh", "secret: token: abcdefg", 'API_KEY = "Zx9.k+/=_-"', "passwd:'abc'", "apikey  :  12345678", "AKIA" + "A1" * 8, "AKIAAKIA" + "B" * 12]
    pieces += ["AKIA" + "C" * 15, "ab12" * 6, "ab12" * 6 + "G", "f" * 23, "ſecret=abcdefgh", "é𝄞", "\n", "token", "=", '"', "password:", "PASSWORD=" + "e" * 30]
    texts = [" ".join(rng.choices(pieces, k=12)) if i % 2 else "".join(rng.choices(pieces, k=12)) for i in range(200)]
    texts += ["", None, "a" * 3_000_000 + " token=abcdef", "token=abcdef"] + ordinary
    found = scan(spark, texts)
    for i, text in enumerate(texts):
        spans = base_spans(text or "")
        assert found[i]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest(), text
        assert [s for s in found[i]["spans"].split(",") if s and not s.startswith("random")] == spans
        assert [found[i][f"n_{kind}"] for kind, *_ in BASE] == [sum(s.startswith(kind) for s in spans) for kind, *_ in BASE]


def test_random_strings_are_added_and_ordinary_ones_are_not(spark, ordinary):
    rng = random.Random(2)
    alphabets = [string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_lowercase + string.digits, "0123456789ABCDEF"]
    keys = ["".join(rng.choices(alphabets[i % 4], k=rng.randint(24, 48))).strip("/+") for i in range(200)]
    plain = ["support_information_requests", "changed-account-information", "4012888888881881000", "INFORMATION_REQUESTS", "path/account/support/team", "2024-01-01-2024-12-31"]
    texts = ordinary + [f"{prose(rng, 5)} é {key} {prose(rng, 5)}" for key in keys] + [f"{prose(rng, 5)} {word}." for word in plain]
    found = scan(spark, texts)
    caught = 0
    for i, key in enumerate(keys, len(ordinary)):
        at = texts[i].index(key)
        caught += f"random:{at}:{at + len(key)}" in found[i]["spans"].split(",")
    assert caught >= 0.97 * len(keys)
    assert [found[i]["spans"] for i in (*range(len(ordinary)), *range(len(texts) - len(plain), len(texts)))] == [""] * (len(ordinary) + len(plain))


def test_no_documents(spark):
    assert scan(spark, []) == {}
