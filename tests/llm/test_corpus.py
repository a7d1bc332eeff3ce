"""Corpus operators against brute-force versions on small made-up texts.

The rows include null and empty texts, repeated rows, a missing id, one long text, and
extra columns named like the operators' own.
"""

from __future__ import annotations

import hashlib
import random
import re
import textwrap
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from tarmac.llm import near, passages, suffixes
from tarmac.llm.decontaminate import contained_items
from tarmac.llm.licenses import TEXTS, scan_licenses
from tarmac.llm.lines import drop_common_lines, without_common_lines
from tarmac.llm.mixing import mix_sources
from tarmac.llm.near import near_duplicates
from tarmac.llm.privacy import find_personal_data
from tarmac.llm.quality import quality_rules
from tarmac.llm.substrings import repeated_word_passages
from tarmac.llm.suffixes import repeated_byte_strings

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, row string, lines int, size int, spans string, n_words int, key string"


def made_up_text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(n))


def rows() -> list[tuple]:
    shared = made_up_text(0, 60)
    line = "A Line that Every page of this made-up site Repeats"
    texts = [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, "two words"),
        (5, made_up_text(5, 300)),
        (6, made_up_text(5, 300)),
        (7, made_up_text(5, 150) + " other " + made_up_text(5, 300)[len(made_up_text(5, 150)) + 1 :]),
        (8, made_up_text(8, 40) + "\n" + shared + " " + made_up_text(9, 30)),
        (9, shared),
        (10, made_up_text(10, 5) + "  " + shared + "\x0b" + shared),
        (11, "na " * 200),
        (12, made_up_text(12, 6000)),
        (13, made_up_text(13, 25)),
        (13, made_up_text(13, 25)),
        (None, made_up_text(14, 50)),
    ]
    texts += [(20 + k, f"{made_up_text(k, 9)}\n  {line.upper() if k % 2 else line}\t\n{'É' * 40 if k < 3 else 'é' * 40}\n\n{line}") for k in range(6)]
    return [(i, text, None if i == 5 else "en", f"s{(i or 0) % 3}" if i != 8 else None, "x", 1, 2, "y", 3, "z") for i, text in texts]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


def results(frame, *columns):
    return Counter(tuple(r[c] for c in ("doc_id", *columns)) for r in frame.collect())


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def covered(texts: list, size: int) -> list[bytearray]:
    windows = Counter(tuple(t[i : i + size]) for t in texts for i in range(len(t) - size + 1))
    out = []
    for t in texts:
        mark = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if windows[tuple(t[i : i + size])] > 1:
                mark[i : i + size] = b"\1" * size
        out.append(mark)
    return out


def test_repeated_word_passages(docs):
    texts = [WORD.findall(r[1] or "") for r in rows()]
    expected = Counter(
        (r[0], len(t), sum(m), sha(" ".join(w for w, x in zip(t, m) if not x).encode())) for r, t, m in zip(rows(), texts, covered(texts, 35))
    )
    assert results(repeated_word_passages(docs), "n_words", "n_removed", "kept_sha256") == expected


def test_repeated_byte_strings(docs):
    texts = [(r[1] or "").encode() for r in rows()]
    expected = Counter(
        (r[0], len(t), sum(m), len(re.findall(b"\1+", m)), sha(bytes(b for b, x in zip(t, m) if not x)))
        for r, t, m in zip(rows(), texts, covered(texts, 200))
    )
    assert results(repeated_byte_strings(docs), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_passage_too_common_for_one_shard(spark, monkeypatch):
    monkeypatch.setattr(passages, "SHARD_SYMBOLS", 2000)
    shared = made_up_text(1, 60)
    texts = [f"{made_up_text(100 + k, k % 7)} {'same start ' * (k % 3)}{shared} {made_up_text(k % 40, 8)}" for k in range(120)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0]])), "doc_id long, text string")
    words = [WORD.findall(t) for t in [*texts, texts[0]]]
    expected = {(k, sum(m)) for k, m in enumerate(covered(words, 35))}
    assert {(r["doc_id"], r["n_removed"]) for r in repeated_word_passages(docs).collect()} == expected
    data = [t.encode() for t in [*texts, texts[0]]]
    expected = {(k, sum(m)) for k, m in enumerate(covered(data, 200))}
    assert {(r["doc_id"], r["n_removed"]) for r in repeated_byte_strings(docs).collect()} == expected


def test_common_lines(docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    holders = defaultdict(set)
    for i, text, *_ in rows():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40 and i is not None:
                holders[key(line)].add(i)
    expected, kept_texts = Counter(), Counter()
    for i, text, *_ in rows():
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(holders[key(x)]) < 5 or i == max(holders[key(x)])]
        expected[i, len(lines), len(lines) - len(kept), sha("\n".join(kept).encode())] += 1
        kept_texts[i, text if text is None else "\n".join(kept)] += 1
    assert results(drop_common_lines(docs), "n_lines", "n_dropped", "kept_sha256") == expected
    assert sum(n for (_, _, dropped, _), n in expected.items() if dropped) == 5
    out = without_common_lines(docs)
    assert out.columns == docs.columns and results(out, "text") == kept_texts


def test_near_duplicates(docs):
    found = {(r["doc_id"], r["class_id"]) for r in near_duplicates(docs).collect()}
    classes = dict(found)
    assert len(found) == len({r[0] for r in rows()})
    assert classes[5] == classes[6] == classes[7] == 5
    assert all(classes[i] == i for i in (1, 2, 3, 4, 8, 9, 11, 12, 13))


def test_near_duplicates_among_longer_pages(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 100)
    template = made_up_text(1, 200)
    pages = [f"{template} {made_up_text(1000 + k, 37)}" for k in range(900)]
    short = [f"{template} {made_up_text(5000 + k, 18)}" for k in range(4)]
    docs = spark.createDataFrame(list(enumerate([*pages, *short])), "doc_id long, text string")
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates(docs).collect()}
    assert classes == {k: min(k, len(pages)) for k in range(len(pages) + len(short))}


def test_mix(docs):
    out = mix_sources(docs).collect()
    sizes = Counter()
    for r in rows():
        sizes[r[3]] += len(WORD.findall(r[1] or ""))
    taken, target = Counter(), {}
    for r in out:
        assert r["source_size"] == sizes[r["source"]] and 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert len(out) == len(rows()) and sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) <= 400 or s == "s0" for s in sizes)  # s0 is nearly all one long text
    assert sorted(map(str, out)) == sorted(map(str, mix_sources(docs.repartition(2)).collect()))


def test_contained_items(spark, docs):
    words = made_up_text(12, 6000).split()
    items = [(1, " ".join(words[5000:5030])), (2, " ".join([*words[40:68], "new", "words"])), (3, made_up_text(99, 30)), (4, None), (5, "two words"), (6, "")]
    found = contained_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert results(found, "item_id", "n_found") == {(12, 1, 26): 1, (12, 2, 24): 1, (4, 5, 1): 1}


def test_quality(docs):
    out = {r["doc_id"]: r for r in quality_rules(docs).collect()}
    for i, text, *_ in rows():
        words = WORD.findall(text or "")
        seen = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeats = {k + j for k in range(len(words) - 7) if seen[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = Counter(x for x in (text or "").split("\n") if WORD.search(x))
        failed = len(words) < 20 or 100 * len(repeats) > 30 * len(words)
        expected = (len(words), sum(map(len, words)), sum(lines.values()) - len(lines), len(repeats), failed)
        assert tuple(out[i][c] for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed")) == expected
        assert not (failed and out[i]["kept"])


def test_personal_data(spark):
    # Made-up addresses and numbers.
    text = "é a.b@c.org_d@e.io 1.2.3.4.5 300.1.1.1, 4111 1111-1111 1111, +1 (171) 555-2028 +12 3"
    out = find_personal_data(spark.createDataFrame([(1, text, 0), (2, None, 0), (2, "", 0)], "doc_id long, text string, base int"))
    spans = {r["doc_id"]: r for r in out.collect()}
    expected = "email:2:11,email:11:18,ip:19:26,card:40:59,phone:61:78"
    assert spans[1]["spans"] == expected and spans[1]["base_sha256"] == sha(expected.encode())
    assert [spans[1][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [2, 1, 1, 1]
    assert spans[2]["spans"] == "" and out.count() == 3


def test_licenses(spark):
    mit = "Copyright (c) 1999 Nobody\n\n" + TEXTS["MIT"].upper().replace(",", " ;").replace("\n", "\n  ")
    docs = spark.createDataFrame([(1, mit), (2, "Text.\nReleased under the MIT licence!"), (3, None), (4, "")], "doc_id long, text string")
    assert results(scan_licenses(docs), "license_id", "entire_text", "n_found") == {(1, "MIT", True, 1): 1, (2, "MIT", False, 1): 1}


def test_license_in_other_wrappings(spark):
    words = " ".join(TEXTS["MIT"].split())
    texts = [
        "MIT License\n\nCopyright (c) 1999 Nobody\n\n" + textwrap.fill(words, 78),
        "The MIT License (MIT)\nCopyright Nobody\n" + textwrap.fill(words, 60),
        words.replace("COPYRIGHT HOLDERS", "\nCOPYRIGHT HOLDERS"),
        textwrap.fill(words.replace("COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, ", ""), 78),
    ]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert results(found, "license_id", "entire_text") == {(k, "MIT", True): 1 for k in range(3)}


# Where Debian and its relatives keep the texts of common licences.
LICENSE_DIR = Path("/usr/share/common-licenses")
LICENSE_FILES = {
    "Apache-2.0": "Apache-2.0", "BSD": "BSD-3-Clause", "CC0-1.0": "CC0-1.0", "GFDL-1.3": "GFDL-1.3", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0",
    "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0",
}


@pytest.mark.skipif(not LICENSE_DIR.is_dir(), reason="this system keeps no licence texts")
def test_long_licenses_in_two_wrappings(spark):
    docs, expected = [], {}
    for name, license_id in LICENSE_FILES.items():
        text = (LICENSE_DIR / name).read_text(encoding="utf-8")
        paragraphs = re.split(r"\n\s*\n", text)
        wrapped = "\n\n".join(textwrap.fill(" ".join(p.split()), 100) for p in paragraphs)
        expected |= {(len(docs), license_id, True): 1, (len(docs) + 1, license_id, True): 1}
        middle = wrapped.index(" ", len(wrapped) // 2)
        # The last one has a word more.
        docs += [(len(docs) + k, version) for k, version in enumerate((text, wrapped.upper(), f"{wrapped[:middle]} not{wrapped[middle:]}"))]
    found = scan_licenses(spark.createDataFrame(docs, "doc_id long, text string"))
    assert results(found.where("entire_text"), "license_id", "entire_text") == expected


OPERATORS = [
    repeated_word_passages,
    repeated_byte_strings,
    drop_common_lines,
    near_duplicates,
    mix_sources,
    quality_rules,
    find_personal_data,
    scan_licenses,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_table(docs, operator):
    assert operator(docs.limit(0)).collect() == []


def test_passages_are_searched_in_short_slices(spark, monkeypatch):
    bytes_of = suffixes.bytes_of

    def short(texts):
        assert len(texts.data) <= 1 << 19
        return bytes_of(texts)

    monkeypatch.setattr(suffixes, "bytes_of", short)
    rng = random.Random(3)
    rows = [(i, rng.randbytes(500).hex()) for i in range(2_000)]
    found = repeated_byte_strings(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r["doc_id"], r["n_bytes"], r["n_removed"]) for r in found) == [(i, 1_000, 0) for i in range(2_000)]
