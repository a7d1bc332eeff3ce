"""Each stage of the corpus pipeline on small made-up documents, with columns named like the stages' own."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, copies string, _copy int, row string, doc string, repeat int, kept_row string"
LINE = "This made-up notice stands on a great many pages of the site"


def made_up(seed, n):
    rng = random.Random(seed)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(n)]
    return " ".join(words)


def frame(spark, texts):
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), "c", i, "r", "d", 0, "k") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, made_up(900, 20)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(stage, spark, docs, folder):
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    rows = out.collect()
    assert all(r["copies"] == "c" and r["_copy"] == r["doc_id"] for r in rows)
    return Counter(r["doc_id"] for r in rows)


def test_quality_keeps_ordinary_documents(spark, folder):
    docs = frame(spark, [(i, made_up(i, 200)) for i in range(40)] + [(50, "too short"), (51, None), (52, "again and again " * 50)])
    assert ids(pipeline.good_documents, spark, docs, folder) == Counter(range(40))


def test_common_lines_go_but_documents_stay(spark, folder):
    docs = frame(spark, [(i, f"{made_up(i, 5)}\n{LINE}") for i in range(6)] + [(9, None)])
    assert ids(pipeline.new_lines, spark, docs, folder) == Counter([*range(6), 9])
    texts = {r["doc_id"]: (r["text"], r["n_chars"]) for r in pipeline.new_lines(spark, docs, folder).collect()}
    assert texts[0] == (made_up(0, 5), len(made_up(0, 5))) and texts[5][0].endswith(LINE)


def test_one_of_each_group_of_copies_stays(spark, folder):
    near = made_up(3, 300).split()
    near[150] = "changed"
    docs = frame(spark, [(1, made_up(1, 100)), (2, made_up(2, 100)), (3, made_up(3, 300)), (4, " ".join(near)), (5, made_up(2, 100)), (2, made_up(2, 100))])
    kept = ids(pipeline.distinct_documents, spark, docs, folder)
    assert kept[1] == 1 and kept[2] + kept[5] == 1 and kept[3] + kept[4] == 1


def test_documents_with_benchmark_items_go(spark, folder):
    docs = frame(spark, [(1, made_up(1, 100)), (2, f"{made_up(2, 300)} {made_up(900, 20)} {made_up(4, 50)}"), (3, None)])
    assert ids(pipeline.clean_documents, spark, docs, folder) == Counter([1, 3])


def test_mix_repeats_documents_up_to_their_share(spark, folder):
    docs = frame(spark, [(i, made_up(i, 50)) for i in range(60)])
    taken = ids(pipeline.mixed_documents, spark, docs, folder)
    # Two sources of 1,500 words weigh 3 and 1 and share 4,500: the first is cut to twice its size.
    assert all(taken[i] == 2 for i in range(0, 60, 2)) and sum(taken[i] for i in range(1, 60, 2)) == 30


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_keep_an_empty_table(spark, folder, name, stage):
    docs = frame(spark, [(1, "x")]).limit(0)
    assert ids(stage, spark, docs, folder) == Counter()
