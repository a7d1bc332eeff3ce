"""Token counts through the digest cache."""

from __future__ import annotations

import os

import pytest

from tarmac.llm.tokens import token_counts


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_counts_and_cache(spark, tmp_path, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    cache = str(tmp_path / "cache")
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "Añ old text"), (3, "Añ old text"), (4, "word " * 5000)], "doc_id int, text string")
    if name.endswith("model"):
        import sentencepiece

        encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
    else:
        import tokenizers

        tokenizer = tokenizers.Tokenizer.from_file(path)

        def encode(text):
            return tokenizer.encode(text, add_special_tokens=False).ids

    expected = sorted((r["doc_id"], len((r["text"] or "").encode()), len(encode(r["text"] or ""))) for r in docs.collect())
    for _ in range(2):  # the second time from the cache
        out = token_counts(docs, path, cache).collect()
        assert sorted((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in out) == expected
        assert all(r["over_limit"] == (r["n_tokens"] > 4096) for r in out)
        assert spark.read.parquet(cache).count() == 3
    new = docs.union(spark.createDataFrame([(5, "new")], docs.schema))
    token_counts(new, path, cache).collect()
    assert spark.read.parquet(cache).count() == 4
