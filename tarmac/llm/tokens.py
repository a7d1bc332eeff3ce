"""Token counts with a digest cache.

A text's count depends only on its bytes and on the tokenizer, so counts are
stored under the digests of both.  Only texts whose digest is not stored yet
are encoded, each distinct text once, and their counts are appended to the cache.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.blocks import slices

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens bigint"


def load_encoder(kind: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """Token counts of texts, without added special tokens, truncation or padding."""
    if kind == "model":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    import tokenizers

    model = tokenizers.Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()
    return lambda texts: [len(e.ids) for e in model.encode_batch(texts, add_special_tokens=False)]


def open_cache(docs: DataFrame, path: str) -> DataFrame:
    """The stored counts; creates an empty cache if the path holds none."""
    spark = docs.sparkSession
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(path)
    return spark.read.schema(CACHE_SCHEMA).parquet(path)


def token_counts(docs: DataFrame, tokenizer_path: str, cache_path: str, limit: int = 4096) -> DataFrame:
    """Per document its bytes and tokens, and whether it exceeds ``limit`` tokens.

    Takes ``doc_id, text`` (other columns are ignored) and returns ``doc_id,
    n_bytes, n_tokens, over_limit``, one row per input row; a null text counts as
    empty.  ``tokenizer_path`` is a ``.model`` file for sentencepiece or a ``.json``
    file for tokenizers, read here and sent to the tasks.  ``cache_path`` is a
    folder in shared storage; a run that stops before its end adds nothing or whole
    counts, so it can simply be repeated.
    """
    kind = tokenizer_path.rsplit(".", 1)[-1]
    if kind not in ("model", "json"):
        raise ValueError(f"expected a .model or .json tokenizer file: {tokenizer_path}")
    with open(tokenizer_path, "rb") as file:
        content = file.read()
    version = f"{kind}-{hashlib.sha256(content).hexdigest()}"
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = load_encoder(kind, content)
        for batch, _ in slices(batches):
            tokens = np.array(count(batch.column("text").to_pylist()), np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("digest").cast(pa.binary()), pa.array(tokens)], ["digest", "n_tokens"])

    stored = open_cache(docs, cache_path).where(F.col("tokenizer") == version)
    misses = keyed.select("digest", "text").join(stored, "digest", "left_anti").dropDuplicates(["digest"])
    encoded = misses.mapInArrow(encode, "digest binary, n_tokens bigint")
    encoded.select("digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_path)

    # Two runs at the same time may store the same count twice.
    counts = open_cache(docs, cache_path).where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest").join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
