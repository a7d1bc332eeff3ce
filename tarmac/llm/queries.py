"""The corpus operators applied to a stored ``documents`` table.

Each function takes a Spark session and the folder holding the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.decontaminate import contained_items
from tarmac.llm.licenses import scan_licenses
from tarmac.llm.lines import drop_common_lines
from tarmac.llm.mixing import mix_sources
from tarmac.llm.near import near_duplicates
from tarmac.llm.privacy import find_personal_data
from tarmac.llm.quality import quality_rules
from tarmac.llm.search import ranked_search
from tarmac.llm.secrets import find_secrets
from tarmac.llm.substrings import repeated_word_passages
from tarmac.llm.suffixes import repeated_byte_strings
from tarmac.llm.tokens import token_counts
from tarmac.sources.tables import fresh_location, read_table


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least 80 percent of a benchmark item's five-word shingles."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surface counts of every document, and whether its letters and words look like its language."""
    return quality_rules(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, cache_path: str | None = None) -> DataFrame:
    """Tokens of every document; by default with the 32,000-piece BPE model in ``$TOKENIZER_DIR`` and a new cache."""
    model = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(read_table(spark, data_dir, "documents"), model, cache_path or fresh_location(spark, "token-counts"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix of 1.5 times all words, with sources weighted 3, 1, 2 in turn."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents consist of or name in a line."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of at least 40 characters found in 5 or more documents, dropped from all but the last of them."""
    return drop_common_lines(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose five-word shingles are at least 80 percent alike."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the words of 35-word passages that occur more than once."""
    return repeated_word_passages(read_table(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the bytes of 200-byte strings that occur more than once."""
    return repeated_byte_strings(read_table(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, access keys and other secrets in every document."""
    return find_secrets(read_table(spark, data_dir, "documents"))
