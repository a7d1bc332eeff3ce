"""Prepare a corpus: filter, de-duplicate, decontaminate and mix its documents.

``STAGES`` run in order.  Each takes the documents that the stage before it kept and
returns those it keeps, with the same columns; the last one returns the mix, in which
a document may stand twice.  Between stages the documents are stored as Parquet in the
shared work folder, so a lost executor costs at most a part of one stage.

A stage tells rows apart by ``doc_id`` and text together, so null or repeated ids do no harm.
Rows equal in both count as one in near-dedup, which keeps one of them; elsewhere they share
their fate.  Of equally alike documents the one with the smallest key stays.  Other columns, whatever
their names, are carried along, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.decontaminate import contained_items
from tarmac.llm.lines import without_common_lines
from tarmac.llm.mixing import mix_sources
from tarmac.llm.near import near_duplicates
from tarmac.llm.quality import quality_rules
from tarmac.sources.tables import fresh_location, read_table


def row_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with :func:`row_key` as their id."""
    return docs.select(row_key(docs).alias("doc_id"), "text", "lang", "source")


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    kept = quality_rules(keyed(docs)).where("kept").select(F.col("doc_id").alias("kept_row"))
    return docs.join(kept, row_key(docs) == kept["kept_row"], "left_semi")


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without long lines that later documents hold as well."""
    out = without_common_lines(docs)
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    first = near_duplicates(keyed(docs)).where(F.col("doc_id") == F.col("class_id")).select(F.col("doc_id").alias("kept_row"))
    return docs.join(first, row_key(docs) == first["kept_row"], "left_semi").dropDuplicates(["doc_id", "text"])


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = contained_items(keyed(docs), read_table(spark, data_dir, "benchmark")).select(F.col("doc_id").alias("leaking_row"))
    return docs.join(leaks, row_key(docs) == leaks["leaking_row"], "left_anti")


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    taken = mix_sources(keyed(docs)).groupBy(F.col("doc_id").alias("row")).agg(F.max("copies").alias("copies"))
    # As a struct, so that no column of the documents clashes with those of the mix.
    rows = docs.select(F.struct("*").alias("doc"), row_key(docs).alias("row"))
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("repeat")
    return rows.join(taken, "row").select("doc", repeats).select("doc.*")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", new_lines),
    ("near dedup", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mixing", mixed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = fresh_location(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
