"""Line de-duplication over a corpus, with DataFrame functions only.

Long lines that many documents share (menus, notices, boilerplate) are kept in
one document and dropped from the others.  Only 128-bit hashes of the lines are
shuffled: range-partitioned by hash and document and sorted by position, so the
occurrences of a very common line spread over many tasks.  A document's result is
a keep bitmap compressed to runs, ``(first line, number of lines)``, which
``kept_text`` applies to the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.sources.tables import shared_dir

SPACES = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: str = "text") -> Column:
    """Lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    stripped = F.btrim(line, F.lit(SPACES))
    ascii_only = F.octet_length(stripped) == F.char_length(stripped)
    # lower() would also change letters beyond ASCII; translate() is exact but slower.
    return F.when(ascii_only, F.lower(stripped)).otherwise(F.translate(stripped, UPPER, LOWER))


def kept_text(lines: Column, runs: Column) -> Column:
    """The lines of the runs, joined again."""
    return F.array_join(F.flatten(F.transform(runs, lambda r: F.slice(lines, r["first"] + 1, r["n"]))), "\n")


def with_kept_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``(doc, lines, n_dropped, keep)``: each row of ``docs`` as a struct, its lines and the runs it keeps."""
    shared_dir(docs.sparkSession)
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("version"), F.struct("*").alias("doc"))
    keys = F.transform(text_lines(), lambda line: line_key(line))
    hashed = F.transform(
        keys,
        lambda k, i: F.when(
            F.char_length(k) >= min_chars, F.struct(F.xxhash64(k).alias("h1"), F.xxhash64(F.lit(1), k).alias("h2"), i.alias("line"))
        ),
    )
    long_lines = rows.where(F.col("doc_id").isNotNull()).select("doc_id", "version", F.explode(hashed).alias("key"))
    long_lines = long_lines.where(F.col("key").isNotNull()).select("doc_id", "version", "key.*")
    ranged = long_lines.repartitionByRange("h1", "h2", "doc_id").sortWithinPartitions("h1", "h2", "doc_id", "line")
    # The ranges already hold the lines of a document together, so this needs no further shuffle.
    holders = ranged.groupBy("h1", "h2", "doc_id").agg(F.min("line").alias("line"))
    common = holders.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
    common = common.where(F.col("n_docs") >= min_docs).checkpoint()
    dropped = long_lines.join(common, ["h1", "h2"]).where(F.col("doc_id") < F.col("keeper"))
    dropped = dropped.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("line")).alias("dropped"))
    joined = rows.join(dropped, ["doc_id", "version"], "left").select(
        "doc", text_lines().alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")
    )

    def before(i: Column) -> Column:
        return F.when(i == 0, F.lit(0)).otherwise(F.get("dropped", i - 1) + 1)

    # The gaps between dropped lines, with the end of the text as a last dropped line.
    ends = F.concat("dropped", F.array(F.size("lines")))
    gaps = F.transform(ends, lambda end, i: F.struct(before(i).alias("first"), (end - before(i)).alias("n")))
    return joined.select("doc", "lines", F.size("dropped").alias("n_dropped"), F.filter(gaps, lambda r: r["n"] > 0).alias("keep"))


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Which lines each document keeps.

    A line whose key (see :func:`line_key`) has at least ``min_chars`` characters and
    occurs in at least ``min_docs`` documents is dropped everywhere but in the
    largest ``doc_id`` that holds it, where all its copies stay.  Takes ``doc_id,
    text`` (other columns are ignored) and returns ``doc_id, n_lines, n_dropped,
    kept_sha256, keep``, one row per input row.  Rows that share a ``doc_id`` count
    as one document; rows without one are not counted and keep all their lines.
    """
    return with_kept_lines(docs.select("doc_id", "text"), min_chars, min_docs).select(
        "doc.doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.col("n_dropped").cast("long").alias("n_dropped"),
        F.sha2(kept_text(F.col("lines"), F.col("keep")), 256).alias("kept_sha256"),
        "keep",
    )


def without_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """The rows of ``docs``, all columns included, with the lines of :func:`drop_common_lines` taken out of ``text``."""
    kept = F.when(F.col("n_dropped") > 0, kept_text(F.col("lines"), F.col("keep"))).otherwise(F.col("doc.text"))
    columns = [(kept if c.lower() == "text" else F.col("doc")[c]).alias(c) for c in docs.columns]
    return with_kept_lines(docs, min_chars, min_docs).select(*columns)
