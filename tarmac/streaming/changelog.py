"""Running a streaming aggregate into a restartable changelog table.

The aggregate keeps its running totals in Spark's state store, saved in the
checkpoint folder with the source offsets.  Each micro-batch emits only the
groups it changed (update mode), and ``foreachBatch`` writes them to their own
``batch_id=N`` folder.  A batch that is replayed after a failure rewrites the
same folder with the same rows, so the table never counts a batch twice.
The current result is, per key, the row from the highest batch; a long log
can be compacted into a snapshot so readers skip the batches it covers.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.tables import hadoop_path


# Files read in one micro-batch, so that a long backlog saves its progress on the way.
BATCH_FILES = 64


def stream_source(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int = BATCH_FILES
) -> DataFrame:
    """Parquet files arriving in ``source_dir`` (names matching ``file_glob``) as a stream."""
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)


def run_changelog(aggregate: DataFrame, table_dir: str, checkpoint_dir: str, name: str | None = None) -> None:
    """Run the streaming aggregate over all available input, then stop.

    Rerunning with the same folders resumes from the saved offsets and state.
    """
    spark = aggregate.sparkSession
    empty = os.path.join(table_dir, "batch_id=-1")
    # An empty first part fixes the table's schema even before any batch; it is
    # written once, so results already read from the table stay valid.
    spark.createDataFrame([], aggregate.schema).write.mode("ignore").parquet(empty)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table_dir, f"batch_id={batch_id}"))

    writer = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()


def _snapshot_root(table_dir: str) -> str:
    return table_dir.rstrip("/") + "-snapshots"


def _complete(spark: SparkSession, snapshot: str) -> bool:
    """Whether a snapshot was written to its end: Spark adds the marker file last."""
    fs, marker = hadoop_path(spark, os.path.join(snapshot, "_SUCCESS"))
    return fs.exists(marker)


def _latest_snapshot(spark: SparkSession, table_dir: str):
    """The newest complete snapshot as ``(upto, frame)``, or ``None``."""
    root = _snapshot_root(table_dir)
    fs, folder = hadoop_path(spark, root)
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    for upto in sorted((int(n[len("upto=") :]) for n in names if n.startswith("upto=")), reverse=True):
        snapshot = os.path.join(root, f"upto={upto}")
        if _complete(spark, snapshot):
            return upto, spark.read.parquet(snapshot)
    return None


def _fold(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col("v")[c].alias(c) for c in values])


def latest_rows(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> DataFrame:
    """The current value of every key: its row from the highest batch.

    When the log has been compacted, the newest snapshot stands for every
    batch up to it, and only later batch folders are read (partition pruning
    on ``batch_id``).
    """
    log = spark.read.parquet(table_dir)
    snapshot = _latest_snapshot(spark, table_dir)
    if snapshot is None:
        return _fold(log, keys)
    upto, rows = snapshot
    later = log.where(F.col("batch_id") > upto)
    return _fold(rows.withColumn("batch_id", F.lit(upto)).unionByName(later), keys)


def compact_changelog(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> int | None:
    """Write the current value of every key as a snapshot covering all batches so far.

    Returns the last batch the snapshot covers (``None`` for an empty log).
    Batch folders are left in place; readers skip those the snapshot covers.
    Run it between stream runs, or from a scheduled job, when the log has
    grown long.
    """
    log = spark.read.parquet(table_dir)
    upto = log.agg(F.max("batch_id")).first()[0]
    if upto is None or upto < 0:
        return None
    current = latest_rows(spark, table_dir, keys)
    target = os.path.join(_snapshot_root(table_dir), f"upto={upto}")
    if not _complete(spark, target):
        current.write.mode("overwrite").parquet(target)
    return upto
