"""Writing results: CSV and JSON Lines downloads, the stored prepared table,
and month-by-month loading of that table.

Every writer runs on the executors; nothing is gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.plans.prepare import PREPARED_COLUMNS, prepare_flights

PARTITION_COLUMNS = ("year", "month")


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """UTF-8 CSV with a header row; quotes doubled, blanks kept, null as an empty field.

    Row order follows the frame's partitions, so an ordered frame is written
    in order across its part files.  ``single_file`` writes one part, for
    small downloads.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def write_json_lines(df: DataFrame, path: str, single_file: bool = False) -> None:
    """One JSON object per line, null fields written as ``null``."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("ignoreNullFields", False).option("encoding", "UTF-8").json(path)


def write_text(df: DataFrame, path: str) -> None:
    """A one-column string frame as plain text lines."""
    df.coalesce(1).write.mode("errorifexists").text(path)


def write_prepared(prepared: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store prepared flights as Parquet partitioned by year and month.

    Later queries that filter on year or month read only those folders, and
    filters on other columns are pushed into the Parquet scan.  The rows
    are rebalanced by month before the write: late rows of many tasks join
    their month's files, and a busy month is split over several tasks.  By default the path
    must not exist yet; ``mode="overwrite"`` replaces only the year-month
    parts present in ``prepared`` (dynamic partition overwrite).
    """
    (
        prepared.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def read_prepared(spark, path: str) -> DataFrame:
    """The stored prepared table, with columns in their usual order."""
    return spark.read.parquet(path).select(*PREPARED_COLUMNS)


def load_months(raw_flights: DataFrame, airlines: DataFrame, path: str, months: Iterable[tuple[int, int]]) -> None:
    """Prepare the raw flights of the given (year, month) pairs and store each as its own part.

    Only those parts are replaced (dynamic partition overwrite); other months
    stay as they are.  A month without flights gets an empty part.  Parts are
    replaced one after the other when the write commits, so a run that stops
    there can leave a month missing until the same months are loaded again.
    """
    wanted = sorted({(int(y), int(m)) for y, m in months})
    if not wanted:
        return
    condition = None
    for y, m in wanted:
        term = (F.col("YEAR") == y) & (F.col("MONTH") == m)
        condition = term if condition is None else condition | term
    raw = raw_flights.where(condition)
    prepared = prepare_flights(raw, airlines)
    write_prepared(prepared, path, mode="overwrite")
    # At most one row per wanted month.
    filled = {(row[0], row[1]) for row in raw.select("YEAR", "MONTH").distinct().collect()}
    empty = prepared.drop(*PARTITION_COLUMNS).limit(0)
    for y, m in wanted:
        if (y, m) not in filled:
            empty.write.mode("overwrite").parquet(f"{path}/year={y}/month={m}")


def load_month(raw_flights: DataFrame, airlines: DataFrame, path: str, year: int, month: int) -> None:
    """Prepare and store one calendar month, replacing only that month's part."""
    load_months(raw_flights, airlines, path, [(year, month)])
