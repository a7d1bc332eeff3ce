"""Reading the raw CSV feeds by header name.

Columns are found by their header names, whatever their order and whatever
extra columns a file carries; names match without regard to case.  Each file
is read by its own header.  Fields are read as text first and typed afterwards, so a bad
value becomes null instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.labels import parse_number
from tarmac.sources.tables import AIRLINE_TYPES, AIRPORT_TYPES, RAW_FLIGHT_TYPES

# Field values that stand for a missing value in the raw feeds.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "#N/A")

# Measure columns a flight file may lack; cleaning treats them as 0.
OPTIONAL_FLIGHT_COLUMNS = frozenset(
    {
        "DEPARTURE_DELAY",
        "ARRIVAL_DELAY",
        "DISTANCE",
        "AIRLINE_DELAY",
        "WEATHER_DELAY",
        "LATE_AIRCRAFT_DELAY",
        "AIR_SYSTEM_DELAY",
        "SECURITY_DELAY",
        "CANCELLATION_REASON",
    }
)


def _headers(spark: SparkSession, paths: str | list[str]) -> list[tuple[str, str]]:
    """``(file, header)`` of every file that is not empty.

    Taking one row of a file ends its task after the first lines, however long the file is.
    Each file is one partition for that; the settings stay in a session of their own.
    """
    apart = spark.newSession()
    for setting in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        apart.conf.set(setting, 1 << 50)
    files = [unquote(file) for file in apart.read.text(paths).inputFiles()]
    with ThreadPoolExecutor(8) as pool:
        lines = list(pool.map(lambda file: apart.read.text(file).first(), files))
    return [(file, line["value"]) for file, line in zip(files, lines) if line]


def _by_header(spark: SparkSession, paths: str | Sequence[str], multiline: bool) -> list[DataFrame]:
    """The files as text columns, one frame for each header that occurs among them."""
    paths = paths if isinstance(paths, str) else list(paths)
    groups: dict[str, list[str]] = {}
    for file, header in sorted(_headers(spark, paths)):
        groups.setdefault(header, []).append(file)
    if not groups:
        raise ValueError(f"no file with a header in {paths}")
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
    )
    return [reader.csv(group) for group in groups.values()]


def _untokened(c: Column, tokens: Sequence[str]) -> Column:
    return F.when(~c.isin(*tokens), c)


def _typed(c: Column, kind: str, tokens: Sequence[str]) -> Column:
    text = _untokened(c, tokens)
    if kind == "string":
        return text
    number = parse_number(text)
    if kind == "double":
        return number
    # Integers: whole numbers only, so 0005 is 5 and 1.0 is 1.
    return F.when(number == F.floor(number), number).cast("int")


def _typed_union(
    frames: list[DataFrame], types: Sequence[tuple[str, str]], optional: frozenset[str], tokens: Sequence[str]
) -> DataFrame:
    return reduce(DataFrame.unionByName, (_select_by_header(raw, types, optional, tokens) for raw in frames))


def _select_by_header(
    raw: DataFrame, types: Sequence[tuple[str, str]], optional: frozenset[str], tokens: Sequence[str]
) -> DataFrame:
    by_lower = {}
    for name in raw.columns:
        by_lower.setdefault(name.lower(), name)
    cols = []
    for name, kind in types:
        found = by_lower.get(name.lower())
        if found is None:
            if name not in optional:
                raise ValueError(f"column {name} is missing from the file header")
            cols.append(F.lit(None).cast(kind).alias(name))
        else:
            cols.append(_typed(F.col(f"`{found}`"), kind, tokens).alias(name))
    return raw.select(*cols)


def read_flight_csv(
    spark: SparkSession, paths: str | Sequence[str], tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Raw flight CSV files as the 18 typed columns the analyses use.

    Missing-value tokens become null, as does an int or double field that does
    not parse.  Text fields are kept exactly as written.
    """
    raw = _by_header(spark, paths, multiline=False)
    return _typed_union(raw, RAW_FLIGHT_TYPES, OPTIONAL_FLIGHT_COLUMNS, tokens)


def read_airport_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The airport lookup CSV: codes, names, city and state as written; coordinates as doubles.

    Quoted fields may hold commas, doubled quotes and line breaks; an empty
    field is null.
    """
    raw = _by_header(spark, paths, multiline=True)
    return _typed_union(raw, AIRPORT_TYPES, frozenset(), ("",))


def read_airline_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The carrier lookup CSV (code and name), names kept with any trailing blanks."""
    raw = _by_header(spark, paths, multiline=True)
    return _typed_union(raw, AIRLINE_TYPES, frozenset(), ("",))
