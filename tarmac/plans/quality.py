"""Raw-feed validation and removal of resent records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tarmac.functions.labels import parse_number

# Valid cancellation reason codes.
REASON_CODES = ("A", "B", "C", "D")
# Flights compared by one task, and the most tasks; up to 200, Spark deals rows straight to files without holding them.
ROWS_PER_TASK = 250_000
MOST_TASKS = 200


def _hhmm_ok(c: Column) -> Column:
    return c.between(0, 2400) & (c % 100 < 60)


def _known_codes(lookup: DataFrame, flag: str) -> DataFrame:
    return lookup.select(F.col("IATA_CODE").alias("code")).where(F.col("code").isNotNull()).distinct().withColumn(
        flag, F.lit(True)
    )


def _mark_known(raw: DataFrame, column: str, lookup: DataFrame, flag: str) -> DataFrame:
    codes = _known_codes(lookup, flag).withColumnRenamed("code", f"__{flag}_code")
    joined = raw.join(codes, raw[column] == codes[f"__{flag}_code"], "left").drop(f"__{flag}_code")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def raw_flight_quality(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Per raw column: rows, nulls and values that break the column's rule; plus a repeats row ``*``.

    The flights are first collapsed to distinct rows with their number of
    copies (one shuffle), and every count is a sum of
    copies over those rows, so the per-column counts and the repeat count
    come from the same single pass.  The code lookups are deduplicated before
    joining, so no row is multiplied.
    """
    columns = flights.columns
    types = {f.name: f.dataType for f in flights.schema.fields}
    distinct = deduplicated_flights(flights)
    marked = _mark_known(distinct, "AIRLINE", airlines, "__airline_known")
    marked = _mark_known(marked, "ORIGIN_AIRPORT", airports, "__origin_known")
    marked = _mark_known(marked, "DESTINATION_AIRPORT", airports, "__destination_known")

    def broken(name: str) -> Column:
        c = F.col(name)
        upper = name.upper()
        if upper == "DISTANCE":
            value = parse_number(c)
            return value.isNull() | F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
        if isinstance(types[name], (DoubleType, FloatType)):
            return F.isnan(c)
        if upper in ("CANCELLED", "DIVERTED"):
            return ~c.isin(0, 1)
        if upper == "CANCELLATION_REASON":
            return ~c.isin(*REASON_CODES)
        if upper in ("SCHEDULED_DEPARTURE", "DEPARTURE_TIME"):
            return ~_hhmm_ok(c)
        if upper == "MONTH":
            return ~c.between(1, 12)
        if upper == "DAY":
            return ~c.between(1, 31)
        if upper == "DAY_OF_WEEK":
            return ~c.between(1, 7)
        if upper == "AIRLINE":
            return ~F.col("__airline_known")
        if upper == "ORIGIN_AIRPORT":
            return ~F.col("__origin_known")
        if upper == "DESTINATION_AIRPORT":
            return ~F.col("__destination_known")
        return F.lit(False)

    def copies_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("copies"))), F.lit(0).cast("long"))

    counts = marked.agg(
        F.coalesce(F.sum("copies"), F.lit(0).cast("long")).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[copies_where(F.col(n).isNull()).alias(f"null_{i}") for i, n in enumerate(columns)],
        *[copies_where(F.col(n).isNotNull() & broken(n)).alias(f"bad_{i}") for i, n in enumerate(columns)],
    )
    entries = [
        F.struct(F.lit(n).alias("column_name"), F.col(f"null_{i}").alias("null_count"), F.col(f"bad_{i}").alias("bad_count"))
        for i, n in enumerate(columns)
    ]
    entries.append(
        F.struct(
            F.lit("*").alias("column_name"),
            F.lit(0).cast("long").alias("null_count"),
            (F.col("rows") - F.col("distinct_rows")).alias("bad_count"),
        )
    )
    return counts.select("rows", F.inline(F.array(*entries))).select("column_name", "rows", "null_count", "bad_count")


def deduplicated_flights(flights: DataFrame) -> DataFrame:
    """One row per distinct raw row with the number of copies that arrived.

    Rows match when every column is equal, nulls with nulls and NaN with NaN.
    Flights hardly repeat, so counting them where they are read would hold a whole
    file block of distinct rows in one task; they are dealt by their fields first, about
    ``ROWS_PER_TASK`` to each task.
    """
    keys = [f.name for f in flights.schema.fields if not isinstance(f.dataType, (DoubleType, FloatType))]
    tasks = min(MOST_TASKS, 1 + flights.count() // ROWS_PER_TASK)
    return flights.repartition(tasks, *keys).groupBy(*flights.columns).agg(F.count(F.lit(1)).alias("copies"))
