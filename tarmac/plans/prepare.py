"""Cleaning and enrichment of raw flight rows: the table every analysis reads.

Everything here is a narrow, per-row projection plus one equi-join to the
carrier lookup, so Spark runs it inside the scan's code-generated stage and
prunes the raw columns a query does not use.  The carrier lookup is tiny;
Spark's size-based join selection broadcasts it and falls back to a
sort-merge join were it ever large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarmac.functions import labels as L

MEASURE_COLUMNS = (
    "departure_delay",
    "arrival_delay",
    "distance",
    "airline_delay",
    "weather_delay",
    "late_aircraft_delay",
    "air_system_delay",
    "security_delay",
)

# Column order of the prepared table.
PREPARED_COLUMNS = (
    "year",
    "month",
    "day_of_week",
    "airline",
    "origin_airport",
    "destination_airport",
    "scheduled_departure",
    "departure_delay",
    "arrival_delay",
    "distance",
    "cancelled",
    "diverted",
    "cancellation_reason",
    "airline_delay",
    "weather_delay",
    "late_aircraft_delay",
    "air_system_delay",
    "security_delay",
    "month_name",
    "day_name",
    "season",
    "quarter",
    "route",
    "cancel_desc",
    "otp_flag",
    "delay_cat",
    "dep_hour",
    "airline_name",
)


def _field_types(df: DataFrame) -> dict[str, object]:
    return {f.name.lower(): f.dataType for f in df.schema.fields}


def clean_flights(flights: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Typed, cleaned raw columns with lower-case names.

    Measures (both delays, the five causes and distance) become doubles where
    null, NaN and unparseable text are 0; a measure column missing from the
    input is all 0.  Null cancelled and diverted flags become 0 and a null
    cancellation reason becomes ``N/A``.  ``extra_columns`` are raw columns
    carried through unchanged under lower-case names.
    """
    types = _field_types(flights)

    def measure(name: str) -> str:
        if name not in types:
            return "0.0D"
        return L.clean_measure_sql(name, is_text=isinstance(types[name], StringType))

    def as_int(name: str) -> str:
        if isinstance(types[name], StringType):
            return f"CAST({L.parse_number_sql(name)} AS INT)"
        return f"CAST(`{name}` AS INT)"

    exprs = [
        f"{as_int('year')} AS year",
        f"{as_int('month')} AS month",
        f"{as_int('day_of_week')} AS day_of_week",
        "CAST(airline AS STRING) AS airline",
        "CAST(origin_airport AS STRING) AS origin_airport",
        "CAST(destination_airport AS STRING) AS destination_airport",
        "scheduled_departure AS scheduled_departure_raw",
        *[f"{measure(m)} AS {m}" for m in ("departure_delay", "arrival_delay", "distance")],
        f"coalesce({as_int('cancelled')}, 0) AS cancelled",
        f"coalesce({as_int('diverted')}, 0) AS diverted",
        "coalesce(CAST(cancellation_reason AS STRING), 'N/A') AS cancellation_reason",
        *[f"{measure(m)} AS {m}" for m in MEASURE_COLUMNS[3:]],
        *[f"`{c}` AS `{c.lower()}`" for c in extra_columns],
    ]
    return flights.selectExpr(*exprs)


def derive_columns(cleaned: DataFrame) -> DataFrame:
    """Calendar labels, route, cancellation label, on-time flag, delay class and hour."""
    kept = [f"`{c}`" for c in cleaned.columns if c != "scheduled_departure_raw"]
    return cleaned.selectExpr(
        *kept,
        "CAST(floor(CAST(scheduled_departure_raw AS DOUBLE)) AS INT) AS scheduled_departure",
        f"{L.month_name_sql('month')} AS month_name",
        f"{L.day_name_sql('day_of_week')} AS day_name",
        f"{L.season_sql('month')} AS season",
        f"{L.quarter_sql('month')} AS quarter",
        f"{L.route_sql('origin_airport', 'destination_airport')} AS route",
        f"{L.cancel_description_sql('cancellation_reason')} AS cancel_desc",
        f"{L.otp_flag_sql('arrival_delay', 'cancelled')} AS otp_flag",
        f"{L.delay_category_sql('arrival_delay')} AS delay_cat",
        f"{L.departure_hour_sql('scheduled_departure_raw')} AS dep_hour",
    )


def carrier_names(airlines: DataFrame) -> DataFrame:
    """The carrier lookup as ``(airline, carrier_name)``; a null code never matches."""
    return airlines.select(
        F.col("IATA_CODE").cast("string").alias("airline"),
        F.col("AIRLINE").cast("string").alias("carrier_name"),
    ).where(F.col("airline").isNotNull())


def attach_carrier_names(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Left-join carrier names on the exact code; a missing name falls back to the code.

    A code listed twice in the lookup yields one row per listed name.
    """
    joined = flights.join(carrier_names(airlines), on="airline", how="left")
    return joined.withColumn("airline_name", F.coalesce(F.col("carrier_name"), F.col("airline"))).drop(
        "carrier_name"
    )


def prepare_flights(flights: DataFrame, airlines: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """The prepared flight table: cleaned measures, derived labels and carrier names.

    Works on a batch or a streaming frame of raw flights; ``extra_columns``
    are raw columns appended unchanged (lower-cased names).
    """
    enriched = attach_carrier_names(derive_columns(clean_flights(flights, extra_columns)), airlines)
    return enriched.select(*PREPARED_COLUMNS, *[c.lower() for c in extra_columns])
