"""CSV reading by header name, CSV and JSON Lines writing, and the stored prepared table."""

from __future__ import annotations

import gzip
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.plans.prepare import PREPARED_COLUMNS
from tarmac.sources import csv, sinks
from tarmac.sources.tables import RAW_FLIGHT_TYPES

from helpers import same_rows


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_flight_csv_by_header_with_tokens(spark):
    folder = tempfile.mkdtemp(prefix="flight-csv-")
    # A made-up raw feed for the test, with tokens, junk and quoted fields.
    header = ("extra,distance,Airline,YEAR,MONTH,DAY_OF_WEEK,ORIGIN_AIRPORT,DESTINATION_AIRPORT,SCHEDULED_DEPARTURE,"
              "DEPARTURE_DELAY,ARRIVAL_DELAY,CANCELLED,DIVERTED,CANCELLATION_REASON,AIRLINE_DELAY,WEATHER_DELAY,"
              "LATE_AIRCRAFT_DELAY,AIR_SYSTEM_DELAY,SECURITY_DELAY")
    lines = [
        header,
        'x,"1,042",AA,2015,1,4,"A,B",XXB,0005,1.5,NA,1.0,0,N/A,,nan,NULL,None,#N/A',
        'y,812.0,BB,2015,2,5,XXA,"Q""T",2400,-3,-4,0,1,B,5,0,0,0,0',
        'z,n/a,CC,2016,12,7,10001,XXA,abc,null,NaN,,,,1,2,3,4,5',
    ]
    _write(os.path.join(folder, "part-0.csv"), "\n".join(lines) + "\n")
    df = csv.read_flight_csv(spark, folder)
    assert df.columns == [n for n, _ in RAW_FLIGHT_TYPES]
    assert [f.dataType.simpleString() for f in df.schema.fields] == [t for _, t in RAW_FLIGHT_TYPES]
    rows = sorted(df.collect(), key=lambda r: r.AIRLINE)
    a, b, c = rows
    assert (a.DISTANCE, a.ORIGIN_AIRPORT, a.SCHEDULED_DEPARTURE, a.DEPARTURE_DELAY, a.ARRIVAL_DELAY, a.CANCELLED) == (
        "1,042", "A,B", 5, 1.5, None, 1)
    assert (a.CANCELLATION_REASON, a.AIRLINE_DELAY, a.WEATHER_DELAY, a.LATE_AIRCRAFT_DELAY, a.SECURITY_DELAY) == (
        None, None, None, None, None)
    assert (b.DISTANCE, b.DESTINATION_AIRPORT, b.SCHEDULED_DEPARTURE, b.CANCELLATION_REASON) == ("812.0", 'Q"T', 2400, "B")
    assert (c.DISTANCE, c.SCHEDULED_DEPARTURE, c.DEPARTURE_DELAY, c.ARRIVAL_DELAY, c.CANCELLED) == (None, None, None, None, None)


def test_flight_csv_requires_identity_columns(spark):
    folder = tempfile.mkdtemp(prefix="flight-csv-")
    _write(os.path.join(folder, "a.csv"), "YEAR,MONTH\n2015,1\n")
    with pytest.raises(ValueError):
        csv.read_flight_csv(spark, folder)


def test_airport_csv_keeps_text(spark):
    folder = tempfile.mkdtemp(prefix="airport-csv-")
    # Invented airport names with the awkward characters real lookups contain.
    text = (
        "IATA_CODE,AIRPORT,CITY,STATE,LATITUDE,LONGITUDE\n"
        'AAA,"Field, North ""Old"" – Côte’s",Town ,S1,15.0,-180\n'
        'BBB,"Two\nLines",,,,\n'
    )
    _write(os.path.join(folder, "airports.csv"), text)
    rows = sorted(csv.read_airport_csv(spark, folder).collect(), key=lambda r: r.IATA_CODE)
    assert tuple(rows[0]) == ("AAA", 'Field, North "Old" – Côte’s', "Town ", "S1", 15.0, -180.0)
    assert tuple(rows[1]) == ("BBB", "Two\nLines", None, None, None, None)


def test_csv_and_json_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    df = spark.createDataFrame(
        [(1, "A → B", 'say "hi", ok', None, 1.5), (2, " lead", "", 3, None)],
        "position int, route string, note string, n int, x double",
    )
    sinks.write_csv(df, os.path.join(folder, "csv"), single_file=True)
    sinks.write_json_lines(df, os.path.join(folder, "json"), single_file=True)
    back = spark.read.schema(df.schema).option("header", True).option("escape", '"').csv(os.path.join(folder, "csv"))
    got = sorted(back.collect())
    assert got[0] == (1, "A → B", 'say "hi", ok', None, 1.5)
    assert got[1][:2] == (2, " lead") and got[1][3:] == (3, None)
    json_files = [f for f in os.listdir(os.path.join(folder, "json")) if f.endswith(".json")]
    lines = open(os.path.join(folder, "json", json_files[0]), encoding="utf-8").read().splitlines()
    first = json.loads(lines[0])
    assert first["n"] is None and "n" in first and first["route"] == "A → B"


def test_export_files_keep_order_and_cap(spark, sf01):
    back = jobs.export_dataset_files(spark, sf01)
    routes = jobs.export_routes(spark, sf01).where("position <= 1000")
    assert same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in routes.collect()]) is None


def test_month_loads_replace_only_their_month(spark, sf001):
    from tarmac.sources.tables import read_airlines, read_flights

    raw, lookup = read_flights(spark, sf001), read_airlines(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="months-"), "prepared")
    months = sorted((r[0], r[1]) for r in raw.select("YEAR", "MONTH").distinct().collect())
    for year, month in reversed(months):
        sinks.load_month(raw, lookup, path, year, month)
    sinks.load_month(raw, lookup, path, *months[3])
    sinks.load_months(raw, lookup, path, months[:2])
    stored = sinks.read_prepared(spark, path)
    assert stored.columns == list(PREPARED_COLUMNS)
    expected = jobs.prepared(spark, sf001)
    assert same_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in expected.collect()]) is None
    per_month = stored.groupBy("year", "month").count().collect()
    assert len(per_month) == len(months)


def test_prepared_table_is_partitioned(spark, sf001):
    stored = jobs.prepare_flights(spark, sf001)
    plan = stored.where(F.col("month") == 3)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan


def test_interrupted_month_write_leaves_no_partial_month(spark, sf001):
    from tarmac.sources.tables import read_airlines, read_flights

    raw, lookup = read_flights(spark, sf001), read_airlines(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="months-"), "prepared")
    sinks.load_months(raw, lookup, path, [(2015, 1), (2015, 2)])
    before = sorted(tuple(r) for r in sinks.read_prepared(spark, path).collect())
    # Leftovers of a write that stopped before its commit: a staging folder and a temporary folder.
    for leftover in (".spark-staging-0000", "_temporary/0/_temporary/attempt_0"):
        _write(os.path.join(path, leftover, "year=2015", "month=1", "part-0.parquet"), "not parquet")
    assert sorted(tuple(r) for r in sinks.read_prepared(spark, path).collect()) == before
    sinks.load_month(raw, lookup, path, 2015, 1)
    assert sorted(tuple(r) for r in sinks.read_prepared(spark, path).collect()) == before


def test_uncapped_export_keeps_dataset_order(spark, sf01):
    back = jobs.write_dataset_files(spark, sf01, dataset="Monthly Trends")
    rows = sorted(back.collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.year, r.month) for r in rows]
    assert keys == sorted(keys)
    expected = jobs.export_monthly(spark, sf01)
    assert same_rows([tuple(r)[1:] for r in back.collect()], [tuple(r) for r in expected.collect()]) is None


def test_each_csv_file_is_read_by_its_own_header(spark, tmp_path):
    from tarmac.sources.csv import read_airline_csv

    (tmp_path / "a one.csv").write_text("IATA_CODE,AIRLINE\nXA,Alpha\n")
    (tmp_path / "b.csv").write_text("AIRLINE,extra,iata_code\nBeta,1,XB\n")
    rows = read_airline_csv(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, rows)) == [("XA", "Alpha"), ("XB", "Beta")]


def test_reloading_an_emptied_month_empties_it(spark, sf001, tmp_path):
    from tarmac.sources.tables import read_airlines, read_flights

    raw, lookup, path = read_flights(spark, sf001), read_airlines(spark, sf001), str(tmp_path / "prepared")
    sinks.load_months(raw, lookup, path, [(2015, 1), (2015, 2)])
    february = sinks.read_prepared(spark, path).where("month = 2").count()
    sinks.load_month(raw.where("MONTH <> 1"), lookup, path, 2015, 1)
    counts = {r["month"]: r["count"] for r in sinks.read_prepared(spark, path).groupBy("month").count().collect()}
    assert counts == {2: february}


def test_all_cancellations_are_exported_in_order(spark, sf01):
    rows = sorted(jobs.export_dataset_files_all(spark, sf01).collect(), key=lambda r: r.position)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, jobs.export_cancellations(spark, sf01).collect()))
    keys = [(-r.cancellations, r.airline_name, r.origin_airport, r.month, r.cancel_desc) for r in rows]
    assert keys == sorted(keys) and [r.position for r in rows] == list(range(1, len(rows) + 1))


def test_streams_read_a_folder_of_parts_by_uri_and_resume(spark, sf001, tmp_path):
    import shutil

    raw = spark.read.parquet(f"{sf001}/flights.parquet")
    shutil.copy(f"{sf001}/airlines.parquet", tmp_path)
    source, state = f"file://{tmp_path}", f"file://{tmp_path}/state"
    for part in ("MONTH <= 6", "MONTH > 6"):
        raw.where(part).write.mode("append").parquet(f"{source}/flights.parquet")
        rows = jobs.stream_daily_carrier_otp(spark, source, state_dir=state).collect()
    assert sum(r.flights for r in rows) == jobs.prepared(spark, source).count()


def test_unfinished_snapshot_is_ignored(spark, tmp_path):
    from tarmac.streaming.changelog import compact_changelog, latest_rows

    log = str(tmp_path / "log")
    spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int").write.parquet(f"{log}/batch_id=0")
    partial = f"{log}-snapshots/upto=0"
    spark.createDataFrame([("a", 1)], "k string, v int").write.parquet(partial)
    os.remove(f"{partial}/_SUCCESS")  # as after a stop midway
    for _ in range(2):
        assert {(r.k, r.v) for r in latest_rows(spark, log, ["k"]).collect()} == {("a", 1), ("b", 2)}
        assert compact_changelog(spark, log, ["k"]) == 0


def test_headers_are_found_without_reading_the_files(spark, tmp_path):
    # Made up for the test: the file breaks off, so only its start can be read.
    header = ",".join(name for name, _ in RAW_FLIGHT_TYPES)
    whole = gzip.compress((header + "\n").encode() + os.urandom(3_000_000).hex().encode().replace(b"0", b"\n"))
    (tmp_path / "flights.csv.gz").write_bytes(whole[: len(whole) // 2])
    assert csv.read_flight_csv(spark, str(tmp_path)).columns == header.split(",")
