"""Runnable jobs: each takes a Spark session and the folder holding the
stored tables (``flights``, ``airlines``, ``airports``, ``risks``) and returns
the result as a lazy DataFrame.

Analyses prepare the raw flights inline.  Preparation is a per-row projection
plus a broadcast lookup join, so Spark fuses it into the scan and reads only
the raw columns each analysis needs.  A deployment that runs many analyses
can instead store the prepared table once (``sinks.write_prepared``) and name it in the
session setting ``tarmac.prepared.path``; reports on prepared flights then read it and
need no raw flights.

Jobs that write files (prepared table, month loads, downloads, streams)
write under the session's shared checkpoint folder, in a new folder per run.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.ranking import limit_rows, rank_rows
from tarmac.plans import (
    airlines,
    airport_codes,
    airport_days,
    airports,
    approx,
    cancellations,
    delay_rise,
    delays,
    exports,
    findings,
    forecast,
    geo,
    leads,
    network,
    network_graph,
    nowcast,
    peers,
    quality,
    report_set,
    risks,
    rotations,
    routes,
    trends,
)
from tarmac.plans.prepare import clean_flights, derive_columns
from tarmac.plans.prepare import prepare_flights as _prepare
from tarmac.sources import sinks, tables
from tarmac.streaming import jobs as streams


# Session setting that names a stored table of prepared flights.
PREPARED_PATH = "tarmac.prepared.path"


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared flights (lazy): the table named by ``tarmac.prepared.path``, or else derived from the stored raw tables."""
    path = spark.conf.get(PREPARED_PATH, None)
    if path:
        return sinks.read_prepared(spark, path)
    return _prepare(tables.read_flights(spark, data_dir), tables.read_airlines(spark, data_dir))


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned flights with derived columns and ``day``, but without carrier names."""
    return derive_columns(clean_flights(tables.read_flights(spark, data_dir), extra_columns=("DAY",)))


def _airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_airports(spark, data_dir)


# Preparation, loading and files


def prepare_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare all flights, store them partitioned by year and month, and return the stored table."""
    path = tables.fresh_location(spark, "prepared-flights")
    sinks.write_prepared(prepared(spark, data_dir), path)
    return sinks.read_prepared(spark, path)


def incremental_month_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every month present into a new stored table, reload the first month, return the table.

    Each load replaces only the parts of its months, so repeating a month
    leaves the table as it was.
    """
    raw = tables.read_flights(spark, data_dir)
    lookup = tables.read_airlines(spark, data_dir)
    path = tables.fresh_location(spark, "prepared-months")
    # The list of months is one row per calendar month, a bounded handful.
    months = sorted((r[0], r[1]) for r in raw.select("YEAR", "MONTH").distinct().collect())
    sinks.load_months(raw, lookup, path, months)
    if months:
        sinks.load_month(raw, lookup, path, *months[0])
    return sinks.read_prepared(spark, path)


def write_dataset_files(
    spark: SparkSession, data_dir: str, dataset: str = "Route Intelligence", max_rows: int = 0
) -> DataFrame:
    """Write a download dataset as CSV and JSON Lines; return the CSV read back with a position.

    The dataset is computed once and stored as Parquet beside the downloads;
    both are written from that stored copy as part files whose names follow the
    dataset's order.  ``max_rows`` cuts it to its first rows; 0 keeps all.
    """
    frame = exports.export_dataset(prepared(spark, data_dir), _airports(spark, data_dir), dataset, max_rows)
    order = exports.DATASETS[dataset][2]
    folder = tables.fresh_location(spark, "export")
    stored_path = os.path.join(folder, "dataset")
    frame.write.mode("errorifexists").parquet(stored_path)
    stored = limit_rows(spark.read.parquet(stored_path), order)
    csv_path, json_path = os.path.join(folder, "csv"), os.path.join(folder, "json")
    sinks.write_csv(stored, csv_path)
    sinks.write_json_lines(stored, json_path)
    back = spark.read.schema(frame.schema).option("header", True).option("escape", '"').csv(csv_path)
    if "position" not in back.columns:
        # Part files are not read back in order; the dataset's own order gives the position.
        back = rank_rows(back, order, name="position")
    return back


def export_dataset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 1,000 routes of the route dataset as CSV and JSON Lines, read back from the CSV."""
    return write_dataset_files(spark, data_dir, "Route Intelligence", max_rows=1000)


def export_dataset_files_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete cancellation dataset as ordered CSV and JSON Lines part files, read back from the CSV."""
    return write_dataset_files(spark, data_dir, "Cancellation Report")


def executive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executive summary row, stored once; also written from the stored row as a plain-text report."""
    folder = tables.fresh_location(spark, "executive-report")
    findings.executive_report(prepared(spark, data_dir)).write.mode("errorifexists").parquet(
        os.path.join(folder, "summary")
    )
    report = spark.read.parquet(os.path.join(folder, "summary"))
    sinks.write_text(findings.executive_report_text(report), os.path.join(folder, "text"))
    return report


def report_run(spark: SparkSession, data_dir: str, prepared_path: str | None = None, **settings) -> DataFrame:
    """Five reports from one stored table of prepared flights.

    ``prepared_path`` names a table stored earlier; without it the flights are prepared
    and stored first.  ``settings`` are those of ``plans.report_set.report_set``.
    """
    if prepared_path is None:
        prepared_path = tables.fresh_location(spark, "prepared-flights")
        sinks.write_prepared(prepared(spark, data_dir), prepared_path)
    return report_set.report_set(sinks.read_prepared(spark, prepared_path), _airports(spark, data_dir), **settings)


def raw_flight_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: rows, nulls and values that break the column's rule; plus a repeats row ``*``."""
    return quality.raw_flight_quality(
        tables.read_flights(spark, data_dir), tables.read_airlines(spark, data_dir), _airports(spark, data_dir)
    )


def deduplicated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct raw row with the number of copies that arrived."""
    return quality.deduplicated_flights(tables.read_flights(spark, data_dir))


# Streams


def _stream_args(spark: SparkSession, data_dir: str, purpose: str, state_dir: str | None, table: str = "flights") -> dict:
    """Watch a table: its folder of parts, or the single file among the other tables.

    A stream called again with the same ``state_dir`` goes on where it stopped; without
    one it starts anew.
    """
    path = tables.table_path(data_dir, table)
    if tables.is_folder(spark, path):
        source = {"source_dir": path, "file_glob": "*.parquet"}
    else:
        source = {"source_dir": data_dir, "file_glob": f"{table}.parquet"}
    return {**source, "state_dir": state_dir or tables.fresh_location(spark, purpose)}


def stream_network_kpis(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Process every flight file that has arrived and return the network KPI row so far."""
    return streams.stream_network_kpis(
        spark, airlines=tables.read_airlines(spark, data_dir), **_stream_args(spark, data_dir, "stream-kpis", state_dir)
    )


def stream_daily_carrier_otp(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per flight date and carrier code: flights, on-time flights and on-time percent, late rows included."""
    return streams.stream_daily_carrier_otp(
        spark, airlines=tables.read_airlines(spark, data_dir), **_stream_args(spark, data_dir, "stream-daily", state_dir)
    )


def stream_hourly_airport_delays(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Sliding windows per origin airport: departures, operated ones and their mean departure delay."""
    return streams.stream_hourly_airport_delays(spark, **_stream_args(spark, data_dir, "stream-hourly", state_dir))


def stream_aircraft_alerts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Aircraft late twice or more in a row within a day, kept up to date while legs arrive as a stream."""
    return streams.stream_aircraft_alerts(spark, **_stream_args(spark, data_dir, "stream-alerts", state_dir, "legs"))


# Network


def network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: volume, punctuality, delays, cancellations, diversions, carriers, airports."""
    return network.network_kpis(prepared(spark, data_dir))


def flight_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """On time, delayed, cancelled and diverted counts with shares of their sum."""
    return network.flight_status_mix(prepared(spark, data_dir))


def delay_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operated flights per arrival-delay class, all five classes, empty ones as 0."""
    return network.delay_category_distribution(prepared(spark, data_dir))


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: best and worst carrier by rounded on-time rate and their gap, top cause, peak month."""
    return findings.key_findings(prepared(spark, data_dir))


# Carriers


def airline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier name over all flights: volume, rates, mean delays, reliability; ranked by on-time rate."""
    return airlines.airline_scorecard(prepared(spark, data_dir))


def airline_otp_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers from worst to best on-time rate."""
    return airlines.airline_otp_leaderboard(prepared(spark, data_dir))


def airline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row over a carrier scorecard: best and worst carrier, unweighted means, total flights."""
    return airlines.airline_summary(airline_scorecard(spark, data_dir))


def airline_ranking(spark: SparkSession, data_dir: str, by: str = "avg_arr") -> DataFrame:
    """Carriers ranked by mean arrival delay (most delayed first) or by on-time rate."""
    return airlines.airline_ranking(airline_scorecard(spark, data_dir), by)


def airline_ranking_by_otp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked by on-time rate, once from the best and once from the worst."""
    return airlines.airline_ranking_by_otp(airline_scorecard(spark, data_dir))


def airline_like_for_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's on-time flights against what all carriers achieve from the same airports, months and hours."""
    return peers.airline_like_for_like(prepared(spark, data_dir))


def airline_cause_matrix_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes per flight of every carrier and delay cause, one row each."""
    return airlines.airline_cause_means(prepared(spark, data_dir))


def airline_cause_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier by cause matrix of mean delay minutes per flight, to one decimal."""
    return airlines.airline_cause_matrix(prepared(spark, data_dir))


def airline_scorecard_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier scorecard rendered as report text, one line per carrier."""
    return airlines.airline_scorecard_display(airline_scorecard(spark, data_dir))


def carrier_otp_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier on-time rate against a target, with a three-level band."""
    return airlines.carrier_otp_targets(prepared(spark, data_dir))


def carrier_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier scorecard per year and month, with the change in on-time rate from the previous month."""
    return airlines.carrier_monthly_scorecard(prepared(spark, data_dir))


def airline_month_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier by month matrix of cancellation rates; twelve columns, empty cells 0."""
    return airlines.airline_month_cancellations(prepared(spark, data_dir))


# Airports


def airport_scorecard(spark: SparkSession, data_dir: str, min_flights: int = 500) -> DataFrame:
    """Origin airports with at least ``min_flights`` departures, with airport details; ranked by on-time rate."""
    return airports.airport_scorecard(prepared(spark, data_dir), _airports(spark, data_dir), min_flights)


def airport_summary(spark: SparkSession, data_dir: str, min_flights: int = 500) -> DataFrame:
    """One row over qualifying airports: count, best on-time and most delayed airport, means, total."""
    return airports.airport_summary(airport_scorecard(spark, data_dir, min_flights))


def state_delay_ranking(spark: SparkSession, data_dir: str, min_flights: int = 500) -> DataFrame:
    """The 20 states whose qualifying airports have the highest mean departure delay, per airport."""
    return airports.state_delay_ranking(airport_scorecard(spark, data_dir, min_flights))


def least_delayed_airports(spark: SparkSession, data_dir: str, min_flights: int = 500) -> DataFrame:
    """The 15 qualifying airports with the lowest mean departure delay."""
    return airports.least_delayed_airports(airport_scorecard(spark, data_dir, min_flights))


def most_delayed_airports(spark: SparkSession, data_dir: str, min_flights: int = 500) -> DataFrame:
    """The 15 qualifying airports with the highest mean departure delay."""
    return airports.most_delayed_airports(airport_scorecard(spark, data_dir, min_flights))


def busiest_airports_otp(spark: SparkSession, data_dir: str, min_flights: int = 500) -> DataFrame:
    """On-time rate of the 20 busiest airports, worst first, against a target."""
    return airports.busiest_airports_otp(airport_scorecard(spark, data_dir, min_flights))


def airport_volume_vs_delay(spark: SparkSession, data_dir: str, min_flights: int = 500) -> DataFrame:
    """Volume and mean departure delay of the 60 busiest airports, with a bubble size."""
    return airports.airport_volume_vs_delay(airport_scorecard(spark, data_dir, min_flights))


# Routes and corridors


def route_scorecard(spark: SparkSession, data_dir: str, min_flights: int = 50) -> DataFrame:
    """Directed routes with at least ``min_flights`` flights: volume, rates, delay, distance, reliability."""
    return routes.route_scorecard(prepared(spark, data_dir), min_flights)


def route_summary(spark: SparkSession, data_dir: str, min_flights: int = 50) -> DataFrame:
    """One row over qualifying routes: count, most punctual and most delayed route, mean distance."""
    return routes.route_summary(route_scorecard(spark, data_dir, min_flights))


def most_punctual_routes(spark: SparkSession, data_dir: str, min_flights: int = 50) -> DataFrame:
    """The 15 routes with the highest rounded on-time rate."""
    return routes.most_punctual_routes(route_scorecard(spark, data_dir, min_flights))


def most_delayed_routes(spark: SparkSession, data_dir: str, min_flights: int = 50) -> DataFrame:
    """The 15 routes with the highest mean arrival delay."""
    return routes.most_delayed_routes(route_scorecard(spark, data_dir, min_flights))


def busiest_routes(spark: SparkSession, data_dir: str, min_flights: int = 50) -> DataFrame:
    """The 15 routes with the most flights."""
    return routes.busiest_routes(route_scorecard(spark, data_dir, min_flights))


def most_reliable_routes(spark: SparkSession, data_dir: str, min_flights: int = 50) -> DataFrame:
    """The 50 routes with the highest reliability index."""
    return routes.most_reliable_routes(route_scorecard(spark, data_dir, min_flights))


def sample_routes(spark: SparkSession, data_dir: str, min_flights: int = 50) -> DataFrame:
    """A repeatable sample of up to 200 qualifying routes, without replacement."""
    return routes.sample_routes(route_scorecard(spark, data_dir, min_flights))


def route_carrier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's share of the flights on every directed route, with its rank on the route."""
    return routes.route_carrier_share(prepared(spark, data_dir))


def route_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per directed airport pair, every pair, cancelled flights included."""
    return routes.route_volumes(prepared(spark, data_dir))


def top_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 busiest directed pairs with a line opacity scaled to the busiest."""
    return routes.top_corridors(route_volumes(spark, data_dir))


def corridor_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct airport codes at either end of the given corridors."""
    return routes.corridor_endpoints(top_corridors(spark, data_dir))


# Geography


def geo_airports(spark: SparkSession, data_dir: str, min_flights: int = 200, metric: str = "avg_dep") -> DataFrame:
    """Origin airports on the map with at least ``min_flights`` departures, a chosen metric and a bubble size."""
    return geo.geo_airports(prepared(spark, data_dir), _airports(spark, data_dir), min_flights, metric)


def geo_airports_by_metric(spark: SparkSession, data_dir: str, min_flights: int = 200) -> DataFrame:
    """The map layer coloured by on-time rate, by cancellation rate and by departures."""
    return geo.geo_airports_by_metric(prepared(spark, data_dir), _airports(spark, data_dir), min_flights)


def geo_summary(spark: SparkSession, data_dir: str, min_flights: int = 200) -> DataFrame:
    """One row over the map layer: count, most delayed, most punctual and busiest airport."""
    return geo.geo_summary(geo_airports(spark, data_dir, min_flights))


def state_rollup(spark: SparkSession, data_dir: str, min_flights: int = 200) -> DataFrame:
    """Per state of the map layer: airports, unweighted mean delay and on-time rate, total departures."""
    return geo.state_rollup(geo_airports(spark, data_dir, min_flights))


def corridor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 busiest corridors whose both ends are map-layer airports, with both ends' coordinates."""
    return geo.corridor_segments(prepared(spark, data_dir), _airports(spark, data_dir))


def corridor_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-layer airports at either end of the 30 busiest corridors, with coordinates and departures."""
    return geo.corridor_airports(prepared(spark, data_dir), _airports(spark, data_dir))


# Delays


def delay_kpis(spark: SparkSession, data_dir: str, airline: str | None = None, month: int | None = None) -> DataFrame:
    """One row: flights, mean delay, share over 15 minutes, top cause with its share, total cause minutes."""
    return delays.delay_kpis(prepared(spark, data_dir), airline, month)


def delay_kpis_sliced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The July delay headline of the first operating carrier, and of the same name with a blank added.

    Names are compared exactly, so the second choice normally has no flights.
    """
    flights = prepared(spark, data_dir)
    name = delays.operated_flights(flights).agg(F.min("airline_name").alias("name")).where(F.col("name").isNotNull())
    choices = name.select(F.explode(F.array("name", F.concat("name", F.lit(" ")))).alias("airline"), F.lit(7).alias("month"))
    return delays.delay_kpis_for(flights, choices)


def delay_kpis_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay headline for every carrier and month filter at once, including "all"."""
    return delays.delay_kpis_by_slice(prepared(spark, data_dir))


def delay_cause_share(
    spark: SparkSession, data_dir: str, airline: str | None = None, month: int | None = None
) -> DataFrame:
    """Five rows: total minutes per cause and percent of all cause minutes (0 on a zero total)."""
    return delays.delay_cause_share(prepared(spark, data_dir), airline, month)


def delay_pareto(
    spark: SparkSession, data_dir: str, airline: str | None = None, month: int | None = None
) -> DataFrame:
    """Causes by descending minutes with scaled minutes, hours and cumulative percent."""
    return delays.delay_pareto(prepared(spark, data_dir), airline, month)


def delay_causes_by_airline(
    spark: SparkSession, data_dir: str, airline: str | None = None, month: int | None = None
) -> DataFrame:
    """Mean minutes of each cause per operated flight, by carrier."""
    return delays.delay_causes_by_airline(prepared(spark, data_dir), airline, month)


def delay_causes_by_month(
    spark: SparkSession, data_dir: str, airline: str | None = None, month: int | None = None
) -> DataFrame:
    """Mean minutes of each cause per operated flight, by calendar month."""
    return delays.delay_causes_by_month(prepared(spark, data_dir), airline, month)


def delay_by_hour(
    spark: SparkSession, data_dir: str, airline: str | None = None, month: int | None = None
) -> DataFrame:
    """Operated flights and mean arrival delay by scheduled departure hour (unknown hour left out)."""
    return delays.delay_by_hour(prepared(spark, data_dir), airline, month)


def delay_severity_index(
    spark: SparkSession, data_dir: str, airline: str | None = None, month: int | None = None
) -> DataFrame:
    """Per carrier: shares beyond 15, 60 and 120 minutes and a weighted severity index, ranked."""
    return delays.delay_severity_index(prepared(spark, data_dir), airline, month)


def late_aircraft_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports where aircraft began to run late, and how far each delay spread through the day."""
    return rotations.late_aircraft_propagation(tables.read_table(spark, data_dir, "legs"))


def late_arrival_forecast(
    spark: SparkSession, data_dir: str, learn_year: int = 2015, forecast_year: int = 2016, model_path: str | None = None
) -> DataFrame:
    """Late arrivals of one year by carrier, month and hour, as forecast from another year's flights.

    The model is learned and stored first, unless ``model_path`` names one stored earlier.
    """
    cleaned = derive_columns(clean_flights(tables.read_flights(spark, data_dir)))
    if model_path is None:
        model_path = tables.fresh_location(spark, "late-arrival-model")
        forecast.learn_late_arrivals(forecast.late_counts(cleaned.where(F.col("year") == learn_year)), model_path)
    return forecast.forecast_late_arrivals(forecast.late_counts(cleaned.where(F.col("year") == forecast_year)), model_path)


def departure_delay_nowcast(
    spark: SparkSession, data_dir: str, learn_year: int = 2015, forecast_year: int = 2016, model_path: str | None = None
) -> DataFrame:
    """How likely each leg of a year leaves late, from what is known an hour before.

    The model is learned from another year and stored first, unless ``model_path`` names one stored earlier.
    """
    tables.shared_dir(spark)
    known = nowcast.known_before_departure(tables.read_table(spark, data_dir, "legs")).checkpoint()
    if model_path is None:
        model_path = tables.fresh_location(spark, "late-departure-model")
        nowcast.learn_late_departures(known.where(F.col("year") == learn_year), model_path)
    return nowcast.forecast_late_departures(known.where(F.col("year") == forecast_year), model_path)


def recurring_rotations(spark: SparkSession, data_dir: str, min_days: int = 10) -> DataFrame:
    """Strings of airports that aircraft fly on many days, with the delay that builds up along them."""
    return rotations.recurring_rotations(tables.read_table(spark, data_dir, "legs"), min_days)


def delay_rise_causes(spark: SparkSession, data_dir: str, year: int = 2016, min_flights: int = 500, picks: int = 20) -> DataFrame:
    """The combinations of carrier, airport, month and hour that explain most of a year's rise in delay."""
    return delay_rise.delay_rise_causes(_cleaned(spark, data_dir), year, min_flights, picks)


def operating_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted carrier names with at least one operated flight: the valid carrier filter values."""
    return delays.operating_airlines(prepared(spark, data_dir))


# Cancellations


def cancellation_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: cancellations, their rate, weather and carrier shares, and the month with most of them."""
    return cancellations.cancellation_kpis(prepared(spark, data_dir))


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights by decoded reason (A-D only) with shares among them, largest first."""
    return cancellations.cancellation_reasons(prepared(spark, data_dir))


def cancellations_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations and rate per carrier, lowest rate first."""
    return cancellations.cancellations_by_airline(prepared(spark, data_dir))


def cancellations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations and rate per calendar month."""
    return cancellations.cancellations_by_month(prepared(spark, data_dir))


def cancellations_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations and rate per day of the week."""
    return cancellations.cancellations_by_weekday(prepared(spark, data_dir))


def cancellation_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations by carrier, then by reason (unknown is ``Other``), with percent of parent."""
    return cancellations.cancellation_hierarchy(prepared(spark, data_dir))


# Trends


def monthly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: flights, unrounded on-time percent and mean arrival delay over all flights."""
    return trends.monthly_overview(prepared(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: volume, on-time and cancellation rates, mean arrival delay."""
    return trends.monthly_trend(prepared(spark, data_dir))


def quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter label: volume, on-time and cancellation rates, mean arrival delay."""
    return trends.quarterly_trend(prepared(spark, data_dir))


def weekday_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekday with its full name: volume, on-time rate, cancellations, delay; against a target."""
    return trends.weekday_trend(prepared(spark, data_dir))


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scheduled departure hour (unknown left out, 24 kept): flights, on-time, delay, rate."""
    return trends.hourly_trend(prepared(spark, data_dir))


def seasonal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four seasons in calendar order; a season without flights has null measures."""
    return trends.seasonal_trend(prepared(spark, data_dir))


def month_weekday_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by weekday mean arrival delay, one decimal; seven weekday columns, empty cells null."""
    return trends.month_weekday_delay(prepared(spark, data_dir))


# Export datasets


def export_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier code and name: volume, rates, mean delays and four cause means (no security)."""
    return exports.export_airlines(prepared(spark, data_dir))


def export_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin airport: volume, rates and mean departure delay, with name, city and state when known."""
    return exports.export_airports(prepared(spark, data_dir), _airports(spark, data_dir))


def export_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every directed route, busiest first, with volume, rates, mean delay and distance."""
    return exports.export_routes(prepared(spark, data_dir))


def export_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and month of operated flights: volume, mean delays and the five cause means."""
    return exports.export_delays(prepared(spark, data_dir))


def export_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights counted by carrier, origin, month and reason label, largest first."""
    return exports.export_cancellations(prepared(spark, data_dir))


def export_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and month with season and quarter labels: volume, rates and mean delays."""
    return exports.export_monthly(prepared(spark, data_dir))


# Airports day by day


def airport_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which an airport's daily on-time share moved to a new lasting level."""
    return airport_days.airport_level_shifts(_cleaned(spark, data_dir))


def airport_departure_peaks(spark: SparkSession, data_dir: str, minutes: int = 15) -> DataFrame:
    """The busiest 15 minutes of actual departures per airport and day."""
    return airport_days.airport_departure_peaks(tables.read_flights(spark, data_dir), minutes)


# A holiday season, a summer, a single day and two whole years.
EXAMPLE_PERIODS = (
    (date(2015, 12, 18), date(2016, 1, 5)),
    (date(2016, 6, 1), date(2016, 8, 31)),
    (date(2016, 7, 1), date(2016, 7, 1)),
    (date(2015, 1, 1), date(2016, 12, 31)),
)


def airport_delays_any_period(
    spark: SparkSession, data_dir: str, periods: Sequence[tuple[date, date]] = EXAMPLE_PERIODS, summaries_path: str | None = None
) -> DataFrame:
    """Flights and typical and extreme arrival delays per airport for any periods, from stored daily summaries.

    The summaries are made first, unless ``summaries_path`` names those stored earlier.
    """
    if summaries_path is None:
        summaries_path = tables.fresh_location(spark, "delay-summaries")
        airport_days.summarise_days(_cleaned(spark, data_dir), summaries_path)
    return airport_days.delays_of_periods(spark, summaries_path, list(periods))


def recover_airport_codes(spark: SparkSession, data_dir: str, flights_path: str | None = None) -> DataFrame:
    """Which airport each five-digit code in the flights stands for.

    Also stores all flights with letter codes in place of the digit codes that are settled, at
    ``flights_path`` or in a new folder.
    """
    flights = tables.read_flights(spark, data_dir)
    codes = airport_codes.recover_airport_codes(flights, _airports(spark, data_dir)).checkpoint()
    path = flights_path or tables.fresh_location(spark, "recovered-flights")
    airport_codes.with_letter_codes(flights, codes).write.parquet(path)
    return codes


def airport_delay_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of airports where delay at the first regularly comes one to six hours before delay at the second."""
    return leads.airport_delay_leads(tables.read_table(spark, data_dir, "legs"))


# Risk register, sketches and the route graph


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each risk with ``score = L * I``, a bubble ``size`` and a ``high_risk`` flag."""
    return risks.risk_scores(tables.read_risks(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, operated flights: exact count and approximate p50, p90 and p99 of arrival delay."""
    return approx.approx_delay_quantiles(prepared(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw carrier code: exact rows and approximate distinct tails, routes and flight numbers."""
    return approx.approx_distinct_counts(tables.read_flights(spark, data_dir))


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports ranked by weighted PageRank over routes, weights being flight counts."""
    return network_graph.airport_hub_rank(tables.read_flights(spark, data_dir))


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport's connected part of the network (direction ignored) and the part's size."""
    return network_graph.route_network_components(tables.read_flights(spark, data_dir))


def airport_two_leg_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin of an operated route: airports reachable nonstop and with at most one connection."""
    return network_graph.airport_two_leg_reach(prepared(spark, data_dir))


def critical_airports(spark: SparkSession, data_dir: str, min_flights: int = 50) -> DataFrame:
    """Airports whose closure would cut others off from the network of regular routes."""
    return network_graph.critical_airports(tables.read_flights(spark, data_dir), min_flights)
