"""The command-line runner lists reports and writes one out."""

from __future__ import annotations

import os
import tempfile

import pytest

from tarmac import jobs
from tarmac.__main__ import main
from tarmac.sources import sinks, tables

from helpers import same_rows


def test_list_shows_every_report_with_a_summary(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    names = [line.split()[0] for line in lines]
    assert "network_kpis" in names and "airline_scorecard" in names
    assert all(len(line.split(maxsplit=1)) == 2 for line in lines)


def test_writes_a_report(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "risks")
    assert main(["risk_scores", sf001, "--out", out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.count() == spark.read.parquet(os.path.join(sf001, "risks.parquet")).count()
    assert back.columns == ["Risk", "L", "I", "Cat", "score", "size", "high_risk"]


def test_passes_parameters_to_the_report(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "kpis")
    assert main(["delay_kpis", sf001, "--out", out, "--set", "month=7"]) == 0
    flights = jobs.prepared(spark, sf001).where("cancelled = 0 AND month = 7").count()
    assert spark.read.parquet(out).first()["flights"] == flights


@pytest.mark.parametrize("name", ["airline_scorecard", "route_summary", "geo_airports", "cancellation_hierarchy", "export_monthly", "delay_kpis"])
def test_reports_run_on_a_stored_prepared_table(spark, odd, stored, tmp_path, name):
    folder, table = stored
    out = str(tmp_path / "out")
    try:
        assert main([name, folder, "--prepared", table, "--out", out]) == 0
    finally:
        spark.conf.unset(jobs.PREPARED_PATH)
    expected = getattr(jobs, name)(spark, odd)
    assert same_rows([tuple(r) for r in spark.read.parquet(out).collect()], [tuple(r) for r in expected.collect()]) is None


@pytest.fixture(scope="module")
def stored(spark, odd, tmp_path_factory):
    """A folder with the airports only, and a stored table of prepared flights."""
    folder = str(tmp_path_factory.mktemp("tables"))
    tables.read_airports(spark, odd).write.parquet(tables.table_path(folder, "airports"))
    sinks.write_prepared(jobs.prepared(spark, odd), f"{folder}/prepared")
    return folder, f"{folder}/prepared"
