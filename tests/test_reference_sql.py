"""Each query with reference SQL returns exactly the same rows as that SQL run in DuckDB.

Run over the deliberately dirty tables: nulls, NaN, junk text, repeated rows,
repeated lookup keys and codes missing from the lookups.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from tarmac import jobs
from tarmac.plans.reference_sql import available

from helpers import same_rows

TABLES = ("flights", "airlines", "airports", "risks", "legs")
# Sums of fractions over many flights, which may differ in the last bits.
SUMS_OF_FRACTIONS = ("airline_like_for_like",)


@pytest.fixture(scope="module")
def duck(odd):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(odd, t + '.parquet')}')")
    yield con
    con.close()


def test_every_reference_has_a_job():
    missing = [n for n in available() if not hasattr(jobs, n)]
    assert missing == []
