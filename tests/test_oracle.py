"""Every query with a DuckDB statement of its result is compared with it on
the sf0.01 tables and on their odd copy (order-insensitive, doubles to 1e-9
relative)."""

import math

import duckdb
import pytest

from airledger import queries
from airledger.operators.selection import Selection
from airledger.sql import oracle_queries

TABLES = ("emission_rows", "delivery_lines", "delivery_files", "indicator_codes", "substance_types", "location_codes")

# Queries whose checked form takes a parameter.
PARAMETERS = {"selected_rows": {"selection": Selection(section="1", years=(2020, 2021, 2022))}}


# The regular sf0.01 tables, and a copy with extra NULLs, repeated rows and
# repeated keys.
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


# Least-squares fits over large year numbers agree to about 1e-6 between
# correct ways of forming the sums; everything else to 1e-9.
TOLERANCE = {"emission_trend_forecast": 1e-6}


def _same(a, b, tol=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def _key(row):
    return repr(tuple(round(x, 4) if isinstance(x, float) else x for x in row))


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_sql(spark, duck, folder, name):
    expected = [tuple(_norm(x) for x in r) for r in duck.execute(oracle_queries()[name]).fetchall()]
    df = getattr(queries, name)(spark, folder, **PARAMETERS.get(name, {}))
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    assert len(got) == len(expected)
    tol = TOLERANCE.get(name, 1e-9)
    for g, e in zip(sorted(got, key=_key), sorted(expected, key=_key)):
        assert _same(g, e, tol), (g, e)
