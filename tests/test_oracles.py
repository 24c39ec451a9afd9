"""Every query with reference SQL must return the same rows as DuckDB over the same tables."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from tickvault.plans import analytics, loading
from tickvault.plans.reference_sql import ORACLE_SQL
from tickvault.sources.tables import SCHEMAS


def _query(name):
    for module in (analytics, loading):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    base = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    yield base, con
    con.close()


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, tables, name):
    base, con = tables
    df = _query(name)(spark, base)
    got = [tuple(_norm(r[c]) for c in df.columns) for r in df.collect()]
    res = con.execute(ORACLE_SQL[name])
    assert [d[0] for d in res.description] == df.columns
    expected = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    got, expected = _sorted(got), _sorted(expected)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all(_same(a, b) for a, b in zip(g, e)), (g, e)
