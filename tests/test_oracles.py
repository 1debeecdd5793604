"""Spark queries against their DuckDB SQL over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from riskwire.plans import queries as q
from riskwire.plans.oracle import ORACLE_SQL

from .conftest import data_dir

TABLES = ("txn_records", "card_txns", "risk_scores", "offset_commits", "rule_variants")


def _duck(scale):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir(scale), f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, scale, name):
    df = getattr(q, name)(spark, data_dir(scale))
    cols = df.columns
    con = _duck(scale)
    cur = con.execute(ORACLE_SQL[name])
    duck_cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert duck_cols == cols
    got = [tuple(r) for r in df.collect()]
    if name == "recent_fraud" or name == "top_risky_accounts":
        assert [tuple(_norm(x) for x in r) for r in got] == [tuple(_norm(x) for x in r) for r in expected]
    else:
        assert _bag(got) == _bag(expected)
