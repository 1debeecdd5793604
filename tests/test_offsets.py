"""Consumer lag counted in offset chunks, against SQL, for any chunk width."""

import os

import duckdb
import pytest

from riskwire.operators.offsets import consumer_lag
from riskwire.plans.oracle import ORACLE_SQL
from riskwire.session import read_table

from .conftest import data_dir


def _expected(scale):
    con = duckdb.connect()
    for t in ("txn_records", "offset_commits"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir(scale), t + '.parquet')}')")
    return sorted(con.execute(ORACLE_SQL["consumer_lag"]).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lag_is_the_same_for_any_chunk_width(spark, scale):
    records = read_table(spark, data_dir(scale), "txn_records")
    commits = read_table(spark, data_dir(scale), "offset_commits")
    expected = _expected(scale)
    for chunk in (1, 3, 64, 1 << 20):
        got = sorted(tuple(r) for r in consumer_lag(records, commits, chunk=chunk).collect())
        assert got == expected, chunk


def test_position_on_a_chunk_boundary_and_beyond_the_end(spark):
    records = spark.createDataFrame(
        [(0, o) for o in range(10)] + [(0, 4), (1, 0), (1, 1)], "partition int, offset long")
    commits = spark.createDataFrame([
        ("at_boundary", 0, 4, 1), ("past_end", 0, 25, 1), ("past_end", 1, 9, 1), ("start", 0, 0, 1),
    ], "group_id string, partition int, committed_offset long, commit_ts long")
    for chunk in (1, 2, 4, 5, 100):
        got = {r["group_id"]: (r["lag"], r["partitions_behind"]) for r in consumer_lag(records, commits, chunk).collect()}
        assert got == {"at_boundary": (8, 2), "past_end": (0, 0), "start": (12, 2)}, chunk
