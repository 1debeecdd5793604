"""Streams over tables that are folders of several files."""

import json

import pytest

from riskwire.plans import queries as q
from riskwire.schemas import scored_schema

MINUTE = 60_000


def transaction(i):
    """A made-up payment, one a minute, each from its own account; every third one is large."""
    return {"transaction_id": f"t{i}", "account_id": f"a{i}", "amount": 90_000.0 if i % 3 == 0 else 10.0, "country": "NG" if i % 3 == 0 else "DE",
            "latitude": 1.0, "longitude": 2.0, "timestamp_ms": (i + 1) * MINUTE}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Folder of tables of 30 rows, each table written as three files."""
    d = tmp_path_factory.mktemp("tables")
    payments = [transaction(i) for i in range(30)]
    records = [(0, i, "raw", None, json.dumps(p) if i < 28 else "{", []) for i, p in enumerate(payments)]
    raw = spark.createDataFrame(records, "partition int, offset long, topic string, key string, value string, headers array<struct<key:string,value:string>>")
    raw.selectExpr("*", "timestamp_millis(offset) as timestamp").repartition(3).write.parquet(f"{d}/txn_records.parquet")
    flagged = [p | {"fraud_detected": i % 3 == 0, "risk_score": 0.5, "detection_ts": (i + 1) * MINUTE} for i, p in enumerate(payments)]
    scores = [tuple(p.get(f.name) for f in scored_schema().fields) for p in flagged]
    spark.createDataFrame(scores, scored_schema()).repartition(3).write.parquet(f"{d}/risk_scores.parquet")
    spark.createDataFrame([(p["transaction_id"], p["account_id"], p["amount"], p["timestamp_ms"], i) for i, p in enumerate(payments)],
                          "transaction_id string, account_id string, amount double, timestamp_ms long, seq long").repartition(3).write.parquet(f"{d}/card_txns.parquet")
    return str(d)


def test_alerts_are_forwarded(spark, tables):
    rows = q.forward_alerts_job(spark, tables).select("transaction_id").collect()
    assert sorted(r[0] for r in rows) == sorted(f"t{i}" for i in range(0, 30, 3))


def test_the_topic_is_scored(spark, tables):
    rows = q.score_stream(spark, tables).select("offset", "transaction_id", "txn_count_lifetime").collect()
    assert sorted(map(tuple, rows)) == [(i, f"t{i}", 1) for i in range(28)]


def test_scores_are_written(spark, tables):
    rows = q.score_stream_job(spark, tables).select("transaction_id").collect()
    assert sorted(r[0] for r in rows) == sorted(f"t{i}" for i in range(28))
