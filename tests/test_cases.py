"""Scoring delays against a plain-Python count; outputs of the table job."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskwire.operators.scoring import prepare_table
from riskwire.plans import jobs
from riskwire.plans import queries as q
from riskwire.session import read_table
from riskwire.sources.records import parse_transactions

from .conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_detection_latency(spark, scale):
    folder = data_dir(scale)
    raw = read_table(spark, folder, "txn_records")
    times = raw.select("partition", "offset", F.unix_micros("timestamp").alias("us")).distinct()
    sent, scored = {}, {}
    for r in parse_transactions(raw).join(times, ["partition", "offset"]).collect():
        if r["transaction_id"] is not None:
            sent[r["transaction_id"]] = min(r["us"] // 1000, sent.get(r["transaction_id"], math.inf))
    for r in read_table(spark, folder, "risk_scores").collect():
        scored[r["transaction_id"]] = min(r["detection_ts"], scored.get(r["transaction_id"], math.inf))
    hours = defaultdict(list)
    for t in sent.keys() & scored.keys():
        hours[sent[t] // 3_600_000 * 3600].append(scored[t] - sent[t])
    expected = {}
    for hour, waits in hours.items():
        waits.sort()
        expected[hour] = (len(waits), *[waits[-(-len(waits) * p // 100) - 1] for p in (50, 95, 99)], waits[-1])
    got = q.detection_latency(spark, folder).withColumn("hour", F.unix_seconds("hour")).collect()
    assert {r["hour"]: tuple(r)[1:] for r in got} == expected and len(got) == len(expected) > 0


def test_table_job_writes_every_row_once(spark, tmp_path):
    txns = read_table(spark, data_dir("odd"), "card_txns")
    out = jobs.score_table_job(spark, txns, str(tmp_path / "run"))
    rejected = spark.read.parquet(out["rejects"])
    assert rejected.count() > 0 and rejected.where(F.size("missing") == 0).count() == 0
    assert spark.read.parquet(out["scores"]).count() == prepare_table(txns).select("seq").distinct().count()
    assert spark.read.parquet(out["scores"]).count() + rejected.count() == txns.distinct().count()
