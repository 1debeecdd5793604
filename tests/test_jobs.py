"""Jobs: published totals, busy accounts among topic records, bounded streams with idle expiry."""

import json
import posixpath
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwire.operators.reports import sample_fraud
from riskwire.operators.scoring import conform_scored, score_records
from riskwire.plans.jobs import e2e_health_check, publish_records_job, stage_counts
from riskwire.schemas import SCORED_FIELDS
from riskwire.session import read_stream_files, read_table
from riskwire.sources.records import RecordSource, parse_transactions
from riskwire.sources.tables import dedupe_stream
from riskwire.streaming.pipeline import read_output, run_pipeline

from .conftest import data_dir


def test_published_totals_match_the_written_records(spark, tmp_path):
    txns = read_table(spark, data_dir("odd"), "card_txns")
    records, traffic, patterns = publish_records_job(spark, txns, str(tmp_path / "records"))
    values = [r.value for r in records.collect()]
    fraud = [json.loads(v)["fraud_pattern"] for v in values if json.loads(v)["is_fraud"]]
    total = traffic.first()
    assert (total.total, total.fraud, total.payload_bytes) == (txns.count(), len(fraud), sum(len(v.encode()) for v in values))
    assert {r.fraud_pattern: r.rows for r in patterns.collect()} == {p: fraud.count(p) for p in set(fraud)}


def test_split_accounts_score_like_whole_ones(spark):
    parsed = parse_transactions(read_table(spark, data_dir("sf0.001"), "txn_records"))
    clock = F.lit(0).cast("long")
    whole = score_records(parsed, clock=clock, hot_rows=None)
    split = score_records(parsed, clock=clock, hot_rows=20, chunk_offsets=64)
    assert sorted(map(str, split.collect())) == sorted(map(str, whole.collect()))


def test_stages_and_health_of_a_run(spark):
    folder = data_dir("sf0.001")
    raw, scores = read_table(spark, folder, "txn_records"), read_table(spark, folder, "risk_scores")
    records = {(r.partition, r.offset) for r in raw.collect()}
    scored = score_records(parse_transactions(raw)).select("transaction_id", "fraud_detected").collect()
    flagged = sum(r.fraud_detected for r in scored)
    want = {"raw": len(records), "enriched": len(scored), "alerts": flagged, "dead_letters": len(records) - len(scored)}
    assert {r.stage: (r.rows, r.status) for r in stage_counts(raw).collect()} == {k: (n, "PASS") for k, n in want.items()}
    assert {r.stage: (r.rows, r.status) for r in stage_counts(raw.limit(0)).collect()} == {
        "raw": (0, "WARN"), "enriched": (0, "WARN"), "alerts": (0, "WARN"), "dead_letters": (0, "PASS")}
    checks = {r.check: (r.value, r.status) for r in e2e_health_check(
        spark, raw, scores, read_table(spark, folder, "offset_commits"), read_table(spark, folder, "card_txns")).collect()}
    stored = {r.transaction_id for r in scores.collect()}
    assert {k.removeprefix("stage:"): v[0] for k, v in checks.items() if k.startswith("stage:")} == want
    assert checks["scoring_backlog"][0] == sum(r.transaction_id not in stored for r in scored)
    assert checks["canary_flagged"] == (0.55, "PASS")
    assert checks["alerts_present"] == (scores.where("fraud_detected").count(), "PASS")


def test_conformed_rows_have_defaults_and_no_other_columns(spark):
    row = conform_scored(spark.createDataFrame([(None, "x", 2.5)], "account_id string, merchant_id string, amount double")).first()
    defaults = {T.StringType: "", T.DoubleType: 0.0, T.LongType: 0, T.BooleanType: False, T.ArrayType: []}
    assert row.asDict() == {n: defaults[type(t)] for n, t in SCORED_FIELDS} | {"amount": 2.5}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fraud_samples_are_stored_rows(spark, scale):
    scores = read_table(spark, data_dir(scale), "risk_scores")
    flagged = Counter(map(str, scores.where("fraud_detected").collect()))
    sample = Counter(map(str, sample_fraud(scores).collect()))
    assert sample.total() == min(20, flagged.total()) and sample <= flagged
    assert sample_fraud(scores.where("fraud_detected").limit(3)).count() == 3 and sample_fraud(scores.limit(0)).count() == 0


def test_copies_are_dropped_until_they_can_no_longer_come(spark, tmp_path):
    hours = [0, 1, 0, 1, 30, 60, 60]
    rows = spark.createDataFrame([(h, i) for i, h in enumerate(hours)], "hour long, n long").withColumn("at", F.timestamp_seconds(F.col("hour") * 3600 + 1_700_000_000))
    for i in range(len(hours)):
        rows.where(F.col("n") == i).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = read_stream_files(spark, str(tmp_path / "in"), rows.schema, maxFilesPerTrigger=1)
    for retention in (None, "24 hours"):
        out = tmp_path / str(retention)
        dedupe_stream(stream, ["hour"], "at", retention).writeStream.format("parquet").option("path", str(out / "rows")).option(
            "checkpointLocation", str(out / "check")).trigger(availableNow=True).start().awaitTermination()
        assert sorted(r.hour for r in spark.read.parquet(str(out / "rows")).collect()) == [0, 1, 30, 60]


def test_bounded_stream_with_idle_expiry_ends(spark, tmp_path):
    folder = data_dir("sf0.001")
    source = RecordSource(path=posixpath.join(folder, "txn_records.parquet"))
    paths = run_pipeline(spark, source, str(tmp_path / "out"), idle_ttl_ms=1_000, timeout_s=90)
    running = spark.streams.active
    for query in running:
        query.stop()
    assert not running
    assert read_output(spark, paths.scores).count() == parse_transactions(read_table(spark, folder, "txn_records")).count()
