"""Repaired dead letters and backfilled scores against scoring everything in one go."""

import json
import re
import uuid

import pytest
from pyspark.sql import functions as F

from riskwire.operators.scoring import score_records
from riskwire.plans.jobs import load_scores_table_job, parse_once, scoring_backlog
from riskwire.plans.repairs import backfill_scores, replay_dead_letters
from riskwire.session import read_table, run_dir
from riskwire.sources.records import dead_letters, parse_transactions
from riskwire.streaming.pipeline import alert_records

from .conftest import data_dir
from .test_streaming import COMPARE

NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def repaired_text(value):
    """The value with numbers that were sent as text turned into numbers, by Python's json module."""
    try:
        fields = json.loads(value)
    except (TypeError, ValueError):
        return value
    if not isinstance(fields, dict):
        return value
    for name in ("amount", "latitude", "longitude", "timestamp_ms"):
        if isinstance(fields.get(name), str) and NUMBER.fullmatch(fields[name]):
            fields[name] = json.loads(fields[name])
    return json.dumps(fields)


def rows(df, columns=COMPARE):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_only_exact_json_numbers_are_repaired(spark):
    # Made-up records: texts that look like numbers but aren't JSON numbers stay as they are.
    good = {"account_id": "a", "country": "DE", "amount": 1.5, "latitude": 1.0, "longitude": 2, "timestamp_ms": 1700000000000}
    changes = [{"amount": "2.50"}, {"latitude": "-1e1", "longitude": "0"}, {"timestamp_ms": "1700000000001"}, {"amount": " 2.5"}, {"amount": "02.5"},
               {"amount": "2.5\n"}, {"amount": "NaN"}, {"timestamp_ms": "1.5"}, {"country": "7", "amount": "1"}, {"amount": "1", "latitude": None}, {"account_id": 7}]
    values = [json.dumps({**good, **c}) for c in changes]
    raw = spark.createDataFrame([(0, i, "t", "k", v, None, []) for i, v in enumerate(values)],
                                "partition int, offset long, topic string, key string, value string, timestamp timestamp, headers array<struct<key:string,value:string>>")
    scored, remaining = replay_dead_letters(spark, raw, run_dir(spark, "replay-test"))
    assert [(r.offset, r.amount, r.latitude, r.txn_count_lifetime) for r in scored.orderBy("offset").collect()] == [
        (0, 2.5, 1.0, 1), (1, 1.5, -10.0, 2), (2, 1.5, 1.0, 3), (8, 1.0, 1.0, 4)]
    assert {r.offset: r.value for r in remaining.collect()} == {i: values[i] for i in (3, 4, 5, 6, 7, 9, 10)}


def test_backfill_closes_the_gaps_once(spark):
    raw = read_table(spark, data_dir("sf0.001"), "txn_records")
    table = f"db_{uuid.uuid4().hex[:8]}.scores"
    stored = load_scores_table_job(spark, read_table(spark, data_dir("sf0.001"), "risk_scores"), table)
    before = {r[0] for r in stored.select("transaction_id").collect()}
    out = run_dir(spark, "backfill-test")
    added = backfill_scores(spark, raw, stored, out, table)
    first = {}
    for r in score_records(parse_transactions(raw), clock=F.lit(0).cast("long")).orderBy("partition", "offset").collect():
        if r.transaction_id and r.transaction_id not in before:
            first.setdefault(r.transaction_id, tuple(r[c] for c in COMPARE[2:]))
    assert first and {r.transaction_id: tuple(r[c] for c in COMPARE[2:]) for r in added.collect()} == first
    assert spark.read.text(out + "/alerts").count() == alert_records(added).count()
    table_now = spark.table(table)
    assert backfill_scores(spark, raw, table_now, run_dir(spark, "backfill-test"), table).count() == 0
    aside = spark.read.parquet(out + "/set_aside").count()
    assert scoring_backlog(parse_transactions(raw), spark.table(table)).first().backlog == aside


def test_backfill_reads_the_topic_once(spark):
    # Made-up payments, of which the scores table holds every second one.
    values = [json.dumps({"transaction_id": f"t{i}", "account_id": f"a{i % 5}", "country": "DE", "amount": 1.5, "latitude": 1.0, "longitude": 2.0,
                          "timestamp_ms": 1700000000000 + i}) for i in range(40)]
    raw = spark.createDataFrame([(0, i, "t", "k", v, None, []) for i, v in enumerate(values)],
                                "partition int, offset long, topic string, key string, value string, timestamp timestamp, headers array<struct<key:string,value:string>>")
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    scores = spark.createDataFrame([(f"t{i}",) for i in range(0, 40, 2)], "transaction_id string")
    added = backfill_scores(spark, raw.mapInArrow(count, raw.schema), scores, run_dir(spark, "backfill-test"))
    assert sorted((r.transaction_id, r.txn_count_lifetime) for r in added.collect()) == sorted((f"t{i}", i // 5 + 1) for i in range(1, 40, 2))
    assert read.value == 40


def test_records_stored_twice_are_kept_once(spark):
    # Made-up payments; every fourth one is stored twice.
    values = [json.dumps({"transaction_id": "t", "account_id": "a", "country": "DE", "amount": 1.5, "latitude": 1.0, "longitude": 2.0, "timestamp_ms": 1700000000000 + i}) for i in range(20)]
    raw = spark.createDataFrame([(i % 2, i, "t", "k", values[i], None, []) for i in [*range(20), *range(0, 20, 4)]],
                                "partition int, offset long, topic string, key string, value string, timestamp timestamp, headers array<struct<key:string,value:string>>")
    parsed = parse_once(raw)
    assert sorted(map(str, parsed.collect())) == sorted(map(str, parse_transactions(raw).collect()))
    assert parsed.count() == 20
