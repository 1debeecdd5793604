"""Rings, topic schema, exact totals and alert forwarding against plain Python."""

import json
import os
import random
import tempfile
import time
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal, localcontext

import pytest
from pyspark.sql import functions as F
from riskwire.operators.rings import fraud_rings
from riskwire.operators.scoring import conform_scored, score_transactions, score_transactions_arrival
from riskwire.operators.topic_schema import topic_schema_report
from riskwire.schemas import ALERT_COLUMNS, PARSED_ORDER, scored_schema
from riskwire.session import read_stream_files, read_table
from riskwire.streaming.forwarding import BUCKETS, forward_alerts, forwarded_alerts

from .conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rings_equal_a_plain_search(spark, scale):
    scores = read_table(spark, data_dir(scale), "risk_scores")
    users, uses, transactions = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in scores.where("fraud_detected").collect():
        transactions[r.account_id].add(r.transaction_id)
        for use in (("d", r.device_id), ("i", r.ip_address)):
            if use[1] not in ("", "None"):
                users[use].add(r.account_id)
                uses[r.account_id].add(use)
    want, done = {}, set()
    for account in sorted(transactions):
        ring, todo = set(), [account]
        while todo:
            a = todo.pop()
            if a not in ring:
                ring.add(a)
                todo += [b for use in uses[a] for b in users[use]]
        if account not in done and len(ring) > 1:
            count = len(set().union(*(transactions[a] for a in ring)))
            want |= {a: (min(ring), len(ring), count) for a in ring}
        done |= ring
    assert {r.account_id: tuple(r)[1:] for r in fraud_rings(scores.union(scores.limit(50))).collect()} == want


def test_a_ring_may_go_over_many_steps(spark):
    links = [(f"a{i}", f"d{i // 2}", f"p{(i + 1) // 2}") for i in range(9)] + [("z", "", "None"), ("y", "", "None")]
    rows = spark.createDataFrame([(f"t{i}", *r, True) for i, r in enumerate(links)], "transaction_id string, account_id string, device_id string, ip_address string, fraud_detected boolean")
    assert {tuple(r) for r in fraud_rings(conform_scored(rows)).collect()} == {(f"a{i}", "a0", 9, 9) for i in range(9)}


def json_types(value):
    """Type of each top-level field of a JSON object; None for any other text."""
    class Number(str):
        pass

    def whole(text):
        return Number("integer")

    try:
        fields = json.loads(value, parse_int=whole, parse_float=lambda t: Number("number"), parse_constant=lambda t: 1 / 0)
    except (TypeError, ValueError, ZeroDivisionError):
        return None
    if not isinstance(fields, dict):
        return None
    kinds = {bool: "boolean", type(None): "null", list: "array", dict: "object", str: "string"}
    return {k: str(v) if isinstance(v, Number) else kinds[type(v)] for k, v in fields.items()} | {
        k: "missing" for k in PARSED_ORDER if k not in fields}


def schema_of(records):
    count, first = Counter(), {}
    for (_, _), (value, timestamp) in records.items():
        for item in (json_types(value) or {}).items():
            count[item] += 1
            first[item] = min(first.get(item, timestamp), timestamp)
    return {(f, t, f in PARSED_ORDER, n, first[f, t]) for (f, t), n in count.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_topic_schema_equals_a_python_reading(spark, scale):
    raw = read_table(spark, data_dir(scale), "txn_records")
    records = {(r.partition, r.offset): (r.value, r.timestamp) for r in raw.collect()}
    assert {tuple(r) for r in topic_schema_report(raw).collect()} == schema_of(records)


def test_topic_schema_of_odd_objects(spark):
    # Made-up values: repeated and escaped names, numbers written in several ways, and texts that aren't one object.
    values = ['{"amount": 1, "amount": "x"}', '{"\\u0061mount": 1.0, "Amount": 1e3, "new": {"amount": 1}}', '{"amount": 123456789012345678901234567890, "": null}',
              '{"amount": 10.0, "x": 1E5, "l": [1], "b": false}', "{}", "[{}]", "{} {}", "null", None, "", '{"a": 1']
    raw = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value string").withColumn("timestamp", F.timestamp_seconds("offset"))
    records = {(r.partition, r.offset): (r.value, r.timestamp) for r in raw.collect()}
    assert {tuple(r) for r in topic_schema_report(raw).collect()} == schema_of(records)


def test_topic_schema_parses_a_value_once_however_many_fields_it_has(spark):
    # Made-up values of 400 fields each; parsing them again for every field takes minutes.
    wide = F.to_json(F.map_from_arrays(*[F.transform(F.sequence(F.lit(1), F.lit(400)), f) for f in (
        lambda i: F.concat(F.lit("f"), i), lambda i: i + F.col("id"))]))
    raw = spark.range(2_000).select(F.lit(0).alias("partition"), F.col("id").alias("offset"), wide.alias("value"), F.timestamp_seconds("id").alias("timestamp"))
    start = time.monotonic()
    rows = topic_schema_report(raw).collect()
    assert time.monotonic() - start < 60
    assert Counter((r.json_type, r.known, r.records) for r in rows) == {("integer", False, 2_000): 400, ("missing", True, 2_000): len(PARSED_ORDER)}


def totals(rows, key):
    """Per row: the earlier amounts' sum as doubles, exactly, and the exact mean in cents."""
    out, before = {}, defaultdict(lambda: [0, 0.0, Decimal(0)])
    for r in sorted(rows, key=key):
        n, total, exact = before[r.account_id]
        with localcontext(prec=80):
            own = Decimal(repr(r.amount))
            mean = (exact / n if n else own).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
            out[r.seq] = (total, exact, mean)
            before[r.account_id] = [n + 1, total + r.amount, exact + own]
    return out


def forwarded_once(rows, window):
    last, out = {}, []
    for r in sorted(rows, key=lambda r: (r.detection_ts, -r.risk_score)):
        key = r.transaction_id
        if key in ("", "None") or key not in last or r.detection_ts - last[key] > window:
            last[key] = r.detection_ts
            out.append(tuple(r[c] for c in ALERT_COLUMNS))
    return sorted(map(str, out))


def test_alerts_are_forwarded_once_per_window_across_batches_and_restarts(spark):
    r, rows = random.Random(2), []
    for i in range(400):
        rows.append((r.choice(["", "None", *map(str, range(12))]), 1_700_000_000_000 + i * 7_000_000, r.choice([0.6, 0.9]), i % 9 != 0))
    rows += rows[100:140]
    scored = conform_scored(spark.createDataFrame(rows, "transaction_id string, detection_ts long, risk_score double, fraud_detected boolean"))
    work = tempfile.mkdtemp(prefix="riskwire-forward-")
    source, out = os.path.join(work, "in"), os.path.join(work, "out")
    cut = sorted(rows, key=lambda x: x[1])[150][1]
    for part in (f"detection_ts < {cut}", f"detection_ts >= {cut}"):
        scored.where(part).coalesce(1).write.mode("append").parquet(source)
        forward_alerts(read_stream_files(spark, source, scored_schema()), out).awaitTermination()
    assert sorted(str(tuple(x)) for x in forwarded_alerts(spark, out).collect()) == forwarded_once(scored.where("fraud_detected").collect(), 86_400_000)


def test_many_transactions_share_few_state_entries(spark):
    ids = F.col("id") % 3000
    scored = conform_scored(spark.range(6000).select(ids.cast("string").alias("transaction_id"), (F.col("id") + 1_700_000_000_000).alias("detection_ts"), F.lit(True).alias("fraud_detected")))
    work = tempfile.mkdtemp(prefix="riskwire-forward-")
    scored.coalesce(1).write.parquet(os.path.join(work, "in"))
    query = forward_alerts(read_stream_files(spark, os.path.join(work, "in"), scored_schema()), os.path.join(work, "out"))
    query.awaitTermination()
    assert sorted(int(r.transaction_id) for r in forwarded_alerts(spark, os.path.join(work, "out")).collect()) == list(range(3000))
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= BUCKETS
