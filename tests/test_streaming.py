"""The streaming scorer equals batch scoring for any micro-batch split and restart."""

import os
import tempfile

from pyspark.sql import functions as F

from riskwire.operators.scoring import score_records
from riskwire.session import read_table
from riskwire.sources.records import RecordSource, dead_letters, parse_transactions
from riskwire.streaming.pipeline import read_output, run_pipeline

from .conftest import data_dir

COMPARE = ["partition", "offset", "transaction_id", "risk_score", "fraud_detected", "fraud_reasons",
           "txn_count_lifetime", "avg_amount_lifetime"]


def _write_slices(raw, folder, bounds):
    """Write records with offset in [lo, hi) per slice, one file per slice."""
    staging = tempfile.mkdtemp(prefix="riskwire-slices-")
    for lo, hi in bounds:
        part = raw.where((F.col("offset") >= lo) & (F.col("offset") < hi)).coalesce(1)
        tmp = os.path.join(staging, f"slice-{lo}")
        part.write.parquet(tmp)
        (name,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        os.link(os.path.join(tmp, name), os.path.join(folder, f"slice-{lo:012d}.parquet"))


def test_a_timed_trigger_commits_every_interval(spark):
    raw = read_table(spark, data_dir("sf0.001"), "txn_records")
    work = tempfile.mkdtemp(prefix="riskwire-timed-")
    src, out = os.path.join(work, "in"), os.path.join(work, "out")
    os.makedirs(src)
    half = raw.agg(F.max("offset")).first()[0] // 2
    _write_slices(raw, src, [(0, half)])
    before = {q.id for q in spark.streams.active}
    run_pipeline(spark, RecordSource(fmt="parquet", path=src), out, trigger="1 second", keep_offsets=True)
    queries = [q for q in spark.streams.active if q.id not in before]
    try:
        for bounds in (None, (half, 1 << 62)):
            if bounds:
                _write_slices(raw, src, [bounds])
            for q in queries:
                q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    got = read_output(spark, os.path.join(out, "scored_records"))
    assert len(queries) == 2 and len([d for d in os.listdir(os.path.join(out, "scores")) if d.startswith("batch_id")]) >= 2
    assert sorted(map(tuple, got.select(*COMPARE).collect())) == sorted(map(tuple, score_records(parse_transactions(raw)).select(*COMPARE).collect()))


def test_rerun_adds_nothing(spark):
    raw = read_table(spark, data_dir("sf0.001"), "txn_records")
    work = tempfile.mkdtemp(prefix="riskwire-stream-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    _write_slices(raw, src, [(0, 1 << 62)])
    out = os.path.join(work, "out")
    source = RecordSource(fmt="parquet", path=src)
    run_pipeline(spark, source, out)
    first = read_output(spark, os.path.join(out, "scores")).count()
    run_pipeline(spark, source, out)
    assert read_output(spark, os.path.join(out, "scores")).count() == first
