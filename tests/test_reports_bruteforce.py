"""Reports without a SQL statement, against plain-Python versions."""

from collections import defaultdict

from pyspark.sql import functions as F
from riskwire.plans import queries as q
from riskwire.session import read_table
from .conftest import data_dir
from .test_records import classify


def test_late_row_report_matches_a_scan(spark):
    d = data_dir("odd")
    raw = read_table(spark, d, "txn_records")
    recs = {(r["partition"], r["offset"]): r["value"] for r in raw.select("partition", "offset", "value").collect()}
    by_part = defaultdict(list)
    for (p, o), v in recs.items():
        kind, obj = classify(v)
        if kind is None:
            by_part[p].append((o, obj["timestamp_ms"]))
    want = {}
    for p, items in by_part.items():
        items.sort()
        top, late, worst = None, 0, 0
        for _, ts in items:
            if top is not None and ts < top - 10_000:
                late += 1
                worst = max(worst, top - ts)
            top = ts if top is None else max(top, ts)
        want[p] = (len(items), late, worst)
    got = {r["partition"]: (r["records"], r["late_records"], r["max_lateness_ms"])
           for r in q.late_row_report(spark, d).collect()}
    assert got == want


def test_busiest_and_redelivery_reports(spark):
    d = data_dir("sf0.01")
    parsed = q.parse_transactions(spark, d).collect()
    per_acc = defaultdict(list)
    per_txn = defaultdict(list)
    for r in parsed:
        per_acc[r["account_id"]].append(r["timestamp_ms"])
        per_txn[r["transaction_id"]].append((r["offset"], r["partition"]))
    ranked = sorted(per_acc.items(), key=lambda kv: (-len(kv[1]), kv[0]))[:10]
    want = [(i + 1, a, len(t), min(t), max(t)) for i, (a, t) in enumerate(ranked)]
    got = [tuple(r) for r in q.busiest_accounts(spark, d).orderBy("rank").collect()]
    assert got == want
    redeliv = {t: (len(v), min(o for o, _ in v), max(o for o, _ in v), len({p for _, p in v}))
               for t, v in per_txn.items() if t is not None and len(v) >= 2}
    got = {r["transaction_id"]: tuple(r)[1:] for r in q.redelivery_report(spark, d).collect()}
    assert got == redeliv


def test_approximate_reports_are_within_bounds(spark):
    d = data_dir("sf0.01")
    txns = read_table(spark, d, "card_txns")
    exact = {r["country"]: r["n"] for r in txns.groupBy(F.col("location.country").alias("country"))
             .agg(F.countDistinct("card_id").alias("n")).collect()}
    for r in q.approx_distinct_cards_by_country(spark, d).collect():
        assert abs(r["distinct_cards"] - exact[r["country"]]) <= 0.05 * exact[r["country"]]
    amounts = defaultdict(list)
    for r in txns.select("merchant_category", "amount").collect():
        amounts[r["merchant_category"]].append(r["amount"])
    for r in q.approx_amount_quantiles_by_category(spark, d).collect():
        vals = sorted(amounts[r["merchant_category"]])
        n = len(vals)
        for qv, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            import math
            target = math.ceil(qv * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
