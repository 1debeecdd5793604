"""Enriched and alert topic values: field order and values of the scored rows."""

import json

import pytest

from riskwire.plans import queries as q
from riskwire.schemas import ALERT_COLUMNS, SCORED_COLUMNS

from .conftest import data_dir


def _same(a, b):
    if isinstance(b, float):
        return a == pytest.approx(b, rel=0, abs=0)
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_enriched_and_alert_values_carry_the_scored_rows(spark, scale):
    scored = {r["seq"]: r.asDict() for r in q.score_transactions_arrival(spark, data_dir(scale)).collect()}
    enriched = q.enriched_records(spark, data_dir(scale)).collect()
    alerts = q.alert_records(spark, data_dir(scale)).collect()

    assert sorted(r["seq"] for r in enriched) == sorted(scored)
    for r in enriched:
        value = json.loads(r["value"])
        assert list(value) == SCORED_COLUMNS
        row = scored[r["seq"]]
        for name in SCORED_COLUMNS:
            if name != "detection_ts":
                assert _same(value[name], row[name]), (r["seq"], name)

    assert sorted(r["seq"] for r in alerts) == sorted(s for s, row in scored.items() if row["fraud_detected"])
    for r in alerts:
        value = json.loads(r["value"])
        assert list(value) == ALERT_COLUMNS
        assert value["fraud_detected"] is True
        assert value["transaction_id"] == scored[r["seq"]]["transaction_id"]
