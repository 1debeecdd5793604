"""Hand-built accounts at every rule threshold, scored in both orders.

Rows are made up for the test. Times are seconds after T0; each case is its
own account; the checked row is the last one unless stated.
"""

import pytest
from pyspark.sql import functions as F

from riskwire.operators.scoring import score_transactions, score_transactions_arrival

T0 = 1_704_067_200_000
NEW_YORK = ("US", 40.7128, -74.0060)
LAGOS = ("NG", 6.5244, 3.3792)
LOS_ANGELES = ("US", 34.0522, -118.2437)
GIURGIU = ("RO", 43.9037, 25.9699)
RUSE = ("BG", 43.8356, 25.9657)

SCHEMA = ("seq long, transaction_id string, account_id string, amount double, country string, "
          "latitude double, longitude double, timestamp_ms long")


def _rows(account, steps):
    """steps: (seconds, amount, place) in arrival order."""
    return [
        (i + 1, f"{account}-{i}", account, amount, place[0], place[1], place[2], T0 + int(sec * 1000))
        for i, (sec, amount, place) in enumerate(steps)
    ]


def _score(spark, steps, arrival=True):
    df = spark.createDataFrame(_rows("ACC", steps), SCHEMA)
    fn = score_transactions_arrival if arrival else score_transactions
    return fn(df, clock=F.lit(0).cast("long")).orderBy("seq").collect()


def _last(spark, steps, arrival=True):
    return _score(spark, steps, arrival)[-1]


@pytest.mark.parametrize("arrival", [True, False])
def test_first_payment_in_lagos_is_flagged(spark, arrival):
    r = _last(spark, [(0, 4999.99, LAGOS)], arrival)
    assert (r.risk_score, r.fraud_detected) == (0.55, True)
    assert list(r.fraud_reasons) == ["HIGH_AMOUNT:4999.99", "HIGH_RISK_COUNTRY:NG"]
    assert (r.txn_count_lifetime, r.avg_amount_lifetime) == (1, 4999.99)


def test_flag_uses_the_unrounded_sum(spark):
    r = _last(spark, [(0, 4499.99, LAGOS)])
    assert (r.risk_score, r.fraud_detected) == (0.5, False)


@pytest.mark.parametrize("amount,score,reasons", [
    (1999.99, 0.0, []),
    (2000.00, 0.0, ["HIGH_AMOUNT:2000.00"]),
    (6000.00, 0.4, ["HIGH_AMOUNT:6000.00"]),
    (9500.00, 0.4, ["HIGH_AMOUNT:9500.00"]),
    (2005.00, 0.001, ["HIGH_AMOUNT:2005.00"]),
])
def test_high_amount_edges(spark, amount, score, reasons):
    r = _last(spark, [(0, amount, NEW_YORK)])
    assert (r.risk_score, list(r.fraud_reasons), r.fraud_detected) == (score, reasons, False)


def test_spend_deviation_needs_five_earlier_payments(spark):
    steps = [(3600 * i, 10.00, NEW_YORK) for i in range(5)]
    r = _last(spark, steps + [(3600 * 5, 50.01, NEW_YORK)])
    assert (r.risk_score, list(r.fraud_reasons)) == (0.2, ["SPEND_DEVIATION:50.01_vs_avg_10.00"])
    r = _last(spark, steps + [(3600 * 5, 50.00, NEW_YORK)])
    assert r.risk_score == 0.0


def test_impossible_travel(spark):
    r = _last(spark, [(0, 100.0, NEW_YORK), (180, 100.0, LAGOS)])
    assert (r.risk_score, r.fraud_detected) == (0.85, True)
    assert list(r.fraud_reasons) == [
        "HIGH_RISK_COUNTRY:NG", "GEO_VELOCITY:US->NG dist=8473km time=3min implied_speed=169454km/h"]


@pytest.mark.parametrize("second", [0, 1800])
def test_no_travel_flag_without_forward_time_inside_window(spark, second):
    r = _last(spark, [(0, 100.0, NEW_YORK), (second, 100.0, LAGOS)])
    assert list(r.fraud_reasons) == ["HIGH_RISK_COUNTRY:NG"]


def test_travel_back_in_arrival_time_is_not_flagged(spark):
    r = _last(spark, [(0, 100.0, NEW_YORK), (-1, 100.0, LAGOS)], arrival=True)
    assert list(r.fraud_reasons) == ["HIGH_RISK_COUNTRY:NG"]


def test_same_country_trip_is_not_flagged(spark):
    assert _last(spark, [(0, 100.0, NEW_YORK), (60, 100.0, LOS_ANGELES)]).risk_score == 0.0


def test_short_border_crossing(spark):
    r = _last(spark, [(0, 100.0, RUSE), (600, 100.0, GIURGIU)])
    assert (r.risk_score, list(r.fraud_reasons)) == (0.55, ["HIGH_RISK_COUNTRY:RO", "CROSS_BORDER_RISK:BG->RO"])
    r = _last(spark, [(0, 100.0, GIURGIU), (600, 100.0, RUSE)])
    assert (r.risk_score, list(r.fraud_reasons)) == (0.3, ["CROSS_BORDER_RISK:RO->BG"])


@pytest.mark.parametrize("arrival", [True, False])
def test_velocity_ramp(spark, arrival):
    rows = _score(spark, [(4 * i, 100.0, NEW_YORK) for i in range(25)], arrival)
    scores = [r.risk_score for r in rows]
    assert scores[:10] == [0.0] * 10
    assert scores[10:14] == [0.1, 0.2, 0.3, 0.4]
    assert scores[14:] == [0.5] * 11
    assert list(rows[10].fraud_reasons) == ["VELOCITY:10_txns_in_5min"]


@pytest.mark.parametrize("arrival", [True, False])
def test_card_testing_then_large_payment(spark, arrival):
    steps = [(10 * i, 1.00, NEW_YORK) for i in range(15)] + [(155, 3000.00, NEW_YORK)]
    rows = _score(spark, steps, arrival)
    assert [r.fraud_detected for r in rows] == [False] * 5 + [True] * 11
    last = rows[-1]
    assert last.risk_score == 1.3
    assert list(last.fraud_reasons) == [
        "HIGH_AMOUNT:3000.00", "SPEND_DEVIATION:3000.00_vs_avg_1.00", "VELOCITY:15_txns_in_5min",
        "CARD_TESTING:15_micro_txns_in_10min"]


def test_window_lower_bound_is_inclusive(spark):
    steps = [(s, 1.00, NEW_YORK) for s in (0, 10, 20, 30, 40)]
    r = _last(spark, steps + [(300, 1.00, NEW_YORK)])
    assert (r.risk_score, list(r.fraud_reasons)) == (0.5, ["CARD_TESTING:5_micro_txns_in_10min"])
    assert _last(spark, steps + [(300.001, 1.00, NEW_YORK)]).risk_score == 0.0


@pytest.mark.parametrize("arrival", [True, False])
def test_counts_stop_at_fifty(spark, arrival):
    rows = _score(spark, [(i, 100.0, NEW_YORK) for i in range(60)], arrival)
    assert all(list(r.fraud_reasons) == ["VELOCITY:50_txns_in_5min"] for r in rows[50:])


def test_future_row_prunes_the_buffer_for_good(spark):
    steps = [(s, 1.00, NEW_YORK) for s in (0, 10, 20, 30, 40, 400, 50)]
    assert _last(spark, steps, arrival=True).risk_score == 0.0


def test_late_row_is_scored_and_later_rows_count(spark):
    steps = [(s, 1.00, NEW_YORK) for s in (1000, 1010, 1020, 1030, 1040, 0)]
    r = _last(spark, steps, arrival=True)
    assert (r.risk_score, r.fraud_detected, list(r.fraud_reasons)) == (
        0.5, True, ["CARD_TESTING:5_micro_txns_in_10min"])


def test_lifetime_totals_survive_long_gaps(spark):
    r = _last(spark, [(0, 10.00, NEW_YORK), (90000, 30.00, NEW_YORK)])
    assert (r.risk_score, r.txn_count_lifetime, r.avg_amount_lifetime) == (0.0, 2, 10.0)


def test_stored_copies_count_once_and_redeliveries_count_again(spark):
    rows = _rows("ACC", [(0, 10.0, NEW_YORK), (60, 20.0, NEW_YORK)])
    copy = rows[0]
    redelivery = (3,) + rows[1][1:]
    df = spark.createDataFrame(rows + [copy, redelivery], SCHEMA)
    out = score_transactions_arrival(df).orderBy("seq").collect()
    assert [r.seq for r in out] == [1, 2, 3]
    assert [r.txn_count_lifetime for r in out] == [1, 2, 3]
