"""Injected attacks and rule variants."""

from pyspark.sql import functions as F

from riskwire.operators import backtest
from riskwire.operators.backtest import canary_check, detection_check, inject_attacks, rule_variant_backtest
from riskwire.session import read_table

from .conftest import data_dir


def test_bursts_use_places_and_merchants_of_the_table(spark):
    txns = read_table(spark, data_dir("sf0.001"), "card_txns")
    added = inject_attacks(txns, every=20).where("transaction_id like '%-geo_velocity-%' or transaction_id like '%-card_testing-%'"
                                                 " or transaction_id like '%-rapid_succession-%'")
    places = {r[0] for r in txns.select("location.city").distinct().collect()}
    shops = {r[0] for r in txns.where("merchant_category = 'online_retail'").select("merchant_id").distinct().collect()}
    rows = added.select("transaction_id", "fraud_pattern", "merchant_id", "amount", F.col("location.city").alias("city")).collect()
    assert {r.fraud_pattern for r in rows} == {"none", "geo_velocity", "card_testing", "high_amount", "rapid_succession"}
    assert {r.city for r in rows} <= places
    assert {r.merchant_id for r in rows if r.fraud_pattern == "card_testing"} <= shops


def test_no_variants_give_no_rows(spark):
    folder = data_dir("sf0.001")
    variants = read_table(spark, folder, "rule_variants")
    txns = read_table(spark, folder, "card_txns")
    none = rule_variant_backtest(txns, variants.limit(0))
    assert none.count() == 0 and none.dtypes == rule_variant_backtest(txns, variants).dtypes


def test_variants_beyond_one_pass_are_all_compared(spark, monkeypatch):
    folder = data_dir("sf0.001")
    variants, txns = read_table(spark, folder, "rule_variants"), read_table(spark, folder, "card_txns")
    once = sorted(rule_variant_backtest(txns, variants).collect())
    monkeypatch.setattr(backtest, "VARIANTS_PER_PASS", 2)
    assert sorted(rule_variant_backtest(txns, variants.limit(5)).collect()) == [r for r in once if r.variant_id in {
        v.variant_id for v in variants.limit(5).collect()}]


def test_canary_is_flagged_for_its_amount_and_country(spark):
    (row,) = canary_check(read_table(spark, data_dir("odd"), "card_txns")).collect()
    assert row == ("ACC_TEST_VALIDATION", 0.55, True, ["HIGH_AMOUNT:4999.99", "HIGH_RISK_COUNTRY:NG"], 1, 4999.99)


def test_detection_counts_each_labelled_transaction_once(spark):
    labelled = spark.createDataFrame([("a", True, "x"), ("a", True, "x"), ("b", True, "x"), ("c", True, "y"), ("d", False, "none")],
                                     "transaction_id string, is_fraud boolean, fraud_pattern string")
    flagged = spark.createDataFrame([("a",), ("a",), ("d",)], "transaction_id string")
    assert sorted(detection_check(labelled, flagged).collect()) == [("x", 2, 1, 1, 0.5), ("y", 1, 0, 1, 0.0)]
