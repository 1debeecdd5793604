"""Physical plans: the shape scoring and reports should keep at any scale."""

from pyspark.sql import functions as F

from riskwire.operators.features import event_time_features
from riskwire.operators.reports import fraud_by_country, recent_fraud
from riskwire.operators.scoring import prepare_table, score_transactions, score_transactions_arrival
from riskwire.session import read_table

from .conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_time_scoring_is_one_shuffle_and_no_python(spark):
    txns = read_table(spark, data_dir("sf0.001"), "card_txns")
    plan = _plan(score_transactions(txns, clock=F.lit(0).cast("long"), hot_rows=None))
    assert plan.count("Exchange") == 1
    assert plan.count("Sort [") == 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_gets_filters_and_only_needed_columns(spark):
    txns = read_table(spark, data_dir("sf0.001"), "card_txns")
    plan = _plan(event_time_features(prepare_table(txns)).select("seq", "velocity"))
    assert "PushedFilters: [IsNotNull(location.country)" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("merchant_name", "device_id", "ip_address", "session_id", "event_time"):
        assert unused not in read_schema


def test_arrival_scoring_adds_one_python_fold_and_no_extra_shuffle(spark):
    txns = read_table(spark, data_dir("sf0.001"), "card_txns")
    plan = _plan(score_transactions_arrival(txns, clock=F.lit(0).cast("long")))
    assert plan.count("Exchange") == 1
    assert plan.count("MapInArrow") == 1


def test_reports_combine_before_the_shuffle_and_top_k_is_bounded(spark):
    scores = read_table(spark, data_dir("sf0.001"), "risk_scores")
    agg_plan = _plan(fraud_by_country(scores))
    assert "partial_count" in agg_plan or "partial_sum" in agg_plan
    assert "TakeOrderedAndProject" in _plan(recent_fraud(scores))
