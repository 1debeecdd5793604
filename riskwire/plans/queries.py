"""Ready-made queries over a folder of tables.

Each function takes a session and a folder holding ``txn_records``,
``card_txns``, ``risk_scores``, ``offset_commits`` and ``rule_variants`` as
Parquet, and returns a DataFrame. Jobs that write (scoring, publishing,
streaming) write under a fresh folder in the session's shared folder and
return what they wrote, read back.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG
from ..operators import backtest, cases, learn, merchants, offsets, reports, rings, rules, scores_table, topic_schema
from ..operators.hot_arrival import skew_aware_arrival_features
from ..operators.hot_accounts import skew_aware_features
from ..operators.scoring import (
    alerts as alert_rows,
    conform_scored as conform,
    prepare_table,
    score_records,
    score_transactions as score_event_time,
    score_transactions_arrival as score_arrival,
)
from ..schemas import SCORED_COLUMNS
from ..session import read_stream_files, read_table, run_dir
from ..sources import records as rec
from ..sources import tables
from ..streaming.pipeline import alert_records as alert_json
from ..streaming.pipeline import enriched_records as enriched_json
from ..streaming.pipeline import read_output, run_pipeline
from ..sources.records import RecordSource
from ..streaming.forwarding import forward_alerts, forwarded_alerts
from . import jobs, repairs

# Detection time used where a query's output would otherwise depend on the
# wall clock; scoring jobs that write tables keep the real clock.
def fixed_clock():
    return F.lit(0).cast("long")


def _raw(spark, d):
    return read_table(spark, d, "txn_records")


def _txns(spark, d):
    return read_table(spark, d, "card_txns")


def _scores(spark, d):
    return read_table(spark, d, "risk_scores")


def _commits(spark, d):
    return read_table(spark, d, "offset_commits")


def _event_features(spark, d) -> DataFrame:
    return skew_aware_features(prepare_table(_txns(spark, d)))


# --- sources and shaping ----------------------------------------------------

def parse_transactions(spark: SparkSession, d: str) -> DataFrame:
    """Typed rows of the valid raw records."""
    return rec.parse_transactions(_raw(spark, d))


def dead_letters(spark: SparkSession, d: str) -> DataFrame:
    """Raw records that cannot be scored, with a reason."""
    return rec.dead_letters(_raw(spark, d))


def dead_letter_summary(spark: SparkSession, d: str) -> DataFrame:
    """Dead letters counted by kind of failure."""
    return rec.dead_letter_summary(_raw(spark, d))


def flatten_location(spark: SparkSession, d: str) -> DataFrame:
    """The transaction table with location lifted to columns."""
    return tables.flatten_location(_txns(spark, d))


def with_event_time(spark: SparkSession, d: str) -> DataFrame:
    """Event time of each transaction as a timestamp and ISO-8601 text."""
    return tables.with_event_time(_txns(spark, d)).select("seq", "timestamp_ms", "event_ts", "event_time_iso")


def dedupe_transactions(spark: SparkSession, d: str) -> DataFrame:
    """First arrival of each transaction."""
    return tables.dedupe_transactions(_txns(spark, d))


def read_scores_snapshot(spark: SparkSession, d: str) -> DataFrame:
    """The scores table as stored."""
    return tables.read_scores(spark, posixpath.join(d, "risk_scores.parquet"))


def scored_view_sql(spark: SparkSession, d: str) -> DataFrame:
    """The scores table through the SQL view ``fraud_input_view``."""
    return tables.register_views(spark, _scores(spark, d))


def conform_scored(spark: SparkSession, d: str) -> DataFrame:
    """Scored raw records conformed to the 24 table columns."""
    return conform(score_records(rec.parse_transactions(_raw(spark, d)), clock=fixed_clock()))


# --- features ---------------------------------------------------------------

def lifetime_count(spark: SparkSession, d: str) -> DataFrame:
    return _event_features(spark, d).select("seq", "account_id", "txn_count_lifetime")


def lifetime_average(spark: SparkSession, d: str) -> DataFrame:
    from ..functions.numeric import round_half_even

    f = _event_features(spark, d)
    return f.select("seq", "account_id", "avg_amount_prior",
                    round_half_even("avg_amount_prior", 2).alias("avg_amount_lifetime"))


def previous_location(spark: SparkSession, d: str) -> DataFrame:
    return _event_features(spark, d).select(
        "seq", "account_id", "prev_country", "prev_latitude", "prev_longitude", "prev_timestamp_ms"
    )


def travel_legs(spark: SparkSession, d: str) -> DataFrame:
    return _event_features(spark, d).select("seq", "dt_ms", "distance_km", "speed_kmh")


def trailing_count(spark: SparkSession, d: str) -> DataFrame:
    return _event_features(spark, d).select("seq", "velocity")


def trailing_micro_count(spark: SparkSession, d: str) -> DataFrame:
    return _event_features(spark, d).select("seq", "micro_count")


def arrival_buffer(spark: SparkSession, d: str) -> DataFrame:
    """Trailing counts from the arrival-order buffer."""
    return skew_aware_arrival_features(prepare_table(_txns(spark, d))).select("seq", "velocity", "micro_count")


def state_expiry(spark: SparkSession, d: str) -> DataFrame:
    """Each account's carried state after the whole table, idle state expired.

    Location and buffer are cleared when the account's last arrival is at
    least 24 h older than the newest event of the input; lifetime count and
    total (added in arrival order) are kept.
    """
    rows = prepare_table(_txns(spark, d))
    feats = skew_aware_arrival_features(rows)
    newest = rows.agg(F.max("timestamp_ms").alias("t")).first()["t"]
    total = F.coalesce(F.col("amount_total_prior"), F.lit(0.0)) + F.col("amount")
    last = feats.groupBy("account_id").agg(
        F.max_by(
            F.struct(
                F.col("txn_count_lifetime").alias("count"), total.alias("total"), F.col("country"),
                F.col("timestamp_ms"), F.col("buffer_size"),
            ),
            F.col("seq"),
        ).alias("s")
    )
    idle = F.lit(newest) - F.col("s.timestamp_ms") >= F.lit(DEFAULT_CONFIG.idle_ttl_ms)
    return last.select(
        "account_id",
        F.col("s.count").alias("txn_count"),
        F.col("s.total").alias("total_amount"),
        F.when(~idle, F.col("s.country")).alias("last_country"),
        F.when(~idle, F.col("s.timestamp_ms")).alias("last_timestamp_ms"),
        F.when(~idle, F.col("s.buffer_size")).otherwise(F.lit(0)).cast("int").alias("buffer_size"),
    )


# --- rules and scores -------------------------------------------------------

def _rule(name: str):
    def query(spark: SparkSession, d: str) -> DataFrame:
        return rules.rule_columns(_event_features(spark, d), name)

    query.__name__ = name
    query.__doc__ = f"Contribution and reason of {name} per event-time scored row."
    return query


rule_high_amount = _rule("rule_high_amount")
rule_spend_deviation = _rule("rule_spend_deviation")
rule_high_risk_country = _rule("rule_high_risk_country")
rule_geo_velocity = _rule("rule_geo_velocity")
rule_cross_border = _rule("rule_cross_border")
rule_velocity = _rule("rule_velocity")
rule_card_testing = _rule("rule_card_testing")


def risk_score(spark: SparkSession, d: str) -> DataFrame:
    return rules.apply_rules(_event_features(spark, d)).select("seq", "risk_score", "fraud_detected")


def fraud_reasons(spark: SparkSession, d: str) -> DataFrame:
    return rules.apply_rules(_event_features(spark, d)).select("seq", "fraud_reasons")


def score_transactions(spark: SparkSession, d: str) -> DataFrame:
    """Every transaction scored in event-time order."""
    return score_event_time(_txns(spark, d))


def score_transactions_arrival(spark: SparkSession, d: str) -> DataFrame:
    """Every transaction scored in arrival order."""
    return score_arrival(_txns(spark, d))


def alerts(spark: SparkSession, d: str) -> DataFrame:
    """Alert rows of the arrival-order scores."""
    return alert_rows(score_arrival(_txns(spark, d)), keep=["seq"])


def enriched_records(spark: SparkSession, d: str) -> DataFrame:
    """The enriched-topic JSON value of every arrival-order scored row, by seq."""
    return enriched_json(score_arrival(_txns(spark, d)), keep=["seq"])


def alert_records(spark: SparkSession, d: str) -> DataFrame:
    """The alert-topic JSON value of every flagged arrival-order row, by seq."""
    return alert_json(score_arrival(_txns(spark, d)), keep=["seq"])


def canary_check(spark: SparkSession, d: str) -> DataFrame:
    """Scored result of a known-fraud canary added after the table."""
    return backtest.canary_check(_txns(spark, d))


# --- streaming --------------------------------------------------------------

def _run_stream(spark: SparkSession, d: str, label: str, keep_offsets: bool = False):
    source = RecordSource(fmt="parquet", path=posixpath.join(d, "txn_records.parquet"))
    return run_pipeline(spark, source, run_dir(spark, label), keep_offsets=keep_offsets,
                        idle_ttl_ms=DEFAULT_CONFIG.idle_ttl_ms)


def score_stream(spark: SparkSession, d: str) -> DataFrame:
    """The raw topic scored as a stream; one row per valid record."""
    paths = _run_stream(spark, d, "score_stream", keep_offsets=True)
    return read_output(spark, paths.scored_records).drop("value_bytes")


def score_stream_job(spark: SparkSession, d: str) -> DataFrame:
    """The scores table written by the end-to-end streaming job."""
    paths = _run_stream(spark, d, "score_stream_job")
    return read_output(spark, paths.scores).select(*SCORED_COLUMNS)


def forward_alerts_job(spark: SparkSession, d: str) -> DataFrame:
    """Alerts of the stored scores, read as a stream and forwarded once each."""
    stream = read_stream_files(spark, posixpath.join(d, "risk_scores.parquet"), _scores(spark, d).schema)
    out = run_dir(spark, "forward_alerts")
    forward_alerts(stream, out).awaitTermination()
    return forwarded_alerts(spark, out)


# --- jobs -------------------------------------------------------------------

def score_table_job(spark: SparkSession, d: str) -> DataFrame:
    """Score the stored transactions in arrival order and write scores and alerts."""
    out = jobs.score_table_job(spark, _txns(spark, d), run_dir(spark, "score_table_job"))
    return spark.read.parquet(out["scores"])


def load_scores_table_job(spark: SparkSession, d: str) -> DataFrame:
    """The stored scores loaded into a catalog table day by day; the load runs again, as after a failure."""
    table = "riskwire.fraud_scores"
    jobs.load_scores_table_job(spark, _scores(spark, d), table)
    return jobs.load_scores_table_job(spark, _scores(spark, d), table, resume=True)


def replay_dead_letters_job(spark: SparkSession, d: str) -> DataFrame:
    """Dead letters whose numbers were sent as text, repaired and scored as late arrivals."""
    scored, _ = repairs.replay_dead_letters(spark, _raw(spark, d), run_dir(spark, "replay"))
    return scored


def backfill_scores_job(spark: SparkSession, d: str) -> DataFrame:
    """Scores of the transactions that the stored scores lack, appended to a catalog table of them."""
    table = "riskwire.backfilled_scores"
    stored = jobs.load_scores_table_job(spark, _scores(spark, d), table)
    return repairs.backfill_scores(spark, _raw(spark, d), stored, run_dir(spark, "backfill"), table)


def publish_records_job(spark: SparkSession, d: str) -> DataFrame:
    """Publish the transactions as keyed JSON records (to files here)."""
    target = posixpath.join(run_dir(spark, "publish_records_job"), "records")
    records, _, _ = jobs.publish_records_job(spark, _txns(spark, d), target=target)
    return records


def traffic_summary(spark: SparkSession, d: str) -> DataFrame:
    _, summary, _ = jobs.publish_records_job(spark, _txns(spark, d))
    return summary


def pattern_counts(spark: SparkSession, d: str) -> DataFrame:
    return reports.pattern_counts(_txns(spark, d))


def stage_counts(spark: SparkSession, d: str) -> DataFrame:
    return jobs.stage_counts(_raw(spark, d))


def scoring_backlog(spark: SparkSession, d: str) -> DataFrame:
    return jobs.scoring_backlog(rec.parse_transactions(_raw(spark, d), columns=["transaction_id"]), _scores(spark, d))


def e2e_health_check(spark: SparkSession, d: str) -> DataFrame:
    return jobs.e2e_health_check(spark, _raw(spark, d), _scores(spark, d), _commits(spark, d), _txns(spark, d))


def attack_backtest_job(spark: SparkSession, d: str) -> DataFrame:
    return jobs.attack_backtest_job(_txns(spark, d))


def inject_attacks(spark: SparkSession, d: str) -> DataFrame:
    return backtest.inject_attacks(_txns(spark, d))


def detection_check(spark: SparkSession, d: str) -> DataFrame:
    txns = _txns(spark, d)
    return backtest.detection_check(txns, alert_rows(score_arrival(txns, clock=fixed_clock())))


def rule_variant_backtest(spark: SparkSession, d: str) -> DataFrame:
    return backtest.rule_variant_backtest(_txns(spark, d), read_table(spark, d, "rule_variants"))


def rescore_drift(spark: SparkSession, d: str) -> DataFrame:
    rescored = score_records(rec.parse_transactions(_raw(spark, d)), clock=fixed_clock())
    return backtest.rescore_drift(_scores(spark, d), rescored)


def fit_rule_weights(spark: SparkSession, d: str) -> DataFrame:
    return learn.fit_rule_weights(spark, rules.rule_signals(_event_features(spark, d)))


def retrain_fraud_model(spark: SparkSession, d: str) -> DataFrame:
    return learn.retrain_fraud_model(spark, _scores(spark, d))


# --- offsets ----------------------------------------------------------------

def restart_backlog_records(spark: SparkSession, d: str) -> DataFrame:
    return offsets.restart_backlog_records(rec.distinct_records(_raw(spark, d)), _commits(spark, d))


def consumer_lag(spark: SparkSession, d: str) -> DataFrame:
    return offsets.consumer_lag(_raw(spark, d), _commits(spark, d))


def late_row_report(spark: SparkSession, d: str) -> DataFrame:
    return offsets.late_row_report(rec.parse_transactions(_raw(spark, d)))


def busiest_accounts(spark: SparkSession, d: str) -> DataFrame:
    return reports.busiest_accounts(rec.parse_transactions(_raw(spark, d), columns=["account_id", "timestamp_ms"]))


def redelivery_report(spark: SparkSession, d: str) -> DataFrame:
    return reports.redelivery_report(rec.parse_transactions(_raw(spark, d), columns=["transaction_id"]))


# --- reports on the scores table --------------------------------------------

def merge_scores_table(spark: SparkSession, d: str) -> DataFrame:
    return scores_table.merge_scores_table(_scores(spark, d))


def fraud_by_country(spark: SparkSession, d: str) -> DataFrame:
    return reports.fraud_by_country(_scores(spark, d))


def account_risk_profile(spark: SparkSession, d: str) -> DataFrame:
    return reports.account_risk_profile(_scores(spark, d))


def recent_fraud(spark: SparkSession, d: str) -> DataFrame:
    return reports.recent_fraud(_scores(spark, d))


def sample_fraud(spark: SparkSession, d: str) -> DataFrame:
    return reports.sample_fraud(_scores(spark, d))


def top_risky_accounts(spark: SparkSession, d: str) -> DataFrame:
    return reports.top_risky_accounts(_scores(spark, d))


def confusion_matrix(spark: SparkSession, d: str) -> DataFrame:
    return reports.confusion_matrix(_scores(spark, d))


def reason_precision(spark: SparkSession, d: str) -> DataFrame:
    return reports.reason_precision(_scores(spark, d))


def alert_threshold_curve(spark: SparkSession, d: str) -> DataFrame:
    return reports.alert_threshold_curve(spark, _scores(spark, d))


def country_pair_flags(spark: SparkSession, d: str) -> DataFrame:
    return reports.country_pair_flags(_scores(spark, d))


def stored_detection_by_pattern(spark: SparkSession, d: str) -> DataFrame:
    return reports.stored_detection_by_pattern(_scores(spark, d))


def fraud_rings(spark: SparkSession, d: str) -> DataFrame:
    """Accounts whose flagged payments share devices or addresses, by ring."""
    return rings.fraud_rings(_scores(spark, d))


def compromised_merchants(spark: SparkSession, d: str) -> DataFrame:
    """Merchants whose cards were defrauded later more often than others."""
    return merchants.compromised_merchants(_txns(spark, d))


def topic_schema_report(spark: SparkSession, d: str) -> DataFrame:
    """Fields and JSON types of the raw values against the transaction schema."""
    return topic_schema.topic_schema_report(_raw(spark, d))


def alert_cases(spark: SparkSession, d: str) -> DataFrame:
    """Each account's stored alerts grouped into cases, so one attack is reviewed once."""
    return cases.alert_cases(_scores(spark, d))


def detection_latency(spark: SparkSession, d: str) -> DataFrame:
    """How long transactions waited from being sent to being scored, per hour."""
    return cases.detection_latency(_raw(spark, d), _scores(spark, d))


def rejected_transactions(spark: SparkSession, d: str) -> DataFrame:
    """Stored transactions that cannot be scored, with the fields they lack."""
    return tables.rejected_transactions(_txns(spark, d))


def approx_distinct_cards_by_country(spark: SparkSession, d: str) -> DataFrame:
    return reports.approx_distinct_cards_by_country(_txns(spark, d))


def approx_amount_quantiles_by_category(spark: SparkSession, d: str) -> DataFrame:
    return reports.approx_amount_quantiles_by_category(_txns(spark, d))
