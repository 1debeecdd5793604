"""Reports for people who work on alerts: cases per account and scoring delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import MS_PER_HOUR
from ..functions.timefmt import event_ts
from ..sources.records import distinct_records, typed_fields, with_validation

# A longer pause between an account's alerts starts a new case.
CASE_GAP_MS = 1_800_000


def alert_cases(scores: DataFrame, gap_ms: int = CASE_GAP_MS) -> DataFrame:
    """Each account's flagged rows, grouped into cases parted by more than ``gap_ms``.

    Rows in the same slot of ``gap_ms`` are always in one case, so only one row
    per account and slot is put in order, however many alerts an account has.
    """
    slot = F.floor(F.col("timestamp_ms") / F.lit(gap_ms))
    flagged = scores.where("fraud_detected").withColumn("_slot", slot)
    by_time = Window.partitionBy("account_id").orderBy("_slot")
    slots = flagged.groupBy("account_id", "_slot").agg(
        F.min("timestamp_ms").alias("_first"), F.max("timestamp_ms").alias("_last"))
    pause = F.col("_first") - F.lag("_last").over(by_time)
    slots = slots.withColumn("_start", F.when(pause.isNull() | (pause > gap_ms), F.col("_first"))).select(
        "account_id", "_slot", F.last("_start", ignorenulls=True).over(by_time).alias("first_timestamp_ms"))
    codes = F.array_sort(F.array_distinct(F.transform("fraud_reasons", lambda r: F.substring_index(r, ":", 1))))
    return flagged.withColumn("_codes", codes).join(slots, ["account_id", "_slot"]).groupBy(
        "account_id", "first_timestamp_ms"
    ).agg(
        F.max("timestamp_ms").alias("last_timestamp_ms"),
        F.count_distinct("transaction_id").alias("alerts"),
        F.count_distinct("card_id").alias("cards"),
        F.max("risk_score").alias("peak_risk"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_codes")))).alias("reason_codes"),
        F.array_sort(F.collect_set("country")).alias("countries"),
    )


def detection_latency(raw: DataFrame, scores: DataFrame) -> DataFrame:
    """Per UTC hour of sending: how long transactions waited for their first score.

    Percentiles are exact: the smallest latency that enough of the hour's
    transactions don't exceed, from counts per latency.
    """
    valid = with_validation(distinct_records(raw)).where(F.col("error_kind").isNull())
    sent = valid.select("timestamp", *typed_fields(F.col("_f"))).groupBy("transaction_id").agg(
        F.unix_millis(F.min("timestamp")).alias("sent"))
    scored = scores.groupBy("transaction_id").agg(F.min("detection_ts").alias("scored"))
    counts = sent.join(scored, "transaction_id").groupBy(
        F.floor(F.col("sent") / F.lit(MS_PER_HOUR)).alias("_hour"), (F.col("scored") - F.col("sent")).alias("latency"),
    ).agg(F.count(F.lit(1)).alias("n"))
    hour = Window.partitionBy("_hour")
    ranked = counts.select("*", F.sum("n").over(hour.orderBy("latency")).alias("upto"), F.sum("n").over(hour).alias("all"))

    def percentile(p: int):
        return F.min(F.when(F.col("upto") * 100 >= F.col("all") * p, F.col("latency"))).alias(f"p{p}_ms")

    return ranked.groupBy("_hour").agg(
        F.sum("n").alias("transactions"), percentile(50), percentile(95), percentile(99), F.max("latency").alias("max_ms"),
    ).select(event_ts(F.col("_hour") * F.lit(MS_PER_HOUR)).alias("hour"),
             "transactions", "p50_ms", "p95_ms", "p99_ms", "max_ms")
