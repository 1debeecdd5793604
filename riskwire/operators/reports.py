"""Reports over the scores table, the transaction table and the raw topic.

All are grouped aggregates with map-side partial aggregation, so a hot
account, country or transaction id is combined before the shuffle. Top-k
reports sort with a total order and plan as ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import SCORED_COLUMNS


def grade(value: Column, pass_max: int = 1000, warn_max: int = 10000) -> Column:
    """PASS up to ``pass_max``, WARN up to ``warn_max``, FAIL beyond."""
    return (
        F.when(value <= pass_max, F.lit("PASS"))
        .when(value <= warn_max, F.lit("WARN"))
        .otherwise(F.lit("FAIL"))
    )


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """First ``n`` rows by ``order`` with a 1-based ``rank`` column.

    The limit runs first (a distributed top-k), so the numbering window only
    ever sees ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _mean_thousandths_half_up(scores: Column) -> tuple[Column, Column]:
    """Aggregates whose ratio is a mean of 3-place scores; exact, not order-dependent."""
    milli = F.round(scores * F.lit(1000.0)).cast("long")
    return F.sum(milli), F.count(F.lit(1))


def fraud_by_country(scored: DataFrame) -> DataFrame:
    """Per country: rows, flagged rows, mean risk score (3 places, half away from zero).

    The mean is taken over integer thousandths and rounded with integer
    arithmetic, so the result cannot depend on how rows were partitioned.
    """
    total_milli, n = _mean_thousandths_half_up(F.col("risk_score"))
    agg = scored.groupBy("country").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("fraud_detected")).alias("fraud_count"),
        total_milli.alias("_milli"),
    )
    q = F.floor(F.col("_milli") / F.col("total"))
    rem = F.col("_milli") - q * F.col("total")
    rounded = q + F.when(F.lit(2) * rem >= F.col("total"), F.lit(1)).otherwise(F.lit(0))
    return agg.select(
        "country", "total", "fraud_count", (rounded.cast("double") / F.lit(1000.0)).alias("avg_risk")
    ).orderBy(F.desc("fraud_count"), F.asc("country"))


def account_risk_profile(scored: DataFrame) -> DataFrame:
    """Accounts with at least one flagged row: rows, flagged rows, peak score."""
    return (
        scored.groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("total_txns"),
            F.count_if(F.col("fraud_detected")).alias("fraud_txns"),
            F.max("risk_score").alias("peak_risk"),
        )
        .where(F.col("fraud_txns") > 0)
    )


def recent_fraud(scored: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recently detected flagged rows, newest first."""
    return (
        scored.where(F.col("fraud_detected"))
        .orderBy(F.desc("detection_ts"), F.asc("transaction_id"))
        .select("transaction_id", "account_id", "amount", "country", "risk_score", "fraud_reasons", "detection_ts")
        .limit(n)
    )


def sample_fraud(scored: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` flagged rows with all columns."""
    return scored.where(F.col("fraud_detected")).select(*SCORED_COLUMNS).limit(n)


def top_risky_accounts(scored: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` accounts with the highest peak score, ranked."""
    per_account = scored.groupBy("account_id").agg(
        F.max("risk_score").alias("peak_risk"),
        F.count_if(F.col("fraud_detected")).alias("fraud_txns"),
        F.count(F.lit(1)).alias("total_txns"),
    )
    ranked = _ranked(per_account, [F.desc("peak_risk"), F.desc("fraud_txns"), F.asc("account_id")], n)
    return ranked.select("rank", "account_id", "peak_risk", "fraud_txns", "total_txns")


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Rows per (is_fraud, fraud_detected), all four combinations present."""
    label = F.col("is_fraud")
    flag = F.col("fraud_detected")
    counts = scored.agg(
        F.count_if(label & flag).alias("tt"),
        F.count_if(label & ~flag).alias("tf"),
        F.count_if(~label & flag).alias("ft"),
        F.count_if(~label & ~flag).alias("ff"),
    )
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("is_fraud"), F.lit(True).alias("fraud_detected"), F.col("tt").alias("rows")),
                F.struct(F.lit(True).alias("is_fraud"), F.lit(False).alias("fraud_detected"), F.col("tf").alias("rows")),
                F.struct(F.lit(False).alias("is_fraud"), F.lit(True).alias("fraud_detected"), F.col("ft").alias("rows")),
                F.struct(F.lit(False).alias("is_fraud"), F.lit(False).alias("fraud_detected"), F.col("ff").alias("rows")),
            )
        ).alias("c")
    ).select("c.is_fraud", "c.fraud_detected", "c.rows")


def reason_code(reason: Column) -> Column:
    """The text of a reason before its first colon (all of it if none)."""
    return F.substring_index(reason, ":", 1)


def reason_precision(scored: DataFrame) -> DataFrame:
    """Per reason code: rows carrying it, those labelled fraud, and the share."""
    codes = scored.select(
        F.explode(F.array_distinct(F.transform("fraud_reasons", reason_code))).alias("code"), "is_fraud"
    )
    agg = codes.groupBy("code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_fraud")).alias("fraud_rows")
    )
    return agg.withColumn("precision", F.col("fraud_rows") / F.col("rows"))


def alert_threshold_curve(spark, scored: DataFrame, steps: int = 50, step_milli: int = 50) -> DataFrame:
    """Precision and recall at thresholds k/20 for k = 1..50 (3-place scores).

    Scores are bucketed by the highest threshold they reach, so one scan and
    a running sum over at most ``steps + 1`` buckets give every threshold.
    """
    milli = F.round(F.col("risk_score") * F.lit(1000.0)).cast("long")
    bucket = F.least(F.floor(milli / F.lit(step_milli)), F.lit(steps)).cast("int")
    hist = scored.groupBy(bucket.alias("k")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_fraud")).alias("tp")
    )
    spine = spark.range(0, steps + 1).select(F.col("id").cast("int").alias("k"))
    down = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n = F.coalesce(F.col("n"), F.lit(0))
    tp = F.coalesce(F.col("tp"), F.lit(0))
    curve = spine.join(hist, "k", "left").select(
        "k",
        F.sum(n).over(down).alias("flagged"),
        F.sum(tp).over(down).alias("true_pos"),
        F.sum(tp).over(everything).alias("labelled"),
    ).where(F.col("k") >= 1)
    return curve.select(
        (F.col("k") / F.lit(20.0)).alias("threshold"),
        F.col("flagged").cast("long").alias("flagged"),
        F.col("true_pos").cast("long").alias("true_pos"),
        F.try_divide(F.col("true_pos").cast("double"), F.col("flagged").cast("double")).alias("precision"),
        F.try_divide(F.col("true_pos").cast("double"), F.col("labelled").cast("double")).alias("recall"),
    )


def country_pair_flags(scored: DataFrame) -> DataFrame:
    """Impossible-travel and cross-border flags counted per (kind, from, to)."""
    r = F.col("r")
    reasons = scored.select(F.explode("fraud_reasons").alias("r")).where(
        r.startswith("GEO_VELOCITY:") | r.startswith("CROSS_BORDER_RISK:")
    )
    rest = F.substring(r, F.instr(r, ":") + 1, 1 << 30)
    after_arrow = F.substring(rest, F.instr(rest, "->") + 2, 1 << 30)
    return (
        reasons.select(
            reason_code(r).alias("kind"),
            F.substring_index(rest, "->", 1).alias("from_country"),
            F.substring_index(after_arrow, " ", 1).alias("to_country"),
        )
        .groupBy("kind", "from_country", "to_country")
        .agg(F.count(F.lit(1)).alias("flags"))
    )


def stored_detection_by_pattern(scored: DataFrame) -> DataFrame:
    """Per fraud pattern among labelled rows: labelled, flagged, recall."""
    return (
        scored.where(F.col("is_fraud"))
        .groupBy("fraud_pattern")
        .agg(F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("fraud_detected")).alias("flagged"))
        .withColumn("recall", F.col("flagged") / F.col("labelled"))
    )


def pattern_counts(txns: DataFrame) -> DataFrame:
    """Labelled fraud rows per fraud pattern."""
    return txns.where(F.col("is_fraud")).groupBy("fraud_pattern").agg(F.count(F.lit(1)).alias("rows"))


def busiest_accounts(parsed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the most valid records, with first and last event time."""
    per_account = parsed.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp_ms").alias("first_ts"),
        F.max("timestamp_ms").alias("last_ts"),
    )
    ranked = _ranked(per_account, [F.desc("records"), F.asc("account_id")], n)
    return ranked.select("rank", "account_id", "records", "first_ts", "last_ts")


def approx_distinct_cards_by_country(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cards per transaction country."""
    return txns.groupBy(F.col("location.country").alias("country")).agg(
        F.approx_count_distinct("card_id", rsd).alias("distinct_cards")
    )


def approx_amount_quantiles_by_category(txns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile amount per merchant category."""
    q = F.percentile_approx("amount", [0.5, 0.95, 0.99], accuracy)
    return txns.groupBy("merchant_category").agg(q.alias("_q")).select(
        "merchant_category",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )


def redelivery_report(parsed: DataFrame) -> DataFrame:
    """Transactions delivered more than once: deliveries, offset span, partitions.

    Distinct partitions are a ``collect_set`` bounded by the topic's partition
    count, which keeps it a single hash aggregate.
    """
    return (
        parsed.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.size(F.collect_set("partition")).cast("int").alias("partitions"),
        )
        .where(F.col("deliveries") >= 2)
    )


def traffic_summary(txns_with_values: DataFrame) -> DataFrame:
    """Rows, labelled fraud, normal, fraud percentage and payload bytes.

    Expects the transaction rows with their published ``value`` text.
    """
    agg = txns_with_values.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_fraud")).alias("fraud"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("payload_bytes"),
    )
    return agg.select(
        "total",
        "fraud",
        (F.col("total") - F.col("fraud")).alias("normal"),
        F.when(F.col("total") > 0, F.col("fraud") / F.col("total") * F.lit(100.0)).otherwise(F.lit(0.0)).alias("fraud_pct"),
        "payload_bytes",
        (F.col("payload_bytes") / F.lit(1048576.0)).alias("payload_mib"),
    )
