"""Batch jobs: publishing, table scoring, health checks and attack backtests."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, RuleConfig
from ..functions.jsonfmt import json_object
from ..operators.backtest import attack_bursts, canary_check, detection_check
from ..operators.offsets import consumer_lag
from ..operators.reports import grade, pattern_counts, traffic_summary
from ..operators.scoring import alerts, score_records, score_transactions_arrival
from ..schemas import ALERT_COLUMNS, SCORED_COLUMNS
from ..session import run_dir
from ..sources.catalog import append_scores, create_scores_table
from ..sources.records import parse_transactions
from ..sources.tables import rejected_transactions

# Header values written with every published record.
SOURCE_NAME = "transaction-generator"
SCHEMA_VERSION = "1.0"


def published_value_columns(txns: DataFrame) -> list[str]:
    """The 20 value fields: table columns minus location and seq, then location's four."""
    return [c for c in txns.columns if c not in ("location", "seq")] + ["country", "city", "latitude", "longitude"]


def to_records(txns: DataFrame) -> DataFrame:
    """Transactions as keyed topic records: key, JSON value and headers."""
    loc = {n: F.col(f"location.{n}") for n in ("country", "city", "latitude", "longitude")}
    flat = txns.select(*[c for c in txns.columns if c not in ("location",)], *[v.alias(k) for k, v in loc.items()])
    value_cols = published_value_columns(txns)
    headers = F.array(
        F.struct(F.lit("fraud_pattern").alias("key"), F.col("fraud_pattern").alias("value")),
        F.struct(F.lit("source").alias("key"), F.lit(SOURCE_NAME).alias("value")),
        F.struct(F.lit("schema_version").alias("key"), F.lit(SCHEMA_VERSION).alias("value")),
    )
    return flat.select(
        F.col("account_id").alias("key"),
        json_object(value_cols).alias("value"),
        headers.alias("headers"),
        "is_fraud",
        "fraud_pattern",
    )


def publish_records_job(spark: SparkSession, txns: DataFrame, target: str | None = None,
                        fmt: str = "parquet", options: dict | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Publish the table as topic records and report traffic totals.

    With ``fmt="kafka"`` records go to the topic in ``options`` with an
    idempotent, acks=all producer and LZ4 batches. A retried send neither loses nor
    repeats a record, but a Spark task that runs again sends its records again. With
    a file format the records overwrite ``target``, so a retried job replaces its
    output; the totals then come from the written records and are kept beside them, in
    ``<target>-traffic`` and ``<target>-patterns``. Returns (records, traffic
    summary, pattern counts).
    """
    records = to_records(txns)
    if target is not None or fmt == "kafka":
        out = records.select("key", "value", "headers")
        if fmt == "kafka":
            opts = {
                "kafka.acks": "all",
                "kafka.enable.idempotence": "true",
                "kafka.compression.type": "lz4",
                **(options or {}),
            }
            out.write.format("kafka").options(**opts).save()
        else:
            out.write.mode("overwrite").format(fmt).options(**(options or {})).save(target)
            written = spark.read.format(fmt).schema(out.schema).load(target)
            labelled = written.select("value", (F.get_json_object("value", "$.is_fraud") == "true").alias("is_fraud"),
                                      F.col("headers")[0]["value"].alias("fraud_pattern"))
            totals = []
            for name, total in (("traffic", traffic_summary(labelled)), ("patterns", pattern_counts(labelled))):
                total.write.mode("overwrite").parquet(f"{target}-{name}")
                totals.append(spark.read.parquet(f"{target}-{name}"))
            return written, *totals
    return records.select("key", "value", "headers"), traffic_summary(records), pattern_counts(records)


def score_table_job(spark: SparkSession, txns: DataFrame, out_root: str,
                    cfg: RuleConfig = DEFAULT_CONFIG, clock: Column | None = None) -> dict[str, str]:
    """Score the stored transaction table in arrival order and write its outputs.

    Writes the scores table (24 columns, Parquet) and the alert records
    (15-field JSON) under ``out_root``, overwriting a previous run's. Rows
    lacking a required field get no score and are written to ``rejects``. The scored rows are checkpointed
    to the table first, and alerts are derived from the written table, so
    scoring runs once.
    """
    scores_path = posixpath.join(out_root, "scores")
    alerts_path = posixpath.join(out_root, "alerts")
    scored = score_transactions_arrival(txns, cfg, clock)
    scored.select(*SCORED_COLUMNS).write.mode("overwrite").parquet(scores_path)
    table = spark.read.parquet(scores_path)
    alerts(table).select(F.to_json(F.struct(*[F.col(c) for c in ALERT_COLUMNS])).alias("value")) \
        .write.mode("overwrite").text(alerts_path)
    rejects_path = posixpath.join(out_root, "rejects")
    rejected_transactions(txns).write.mode("overwrite").parquet(rejects_path)
    return {"scores": scores_path, "alerts": alerts_path, "rejects": rejects_path}


def load_scores_table_job(spark: SparkSession, scores: DataFrame, table: str, resume: bool = False) -> DataFrame:
    """Load scored rows into the catalog table ``database.table``, one batch per UTC day of scoring.

    With ``resume`` the table keeps its rows, and days that it holds already add nothing.
    Returns the table's rows.
    """
    create_scores_table(spark, table, resume=resume)
    day_ms = 86_400_000
    days = scores.select(F.floor(F.col("detection_ts") / day_ms).alias("day")).distinct().orderBy("day").collect()
    for (day,) in days:
        # A range of the stored column, so that other days' row groups are skipped.
        batch = scores.where((F.col("detection_ts") >= day * day_ms) & (F.col("detection_ts") < (day + 1) * day_ms))
        append_scores(batch, table, f"day-{day}")
    return spark.table(table)


def parse_once(raw: DataFrame) -> DataFrame:
    """The valid records of ``parse_transactions``, written so that several reports can read them without parsing again.

    Records stay where they are. Only their places in the topic move, to find those stored more than once, of which one is kept.
    """
    spark = raw.sparkSession
    path, copied = run_dir(spark, "parsed"), run_dir(spark, "copied")
    parse_transactions(raw, dedupe=False).write.parquet(path)
    parsed = spark.read.parquet(path)
    parsed.groupBy(F.col("partition").alias("p"), F.col("offset").alias("o")).agg(F.count("*").alias("n")).where("n > 1").select("p", "o").write.parquet(copied)
    places = spark.read.parquet(copied)
    same = F.col("partition").eqNullSafe(F.col("p")) & F.col("offset").eqNullSafe(F.col("o"))
    return parsed.join(places, same, "left_anti").unionByName(parsed.join(places, same, "left_semi").distinct())


def stage_counts(raw: DataFrame, cfg: RuleConfig = DEFAULT_CONFIG, parsed: DataFrame | None = None) -> DataFrame:
    """Rows per stage of the flow; an empty stage warns, except dead letters.

    ``parsed`` are the valid records (``parse_once``); what they lack of all records are dead letters.
    """
    parsed = parse_once(raw) if parsed is None else parsed

    def rows(counted: DataFrame, **signs: int) -> DataFrame:
        n = counted.agg(F.count(F.lit(1)).alias("n"))
        return n.select(F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), (F.col("n") * sign).alias("rows")) for s, sign in signs.items()])).alias("s"))

    alerted = score_records(parsed, cfg, F.lit(0).cast("long")).where("fraud_detected")
    parts = (rows(raw.select("partition", "offset").distinct(), raw=1, dead_letters=1)
             .unionByName(rows(parsed, enriched=1, dead_letters=-1)).unionByName(rows(alerted, alerts=1)))
    status = F.when((F.col("rows") > 0) | (F.col("stage") == "dead_letters"), F.lit("PASS")).otherwise(F.lit("WARN"))
    return parts.groupBy("s.stage").agg(F.sum("s.rows").alias("rows")).withColumn("status", status)


def scoring_backlog(parsed: DataFrame, scores: DataFrame) -> DataFrame:
    """Valid records whose transaction is not yet in the scores table, graded.

    The scores side is reduced to distinct ids (map-side) before the anti
    join; a hot id on the records side is split by adaptive skew handling.
    """
    scored_ids = scores.select("transaction_id").distinct()
    waiting = parsed.join(scored_ids, "transaction_id", "left_anti")
    backlog = waiting.agg(F.count(F.lit(1)).alias("backlog"))
    return backlog.select("backlog", grade(F.col("backlog")).alias("status"))


def e2e_health_check(spark: SparkSession, raw: DataFrame, scores: DataFrame, commits: DataFrame,
                     txns: DataFrame | None = None, group_id: str = "risk-scorer",
                     cfg: RuleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Data checks of a scoring run, each graded PASS, WARN or FAIL.

    stage rows (raw, enriched, alerts, dead letters), the scoring backlog,
    the scorer group's consumer lag, alerts present in the scores table, and
    the canary: a known-fraud payment added to the transactions must come
    out flagged with score 0.55.
    """
    parsed = parse_once(raw)
    stages = stage_counts(raw, cfg, parsed).select(
        F.concat(F.lit("stage:"), F.col("stage")).alias("check"), F.col("rows").cast("double").alias("value"), "status"
    )
    backlog = scoring_backlog(parsed, scores).select(
        F.lit("scoring_backlog").alias("check"), F.col("backlog").cast("double").alias("value"), "status"
    )
    # A group without commits has read nothing that anyone can tell: that fails.
    lag = consumer_lag(raw, commits).where(F.col("group_id") == group_id).agg(
        F.max("lag").cast("double").alias("value"), F.coalesce(F.max("status"), F.lit("FAIL")).alias("status")
    ).select(F.lit("consumer_lag").alias("check"), "value", "status")
    stored_alerts = scores.agg(F.count_if(F.col("fraud_detected")).alias("n")).select(
        F.lit("alerts_present").alias("check"), F.col("n").cast("double").alias("value"),
        F.when(F.col("n") > 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )
    parts = [stages, backlog, lag, stored_alerts]
    if txns is not None:
        canary = canary_check(txns, cfg, F.lit(0).cast("long")).select(
            F.lit("canary_flagged").alias("check"), F.col("risk_score").alias("value"),
            F.when(F.col("fraud_detected") & (F.col("risk_score") == F.lit(0.55)), F.lit("PASS"))
            .otherwise(F.lit("FAIL")).alias("status"),
        )
        parts.append(canary)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def attack_backtest_job(txns: DataFrame, cfg: RuleConfig = DEFAULT_CONFIG, every: int = 200,
                        seed: int = 0) -> DataFrame:
    """Inject labelled attack bursts, score the result in arrival order, and
    report expected, detected and missed injected transactions per pattern."""
    base, bursts = attack_bursts(txns, every=every, seed=seed)
    scored = score_transactions_arrival(base.unionByName(bursts), cfg, F.lit(0).cast("long"))
    return detection_check(bursts, alerts(scored))
