"""Jobs that close gaps in the scores table: repaired dead letters and records never scored.

Both score few records, but with the full history of their accounts. Only those
accounts' records are scored, and of the results only the rows asked for are kept.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, RuleConfig
from ..operators.hot_arrival import skew_aware_arrival_features
from ..operators.scoring import OFFSET_BITS, conform_scored, score_features
from ..schemas import SCORED_COLUMNS
from ..session import run_dir
from ..sources.catalog import append_scores
from ..sources.records import distinct_records, typed_fields, with_repaired_numbers, with_validation
from ..streaming.pipeline import alert_records
from .jobs import parse_once

# Above the bits of partition and offset in an arrival number: repaired records come after all others.
_LATE_BIT = 62


def _score_asked(records: DataFrame, cfg: RuleConfig, clock: Column | None) -> DataFrame:
    """Score the records whose ``late`` or ``asked`` flag is set, on the history of their accounts.

    Records are ordered by ``late``, partition and offset.
    """
    accounts = records.where("asked").select("account_id").distinct()
    history = records.join(accounts, "account_id", "left_semi")
    arrival = F.shiftleft(F.col("late").cast("long"), _LATE_BIT) + F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS) + F.col("offset")
    feats = skew_aware_arrival_features(history.withColumn("seq", arrival), cfg).where("asked")
    return conform_scored(score_features(feats, cfg, clock), keep=["partition", "offset"])


def _deliver(scored: DataFrame, out_root: str, table: str | None, batch_id: str) -> DataFrame:
    """Write scored rows and the alert records among them, and append the rows to a catalog table."""
    spark = scored.sparkSession
    path = posixpath.join(out_root, "scores")
    scored.write.mode("overwrite").parquet(path)
    written = spark.read.schema(scored.schema).parquet(path)
    alert_records(written).write.mode("overwrite").text(posixpath.join(out_root, "alerts"))
    if table is not None:
        append_scores(written, table, batch_id)
    return written


def replay_dead_letters(spark: SparkSession, raw: DataFrame, out_root: str, table: str | None = None,
                        cfg: RuleConfig = DEFAULT_CONFIG, clock: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Score dead letters whose numbers were sent as text, and keep the rest set aside.

    Repaired records are scored as if they arrived after all valid ones, in their own
    order, so no earlier score changes. Returns the scored rows (``partition``,
    ``offset`` and the 24 scored columns) and the dead letters that remain, key and value intact.
    Under ``out_root`` lie the scores, their alert records and the remaining dead letters; with ``table``, the scores are
    also appended to that catalog table.
    """
    dead = with_validation(raw).where("error_kind is not null").select("partition", "offset", "key", "value", "_f")
    checked = with_repaired_numbers(dead.dropDuplicates(["partition", "offset"]))
    remaining = posixpath.join(out_root, "dead_letters")
    checked.where("error_kind is not null").select("partition", "offset", "key", "value", "error").write.mode("overwrite").parquet(remaining)
    repaired = checked.where("error_kind is null").select("partition", "offset", *typed_fields(F.col("_f")), F.lit(True).alias("late"))
    records = parse_once(raw).withColumn("late", F.lit(False)).unionByName(repaired)
    scored = _deliver(_score_asked(records.withColumn("asked", F.col("late")), cfg, clock), out_root, table, f"replay {out_root}")
    return scored, spark.read.parquet(remaining)


def backfill_scores(spark: SparkSession, raw: DataFrame, scores: DataFrame, out_root: str, table: str | None = None,
                    cfg: RuleConfig = DEFAULT_CONFIG, clock: Column | None = None) -> DataFrame:
    """Score the transactions of the topic that ``scores`` lacks; returns the new rows.

    Each missing ``transaction_id`` gives one row, that of its first record. All valid
    records count as history. Records without a ``transaction_id`` can't be matched with stored rows; they are written to
    ``set_aside`` under ``out_root``, beside the new scores and their alert records. With ``table``,
    the new rows are appended to that catalog table, after which a second run finds nothing missing.
    """
    parsed = parse_once(raw)
    known = F.coalesce(F.col("transaction_id"), F.lit("")) != ""
    parsed.where(~known).write.mode("overwrite").parquet(posixpath.join(out_root, "set_aside"))
    missing = (parsed.where(known).select("transaction_id", "partition", "offset")
               .join(scores.select("transaction_id").distinct(), "transaction_id", "left_anti")
               .groupBy("transaction_id").agg(F.min(F.struct("partition", "offset")).alias("first")))
    # Written, so that Spark knows how few they are and leaves all other records in place.
    path = run_dir(spark, "missing")
    missing.select("first.partition", "first.offset", F.lit(True).alias("asked")).write.parquet(path)
    first = spark.read.parquet(path)
    records = parsed.join(first, ["partition", "offset"], "left").withColumns(
        {"asked": F.coalesce("asked", F.lit(False)), "late": F.lit(False)})
    return _deliver(_score_asked(records, cfg, clock), out_root, table, f"backfill {out_root}").select(*SCORED_COLUMNS)
