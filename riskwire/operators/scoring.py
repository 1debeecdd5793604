"""Scoring a transaction table: features, rules and the fixed output layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_CONFIG, RuleConfig
from ..schemas import ALERT_COLUMNS, SCORED_FIELDS
from ..sources.tables import flatten_location, scoreable
from .features import event_time_features
from .hot_accounts import HOT_ROWS, skew_aware_features
from .hot_arrival import CHUNK_SEQ, skew_aware_arrival_features
from .rules import apply_rules


# Bits of an arrival number that hold a record's offset; its partition is above them.
OFFSET_BITS = 44


def wall_clock_ms() -> Column:
    """Scoring time in epoch milliseconds."""
    return F.unix_millis(F.current_timestamp())


def _default(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.DoubleType):
        return F.lit(0.0)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.ArrayType):
        return F.array().cast(dtype)
    raise TypeError(f"no default for {dtype}")


def conform_scored(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Exactly the 24 scored columns, in order, never null.

    Missing columns and nulls get ``""``, ``0.0``, ``0``, ``false`` or ``[]``;
    other columns are dropped except those named in ``keep``, which lead.
    """
    present = set(df.columns)
    cols = [F.col(k) for k in keep]
    for name, dtype in SCORED_FIELDS:
        value = F.col(name).cast(dtype) if name in present else F.lit(None).cast(dtype)
        cols.append(F.coalesce(value, _default(dtype)).alias(name))
    return df.select(*cols)


def alerts(scored: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flagged rows with the 15 alert columns. Filter after scoring, never before."""
    return scored.where(F.col("fraud_detected")).select(*keep, *ALERT_COLUMNS)


def score_features(features: DataFrame, cfg: RuleConfig = DEFAULT_CONFIG,
                   clock: Column | None = None) -> DataFrame:
    """Rules, score, reasons and detection time on top of feature columns."""
    scored = apply_rules(features, cfg)
    return scored.withColumn("detection_ts", clock if clock is not None else wall_clock_ms())


def prepare_table(txns: DataFrame) -> DataFrame:
    """Flatten the transaction table and keep the rows the scorer can use."""
    flat = flatten_location(txns) if "location" in txns.columns else txns
    return scoreable(flat)


def score_transactions(txns: DataFrame, cfg: RuleConfig = DEFAULT_CONFIG,
                       clock: Column | None = None, hot_rows: int | None = HOT_ROWS) -> DataFrame:
    """Score every transaction with its account history in event-time order.

    Each account is ordered by ``(timestamp_ms, seq)``; rows stored twice
    count once, redeliveries are scored as their own rows. Accounts with more
    than ``hot_rows`` rows are split over many tasks by event-time bucket
    (``hot_accounts``); ``hot_rows=None`` keeps every account in one window
    partition. Output: ``seq`` plus the 24 scored columns, one row per
    usable input row.
    """
    rows = prepare_table(txns)
    if hot_rows is None:
        feats = event_time_features(rows, cfg, order=("timestamp_ms", "seq"), copy_key="seq")
    else:
        feats = skew_aware_features(rows, cfg, hot_rows=hot_rows)
    return conform_scored(score_features(feats, cfg, clock), keep=["seq"])


def score_transactions_arrival(txns: DataFrame, cfg: RuleConfig = DEFAULT_CONFIG,
                               clock: Column | None = None, hot_rows: int | None = HOT_ROWS) -> DataFrame:
    """Score every transaction in arrival (``seq``) order, as the live stream does.

    Late and future-dated rows shape the history exactly as they did live:
    the previous location is the previous arrival's and the recent buffer is
    pruned permanently. Accounts with more than ``hot_rows`` rows are folded
    in chunks of arrival sequence over many tasks (``hot_arrival``).
    """
    feats = skew_aware_arrival_features(prepare_table(txns), cfg, hot_rows=hot_rows)
    return conform_scored(score_features(feats, cfg, clock), keep=["seq"])


def score_records(parsed: DataFrame, cfg: RuleConfig = DEFAULT_CONFIG,
                  clock: Column | None = None, hot_rows: int | None = HOT_ROWS,
                  chunk_offsets: int = CHUNK_SEQ) -> DataFrame:
    """Score parsed topic records in (partition, offset) order.

    Accounts with more than ``hot_rows`` records are folded in chunks of
    ``chunk_offsets`` offsets over many tasks. Output: ``partition, offset`` plus
    the 24 scored columns.
    """
    arrival = F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS) + F.col("offset")
    feats = skew_aware_arrival_features(parsed.withColumn("seq", arrival), cfg, hot_rows, chunk_offsets)
    return conform_scored(score_features(feats, cfg, clock), keep=["partition", "offset"])
