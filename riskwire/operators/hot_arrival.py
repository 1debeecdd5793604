"""Arrival-order features for very busy accounts, split over many tasks.

In arrival order an account's history is a fold: running totals, the previous
arrival's location and the recent-transaction buffer that late and
future-dated rows prune permanently. Folding a busy account in one task makes
that task the whole job, so such an account is cut into chunks of arrival
sequence (``seq // chunk_seq``) and every chunk is worked on by its own task:

* running count, exact total and previous location come from windows over
  ``(account_id, chunk)`` plus carried prefix totals of the earlier chunks
  (a window over the small per-chunk summary table);
* the buffer is folded in three steps. Entries a chunk appends behave the
  same whatever the buffer held when the chunk started (the cap always drops
  the oldest entries first, and pruning depends only on timestamps), so each
  chunk is first folded from an empty buffer. That fold yields a bounded
  summary: the newest event time, the buffer at the end, and for each size
  ``l`` the running newest event time at the first step where the chunk's
  own entries reached ``l``. From those summaries alone the buffer carried
  into each chunk is worked out chunk after chunk (at most ``cap`` entries
  each), and each chunk is folded again from its carried buffer.

Counts, previous locations, velocity and micro counts equal the sequential
fold exactly, and so does the running total behind the average (``ordered_totals``).
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_CONFIG, MS_PER_HOUR, RuleConfig
from ..functions.numeric import haversine_km
from .buffer import ArrivalBuffer, fold_column_names
from .features import ACCOUNT, arrival_features
from .hot_accounts import HOT_ROWS, split_busy
from .ordered_totals import ordered_totals

# Arrival sequence numbers per chunk of a busy account. The sequence is shared
# by all accounts, so a chunk holds this account's share of the range.
CHUNK_SEQ = 1 << 22

_LOC = ("country", "latitude", "longitude", "timestamp_ms")

_SUMMARY = T.StructType([
    T.StructField(ACCOUNT, T.StringType()),
    T.StructField("_chunk", T.LongType()),
    T.StructField("_k", T.IntegerType()),
    T.StructField("max_ts", T.LongType()),
    T.StructField("first_max", T.ArrayType(T.LongType())),
    T.StructField("end_ts", T.ArrayType(T.LongType())),
    T.StructField("end_amount", T.ArrayType(T.DoubleType())),
])

_CARRIED = T.StructType([
    T.StructField(ACCOUNT, T.StringType()),
    T.StructField("_chunk", T.LongType()),
    T.StructField("_k", T.IntegerType()),
    T.StructField("init_ts", T.ArrayType(T.LongType())),
    T.StructField("init_amount", T.ArrayType(T.DoubleType())),
])


def chunk_column(chunk_seq: int) -> F.Column:
    return F.floor(F.col("seq") / F.lit(int(chunk_seq))).cast("long")


def chunked_history(rows: DataFrame) -> DataFrame:
    """Lifetime count, in-order prior total and previous location per arrival.

    ``rows`` carries ``_chunk``; copies (same ``seq``) must already be gone.
    """
    key = [ACCOUNT, "_chunk"]
    w = Window.partitionBy(*key).orderBy("seq")
    staged = rows.select(
        "*",
        F.row_number().over(w).cast("long").alias("_local_n"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in _LOC],
    )
    summary = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.struct(*[F.col(c) for c in _LOC]), F.col("seq")).alias("_last"),
    )
    across = Window.partitionBy(ACCOUNT).orderBy("_chunk")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *key,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_carry_n"),
        F.lag("_last").over(across).alias("_carry_last"),
    )
    totals = ordered_totals(rows, F.col("_chunk"), ["seq"])
    joined = staged.join(carry, key, "left").join(totals, [ACCOUNT, "seq"])

    n = (F.col("_carry_n") + F.col("_local_n")).cast("long")
    prior_count = n - 1
    prior_sum = F.col("amount_total_prior")
    avg = F.when(prior_count > 0, prior_sum / prior_count.cast("double")).otherwise(F.col("amount"))
    first_local = F.col("_local_n") == 1

    def prev(c: str):
        return F.when(first_local, F.col(f"_carry_last.{c}")).otherwise(F.col(f"_lag_{c}"))

    feats = joined.select(
        *rows.columns,
        n.alias("txn_count_lifetime"),
        prior_count.alias("prior_count"),
        avg.alias("avg_amount_prior"),
        F.when(prior_count > 0, prior_sum).alias("amount_total_prior"),
        *[prev(c).alias(f"prev_{c}") for c in _LOC],
    )
    dt = F.col("timestamp_ms") - F.col("prev_timestamp_ms")
    dist = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    return feats.select(
        "*",
        dt.alias("dt_ms"),
        dist.alias("distance_km"),
        F.when(dt > 0, dist / (dt / F.lit(float(MS_PER_HOUR)))).alias("speed_kmh"),
    )


def chunk_summary(ts: Sequence[int], amount: Sequence[float], window_ms: int, cap: int, micro: float):
    """Fold one chunk from an empty buffer: ``(newest, first_max, end_ts, end_amount)``.

    ``first_max[l - 1]`` is the newest event time seen up to the first step
    where the buffer held ``l`` entries (``None`` if it never did).
    """
    buf = ArrivalBuffer(window_ms, cap, micro)
    first_max: list[int | None] = [None] * cap
    reached = 0
    newest = None
    for t, a in zip(ts, amount):
        newest = t if newest is None or t > newest else newest
        buf.step(t, a)
        while reached < len(buf):
            first_max[reached] = newest
            reached += 1
    return newest, first_max, list(buf.ts), list(buf.amount)


def _summarize(settings: list[tuple[int, int, float]]):
    """Per chunk and setting: fold from an empty buffer and keep its summary."""

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq", kind="stable")
        ts = pdf["timestamp_ms"].tolist()
        amount = pdf["amount"].tolist()
        out = []
        for k, (window_ms, cap, micro) in enumerate(settings):
            newest, first_max, end_ts, end_amount = chunk_summary(ts, amount, window_ms, cap, micro)
            out.append((pdf[ACCOUNT].iloc[0], int(pdf["_chunk"].iloc[0]), k, newest,
                        first_max, end_ts, end_amount))
        return pd.DataFrame(out, columns=[f.name for f in _SUMMARY.fields])

    return summarize


def carry_through(state_ts: list[int], state_amount: list[float], window_ms: int, cap: int,
                  max_ts: int, first_max: Sequence[int | None], end_ts: Sequence[int],
                  end_amount: Sequence[float]) -> tuple[list[int], list[float]]:
    """The buffer after a chunk, from the buffer before it and the chunk's summary.

    A carried entry survives iff it is not pruned by the chunk's newest time
    and, at the first step where the chunk's own entries numbered ``l`` (for
    every ``l``), fewer than ``cap`` entries were newer than it: the carried
    newer entries still unpruned at that step plus those ``l``.
    """
    kept_ts: list[int] = []
    kept_amount: list[float] = []
    n = len(state_ts)
    for i in range(n):
        t = state_ts[i]
        if t < max_ts - window_ms:
            continue
        newer = state_ts[i + 1:]
        evicted = False
        for size, newest in enumerate(first_max, start=1):
            if newest is None:
                break
            alive = sum(1 for u in newer if u >= newest - window_ms)
            if alive + size >= cap:
                evicted = True
                break
        if not evicted:
            kept_ts.append(t)
            kept_amount.append(state_amount[i])
    merged_ts = (kept_ts + list(end_ts))[-cap:]
    merged_amount = (kept_amount + list(end_amount))[-cap:]
    return merged_ts, merged_amount


def _carry(settings: list[tuple[int, int, float]]):
    """Per account and setting: the buffer each chunk starts from, chunk by chunk."""

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_chunk", kind="stable")
        k = int(pdf["_k"].iloc[0])
        window_ms, cap, _ = settings[k]
        state_ts: list[int] = []
        state_amount: list[float] = []
        account = pdf[ACCOUNT].iloc[0]
        out = []
        for chunk, max_ts, first_max, end_ts, end_amount in zip(
                pdf["_chunk"].tolist(), pdf["max_ts"].tolist(), pdf["first_max"].tolist(),
                pdf["end_ts"].tolist(), pdf["end_amount"].tolist()):
            out.append((account, int(chunk), k, list(state_ts), list(state_amount)))
            first = [None if v is None or pd.isna(v) else int(v) for v in first_max]
            state_ts, state_amount = carry_through(
                state_ts, state_amount, window_ms, cap, int(max_ts), first,
                [int(v) for v in end_ts], [float(v) for v in end_amount])
        return pd.DataFrame(out, columns=[f.name for f in _CARRIED.fields])

    return carry


def _refold(settings: list[tuple[int, int, float]]):
    """Per chunk: fold every setting from its carried buffer."""

    def refold(rows: pd.DataFrame, carried: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("seq", kind="stable")
        init = {int(r["_k"]): r for _, r in carried.iterrows()}
        out = {ACCOUNT: rows[ACCOUNT].to_numpy(), "seq": rows["seq"].to_numpy()}
        ts = rows["timestamp_ms"].tolist()
        amount = rows["amount"].tolist()
        for k, (window_ms, cap, micro) in enumerate(settings):
            start = init.get(k)
            buf = ArrivalBuffer(window_ms, cap, micro,
                                [] if start is None else [int(v) for v in start["init_ts"]],
                                [] if start is None else [float(v) for v in start["init_amount"]])
            vel, mic, size = [], [], []
            for t, a in zip(ts, amount):
                v, m = buf.step(t, a)
                vel.append(v)
                mic.append(m)
                size.append(len(buf))
            names = fold_column_names(k)
            out[names[0]], out[names[1]], out[names[2]] = vel, mic, size
        return pd.DataFrame(out)

    return refold


def chunk_summaries(rows: DataFrame, settings: Sequence[tuple[int, int, float]]) -> DataFrame:
    """Per account, chunk and setting: what the chunk does to the buffer it starts from."""
    narrow = rows.select(ACCOUNT, "_chunk", "seq", "timestamp_ms", "amount")
    return narrow.groupBy(ACCOUNT, "_chunk").applyInPandas(_summarize(list(settings)), _SUMMARY)


def chunked_arrival_fold(rows: DataFrame, settings: Sequence[tuple[int, int, float]]) -> DataFrame:
    """``account_id, seq`` and the buffer-fold columns per setting, chunk by chunk.

    ``rows`` carries ``_chunk``; copies (same ``seq``) must already be gone.
    Each Python group holds one chunk's four narrow columns, or one account's
    per-chunk summaries (bounded by ``cap`` values per chunk and setting).
    """
    settings = list(settings)
    narrow = rows.select(ACCOUNT, "_chunk", "seq", "timestamp_ms", "amount")
    carried = chunk_summaries(rows, settings).groupBy(ACCOUNT, "_k").applyInPandas(_carry(settings), _CARRIED)
    fields = [T.StructField(ACCOUNT, T.StringType()), T.StructField("seq", T.LongType())]
    for k in range(len(settings)):
        fields += [T.StructField(name, T.IntegerType()) for name in fold_column_names(k)]
    return (
        narrow.groupBy(ACCOUNT, "_chunk")
        .cogroup(carried.groupBy(ACCOUNT, "_chunk"))
        .applyInPandas(_refold(settings), T.StructType(fields))
    )


def chunked_arrival_features(txns: DataFrame, cfg: RuleConfig = DEFAULT_CONFIG, chunk_seq: int = CHUNK_SEQ,
                             extra_settings: Sequence[tuple[int, int, float]] = ()) -> DataFrame:
    """Arrival-order (``seq``) history features computed per (account, chunk)."""
    rows = txns.withColumn("_chunk", chunk_column(chunk_seq))
    w = Window.partitionBy(ACCOUNT, "_chunk").orderBy("seq")
    dup = F.lag("seq").over(w) == F.col("seq")
    rows = rows.withColumn("_copy", dup).where(~F.coalesce(F.col("_copy"), F.lit(False))).drop("_copy")
    history = chunked_history(rows)
    folded = chunked_arrival_fold(rows, [cfg.fold_key, *extra_settings])
    return history.join(folded, [ACCOUNT, "seq"]).drop("_chunk")


def skew_aware_arrival_features(txns: DataFrame, cfg: RuleConfig = DEFAULT_CONFIG, hot_rows: int | None = HOT_ROWS,
                                chunk_seq: int = CHUNK_SEQ,
                                extra_settings: Sequence[tuple[int, int, float]] = ()) -> DataFrame:
    """Arrival-order features: one fold per account, chunked folds for busy ones.

    Rows are taken in ``seq`` order and rows stored twice count once.
    ``hot_rows=None`` skips the split.
    """
    if hot_rows is None:
        return arrival_features(txns, cfg, order=("seq",), copy_key="seq", extra_settings=extra_settings)
    rest, busy = split_busy(txns, hot_rows)
    normal = arrival_features(rest, cfg, order=("seq",), copy_key="seq", extra_settings=extra_settings)
    if busy is None:
        return normal
    split = chunked_arrival_features(busy, cfg, chunk_seq, extra_settings)
    return normal.unionByName(split.select(*normal.columns))
