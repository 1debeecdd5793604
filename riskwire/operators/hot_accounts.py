"""Event-time features for very busy accounts, split over many tasks.

A window partitioned by account puts all of an account's rows in one task.
For an account holding a large share of the table that task is the whole
job. Here such an account is cut into event-time buckets of ``bucket_ms``:

* each bucket is its own window partition ``(account_id, bucket)``;
* a per-bucket summary (row count, last row) is pre-aggregated and turned into
  carried counts and the previous bucket's last row by a window over the
  small summary table;
* rows in the last ``velocity_window_ms`` of a bucket are also sent to the
  next bucket as context rows, so trailing counts there see every row they
  need (``bucket_ms >= velocity_window_ms`` keeps it to one extra copy for a
  fraction ``velocity_window_ms / bucket_ms`` of the rows).

The running total behind the average equals in-order addition to the last bit
(``ordered_totals``), so an account's size changes no value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, MS_PER_HOUR, RuleConfig
from ..functions.numeric import haversine_km
from .features import ACCOUNT, event_time_features
from .ordered_totals import ordered_totals

# Accounts with more rows than this are split by event-time bucket.
HOT_ROWS = 2_000_000
# Bucket width; must be at least the trailing window.
BUCKET_MS = 3_600_000
# Busy accounts are broadcast to split the table only if there can be no more than this many.
MAX_BROADCAST_ACCOUNTS = 1_000_000

_LOC = ("country", "latitude", "longitude", "timestamp_ms")


def hot_accounts(txns: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Accounts with more than ``hot_rows`` rows (a partially aggregated count)."""
    counts = txns.groupBy(ACCOUNT).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") > hot_rows).select(ACCOUNT)


def split_busy(txns: DataFrame, hot_rows: int = HOT_ROWS) -> tuple[DataFrame, DataFrame | None]:
    """The rows of normal accounts, and those of accounts with more than ``hot_rows`` rows.

    No account can be busier than the table, so a table of at most ``hot_rows``
    rows needs no count per account; nor can there be more than ``rows / hot_rows``
    busy accounts, which bounds what is broadcast. Rows without an account are normal.
    """
    rows = txns.count()
    if rows <= hot_rows:
        return txns, None
    hot = hot_accounts(txns, hot_rows).where(F.col(ACCOUNT).isNotNull())
    if rows // max(hot_rows, 1) <= MAX_BROADCAST_ACCOUNTS:
        hot = F.broadcast(hot)
    return txns.join(hot, ACCOUNT, "left_anti"), txns.join(hot, ACCOUNT, "left_semi").select(*txns.columns)


def bucketed_features(txns: DataFrame, cfg: RuleConfig = DEFAULT_CONFIG, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Event-time history features computed per (account, time bucket)."""
    window_ms = int(cfg.velocity_window_ms)
    cap = int(cfg.buffer_cap)
    if bucket_ms < window_ms:
        raise ValueError("bucket_ms must be at least the trailing window")
    bucket = F.floor(F.col("timestamp_ms") / F.lit(bucket_ms)).cast("long")
    near_end = F.col("timestamp_ms") >= (bucket + 1) * F.lit(bucket_ms) - F.lit(window_ms)
    targets = F.when(near_end, F.array(
        F.struct(bucket.alias("b"), F.lit(False).alias("ctx")),
        F.struct((bucket + 1).alias("b"), F.lit(True).alias("ctx")),
    )).otherwise(F.array(F.struct(bucket.alias("b"), F.lit(False).alias("ctx"))))
    rows = txns.select("*", F.explode(targets).alias("_t")).select(
        "*", F.col("_t.b").alias("_bucket"), F.col("_t.ctx").alias("_ctx")
    ).drop("_t")

    key = [ACCOUNT, "_bucket"]
    order = ["timestamp_ms", "seq"]
    w = Window.partitionBy(*key).orderBy(*order)
    dup = F.lag("seq").over(w) == F.col("seq")
    rows = rows.withColumn("_copy", dup).where(~F.coalesce(F.col("_copy"), F.lit(False))).drop("_copy")

    real = (~F.col("_ctx")).cast("int")
    micro = (F.col("amount") < F.lit(float(cfg.micro_amount))).cast("int")
    before_w = Window.partitionBy(*key).orderBy("timestamp_ms").rangeBetween(Window.unboundedPreceding, -(window_ms + 1))
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    staged = rows.select(
        "*",
        F.row_number().over(w).alias("_pos"),
        F.sum(real).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_local_n"),
        F.coalesce(F.sum(micro).over(prior), F.lit(0)).alias("_micro_prior"),
        F.coalesce(F.sum(micro).over(w.rowsBetween(-cap, -1)), F.lit(0)).alias("_micro_last"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in _LOC],
    ).select(
        "*",
        F.count(F.lit(1)).over(before_w).alias("_before"),
        F.coalesce(F.sum(micro).over(before_w), F.lit(0)).alias("_micro_before"),
    ).where(~F.col("_ctx"))

    summary = staged.groupBy(*key).agg(
        F.max("_local_n").alias("_n"),
        F.max_by(F.struct(*[F.col(c) for c in _LOC]), F.struct(*[F.col(c) for c in order])).alias("_last"),
    )
    across = Window.partitionBy(ACCOUNT).orderBy("_bucket")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *key,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_carry_n"),
        F.lag("_last").over(across).alias("_carry_last"),
    )
    joined = staged.join(carry, key, "left").join(ordered_totals(txns, bucket, order), [ACCOUNT, "seq"])

    n = (F.col("_carry_n") + F.col("_local_n")).cast("long")
    prior_count = n - 1
    prior_sum = F.col("amount_total_prior")
    avg = F.when(prior_count > 0, prior_sum / prior_count.cast("double")).otherwise(F.col("amount"))
    first_local = F.col("_lag_timestamp_ms").isNull()

    def prev(c: str):
        return F.when(first_local, F.col(f"_carry_last.{c}")).otherwise(F.col(f"_lag_{c}"))

    uncapped = F.col("_pos") - 1 - F.col("_before")
    feats = joined.select(
        *[c for c in txns.columns],
        n.alias("txn_count_lifetime"),
        prior_count.alias("prior_count"),
        avg.alias("avg_amount_prior"),
        F.when(prior_count > 0, prior_sum).alias("amount_total_prior"),
        prev("country").alias("prev_country"),
        prev("latitude").alias("prev_latitude"),
        prev("longitude").alias("prev_longitude"),
        prev("timestamp_ms").alias("prev_timestamp_ms"),
        F.least(uncapped, F.lit(cap)).cast("int").alias("velocity"),
        F.when(uncapped <= cap, F.col("_micro_prior") - F.col("_micro_before"))
        .otherwise(F.col("_micro_last")).cast("int").alias("micro_count"),
    )
    dt = F.col("timestamp_ms") - F.col("prev_timestamp_ms")
    dist = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    return feats.select(
        "*",
        dt.alias("dt_ms"),
        dist.alias("distance_km"),
        F.when(dt > 0, dist / (dt / F.lit(float(MS_PER_HOUR)))).alias("speed_kmh"),
    )


def skew_aware_features(txns: DataFrame, cfg: RuleConfig = DEFAULT_CONFIG, hot_rows: int = HOT_ROWS,
                        bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Event-time features: one window per normal account, one per bucket of busy ones."""
    rest, busy = split_busy(txns, hot_rows)
    normal = event_time_features(rest, cfg)
    if busy is None:
        return normal
    return normal.unionByName(bucketed_features(busy, cfg, bucket_ms).select(*normal.columns))
