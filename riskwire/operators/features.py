"""Per-account history features: the inputs of the scoring rules.

Two providers give the same feature columns:

* ``event_time_features`` orders each account by ``(timestamp_ms, seq)`` and
  is pure window aggregates: a running count and sum, ``lag`` for the previous
  location, and trailing counts from cumulative counts minus a range-frame
  count. Every window shares one ``partitionBy(account_id)`` so the plan has
  one shuffle and one sort, and nothing leaves the JVM.
* ``arrival_features`` orders by arrival (``seq``, or partition and offset)
  for the running totals and the previous location, and takes ``velocity``
  and ``micro_count`` from the arrival-order buffer fold, which late and
  future-dated rows prune permanently.

Feature columns: ``txn_count_lifetime``, ``prior_count``, ``avg_amount_prior``,
``prev_country``, ``prev_latitude``, ``prev_longitude``, ``prev_timestamp_ms``,
``dt_ms``, ``distance_km``, ``speed_kmh``, ``velocity``, ``micro_count``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_CONFIG, MS_PER_HOUR, RuleConfig
from ..functions.numeric import haversine_km
from .buffer import fold_column_names, make_partition_fold

ACCOUNT = "account_id"


def drop_stored_copies(df: DataFrame, order: Sequence[str], copy_key: str) -> DataFrame:
    """Drop rows stored twice, inside the account window.

    Copies share ``copy_key`` (and every other column), so they sit next to
    each other in the account's order; comparing with ``lag`` removes them in
    the same shuffle and sort the features use, instead of a separate
    ``distinct`` over all columns.
    """
    w = Window.partitionBy(ACCOUNT).orderBy(*order)
    dup = F.lag(copy_key).over(w) == F.col(copy_key)
    return df.withColumn("_copy", dup).where(~F.coalesce(F.col("_copy"), F.lit(False))).drop("_copy")


def _lifetime_and_previous(df: DataFrame, order: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(ACCOUNT).orderBy(*order)
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    n = F.row_number().over(w).cast("long")
    sum_prior = F.sum("amount").over(prior)
    return df.select(
        "*",
        n.alias("txn_count_lifetime"),
        sum_prior.alias("_sum_prior"),
        F.lag("country").over(w).alias("prev_country"),
        F.lag("latitude").over(w).alias("prev_latitude"),
        F.lag("longitude").over(w).alias("prev_longitude"),
        F.lag("timestamp_ms").over(w).alias("prev_timestamp_ms"),
    )


def _derived(df: DataFrame) -> DataFrame:
    """Average and travel-leg columns computed from the window outputs."""
    prior_count = F.col("txn_count_lifetime") - 1
    avg_prior = F.coalesce(F.try_divide(F.col("_sum_prior"), prior_count.cast("double")), F.col("amount"))
    dt = F.col("timestamp_ms") - F.col("prev_timestamp_ms")
    dist = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    speed = F.when(dt > 0, dist / (dt / F.lit(float(MS_PER_HOUR))))
    return df.select(
        "*",
        prior_count.alias("prior_count"),
        avg_prior.alias("avg_amount_prior"),
        dt.alias("dt_ms"),
        dist.alias("distance_km"),
        speed.alias("speed_kmh"),
    ).withColumnRenamed("_sum_prior", "amount_total_prior")


def trailing_counts(df: DataFrame, cfg: RuleConfig = DEFAULT_CONFIG,
                    order: Sequence[str] = ("timestamp_ms", "seq")) -> DataFrame:
    """``velocity`` and ``micro_count`` in event-time order, without arrays.

    For the row at position i (1-based) with time t, the earlier rows inside
    the window are a suffix of the account's order, so their number is
    ``(i - 1) - #rows with timestamp < t - window`` (a range frame). Capped
    at ``cap``. Micro payments among them come the same way, except that when
    more than ``cap`` rows qualify only the latest ``cap`` count, which is a
    plain ``rowsBetween(-cap, -1)`` sum, since all of those then qualify.
    """
    cap = int(cfg.buffer_cap)
    w = Window.partitionBy(ACCOUNT).orderBy(*order)
    before_w = (
        Window.partitionBy(ACCOUNT)
        .orderBy(order[0])
        .rangeBetween(Window.unboundedPreceding, -(int(cfg.velocity_window_ms) + 1))
    )
    micro = (F.col("amount") < F.lit(float(cfg.micro_amount))).cast("int")
    staged = df.select(
        "*",
        F.row_number().over(w).alias("_pos"),
        F.coalesce(F.sum(micro).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_micro_prior"),
        F.coalesce(F.sum(micro).over(w.rowsBetween(-cap, -1)), F.lit(0)).alias("_micro_last"),
    )
    counted = staged.select(
        "*",
        F.count(F.lit(1)).over(before_w).alias("_before"),
        F.coalesce(F.sum(micro).over(before_w), F.lit(0)).alias("_micro_before"),
    )
    uncapped = F.col("_pos") - 1 - F.col("_before")
    return counted.select(
        "*",
        F.least(uncapped, F.lit(cap)).cast("int").alias("velocity"),
        F.when(uncapped <= cap, F.col("_micro_prior") - F.col("_micro_before"))
        .otherwise(F.col("_micro_last"))
        .cast("int")
        .alias("micro_count"),
    ).drop("_pos", "_micro_prior", "_micro_last", "_before", "_micro_before")


def event_time_features(txns: DataFrame, cfg: RuleConfig = DEFAULT_CONFIG,
                        order: Sequence[str] = ("timestamp_ms", "seq"),
                        copy_key: str | None = "seq") -> DataFrame:
    """History features with each account ordered by event time.

    ``txns`` needs ``account_id, amount, country, latitude, longitude,
    timestamp_ms`` and the order columns. With ``copy_key``, rows stored twice
    (same key) count once.
    """
    if copy_key:
        txns = drop_stored_copies(txns, order, copy_key)
    feats = _derived(_lifetime_and_previous(txns, order))
    return trailing_counts(feats, cfg, order)


def arrival_fold(df: DataFrame, settings: Sequence[tuple[int, int, float]],
                 order: Sequence[str]) -> DataFrame:
    """Append buffer-fold columns (velocity, micro_count, buffer_size) per setting.

    ``df`` must already be hash partitioned by account (any window partitioned
    by ``account_id`` leaves it so); rows are sorted here by account and
    arrival order, a no-op after such a window.
    """
    sorted_df = df.sortWithinPartitions(ACCOUNT, *order)
    fields = list(sorted_df.schema.fields)
    for k, _ in enumerate(settings):
        for name in fold_column_names(k):
            fields.append(T.StructField(name, T.IntegerType(), False))
    return sorted_df.mapInArrow(make_partition_fold(list(settings)), T.StructType(fields))


def arrival_features(txns: DataFrame, cfg: RuleConfig = DEFAULT_CONFIG,
                     order: Sequence[str] = ("seq",), copy_key: str | None = "seq",
                     extra_settings: Sequence[tuple[int, int, float]] = ()) -> DataFrame:
    """History features with each account ordered by arrival.

    Extra buffer settings (for backtests of other windows or caps) add
    ``velocity_k``/``micro_count_k``/``buffer_size_k`` columns, k = 1, 2, ...
    """
    if copy_key:
        txns = drop_stored_copies(txns, order, copy_key)
    feats = _derived(_lifetime_and_previous(txns, order))
    return arrival_fold(feats, [cfg.fold_key, *extra_settings], order)
