"""Transaction and scores tables: shaping, deduplication and reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefmt import event_ts, iso_utc

# Read options that ask for an earlier version of a table.
SNAPSHOT_OPTIONS = (
    "snapshot-id", "as-of-timestamp", "versionAsOf", "timestampAsOf", "branch", "tag",
)
# Table formats that keep snapshots and honour the options above.
SNAPSHOT_FORMATS = ("iceberg", "delta")


def flatten_location(txns: DataFrame) -> DataFrame:
    """Lift ``location.{country, city, latitude, longitude}`` to top-level columns.

    All other columns keep their order; the four location fields follow them.
    A null location gives four nulls.
    """
    others = [c for c in txns.columns if c != "location"]
    return txns.select(
        *others,
        F.col("location.country").alias("country"),
        F.col("location.city").alias("city"),
        F.col("location.latitude").alias("latitude"),
        F.col("location.longitude").alias("longitude"),
    )


def scoreable(flat: DataFrame) -> DataFrame:
    """Rows that carry everything the scorer needs (the rest are rejects)."""
    return flat.where(
        F.col("country").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("account_id").isNotNull() & F.col("amount").isNotNull() & F.col("timestamp_ms").isNotNull()
    )


def rejected_transactions(txns: DataFrame) -> DataFrame:
    """Stored rows without a place to score them by, as stored, with the fields they lack.

    Only these rows are compared with each other to drop those stored twice.
    """
    missing = F.array_compact(F.array(*[
        F.when(F.col(f"location.{n}").isNull(), F.lit(n)) for n in ("country", "latitude", "longitude")
    ]))
    return txns.withColumn("missing", missing).where(F.size("missing") > 0).distinct()


def with_event_time(txns: DataFrame, ms_col: str = "timestamp_ms") -> DataFrame:
    """Add ``event_ts`` (timestamp) and ``event_time_iso`` (ISO-8601 UTC text).

    A missing ``timestamp_ms`` counts as 0; any stored ``event_time`` text is
    ignored.
    """
    ms = F.col(ms_col)
    return txns.withColumn("event_ts", event_ts(ms)).withColumn("event_time_iso", iso_utc(ms))


def dedupe_transactions(txns: DataFrame, key: str = "transaction_id", order: str = "seq") -> DataFrame:
    """Keep the first arrival (smallest ``seq``) of each transaction.

    A grouped ``min_by`` pre-aggregates on the map side, so a transaction
    redelivered very many times is reduced before the shuffle instead of
    landing whole in one task.
    """
    cols = txns.columns
    packed = F.struct(*[F.col(c) for c in cols])
    first = txns.groupBy(key).agg(F.min_by(packed, F.col(order)).alias("_first"))
    return first.select(*[F.col(f"_first.{c}").alias(c) for c in cols])


def dedupe_stream(rows: DataFrame, keys: Sequence[str], time: str | None = None, retention: str | None = None) -> DataFrame:
    """Streaming form: keep the first arrival for each value of ``keys``.

    Without ``retention`` the state keeps every key ever seen, so a copy is caught however late
    it comes. With it, for example the time that a topic keeps its records, keys are forgotten once
    the stream's ``time`` column has moved on by that much. Spark drops rows that come later still,
    which a topic can't hold any more.
    """
    if retention is None:
        return rows.dropDuplicates(list(keys))
    return rows.withWatermark(time, retention).dropDuplicatesWithinWatermark(list(keys))


def read_scores(spark: SparkSession, target: str, fmt: str = "parquet", **options) -> DataFrame:
    """Scan the scores table, passing read options through.

    ``target`` is a path for file formats or a table name for ``fmt="table"``.
    Snapshot options are refused for storage without snapshots rather than
    silently ignored.
    """
    asked = [k for k in options if k in SNAPSHOT_OPTIONS]
    if asked and fmt not in SNAPSHOT_FORMATS and fmt != "table":
        raise ValueError(f"{fmt} storage keeps no snapshots; cannot honour {', '.join(asked)}")
    reader = spark.read.options(**{k: str(v) for k, v in options.items()})
    if fmt == "table":
        return reader.table(target)
    return reader.format(fmt).load(target)


def register_views(spark: SparkSession, scored: DataFrame, name: str = "fraud_input_view") -> DataFrame:
    """Expose scored rows to SQL under ``name``; returns ``SELECT *`` over it.

    Re-registering replaces the view, so the view always shows its latest source.
    """
    scored.createOrReplaceTempView(name)
    return spark.sql(f"SELECT * FROM {name}")
