"""The scores table: collapsing at-least-once writes and merging new batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import SCORED_COLUMNS
from ..session import ensure_checkpoint_dir
from ..sources.tables import SNAPSHOT_FORMATS


def merge_scores_table(scored: DataFrame) -> DataFrame:
    """One current row per transaction: the latest written (ties: larger score).

    A grouped ``max_by`` combines map-side, so a transaction written many
    times never lands whole in one task.
    """
    packed = F.struct(*[F.col(c) for c in SCORED_COLUMNS])
    newest = F.max_by(packed, F.struct(F.col("detection_ts"), F.col("risk_score")))
    return scored.groupBy("transaction_id").agg(newest.alias("_row")).select(
        *[F.col(f"_row.{c}").alias(c) for c in SCORED_COLUMNS]
    )


def upsert_scores(spark: SparkSession, batch: DataFrame, target: str, fmt: str = "parquet") -> DataFrame:
    """Merge newly scored rows into the table at ``target`` by transaction_id.

    For table formats with row-level updates (Iceberg, Delta) this is a
    ``MERGE INTO`` that replaces a stored row only with a newer one. For a
    Parquet table the merged result is checkpointed (lineage cut, in the
    session's checkpoint folder) and then overwrites the table. Either way
    a repeated batch changes nothing.
    """
    if fmt in SNAPSHOT_FORMATS or fmt == "table":
        newest = merge_scores_table(batch)
        newest.createOrReplaceTempView("_riskwire_upsert_batch")
        spark.sql(
            f"""
            MERGE INTO {target} t
            USING _riskwire_upsert_batch s
            ON t.transaction_id = s.transaction_id
            WHEN MATCHED AND (s.detection_ts > t.detection_ts
                 OR (s.detection_ts = t.detection_ts AND s.risk_score > t.risk_score))
              THEN UPDATE SET *
            WHEN NOT MATCHED THEN INSERT *
            """
        )
        return spark.read.table(target)
    ensure_checkpoint_dir(spark)
    current = spark.read.parquet(target)
    merged = merge_scores_table(current.select(*SCORED_COLUMNS).unionByName(batch.select(*SCORED_COLUMNS)))
    merged = merged.checkpoint(eager=True)
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
