"""The end-to-end streaming job: raw topic in; dead letters, enriched
records, alerts and the scores table out.

One scoring pass feeds all three scored outputs through ``foreachBatch``:
the micro-batch is written once to the scores table and the other outputs are
derived from what was written, so the stateful step runs once. Each output is
written to a folder named for the batch id with overwrite, so a batch
replayed after a failure replaces its own output instead of adding to it.
Dead letters branch off before the stateful step in their own small query.
Offsets and account state resume from the checkpoint folder.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, RuleConfig
from ..operators.account_state import history_schema
from ..schemas import ALERT_COLUMNS, SCORED_COLUMNS
from ..session import path_exists, read_stream_files
from ..sources.catalog import append_scores
from ..sources.records import RecordSource, read_raw, typed_fields, with_validation
from ..sources.tables import dedupe_stream
from .chunks import chunk_starts, score_chunks
from .scorer import score_stream, with_watermark
from .totals import dead_letter_totals, scored_totals
from .topics import TopicWriter, dead_letter_messages, scored_messages

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


@dataclass(frozen=True)
class PipelinePaths:
    """Output folders of one pipeline deployment."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name in ("scores", "enriched", "alerts", "dead_letters", "scored_records", "checkpoints", "history", "totals"):
            return posixpath.join(self.root, name)
        raise AttributeError(name)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Per-account state lives in RocksDB (spills to disk, incremental checkpoints)."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, "") != ROCKSDB:
        spark.conf.set(key, ROCKSDB)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def enriched_records(scored: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every scored row as a 24-field JSON value, no key (``keep`` columns lead)."""
    return scored.select(*keep, F.to_json(F.struct(*[F.col(c) for c in SCORED_COLUMNS])).alias("value"))


def alert_records(scored: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flagged rows as 15-field JSON values, no key (``keep`` columns lead)."""
    flagged = scored.where(F.col("fraud_detected"))
    return flagged.select(*keep, F.to_json(F.struct(*[F.col(c) for c in ALERT_COLUMNS])).alias("value"))


def _batch_dir(base: str, batch_id: int) -> str:
    return posixpath.join(base, f"batch_id={batch_id}")


def fan_out(paths: PipelinePaths, keep_offsets: bool = False, topics: TopicWriter | None = None, table: str | None = None,
            totals: bool = False):
    """``foreachBatch`` writer for one scored micro-batch (idempotent per batch).

    The scored batch is written once to the scores table (with partition and
    offset too when ``keep_offsets``); enriched and alert records are then
    derived from that written batch, so the stateful step runs once without
    caching the batch in executor memory. With ``topics``, they go there instead of to
    files; with ``table``, the batch is also appended to that catalog table.
    """
    keep_source = keep_offsets or totals or topics is not None

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if keep_source:
            target = _batch_dir(paths.scored_records, batch_id)
            batch.write.mode("overwrite").parquet(target)
            written = spark.read.parquet(target)
            written.select(*SCORED_COLUMNS).write.mode("overwrite").parquet(_batch_dir(paths.scores, batch_id))
        else:
            batch.select(*SCORED_COLUMNS).write.mode("overwrite").parquet(_batch_dir(paths.scores, batch_id))
        scores = spark.read.parquet(_batch_dir(paths.scores, batch_id))
        if totals:
            _write_totals(paths, scored_totals(written), "scores", batch_id)
        if table is not None:
            append_scores(scores, table, f"{paths.root}/{batch_id}")
        if topics is not None:
            topics.write(scored_messages(written), batch_id, "scores")
            return
        enriched_records(scores).write.mode("overwrite").text(_batch_dir(paths.enriched, batch_id))
        alert_records(scores).write.mode("overwrite").text(_batch_dir(paths.alerts, batch_id))

    return write


def _write_totals(paths: PipelinePaths, totals: DataFrame, name: str, batch_id: int) -> None:
    totals.write.mode("overwrite").parquet(_batch_dir(posixpath.join(paths.totals, name), batch_id))


def dead_letter_writer(paths: PipelinePaths, topics: TopicWriter | None = None, totals: bool = False):
    def write(batch: DataFrame, batch_id: int) -> None:
        target = _batch_dir(paths.dead_letters, batch_id)
        batch.write.mode("overwrite").parquet(target)
        written = batch.sparkSession.read.schema(batch.schema).parquet(target)
        if totals:
            _write_totals(paths, dead_letter_totals(written), "dead_letters", batch_id)
        if topics is not None:
            topics.write(dead_letter_messages(written), batch_id, "dead_letters")

    return write


def history_stream(spark: SparkSession, paths: PipelinePaths, history: DataFrame | None) -> DataFrame | None:
    """The known accounts' states as a stream whose files all come in its first micro-batch.

    ``history`` is written on the first start only. Later starts read the same folder, whose
    files the stream's checkpoint has marked as done, so no history is loaded twice.
    """
    if not path_exists(spark, posixpath.join(paths.history, "_SUCCESS")):
        if history is None or path_exists(spark, posixpath.join(paths.checkpoints, "scores")):
            return None
        history.write.mode("overwrite").parquet(paths.history)
    return read_stream_files(spark, paths.history, history_schema())


def run_pipeline(spark: SparkSession, source: RecordSource, out_root: str,
                 cfg: RuleConfig = DEFAULT_CONFIG, trigger: str = "availableNow",
                 watermark_delay: str = "10 seconds", idle_ttl_ms: int | None = None,
                 timeout_s: float | None = None, keep_offsets: bool = False, history: DataFrame | None = None,
                 topics: TopicWriter | None = None, table: str | None = None, chunk_offsets: int | None = None,
                 totals: bool = False, retention: str | None = None) -> PipelinePaths:
    """Run (or resume) the streaming scorer.

    ``trigger`` is ``"availableNow"`` to process everything present and stop,
    or a processing-time interval such as ``"30 seconds"`` for a long-running
    job that commits every interval. Restarting with the same ``out_root``
    resumes offsets and account state from its checkpoints. With
    ``keep_offsets`` the scored rows are also kept with their partition and
    offset under ``scored_records``.

    ``history`` (``account_history``) is what accounts did before the first record; it
    counts on the first start only. ``topics`` delivers enriched records, alerts and dead letters to a
    message broker; ``table`` names a catalog table (``create_scores_table``) that scores are appended to.
    With ``chunk_offsets``, an account's records are split over tasks by so many offsets, for topics
    where one account may fill a micro-batch; a stream must keep this setting.
    ``retention`` is how long the topic keeps records, for example ``"7 days"``; the keys of dead letters are forgotten after it.
    With ``totals``, every micro-batch also adds to the totals that ``running_totals`` reads.
    """
    use_rocksdb_state(spark)
    paths = PipelinePaths(out_root)
    raw = read_raw(spark, source, streaming=True)
    checked = with_validation(raw)
    valid = checked.where(F.col("error_kind").isNull()).select(
        "partition", "offset", F.octet_length("value").cast("long").alias("value_bytes"), *typed_fields(F.col("_f")))
    valid = with_watermark(valid, watermark_delay)
    known = history_stream(spark, paths, history)
    write_scored = fan_out(paths, keep_offsets, topics, table, totals)
    if chunk_offsets is None:
        scored = score_stream(valid, cfg, idle_ttl_ms=idle_ttl_ms, history=known)
    else:
        scored = chunk_starts(valid, chunk_offsets, cfg, idle_ttl_ms, known)
        write_whole = write_scored

        def write_scored(batch: DataFrame, batch_id: int) -> None:
            write_whole(score_chunks(batch, cfg), batch_id)

    # Copies of a bad record are set aside once, across micro-batches and
    # restarts; the state holds only the keys of bad records.
    dead = checked.where(F.col("error_kind").isNotNull()).select("partition", "offset", "key", "value", "error", "timestamp")
    dead = dedupe_stream(dead, ["partition", "offset"], "timestamp", retention).drop("timestamp")

    def start(df: DataFrame, writer, name: str):
        w = df.writeStream.foreachBatch(writer).option(
            "checkpointLocation", posixpath.join(paths.checkpoints, name)
        )
        if trigger != "availableNow":
            return w.trigger(processingTime=trigger).start()
        # Idle expiry asks for another batch after each one, with or without records,
        # so a bounded run would never end. A query keeps the settings it starts with.
        before = spark.conf.get(NO_DATA_BATCHES)
        spark.conf.set(NO_DATA_BATCHES, "false")
        try:
            return w.trigger(availableNow=True).start()
        finally:
            spark.conf.set(NO_DATA_BATCHES, before)

    queries = [start(scored, write_scored, "scores"),
               start(dead, dead_letter_writer(paths, topics, totals), "dead_letters")]
    if trigger == "availableNow":
        for q in queries:
            q.awaitTermination(timeout_s)
            if q.exception() is not None:
                raise q.exception()
    return paths


def read_output(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Read one output of the pipeline across all batches (batch id dropped)."""
    df = spark.read.format(fmt).load(folder)
    return df.drop("batch_id")
