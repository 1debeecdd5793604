"""Forward each fraud alert once, although alerts arrive at least once and the stream never ends.

State holds, per transaction, when it was last forwarded. It is forgotten once the
stream's event time has passed the window in which a repeat counts as one, so the state holds
some days of alerts and not all there ever were. Transactions share a fixed number of state
entries, since a call per transaction would cost far more than its few rows.
"""

from __future__ import annotations

import posixpath

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.rings import MISSING
from ..schemas import ALERT_COLUMNS, SCORED_FIELDS

WINDOW_MS = 86_400_000
# State entries that transactions are dealt to by hash; a running stream must keep this number.
BUCKETS = 1024


def _forward_fn(window_ms: int):
    def forward(key, frames, state):
        watermark = state.getCurrentWatermarkMs()
        last = dict(zip(*state.get, strict=True)) if state.exists else {}
        if not state.hasTimedOut:
            rows = pd.concat(list(frames), ignore_index=True).sort_values(["detection_ts", "risk_score"], ascending=[True, False], kind="stable")
            sent = []
            for i, name, at in zip(rows.index, rows["transaction_id"].tolist(), rows["detection_ts"].tolist(), strict=True):
                if name not in last or at - last[name] > window_ms:
                    last[name] = at
                    sent.append(i)
            if sent:
                yield rows.loc[sent, ALERT_COLUMNS]
        last = {name: int(at) for name, at in last.items() if at + window_ms >= watermark}
        if last:
            state.update((list(last), list(last.values())))
            state.setTimeoutTimestamp(max(max(last.values()) + window_ms + 1, watermark + 1))
        else:
            state.remove()

    return forward


def first_alerts(scored: DataFrame, window_ms: int = WINDOW_MS, lateness: str = "1 day") -> DataFrame:
    """The alerts of a scored stream (15 columns) that don't repeat one forwarded up to ``window_ms`` before.

    Times are those of detection. A repeat doesn't extend the window. Alerts without a
    transaction id are all forwarded. Rows must come in order of detection, but for ``lateness``; Spark drops later ones.
    """
    types = dict(SCORED_FIELDS)
    flagged = scored.where("fraud_detected").select(*ALERT_COLUMNS)
    known = ~F.col("transaction_id").isin(*MISSING)
    timed = flagged.where(known).withColumn("at", F.timestamp_millis("detection_ts")).withWatermark("at", lateness)
    once = timed.withColumn("bucket", F.pmod(F.xxhash64("transaction_id"), F.lit(BUCKETS))).groupBy("bucket").applyInPandasWithState(
        _forward_fn(window_ms), T.StructType([T.StructField(c, types[c]) for c in ALERT_COLUMNS]),
        "transactions array<string>, forwarded array<long>", "append", "EventTimeTimeout")
    return once.unionByName(flagged.where(~known))


def forward_alerts(scored: DataFrame, out_root: str, trigger: str = "availableNow", window_ms: int = WINDOW_MS, lateness: str = "1 day"):
    """Start forwarding to the files of ``<out_root>/forwarded``, each alert exactly once, also after a restart.

    ``trigger`` is ``"availableNow"`` to end after what is there, or an interval such as ``"10 seconds"``.
    Returns the streaming query.
    """
    writer = first_alerts(scored, window_ms, lateness).writeStream.format("parquet").option("path", posixpath.join(out_root, "forwarded")).option(
        "checkpointLocation", posixpath.join(out_root, "checkpoints", "forwarded"))
    return (writer.trigger(availableNow=True) if trigger == "availableNow" else writer.trigger(processingTime=trigger)).start()


def forwarded_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """All alerts forwarded so far."""
    return spark.read.parquet(posixpath.join(out_root, "forwarded"))
