"""Consumer positions on the raw topic: restart backlog, lag, late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .reports import grade

RAW_TOPIC = "card-txn-raw"

# Offsets per chunk when a running value is carried along a topic partition.
# A topic has few partitions, so a window over a whole partition would be a
# handful of enormous tasks; chunks bound each task instead.
OFFSET_CHUNK = 1 << 20


def committed_positions(commits: DataFrame, group_id: str | None = None, topic: str = RAW_TOPIC) -> DataFrame:
    """Each group's position per partition of ``topic``: its latest commit by ``commit_ts``.

    Ties on ``commit_ts`` take the larger offset. Duplicate log lines do not
    matter to a max.
    """
    if "topic" in commits.columns:
        commits = commits.where(F.col("topic") == F.lit(topic))
    if group_id is not None:
        commits = commits.where(F.col("group_id") == F.lit(group_id))
    latest = F.max_by(F.col("committed_offset"), F.struct(F.col("commit_ts"), F.col("committed_offset")))
    return commits.groupBy("group_id", "partition").agg(latest.alias("position"))


def restart_backlog_records(records: DataFrame, commits: DataFrame, group_id: str = "risk-scorer") -> DataFrame:
    """Distinct records at or after the group's position in their partition.

    A partition the group never committed starts at its earliest offset, so
    all its records are listed. The positions side has one row per
    partition; the planner broadcasts it when its measured size allows.
    """
    pos = committed_positions(commits, group_id).select("partition", "position")
    joined = records.join(pos, "partition", "left")
    return joined.where(F.col("position").isNull() | (F.col("offset") >= F.col("position"))).select(
        "partition", "offset", "key", "value", "timestamp"
    )


def consumed_counts(offsets: DataFrame, pos: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Per (group, partition): distinct offsets below the group's position.

    Offsets are counted in chunks: whole chunks below the position's chunk
    come from a per-chunk count (a small table), and the offsets inside the
    position's own chunk from a running count in which each position is a
    marker row sorted before the offset equal to it. Only chunks that hold a
    position are sorted, each in its own task, and no record is paired with
    any group.
    """
    marks = pos.select(
        "group_id", "partition", F.col("position").alias("offset"),
        F.floor(F.col("position") / F.lit(chunk)).alias("chunk"),
    )
    rows = offsets.select("partition", "offset", F.floor(F.col("offset") / F.lit(chunk)).alias("chunk"))
    per_chunk = rows.groupBy("partition", "chunk").agg(F.count(F.lit(1)).alias("n"))
    below = (
        marks.alias("m")
        .join(per_chunk.alias("c"), (F.col("m.partition") == F.col("c.partition")) & (F.col("c.chunk") < F.col("m.chunk")))
        .groupBy("m.group_id", "m.partition")
        .agg(F.sum("c.n").alias("whole"))
    )
    marked_chunks = marks.select("partition", "chunk").distinct()
    near = rows.join(marked_chunks, ["partition", "chunk"], "left_semi").select(
        "partition", "chunk", "offset", F.lit(None).cast("string").alias("group_id"), F.lit(0).alias("mark")
    )
    both = near.unionByName(marks.select("partition", "chunk", "offset", "group_id", F.lit(1).alias("mark")))
    w = (Window.partitionBy("partition", "chunk").orderBy(F.col("offset"), F.col("mark").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = (
        both.withColumn("before", F.sum(1 - F.col("mark")).over(w))
        .where(F.col("mark") == 1)
        .select("group_id", "partition", F.col("before").alias("inside"))
    )
    return (
        inside.join(below, ["group_id", "partition"], "left")
        .select("group_id", "partition",
                (F.col("inside") + F.coalesce(F.col("whole"), F.lit(0))).cast("long").alias("consumed"))
    )


def consumer_lag(records: DataFrame, commits: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Per group: records not yet consumed over all partitions, graded.

    lag(g) = all records - records before g's position in partitions g
    committed; partitions_behind(g) = partitions - those g has fully read.
    Records are reduced to distinct ``(partition, offset)`` pairs (copies of
    a record share them) and then to counts; see ``consumed_counts``.
    """
    offsets = records.select("partition", "offset").distinct()
    pos = committed_positions(commits)
    groups = pos.select("group_id").distinct()
    per_partition = offsets.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n"), F.max("offset").alias("max_offset")
    )
    # Two numbers for the whole topic; computed once and used as literals.
    totals = per_partition.agg(F.sum("n").alias("all_records"), F.count(F.lit(1)).alias("all_partitions")).first()
    all_records = int(totals["all_records"] or 0)
    all_partitions = int(totals["all_partitions"] or 0)
    consumed = consumed_counts(offsets, pos, chunk).groupBy("group_id").agg(F.sum("consumed").alias("consumed"))
    caught_up = (
        pos.join(per_partition, "partition")
        .where(F.col("max_offset") < F.col("position"))
        .groupBy("group_id")
        .agg(F.count(F.lit(1)).alias("caught_up"))
    )
    lag = groups.join(consumed, "group_id", "left").join(caught_up, "group_id", "left")
    lag_value = (F.lit(all_records) - F.coalesce(F.col("consumed"), F.lit(0))).cast("long")
    behind = (F.lit(all_partitions) - F.coalesce(F.col("caught_up"), F.lit(0))).cast("int")
    return lag.select(
        "group_id", lag_value.alias("lag"), behind.alias("partitions_behind"), grade(lag_value).alias("status")
    )


def late_row_report(parsed: DataFrame, allowed_ms: int = 10_000, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Per partition: valid records, those later than ``allowed_ms`` behind the
    running maximum event time of earlier offsets, and the worst shortfall.

    The running maximum is a prefix scan done in two levels so no task holds
    a whole partition: a max per offset chunk, a running max over the (few)
    chunks, then a running max inside each chunk seeded by that carry.
    """
    rows = parsed.select("partition", "offset", "timestamp_ms").withColumn(
        "chunk", F.floor(F.col("offset") / F.lit(chunk))
    )
    chunk_max = rows.groupBy("partition", "chunk").agg(F.max("timestamp_ms").alias("chunk_max"))
    carry = chunk_max.select(
        "partition", "chunk",
        F.max("chunk_max").over(
            Window.partitionBy("partition").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("carry"),
    )
    inside = Window.partitionBy("partition", "chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("local_max", F.max("timestamp_ms").over(inside))
    seen = local.join(carry, ["partition", "chunk"], "left").withColumn(
        "prior_max", F.greatest(F.col("local_max"), F.col("carry"))
    )
    short = F.col("prior_max") - F.col("timestamp_ms")
    return (
        seen.groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(short > allowed_ms).alias("late_records"),
            F.coalesce(F.max(F.when(short > allowed_ms, short)), F.lit(0)).cast("long").alias("max_lateness_ms"),
        )
    )
