"""Drop the lines that many documents repeat, such as menus and notices.

Texts come in batches. How many documents hold each line is kept in runs: bucketed
tables, sorted by a hash of the line. Each new batch counts its lines, leaves out
those that a run already knows to be repeated (an anti-join of sorted runs, without
moving them), and adds the rest as a run of its own. As soon as a level holds
``FAN_IN`` runs, they are merged into one run of the next level, so there are never
many runs to look through, and each count is rewritten only a few times.
"""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table, run_dir
from .texts import with_text

LEAST_DOCS = 10
FAN_IN = 3
BATCHES = 4
# Repeated lines go to every task up to this number (some 100 MB), and are joined beyond it.
MOST_BROADCAST_LINES = 1_000_000

_WHITESPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes | None:
    """Hash of a line without outer whitespace and with A-Z as a-z; none if nothing is left."""
    line = line.strip(_WHITESPACE).lower()
    return hashlib.md5(line, usedforsecurity=False).digest() if line else None


def _lines(text: bytes | None) -> list[bytes]:
    return (text or b"").split(b"\n")


class LineRuns:
    """Numbers of documents per line, in sorted runs on levels."""

    def __init__(self, spark: SparkSession, least_docs: int = LEAST_DOCS, fan_in: int = FAN_IN):
        self.spark = spark
        self.least_docs = least_docs
        self.fan_in = fan_in
        # Fewer buckets than shuffle partitions would make Spark move the runs for every join.
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def _write(self, counts: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (counts.repartition(self.buckets, "line").write.format("parquet").option("compression", "zstd")
         .bucketBy(self.buckets, "line").sortBy("line").saveAsTable(name))
        return name

    def _merged(self, names: list[str]) -> DataFrame:
        runs = self.spark.table(names[0])
        for name in names[1:]:
            more = self.spark.table(name).withColumnRenamed("docs", "more")
            runs = runs.join(more, "line", "full").select("line", (F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("docs"))
        return runs

    def _remove(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def add(self, lines: DataFrame) -> None:
        """Add a batch: one row (``line``) for every document and different line in it."""
        counts = lines.groupBy("line").agg(F.count(F.lit(1)).alias("docs"))
        for name in [n for level in self.levels for n in level]:
            counts = counts.join(self.spark.table(name).where(F.col("docs") >= self.least_docs), "line", "left_anti")
        run, level = self._write(counts), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            full = self.levels[level]
            if len(full) < self.fan_in:
                return
            run = self._write(self._merged(full))
            self._remove(full)
            self.levels[level] = []
            level += 1

    def repeated(self) -> DataFrame:
        """The lines (``line``) that at least ``least_docs`` documents hold."""
        return self._merged([n for level in self.levels for n in level]).where(F.col("docs") >= self.least_docs).select("line")

    def remove(self) -> None:
        """Drop the tables of all runs."""
        self._remove([n for level in self.levels for n in level])
        self.levels = []


def _keys(batches):
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        keys = [list({k for line in _lines(text.as_py()) if (k := line_key(line))}) for text in texts]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(keys, pa.list_(pa.binary()))], ["row", "lines"])


def _keep(batches):
    for batch in batches:
        kept, sizes, dropped = [], [], []
        for text, repeated in zip(batch.column("text").cast(pa.binary()), batch.column("repeated"), strict=True):
            lines = _lines(text.as_py())
            repeated = set(repeated.as_py() or ())
            left = [line for line in lines if line_key(line) not in repeated] if repeated else lines
            kept.append(b"\n".join(left))
            sizes.append(len(lines))
            dropped.append(len(lines) - len(left))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64())],
            ["doc_id", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, least_docs: int = LEAST_DOCS, text: str = "text", batches: int = BATCHES) -> DataFrame:
    """One row per document: ``doc_id``, ``text`` without repeated lines, ``n_lines`` before, ``n_dropped``.

    A line is repeated if at least ``least_docs`` documents hold it, however often each
    does; whitespace around it and the case of A-Z don't count. Blank lines stay. A null or
    empty text is one blank line, and a text of repeated lines only becomes empty. Every
    row is a document of its own, also without ``doc_id`` or with one that repeats. Other columns are left out.
    """
    spark = docs.sparkSession
    docs = with_text(docs, text, "doc_id")
    # Rows that share this number by chance share their repeated lines, which changes nothing.
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    folder = run_dir(spark, "repeated-lines")
    (docs.select("row", "text").mapInArrow(_keys, "row long, lines array<binary>")
     .withColumn("batch", F.pmod("row", F.lit(batches))).write.partitionBy("batch").parquet(f"{folder}/lines"))
    lines = spark.read.schema("row long, lines array<binary>, batch int").parquet(f"{folder}/lines")
    runs = LineRuns(spark, least_docs)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch).select(F.explode("lines").alias("line")))
    runs.repeated().write.parquet(f"{folder}/repeated")
    runs.remove()

    repeated = spark.read.parquet(f"{folder}/repeated")
    repeated = F.broadcast(repeated) if repeated.count() <= MOST_BROADCAST_LINES else repeated
    held = (lines.select("row", F.explode("lines").alias("line")).join(repeated, "line", "left_semi")
            .groupBy("row").agg(F.collect_set("line").alias("repeated")))
    fields = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_lines long, n_dropped long"
    return docs.join(held, "row", "left").select("doc_id", "text", "repeated").mapInArrow(_keep, fields)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that at least 10 documents hold, dropped from all documents; the kept text as a hash."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
