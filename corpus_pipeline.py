"""Prepare a corpus for training: grade, deduplicate, decontaminate, mask, mix.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is written
as Parquet and read again for the next stage, so a lost executor costs no more
than the stage at hand.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from riskwire.llm.benchmark_leaks import drop_leaking
from riskwire.llm.personal_data import fit_spans, mask_personal_data
from riskwire.llm.quality_grades import fit_grades, keep_top_grade, label_grades
from riskwire.llm.shingle_join import keep_one_of_each_group
from riskwire.llm.source_mix import mix_sources
from riskwire.session import read_table, run_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality grades reject."""
    return keep_top_grade(docs, fit_grades(docs, label_grades(read_table(spark, tables_dir, "labels"))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its 5-word shingles."""
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a passage of a benchmark item."""
    return drop_leaking(docs, read_table(spark, tables_dir, "benchmark"))


def mask_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs, fit_spans(docs))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources to their target sizes over shuffled shards."""
    return mix_sources(docs)


STAGES = [
    ("quality grades", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_private),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the documents; each result stays in the shared folder."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, f"stage-{k + 1}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
