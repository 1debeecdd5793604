"""Grade document quality with an ordinal regression on graded ratings.

Ratings are whole grades from 0 (worst) up. One weight per hashed text feature
is shared by all grades, and ordered thresholds cut the score into grades (a
cumulative-link, or proportional-odds, model)::

    P(grade >= k) = sigmoid(score - threshold[k])

so a document gets an expected grade and the probability of reaching any
grade. Features are the document's distinct words and three shape classes
(share of distinct words, of symbols and of capitals).

The model is fitted in numpy on at most ``sample`` rated documents; every
document is then scored where it lies, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .hashing import ALNUM, hash_words, mix
from .texts import filter_texts, map_texts, with_text

BITS = 18
SAMPLE = 8_000
LEAST_PROBABILITY = 0.5
# Only features this many standard errors more frequent on one side of a grade
# get a weight; the others would let the model learn its sample by heart.
LEAST_Z = 5.0
# A feature of a document with n features counts n ** -DILUTION.
DILUTION = 0.2

_SYMBOLS = np.zeros(256)
_SYMBOLS[[ord(c) for c in "!#$%&*+<=>?@[\\]^_`{|}~"]] = 1
_CAPITALS = np.zeros(256)
_CAPITALS[65:91] = 1
_SHAPE_BINS = 12


@dataclass(frozen=True)
class GradeModel:
    """``thresholds[k - 1]`` is the score at which grade ``k`` is as likely as not."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ... as columns."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - self.thresholds, -30, 30)))


def features(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The distinct feature numbers of each text."""
    texts = batch.column("text")
    words = hash_words(texts, ALNUM)
    buckets = (words.hashes >> np.uint64(64 - BITS)).astype(np.int32)
    out = []
    for i, text in enumerate(texts):
        own = buckets[words.bounds[i]:words.bounds[i + 1]]
        distinct = np.unique(own)
        if len(own):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            counts = np.bincount(data, minlength=256)
            shares = (len(distinct) / len(own) ** 0.9, counts @ _SYMBOLS / len(data), counts @ _CAPITALS / len(data))
            shape = [(k + 1) * 1000 + round(min(1.0, s) ** 0.5 * _SHAPE_BINS) for k, s in enumerate(shares)]
            shape = (mix(np.array(shape, np.uint64)) >> np.uint64(64 - BITS)).astype(np.int32)
            distinct = np.concatenate([distinct, shape])
        out.append(distinct)
    return out


def _telling_features(x: np.ndarray, above: np.ndarray, n_above: np.ndarray, n: int) -> np.ndarray:
    """Flags of the features whose share of documents differs between grades."""
    everywhere = np.bincount(x, minlength=1 << BITS)
    share = everywhere / n
    telling = np.zeros(1 << BITS, bool)
    for k, upper in enumerate(n_above):
        inside = np.bincount(x[above[:, k]], minlength=1 << BITS)
        error = np.sqrt(share * (1 - share) * (1 / max(upper, 1) + 1 / max(n - upper, 1))) + 1e-9
        telling |= np.abs(inside / max(upper, 1) - (everywhere - inside) / max(n - upper, 1)) >= LEAST_Z * error
    return telling & (everywhere > 2)


def fit_grades(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE, steps: int = 250,
               penalty: float = 1e-5) -> GradeModel:
    """Fit the model on up to ``sample`` documents that ``ratings`` grades.

    ``ratings`` has ``doc_id`` and a whole ``grade`` from 0. The sample is the
    same in every run (smallest hashes of ``doc_id``). Null grades are ignored.
    Without two different grades the model gives every document the top grade.
    """
    chosen = (ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.max("grade").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rated = with_text(docs, "text", "doc_id").join(F.broadcast(chosen), "doc_id")
    table = map_texts(rated, ["doc_id", "grade"], "x array<int>",
                      lambda b: [pa.array(features(b), pa.list_(pa.int32()))]).dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    grades = np.asarray(table["grade"], np.int64)
    if not len(grades) or grades.min() == grades.max():
        return GradeModel(np.zeros(1 << BITS, np.float32), np.full(max(1, grades.max(initial=1)), -30.0))
    lists = table["x"].combine_chunks()
    sizes = np.diff(np.asarray(lists.offsets))
    x = np.asarray(lists.flatten())
    rows = np.repeat(np.arange(len(grades)), sizes)
    levels = np.arange(1, grades.max() + 1)
    above = grades[:, None] >= levels
    telling = _telling_features(x, above[rows], above.sum(0), len(grades))
    rows, x = rows[telling[x]], x[telling[x]]
    scale = np.maximum(sizes, 1.0) ** -DILUTION
    weights = np.zeros(1 << BITS)
    # The first threshold and the logarithms of the steps to the next ones.
    cuts = np.zeros(len(levels))
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, cuts)]
    for step in range(1, steps + 1):
        thresholds = cuts[0] + np.concatenate([[0], np.cumsum(np.exp(cuts[1:]))])
        scores = np.bincount(rows, weights[x], len(grades)) * scale
        error = GradeModel(weights, thresholds).reach(scores) - above
        slope = error.sum(1) / len(grades)
        down = -error.mean(0)
        grads = (np.bincount(x, (slope * scale)[rows], 1 << BITS) + penalty * weights,
                 np.concatenate([[down.sum()], np.exp(cuts[1:]) * np.cumsum(down[::-1])[::-1][1:]]))
        for value, grad, (m, v), rate in zip((weights, cuts), grads, moments, (0.2, 0.05), strict=True):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    thresholds = cuts[0] + np.concatenate([[0], np.cumsum(np.exp(cuts[1:]))])
    return GradeModel(weights.astype(np.float32), thresholds)


def _scorer(spark: SparkSession, model: GradeModel):
    shared = spark.sparkContext.broadcast(model)

    def reach(batch: pa.RecordBatch) -> np.ndarray:
        m = shared.value
        return m.reach(np.array([m.weights[x].sum() / max(1, len(x)) ** DILUTION for x in features(batch)]))

    return reach


def grade_documents(docs: DataFrame, model: GradeModel, least: float = LEAST_PROBABILITY) -> DataFrame:
    """One row per document: expected grade, probability of the top grade, kept.

    A document is kept when it reaches the top grade with probability ``least``
    or more. Null and empty texts count as texts without words; they score 0
    before the thresholds. Rows repeat as they do in ``docs``.
    """
    reach = _scorer(docs.sparkSession, model)

    def compute(batch):
        p = reach(batch)
        return p.sum(1), p[:, -1], p[:, -1] >= least

    return map_texts(with_text(docs, "text", "doc_id"), ["doc_id"],
                     "expected_grade double, top_grade_probability double, kept boolean", compute)


def keep_top_grade(docs: DataFrame, model: GradeModel, least: float = LEAST_PROBABILITY) -> DataFrame:
    """The documents that reach the top grade, with all their columns."""
    reach = _scorer(docs.sparkSession, model)
    return filter_texts(docs, "text", lambda batch: reach(batch)[:, -1] >= least)


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades of reviewed documents: 0 poor text, 1 sound but toxic, 2 sound and clean."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
                         .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2).alias("grade"))


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade every document by a model fitted on the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return grade_documents(docs, fit_grades(docs, label_grades(read_table(spark, tables_dir, "labels"))))
