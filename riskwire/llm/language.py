"""Identify the language of texts from averaged subword embeddings.

A text is the average of embeddings of its hashed byte n-grams, followed by a
linear softmax over languages. Both are trained together in numpy by
stochastic gradient descent on about ``sample`` labelled documents, with more of
those languages that would have too few among them.

Averaging and the softmax layer are both linear, so after training they fold
into one table with a row of language scores per n-gram bucket, and a document
costs one table lookup per n-gram.

A held-back part of the sample calibrates the model: a temperature makes the
probabilities honest, and predictions below ``least_probability``, set so that
the accepted ones reach ``precision``, are marked as not accepted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .hashing import mix
from .texts import map_texts, sums, with_text

BITS = 14
ORDERS = (2, 4)
DIMENSIONS = 16
SAMPLE = 2_000
# Texts of a rare language that are sampled beyond its share.
LEAST_OF_EACH = 50
# Training looks at so many pieces, spread over a text, of so many characters; prediction reads whole texts.
PIECES, PIECE = 8, 250
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
# Digits and ASCII punctuation carry no language: all become one separator.
_FOLD[[b for b in range(128) if not 97 <= _FOLD[b] <= 122]] = 32


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    # Scores of each language, by n-gram bucket.
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    least_probability: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        buckets, bounds = ngrams(texts)
        return _softmax(self._scores(buckets, bounds) / self.temperature)

    def _scores(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        counts = np.maximum(1, len(ORDERS) * np.diff(bounds))
        total = sum(sums(self.table[b], bounds) for b in buckets)
        return total / counts[:, None] + self.bias


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of the n-grams that start at each byte, one array per order.

    The n-grams of a text may run into a separator that follows it, never into
    the next text. ``bounds`` has each text's first byte.
    """
    parts = [b"" if t is None else t for t in texts.cast(pa.binary()).to_pylist()]
    data = _FOLD[np.frombuffer(b"    ".join([*parts, b""]), np.uint8)]
    sizes = np.array([len(p) + 4 for p in parts])
    n = len(data) - 4
    out = []
    for order in ORDERS:
        code = np.zeros(max(n, 0), np.uint32)
        for j in range(order):
            code = (code << np.uint32(8)) | data[j:n + j]
        code = (code + np.uint32(order)) * np.uint32(0x9E3779B1)
        out.append((code >> np.uint32(32 - BITS)).astype(np.int32))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return out, np.minimum(bounds, max(n, 0))


def fit_languages(docs: DataFrame, sample: int = SAMPLE, epochs: int = 6, rate: float = 0.5,
                  precision: float = 0.99, seed: int = 7) -> LanguageModel | None:
    """Fit the model on about ``sample`` rows of ``docs`` with ``text`` and ``lang``.

    Rows without either are ignored. Every language is learnt, a rare one from
    about ``LEAST_OF_EACH`` of its texts or all. Equal rows count once. The sample is the same in every run. Returns
    None when no labelled row is left.
    """
    labelled = (with_text(docs, "text", "doc_id", "lang").where("lang is not null and text rlike '[a-zA-Z\\\\x{80}-\\\\x{10FFFF}]'")
                .withColumn("draw", F.xxhash64("doc_id", "text")))
    # Each language gives the share of its texts that it needs, and at least one.
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"), F.min("draw").alias("first")).toArrow().to_pylist()
    total = sum(x["texts"] for x in sizes)
    shares = [(x["lang"], x["first"], min(1.0, max(sample / total, LEAST_OF_EACH / x["texts"]))) for x in sizes]
    shares = docs.sparkSession.createDataFrame(shares, "lang string, first long, share double")
    spread = f"concat_ws(' ', transform(sequence(0, {PIECES - 1}), i -> substring(text, int(1 + i * (length(text) - {PIECE}) / {PIECES - 1}), {PIECE})))"
    rows = (labelled.join(F.broadcast(shares), "lang").where("draw = first or pmod(draw, 1000000) < share * 1000000")
            .select("draw", "lang", "share", F.expr(f"if(length(text) <= {PIECES * PIECE}, text, {spread})").alias("text"))
            .dropDuplicates(["draw", "lang"]).orderBy("draw", "lang").toArrow())
    if not rows.num_rows:
        return None
    languages, target = np.unique(np.asarray(rows["lang"].to_pylist()), return_inverse=True)
    buckets, bounds = ngrams(rows["text"].combine_chunks())
    documents = [np.concatenate([b[s:e] for b in buckets]) for s, e in zip(bounds[:-1], bounds[1:], strict=True)]
    random = np.random.default_rng(seed)
    embed = random.normal(0, 0.1, (1 << BITS, DIMENSIONS)).astype(np.float32)
    out, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    order = random.permutation(len(target))
    # Every fifth text of each language is held back, never its only one.
    by_language = order[np.argsort(target[order], kind="stable")]
    rank = np.arange(len(order)) - np.searchsorted(target[by_language], target[by_language])
    held, learnt = by_language[rank % 5 == 4], by_language[rank % 5 != 4]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(learnt):
            grams = documents[i]
            mean = embed[grams].mean(0)
            error = _softmax((mean @ out + bias)[None])[0]
            error[target[i]] -= 1
            back = out @ error
            out -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            # Every n-gram of the text gets its share of the error.
            seen, counts = np.unique(grams, return_counts=True)
            embed[seen] -= (step * 20 / len(grams)) * counts[:, None] * back
    model = LanguageModel(languages.tolist(), (embed @ out).astype(np.float32), bias, 1.0, 0.0)
    return _calibrated(model, buckets, bounds, target, held, precision, 1 / np.asarray(rows["share"]))


def _calibrated(model: LanguageModel, buckets, bounds, target, held, precision: float, weight: np.ndarray) -> LanguageModel:
    if not len(held):
        return model
    # Each text stands for as many of the table as its language's share says.
    scores, target, weight = model._scores(buckets, bounds)[held], target[held], weight[held]
    loss = {t: -np.average(np.log(_softmax(scores / t)[np.arange(len(held)), target] + 1e-9), weights=weight) for t in np.geomspace(0.5, 10, 40)}
    temperature = float(min(loss, key=loss.get))
    chance = _softmax(scores / temperature)
    best = chance.max(1)
    order = np.argsort(-best, kind="stable")
    right = np.cumsum(((chance.argmax(1) == target) * weight)[order]) / np.cumsum(weight[order])
    enough = np.flatnonzero(right >= precision)
    least = float(best[order[enough[-1]]]) if len(enough) and enough[-1] + 1 < len(order) else 0.0
    return LanguageModel(model.languages, model.table, model.bias, temperature, least)


def predict_languages(docs: DataFrame, model: LanguageModel | None, columns: list[str]) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its probability) and ``accepted`` to ``columns``.

    Whole texts are read. A text that is null or has no letter is ``und`` with
    score 0, and so is every text when there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch):
        m, texts = shared.value, batch.column("text")
        known = np.array([m is not None and t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()])
        if not known.any():
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        chance = m.probabilities(texts)
        best = np.where(known, np.minimum(chance.max(1), 1.0), 0.0)
        names = [m.languages[k] if ok else UNKNOWN for k, ok in zip(chance.argmax(1), known, strict=True)]
        return names, best, known & (best >= m.least_probability)

    return map_texts(docs, columns, "lang_pred string, score double, accepted boolean", compute)


def held_out_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a fixed quarter takes no part in training."""
    docs = read_table(spark, tables_dir, "documents")
    docs = with_text(docs, "text", "doc_id", "lang").withColumn(
        "held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2)
    return predict_languages(docs, fit_languages(docs.where("not held_out")), ["doc_id", "held_out"])
