"""Find stretches of a text that repeat a few words over and over, and collapse them.

A run is a stretch of words with a smallest period (words that far apart are the
same) which no neighbouring word extends. Every run begins a period anew at a place where
the longest Lyndon word, under one of the two orders of the words, is as long as
the period. So:

1. words are grouped as in the first phase of Baier's suffix sorter, from the largest
   group to the smallest: each group hands its words to the nearest smaller place on the
   left. What a place has gathered in the end is its longest Lyndon word;
2. this is done for the order of the words and for its reverse;
3. each Lyndon word is extended to both sides, as far as words one period
   apart agree. Hashes of all beginnings of the text find that distance by halving.

Only stretches whose short windows occur again are looked at; a run of three periods
or more has no other windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import with_text

LEAST_WORDS = 24
LEAST_PERIODS = 3

# Two primes below 2**31 and a base for each: equal hashes of different stretches are as rare as 1 in 2**61.
_PRIMES = np.array([[2147483647], [2147483629]], np.uint64)
_BASES = (1103515245, 1566083941)


def lyndon_lengths(words: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that begins at each place."""
    n = len(words)
    _, group = np.unique(words, return_inverse=True)
    order = np.argsort(group, kind="stable")
    members = [m.tolist() for m in np.split(order, np.flatnonzero(np.diff(group[order])) + 1)]
    group = group.tolist()
    length = [1] * len(members)
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    below.append(len(members) - 1)
    members.append([])
    length.append(0)
    above.append(-1)
    # The nearest place to the left, itself included, whose group is still to come; -1 is behind index n.
    open_place = list(range(n)) + [-1]
    top = len(members) - 1
    g = below[top]
    while g >= 0:
        own = [i for i in members[g] if group[i] == g]
        for i in own:
            open_place[i] = i - 1
        taken: dict[int, int] = {}
        for i in own:
            p = i
            while open_place[p] != p and p >= 0:
                p = open_place[p]
            while i != p and i >= 0:
                open_place[i], i = p, open_place[i]
            if p >= 0:
                taken[p] = taken.get(p, 0) + 1
        parts: dict[tuple[int, int], list[int]] = {}
        for p, times in taken.items():
            parts.setdefault((times, group[p]), []).append(p)
        for times, old in sorted(parts, reverse=True):
            new = len(members)
            members.append(parts[times, old])
            length.append(length[old] + times * length[g])
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for p in members[new]:
                group[p] = new
        g = below[g]
    return np.array(length, np.int64)[group]


class _Agreement:
    """How far the words from two places on agree, to the right and to the left."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        self.n = n
        self.powers = np.ones((2, n + 1), np.uint64)
        size = 1
        while size <= n:
            step = np.array([[pow(b, size, int(p))] for b, p in zip(_BASES, _PRIMES[:, 0], strict=True)], np.uint64)
            self.powers[:, size:2 * size] = self.powers[:, :min(size, n + 1 - size)] * step % _PRIMES
            size *= 2
        # Sums of fewer than 2**33 numbers below 2**31 fit 64 bits.
        terms = (words.astype(np.uint64) + np.uint64(1)) * self.powers[:, :n] % _PRIMES
        self.sums = np.concatenate([np.zeros((2, 1), np.uint64), np.cumsum(terms, axis=1)], axis=1) % _PRIMES

    def _same(self, i: np.ndarray, j: np.ndarray, size: np.ndarray) -> np.ndarray:
        a = (self.sums[:, i + size] + _PRIMES - self.sums[:, i]) * self.powers[:, j - i] % _PRIMES
        b = (self.sums[:, j + size] + _PRIMES - self.sums[:, j]) % _PRIMES
        return (a == b).all(0)

    def ahead(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Words that agree from ``i`` and from ``j`` on, where ``i`` < ``j``."""
        found = np.zeros(len(i), np.int64)
        for bit in reversed(range(self.n.bit_length())):
            longer = found + (1 << bit)
            fits = np.flatnonzero(j + longer <= self.n)
            fits = fits[self._same(i[fits], j[fits], longer[fits])]
            found[fits] = longer[fits]
        return found

    def back(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Words that agree before ``i`` and before ``j``, where ``i`` < ``j``."""
        found = np.zeros(len(i), np.int64)
        for bit in reversed(range(self.n.bit_length())):
            longer = found + (1 << bit)
            fits = np.flatnonzero(longer <= i)
            fits = fits[self._same(i[fits] - longer[fits], j[fits] - longer[fits], longer[fits])]
            found[fits] = longer[fits]
        return found


def _stretch_runs(words: np.ndarray, least_words: int) -> np.ndarray:
    agreement, found = _Agreement(words), []
    for order in (words, -words):
        period = lyndon_lengths(order)
        start = np.flatnonzero(np.arange(len(words)) + period < len(words))
        period = period[start]
        length = period + agreement.ahead(start, start + period)
        before = agreement.back(start, start + period)
        found.append(np.stack([start - before, length + before, period], 1))
    runs = np.concatenate(found)
    return runs[runs[:, 1] >= np.maximum(least_words, LEAST_PERIODS * runs[:, 2])]


def word_runs(words: np.ndarray, least_words: int = LEAST_WORDS) -> np.ndarray:
    """Runs of at least ``least_words`` words and three periods: rows of start, length and
    period, by start and period. ``words`` holds small whole numbers, equal for equal words."""
    size = max(1, least_words // LEAST_PERIODS)
    found = [np.empty((0, 3), np.int64)]
    if len(words) >= least_words:
        weights = np.random.default_rng(0).integers(1, 1 << 62, size).astype(np.uint64)
        windows = np.zeros(len(words) - size + 1, np.uint64)
        for k, weight in enumerate(weights):
            windows += words[k:k + len(windows)].astype(np.uint64) * weight
        order = np.argsort(windows, kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        again = np.zeros(len(windows) + 2, np.int8)
        again[1 + order[1:][same]] = 1
        again[1 + order[:-1][same]] = 1
        edges = np.flatnonzero(np.diff(again))
        for first, last in edges.reshape(-1, 2):
            if last - first + size - 1 >= least_words:
                found.append(_stretch_runs(words[first:last + size - 1], least_words) + [first, 0, 0])
    return np.unique(np.concatenate(found), axis=0)


def _collapse(least_words: int):
    def run(batches):
        for batch in batches:
            runs, texts = [], []
            for text in batch.column("text").cast(pa.binary()):
                words = (text.as_py() or b"").split()
                numbers: dict[bytes, int] = {}
                found = word_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64), least_words)
                if len(found):
                    drop = np.zeros(len(words) + 1, np.int64)
                    np.add.at(drop, found[:, 0] + found[:, 2], 1)
                    np.add.at(drop, found[:, 0] + found[:, 1], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(drop[:-1]) == 0)]
                runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in found.tolist()])
                texts.append(b" ".join(words))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["doc_id", "runs", "text"])

    return run


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``runs`` and ``text`` with one period left of each run.

    ``runs`` holds the ``start`` (a word's number from 0), ``length`` and ``period`` in words of every run of at
    least ``least_words`` words and three periods, by start and period. Words are runs of
    characters other than ASCII whitespace, and case counts. ``text`` is the words left,
    joined by single spaces; a word goes if any run holds it after the run's first period.
    Null and empty texts have no runs and become empty. Each row is handled by itself, whatever its ``doc_id``; other columns are left out.
    """
    docs = with_text(docs, text, "doc_id")
    fields = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<struct<start: long, length: long, period: long>>, text string"
    return docs.mapInArrow(_collapse(least_words), fields)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the run with most periods, and hashes of all runs and of the collapsed text."""
    longest_first = "array_sort(runs, (x, y) -> int(sign(y.length * x.period - x.length * y.period)))"
    return collapse_runs(docs).withColumn("top", F.get(F.expr(longest_first), F.lit(0))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
