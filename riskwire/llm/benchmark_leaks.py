"""Find passages of documents that copy or paraphrase benchmark items.

Word n-grams of the items are the seeds. Wherever a document holds one, the words
around it are aligned with the item by the Smith-Waterman algorithm. The
local score, as a share of a perfect copy's, decides; so edits, gaps and changed
case or punctuation lower the score instead of hiding the copy. An item is only
aligned with documents that hold enough of its words to reach the score at all,
which keeps common phrases cheap and loses nothing. Long items are also aligned in
overlapping pieces, so a copy of one paragraph of a reading passage is found.

Documents are read in place and never shuffled. Items go to every task
in groups of at most ``GROUP_BYTES`` of text; more items take more passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import read_table
from .hashing import ALNUM, Words, blocks, hash_words, shingle_hashes
from .texts import filter_texts, with_text

SEED_WORDS = 4
LEAST_SCORE = 0.5
GROUP_BYTES = 16 << 20
# Longer items are also searched in pieces of this size that begin every half piece.
PIECE_WORDS = 100
MATCH, MISMATCH, GAP = 2, -1, -1

LEAKS = "doc_id {0}, item_id {1}, start_word int, end_word int, score double"


def local_alignment(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score and the end of its passage in ``words``."""
    steps = np.arange(1, len(words) + 1)
    row = np.zeros(len(words) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        fresh = np.maximum(row[:-1] + np.where(words == word, MATCH, MISMATCH), np.maximum(row[1:] + GAP, 0))
        # Gaps along the row: the best earlier score less the way from there.
        row = np.concatenate([[0], np.maximum.accumulate(fresh - GAP * steps) + GAP * steps])
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def _disjoint(item: np.ndarray, words: np.ndarray, least: float) -> list[tuple[int, int, int]]:
    out, left = [], [(0, len(words))]
    while left:
        low, high = left.pop()
        if MATCH * min(high - low, int(np.isin(item, words[low:high]).sum())) < least:
            continue
        score, end = local_alignment(item, words[low:high])
        if score >= max(1, least):
            _, back = local_alignment(item[::-1], words[low:low + end][::-1])
            out.append((low + end - back, low + end, score))
            left += [(low, low + end - back), (low + end, high)]
    return sorted(out)


def passages(item: np.ndarray, words: np.ndarray, least: float) -> list[tuple[int, int, int]]:
    """Start, end and score of the disjoint passages of ``words`` that score at least ``least``.

    Any number of copies takes linear time: ``words`` is searched in windows. No
    passage is longer than three items, as each word beyond its matches costs 1.
    """
    out, low, longest = [], 0, 3 * len(item)
    while low < len(words):
        high = low + 3 * longest
        found = [(low + s, low + e, score) for s, e, score in _disjoint(item, words[low:high], least)]
        if high >= len(words):
            return out + found
        # What may go on behind the window is left to the next one.
        whole = [f for f in found if f[0] < high - longest]
        out += whole
        low = max([high - longest, *(f[1] for f in whole)])
    return out


def joined(found: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    """Passages without overlaps: overlapping ones become one with the best score."""
    out: list[tuple[int, int, float]] = []
    for start, end, score in sorted(found):
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1]), max(score, out[-1][2])
        else:
            out.append((start, end, score))
    return out


class _Items:
    """Seeds and words of a group of items and of the pieces of long ones.

    Piece ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]`` and belongs to
    item ``item[i]``; an item's first piece is the whole item.
    """

    def __init__(self, ids: list, texts: pa.Array):
        words = hash_words(texts, ALNUM)
        pieces = []
        for i, (start, end) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)):
            pieces.append((i, start, end))
            if end - start > PIECE_WORDS:
                last = end - PIECE_WORDS
                pieces += [(i, at, at + PIECE_WORDS) for at in [*range(start, last, PIECE_WORDS // 2), last]]
        hashes = np.concatenate([words.hashes[:0], *(words.hashes[s:e] for _, s, e in pieces)])
        words = Words(hashes, np.cumsum([0, *(e - s for _, s, e in pieces)]))
        grams, valid = shingle_hashes(words, SEED_WORDS)
        self.ids, self.words, self.bounds = ids, words.hashes, words.bounds
        self.item = np.array([i for i, _, _ in pieces], np.int64)
        self.at = np.flatnonzero(valid)
        self.at = self.at[np.argsort(grams[self.at], kind="stable")]
        self.seeds = grams[self.at]
        self.owner = np.searchsorted(self.bounds, self.at, "right") - 1

    def hits(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a position in ``grams`` and a seed with the same hash."""
        first, last = np.searchsorted(self.seeds, grams, "left"), np.searchsorted(self.seeds, grams, "right")
        many = last - first
        at = np.repeat(np.arange(len(grams)), many)
        return at, np.repeat(last - np.cumsum(many), many) + np.arange(len(at))


def _reachable(known: _Items, doc: np.ndarray, item: np.ndarray, words: Words, least: float) -> np.ndarray:
    """Whether each document, sorted, holds enough words of its item to reach the score."""
    out = np.zeros(len(doc), bool)
    sizes = np.diff(known.bounds)
    for own in np.split(np.arange(len(doc)), np.flatnonzero(np.diff(doc)) + 1):
        if len(own):
            size = sizes[item[own]]
            first = np.cumsum(size) - size
            places = np.arange(size.sum()) + np.repeat(known.bounds[item[own]] - first, size)
            held = np.isin(known.words[places], words.hashes[words.bounds[doc[own[0]]]:words.bounds[doc[own[0]] + 1]])
            out[own] = np.add.reduceat(held, first, dtype=np.int64) >= least * size
    return out


def _leaks(known: _Items, least: float, batch: pa.RecordBatch) -> list[tuple[int, int, int, int, float]]:
    """Row, item, start, end and score of each passage in the texts of a batch."""
    words = hash_words(batch.column("text"), ALNUM)
    grams, valid = shingle_hashes(words, SEED_WORDS)
    places = np.flatnonzero(valid)
    at, seed = known.hits(grams[places])
    at, item = places[at], known.owner[seed]
    doc = np.searchsorted(words.bounds, at, "right") - 1
    # Where the item would begin if the passage were a plain copy.
    begin = at - (known.at[seed] - known.bounds[item])
    order = np.lexsort((begin, item, doc))
    doc, item, begin = doc[order], item[order], begin[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(doc) != 0) | (np.diff(item) != 0)])) if len(doc) else order
    last = np.append(first[1:], len(doc))
    found: dict[tuple[int, int], list] = {}
    for k in np.flatnonzero(_reachable(known, doc[first], item[first], words, least)):
        d, i, starts = doc[first[k]], item[first[k]], begin[first[k]:last[k]]
        own = known.words[known.bounds[i]:known.bounds[i + 1]]
        slack = len(own) // 2 + SEED_WORDS
        # Stretches that overlap are searched as one, so no passage is found twice.
        for near in np.split(starts, np.flatnonzero(np.diff(starts) > len(own) + 2 * slack) + 1):
            low = max(words.bounds[d], near[0] - slack)
            high = min(words.bounds[d + 1], near[-1] + len(own) + slack)
            for start, end, score in passages(own, words.hashes[low:high], least * MATCH * len(own)):
                start, end = int(low + start - words.bounds[d]), int(low + end - words.bounds[d])
                found.setdefault((int(d), int(known.item[i])), []).append((start, end, score / (MATCH * len(own))))
    return [(d, i, *passage) for (d, i), own in found.items() for passage in joined(own)]


def _item_groups(items: DataFrame) -> Iterator[Broadcast]:
    """The items in groups of about ``GROUP_BYTES``, each sent to every task."""
    items = with_text(items, "text", "item_id").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-size // GROUP_BYTES)
    for k in range(groups):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == k).toArrow()
        known = _Items(part["item_id"].to_pylist(), pa.array(part["text"].to_pylist(), pa.string()))
        if len(known.seeds):
            yield items.sparkSession.sparkContext.broadcast(known)


def find_leaks(docs: DataFrame, items: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """One row per passage of a document that matches a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``. Words
    are counted from 0 as runs of letters and digits, and ``end_word`` is exclusive.
    ``score`` is 1 for a perfect copy of the item or of a piece of ``PIECE_WORDS`` words.
    Null and empty texts match nothing; nor do items of fewer than ``SEED_WORDS``
    words, which can't be told from chance. Repeated rows give repeated results.
    """
    schema = LEAKS.format(docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString())
    docs = with_text(docs, "text", "doc_id")
    arrow = to_arrow_schema(T._parse_datatype_string(schema))
    out = docs.sparkSession.createDataFrame([], schema)
    for group in _item_groups(items):

        def search(batches, group=group):
            for batch in batches:
                for piece in blocks(batch):
                    ids, known = piece.column("doc_id"), group.value
                    rows = [(ids[d].as_py(), known.ids[i], *passage) for d, i, *passage in _leaks(known, least, piece)]
                    if rows:
                        yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, row, strict=True)) for row in rows], arrow)

        out = out.unionByName(docs.mapInArrow(search, schema))
    return out


def drop_leaking(docs: DataFrame, items: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """The documents without a passage of a benchmark item, with all their columns.

    Each row is judged by its own text, so ``doc_id`` may be missing or repeat.
    """
    for group in _item_groups(items):

        def clean(piece, group=group):
            kept = np.ones(len(piece), bool)
            kept[[d for d, *_ in _leaks(group.value, least, piece)]] = False
            return kept

        docs = filter_texts(docs, "text", clean)
    return docs


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in the documents."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
