"""Group spelling variants: words one letter apart, led by the form that is far more common.

Words one edit apart are found through an index of variable-length grams:

1. Grams that many words hold are the dictionary. At each place of a word its gram
   starts with two letters and grows while it is in the dictionary, so nearly all grams are rare.
2. One edit changes only the grams around it. Each word knows the most grams that
   an edit at any place could change, so that many of its grams and one more surely hold
   an unchanged one. Only those, rarest first, are looked up.
3. Lists of words with an equal gram at the same place, seen from the edit, are merged, and pairs are verified.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .texts import with_text

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 6
LEAST_COUNT = 5
LEAST_RATIO = 5
SHORTEST_GRAM = 2
# A gram belongs to the dictionary if more places than this begin it, and more than one in MOST_GRAMS of all
# places. That keeps the dictionary under (longest gram) x MOST_GRAMS entries.
COMMON_GRAM = 200
MOST_GRAMS = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words (``word``, with A-Z as a-z) and how often all texts hold them (``n``)."""
    words = with_text(docs, text).select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    words = words.where(F.char_length("word") >= least_letters).groupBy(F.translate("word", _UPPER, _LOWER).alias("word"))
    return words.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def common_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """Grams that begin at more than ``COMMON_GRAM`` places of all words, with their number of places.

    Words are enclosed in ``^`` and ``$``.
    """
    grams = words.select(F.concat(F.lit("^"), "word", F.lit("$")).alias("w")).select(F.explode(F.expr(
        f"flatten(transform(sequence({SHORTEST_GRAM}, {longest}), q -> transform(sequence(1, char_length(w) - q + 1), i -> substr(w, i, q))))")).alias("gram"))
    places = words.agg(F.sum(F.char_length("word") + 1)).first()[0] or 0
    rows = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("places")).where(F.col("places") > max(COMMON_GRAM, places // MOST_GRAMS)).toArrow()
    return dict(zip(rows["gram"].to_pylist(), rows["places"].to_pylist(), strict=True))


def split_word(word: str, common: dict[str, int], longest: int) -> list[str]:
    """The gram that begins at each place of ``^word$``."""
    word = f"^{word}$"
    grams = []
    for i in range(len(word) - 1):
        end = i + SHORTEST_GRAM
        while end < min(len(word), i + longest) and word[i:end] in common:
            end += 1
        grams.append(word[i:end])
    return grams


def most_changed(grams: list[str]) -> int:
    """The most grams of a word that a single edit can change."""
    covered = np.zeros(len(grams) + 2, np.int64)
    for i, gram in enumerate(grams):
        covered[i] += 1
        covered[i + len(gram)] -= 1
    # Edits happen behind ``^`` and up to ``$``.
    return int(np.cumsum(covered)[1:len(grams) + 1].max())


def _lookups(common: dict[str, int], longest: int):
    """The grams by which each word is looked up, with their places."""

    def run(batches):
        for batch in batches:
            found = []
            for word in batch.column("word").to_pylist():
                grams = split_word(word, common.value, longest)
                rarest = sorted(range(len(grams)), key=lambda i: (common.value.get(grams[i], 0), grams[i], i))
                found.append([{"gram": grams[i], "place": i} for i in rarest[:most_changed(grams) + 1]])
            kind = pa.list_(pa.struct([("gram", pa.string()), ("place", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(found, kind)], ["word", "n", "grams"])

    return run


def near_words(words: DataFrame, least_letters: int) -> DataFrame:
    """All pairs (``word``, ``n``, ``near``, ``near_n``) of words one inserted, deleted or replaced letter apart, both ways."""
    # With grams no longer than the shortest word, no edit can change all grams of a word.
    longest = max(SHORTEST_GRAM, least_letters)
    common = words.sparkSession.sparkContext.broadcast(common_grams(words, longest))
    grams = words.mapInArrow(_lookups(common, longest), "word string, n long, grams array<struct<gram: string, place: int>>")
    grams = grams.select("word", "n", F.char_length("word").alias("size"), F.explode("grams").alias("g")).checkpoint()
    own = grams.select(F.xxhash64("g.gram", "g.place", "size").alias("key"), "word", "n")
    # Behind a letter that only the longer word has, places differ by one.
    shorter = grams.select(F.explode(F.array(*[F.xxhash64("g.gram", F.col("g.place") + k, F.col("size") + 1) for k in (0, 1)])).alias("key"), "word", "n")
    others = own.withColumn("same_size", F.lit(True)).unionByName(shorter.withColumn("same_size", F.lit(False)))
    pairs = own.alias("x").join(others.alias("y"), F.expr(
        "x.key = y.key and (not y.same_size or x.word < y.word) and levenshtein(x.word, y.word, 1) = 1"))
    pairs = pairs.select(F.col("x.word").alias("word"), F.col("x.n").alias("n"), F.col("y.word").alias("near"), F.col("y.n").alias("near_n")).distinct()
    return pairs.select(F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("p")).select("p.*")


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS,
                      least_count: int = LEAST_COUNT, least_ratio: int = LEAST_RATIO) -> DataFrame:
    """One row per word of all texts: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words are runs of letters with A-Z as a-z, at least ``least_letters`` long (3 or more) and found at least
    ``least_count`` times (``n``). ``n_near`` other words are one edit away. The commonest
    of them (of equals the first by code points) is the word's ``form`` if it is at least ``least_ratio``
    times as common, with its number ``form_n``; ``root`` is the end of the chain of forms, the word
    itself if it has none. Null and empty texts have no words, and an empty table gives no
    rows. Repeated rows count each time. Only the text column is read.
    """
    if least_letters < SHORTEST_GRAM + 1 or least_ratio < 2:
        raise ValueError("words need at least 3 letters, and forms must be at least twice as common")
    ensure_checkpoint_dir(docs.sparkSession)
    words = count_words(docs, text, least_letters, least_count).checkpoint()
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near"))
    near = near_words(words, least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    led = F.col("best.near_n") >= least_ratio * F.col("n")
    words = words.join(near, "word", "left").select(
        "word", F.when(led, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(led, F.col("best.near_n")).alias("form_n")).checkpoint()
    # Each step doubles the distance that a root lies ahead. Counts multiply along a chain, so it is short.
    roots = words.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.toDF("root", "next")
        moved = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
