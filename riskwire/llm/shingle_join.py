"""Find groups of documents whose sets of word shingles are nearly the same.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join is exact: documents are in one component exactly when a
chain of links joins them.

Shingles get one order for the whole table, rarest first, by counts in a
fixed number of buckets taken over all documents. Similar sets must share
some of their first shingles, so only those prefixes are compared. Each document
lengthens its prefix by as many shingles as lowers its estimated number of
candidates; two documents must then share as many shingles as the shorter
extension allows for (adaptive multi-match prefixes).

Groups of any size stay cheap:

* documents with equal sets are joined through one representative;
* each prefix shingle first compares its documents with one central document
  only. Documents that link to it need not be compared with one another;
* the rest is compared exactly, and only across the groups found so far and where
  the places of a shared shingle leave room for a link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import ensure_checkpoint_dir, read_table, run_dir
from .hashing import Words, blocks, hash_words, mix, shingle_hashes
from .texts import map_texts, stored, with_text

# Shingle counts are kept in 2 ** COUNT_BITS buckets, whatever the input size.
COUNT_BITS = 18
LONGEST_EXTENSION = 6
# Cost of checking a candidate, in units of reading one prefix entry.
CHECK_COST = 20.0
# Bins of a set's outline, which counts its shingles by their hash.
OUTLINE_BINS = 128
# Ids to look up go to every task up to this number (16 MB), and are joined beyond it.
MOST_BROADCAST_IDS = 2_000_000


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text.

    A text with fewer than ``n`` words has one shingle, its whole sequence; a
    text without words has none.
    """
    words = hash_words(texts)
    grams, valid = shingle_hashes(words, n)
    out = []
    for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if end - start >= n:
            out.append(np.unique(grams[start:end - n + 1]))
        elif end > start:
            own = Words(words.hashes[start:end], np.array([0, end - start]))
            out.append(shingle_hashes(own, end - start)[0][:1])
        else:
            out.append(np.empty(0, np.uint64))
    return out


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame, n: int) -> np.ndarray:
    """Documents per bucket of shingles, counted over the whole table.

    Every task adds up its documents; the result has a fixed size.
    """

    def count(batches):
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for piece in blocks(batch):
                sets = shingle_sets(piece.column("text"), n)
                total += np.bincount(_bucket(np.concatenate(sets)), minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], ["bucket", "docs"])

    rows = docs.select("text").mapInArrow(count, "bucket int, docs bigint").groupBy("bucket").agg(F.sum("docs").alias("docs")).toArrow()
    out = np.zeros(1 << COUNT_BITS, np.int64)
    out[np.asarray(rows["bucket"])] = np.asarray(rows["docs"])
    return out


def _prefix(shingles: np.ndarray, excess: np.ndarray, percent: int) -> tuple[np.ndarray, int, int]:
    """Prefix, matches that it asks for, and number of rare shingles of a set.

    ``excess`` estimates by bucket how many more documents than usual have a
    shingle.
    """
    size = len(shingles)
    if not size:
        return shingles, 1, 0
    cost = excess[_bucket(shingles)]
    order = np.lexsort((shingles, cost))
    shared = -(-percent * size // 100)
    most = min(LONGEST_EXTENSION, shared)
    lengths = size - shared + np.arange(1, most + 1)
    entries = np.cumsum(cost[order[:lengths[-1]]])[lengths - 1]
    matches = int(np.argmin(entries * (1 + CHECK_COST / np.arange(1, most + 1)) + lengths)) + 1
    return shingles[order[:lengths[matches - 1]]], matches, int((cost == 0).sum())


def _prefixes(docs: DataFrame, n: int, percent: int) -> DataFrame:
    counts = shingle_counts(docs, n)
    usual = np.median(counts)
    # Differences within the noise of a bucket's count don't order shingles.
    levels = np.floor(2 * np.log2(np.maximum(1, (counts - usual) / (4 * np.sqrt(usual) + 1))))
    excess = np.where(levels > 0, 2 ** (levels / 2) * (4 * np.sqrt(usual) + 1), 0)
    shared = docs.sparkSession.sparkContext.broadcast(excess)

    def compute(batch):
        sets = shingle_sets(batch.column("text"), n)
        found = [_prefix(s, shared.value, percent) for s in sets]
        marks = np.array([[mix(s).sum(), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum()] for s in sets], np.uint64).reshape(-1, 2)
        return [np.array([len(s) for s in sets], np.int64), marks[:, 0].copy().view(np.int64), marks[:, 1].copy().view(np.int64),
                pa.array([p.view(np.int64) for p, _, _ in found], pa.list_(pa.int64())),
                np.array([m for _, m, _ in found], np.int32), np.array([r for _, _, r in found], np.int64),
                pa.array([np.bincount((s % np.uint64(OUTLINE_BINS)).astype(np.int64), minlength=OUTLINE_BINS).astype(np.int32) for s in sets],
                         pa.list_(pa.int32()))]

    return map_texts(docs, ["doc_id"], "n_shingles long, mark_a long, mark_b long, prefix array<long>, matches int, rare long, outline array<int>",
                     compute)


def _linked(pairs: DataFrame, outlines: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole shingle sets are similar enough.

    Sets share no more than their outlines do bin by bin, so only pairs with outlines
    that are similar enough get their whole sets compared. The set of ``a`` is made where its text is and moves
    to that of ``b`` once. Half of each hash moves first; that decides all pairs but those so close to the
    threshold that a few equal halves of different hashes matter.
    """

    def reaches(both: str, sizes: str = "sizes") -> str:
        return f"{100 + percent} * cast({both} as long) >= {percent} * cast({sizes} as long)"

    def compared(pairs: DataFrame, half: bool) -> DataFrame:
        """The pairs with the number of hashes, or of halves of hashes, that both sets have."""
        kind, own = (pa.int32(), np.uint32) if half else (pa.int64(), np.uint64)

        def sets(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
            return map_texts(rows, columns, f"{name} array<{'int' if half else 'long'}>", lambda batch: [
                pa.array([s.astype(own).view(kind.to_pandas_dtype()) for s in shingle_sets(batch.column("text"), n)], pa.list_(kind))])

        asked, partners = pairs, pairs.select("b").distinct()
        if pairs.count() <= MOST_BROADCAST_IDS:
            asked, partners = F.broadcast(asked), F.broadcast(partners)
        x = sets(docs.withColumnRenamed("doc_id", "a").join(asked, "a"), ["a", "b", "sizes", "slack"], "x")
        y = sets(docs.withColumnRenamed("doc_id", "b").join(partners, "b", "left_semi"), ["b"], "y").dropDuplicates(["b"])
        return x.join(y, "b").selectExpr("a", "b", "sizes", "slack", "size(array_intersect(x, y)) as shared")

    # Some size_a * size_b / 2 ** 32 halves are equal by chance; many more than that never are.
    pairs = (pairs.join(outlines.toDF("a", "size_a", "bins_a"), "a").join(outlines.toDF("b", "size_b", "bins_b"), "b")
             .where(reaches("aggregate(zip_with(bins_a, bins_b, (x, y) -> least(x, y)), 0, (s, x) -> s + x)", "size_a + size_b"))
             .selectExpr("a", "b", "size_a + size_b as sizes", "16 + cast(4D * size_a * size_b / 4294967296 as long) as slack").checkpoint())
    near = compared(pairs, half=True).where(reaches("shared + slack")).distinct().checkpoint()
    sure = reaches("shared - slack")
    exact = compared(near.where(f"not ({sure})").drop("shared"), half=False).where(reaches("shared"))
    return near.where(sure).unionByName(exact).select("a", "b").distinct().checkpoint()


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that the document reaches over
    links, itself included. Null texts, and texts without words, link with
    nothing. Documents without ``doc_id`` are left out. If a ``doc_id`` repeats,
    its rows must have the same text; each gets a row.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    folder = run_dir(docs.sparkSession, "shingles")
    docs = with_text(docs, text, "doc_id").where("doc_id is not null")
    sets = stored(_prefixes(docs, n, percent), folder, "sets")
    alike = ["mark_a", "mark_b", "n_shingles"]
    first = stored(sets.where("n_shingles > 0").groupBy(*alike).agg(F.min("doc_id").alias("id"), *[
        F.first(c).alias(c) for c in ("prefix", "matches", "rare", "outline")]), folder, "first")
    # Most shingles are in one set only. Only a shingle and its set's id move to find that out.
    repeated = first.select(F.explode("prefix").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("docs")).where("docs > 1").select("shingle")
    entries = first.select(F.posexplode("prefix").alias("position", "shingle"), "id").join(repeated, "shingle")
    entries = stored(entries, folder, "entries").join(first.select("id", F.col("n_shingles").alias("size"), "matches", "rare"), "id")
    # A shingle in no other prefix can't be shared with a document that shares a later one.
    earlier = F.row_number().over(Window.partitionBy("id").orderBy("position")) - 1
    entries = stored(entries.withColumn("earlier", earlier), folder, "repeated")
    # The document with the fewest rare shingles is the likeliest original of its copies.
    centres = entries.groupBy("shingle").agg(F.min(F.struct("rare", "id", "size")).alias("centre"))
    near = f"100 * least({{0}}, {{1}}) >= {percent} * greatest({{0}}, {{1}})"
    pairs = entries.join(centres, "shingle").where("id <> centre.id").where(near.format("size", "centre.size")).select(
        F.col("id").alias("a"), F.col("centre.id").alias("b")).distinct()
    outlines = first.select("id", "n_shingles", "outline")
    links = _linked(pairs, outlines, docs, n, percent)

    # Documents with one label are known to be connected.
    labels = links.groupBy("a").agg(F.min("b").alias("label"))
    entries = (entries.join(labels.withColumnRenamed("a", "id"), "id", "left")
               .select("shingle", "id", "size", "matches", "position", "earlier", F.coalesce("label", "id").alias("label")))
    mixed = entries.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("shingle")
    entries = stored(entries.join(mixed, "shingle"), folder, "mixed")
    main = entries.groupBy("shingle", "label").agg(F.count("*").alias("docs")).groupBy("shingle").agg(
        F.max_by("label", F.struct("docs", "label")).alias("main"))
    entries = entries.join(main, "shingle").withColumn("other", F.col("label") != F.col("main"))
    # Up to the shared shingle and behind it, no more than this can be shared.
    most = "least(x.earlier, y.earlier) + least(x.size - x.position, y.size - y.position)"
    close = f"{100 + percent} * ({most}) >= {percent} * (x.size + y.size)"
    x, y = entries.where("other").alias("x"), entries.alias("y")
    rest = (x.join(y, F.expr("x.shingle = y.shingle and x.label <> y.label and (not y.other or x.id < y.id) and "
                             + near.format("x.size", "y.size") + " and " + close))
            .groupBy(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
            .agg(F.count("*").alias("shared"), F.min(F.least("x.matches", "y.matches")).alias("matches"))
            .where("shared >= matches").select("a", "b"))
    known = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = _linked(rest.join(known, ["a", "b"], "left_anti"), outlines, docs, n, percent)

    groups = connected_components(links.unionByName(more))
    return (sets.join(first.select(*alike, "id"), alike, "left").join(groups, "id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each group of similar texts, that with the smallest ``doc_id``.

    Every row counts by itself, so ``doc_id`` may be missing or repeat. Rows are told apart by a 64-bit hash
    of their columns (but maps and variants), so no copy of the texts is written; rows that are equal in these are one.
    """
    folder = run_dir(docs.sparkSession, "groups")
    plain = [f.name for f in docs.schema if not any(t in f.dataType.simpleString() for t in ("map<", "variant"))]
    keyed = docs.withColumn("row key", F.xxhash64(*plain))
    rows = stored(keyed.groupBy("row key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), folder, "rows")
    groups = similar_groups(keyed.select(F.col("row key").alias("doc_id"), "text"), n, percent).select(F.col("doc_id").alias("row key"), "component_id").distinct()
    groups = stored(groups, folder, "groups")
    # Groups of one row need no choice.
    shared = groups.where("component_id <> `row key`").select("component_id").distinct()
    members = groups.join(shared, "component_id").join(rows, "row key")
    kept = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row key")).alias("kept"))
    dropped = members.join(kept, "component_id").where("`row key` <> kept.`row key`").select("row key", F.lit(True).alias("drop"))
    # Of equal rows one is needed; they are few or come in few groups, so only they are moved.
    chosen = stored(dropped.unionByName(rows.where("copies > 1").select("row key", F.lit(False).alias("drop"))).groupBy("row key").agg(F.max("drop").alias("drop")), folder, "chosen")
    chosen = F.broadcast(chosen) if chosen.count() <= MOST_BROADCAST_IDS else chosen
    single = keyed.join(chosen, "row key", "left_anti")
    equal = keyed.join(chosen.where("not drop"), "row key", "left_semi").dropDuplicates(["row key"])
    return single.unionByName(equal).select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their 3-word shingles."""
    return similar_groups(read_table(spark, tables_dir, "documents"), 3, 90)
