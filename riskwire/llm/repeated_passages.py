"""Find passages of at least 50 words that documents repeat from one another.

1. Seeds are k-word windows, thinned to the smallest hash of every ``WINDOW``
   neighbours, so two texts that share a long enough run share a seed there.
2. All pairs of places that share a seed are compared, up to ``MOST_PLACES`` places. A
   more frequent seed is a common phrase or part of a passage with very many copies: each
   place is compared with the seed's first document, and the seed is joined again together
   with one and with two other repeated seeds near it, whichever of those between them
   an edit has changed. So documents that share several common phrases in one passage meet
   each other, or all meet one document that has the same phrases there. The work stays
   linear in the number of seeds.
3. For each pair of documents, seeds on one diagonal merge into segments. The
   best ordered chain of segments, with a cost for gaps, is found through a
   Fenwick tree over positions in the partner.
4. Chains grow outwards while words agree, and both sides are aligned by their
   longest common subsequence. Alignments with too many edits are dropped. Chains between
   documents that share a passage are aligned in one group, so the words of each document
   are moved there once and not once per pair.
5. Overlapping and touching alignments of a document join into passages. Passages that
   alignments connect form a group, so all documents that share a passage are in one
   group, also where very many were compared with its first document only.

Exact copies of a text go through steps 1 to 4 once; each copy is itself a
passage.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import ensure_checkpoint_dir, read_table, run_dir
from .hashing import Words, blocks, hash_words, mix, shingle_hashes, value_bytes
from .texts import map_texts, stored, with_text

SEED_WORDS = 5
WINDOW = 12
# Places of a seed, and of several frequent seeds together, that are compared in all pairs.
MOST_PLACES = 32
MOST_COMBINED = 8
# Repeated seeds in a row that are also joined as one: some 18 and 37 words.
RUNS = (3, 6)
# A place and the distances from there to the middle and last of several seeds share one number.
PLACE = 1 << 16
LEAST_WORDS = 50
# A single alignment may be shorter: its neighbours may match other documents.
LEAST_ALIGNED = 16
LEAST_IDENTITY = 0.8
GAP_COST = 0.25
# Stretches of words to cut from texts go to every task up to this number (some 100 MB), and are joined beyond it.
MOST_BROADCAST_SPANS = 2_000_000
# Words around a chain that its alignment may grow into.
MARGIN = WINDOW + 3 * SEED_WORDS
# Larger groups of chains are divided, and so many words are aligned in one go.
MOST_WORDS = 1_000_000


# A stretch of one document and what it matches in another.
_ALIGNED = ["id", "partner", "start", "end", "other_start", "other_end"]
_ALIGNED_TYPES = ", ".join(f"{c} long" for c in _ALIGNED)
# A chain, the stretches of words to align it on, and the group of chains it is aligned with.
_CHAIN = [*_ALIGNED, "from", "to", "other_from", "other_to", "home"]


def seed_positions(grams: np.ndarray) -> np.ndarray:
    """Positions of the smallest hash in every run of ``WINDOW`` windows."""
    if len(grams) <= WINDOW:
        return np.array([grams.argmin()]) if len(grams) else np.empty(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)
    return np.unique(runs.argmin(1) + np.arange(len(runs)))


def _seeds(batch: pa.RecordBatch):
    words = hash_words(batch.column("text"))
    grams, _ = shingle_hashes(words, SEED_WORDS)
    sizes, marks, seeds, places = np.diff(words.bounds), [], [], []
    for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        own = words.hashes[start:end] + mix(np.arange(end - start))
        marks.append((mix(own).sum(), mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum()))
        at = seed_positions(grams[start:max(start, end - SEED_WORDS + 1)])
        seeds.append(grams[start + at].view(np.int64))
        places.append(at)
    marks = np.array(marks, np.uint64).reshape(-1, 2)
    return [sizes, marks[:, 0].copy().view(np.int64), marks[:, 1].copy().view(np.int64),
            pa.array(seeds, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int32()))]


def best_chains(x: np.ndarray, y: np.ndarray, size: np.ndarray) -> list[list[int]]:
    """Disjoint chains of segments, best first.

    Segment ``i`` covers ``size[i]`` words from ``x[i]`` and from ``y[i]``. In a chain
    both rise. A chain scores its covered words less ``GAP_COST`` for each word
    between its segments on either side. Segments must be sorted by ``x``.
    """
    if len(x) == 1:
        return [[0]]
    ends = np.unique(y + size).tolist()
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(ends) + 1)
    score, before = np.zeros(len(x)), np.full(len(x), -1)
    waiting = np.argsort(x + size, kind="stable").tolist()
    k = 0
    for i in range(len(x)):
        # Segments that end before this one begins enter the tree.
        while k < len(waiting) and x[waiting[k]] + size[waiting[k]] <= x[i]:
            j = waiting[k]
            entry = (score[j] + GAP_COST * (x[j] + y[j] + 2 * size[j]), j)
            at = bisect_right(ends, y[j] + size[j])
            while at < len(tree):
                tree[at] = max(tree[at], entry)
                at += at & -at
            k += 1
        at, best = bisect_right(ends, y[i]), (-np.inf, -1)
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (x[i] + y[i])
        score[i] = size[i] + max(0.0, gain)
        before[i] = best[1] if gain > 0 else -1
    used, chains = np.zeros(len(x), bool), []
    for i in np.argsort(-score, kind="stable"):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(int(i))
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def _by_document(batches, column: str = "id"):
    """Whole documents from batches sorted by the column ``id``, or whole groups by another ``column``."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        ids = np.asarray(table[column])
        if not len(ids):
            continue
        last = int(np.searchsorted(ids, ids[-1]))
        if last:
            yield table.slice(0, last)
        rest = table.slice(last)
    if rest is not None and rest.num_rows:
        yield rest


def _combined(batches):
    """Frequent seeds joined with others near them, from repeated seeds sorted by document.

    Within ``LEAST_WORDS`` words these are all pairs with any repeated seed and all threes of
    frequent ones; runs of neighbours come on top. Seeds changed by an edit are in no other
    document and so are missing here; runs go on over such a gap.
    """
    for table in _by_document(batches):
        doc, seed, at, places = (np.asarray(table[c]) for c in ("id", "seed", "at", "places"))
        order = np.lexsort((at, doc))
        doc, seed, at, often = doc[order], seed[order], at[order] // PLACE, places[order] > MOST_PLACES
        before = np.concatenate([[0], np.cumsum(often)])
        fresh = np.flatnonzero((np.diff(doc) != 0) | (np.diff(at) > 2 * (WINDOW + SEED_WORDS))) + 1
        words = Words(seed.view(np.uint64), np.concatenate([[0], fresh, [len(seed)]]))
        for size in RUNS:
            runs, valid = shingle_hashes(words, size)
            first = np.flatnonzero(valid)
            first = first[before[first + size] > before[first]]
            yield _joined(runs[first], doc, at, first, first + size // 2, first + size - 1)

        # A phrase said over and over counts once here, or a text of one word would have very many pairs of seeds.
        order = np.lexsort((at, seed, doc))
        again = (np.diff(doc[order]) == 0) & (np.diff(seed[order]) == 0) & (np.diff(at[order]) <= LEAST_WORDS)
        order = np.sort(order[np.concatenate([[True], ~again])])
        doc, at, often, hashes = doc[order], at[order], often[order], mix(seed[order].view(np.uint64))
        # Documents lie further apart than the words of a passage.
        place = at + np.cumsum(np.diff(doc, prepend=doc[:1]) != 0) * (int(at.max()) + LEAST_WORDS + 1)
        near = np.searchsorted(place, place + LEAST_WORDS, "right")
        first = np.arange(len(doc))
        for step in range(1, int((near - first).max())):
            first = first[first + step < near[first]]
            middle = first + step
            two = mix(hashes[first] + np.uint64(3) * hashes[middle])
            some = often[first] | often[middle]
            yield _joined(two[some], doc, at, first[some], middle[some], middle[some])
            both = often[first] & often[middle]
            # Every seed from the middle one to the last near one, in one go.
            a, b, two = first[both], middle[both], two[both]
            size = near[a] - b - 1
            a, b, two, start = (np.repeat(v, size) for v in (a, b, two, np.cumsum(size) - size))
            last = b + 1 + np.arange(len(b)) - start
            kept = often[last]
            yield _joined(mix(two[kept] + np.uint64(5) * hashes[last[kept]]), doc, at, a[kept], b[kept], last[kept])


def _joined(seeds, doc, at, first, middle, last):
    """Joined seeds; ``at`` packs the places of the first, middle and last one."""
    places = at[first] * PLACE + (at[middle] - at[first]) * 256 + at[last] - at[first]
    return pa.RecordBatch.from_arrays([pa.array(seeds.view(np.int64)), pa.array(doc[first]), pa.array(places)], ["seed", "id", "at"])


def _repeated(seeds: DataFrame) -> DataFrame:
    """Seeds that several documents hold, with the first of these and the number of places."""
    seeds = seeds.repartition("seed")
    held = seeds.groupBy("seed").agg(F.min(F.struct("id", "at")).alias("first"), F.max("id").alias("last"), F.count("*").alias("places")).where("first.id < last")
    return seeds.join(held.select("seed", F.col("first.id").alias("partner"), F.col("first.at").alias("there"), "places"), "seed")


def _matches(repeated: DataFrame, most: int) -> DataFrame:
    """All pairs of places that share a seed; of seeds with over ``most`` places, each place with the first document."""
    few = repeated.where(F.col("places") <= most).select("seed", "id", "at")
    pairs = few.join(few.toDF("seed", "partner", "there"), "seed").where("partner < id")
    many = repeated.where(F.col("places") > most).where("partner < id")
    return pairs.unionByName(many.drop("places")).drop("seed")


def _chain(batches):
    """Chains of each pair of documents from matches sorted by pair, diagonal and place."""
    for table in _by_document(batches):
        doc, other, at, there = (np.asarray(table[c]) for c in ("id", "partner", "at", "there"))
        doc, other = np.tile(doc, 3), np.tile(other, 3)
        at, there = (np.concatenate([p // PLACE, p // PLACE + p % PLACE // 256, p // PLACE + p % 256]) for p in (at, there))
        diagonal = at - there
        order = np.lexsort((at, diagonal, other, doc))
        # Seeds matched alone and with others count once.
        new = np.any([np.diff(c[order], prepend=-1) != 0 for c in (doc, other, diagonal, at)], axis=0)
        new[:1] = True
        order = order[new]
        doc, other, at, there, diagonal = (c[order] for c in (doc, other, at, there, diagonal))
        pair = (np.diff(doc) != 0) | (np.diff(other) != 0)
        fresh = np.concatenate([[True], pair | (np.diff(diagonal) != 0) | (np.diff(at) > WINDOW + SEED_WORDS)])
        first = np.flatnonzero(fresh)
        last = np.append(first[1:], len(at)) - 1
        size = at[last] - at[first] + SEED_WORDS
        pairs = np.append(np.flatnonzero(np.concatenate([[True], pair])[first]), len(first))
        rows = []
        for begin, end in zip(pairs[:-1], pairs[1:], strict=True):
            own = first[begin:end]
            turn = np.argsort(at[own], kind="stable")
            own, sizes = own[turn], size[begin:end][turn]
            for chain in best_chains(at[own], there[own], sizes):
                a, b = own[chain[0]], own[chain[-1]]
                rows.append((doc[a], other[a], at[a], at[b] + sizes[chain[-1]], there[a], there[b] + sizes[chain[-1]]))
        columns = np.array(rows, np.int64).reshape(-1, 6).T
        doc, other = columns[:2]
        begin, to = _stretch(*columns[2:4])
        # Documents that share a passage mostly have the same first partner there.
        order = np.lexsort((other, to, begin, doc))
        new = np.any([np.diff(c[order], prepend=-1) != 0 for c in (doc, begin, to)], axis=0)
        new[:1] = True
        home = np.empty_like(doc)
        home[order] = other[order][new][np.cumsum(new) - 1]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, begin, to, *_stretch(*columns[4:]), home)], _CHAIN)


def _stretch(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words a chain may grow into. They begin and end on multiples of 32, so that many chains share them."""
    return np.maximum(0, start - MARGIN) // 32 * 32, (end + MARGIN) // 32 * 32 + 32


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, 1 bit per word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        if hit := places.get(word):
            kept = row & hit
            row = (row + kept | row - kept) & full
    return len(a) - row.bit_count()


def _growth(words: np.ndarray, at: np.ndarray, there: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """Words by which those from each of ``at`` and from ``there`` go on alike, a different word counting -2.

    ``step`` is 1 or -1, the direction; ``most`` is the number of words to look at.
    """
    ahead = np.arange(max(1, most.max(initial=0)))
    inside = ahead < most[:, None]
    same = words[np.where(inside, at[:, None] + step * ahead, 0)] == words[np.where(inside, there[:, None] + step * ahead, 0)]
    total = np.where(inside, np.cumsum(np.where(same, 1, -2), 1), 0)
    return np.where(total.max(1) > 0, total.argmax(1) + 1, 0)


def _common_at_least(words: np.ndarray, at: np.ndarray, size: np.ndarray, there: np.ndarray, other_size: np.ndarray) -> np.ndarray:
    """Words that pairs of stretches surely have in common, in order: equal places counted from the start, then from the end."""
    n = np.minimum(size, other_size)
    first = np.cumsum(n) - n
    place = np.arange(n.sum()) - np.repeat(first, n)
    from_start = words[np.repeat(at, n) + place] == words[np.repeat(there, n) + place]
    from_end = words[np.repeat(at + size - n, n) + place] == words[np.repeat(there + other_size - n, n) + place]
    gain = np.cumsum(from_start.astype(np.int64) - from_end)
    before = np.concatenate([[0], gain])[first]
    return np.add.reduceat(from_end, first, dtype=np.int64) + np.maximum(0, np.maximum.reduceat(gain, first) - before)


def _align(batches):
    """Alignments from chains and the stretches of words they need, sorted by group."""
    for table in _by_document(batches, "home"):
        held = np.asarray(table["words"].is_valid())
        home, doc, partner, start, end, other_start, other_end = (np.asarray(table[c].fill_null(0)) for c in ("home", *_ALIGNED))
        data, offsets = value_bytes(table["words"].combine_chunks().fill_null(b""))
        words, offsets = data.view(np.int32), offsets // 4
        # Stretches in order, to look up those of the chains.
        stretches, chains = np.flatnonzero(held), np.flatnonzero(~held)
        if not len(chains):
            continue
        keys = np.concatenate([np.stack([c[stretches] for c in (home, doc, start, end)]),
                               np.stack([home[chains], doc[chains], *_stretch(start[chains], end[chains])]),
                               np.stack([home[chains], partner[chains], *_stretch(other_start[chains], other_end[chains])])], 1)
        order = np.lexsort(keys[::-1])
        number = np.empty(len(order), np.int64)
        number[order] = np.cumsum(np.any(np.diff(keys[:, order], prepend=keys[:, order[:1]]) != 0, axis=0))
        found = np.empty(len(order), np.int64)
        found[number[:len(stretches)]] = stretches
        own, other = found[number[len(stretches):]].reshape(2, -1)
        size = np.cumsum(end[chains] - start[chains])
        for some in np.split(np.arange(len(chains)), np.flatnonzero(np.diff(size // MOST_WORDS)) + 1):
            k, a, b = chains[some], own[some], other[some]
            # Places in the words of all stretches.
            shift, other_shift = offsets[a] - start[a], offsets[b] - start[b]
            at, to, there, until = start[k] + shift, end[k] + shift, other_start[k] + other_shift, other_end[k] + other_shift
            back = _growth(words, at - 1, there - 1, np.minimum(at - offsets[a], there - offsets[b]), -1)
            ahead = _growth(words, to, until, np.minimum(offsets[a + 1] - to, offsets[b + 1] - until), 1)
            spans = np.stack([at - back, to + ahead, there - back, until + ahead])
            at, size_a, there, size_b = spans[0], spans[1] - spans[0], spans[2], spans[3] - spans[2]
            least = LEAST_IDENTITY * (size_a + size_b)
            alike = 2 * _common_at_least(words, at, size_a, there, size_b) >= least
            for i in np.flatnonzero(~alike & (size_a >= LEAST_ALIGNED) & (2 * np.minimum(size_a, size_b) >= least)):
                alike[i] = 2 * common_words(words[at[i]:at[i] + size_a[i]], words[there[i]:there[i] + size_b[i]]) >= least[i]
            alike &= size_a >= LEAST_ALIGNED
            spans -= np.stack([shift, shift, other_shift, other_shift])
            # Chains that grow into the same stretches count once.
            rows = np.stack([doc[k], partner[k], *spans])[:, alike]
            rows = rows[:, np.lexsort(rows)]
            rows = rows[:, np.any(np.diff(rows, prepend=-1) != 0, axis=0)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows], _ALIGNED)


def _cut(batches):
    """The asked-for stretches of each document's words, as 32-bit hashes."""
    for batch in batches:
        for piece in blocks(batch):
            words = hash_words(piece.column("text"))
            short = words.hashes.astype(np.uint32).view(np.int32)
            rows = [(s["home"], doc, s["from"], s["to"], short[start + s["from"]:min(end, start + s["to"])].tobytes())
                    for doc, spans, start, end in zip(piece.column("doc_id").to_pylist(), piece.column("spans").to_pylist(),
                                                      words.bounds[:-1], words.bounds[1:], strict=True) for s in spans]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                             ["home", "id", "start", "end", "words"])


def _aligned(chains: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """Align every chain on the words of both documents.

    Chains with the same first partner are aligned in one group, and each stretch of words is sent there once,
    not once per chain: documents that share a passage are all compared with each other. Large groups are divided.
    """
    parts = chains.groupBy("home").agg(F.ceil(F.sum(F.col("to") - F.col("from")) / MOST_WORDS).alias("parts")).where("parts > 1")
    chains = chains.join(F.broadcast(parts), "home", "left").withColumn(
        "home", F.expr("if(parts is null, home, xxhash64(home, pmod(xxhash64(id, `from`), parts)))")).drop("parts")
    asked = chains.select("home", F.explode(F.array(
        F.struct(F.col("id").alias("doc_id"), "from", "to"),
        F.struct(F.col("partner").alias("doc_id"), F.col("other_from").alias("from"), F.col("other_to").alias("to")))).alias("s"))
    asked = asked.select("home", "s.*").distinct().groupBy("doc_id").agg(F.collect_list(F.struct("home", "from", "to")).alias("spans"))
    asked = stored(asked, folder, "asked")
    # Texts stay where they are as long as the list of stretches can go to every task.
    asked = F.broadcast(asked) if (asked.agg(F.sum(F.size("spans") + 2)).first()[0] or 0) <= MOST_BROADCAST_SPANS else asked
    words = docs.join(asked, "doc_id").mapInArrow(_cut, "home long, id long, start long, end long, words binary")
    rows = chains.select("home", *_ALIGNED).unionByName(words, allowMissingColumns=True)
    return rows.repartition("home").sortWithinPartitions("home").mapInArrow(_align, _ALIGNED_TYPES)


def repeated_passages(docs: DataFrame, text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per passage and partner: ``doc_id``, ``start_word``, ``end_word``, ``partner_id``, ``group_id``.

    Words are runs of characters other than ASCII whitespace, counted from 0;
    ``end_word`` is exclusive and case is ignored. Each ``partner_id`` is a document that holds the passage or a part of it;
    of very many documents that share the same words, each may be a partner of the first only.
    Passages with the same ``group_id`` are connected: each shares words with the next, over any number of
    steps. It is the smallest ``doc_id`` of the group, of which parts may be shorter than ``least_words``. ``doc_id`` must be a whole number and belong to
    one text. Null and short texts have no passages; rows without ``doc_id`` are
    left out, and repeated rows count once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    folder = run_dir(docs.sparkSession, "passages")
    docs = with_text(docs, text, "doc_id").where("doc_id is not null").withColumn("doc_id", F.col("doc_id").cast("long"))
    found = stored(map_texts(docs, ["doc_id"], "size long, mark_a long, mark_b long, seeds array<long>, places array<int>", _seeds), folder, "found")
    alike = ["mark_a", "mark_b", "size"]
    texts = found.where(f"size >= {SEED_WORDS}").groupBy(*alike).agg(
        F.min("doc_id").alias("id"), F.max("doc_id").alias("last"), F.first("seeds").alias("seeds"), F.first("places").alias("places"))
    seeds = texts.select("id", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        F.col("s.seeds").alias("seed"), "id", (F.col("s.places").cast("long") * PLACE).alias("at"))
    repeated = stored(_repeated(seeds), folder, "repeated")
    by_document = repeated.select("id", "seed", "at", "places").repartition("id").sortWithinPartitions("id")
    combined = stored(_repeated(by_document.mapInArrow(_combined, "seed long, id long, at long")), folder, "combined")
    matches = _matches(repeated, MOST_PLACES).unionByName(_matches(combined, MOST_COMBINED))
    chains = stored(matches.repartition("id").sortWithinPartitions("id").mapInArrow(_chain, ", ".join(f"`{c}` long" for c in _CHAIN)), folder, "chains")
    size = F.col("size")
    copies = found.join(texts.where("id < last").select(*alike, "id"), alike).where("doc_id <> id").select(
        F.col("doc_id").alias("id"), F.col("id").alias("partner"), *[v.cast("long").alias(c) for c, v in zip(_ALIGNED[2:], (F.lit(0), size, F.lit(0), size), strict=True)]).distinct()
    aligned = stored(_aligned(chains, docs, folder).unionByName(copies), folder, "aligned")

    # Both sides of an alignment are passages. Of those that begin at one word the longest matters, so a document
    # that very many others share comes down to one row per word.
    other = aligned.select(F.col("partner").alias("id"), F.col("id").alias("partner"), F.col("other_start").alias("start"), F.col("other_end").alias("end"))
    both = aligned.select("id", "partner", "start", "end").unionByName(other)
    places = both.groupBy("id", "start").agg(F.max("end").alias("end"))
    order = Window.partitionBy("id").orderBy("start")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    places = places.withColumn("fresh", F.when(reach.isNull() | (F.col("start") > reach), F.col("start")))
    places = stored(places.withColumn("first", F.last("fresh", ignorenulls=True).over(order)).drop("fresh"), folder, "places")

    # A passage is known by its document and first word.
    node = places.select("id", "start", F.struct("id", "first").alias("node"))
    links = (aligned.select("id", "partner", "start", "other_start").join(node.withColumnRenamed("node", "a"), ["id", "start"])
             .join(node.toDF("partner", "other_start", "b"), ["partner", "other_start"]).select("a", "b"))
    groups = connected_components(links).select("id.id", "id.first", F.col("component.id").alias("group_id"))
    passages = places.groupBy("id", "first").agg(F.max("end").alias("end")).where(F.col("end") - F.col("first") >= least_words)
    partners = both.select("id", "start", "partner").join(places.select("id", "start", "first"), ["id", "start"]).select("id", "first", "partner").distinct()
    return passages.join(groups, ["id", "first"]).join(partners, ["id", "first"]).select(
        F.col("id").alias("doc_id"), F.col("first").alias("start_word"), F.col("end").alias("end_word"), F.col("partner").alias("partner_id"), "group_id")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that the documents repeat from one another."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
