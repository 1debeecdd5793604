"""Mix documents of several sources to target sizes, dealt over output shards.

1. Each source's documents fall into blocks by a hash of their id and text. The number of
   blocks is bounded, whatever the input size, so their word counts fit the driver.
2. A source's target is filled with blocks in random order. Every full pass
   takes all its blocks; the last pass takes each next block that still fits.
3. A splitting tree deals the block quotas over the shards: each node halves its
   shards and draws, from the multivariate hypergeometric distribution, how many
   blocks of each source go left. Every block is dealt exactly once, and every
   shard has the mixture of the whole, up to chance.
4. The documents follow their blocks to the shards and are shuffled there.

All draws depend on ``seed`` alone, so reruns and retried tasks agree.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table

WORD = r"[^\\x20\\x09-\\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_BLOCKS = 1 << 20
SOURCE_BLOCKS = 4096
# Words that one task of the shuffled mix takes, some 100 MB.
TASK_WORDS = 16_000_000


def weighted_targets(sizes: list[int], share: float = 1.5, most_repeats: float = 2.0, weights=WEIGHTS) -> list[float]:
    """Target sizes of sources in order.

    ``share`` times the total size is divided by ``weights``, which repeat. No target
    passes ``most_repeats`` times its source's size; what is left over is
    divided again among the others.
    """
    weight = np.array([weights[i % len(weights)] for i in range(len(sizes))], float)
    limit = np.array(sizes, float) * most_repeats
    target, full = np.zeros(len(sizes)), np.zeros(len(sizes), bool)
    left = share * float(sum(sizes))
    while not full.all():
        fair = np.where(full, 0, weight) * left / weight[~full].sum()
        over = ~full & (fair >= limit)
        if not over.any():
            target[~full] = fair[~full]
            break
        target[over] = limit[over]
        left -= limit[over].sum()
        full |= over
    return target.tolist()


def fill_target(words: np.ndarray, target: float, random: np.random.Generator) -> np.ndarray:
    """Numbers of the blocks to take, repeats included, in the order taken."""
    passes, total = [], int(words.sum())
    if total <= 0:
        return np.empty(0, np.int64)
    whole = int(target / total + 1e-9)
    passes = [random.permutation(len(words)) for _ in range(whole)]
    left, last = target - whole * total, []
    for block in random.permutation(len(words)):
        if 0 < words[block] <= left:
            last.append(block)
            left -= words[block]
    return np.concatenate([*passes, np.array(last, np.int64)]).astype(np.int64)


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard: rows are shards and add up to ``quotas``."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    drawn = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, left, random), split_quotas(quotas - drawn, shards - left, random)])


def _planned(docs: DataFrame, columns: list[str], targets: Callable[[list[int]], list[float]], shards: int, seed: int) -> tuple[DataFrame, int]:
    """``row``, a struct of ``columns``, and what ``plan_mix`` adds; and the words of the whole mix.

    Each row goes with its own block, so ids may be missing or repeat.
    """
    spark = docs.sparkSession
    sources = docs.select("source").distinct().count()
    blocks = max(16, min(SOURCE_BLOCKS, MOST_BLOCKS // max(1, sources)))
    sized = docs.select(F.struct(*columns).alias("row"), "source", F.expr(f"cast(coalesce(regexp_count(text, '{WORD}'), 0) as long)").alias("size"),
                        F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(blocks)).cast("int").alias("block"))
    counts: dict[str | None, np.ndarray] = {}
    for source, block, size in sized.groupBy("source", "block").agg(F.sum("size")).toLocalIterator():
        counts.setdefault(source, np.full(blocks, -1, np.int64))[block] = size
    names = sorted(counts, key=lambda s: (s is None, s or ""))
    random = np.random.default_rng(seed)
    used = [np.flatnonzero(counts[s] >= 0) for s in names]
    sizes = [int(counts[s][u].sum()) for s, u in zip(names, used, strict=True)]
    goals = targets(sizes)
    taken = [u[fill_target(counts[s][u], goal, random)] for s, u, goal in zip(names, used, goals, strict=True)]
    rows = []
    if names:
        quotas = split_quotas(np.array([len(t) for t in taken], np.int64), shards, random)
        for k, own in enumerate(taken):
            where: dict[int, list[int]] = {int(b): [] for b in used[k]}
            for block, shard in zip(own, np.repeat(np.arange(shards), quotas[:, k]), strict=True):
                where[int(block)].append(int(shard))
            rows += [(names[k], block, sizes[k], goals[k], to) for block, to in where.items()]
    plan = spark.createDataFrame(rows, "to_source string, to_block int, source_size long, target double, shards array<int>")
    return (sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("to_source")) & (F.col("block") == F.col("to_block")))
            .select("row", "size", "source_size", "target", "shards")), int(sum(goals))


def plan_mix(docs: DataFrame, targets: Callable[[list[int]], list[float]] = weighted_targets, shards: int = 64,
             seed: int = 11) -> DataFrame:
    """Add to ``doc_id``, ``source`` and ``text`` where the mix puts each document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` and ``shards``,
    the shard of each copy taken. A null source is a source of its own, last in
    order; a null text has no words. ``targets`` gets the sources' sizes in code
    point order.
    """
    return _planned(docs, ["doc_id"], targets, shards, seed)[0].select("row.doc_id", "size", "source_size", "target", "shards")


def mix_sources(docs: DataFrame, targets: Callable[[list[int]], list[float]] = weighted_targets, shards: int = 64,
                seed: int = 11) -> DataFrame:
    """The mixed corpus: every copy taken of every row, with its ``mix_shard``.

    Rows come grouped by shard, in random order within it. A column ``mix_shard`` of the
    documents gives way to the new one.
    """
    plan, words = _planned(docs, docs.columns, targets, shards, seed)
    plan = plan.select("row", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64("row.doc_id", "row.text", "copy", F.lit(seed))
    # Shards are spread over as many tasks as their size needs.
    parts = max(1, -(-words // (shards * TASK_WORDS)))
    mixed = plan.repartition(shards * parts, "shard", F.pmod(order, F.lit(parts))).sortWithinPartitions("shard", order)
    return mixed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "mix_shard"], F.col("shard").alias("mix_shard"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the default mixture takes of each document."""
    docs = read_table(spark, tables_dir, "documents")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")
