"""Mixing document sources to target weights by a splitting tree.

Every source is cut into hash blocks, and its target says how many of them the mix draws:
whole passes over the source and a part of one more.  The output is a row of shards.  A
tree splits that row in halves down to single shards; at each node a multivariate
hypergeometric draw says how many blocks of each source go left, so all shards get exact,
disjoint quotas of the same expected mix.  A shard finds its quotas by walking down from
the root alone, so shards are planned in parallel.  Each then shuffles its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.llm.common import cut, table, task_count

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Most passes over a source.
MOST = 3
#: Blocks of a source, at least; a target is met to within a part of one block.
BLOCKS = 4096
SHARD_WORDS = 5_000_000
SEED = 7


class Quota(NamedTuple):
    """What the mix draws of a source: whole passes, then blocks below ``until`` and some ``more``."""
    source: str | None
    source_no: int
    source_size: int
    target: float
    passes: int
    until: int
    more: tuple[int, ...]

    def draws(self, blocks: int) -> int:
        return self.passes * blocks + self.until + len(self.more)


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, most: int = MOST) -> dict[str | None, float]:
    """Share out the sum of all sizes by weight; what exceeds ``most`` times a size is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    fixed: dict[str | None, float] = {}
    while True:
        free = [s for s in order if s not in fixed]
        rest = sum(sizes.values()) - sum(fixed.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s: float(most * sizes[s]) for s in free if share[s] > most * sizes[s]}
        if not above:
            return fixed | share
        fixed |= above


def sized(docs: DataFrame, blocks: int) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and the ``block``, a hash of ``doc_id``."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", words.alias("size"), block_of(blocks).alias("block"))


def block_of(blocks: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(blocks)).cast("int")


def fill(words: np.ndarray, goal: float) -> tuple[int, list[int]]:
    """Blocks whose ``words`` come near ``goal``: all below a number, and a few after it.

    The blocks' order is random, so the first ones are a fair sample; the gap that they
    leave is closed with the largest blocks that fit.
    """
    until = int(np.searchsorted(np.cumsum(words), goal, "right"))
    gap, order, more = goal - words[:until].sum(), until + np.argsort(words[until:], kind="stable"), []
    while len(order) and (n := int(np.searchsorted(words[order], gap, "right"))) and words[order[n - 1]] > 0:
        more.append(int(order[n - 1]))
        gap, order = gap - words[order[n - 1]], order[:n - 1]
    after = np.setdiff1d(np.arange(until, len(words)), more)
    if len(after) and words[after].min() < 2 * gap:  # one more comes nearer than none
        more.append(int(after[np.argmin(np.abs(words[after] - gap))]))
    return until, more


def choose_blocks(words: np.ndarray, goal: float) -> tuple[int, list[int]]:
    """``fill``, or the same around the largest block where the others alone fall short."""
    large = int(np.argmax(words))
    until, more = fill(np.where(np.arange(len(words)) == large, 0, words), goal - words[large])
    around = until, [*more, large] if large >= until and large not in more else more
    miss = lambda x: abs(goal - words[:x[0]].sum() - words[np.array(x[1], dtype=np.int64)].sum())
    return min(fill(words, goal), around, key=miss)


def quotas(sizes: DataFrame, weights: tuple[float, ...], most: int, blocks: int) -> list[Quota]:
    """One quota per source, from the summed sizes of its blocks."""
    summed = cut(sizes.groupBy("source", "block").agg(F.sum("size").alias("words")))
    total = {r["source"]: r["words"] for r in summed.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    target = targets(total, weights, most) if total else {}
    passes = {s: int(target[s] // n) if n else 0 for s, n in total.items()}

    def choose(part: pa.Table) -> pa.Table:
        source, words = part["source"][0].as_py(), np.zeros(blocks, dtype=np.int64)
        words[part["block"].to_numpy()] = part["words"].to_numpy()
        until, more = choose_blocks(words, target[source] - passes[source] * total[source])
        return pa.table({"source": pa.array([source], pa.string()), "until": [until], "more": pa.array([more], pa.list_(pa.int64()))})

    chosen = summed.groupBy("source").applyInArrow(choose, "source string, until long, more array<long>").collect()
    found = {r["source"]: (r["until"], tuple(r["more"])) for r in chosen}
    order = sorted(total, key=lambda s: (s is None, s or ""))
    return [Quota(s, k, total[s], target[s], passes[s], *found[s]) for k, s in enumerate(order)]


def shard_draws(shard: int, shards: int, counts: np.ndarray, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """Where the draws of one shard start and end in the sequence of each source."""
    lo, hi, start = 0, shards, np.zeros_like(counts)
    while hi - lo > 1:
        mid = (lo + hi) // 2
        rng = np.random.default_rng([seed, lo, hi])
        left = rng.multivariate_hypergeometric(counts, int(counts.sum()) * (mid - lo) // (hi - lo), method="marginals")
        if shard < mid:
            hi, counts = mid, left
        else:
            lo, start, counts = mid, start + left, counts - left
    return start, start + counts


def draws(spark: SparkSession, plan: list[Quota], blocks: int, shards: int) -> DataFrame:
    """``source_no``, ``block``, ``pass`` and ``shard`` of every block that the mix draws."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.array([q.draws(blocks) for q in plan], dtype=np.int64)
        for batch in batches if plan else ():
            for shard in batch.column(0).to_pylist():
                for q, start, end in zip(plan, *shard_draws(shard, shards, counts)):
                    at = np.arange(start, end)
                    order = np.r_[np.arange(q.until), np.array(q.more, dtype=np.int64)]
                    block = at % blocks
                    rest = at >= q.passes * blocks
                    block[rest] = order[block[rest]]
                    yield pa.record_batch([pa.array(np.full(len(at), q.source_no)), pa.array(block),
                                           pa.array(at // blocks), pa.array(np.full(len(at), shard))],
                                          names=["source_no", "block", "pass", "shard"])

    return spark.range(shards).mapInArrow(run, "source_no long, block long, pass long, shard long")


def planned(docs: DataFrame, weights: tuple[float, ...], most: int) -> tuple[DataFrame, DataFrame, DataFrame, int, int]:
    """The sized documents, the sources, the draws, and the numbers of blocks and shards."""
    spark = docs.sparkSession
    words = cut(sized(docs, 1 << 30))
    total = words.agg(F.sum("size")).first()[0] or 0
    shards = task_count(docs, total, SHARD_WORDS)
    blocks = max(BLOCKS, 16 * shards)
    sizes = words.withColumn("block", block_of(blocks))
    plan = quotas(sizes, weights, most, blocks)
    sources = spark.createDataFrame([q[:4] for q in plan], "name string, source_no long, source_size long, target double")
    return sizes, sources, draws(spark, plan, blocks, shards), blocks, shards


def report(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """What the mix takes of every document: ``size``, ``source_size``, ``target``, ``taken``.

    Null text has size 0; documents without a source form a source of their own, the
    last.  Rows that repeat a ``doc_id`` are taken or left together.
    """
    sizes, sources, drawn, _, _ = planned(docs, weights, most)
    times = cut(drawn.groupBy("source_no", "block").agg(F.count("*").alias("times")))
    return (sizes.join(sources, F.col("source").eqNullSafe(F.col("name"))).join(times, ["source_no", "block"], "left")
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.coalesce("times", F.lit(0))).alias("taken"), "source"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """The mixed documents, as often as they are drawn, shard by shard in shuffled order."""
    _, sources, drawn, blocks, shards = planned(docs, weights, most)
    keys = cut(drawn.join(sources, "source_no").select(
        F.struct(F.col("name").alias("source"), F.col("block").cast("int").alias("block")).alias("_key"),
        F.struct("shard", "pass").alias("_draw")))
    rows = docs.select(F.struct("source", block_of(blocks).alias("block")).alias("_key"), F.struct(*docs.columns).alias("_doc"))
    spot = F.xxhash64("_doc.doc_id", "_draw.pass", F.lit(SEED + 1))
    return (rows.join(keys, "_key").repartition(shards, "_draw.shard").sortWithinPartitions("_draw.shard", spot)
            .select("_doc.*"))


def mix_report(spark: SparkSession, root: str) -> DataFrame:
    """Mix of all documents: sources weigh 5, 2, 1 in turn, at most 3 passes over each."""
    return report(table(spark, root, "documents"))
