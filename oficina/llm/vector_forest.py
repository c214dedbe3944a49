"""Approximate nearest vectors by a forest of hash prefixes.

Each tree gives a vector one long string of random hyperplane bits and keeps all vectors
as an array sorted by it.  A query descends to its longest matching prefix.  Then all
trees ascend together, bit by bit, until each has its share of candidates, so prefixes
are long where vectors lie densely and short elsewhere.  Candidates are scored exactly.

The sorted arrays are cut into ranges of bounded size, one per task, whatever the skew.  A
query visits every range that its prefix touches, so the cuts don't change what it finds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oficina.llm.common import cut, table
from oficina.llm.vectors import best_columns, matrix, merge_lists, usable

TREES = 16
#: Part of all rows that a query meets in each tree, and the fewest rows it meets there.
SHARE, FLOOR = 0.04, 3000
#: Array rows of one range.
RANGE_ROWS = 50_000
#: Rows on which the prefixes and the borders of the ranges are fitted; all rows are indexed.
SAMPLE = 1 << 17
SEED = 17


def hash_strings(vectors: np.ndarray, extra: np.ndarray, trees: int, seed: int = SEED) -> np.ndarray:
    """64 bits for each vector and tree.  ``extra`` is one more component: it gives all
    indexed vectors one length, so that the angle orders them as the inner product does."""
    planes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, trees * 64))
    bits = vectors @ planes[:-1] + extra[:, None] * planes[-1] > 0
    return np.packbits(bits.reshape(len(vectors), trees, 64), axis=2).view(">u8")[:, :, 0].astype(np.uint64)


def prefix_ranges(keys: np.ndarray, queries: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last key with the longest prefix of each query that ``least`` of the sorted ``keys`` share."""
    low, high = np.zeros(len(queries), np.uint64), np.full(len(queries), np.uint64(2 ** 64 - 1))
    open_ = np.arange(len(queries))
    for dropped in range(64):
        mask = np.uint64((1 << dropped) - 1)
        first, last = queries[open_] & ~mask, queries[open_] | mask
        done = np.searchsorted(keys, last, "right") - np.searchsorted(keys, first, "left") >= least
        low[open_[done]], high[open_[done]] = first[done], last[done]
        open_ = open_[~done]
    return low, high


def runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Stretches of a sorted batch with one slot and size, of rows or of queries."""
    marks = np.stack([batch[x].to_numpy(zero_copy_only=False).astype(np.int64) for x in ("slot", "size", "asks")])
    ends = [*(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
    for start, end in zip([0, *ends], ends):
        if end > start:
            yield batch.slice(start, end - start)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, trees: int = TREES, share: float = SHARE,
            floor: int = FLOOR, range_rows: int = RANGE_ROWS, sample: int = SAMPLE) -> DataFrame:
    """About the ``k`` largest inner products of each query with all other rows.

    Returns ``query_id``, ``rank``, ``vec_id`` and the exact ``score``; ties go to the
    smaller ``vec_id``.  Null and zero vectors and those with null or non-finite
    components take no part; vectors of different lengths are not compared; of rows that
    repeat a ``vec_id`` the one with the smallest vector counts.  Of equal vectors only the
    ``k + 1`` smallest ids can be in a result, so only those are indexed, and equal queries
    are searched once.

    In each tree a query meets at least ``share`` of all rows, and at least ``floor``.  The
    recall follows that share, so it stays the same as the table grows.
    """
    rows = usable(vectors, zero=False).withColumn("size", F.size("embedding"))
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    index = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy")
    asked = rows.where(is_query)
    searched = cut(asked.groupBy("embedding", "size").agg(F.min("vec_id").alias("vec_id")))
    both = cut(index.withColumn("asks", F.lit(False)).unionByName(searched.withColumn("asks", F.lit(True))))
    squared = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    n, longest = both.agg(F.count(F.when(~F.col("asks"), 1)), F.max(squared)).first()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            for length in batch["size"].unique().to_pylist():
                for start in range(0, len(batch), 2048):
                    part = batch.slice(start, 2048)
                    part = part.filter(pa.compute.equal(part["size"], length))
                    if len(part):
                        own, asks = matrix(part["embedding"]), part["asks"].to_numpy(zero_copy_only=False)
                        extra = np.sqrt(np.maximum(longest - (own * own).sum(axis=1), 0)) * ~asks
                        yield part, hash_strings(own, extra, trees)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, key in hashed(batches):
            lists = pa.FixedSizeListArray.from_arrays(pa.array(key.view(np.int64).ravel()), trees).cast(pa.list_(pa.int64()))
            yield pa.record_batch([part["size"], lists], names=["size", "keys"])

    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1.0, sample / max(n, 1)) * (1 << 30))
    fitted = both.where(~F.col("asks") & chosen).mapInArrow(keys, "size int, keys array<long>").toArrow()
    scale = max(n, 1) / max(len(fitted), 1)
    arrays, borders = {}, {}
    for length in fitted["size"].unique().to_pylist():
        some = np.sort(matrix(fitted.filter(pa.compute.field("size") == length)["keys"], "i8").view(np.uint64), axis=0)
        ranges = max(1, min(len(some), round(len(some) * scale / range_rows)))
        arrays[length], borders[length] = some, some[np.arange(1, ranges) * len(some) // ranges]
    width = 1 + max(map(len, borders.values()), default=0)
    least = max(k + 1, floor) / scale

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, key in hashed(batches):
            length, asks = part["size"][0].as_py(), part["asks"].to_numpy(zero_copy_only=False)
            some = arrays.get(length, np.zeros((0, trees), np.uint64))
            for tree in range(trees):
                low, high = key[:, tree].copy(), key[:, tree].copy()
                low[asks], high[asks] = prefix_ranges(some[:, tree], low[asks], int(np.ceil(max(least, share * len(some)))))
                edge = borders[length][:, tree] if length in borders else some[:, tree]
                first, last = np.searchsorted(edge, low, "left"), np.searchsorted(edge, high, "right")
                # A query visits all ranges that its prefix touches; a row on a border lies in one of those that meet there.
                spread = first + part["vec_id"].to_numpy() % (last - first + 1)
                first, last = np.where(asks, first, spread), np.where(asks, last, spread)
                times = last - first + 1
                source = np.repeat(np.arange(len(part)), times)
                slot = tree * width + first[source] + np.arange(len(source)) - np.repeat(np.cumsum(times) - times, times)
                for start in range(0, len(source), 8192):
                    at = slice(start, start + 8192)
                    own = part.take(pa.array(source[at]))
                    yield pa.record_batch(
                        [pa.array(slot[at].astype(np.int32)), own["size"], own["asks"], pa.array(low[source[at]].view(np.int64)),
                         pa.array(high[source[at]].view(np.int64)), own["vec_id"], own["embedding"]],
                        names=["slot", "size", "asks", "low", "high", "vec_id", "embedding"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, points = None, [], None  # the rows of one range; its queries follow them and pass through
        for part in (run for batch in batches for run in runs(batch)):
            here = part["slot"][0].as_py(), part["size"][0].as_py()
            if here != place:
                place, held, points = here, [], None
            if not part["asks"][0].as_py():
                held.append(part)
                continue
            if not held:
                continue
            if points is None:
                own = pa.Table.from_batches(held).sort_by("vec_id")
                ids, key, points = own["vec_id"].to_numpy(), own["low"].to_numpy().view(np.uint64), matrix(own["embedding"])
            low, high = (part[x].to_numpy().view(np.uint64) for x in ("low", "high"))
            asking, asked_points = part["vec_id"].to_numpy(), matrix(part["embedding"])
            for lo, hi in sorted(set(zip(low.tolist(), high.tolist()))):  # queries that met in one node
                near = np.flatnonzero((key >= np.uint64(lo)) & (key <= np.uint64(hi)))
                mine = np.flatnonzero((low == lo) & (high == hi))
                for start in range(0, len(mine), 256):
                    some = mine[start:start + 256]
                    score = asked_points[some] @ points[near].T
                    q, r = best_columns(score, k + 1)
                    yield pa.record_batch([pa.array(asking[some][q]), pa.array(ids[near[r]]), pa.array(score[q, r])],
                                          names=["query_id", "vec_id", "score"])

    kind = both.schema["embedding"].dataType.simpleString()
    dealt = both.mapInArrow(deal, f"slot int, size int, asks boolean, low long, high long, vec_id long, embedding {kind}")
    found = (dealt.repartitionById(trees * width, F.col("slot")).sortWithinPartitions("slot", "size", "asks")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    lists = (merge_lists(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k + 1)
             .groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("found")))
    own = asked.join(searched.select("embedding", F.col("vec_id").alias("query_id")), "embedding")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("vec_id")), 1, k)
    return (own.join(cut(lists), "query_id").select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def approximate_vector_search(spark: SparkSession, root: str) -> DataFrame:
    """About the 20 nearest of every 20th vector among all vectors, by inner product."""
    return nearest(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
