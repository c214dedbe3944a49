"""Exact nearest vectors: tiled matrix products of queries and shards.

Rows are dealt into shards and queries into blocks of bounded size.  Each task multiplies
one block with one shard and selects the best of that tile; the partial lists of a query
are merged as a tree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.llm.common import table, task_count
from oficina.llm.vectors import best_columns, matrix, merge_lists, usable

#: Rows of a shard and of a query block; a tile is multiplied 256 queries at a time.
TILE_ROWS = 8192
STEP = 256


def quantized_product(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of floor(256 x), exact as long as they fit a 64-bit integer."""
    a, b = np.floor(256 * queries), np.floor(256 * rows)
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2.0 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, tile_rows: int = TILE_ROWS) -> DataFrame:
    """The ``k`` highest integer products of each query with all other rows.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``.  Null vectors and those with null or non-finite components take no part;
    vectors of different lengths are not compared; rows with the query's own ``vec_id``
    are not its candidates; a query without candidates has no rows.
    """
    def tile(part: pa.Table) -> pa.Table:
        asks = part["asks"]
        queries, rows = part.filter(asks), part.filter(pa.compute.invert(asks))
        found = []
        if len(queries) and len(rows):
            order = np.argsort(rows["vec_id"].to_numpy(), kind="stable")
            ids, right = rows["vec_id"].to_numpy()[order], matrix(rows["embedding"])[order]
            for start in range(0, len(queries), STEP):
                some = queries.slice(start, STEP)
                own, score = some["vec_id"].to_numpy(), quantized_product(matrix(some["embedding"]), right)
                q, r = best_columns(score, k + 1)  # one more, for the query itself
                found.append((own[q], ids[r], score[q, r]))
        q, r, s = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        keep = q != r
        lane = rows["shard"][0].as_py() if len(rows) else 0
        return pa.table({"query_id": q[keep], "vec_id": r[keep], "score": s[keep],
                         "lane": np.full(int(keep.sum()), lane, dtype=np.int64)})

    rows = usable(vectors).withColumn("size", F.size("embedding"))
    n, n_queries = rows.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    shards, blocks = task_count(vectors, n, tile_rows), max(1, -(-n_queries // tile_rows))
    spot = F.xxhash64("vec_id")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = rows.where(is_query).withColumn("block", F.pmod(spot, F.lit(blocks)).cast("int")).withColumn("shard", every(shards))
    right = rows.withColumn("shard", F.pmod(spot, F.lit(shards)).cast("int")).withColumn("block", every(blocks))
    both = left.withColumn("asks", F.lit(True)).unionByName(right.withColumn("asks", F.lit(False)))
    found = both.groupBy("size", "shard", "block").applyInArrow(
        tile, "query_id long, vec_id long, score long, lane long")
    return merge_lists(found, k, lanes=shards)


def exact_vector_search(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best matches of every 50th vector among all vectors, by integer product."""
    return nearest(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
