"""Shared pieces of the vector searches: clean rows, partial selection and merging."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable(vectors: DataFrame, zero: bool = True) -> DataFrame:
    """``vec_id`` and ``embedding`` without null, empty or non-finite vectors, one row for each ``vec_id``.

    Of rows that repeat a ``vec_id`` the one with the smallest vector counts.
    ``zero=False`` also leaves out vectors without any component other than 0.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where("vec_id is not null and size(embedding) > 0").where(finite)
    if not zero:
        kept = kept.where(F.exists("embedding", lambda x: x != 0))
    return kept.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))


def matrix(column: pa.ChunkedArray | pa.Array, dtype: str = "f8") -> np.ndarray:
    """A list column whose lists are all of one length, as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def best_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest scores of each row, ties to the first columns."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k, None]
        above, equal = scores > least, scores == least
        equal &= np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True)
        return np.nonzero(above | equal)
    return np.nonzero(np.ones(scores.shape, dtype=bool))


def merge_lists(found: DataFrame, k: int, lanes: int = 1, fan_in: int = 64) -> DataFrame:
    """The ``k`` best rows of each ``query_id``, with their ``rank``.

    Lists from many ``lane`` numbers are merged as a tree, ``fan_in`` at a time, so
    that no task gets more than ``fan_in`` lists of a query.
    """
    order = [F.desc("score"), F.asc("vec_id")]
    while lanes > fan_in:
        found = found.withColumn("lane", F.expr(f"lane div {fan_in}"))
        place = F.row_number().over(Window.partitionBy("query_id", "lane").orderBy(*order))
        found, lanes = found.withColumn("rank", place).where(F.col("rank") <= k).drop("rank"), -(-lanes // fan_in)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
