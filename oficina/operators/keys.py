"""Key-aware table changes: insert-if-absent, upsert and stable surrogate keys.

Tables are immutable snapshots, so each operator returns the next snapshot as a
DataFrame; the caller writes it to a new location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oficina.session import ensure_checkpoint_dir

# Largest estimated size, in bytes, of a side that is broadcast.
BROADCAST_BYTES = 64 * 1024 * 1024
# Stored bytes whose rows one task takes when rows are dealt by a key; compressed, they are many rows.
TASK_BYTES = 4 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes and plan shape; runs no job)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def task_count(df: DataFrame) -> int:
    """Tasks that ``df`` should be dealt over, by the size of the files it reads (runs no job)."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    read = [leaves.apply(i) for i in range(leaves.size())]
    return -(-sum(int(str(x.stats().sizeInBytes())) for x in read if x.nodeName() == "LogicalRelation") // TASK_BYTES)


def deal(df: DataFrame, *by: str | Column, tasks: int | None = None) -> DataFrame:
    """``df`` with equal values of ``by`` in one task, over as many tasks as its size asks for.

    So what a task sorts or hashes stays small however large the table is.  Later groupings
    by more columns, and joins on ``by`` alone, need no further shuffle.  Small tables are
    left to the planner.  Others get no fewer tasks than it would take: a few stored bytes
    may hold many rows.
    """
    tasks = task_count(df) if tasks is None else tasks
    return df.repartition(max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *by) if tasks > 1 else df


def join_small(left: DataFrame, right: DataFrame, on, how: str = "inner",
               max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Join, broadcasting ``right`` only when its estimated size is below ``max_bytes``.

    Beyond the bound the join is left to the planner: a shuffle join, which
    adaptive execution may still turn into a broadcast once real sizes are known
    and whose skewed partitions it splits.  So the broadcast never grows with the
    data unchecked.
    """
    if how in ("inner", "left", "left_semi", "left_anti") and estimated_bytes(right) <= max_bytes:
        return left.join(F.broadcast(right), on, how)
    return left.join(right, on, how)


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not yet in ``target``; a key holding a null is never there.

    Stored keys are sorted, never broadcast: files of ascending keys are small, the keys in memory aren't.
    """
    return batch.join(target.select(*keys).hint("merge"), keys, "left_anti").select(*batch.columns)


def upsert(target: DataFrame, batch: DataFrame, keys: list[str], update_cols: list[str]) -> DataFrame:
    """Next snapshot: new keys inserted, matched keys get only ``update_cols`` from ``batch``."""
    b = batch.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in update_cols])
    merged = target.join(b, keys, "left")
    for c in update_cols:
        merged = merged.withColumn(c, F.coalesce(F.col(f"_new_{c}"), F.col(c)))
    kept = merged.select(*target.columns)
    added = batch.join(target.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(added)


def apply_changes(target: DataFrame, changes: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``target`` as the latest of its ``changes`` leave it.

    A change names a row by ``keys`` and has its new ``columns``, its number ``ordem`` and
    ``removida``, whether the row is gone.  Changes are few until they are merged into the table.
    """
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*columns, "removida"), "ordem").alias("_new"))
    merged = join_small(target, latest, keys, "left").where(~F.coalesce("_new.removida", F.lit(False)))
    return merged.select(*[F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")).alias(c) if c in columns else F.col(c)
                           for c in target.columns])


def assign_surrogate_keys(new_rows: DataFrame, order: str | list[str | Column], sk: str,
                          start: int | DataFrame = 0) -> DataFrame:
    """Number ``new_rows`` ``start + 1, start + 2, ...`` by ``order`` (unique columns).

    Rows are sorted over the cluster and written to the checkpoint folder with their
    partition and their place in it; each partition is then shifted by the rows of the
    earlier ones, a table with one row per partition whatever the keys look like.
    Keys issued earlier are never touched: callers pass only rows absent from the
    dimension, and ``start`` (a number or a one-row frame with column ``start``)
    is its current maximum.
    """
    ensure_checkpoint_dir(new_rows.sparkSession)
    order = [order] if isinstance(order, str) else order
    place = F.monotonically_increasing_id()  # partition number above 33 bits of position
    rows = new_rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place).checkpoint() \
        .withColumn("_part", F.shiftright("_place", 33)).withColumn("_place", F.col("_place").bitwiseAND((1 << 33) - 1))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_part").agg(F.count("*").alias("_n")) \
        .select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    first = start.select(F.coalesce("start", F.lit(0)).alias("_start")) if isinstance(start, DataFrame) \
        else new_rows.sparkSession.range(1).select(F.lit(start).alias("_start"))
    return rows.join(F.broadcast(offsets.crossJoin(first)), "_part") \
        .withColumn(sk, (F.col("_start") + F.col("_offset") + F.col("_place") + 1).cast("long")) \
        .drop("_part", "_place", "_offset", "_start")


def number_in_groups(df: DataFrame, group: str, order: list[str | Column], name: str) -> DataFrame:
    """Number the rows of each ``group`` 1, 2, ... by ``order`` (unique in a group) in column ``name``.

    All rows are sorted over the cluster together, so a group may take up many tasks; each
    is then numbered from its first row on.  Rows without a group are left out.
    """
    numbered = assign_surrogate_keys(df, [group, *order], "_number")
    first = numbered.groupBy(group).agg(F.min("_number").alias("_first"))
    return join_small(numbered, first, group).withColumn(name, F.col("_number") - F.col("_first") + 1).drop("_number", "_first")


def first_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` (a total order), as a distributed top-k."""
    if n <= 0:
        return df.limit(0)
    return df.orderBy(*order).limit(n)
