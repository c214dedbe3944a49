"""Shared pieces of the corpus operators: reading tables, cutting lineage, sizing tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.session import cut as cut


#: Rows that a Python function over texts gets at once.
TEXT_BATCH = 1000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python in small batches: each may hold a very long text."""
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) != TEXT_BATCH:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXT_BATCH)


def as_bytes(docs: DataFrame, *ids: str) -> DataFrame:
    """The ``ids`` as long, then ``text`` as bytes, for a function over whole texts."""
    small_batches(docs.sparkSession)
    return docs.select(*[F.col(x).cast("long").alias(x) for x in ids], F.col("text").cast("binary").alias("text"))


def task_count(df: DataFrame, rows: int, per_task: int) -> int:
    """Partitions for ``rows`` rows at ``per_task`` each, at least one per core."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // per_task))
