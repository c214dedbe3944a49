"""Micro-batch plumbing shared by the streaming jobs.

Each micro-batch writes its results to ``<table>/batch=<id>``, replacing what a
failed earlier attempt of the same batch left there; state read by a batch is
always limited to earlier batch ids.  With the stream's checkpoint this gives
results that neither lose nor repeat rows across stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oficina.operators.keys import TASK_BYTES, estimated_bytes


def has_rows(spark: SparkSession, path: str) -> bool:
    """Whether any batch has left a data file; one that accepts nothing leaves none."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(p, True) if fs.exists(p) else None
    while files is not None and files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def earlier(spark: SparkSession, path: str, batch_id: int,
            values: list | None = None, column: str = "mes_referencia") -> DataFrame | None:
    """Rows written by batches before ``batch_id``, optionally only some ``values`` of ``column``.

    Both filters are on partition columns (``batch`` and, say, the month), so a batch reads
    only the state that its rows touch.
    """
    if not has_rows(spark, path):
        return None
    df = spark.read.option("basePath", path).parquet(path).filter(F.col("batch") < batch_id)
    if values is not None:
        df = df.filter(F.col(column).isin(values))
    return df


def batch_months(df: DataFrame, column: str = "mes_referencia") -> list[str]:
    """The distinct months of a micro-batch (a few values: rows arrive close to their session)."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def batch_tasks(batch: DataFrame) -> int:
    """Tasks that a micro-batch should be dealt over, by the size of its files; 0 if it comes from elsewhere."""
    size = estimated_bytes(batch)
    return -(-size // TASK_BYTES) if size < 1 << 60 else 0  # an unknown size is taken for a huge one


def write_batch(df: DataFrame, path: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch={batch_id}")


def read_all(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    if not has_rows(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def run_available(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str,
                  handle: Callable[[DataFrame, int], None]) -> None:
    """Process every file that is new in ``source`` as one batch, then stop."""
    stream = spark.readStream.schema(schema).parquet(source)
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
