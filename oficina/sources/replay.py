"""Replay of a stored table as an arrival-ordered stream source.

A backfill feeds history to a streaming job the way it arrived: rows are cut into slices of
arrival time, all written in one pass and then handed over one after another, so one
micro-batch holds one slice, whatever its number of files.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000
WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def _micros(column: str) -> Column:
    return F.unix_micros(F.col(column).cast("timestamp"))


def arrival_bounds(df: DataFrame, column: str, slices: int) -> list[int]:
    """Ends of hours, in microseconds, that cut ``df`` by ``column`` into about ``slices`` equal slices."""
    hours = df.where(F.col(column).isNotNull()).groupBy(F.floor(_micros(column) / HOUR).alias("hour")).agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    reached = hours.select("hour", (F.sum("n").over(Window.orderBy("hour")) * slices / total).alias("slices"))
    ends = reached.agg(F.lit(None), *[F.min(F.when(F.col("slices") >= k, F.col("hour"))) for k in range(1, slices)]).first()[1:]
    return sorted({(hour + 1) * HOUR - 1 for hour in ends if hour is not None})


def arriving_slices(df: DataFrame, column: str, landing: str, cuts: list[int]) -> Iterator[int]:
    """Write the slices of ``df`` beside ``landing`` and move them there one after another; yields after each."""
    nth = sum((F.when(_micros(column) > x, 1).otherwise(0) for x in cuts), F.lit(0))
    spark, waiting = df.sparkSession, f"{landing}-espera"
    before = spark.conf.get(WRITERS)
    spark.conf.set(WRITERS, len(cuts) + 1)  # a file for each slice is open at once, so rows aren't sorted first
    try:
        df.withColumn("slice", nth).write.partitionBy("slice").parquet(waiting)
    finally:
        spark.conf.set(WRITERS, before)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(waiting).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(landing))
    for i in range(len(cuts) + 1):
        if fs.exists(path(f"{waiting}/slice={i}")) and not fs.rename(path(f"{waiting}/slice={i}"), path(f"{landing}/slice={i}")):
            raise OSError(f"slice {i} could not be moved to {landing}")
        yield i
