"""Snapshot folders for tables that are written more than once.

Parquet files cannot be updated in place, so a table is a folder of committed
parts named ``part=<n>``.  A part counts once Spark's ``_SUCCESS`` marker is in it;
a load stopped halfway leaves a part without the marker, which readers skip and
the next run redoes.

* An *appendable* table (insert-only facts and dimensions) is the union of several
  parts, which its owner lists; each load adds one holding only rows not yet present.
* A *replaceable* table is its newest committed part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def committed_parts(self, name: str) -> list[int]:
        base = self.table_dir(name)
        fs = self._fs(base)
        p = self._Path(base)
        if not fs.exists(p):
            return []
        parts = []
        for status in fs.listStatus(p):
            dname = status.getPath().getName()
            if status.isDirectory() and dname.startswith("part="):
                if fs.exists(self._Path(f"{base}/{dname}/_SUCCESS")):
                    parts.append(int(dname.split("=", 1)[1]))
        return sorted(parts)

    def _next_part(self, name: str) -> int:
        base = self.table_dir(name)
        fs = self._fs(base)
        p = self._Path(base)
        if not fs.exists(p):
            return 1
        used = [int(s.getPath().getName().split("=", 1)[1]) for s in fs.listStatus(p)
                if s.getPath().getName().startswith("part=")]
        return max(used, default=0) + 1

    def read_parts(self, name: str, parts: list[int], schema: StructType) -> DataFrame:
        """The union of some parts; with the schema given, parts without a row have columns too."""
        base = self.table_dir(name)
        return self.spark.read.schema(schema).option("basePath", base) \
            .parquet(*[f"{base}/part={n}" for n in parts]).select(*schema.fieldNames())

    def read_latest(self, name: str) -> DataFrame | None:
        parts = self.committed_parts(name)
        if not parts:
            return None
        return self.spark.read.parquet(f"{self.table_dir(name)}/part={parts[-1]}")

    def write_part(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        n = self._next_part(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.table_dir(name)}/part={n}")
        return n
