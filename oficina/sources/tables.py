"""Typed access to the operational tables and versioned snapshot writes.

Every extract is one Parquet file or folder per table, ``<root>/<table>.parquet``,
read with its declared schema so that no type is inferred and Catalyst can prune
columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.operators.keys import deal
from oficina.schema import DEALT_BY, PRIMARY_KEYS, REGISTER, REGISTER_SCHEMAS, SCHEMAS, UNREPEATED


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Raw rows of one table, repeats included, with the declared schema."""
    schema = SCHEMAS.get(name)
    if name in REGISTER_SCHEMAS:  # several small tables share one extract
        shared = spark.read.parquet(table_path(root, REGISTER))
        return shared.where(F.col("tabela") == name).select(*schema.fieldNames())
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def write_table(df: DataFrame, root: str, name: str, *, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    """Write ``df`` as a new table ``name`` under ``root`` and return its path.

    An existing table is never replaced: snapshots go to new folders.
    """
    path = table_path(root, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


class Catalog:
    """The operational tables under one root folder.

    ``raw(name)`` gives the stored rows; ``rows(name)`` the distinct rows, since a
    row stored twice counts once everywhere except in plain row counts.  Rows with
    an equal key are copies, so a job that names its columns drops copies by the key
    and those columns alone: nothing else is read or shuffled.  Frames can be
    overridden, so a job can run on a changed snapshot without writing it.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._given = set(self._frames)
        self._distinct: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} is not loaded")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def rows(self, name: str, *columns: str) -> DataFrame:
        """Distinct rows; with ``columns``, the primary key and those columns of each row."""
        repeats = name in self._given or name not in UNREPEATED
        if columns:
            part = self.raw(name).select(*dict.fromkeys([PRIMARY_KEYS[name], *columns]))
            return self._once(name, part) if repeats else part
        if name not in self._distinct:
            self._distinct[name] = self._once(name, self.raw(name)) if repeats else self.raw(name)
        return self._distinct[name]

    @staticmethod
    def _once(name: str, rows: DataFrame) -> DataFrame:
        """Distinct rows.  Equal rows meet in one task first: few are repeated, so looking for them before only takes memory."""
        by = DEALT_BY.get(name)
        return deal(rows, by if by in rows.columns else PRIMARY_KEYS[name]).distinct()

    def with_tables(self, **frames: DataFrame) -> "Catalog":
        kept = {name: df for name, df in self._frames.items() if name in self._given}
        return Catalog(self.spark, self.root, {**kept, **frames})

    def __getitem__(self, name: str) -> DataFrame:
        return self.rows(name)


def register_views(catalog: Catalog, names: list[str] | None = None) -> list[str]:
    """Expose the catalog's distinct tables to SQL as temporary views named after the tables."""
    from oficina.schema import LOAD_ORDER

    registered = []
    for name in names or LOAD_ORDER:
        catalog[name].createOrReplaceTempView(name)
        registered.append(name)
    return registered
