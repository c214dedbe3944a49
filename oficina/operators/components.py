"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oficina.session import cut


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected ``links`` (columns ``a`` and ``b``, long).

    Returns ``node`` and ``component``, the smallest node of its component, for every
    linked node but the smallest one itself.  Distributed union-find by alternating
    large and small stars: each step points nodes at the smallest neighbour known, so
    the number of links never grows and long chains halve.  A node that holds a large
    share of the links is only ever aggregated, or joined on a side that may be split.
    """
    def oriented(df: DataFrame) -> DataFrame:
        return (df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .distinct())

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = cut(oriented(links.select(F.col("a").cast("long"), F.col("b").cast("long")).dropna()))
    before, now = None, mark(links)
    while now != before and now[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = cut(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
        links = cut(oriented(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))))
        lowest = cut(links.groupBy("a").agg(F.min("b").alias("low")))
        near = links.join(lowest, "a")
        links = cut(oriented(near.select(F.col("b").alias("a"), F.col("low").alias("b"))
                             .unionByName(lowest.select("a", F.col("low").alias("b")))))
        before, now = now, mark(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
