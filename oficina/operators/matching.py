"""Arrival-order acceptance under uniqueness and capacity limits.

Rows ("requests") arrive in a total order.  Each names a left value (a student,
a CPF) that may be accepted once and a right value (a class, a NIS) that may be
accepted up to its capacity.  Judged one at a time, a request is accepted when
both sides still have room.  The same outcome is reached in parallel rounds over a
list of undecided requests: one that is the earliest of its left value and among the
first of its right value, as far as there is room, is accepted whatever happens to the
others; those it shuts out are refused; the rest goes on to the next round.  Each round is
a partial aggregate (by left value) and a salted top-k (by right value), so a value
holding a large share of the requests is never gathered into one task.  Requests that
wait for each other in a long chain are few by then, and one task judges them in order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

SALTS = 64
#: Undecided requests that one task judges in order.
FEW = 4096


def _order(cols: list[str]) -> list:
    return [F.col(c) for c in cols]


def top_per_group(df: DataFrame, group: str, order: list[str], cap: str,
                  salts: int = SALTS) -> DataFrame:
    """Rows of ``df`` that are among the first ``cap`` of their ``group`` by ``order``.

    Two levels: the first ``cap`` within (group, salt), then within the group over
    at most ``salts * cap`` survivors.  A null ``cap`` keeps every row.
    """
    unlimited = df.filter(F.col(cap).isNull())
    limited = df.filter(F.col(cap).isNotNull()).withColumn(
        "_salt", F.pmod(F.xxhash64(*order), F.lit(salts)))
    w1 = Window.partitionBy(group, "_salt").orderBy(*_order(order))
    lvl1 = limited.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= F.col(cap))
    w2 = Window.partitionBy(group).orderBy(*_order(order))
    lvl2 = lvl1.withColumn("_r2", F.row_number().over(w2)).filter(F.col("_r2") <= F.col(cap))
    return lvl2.drop("_salt", "_r1", "_r2").unionByName(unlimited)


def judge_in_order(requests: DataFrame, rid: str, left: str, right: str, order: list[str]) -> DataFrame:
    """Ids of the accepted among a few requests, one at a time; ``_room`` is what their right value has left."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken, used = set(), Counter()
        for batch in batches:
            accepted = []
            for one, a, b, room in zip(*(batch.column(k).to_pylist() for k in range(4))):
                if (a is None or a not in taken) and (b is None or room is None or used[b] < room):
                    taken.add(a)
                    used[b] += 1
                    accepted.append(one)
            yield pa.record_batch([pa.array(accepted, batch.column(0).type)], names=[rid])

    rows = requests.repartition(1).sortWithinPartitions(*order)
    return rows.select(F.col(rid).alias("_id"), F.col(left).alias("_left"), F.col(right).alias("_right"), "_room").mapInArrow(
        run, requests.select(rid).schema)


def greedy_accept(requests: DataFrame, rid: str, left: str, right: str, order: list[str],
                  right_cap: str | None = None, few: int = FEW) -> DataFrame:
    """Ids of the requests accepted when judged one by one in ``order``.

    ``left`` values accept one request each; ``right`` values accept up to
    ``right_cap`` (a column; null means unlimited; one when omitted).  A null
    ``left`` or ``right`` value places no limit on that side.  Once at most ``few``
    requests are undecided, one task judges them in order.
    """
    from oficina.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(requests.sparkSession)
    cols = list(dict.fromkeys([rid, left, right, *order]))
    room = F.col(right_cap) if right_cap else F.lit(1)
    own = F.when(F.col(left).isNull(), F.col(rid))  # without a left value each request stands for itself
    open_ = requests.select(*cols, F.when(F.col(right).isNotNull(), room.cast("long")).alias("_room"), own.alias("_own")) \
        .where("_room is null or _room > 0").checkpoint()
    accepted = open_.select(rid).limit(0)
    while open_.count() > few:
        first = open_.groupBy(left, "_own").agg(F.min(F.struct(*dict.fromkeys([*order, rid]))).alias("_first")).select(F.col(f"_first.{rid}").alias(rid))
        now = top_per_group(open_, right, order, "_room").join(first, rid, "left_semi").checkpoint()
        accepted = accepted.unionByName(now.select(rid)).checkpoint()
        taken = now.where(F.col(left).isNotNull()).select(left).distinct()
        seats = now.where(F.col(right).isNotNull()).groupBy(right).agg(F.count(F.lit(1)).alias("_taken"))
        rest = open_.join(now.select(rid), rid, "left_anti").join(taken, left, "left_anti").join(seats, right, "left")
        open_ = rest.withColumn("_room", F.col("_room") - F.coalesce("_taken", F.lit(0))).where("_room is null or _room > 0") \
            .select(*open_.columns).checkpoint()
    return accepted.unionByName(judge_in_order(open_, rid, left, right, order))
