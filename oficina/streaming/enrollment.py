"""Enrollment rows applied as a stream against the current state.

Each micro-batch is judged like the enrollment load, together with what earlier batches
accepted.  That state is kept in two tables: the judged rows, dealt into groups of students,
and the seats taken in each class, in groups of classes.  A batch reads only the groups of
its own students and classes, so its cost follows its size, not that of the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.functions.text import is_word
from oficina.plans import loads
from oficina.plans.rules import Admitted
from oficina.schema import SCHEMAS
from oficina.session import cut, new_work_dir
from oficina.sources.replay import arrival_bounds, arriving_slices
from oficina.sources.tables import Catalog
from oficina.streaming.batches import earlier, read_all, run_available, write_batch

COLUMNS = SCHEMAS["tb_matricula"].fieldNames()
#: Groups that students and classes are dealt into, each a folder of the state.
GROUPS = 16


def group_of(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(GROUPS)).cast("int").alias("grupo")


class EnrollmentIngest:
    """foreachBatch handler: every new row with its verdict, and the seats taken afterwards."""

    def __init__(self, spark: SparkSession, t: Catalog, out: str, as_of: dt.date, limit: int):
        self.spark, self.t, self.as_of, self.limit = spark, t, as_of, limit
        self.judged, self.seats = f"{out}/julgadas", f"{out}/vagas"

    def state(self, path: str, batch_id: int, rows: DataFrame, column: str, schema: str) -> DataFrame:
        """Rows of earlier batches that share a value of ``column`` with ``rows``."""
        groups = [r[0] for r in rows.select(group_of(column)).distinct().collect()]  # at most GROUPS
        past = earlier(self.spark, path, batch_id, groups, "grupo")
        past = self.spark.createDataFrame([], schema) if past is None else past
        return past.join(rows.select(column).distinct(), column, "left_semi")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = cut(batch.distinct())
        verdicts = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["tb_matricula"]) + ", reject_reason string"
        past = cut(self.state(self.judged, batch_id, rows, "fk_aluno", verdicts).select(*COLUMNS, "reject_reason"))
        accepted, active = past.where("reject_reason is null"), is_word("situacao_matricula", "ativa")
        taken = self.state(self.seats, batch_id, rows, "fk_turma", "fk_turma long, ocupadas long")
        taken = cut(taken.groupBy("fk_turma").agg(F.max("ocupadas").alias("ocupadas")))
        before = Admitted(accepted.where(active).select("fk_aluno"), taken,
                          accepted.select("fk_aluno", "fk_turma", "data_matricula"), self.total(batch_id))
        fresh = rows.join(past.select("pk_matricula"), "pk_matricula", "left_anti")  # a row sent again counts once
        out = cut(loads.judged_enrollments(self.t.with_tables(tb_matricula=fresh), self.t, self.as_of, self.limit, before))
        seats = out.where(active & F.col("reject_reason").isNull()).groupBy("fk_turma").agg(F.count(F.lit(1)).alias("_new"))
        added = seats.agg(F.coalesce(F.sum("_new"), F.lit(0))).first()[0]
        write_batch(seats.join(taken, "fk_turma", "left").select(
            "fk_turma", (F.coalesce("ocupadas", F.lit(0)) + F.col("_new")).alias("ocupadas"), group_of("fk_turma")), self.seats, batch_id, ["grupo"])
        write_batch(self.spark.range(1).select(F.lit(before.total + added).alias("total")), f"{self.seats}_total", batch_id)
        write_batch(out.withColumn("grupo", group_of("fk_aluno")), self.judged, batch_id, ["grupo"])

    def total(self, batch_id: int) -> int:
        """Active enrollments accepted before this batch."""
        past = earlier(self.spark, f"{self.seats}_total", batch_id)
        return 0 if past is None else past.agg(F.coalesce(F.max("total"), F.lit(0))).first()[0]


def ingest_enrollment_stream(spark: SparkSession, root: str, as_of: dt.date = loads.AS_OF,
                             limit: int = 200, slices: int = 4) -> DataFrame:
    """Stream the enrollment table in arrival order (stopping and restarting after each slice) and return
    every row with the reason it was rejected, null when accepted."""
    t = Catalog(spark, root)
    work = new_work_dir(spark, "enrollment-stream")
    landing, checkpoint, out = f"{work}/chegada", f"{work}/checkpoint", f"{work}/saida"
    raw = t.raw("tb_matricula")
    cuts = arrival_bounds(raw, "data_criacao", slices)
    handler = EnrollmentIngest(spark, t, out, as_of, limit)
    for _ in arriving_slices(raw, "data_criacao", landing, cuts):
        run_available(spark, landing, SCHEMAS["tb_matricula"], checkpoint, handler)
    return read_all(spark, f"{out}/julgadas", SCHEMAS["tb_matricula"]).select(*COLUMNS,
                                                                             "reject_reason")
