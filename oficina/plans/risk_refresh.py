"""The stored dropout-risk mart, kept up to date month by month.

The mart is a folder of parts, each holding whole months.  A published list says which part
has the valid rows of a month, so a refresh writes only the months that changed, and readers
stay on the version before until the new list is there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.functions.dates import month_of
from oficina.operators.keys import join_small
from oficina.plans.marts import risk_rows
from oficina.plans.warehouse import AS_OF, attendance_facts, class_extract, student_extract, valid_enrollments
from oficina.session import cut, new_work_dir
from oficina.sources.store import SnapshotStore
from oficina.sources.tables import Catalog

MART = "bi_risco_evasao"
SOURCES = ["tb_frequencia", "tb_matricula", "tb_aluno", "tb_turma"]


def stored_mart(spark: SparkSession, target: str) -> DataFrame | None:
    """The mart as last published, or None before the first load."""
    store = SnapshotStore(spark, target)
    listed = store.read_latest("publicado")
    if listed is None:
        return None
    rows = spark.read.parquet(store.table_dir(MART)).withColumn("mes_referencia", F.date_format("mes", "yyyy-MM"))
    valid = listed.select("mes_referencia", F.col("parte").alias("part"))  # one row a month
    return rows.join(F.broadcast(valid), ["mes_referencia", "part"], "left_semi").drop("part", "mes")


def months_touched(t: Catalog, since: dt.date) -> list[str]:
    """Months with sessions that may count only since ``since``: they were recorded then, or their
    enrollment, student or class was."""
    late = F.col("data_criacao") >= F.lit(since)
    month = month_of("data_aula").alias("mes_referencia")
    enrollments = t["tb_matricula"]
    parents = enrollments.where(late).select("pk_matricula")
    for table, key in (("tb_aluno", "aluno"), ("tb_turma", "turma")):
        new = t[table].where(late).select(F.col(f"pk_{key}").alias(f"fk_{key}")).distinct()
        parents = parents.unionByName(join_small(enrollments, new, f"fk_{key}", "left_semi").select("pk_matricula"))
    sessions = t.raw("tb_frequencia")
    awaited = join_small(sessions, parents.select(F.col("pk_matricula").alias("fk_matricula")).distinct(), "fk_matricula", "left_semi")
    found = sessions.where(late).select(month).unionByName(awaited.select(month)).distinct()
    return sorted(r[0] for r in found.collect() if r[0] is not None)  # months of the calendar


def refresh_mart(spark: SparkSession, t: Catalog, target: str, since: dt.date | None = None, as_of: dt.date = AS_OF,
                 threshold: int = 75) -> DataFrame:
    """Bring the mart at ``target`` up to date; one row for each month that gains sessions.

    ``since`` is when rows were last taken over; without it all months are built.  A month
    that turns out to hold the same sessions is left as it is.
    """
    store, before = SnapshotStore(spark, target), stored_mart(spark, target)
    if since is not None:
        months = months_touched(t, since)
        sessions = t.raw("tb_frequencia").where(month_of("data_aula").isin(months))
        if months:  # a range of days reaches the scan
            last = F.last_day(F.lit(f"{months[-1]}-01").cast("date"))
            sessions = sessions.where(F.col("data_aula").between(F.lit(f"{months[0]}-01").cast("date"), last))
        t = t.with_tables(tb_frequencia=sessions)
    rows = cut(risk_rows(attendance_facts(t, valid_enrollments(t)), student_extract(t, as_of), class_extract(t), "nk", threshold))

    def totals(mart: DataFrame, name: str) -> DataFrame:
        return mart.groupBy("mes_referencia").agg(F.sum("total_aulas").alias(f"aulas_{name}"), F.sum("fl_risco_evasao").cast("long").alias(f"riscos_{name}"))

    zero = F.lit(0).cast("long")
    gained = totals(rows, "depois")
    gained = gained.withColumn("aulas_antes", zero).withColumn("riscos_antes", zero) if before is None \
        else gained.join(totals(before, "antes"), "mes_referencia", "left").fillna(0)
    gained = cut(gained.where("aulas_depois > aulas_antes").select("mes_referencia", "aulas_antes", "aulas_depois", "riscos_antes", "riscos_depois"))
    if gained.isEmpty():
        return gained
    new = join_small(rows, gained.select("mes_referencia"), "mes_referencia", "left_semi")
    part = store.write_part(MART, new.withColumn("mes", F.to_date("mes_referencia", "yyyy-MM")).drop("mes_referencia"), ["mes"])
    listed, valid = store.read_latest("publicado"), gained.select("mes_referencia", F.lit(part).alias("parte"))
    if listed is not None:
        valid = valid.unionByName(listed.join(gained, "mes_referencia", "left_anti"))
    store.write_part("publicado", valid.coalesce(1))
    return gained


def refresh_dropout_mart(spark: SparkSession, root: str, corte: dt.date = dt.date(2026, 1, 1), as_of: dt.date = AS_OF,
                         threshold: int = 75) -> DataFrame:
    """Take rows recorded from ``corte`` on into a mart that holds the earlier ones."""
    t, target = Catalog(spark, root), new_work_dir(spark, "risk-mart")
    earlier = {name: t.raw(name).where(F.col("data_criacao") < F.lit(corte)) for name in SOURCES}
    refresh_mart(spark, t.with_tables(**earlier), target, as_of=as_of, threshold=threshold)
    return refresh_mart(spark, t, target, corte, as_of, threshold)
