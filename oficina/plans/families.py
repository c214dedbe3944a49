"""Families: students joined by a chain of family links, followed up together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.functions.text import is_word
from oficina.operators.components import components
from oficina.plans.sqlbits import fold as sfold
from oficina.session import cut
from oficina.sources.tables import Catalog


def families(t: Catalog) -> DataFrame:
    """``pk_aluno`` of every student and ``familia``, the smallest key that links lead to.

    Links with an unknown student join nobody.
    """
    students = t.rows("tb_aluno").select("pk_aluno").distinct()
    links = t["tb_vinculo_familiar"].select(F.col("fk_aluno_1").alias("a"), F.col("fk_aluno_2").alias("b"))
    for end in ("a", "b"):
        links = links.join(students.withColumnRenamed("pk_aluno", end), end, "left_semi")
    joined = components(links).select(F.col("node").alias("pk_aluno"), "component")
    return students.join(joined, "pk_aluno", "left").select("pk_aluno", F.coalesce("component", "pk_aluno").alias("familia"))


def family_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every student's family, with its number of students, of enrolled ones and of those with an open alert."""
    t = Catalog(spark, root)
    members = cut(families(t))
    enrolled = t.rows("tb_matricula", "fk_aluno", "situacao_matricula").where(is_word("situacao_matricula", "ativa"))
    alerted = t.rows("tb_alerta", "fk_aluno", "status_alerta").where(~is_word("status_alerta", "resolvido"))
    marked = members
    for name, rows in (("matriculados", enrolled), ("em_alerta", alerted)):
        marked = marked.join(rows.select(F.col("fk_aluno").alias("pk_aluno"), F.lit(1).alias(name)).distinct(), "pk_aluno", "left")
    totals = marked.groupBy("familia").agg(F.count(F.lit(1)).alias("alunos"), F.count("matriculados").alias("matriculados"),
                                           F.count("em_alerta").alias("em_alerta"))
    return members.join(totals, "familia").select("pk_aluno", "familia", "alunos", "matriculados", "em_alerta")


FAMILY_GROUPS_SQL = f"""
WITH RECURSIVE s AS (SELECT DISTINCT pk_aluno FROM tb_aluno),
l AS (SELECT fk_aluno_1 AS a, fk_aluno_2 AS b FROM tb_registro WHERE tabela = 'tb_vinculo_familiar'
        AND fk_aluno_1 IN (SELECT pk_aluno FROM s) AND fk_aluno_2 IN (SELECT pk_aluno FROM s)),
e AS (SELECT a, b FROM l UNION SELECT b, a FROM l),
r AS (SELECT pk_aluno, pk_aluno AS other FROM s UNION SELECT r.pk_aluno, e.b FROM r JOIN e ON e.a = r.other),
f AS (SELECT pk_aluno, min(other) AS familia FROM r GROUP BY 1),
m AS (SELECT DISTINCT fk_aluno FROM tb_matricula WHERE {sfold('situacao_matricula')} = 'ativa'),
w AS (SELECT DISTINCT fk_aluno FROM tb_alerta WHERE {sfold('status_alerta')} <> 'resolvido')
SELECT pk_aluno, familia, count(*) OVER g AS alunos, count(m.fk_aluno) OVER g AS matriculados, count(w.fk_aluno) OVER g AS em_alerta
FROM f LEFT JOIN m ON m.fk_aluno = pk_aluno LEFT JOIN w ON w.fk_aluno = pk_aluno WINDOW g AS (PARTITION BY familia)
"""
