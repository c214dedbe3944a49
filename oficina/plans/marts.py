"""BI marts over the warehouse, plus attendance dashboards over the operational tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.functions.dates import month_of
from oficina.functions.numeric import cents, round_ratio
from oficina.operators.keys import join_small
from oficina.plans.warehouse import AS_OF, Warehouse, run_load
from oficina.session import new_work_dir
from oficina.sources.tables import Catalog

MONEY = "decimal(22,2)"


def _loaded(spark: SparkSession, root: str, as_of: dt.date,
            tables: list[str] | None = None) -> Warehouse:
    """A fresh warehouse holding ``tables`` (all nine by default)."""
    return run_load(spark, Catalog(spark, root), new_work_dir(spark, "warehouse"), as_of,
                    tables=tables)


def risk_mart(wh: Warehouse, threshold: int = 75) -> DataFrame:
    """Per student, class and month: sessions, presences, absences, rate and risk flag."""
    return risk_rows(wh.table("ft_frequencia"), wh.table("dim_aluno").filter("fl_atual"), wh.table("dim_turma"), "sk", threshold)


def risk_rows(facts: DataFrame, students: DataFrame, classes: DataFrame, key: str, threshold: int) -> DataFrame:
    """The dropout-risk mart of attendance ``facts``, tied to the dimensions by ``sk`` or ``nk`` keys.

    Facts are first reduced to one row per (student, class, month) key so that only the
    aggregate meets the dimensions.
    """
    student, class_ = f"{key}_aluno", f"{key}_turma"
    facts = facts.groupBy(student, class_, "mes_referencia").agg(
        F.count(F.lit(1)).alias("total_aulas"), F.sum("presente").alias("presencas"))
    students = students.select(student, "codigo_aluno", "nome_aluno", "faixa_etaria", "situacao_aluno")
    j = join_small(facts, classes.select(class_, "nome_turma", "turno"), class_).join(students.hint("merge"), student)  # students grow with the facts
    keys = ["codigo_aluno", "nome_aluno", "faixa_etaria", "situacao_aluno", "nome_turma", "turno",
            "mes_referencia"]
    g = j.groupBy(*keys).agg(F.sum("total_aulas").cast("long").alias("total_aulas"),
                             F.sum("presencas").cast("long").alias("presencas"))
    rate = round_ratio(F.col("presencas") * 100, F.col("total_aulas"), 1, 4)
    return g.select(*keys, "total_aulas", "presencas",
                    (F.col("total_aulas") - F.col("presencas")).alias("ausencias"),
                    rate.alias("taxa_presenca_pct"),
                    (rate < F.lit(threshold)).cast("int").alias("fl_risco_evasao"))


def dropout_risk_mart(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                      threshold: int = 75) -> DataFrame:
    """Build the warehouse, then publish the dropout-risk mart as view ``vw_bi_risco_evasao``."""
    mart = risk_mart(_loaded(spark, root, as_of), threshold)
    mart.createOrReplaceTempView("vw_bi_risco_evasao")
    return mart


def _money_by_program(wh: Warehouse) -> DataFrame:
    programs = wh.table("dim_programa_social").select("nk_programa", "nome_programa")
    return wh.table("ft_financeiro").join(F.broadcast(programs), "nk_programa")


def panel(wh: Warehouse) -> DataFrame:
    g = _money_by_program(wh).groupBy("mes_referencia", "nome_programa").agg(
        F.sum(F.when(F.col("tipo_movimento") == "gasto", F.col("valor_movimento"))).alias("g"),
        F.sum(F.when(F.col("tipo_movimento") == "pagamento", F.col("valor_movimento"))).alias("p"),
        F.sum("valor_movimento").alias("t"))
    zero = F.lit(0).cast(MONEY)
    return g.select("mes_referencia", "nome_programa",
                    F.coalesce(F.col("g").cast(MONEY), zero).alias("total_gastos"),
                    F.coalesce(F.col("p").cast(MONEY), zero).alias("total_pagamentos"),
                    F.col("t").cast(MONEY).alias("total_desembolsado")) \
        .orderBy("mes_referencia", "nome_programa")


def financial_panel(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    out = panel(_loaded(spark, root, as_of, ["dim_programa_social", "ft_financeiro"]))
    out.createOrReplaceTempView("vw_bi_painel_financeiro")
    return out


def retention(wh: Warehouse) -> DataFrame:
    classes = wh.table("dim_turma").select("sk_turma", "nome_turma", "turno", "faixa_etaria",
                                           "ano_letivo")
    keys = ["nome_turma", "turno", "faixa_etaria", "ano_letivo"]
    g = join_small(wh.table("ft_matricula"), classes, "sk_turma").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_matriculas"), F.sum("fl_ativa").cast("long").alias("ativas"),
        F.sum("fl_cancelada").cast("long").alias("canceladas"),
        F.sum("fl_concluida").cast("long").alias("concluidas"),
        F.sum("dias_matriculado").alias("_dias"))
    return g.select(
        *keys, "total_matriculas", "ativas", "canceladas", "concluidas",
        round_ratio(F.col("_dias"), F.col("total_matriculas"), 0, 14).alias("media_dias_permanencia"),
        round_ratio(F.col("concluidas") * 100, F.col("total_matriculas"), 1, 4)
        .alias("taxa_conclusao_pct"),
        round_ratio(F.col("canceladas") * 100, F.col("total_matriculas"), 1, 4)
        .alias("taxa_cancelamento_pct"))


def class_retention(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    out = retention(_loaded(spark, root, as_of, ["ft_matricula"]))
    out.createOrReplaceTempView("vw_bi_retencao_turmas")
    return out


def per_capita(wh: Warehouse) -> DataFrame:
    money = wh.table("ft_financeiro").groupBy("mes_referencia").agg(
        F.sum("valor_movimento").cast(MONEY).alias("total_desembolsado"))
    active = wh.table("ft_matricula").agg(
        F.coalesce(F.sum("fl_ativa"), F.lit(0)).cast("long").alias("alunos_ativos"))
    j = money.crossJoin(F.broadcast(active))  # the divisor is one row
    return j.select("mes_referencia", "total_desembolsado", "alunos_ativos",
                    round_ratio(cents("total_desembolsado"), F.col("alunos_ativos") * 100, 2, 24)
                    .alias("gasto_per_capita"))


def spend_per_capita(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    out = per_capita(_loaded(spark, root, as_of, ["ft_financeiro", "ft_matricula"]))
    out.createOrReplaceTempView("vw_bi_gasto_per_capita")
    return out


def grant_cost_per_presence(spark: SparkSession, root: str) -> DataFrame:
    """Money of each grant over the presences it funds.

    One grant carries a large share of attendance, so presences are counted by a
    map-side partial aggregate after deduplication; the hot grant never lands
    whole on one task.
    """
    t = Catalog(spark, root)
    programs = t["tb_programa_social"].select(F.col("pk_programa").alias("fk_programa"),
                                              "nome_programa")
    grants = t["tb_repasse"].join(F.broadcast(programs), "fk_programa") \
        .select("pk_repasse", "nome_programa", "mes_referencia")
    pres = t.rows("tb_frequencia", "fk_repasse", "presente") \
        .filter(F.col("presente") & F.col("fk_repasse").isNotNull()) \
        .groupBy(F.col("fk_repasse").alias("pk_repasse")).agg(F.count(F.lit(1)).alias("presencas"))
    spent = t["tb_gasto"].select(F.col("fk_repasse").alias("pk_repasse"),
                                 F.col("valor_gasto").alias("v")) \
        .unionByName(t["tb_pagamento_funcionario"].select(F.col("fk_repasse").alias("pk_repasse"),
                                                          F.col("valor_pago").alias("v"))) \
        .groupBy("pk_repasse").agg(F.sum("v").alias("total"))
    j = grants.join(pres, "pk_repasse", "left").join(spent, "pk_repasse", "left")
    presencas = F.coalesce("presencas", F.lit(0)).cast("long")
    total = F.coalesce(F.col("total"), F.lit(0)).cast(MONEY)
    return j.select("pk_repasse", "nome_programa", "mes_referencia", presencas.alias("presencas"),
                    total.alias("total_desembolsado"),
                    round_ratio(cents(total), presencas * 100, 2, 24).alias("custo_por_presenca"))


def _enrollment_month_rates(t: Catalog) -> DataFrame:
    enr = t.raw("tb_matricula").select(F.col("pk_matricula").alias("fk_matricula")).distinct()
    fr = t.rows("tb_frequencia", "fk_matricula", "data_aula", "presente") \
        .join(enr.hint("merge"), "fk_matricula")  # enrollments grow with their sessions, so they aren't broadcast
    return fr.groupBy("fk_matricula", month_of("data_aula").alias("mes_referencia")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("presente").cast("int")).alias("p"))


def approx_attendance_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles of enrollment-month attendance rates per month (rank error 1/accuracy)."""
    rates = _enrollment_month_rates(Catalog(spark, root)).withColumn(
        "rate", F.col("p").cast("double") * 100.0 / F.col("n"))
    q = rates.groupBy("mes_referencia").agg(
        F.percentile_approx("rate", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select("mes_referencia", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75"))


def approx_distinct_attendees(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct students present at least once, per month."""
    t = Catalog(spark, root)
    enr = t.raw("tb_matricula").select(F.col("pk_matricula").alias("fk_matricula"), "fk_aluno") \
        .distinct()
    fr = t.raw("tb_frequencia").filter(F.col("presente")).select("fk_matricula", "data_aula")
    j = join_small(fr, enr, "fk_matricula")
    return j.groupBy(month_of("data_aula").alias("mes_referencia")).agg(
        F.approx_count_distinct("fk_aluno", rsd).cast("double").alias("alunos_distintos"))


# Reference statement (DuckDB) of the dropout-risk mart, for tests over the raw tables.
DROPOUT_RISK_MART_SQL = """
WITH a AS (SELECT DISTINCT * FROM tb_aluno),
     t AS (SELECT DISTINCT * FROM tb_turma),
     m AS (SELECT DISTINCT * FROM tb_matricula),
     f AS (SELECT DISTINCT * FROM tb_frequencia),
     st AS (
       SELECT pk_aluno, nome_aluno, situacao_aluno,
              'CA' || CASE WHEN length(CAST(pk_aluno AS VARCHAR)) >= 6 THEN CAST(pk_aluno AS VARCHAR)
                           ELSE lpad(CAST(pk_aluno AS VARCHAR), 6, '0') END AS codigo_aluno,
              CASE WHEN idade BETWEEN 8 AND 9 THEN '8-10' WHEN idade BETWEEN 10 AND 11 THEN '10-12'
                   WHEN idade BETWEEN 12 AND 14 THEN '12-14' ELSE 'Fora da faixa' END AS faixa_etaria
       FROM (SELECT *, CAST(floor((20260601 - CAST(strftime(data_nascimento, '%Y%m%d') AS INTEGER))
                                  / 10000) AS INTEGER) AS idade FROM a)),
     facts AS (
       SELECT st.codigo_aluno, st.nome_aluno, st.faixa_etaria, st.situacao_aluno, t.nome_turma,
              t.turno, strftime(f.data_aula, '%Y-%m') AS mes_referencia, f.presente
       FROM f JOIN m ON f.fk_matricula = m.pk_matricula
              JOIN st ON m.fk_aluno = st.pk_aluno
              JOIN t ON m.fk_turma = t.pk_turma
       WHERE f.data_aula BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'),
     g AS (
       SELECT codigo_aluno, nome_aluno, faixa_etaria, situacao_aluno, nome_turma, turno,
              mes_referencia, count(*) AS n, sum(CASE WHEN presente THEN 1 ELSE 0 END) AS p
       FROM facts GROUP BY ALL)
SELECT codigo_aluno, nome_aluno, faixa_etaria, situacao_aluno, nome_turma, turno, mes_referencia,
       n AS total_aulas, p AS presencas, n - p AS ausencias,
       CAST(((2000 * p + n) // (2 * n)) / 10 AS DECIMAL(4, 1)) AS taxa_presenca_pct,
       CASE WHEN (2000 * p + n) // (2 * n) < 750 THEN 1 ELSE 0 END AS fl_risco_evasao
FROM g
"""

from oficina.plans.sqlbits import FACTS as _FACTS, round_div as _round_div, tenths as _tenths

FINANCIAL_PANEL_SQL = f"""
WITH {_FACTS}
SELECT m.mes_referencia, p.nome_programa,
       CAST(coalesce(sum(CASE WHEN tipo_movimento = 'gasto' THEN valor_movimento END), 0)
            AS DECIMAL(22, 2)) AS total_gastos,
       CAST(coalesce(sum(CASE WHEN tipo_movimento = 'pagamento' THEN valor_movimento END), 0)
            AS DECIMAL(22, 2)) AS total_pagamentos,
       CAST(sum(valor_movimento) AS DECIMAL(22, 2)) AS total_desembolsado
FROM f_money m JOIN (SELECT DISTINCT * FROM tb_programa_social) p ON m.nk_programa = p.pk_programa
GROUP BY ALL
"""

CLASS_RETENTION_SQL = f"""
WITH {_FACTS},
g AS (SELECT t.nome_turma, t.turno,
             CASE WHEN t.faixa_etaria_inicio IS NULL OR t.faixa_etaria_fim IS NULL THEN NULL
                  ELSE t.faixa_etaria_inicio || '-' || t.faixa_etaria_fim END AS faixa_etaria,
             t.ano_letivo, count(*) AS n, sum(fl_ativa) AS a, sum(fl_cancelada) AS c,
             sum(fl_concluida) AS k, sum(dias_matriculado) AS d
      FROM f_enr e JOIN et t ON e.nk_turma = t.pk_turma GROUP BY ALL)
SELECT nome_turma, turno, faixa_etaria, ano_letivo, n AS total_matriculas, a AS ativas,
       c AS canceladas, k AS concluidas,
       CAST({_round_div('d', 'n', 0)} AS DECIMAL(14, 0)) AS media_dias_permanencia,
       CAST({_tenths('k', 'n')} / 10 AS DECIMAL(4, 1)) AS taxa_conclusao_pct,
       CAST({_tenths('c', 'n')} / 10 AS DECIMAL(4, 1)) AS taxa_cancelamento_pct
FROM g
"""

SPEND_PER_CAPITA_SQL = f"""
WITH {_FACTS},
a AS (SELECT coalesce(sum(fl_ativa), 0) AS n FROM f_enr),
s AS (SELECT mes_referencia, sum(valor_movimento) AS total FROM f_money GROUP BY 1)
SELECT s.mes_referencia, CAST(s.total AS DECIMAL(22, 2)) AS total_desembolsado,
       CAST(a.n AS BIGINT) AS alunos_ativos,
       CAST({_round_div('s.total * 100', 'a.n * 100', 2)} AS DECIMAL(24, 2)) AS gasto_per_capita
FROM s, a
"""

GRANT_COST_PER_PRESENCE_SQL = f"""
WITH pr AS (SELECT fk_repasse, count(*) AS n FROM (SELECT DISTINCT * FROM tb_frequencia)
            WHERE presente GROUP BY 1),
sp AS (SELECT fk_repasse, sum(v) AS s FROM (
         SELECT fk_repasse, valor_gasto AS v FROM (SELECT DISTINCT * FROM tb_gasto)
         UNION ALL SELECT fk_repasse, valor_pago FROM (SELECT DISTINCT * FROM tb_pagamento_funcionario))
       GROUP BY 1),
g AS (SELECT r.pk_repasse, p.nome_programa, r.mes_referencia, coalesce(pr.n, 0) AS presencas,
             CAST(coalesce(sp.s, 0) AS DECIMAL(22, 2)) AS total_desembolsado
      FROM (SELECT DISTINCT * FROM tb_repasse) r
      JOIN (SELECT DISTINCT * FROM tb_programa_social) p ON r.fk_programa = p.pk_programa
      LEFT JOIN pr ON pr.fk_repasse = r.pk_repasse LEFT JOIN sp ON sp.fk_repasse = r.pk_repasse)
SELECT pk_repasse, nome_programa, mes_referencia, presencas, total_desembolsado,
       CAST({_round_div('total_desembolsado * 100', 'presencas * 100', 2)} AS DECIMAL(24, 2))
         AS custo_por_presenca
FROM g
"""
