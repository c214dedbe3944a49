"""Operational reports over the validated tables.

Each report reads distinct rows (a row stored twice counts once), keeps rows
whose references find their parents, and states status words under the folding
collation.  Aggregates are computed before joins so that large children
(attendance, payments) meet their parents already reduced.  Each report has a
DuckDB reference statement named ``<REPORT>_SQL``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oficina.functions.dates import age_years, in_month, month_of
from oficina.functions.numeric import cents, round_ratio
from oficina.functions.text import canonical, fold, is_word, student_code
from oficina.operators.keys import join_small
from oficina.plans.sqlbits import DISTINCT as D
from oficina.plans.sqlbits import age, code, fold as sfold, rate, tenths
from oficina.schema import RACA_COR, SITUACAO_MATRICULA
from oficina.sources.tables import Catalog

AS_OF = dt.date(2026, 6, 1)
MONTH = "2025-03"
M20, M22 = "decimal(20,2)", "decimal(22,2)"


def _students(t: Catalog) -> DataFrame:
    return t.rows("tb_aluno", "nome_aluno").withColumnRenamed("pk_aluno", "fk_aluno")


def _enrollment_students(t: Catalog) -> DataFrame:
    """Enrollments with their student's name; only enrollments whose student exists."""
    m = t.rows("tb_matricula", "fk_aluno", "fk_turma")
    return join_small(m, _students(t), "fk_aluno")


def _programs(t: Catalog) -> DataFrame:
    return t["tb_programa_social"].select(F.col("pk_programa").alias("fk_programa"), "nome_programa")


def _grants(t: Catalog) -> DataFrame:
    """Grants whose program exists, with the program name."""
    return t["tb_repasse"].join(F.broadcast(_programs(t)), "fk_programa")


# ------------------------------------------------------------------ profiles and lists

def student_profile(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    a = Catalog(spark, root)["tb_aluno"]
    return a.select("pk_aluno", student_code("pk_aluno").alias("codigo_aluno"), "nome_aluno",
                    "nis_aluno", "cpf_aluno", "sexo", "data_nascimento",
                    age_years("data_nascimento", as_of).alias("idade"), "raca_cor", "situacao_aluno")


STUDENT_PROFILE_SQL = f"""
SELECT pk_aluno, {code('pk_aluno')} AS codigo_aluno, nome_aluno, nis_aluno, cpf_aluno, sexo,
       data_nascimento, {age('data_nascimento')} AS idade, raca_cor, situacao_aluno
FROM {D['tb_aluno']}
"""


def active_classes(spark: SparkSession, root: str) -> DataFrame:
    c = Catalog(spark, root)["tb_turma"]
    return c.filter(is_word("status_turma", "ativa")).select(
        "pk_turma", "nome_turma", "turno", "faixa_etaria_inicio", "faixa_etaria_fim",
        "capacidade_max")


ACTIVE_CLASSES_SQL = f"""
SELECT pk_turma, nome_turma, turno, faixa_etaria_inicio, faixa_etaria_fim, capacidade_max
FROM {D['tb_turma']} WHERE {sfold('status_turma')} = 'ativa'
"""


def staff_with_role(spark: SparkSession, root: str) -> DataFrame:
    t = Catalog(spark, root)
    roles = t["tb_cargo"].select(F.col("pk_cargo").alias("fk_cargo"), "nome_cargo")
    return t["tb_funcionario"].join(F.broadcast(roles), "fk_cargo").select(
        "pk_funcionario", "nome_funcionario", "nome_cargo", "tipo_vinculo", "salario",
        "status_funcionario")


STAFF_WITH_ROLE_SQL = f"""
SELECT f.pk_funcionario, f.nome_funcionario, c.nome_cargo, f.tipo_vinculo, f.salario,
       f.status_funcionario
FROM {D['tb_funcionario']} f JOIN {D['tb_cargo']} c ON f.fk_cargo = c.pk_cargo
"""


def _spend_by_grant(t: Catalog) -> DataFrame:
    g = t["tb_gasto"].groupBy(F.col("fk_repasse").alias("pk_repasse")).agg(
        F.sum("valor_gasto").alias("_g"))
    p = t["tb_pagamento_funcionario"].groupBy(F.col("fk_repasse").alias("pk_repasse")).agg(
        F.sum("valor_pago").alias("_p"))
    return g.join(p, "pk_repasse", "full")


def _balance(t: Catalog) -> DataFrame:
    zero = F.lit(0).cast(M20)
    j = _grants(t).join(_spend_by_grant(t), "pk_repasse", "left")
    tg = F.coalesce(F.col("_g").cast(M20), zero)
    tp = F.coalesce(F.col("_p").cast(M20), zero)
    return j.select("pk_repasse", "mes_referencia", "nome_programa", "valor_repasse",
                    tg.alias("total_gastos"), tp.alias("total_pagamentos"),
                    (F.col("valor_repasse") - tg - tp).cast(M22).alias("saldo_disponivel"))


def grant_balance(spark: SparkSession, root: str) -> DataFrame:
    return _balance(Catalog(spark, root))


_SPEND_SQL = f"""
grants AS (SELECT r.*, p.nome_programa FROM {D['tb_repasse']} r
           JOIN {D['tb_programa_social']} p ON r.fk_programa = p.pk_programa),
g AS (SELECT fk_repasse, sum(valor_gasto) AS s FROM {D['tb_gasto']} GROUP BY 1),
p AS (SELECT fk_repasse, sum(valor_pago) AS s FROM {D['tb_pagamento_funcionario']} GROUP BY 1),
b AS (SELECT r.pk_repasse, r.mes_referencia, r.nome_programa, r.valor_repasse,
             CAST(coalesce(g.s, 0) AS DECIMAL(20, 2)) AS total_gastos,
             CAST(coalesce(p.s, 0) AS DECIMAL(20, 2)) AS total_pagamentos
      FROM grants r LEFT JOIN g ON g.fk_repasse = r.pk_repasse
                    LEFT JOIN p ON p.fk_repasse = r.pk_repasse)
"""

GRANT_BALANCE_SQL = f"""
WITH {_SPEND_SQL}
SELECT pk_repasse, mes_referencia, nome_programa, valor_repasse, total_gastos, total_pagamentos,
       CAST(valor_repasse - total_gastos - total_pagamentos AS DECIMAL(22, 2)) AS saldo_disponivel
FROM b
"""


def grant_utilization(spark: SparkSession, root: str) -> DataFrame:
    b = _balance(Catalog(spark, root))
    spent = cents(F.col("total_gastos") + F.col("total_pagamentos"))
    return b.withColumn("pct_utilizado",
                        round_ratio(spent * 100, cents("valor_repasse"), 1, 20))


GRANT_UTILIZATION_SQL = f"""
WITH {_SPEND_SQL},
c AS (SELECT *, CAST((total_gastos + total_pagamentos) * 100 AS HUGEINT) AS sc,
             CAST(valor_repasse * 100 AS HUGEINT) AS vc FROM b)
SELECT pk_repasse, mes_referencia, nome_programa, valor_repasse, total_gastos, total_pagamentos,
       CAST(valor_repasse - total_gastos - total_pagamentos AS DECIMAL(22, 2)) AS saldo_disponivel,
       CASE WHEN vc = 0 THEN NULL ELSE CAST(sign(sc) * sign(vc)
            * ((2000 * abs(sc) + abs(vc)) // (2 * abs(vc))) / 10 AS DECIMAL(20, 1)) END
         AS pct_utilizado
FROM c
"""


def class_occupancy(spark: SparkSession, root: str) -> DataFrame:
    t = Catalog(spark, root)
    active = t["tb_matricula"].filter(is_word("situacao_matricula", "ativa")) \
        .groupBy(F.col("fk_turma").alias("pk_turma")).agg(F.count(F.lit(1)).alias("_n"))
    waiting = t["tb_lista_espera"].filter(is_word("status_espera", "aguardando")) \
        .groupBy(F.col("fk_turma").alias("pk_turma")).agg(F.count(F.lit(1)).alias("_w"))
    c = t["tb_turma"].join(active, "pk_turma", "left").join(waiting, "pk_turma", "left")
    n = F.coalesce("_n", F.lit(0)).cast("long")
    return c.select("pk_turma", "nome_turma", "turno", "faixa_etaria_inicio", "faixa_etaria_fim",
                    "capacidade_max", n.alias("alunos_matriculados"),
                    (F.col("capacidade_max").cast("long") - n).alias("vagas_disponiveis"),
                    F.coalesce("_w", F.lit(0)).cast("long").alias("alunos_em_espera"))


CLASS_OCCUPANCY_SQL = f"""
WITH m AS (SELECT fk_turma, count(*) AS n FROM {D['tb_matricula']}
           WHERE {sfold('situacao_matricula')} = 'ativa' GROUP BY 1),
     w AS (SELECT fk_turma, count(*) AS n FROM {D['tb_lista_espera']}
           WHERE {sfold('status_espera')} = 'aguardando' GROUP BY 1)
SELECT t.pk_turma, t.nome_turma, t.turno, t.faixa_etaria_inicio, t.faixa_etaria_fim,
       t.capacidade_max, coalesce(m.n, 0) AS alunos_matriculados,
       t.capacidade_max - coalesce(m.n, 0) AS vagas_disponiveis, coalesce(w.n, 0) AS alunos_em_espera
FROM {D['tb_turma']} t LEFT JOIN m ON m.fk_turma = t.pk_turma LEFT JOIN w ON w.fk_turma = t.pk_turma
"""


def institution_headcount(spark: SparkSession, root: str) -> DataFrame:
    t = Catalog(spark, root)
    a = t["tb_matricula"].filter(is_word("situacao_matricula", "ativa")) \
        .agg(F.count(F.lit(1)).alias("total_alunos_ativos"))
    s = t["tb_funcionario"].filter(is_word("status_funcionario", "ativo")) \
        .agg(F.count(F.lit(1)).alias("total_funcionarios_ativos"))
    return a.crossJoin(s).withColumn(  # two one-row counts
        "total_pessoas", F.col("total_alunos_ativos") + F.col("total_funcionarios_ativos"))


INSTITUTION_HEADCOUNT_SQL = f"""
SELECT a.n AS total_alunos_ativos, s.n AS total_funcionarios_ativos, a.n + s.n AS total_pessoas
FROM (SELECT count(*) AS n FROM {D['tb_matricula']} WHERE {sfold('situacao_matricula')} = 'ativa') a,
     (SELECT count(*) AS n FROM {D['tb_funcionario']} WHERE {sfold('status_funcionario')} = 'ativo') s
"""


def active_students_by_sex(spark: SparkSession, root: str, sexo: str = "Feminino",
                           as_of: dt.date = AS_OF) -> DataFrame:
    a = Catalog(spark, root)["tb_aluno"]
    return a.filter(is_word("situacao_aluno", "ativo") & (fold("sexo") == fold(F.lit(sexo)))) \
        .select("pk_aluno", "nome_aluno", "data_nascimento",
                age_years("data_nascimento", as_of).alias("idade"), "raca_cor")


ACTIVE_STUDENTS_BY_SEX_SQL = f"""
SELECT pk_aluno, nome_aluno, data_nascimento, {age('data_nascimento')} AS idade, raca_cor
FROM {D['tb_aluno']}
WHERE {sfold('situacao_aluno')} = 'ativo' AND {sfold('sexo')} = 'feminino'
"""


def staff_above_salary(spark: SparkSession, root: str, vinculo: str = "CLT",
                       piso: str = "3000.00") -> DataFrame:
    f = Catalog(spark, root)["tb_funcionario"]
    return f.filter(is_word("status_funcionario", "ativo")
                    & (fold("tipo_vinculo") == fold(F.lit(vinculo)))
                    & (F.col("salario") > F.lit(piso).cast("decimal(10,2)"))) \
        .select("pk_funcionario", "nome_funcionario", "salario", "carga_horaria_semanal",
                "data_admissao")


STAFF_ABOVE_SALARY_SQL = f"""
SELECT pk_funcionario, nome_funcionario, salario, carga_horaria_semanal, data_admissao
FROM {D['tb_funcionario']}
WHERE {sfold('status_funcionario')} = 'ativo' AND {sfold('tipo_vinculo')} = 'clt'
  AND salario > 3000.00
"""


def justified_absences(spark: SparkSession, root: str, mes: str = MONTH) -> DataFrame:
    t = Catalog(spark, root)
    f = t.rows("tb_frequencia", "fk_matricula", "data_aula", "presente", "motivo_falta").filter(
        in_month("data_aula", mes) & ~F.col("presente") & F.col("motivo_falta").isNotNull())
    enr = _enrollment_students(t).select(F.col("pk_matricula").alias("fk_matricula"), "nome_aluno")
    return join_small(f, enr, "fk_matricula").select(
        "pk_frequencia", "nome_aluno", "data_aula", "presente", "motivo_falta")


JUSTIFIED_ABSENCES_SQL = f"""
SELECT f.pk_frequencia, a.nome_aluno, f.data_aula, f.presente, f.motivo_falta
FROM {D['tb_frequencia']} f
JOIN (SELECT DISTINCT pk_matricula, fk_aluno FROM tb_matricula) m ON f.fk_matricula = m.pk_matricula
JOIN (SELECT DISTINCT pk_aluno, nome_aluno FROM tb_aluno) a ON m.fk_aluno = a.pk_aluno
WHERE NOT f.presente AND f.motivo_falta IS NOT NULL
  AND f.data_aula >= DATE '2025-03-01' AND f.data_aula < DATE '2025-04-01'
"""


def class_roster(spark: SparkSession, root: str, turma: int = 3,
                 as_of: dt.date = AS_OF) -> DataFrame:
    t = Catalog(spark, root)
    m = t["tb_matricula"].filter((F.col("fk_turma") == F.lit(turma))
                                 & is_word("situacao_matricula", "ativa"))
    a = t["tb_aluno"].select(F.col("pk_aluno").alias("fk_aluno"), "nome_aluno", "data_nascimento")
    return join_small(m, a, "fk_aluno").select(
        "pk_matricula", "nome_aluno", age_years("data_nascimento", as_of).alias("idade"),
        "data_matricula", "situacao_matricula")


CLASS_ROSTER_SQL = f"""
SELECT m.pk_matricula, a.nome_aluno, {age('a.data_nascimento')} AS idade, m.data_matricula,
       m.situacao_matricula
FROM {D['tb_matricula']} m JOIN {D['tb_aluno']} a ON m.fk_aluno = a.pk_aluno
WHERE m.fk_turma = 3 AND {sfold('m.situacao_matricula')} = 'ativa'
"""


def large_grants(spark: SparkSession, root: str, piso: str = "10000.00") -> DataFrame:
    g = _grants(Catalog(spark, root))
    return g.filter(F.col("valor_repasse") > F.lit(piso).cast("decimal(10,2)")).select(
        "pk_repasse", "mes_referencia", "nome_programa", "valor_repasse", "data_repasse")


LARGE_GRANTS_SQL = f"""
SELECT r.pk_repasse, r.mes_referencia, p.nome_programa, r.valor_repasse, r.data_repasse
FROM {D['tb_repasse']} r JOIN {D['tb_programa_social']} p ON r.fk_programa = p.pk_programa
WHERE r.valor_repasse > 10000.00
"""


# ------------------------------------------------------------------ joined detail

def attendance_history(spark: SparkSession, root: str) -> DataFrame:
    t = Catalog(spark, root)
    classes = t["tb_turma"].select(F.col("pk_turma").alias("fk_turma"), "nome_turma")
    enr = join_small(_enrollment_students(t), classes, "fk_turma").select(
        F.col("pk_matricula").alias("fk_matricula"), "nome_aluno", "nome_turma")
    f = join_small(t.rows("tb_frequencia", "fk_matricula", "data_aula", "presente", "motivo_falta"), enr, "fk_matricula")
    return f.select("pk_frequencia", "nome_aluno", "nome_turma", "data_aula",
                    F.when(F.col("presente"), "Presente").otherwise("Ausente").alias("situacao"),
                    "motivo_falta").orderBy("nome_aluno", "data_aula")


ATTENDANCE_HISTORY_SQL = f"""
SELECT f.pk_frequencia, a.nome_aluno, t.nome_turma, f.data_aula,
       CASE WHEN f.presente THEN 'Presente' ELSE 'Ausente' END AS situacao, f.motivo_falta
FROM {D['tb_frequencia']} f
JOIN (SELECT DISTINCT pk_matricula, fk_aluno, fk_turma FROM tb_matricula) m
  ON f.fk_matricula = m.pk_matricula
JOIN (SELECT DISTINCT pk_aluno, nome_aluno FROM tb_aluno) a ON m.fk_aluno = a.pk_aluno
JOIN {D['tb_turma']} t ON m.fk_turma = t.pk_turma
"""


def _expenses(t: Catalog) -> DataFrame:
    cats = t["tb_categoria_gastos"].select(F.col("pk_categoria").alias("fk_categoria"),
                                           "nome_categoria")
    grants = _grants(t).select(F.col("pk_repasse").alias("fk_repasse"), "nome_programa",
                               "mes_referencia", "valor_repasse")
    return join_small(t["tb_gasto"], grants, "fk_repasse").join(F.broadcast(cats), "fk_categoria")


def expense_detail(spark: SparkSession, root: str) -> DataFrame:
    return _expenses(Catalog(spark, root)).select(
        "pk_gasto", "nome_programa", "mes_referencia", "nome_categoria", "data_gasto",
        "valor_gasto", "descricao", "nota_fiscal").orderBy("mes_referencia", "nome_categoria")


_EXPENSES_SQL = f"""
FROM {D['tb_gasto']} g
JOIN {D['tb_repasse']} r ON g.fk_repasse = r.pk_repasse
JOIN {D['tb_programa_social']} p ON r.fk_programa = p.pk_programa
JOIN {D['tb_categoria_gastos']} c ON g.fk_categoria = c.pk_categoria
"""

EXPENSE_DETAIL_SQL = f"""
SELECT g.pk_gasto, p.nome_programa, r.mes_referencia, c.nome_categoria, g.data_gasto, g.valor_gasto,
       g.descricao, g.nota_fiscal
{_EXPENSES_SQL}
"""


def financial_report(spark: SparkSession, root: str) -> DataFrame:
    return _expenses(Catalog(spark, root)).select(
        "pk_gasto", "nome_programa", "mes_referencia", "valor_repasse", "nome_categoria",
        "data_gasto", "valor_gasto", "nota_fiscal", F.col("descricao").alias("descricao_gasto")) \
        .orderBy("mes_referencia", "nome_categoria")


FINANCIAL_REPORT_SQL = f"""
SELECT g.pk_gasto, p.nome_programa, r.mes_referencia, r.valor_repasse, c.nome_categoria,
       g.data_gasto, g.valor_gasto, g.nota_fiscal, g.descricao AS descricao_gasto
{_EXPENSES_SQL}
"""


def payroll_report(spark: SparkSession, root: str) -> DataFrame:
    t = Catalog(spark, root)
    roles = t["tb_cargo"].select(F.col("pk_cargo").alias("fk_cargo"), "nome_cargo")
    staff = t["tb_funcionario"].join(F.broadcast(roles), "fk_cargo").select(
        F.col("pk_funcionario").alias("fk_funcionario"), "nome_funcionario", "nome_cargo",
        "tipo_vinculo", "salario")
    grants = _grants(t).select(F.col("pk_repasse").alias("fk_repasse"), "nome_programa",
                               F.col("valor_repasse"))
    p = join_small(join_small(t["tb_pagamento_funcionario"], staff, "fk_funcionario"),
                   grants, "fk_repasse")
    return p.select("pk_pagamento", "mes_referencia", "nome_funcionario", "nome_cargo",
                    "tipo_vinculo", F.col("salario").alias("salario_base"),
                    F.col("valor_pago").alias("valor_pago_mes"), "status_pagamento",
                    F.col("nome_programa").alias("fonte_do_repasse"),
                    F.col("valor_repasse").alias("total_repasse_do_mes")) \
        .orderBy("mes_referencia", "nome_funcionario")


PAYROLL_REPORT_SQL = f"""
SELECT pg.pk_pagamento, pg.mes_referencia, f.nome_funcionario, c.nome_cargo, f.tipo_vinculo,
       f.salario AS salario_base, pg.valor_pago AS valor_pago_mes, pg.status_pagamento,
       p.nome_programa AS fonte_do_repasse, r.valor_repasse AS total_repasse_do_mes
FROM {D['tb_pagamento_funcionario']} pg
JOIN {D['tb_funcionario']} f ON pg.fk_funcionario = f.pk_funcionario
JOIN {D['tb_cargo']} c ON f.fk_cargo = c.pk_cargo
JOIN {D['tb_repasse']} r ON pg.fk_repasse = r.pk_repasse
JOIN {D['tb_programa_social']} p ON r.fk_programa = p.pk_programa
"""


# ------------------------------------------------------------------ aggregates

def monthly_attendance_rate(spark: SparkSession, root: str, mes: str = MONTH,
                            threshold: int = 75) -> DataFrame:
    t = Catalog(spark, root)
    f = t.rows("tb_frequencia", "fk_matricula", "data_aula", "presente") \
        .filter(in_month("data_aula", mes)).groupBy("fk_matricula").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("presente").cast("int")).alias("p"))
    enr = _enrollment_students(t).select(F.col("pk_matricula").alias("fk_matricula"),
                                         F.col("fk_aluno").alias("pk_aluno"), "nome_aluno")
    g = join_small(f, enr, "fk_matricula").groupBy("pk_aluno", "nome_aluno").agg(
        F.sum("n").cast("long").alias("total_aulas"), F.sum("p").cast("long").alias("presencas"))
    r = round_ratio(F.col("presencas") * 100, F.col("total_aulas"), 1, 4)
    return g.select("pk_aluno", "nome_aluno", "total_aulas", "presencas",
                    (F.col("total_aulas") - F.col("presencas")).alias("ausencias"),
                    r.alias("taxa_presenca_pct"),
                    F.when(r < F.lit(threshold), "RISCO DE EVASAO").otherwise("Regular")
                    .alias("situacao_frequencia"))


MONTHLY_ATTENDANCE_RATE_SQL = f"""
WITH g AS (
  SELECT a.pk_aluno, a.nome_aluno, count(*) AS n, sum(CASE WHEN f.presente THEN 1 ELSE 0 END) AS p
  FROM {D['tb_frequencia']} f
  JOIN (SELECT DISTINCT pk_matricula, fk_aluno FROM tb_matricula) m ON f.fk_matricula = m.pk_matricula
  JOIN (SELECT DISTINCT pk_aluno, nome_aluno FROM tb_aluno) a ON m.fk_aluno = a.pk_aluno
  WHERE f.data_aula >= DATE '2025-03-01' AND f.data_aula < DATE '2025-04-01'
  GROUP BY ALL)
SELECT pk_aluno, nome_aluno, n AS total_aulas, p AS presencas, n - p AS ausencias,
       {rate('p', 'n')} AS taxa_presenca_pct,
       CASE WHEN {tenths('p', 'n')} < 750 THEN 'RISCO DE EVASAO' ELSE 'Regular' END
         AS situacao_frequencia
FROM g
"""


def expenses_by_category(spark: SparkSession, root: str) -> DataFrame:
    t = Catalog(spark, root)
    g = t["tb_gasto"].groupBy(F.col("fk_categoria").alias("pk_categoria")).agg(
        F.count(F.lit(1)).alias("qtd_lancamentos"), F.sum("valor_gasto").cast(M20).alias("total_gasto"))
    cats = t["tb_categoria_gastos"].select("pk_categoria", "nome_categoria")
    return g.join(F.broadcast(cats), "pk_categoria").select(
        "pk_categoria", "nome_categoria", "qtd_lancamentos", "total_gasto",
        (F.col("total_gasto").cast("double") / F.col("qtd_lancamentos")).alias("media_por_lancamento")
    ).orderBy(F.desc("total_gasto"))


EXPENSES_BY_CATEGORY_SQL = f"""
SELECT c.pk_categoria, c.nome_categoria, count(*) AS qtd_lancamentos,
       CAST(sum(g.valor_gasto) AS DECIMAL(20, 2)) AS total_gasto,
       CAST(sum(g.valor_gasto) AS DOUBLE) / count(*) AS media_por_lancamento
FROM {D['tb_gasto']} g JOIN {D['tb_categoria_gastos']} c ON g.fk_categoria = c.pk_categoria
GROUP BY ALL
"""


def payroll_by_contract(spark: SparkSession, root: str) -> DataFrame:
    t = Catalog(spark, root)
    staff = t["tb_funcionario"].select(F.col("pk_funcionario").alias("fk_funcionario"),
                                       "tipo_vinculo")
    p = join_small(t["tb_pagamento_funcionario"], staff, "fk_funcionario")
    return p.groupBy("mes_referencia", "tipo_vinculo").agg(
        F.count(F.lit(1)).alias("qtd_funcionarios"), F.sum("valor_pago").cast(M20).alias("total_folha")
    ).orderBy("mes_referencia", F.desc("total_folha"))


PAYROLL_BY_CONTRACT_SQL = f"""
SELECT p.mes_referencia, f.tipo_vinculo, count(*) AS qtd_funcionarios,
       CAST(sum(p.valor_pago) AS DECIMAL(20, 2)) AS total_folha
FROM {D['tb_pagamento_funcionario']} p JOIN {D['tb_funcionario']} f
  ON p.fk_funcionario = f.pk_funcionario
GROUP BY ALL
"""


def enrollments_by_status(spark: SparkSession, root: str) -> DataFrame:
    t = Catalog(spark, root)
    status = canonical("situacao_matricula", SITUACAO_MATRICULA,
                       other=F.lower(F.trim(F.col("situacao_matricula"))))
    g = t["tb_matricula"].groupBy(F.col("fk_turma").alias("pk_turma"),
                                  status.alias("situacao_matricula")).agg(
        F.count(F.lit(1)).alias("qtd_alunos"))
    classes = t["tb_turma"].select("pk_turma", "nome_turma")
    order = F.array_position(F.array(*[F.lit(s) for s in SITUACAO_MATRICULA]),
                             F.col("situacao_matricula"))
    return join_small(g, classes, "pk_turma").select(
        "pk_turma", "nome_turma", "situacao_matricula", "qtd_alunos"
    ).orderBy("nome_turma", F.when(order == 0, F.lit(len(SITUACAO_MATRICULA) + 1)).otherwise(order),
              "situacao_matricula")


ENROLLMENTS_BY_STATUS_SQL = f"""
SELECT t.pk_turma, t.nome_turma,
       CASE WHEN {sfold('m.situacao_matricula')} IN ('ativa', 'cancelada', 'concluida')
            THEN {sfold('m.situacao_matricula')} ELSE lower(trim(m.situacao_matricula)) END
         AS situacao_matricula,
       count(*) AS qtd_alunos
FROM {D['tb_matricula']} m JOIN {D['tb_turma']} t ON m.fk_turma = t.pk_turma
GROUP BY ALL
"""


def students_by_age(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    a = Catalog(spark, root)["tb_aluno"]
    return a.select("pk_aluno", "nome_aluno", "data_nascimento",
                    age_years("data_nascimento", as_of).alias("idade"), "situacao_aluno") \
        .orderBy(F.desc_nulls_last("data_nascimento"))


STUDENTS_BY_AGE_SQL = f"""
SELECT pk_aluno, nome_aluno, data_nascimento, {age('data_nascimento')} AS idade, situacao_aluno
FROM {D['tb_aluno']}
"""


def staff_by_salary(spark: SparkSession, root: str) -> DataFrame:
    f = Catalog(spark, root)["tb_funcionario"]
    name_key = F.lower(F.translate(F.regexp_replace("nome_funcionario", r"\p{M}+", ""),
                                   "ÀÁÂÃÄÅàáâãäåÈÉÊËèéêëÌÍÎÏìíîïÒÓÔÕÖòóôõöÙÚÛÜùúûüÇçÑñ",
                                   "AAAAAAaaaaaaEEEEeeeeIIIIiiiiOOOOOoooooUUUUuuuuCcNn"))
    return f.select("pk_funcionario", "nome_funcionario", "fk_cargo", "salario", "tipo_vinculo",
                    "data_admissao").orderBy(F.desc_nulls_last("salario"), name_key)


STAFF_BY_SALARY_SQL = f"""
SELECT pk_funcionario, nome_funcionario, fk_cargo, salario, tipo_vinculo, data_admissao
FROM {D['tb_funcionario']}
"""


def students_in_large_classes(spark: SparkSession, root: str, capacidade: int = 60) -> DataFrame:
    t = Catalog(spark, root)
    classes = t["tb_turma"].filter(F.col("capacidade_max") >= F.lit(capacidade)).select(
        F.col("pk_turma").alias("fk_turma"), "nome_turma", "capacidade_max")
    m = t["tb_matricula"].select("pk_matricula", "fk_aluno", "fk_turma")
    return join_small(join_small(m, classes, "fk_turma"), _students(t), "fk_aluno").select(
        "pk_matricula", "nome_aluno", "nome_turma", "capacidade_max")


STUDENTS_IN_LARGE_CLASSES_SQL = f"""
SELECT m.pk_matricula, a.nome_aluno, t.nome_turma, t.capacidade_max
FROM {D['tb_matricula']} m
JOIN (SELECT DISTINCT pk_aluno, nome_aluno FROM tb_aluno) a ON m.fk_aluno = a.pk_aluno
JOIN {D['tb_turma']} t ON m.fk_turma = t.pk_turma
WHERE t.capacidade_max >= 60
"""


def staff_paid_in_month(spark: SparkSession, root: str, mes: str = MONTH) -> DataFrame:
    t = Catalog(spark, root)
    paid = t.raw("tb_pagamento_funcionario").filter(
        (F.col("mes_referencia") == F.lit(mes)) & is_word("status_pagamento", "pago")) \
        .select(F.col("fk_funcionario").alias("pk_funcionario"))
    return t["tb_funcionario"].join(paid, "pk_funcionario", "left_semi").select(
        "pk_funcionario", "nome_funcionario", "salario", "tipo_vinculo")


STAFF_PAID_IN_MONTH_SQL = f"""
SELECT pk_funcionario, nome_funcionario, salario, tipo_vinculo FROM {D['tb_funcionario']}
WHERE pk_funcionario IN (SELECT fk_funcionario FROM tb_pagamento_funcionario
                         WHERE mes_referencia = '2025-03' AND {sfold('status_pagamento')} = 'pago')
"""


def students_with_absences(spark: SparkSession, root: str) -> DataFrame:
    t = Catalog(spark, root)
    absent = t.raw("tb_frequencia").filter(~F.col("presente")).select("fk_matricula")
    m = t.raw("tb_matricula").select(F.col("pk_matricula").alias("fk_matricula"),
                                     F.col("fk_aluno").alias("pk_aluno"))
    with_abs = m.join(absent, "fk_matricula", "left_semi").select("pk_aluno")
    return t["tb_aluno"].join(with_abs, "pk_aluno", "left_semi").select(
        "pk_aluno", "nome_aluno", "situacao_aluno")


STUDENTS_WITH_ABSENCES_SQL = f"""
SELECT pk_aluno, nome_aluno, situacao_aluno FROM {D['tb_aluno']}
WHERE pk_aluno IN (SELECT fk_aluno FROM tb_matricula WHERE pk_matricula IN
                   (SELECT fk_matricula FROM tb_frequencia WHERE NOT presente))
"""


def grants_above_average(spark: SparkSession, root: str) -> DataFrame:
    r = Catalog(spark, root)["tb_repasse"]
    stats = r.agg(F.sum("valor_repasse").alias("_s"), F.count("valor_repasse").alias("_n"))
    return r.crossJoin(F.broadcast(stats)).filter(  # one-row mean, compared exactly
        F.col("valor_repasse") * F.col("_n") > F.col("_s")).select(
        "pk_repasse", "mes_referencia", "valor_repasse", "descricao")


GRANTS_ABOVE_AVERAGE_SQL = f"""
SELECT pk_repasse, mes_referencia, valor_repasse, descricao FROM {D['tb_repasse']}
WHERE valor_repasse * (SELECT count(valor_repasse) FROM {D['tb_repasse']})
      > (SELECT sum(valor_repasse) FROM {D['tb_repasse']})
"""


def absence_outliers(spark: SparkSession, root: str, limite: int = 1000) -> DataFrame:
    t = Catalog(spark, root)
    f = t.rows("tb_frequencia", "fk_matricula", "data_aula", "presente").filter(~F.col("presente")).groupBy(
        "fk_matricula", month_of("data_aula").alias("mes_referencia")).agg(
        F.count(F.lit(1)).alias("_n"))
    enr = _enrollment_students(t).select(F.col("pk_matricula").alias("fk_matricula"),
                                         F.col("fk_aluno").alias("pk_aluno"), "nome_aluno")
    per = join_small(f, enr, "fk_matricula").groupBy("pk_aluno", "nome_aluno", "mes_referencia") \
        .agg(F.sum("_n").cast("long").alias("total_faltas_no_mes"))
    month = per.groupBy("mes_referencia").agg(F.sum("total_faltas_no_mes").alias("_s"),
                                              F.count(F.lit(1)).alias("_k"))
    kept = per.join(F.broadcast(month), "mes_referencia").filter(
        F.col("total_faltas_no_mes") * F.col("_k") >= F.col("_s"))
    return kept.select("pk_aluno", "nome_aluno", "mes_referencia", "total_faltas_no_mes") \
        .orderBy("mes_referencia", F.desc("total_faltas_no_mes"), "pk_aluno").limit(limite)


ABSENCE_OUTLIERS_SQL = f"""
WITH per AS (
  SELECT a.pk_aluno, a.nome_aluno, strftime(f.data_aula, '%Y-%m') AS mes_referencia,
         count(*) AS total_faltas_no_mes
  FROM {D['tb_frequencia']} f
  JOIN (SELECT DISTINCT pk_matricula, fk_aluno FROM tb_matricula) m ON f.fk_matricula = m.pk_matricula
  JOIN (SELECT DISTINCT pk_aluno, nome_aluno FROM tb_aluno) a ON m.fk_aluno = a.pk_aluno
  WHERE NOT f.presente GROUP BY ALL),
mm AS (SELECT mes_referencia, sum(total_faltas_no_mes) AS s, count(*) AS k FROM per GROUP BY 1)
SELECT per.pk_aluno, per.nome_aluno, per.mes_referencia, per.total_faltas_no_mes
FROM per JOIN mm USING (mes_referencia)
WHERE per.total_faltas_no_mes * mm.k >= mm.s
ORDER BY per.mes_referencia, per.total_faltas_no_mes DESC, per.pk_aluno
LIMIT 1000
"""


def absences_by_class(spark: SparkSession, root: str) -> DataFrame:
    t = Catalog(spark, root)
    per_enr = t.rows("tb_frequencia", "fk_matricula", "presente").filter(~F.col("presente")) \
        .groupBy("fk_matricula").agg(F.count(F.lit(1)).alias("_n"))
    m = t["tb_matricula"]
    links = m.select(F.col("pk_matricula").alias("fk_matricula"), "fk_aluno", "fk_turma").distinct()
    per_pair = per_enr.join(links, "fk_matricula").groupBy("fk_aluno", "fk_turma").agg(
        F.sum("_n").cast("long").alias("_faltas"))
    classes = t["tb_turma"].select(F.col("pk_turma").alias("fk_turma"), "nome_turma")
    active = m.filter(is_word("situacao_matricula", "ativa")).select("pk_matricula", "fk_aluno",
                                                                     "fk_turma")
    j = join_small(join_small(active, _students(t), "fk_aluno"), classes, "fk_turma") \
        .join(per_pair, ["fk_aluno", "fk_turma"], "left")
    return j.select("pk_matricula", "nome_turma", "nome_aluno",
                    F.coalesce("_faltas", F.lit(0)).cast("long").alias("total_faltas")) \
        .orderBy("nome_turma", F.desc("total_faltas"))


ABSENCES_BY_CLASS_SQL = f"""
WITH m AS {D['tb_matricula']},
pp AS (SELECT m.fk_aluno, m.fk_turma, count(*) AS n
       FROM {D['tb_frequencia']} f JOIN (SELECT DISTINCT pk_matricula, fk_aluno, fk_turma FROM m) m
         ON f.fk_matricula = m.pk_matricula
       WHERE NOT f.presente GROUP BY ALL)
SELECT m.pk_matricula, t.nome_turma, a.nome_aluno, coalesce(pp.n, 0) AS total_faltas
FROM m JOIN (SELECT DISTINCT pk_aluno, nome_aluno FROM tb_aluno) a ON m.fk_aluno = a.pk_aluno
JOIN {D['tb_turma']} t ON m.fk_turma = t.pk_turma
LEFT JOIN pp ON pp.fk_aluno = m.fk_aluno AND pp.fk_turma = m.fk_turma
WHERE {sfold('m.situacao_matricula')} = 'ativa'
"""


def staff_above_role_average(spark: SparkSession, root: str) -> DataFrame:
    t = Catalog(spark, root)
    f = t["tb_funcionario"]
    stats = f.groupBy("fk_cargo").agg(F.sum("salario").alias("_s"), F.count("salario").alias("_n"))
    roles = t["tb_cargo"].select(F.col("pk_cargo").alias("fk_cargo"), "nome_cargo")
    j = f.join(F.broadcast(roles), "fk_cargo").join(stats, "fk_cargo")
    return j.filter(F.col("salario") * F.col("_n") > F.col("_s")).select(
        "pk_funcionario", "nome_funcionario", "nome_cargo", "salario",
        (F.col("_s").cast("double") / F.col("_n")).alias("media_salario_cargo")
    ).orderBy("nome_cargo", F.desc("salario"))


STAFF_ABOVE_ROLE_AVERAGE_SQL = f"""
WITH f AS {D['tb_funcionario']},
s AS (SELECT fk_cargo, sum(salario) AS s, count(salario) AS n FROM f GROUP BY 1)
SELECT f.pk_funcionario, f.nome_funcionario, c.nome_cargo, f.salario,
       CAST(s.s AS DOUBLE) / s.n AS media_salario_cargo
FROM f JOIN {D['tb_cargo']} c ON f.fk_cargo = c.pk_cargo JOIN s ON s.fk_cargo = f.fk_cargo
WHERE f.salario * s.n > s.s
"""


def attendance_ranking(spark: SparkSession, root: str, mes: str = MONTH) -> DataFrame:
    """Rank active enrollments in their class by the month's rounded rate (ties share a rank).

    The rank is 1 + the number of the class's enrollments with a higher rate,
    taken from a per-class histogram of the (at most 1001) rate values, so even a
    very large class never needs one task to sort all its rows.
    """
    t = Catalog(spark, root)
    f = t.rows("tb_frequencia", "fk_matricula", "data_aula", "presente") \
        .filter(in_month("data_aula", mes)).groupBy("fk_matricula").agg(
        F.count(F.lit(1)).alias("total_aulas"), F.sum(F.col("presente").cast("int")).cast("long")
        .alias("presencas"))
    classes = t["tb_turma"].select(F.col("pk_turma").alias("fk_turma"), "nome_turma")
    active = t["tb_matricula"].filter(is_word("situacao_matricula", "ativa")).select(
        F.col("pk_matricula").alias("fk_matricula"), "fk_aluno", "fk_turma")
    j = join_small(join_small(join_small(f, active, "fk_matricula"), _students(t), "fk_aluno"),
                   classes, "fk_turma")
    j = j.withColumn("taxa_pct", round_ratio(F.col("presencas") * 100, F.col("total_aulas"), 1, 4))
    hist = j.groupBy("fk_turma", "taxa_pct").agg(F.count(F.lit(1)).alias("_k"))
    w = Window.partitionBy("fk_turma").orderBy(F.desc("taxa_pct")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.withColumn("ranking_turma",
                            (F.coalesce(F.sum("_k").over(w), F.lit(0)) + 1).cast("int"))
    return j.join(ranks.select("fk_turma", "taxa_pct", "ranking_turma"), ["fk_turma", "taxa_pct"]) \
        .select(F.col("fk_matricula").alias("pk_matricula"), "nome_turma", "nome_aluno",
                "total_aulas", "presencas", "taxa_pct", "ranking_turma") \
        .orderBy("nome_turma", F.desc("taxa_pct"))


ATTENDANCE_RANKING_SQL = f"""
WITH f AS (SELECT fk_matricula, count(*) AS n, sum(CASE WHEN presente THEN 1 ELSE 0 END) AS p
           FROM {D['tb_frequencia']}
           WHERE data_aula >= DATE '2025-03-01' AND data_aula < DATE '2025-04-01' GROUP BY 1),
j AS (SELECT m.pk_matricula, m.fk_turma, t.nome_turma, a.nome_aluno, f.n, f.p,
             {rate('f.p', 'f.n')} AS taxa_pct
      FROM {D['tb_matricula']} m JOIN f ON f.fk_matricula = m.pk_matricula
      JOIN (SELECT DISTINCT pk_aluno, nome_aluno FROM tb_aluno) a ON m.fk_aluno = a.pk_aluno
      JOIN {D['tb_turma']} t ON m.fk_turma = t.pk_turma
      WHERE {sfold('m.situacao_matricula')} = 'ativa')
SELECT pk_matricula, nome_turma, nome_aluno, n AS total_aulas, p AS presencas, taxa_pct,
       CAST(rank() OVER (PARTITION BY fk_turma ORDER BY taxa_pct DESC) AS INTEGER) AS ranking_turma
FROM j
"""


def staff_cost(spark: SparkSession, root: str) -> DataFrame:
    t = Catalog(spark, root)
    roles = t["tb_cargo"].select(F.col("pk_cargo").alias("fk_cargo"), "nome_cargo")
    paid = t["tb_pagamento_funcionario"].groupBy(F.col("fk_funcionario").alias("pk_funcionario")) \
        .agg(F.sum("valor_pago").alias("_p"))
    f = t["tb_funcionario"].filter(is_word("status_funcionario", "ativo")) \
        .join(F.broadcast(roles), "fk_cargo").join(paid, "pk_funcionario", "left")
    hours = F.col("carga_horaria_semanal")
    return f.select("pk_funcionario", "nome_funcionario", "nome_cargo", "salario",
                    "carga_horaria_semanal",
                    round_ratio(cents("salario"), hours * 100, 2, 16).alias("custo_hora"),
                    F.coalesce(F.col("_p").cast(M20), F.lit(0).cast(M20))
                    .alias("total_pago_historico")).orderBy(F.desc("salario"))


STAFF_COST_SQL = f"""
WITH p AS (SELECT fk_funcionario, sum(valor_pago) AS s FROM {D['tb_pagamento_funcionario']} GROUP BY 1)
SELECT f.pk_funcionario, f.nome_funcionario, c.nome_cargo, f.salario, f.carga_horaria_semanal,
       CASE WHEN f.carga_horaria_semanal IS NULL OR f.carga_horaria_semanal = 0 OR f.salario IS NULL
            THEN NULL
            ELSE CAST(sign(f.salario) * sign(f.carga_horaria_semanal)
                      * ((2 * abs(CAST(f.salario * 100 AS BIGINT)) * 100 + abs(f.carga_horaria_semanal * 100))
                         // (2 * abs(f.carga_horaria_semanal * 100))) / 100 AS DECIMAL(16, 2)) END
         AS custo_hora,
       CAST(coalesce(p.s, 0) AS DECIMAL(20, 2)) AS total_pago_historico
FROM {D['tb_funcionario']} f JOIN {D['tb_cargo']} c ON f.fk_cargo = c.pk_cargo
LEFT JOIN p ON p.fk_funcionario = f.pk_funcionario
WHERE {sfold('f.status_funcionario')} = 'ativo'
"""


def class_demographics(spark: SparkSession, root: str) -> DataFrame:
    t = Catalog(spark, root)
    students = t["tb_aluno"].filter(is_word("situacao_aluno", "ativo")).select(
        F.col("pk_aluno").alias("fk_aluno"),
        canonical("raca_cor", RACA_COR, other=F.col("raca_cor")).alias("raca_cor")).distinct()
    classes = t["tb_turma"].select(F.col("pk_turma").alias("fk_turma"), "nome_turma")
    m = t["tb_matricula"].filter(is_word("situacao_matricula", "ativa")).select(
        "pk_matricula", "fk_aluno", "fk_turma")
    j = join_small(join_small(m, students, "fk_aluno"), classes, "fk_turma")
    g = j.groupBy("fk_turma", "nome_turma", "raca_cor").agg(F.count(F.lit(1)).alias("qtd"))
    tot = g.groupBy("fk_turma").agg(F.sum("qtd").alias("_tot"))
    return g.join(tot, "fk_turma").select(
        F.col("fk_turma").alias("pk_turma"), "nome_turma", "raca_cor", "qtd",
        round_ratio(F.col("qtd") * 100, F.col("_tot"), 1, 4).alias("pct_na_turma"))


CLASS_DEMOGRAPHICS_SQL = f"""
WITH a AS (SELECT DISTINCT pk_aluno,
             CASE {sfold('raca_cor')} WHEN 'branca' THEN 'Branca' WHEN 'preta' THEN 'Preta'
                  WHEN 'parda' THEN 'Parda' WHEN 'amarela' THEN 'Amarela'
                  WHEN 'indigena' THEN 'Indigena' WHEN 'nao declarada' THEN 'Nao declarada'
                  ELSE raca_cor END AS raca_cor
           FROM {D['tb_aluno']} WHERE {sfold('situacao_aluno')} = 'ativo'),
g AS (SELECT t.pk_turma, t.nome_turma, a.raca_cor, count(*) AS qtd
      FROM {D['tb_matricula']} m JOIN a ON m.fk_aluno = a.pk_aluno
      JOIN {D['tb_turma']} t ON m.fk_turma = t.pk_turma
      WHERE {sfold('m.situacao_matricula')} = 'ativa' GROUP BY ALL)
SELECT pk_turma, nome_turma, raca_cor, qtd,
       {rate('qtd', 'sum(qtd) OVER (PARTITION BY pk_turma)')} AS pct_na_turma
FROM g
"""
