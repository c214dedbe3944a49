"""Table maintenance: cascading deletes, duplicate-student merges and type 2 history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.functions.ids import cpf_reason
from oficina.functions.text import is_word
from oficina.plans.sqlbits import DISTINCT as D, age, fold as sfold
from oficina.plans.warehouse import age_band
from oficina.functions.dates import age_years
from oficina.session import new_work_dir
from oficina.sources.store import SnapshotStore
from oficina.sources.tables import Catalog, write_table


def removal_plan(t: Catalog) -> DataFrame:
    """Rows removed when transferred students are deleted with everything depending on them."""
    students = t["tb_aluno"].filter(is_word("situacao_aluno", "transferido")) \
        .select(F.col("pk_aluno").alias("fk_aluno")).distinct()
    enrollments = t.raw("tb_matricula").join(students, "fk_aluno", "left_semi") \
        .select(F.col("pk_matricula").alias("fk_matricula")).distinct()
    attendance = t.raw("tb_frequencia").join(enrollments, "fk_matricula", "left_semi") \
        .select(F.lit("tb_frequencia").alias("tabela"), F.col("pk_frequencia").alias("pk"))
    waitlist = t.raw("tb_lista_espera").join(students, "fk_aluno", "left_semi") \
        .select(F.lit("tb_lista_espera").alias("tabela"), F.col("pk_lista_espera").alias("pk"))
    return students.select(F.lit("tb_aluno").alias("tabela"), F.col("fk_aluno").alias("pk")) \
        .unionByName(enrollments.select(F.lit("tb_matricula").alias("tabela"),
                                        F.col("fk_matricula").alias("pk"))) \
        .unionByName(attendance).unionByName(waitlist).distinct()


def delete_students_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Delete transferred students, their enrollments, those enrollments' attendance and their
    waitlist entries; write the four tables' new snapshots and return the removed keys."""
    t = Catalog(spark, root)
    target = new_work_dir(spark, "delete")
    write_table(removal_plan(t), target, "removidos")
    removed = spark.read.parquet(f"{target}/removidos.parquet")
    for table, pk in [("tb_aluno", "pk_aluno"), ("tb_matricula", "pk_matricula"),
                      ("tb_frequencia", "pk_frequencia"), ("tb_lista_espera", "pk_lista_espera")]:
        gone = removed.filter(F.col("tabela") == table).select(F.col("pk").alias(pk))
        write_table(t.raw(table).join(gone, pk, "left_anti"), target, table)
    return removed


DELETE_STUDENTS_CASCADE_SQL = f"""
WITH s AS (SELECT DISTINCT pk_aluno FROM tb_aluno WHERE {sfold('situacao_aluno')} = 'transferido'),
m AS (SELECT DISTINCT pk_matricula FROM tb_matricula WHERE fk_aluno IN (SELECT pk_aluno FROM s))
SELECT 'tb_aluno' AS tabela, pk_aluno AS pk FROM s
UNION SELECT 'tb_matricula', pk_matricula FROM m
UNION SELECT 'tb_frequencia', pk_frequencia FROM tb_frequencia
      WHERE fk_matricula IN (SELECT pk_matricula FROM m)
UNION SELECT 'tb_lista_espera', pk_lista_espera FROM tb_lista_espera
      WHERE fk_aluno IN (SELECT pk_aluno FROM s)
"""


def merge_plan(t: Catalog) -> DataFrame:
    """Each student registered again under a valid CPF already held by a lower key."""
    students = t["tb_aluno"].filter(cpf_reason("cpf_aluno").isNull()) \
        .select("pk_aluno", "cpf_aluno").distinct()
    groups = students.groupBy("cpf_aluno").agg(F.min("pk_aluno").alias("pk_novo"),
                                               F.countDistinct("pk_aluno").alias("_n"))
    moves = students.join(groups.filter(F.col("_n") > 1), "cpf_aluno") \
        .filter(F.col("pk_aluno") != F.col("pk_novo")) \
        .select(F.col("pk_aluno").alias("pk_antigo"), "pk_novo")
    enr = t["tb_matricula"].groupBy(F.col("fk_aluno").alias("pk_antigo")).agg(
        F.count(F.lit(1)).alias("matriculas"))
    wait = t["tb_lista_espera"].groupBy(F.col("fk_aluno").alias("pk_antigo")).agg(
        F.count(F.lit(1)).alias("esperas"))
    return moves.join(enr, "pk_antigo", "left").join(wait, "pk_antigo", "left").select(
        "pk_antigo", "pk_novo", F.coalesce("matriculas", F.lit(0)).alias("matriculas"),
        F.coalesce("esperas", F.lit(0)).alias("esperas"))


def merge_duplicate_students(spark: SparkSession, root: str) -> DataFrame:
    """Merge duplicates into the oldest key: rewrite enrollment and waitlist references and
    drop the merged students from the student snapshot."""
    t = Catalog(spark, root)
    target = new_work_dir(spark, "merge")
    write_table(merge_plan(t), target, "fusoes")
    plan = spark.read.parquet(f"{target}/fusoes.parquet")
    mapping = plan.select(F.col("pk_antigo").alias("fk_aluno"), F.col("pk_novo").alias("_novo"))
    for table in ["tb_matricula", "tb_lista_espera"]:
        df = t.raw(table)
        rewritten = df.join(mapping, "fk_aluno", "left") \
            .withColumn("fk_aluno", F.coalesce("_novo", "fk_aluno")).select(*df.columns)
        write_table(rewritten, target, table)
    write_table(t.raw("tb_aluno").join(plan.select(F.col("pk_antigo").alias("pk_aluno")),
                                       "pk_aluno", "left_anti"), target, "tb_aluno")
    return plan


MERGE_DUPLICATE_STUDENTS_SQL = """
WITH s AS (SELECT DISTINCT pk_aluno, cpf_aluno FROM tb_aluno
           WHERE regexp_full_match(cpf_aluno, '[0-9]{11}')),
v AS (SELECT * FROM s WHERE NOT regexp_full_match(cpf_aluno, '0{11}|1{11}|2{11}|3{11}|4{11}|5{11}|6{11}|7{11}|8{11}|9{11}')
        AND cpf_aluno <> '12345678909'),
d AS (SELECT *, [CAST(x AS INTEGER) FOR x IN string_split(cpf_aluno, '')] AS d FROM v),
ok AS (SELECT pk_aluno, cpf_aluno FROM d
       WHERE d[10] = (CASE WHEN (10*d[1]+9*d[2]+8*d[3]+7*d[4]+6*d[5]+5*d[6]+4*d[7]+3*d[8]+2*d[9]) % 11 < 2
                           THEN 0 ELSE 11 - (10*d[1]+9*d[2]+8*d[3]+7*d[4]+6*d[5]+5*d[6]+4*d[7]+3*d[8]+2*d[9]) % 11 END)
         AND d[11] = (CASE WHEN (11*d[1]+10*d[2]+9*d[3]+8*d[4]+7*d[5]+6*d[6]+5*d[7]+4*d[8]+3*d[9]+2*d[10]) % 11 < 2
                           THEN 0 ELSE 11 - (11*d[1]+10*d[2]+9*d[3]+8*d[4]+7*d[5]+6*d[6]+5*d[7]+4*d[8]+3*d[9]+2*d[10]) % 11 END)),
g AS (SELECT cpf_aluno, min(pk_aluno) AS pk_novo FROM ok GROUP BY 1 HAVING count(DISTINCT pk_aluno) > 1)
SELECT ok.pk_aluno AS pk_antigo, g.pk_novo,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_matricula) m WHERE m.fk_aluno = ok.pk_aluno) AS matriculas,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tb_lista_espera) w WHERE w.fk_aluno = ok.pk_aluno) AS esperas
FROM ok JOIN g USING (cpf_aluno) WHERE ok.pk_aluno <> g.pk_novo
"""


# ------------------------------------------------------------------ type 2 history

HISTORY_COLUMNS = ["nk_aluno", "versao", "faixa_etaria", "situacao_aluno", "dt_inicio", "dt_fim",
                   "fl_atual"]


def history_extract(t: Catalog, as_of: dt.date) -> DataFrame:
    return t["tb_aluno"].select(F.col("pk_aluno").alias("nk_aluno"),
                                age_band(age_years("data_nascimento", as_of)).alias("faixa_etaria"),
                                "situacao_aluno").distinct()


def scd2_step(history: DataFrame | None, extract: DataFrame, as_of: dt.date,
              tracked: list[str]) -> DataFrame:
    """Next version set: a change in a tracked column closes the current version the day
    before ``as_of`` and opens a new one; new keys open version 1."""
    opened = dict(dt_inicio=F.lit(as_of), dt_fim=F.lit(None).cast("date"), fl_atual=F.lit(True))
    if history is None:
        return extract.select("nk_aluno", F.lit(1).alias("versao"), *tracked,
                              *[v.alias(k) for k, v in opened.items()])
    cur = history.filter("fl_atual")
    old = history.filter(~F.col("fl_atual"))
    j = cur.alias("c").join(extract.withColumn("_seen", F.lit(True)).alias("n"), "nk_aluno", "full")
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(f"c.{c}").eqNullSafe(F.col(f"n.{c}"))
    present = F.col("c.versao").isNotNull() & F.col("n._seen").isNotNull()
    cur_cols = ["nk_aluno", "versao", *tracked, "dt_inicio", "dt_fim", "fl_atual"]
    keep = j.filter(F.col("c.versao").isNotNull() & ~(present & changed)) \
        .select("nk_aluno", *[F.col(f"c.{c}").alias(c) for c in cur_cols[1:]])
    closed = j.filter(F.col("c.versao").isNotNull() & present & changed).select(
        "nk_aluno", F.col("c.versao").alias("versao"), *[F.col(f"c.{c}").alias(c) for c in tracked],
        F.col("c.dt_inicio").alias("dt_inicio"),
        F.lit(as_of - dt.timedelta(days=1)).alias("dt_fim"), F.lit(False).alias("fl_atual"))
    reopened = j.filter(F.col("c.versao").isNotNull() & present & changed).select(
        "nk_aluno", (F.col("c.versao") + 1).alias("versao"),
        *[F.col(f"n.{c}").alias(c) for c in tracked], *[v.alias(k) for k, v in opened.items()])
    new = j.filter(F.col("c.versao").isNull()).select(
        "nk_aluno", F.lit(1).alias("versao"), *[F.col(f"n.{c}").alias(c) for c in tracked],
        *[v.alias(k) for k, v in opened.items()])
    return old.select(*cur_cols).unionByName(keep).unionByName(closed).unionByName(reopened) \
        .unionByName(new)


def load_history(spark: SparkSession, t: Catalog, root: str, as_of: dt.date) -> DataFrame:
    """Apply one load of the student history in warehouse folder ``root``."""
    store = SnapshotStore(spark, root)
    nxt = scd2_step(store.read_latest("dim_aluno_historico"), history_extract(t, as_of), as_of,
                    ["faixa_etaria", "situacao_aluno"])
    store.write_part("dim_aluno_historico", nxt)
    return store.read_latest("dim_aluno_historico")


def dim_student_history(spark: SparkSession, root: str, first: dt.date = dt.date(2025, 6, 1),
                        second: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """Two loads a year apart over the same rows: age bands move, so versions open and close."""
    t = Catalog(spark, root)
    target = new_work_dir(spark, "history")
    load_history(spark, t, target, first)
    return load_history(spark, t, target, second).select(*HISTORY_COLUMNS)


def _band_sql(key: int) -> str:
    a = age("data_nascimento", key)
    return (f"CASE WHEN {a} BETWEEN 8 AND 9 THEN '8-10' WHEN {a} BETWEEN 10 AND 11 THEN '10-12' "
            f"WHEN {a} BETWEEN 12 AND 14 THEN '12-14' ELSE 'Fora da faixa' END")


DIM_STUDENT_HISTORY_SQL = f"""
WITH b AS (SELECT DISTINCT pk_aluno AS nk_aluno, {_band_sql(20250601)} AS f1,
                  {_band_sql(20260601)} AS f2, situacao_aluno FROM {D['tb_aluno']})
SELECT nk_aluno, 1 AS versao, f1 AS faixa_etaria, situacao_aluno, DATE '2025-06-01' AS dt_inicio,
       CASE WHEN f1 <> f2 THEN DATE '2026-05-31' END AS dt_fim, f1 = f2 AS fl_atual
FROM b
UNION ALL
SELECT nk_aluno, 2, f2, situacao_aluno, DATE '2026-06-01', CAST(NULL AS DATE), true
FROM b WHERE f1 <> f2
"""


def purge_plan(t: Catalog, cutoff: dt.date) -> DataFrame:
    """What the retention job does to each row concerned: ``tabela``, ``pk`` and ``acao``."""
    def rows(table: str, df: DataFrame, action: Column | str = "removida") -> DataFrame:
        action = F.lit(action) if isinstance(action, str) else action
        return df.select(F.lit(table).alias("tabela"), F.col(df.columns[0]).alias("pk"), action.alias("acao"))

    def keys(df: DataFrame, column: str) -> DataFrame:
        return df.select(F.col(column).alias("_ref")).where("_ref is not null").distinct()

    expenses = t.rows("tb_gasto", "data_gasto", "fk_repasse")
    payments = t.rows("tb_pagamento_funcionario", "data_pagamento", "fk_repasse", "fk_funcionario")
    old_expenses, old_payments = F.col("data_gasto") < F.lit(cutoff), F.col("data_pagamento") < F.lit(cutoff)
    kept_payments = payments.where(~F.coalesce(old_payments, F.lit(False)))
    kept_expenses = expenses.where(~F.coalesce(old_expenses, F.lit(False)))

    def requested(df: DataFrame, used: DataFrame) -> DataFrame:
        hit = used.distinct().withColumn("_used", F.lit(True))
        return df.join(hit, df[df.columns[0]] == hit["_ref"], "left").select(
            df.columns[0], F.when(F.col("_used"), "bloqueada").otherwise("removida").alias("acao"))

    grants = requested(t.rows("tb_repasse", "data_repasse").where(F.col("data_repasse") < F.lit(cutoff)),
                       keys(kept_expenses, "fk_repasse").unionByName(keys(kept_payments, "fk_repasse")))
    staff = requested(t.rows("tb_funcionario", "status_funcionario").where(is_word("status_funcionario", "desligado")),
                      keys(kept_payments, "fk_funcionario").unionByName(keys(t["tb_professor_turma"], "fk_funcionario"))
                      .unionByName(keys(t["tb_alerta"], "fk_funcionario")))
    gone_staff = staff.where("acao = 'removida'").select(F.col("pk_funcionario").alias("fk_funcionario"))
    gone_grants = grants.where("acao = 'removida'").select(F.col("pk_repasse").alias("fk_repasse"))
    contacts = t.rows("tb_contato_funcionario", "fk_funcionario").join(gone_staff, "fk_funcionario", "left_semi")
    attendance = t.rows("tb_frequencia", "fk_repasse").join(gone_grants, "fk_repasse", "left_semi")
    return rows("tb_gasto", expenses.where(old_expenses)) \
        .unionByName(rows("tb_pagamento_funcionario", payments.where(old_payments))) \
        .unionByName(rows("tb_repasse", grants, F.col("acao"))).unionByName(rows("tb_funcionario", staff, F.col("acao"))) \
        .unionByName(rows("tb_contato_funcionario", contacts.select("pk_registro"))) \
        .unionByName(rows("tb_frequencia", attendance.select("pk_frequencia"), "referencia_nula"))


#: Tables that the retention job changes, with their keys.
PURGED = {"tb_gasto": "pk_gasto", "tb_pagamento_funcionario": "pk_pagamento", "tb_repasse": "pk_repasse",
          "tb_funcionario": "pk_funcionario", "tb_registro": "pk_registro", "tb_frequencia": "pk_frequencia"}


def purge(spark: SparkSession, t: Catalog, target: str, cutoff: dt.date) -> DataFrame:
    """Write the purged tables to ``target`` and return what was done to each row concerned."""
    write_table(purge_plan(t, cutoff), target, "expurgo")
    done = spark.read.parquet(f"{target}/expurgo.parquet")
    removed = done.where("acao = 'removida'")
    for table, pk in PURGED.items():
        rows = t.raw(table)
        if table == "tb_frequencia":  # its sessions stay, without the grant that went
            grants = removed.where("tabela = 'tb_repasse'").select(F.col("pk").alias("fk_repasse"), F.lit(True).alias("_gone"))
            rows = rows.join(grants, "fk_repasse", "left") \
                .withColumn("fk_repasse", F.when(F.col("_gone").isNull(), F.col("fk_repasse"))).select(*rows.columns)
        else:
            gone = removed.where(F.col("tabela") == ("tb_contato_funcionario" if table == "tb_registro" else table))
            rows = rows.join(gone.select(F.col("pk").alias(pk)), pk, "left_anti").select(*rows.columns)
        write_table(rows, target, table)
    return done


def purge_old_records(spark: SparkSession, root: str, corte: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Retention: money records before ``corte`` go, then old grants and departed staff that nothing refers to."""
    return purge(spark, Catalog(spark, root), new_work_dir(spark, "purge"), corte)


PURGE_OLD_RECORDS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM tb_gasto), p AS (SELECT DISTINCT * FROM tb_pagamento_funcionario),
ke AS (SELECT * FROM e WHERE data_gasto >= DATE '2026-01-01'), kp AS (SELECT * FROM p WHERE data_pagamento >= DATE '2026-01-01'),
reg AS (SELECT DISTINCT * FROM tb_registro),
g AS (SELECT pk_repasse, CASE WHEN pk_repasse IN (SELECT fk_repasse FROM ke UNION SELECT fk_repasse FROM kp)
                         THEN 'bloqueada' ELSE 'removida' END AS acao FROM tb_repasse WHERE data_repasse < DATE '2026-01-01'),
s AS (SELECT pk_funcionario,
             CASE WHEN pk_funcionario IN (SELECT fk_funcionario FROM kp UNION SELECT fk_funcionario FROM tb_alerta
                    UNION SELECT fk_funcionario FROM reg WHERE tabela = 'tb_professor_turma' AND fk_funcionario IS NOT NULL)
                  THEN 'bloqueada' ELSE 'removida' END AS acao
      FROM tb_funcionario WHERE {sfold('status_funcionario')} = 'desligado')
SELECT 'tb_gasto' AS tabela, pk_gasto AS pk, 'removida' AS acao FROM e WHERE data_gasto < DATE '2026-01-01'
UNION ALL SELECT 'tb_pagamento_funcionario', pk_pagamento, 'removida' FROM p WHERE data_pagamento < DATE '2026-01-01'
UNION ALL SELECT 'tb_repasse', pk_repasse, acao FROM g
UNION ALL SELECT 'tb_funcionario', pk_funcionario, acao FROM s
UNION ALL SELECT tabela, pk_registro, 'removida' FROM reg WHERE tabela = 'tb_contato_funcionario'
  AND fk_funcionario IN (SELECT pk_funcionario FROM s WHERE acao = 'removida')
UNION ALL SELECT 'tb_frequencia', pk_frequencia, 'referencia_nula' FROM (SELECT DISTINCT * FROM tb_frequencia)
  WHERE fk_repasse IN (SELECT pk_repasse FROM g WHERE acao = 'removida')
"""
