"""When students were enrolled: status history, cohorts, and training data for dropout prediction.

An enrollment runs from its first day to the day before it was closed, or without end while it
is active and not closed.  All others never run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oficina.functions.dates import month_of
from oficina.functions.numeric import round_ratio
from oficina.functions.text import fold, is_word
from oficina.operators.keys import join_small
from oficina.plans.sqlbits import FACTS, fold as sfold
from oficina.plans.warehouse import AS_OF, attendance_facts
from oficina.schema import NIVEL_RISCO
from oficina.session import cut, new_work_dir
from oficina.sources.store import SnapshotStore
from oficina.sources.tables import Catalog, write_table

#: Stands for the last day of an enrollment that has no end.
NO_END = dt.date(9999, 12, 31)
HISTORY = "historico_situacao"


def running(t: Catalog) -> DataFrame:
    """First and last day of every enrollment that ever runs, of students in the student table."""
    last = F.when(F.col("data_encerramento").isNotNull(), F.date_sub("data_encerramento", 1)) \
        .when(is_word("situacao_matricula", "ativa"), F.lit(NO_END))
    students = t.rows("tb_aluno").select(F.col("pk_aluno").alias("nk_aluno")).distinct()
    rows = t["tb_matricula"].select(F.col("fk_aluno").alias("nk_aluno"), F.col("data_matricula").alias("inicio"), last.alias("fim"))
    return rows.where("inicio <= fim").join(students, "nk_aluno", "left_semi")


# ------------------------------------------------------------------ status history

def periods(runs: DataFrame) -> DataFrame:
    """Unbroken periods of one status for each student, numbered by date."""
    student = Window.partitionBy("nk_aluno").orderBy("inicio", "fim")
    reached = F.max("fim").over(student.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached.isNull() | (F.col("inicio") > F.date_add(reached, 1)) & (reached < F.lit(NO_END)), 1).otherwise(0)
    active = runs.withColumn("_opens", opens).withColumn("_period", F.sum("_opens").over(student)) \
        .groupBy("nk_aluno", "_period").agg(F.min("inicio").alias("inicio"), F.max("fim").alias("fim"))
    following = F.lead("inicio").over(Window.partitionBy("nk_aluno").orderBy("inicio"))
    pause = F.when(F.col("fim") < F.lit(NO_END), F.struct(
        F.lit("inativo").alias("situacao_aluno"), F.date_add("fim", 1).alias("dt_inicio"), F.date_sub("_next", 1).alias("dt_fim")))
    own = F.struct(F.lit("ativo").alias("situacao_aluno"), F.col("inicio").alias("dt_inicio"),
                   F.when(F.col("fim") < F.lit(NO_END), F.col("fim")).alias("dt_fim"))
    both = active.withColumn("_next", following).select("nk_aluno", F.explode(F.array_compact(F.array(own, pause))).alias("_p"))
    return both.select("nk_aluno", F.row_number().over(Window.partitionBy("nk_aluno").orderBy("_p.dt_inicio")).alias("versao"), "_p.*") \
        .withColumn("fl_atual", F.col("dt_fim").isNull())


def with_sessions(history: DataFrame, facts: DataFrame) -> DataFrame:
    """The versions with the number of attendance facts dated in them; the first one takes earlier ones too."""
    days = facts.groupBy("nk_aluno", F.to_date(F.col("sk_tempo").cast("string"), "yyyyMMdd").alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    inside = ((F.col("versao") == 1) | (F.col("_day") >= F.col("dt_inicio"))) & (F.col("dt_fim").isNull() | (F.col("_day") <= F.col("dt_fim")))
    counted = history.join(days, "nk_aluno").where(inside).groupBy("nk_aluno", "versao").agg(F.sum("_n").alias("total_aulas"))
    return history.join(counted, ["nk_aluno", "versao"], "left").fillna(0, ["total_aulas"])


def load_status_history(spark: SparkSession, t: Catalog, target: str, since: dt.date | None = None) -> DataFrame:
    """Take rows recorded from ``since`` on into the history at ``target``.

    An enrollment that arrives late may split or join versions, and sessions then belong to
    other ones.  So the students with new rows get all their versions anew; the others keep theirs.
    """
    store = SnapshotStore(spark, target)
    stored, changed = store.read_latest(HISTORY), None
    if since is not None and stored is not None:
        late = F.col("data_criacao") >= F.lit(since)
        enrollments = t["tb_matricula"].select("pk_matricula", "fk_aluno", "fk_turma", late.alias("_late"))
        attended = t.raw("tb_frequencia").where(late).select(F.col("fk_matricula").alias("pk_matricula")).distinct()
        classes = t["tb_turma"].where(late).select(F.col("pk_turma").alias("fk_turma")).distinct()
        changed = enrollments.where("_late").select("fk_aluno") \
            .unionByName(enrollments.join(attended, "pk_matricula", "left_semi").select("fk_aluno")) \
            .unionByName(join_small(enrollments, classes, "fk_turma", "left_semi").select("fk_aluno")) \
            .unionByName(t["tb_aluno"].where(late).select(F.col("pk_aluno").alias("fk_aluno"))) \
            .select(F.col("fk_aluno").alias("nk_aluno")).distinct()
        changed = cut(changed)
        own = changed.select(F.col("nk_aluno").alias("fk_aluno"))
        t = t.with_tables(tb_matricula=t["tb_matricula"].join(own, "fk_aluno", "left_semi"))
    rows = with_sessions(periods(running(t)), attendance_facts(t))
    if changed is not None:
        rows = rows.unionByName(stored.join(changed, "nk_aluno", "left_anti"))
    store.write_part(HISTORY, rows)
    return store.read_latest(HISTORY)


def student_status_history(spark: SparkSession, root: str, corte: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """When each student was enrolled, loaded first from the rows recorded before ``corte``, then from the others."""
    t, target = Catalog(spark, root), new_work_dir(spark, "status-history")
    names = ["tb_matricula", "tb_aluno", "tb_turma", "tb_frequencia"]
    load_status_history(spark, t.with_tables(**{x: t.raw(x).where(F.col("data_criacao") < F.lit(corte)) for x in names}), target)
    columns = ["nk_aluno", "versao", "situacao_aluno", "dt_inicio", "dt_fim", "fl_atual", "total_aulas"]
    return load_status_history(spark, t, target, corte).select(*columns)


_RUNS_SQL = f"""runs AS (
  SELECT fk_aluno, data_matricula AS ini, CASE WHEN data_encerramento IS NOT NULL THEN data_encerramento - INTERVAL 1 DAY
           WHEN {sfold('situacao_matricula')} = 'ativa' THEN TIMESTAMP '9999-12-31' END::DATE AS fim
  FROM (SELECT DISTINCT * FROM tb_matricula) WHERE fk_aluno IN (SELECT pk_aluno FROM tb_aluno)),
valid AS (SELECT * FROM runs WHERE ini <= fim)"""

# Every day on which a student's status could change is judged alone, then equal neighbours are joined.
STUDENT_STATUS_HISTORY_SQL = f"""
WITH {FACTS}, {_RUNS_SQL},
edge AS (SELECT fk_aluno, ini AS d FROM valid UNION SELECT fk_aluno, (fim + INTERVAL 1 DAY)::DATE FROM valid WHERE fim < DATE '9999-12-31'),
state AS (SELECT e.fk_aluno, e.d, CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.fk_aluno = e.fk_aluno AND e.d BETWEEN v.ini AND v.fim)
                                      THEN 'ativo' ELSE 'inativo' END AS s FROM edge e),
turn AS (SELECT *, lag(s) OVER (PARTITION BY fk_aluno ORDER BY d) AS was FROM state),
ver AS (SELECT fk_aluno AS nk_aluno, CAST(row_number() OVER w AS INTEGER) AS versao, s AS situacao_aluno, d AS dt_inicio,
               (lead(d) OVER w - INTERVAL 1 DAY)::DATE AS dt_fim
        FROM turn WHERE was IS NULL OR was <> s WINDOW w AS (PARTITION BY fk_aluno ORDER BY d))
SELECT v.*, dt_fim IS NULL AS fl_atual,
       (SELECT count(*) FROM f_att f WHERE f.nk_aluno = v.nk_aluno
          AND (v.versao = 1 OR f.sk_tempo >= CAST(strftime(v.dt_inicio, '%Y%m%d') AS INTEGER))
          AND (v.dt_fim IS NULL OR f.sk_tempo <= CAST(strftime(v.dt_fim, '%Y%m%d') AS INTEGER))) AS total_aulas
FROM ver v
"""


# ------------------------------------------------------------------ cohorts

def cohort_retention(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Of the students who first enrolled in a month, the share enrolled on the last day of each month since."""
    runs = cut(running(Catalog(spark, root)))
    first = runs.groupBy("nk_aluno").agg(F.trunc(F.min("inicio"), "month").alias("_start"))
    day = F.lit(as_of)
    last = F.when(F.last_day(day) == day, F.trunc(day, "month")).otherwise(F.add_months(F.trunc(day, "month"), -1))
    # months on whose last day an enrollment runs
    until = F.least(F.when(F.last_day("fim") == F.col("fim"), F.trunc("fim", "month")).otherwise(F.add_months(F.trunc("fim", "month"), -1)), last)
    since = F.trunc("inicio", "month")
    held = runs.withColumn("_since", since).withColumn("_until", until).where("_since <= _until").select(
        "nk_aluno", F.explode(F.sequence("_since", "_until", F.expr("interval 1 month"))).alias("_month")).distinct()
    enrolled = held.join(first, "nk_aluno").groupBy("_start", "_month").agg(F.count(F.lit(1)).alias("matriculados"))
    cohorts = first.groupBy("_start").agg(F.count(F.lit(1)).alias("alunos")).withColumn("_last", last).where("_start <= _last")
    grid = cohorts.select("_start", "alunos", F.posexplode(F.sequence("_start", "_last", F.expr("interval 1 month"))).alias("meses", "_month"))
    present = F.coalesce("matriculados", F.lit(0))
    return grid.join(enrolled, ["_start", "_month"], "left").select(
        month_of("_start").alias("coorte"), "meses", "alunos", present.alias("matriculados"), round_ratio(present * 100, F.col("alunos"), 1, 4).alias("retencao_pct"))


COHORT_RETENTION_SQL = f"""
WITH {_RUNS_SQL},
c AS (SELECT fk_aluno, date_trunc('month', min(ini))::DATE AS m0 FROM valid GROUP BY 1),
size AS (SELECT m0, count(*) AS alunos FROM c GROUP BY 1),
grid AS (SELECT m0, alunos, CAST(k AS INTEGER) AS meses, (m0 + to_months(CAST(k AS INTEGER) + 1) - INTERVAL 1 DAY)::DATE AS d
         FROM size, range(0, 600) r(k)),
n AS (SELECT g.*, (SELECT count(DISTINCT v.fk_aluno) FROM valid v JOIN c USING (fk_aluno)
                   WHERE c.m0 = g.m0 AND g.d BETWEEN v.ini AND v.fim) AS matriculados
      FROM grid g WHERE d <= DATE '2026-06-01')
SELECT strftime(m0, '%Y-%m') AS coorte, meses, alunos, matriculados,
       CAST(((2000 * matriculados + alunos) // (2 * alunos)) / 10 AS DECIMAL(4, 1)) AS retencao_pct FROM n
"""


# ------------------------------------------------------------------ training data

def known_by(*days: str) -> F.Column:
    """The end of the month in which a row both lies in the past and has been recorded."""
    return F.last_day(F.greatest(*[F.col(c).cast("date") for c in days]))


def training_rows(t: Catalog, as_of: dt.date, horizon: int) -> DataFrame:
    """Enrollments at each month end on which they run, with what was known by then and what came after."""
    limit = as_of - dt.timedelta(days=horizon)
    first = F.trunc(known_by("data_matricula", "data_criacao"), "month")
    m = t["tb_matricula"].withColumn("_first", first).withColumn("_last", F.trunc(F.least("data_encerramento", F.lit(limit)), "month"))
    m = m.where((F.col("_first") <= F.col("_last")) & (F.col("data_encerramento").isNotNull() | is_word("situacao_matricula", "ativa")))
    ends = m.withColumn("corte", F.explode(F.sequence("_first", "_last", F.expr("interval 1 month")))).withColumn("corte", F.last_day("corte")) \
        .where((F.col("corte") <= F.lit(limit)) & (F.col("data_encerramento").isNull() | (F.col("data_encerramento") > F.col("corte"))))
    left = is_word("situacao_matricula", "cancelada") & (F.col("data_encerramento") <= F.date_add("corte", horizon))
    marks = ends.select("pk_matricula", "fk_aluno", "corte", F.coalesce(left, F.lit(False)).cast("int").alias("evadiu"))

    sessions = t.rows("tb_frequencia", "fk_matricula", "data_aula", "presente", "data_criacao") \
        .groupBy(F.col("fk_matricula").alias("pk_matricula"), known_by("data_aula", "data_criacao").alias("corte")) \
        .agg(F.count(F.lit(1)).alias("total_aulas"), F.sum(F.col("presente").cast("long")).alias("presencas"))
    level = F.coalesce(F.array_position(F.lit([x.lower() for x in NIVEL_RISCO]), fold("nivel_risco")), F.lit(0)).cast("int")
    alerts = t.rows("tb_alerta", "fk_aluno", "data_alerta", "nivel_risco", "data_criacao") \
        .groupBy("fk_aluno", known_by("data_alerta", "data_criacao").alias("corte")).agg(F.count(F.lit(1)).alias("alertas"), F.max(level).alias("maior_risco"))

    # what is known by a month end adds up over the months before it
    so_far = lambda key: Window.partitionBy(key).orderBy("corte").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    zero = lambda c: F.coalesce(c, F.lit(0))
    seen = marks.unionByName(sessions, allowMissingColumns=True) \
        .withColumn("total_aulas", zero(F.sum("total_aulas").over(so_far("pk_matricula")))) \
        .withColumn("presencas", zero(F.sum("presencas").over(so_far("pk_matricula")))).where("evadiu is not null")
    return seen.unionByName(alerts, allowMissingColumns=True) \
        .withColumn("alertas", zero(F.sum("alertas").over(so_far("fk_aluno")))) \
        .withColumn("maior_risco", zero(F.max("maior_risco").over(so_far("fk_aluno")))).where("evadiu is not null") \
        .select("pk_matricula", "corte", "total_aulas", "presencas", "alertas", "maior_risco", "evadiu")


def dropout_training_table(spark: SparkSession, root: str, as_of: dt.date = AS_OF, horizonte: int = 60) -> DataFrame:
    """Write and return training data: features known at a month end, and whether the student left within ``horizonte`` days."""
    target = new_work_dir(spark, "dropout-training")
    return spark.read.parquet(write_table(training_rows(Catalog(spark, root), as_of, horizonte), target, "treino_evasao"))


DROPOUT_TRAINING_TABLE_SQL = f"""
WITH cut AS (SELECT (d + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS corte FROM range(DATE '2000-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) r(d)
             WHERE (d + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE + 60 <= DATE '2026-06-01'),
f AS (SELECT DISTINCT * FROM tb_frequencia), a AS (SELECT DISTINCT * FROM tb_alerta),
r AS (SELECT m.*, corte FROM (SELECT DISTINCT * FROM tb_matricula) m, cut
      WHERE data_matricula <= corte AND data_criacao::DATE <= corte
        AND (data_encerramento > corte OR (data_encerramento IS NULL AND {sfold('situacao_matricula')} = 'ativa'))),
s AS (SELECT r.pk_matricula, r.corte, count(*) AS n, count(*) FILTER (presente) AS p FROM r JOIN f ON f.fk_matricula = r.pk_matricula
      WHERE f.data_aula <= corte AND f.data_criacao::DATE <= corte GROUP BY ALL),
w AS (SELECT r.pk_matricula, r.corte, count(*) AS n, max(CASE {sfold('nivel_risco')} WHEN 'baixo' THEN 1 WHEN 'medio' THEN 2 WHEN 'alto' THEN 3
             WHEN 'critico' THEN 4 ELSE 0 END) AS l FROM r JOIN a ON a.fk_aluno = r.fk_aluno
      WHERE a.data_alerta <= corte AND a.data_criacao::DATE <= corte GROUP BY ALL)
SELECT r.pk_matricula, r.corte, coalesce(s.n, 0) AS total_aulas, coalesce(s.p, 0) AS presencas, coalesce(w.n, 0) AS alertas,
       coalesce(w.l, 0) AS maior_risco,
       CASE WHEN {sfold('situacao_matricula')} = 'cancelada' AND data_encerramento <= r.corte + 60 THEN 1 ELSE 0 END AS evadiu
FROM r LEFT JOIN s ON s.pk_matricula = r.pk_matricula AND s.corte = r.corte LEFT JOIN w ON w.pk_matricula = r.pk_matricula AND w.corte = r.corte
"""
