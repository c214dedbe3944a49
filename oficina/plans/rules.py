"""Business rules on enrollments and the waitlist, as batch jobs over whole tables.

Enrollment requests are the distinct enrollment rows arriving as ``ativa``, in
arrival order (``data_criacao``, then ``pk_matricula``).  Each screen judges the
requests alone; ``admit_enrollments`` judges them together, each request seeing
only the requests accepted before it.  ``promote_waitlist`` refills freed seats
and ``close_aged_out`` is the daily age-out.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.functions.dates import age_years
from oficina.functions.text import fold, is_word
from oficina.operators.keys import assign_surrogate_keys, first_n, join_small, number_in_groups
from oficina.operators.matching import greedy_accept, top_per_group
from oficina.session import cut, new_work_dir
from oficina.sources.tables import Catalog, write_table

AS_OF = dt.date(2026, 6, 1)
HEADCOUNT_LIMIT = 200
WAITLIST_LIMIT = 40
ORDER = ["data_criacao", "pk_matricula"]


def requests_of(t: Catalog) -> DataFrame:
    """Active enrollment requests with their arrival position."""
    return t["tb_matricula"].filter(is_word("situacao_matricula", "ativa")) \
        .withColumn("_pos", F.struct(*ORDER))


def _band_fails(age: Column, start: Column, end: Column) -> Column:
    """The class band test: [start, end), the end inclusive only when it is 14; nulls pass."""
    fails = F.when(end == 14, (age < start) | (age > 14)).otherwise((age < start) | (age >= end))
    return F.coalesce(fails, F.lit(False))


def _with_band(t: Catalog, req: DataFrame, as_of: dt.date) -> DataFrame:
    students = t["tb_aluno"].select(F.col("pk_aluno").alias("fk_aluno"),
                                    age_years("data_nascimento", as_of).alias("_age")).distinct()
    classes = t["tb_turma"].select(F.col("pk_turma").alias("fk_turma"),
                                   F.col("faixa_etaria_inicio").alias("_start"),
                                   F.col("faixa_etaria_fim").alias("_end"),
                                   F.col("capacidade_max").alias("_cap"))
    j = join_small(join_small(req, students, "fk_aluno", "left"), classes, "fk_turma", "left")
    return j.withColumn("_faixa", _band_fails(F.col("_age"), F.col("_start"), F.col("_end")))


def _queued_classes(t: Catalog) -> DataFrame:
    return t["tb_lista_espera"].filter(is_word("status_espera", "aguardando")) \
        .select("fk_turma").distinct().withColumn("_fila", F.lit(True))


def _active_staff(t: Catalog) -> int:
    return t["tb_funcionario"].filter(is_word("status_funcionario", "ativo")).count()


def _out(df: DataFrame, reason: Column) -> DataFrame:
    return df.select("pk_matricula", reason.alias("reject_reason"))


# ------------------------------------------------------------------ single screens

def screen_student_age(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    a = Catalog(spark, root)["tb_aluno"]
    idade = age_years("data_nascimento", as_of)
    return a.select("pk_aluno", idade.alias("idade"),
                    F.when((idade < 8) | (idade > 14), F.lit("idade")).alias("reject_reason"))


def screen_single_active(spark: SparkSession, root: str) -> DataFrame:
    req = requests_of(Catalog(spark, root))
    first = req.groupBy("fk_aluno").agg(F.min("_pos").alias("_first"))
    j = req.join(first, "fk_aluno")
    return _out(j, F.when(F.col("_pos") > F.col("_first"), F.lit("ja_ativa")))


def screen_age_band(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Catalog(spark, root)
    j = _with_band(t, requests_of(t), as_of)
    return _out(j, F.when(F.col("_faixa"), F.lit("faixa")))


def screen_class_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Per class exactly the first ``capacidade_max`` requests pass (salted top-k per class)."""
    t = Catalog(spark, root)
    classes = t["tb_turma"].select(F.col("pk_turma").alias("fk_turma"),
                                   F.col("capacidade_max").cast("long").alias("_cap"))
    req = join_small(requests_of(t), classes, "fk_turma", "left")
    cols = list(dict.fromkeys(["pk_matricula", "fk_turma", *ORDER, "_cap"]))
    kept = top_per_group(req.select(*cols), "fk_turma", ORDER, "_cap").select("pk_matricula").withColumn("_ok", F.lit(True))
    j = req.join(kept, "pk_matricula", "left")
    return _out(j, F.when(F.col("_ok").isNull(), F.lit("turma_cheia")))


def screen_headcount(spark: SparkSession, root: str, limit: int = HEADCOUNT_LIMIT) -> DataFrame:
    t = Catalog(spark, root)
    req = requests_of(t)
    room = max(0, limit - _active_staff(t))
    ok = first_n(req, [F.col(c) for c in ORDER], room).select("pk_matricula") \
        .withColumn("_ok", F.lit(True))
    j = req.join(F.broadcast(ok), "pk_matricula", "left")  # at most ``room`` rows, a parameter
    return _out(j, F.when(F.col("_ok").isNull(), F.lit("limite")))


def screen_queue_jumping(spark: SparkSession, root: str) -> DataFrame:
    t = Catalog(spark, root)
    req = requests_of(t).withColumn("from_waitlist", F.lit(False))
    j = join_small(req, _queued_classes(t), "fk_turma", "left")
    return _out(j, F.when(F.coalesce("_fila", F.lit(False)) & ~F.col("from_waitlist"), F.lit("fila")))


def screen_waitlist_cap(spark: SparkSession, root: str, limit: int = WAITLIST_LIMIT) -> DataFrame:
    t = Catalog(spark, root)
    waiting = t["tb_lista_espera"].filter(is_word("status_espera", "aguardando"))
    ok = first_n(waiting, [F.col("data_criacao"), F.col("pk_lista_espera")], limit) \
        .select("pk_lista_espera").withColumn("_ok", F.lit(True))
    j = waiting.join(F.broadcast(ok), "pk_lista_espera", "left")
    return j.select("pk_lista_espera",
                    F.when(F.col("_ok").isNull(), F.lit("lista_cheia")).alias("reject_reason"))


# ------------------------------------------------------------------ admission gate

@dataclass(frozen=True)
class Admitted:
    """What was admitted before, as far as it concerns the requests to judge."""

    #: ``fk_aluno`` of students with an active enrollment.
    students: DataFrame
    #: ``fk_turma`` and ``ocupadas``, the active enrollments of a class.
    seats: DataFrame
    #: Student, class and date of every accepted enrollment.
    keys: DataFrame
    #: Active enrollments of all classes.
    total: int


def admission(t: Catalog, as_of: dt.date = AS_OF, limit: int = HEADCOUNT_LIMIT,
              requests: DataFrame | None = None, before: Admitted | None = None) -> DataFrame:
    """Every request with the first rule it breaks, judged in arrival order.

    Order-free rules (band, queue) are flags.  The interacting rules (one active
    enrollment per student, class capacity) are settled by
    :func:`greedy_accept`; the institution limit then keeps the first accepted
    requests up to the room left by active staff.  Reasons follow from where a
    request stands against the accepted ones.  ``before`` holds what earlier calls accepted.
    """
    req = requests if requests is not None else requests_of(t)
    j = _with_band(t, req, as_of)
    j = join_small(j, _queued_classes(t), "fk_turma", "left") \
        .withColumn("_fila", F.coalesce("_fila", F.lit(False)))
    if "from_waitlist" in j.columns:
        j = j.withColumn("_fila", F.col("_fila") & ~F.col("from_waitlist"))
    j = j.withColumn("_cap", F.col("_cap").cast("long")).withColumn("_ativo", F.lit(False))
    if before is not None:
        j = join_small(j.drop("_ativo"), before.students.distinct().withColumn("_ativo", F.lit(True)), "fk_aluno", "left")
        j = join_small(j, before.seats, "fk_turma", "left").withColumn("_ativo", F.coalesce("_ativo", F.lit(False))) \
            .withColumn("_cap", F.col("_cap") - F.coalesce("ocupadas", F.lit(0))).drop("ocupadas")
    j = cut(j)
    eligible = j.filter(~F.col("_faixa") & ~F.col("_fila") & ~F.col("_ativo"))
    unlimited_room = greedy_accept(eligible, "pk_matricula", "fk_aluno", "fk_turma", ORDER, "_cap")
    room = max(0, limit - _active_staff(t) - (before.total if before is not None else 0))
    acc_rows = eligible.join(unlimited_room, "pk_matricula", "left_semi")
    accepted = cut(first_n(acc_rows, [F.col(c) for c in ORDER], room).select(
        "pk_matricula", "fk_aluno", "fk_turma", "_pos"))
    total = accepted.agg(F.count(F.lit(1)).alias("n"), F.max("_pos").alias("p")).first()
    by_student = accepted.groupBy("fk_aluno").agg(F.min("_pos").alias("_stu"))
    by_class = accepted.groupBy("fk_turma").agg(F.count(F.lit(1)).alias("_k"),
                                                F.max("_pos").alias("_last"))
    r = j.join(by_student, "fk_aluno", "left").join(by_class, "fk_turma", "left")
    k = F.coalesce("_k", F.lit(0))
    full_class = F.col("_cap").isNotNull() & (
        (F.col("_cap") <= 0) | ((k >= F.col("_cap")) & (F.col("_pos") > F.col("_last"))))
    if room == 0:
        over = F.lit(True)
    elif total["n"] >= room:
        over = F.col("_pos") > F.struct(F.lit(total["p"][0]).cast("timestamp_ntz").alias(ORDER[0]),
                                        F.lit(total["p"][1]).cast("long").alias(ORDER[1]))
    else:
        over = F.lit(False)
    reason = (F.when(F.col("_ativo") | (F.col("_stu") < F.col("_pos")), F.lit("ja_ativa"))
              .when(F.col("_faixa"), F.lit("faixa"))
              .when(full_class, F.lit("turma_cheia"))
              .when(over, F.lit("limite"))
              .when(F.col("_fila"), F.lit("fila")))
    return r.withColumn("reject_reason", reason).drop(
        "_age", "_start", "_end", "_cap", "_faixa", "_fila", "_ativo", "_stu", "_k", "_last", "_pos")


def admit_enrollments(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                      limit: int = HEADCOUNT_LIMIT) -> DataFrame:
    """Judge every request; rejected ones leave the enrollment snapshot for quarantine."""
    return write_admission(spark, Catalog(spark, root), new_work_dir(spark, "admission"), as_of, limit)


def write_admission(spark: SparkSession, t: Catalog, target: str, as_of: dt.date, limit: int) -> DataFrame:
    """Write the next ``tb_matricula`` and the rejected requests with their reason; return every verdict."""
    write_table(admission(t, as_of, limit).select("pk_matricula", "reject_reason"), target, "pareceres")
    verdicts = spark.read.parquet(f"{target}/pareceres.parquet")
    rejected = verdicts.where("reject_reason is not null")
    write_table(t["tb_matricula"].join(rejected, "pk_matricula", "left_anti"), target, "tb_matricula")
    write_table(t["tb_matricula"].join(rejected, "pk_matricula"), target, "tb_matricula_quarentena")
    return verdicts


# ------------------------------------------------------------------ age-out and refill

def aged_out_changes(t: Catalog, as_of: dt.date = AS_OF, age: int = 14) -> DataFrame:
    """Enrollments and students that the age-out closes at ``as_of``."""
    old = t["tb_aluno"].filter(age_years("data_nascimento", as_of) >= age)
    students = old.filter(is_word("situacao_aluno", "ativo")).select(
        F.lit("tb_aluno").alias("tabela"), F.col("pk_aluno").alias("pk"),
        F.lit("concluido").alias("novo_status"), F.lit(None).cast("date").alias("data_encerramento"))
    old_ids = old.select(F.col("pk_aluno").alias("fk_aluno")).distinct()
    enr = t["tb_matricula"].filter(is_word("situacao_matricula", "ativa")) \
        .join(old_ids, "fk_aluno", "left_semi").select(
        F.lit("tb_matricula").alias("tabela"), F.col("pk_matricula").alias("pk"),
        F.lit("concluida").alias("novo_status"), F.lit(as_of).alias("data_encerramento"))
    return enr.unionByName(students)


def apply_age_out(t: Catalog, changes: DataFrame) -> Catalog:
    """The catalog after the age-out: closed enrollments and concluded students."""
    enr = changes.filter(F.col("tabela") == "tb_matricula").select(
        F.col("pk").alias("pk_matricula"), F.col("novo_status").alias("_st"),
        F.col("data_encerramento").alias("_enc"))
    m = t["tb_matricula"].join(enr, "pk_matricula", "left").withColumn(
        "situacao_matricula", F.coalesce("_st", "situacao_matricula")).withColumn(
        "data_encerramento", F.coalesce("_enc", "data_encerramento")).drop("_st", "_enc")
    stu = changes.filter(F.col("tabela") == "tb_aluno").select(
        F.col("pk").alias("pk_aluno"), F.col("novo_status").alias("_st"))
    a = t["tb_aluno"].join(stu, "pk_aluno", "left").withColumn(
        "situacao_aluno", F.coalesce("_st", "situacao_aluno")).drop("_st")
    return t.with_tables(tb_matricula=m.select(*t["tb_matricula"].columns),
                         tb_aluno=a.select(*t["tb_aluno"].columns))


def close_aged_out(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Close enrollments of students aged 14 or more, conclude those students and refill the seats."""
    t = Catalog(spark, root)
    changes = cut(aged_out_changes(t, as_of))
    after = apply_age_out(t, changes)
    target = new_work_dir(spark, "age-out")
    write_table(after["tb_matricula"], target, "tb_matricula")
    write_table(after["tb_aluno"], target, "tb_aluno")
    write_table(changes, target, "alteracoes")
    refill_seats(spark, after, changes, as_of)
    return spark.read.parquet(f"{target}/alteracoes.parquet")


BANDS = [(8, 9, 8, 10), (10, 11, 10, 12), (12, 14, 12, 14)]


def _target_band(age: Column) -> Column:
    out = None
    for lo, hi, start, end in BANDS:
        cond = age.between(lo, hi)
        label = F.lit(f"{start}-{end}")
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def promotion(t: Catalog, closures: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """What each closure does to its class's waitlist, in closing order.

    A class's closures take its waiting entries newest first.  An entry routed
    to a full target blocks its queue for the rest of the run (targets only fill
    up), so the run is settled band by band: assume no further band fills,
    compute every outcome, fix the earliest moment a band becomes full, repeat.
    At most one extra pass per band is needed.
    """
    order = ["data_encerramento", "pk_matricula"]
    clo = number_in_groups(closures.select("pk_matricula", "fk_turma", "data_encerramento"), "fk_turma", order, "_k") \
        .withColumn("_t", F.struct("data_encerramento", "pk_matricula"))
    ages = t["tb_aluno"].select(F.col("pk_aluno").alias("fk_aluno"),
                                age_years("data_nascimento", as_of).alias("_age")).distinct()
    queue = t["tb_lista_espera"].filter(is_word("status_espera", "aguardando"))
    queue = join_small(queue, ages, "fk_aluno", "left").withColumn("_band", _target_band(F.col("_age")))
    queue = number_in_groups(queue, "fk_turma", [F.desc("data_solicitacao"), F.desc("pk_lista_espera")], "_k")
    classes = t["tb_turma"].filter(is_word("status_turma", "ativa"))
    band_label = F.concat_ws("-", "faixa_etaria_inicio", "faixa_etaria_fim")
    targets = classes.select(band_label.alias("_band"), "pk_turma", "capacidade_max") \
        .filter(F.col("_band").isin([f"{s}-{e}" for _, _, s, e in BANDS])) \
        .groupBy("_band").agg(F.min(F.struct("pk_turma", "capacidade_max")).alias("_tg")) \
        .select("_band", F.col("_tg.pk_turma").alias("_dest"), F.col("_tg.capacidade_max").alias("_cap"))
    active = t["tb_matricula"].filter(is_word("situacao_matricula", "ativa")) \
        .groupBy(F.col("fk_turma").alias("_dest")).agg(F.count(F.lit(1)).alias("_n"))
    room = {r["_band"]: (r["_dest"], max(0, (r["_cap"] or 0) - (r["_n"] or 0)))
            for r in targets.join(active, "_dest", "left").collect()}  # at most three rows
    att = clo.join(queue.select("fk_turma", "_k", "pk_lista_espera", "_band"), ["fk_turma", "_k"],
                   "left")
    att = cut(att)
    full_at: dict[str, object] = {b: None for b, (_, r) in room.items() if r <= 0}  # None: from start
    dest_col = F.lit(None).cast("long")
    for band, (dest, _) in room.items():
        dest_col = F.when(F.col("_band") == band, F.lit(dest)).otherwise(dest_col)
    while True:
        full = F.lit(False)
        for band, when in full_at.items():
            cond = F.col("_band") == band
            if when is not None:
                cond = cond & (F.col("_t") > F.struct(F.lit(when[0]).alias("data_encerramento"),
                                                      F.lit(when[1]).alias("pk_matricula")))
            full = full | cond
        has_target = F.col("_band").isNotNull() & F.col("_band").isin(list(room) or ["-"])
        a = att.withColumn("_full", F.col("pk_lista_espera").isNotNull() & has_target & full)
        block = a.filter("_full").groupBy("fk_turma").agg(
            F.min("_k").alias("_bk"))
        blocked_entry = a.filter("_full").select("fk_turma", F.col("_k").alias("_bk"),
                                                 F.col("pk_lista_espera").alias("_bentry"),
                                                 F.col("_band").alias("_bband"))
        a = a.join(block, "fk_turma", "left").join(blocked_entry, ["fk_turma", "_bk"], "left")
        blocked = F.col("_bk").isNotNull() & (F.col("_k") >= F.col("_bk"))
        acao = (F.when(blocked, F.lit("sem_vaga"))
                .when(F.col("pk_lista_espera").isNull(), F.lit("fila_vazia"))
                .when(~has_target, F.lit("cancelado"))
                .otherwise(F.lit("matriculado")))
        a = a.withColumn("acao", acao)
        grants = a.filter(F.col("acao") == "matriculado")
        new_fill = None
        for band, (_, r) in room.items():
            if band in full_at or r <= 0:
                continue
            got = grants.filter(F.col("_band") == band).orderBy("_t").limit(r) \
                .agg(F.count(F.lit(1)).alias("n"), F.max("_t").alias("t")).first()
            if got["n"] >= r and (new_fill is None or tuple(got["t"]) < tuple(new_fill[1])):
                new_fill = (band, got["t"])
        if new_fill is None:
            break
        full_at[new_fill[0]] = new_fill[1]
    entry = F.when(F.col("acao") == "sem_vaga", F.col("_bentry")).otherwise(F.col("pk_lista_espera"))
    band = F.when(F.col("acao") == "sem_vaga", F.col("_bband")).otherwise(F.col("_band"))
    dest = dest_col
    out = a.withColumn("_band", band).select(
        "pk_matricula", entry.alias("pk_lista_espera"), "acao",
        F.when(F.col("acao").isin("matriculado", "sem_vaga"), dest).alias("pk_turma_destino"),
        "_t")
    return out


def recent_cancellations(t: Catalog, as_of: dt.date = AS_OF, days: int = 30) -> DataFrame:
    start = as_of - dt.timedelta(days=days)
    return t["tb_matricula"].filter(
        is_word("situacao_matricula", "cancelada")
        & (F.col("data_encerramento") >= F.lit(start)) & (F.col("data_encerramento") < F.lit(as_of)))


def promote_waitlist(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Catalog(spark, root)
    out = promotion(t, recent_cancellations(t, as_of), as_of)
    return write_promotions(spark, t, out, as_of)


def write_promotions(spark: SparkSession, t: Catalog, actions: DataFrame,
                     as_of: dt.date) -> DataFrame:
    """New enrollments, updated waitlist entries and students, written as new snapshots."""
    target = new_work_dir(spark, "promotion")
    write_table(actions.drop("_t"), target, "acoes")
    acts = spark.read.parquet(f"{target}/acoes.parquet")
    m = t["tb_matricula"]
    next_pk = (m.agg(F.max("pk_matricula")).first()[0] or 0)
    entries = t["tb_lista_espera"]
    done = acts.filter(F.col("acao").isin("matriculado", "cancelado")).select(
        "pk_lista_espera", F.col("acao").alias("_acao"), "pk_turma_destino").distinct()
    new_enr = done.filter(F.col("_acao") == "matriculado").join(
        entries.select("pk_lista_espera", "fk_aluno"), "pk_lista_espera")
    new_enr = assign_surrogate_keys(new_enr, "pk_lista_espera", "pk_matricula", next_pk).select(
        "pk_matricula", "fk_aluno", F.col("pk_turma_destino").alias("fk_turma"),
        F.lit(as_of).alias("data_matricula"), F.lit("ativa").alias("situacao_matricula"),
        F.lit(None).cast("date").alias("data_encerramento"),
        F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz").alias("data_criacao"))
    write_table(m.unionByName(new_enr), target, "tb_matricula")
    upd = entries.join(done, "pk_lista_espera", "left")
    upd = upd.withColumn("status_espera", F.when(F.col("_acao").isNotNull(), F.col("_acao"))
                         .otherwise(F.col("status_espera"))) \
        .withColumn("data_chamada", F.when(F.col("_acao").isNotNull(), F.lit(as_of))
                    .otherwise(F.col("data_chamada")))
    write_table(upd.select(*entries.columns), target, "tb_lista_espera")
    gone = done.filter(F.col("_acao") == "cancelado").join(
        entries.select("pk_lista_espera", "fk_aluno"), "pk_lista_espera") \
        .select(F.col("fk_aluno").alias("pk_aluno")).distinct().withColumn("_c", F.lit(True))
    a = t["tb_aluno"].join(gone, "pk_aluno", "left").withColumn(
        "situacao_aluno", F.when(F.col("_c"), F.lit("concluido")).otherwise(F.col("situacao_aluno")))
    write_table(a.select(*t["tb_aluno"].columns), target, "tb_aluno")
    return acts


def refill_seats(spark: SparkSession, after: Catalog, changes: DataFrame, as_of: dt.date) -> DataFrame:
    """Hand the enrollments that the age-out closed to the waitlist, and write what follows."""
    closed = after["tb_matricula"].join(
        changes.filter(F.col("tabela") == "tb_matricula").select(F.col("pk").alias("pk_matricula")),
        "pk_matricula", "left_semi")
    return write_promotions(spark, after, promotion(after, closed, as_of), as_of)


def daily_age_out(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The daily job: age-out, then refill every freed seat from the waitlist.

    Returns one row per change: the closures and concluded students of the
    age-out, and the waitlist action each closed enrollment triggered.
    """
    t = Catalog(spark, root)
    changes = cut(aged_out_changes(t, as_of))
    after = apply_age_out(t, changes)
    acts = refill_seats(spark, after, changes, as_of)
    triggered = acts.select(F.lit("tb_matricula").alias("tabela"), F.col("pk_matricula").alias("pk"), "acao",
                            "pk_lista_espera", "pk_turma_destino")
    return changes.join(triggered, ["tabela", "pk"], "left").select(
        *changes.columns, "acao", "pk_lista_espera", "pk_turma_destino")


# Reference statements (DuckDB) of the single screens, each judging requests alone.
from oficina.plans.sqlbits import DISTINCT as _D, age as _age, fold as _fold

_REQUESTS_SQL = f"""r AS (SELECT * FROM {_D['tb_matricula']}
                         WHERE {_fold('situacao_matricula')} = 'ativa')"""

SCREEN_STUDENT_AGE_SQL = f"""
SELECT pk_aluno, {_age('data_nascimento')} AS idade,
       CASE WHEN {_age('data_nascimento')} < 8 OR {_age('data_nascimento')} > 14 THEN 'idade' END
         AS reject_reason
FROM {_D['tb_aluno']}
"""

SCREEN_SINGLE_ACTIVE_SQL = f"""
WITH {_REQUESTS_SQL}
SELECT pk_matricula,
       CASE WHEN row_number() OVER (PARTITION BY fk_aluno ORDER BY data_criacao, pk_matricula) > 1
            THEN 'ja_ativa' END AS reject_reason
FROM r
"""

SCREEN_AGE_BAND_SQL = f"""
WITH {_REQUESTS_SQL},
a AS (SELECT DISTINCT pk_aluno, {_age('data_nascimento')} AS idade FROM tb_aluno),
t AS (SELECT DISTINCT pk_turma, faixa_etaria_inicio AS ini, faixa_etaria_fim AS fim FROM tb_turma)
SELECT r.pk_matricula,
       CASE WHEN coalesce(CASE WHEN t.fim = 14 THEN a.idade < t.ini OR a.idade > 14
                               ELSE a.idade < t.ini OR a.idade >= t.fim END, false)
            THEN 'faixa' END AS reject_reason
FROM r LEFT JOIN a ON r.fk_aluno = a.pk_aluno LEFT JOIN t ON r.fk_turma = t.pk_turma
"""

SCREEN_CLASS_CAPACITY_SQL = f"""
WITH {_REQUESTS_SQL}
SELECT r.pk_matricula,
       CASE WHEN t.capacidade_max IS NOT NULL AND row_number() OVER (
                 PARTITION BY r.fk_turma ORDER BY r.data_criacao, r.pk_matricula) > t.capacidade_max
            THEN 'turma_cheia' END AS reject_reason
FROM r LEFT JOIN {_D['tb_turma']} t ON r.fk_turma = t.pk_turma
"""

SCREEN_HEADCOUNT_SQL = f"""
WITH {_REQUESTS_SQL},
s AS (SELECT count(*) AS n FROM {_D['tb_funcionario']} WHERE {_fold('status_funcionario')} = 'ativo')
SELECT r.pk_matricula,
       CASE WHEN row_number() OVER (ORDER BY r.data_criacao, r.pk_matricula) > greatest(0, 200 - s.n)
            THEN 'limite' END AS reject_reason
FROM r, s
"""

SCREEN_QUEUE_JUMPING_SQL = f"""
WITH {_REQUESTS_SQL}
SELECT pk_matricula,
       CASE WHEN fk_turma IN (SELECT fk_turma FROM tb_lista_espera
                              WHERE {_fold('status_espera')} = 'aguardando') THEN 'fila' END
         AS reject_reason
FROM r
"""

SCREEN_WAITLIST_CAP_SQL = f"""
SELECT pk_lista_espera,
       CASE WHEN row_number() OVER (ORDER BY data_criacao, pk_lista_espera) > 40 THEN 'lista_cheia' END
         AS reject_reason
FROM {_D['tb_lista_espera']} WHERE {_fold('status_espera')} = 'aguardando'
"""

CLOSE_AGED_OUT_SQL = f"""
WITH old AS (SELECT DISTINCT pk_aluno, situacao_aluno FROM tb_aluno
             WHERE {_age('data_nascimento')} >= 14)
SELECT 'tb_matricula' AS tabela, m.pk_matricula AS pk, 'concluida' AS novo_status,
       DATE '2026-06-01' AS data_encerramento
FROM {_D['tb_matricula']} m
WHERE {_fold('m.situacao_matricula')} = 'ativa' AND m.fk_aluno IN (SELECT pk_aluno FROM old)
UNION ALL
SELECT 'tb_aluno', pk_aluno, 'concluido', CAST(NULL AS DATE) FROM old
WHERE {_fold('situacao_aluno')} = 'ativo'
"""
