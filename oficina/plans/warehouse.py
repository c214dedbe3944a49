"""Star-schema warehouse: calendar, five dimensions and three facts, loaded idempotently.

Dimensions are loaded first so that their surrogate keys are fixed before any
fact refers to them.  A rerun over unchanged input adds no rows: every table is
extended only by rows whose natural key is absent.  A corrected amount in the money
fact is written as a small part of changes, which readers merge.  Rows a fact must leave out (missing parent, date outside the calendar) are
reported per load, and the load is published only when the money fact reconciles
with the operational tables.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oficina.functions.dates import age_years, date_key, month_of
from oficina.functions.text import fold, student_code
from oficina.operators.keys import apply_changes, assign_surrogate_keys, deal, insert_if_absent, join_small, task_count
from oficina.schema import LOAD_ORDER, PAYROLL_CATEGORY
from oficina.session import cut, new_work_dir
from oficina.sources.store import SnapshotStore
from oficina.sources.tables import Catalog

AS_OF = dt.date(2026, 6, 1)
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

# Month and weekday labels of the calendar (weekday 1 = Sunday), without accents.
MONTH_NAMES = ["Janeiro", "Fevereiro", "Marco", "Abril", "Maio", "Junho",
               "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro"]
DAY_NAMES = ["Domingo", "Segunda", "Terca", "Quarta", "Quinta", "Sexta", "Sabado"]

WAREHOUSE_TABLES = ["dim_tempo", "dim_aluno", "dim_turma", "dim_funcionario",
                    "dim_programa_social", "dim_categoria_gastos", "ft_frequencia",
                    "ft_financeiro", "ft_matricula"]

#: The money fact, its key, the changes to its rows, and how many parts of these are merged at once.
MONEY, MONEY_KEYS, MONEY_CHANGES, COMPACT_AFTER = "ft_financeiro", ["nk_movimento", "tipo_movimento"], "ft_financeiro_mudancas", 16

#: A month of a fact is written in as many shares as its load has tasks, divided by this.
MONTH_SHARES = 32


def _in_calendar(c) -> F.Column:
    return c.between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))


# --------------------------------------------------------------------------- calendar

def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(0, days).select(d.alias("data_completa"))
    dow = F.dayofweek("data_completa")
    return base.select(
        date_key("data_completa").alias("sk_tempo"),
        "data_completa",
        F.dayofmonth("data_completa").alias("dia"),
        F.month("data_completa").alias("mes"),
        F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month("data_completa"))
        .alias("nome_mes"),
        F.quarter("data_completa").alias("trimestre"),
        F.when(F.month("data_completa") <= 6, 1).otherwise(2).alias("semestre"),
        F.year("data_completa").alias("ano"),
        F.weekofyear("data_completa").alias("semana_ano"),
        dow.alias("dia_semana_num"),
        F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), dow).alias("nome_dia_semana"),
        (~dow.isin(1, 7)).alias("dia_util"),
        F.year("data_completa").alias("ano_letivo"),
    )


# --------------------------------------------------------------------------- extracts

def age_band(age) -> F.Column:
    """Age band of the student dimension: 8-9, 10-11, 12-14 or outside."""
    return (F.when(age.between(8, 9), "8-10").when(age.between(10, 11), "10-12")
            .when(age.between(12, 14), "12-14").otherwise("Fora da faixa"))


def student_extract(t: Catalog, as_of: dt.date = AS_OF) -> DataFrame:
    a = t["tb_aluno"]
    return a.select(
        F.col("pk_aluno").alias("nk_aluno"), student_code("pk_aluno").alias("codigo_aluno"),
        "nome_aluno", "sexo", "raca_cor",
        age_band(age_years("data_nascimento", as_of)).alias("faixa_etaria"),
        "situacao_aluno", F.lit(as_of).alias("dt_inicio"),
        F.lit(None).cast("date").alias("dt_fim"), F.lit(True).alias("fl_atual"))


def class_extract(t: Catalog) -> DataFrame:
    c = t["tb_turma"]
    return c.select(
        F.col("pk_turma").alias("nk_turma"), "nome_turma", "turno",
        F.concat_ws("-", "faixa_etaria_inicio", "faixa_etaria_fim").alias("_band"),
        "faixa_etaria_inicio", "faixa_etaria_fim", "capacidade_max", "ano_letivo",
        "status_turma",
    ).withColumn("faixa_etaria", F.when(
        F.col("faixa_etaria_inicio").isNotNull() & F.col("faixa_etaria_fim").isNotNull(),
        F.col("_band"))).select(
        "nk_turma", "nome_turma", "turno", "faixa_etaria", "faixa_etaria_inicio",
        "faixa_etaria_fim", "capacidade_max", "ano_letivo", "status_turma")


def staff_extract(t: Catalog) -> DataFrame:
    roles = t["tb_cargo"].select(F.col("pk_cargo").alias("fk_cargo"),
                                 F.col("nome_cargo").alias("cargo"))
    f = t["tb_funcionario"]
    return f.join(F.broadcast(roles), "fk_cargo").select(
        F.col("pk_funcionario").alias("nk_funcionario"), "nome_funcionario", "cargo",
        "tipo_vinculo", "carga_horaria_semanal", "status_funcionario")


def program_extract(t: Catalog) -> DataFrame:
    return t["tb_programa_social"].select(F.col("pk_programa").alias("nk_programa"),
                                          "nome_programa", "descricao")


def category_extract(t: Catalog) -> DataFrame:
    return t["tb_categoria_gastos"].select(F.col("pk_categoria").alias("nk_categoria"),
                                           "nome_categoria", "descricao")


def valid_enrollments(t: Catalog) -> DataFrame:
    """Distinct enrollments whose student and class exist (the parents of the facts)."""
    students = t.raw("tb_aluno").select(F.col("pk_aluno").alias("fk_aluno"))
    classes = t.raw("tb_turma").select(F.col("pk_turma").alias("fk_turma"))
    m = t["tb_matricula"]
    m = deal(join_small(m, classes, "fk_turma", "left_semi"), "fk_aluno", tasks=task_count(m))
    return m.join(students.hint("merge"), "fk_aluno", "left_semi")


def attendance_facts(t: Catalog, enrollments: DataFrame | None = None) -> DataFrame:
    """One row per distinct attendance record with existing parents, inside the calendar.

    Surrogate keys that the enrollments carry are passed on to their facts.
    """
    enr = enrollments if enrollments is not None else valid_enrollments(t)
    keys = [c for c in ("sk_aluno", "sk_turma") if c in enr.columns]
    enr = enr.select(F.col("pk_matricula").alias("fk_matricula"), F.col("fk_aluno").alias("nk_aluno"),
                     F.col("fk_turma").alias("nk_turma"), *keys).distinct()
    fr = t.rows("tb_frequencia", "fk_matricula", "data_aula", "presente", "motivo_falta").filter(
        _in_calendar(F.col("data_aula")))
    presente = F.when(F.col("presente"), 1).otherwise(0)
    return fr.join(enr.hint("merge"), "fk_matricula").select(  # both lie by enrollment; neither is broadcast
        F.col("pk_frequencia").alias("nk_frequencia"), F.col("fk_matricula").alias("nk_matricula"),
        "nk_aluno", "nk_turma", date_key("data_aula").alias("sk_tempo"),
        presente.alias("presente"), (F.lit(1) - presente).alias("ausente"), "motivo_falta",
        month_of("data_aula").alias("mes_referencia"), *keys)


def enrollment_facts(t: Catalog, as_of: dt.date = AS_OF) -> DataFrame:
    m = valid_enrollments(t).filter(
        _in_calendar(F.col("data_matricula"))
        & (F.col("data_encerramento").isNull() | _in_calendar(F.col("data_encerramento"))))
    status = fold("situacao_matricula")
    return m.select(
        F.col("pk_matricula").alias("nk_matricula"), F.col("fk_aluno").alias("nk_aluno"),
        F.col("fk_turma").alias("nk_turma"), date_key("data_matricula").alias("sk_tempo_inicio"),
        date_key("data_encerramento").alias("sk_tempo_fim"), "situacao_matricula",
        F.datediff(F.coalesce("data_encerramento", F.lit(as_of)), "data_matricula")
        .cast("int").alias("dias_matriculado"),
        (status == "cancelada").cast("int").alias("fl_cancelada"),
        (status == "concluida").cast("int").alias("fl_concluida"),
        (status == "ativa").cast("int").alias("fl_ativa"))


def _grants_with_program(t: Catalog) -> DataFrame:
    programs = t["tb_programa_social"].select(F.col("pk_programa").alias("fk_programa")).distinct()
    return t["tb_repasse"].join(F.broadcast(programs), "fk_programa", "left_semi").select(
        F.col("pk_repasse").alias("fk_repasse"), F.col("fk_programa").alias("nk_programa"),
        F.col("mes_referencia").alias("mes_repasse"))


def expense_facts(t: Catalog) -> DataFrame:
    grants = _grants_with_program(t)
    cats = t["tb_categoria_gastos"].select(F.col("pk_categoria").alias("fk_categoria")).distinct()
    g = t["tb_gasto"].filter(_in_calendar(F.col("data_gasto")))
    g = join_small(g, grants, "fk_repasse").join(F.broadcast(cats), "fk_categoria", "left_semi")
    return g.select(
        F.col("pk_gasto").alias("nk_movimento"), F.lit("gasto").alias("tipo_movimento"),
        F.col("fk_repasse").alias("nk_repasse"), "nk_programa",
        F.col("fk_categoria").alias("nk_categoria"),
        F.lit(None).cast("long").alias("nk_funcionario"), date_key("data_gasto").alias("sk_tempo"),
        F.col("valor_gasto").cast("decimal(12,2)").alias("valor_movimento"),
        F.col("mes_repasse").alias("mes_referencia"))


def payroll_facts(t: Catalog) -> DataFrame:
    grants = _grants_with_program(t)
    payroll_cat = t["tb_categoria_gastos"].filter(F.col("nome_categoria") == PAYROLL_CATEGORY) \
        .agg(F.min("pk_categoria").alias("nk_categoria")).filter(F.col("nk_categoria").isNotNull())
    roles = t["tb_cargo"].select(F.col("pk_cargo").alias("fk_cargo")).distinct()
    staff = t["tb_funcionario"].join(F.broadcast(roles), "fk_cargo", "left_semi") \
        .select(F.col("pk_funcionario").alias("fk_funcionario")).distinct()
    p = t["tb_pagamento_funcionario"].filter(_in_calendar(F.col("data_pagamento")))
    p = join_small(p, grants, "fk_repasse")
    p = join_small(p, staff, "fk_funcionario", "left_semi")
    p = p.crossJoin(F.broadcast(payroll_cat))  # one row at most: the payroll category key
    return p.select(
        F.col("pk_pagamento").alias("nk_movimento"), F.lit("pagamento").alias("tipo_movimento"),
        F.col("fk_repasse").alias("nk_repasse"), "nk_programa", "nk_categoria",
        F.col("fk_funcionario").alias("nk_funcionario"),
        date_key("data_pagamento").alias("sk_tempo"),
        F.col("valor_pago").cast("decimal(12,2)").alias("valor_movimento"), "mes_referencia")


# --------------------------------------------------------------------------- loader

DIMENSIONS = {
    # warehouse table: (extract builder, natural key, surrogate key)
    "dim_aluno": ("student", "nk_aluno", "sk_aluno"),
    "dim_turma": ("class", "nk_turma", "sk_turma"),
    "dim_funcionario": ("staff", "nk_funcionario", "sk_funcionario"),
    "dim_programa_social": ("program", "nk_programa", "sk_programa"),
    "dim_categoria_gastos": ("category", "nk_categoria", "sk_categoria"),
}


def key_sums(rows: DataFrame, key: str) -> DataFrame:
    """Rows of each month and the sum of their hashed keys, which doesn't depend on the order."""
    return rows.groupBy("mes_referencia").agg(F.count(F.lit(1)).alias("linhas"),
                                              F.sum(F.xxhash64(key).cast("decimal(20,0)")).cast("decimal(38,0)").alias("soma"))


class Warehouse:
    """A warehouse folder and the idempotent load of each of its tables.

    Readers see the parts named in the last published list.  A load adds parts of its own,
    which only it sees until :meth:`publish`; if it fails, readers stay on the version before
    and the next load starts from there.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = SnapshotStore(spark, root)
        published = self.store.read_latest("publicado")
        listed = [] if published is None else published.orderBy("tabela", "parte").collect()
        self.parts: dict[str, list[int]] = {}
        for row in listed:
            self.parts.setdefault(row["tabela"], []).append(row["parte"])
        self.schemas = {row["tabela"]: T.StructType.fromJson(json.loads(row["esquema"])) for row in listed}

    def read(self, name: str) -> DataFrame | None:
        if name not in self.parts:
            return None
        rows = self.store.read_parts(name, self.parts[name], self.schemas[name])
        if name != MONEY or MONEY_CHANGES not in self.parts:
            return rows
        return apply_changes(rows, self.read(MONEY_CHANGES), MONEY_KEYS, ["valor_movimento", "dt_carga"])

    def table(self, name: str) -> DataFrame:
        df = self.read(name)
        if df is None:
            raise KeyError(f"warehouse table {name} is not loaded")
        return df

    def write(self, name: str, rows: DataFrame, partition_by: list[str] | None = None,
              replace: bool = False) -> None:
        """Add ``rows`` to a table of this load, or replace the table by them."""
        part = self.store.write_part(name, rows, partition_by)
        self.parts[name] = [part] if replace else [*self.parts.get(name, []), part]
        self.schemas.setdefault(name, rows.schema)

    def publish(self, loaded_at: dt.datetime) -> None:
        """Show readers the tables as this load leaves them."""
        rows = [(name, part, self.schemas[name].json(), loaded_at) for name, parts in self.parts.items() for part in parts]
        self.store.write_part("publicado", self.spark.createDataFrame(
            rows, "tabela string, parte int, esquema string, dt_carga timestamp_ntz").coalesce(1))

    def _append_new(self, name: str, rows: DataFrame, keys: list[str],
                    partition_by: list[str] | None = None) -> None:
        existing = self.read(name)
        if existing is None:
            self.write(name, rows, partition_by)
            return
        fresh = insert_if_absent(existing, rows, keys)
        if not fresh.isEmpty():
            self.write(name, fresh, partition_by)

    def changed_months(self, name: str, rows: DataFrame, key: str) -> list[str]:
        """Months in which ``rows`` and the stored fact don't hold the same keys, told by their count and checksum."""
        sums = key_sums(rows, key)
        stored = self.read(f"{name}_meses")
        if stored is not None:
            sums = sums.unionByName(stored.withColumn("linhas", -F.col("linhas")).withColumn("soma", -F.col("soma")))
        both = sums.groupBy("mes_referencia").agg(F.sum("linhas").alias("linhas"), F.sum("soma").alias("soma"))
        return [r["mes_referencia"] for r in both.where("linhas != 0 or soma != 0").collect()]  # a row for a calendar month

    def _append_by_month(self, name: str, rows: DataFrame, key: str) -> None:
        """Add rows with new keys to a fact stored by month; only months that changed are read and joined."""
        existing, tasks = self.read(name), task_count(rows)
        if existing is not None:
            months = self.changed_months(name, rows, key)
            if not months:
                return
            touched = F.col("mes_referencia").isin(months)
            rows = cut(insert_if_absent(*[deal(x.where(touched), key, tasks=tasks) for x in (existing, rows)], [key]))
            if rows.isEmpty():
                return
        share = F.pmod(F.xxhash64(key), F.lit(-(-tasks // MONTH_SHARES)))  # a month fills some files, not one for every task
        self.write(name, deal(rows, "mes_referencia", share, tasks=tasks), ["mes_referencia"])
        added = self.store.read_parts(name, self.parts[name][-1:], self.schemas[name])
        self.write(f"{name}_meses", key_sums(added, key).coalesce(1))

    def load_calendar(self, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> None:
        self._append_new("dim_tempo", dim_date(self.spark, start, end), ["sk_tempo"])

    def load_dimension(self, name: str, extract: DataFrame) -> None:
        _, nk, sk = DIMENSIONS[name]
        existing = self.read(name)
        if existing is None:
            keyed = assign_surrogate_keys(extract, nk, sk, 0)
        else:
            fresh = insert_if_absent(existing, extract, [nk])
            if fresh.isEmpty():
                return
            keyed = assign_surrogate_keys(fresh, nk, sk, existing.agg(F.max(sk).alias("start")))
        self.write(name, keyed.select(sk, *extract.columns))

    def _lookup(self, name: str, nk: str, sk: str, current_only: bool = False) -> DataFrame:
        d = self.table(name)
        if current_only:
            d = d.filter(F.col("fl_atual"))
        return d.select(nk, sk)

    def with_keys(self, rows: DataFrame, student: str = "nk_aluno", class_: str = "nk_turma") -> DataFrame:
        """``rows`` with the surrogate keys of their student and class."""
        students = self._lookup("dim_aluno", "nk_aluno", "sk_aluno", current_only=True).withColumnRenamed("nk_aluno", student)
        classes = self._lookup("dim_turma", "nk_turma", "sk_turma").withColumnRenamed("nk_turma", class_)
        return join_small(deal(rows, student).join(students.hint("merge"), student), classes, class_)  # students grow with the rows

    def keyed_attendance(self, t: Catalog) -> DataFrame:
        """Attendance facts with surrogate keys, found once for each enrollment instead of for each session."""
        enrollments = valid_enrollments(t).select("pk_matricula", "fk_aluno", "fk_turma")
        return attendance_facts(t, self.with_keys(enrollments, "fk_aluno", "fk_turma"))

    def load_attendance(self, facts: DataFrame) -> None:
        """Add facts with a new key; those of :meth:`keyed_attendance` have their surrogate keys already."""
        self._append_by_month("ft_frequencia", facts if "sk_aluno" in facts.columns else self.with_keys(facts), "nk_frequencia")

    def load_enrollments(self, facts: DataFrame) -> None:
        self._append_new("ft_matricula", self.with_keys(facts), ["nk_matricula"])

    def load_money(self, facts: DataFrame, loaded_at: dt.datetime) -> None:
        """Add movements with a new key; of known ones only the amount and load stamp change."""
        batch = facts.withColumn("dt_carga", F.lit(loaded_at).cast("timestamp_ntz"))
        existing = self.read(MONEY)
        if existing is None:
            self.write(MONEY, batch)
            return
        old = existing.select(*MONEY_KEYS, F.struct("valor_movimento").alias("_old"))
        compared = cut(batch.join(old.hint("merge"), MONEY_KEYS, "left").where(
            F.col("_old").isNull() | ~F.col("_old.valor_movimento").eqNullSafe(F.col("valor_movimento"))))
        fresh = compared.where("_old is null").drop("_old")
        if not fresh.isEmpty():
            self.write(MONEY, fresh)
        self.change_money(compared.where("_old is not null"), loaded_at)

    def change_money(self, amounts: DataFrame, loaded_at: dt.datetime, removed: DataFrame | None = None) -> None:
        """Give known movements other amounts, and take the ``removed`` ones out, by a small part of changes.

        Readers merge the changes on the fly; once there are many parts of them, the fact is written anew.
        """
        changes = amounts.select(*MONEY_KEYS, "valor_movimento", F.lit(False).alias("removida"))
        if removed is not None:
            changes = changes.unionByName(removed.select(*MONEY_KEYS, F.lit(None).cast("decimal(12,2)").alias("valor_movimento"),
                                                         F.lit(True).alias("removida")))
        if changes.isEmpty():
            return
        self.write(MONEY_CHANGES, changes.withColumn("dt_carga", F.lit(loaded_at).cast("timestamp_ntz"))
                   .withColumn("ordem", F.lit(len(self.parts.get(MONEY_CHANGES, [])))))
        if len(self.parts[MONEY_CHANGES]) >= COMPACT_AFTER:
            self.compact_money()

    def compact_money(self) -> None:
        """Write the money fact with its changes merged in."""
        if MONEY_CHANGES in self.parts:
            self.write(MONEY, self.table(MONEY), replace=True)
            del self.parts[MONEY_CHANGES]

    def counts(self) -> DataFrame:
        parts = []
        for name in WAREHOUSE_TABLES:
            df = self.read(name)
            n = F.lit(0).cast("long") if df is None else None
            if df is None:
                parts.append(self.spark.range(1).select(F.lit(name).alias("tabela"),
                                                        n.alias("registros")))
            else:
                parts.append(df.agg(F.count(F.lit(1)).alias("registros"))
                             .select(F.lit(name).alias("tabela"), "registros"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def left_out_report(t: Catalog) -> DataFrame:
    """Source rows each fact leaves out, with the reason, for the load report.

    The keys of money movements and enrollments that a fact takes grow with it; they are sorted, never broadcast.
    """
    enr = valid_enrollments(t).select("pk_matricula").distinct()
    fr = t.rows("tb_frequencia", "fk_matricula", "data_aula")
    att = fr.join(enr.withColumnRenamed("pk_matricula", "fk_matricula"), "fk_matricula",
                  "left_anti").select(F.lit("ft_frequencia").alias("tabela"),
                                      F.col("pk_frequencia").alias("pk"),
                                      F.lit("sem_pai").alias("motivo"))
    att_cal = fr.filter(~_in_calendar(F.col("data_aula"))).select(
        F.lit("ft_frequencia").alias("tabela"), F.col("pk_frequencia").alias("pk"),
        F.lit("fora_do_calendario").alias("motivo"))
    exp_keys = expense_facts(t).select(F.col("nk_movimento").alias("pk_gasto"))
    exp = t["tb_gasto"].join(exp_keys.hint("merge"), "pk_gasto", "left_anti").select(
        F.lit("ft_financeiro").alias("tabela"), F.col("pk_gasto").alias("pk"),
        F.lit("gasto_excluido").alias("motivo"))
    pay_keys = payroll_facts(t).select(F.col("nk_movimento").alias("pk_pagamento"))
    pay = t["tb_pagamento_funcionario"].join(pay_keys.hint("merge"), "pk_pagamento", "left_anti").select(
        F.lit("ft_financeiro").alias("tabela"), F.col("pk_pagamento").alias("pk"),
        F.lit("pagamento_excluido").alias("motivo"))
    mat_keys = enrollment_facts(t).select(F.col("nk_matricula").alias("pk_matricula"))
    mat = t["tb_matricula"].join(mat_keys.hint("merge"), "pk_matricula", "left_anti").select(
        F.lit("ft_matricula").alias("tabela"), F.col("pk_matricula").alias("pk"),
        F.lit("excluida").alias("motivo"))
    return att.unionByName(att_cal).unionByName(exp).unionByName(pay).unionByName(mat) \
        .groupBy("tabela", "motivo").agg(F.count(F.lit(1)).alias("linhas"),
                                         F.min("pk").alias("amostra_pk"))


def run_load(spark: SparkSession, t: Catalog, root: str, as_of: dt.date = AS_OF,
             loaded_at: dt.datetime | None = None, tables: list[str] | None = None) -> Warehouse:
    """Load the warehouse from ``t`` into ``root``: dimensions, then facts.

    ``tables`` limits the load to some warehouse tables (the dimensions a fact
    refers to are loaded with it); by default all nine are loaded.  The load
    report of left-out rows is written with every load, and a load that touches
    the money fact is published only after it reconciles with its sources.
    """
    from oficina.plans.audit import reconcile_gap

    wanted = set(tables or WAREHOUSE_TABLES)
    if wanted & {"ft_frequencia", "ft_matricula"}:
        wanted |= {"dim_aluno", "dim_turma"}
    loaded_at = loaded_at or dt.datetime.combine(as_of, dt.time())
    wh = Warehouse(spark, root)
    if "dim_tempo" in wanted:
        wh.load_calendar()
    extracts = {"dim_aluno": lambda: student_extract(t, as_of), "dim_turma": lambda: class_extract(t),
                "dim_funcionario": lambda: staff_extract(t),
                "dim_programa_social": lambda: program_extract(t),
                "dim_categoria_gastos": lambda: category_extract(t)}
    for name, make in extracts.items():
        if name in wanted:
            wh.load_dimension(name, make())
    if "ft_frequencia" in wanted:
        wh.load_attendance(wh.keyed_attendance(t))
    if "ft_financeiro" in wanted:
        wh.load_money(expense_facts(t).unionByName(payroll_facts(t)), loaded_at)
    if "ft_matricula" in wanted:
        wh.load_enrollments(enrollment_facts(t, as_of))
    report = left_out_report(t).filter(F.col("tabela").isin(sorted(wanted)))
    wh.write("carga_excluidos", report.withColumn(
        "dt_carga", F.lit(loaded_at).cast("timestamp_ntz")))
    if "ft_financeiro" in wanted:
        gap = reconcile_gap(t, wh)
        if gap:
            raise RuntimeError(f"money fact does not reconcile with its sources: {gap}")
    wh.publish(loaded_at)
    return wh


# --------------------------------------------------------------------------- jobs

def load_warehouse(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Build a new warehouse from the tables under ``root``; one row count per table."""
    wh = run_load(spark, Catalog(spark, root), new_work_dir(spark, "warehouse"), as_of)
    return wh.counts()


def refresh_warehouse(spark: SparkSession, root: str, corte: dt.date = dt.date(2026, 1, 1),
                      as_of: dt.date = AS_OF) -> DataFrame:
    """Load everything into a warehouse that holds the rows recorded before ``corte``.

    One row per warehouse table: its rows before, those added and those after.
    """
    t, target = Catalog(spark, root), new_work_dir(spark, "warehouse")
    recorded = {name: t.raw(name).where(F.col("data_criacao") < F.lit(corte)) for name in LOAD_ORDER}
    before = run_load(spark, t.with_tables(**recorded), target, corte).counts().withColumnRenamed("registros", "antes")
    after = run_load(spark, t, target, as_of).counts().withColumnRenamed("registros", "depois")
    return before.join(after, "tabela").select("tabela", "antes", (F.col("depois") - F.col("antes")).alias("inseridos"),
                                               "depois")


def reload_is_noop(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Load twice over the same input and compare row counts table by table."""
    t = Catalog(spark, root)
    target = new_work_dir(spark, "warehouse")
    first = run_load(spark, t, target, as_of).counts().collect()
    second = run_load(spark, t, target, as_of).counts().collect()
    before = {r["tabela"]: r["registros"] for r in first}
    rows = [(r["tabela"], before[r["tabela"]], r["registros"], before[r["tabela"]] == r["registros"])
            for r in second]
    return spark.createDataFrame(rows, "tabela string, antes bigint, depois bigint, igual boolean")


def _single_table(spark: SparkSession, root: str, name: str, extract_of, columns: list[str],
                  as_of: dt.date = AS_OF) -> DataFrame:
    t = Catalog(spark, root)
    wh = Warehouse(spark, new_work_dir(spark, name))
    wh.load_dimension(name, extract_of(t))
    return wh.table(name).select(*columns)


def dim_student(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    cols = ["sk_aluno", "nk_aluno", "codigo_aluno", "nome_aluno", "sexo", "raca_cor",
            "faixa_etaria", "situacao_aluno", "dt_inicio", "dt_fim", "fl_atual"]
    return _single_table(spark, root, "dim_aluno", lambda t: student_extract(t, as_of), cols)


def dim_class(spark: SparkSession, root: str) -> DataFrame:
    cols = ["sk_turma", "nk_turma", "nome_turma", "turno", "faixa_etaria", "faixa_etaria_inicio",
            "faixa_etaria_fim", "capacidade_max", "ano_letivo", "status_turma"]
    return _single_table(spark, root, "dim_turma", class_extract, cols)


def dim_staff(spark: SparkSession, root: str) -> DataFrame:
    cols = ["sk_funcionario", "nk_funcionario", "nome_funcionario", "cargo", "tipo_vinculo",
            "carga_horaria_semanal", "status_funcionario"]
    return _single_table(spark, root, "dim_funcionario", staff_extract, cols)


def dim_program(spark: SparkSession, root: str) -> DataFrame:
    return _single_table(spark, root, "dim_programa_social", program_extract,
                         ["sk_programa", "nk_programa", "nome_programa", "descricao"])


def dim_category(spark: SparkSession, root: str) -> DataFrame:
    return _single_table(spark, root, "dim_categoria_gastos", category_extract,
                         ["sk_categoria", "nk_categoria", "nome_categoria", "descricao"])


ATTENDANCE_COLUMNS = ["nk_frequencia", "nk_matricula", "nk_aluno", "nk_turma", "sk_tempo",
                      "presente", "ausente", "motivo_falta", "mes_referencia"]
MONEY_COLUMNS = ["nk_movimento", "tipo_movimento", "nk_repasse", "nk_programa", "nk_categoria",
                 "nk_funcionario", "sk_tempo", "valor_movimento", "mes_referencia"]
ENROLLMENT_COLUMNS = ["nk_matricula", "nk_aluno", "nk_turma", "sk_tempo_inicio", "sk_tempo_fim",
                      "situacao_matricula", "dias_matriculado", "fl_cancelada", "fl_concluida",
                      "fl_ativa"]


def _fact_job(spark: SparkSession, root: str, as_of: dt.date, table: str) -> Warehouse:
    """A fresh warehouse holding one fact (with the dimensions it refers to) and its load report."""
    return run_load(spark, Catalog(spark, root), new_work_dir(spark, "facts"), as_of,
                    tables=[table])


def fact_attendance(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _fact_job(spark, root, as_of, "ft_frequencia").table("ft_frequencia") \
        .select(*ATTENDANCE_COLUMNS)


def fact_enrollment(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _fact_job(spark, root, as_of, "ft_matricula").table("ft_matricula") \
        .select(*ENROLLMENT_COLUMNS)


def _money_part(spark: SparkSession, root: str, kind: str) -> DataFrame:
    money = _fact_job(spark, root, AS_OF, "ft_financeiro").table("ft_financeiro")
    return money.filter(F.col("tipo_movimento") == kind).select(*MONEY_COLUMNS)


def fact_expenses(spark: SparkSession, root: str) -> DataFrame:
    """The expense rows of the money fact, after a load that reconciles."""
    return _money_part(spark, root, "gasto")


def fact_payroll(spark: SparkSession, root: str) -> DataFrame:
    """The payroll rows of the money fact, after a load that reconciles."""
    return _money_part(spark, root, "pagamento")


# Reference statements (DuckDB) of the warehouse tables, keys numbered by natural key.
from oficina.plans.sqlbits import FACTS as _FACTS, age as _age, code as _code

DIM_STUDENT_SQL = f"""
SELECT row_number() OVER (ORDER BY pk_aluno) AS sk_aluno, pk_aluno AS nk_aluno,
       {_code('pk_aluno')} AS codigo_aluno, nome_aluno, sexo, raca_cor,
       CASE WHEN {_age('data_nascimento')} BETWEEN 8 AND 9 THEN '8-10'
            WHEN {_age('data_nascimento')} BETWEEN 10 AND 11 THEN '10-12'
            WHEN {_age('data_nascimento')} BETWEEN 12 AND 14 THEN '12-14'
            ELSE 'Fora da faixa' END AS faixa_etaria,
       situacao_aluno, DATE '2026-06-01' AS dt_inicio, CAST(NULL AS DATE) AS dt_fim, true AS fl_atual
FROM (SELECT DISTINCT * FROM tb_aluno)
"""

DIM_CLASS_SQL = """
SELECT row_number() OVER (ORDER BY pk_turma) AS sk_turma, pk_turma AS nk_turma, nome_turma, turno,
       CASE WHEN faixa_etaria_inicio IS NULL OR faixa_etaria_fim IS NULL THEN NULL
            ELSE faixa_etaria_inicio || '-' || faixa_etaria_fim END AS faixa_etaria,
       faixa_etaria_inicio, faixa_etaria_fim, capacidade_max, ano_letivo, status_turma
FROM (SELECT DISTINCT * FROM tb_turma)
"""

DIM_STAFF_SQL = """
SELECT row_number() OVER (ORDER BY f.pk_funcionario) AS sk_funcionario, f.pk_funcionario AS nk_funcionario,
       f.nome_funcionario, c.nome_cargo AS cargo, f.tipo_vinculo, f.carga_horaria_semanal,
       f.status_funcionario
FROM (SELECT DISTINCT * FROM tb_funcionario) f JOIN (SELECT DISTINCT * FROM tb_cargo) c
  ON f.fk_cargo = c.pk_cargo
"""

DIM_PROGRAM_SQL = """
SELECT row_number() OVER (ORDER BY pk_programa) AS sk_programa, pk_programa AS nk_programa,
       nome_programa, descricao FROM (SELECT DISTINCT * FROM tb_programa_social)
"""

DIM_CATEGORY_SQL = """
SELECT row_number() OVER (ORDER BY pk_categoria) AS sk_categoria, pk_categoria AS nk_categoria,
       nome_categoria, descricao FROM (SELECT DISTINCT * FROM tb_categoria_gastos)
"""

FACT_ATTENDANCE_SQL = f"WITH {_FACTS} SELECT * FROM f_att"
FACT_EXPENSES_SQL = f"WITH {_FACTS} SELECT * FROM f_exp"
FACT_PAYROLL_SQL = f"WITH {_FACTS} SELECT * FROM f_pay"
FACT_ENROLLMENT_SQL = f"WITH {_FACTS} SELECT * FROM f_enr"

LOAD_WAREHOUSE_SQL = f"""
WITH {_FACTS}
SELECT 'dim_tempo' AS tabela, CAST(DATE '2030-12-31' - DATE '2020-01-01' + 1 AS BIGINT) AS registros
UNION ALL SELECT 'dim_aluno', count(*) FROM (SELECT DISTINCT * FROM tb_aluno)
UNION ALL SELECT 'dim_turma', count(*) FROM (SELECT DISTINCT * FROM tb_turma)
UNION ALL SELECT 'dim_funcionario', count(*) FROM (SELECT DISTINCT * FROM tb_funcionario)
  WHERE fk_cargo IN (SELECT pk_cargo FROM tb_cargo)
UNION ALL SELECT 'dim_programa_social', count(*) FROM (SELECT DISTINCT * FROM tb_programa_social)
UNION ALL SELECT 'dim_categoria_gastos', count(*) FROM (SELECT DISTINCT * FROM tb_categoria_gastos)
UNION ALL SELECT 'ft_frequencia', count(*) FROM f_att
UNION ALL SELECT 'ft_financeiro', count(*) FROM f_money
UNION ALL SELECT 'ft_matricula', count(*) FROM f_enr
"""

RELOAD_IS_NOOP_SQL = f"""
SELECT tabela, registros AS antes, registros AS depois, true AS igual
FROM ({LOAD_WAREHOUSE_SQL})
"""
