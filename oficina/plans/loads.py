"""Validated ingestion of the raw extracts.

Each load reads raw rows with the declared schema, counts a repeated row once,
fills defaults, and judges rows in arrival order (``data_criacao``, then the
primary key).  A row's ``reject_reason`` is the first rule it breaks; rules that
compare a row with earlier *accepted* rows (repeated identifiers or keys, a full
waitlist) are judged last.  Accepted rows are added to the table, which may hold those
of earlier loads, and rejected rows go to a quarantine table with their reason.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oficina.functions.dates import age_years
from oficina.functions.ids import ELEVEN_DIGITS, contact_ok, cpf_reason
from oficina.functions.text import fold, is_word
from oficina.operators.keys import first_n, join_small
from oficina.operators.matching import greedy_accept
from oficina.schema import (DEALT_BY, NIVEL_RISCO, PARENTESCO, PRIMARY_KEYS, RACA_COR, SCHEMAS, SEXO, SITUACAO_ALUNO,
                            STATUS_ALERTA, STATUS_ESPERA, STATUS_FATURA, STATUS_FUNCIONARIO, STATUS_PAGAMENTO,
                            STATUS_TURMA, TIPO_ALERTA, TIPO_VINCULO, TURNO, VINCULO_FAMILIAR)
from oficina.session import cut, new_work_dir
from oficina.sources.store import SnapshotStore
from oficina.sources.tables import Catalog, write_table

if TYPE_CHECKING:
    from oficina.plans.rules import Admitted

AS_OF = dt.date(2026, 6, 1)
MONTH_FORMAT = r"^[0-9]{4}-[0-9]{2}\z"
WAITLIST_LIMIT = 40


def _outside(c: str, domain: list[str]) -> Column:
    """True when ``c`` is null or not a word of ``domain`` under the folding collation."""
    return ~F.coalesce(fold(c).isin([w.lower() for w in domain]), F.lit(False))


def _missing(df: DataFrame, col: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Adds ``flag``: true when ``col`` is null or matches no ``parent_key`` of ``parent``."""
    keys = parent.select(F.col(parent_key).alias(col)).distinct().withColumn("_hit", F.lit(True))
    j = join_small(df, keys, col, "left")
    return j.withColumn(flag, F.col("_hit").isNull()).drop("_hit")


@dataclass
class Rules:
    """The ordered checks of one table."""

    table: str
    defaults: dict[str, Column] = field(default_factory=dict)
    checks: list[tuple[str, Column]] = field(default_factory=list)
    # Repeat tests after the checks: (reason, key columns); keys are Column expressions.
    repeats: list[tuple[str, list[Column]]] = field(default_factory=list)

    @property
    def pk(self) -> str:
        return PRIMARY_KEYS[self.table]

    @property
    def order(self) -> list[str]:
        return ["data_criacao", self.pk]

    @property
    def reasons(self) -> list[str]:
        return [r for r, _ in self.checks] + [r for r, _ in self.repeats]


def with_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    for c, v in defaults.items():
        df = df.withColumn(c, F.coalesce(F.col(c), v))
    return df


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    out = None
    for reason, failing in checks:
        cond = F.coalesce(failing, F.lit(False))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out if out is not None else F.lit(None).cast("string")


def key_of(keys: list[Column], pk: str) -> Column:
    """The key of a repeat test; a row with a null in it gets a key of its own, so such rows
    neither match each other nor gather in one partition."""
    return F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)],
                    F.when(non_null(keys), F.lit(0)).otherwise(F.col(pk)).cast("long").alias("own"))


def non_null(keys: list[Column]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & k.isNotNull()
    return cond


def judge_single_repeat(df: DataFrame, rules: Rules, reason: str, keys: list[Column]) -> DataFrame:
    """Among rows still accepted, the first arrival per key stays; later ones get ``reason``.

    The first arrival per key is a partial aggregate (``min`` of the arrival
    order), so a key shared by many rows never lands whole in one task.  Where the rows
    already lie together by a column of the key, they are compared in place.
    """
    pk = rules.pk
    if rules.table in DEALT_BY:
        tried = F.col("reject_reason").isNull() & non_null(keys)
        first = F.min(F.when(tried, F.struct(*rules.order))).over(Window.partitionBy(*keys))
        return df.withColumn("reject_reason", F.when(tried & (F.struct(*rules.order) > first), F.lit(reason)).otherwise(F.col("reject_reason")))
    cand = df.filter(F.col("reject_reason").isNull() & non_null(keys)) \
        .select(key_of(keys, pk).alias("_key"), F.struct(*rules.order).alias("_pos"))
    first = cand.groupBy("_key").agg(F.min("_pos").alias("_first"))
    j = df.withColumn("_key", key_of(keys, pk)).join(first, "_key", "left")
    later = F.col("reject_reason").isNull() & F.col("_first").isNotNull() & \
        (F.struct(*rules.order) > F.col("_first"))
    return j.withColumn("reject_reason", F.when(later, F.lit(reason)).otherwise(
        F.col("reject_reason"))).drop("_key", "_first")


def judge_two_keys(df: DataFrame, rules: Rules) -> DataFrame:
    """Two unique keys judged together: a row is accepted when neither key was taken earlier.

    The reason names the first key taken by an earlier accepted row.
    """
    (r1, k1), (r2, k2) = rules.repeats
    pk = rules.pk
    cand = df.filter(F.col("reject_reason").isNull()).select(
        pk, *rules.order[:1], k1[0].alias("_k1"), k2[0].alias("_k2"))
    accepted = greedy_accept(cand, pk, "_k1", "_k2", ["data_criacao", pk])
    acc = cand.join(accepted, pk, "left_semi")
    pos1 = acc.groupBy("_k1").agg(F.min(F.struct(*rules.order)).alias("_a1"))
    pos2 = acc.groupBy("_k2").agg(F.min(F.struct(*rules.order)).alias("_a2"))
    j = df.withColumn("_k1", k1[0]).withColumn("_k2", k2[0]) \
        .join(pos1, "_k1", "left").join(pos2, "_k2", "left")
    me = F.struct(*rules.order)
    open_row = F.col("reject_reason").isNull()
    reason = (F.when(open_row & (F.col("_a1") < me), F.lit(r1))
              .when(open_row & (F.col("_a2") < me), F.lit(r2))
              .otherwise(F.col("reject_reason")))
    return j.withColumn("reject_reason", reason).drop("_k1", "_k2", "_a1", "_a2")


def judge_repeats(out: DataFrame, rules: Rules) -> DataFrame:
    """Hold the rows that passed the checks against the accepted rows before them."""
    if len(rules.repeats) == 2:
        return judge_two_keys(out, rules)
    for reason, keys in rules.repeats:
        out = judge_single_repeat(out, rules, reason, keys)
    return out


# ------------------------------------------------------------------ per-table rules

def student_rules(as_of: dt.date = AS_OF) -> Rules:
    idade = age_years("data_nascimento", as_of)
    return Rules(
        "tb_aluno",
        defaults={"raca_cor": F.lit("Nao declarada"), "situacao_aluno": F.lit("ativo")},
        checks=[
            ("nome", F.col("nome_aluno").isNull() | (F.length("nome_aluno") > 60)),
            ("cpf", cpf_reason("cpf_aluno").isNotNull()),
            ("nis", ~F.coalesce(F.col("nis_aluno").rlike(ELEVEN_DIGITS), F.lit(False))),
            ("dominio", _outside("sexo", SEXO) | _outside("raca_cor", RACA_COR)
             | _outside("situacao_aluno", SITUACAO_ALUNO)),
            ("idade", F.col("data_nascimento").isNull() | ~idade.between(8, 14)),
        ],
        repeats=[("cpf_repetido", [F.col("cpf_aluno")]), ("nis_repetido", [F.col("nis_aluno")])],
    )


def class_rules() -> Rules:
    return Rules(
        "tb_turma",
        defaults={"capacidade_max": F.lit(40), "status_turma": F.lit("ativa")},
        checks=[
            ("turno", _outside("turno", TURNO)),
            ("capacidade", F.col("capacidade_max") <= 0),
            ("faixa", (F.col("faixa_etaria_inicio") < 8) | (F.col("faixa_etaria_fim") > 14)),
            ("dominio", _outside("status_turma", STATUS_TURMA)),
        ],
        repeats=[("nome_repetido", [fold("nome_turma"), F.col("ano_letivo")])],
    )


def attendance_rules() -> Rules:
    return Rules(
        "tb_frequencia",
        checks=[
            ("matricula", F.col("_no_matricula")),
            ("repasse", F.col("fk_repasse").isNotNull() & F.col("_no_repasse")),
            ("motivo", F.length("motivo_falta") > 100),
        ],
        repeats=[("repetida", [F.col("fk_matricula"), F.col("data_aula")])],
    )


def waitlist_rules() -> Rules:
    return Rules(
        "tb_lista_espera",
        defaults={"status_espera": F.lit("aguardando")},
        checks=[
            ("aluno", F.col("_no_aluno")),
            ("turma", F.col("_no_turma")),
            ("dominio", _outside("status_espera", STATUS_ESPERA)),
        ],
        repeats=[("repetida", [F.col("fk_aluno"), F.col("fk_turma")])],
    )


def staff_rules() -> Rules:
    return Rules(
        "tb_funcionario",
        defaults={"tipo_vinculo": F.lit("CLT"), "status_funcionario": F.lit("ativo")},
        checks=[
            ("cpf", cpf_reason("cpf_funcionario").isNotNull()),
            ("cargo", F.col("_no_cargo")),
            ("nome", F.col("nome_funcionario").isNull() | (F.length("nome_funcionario") > 50)),
            ("salario", F.col("salario").isNull() | (F.col("salario") <= 0)),
            ("carga", F.col("carga_horaria_semanal") <= 0),
            ("dominio", _outside("tipo_vinculo", TIPO_VINCULO)
             | _outside("status_funcionario", STATUS_FUNCIONARIO)),
        ],
        repeats=[("cpf_repetido", [F.col("cpf_funcionario")])],
    )


def grant_rules() -> Rules:
    return Rules(
        "tb_repasse",
        checks=[
            ("programa", F.col("_no_programa")),
            ("valor", F.col("valor_repasse") <= 0),
            ("mes", ~F.coalesce(F.col("mes_referencia").rlike(MONTH_FORMAT), F.lit(False))),
        ],
        repeats=[("repetido", [F.col("fk_programa"), F.col("mes_referencia")])],
    )


def expense_rules() -> Rules:
    return Rules(
        "tb_gasto",
        checks=[
            ("repasse", F.col("_no_repasse")),
            ("categoria", F.col("_no_categoria")),
            ("valor", F.col("valor_gasto") <= 0),
            ("descricao", F.length("descricao") > 200),
        ],
        repeats=[("nota_repetida", [F.col("fk_repasse"), fold("nota_fiscal")])],
    )


def payroll_rules() -> Rules:
    return Rules(
        "tb_pagamento_funcionario",
        defaults={"status_pagamento": F.lit("pendente")},
        checks=[
            ("funcionario", F.col("_no_funcionario")),
            ("repasse", F.col("_no_repasse")),
            ("valor", F.col("valor_pago") <= 0),
            ("mes", ~F.coalesce(F.col("mes_referencia").rlike(MONTH_FORMAT), F.lit(False))),
            ("dominio", _outside("status_pagamento", STATUS_PAGAMENTO)),
        ],
        repeats=[("repetido", [F.col("fk_funcionario"), F.col("mes_referencia")])],
    )


def role_rules() -> Rules:
    return Rules("tb_cargo", checks=[("nome", F.length("nome_cargo") > 30),
                                     ("descricao", F.length("descricao_cargo") > 200),
                                     ("carga", F.col("carga_horaria_padrao") <= 0)],
                 repeats=[("nome_repetido", [fold("nome_cargo")])])


def program_rules() -> Rules:
    return Rules("tb_programa_social", checks=[("nome", F.length("nome_programa") > 50),
                                               ("descricao", F.length("descricao") > 200)],
                 repeats=[("nome_repetido", [fold("nome_programa")])])


def category_rules() -> Rules:
    return Rules("tb_categoria_gastos", checks=[("nome", F.length("nome_categoria") > 60),
                                                ("descricao", F.length("descricao") > 150)],
                 repeats=[("nome_repetido", [fold("nome_categoria")])])


def guardian_rules() -> Rules:
    return Rules("tb_responsavel", checks=[("cpf", cpf_reason("cpf_responsavel").isNotNull()),
                                           ("nome", F.length("nome_responsavel") > 120)],
                 repeats=[("repetida", [F.col("cpf_responsavel")])])


def _contact_rules(table: str, owner: str) -> Rules:
    return Rules(table, checks=[(owner, F.col(f"_no_{owner}")),
                                ("contato", (F.length("valor_contato") > 120) | ~contact_ok())],
                 repeats=[("repetida", [F.col(f"fk_{owner}"), fold("valor_contato")])])


def guardian_link_rules() -> Rules:
    return Rules("tb_aluno_responsavel",
                 checks=[("aluno", F.col("_no_aluno")), ("responsavel", F.col("_no_responsavel")),
                         ("dominio", _outside("parentesco", PARENTESCO))],
                 repeats=[("repetida", [F.col("fk_aluno"), F.col("fk_responsavel")])])


def family_link_rules() -> Rules:
    return Rules("tb_vinculo_familiar", defaults={"tipo_vinculo": F.lit("irmao")},
                 checks=[("mesmo_aluno", F.col("fk_aluno_1") == F.col("fk_aluno_2")),
                         ("aluno", F.col("_no_aluno_1") | F.col("_no_aluno_2")),
                         ("dominio", _outside("tipo_vinculo", VINCULO_FAMILIAR))],
                 repeats=[("repetida", [F.col("fk_aluno_1"), F.col("fk_aluno_2")])])


def class_staff_rules() -> Rules:
    return Rules("tb_professor_turma",
                 checks=[("funcionario", F.col("_no_funcionario")), ("turma", F.col("_no_turma"))],
                 repeats=[("repetida", [F.col("fk_funcionario"), F.col("fk_turma")])])


def alert_rules() -> Rules:
    return Rules("tb_alerta",
                 checks=[("funcionario", F.col("_no_funcionario")), ("aluno", F.col("_no_aluno")),
                         ("dominio", _outside("tipo_alerta", TIPO_ALERTA) | _outside("nivel_risco", NIVEL_RISCO)
                          | _outside("status_alerta", STATUS_ALERTA)),
                         ("descricao", F.length("descricao_alerta") > 200)],
                 repeats=[("repetida", [F.col("fk_aluno"), fold("tipo_alerta"), F.col("data_alerta")])])


def invoice_rules() -> Rules:
    return Rules("tb_fatura",
                 checks=[("categoria", F.col("_no_categoria")), ("valor", F.col("valor_fatura") <= 0),
                         ("dominio", _outside("status_fatura", STATUS_FATURA)),
                         ("descricao", F.length("descricao") > 200)],
                 repeats=[("repetida", [F.col("fk_categoria"), fold("descricao"), F.col("data_vencimento")])])


# Reference flags each table needs before its checks: (flag, column, parent, parent key).
REFERENCES = {
    "tb_frequencia": [("_no_matricula", "fk_matricula", "tb_matricula", "pk_matricula"),
                      ("_no_repasse", "fk_repasse", "tb_repasse", "pk_repasse")],
    "tb_lista_espera": [("_no_aluno", "fk_aluno", "tb_aluno", "pk_aluno"),
                        ("_no_turma", "fk_turma", "tb_turma", "pk_turma")],
    "tb_funcionario": [("_no_cargo", "fk_cargo", "tb_cargo", "pk_cargo")],
    "tb_repasse": [("_no_programa", "fk_programa", "tb_programa_social", "pk_programa")],
    "tb_gasto": [("_no_repasse", "fk_repasse", "tb_repasse", "pk_repasse"),
                 ("_no_categoria", "fk_categoria", "tb_categoria_gastos", "pk_categoria")],
    "tb_pagamento_funcionario": [
        ("_no_funcionario", "fk_funcionario", "tb_funcionario", "pk_funcionario"),
        ("_no_repasse", "fk_repasse", "tb_repasse", "pk_repasse")],
    "tb_contato_responsavel": [("_no_responsavel", "fk_responsavel", "tb_responsavel", "pk_responsavel")],
    "tb_aluno_responsavel": [("_no_aluno", "fk_aluno", "tb_aluno", "pk_aluno"),
                             ("_no_responsavel", "fk_responsavel", "tb_responsavel", "pk_responsavel")],
    "tb_vinculo_familiar": [("_no_aluno_1", "fk_aluno_1", "tb_aluno", "pk_aluno"),
                            ("_no_aluno_2", "fk_aluno_2", "tb_aluno", "pk_aluno")],
    "tb_contato_funcionario": [("_no_funcionario", "fk_funcionario", "tb_funcionario", "pk_funcionario")],
    "tb_professor_turma": [("_no_funcionario", "fk_funcionario", "tb_funcionario", "pk_funcionario"),
                           ("_no_turma", "fk_turma", "tb_turma", "pk_turma")],
    "tb_alerta": [("_no_funcionario", "fk_funcionario", "tb_funcionario", "pk_funcionario"),
                  ("_no_aluno", "fk_aluno", "tb_aluno", "pk_aluno")],
    "tb_fatura": [("_no_categoria", "fk_categoria", "tb_categoria_gastos", "pk_categoria")],
}

RULES = {
    "tb_aluno": student_rules, "tb_turma": class_rules, "tb_frequencia": attendance_rules,
    "tb_lista_espera": waitlist_rules, "tb_funcionario": staff_rules, "tb_repasse": grant_rules,
    "tb_gasto": expense_rules, "tb_pagamento_funcionario": payroll_rules,
    "tb_cargo": role_rules, "tb_programa_social": program_rules, "tb_categoria_gastos": category_rules,
    "tb_responsavel": guardian_rules,
    "tb_contato_responsavel": lambda: _contact_rules("tb_contato_responsavel", "responsavel"),
    "tb_aluno_responsavel": guardian_link_rules, "tb_vinculo_familiar": family_link_rules,
    "tb_contato_funcionario": lambda: _contact_rules("tb_contato_funcionario", "funcionario"),
    "tb_professor_turma": class_staff_rules, "tb_alerta": alert_rules, "tb_fatura": invoice_rules,
}


def prepared(t: Catalog, parents: Catalog, rules: Rules) -> DataFrame:
    """Distinct rows of the table after defaults, with their reference flags."""
    df = with_defaults(t[rules.table], rules.defaults)
    for flag, col, parent, key in REFERENCES.get(rules.table, []):
        df = _missing(df, col, parents.raw(parent), key, flag)
    return df


def with_stored(df: DataFrame, stored: DataFrame, rules: Rules) -> DataFrame:
    """New rows of ``df``, and before them (``_stored``) those accepted rows that can stand in their way.

    These are the stored rows that share a unique key with a new one and, for the capped
    waitlist, those still waiting.  Whatever their time stamps, they came first.
    """
    df = cut(df.join(stored.select(rules.pk), rules.pk, "left_anti"))  # few rows are new; find them once
    blocking = []
    for _, keys in rules.repeats:
        asked = df.where(non_null(keys)).select(key_of(keys, rules.pk).alias("_key")).distinct()
        blocking.append(stored.where(non_null(keys)).withColumn("_key", key_of(keys, rules.pk))
                        .join(asked, "_key", "left_semi").drop("_key"))
    if rules.table == "tb_lista_espera":
        blocking.append(stored.where(is_word("status_espera", "aguardando")))
    first = reduce(DataFrame.unionByName, blocking).dropDuplicates([rules.pk]) \
        .withColumn("data_criacao", F.lit("0001-01-01").cast("timestamp_ntz")).withColumn("_stored", F.lit(True))
    return df.withColumn("_stored", F.lit(False)).unionByName(first, allowMissingColumns=True)


def judged(t: Catalog, table: str, parents: Catalog | None = None, as_of: dt.date = AS_OF,
           limit: int = WAITLIST_LIMIT, stored: DataFrame | None = None) -> DataFrame:
    """Every distinct row of ``table`` with its ``reject_reason`` (null when accepted).

    With ``stored``, the rows accepted by earlier loads, only rows with a new primary key are
    judged, as arrivals after the stored ones.
    """
    rules = student_rules(as_of) if table == "tb_aluno" else RULES[table]()
    df = prepared(t, parents or t, rules).withColumn("reject_reason", first_failure(rules.checks))
    if stored is not None:
        df = cut(with_stored(df, stored, rules))
    df = judge_waitlist(df, rules, limit) if table == "tb_lista_espera" else judge_repeats(df, rules)
    if stored is not None:
        df = df.where("not _stored")
    return df.select(*SCHEMAS[table].fieldNames(), "reject_reason")


def _position(row, order: list[str]) -> Column:
    """An arrival position (data_criacao, key) as a struct literal."""
    return F.struct(F.lit(row[0]).cast("timestamp_ntz").alias(order[0]),
                    F.lit(row[1]).cast("long").alias(order[1]))


def _first_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Arrival position of the first row of each key (a partial aggregate)."""
    return df.groupBy(*keys).agg(F.min("_pos").alias("_first"))


def judge_waitlist(df: DataFrame, rules: Rules, limit: int) -> DataFrame:
    """Pair repeats ('repetida') and the cap on waiting rows ('lista_cheia'), in arrival order.

    Until the limit-th accepted waiting row, a row is accepted when it is the first
    of its (student, class) pair.  After that row waiting rows are refused, and a
    pair not yet used may still be accepted on its first later row that is not
    waiting.  Only the cut position is found by a top-k; everything else is
    aggregates and joins.
    """
    pk, pair = rules.pk, ["fk_aluno", "fk_turma"]
    base = df.withColumn("_pos", F.struct(*rules.order)) \
        .withColumn("_wait", fold("status_espera") == F.lit("aguardando"))
    cand = base.filter(F.col("reject_reason").isNull())
    first0 = _first_per_key(cand, pair)
    acc0 = cand.join(first0, pair).filter(F.col("_pos") == F.col("_first")).drop("_first")
    cut = None
    if limit <= 0:
        capped = True
    else:
        top = first_n(acc0.filter("_wait"), [F.col("data_criacao"), F.col(pk)], limit) \
            .agg(F.count(F.lit(1)).alias("n"), F.max("_pos").alias("p")).first()
        capped = top["n"] >= limit
        cut = top["p"] if capped else None
    if not capped:
        accepted = acc0
    else:
        after = F.lit(True) if cut is None else F.col("_pos") > _position(cut, rules.order)
        early = acc0.filter(~after)
        late = cand.filter(after & ~F.col("_wait")).join(early.select(*pair), pair, "left_anti")
        late_first = _first_per_key(late, pair)
        accepted = early.unionByName(
            late.join(late_first, pair).filter(F.col("_pos") == F.col("_first")).drop("_first"))
    acc_pos = accepted.groupBy(*pair).agg(F.min("_pos").alias("_acc"))
    j = base.join(acc_pos, pair, "left")
    open_row = F.col("reject_reason").isNull()
    late_wait = F.col("_wait") & F.lit(capped) & (
        F.lit(True) if cut is None else F.col("_pos") > _position(cut, rules.order))
    reason = (F.when(~open_row, F.col("reject_reason"))
              .when(F.col("_acc") < F.col("_pos"), F.lit("repetida"))
              .when(late_wait, F.lit("lista_cheia")))
    return j.withColumn("reject_reason", reason).drop("_pos", "_wait", "_acc")


# ------------------------------------------------------------------ jobs

def publish(spark: SparkSession, rows: DataFrame, table: str, target: str | None = None) -> DataFrame:
    """Write accepted rows as the new snapshot and rejects to quarantine; return both."""
    target = target or new_work_dir(spark, f"load-{table}")
    rows = rows.cache()
    write_table(rows.filter(F.col("reject_reason").isNull()).drop("reject_reason"), target, table)
    write_table(rows.filter(F.col("reject_reason").isNotNull()), target, f"{table}_quarentena")
    accepted = spark.read.parquet(f"{target}/{table}.parquet").withColumn(
        "reject_reason", F.lit(None).cast("string"))
    rejected = spark.read.parquet(f"{target}/{table}_quarentena.parquet")
    rows.unpersist()
    return accepted.unionByName(rejected)


def load_into(t: Catalog, table: str, target: str, **kw) -> DataFrame:
    """Add the rows of an extract to the table that earlier loads left in the folder ``target``.

    Rows already in the table are skipped, so a second run over an extract adds nothing.  A
    rejected row may come again and is judged anew, for instance once its parent is there.
    Returns the accepted and the rejected rows as they now stand.
    """
    store, schema, pk, refused = SnapshotStore(t.spark, target), SCHEMAS[table], PRIMARY_KEYS[table], f"{table}_quarentena"
    parts = store.committed_parts(table)
    stored = store.read_parts(table, parts, schema) if parts else None
    rows = judged(t, table, stored=stored, **kw).cache()
    accepted = rows.where("reject_reason is null").drop("reject_reason")
    if stored is None or not accepted.isEmpty():
        store.write_part(table, accepted)
    rejected, before = rows.where("reject_reason is not null"), store.read_latest(refused)
    if before is not None:  # rows that this extract doesn't carry stay in quarantine
        rejected = rejected.unionByName(before.join(t.raw(table).select(pk), pk, "left_anti"))
    store.write_part(refused, rejected)
    rows.unpersist()
    return store.read_parts(table, store.committed_parts(table), schema) \
        .withColumn("reject_reason", F.lit(None).cast("string")).unionByName(store.read_latest(refused))


def _load(spark: SparkSession, root: str, table: str, target: str | None, **kw) -> DataFrame:
    return load_into(Catalog(spark, root), table, target or new_work_dir(spark, f"load-{table}"), **kw)


# Each load takes the folder of the tables that earlier loads left, or starts a new one.

def load_students(spark: SparkSession, root: str, as_of: dt.date = AS_OF, target: str | None = None) -> DataFrame:
    return _load(spark, root, "tb_aluno", target, as_of=as_of)


def load_classes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return _load(spark, root, "tb_turma", target)


def load_attendance(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return _load(spark, root, "tb_frequencia", target)


def load_waitlist(spark: SparkSession, root: str, limit: int = WAITLIST_LIMIT, target: str | None = None) -> DataFrame:
    return _load(spark, root, "tb_lista_espera", target, limit=limit)


def load_staff(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return _load(spark, root, "tb_funcionario", target)


def load_grants(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return _load(spark, root, "tb_repasse", target)


def load_expenses(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return _load(spark, root, "tb_gasto", target)


def load_payroll(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return _load(spark, root, "tb_pagamento_funcionario", target)


def _load_group(spark: SparkSession, root: str, tables: list[str]) -> list[DataFrame]:
    """Load ``tables`` in order into one folder; later ones refer to accepted rows of earlier ones."""
    t, parents = Catalog(spark, root), Catalog(spark, root)
    target, loaded = new_work_dir(spark, "load-group"), []
    for table in tables:
        rows = publish(spark, judged(t, table, parents), table, target)
        parents = parents.with_tables(**{table: rows.where("reject_reason is null").drop("reject_reason")})
        loaded.append(rows.withColumn("tabela", F.lit(table)).withColumn("pk", F.col(PRIMARY_KEYS[table])))
    return loaded


def load_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Load roles, funding programs and spending categories; every row with its name and reason."""
    names = {"tb_cargo": "nome_cargo", "tb_programa_social": "nome_programa", "tb_categoria_gastos": "nome_categoria"}
    loaded = _load_group(spark, root, list(names))
    return reduce(DataFrame.unionByName, [df.select("tabela", "pk", F.col(name).alias("nome"), "reject_reason")
                                          for df, name in zip(loaded, names.values())])


def load_families(spark: SparkSession, root: str) -> DataFrame:
    """Load guardians, then their contacts and students, and the links between students."""
    loaded = _load_group(spark, root, ["tb_responsavel", "tb_contato_responsavel", "tb_aluno_responsavel",
                                       "tb_vinculo_familiar"])
    return reduce(DataFrame.unionByName, [df.select("tabela", "pk", "reject_reason") for df in loaded])


def load_staff_alerts_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Load staff contacts, the staff of each class, student alerts and supplier invoices."""
    loaded = _load_group(spark, root, ["tb_contato_funcionario", "tb_professor_turma", "tb_alerta", "tb_fatura"])
    return reduce(DataFrame.unionByName, [df.select("tabela", "pk", "reject_reason") for df in loaded])


# ------------------------------------------------------------------ enrollments and full snapshot

def enrollment_rules() -> Rules:
    from oficina.schema import SITUACAO_MATRICULA
    return Rules(
        "tb_matricula",
        defaults={"situacao_matricula": F.lit("ativa")},
        checks=[
            ("aluno", F.col("_no_aluno")),
            ("turma", F.col("_no_turma")),
            ("dominio", _outside("situacao_matricula", SITUACAO_MATRICULA)),
        ],
        repeats=[("repetida", [F.col("fk_aluno"), F.col("fk_turma"), F.col("data_matricula")])],
    )


REFERENCES["tb_matricula"] = [("_no_aluno", "fk_aluno", "tb_aluno", "pk_aluno"),
                              ("_no_turma", "fk_turma", "tb_turma", "pk_turma")]
RULES["tb_matricula"] = enrollment_rules


def judged_enrollments(t: Catalog, parents: Catalog | None = None, as_of: dt.date = AS_OF,
                       limit: int = 200, before: Admitted | None = None) -> DataFrame:
    """Enrollment rows: reference checks, then the key against accepted rows and the admission gate.

    A row repeats a student, class and date only if an accepted row has them.  Rows that
    aren't active pass no gate, so the first of a key takes it for certain, unless an active
    one before it was admitted.  Active rows after it are repeats, and the gate judges the
    others.  ``before`` holds what earlier batches accepted.
    """
    from oficina.plans.rules import admission

    parents, rules = parents or t, enrollment_rules()
    key, position = rules.repeats[0][1], F.struct(*rules.order)
    rows = prepared(t, parents, rules).withColumn("reject_reason", first_failure(rules.checks)) \
        .withColumn("_pos", position).withColumn("_key", key_of(key, rules.pk)) \
        .withColumn("_open", F.col("reject_reason").isNull()).withColumn("_active", is_word("situacao_matricula", "ativa"))
    known = F.lit(False)
    if before is not None:
        rows = rows.join(before.keys.distinct().withColumn("_known", F.lit(True)), ["fk_aluno", "fk_turma", "data_matricula"], "left")
        known = F.coalesce("_known", F.lit(False))
    rows = cut(rows.withColumn("_known", known))
    certain = rows.where("_open and not _active").groupBy("_key").agg(F.min("_pos").alias("_certain"))
    rows = cut(rows.join(certain, "_key", "left"))
    requests = rows.where("_open and _active and not _known and (_certain is null or _pos < _certain)")
    gate = admission(parents, as_of, limit, requests.select(*SCHEMAS["tb_matricula"].fieldNames(), "_pos"), before) \
        .select("pk_matricula", F.coalesce("reject_reason", F.lit("")).alias("_gate"))
    rows = cut(rows.join(gate, "pk_matricula", "left"))
    admitted = rows.where("_gate = ''").groupBy("_key").agg(F.min("_pos").alias("_admitted"))
    repeats = F.col("_known") | F.coalesce(F.col("_certain") < F.col("_pos"), F.lit(False)) \
        | F.coalesce(F.col("_admitted") < F.col("_pos"), F.lit(False))
    reason = F.when(~F.col("_open"), F.col("reject_reason")).when(repeats, F.lit("repetida")) \
        .when(F.col("_gate") != "", F.col("_gate"))
    return rows.join(admitted, "_key", "left").withColumn("reject_reason", reason) \
        .select(*SCHEMAS["tb_matricula"].fieldNames(), "reject_reason")


def load_enrollments(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                     limit: int = 200) -> DataFrame:
    t = Catalog(spark, root)
    return publish(spark, judged_enrollments(t, as_of=as_of, limit=limit), "tb_matricula")


# Parents before children; enrollments come after staff and the waitlist, which admission reads.
SNAPSHOT_ORDER = ["tb_cargo", "tb_programa_social", "tb_categoria_gastos", "tb_repasse", "tb_turma",
                  "tb_aluno", "tb_funcionario", "tb_lista_espera", "tb_matricula", "tb_frequencia",
                  "tb_pagamento_funcionario", "tb_gasto"]


def load_snapshot(spark: SparkSession, t: Catalog, target: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Load every table into ``target``: children are checked against the validated parents.

    Rows already in the snapshot at ``target`` are skipped, so a rerun over the
    same extracts leaves every table as it was.  Returns accepted and rejected
    counts per table.
    """
    store = SnapshotStore(spark, target)
    validated: dict[str, DataFrame] = {}
    counts = []
    for table in SNAPSHOT_ORDER:
        pk = PRIMARY_KEYS[table]
        existing = store.read_latest(table)
        incoming = t.raw(table)
        if existing is not None:
            incoming = incoming.join(existing.select(pk), pk, "left_anti").unionByName(existing)
        source = t.with_tables(**{table: incoming})
        parents = Catalog(spark, frames={**{n: t.raw(n) for n in SNAPSHOT_ORDER}, **validated})
        if table == "tb_matricula":
            rows = judged_enrollments(source, parents, as_of)
        elif table in RULES:
            rows = judged(source, table, parents, as_of)
        else:
            rows = source[table].withColumn("reject_reason", F.lit(None).cast("string"))
        rows = rows.cache()
        accepted = rows.filter(F.col("reject_reason").isNull()).drop("reject_reason")
        if existing is None or not accepted.join(existing.select(pk), pk, "left_anti").isEmpty():
            store.write_part(table, accepted)
            store.write_part(f"{table}_quarentena", rows.filter(F.col("reject_reason").isNotNull()))
        validated[table] = store.read_latest(table)
        counts.append(cut(rows.agg(  # while the rows are held, so that they aren't judged again
            F.lit(table).alias("tabela"),
            F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("aceitas"),
            F.count(F.when(F.col("reject_reason").isNotNull(), 1)).alias("rejeitadas"))))
        rows.unpersist()
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def load_operational_snapshot(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Load all twelve extracts into one validated snapshot; accepted and rejected per table."""
    return load_snapshot(spark, Catalog(spark, root), new_work_dir(spark, "snapshot"), as_of)
