"""Deletes and merges that follow the references between tables.

A delete is asked for by table and key.  By the declared rules, rows that refer to a deleted
row go too, forbid the delete, or lose the reference.  A forbidden delete keeps the rows that
would have gone with it, and those may forbid further ones, so the requests are settled until
nothing changes; in which order they were made doesn't matter.

A merge replaces the key of a row that was registered twice.  The rows that refer to it get
the kept key, which may make two of them equal in a unique key; these merge in turn.
"""

from __future__ import annotations

from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.functions.ids import cpf_reason
from oficina.functions.text import fold, is_word
from oficina.operators.keys import join_small
from oficina.plans.sqlbits import fold as sfold
from oficina.schema import CASCADE, DELETE_RULES, PRIMARY_KEYS, REGISTER, REGISTER_SCHEMAS, RESTRICT, SET_NULL
from oficina.session import ensure_checkpoint_dir, new_work_dir
from oficina.sources.tables import Catalog, write_table

#: Every table after those it refers to.
ORDER = list(TopologicalSorter({table: {parent for child, _, parent, _ in DELETE_RULES if child == table} for table in PRIMARY_KEYS}).static_order())


# ------------------------------------------------------------------ deletes

def reached(tables: set[str]) -> set[str]:
    """Tables that lose rows when rows of ``tables`` go."""
    found = set(tables)
    for table in ORDER:
        if any(child == table and rule == CASCADE and parent in found for child, _, parent, rule in DELETE_RULES):
            found.add(table)
    return found


def deciding(tables: set[str]) -> set[str]:
    """Of the tables that lose rows, those that can forbid a delete, alone or through rows that go with them."""
    losing = reached(tables)
    found = {x for child, _, parent, rule in DELETE_RULES if rule == RESTRICT and parent in losing for x in (child, parent)} & losing
    for table in reversed(ORDER):
        if table in losing and any(parent == table and rule == CASCADE and child in found for child, _, parent, rule in DELETE_RULES):
            found.add(table)
    return found | tables


def going_with(t: Catalog, asked: DataFrame, tables: set[str], among: set[str]) -> DataFrame:
    """``tabela`` and ``pk`` of the ``asked`` rows of ``tables`` and, in the tables ``among``, of all that go with them."""
    gone: dict[str, DataFrame] = {}
    for table in (x for x in ORDER if x in among):
        parts = [asked.where(F.col("tabela") == table).select("pk")] if table in tables else []
        for child, column, parent, rule in DELETE_RULES:
            if child == table and rule == CASCADE and parent in gone:
                rows = t.rows(table, column).select(F.col(PRIMARY_KEYS[table]).alias("pk"), F.col(column).alias("_ref"))
                parts.append(join_small(rows, gone[parent].select(F.col("pk").alias("_ref")), "_ref", "left_semi").select("pk"))
        if parts:
            gone[table] = reduce(DataFrame.unionByName, parts).distinct()
    return reduce(DataFrame.unionByName, [rows.select(F.lit(table).alias("tabela"), "pk") for table, rows in gone.items()])


def settled(t: Catalog, asked: DataFrame, tables: set[str]) -> DataFrame:
    """The ``asked`` rows, with ``vai``: whether they can be deleted together."""
    among = deciding(tables)
    nodes = going_with(t, asked, tables, among).join(asked.withColumn("pedida", F.lit(True)), ["tabela", "pk"], "left")
    state = nodes.select("tabela", "pk", F.col("pedida").isNotNull().alias("pedida"), F.lit(True).alias("vai"), F.lit(False).alias("presa")).checkpoint()
    links = []
    for child, column, parent, rule in DELETE_RULES:
        if parent in among and (rule == RESTRICT or rule == CASCADE and child in among):
            rows = t.rows(child, column).select(F.lit(child).alias("filha"), F.col(PRIMARY_KEYS[child]).alias("pk_filha"),
                                                F.lit(parent).alias("tabela"), F.col(column).alias("pk"), F.lit(rule).alias("regra"))
            links.append(join_small(rows, state.where(F.col("tabela") == parent).select("pk"), "pk", "left_semi"))
    if not links:
        return state.where("pedida").select("tabela", "pk", "vai")
    links = reduce(DataFrame.unionByName, links).checkpoint()
    left, before = state.count(), None
    while left != before:
        child = state.select(F.col("tabela").alias("filha"), F.col("pk").alias("pk_filha"), F.col("vai").alias("_vai"), F.col("presa").alias("_presa"))
        holds = F.when(F.col("regra") == RESTRICT, ~F.coalesce("_vai", F.lit(False))).otherwise(F.coalesce("_presa", F.lit(False)))
        held = links.join(child, ["filha", "pk_filha"], "left").groupBy("tabela", "pk").agg(F.max(holds).alias("_presa"))
        taken = links.where(F.col("regra") == CASCADE).join(state.where("vai").select("tabela", "pk"), ["tabela", "pk"], "left_semi") \
            .select(F.col("filha").alias("tabela"), F.col("pk_filha").alias("pk")).distinct().withColumn("_levada", F.lit(True))
        held_now = F.col("presa") | F.coalesce("_presa", F.lit(False))
        state = state.join(held, ["tabela", "pk"], "left").join(taken, ["tabela", "pk"], "left").select(
            "tabela", "pk", "pedida", (~held_now & (F.col("pedida") | F.col("_levada").isNotNull())).alias("vai"), held_now.alias("presa")).checkpoint()
        before, left = left, state.where("vai").count()
    return state.where("pedida").select("tabela", "pk", "vai")


def stored_in(table: str) -> str:
    return REGISTER if table in REGISTER_SCHEMAS else table


def delete_rows(t: Catalog, requests: DataFrame, target: str) -> DataFrame:
    """Delete the requested rows (``tabela``, ``pk``) of any tables and write the changed tables to ``target``.

    Returns ``tabela``, ``pk`` and ``acao`` of each row concerned: ``removida``, ``bloqueada`` for
    a request that a remaining row forbids, or ``referencia_nula`` for a row that stays without
    a reference.  Requests for rows that don't exist are left out.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    tables = {r[0] for r in requests.select("tabela").distinct().collect()} & set(PRIMARY_KEYS)  # names of tables
    there = [t.rows(x).select(F.lit(x).alias("tabela"), F.col(PRIMARY_KEYS[x]).alias("pk")) for x in sorted(tables)]
    if not there:
        return requests.select("tabela", "pk", F.lit("removida").alias("acao")).limit(0)
    asked = reduce(DataFrame.unionByName, there).join(requests.select("tabela", "pk").distinct(), ["tabela", "pk"], "left_semi").distinct().checkpoint()
    judged = settled(t, asked, tables)
    losing = reached(tables)
    gone = going_with(t, judged.where("vai").select("tabela", "pk"), tables, losing).checkpoint()
    parts = [gone.withColumn("acao", F.lit("removida")), judged.where("not vai").select("tabela", "pk", F.lit("bloqueada").alias("acao"))]
    freed = [(child, column, parent) for child, column, parent, rule in DELETE_RULES if rule == SET_NULL and parent in losing]
    for child, column, parent in freed:
        refers = t.rows(child, column).join(gone.where(F.col("tabela") == parent).select(F.col("pk").alias(column)), column, "left_semi")
        rows = refers.select(F.lit(child).alias("tabela"), F.col(PRIMARY_KEYS[child]).alias("pk"))
        parts.append(rows.join(gone, ["tabela", "pk"], "left_anti").withColumn("acao", F.lit("referencia_nula")))
    write_table(reduce(DataFrame.unionByName, parts), target, "alteracoes")
    for table in sorted({stored_in(x) for x in losing | {child for child, *_ in freed}}):
        rows, pk = t.raw(table), "pk_registro" if table == REGISTER else PRIMARY_KEYS[table]
        own = [x for x in PRIMARY_KEYS if stored_in(x) == table]
        rest = rows.join(gone.where(F.col("tabela").isin(own)).select(F.col("pk").alias(pk)), pk, "left_anti")
        for _, column, parent in (x for x in freed if x[0] == table):
            lost = gone.where(F.col("tabela") == parent).select(F.col("pk").alias(column), F.lit(True).alias("_lost"))
            rest = join_small(rest, lost, column, "left").withColumn(column, F.when(F.col("_lost").isNull(), F.col(column))).drop("_lost")
        write_table(rest.select(*rows.columns), target, table)
    return requests.sparkSession.read.parquet(f"{target}/alteracoes.parquet")


def departed_families(t: Catalog) -> DataFrame:
    """Requests to delete every transferred student and every guardian of one."""
    students = t.rows("tb_aluno", "situacao_aluno").where(is_word("situacao_aluno", "transferido")).select("pk_aluno").distinct()
    links = t["tb_aluno_responsavel"].join(students.withColumnRenamed("pk_aluno", "fk_aluno"), "fk_aluno", "left_semi")
    return students.select(F.lit("tb_aluno").alias("tabela"), F.col("pk_aluno").alias("pk")).unionByName(
        links.select(F.lit("tb_responsavel").alias("tabela"), F.col("fk_responsavel").alias("pk")).distinct())


def delete_with_references(spark: SparkSession, root: str) -> DataFrame:
    """Delete transferred students and their guardians with all that depends on them, as far as nothing forbids it."""
    t = Catalog(spark, root)
    return delete_rows(t, departed_families(t), new_work_dir(spark, "delete"))


DELETE_WITH_REFERENCES_SQL = f"""
WITH reg AS (SELECT DISTINCT * FROM tb_registro),
link AS (SELECT * FROM reg WHERE tabela = 'tb_aluno_responsavel'),
s AS (SELECT DISTINCT pk_aluno AS pk FROM tb_aluno WHERE {sfold('situacao_aluno')} = 'transferido'),
s_out AS (SELECT pk FROM s WHERE pk NOT IN (SELECT fk_aluno FROM tb_alerta)),
g AS (SELECT DISTINCT pk_responsavel AS pk FROM tb_responsavel
      WHERE pk_responsavel IN (SELECT fk_responsavel FROM link WHERE fk_aluno IN (SELECT pk FROM s))),
kept_link AS (SELECT * FROM link WHERE fk_aluno IS NULL OR fk_aluno NOT IN (SELECT pk FROM s_out)),
g_out AS (SELECT pk FROM g WHERE pk NOT IN (SELECT fk_responsavel FROM kept_link WHERE fk_responsavel IS NOT NULL)),
m AS (SELECT DISTINCT pk_matricula AS pk FROM tb_matricula WHERE fk_aluno IN (SELECT pk FROM s_out))
SELECT 'tb_aluno' AS tabela, pk, CASE WHEN pk IN (SELECT pk FROM s_out) THEN 'removida' ELSE 'bloqueada' END AS acao FROM s
UNION ALL SELECT 'tb_responsavel', pk, CASE WHEN pk IN (SELECT pk FROM g_out) THEN 'removida' ELSE 'bloqueada' END FROM g
UNION ALL SELECT 'tb_matricula', pk, 'removida' FROM m
UNION SELECT 'tb_frequencia', pk_frequencia, 'removida' FROM tb_frequencia WHERE fk_matricula IN (SELECT pk FROM m)
UNION SELECT 'tb_lista_espera', pk_lista_espera, 'removida' FROM tb_lista_espera WHERE fk_aluno IN (SELECT pk FROM s_out)
UNION SELECT tabela, pk_registro, 'removida' FROM reg
      WHERE tabela IN ('tb_aluno_responsavel', 'tb_vinculo_familiar') AND (fk_aluno IN (SELECT pk FROM s_out)
            OR fk_aluno_1 IN (SELECT pk FROM s_out) OR fk_aluno_2 IN (SELECT pk FROM s_out))
UNION SELECT tabela, pk_registro, 'removida' FROM reg
      WHERE tabela = 'tb_contato_responsavel' AND fk_responsavel IN (SELECT pk FROM g_out)
"""


# ------------------------------------------------------------------ merges

#: People and the column that tells who was registered twice.
PEOPLE = {"tb_aluno": "cpf_aluno", "tb_responsavel": "cpf_responsavel"}
#: Unique keys of the rows that refer to people, directly or not, parents before children.
MERGE_KEYS = {
    "tb_matricula": ["fk_aluno", "fk_turma", "data_matricula"],
    "tb_frequencia": ["fk_matricula", "data_aula"],
    "tb_lista_espera": ["fk_aluno", "fk_turma"],
    "tb_alerta": ["fk_aluno", "tipo_alerta", "data_alerta"],
    "tb_aluno_responsavel": ["fk_aluno", "fk_responsavel"],
    "tb_vinculo_familiar": ["fk_aluno_1", "fk_aluno_2"],
    "tb_contato_responsavel": ["fk_responsavel", "valor_contato"],
}


def registered_twice(t: Catalog, table: str, cpf: str) -> DataFrame:
    """``pk`` and ``pk_novo``: people whose valid CPF a lower key already has."""
    people = t.rows(table, cpf).where(cpf_reason(cpf).isNull()).select(F.col(PRIMARY_KEYS[table]).alias("pk"), cpf)
    return people.join(people.groupBy(cpf).agg(F.min("pk").alias("pk_novo")), cpf).where("pk <> pk_novo").select("pk", "pk_novo").distinct()


def moved_references(table: str, moved: dict[str, DataFrame]) -> list[tuple[str, DataFrame]]:
    """Columns of ``table`` that refer to tables with merged rows, each with the merges."""
    return [(column, moved[parent]) for child, column, parent, _ in DELETE_RULES if child == table and parent in moved]


def follow_merges(t: Catalog, table: str, moved: dict[str, DataFrame]) -> DataFrame:
    """What the merges do to ``table``: ``pk``, ``acao`` and ``pk_novo`` of each row concerned."""
    key, changed, near = MERGE_KEYS[table], F.lit(False), F.lit(False)
    rows = t.rows(table, *key).withColumnRenamed(PRIMARY_KEYS[table], "pk")
    for column, merges in moved_references(table, moved):
        # rows that already refer to a kept row may become equal to one that changes
        kept = merges.select(F.col("pk_novo").alias(column), F.col("pk_novo").alias(f"_{column}")).distinct()
        rows = join_small(rows, merges.select(F.col("pk").alias(column), F.col("pk_novo").alias(f"_{column}")).unionByName(kept), column, "left")
        changed = changed | (F.col(f"_{column}") != F.col(column))
        near = near | F.col(f"_{column}").isNotNull()
    own: list[Column] = [F.coalesce(f"_{c}", c) if f"_{c}" in rows.columns else c for c in key]
    own = [fold(c) if dict(rows.dtypes).get(c if isinstance(c, str) else "") == "string" else (F.col(c) if isinstance(c, str) else c) for c in own]
    equal_ends = F.coalesce(own[0] == own[1], F.lit(False)) if table == "tb_vinculo_familiar" else F.lit(False)
    rows = rows.where(near).select("pk", F.coalesce(changed, F.lit(False)).alias("mudou"), equal_ends.alias("laco"),
                                   F.when(reduce(Column.__and__, [c.isNotNull() for c in own]), F.struct(*[c.alias(f"k{k}") for k, c in enumerate(own)])).alias("chave"))
    rows = rows.withColumn("laco", F.col("laco") & F.col("mudou")).checkpoint()
    first = rows.where("chave is not null and not laco").groupBy("chave").agg(F.min("pk").alias("fica"), F.max("mudou").alias("_mudou")).where("_mudou")
    joined = rows.join(first, "chave", "left")
    away = ~F.col("laco") & (F.col("fica") < F.col("pk"))
    action = F.when(F.col("laco"), "removida").when(away, "fundida").when(F.col("mudou"), "reescrita")
    return joined.select("pk", action.alias("acao"), F.when(away, F.col("fica")).alias("pk_novo")).where("acao is not null")


def merge_people(t: Catalog, target: str) -> DataFrame:
    """Merge people registered twice, rewrite every reference and write the changed tables to ``target``.

    Returns ``tabela``, ``pk``, ``acao`` and ``pk_novo`` of each row concerned, which is also
    written as table ``fusoes``, the mapping from old to new keys.
    """
    ensure_checkpoint_dir(t.spark)
    moved = {table: registered_twice(t, table, cpf).checkpoint() for table, cpf in PEOPLE.items()}
    done = [rows.select(F.lit(table).alias("tabela"), "pk", F.lit("fundida").alias("acao"), "pk_novo") for table, rows in moved.items()]
    for table in MERGE_KEYS:
        actions = follow_merges(t, table, moved).checkpoint()
        moved[table] = actions.where("acao = 'fundida'").select("pk", "pk_novo")
        done.append(actions.select(F.lit(table).alias("tabela"), "pk", "acao", "pk_novo"))
    write_table(reduce(DataFrame.unionByName, done), target, "fusoes")
    changes = t.spark.read.parquet(f"{target}/fusoes.parquet")
    for table in sorted({stored_in(x) for x in moved}):
        rows, pk = t.raw(table), "pk_registro" if table == REGISTER else PRIMARY_KEYS[table]
        own = [x for x in moved if stored_in(x) == table]
        gone = changes.where(F.col("tabela").isin(own) & F.col("acao").isin("fundida", "removida")).select(F.col("pk").alias(pk))
        rest = join_small(rows, gone, pk, "left_anti")
        for column, merges in {c: m for x in own for c, m in moved_references(x, moved)}.items():
            rest = join_small(rest, merges.select(F.col("pk").alias(column), F.col("pk_novo").alias("_novo")), column, "left") \
                .withColumn(column, F.coalesce("_novo", column)).drop("_novo")
        write_table(rest.select(*rows.columns), target, table)
    return changes


def merge_duplicate_people(spark: SparkSession, root: str) -> DataFrame:
    """Merge students and guardians registered twice under one CPF, and the duplicates that this creates."""
    return merge_people(Catalog(spark, root), new_work_dir(spark, "merge"))
