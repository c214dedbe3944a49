"""Data-quality jobs: identifier validation and the declared constraints, as violation lists.

Every check is a native expression over whole tables; violations come back as
rows naming the table, the row's key and the rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oficina.functions.ids import ELEVEN_DIGITS, cpf_reason
from oficina.functions.text import fold
from oficina.plans import loads
from oficina.plans.sqlbits import DISTINCT as D
from oficina.schema import (DOMAINS, FOREIGN_KEYS, LENGTHS, LOAD_ORDER, PRIMARY_KEYS, REQUIRED,
                            SCHEMAS, UNIQUE_KEYS)
from oficina.session import new_work_dir
from oficina.sources.tables import Catalog, write_table

MONTH_FORMAT = r"^[0-9]{4}-[0-9]{2}\z"


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_tax_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every student and staff CPF with the check-digit verdict and the first reason it fails."""
    t = Catalog(spark, root)
    parts = []
    for table, pk, col in [("tb_aluno", "pk_aluno", "cpf_aluno"),
                           ("tb_funcionario", "pk_funcionario", "cpf_funcionario")]:
        reason = cpf_reason(col)
        parts.append(t[table].select(F.lit(table).alias("tabela"), F.col(pk).alias("pk"),
                                     F.col(col).alias("cpf"), reason.isNull().alias("valido"),
                                     reason.alias("motivo")))
    return _union(parts)


def _sql_cpf_reason(c: str) -> str:
    d = [f"CAST(substr({c}, {i}, 1) AS INTEGER)" for i in range(1, 12)]
    s1 = " + ".join(f"{10 - i} * {d[i]}" for i in range(9))
    s2 = " + ".join(f"{11 - i} * {d[i]}" for i in range(10))
    e1 = f"CASE WHEN ({s1}) % 11 < 2 THEN 0 ELSE 11 - ({s1}) % 11 END"
    e2 = f"CASE WHEN ({s2}) % 11 < 2 THEN 0 ELSE 11 - ({s2}) % 11 END"
    return (f"CASE WHEN {c} IS NULL THEN 'nulo' "
            f"WHEN NOT regexp_full_match({c}, '[0-9]{{11}}') THEN 'formato' "
            f"WHEN regexp_full_match({c}, '0{{11}}|1{{11}}|2{{11}}|3{{11}}|4{{11}}|5{{11}}|6{{11}}|"
            f"7{{11}}|8{{11}}|9{{11}}') OR {c} = '12345678909' THEN 'repetido' "
            f"WHEN {d[9]} <> {e1} OR {d[10]} <> {e2} THEN 'digito' END")


VALIDATE_TAX_IDS_SQL = f"""
SELECT 'tb_aluno' AS tabela, pk_aluno AS pk, cpf_aluno AS cpf,
       ({_sql_cpf_reason('cpf_aluno')}) IS NULL AS valido, {_sql_cpf_reason('cpf_aluno')} AS motivo
FROM {D['tb_aluno']}
UNION ALL
SELECT 'tb_funcionario', pk_funcionario, cpf_funcionario,
       ({_sql_cpf_reason('cpf_funcionario')}) IS NULL, {_sql_cpf_reason('cpf_funcionario')}
FROM {D['tb_funcionario']}
"""


def row_checks() -> dict[str, list[tuple[str, str, Column]]]:
    """Declared row checks: table -> [(rule, column, failing test)]; a null value passes."""
    return {
        "tb_aluno": [("cpf_formato", "cpf_aluno", ~F.col("cpf_aluno").rlike(ELEVEN_DIGITS)),
                     ("nis_formato", "nis_aluno", ~F.col("nis_aluno").rlike(ELEVEN_DIGITS))],
        "tb_funcionario": [
            ("cpf_formato", "cpf_funcionario", ~F.col("cpf_funcionario").rlike(ELEVEN_DIGITS)),
            ("salario_positivo", "salario", F.col("salario") <= 0),
            ("carga_positiva", "carga_horaria_semanal", F.col("carga_horaria_semanal") <= 0)],
        "tb_cargo": [("carga_positiva", "carga_horaria_padrao", F.col("carga_horaria_padrao") <= 0)],
        "tb_turma": [("capacidade_positiva", "capacidade_max", F.col("capacidade_max") <= 0),
                     ("faixa_inicio", "faixa_etaria_inicio", F.col("faixa_etaria_inicio") < 8),
                     ("faixa_fim", "faixa_etaria_fim", F.col("faixa_etaria_fim") > 14)],
        "tb_repasse": [("valor_positivo", "valor_repasse", F.col("valor_repasse") <= 0),
                       ("mes_formato", "mes_referencia", ~F.col("mes_referencia").rlike(MONTH_FORMAT))],
        "tb_gasto": [("valor_positivo", "valor_gasto", F.col("valor_gasto") <= 0)],
        "tb_pagamento_funcionario": [
            ("valor_positivo", "valor_pago", F.col("valor_pago") <= 0),
            ("mes_formato", "mes_referencia", ~F.col("mes_referencia").rlike(MONTH_FORMAT))],
    }


def _explode_rules(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per (row, failing rule), from one pass over the table."""
    failing = F.array_compact(F.array(*[
        F.when(F.coalesce(test, F.lit(False)), F.lit(rule)) for rule, test in rules]))
    return df.select(F.lit(table).alias("tabela"), F.col(PRIMARY_KEYS[table]).alias("pk"),
                     F.explode(failing).alias("regra"))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    t = Catalog(spark, root)
    return _union([_explode_rules(t[table], table, [(r, test) for r, _, test in checks])
                   for table, checks in row_checks().items()]).distinct()


_SQL_CHECKS = {
    "tb_aluno": [("cpf_formato", "NOT regexp_full_match(cpf_aluno, '[0-9]{11}')"),
                 ("nis_formato", "NOT regexp_full_match(nis_aluno, '[0-9]{11}')")],
    "tb_funcionario": [("cpf_formato", "NOT regexp_full_match(cpf_funcionario, '[0-9]{11}')"),
                       ("salario_positivo", "salario <= 0"),
                       ("carga_positiva", "carga_horaria_semanal <= 0")],
    "tb_cargo": [("carga_positiva", "carga_horaria_padrao <= 0")],
    "tb_turma": [("capacidade_positiva", "capacidade_max <= 0"),
                 ("faixa_inicio", "faixa_etaria_inicio < 8"), ("faixa_fim", "faixa_etaria_fim > 14")],
    "tb_repasse": [("valor_positivo", "valor_repasse <= 0"),
                   ("mes_formato", "NOT regexp_full_match(mes_referencia, '[0-9]{4}-[0-9]{2}')")],
    "tb_gasto": [("valor_positivo", "valor_gasto <= 0")],
    "tb_pagamento_funcionario": [
        ("valor_positivo", "valor_pago <= 0"),
        ("mes_formato", "NOT regexp_full_match(mes_referencia, '[0-9]{4}-[0-9]{2}')")],
}

CHECK_CONSTRAINTS_SQL = "\nUNION\n".join(
    f"SELECT '{table}' AS tabela, {PRIMARY_KEYS[table]} AS pk, '{rule}' AS regra "
    f"FROM {table} WHERE coalesce({test}, false)"
    for table, checks in _SQL_CHECKS.items() for rule, test in checks)


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in required columns, words outside a status list and text over its length.

    One row per (table, key, column, rule) with the offending value as text.
    """
    t = Catalog(spark, root)
    parts = []
    for table in LOAD_ORDER:
        df = t[table]
        pk = PRIMARY_KEYS[table]
        tests: list[tuple[str, str, Column]] = []
        for col in REQUIRED.get(table, []):
            tests.append((col, "nulo", F.col(col).isNull()))
        for col, words in DOMAINS.get(table, {}).items():
            tests.append((col, "dominio", F.col(col).isNotNull()
                          & ~fold(col).isin([w.lower() for w in words])))
        for col, n in LENGTHS.get(table, {}).items():
            tests.append((col, "tamanho", F.length(col) > n))
        if not tests:
            continue
        found = F.array_compact(F.array(*[
            F.when(F.coalesce(test, F.lit(False)),
                   F.struct(F.lit(col).alias("coluna"), F.lit(rule).alias("regra"),
                            F.col(col).cast("string").alias("valor")))
            for col, rule, test in tests]))
        parts.append(df.select(F.lit(table).alias("tabela"), F.col(pk).alias("pk"),
                               F.explode(found).alias("v")).select("tabela", "pk", "v.*"))
    return _union(parts)


def _text(table: str, col: str) -> bool:
    return isinstance(SCHEMAS[table][col].dataType, T.StringType)


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Groups of two or more stored rows sharing a primary or unique key (text folded)."""
    t = Catalog(spark, root)
    parts = []
    for table, keys in UNIQUE_KEYS.items():
        df = t.raw(table)
        pk = PRIMARY_KEYS[table]
        for key in keys:
            exprs = [(fold(c) if _text(table, c) else F.col(c)).alias(f"_k{i}")
                     for i, c in enumerate(key)]
            keyed = df.select(*exprs, F.col(pk).alias("_pk"))
            cond = F.lit(True)
            for i in range(len(key)):
                cond = cond & F.col(f"_k{i}").isNotNull()
            g = keyed.filter(cond).groupBy(*[f"_k{i}" for i in range(len(key))]).agg(
                F.count(F.lit(1)).alias("linhas"), F.min("_pk").alias("menor_pk"))
            parts.append(g.filter(F.col("linhas") >= 2).select(
                F.lit(table).alias("tabela"), F.lit(",".join(key)).alias("chave"), "linhas",
                "menor_pk"))
    return _union(parts)


def _sql_key(table: str, c: str) -> str:
    from oficina.plans.sqlbits import fold as sfold
    return sfold(c) if _text(table, c) else c


CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS tabela, '{','.join(key)}' AS chave, count(*) AS linhas, "
    f"min({PRIMARY_KEYS[table]}) AS menor_pk FROM {table} "
    f"WHERE {' AND '.join(f'{c} IS NOT NULL' for c in key)} "
    f"GROUP BY {', '.join(_sql_key(table, c) for c in key)} HAVING count(*) >= 2"
    for table, keys in UNIQUE_KEYS.items() for key in keys)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose non-null reference finds no parent row."""
    t = Catalog(spark, root)
    parts = []
    for child, col, parent, key in FOREIGN_KEYS:
        keys = t.raw(parent).select(F.col(key).alias(col)).distinct()
        rows = t[child].filter(F.col(col).isNotNull()).join(keys, col, "left_anti")
        parts.append(rows.select(F.lit(child).alias("tabela"), F.lit(col).alias("coluna"),
                                 F.col(PRIMARY_KEYS[child]).alias("pk"),
                                 F.col(col).alias("valor")))
    return _union(parts).distinct()


CHECK_FOREIGN_KEYS_SQL = "\nUNION\n".join(
    f"SELECT '{child}' AS tabela, '{col}' AS coluna, {PRIMARY_KEYS[child]} AS pk, {col} AS valor "
    f"FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {parent} "
    f"WHERE {key} IS NOT NULL)"
    for child, col, parent, key in FOREIGN_KEYS)


# Tables whose load rules the breach report covers.
REPORTED_LOADS = ["tb_aluno", "tb_turma", "tb_frequencia", "tb_lista_espera", "tb_funcionario",
                  "tb_repasse", "tb_gasto", "tb_pagamento_funcionario"]


def rule_breaches(t: Catalog, as_of: dt.date = loads.AS_OF, limit: int = loads.WAITLIST_LIMIT
                  ) -> DataFrame:
    """For every load rule, the rows failing that test on its own, against the raw tables.

    Repeat tests count rows whose value already appeared on an earlier-arriving
    row; the waitlist cap counts waiting rows with ``limit`` waiting rows before.
    """
    parts = []
    for table in REPORTED_LOADS:
        rules = loads.student_rules(as_of) if table == "tb_aluno" else loads.RULES[table]()
        df = loads.prepared(t, t, rules).withColumn("_pos", F.struct(*rules.order))
        pk = rules.pk
        flags = [F.when(F.coalesce(test, F.lit(False)), F.lit(reason)) for reason, test in rules.checks]
        for reason, keys in rules.repeats:
            cond = loads.non_null(keys)
            k = loads.key_of(keys, pk)
            first = df.filter(cond).groupBy(k.alias("_key")).agg(F.min("_pos").alias("_first"))
            df = df.withColumn(f"_key_{reason}", k).join(
                first.withColumnRenamed("_key", f"_key_{reason}")
                .withColumnRenamed("_first", f"_first_{reason}"), f"_key_{reason}", "left")
            flags.append(F.when(F.col("_pos") > F.col(f"_first_{reason}"), F.lit(reason)))
        if table == "tb_lista_espera":
            waiting = df.filter(fold("status_espera") == "aguardando")
            cut = loads.first_n(waiting, [F.col(c) for c in rules.order], limit) \
                .agg(F.count(F.lit(1)).alias("n"), F.max("_pos").alias("p")).first()
            if limit <= 0:
                full = fold("status_espera") == "aguardando"
            elif cut["n"] >= limit:
                full = (fold("status_espera") == "aguardando") & (
                    F.col("_pos") > loads._position(cut["p"], rules.order))
            else:
                full = F.lit(False)
            flags.append(F.when(full, F.lit("lista_cheia")))
        all_reasons = rules.reasons + (["lista_cheia"] if table == "tb_lista_espera" else [])
        found = df.select(F.col(pk).alias("pk"), F.explode(F.array_compact(F.array(*flags)))
                          .alias("regra"))
        counts = found.groupBy("regra").agg(F.count(F.lit(1)).alias("linhas"),
                                            F.min("pk").alias("amostra_pk"))
        listed = t.spark.createDataFrame([(r,) for r in all_reasons], "regra string")
        parts.append(listed.join(counts, "regra", "left").select(
            F.lit(table).alias("tabela"), "regra",
            F.coalesce("linhas", F.lit(0)).cast("long").alias("linhas"), "amostra_pk"))
    return _union(parts)


def data_quality_report(spark: SparkSession, root: str, as_of: dt.date = loads.AS_OF) -> DataFrame:
    """Breaches per table and rule; written as a table for each run."""
    report = rule_breaches(Catalog(spark, root), as_of)
    target = new_work_dir(spark, "quality")
    write_table(report, target, "relatorio_qualidade")
    return spark.read.parquet(f"{target}/relatorio_qualidade.parquet")


def _domain_sql() -> str:
    from oficina.plans.sqlbits import fold as sfold

    parts = []
    for table in LOAD_ORDER:
        pk = PRIMARY_KEYS[table]
        src = D[table]
        for col in REQUIRED.get(table, []):
            parts.append(f"SELECT '{table}' AS tabela, {pk} AS pk, '{col}' AS coluna, 'nulo' AS regra, "
                         f"CAST({col} AS VARCHAR) AS valor FROM {src} WHERE {col} IS NULL")
        for col, words in DOMAINS.get(table, {}).items():
            listed = ", ".join(f"'{w.lower()}'" for w in words)
            parts.append(f"SELECT '{table}', {pk}, '{col}', 'dominio', CAST({col} AS VARCHAR) "
                         f"FROM {src} WHERE {col} IS NOT NULL AND {sfold(col)} NOT IN ({listed})")
        for col, n in LENGTHS.get(table, {}).items():
            parts.append(f"SELECT '{table}', {pk}, '{col}', 'tamanho', CAST({col} AS VARCHAR) "
                         f"FROM {src} WHERE length({col}) > {n}")
    return "\nUNION ALL\n".join(parts)


CHECK_DOMAINS_SQL = _domain_sql()
