"""Money sent again with another amount: each expense or payment counts once, with its latest amount."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.functions.text import fold
from oficina.plans.sqlbits import fold as sfold
from oficina.plans.warehouse import AS_OF, Warehouse, expense_facts, payroll_facts
from oficina.schema import PRIMARY_KEYS
from oficina.session import cut, new_work_dir
from oficina.sources.tables import Catalog, write_table

#: Kind of movement, its table, amount, and the columns that tell which rows are versions of one.
KINDS = [("gasto", "tb_gasto", "valor_gasto", ["fk_repasse", "nota_fiscal"]),
         ("pagamento", "tb_pagamento_funcionario", "valor_pago", ["fk_funcionario", "mes_referencia"])]


def versions(t: Catalog, kind: str, table: str, amount: str, key: list[str]) -> DataFrame:
    """Every row that has versions: its key ``pk``, and the first key, number and amounts of all of them."""
    same: list[Column] = [F.col(key[0]).alias("_k0"), fold(key[1]).alias("_k1")]
    rows = t.rows(table, *key, amount, "data_criacao").select(F.col(PRIMARY_KEYS[table]).alias("pk"), *same, F.col(amount).alias("_amount"), "data_criacao") \
        .where("_k0 is not null and _k1 is not null")
    place = F.struct("data_criacao", "pk")
    groups = rows.groupBy("_k0", "_k1").agg(
        F.min(place)["pk"].alias("nk_movimento"), F.count(F.lit(1)).alias("versoes"),
        F.min_by("_amount", place).alias("valor_anterior"), F.max_by("_amount", place).alias("valor_corrigido")).where("versoes > 1")
    return rows.join(groups, ["_k0", "_k1"]).select(F.lit(kind).alias("tipo_movimento"), "pk", "nk_movimento", "versoes", "valor_anterior", "valor_corrigido")


def correct_money(spark: SparkSession, t: Catalog, wh: Warehouse, target: str, loaded_at: dt.datetime) -> DataFrame:
    """Write both tables with corrected amounts to ``target``, and carry the changes to the money fact.

    The versions that were dropped go to a table of their own, for audit.  Returns one row for
    each expense or payment that had several versions.
    """
    found = cut(versions(t, *KINDS[0]).unionByName(versions(t, *KINDS[1])))
    first, later = found.where("pk = nk_movimento").drop("pk"), found.where("pk <> nk_movimento")
    for kind, table, amount, _ in KINDS:
        rows, pk = t[table], PRIMARY_KEYS[table]
        gone = later.where(F.col("tipo_movimento") == kind).select(F.col("pk").alias(pk))
        new = first.where(F.col("tipo_movimento") == kind).select(F.col("nk_movimento").alias(pk), F.struct("valor_corrigido").alias("_new"))
        kept = rows.join(gone, pk, "left_anti").join(new, pk, "left") \
            .withColumn(amount, F.when(F.col("_new").isNull(), F.col(amount)).otherwise(F.col("_new.valor_corrigido")))
        write_table(kept.select(*rows.columns), target, table)
        write_table(rows.join(gone, pk, "left_semi"), target, f"{table}_substituidos")
    write_table(first.select("tipo_movimento", "nk_movimento", "versoes", "valor_anterior", "valor_corrigido"), target, "correcoes")
    amounts = first.where(~F.col("valor_anterior").eqNullSafe(F.col("valor_corrigido")))
    wh.change_money(amounts.withColumn("valor_movimento", F.col("valor_corrigido").cast("decimal(12,2)")), loaded_at,
                    removed=later.select("tipo_movimento", F.col("pk").alias("nk_movimento")))
    wh.publish(loaded_at)
    return spark.read.parquet(f"{target}/correcoes.parquet")


def apply_money_corrections(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Correct expenses and salary payments that were sent again, in their tables and in the warehouse."""
    t, loaded_at = Catalog(spark, root), dt.datetime.combine(as_of, dt.time())
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    wh.load_money(expense_facts(t).unionByName(payroll_facts(t)), loaded_at)
    return correct_money(spark, t, wh, new_work_dir(spark, "corrections"), loaded_at)


def _versions_sql(kind: str, table: str, amount: str, key: list[str]) -> str:
    pk = PRIMARY_KEYS[table]
    return f"""
SELECT '{kind}' AS tipo_movimento, arg_min({pk}, (data_criacao, {pk})) AS nk_movimento, count(*) AS versoes,
       arg_min({amount}, (data_criacao, {pk})) AS valor_anterior, arg_max({amount}, (data_criacao, {pk})) AS valor_corrigido
FROM (SELECT DISTINCT * FROM {table}) WHERE {key[0]} IS NOT NULL AND {key[1]} IS NOT NULL
GROUP BY {key[0]}, {sfold(key[1])} HAVING count(*) > 1"""


APPLY_MONEY_CORRECTIONS_SQL = "\nUNION ALL".join(_versions_sql(*kind) for kind in KINDS)
