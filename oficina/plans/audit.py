"""Load auditing: stored row counts, disbursement totals and money reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.plans.warehouse import Warehouse, expense_facts, payroll_facts
from oficina.schema import LOAD_ORDER
from oficina.session import new_work_dir
from oficina.sources.tables import Catalog

MONEY = "decimal(22,2)"


def _sum_or_null(df: DataFrame, col: str) -> DataFrame:
    """One-row sum of ``col``, null over no rows."""
    return df.agg(F.sum(col).cast(MONEY).alias("total"))


def table_counts(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Stored rows of each operational table, repeats included; one job over all tables."""
    t = Catalog(spark, root)
    parts = [t.raw(n).agg(F.count(F.lit(1)).alias("registros"))
             .select(F.lit(n).alias("tabela"), "registros") for n in (tables or LOAD_ORDER)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _totals(gastos: DataFrame, pagamentos: DataFrame, labels: tuple[str, str, str],
            label_col: str) -> DataFrame:
    g = _sum_or_null(gastos, "valor").withColumnRenamed("total", "g")
    p = _sum_or_null(pagamentos, "valor").withColumnRenamed("total", "p")
    both = g.crossJoin(p)  # two one-row aggregates
    return both.select(F.explode(F.array(
        F.struct(F.lit(labels[0]).alias(label_col), F.col("g").alias("total")),
        F.struct(F.lit(labels[1]).alias(label_col), F.col("p").alias("total")),
        F.struct(F.lit(labels[2]).alias(label_col), (F.col("g") + F.col("p")).cast(MONEY)
                 .alias("total")))).alias("r")).select("r.*")


def disbursement_totals(spark: SparkSession, root: str) -> DataFrame:
    """Expenses, payroll and their sum over distinct rows, whatever their status."""
    t = Catalog(spark, root)
    return _totals(t["tb_gasto"].select(F.col("valor_gasto").alias("valor")),
                   t["tb_pagamento_funcionario"].select(F.col("valor_pago").alias("valor")),
                   ("gastos", "pagamentos", "total"), "descricao")


def reconcile(t: Catalog, money_fact: DataFrame) -> DataFrame:
    """Six rows: expense, payroll and total money in the sources and in the money fact."""
    src = _totals(t["tb_gasto"].select(F.col("valor_gasto").alias("valor")),
                  t["tb_pagamento_funcionario"].select(F.col("valor_pago").alias("valor")),
                  ("OLTP gastos", "OLTP pagamentos", "OLTP total"), "origem")
    fact = money_fact.select("tipo_movimento", F.col("valor_movimento").alias("valor"))
    dw = _totals(fact.filter(F.col("tipo_movimento") == "gasto"),
                 fact.filter(F.col("tipo_movimento") == "pagamento"),
                 ("OLAP gastos", "OLAP pagamentos", "OLAP total"), "origem")
    return src.unionByName(dw)


def reconcile_gap(t: Catalog, wh: Warehouse) -> str | None:
    """Source rows that the stored money fact lacks, repeats or holds with another amount.

    Rows the fact leaves out by design are not asked for, and rows that have since left
    the sources stay in the fact without being an error.
    """
    keys = ["tipo_movimento", "nk_movimento"]
    stored = wh.table("ft_financeiro").groupBy(*keys).agg(F.count("*").alias("_n"), F.sum("valor_movimento").alias("_v"))
    expected = expense_facts(t).unionByName(payroll_facts(t)).select(*keys, "valor_movimento")
    wrong = F.coalesce((F.col("_n") != 1) | ~F.col("_v").eqNullSafe(F.col("valor_movimento")), F.lit(True))
    found = expected.join(stored.hint("merge"), keys, "left").where(wrong).agg(F.count("*").alias("n"), F.min("nk_movimento").alias("pk")).first()
    return f"{found['n']} rows, such as {found['pk']}" if found["n"] else None


def reconcile_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load the money fact and compare it with the operational tables."""
    import datetime as dt

    t = Catalog(spark, root)
    wh = Warehouse(spark, new_work_dir(spark, "reconcile"))
    wh.load_money(expense_facts(t).unionByName(payroll_facts(t)), dt.datetime(2026, 6, 1))
    return reconcile(t, wh.table("ft_financeiro"))


from oficina.plans.sqlbits import FACTS as _FACTS

TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS tabela, count(*) AS registros FROM {n}" for n in LOAD_ORDER)

DISBURSEMENT_TOTALS_SQL = """
WITH g AS (SELECT CAST(sum(valor_gasto) AS DECIMAL(22, 2)) AS s FROM (SELECT DISTINCT * FROM tb_gasto)),
p AS (SELECT CAST(sum(valor_pago) AS DECIMAL(22, 2)) AS s
      FROM (SELECT DISTINCT * FROM tb_pagamento_funcionario))
SELECT 'gastos' AS descricao, g.s AS total FROM g
UNION ALL SELECT 'pagamentos', p.s FROM p
UNION ALL SELECT 'total', CAST(g.s + p.s AS DECIMAL(22, 2)) FROM g, p
"""

RECONCILE_WAREHOUSE_SQL = f"""
WITH {_FACTS},
g AS (SELECT CAST(sum(valor_gasto) AS DECIMAL(22, 2)) AS s FROM (SELECT DISTINCT * FROM tb_gasto)),
p AS (SELECT CAST(sum(valor_pago) AS DECIMAL(22, 2)) AS s
      FROM (SELECT DISTINCT * FROM tb_pagamento_funcionario)),
og AS (SELECT CAST(sum(valor_movimento) AS DECIMAL(22, 2)) AS s FROM f_exp),
op AS (SELECT CAST(sum(valor_movimento) AS DECIMAL(22, 2)) AS s FROM f_pay)
SELECT 'OLTP gastos' AS origem, g.s AS total FROM g
UNION ALL SELECT 'OLTP pagamentos', p.s FROM p
UNION ALL SELECT 'OLTP total', CAST(g.s + p.s AS DECIMAL(22, 2)) FROM g, p
UNION ALL SELECT 'OLAP gastos', og.s FROM og
UNION ALL SELECT 'OLAP pagamentos', op.s FROM op
UNION ALL SELECT 'OLAP total', CAST(og.s + op.s AS DECIMAL(22, 2)) FROM og, op
"""
