"""Corrected amounts: the result, the tables afterwards and the money fact."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oficina.plans import corrections, warehouse as w
from oficina.session import new_work_dir
from oficina.sources.tables import Catalog
from tests.compare import assert_same_rows
from tests.conftest import scale_dir

NOW = dt.datetime(2026, 6, 2)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_corrections(spark, duck, sf):
    root = scale_dir(sf)
    assert_same_rows(corrections.apply_money_corrections(spark, root), duck(root), corrections.APPLY_MONEY_CORRECTIONS_SQL)


def test_tables_and_fact_agree_afterwards(spark, tmp_path):
    t, root = Catalog(spark, scale_dir("sf0.01")), new_work_dir(spark, "test-money")
    wh = w.Warehouse(spark, root)
    facts = lambda c: w.expense_facts(c).unionByName(w.payroll_facts(c))
    wh.load_money(facts(t), NOW)
    found = corrections.correct_money(spark, t, wh, str(tmp_path), NOW)
    assert found.where("valor_anterior <> valor_corrigido").count() > 0
    corrected = {table: spark.read.parquet(f"{tmp_path}/{table}.parquet") for _, table, *_ in corrections.KINDS}
    after, stored = t.with_tables(**corrected), w.Warehouse(spark, root).table("ft_financeiro")
    rows = lambda df: {(r[0], r[1]): r[2] for r in df.select(*w.MONEY_KEYS, "valor_movimento").collect()}
    assert rows(stored) == rows(facts(after))
    again = corrections.correct_money(spark, after, w.Warehouse(spark, root), f"{tmp_path}/again", NOW)
    assert again.count() == 0


def test_one_new_amount_writes_one_row(spark, monkeypatch):
    root = new_work_dir(spark, "test-changes")
    facts = w.expense_facts(Catalog(spark, scale_dir("sf0.001")))
    one = facts.agg(F.min("nk_movimento")).first()[0]
    wh = w.Warehouse(spark, root)
    wh.load_money(facts, NOW)
    n, part = facts.count(), list(wh.parts["ft_financeiro"])
    monkeypatch.setattr(w, "COMPACT_AFTER", 3)
    for k, amount in enumerate(("1.50", "2.50", "3.50")):
        wh.load_money(facts.withColumn("valor_movimento", F.when(F.col("nk_movimento") == one, F.lit(amount).cast("decimal(12,2)"))
                                       .otherwise(F.col("valor_movimento"))), NOW)
        if k < 2:  # the third change has them merged
            assert wh.parts["ft_financeiro"] == part and wh.table("ft_financeiro_mudancas").count() == k + 1
        money = wh.table("ft_financeiro")
        assert money.count() == n and str(money.where(F.col("nk_movimento") == one).first()["valor_movimento"]) == amount
    assert "ft_financeiro_mudancas" not in wh.parts and len(wh.parts["ft_financeiro"]) == 1
