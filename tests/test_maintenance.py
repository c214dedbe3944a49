"""Cascading delete, duplicate merge and type 2 history against reference statements."""

import pytest

from oficina.plans import maintenance as mt
from tests.compare import assert_same_rows
from tests.conftest import scale_dir

CASES = [
    (mt.delete_students_cascade, mt.DELETE_STUDENTS_CASCADE_SQL),
    (mt.merge_duplicate_students, mt.MERGE_DUPLICATE_STUDENTS_SQL),
    (mt.dim_student_history, mt.DIM_STUDENT_HISTORY_SQL),
    (mt.purge_old_records, mt.PURGE_OLD_RECORDS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, duck, fn, sql, sf):
    root = scale_dir(sf)
    assert_same_rows(fn(spark, root), duck(root), sql)


def test_history_has_one_current_version(spark):
    from pyspark.sql import functions as F
    h = mt.dim_student_history(spark, scale_dir("sf0.01"))
    per = h.groupBy("nk_aluno").agg(F.sum(F.col("fl_atual").cast("int")).alias("n"))
    assert per.filter("n <> 1").count() == 0
    assert h.filter("versao = 2").count() > 0


def test_second_purge_removes_nothing(spark):
    import datetime as dt

    from oficina.session import new_work_dir
    from oficina.sources.tables import Catalog
    t = Catalog(spark, scale_dir("sf0.01"))
    target = new_work_dir(spark, "test-purge")
    assert mt.purge(spark, t, target, dt.date(2026, 1, 1)).where("acao = 'removida'").count() > 0
    purged = {n: spark.read.parquet(f"{target}/{n}.parquet") for n in mt.PURGED}
    assert purged["tb_frequencia"].count() == t.raw("tb_frequencia").count()
    contacts = purged["tb_registro"].where("tabela = 'tb_contato_funcionario'")
    links = purged["tb_registro"].where("tabela = 'tb_professor_turma'")
    again = mt.purge_plan(t.with_tables(**purged, tb_contato_funcionario=contacts, tb_professor_turma=links),
                          dt.date(2026, 1, 1))
    assert again.where("acao <> 'bloqueada'").count() == 0
