"""The full operational snapshot: parents before children, reruns change nothing."""

from oficina.plans import loads
from oficina.session import new_work_dir
from oficina.sources.tables import Catalog
from tests.conftest import scale_dir


def test_snapshot_counts_and_rerun(spark):
    root = scale_dir("sf0.01")
    t = Catalog(spark, root)
    target = new_work_dir(spark, "test-snapshot")
    loaded = loads.load_snapshot(spark, t, target)
    assert not loaded.inputFiles()  # the counts are known by then, so reading them judges no row again
    first = {r["tabela"]: (r["aceitas"], r["rejeitadas"]) for r in loaded.collect()}
    assert len(first) == 12
    for table in ["tb_aluno", "tb_frequencia", "tb_gasto"]:
        assert first[table][0] + first[table][1] == t[table].count()
    second = {r["tabela"]: r["aceitas"] for r in loads.load_snapshot(spark, t, target).collect()}
    assert second == {k: v[0] for k, v in first.items()}


def test_enrollment_load_laws(spark):
    from pyspark.sql import functions as F
    root = scale_dir("sf0.01")
    rows = loads.judged_enrollments(Catalog(spark, root))
    assert rows.count() == Catalog(spark, root)["tb_matricula"].count()
    ok = rows.filter(F.col("reject_reason").isNull() & (F.lower(F.trim("situacao_matricula")) == "ativa"))
    assert ok.groupBy("fk_aluno").count().filter("count > 1").count() == 0
