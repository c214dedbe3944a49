"""Enrollments judged one at a time, as a load and as a stream of any batch size."""

import datetime as dt

import pandas as pd
import pytest

from oficina.plans import loads, model, rules
from oficina.session import new_work_dir
from oficina.sources.tables import Catalog
from oficina.streaming import enrollment
from oficina.streaming.attendance import attendance_rate_stream
from tests import bruteforce as bf
from tests.conftest import scale_dir
from tests.test_rules import active_staff, band_fails, classes, queued, students

AS_OF = dt.date(2026, 6, 1)


def one_by_one(root, limit):
    ages, cls, queue, staff = students(root), classes(root), queued(root), active_staff(root)
    taken, active, seats, total, out = set(), set(), {}, 0, {}
    for r in bf.read(root, "tb_matricula").itertuples():
        status = bf.fold(r.situacao_matricula) or "ativa"
        key, c = (r.fk_aluno, r.fk_turma, r.data_matricula), cls.get(r.fk_turma)
        room = None if c is None or pd.isna(c.capacidade_max) else c.capacidade_max
        if r.fk_aluno not in ages:
            reason = "aluno"
        elif c is None:
            reason = "turma"
        elif status not in ("ativa", "cancelada", "concluida"):
            reason = "dominio"
        elif key in taken:
            reason = "repetida"
        elif status != "ativa":
            reason = None
        elif r.fk_aluno in active:
            reason = "ja_ativa"
        elif band_fails(ages[r.fk_aluno], c):
            reason = "faixa"
        elif room is not None and seats.get(r.fk_turma, 0) >= room:
            reason = "turma_cheia"
        elif total + staff + 1 > limit:
            reason = "limite"
        else:
            reason = "fila" if r.fk_turma in queue else None
        if reason is None:
            taken.add(key)
            if status == "ativa":
                active.add(r.fk_aluno)
                seats[r.fk_turma] = seats.get(r.fk_turma, 0) + 1
                total += 1
        out[r.pk_matricula] = reason
    return out


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """The odd tables with small classes, no queue and each enrollment sent three times under new keys, made up for the test."""
    from pyspark.sql import functions as F

    root = str(tmp_path_factory.mktemp("crowded"))
    t = Catalog(spark, scale_dir("sf0.001"))
    for name in ("tb_aluno", "tb_funcionario"):
        t.raw(name).write.parquet(f"{root}/{name}.parquet")
    t.raw("tb_turma").withColumn("capacidade_max", F.lit(3)).write.parquet(f"{root}/tb_turma.parquet")
    t.raw("tb_lista_espera").limit(0).write.parquet(f"{root}/tb_lista_espera.parquet")
    m = t.raw("tb_matricula")
    again = m.withColumn("pk_matricula", F.col("pk_matricula") + 100_000).withColumn("situacao_matricula", F.lit("ativa")) \
        .withColumn("data_criacao", F.expr("data_criacao - interval 40 days"))
    later = m.withColumn("pk_matricula", F.col("pk_matricula") + 200_000).withColumn("data_criacao", F.expr("data_criacao + interval 9 days"))
    m.unionByName(again).unionByName(later).write.parquet(f"{root}/tb_matricula.parquet")
    return root


def verdicts(df):
    rows = df.select("pk_matricula", "reject_reason").collect()
    assert len(rows) == len({r[0] for r in rows})
    return dict(map(tuple, rows))


@pytest.mark.parametrize("limit", [60, 100_000])
def test_only_accepted_rows_make_repeats(spark, crowded, limit):
    want = one_by_one(crowded, limit)
    assert {"repetida", "ja_ativa", "turma_cheia", None} <= set(want.values())
    assert verdicts(loads.judged_enrollments(Catalog(spark, crowded), limit=limit)) == want


@pytest.mark.parametrize("slices", [1, 3, 10])
def test_stream_of_any_batch_size(spark, crowded, slices):
    assert verdicts(enrollment.ingest_enrollment_stream(spark, crowded, limit=60, slices=slices)) == one_by_one(crowded, 60)


def test_admission_writes_the_next_snapshot(spark):
    t, target = Catalog(spark, scale_dir("sf0.01")), new_work_dir(spark, "test-admission")
    rejected = {r[0] for r in rules.write_admission(spark, t, target, AS_OF, 200).where("reject_reason is not null").collect()}
    after, before = spark.read.parquet(f"{target}/tb_matricula.parquet"), t["tb_matricula"]
    assert after.columns == before.columns and rejected
    keys = lambda df: {r[0] for r in df.select("pk_matricula").collect()}
    assert keys(after) == keys(before) - rejected
    assert keys(spark.read.parquet(f"{target}/tb_matricula_quarentena.parquet")) == rejected


def test_jobs_without_attendance(spark, tmp_path):
    t = Catalog(spark, scale_dir("sf0.001"))
    for name in ("tb_aluno", "tb_turma", "tb_matricula"):
        t.raw(name).write.parquet(f"{tmp_path}/{name}.parquet")
    t.raw("tb_frequencia").limit(0).write.parquet(f"{tmp_path}/tb_frequencia.parquet")
    assert model.dropout_model(spark, str(tmp_path)).count() == 0
    assert attendance_rate_stream(spark, str(tmp_path)).count() == 0
