"""Plan shape: native expressions only, filters reaching the scan, no single-task windows."""

import random

import pytest
from pyspark.sql import functions as F

from oficina.operators.matching import greedy_accept
from oficina.plans import marts, reports, rules
from oficina.sources.tables import Catalog, register_views
from tests.conftest import scale_dir


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [reports.monthly_attendance_rate, reports.attendance_ranking,
                                reports.justified_absences, reports.absence_outliers,
                                marts.grant_cost_per_presence, marts.approx_attendance_quantiles,
                                reports.class_demographics])
def test_no_python_in_plans(spark, fn):
    plan = plan_of(fn(spark, scale_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_month_filter_reaches_scan(spark):
    plan = plan_of(reports.monthly_attendance_rate(spark, scale_dir("sf0.01"), mes="2025-03"))
    scans = [line for line in plan.splitlines() if "tb_frequencia" in line and "FileScan" in line]
    assert scans and all("data_aula" in line and "PushedFilters" in line for line in scans)
    assert any("GreaterThanOrEqual(data_aula" in line for line in scans)


def test_attendance_window_is_partitioned(spark):
    plan = plan_of(reports.attendance_ranking(spark, scale_dir("sf0.01")))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("fk_turma" in line for line in windows)


def test_views_are_queryable(spark):
    names = register_views(Catalog(spark, scale_dir("sf0.01")))
    assert spark.sql("SELECT count(*) FROM tb_aluno").first()[0] > 0 and len(names) == 12


def test_admission_does_not_depend_on_partitioning(spark):
    root = scale_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(rules.admission(Catalog(spark, root)).select("pk_matricula", "reject_reason").collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(rules.admission(Catalog(spark, root)).select("pk_matricula", "reject_reason").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def sequential(reqs, caps):
    taken, used, out = set(), {}, set()
    for rid, left, right, _ in sorted(reqs, key=lambda r: (r[3], r[0])):
        cap = caps.get(right)
        if left is not None and left in taken:
            continue
        if right is not None and cap is not None and used.get(right, 0) >= cap:
            continue
        out.add(rid)
        if left is not None:
            taken.add(left)
        used[right] = used.get(right, 0) + 1
    return out


@pytest.mark.parametrize("seed", range(4))
def test_greedy_accept_matches_sequential(spark, seed):
    rnd = random.Random(seed)
    caps = {c: rnd.choice([0, 1, 2, 3, None]) for c in range(6)}
    reqs = []
    for rid in range(300):
        # One hot class receives about a third of all requests.
        right = 0 if rnd.random() < 0.33 else rnd.choice([1, 2, 3, 4, 5, None])
        left = rnd.choice(list(range(60)) + [None])
        reqs.append((rid, left, right, rnd.randint(0, 50)))
    df = spark.createDataFrame([(r[0], r[1], r[2], r[3], caps.get(r[2])) for r in reqs],
                               "rid long, l long, r long, t long, cap long")
    got = {row[0] for row in greedy_accept(df, "rid", "l", "r", ["t", "rid"], "cap").collect()}
    assert got == sequential(reqs, caps)
