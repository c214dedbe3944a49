"""Warehouse tables, marts and audits against reference statements; reload idempotence."""

import datetime as dt

import pytest

from oficina.plans import audit, marts, warehouse as w
from oficina.session import new_work_dir
from oficina.sources.tables import Catalog
from tests.compare import assert_same_rows
from tests.conftest import scale_dir

CASES = [
    (w.dim_student, w.DIM_STUDENT_SQL), (w.dim_class, w.DIM_CLASS_SQL),
    (w.dim_staff, w.DIM_STAFF_SQL), (w.dim_program, w.DIM_PROGRAM_SQL),
    (w.dim_category, w.DIM_CATEGORY_SQL), (w.fact_attendance, w.FACT_ATTENDANCE_SQL),
    (w.fact_expenses, w.FACT_EXPENSES_SQL), (w.fact_payroll, w.FACT_PAYROLL_SQL),
    (w.fact_enrollment, w.FACT_ENROLLMENT_SQL), (w.load_warehouse, w.LOAD_WAREHOUSE_SQL),
    (w.reload_is_noop, w.RELOAD_IS_NOOP_SQL),
    (marts.dropout_risk_mart, marts.DROPOUT_RISK_MART_SQL),
    (marts.financial_panel, marts.FINANCIAL_PANEL_SQL),
    (marts.class_retention, marts.CLASS_RETENTION_SQL),
    (marts.spend_per_capita, marts.SPEND_PER_CAPITA_SQL),
    (marts.grant_cost_per_presence, marts.GRANT_COST_PER_PRESENCE_SQL),
    (audit.table_counts, audit.TABLE_COUNTS_SQL),
    (audit.disbursement_totals, audit.DISBURSEMENT_TOTALS_SQL),
    (audit.reconcile_warehouse, audit.RECONCILE_WAREHOUSE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, duck, fn, sql, sf):
    root = scale_dir(sf)
    assert_same_rows(fn(spark, root), duck(root), sql)


def test_reload_adds_nothing_and_keeps_keys(spark):
    root = scale_dir("sf0.01")
    out = {r["tabela"]: r for r in w.reload_is_noop(spark, root).collect()}
    assert len(out) == 9 and all(r["igual"] for r in out.values())
    t = Catalog(spark, root)
    target = new_work_dir(spark, "test-reload")
    first = w.run_load(spark, t, target).table("dim_aluno").select("nk_aluno", "sk_aluno").collect()
    second = w.run_load(spark, t, target).table("dim_aluno").select("nk_aluno", "sk_aluno").collect()
    assert sorted(first) == sorted(second)


def test_new_rows_get_new_keys_and_corrections_update_money(spark):
    from pyspark.sql import functions as F
    root = scale_dir("sf0.01")
    t = Catalog(spark, root)
    target = new_work_dir(spark, "test-incremental")
    w.run_load(spark, t, target)
    # A made-up student and a corrected expense amount, as a later extract would carry them.
    extra = t.raw("tb_aluno").orderBy("pk_aluno").limit(1).withColumn("pk_aluno", F.lit(10 ** 9))
    changed = w.expense_facts(t).agg(F.min("nk_movimento")).first()[0]
    gastos = t.raw("tb_gasto").withColumn(
        "valor_gasto", F.when(F.col("pk_gasto") == changed, F.lit(12345.67).cast("decimal(10,2)"))
        .otherwise(F.col("valor_gasto")))
    t2 = t.with_tables(tb_aluno=t.raw("tb_aluno").unionByName(extra), tb_gasto=gastos)
    wh = w.run_load(spark, t2, target, loaded_at=dt.datetime(2026, 6, 2))
    dim = wh.table("dim_aluno")
    assert dim.count() == dim.select("nk_aluno").distinct().count()
    new_sk = dim.filter(F.col("nk_aluno") == 10 ** 9).first()["sk_aluno"]
    assert new_sk > dim.filter(F.col("nk_aluno") != 10 ** 9).agg(F.max("sk_aluno")).first()[0]
    money = wh.table("ft_financeiro")
    row = money.filter((F.col("nk_movimento") == changed) & (F.col("tipo_movimento") == "gasto")).first()
    assert str(row["valor_movimento"]) == "12345.67"
    assert money.count() == money.select("nk_movimento", "tipo_movimento").distinct().count()


def test_approximate_quartiles_within_rank_bound(spark, duck):
    root = scale_dir("sf0.01")
    got = {r[0]: r for r in marts.approx_attendance_quantiles(spark, root).collect()}
    rates = duck(root).sql("""
        SELECT strftime(f.data_aula, '%Y-%m') AS mes, f.fk_matricula,
               100.0 * sum(CASE WHEN presente THEN 1 ELSE 0 END) / count(*) AS rate
        FROM (SELECT DISTINCT * FROM tb_frequencia) f
        WHERE f.fk_matricula IN (SELECT pk_matricula FROM tb_matricula) GROUP BY ALL""").fetchall()
    by_month = {}
    for mes, _, rate in rates:
        by_month.setdefault(mes, []).append(rate)
    assert set(got) == set(by_month)
    for mes, values in by_month.items():
        n = len(values)
        for q, v in zip((0.25, 0.5, 0.75), got[mes][1:]):
            le = sum(x <= v + 1e-9 for x in values)
            lt = sum(x < v - 1e-9 for x in values)
            assert le >= (q - 0.01) * n and lt <= (q + 0.01) * n, (mes, q, v)


def test_approximate_distinct_attendees_within_five_percent(spark, duck):
    root = scale_dir("sf0.01")
    got = {r[0]: r[1] for r in marts.approx_distinct_attendees(spark, root).collect()}
    exact = dict(duck(root).sql("""
        SELECT strftime(f.data_aula, '%Y-%m'), count(DISTINCT m.fk_aluno)
        FROM tb_frequencia f JOIN tb_matricula m ON f.fk_matricula = m.pk_matricula
        WHERE f.presente GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_failed_load_leaves_readers_on_the_version_before(spark, monkeypatch):
    t, target = Catalog(spark, scale_dir("sf0.01")), new_work_dir(spark, "test-publish")
    few = t.with_tables(tb_aluno=t.raw("tb_aluno").where("pk_aluno <= 100"), tb_frequencia=t.raw("tb_frequencia").limit(0))
    first = {r["tabela"]: r["registros"] for r in w.run_load(spark, few, target).counts().collect()}
    assert first["ft_frequencia"] == 0 and first["dim_aluno"] > 0
    keys = w.Warehouse(spark, target).table("dim_aluno").select("nk_aluno", "sk_aluno").collect()
    with monkeypatch.context() as m:
        m.setattr(audit, "reconcile_gap", lambda *_: "made up for the test")
        with pytest.raises(RuntimeError):
            w.run_load(spark, t, target)
    assert {r["tabela"]: r["registros"] for r in w.Warehouse(spark, target).counts().collect()} == first
    resumed = w.run_load(spark, t, target)
    fresh = w.load_warehouse(spark, scale_dir("sf0.01"))
    assert sorted(resumed.counts().collect()) == sorted(fresh.collect())
    assert set(keys) <= set(w.Warehouse(spark, target).table("dim_aluno").select("nk_aluno", "sk_aluno").collect())


def test_refresh_ends_where_a_full_load_does(spark):
    root = scale_dir("sf0.01")
    out = {r["tabela"]: r for r in w.refresh_warehouse(spark, root).collect()}
    assert {n: r["depois"] for n, r in out.items()} == {r[0]: r[1] for r in w.load_warehouse(spark, root).collect()}
    assert all(r["antes"] + r["inseridos"] == r["depois"] for r in out.values())
    assert out["ft_frequencia"]["antes"] > 0 and out["ft_frequencia"]["inseridos"] > 0


def test_reload_of_attendance_joins_changed_months_only(spark, monkeypatch):
    from pyspark.sql import functions as F
    t, target = Catalog(spark, scale_dir("sf0.01")), new_work_dir(spark, "test-months")
    facts = w.attendance_facts(t)
    months = [r[0] for r in facts.select("mes_referencia").distinct().orderBy("mes_referencia").collect()]
    late = (F.col("mes_referencia") == months[2]) & (F.col("nk_frequencia") % 3 == 0)
    wh = w.Warehouse(spark, target)
    wh.load_dimension("dim_aluno", w.student_extract(t, dt.date(2026, 6, 1)))
    wh.load_dimension("dim_turma", w.class_extract(t))
    wh.load_attendance(facts.where(~late))
    joined = []
    plain = w.insert_if_absent
    monkeypatch.setattr(w, "insert_if_absent", lambda old, new, keys: joined.append(
        {r[0] for r in old.select("mes_referencia").distinct().collect()}) or plain(old, new, keys))
    wh.load_attendance(facts)
    wh.load_attendance(facts)  # nothing changed: no join at all
    assert joined == [{months[2]}] and len(wh.parts["ft_frequencia"]) == 2
    keys = lambda df: sorted(r[0] for r in df.select("nk_frequencia").collect())
    assert keys(wh.table("ft_frequencia")) == keys(facts)
    wh.load_attendance(facts.where(F.col("mes_referencia") == months[0]))  # an extract of one month
    moved = facts.withColumn("mes_referencia", F.when(late, F.lit(months[0])).otherwise(F.col("mes_referencia")))
    wh.load_attendance(moved)  # a known key in another month is still known
    assert keys(wh.table("ft_frequencia")) == keys(facts)


def test_surrogate_keys_are_found_for_enrollments_not_sessions(spark):
    t, wh = Catalog(spark, scale_dir("sf0.01")), w.Warehouse(spark, new_work_dir(spark, "test-keys"))
    wh.load_dimension("dim_aluno", w.student_extract(t, dt.date(2026, 6, 1)))
    wh.load_dimension("dim_turma", w.class_extract(t))
    facts = wh.keyed_attendance(t)
    plain = wh.with_keys(w.attendance_facts(t)).select(*facts.columns)
    by_student = lambda df: "hashpartitioning(nk_aluno" in df._jdf.queryExecution().executedPlan().toString()
    assert by_student(plain) and not by_student(facts)
    assert facts.count() == plain.count() > 0 and facts.exceptAll(plain).isEmpty()


def test_stored_keys_are_not_broadcast(spark):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    stored, batch = spark.range(100).toDF("nk"), spark.range(50, 150).toDF("nk")
    fresh = w.insert_if_absent(stored, batch, ["nk"])
    assert "Broadcast" not in plan(fresh) and {r[0] for r in fresh.collect()} == set(range(100, 150))


def test_students_are_not_broadcast_to_the_risk_mart(spark):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    facts = spark.sql("SELECT * FROM VALUES (1, 7, '2025-03', 1), (1, 7, '2025-03', 0), (2, 7, '2025-03', 1)"
                      " AS t(sk_aluno, sk_turma, mes_referencia, presente)")
    students = spark.sql("SELECT * FROM VALUES (1, 'A1', 'Ana', '8-10', 'Ativo'), (2, 'A2', 'Rui', '8-10', 'Ativo')"
                         " AS t(sk_aluno, codigo_aluno, nome_aluno, faixa_etaria, situacao_aluno)")
    classes = spark.sql("SELECT * FROM VALUES (7, 'T7', 'Manha'), (8, 'T8', 'Tarde') AS t(sk_turma, nome_turma, turno)")
    mart = marts.risk_rows(facts, students, classes, "sk", 75)
    assert plan(mart).count("BroadcastHashJoin") == 1  # the classes
    assert {(r["codigo_aluno"], r["total_aulas"], r["presencas"]) for r in mart.collect()} == {("A1", 2, 1), ("A2", 1, 1)}
