"""Status history, cohorts and training data against reference statements, however rows arrive."""

import datetime as dt

import pytest

from oficina.plans import enrolled_periods as ep, marts, risk_refresh
from oficina.session import new_work_dir
from oficina.sources.tables import Catalog
from tests.compare import assert_same_rows, normalized, sort_key
from tests.conftest import scale_dir

CASES = [(ep.student_status_history, ep.STUDENT_STATUS_HISTORY_SQL), (ep.cohort_retention, ep.COHORT_RETENTION_SQL),
         (ep.dropout_training_table, ep.DROPOUT_TRAINING_TABLE_SQL)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, duck, fn, sql, sf):
    root = scale_dir(sf)
    assert_same_rows(fn(spark, root), duck(root), sql)


def rows(df):
    return sorted(normalized(df.collect()), key=sort_key)


@pytest.mark.parametrize("corte", [dt.date(2024, 3, 5), dt.date(2030, 1, 1)])
def test_history_does_not_depend_on_the_loads(spark, corte):
    root = scale_dir("sf0.001")
    assert rows(ep.student_status_history(spark, root, corte)) == rows(ep.student_status_history(spark, root, dt.date(2000, 1, 1)))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_refreshed_mart_equals_a_full_build(spark, sf):
    root, since = scale_dir(sf), dt.date(2026, 1, 1)
    t, target = Catalog(spark, root), new_work_dir(spark, "test-mart")
    early = t.with_tables(**{x: t.raw(x).where(f"data_criacao < '{since}'") for x in risk_refresh.SOURCES})
    risk_refresh.refresh_mart(spark, early, target)
    before = risk_refresh.stored_mart(spark, target)
    months = {r[0]: r for r in risk_refresh.refresh_mart(spark, t, target, since).collect()}
    after, full = risk_refresh.stored_mart(spark, target), marts.dropout_risk_mart(spark, root)
    assert rows(after.select(*full.columns)) == rows(full)

    def totals(df):
        out = {}
        for r in df.select("mes_referencia", "total_aulas", "fl_risco_evasao").collect():
            n, risk = out.get(r[0], (0, 0))
            out[r[0]] = (n + r[1], risk + r[2])
        return out

    old, new = totals(before), totals(after)
    want = {m: (m, old.get(m, (0, 0))[0], new[m][0], old.get(m, (0, 0))[1], new[m][1]) for m in new if new[m][0] > old.get(m, (0, 0))[0]}
    assert {m: tuple(r) for m, r in months.items()} == want and want
    assert len(want) < len(new) or sf == "odd"
    assert risk_refresh.refresh_mart(spark, t, target, since).count() == 0
