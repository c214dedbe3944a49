"""Enrollment and waitlist rules against row-by-row readings of the rules."""

import datetime as dt

import pandas as pd
import pytest

from oficina.plans import rules
from oficina.sources.tables import Catalog
from tests import bruteforce as bf
from tests.conftest import scale_dir

AS_OF = dt.date(2026, 6, 1)


def requests(root):
    m = bf.read(root, "tb_matricula")
    return m[m["situacao_matricula"].map(bf.fold) == "ativa"].reset_index(drop=True)


def students(root):
    a = pd.read_parquet(f"{root}/tb_aluno.parquet").drop_duplicates()
    return {r.pk_aluno: bf.age(r.data_nascimento) for r in a.itertuples()}


def classes(root):
    c = pd.read_parquet(f"{root}/tb_turma.parquet").drop_duplicates()
    return {r.pk_turma: r for r in c.itertuples()}


def band_fails(age, cls):
    if age is None or cls is None:
        return False
    start, end = cls.faixa_etaria_inicio, cls.faixa_etaria_fim
    if pd.isna(start) or pd.isna(end):
        return False
    if end == 14:
        return age < start or age > 14
    return age < start or age >= end


def queued(root):
    w = pd.read_parquet(f"{root}/tb_lista_espera.parquet").drop_duplicates()
    return set(w[w["status_espera"].map(bf.fold) == "aguardando"]["fk_turma"])


def active_staff(root):
    f = pd.read_parquet(f"{root}/tb_funcionario.parquet").drop_duplicates()
    return int((f["status_funcionario"].map(bf.fold) == "ativo").sum())


def expected_admission(root, limit=200):
    ages, cls, q, staff = students(root), classes(root), queued(root), active_staff(root)
    acc_students, per_class, total, out = set(), {}, 0, {}
    for r in requests(root).itertuples():
        c = cls.get(r.fk_turma)
        cap = None if c is None or pd.isna(c.capacidade_max) else c.capacidade_max
        if r.fk_aluno in acc_students:
            reason = "ja_ativa"
        elif band_fails(ages.get(r.fk_aluno), c):
            reason = "faixa"
        elif cap is not None and per_class.get(r.fk_turma, 0) >= cap:
            reason = "turma_cheia"
        elif total + staff + 1 > limit:
            reason = "limite"
        elif r.fk_turma in q:
            reason = "fila"
        else:
            reason = None
            acc_students.add(r.fk_aluno)
            per_class[r.fk_turma] = per_class.get(r.fk_turma, 0) + 1
            total += 1
        out[r.pk_matricula] = reason
    return out


def as_dict(df, key="pk_matricula"):
    return {r[0]: r[1] for r in df.select(key, "reject_reason").collect()}


@pytest.mark.parametrize("limit", [200, 100000, 0])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_admission_matches_sequential(spark, sf, limit):
    root = scale_dir(sf)
    got = as_dict(rules.admission(Catalog(spark, root), limit=limit))
    want = expected_admission(root, limit)
    diff = {k: (got.get(k), v) for k, v in want.items() if got.get(k) != v}
    assert len(got) == len(want) and not diff, list(diff.items())[:5]


def test_admission_laws(spark):
    root = scale_dir("sf0.01")
    t = Catalog(spark, root)
    judged = rules.admission(t, limit=100000).toPandas()
    ok = judged[judged["reject_reason"].isna()]
    assert ok["fk_aluno"].is_unique
    caps = {k: v.capacidade_max for k, v in classes(root).items()}
    for turma, n in ok.groupby("fk_turma").size().items():
        assert caps.get(turma) is None or pd.isna(caps[turma]) or n <= caps[turma]


def test_single_screens(spark):
    root = scale_dir("sf0.01")
    req = requests(root)
    ages, cls, q, staff = students(root), classes(root), queued(root), active_staff(root)
    seen, want_single = set(), {}
    for r in req.itertuples():
        want_single[r.pk_matricula] = "ja_ativa" if r.fk_aluno in seen else None
        seen.add(r.fk_aluno)
    assert as_dict(rules.screen_single_active(spark, root)) == want_single
    want_band = {r.pk_matricula: "faixa" if band_fails(ages.get(r.fk_aluno), cls.get(r.fk_turma))
                 else None for r in req.itertuples()}
    assert as_dict(rules.screen_age_band(spark, root)) == want_band
    counts, want_cap = {}, {}
    for r in req.itertuples():
        c = cls.get(r.fk_turma)
        cap = None if c is None or pd.isna(c.capacidade_max) else c.capacidade_max
        n = counts.get(r.fk_turma, 0)
        want_cap[r.pk_matricula] = "turma_cheia" if cap is not None and n >= cap else None
        counts[r.fk_turma] = n + 1
    assert as_dict(rules.screen_class_capacity(spark, root)) == want_cap
    room = max(0, 200 - staff)
    want_head = {r.pk_matricula: None if i < room else "limite" for i, r in enumerate(req.itertuples())}
    assert as_dict(rules.screen_headcount(spark, root)) == want_head
    want_fila = {r.pk_matricula: "fila" if r.fk_turma in q else None for r in req.itertuples()}
    assert as_dict(rules.screen_queue_jumping(spark, root)) == want_fila


def test_waitlist_cap_and_age(spark):
    root = scale_dir("sf0.01")
    w = bf.read(root, "tb_lista_espera")
    w = w[w["status_espera"].map(bf.fold) == "aguardando"]
    want = {r.pk_lista_espera: None if i < 40 else "lista_cheia" for i, r in enumerate(w.itertuples())}
    assert as_dict(rules.screen_waitlist_cap(spark, root), "pk_lista_espera") == want
    ages = students(root)
    got = {r[0]: (r[1], r[2]) for r in rules.screen_student_age(spark, root).collect()}
    assert got == {k: (v, "idade" if v is not None and (v < 8 or v > 14) else None)
                   for k, v in ages.items()}


def expected_promotion(root, closures):
    """Closures processed one at a time, each seeing the changes of the earlier ones."""
    ages = students(root)
    cls = classes(root)
    m = pd.read_parquet(f"{root}/tb_matricula.parquet").drop_duplicates()
    active = m[m["situacao_matricula"].map(bf.fold) == "ativa"].groupby("fk_turma").size().to_dict()
    w = pd.read_parquet(f"{root}/tb_lista_espera.parquet").drop_duplicates()
    status = {r.pk_lista_espera: bf.fold(r.status_espera) for r in w.itertuples()}
    targets = {}
    for band in [(8, 10), (10, 12), (12, 14)]:
        cands = sorted(k for k, c in cls.items() if bf.fold(c.status_turma) == "ativa"
                       and (c.faixa_etaria_inicio, c.faixa_etaria_fim) == band)
        targets[band] = cands[0] if cands else None
    out = {}
    for c in closures.itertuples():
        queue = w[(w["fk_turma"] == c.fk_turma)]
        queue = queue[[status[p] == "aguardando" for p in queue["pk_lista_espera"]]]
        if queue.empty:
            out[c.pk_matricula] = (None, "fila_vazia", None)
            continue
        e = queue.sort_values(["data_solicitacao", "pk_lista_espera"], ascending=False).iloc[0]
        age = ages.get(e.fk_aluno)
        band = None if age is None else (8, 10) if 8 <= age <= 9 else (10, 12) if 10 <= age <= 11 \
            else (12, 14) if 12 <= age <= 14 else None
        dest = targets.get(band) if band else None
        if dest is None:
            status[e.pk_lista_espera] = "cancelado"
            out[c.pk_matricula] = (e.pk_lista_espera, "cancelado", None)
        else:
            cap = cls[dest].capacidade_max
            if not pd.isna(cap) and active.get(dest, 0) < cap:
                active[dest] = active.get(dest, 0) + 1
                status[e.pk_lista_espera] = "matriculado"
                out[c.pk_matricula] = (e.pk_lista_espera, "matriculado", dest)
            else:
                out[c.pk_matricula] = (e.pk_lista_espera, "sem_vaga", dest)
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("days", [30, 400])
def test_promotion_matches_sequential(spark, sf, days):
    root = scale_dir(sf)
    t = Catalog(spark, root)
    clo = rules.recent_cancellations(t, AS_OF, days)
    got = {r[0]: (r[1], r[2], r[3]) for r in
           rules.promotion(t, clo, AS_OF).select("pk_matricula", "pk_lista_espera", "acao",
                                                 "pk_turma_destino").collect()}
    pdf = clo.toPandas().sort_values(["data_encerramento", "pk_matricula"])
    want = expected_promotion(root, pdf)
    diff = {k: (got.get(k), v) for k, v in want.items() if got.get(k) != v}
    assert len(got) == len(want) and not diff, list(diff.items())[:5]


def test_only_enrollments_trigger_waitlist_actions(spark):
    rows = rules.daily_age_out(spark, scale_dir("sf0.01")).collect()
    assert any(r["acao"] for r in rows)
    assert all(r["acao"] is None for r in rows if r["tabela"] != "tb_matricula")
    assert len({(r["tabela"], r["pk"]) for r in rows}) == len(rows)


def test_close_aged_out_is_idempotent(spark):
    root = scale_dir("sf0.01")
    t = Catalog(spark, root)
    changes = rules.aged_out_changes(t, AS_OF)
    assert changes.count() > 0
    after = rules.apply_age_out(t, changes)
    assert rules.aged_out_changes(after, AS_OF).count() == 0


SCREENS = [
    (rules.screen_student_age, rules.SCREEN_STUDENT_AGE_SQL),
    (rules.screen_single_active, rules.SCREEN_SINGLE_ACTIVE_SQL),
    (rules.screen_age_band, rules.SCREEN_AGE_BAND_SQL),
    (rules.screen_class_capacity, rules.SCREEN_CLASS_CAPACITY_SQL),
    (rules.screen_headcount, rules.SCREEN_HEADCOUNT_SQL),
    (rules.screen_queue_jumping, rules.SCREEN_QUEUE_JUMPING_SQL),
    (rules.screen_waitlist_cap, rules.SCREEN_WAITLIST_CAP_SQL),
    (rules.close_aged_out, rules.CLOSE_AGED_OUT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", SCREENS, ids=[s[0].__name__ for s in SCREENS])
def test_screens_match_reference(spark, duck, fn, sql, sf):
    from tests.compare import assert_same_rows
    root = scale_dir(sf)
    assert_same_rows(fn(spark, root), duck(root), sql)
