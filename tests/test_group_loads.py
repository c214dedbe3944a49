"""Loads of lookups, families, staff links, alerts and invoices against a row-by-row reading."""

import re

import pytest

from oficina.plans import loads
from tests import bruteforce as bf
from tests.conftest import scale_dir

KIN = ["Pai", "Mae", "Avo", "Ava", "Tio", "Tia", "Padrasto", "Madrasta", "Tutor", "Responsavel Legal", "Outro"]
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")
PHONE = re.compile(r"\([0-9]{2}\) [0-9]{4,5}-[0-9]{4}")


def long(r, column, most):
    return not bf.isnull(r[column]) and len(r[column]) > most


def bad_contact(r):
    pattern = {"email": EMAIL, "telefone": PHONE}.get(bf.fold(r["tipo_contato"]))
    return bf.isnull(r["valor_contato"]) or pattern is None or not pattern.fullmatch(r["valor_contato"])


def register(root, table):
    rows = bf.read(root, "tb_registro")
    return rows[rows["tabela"] == table].reset_index(drop=True)


def want_families(root):
    students = bf.keys_of(root, "tb_aluno", "pk_aluno")
    out = {"tb_responsavel": bf.judge(bf.read(root, "tb_responsavel"), [
        ("cpf", lambda r: bf.cpf_reason(r["cpf_responsavel"]) is not None), ("nome", lambda r: long(r, "nome_responsavel", 120)),
    ], [("repetida", lambda r: r["cpf_responsavel"])])}
    known = {k for k, reason in out["tb_responsavel"].items() if reason is None}
    guardian = ("responsavel", lambda r: r["fk_responsavel"] not in known)
    out["tb_contato_responsavel"] = bf.judge(register(root, "tb_contato_responsavel"), [guardian, ("contato", bad_contact)],
                                             [("repetida", lambda r: (r["fk_responsavel"], bf.fold(r["valor_contato"])))])
    out["tb_aluno_responsavel"] = bf.judge(register(root, "tb_aluno_responsavel"), [
        ("aluno", lambda r: r["fk_aluno"] not in students), guardian,
        ("dominio", lambda r: not bf.in_domain(r["parentesco"], KIN)),
    ], [("repetida", lambda r: (r["fk_aluno"], r["fk_responsavel"]))])
    out["tb_vinculo_familiar"] = bf.judge(register(root, "tb_vinculo_familiar"), [
        ("mesmo_aluno", lambda r: r["fk_aluno_1"] == r["fk_aluno_2"]),
        ("aluno", lambda r: not {r["fk_aluno_1"], r["fk_aluno_2"]} <= students),
        ("dominio", lambda r: not bf.isnull(r["tipo_vinculo"]) and not bf.in_domain(r["tipo_vinculo"], ["irmao", "gemeo", "primo", "outro"])),
    ], [("repetida", lambda r: (r["fk_aluno_1"], r["fk_aluno_2"]))])
    return out


def want_staff_alerts_invoices(root):
    staff = bf.keys_of(root, "tb_funcionario", "pk_funcionario")
    classes, students = bf.keys_of(root, "tb_turma", "pk_turma"), bf.keys_of(root, "tb_aluno", "pk_aluno")
    categories = bf.keys_of(root, "tb_categoria_gastos", "pk_categoria")
    worker = ("funcionario", lambda r: r["fk_funcionario"] not in staff)
    return {
        "tb_contato_funcionario": bf.judge(register(root, "tb_contato_funcionario"), [worker, ("contato", bad_contact)],
                                           [("repetida", lambda r: (r["fk_funcionario"], bf.fold(r["valor_contato"])))]),
        "tb_professor_turma": bf.judge(register(root, "tb_professor_turma"), [worker, ("turma", lambda r: r["fk_turma"] not in classes)],
                                       [("repetida", lambda r: (r["fk_funcionario"], r["fk_turma"]))]),
        "tb_alerta": bf.judge(bf.read(root, "tb_alerta"), [
            worker, ("aluno", lambda r: r["fk_aluno"] not in students),
            ("dominio", lambda r: not (bf.in_domain(r["tipo_alerta"], ["Frequencia Critica", "Vulnerabilidade", "Evasao Iminente"])
                                       and bf.in_domain(r["nivel_risco"], ["Baixo", "Medio", "Alto", "Critico"])
                                       and bf.in_domain(r["status_alerta"], ["Aberto", "Em Acompanhamento", "Resolvido"]))),
            ("descricao", lambda r: long(r, "descricao_alerta", 200)),
        ], [("repetida", lambda r: (r["fk_aluno"], bf.fold(r["tipo_alerta"]), r["data_alerta"]))]),
        "tb_fatura": bf.judge(bf.read(root, "tb_fatura"), [
            ("categoria", lambda r: r["fk_categoria"] not in categories), ("valor", lambda r: r["valor_fatura"] <= 0),
            ("dominio", lambda r: not bf.in_domain(r["status_fatura"], ["pendente", "paga", "vencida"])),
            ("descricao", lambda r: long(r, "descricao", 200)),
        ], [("repetida", lambda r: (r["fk_categoria"], bf.fold(r["descricao"]), r["data_vencimento"]))]),
    }


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("load,expected", [(loads.load_families, want_families),
                                           (loads.load_staff_alerts_invoices, want_staff_alerts_invoices)])
def test_load_matches_row_by_row(spark, load, expected, sf):
    root = scale_dir(sf)
    rows = load(spark, root).collect()
    want = {(table, pk): reason for table, found in expected(root).items() for pk, reason in found.items()}
    assert {(r["tabela"], r["pk"]): r["reject_reason"] for r in rows} == want and len(rows) == len(want)


def test_lookups(spark, tmp_path):
    # Made-up rows after the stored ones: a role without hours, a name written differently, a long text.
    import datetime as dt
    root, now = scale_dir("sf0.01"), dt.datetime(2027, 1, 1)
    assert {r["reject_reason"] for r in loads.load_lookups(spark, root).collect()} == {None}
    for table in ("tb_cargo", "tb_programa_social", "tb_categoria_gastos"):
        rows = spark.read.parquet(f"{root}/{table}.parquet")
        extra = {"tb_cargo": [(901, "Vigia", None, 0, now), (902, "PROFESSORA ", None, 20, now), (903, "x" * 31, None, 0, now)],
                 "tb_programa_social": [(904, "Novo", "y" * 201, now)], "tb_categoria_gastos": []}[table]
        rows.unionByName(spark.createDataFrame(extra, rows.schema)).write.parquet(f"{tmp_path}/{table}.parquet")
    found = {r["pk"]: r["reject_reason"] for r in loads.load_lookups(spark, str(tmp_path)).where("pk > 900").collect()}
    assert found == {901: "carga", 902: "nome_repetido", 903: "nome", 904: "descricao"}
