"""Validated loads against a row-by-row reading of their rules."""

import re

import pandas as pd
import pytest

from oficina.plans import loads
from oficina.session import new_work_dir
from oficina.sources.tables import Catalog
from tests import bruteforce as bf
from tests.conftest import scale_dir

ELEVEN = re.compile(r"[0-9]{11}")
MONTH = re.compile(r"[0-9]{4}-[0-9]{2}")


def expected(root, table, limit=40):
    rows = bf.read(root, table)
    if table == "tb_aluno":
        rows["raca_cor"] = rows["raca_cor"].where(rows["raca_cor"].notna(), "Nao declarada")
        rows["situacao_aluno"] = rows["situacao_aluno"].where(rows["situacao_aluno"].notna(), "ativo")
        checks = [
            ("nome", lambda r: bf.isnull(r["nome_aluno"]) or len(r["nome_aluno"]) > 60),
            ("cpf", lambda r: bf.cpf_reason(r["cpf_aluno"]) is not None),
            ("nis", lambda r: bf.isnull(r["nis_aluno"]) or not ELEVEN.fullmatch(r["nis_aluno"])),
            ("dominio", lambda r: not bf.in_domain(r["sexo"], ["Masculino", "Feminino"])
             or not bf.in_domain(r["raca_cor"], ["Branca", "Preta", "Parda", "Amarela", "Indigena",
                                                 "Nao declarada"])
             or not bf.in_domain(r["situacao_aluno"], ["ativo", "inativo", "transferido",
                                                       "concluido"])),
            ("idade", lambda r: bf.age(r["data_nascimento"]) is None
             or not 8 <= bf.age(r["data_nascimento"]) <= 14),
        ]
        repeats = [("cpf_repetido", lambda r: r["cpf_aluno"]),
                   ("nis_repetido", lambda r: r["nis_aluno"])]
        return bf.judge(rows, checks, repeats)
    if table == "tb_turma":
        rows["capacidade_max"] = rows["capacidade_max"].fillna(40)
        rows["status_turma"] = rows["status_turma"].where(rows["status_turma"].notna(), "ativa")
        checks = [
            ("turno", lambda r: not bf.in_domain(r["turno"], ["Manha", "Tarde"])),
            ("capacidade", lambda r: r["capacidade_max"] <= 0),
            ("faixa", lambda r: r["faixa_etaria_inicio"] < 8 or r["faixa_etaria_fim"] > 14),
            ("dominio", lambda r: not bf.in_domain(r["status_turma"], ["ativa", "encerrada"])),
        ]
        return bf.judge(rows, checks, [("nome_repetido",
                                        lambda r: (bf.fold(r["nome_turma"]), r["ano_letivo"]))])
    if table == "tb_frequencia":
        mats = bf.keys_of(root, "tb_matricula", "pk_matricula")
        grants = bf.keys_of(root, "tb_repasse", "pk_repasse")
        checks = [
            ("matricula", lambda r: r["fk_matricula"] not in mats),
            ("repasse", lambda r: not bf.isnull(r["fk_repasse"]) and r["fk_repasse"] not in grants),
            ("motivo", lambda r: not bf.isnull(r["motivo_falta"]) and len(r["motivo_falta"]) > 100),
        ]
        return bf.judge(rows, checks, [("repetida", lambda r: (r["fk_matricula"], r["data_aula"]))])
    if table == "tb_lista_espera":
        rows["status_espera"] = rows["status_espera"].where(rows["status_espera"].notna(),
                                                            "aguardando")
        students = bf.keys_of(root, "tb_aluno", "pk_aluno")
        classes = bf.keys_of(root, "tb_turma", "pk_turma")
        checks = [
            ("aluno", lambda r: r["fk_aluno"] not in students),
            ("turma", lambda r: r["fk_turma"] not in classes),
            ("dominio", lambda r: not bf.in_domain(r["status_espera"], ["aguardando", "chamado",
                                                                        "matriculado", "cancelado"])),
        ]

        def cap(r, state, accept=False):
            waiting = bf.fold(r["status_espera"]) == "aguardando"
            if accept:
                state["n"] = state.get("n", 0) + (1 if waiting else 0)
                return None
            return "lista_cheia" if waiting and state.get("n", 0) >= limit else None

        return bf.judge(rows, checks, [("repetida", lambda r: (r["fk_aluno"], r["fk_turma"]))], cap)
    if table == "tb_funcionario":
        rows["tipo_vinculo"] = rows["tipo_vinculo"].where(rows["tipo_vinculo"].notna(), "CLT")
        rows["status_funcionario"] = rows["status_funcionario"].where(
            rows["status_funcionario"].notna(), "ativo")
        roles = bf.keys_of(root, "tb_cargo", "pk_cargo")
        checks = [
            ("cpf", lambda r: bf.cpf_reason(r["cpf_funcionario"]) is not None),
            ("cargo", lambda r: r["fk_cargo"] not in roles),
            ("nome", lambda r: bf.isnull(r["nome_funcionario"]) or len(r["nome_funcionario"]) > 50),
            ("salario", lambda r: bf.isnull(r["salario"]) or r["salario"] <= 0),
            ("carga", lambda r: not bf.isnull(r["carga_horaria_semanal"])
             and r["carga_horaria_semanal"] <= 0),
            ("dominio", lambda r: not bf.in_domain(r["tipo_vinculo"], ["CLT", "Estatutario",
                                                                       "Voluntario"])
             or not bf.in_domain(r["status_funcionario"], ["ativo", "afastado", "desligado"])),
        ]
        return bf.judge(rows, checks, [("cpf_repetido", lambda r: r["cpf_funcionario"])])
    if table == "tb_repasse":
        programs = bf.keys_of(root, "tb_programa_social", "pk_programa")
        checks = [
            ("programa", lambda r: r["fk_programa"] not in programs),
            ("valor", lambda r: r["valor_repasse"] <= 0),
            ("mes", lambda r: not MONTH.fullmatch(r["mes_referencia"])),
        ]
        return bf.judge(rows, checks, [("repetido", lambda r: (r["fk_programa"], r["mes_referencia"]))])
    if table == "tb_gasto":
        grants = bf.keys_of(root, "tb_repasse", "pk_repasse")
        cats = bf.keys_of(root, "tb_categoria_gastos", "pk_categoria")
        checks = [
            ("repasse", lambda r: r["fk_repasse"] not in grants),
            ("categoria", lambda r: r["fk_categoria"] not in cats),
            ("valor", lambda r: r["valor_gasto"] <= 0),
            ("descricao", lambda r: not bf.isnull(r["descricao"]) and len(r["descricao"]) > 200),
        ]
        return bf.judge(rows, checks, [("nota_repetida", lambda r: None if bf.isnull(r["nota_fiscal"])
                                        else (r["fk_repasse"], bf.fold(r["nota_fiscal"])))])
    if table == "tb_pagamento_funcionario":
        rows["status_pagamento"] = rows["status_pagamento"].where(rows["status_pagamento"].notna(),
                                                                  "pendente")
        staff = bf.keys_of(root, "tb_funcionario", "pk_funcionario")
        grants = bf.keys_of(root, "tb_repasse", "pk_repasse")
        checks = [
            ("funcionario", lambda r: r["fk_funcionario"] not in staff),
            ("repasse", lambda r: r["fk_repasse"] not in grants),
            ("valor", lambda r: r["valor_pago"] <= 0),
            ("mes", lambda r: not MONTH.fullmatch(r["mes_referencia"])),
            ("dominio", lambda r: not bf.in_domain(r["status_pagamento"], ["pendente", "pago"])),
        ]
        return bf.judge(rows, checks, [("repetido",
                                        lambda r: (r["fk_funcionario"], r["mes_referencia"]))])
    raise KeyError(table)


TABLES = ["tb_aluno", "tb_turma", "tb_frequencia", "tb_lista_espera", "tb_funcionario",
          "tb_repasse", "tb_gasto", "tb_pagamento_funcionario"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", TABLES)
def test_load_matches_row_by_row(spark, table, sf):
    root = scale_dir(sf)
    got_df = loads.judged(Catalog(spark, root), table)
    pk = got_df.columns[0]
    got = {r[pk]: r["reject_reason"] for r in got_df.select(pk, "reject_reason").collect()}
    want = expected(root, table)
    assert len(got) == len(want)
    diff = {k: (got.get(k), v) for k, v in want.items() if got.get(k) != v}
    assert not diff, f"{len(diff)} differ, e.g. {list(diff.items())[:5]}"


@pytest.mark.parametrize("limit", [0, 5, 1000])
def test_waitlist_cap_limits(spark, limit):
    root = scale_dir("sf0.01")
    got_df = loads.judged(Catalog(spark, root), "tb_lista_espera", limit=limit)
    got = {r[0]: r[1] for r in got_df.select("pk_lista_espera", "reject_reason").collect()}
    assert got == expected(root, "tb_lista_espera", limit=limit)


def test_load_writes_snapshot_and_quarantine(spark):
    out = loads.load_grants(spark, scale_dir("sf0.01"))
    rows = out.collect()
    assert sum(r["reject_reason"] is not None for r in rows) >= 1
    assert len(rows) == len({r["pk_repasse"] for r in rows})


@pytest.mark.parametrize("table", TABLES)
def test_loads_into_a_table_follow_each_other(spark, table):
    """Two extracts in order of arrival end where one load does; the same extract again adds nothing."""
    root = scale_dir("odd")
    t, target = Catalog(spark, root), new_work_dir(spark, "test-into")
    pk = t.raw(table).columns[0]
    half = t.raw(table).approxQuantile(pk, [0.5], 0.0)[0]
    middle = t.raw(table).where(f"{pk} <= {half}").agg({"data_criacao": "max"}).first()[0]
    early = t.with_tables(**{table: t.raw(table).where(t.raw(table)["data_criacao"] <= middle)})
    reasons = lambda df: {r[0]: r[1] for r in df.select(pk, "reject_reason").collect()}
    loads.load_into(early, table, target)
    assert reasons(loads.load_into(t, table, target)) == expected(root, table)
    again = loads.load_into(t, table, target)
    assert again.count() == t[table].count() and reasons(again) == expected(root, table)


def test_stored_rows_come_first(spark):
    """A row sent later is a repeat, even if it is stamped earlier; a refused row is taken once its parent is there."""
    t, target = Catalog(spark, scale_dir("sf0.01")), new_work_dir(spark, "test-into")
    one = t["tb_frequencia"].where("fk_repasse is null and motivo_falta is null").join(t["tb_matricula"].selectExpr("pk_matricula fk_matricula"), "fk_matricula", "left_semi") \
        .select(*t.raw("tb_frequencia").columns).orderBy("pk_frequencia").limit(1)
    twin = one.selectExpr("pk_frequencia + 1000000000 pk_frequencia", "* except (pk_frequencia, data_criacao)",
                          "data_criacao - interval 9 days data_criacao").select(*one.columns)
    orphan = t.with_tables(tb_frequencia=one, tb_matricula=t.raw("tb_matricula").limit(0))
    assert [r["reject_reason"] for r in loads.load_into(orphan, "tb_frequencia", target).collect()] == ["matricula"]
    assert [r["reject_reason"] for r in loads.load_into(t.with_tables(tb_frequencia=one), "tb_frequencia", target).collect()] == [None]
    last = loads.load_into(t.with_tables(tb_frequencia=twin), "tb_frequencia", target).orderBy("pk_frequencia").collect()
    assert [r["reject_reason"] for r in last] == [None, "repetida"]
