"""Quality checks against reference statements and row-by-row readings."""

import pytest

from oficina.plans import quality as q
from tests import bruteforce as bf
from tests.compare import assert_same_rows
from tests.conftest import scale_dir

CASES = [
    (q.validate_tax_ids, q.VALIDATE_TAX_IDS_SQL),
    (q.check_constraints, q.CHECK_CONSTRAINTS_SQL),
    (q.check_foreign_keys, q.CHECK_FOREIGN_KEYS_SQL),
    (q.check_domains, q.CHECK_DOMAINS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_matches_reference(spark, duck, fn, sql, sf):
    root = scale_dir(sf)
    assert_same_rows(fn(spark, root), duck(root), sql)


def test_unique_keys_matches_reference(spark, duck):
    root = scale_dir("odd")
    assert_same_rows(q.check_unique_keys(spark, root), duck(root), q.CHECK_UNIQUE_KEYS_SQL)


def test_cpf_rule_examples(spark):
    # Made-up identifiers for the test: a valid number, a bad check digit, repeated digits.
    rows = [("52998224725",), ("52998224726",), ("11111111111",), ("12345678909",), ("5299822472",),
            (" 52998224725",), ("52998224725\n",), (None,)]
    from oficina.functions.ids import cpf_reason
    df = spark.createDataFrame(rows, "c string")
    got = [r[0] for r in df.select(cpf_reason("c")).collect()]
    assert got == [None, "digito", "repetido", "repetido", "formato", "formato", "formato", "nulo"]
    assert [bf.cpf_reason(r[0]) for r in rows] == got


def test_quality_report_lists_every_rule(spark):
    root = scale_dir("sf0.01")
    rows = q.data_quality_report(spark, root).collect()
    from oficina.plans import loads
    expected = sum(len((loads.student_rules() if t == "tb_aluno" else loads.RULES[t]()).reasons)
                   for t in q.REPORTED_LOADS) + 1
    assert {r["tabela"] for r in rows} == set(q.REPORTED_LOADS)
    assert len(rows) == expected
    by = {(r["tabela"], r["regra"]): r for r in rows}
    assert by[("tb_frequencia", "repetida")]["linhas"] > 0
    assert all((r["linhas"] == 0) == (r["amostra_pk"] is None) for r in rows)
