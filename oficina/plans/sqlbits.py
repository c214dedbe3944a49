"""Fragments for the DuckDB reference statements that accompany the jobs.

The statements state each job's result independently of its Spark plan; tests run
them over the same Parquet tables and compare.
"""

AS_OF_KEY = 20260601


def fold(x: str) -> str:
    """Case-, accent- and trailing-space-insensitive form of a text column."""
    return f"rtrim(lower(strip_accents({x})), ' ')"


def age(birth: str, as_of_key: int = AS_OF_KEY) -> str:
    """Completed years from ``birth`` to the date with key ``as_of_key``."""
    return (f"CAST(floor(({as_of_key} - CAST(strftime({birth}, '%Y%m%d') AS INTEGER)) / 10000)"
            f" AS INTEGER)")


def tenths(p: str, n: str) -> str:
    """``round(100 * p / n, 1)`` half up as an integer count of tenths (p, n >= 0)."""
    return f"((2000 * ({p}) + ({n})) // (2 * ({n})))"


def rate(p: str, n: str) -> str:
    return f"CAST({tenths(p, n)} / 10 AS DECIMAL(4, 1))"


def code(pk: str) -> str:
    s = f"CAST({pk} AS VARCHAR)"
    return f"('CA' || CASE WHEN length({s}) >= 6 THEN {s} ELSE lpad({s}, 6, '0') END)"


DISTINCT = {name: f"(SELECT DISTINCT * FROM {name})" for name in [
    "tb_cargo", "tb_programa_social", "tb_categoria_gastos", "tb_repasse", "tb_turma", "tb_aluno",
    "tb_matricula", "tb_frequencia", "tb_lista_espera", "tb_funcionario",
    "tb_pagamento_funcionario", "tb_gasto"]}


def round_div(num: str, den: str, digits: int) -> str:
    """``num / den`` rounded half away from zero to ``digits`` decimals; num and den integral."""
    scale = 10 ** digits
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * sign({den}) * "
            f"((2 * abs(CAST({num} AS HUGEINT)) * {scale} + abs({den})) // (2 * abs({den}))) / {scale}"
            f" END)")


# The facts of the warehouse as plain statements over the operational tables.
FACTS = f"""
cal AS (SELECT DATE '2020-01-01' AS lo, DATE '2030-12-31' AS hi),
ea AS (SELECT DISTINCT * FROM tb_aluno), et AS (SELECT DISTINCT * FROM tb_turma),
em AS (SELECT DISTINCT * FROM tb_matricula WHERE fk_aluno IN (SELECT pk_aluno FROM tb_aluno)
       AND fk_turma IN (SELECT pk_turma FROM tb_turma)),
grant_prog AS (SELECT r.pk_repasse, r.fk_programa, r.mes_referencia FROM (SELECT DISTINCT * FROM tb_repasse) r
               WHERE r.fk_programa IN (SELECT pk_programa FROM tb_programa_social)),
f_exp AS (
  SELECT g.pk_gasto AS nk_movimento, 'gasto' AS tipo_movimento, g.fk_repasse AS nk_repasse,
         gp.fk_programa AS nk_programa, g.fk_categoria AS nk_categoria,
         CAST(NULL AS BIGINT) AS nk_funcionario,
         CAST(strftime(g.data_gasto, '%Y%m%d') AS INTEGER) AS sk_tempo,
         CAST(g.valor_gasto AS DECIMAL(12, 2)) AS valor_movimento, gp.mes_referencia
  FROM (SELECT DISTINCT * FROM tb_gasto) g JOIN grant_prog gp ON g.fk_repasse = gp.pk_repasse, cal
  WHERE g.fk_categoria IN (SELECT pk_categoria FROM tb_categoria_gastos)
    AND g.data_gasto BETWEEN cal.lo AND cal.hi),
f_pay AS (
  SELECT p.pk_pagamento AS nk_movimento, 'pagamento' AS tipo_movimento, p.fk_repasse AS nk_repasse,
         gp.fk_programa AS nk_programa,
         (SELECT min(pk_categoria) FROM tb_categoria_gastos
          WHERE nome_categoria = 'Pagamento de Pessoal') AS nk_categoria,
         p.fk_funcionario AS nk_funcionario,
         CAST(strftime(p.data_pagamento, '%Y%m%d') AS INTEGER) AS sk_tempo,
         CAST(p.valor_pago AS DECIMAL(12, 2)) AS valor_movimento, p.mes_referencia
  FROM (SELECT DISTINCT * FROM tb_pagamento_funcionario) p
  JOIN grant_prog gp ON p.fk_repasse = gp.pk_repasse, cal
  WHERE p.fk_funcionario IN (SELECT pk_funcionario FROM tb_funcionario
                             WHERE fk_cargo IN (SELECT pk_cargo FROM tb_cargo))
    AND p.data_pagamento BETWEEN cal.lo AND cal.hi
    AND EXISTS (SELECT 1 FROM tb_categoria_gastos WHERE nome_categoria = 'Pagamento de Pessoal')),
f_money AS (SELECT * FROM f_exp UNION ALL SELECT * FROM f_pay),
f_enr AS (
  SELECT m.pk_matricula AS nk_matricula, m.fk_aluno AS nk_aluno, m.fk_turma AS nk_turma,
         CAST(strftime(m.data_matricula, '%Y%m%d') AS INTEGER) AS sk_tempo_inicio,
         CAST(strftime(m.data_encerramento, '%Y%m%d') AS INTEGER) AS sk_tempo_fim,
         m.situacao_matricula,
         CAST(coalesce(m.data_encerramento, DATE '2026-06-01') - m.data_matricula AS INTEGER)
           AS dias_matriculado,
         CASE WHEN {fold('m.situacao_matricula')} = 'cancelada' THEN 1 ELSE 0 END AS fl_cancelada,
         CASE WHEN {fold('m.situacao_matricula')} = 'concluida' THEN 1 ELSE 0 END AS fl_concluida,
         CASE WHEN {fold('m.situacao_matricula')} = 'ativa' THEN 1 ELSE 0 END AS fl_ativa
  FROM em m, cal
  WHERE m.data_matricula BETWEEN cal.lo AND cal.hi
    AND (m.data_encerramento IS NULL OR m.data_encerramento BETWEEN cal.lo AND cal.hi)),
f_att AS (
  SELECT f.pk_frequencia AS nk_frequencia, f.fk_matricula AS nk_matricula, m.fk_aluno AS nk_aluno,
         m.fk_turma AS nk_turma, CAST(strftime(f.data_aula, '%Y%m%d') AS INTEGER) AS sk_tempo,
         CASE WHEN f.presente THEN 1 ELSE 0 END AS presente,
         CASE WHEN f.presente THEN 0 ELSE 1 END AS ausente, f.motivo_falta,
         strftime(f.data_aula, '%Y-%m') AS mes_referencia
  FROM (SELECT DISTINCT * FROM tb_frequencia) f
  JOIN (SELECT DISTINCT pk_matricula, fk_aluno, fk_turma FROM em) m ON f.fk_matricula = m.pk_matricula, cal
  WHERE f.data_aula BETWEEN cal.lo AND cal.hi)
"""
