"""Reports over guardians, contacts, family links, class-teacher links, alerts and invoices.

Links entered twice under different keys count once, and a guardian with several main
phones is shown with the one recorded first.  References that find no parent row leave
their row out.  Each report has a DuckDB reference statement named ``<REPORT>_SQL``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.functions.dates import age_years, in_month
from oficina.functions.ids import contact_ok
from oficina.functions.numeric import round_ratio
from oficina.functions.text import fold, is_word, student_code
from oficina.plans.sqlbits import age, code, rate
from oficina.plans.sqlbits import fold as sfold
from oficina.schema import NIVEL_RISCO_SEVERITY
from oficina.sources.tables import Catalog

AS_OF = dt.date(2026, 6, 1)
MONTH = "2025-03"


def _parents(t: Catalog, table: str, key: str, *columns: str) -> DataFrame:
    """``columns`` of a parent table, its primary key renamed to the reference ``key``."""
    rows = t.rows(table, *columns)
    return rows.withColumnRenamed(rows.columns[0], key)


def _guardian_links(t: Catalog) -> DataFrame:
    """One row per student and guardian: the link recorded first."""
    first = F.min_by(F.struct("parentesco", "responsavel_legal"), F.struct("data_criacao", "pk_registro"))
    return t["tb_aluno_responsavel"].groupBy("fk_aluno", "fk_responsavel").agg(first.alias("_l")) \
        .select("fk_aluno", "fk_responsavel", "_l.*")


def _main_phones(t: Catalog) -> DataFrame:
    """The main phone of each guardian who has one."""
    return t["tb_contato_responsavel"] \
        .where(is_word("tipo_contato", "telefone") & F.col("principal") & F.col("valor_contato").isNotNull()) \
        .groupBy("fk_responsavel").agg(F.min_by("valor_contato", F.struct("data_criacao", "pk_registro"))
                                       .alias("telefone"))


def _active(t: Catalog, *columns: str) -> DataFrame:
    return t.rows("tb_matricula", *columns, "situacao_matricula") \
        .where(is_word("situacao_matricula", "ativa")).drop("situacao_matricula")


def student_guardians(spark: SparkSession, root: str) -> DataFrame:
    """Every student-guardian pair with kinship, legal flag and main phone (null if none)."""
    t = Catalog(spark, root)
    return _guardian_links(t).join(_parents(t, "tb_aluno", "fk_aluno", "nome_aluno"), "fk_aluno") \
        .join(_parents(t, "tb_responsavel", "fk_responsavel", "nome_responsavel"), "fk_responsavel") \
        .join(_main_phones(t), "fk_responsavel", "left") \
        .select("fk_aluno", "nome_aluno", "fk_responsavel", "nome_responsavel", "parentesco",
                "responsavel_legal", "telefone")


def guardians_of_many(spark: SparkSession, root: str) -> DataFrame:
    """Guardians linked to more than one student, with the number of students."""
    t = Catalog(spark, root)
    counts = _guardian_links(t).join(_parents(t, "tb_aluno", "fk_aluno"), "fk_aluno", "left_semi") \
        .groupBy(F.col("fk_responsavel").alias("pk_responsavel")).agg(F.count("*").alias("qtd_alunos"))
    return counts.where("qtd_alunos > 1").join(t.rows("tb_responsavel", "nome_responsavel"), "pk_responsavel") \
        .select("pk_responsavel", "nome_responsavel", "qtd_alunos")


def family_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Both students' names for each family link, of any link type."""
    t = Catalog(spark, root)
    links = t["tb_vinculo_familiar"]
    for side in ("1", "2"):
        names = _parents(t, "tb_aluno", f"fk_aluno_{side}", "nome_aluno")
        links = links.join(names.withColumnRenamed("nome_aluno", f"aluno_{side}"), f"fk_aluno_{side}")
    return links.select(F.col("pk_registro").alias("pk_vinculo"), "aluno_1", "aluno_2", "tipo_vinculo")


def screen_family_links(spark: SparkSession, root: str) -> DataFrame:
    """Rejects a link from a student to the same student; links both ways may coexist."""
    same = F.col("fk_aluno_1") == F.col("fk_aluno_2")
    return Catalog(spark, root)["tb_vinculo_familiar"].select(
        F.col("pk_registro").alias("pk_vinculo"), "fk_aluno_1", "fk_aluno_2",
        F.when(same, F.lit("mesmo_aluno")).alias("reject_reason"))


def validate_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Guardian and staff e-mails and phones checked against their patterns."""
    t = Catalog(spark, root)

    def checked(table: str, owner: str) -> DataFrame:
        return t[table].select(F.lit(table).alias("tabela"), F.col("pk_registro").alias("pk"),
                               F.col(owner).alias("dono"), "tipo_contato", "valor_contato",
                               contact_ok().alias("valido"))

    return checked("tb_contato_responsavel", "fk_responsavel").unionByName(
        checked("tb_contato_funcionario", "fk_funcionario"))


def _class_staff(t: Catalog) -> DataFrame:
    """Each class with each of its staff members once, and their name and role."""
    roles = _parents(t, "tb_cargo", "fk_cargo", "nome_cargo")
    staff = _parents(t, "tb_funcionario", "fk_funcionario", "nome_funcionario", "fk_cargo").join(roles, "fk_cargo", "left")
    return t["tb_professor_turma"].select("fk_turma", "fk_funcionario").distinct().join(staff, "fk_funcionario") \
        .select("fk_turma", "fk_funcionario", "nome_funcionario", "nome_cargo")


def student_teachers(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                     role: str = "Professora") -> DataFrame:
    """Active enrollments, one row per staff member of the class; the name only for ``role``."""
    t = Catalog(spark, root)
    students = _parents(t, "tb_aluno", "fk_aluno", "nome_aluno", "data_nascimento")
    return _active(t, "fk_aluno", "fk_turma").join(students, "fk_aluno") \
        .join(_parents(t, "tb_turma", "fk_turma", "nome_turma", "turno"), "fk_turma") \
        .join(_class_staff(t), "fk_turma", "left") \
        .select("pk_matricula", "nome_aluno", age_years("data_nascimento", as_of).alias("idade"), "nome_turma",
                "turno", F.when(F.col("nome_cargo") == role, F.col("nome_funcionario")).alias("nome_professora"))


def teacher_classes(spark: SparkSession, root: str) -> DataFrame:
    """Per staff member linked to classes: role and the sorted class names joined by ', '."""
    t = Catalog(spark, root)
    return _class_staff(t).join(_parents(t, "tb_turma", "fk_turma", "nome_turma"), "fk_turma") \
        .groupBy(F.col("fk_funcionario").alias("pk_funcionario"), "nome_funcionario", "nome_cargo") \
        .agg(F.array_join(F.array_sort(F.collect_list("nome_turma")), ", ").alias("turmas"))


def invoices_by_due_date(spark: SparkSession, root: str) -> DataFrame:
    """All supplier invoices with their category, earliest due date first."""
    t = Catalog(spark, root)
    return t["tb_fatura"].join(_parents(t, "tb_categoria_gastos", "fk_categoria", "nome_categoria"), "fk_categoria") \
        .select("pk_fatura", "nome_categoria", "descricao", "valor_fatura", "data_vencimento", "status_fatura") \
        .orderBy("data_vencimento", "pk_fatura")


def open_severe_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Unresolved 'Alto' or 'Critico' alerts with the student's name, newest first."""
    t = Catalog(spark, root)
    return t["tb_alerta"].where(~is_word("status_alerta", "resolvido") & fold("nivel_risco").isin("alto", "critico")) \
        .join(_parents(t, "tb_aluno", "fk_aluno", "nome_aluno"), "fk_aluno") \
        .select("pk_alerta", "nome_aluno", "tipo_alerta", "nivel_risco", "descricao_alerta", "data_alerta",
                "status_alerta") \
        .orderBy(F.desc("data_alerta"), "pk_alerta")


def active_alert_report(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Unresolved alerts of actively enrolled students, with class and responsible staff member.

    One row per alert and active enrollment, most severe first, then oldest.
    """
    t = Catalog(spark, root)
    students = _parents(t, "tb_aluno", "fk_aluno", "nome_aluno", "data_nascimento")
    staff = _parents(t, "tb_funcionario", "fk_funcionario", "nome_funcionario", "fk_cargo") \
        .join(_parents(t, "tb_cargo", "fk_cargo", "nome_cargo"), "fk_cargo", "left")
    severity = F.array_position(F.array(*[F.lit(w.lower()) for w in NIVEL_RISCO_SEVERITY]), fold("nivel_risco"))
    return t["tb_alerta"].where(~is_word("status_alerta", "resolvido")) \
        .join(_active(t, "fk_aluno", "fk_turma"), "fk_aluno") \
        .join(_parents(t, "tb_turma", "fk_turma", "nome_turma"), "fk_turma") \
        .join(students, "fk_aluno").join(staff, "fk_funcionario", "left") \
        .select("pk_alerta", "nome_aluno", age_years("data_nascimento", as_of).alias("idade"), "nome_turma",
                F.col("nome_funcionario").alias("responsavel"), F.col("nome_cargo").alias("cargo_responsavel"),
                "tipo_alerta", "nivel_risco", "descricao_alerta", "data_alerta", "status_alerta") \
        .orderBy(F.when(severity == 0, 99).otherwise(severity), "data_alerta", "pk_alerta", "nome_turma")


def student_report(spark: SparkSession, root: str, as_of: dt.date = AS_OF, mes: str = MONTH) -> DataFrame:
    """Per active enrollment and legal guardian: code, demographics, class, guardian, kinship,
    phone ('Nao informado' when none) and the month's attendance rate as text ('Sem registros')."""
    t = Catalog(spark, root)
    students = _parents(t, "tb_aluno", "fk_aluno", "nome_aluno", "sexo", "raca_cor", "data_nascimento")
    rates = t.rows("tb_frequencia", "fk_matricula", "data_aula", "presente").where(in_month("data_aula", mes)) \
        .groupBy(F.col("fk_matricula").alias("pk_matricula")) \
        .agg(F.count("*").alias("_n"), F.sum(F.col("presente").cast("int")).alias("_p"))
    share = round_ratio(F.col("_p") * 100, F.col("_n"), 1, 4)
    return _active(t, "fk_aluno", "fk_turma").join(students, "fk_aluno") \
        .join(_parents(t, "tb_turma", "fk_turma", "nome_turma", "turno"), "fk_turma") \
        .join(_guardian_links(t).where("responsavel_legal"), "fk_aluno") \
        .join(_parents(t, "tb_responsavel", "fk_responsavel", "nome_responsavel"), "fk_responsavel") \
        .join(_main_phones(t), "fk_responsavel", "left").join(rates, "pk_matricula", "left") \
        .select("pk_matricula", student_code("fk_aluno").alias("codigo_aluno"), "nome_aluno",
                age_years("data_nascimento", as_of).alias("idade"), "sexo", "raca_cor", "nome_turma", "turno",
                "nome_responsavel", "parentesco",
                F.coalesce("telefone", F.lit("Nao informado")).alias("telefone_responsavel"),
                F.when(F.col("_n").isNull(), F.lit("Sem registros"))
                .otherwise(F.concat(share.cast("string"), F.lit("%"))).alias("frequencia_mes"))


# Reference statements (DuckDB).  Each starts from the register's tables, repeats removed.
_REGISTER = """
reg AS (SELECT DISTINCT * FROM tb_registro),
links AS (SELECT fk_aluno, fk_responsavel, parentesco, responsavel_legal FROM reg WHERE tabela = 'tb_aluno_responsavel'
          QUALIFY row_number() OVER (PARTITION BY fk_aluno, fk_responsavel ORDER BY data_criacao, pk_registro) = 1),
phones AS (SELECT fk_responsavel, valor_contato AS telefone FROM reg
           WHERE tabela = 'tb_contato_responsavel' AND principal AND valor_contato IS NOT NULL
             AND rtrim(lower(tipo_contato)) = 'telefone'
           QUALIFY row_number() OVER (PARTITION BY fk_responsavel ORDER BY data_criacao, pk_registro) = 1),
staff AS (SELECT DISTINCT r.fk_turma, r.fk_funcionario, f.nome_funcionario, c.nome_cargo
          FROM reg r JOIN tb_funcionario f ON r.fk_funcionario = f.pk_funcionario
          LEFT JOIN tb_cargo c ON f.fk_cargo = c.pk_cargo WHERE r.tabela = 'tb_professor_turma'),
s AS (SELECT DISTINCT * FROM tb_aluno), g AS (SELECT DISTINCT * FROM tb_responsavel),
a AS (SELECT DISTINCT * FROM tb_alerta WHERE rtrim(lower(status_alerta)) <> 'resolvido')"""
_ACTIVE = f"act AS (SELECT DISTINCT * FROM tb_matricula WHERE {sfold('situacao_matricula')} = 'ativa')"

STUDENT_GUARDIANS_SQL = f"""
WITH {_REGISTER}
SELECT fk_aluno, nome_aluno, l.fk_responsavel, nome_responsavel, parentesco, responsavel_legal, telefone
FROM links l JOIN s ON fk_aluno = pk_aluno JOIN g ON l.fk_responsavel = pk_responsavel
LEFT JOIN phones p ON p.fk_responsavel = l.fk_responsavel
"""

GUARDIANS_OF_MANY_SQL = f"""
WITH {_REGISTER}
SELECT pk_responsavel, nome_responsavel, count(*) AS qtd_alunos
FROM links JOIN s ON fk_aluno = pk_aluno JOIN g ON fk_responsavel = pk_responsavel GROUP BY ALL HAVING count(*) > 1
"""

FAMILY_PAIRS_SQL = f"""
WITH {_REGISTER}
SELECT pk_registro AS pk_vinculo, x.nome_aluno AS aluno_1, y.nome_aluno AS aluno_2, tipo_vinculo
FROM reg JOIN s x ON fk_aluno_1 = x.pk_aluno JOIN s y ON fk_aluno_2 = y.pk_aluno WHERE tabela = 'tb_vinculo_familiar'
"""

SCREEN_FAMILY_LINKS_SQL = f"""
WITH {_REGISTER}
SELECT pk_registro AS pk_vinculo, fk_aluno_1, fk_aluno_2,
       CASE WHEN fk_aluno_1 = fk_aluno_2 THEN 'mesmo_aluno' END AS reject_reason
FROM reg WHERE tabela = 'tb_vinculo_familiar'
"""

VALIDATE_CONTACTS_SQL = f"""
WITH {_REGISTER}
SELECT tabela, pk_registro AS pk, coalesce(fk_responsavel, fk_funcionario) AS dono, tipo_contato, valor_contato,
       coalesce(CASE rtrim(lower(tipo_contato))
         WHEN 'email' THEN regexp_full_match(valor_contato, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}')
         WHEN 'telefone' THEN regexp_full_match(valor_contato, '\\([0-9]{{2}}\\) [0-9]{{4,5}}-[0-9]{{4}}')
       END, false) AS valido
FROM reg WHERE tabela IN ('tb_contato_responsavel', 'tb_contato_funcionario')
"""

STUDENT_TEACHERS_SQL = f"""
WITH {_REGISTER}, {_ACTIVE}
SELECT pk_matricula, nome_aluno, {age('data_nascimento')} AS idade, nome_turma, turno,
       CASE WHEN nome_cargo = 'Professora' THEN nome_funcionario END AS nome_professora
FROM act JOIN s ON fk_aluno = pk_aluno JOIN tb_turma ON act.fk_turma = pk_turma
LEFT JOIN staff ON staff.fk_turma = act.fk_turma
"""

TEACHER_CLASSES_SQL = f"""
WITH {_REGISTER}
SELECT fk_funcionario AS pk_funcionario, nome_funcionario, nome_cargo,
       string_agg(nome_turma, ', ' ORDER BY nome_turma) AS turmas
FROM staff JOIN tb_turma ON fk_turma = pk_turma GROUP BY ALL
"""

INVOICES_BY_DUE_DATE_SQL = """
SELECT pk_fatura, nome_categoria, f.descricao, valor_fatura, data_vencimento, status_fatura
FROM (SELECT DISTINCT * FROM tb_fatura) f JOIN tb_categoria_gastos ON fk_categoria = pk_categoria
ORDER BY data_vencimento, pk_fatura
"""

OPEN_SEVERE_ALERTS_SQL = f"""
WITH {_REGISTER}
SELECT pk_alerta, nome_aluno, tipo_alerta, nivel_risco, descricao_alerta, data_alerta, status_alerta
FROM a JOIN s ON fk_aluno = pk_aluno WHERE {sfold('nivel_risco')} IN ('alto', 'critico')
ORDER BY data_alerta DESC, pk_alerta
"""

ACTIVE_ALERT_REPORT_SQL = f"""
WITH {_REGISTER}, {_ACTIVE}
SELECT pk_alerta, nome_aluno, {age('data_nascimento')} AS idade, nome_turma, nome_funcionario AS responsavel,
       nome_cargo AS cargo_responsavel, tipo_alerta, nivel_risco, descricao_alerta, data_alerta, status_alerta
FROM a JOIN act ON a.fk_aluno = act.fk_aluno JOIN tb_turma ON fk_turma = pk_turma JOIN s ON a.fk_aluno = pk_aluno
LEFT JOIN tb_funcionario ON fk_funcionario = pk_funcionario LEFT JOIN tb_cargo ON fk_cargo = pk_cargo
ORDER BY coalesce(list_position(['critico', 'alto', 'medio', 'baixo'], {sfold('nivel_risco')}), 99), data_alerta,
         pk_alerta, nome_turma
"""

STUDENT_REPORT_SQL = f"""
WITH {_REGISTER}, {_ACTIVE},
rates AS (SELECT fk_matricula, count(*) AS n, count(*) FILTER (presente) AS p FROM (SELECT DISTINCT * FROM tb_frequencia)
          WHERE strftime(data_aula, '%Y-%m') = '{MONTH}' GROUP BY 1)
SELECT pk_matricula, {code('act.fk_aluno')} AS codigo_aluno, nome_aluno, {age('data_nascimento')} AS idade, sexo, raca_cor,
       nome_turma, turno, nome_responsavel, parentesco, coalesce(telefone, 'Nao informado') AS telefone_responsavel,
       CASE WHEN n IS NULL THEN 'Sem registros' ELSE {rate('p', 'n')} || '%' END AS frequencia_mes
FROM act JOIN s ON act.fk_aluno = pk_aluno JOIN tb_turma ON fk_turma = pk_turma
JOIN links l ON l.fk_aluno = act.fk_aluno AND responsavel_legal JOIN g ON l.fk_responsavel = pk_responsavel
LEFT JOIN phones ON phones.fk_responsavel = l.fk_responsavel LEFT JOIN rates ON fk_matricula = pk_matricula
"""
