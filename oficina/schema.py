"""Declared schemas, domains and length rules of the operational tables.

Each raw extract is read with its declared ``StructType`` so that nothing is
inferred.  Status and category columns carry an ordered domain: the order is
the declaration order, used when reports sort by status.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, I, D, B = T.LongType(), T.StringType(), T.IntegerType(), T.DateType(), T.BooleanType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "tb_cargo": _struct(("pk_cargo", L), ("nome_cargo", S), ("descricao_cargo", S),
                        ("carga_horaria_padrao", I), ("data_criacao", TS)),
    "tb_programa_social": _struct(("pk_programa", L), ("nome_programa", S), ("descricao", S),
                                  ("data_criacao", TS)),
    "tb_categoria_gastos": _struct(("pk_categoria", L), ("nome_categoria", S), ("descricao", S),
                                   ("data_criacao", TS)),
    "tb_repasse": _struct(("pk_repasse", L), ("fk_programa", L), ("data_repasse", D),
                          ("valor_repasse", MONEY), ("mes_referencia", S), ("descricao", S),
                          ("data_criacao", TS)),
    "tb_turma": _struct(("pk_turma", L), ("nome_turma", S), ("turno", S), ("faixa_etaria_inicio", I),
                        ("faixa_etaria_fim", I), ("capacidade_max", I), ("ano_letivo", I),
                        ("status_turma", S), ("data_criacao", TS)),
    "tb_aluno": _struct(("pk_aluno", L), ("nome_aluno", S), ("nis_aluno", S), ("cpf_aluno", S),
                        ("sexo", S), ("data_nascimento", D), ("raca_cor", S), ("situacao_aluno", S),
                        ("data_criacao", TS)),
    "tb_matricula": _struct(("pk_matricula", L), ("fk_aluno", L), ("fk_turma", L),
                            ("data_matricula", D), ("situacao_matricula", S),
                            ("data_encerramento", D), ("data_criacao", TS)),
    "tb_frequencia": _struct(("pk_frequencia", L), ("fk_matricula", L), ("fk_repasse", L),
                             ("data_aula", D), ("presente", B), ("motivo_falta", S),
                             ("data_criacao", TS)),
    "tb_lista_espera": _struct(("pk_lista_espera", L), ("fk_aluno", L), ("fk_turma", L),
                               ("data_solicitacao", D), ("status_espera", S), ("data_chamada", D),
                               ("data_criacao", TS)),
    "tb_funcionario": _struct(("pk_funcionario", L), ("cpf_funcionario", S), ("fk_cargo", L),
                              ("nome_funcionario", S), ("data_admissao", D), ("tipo_vinculo", S),
                              ("salario", MONEY), ("carga_horaria_semanal", I),
                              ("status_funcionario", S), ("data_criacao", TS)),
    "tb_pagamento_funcionario": _struct(("pk_pagamento", L), ("fk_funcionario", L),
                                        ("fk_repasse", L), ("mes_referencia", S),
                                        ("valor_pago", MONEY), ("data_pagamento", D),
                                        ("status_pagamento", S), ("data_criacao", TS)),
    "tb_gasto": _struct(("pk_gasto", L), ("fk_repasse", L), ("fk_categoria", L), ("data_gasto", D),
                        ("valor_gasto", MONEY), ("descricao", S), ("nota_fiscal", S),
                        ("data_criacao", TS)),
}

# Parents before children: the order in which a full snapshot is loaded.
LOAD_ORDER: list[str] = [
    "tb_cargo", "tb_programa_social", "tb_categoria_gastos", "tb_repasse", "tb_turma", "tb_aluno",
    "tb_matricula", "tb_frequencia", "tb_lista_espera", "tb_funcionario",
    "tb_pagamento_funcionario", "tb_gasto",
]

PRIMARY_KEYS: dict[str, str] = {name: schema.fieldNames()[0] for name, schema in SCHEMAS.items()}

# Ordered domains of the status and category columns, in declaration order.
SEXO = ["Masculino", "Feminino"]
RACA_COR = ["Branca", "Preta", "Parda", "Amarela", "Indigena", "Nao declarada"]
SITUACAO_ALUNO = ["ativo", "inativo", "transferido", "concluido"]
TURNO = ["Manha", "Tarde"]
STATUS_TURMA = ["ativa", "encerrada"]
SITUACAO_MATRICULA = ["ativa", "cancelada", "concluida"]
STATUS_ESPERA = ["aguardando", "chamado", "matriculado", "cancelado"]
TIPO_VINCULO = ["CLT", "Estatutario", "Voluntario"]
STATUS_FUNCIONARIO = ["ativo", "afastado", "desligado"]
STATUS_PAGAMENTO = ["pendente", "pago"]

# Column domains: table -> column -> ordered list of allowed words.
DOMAINS: dict[str, dict[str, list[str]]] = {
    "tb_aluno": {"sexo": SEXO, "raca_cor": RACA_COR, "situacao_aluno": SITUACAO_ALUNO},
    "tb_turma": {"turno": TURNO, "status_turma": STATUS_TURMA},
    "tb_matricula": {"situacao_matricula": SITUACAO_MATRICULA},
    "tb_lista_espera": {"status_espera": STATUS_ESPERA},
    "tb_funcionario": {"tipo_vinculo": TIPO_VINCULO, "status_funcionario": STATUS_FUNCIONARIO},
    "tb_pagamento_funcionario": {"status_pagamento": STATUS_PAGAMENTO},
}

# Declared maximum lengths of text columns, in characters.
LENGTHS: dict[str, dict[str, int]] = {
    "tb_cargo": {"nome_cargo": 30, "descricao_cargo": 200},
    "tb_programa_social": {"nome_programa": 50, "descricao": 200},
    "tb_categoria_gastos": {"nome_categoria": 60, "descricao": 150},
    "tb_repasse": {"mes_referencia": 7, "descricao": 200},
    "tb_turma": {"nome_turma": 50},
    "tb_aluno": {"nome_aluno": 60, "nis_aluno": 11, "cpf_aluno": 11},
    "tb_frequencia": {"motivo_falta": 100},
    "tb_funcionario": {"cpf_funcionario": 11, "nome_funcionario": 50},
    "tb_pagamento_funcionario": {"mes_referencia": 7},
    "tb_gasto": {"descricao": 200, "nota_fiscal": 50},
}

# Columns that may never be null (the declared NOT NULL columns).
REQUIRED: dict[str, list[str]] = {
    "tb_cargo": ["pk_cargo", "nome_cargo", "carga_horaria_padrao"],
    "tb_programa_social": ["pk_programa", "nome_programa"],
    "tb_categoria_gastos": ["pk_categoria", "nome_categoria"],
    "tb_repasse": ["pk_repasse", "fk_programa", "data_repasse", "valor_repasse", "mes_referencia"],
    "tb_turma": ["pk_turma", "nome_turma", "turno", "faixa_etaria_inicio", "faixa_etaria_fim",
                 "capacidade_max", "ano_letivo", "status_turma"],
    "tb_aluno": ["pk_aluno", "nome_aluno", "nis_aluno", "cpf_aluno", "sexo", "data_nascimento",
                 "raca_cor", "situacao_aluno"],
    "tb_matricula": ["pk_matricula", "fk_aluno", "fk_turma", "data_matricula", "situacao_matricula"],
    "tb_frequencia": ["pk_frequencia", "fk_matricula", "data_aula", "presente"],
    "tb_lista_espera": ["pk_lista_espera", "fk_aluno", "fk_turma", "data_solicitacao",
                        "status_espera"],
    "tb_funcionario": ["pk_funcionario", "cpf_funcionario", "fk_cargo", "nome_funcionario",
                       "data_admissao", "tipo_vinculo", "carga_horaria_semanal",
                       "status_funcionario"],
    "tb_pagamento_funcionario": ["pk_pagamento", "fk_funcionario", "fk_repasse", "mes_referencia",
                                 "valor_pago", "data_pagamento", "status_pagamento"],
    "tb_gasto": ["pk_gasto", "fk_repasse", "fk_categoria", "data_gasto", "valor_gasto"],
}

# Declared references: (child table, column, parent table, parent key).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("tb_matricula", "fk_aluno", "tb_aluno", "pk_aluno"),
    ("tb_lista_espera", "fk_aluno", "tb_aluno", "pk_aluno"),
    ("tb_matricula", "fk_turma", "tb_turma", "pk_turma"),
    ("tb_lista_espera", "fk_turma", "tb_turma", "pk_turma"),
    ("tb_frequencia", "fk_matricula", "tb_matricula", "pk_matricula"),
    ("tb_frequencia", "fk_repasse", "tb_repasse", "pk_repasse"),
    ("tb_gasto", "fk_repasse", "tb_repasse", "pk_repasse"),
    ("tb_pagamento_funcionario", "fk_repasse", "tb_repasse", "pk_repasse"),
    ("tb_gasto", "fk_categoria", "tb_categoria_gastos", "pk_categoria"),
    ("tb_pagamento_funcionario", "fk_funcionario", "tb_funcionario", "pk_funcionario"),
    ("tb_repasse", "fk_programa", "tb_programa_social", "pk_programa"),
    ("tb_funcionario", "fk_cargo", "tb_cargo", "pk_cargo"),
]

# Declared primary and unique keys; text columns compare under the folding collation.
UNIQUE_KEYS: dict[str, list[list[str]]] = {
    "tb_aluno": [["pk_aluno"], ["nis_aluno"], ["cpf_aluno"]],
    "tb_turma": [["pk_turma"], ["nome_turma", "ano_letivo"]],
    "tb_cargo": [["pk_cargo"], ["nome_cargo"]],
    "tb_programa_social": [["pk_programa"], ["nome_programa"]],
    "tb_categoria_gastos": [["pk_categoria"], ["nome_categoria"]],
    "tb_repasse": [["pk_repasse"], ["fk_programa", "mes_referencia"]],
    "tb_matricula": [["pk_matricula"], ["fk_aluno", "fk_turma", "data_matricula"]],
    "tb_lista_espera": [["pk_lista_espera"], ["fk_aluno", "fk_turma"]],
    "tb_frequencia": [["pk_frequencia"], ["fk_matricula", "data_aula"]],
    "tb_funcionario": [["pk_funcionario"], ["cpf_funcionario"]],
    "tb_gasto": [["pk_gasto"], ["fk_repasse", "nota_fiscal"]],
    "tb_pagamento_funcionario": [["pk_pagamento"], ["fk_funcionario", "mes_referencia"]],
}

# Tables whose rows are dealt over tasks by another column than the key: it has few rows for each value, and jobs group by it.
DEALT_BY = {"tb_frequencia": "fk_matricula"}

# Name of the spending category that marks payroll in the money fact.
PAYROLL_CATEGORY = "Pagamento de Pessoal"

# Tables of people, alerts and invoices with an extract of their own.
SCHEMAS.update({
    "tb_responsavel": _struct(("pk_responsavel", L), ("cpf_responsavel", S),
                              ("nome_responsavel", S), ("data_criacao", TS)),
    "tb_alerta": _struct(("pk_alerta", L), ("fk_aluno", L), ("fk_funcionario", L),
                         ("tipo_alerta", S), ("nivel_risco", S), ("descricao_alerta", S),
                         ("data_alerta", D), ("status_alerta", S), ("data_resolucao", D),
                         ("data_criacao", TS)),
    "tb_fatura": _struct(("pk_fatura", L), ("fk_categoria", L), ("descricao", S),
                         ("valor_fatura", MONEY), ("data_vencimento", D), ("status_fatura", S),
                         ("data_criacao", TS)),
})

# Small tables that share the extract ``tb_registro``, which names each row's table in ``tabela``.
REGISTER = "tb_registro"
_CONTACT = [("tipo_contato", S), ("valor_contato", S), ("principal", B), ("data_criacao", TS)]
REGISTER_SCHEMAS: dict[str, T.StructType] = {
    "tb_contato_responsavel": _struct(("pk_registro", L), ("fk_responsavel", L), *_CONTACT),
    "tb_aluno_responsavel": _struct(("pk_registro", L), ("fk_aluno", L), ("fk_responsavel", L),
                                    ("parentesco", S), ("responsavel_legal", B),
                                    ("data_criacao", TS)),
    "tb_vinculo_familiar": _struct(("pk_registro", L), ("fk_aluno_1", L), ("fk_aluno_2", L),
                                   ("tipo_vinculo", S), ("data_criacao", TS)),
    "tb_contato_funcionario": _struct(("pk_registro", L), ("fk_funcionario", L), *_CONTACT),
    "tb_professor_turma": _struct(("pk_registro", L), ("fk_funcionario", L), ("fk_turma", L),
                                  ("data_criacao", TS)),
}
SCHEMAS.update(REGISTER_SCHEMAS)
PRIMARY_KEYS.update({name: s.fieldNames()[0] for name, s in SCHEMAS.items()})

# Tables whose extracts never hold a row twice.
UNREPEATED = {"tb_cargo", "tb_programa_social", "tb_categoria_gastos", "tb_repasse", "tb_turma",
              "tb_lista_espera", "tb_funcionario"}

PARENTESCO = ["Pai", "Mae", "Avo", "Ava", "Tio", "Tia", "Padrasto", "Madrasta", "Tutor",
              "Responsavel Legal", "Outro"]
VINCULO_FAMILIAR = ["irmao", "gemeo", "primo", "outro"]
TIPO_ALERTA = ["Frequencia Critica", "Vulnerabilidade", "Evasao Iminente"]
NIVEL_RISCO = ["Baixo", "Medio", "Alto", "Critico"]
STATUS_ALERTA = ["Aberto", "Em Acompanhamento", "Resolvido"]
STATUS_FATURA = ["pendente", "paga", "vencida"]

# Alert levels, most severe first (the order of the alert report).
NIVEL_RISCO_SEVERITY = ["Critico", "Alto", "Medio", "Baixo"]

# What deleting a row does to the rows that refer to it: (referring table, column, table, rule).
# They go too, they forbid the delete, or they stay without the reference.
CASCADE, RESTRICT, SET_NULL = "cascade", "restrict", "set null"
DELETE_RULES: list[tuple[str, str, str, str]] = [
    ("tb_funcionario", "fk_cargo", "tb_cargo", RESTRICT),
    ("tb_contato_responsavel", "fk_responsavel", "tb_responsavel", CASCADE),
    ("tb_contato_funcionario", "fk_funcionario", "tb_funcionario", CASCADE),
    ("tb_aluno_responsavel", "fk_aluno", "tb_aluno", CASCADE),
    ("tb_aluno_responsavel", "fk_responsavel", "tb_responsavel", RESTRICT),
    ("tb_vinculo_familiar", "fk_aluno_1", "tb_aluno", CASCADE),
    ("tb_vinculo_familiar", "fk_aluno_2", "tb_aluno", CASCADE),
    ("tb_matricula", "fk_aluno", "tb_aluno", CASCADE),
    ("tb_matricula", "fk_turma", "tb_turma", RESTRICT),
    ("tb_lista_espera", "fk_aluno", "tb_aluno", CASCADE),
    ("tb_lista_espera", "fk_turma", "tb_turma", CASCADE),
    ("tb_repasse", "fk_programa", "tb_programa_social", RESTRICT),
    ("tb_frequencia", "fk_matricula", "tb_matricula", CASCADE),
    ("tb_frequencia", "fk_repasse", "tb_repasse", SET_NULL),
    ("tb_professor_turma", "fk_funcionario", "tb_funcionario", RESTRICT),
    ("tb_professor_turma", "fk_turma", "tb_turma", RESTRICT),
    ("tb_alerta", "fk_aluno", "tb_aluno", RESTRICT),
    ("tb_alerta", "fk_funcionario", "tb_funcionario", RESTRICT),
    ("tb_gasto", "fk_repasse", "tb_repasse", RESTRICT),
    ("tb_gasto", "fk_categoria", "tb_categoria_gastos", RESTRICT),
    ("tb_fatura", "fk_categoria", "tb_categoria_gastos", RESTRICT),
    ("tb_pagamento_funcionario", "fk_funcionario", "tb_funcionario", RESTRICT),
    ("tb_pagamento_funcionario", "fk_repasse", "tb_repasse", RESTRICT),
]
