"""Identifier and contact rules: CPF check digits, e-mail and phone patterns.

All rules are native Column expressions evaluated over whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from oficina.functions.text import fold

# Exactly eleven ASCII digits; \z anchors at the true end (``$`` would accept a final newline).
ELEVEN_DIGITS = r"^[0-9]{11}\z"
# Eleven copies of one digit.
ALL_EQUAL = r"^([0-9])\1{10}\z"
# A well-formed number that the national registry never issues.
RESERVED_CPF = "12345678909"
# E-mail: local part of letters, digits and ._%+-, '@', a domain of letters, digits, '.', '-',
# then a dot and at least two letters.
EMAIL = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
# Phone: '(DD) DDDD-DDDD' or '(DD) DDDDD-DDDD'.
PHONE = r"^\([0-9]{2}\) [0-9]{4,5}-[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check_digit(c: Column, n: int) -> Column:
    """Expected digit ``n + 1`` from digits 1..n weighted n+1 down to 2 (mod 11 rule)."""
    total = None
    for i in range(1, n + 1):
        term = F.substring(c, i, 1).cast("int") * F.lit(n + 2 - i)
        total = term if total is None else total + term
    r = F.pmod(total, F.lit(11))
    return F.when(r < 2, F.lit(0)).otherwise(F.lit(11) - r)


def cpf_reason(c: Column | str) -> Column:
    """Why a CPF is invalid: 'nulo', 'formato', 'repetido' or 'digito'; null when valid."""
    c = _col(c)
    d10 = F.substring(c, 10, 1).cast("int")
    d11 = F.substring(c, 11, 1).cast("int")
    return (
        F.when(c.isNull(), F.lit("nulo"))
        .when(~c.rlike(ELEVEN_DIGITS), F.lit("formato"))
        .when(c.rlike(ALL_EQUAL) | (c == F.lit(RESERVED_CPF)), F.lit("repetido"))
        .when((d10 != _check_digit(c, 9)) | (d11 != _check_digit(c, 10)), F.lit("digito"))
    )


def cpf_valid(c: Column | str) -> Column:
    return cpf_reason(c).isNull()


def email_ok(c: Column | str) -> Column:
    return _col(c).rlike(EMAIL)


def phone_ok(c: Column | str) -> Column:
    return _col(c).rlike(PHONE)


def contact_ok() -> Column:
    """Whether ``valor_contato`` has the form that ``tipo_contato`` asks for; false for nulls."""
    kind = fold("tipo_contato")
    return F.coalesce(F.when(kind == "email", email_ok("valor_contato"))
                      .when(kind == "telefone", phone_ok("valor_contato")), F.lit(False))
