"""Column expressions shared by every job: collation, dates, exact rounding, identifiers."""

from oficina.functions.dates import age_years, date_key, month_of
from oficina.functions.ids import cpf_reason, email_ok, phone_ok
from oficina.functions.text import canonical, fold, student_code

__all__ = [
    "age_years", "date_key", "month_of", "cpf_reason", "email_ok", "phone_ok",
    "canonical", "fold", "student_code",
]
