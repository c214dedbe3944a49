"""Text folding that mirrors the source collation: case, accents and trailing spaces ignored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precomposed accented Latin letters and their unaccented base letters, position by position.
ACCENTED = "ÀÁÂÃÄÅàáâãäåÈÉÊËèéêëÌÍÎÏìíîïÒÓÔÕÖòóôõöÙÚÛÜùúûüÇçÑñÝýÿ"
PLAIN = "AAAAAAaaaaaaEEEEeeeeIIIIiiiiOOOOOoooooUUUUuuuuCcNnYyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Comparison key: combining marks removed, accents stripped, lower case, no trailing spaces."""
    c = _col(c)
    stripped = F.translate(F.regexp_replace(c, r"\p{M}+", ""), ACCENTED, PLAIN)
    return F.rtrim(F.lower(stripped))


def canonical(c: Column | str, domain: list[str], other: Column | None = None) -> Column:
    """The domain word equal to ``c`` under :func:`fold`; ``other`` (null by default) otherwise."""
    key = fold(c)
    out = None
    for word in domain:
        cond = key == F.lit(word.lower())
        out = F.when(cond, F.lit(word)) if out is None else out.when(cond, F.lit(word))
    return out.otherwise(other if other is not None else F.lit(None).cast("string"))


def is_word(c: Column | str, word: str) -> Column:
    """True when ``c`` equals ``word`` ignoring case, accents and trailing spaces."""
    return fold(c) == F.lit(word.lower())


def student_code(pk: Column | str) -> Column:
    """Public student code: 'CA' and the key left-padded to at least six digits, never truncated."""
    s = _col(pk).cast("string")
    return F.concat(F.lit("CA"), F.when(F.length(s) >= 6, s).otherwise(F.lpad(s, 6, "0")))
