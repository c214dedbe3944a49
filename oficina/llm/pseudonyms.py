"""Format-preserving pseudonyms for personal data in texts.

Card and tax numbers, phones, network addresses, dates, e-mail addresses and access keys are
found by pattern and, where they have check digits or a calendar, validated.  Each is then
replaced by another value of the same format: its symbols are read as one number, which a
keyed Feistel network permutes within the number of values that the format allows.  Equal
values get equal pseudonyms in all documents, so records stay linked, and nobody without
the key can go back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.llm.common import small_batches, table

ROUNDS = 8
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "àáâãäåæçèéêëìíîïñòóôõöùúûüýß")
_ALPHABET = {c: a for a in ALPHABETS for c in a}
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # to 2099-12-31


def permute(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of the numbers below ``size``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:  # numbers beyond the size are permuted again, until one lies within
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            digest = hashlib.blake2b(b"%d|%d|%d" % (turn, size, right), key=key, digest_size=2 + half // 8).digest()
            left, right = right, left ^ (int.from_bytes(digest, "little") & mask)
        value = left << half | right
        if value < size:
            return value


def symbols(text: str, key: bytes) -> str:
    """Permute letters and digits, each within its alphabet; other signs stay."""
    value, size = 0, 1
    for c in text:
        if c in _ALPHABET:
            value, size = value * len(_ALPHABET[c]) + _ALPHABET[c].index(c), size * len(_ALPHABET[c])
    value, out = permute(value, size, key), []
    for c in reversed(text):
        if c in _ALPHABET:
            value, k = divmod(value, len(_ALPHABET[c]))
            c = _ALPHABET[c][k]
        out.append(c)
    return "".join(reversed(out))


def fill_digits(form: str, digits: str) -> str:
    """``form`` with its digits replaced in turn."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in form)


def luhn_digit(digits: str) -> str:
    doubled = (sum(divmod(2 * int(c), 10)) for c in digits[::-2])
    return str(-(sum(doubled) + sum(int(c) for c in digits[-2::-2])) % 10)


def cpf_digits(digits: str) -> str:
    for _ in range(2):
        total = sum(int(c) * k for c, k in zip(reversed(digits), range(2, 12)))
        digits += str(-total % 11 % 10)
    return digits[9:]


def checked(check: Callable[[str], str], n: int) -> Callable[[str, bytes], str | None]:
    """A number whose last ``n`` digits are ``check`` of the others."""
    def change(text: str, key: bytes) -> str | None:
        digits = re.sub(r"\D", "", text)
        if check(digits[:-n]) != digits[-n:] or len(set(digits)) == 1:
            return None
        own = symbols(digits[:-n], key)
        return fill_digits(text, own + check(own))

    return change


def address(text: str, key: bytes) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key).to_bytes(4, "big")))


def day(text: str, key: bytes) -> str | None:
    """A calendar date, written year first, or day first, or else month first."""
    a, b, c = (int(x) for x in re.findall(r"\d+", text))
    for order in ((a, b, c), (c, b, a), (c, a, b)):
        try:
            number = (date(*order) - FIRST_DAY).days
        except ValueError:
            continue
        if 0 <= number < DAYS:
            new = FIRST_DAY + timedelta(permute(number, DAYS, key))
            values = (new.year, new.month, new.day)
            parts = values if order == (a, b, c) else values[::-1] if order == (c, b, a) else (values[1], values[2], values[0])
            put = iter(parts)
            return re.sub(r"\d+", lambda m: str(next(put)).zfill(min(len(m[0]), 4)), text)
    return None


class Kind(NamedTuple):
    """A pattern whose group ``v``, or whole match, is changed; None from ``change``: not valid."""
    name: str
    sign: str
    pattern: re.Pattern
    change: Callable[[str, bytes], str | None]


#: ``sign`` must occur in a text before its pattern is tried.  The first match of a place holds.
KINDS = (
    Kind("email", "@", re.compile(r"(?<![\w.+%-])(?P<v>[\w.+%-]{1,64})@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), symbols),
    Kind("secret", "=", re.compile(r"\b(?:password|passwd|pwd|secret|token|api_?key)\s*=\s*[\"']?(?P<v>[^\s\"']{6,})", re.IGNORECASE), symbols),
    Kind("secret", ":", re.compile(r"\b(?:password|passwd|pwd|secret|token|api_?key)\s*:\s*[\"']?(?P<v>(?=\S*\d)[^\s\"']{6,})", re.IGNORECASE), symbols),
    Kind("access key", "AKIA", re.compile(r"\bAKIA(?P<v>[A-Z0-9]{16})\b"), symbols),
    Kind("date", "", re.compile(r"(?<![\w./-])(?:\d{4}-\d{1,2}-\d{1,2}|\d{1,2}([./-])\d{1,2}\1\d{4})(?![\w/-]|\.\d)"), day),
    Kind("tax number", "-", re.compile(r"(?<![\w.-])\d{3}\.\d{3}\.\d{3}-\d{2}(?![\w-])"), checked(cpf_digits, 2)),
    Kind("social security", "-", re.compile(r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])"), symbols),
    Kind("card", "", re.compile(r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])"), checked(luhn_digit, 1)),
    Kind("address", ".", re.compile(r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"), address),
    Kind("phone", "(", re.compile(r"(?<!\w)\(\d{2,4}\) ?\d{3,5}[ .-]?\d{4}(?![\w-])"), symbols),
    Kind("phone", "+", re.compile(r"(?<![\w+])\+\d{1,3}[ .-](?P<v>\d{2,4}[ .-]?\d{3,5}[ .-]?\d{3,4})(?![\w-])"), symbols),
)


def pseudonymize(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """The changed text, and the kind, start and end of each value in the original one."""
    found: list[tuple[int, int, str, str]] = []
    for kind in KINDS:
        if kind.sign in text:
            for m in kind.pattern.finditer(text):
                start, end = m.span("v") if "v" in kind.pattern.groupindex else m.span()
                if all(end <= a or start >= b for a, b, _, _ in found):
                    new = kind.change(text[start:end], key)
                    if new is not None:
                        found.append((start, end, kind.name, new))
    out, at = [], 0
    for start, end, _, new in sorted(found):
        out += [text[at:start], new]
        at = end
    return "".join([*out, text[at:]]), [(name, a, b) for a, b, name, _ in sorted(found)]


def protect(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and the (new) column ``replaced``.

    ``replaced`` lists kind, start and end (code points of the original text).  Null text
    stays null with an empty list; a text without personal data stays as it is.
    """
    secret = hashlib.sha256(key.encode()).digest()
    kind = "struct<text:string,replaced:array<struct<kind:string,start:int,end:int>>>"

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            changed = [pseudonymize(x, secret) if x is not None else (None, []) for x in texts.to_pylist()]
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in spans] for _, spans in changed]
            fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
            yield pa.StructArray.from_arrays([pa.array([t for t, _ in changed], pa.string()),
                                              pa.array(spans, pa.list_(pa.struct(fields)))], names=["text", "replaced"])

    small_batches(docs.sparkSession)
    changed = docs.withColumn("_new", F.arrow_udf(run, kind)("text"))
    return changed.select(*[F.col("_new.text").alias("text") if c == "text" else F.col(c)
                            for c in docs.columns if c != "replaced"], "_new.replaced")


def protected_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with pseudonyms, under the key in ``spark.oficina.pseudonymKey``."""
    key = spark.conf.get("spark.oficina.pseudonymKey", "replace this key in production")
    return protect(table(spark, root, "documents").select("doc_id", "text"), key)
