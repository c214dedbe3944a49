"""Row-by-row implementations of the arrival-order rules, for checking the Spark jobs.

Each function walks the distinct rows of one table in arrival order and keeps the
sets of accepted values in plain Python, exactly as the rules are worded.
"""

import datetime as dt
import os
import re
import unicodedata

import pandas as pd

AS_OF = dt.date(2026, 6, 1)


def read(root, table):
    df = pd.read_parquet(os.path.join(root, f"{table}.parquet"))
    df = df.drop_duplicates()
    pk = df.columns[0]
    return df.sort_values(["data_criacao", pk], kind="mergesort").reset_index(drop=True)


def isnull(v):
    return v is None or (isinstance(v, float) and v != v) or v is pd.NaT or (
        not isinstance(v, str) and pd.isna(v))


def fold(s):
    if isnull(s):
        return None
    s = unicodedata.normalize("NFD", s)
    s = "".join(ch for ch in s if not unicodedata.combining(ch))
    return s.lower().rstrip(" ")


def ymd(d):
    return d.year * 10000 + d.month * 100 + d.day


def age(birth, as_of=AS_OF):
    if isnull(birth):
        return None
    return (ymd(as_of) - ymd(birth)) // 10000


def cpf_reason(c):
    if isnull(c):
        return "nulo"
    if not re.fullmatch(r"[0-9]{11}", c):
        return "formato"
    if len(set(c)) == 1 or c == "12345678909":
        return "repetido"
    d = [int(x) for x in c]

    def expect(n):
        r = sum(d[i] * (n + 1 - i) for i in range(n)) % 11
        return 0 if r < 2 else 11 - r

    if d[9] != expect(9) or d[10] != expect(10):
        return "digito"
    return None


def in_domain(v, words):
    return fold(v) in {w.lower() for w in words}


def keys_of(root, table, col):
    df = pd.read_parquet(os.path.join(root, f"{table}.parquet"), columns=[col])
    return set(df[col].dropna().tolist())


def judge(rows, checks, repeats, extra=None):
    """Returns {pk: reason}.  ``repeats``: list of (reason, key function); ``extra`` may
    add a final sequential test taking (row, state) -> reason or None."""
    seen = [set() for _ in repeats]
    state = {}
    out = {}
    pk = rows.columns[0]
    for row in rows.itertuples(index=False):
        r = row._asdict()
        reason = None
        for name, test in checks:
            if test(r):
                reason = name
                break
        if reason is None:
            for i, (name, key) in enumerate(repeats):
                k = key(r)
                if k is not None and k in seen[i]:
                    reason = name
                    break
        if reason is None and extra is not None:
            reason = extra(r, state)
        if reason is None:
            for i, (_, key) in enumerate(repeats):
                k = key(r)
                if k is not None:
                    seen[i].add(k)
            if extra is not None:
                extra(r, state, accept=True)
        out[r[pk]] = reason
    return out
