"""The Merkle manifest against one built in memory, level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from oficina.llm import merkle

ROWS = "doc_id long, text string, lang string, source string, n_chars long, tree string, low int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, more=0):
    doc_id, text, lang, source, n_chars = row[:5]
    n_chars = n_chars + more if n_chars is not None else None
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes):
    """Root, and the siblings of each leaf with their side, level by level."""
    steps, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for at, k in enumerate(own):
            mate = k ^ 1
            steps[at].append((nodes[mate] if mate < k else "", nodes[mate] if k < mate < len(nodes) else ""))
        nodes, own = [digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)], [k // 2 for k in own]
    return nodes[0], steps


def changed(row):
    return row[0] is not None and row[0] % 5 == 0


def by_hand(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    built = [tree([leaf(r) for r in groups[name]]) for name in names]
    root, above = tree([sub for sub, _ in built])
    out = []
    for name, (sub, steps), rest in zip(names, built, above):
        for row, own in zip(groups[name], steps):
            folded = leaf(row, changed(row))
            for before, after in own + rest:
                folded = digest(before, folded, after)
            out.append((row[0], leaf(row), sub, root, digest(*(x for step in own + rest for x in step)), folded, folded == root))
    return out


@pytest.mark.parametrize("sizes", [{"en": 333, None: 5, "": 1, "de": 64, "é": 65, "z": 2}, {"en": 1}, {None: 3}, {"en": 4200}])
def test_manifest_finds_changed_rows(spark, sizes):
    rows = [(len(str(lang)) * 10_000 + 3 * k, None if k % 50 == 7 else f"text {k} ç", lang, None if k % 9 == 0 else "web", None if k % 11 == 0 else k, "x", 1)
            for lang, n in sizes.items() for k in range(n)]
    if len(rows) > 100:
        rows += [rows[4], rows[4], (None, "no id", "en", "web", 5, "x", 1), (rows[8][0], "same id", "en", "web", 1, "x", 1)]
    docs = spark.createDataFrame(rows, ROWS).repartition(5)
    more = F.when(F.col("doc_id") % 5 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaves = docs.select("doc_id", "lang", merkle.document_leaf().alias("digest"), merkle.document_leaf(n_chars=more).alias("found"))
    proved = merkle.verify(merkle.manifest(leaves, "lang", ["doc_id"]), "found")
    found = proved.select("doc_id", "digest", "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256), "folded_root", "verified").collect()
    assert sorted(map(tuple, found), key=str) == sorted(by_hand(rows), key=str)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    assert merkle.document_manifest(spark, str(tmp_path)).count() == 0
