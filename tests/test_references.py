"""Deletes and merges over made-up tables, against the rules applied row by row."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from oficina.plans import references
from oficina.schema import CASCADE, DELETE_RULES, PRIMARY_KEYS, REGISTER, REGISTER_SCHEMAS, RESTRICT, SCHEMAS, SET_NULL
from oficina.sources.tables import Catalog
from tests.bruteforce import fold
from tests.compare import assert_same_rows
from tests.conftest import scale_dir

DAY = dt.date(2026, 1, 1)


def write(spark, root, tables):
    """Write ``tables`` (name to rows as dicts) as extracts; columns left out are null."""
    register, types = [], {}
    for name, schema in SCHEMAS.items():
        if name in REGISTER_SCHEMAS:
            types |= {f.name: f.dataType.simpleString() for f in schema}
            register += [{**row, "tabela": name} for row in tables.get(name, [])]
            continue
        rows = [tuple(row.get(c) for c in schema.fieldNames()) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    types["tabela"] = "string"
    spark.createDataFrame([tuple(row.get(c) for c in types) for row in register], ", ".join(f"{c} {x}" for c, x in types.items())) \
        .coalesce(1).write.parquet(f"{root}/{REGISTER}.parquet")


def random_tables(rng, size):
    """Rows of every table, with keys from 1 on and references that may be null or lead nowhere."""
    first = {name: 1000 * k if name in REGISTER_SCHEMAS else 0 for k, name in enumerate(SCHEMAS)}
    tables = {name: [{PRIMARY_KEYS[name]: first[name] + k + 1} for k in range(size)] for name in SCHEMAS}
    for child, column, parent, _ in DELETE_RULES:
        for row in tables[child]:
            row[column] = rng.choice([None, None, 10 ** 6] + [r[PRIMARY_KEYS[parent]] for r in rng.sample(tables[parent], 3)])
    return tables


def deleted_by_hand(tables, requests):
    refers = {}
    for child, column, parent, rule in DELETE_RULES:
        for row in tables[child]:
            refers.setdefault((parent, row[column]), []).append((child, row[PRIMARY_KEYS[child]], rule))

    def closure(start):
        seen, todo = set(start), list(start)
        while todo:
            for child, pk, rule in refers.get(todo.pop(), []):
                if rule == CASCADE and (child, pk) not in seen:
                    seen.add((child, pk))
                    todo.append((child, pk))
        return seen

    left = set(requests)
    while True:
        gone = closure(left)
        held = {x for x in gone if any(rule == RESTRICT and (child, pk) not in gone for child, pk, rule in refers.get(x, []))}
        blocked = {x for x in left if closure([x]) & held}
        if not blocked:
            break
        left -= blocked
    freed = {(child, pk) for x in gone for child, pk, rule in refers.get(x, []) if rule == SET_NULL} - gone
    return {(*x, "removida") for x in gone} | {(*x, "bloqueada") for x in set(requests) - left} | {(*x, "referencia_nula") for x in freed}


def test_requests_for_any_rows(spark, tmp_path):
    rng = random.Random(4)
    tables = random_tables(rng, 60)
    wanted = [(name, row[PRIMARY_KEYS[name]]) for name, rows in tables.items() for row in rows if rng.random() < 0.6]
    write(spark, tmp_path, tables)
    t = Catalog(spark, str(tmp_path))
    asked = spark.createDataFrame([*wanted, *wanted[:5], ("tb_aluno", 999_999), ("tb_matricula", None)], "tabela string, pk long")
    done = {tuple(r) for r in references.delete_rows(t, asked, f"{tmp_path}/depois").collect()}
    want = deleted_by_hand(tables, wanted)
    assert done == want and {x[2] for x in want} == {"removida", "bloqueada", "referencia_nula"}
    after = Catalog(spark, f"{tmp_path}/depois")
    gone = {x[:2] for x in want if x[2] == "removida"}
    changed = {r.removesuffix(".parquet") for r in map(lambda p: p.name, (tmp_path / "depois").iterdir())}
    for child, column, parent, _ in DELETE_RULES:
        if references.stored_in(child) in changed:
            rows = after.raw(child).select(PRIMARY_KEYS[child], column).collect()
            assert {r[0] for r in rows} == {r[PRIMARY_KEYS[child]] for r in tables[child]} - {pk for name, pk in gone if name == child}
            assert not {(parent, r[1]) for r in rows} & gone


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_departed_families(spark, duck, sf):
    root = scale_dir(sf)
    assert_same_rows(references.delete_with_references(spark, root), duck(root), references.DELETE_WITH_REFERENCES_SQL)


def test_second_delete_removes_nothing(spark, tmp_path):
    t = Catalog(spark, scale_dir("sf0.001"))
    references.delete_rows(t, references.departed_families(t), str(tmp_path))
    names = [p.name.removesuffix(".parquet") for p in tmp_path.iterdir() if p.name.startswith("tb_")]
    after = {name: spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in names}
    for name, schema in REGISTER_SCHEMAS.items():
        after[name] = after[REGISTER].where(F.col("tabela") == name).select(*schema.fieldNames())
    later = t.with_tables(**after)
    again = references.delete_rows(later, references.departed_families(later), f"{tmp_path}/again")
    assert again.where("acao <> 'bloqueada'").count() == 0


# Valid and invalid numbers made up for the test.
CPFS = ["52998224725", "11144477735", "12345678909", "00000000000", "5299822472", None]


def merged_by_hand(tables):
    moved, done = {}, {}
    for name, cpf in references.PEOPLE.items():
        groups = {}
        for row in tables[name]:
            if row[cpf] in CPFS[:2]:
                groups.setdefault(row[cpf], []).append(row[PRIMARY_KEYS[name]])
        moved[name] = {pk: min(g) for g in groups.values() for pk in g if pk != min(g)}
        done |= {(name, pk): ("fundida", new) for pk, new in moved[name].items()}
    for name, key in references.MERGE_KEYS.items():
        refs = {column: moved[parent] for child, column, parent, _ in DELETE_RULES if child == name and parent in moved}
        groups, changed = {}, set()
        for row in tables[name]:
            pk, new = row[PRIMARY_KEYS[name]], {c: refs.get(c, {}).get(row.get(c), row.get(c)) for c in key}
            if any(new[c] != row.get(c) for c in key):
                changed.add(pk)
                if name == "tb_vinculo_familiar" and new["fk_aluno_1"] == new["fk_aluno_2"]:
                    done[name, pk] = ("removida", None)
                    continue
                done[name, pk] = ("reescrita", None)
            if None not in new.values():
                groups.setdefault(tuple(fold(x) if isinstance(x, str) else x for x in new.values()), []).append(pk)
        moved[name] = {pk: min(g) for g in groups.values() if changed & set(g) for pk in g if pk != min(g)}
        done |= {(name, pk): ("fundida", new) for pk, new in moved[name].items()}
    return {(*x, *y) for x, y in done.items()}


def test_merges_follow_references(spark, tmp_path):
    rng = random.Random(1)
    tables = random_tables(rng, 60)
    for name, cpf in references.PEOPLE.items():
        for row in tables[name]:
            row[cpf] = rng.choice(CPFS)
    for name, key in references.MERGE_KEYS.items():
        for column in key:
            kind = SCHEMAS[name][column].dataType.simpleString()
            for row in tables[name]:
                if kind != "bigint":
                    row[column] = rng.choice([None, DAY, DAY]) if kind == "date" else rng.choice([None, "Evasão ", "evasao", "EVASAO", "x"])
                elif column == "fk_turma":
                    row[column] = rng.choice([1, 2])
                elif column == "fk_matricula":
                    row[column] = rng.randint(1, 60)
                elif name == "tb_vinculo_familiar":
                    row[column] = rng.choice([None, *range(1, 20)])
    write(spark, tmp_path, tables)
    found = {tuple(r) for r in references.merge_people(Catalog(spark, str(tmp_path)), f"{tmp_path}/depois").collect()}
    want = merged_by_hand(tables)
    assert found == want and {x[2] for x in want} == {"removida", "fundida", "reescrita"}
    assert any(x[0] == "tb_frequencia" and x[2] == "fundida" for x in want)
    gone, after = {x[:2]: x[3] for x in want if x[2] == "fundida"}, Catalog(spark, f"{tmp_path}/depois")
    for child, column, parent, _ in DELETE_RULES:
        if child in references.MERGE_KEYS and (parent in references.MERGE_KEYS or parent in references.PEOPLE):
            assert not {(parent, r[0]) for r in after.raw(child).select(column).collect()} & set(gone)


def test_merging_twice_changes_nothing(spark, tmp_path):
    t = Catalog(spark, scale_dir("sf0.01"))
    assert references.merge_people(t, str(tmp_path)).count() > 0
    again = references.merge_people(Catalog(spark, str(tmp_path)), f"{tmp_path}/again")
    assert again.count() == 0
