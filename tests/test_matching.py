"""Acceptance in parallel rounds against requests judged one at a time."""

import random
from collections import Counter

import pytest

from oficina.operators import matching
from oficina.operators.keys import number_in_groups
from pyspark.sql import functions as F

ROWS = "rid long, aluno long, turma long, lugares int"


def one_by_one(rows):
    taken, used, accepted = set(), Counter(), set()
    for rid, a, b, room in sorted(rows):
        if (a is None or a not in taken) and (b is None or room is None or used[b] < room):
            taken.add(a)
            used[b] += 1
            accepted.add(rid)
    return accepted


@pytest.mark.parametrize("few", [0, 20, 4096])
def test_rounds_give_the_answer_of_single_judgements(spark, few):
    rng = random.Random(few)
    rooms = {b: rng.choice([None, 0, 1, 3, 40]) for b in range(30)} | {None: 5}
    rows = []
    for rid in range(1500):
        b = rng.choice([None, 0, 0, 0, *range(30)])
        rows.append((rid, rng.choice([None, *range(400)]), b, rooms[b]))
    found = matching.greedy_accept(spark.createDataFrame(rows, ROWS), "rid", "aluno", "turma", ["rid"], "lugares", few=few).collect()
    assert len(found) == len({r[0] for r in found}) and {r[0] for r in found} == one_by_one(rows)


def test_long_chain(spark, monkeypatch):
    # each request waits for the one before: the student's or the class's
    rows = [(k, (k + 1) // 2, k // 2, 1) for k in range(400)]
    sizes = []
    judge = matching.judge_in_order
    monkeypatch.setattr(matching, "judge_in_order", lambda rest, *a: sizes.append(rest.count()) or judge(rest, *a))
    found = matching.greedy_accept(spark.createDataFrame(rows, ROWS), "rid", "aluno", "turma", ["rid"], "lugares", few=395)
    assert {r[0] for r in found.collect()} == one_by_one(rows) and 0 < sizes[0] <= 395


def test_numbers_in_a_group_that_holds_most_rows(spark):
    rows = [(k, k * 7 % 5000, 1 if k % 10 else k % 7, 0) for k in range(5000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # few rows here would end in one task
    numbered = number_in_groups(spark.createDataFrame(rows, ROWS).repartition(6), "turma", [F.desc("aluno"), "rid"], "n")
    assert numbered.rdd.getNumPartitions() > 1
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = {}
    for rid, a, b, _ in sorted(rows, key=lambda r: (r[2], -r[1], r[0])):
        want.setdefault(b, []).append(rid)
    assert {(r["turma"], r["n"]): r["rid"] for r in numbered.collect()} == {(b, n + 1): x for b, own in want.items() for n, x in enumerate(own)}
