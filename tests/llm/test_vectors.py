"""Vector searches against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from oficina.llm import exact_search, vector_forest

ROWS = "vec_id long, embedding array<float>, score string"
ODD = [(1_000_000, None, "x"), (1_000_020, [float("nan")] * 16, "x"), (1_000_040, [None] + [1.0] * 15, "x"),
       (1_000_060, [], "x"), (1_000_080, [float("inf")] * 16, "x"), (None, [1.0] * 16, "x")]


def table(spark, points, extra=()):
    return spark.createDataFrame([(k, [float(x) for x in p], "x") for k, p in enumerate(points)] + list(extra), ROWS)


def lists(found):
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    return got


def by_hand(points, score, queries, k):
    want = {}
    for q in queries:
        order = sorted((-score(points[q], p), i) for i, p in enumerate(points) if i != q)[:k]
        want[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(order)]
    return want


@pytest.mark.parametrize("tile_rows", [50, 8192])
def test_exact_search(spark, tile_rows):
    points = np.random.default_rng(0).integers(-3, 4, (400, 16)).astype(np.float32) / 7  # many ties
    points[30:60] = points[5]
    product = lambda a, b: int(np.floor(256 * a.astype(float)) @ np.floor(256 * b.astype(float)))
    found = exact_search.nearest(table(spark, points, ODD), F.col("vec_id") % 20 == 0, k=5, tile_rows=tile_rows)
    assert lists(found) == by_hand(points, product, range(0, 400, 20), 5)


def test_products_beyond_doubles():
    a = np.array([[2.0 ** 22, 1.0]])
    assert exact_search.quantized_product(a, a).tolist() == [[2 ** 60 + 2 ** 16]]


def test_few_candidates(spark):
    one = spark.createDataFrame([(0, [1.0, 0.0], "x")], ROWS)
    two = one.union(spark.createDataFrame([(1, [0.5, 0.5], "x"), (2, [0.0, 0.0], "x")], ROWS))
    for search in (exact_search.nearest, vector_forest.nearest):
        assert search(one.limit(0), F.lit(True)).count() == 0
        assert search(one, F.lit(True)).count() == 0
    assert lists(vector_forest.nearest(two, F.col("vec_id") == 0)) == {0: [(1, 1, 0.5)]}
    assert lists(exact_search.nearest(two, F.col("vec_id") == 0)) == {0: [(1, 1, 128 * 256), (2, 2, 0)]}


@pytest.mark.parametrize("range_rows", [60, 50_000])
def test_forest_with_room_for_all_is_exact(spark, range_rows):
    points = np.random.default_rng(1).standard_normal((500, 16)).astype(np.float32)
    points[100:200] = points[7]  # copies: ties go to the smaller id
    found = lists(vector_forest.nearest(table(spark, points, ODD), F.col("vec_id") % 20 == 0, k=20, range_rows=range_rows))
    want = by_hand(points, lambda a, b: float(a.astype(float) @ b.astype(float)), range(0, 500, 20), 20)
    assert found.keys() == want.keys()
    for q in want:
        assert [x[:2] for x in found[q]] == [x[:2] for x in want[q]]
        assert np.allclose([x[2] for x in found[q]], [x[2] for x in want[q]])


def test_forest_recall(spark):
    rng = np.random.default_rng(2)
    centers = rng.standard_normal((60, 16)) * 2
    points = (centers[rng.integers(0, 60, 6000)] + rng.standard_normal((6000, 16)) * 0.5).astype(np.float32)
    found = lists(vector_forest.nearest(table(spark, points), F.col("vec_id") % 100 == 0, k=10, floor=200, range_rows=1000))
    score = points[::100].astype(float) @ points.T.astype(float)
    score[np.arange(60), np.arange(0, 6000, 100)] = -np.inf
    want = np.argsort(-score, axis=1)[:, :10]
    assert np.mean([len({x[1] for x in found[100 * k]} & set(w.tolist())) / 10 for k, w in enumerate(want)]) >= 0.9


def test_prefix_ranges_ascend_until_enough_share_them():
    keys = np.array([0b0000, 0b0001, 0b0011, 0b0100, 0b1000, 0b1001], dtype=np.uint64)
    low, high = vector_forest.prefix_ranges(keys, np.array([0b0000, 0b0111, 0b1001], dtype=np.uint64), 2)
    assert list(zip(low.tolist(), high.tolist())) == [(0, 1), (0, 7), (8, 9)]


@pytest.mark.parametrize("search", [exact_search.nearest, vector_forest.nearest])
def test_repeated_rows_count_once(spark, search):
    points = np.random.default_rng(3).standard_normal((60, 8)).astype(np.float32)
    once = table(spark, points)
    many = once.union(once).union(once.where("vec_id < 9"))
    assert lists(search(many, F.col("vec_id") % 20 == 0, k=5)) == lists(search(once, F.col("vec_id") % 20 == 0, k=5))


def test_forest_finds_the_same_in_ranges_of_any_size(spark):
    points = np.random.default_rng(4).standard_normal((3000, 8)).astype(np.float32)
    few, many = (lists(vector_forest.nearest(table(spark, points), F.col("vec_id") % 50 == 0, k=5, floor=100, range_rows=r))
                 for r in (250, 50_000))
    assert {q: [x[1] for x in v] for q, v in few.items()} == {q: [x[1] for x in v] for q, v in many.items()}
