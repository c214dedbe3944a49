"""Families, and the account of source rows against the stored facts."""

import pytest

from oficina.operators.components import components


def test_components_of_chains_and_stars(spark):
    links = [(k + 1, k) for k in range(100, 160)] + [(500, k) for k in range(600, 650)] + [(7, 7), (9, None), (8, 6), (6, 8)]
    found = {r[0]: r[1] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(101, 161)} | {k: 500 for k in range(600, 650)} | {8: 6}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
