"""Highest inner products against scores of all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from pumpwatch.llm import inner_product_search as search


def _rows(n, width):
    pick = random.Random(n)
    rows = [(i, [pick.gauss(0, 0.3) for _ in range(width)], "x") for i in range(n)]
    for i in range(0, n, 7):  # repeated vectors, so scores tie
        rows[i] = (i, rows[3][1], "x")
    return rows + [(9_000, None, "x"), (9_100, [], "x"), (9_200, [None] * width, "x"), (9_300, [float("nan")] * width, "x"), (9_400, [math.inf] * width, "x")]


@pytest.mark.parametrize(("n", "shard_rows"), [(700, 100), (700, 4096), (6, 4096)])
def test_equals_all_pairs(spark, monkeypatch, n, shard_rows):
    monkeypatch.setattr(search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(search, "LEAF_ROWS", 8)
    rows = _rows(n, 8)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = {}
    for r in search.top_inner_products(vectors, F.col("vec_id") % 5 == 0).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    whole = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows[:n]}
    for q in range(0, n, 5):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        assert found.pop(q) == {k + 1: (i, -s) for k, (s, i) in enumerate(scores)}
    assert not found


def test_empty_table(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert search.top_inner_products(vectors, F.lit(True)).count() == 0
