"""Exact top-k search against brute force, on vectors made up here."""

import math
import random

import pytest
from pyspark.sql import functions as F

from casework.llm import top_scores as search


def best(rows, k):
    usable = {(i, tuple(math.floor(64 * x) for x in v)) for i, v, _ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for q, a in usable:
        if q % 5 == 0:
            others = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q and len(a) == len(b))
            found |= {(q, n, i, -s) for n, (s, i) in enumerate(others[:k], 1)}
    return found


@pytest.mark.parametrize("size", [1.0, 1e6])
def test_top_scores_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(search, "CANDIDATES", 60)
    monkeypatch.setattr(search, "QUERIES", 25)
    r = random.Random(4)
    rows = [(i, [r.gauss(0, size) for _ in range(6)], 0) for i in range(300)]
    rows += [(i, [size, 0.5, 0.0, 0.0, 0.0, -size], 0) for i in range(300, 500)]  # equal vectors
    rows += [(501, None, 0), (505, [1.0, None], 0), (510, [float("nan")] * 6, 0), (515, [float("inf")] * 6, 0), (None, [1.0] * 6, 0), (520, [], 0), (525, [1.0, 2.0], 0), (526, [2.0, 2.0], 0)]
    rows += rows[:3]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, score int")
    found = search.top_scores(vectors, F.col("vec_id") % 5 == 0, k=7)
    assert sorted(map(tuple, found.collect())) == sorted(best(rows, 7))


def test_an_empty_table_has_no_scores(spark):
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert search.top_scores(vectors, F.lit(True)).count() == 0
