"""Best inner products against a full computation."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from sightline.llm import topk_search

SCHEMA = "vec_id long, embedding array<float>"


def expected(rows, k):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        yield from ((q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k]))


def search(spark, rows, k):
    found = topk_search.search(topk_search.impacts(spark.createDataFrame(rows, SCHEMA)), F.col("vec_id") % 20 == 0, k)
    return sorted(tuple(r) for r in found.select("query_id", "rank", "vec_id", "score").collect())


def test_best_matches_equal_a_full_computation(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "VECTORS", 100)
    monkeypatch.setattr(topk_search, "QUERIES", 10)
    rng = random.Random(3)
    rows = [(i, [float(rng.choice((-0.5, 0.25, 0.0)) if i % 4 else rng.randrange(-64, 64) / 64) for _ in range(12)]) for i in range(600)]
    rows[40], rows[41], rows[42], rows[43] = (40, None), (41, [None] * 12), (42, [float("nan")] * 12), (43, [float("inf")] * 12)
    assert search(spark, rows + rows[:5], 20) == sorted(expected(rows, 20))


def test_fewer_vectors_than_asked_for(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (20, [0.0, -1.0])]
    assert search(spark, rows, 20) == sorted(expected(rows, 20))
    assert search(spark, [], 20) == [] == search(spark, rows[:1], 20)
