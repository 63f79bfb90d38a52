"""Exact search against sorting all scores of each query."""

import numpy as np
from pyspark.sql import functions as F

from inkframe.llm import topk_search
from inkframe.llm.topk_search import exact_top_k, is_finite, quantize


def by_sorting(rows, k):
    out = []
    for r, i, w in rows:
        if i % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(w, v)), j, s) for s, j, v in rows if s != r)
            out += [(i, n + 1, j, -s) for n, (s, j, _) in enumerate(scores[:k])]
    return sorted(out)


def test_matches_sorting_with_ties_repeats_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "QUERIES_PER_PASS", 7)
    draw = np.random.default_rng(3)
    rows = [(k, int(k // 2 if k < 20 else k), [int(x) for x in draw.integers(-2, 3, 6) * (draw.random(6) < 0.6)]) for k in range(90)]
    vectors = spark.createDataFrame(rows, "row long, id long, weights array<long>").repartition(3)
    found = exact_top_k(vectors, F.col("id") % 5 == 0, 4).collect()
    assert sorted(map(tuple, found)) == by_sorting(rows, 4)


def test_few_and_no_rows(spark):
    vectors = spark.createDataFrame([(0, 0, [1, 2]), (1, 1, [3, -1]), (2, 2, None)], "row long, id long, weights array<long>")
    assert [tuple(r) for r in exact_top_k(vectors, F.col("id") % 5 == 0).collect()] == [(0, 1, 1, 1)]
    assert exact_top_k(vectors.limit(0), F.col("id") % 5 == 0).count() == 0


def test_quantize_floors_and_odd_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [([0.5, -0.001],), ([nan],), ([1.0, inf],), ([None],), (None,), ([],)]
    df = spark.createDataFrame(rows, "v array<float>").where(is_finite(F.col("v")))
    assert [r[0] for r in df.select(quantize(F.col("v"))).collect()] == [[128, -1], []]
