"""Exact search against the inner products of every pair."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vellum.llm import vector_search as V


def brute_force(rows, every, k=5):
    sound = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, (query, a) in enumerate(sound):
        if query is not None and query % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i is None, i or 0, i) for r, (i, b) in enumerate(sound) if r != q)
            out += [(query, rank, i, -score) for rank, (score, _, _, i) in enumerate(scored[:k], 1)]
    return Counter(out)


def vectors(spark, rows):
    df = spark.createDataFrame([(i, v, 1, "clash") for i, v in rows], "vec_id bigint, embedding array<float>, score int, row string")
    return df.repartition(3)


def found(df, every=5):
    return Counter(tuple(r) for r in V.top_k(df, F.col("vec_id") % every == 0).collect())


@pytest.mark.parametrize("numbers,page,block", [(2_000_000, 256, 1024), (400, 7, 10)])
def test_search_equals_brute_force(spark, monkeypatch, numbers, page, block):
    for name, value in {"PART_NUMBERS": numbers, "PAGE_VECTORS": page, "BLOCK_QUERIES": block, "SAMPLE_ROWS": 40}.items():
        monkeypatch.setattr(V, name, value)
    draw = np.random.default_rng(3)
    rows = [(i, (draw.normal(size=6) * draw.choice([0.1, 1, 4]) + 3 * (i % 4)).astype(np.float32).tolist()) for i in range(260)]
    rows += [(300 + i, rows[7][1]) for i in range(90)]  # copies, with ties beyond the last rank
    rows += [(5, rows[5][1]), (10, rows[11][1]), (None, rows[9][1]), (500, None), (505, []), (510, [1.0, None]), (515, [float("nan")]), (520, [float("inf"), 1.0])]
    rows += [(525, [0.0] * 6), (530, [2.0, -1.0]), (535, [-9.0] * 6)]
    assert found(vectors(spark, rows)) == brute_force(rows, 5)


def test_few_or_no_vectors(spark):
    assert not found(vectors(spark, []))
    assert not found(vectors(spark, [(5, [1.0]), (7, None)]))
    rows = [(5, [1.0, 2.0]), (10, [1.0, 2.0]), (3, [-1.0, 0.5])]
    assert found(vectors(spark, rows)) == brute_force(rows, 5)


def test_scores_stay_exact_beyond_doubles(spark):
    rows = [(i, [float(2**21 + i), 1.0, -float(i)]) for i in range(30)]
    assert found(vectors(spark, rows)) == brute_force(rows, 5)
