"""Top scores equal those of a full comparison."""

import math

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.top_scores import top_scores

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, step, k):
    rows = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    out = []
    for q in (i for i in rows if i % step == 0):
        scores = sorted((-sum(a * b for a, b in zip(rows[q], v)), i) for i, v in rows.items() if i != q)
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def found(spark, rows, step=5, k=5, **sizes):
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows], SCHEMA)
    return sorted(map(tuple, top_scores(table, F.col("vec_id") % step == 0, k=k, **sizes).collect()))


def test_equals_full_comparison_over_many_blocks(spark):
    draw = np.random.default_rng(3)
    vectors = np.float32(draw.normal(size=(900, 6)) / 2)
    vectors[:200] = np.round(vectors[:200])  # many ties, zeros and equal rows
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    assert found(spark, rows, block_rows=200, block_queries=50) == brute_force(rows, 5, 5)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1.0, float("nan")]), (3, None), (4, [float("inf"), 1.0])]
    rows += [(None, [9.0, 9.0]), (5, [1.0, None]), (10, [0.0, 0.0]), (1, [0.5, 0.5])]
    assert found(spark, rows) == [(0, 1, 1, 256 * 128), (0, 2, 10, 0), (10, 1, 0, 0), (10, 2, 1, 0)]


def test_large_components_stay_exact(spark):
    rows = [(0, [2.0**23, 1.0]), (1, [2.0**22, 0.0]), (2, [2.0**22, 1.0 / 256])]
    assert found(spark, rows) == brute_force(rows, 5, 5)


def test_no_vectors(spark):
    assert found(spark, []) == []
    assert found(spark, [(0, [1.0])]) == []
