"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np

from tessera.llm import vector_groups
from tessera.llm.vector_groups import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def found(spark, rows):
    return {r["vec_id"]: tuple(r)[1:] for r in near_duplicate_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()}


def brute_force(rows, least=0.98):
    vectors = np.array([r[1] for r in rows], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    links = (vectors @ vectors.T >= least) & (labels[:, None] == labels)
    low = np.arange(len(rows))
    while (new := np.where(links, low, len(rows)).min(axis=1)).tolist() != low.tolist():
        low = new
    return links.sum(axis=1) - 1, low


def test_recall_of_links_in_sparse_and_dense_places(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(1500, 24))
    close = base[:400] + draw.normal(size=(400, 24)) * 0.08
    dense = base[7] + draw.normal(size=(900, 24)) * 0.09  # hundreds of links each
    vectors = np.float32(np.concatenate((base, close, dense, close[:50])))
    labels = np.concatenate((np.arange(1500) % 3, np.arange(400) % 3, np.full(900, 1), np.arange(50) % 3))
    rows = [(i, [float(x) for x in v], int(k)) for i, (v, k) in enumerate(zip(vectors, labels))]
    got, (links, low) = found(spark, rows), brute_force(rows)
    counts = np.array([got[i][0] for i in range(len(rows))])
    assert (counts <= links).all()
    assert counts.sum() >= 0.95 * links.sum()
    right = np.array([got[i][1] for i in range(len(rows))]) == low
    assert right.mean() > 0.99
    assert all(got[i][2] == (got[i][1] == i) for i in got)


def test_links_that_the_search_misses_are_found_by_comparing_all(spark, monkeypatch):
    """The graph has no edges here, so that a search finds next to nothing."""
    nothing = np.zeros(0, np.int64)
    monkeypatch.setattr(vector_groups, "_build", lambda part: vector_groups.pa.table({"node": nothing, "to": nothing}))
    draw = np.random.default_rng(3)
    base = draw.normal(size=(100, 24))
    vectors = np.float32(np.concatenate((base, base + draw.normal(size=(100, 24)) * 0.05)))
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    got, (links, low) = found(spark, rows), brute_force(rows)
    assert [got[i][:2] for i in range(len(rows))] == list(zip(links.tolist(), low.tolist()))


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0], 1), (1, [2.0, 0.0], 1), (2, [1.0, 0.0], 2), (3, [1.0, 0.0], None), (4, [1.0, 0.0], None)]
    rows += [(5, [0.0, 0.0], 1), (6, [0.0, 0.0], 1), (7, [nan, 1.0], 1), (8, None, 1), (9, [1.0, None], 1), (10, [], 1)]
    rows += [(11, [3.0, 0.0], 1), (12, [1.0, 0.0, 0.0], 1), (13, [1.0, 0.0], 2)]
    got = found(spark, rows)
    assert len(got) == len(rows)
    assert [got[i][:2] for i in (0, 1, 11)] == [(2, 0)] * 3
    assert got[2] == (1, 2, True) and got[13] == (1, 2, False)
    assert all(got[i] == (0, i, True) for i in (3, 4, 5, 6, 7, 8, 9, 10, 12))


def test_no_vectors(spark):
    assert found(spark, []) == {}
