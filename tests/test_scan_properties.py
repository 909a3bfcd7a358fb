"""Property test: the two-level ordered scan equals a plain window on random small inputs,
including NULL keys, NULL values, ties and a key holding most rows."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import scans

ROW = st.tuples(
    st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
    st.integers(min_value=0, max_value=30),
    st.one_of(st.none(), st.integers(min_value=-5, max_value=20)),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=0, max_size=120), parts=st.integers(min_value=1, max_value=6))
def test_scan_equals_window(spark, rows, parts):
    data = [(i, k, t, None if v is None else float(v)) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, k string, t int, x double")
    out = scans.running_scan(
        df, ["k"], ["t", "id"],
        {"s": (scans.SUM, F.col("x")), "c": (scans.COUNT, F.col("x")), "l": (scans.LAST, F.col("x"))},
        partitions=parts,
    )
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    expected = df.select(
        "id", F.sum("x").over(w).alias("s"), F.count("x").over(w).alias("c"), F.last("x", True).over(w).alias("l")
    )
    got = Counter(tuple(r) for r in out.select("id", "s", "c", "l").collect())
    assert got == Counter(tuple(r) for r in expected.collect())


SALE = st.tuples(st.sampled_from(["hot", "hot", "a", "b", None]), st.integers(min_value=0, max_value=20))
SNAP = st.tuples(st.sampled_from(["hot", "a", "c"]), st.integers(min_value=0, max_value=20), st.integers(min_value=0, max_value=3))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sales=st.lists(SALE, max_size=60), snaps=st.lists(SNAP, max_size=30), parts=st.integers(min_value=1, max_value=5))
def test_asof_equals_brute_force(spark, sales, snaps, parts):
    left = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(sales)], "tid long, sku string, t int")
    right = spark.createDataFrame([(k, t, s) for k, t, s in snaps], "sku string, st int, stock int")
    out = scans.asof_join(left, right, "sku", "t", "st", ["st", "stock"], ["tid"], ["stock"], partitions=parts)
    got = Counter((r["tid"], r["st"], r["stock"]) for r in out.collect())
    expected = Counter()
    for i, (k, t) in enumerate(sales):
        cands = [(st_, s) for kk, st_, s in snaps if kk == k and k is not None and st_ <= t]
        best = max(cands) if cands else (None, None)
        expected[(i, best[0], best[1])] += 1
    assert got == expected


ORDER = st.tuples(st.sampled_from([1, 1, 1, 2, 3, None, 9]), st.integers(min_value=0, max_value=5))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(orders=st.lists(ORDER, max_size=80), n=st.integers(min_value=1, max_value=6))
def test_salted_and_split_joins_equal_the_plain_join(spark, orders, n):
    from tessera.operators import joins

    fact = spark.createDataFrame([(i, c, float(a)) for i, (c, a) in enumerate(orders)], "oid long, cid long, amt double")
    dim = spark.createDataFrame([(1, "g"), (2, "s"), (3, None)], "cid long, tier string")
    cols = ["oid", "cid", "amt", "tier"]
    for how in ("inner", "left"):
        plain = Counter(tuple(r[c] for c in cols) for r in fact.join(dim, "cid", how).collect())
        salted = joins.join_salted(fact, dim, "cid", n, how, hot_keys=[1])
        assert Counter(tuple(r[c] for c in cols) for r in salted.collect()) == plain
    hot, rest = joins.join_hot_key_split(fact, dim, "cid", [1])
    inner = Counter(tuple(r[c] for c in cols) for r in fact.join(dim, "cid").collect())
    assert Counter(tuple(r[c] for c in cols) for r in hot.unionByName(rest).collect()) == inner
