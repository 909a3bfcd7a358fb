"""Operators checked against brute-force answers on small rows built here, odd rows included."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions.labels import ORDER_SIZE_EDGES, ORDER_SIZE_LABELS, bucketize
from tessera.functions.numbers import round_half_up
from tessera.functions.text import lower_trim, normalize_token
from tessera.operators import aggregates, constraints, joins, sampling, scans
from tessera.plans import inventory, staff
from tests.plans import plan_text as _plan


def rows_of(df, *cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


# ---------------------------------------------------------------- ordered scans


def test_running_scan_matches_a_window_with_a_hot_key_and_nulls(spark):
    rng = random.Random(7)
    data = []
    for i in range(3000):
        key = "hot" if i % 3 else rng.choice(["a", "b", None])
        value = None if i % 17 == 0 else float(rng.randint(1, 50))
        data.append((i, key, rng.randint(0, 400), value))
    df = spark.createDataFrame(data, "id long, k string, t int, x double")
    out = scans.running_scan(
        df,
        ["k"],
        ["t", "id"],
        {"s": (scans.SUM, F.col("x")), "c": (scans.COUNT, F.col("x")), "l": (scans.LAST, F.col("x"))},
        partitions=7,
    )
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    expected = df.select(
        "id",
        F.sum("x").over(w).alias("s"),
        F.count("x").over(w).alias("c"),
        F.last("x", ignorenulls=True).over(w).alias("l"),
    )
    assert rows_of(out, "id", "s", "c", "l") == rows_of(expected, "id", "s", "c", "l")


def test_running_scan_spreads_a_hot_key_over_partitions(spark):
    df = spark.range(0, 4000).select(F.lit("hot").alias("k"), F.col("id").alias("t"), F.lit(1).alias("one"))
    out = scans.running_scan(df, ["k"], ["t"], {"n": (scans.COUNT, F.col("one"))}, partitions=8)
    got = sorted((r["t"], r["n"]) for r in out.collect())
    assert got == [(t, t + 1) for t in range(4000)]


def test_serial_ids_are_consecutive_and_follow_the_order(spark):
    names = [f"ORD{n:03d}" for n in random.Random(3).sample(range(1000), 300)]
    names += names[:5]  # exact repeats take consecutive ids
    df = spark.createDataFrame([(n,) for n in names], "Order_ID string")
    out = sorted((r["serial_id"], r["Order_ID"]) for r in scans.serial_ids(df, ["Order_ID"], partitions=5).collect())
    assert [s for s, _ in out] == list(range(1, len(names) + 1))
    assert [o for _, o in out] == sorted(names)


def test_serial_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "Order_ID string")
    assert scans.serial_ids(df, ["Order_ID"]).count() == 0


def test_asof_join_takes_latest_snapshot_on_or_before(spark):
    sales = spark.createDataFrame(
        [
            (1, "S1", "2024-01-01"),  # before every snapshot
            (2, "S1", "2024-01-05"),  # on a snapshot date
            (3, "S1", "2024-01-07"),  # between snapshots
            (4, "S1", "2024-02-01"),  # after the last one
            (4, "S1", "2024-02-01"),  # repeated sale row
            (5, None, "2024-01-07"),  # no SKU
            (6, "S2", "2024-01-07"),  # SKU with no snapshots
        ],
        "transaction_id long, item_sku string, d string",
    ).withColumn("transaction_date", F.to_date("d")).drop("d")
    snaps = spark.createDataFrame(
        [
            ("S1", "2024-01-05", 10, "A"),
            ("S1", "2024-01-10", 20, "B"),
            ("S1", "2024-01-10", 30, "A"),  # same date: the higher stock wins
        ],
        "item_sku string, d string, current_stock long, warehouse_id string",
    ).withColumn("snapshot_date", F.to_date("d")).drop("d")
    out = scans.asof_join(
        sales, snaps, "item_sku", "transaction_date", "snapshot_date",
        ["snapshot_date", "current_stock", "warehouse_id"], ["transaction_id"], ["current_stock", "warehouse_id"],
        partitions=3,
    )
    got = Counter((r["transaction_id"], r["current_stock"], r["warehouse_id"]) for r in out.collect())
    assert got == Counter({(1, None, None): 1, (2, 10, "A"): 1, (3, 10, "A"): 1, (4, 30, "A"): 2, (5, None, None): 1, (6, None, None): 1})


def test_running_salary_golden_window(spark):
    emp = spark.createDataFrame(
        [
            (1, "Sales", 1000.0), (2, "Sales", 1500.0), (3, "IT", 2000.0), (4, "IT", 1800.0), (5, "HR", 1200.0),
        ],
        "employee_id long, department string, salary double",
    )
    got = {r["employee_id"]: (r["running_total"], r["running_avg"], r["rank"], r["row_number"])
           for r in staff.running_salary(emp).collect()}
    assert got == {
        5: (1200.0, 1200.0, 1, 1),
        4: (1800.0, 1800.0, 1, 1),
        3: (3800.0, 1900.0, 2, 2),
        1: (1000.0, 1000.0, 1, 1),
        2: (2500.0, 1250.0, 2, 2),
    }


def test_running_salary_ties_nulls_and_copies(spark):
    emp = spark.createDataFrame(
        [
            (1, "X", None), (2, "X", 10.0), (3, "X", 10.0), (3, "X", 10.0), (4, "X", 20.0), (5, None, 5.0),
        ],
        "employee_id long, department string, salary double",
    )
    got = sorted(tuple(r) for r in staff.running_salary(emp).collect())
    assert got == [
        (1, "X", None, None, None, 1, 1, 1),
        (2, "X", 10.0, 30.0, 10.0, 2, 2, 2),
        (3, "X", 10.0, 30.0, 10.0, 2, 2, 3),
        (3, "X", 10.0, 30.0, 10.0, 2, 2, 4),
        (4, "X", 20.0, 50.0, 12.5, 5, 3, 5),
        (5, None, 5.0, 5.0, 5.0, 1, 1, 1),
    ]


# ---------------------------------------------------------------- joins


def _orders_and_customers(spark):
    orders = spark.createDataFrame(
        [(i, 1 if i % 3 == 0 else (i % 7) + 2, float(i)) for i in range(300)]
        + [(900, None, 5.0), (901, 99, 6.0), (902, 2, 7.0), (902, 2, 7.0)],
        "order_id long, customer_id long, amount double",
    )
    customers = spark.createDataFrame(
        [(c, f"Customer_{c}", ["gold", "silver", None][c % 3]) for c in range(1, 9)],
        "customer_id long, name string, tier string",
    )
    return orders, customers


def test_join_strategies_return_the_same_rows(spark):
    orders, customers = _orders_and_customers(spark)
    plain = orders.join(customers, "customer_id", "inner")
    cols = ["order_id", "customer_id", "amount", "name", "tier"]
    expected = rows_of(plain, *cols)
    variants = [
        joins.join_small_side(orders, customers, "customer_id"),
        joins.join_sort_merge(orders, customers, "customer_id"),
        joins.join_shuffle_hash(orders, customers, "customer_id"),
        joins.join_salted(orders, customers, "customer_id", 4),
        joins.join_salted(orders, customers, "customer_id", 4, hot_keys=[1]),
        joins.join_salted(orders, customers, "customer_id", 4, hot_keys=spark.createDataFrame([(1,)], "customer_id long")),
    ]
    hot, rest = joins.join_hot_key_split(orders, customers, "customer_id", [1])
    variants.append(hot.unionByName(rest))
    for v in variants:
        assert rows_of(v, *cols) == expected


def test_salted_left_join_keeps_unmatched_and_null_keys(spark):
    orders, customers = _orders_and_customers(spark)
    expected = rows_of(orders.join(customers, "customer_id", "left"), "order_id", "customer_id", "name")
    got = rows_of(joins.join_salted(orders, customers, "customer_id", 5, "left", hot_keys=[1]), "order_id", "customer_id", "name")
    assert got == expected


def test_outer_indicator_golden_case(spark):
    a = spark.createDataFrame(
        [("P85", "2022-12-24", 4142, "A"), ("P85", "2025-06-06", 1853, "A"), ("P85", "2025-09-10", 1013, "A"),
         ("P1", "2024-01-01", 5, "A"), (None, "2024-01-01", 6, "A")],
        "item_sku string, snapshot_date string, current_stock long, warehouse_id string",
    )
    d = spark.createDataFrame(
        [("P85", "2023-07-10", 3369, "D"), ("P85", "2023-10-21", 1165, "D"), ("P85", "2024-01-27", 4711, "D"),
         ("P2", "2024-01-01", 7, "D")],
        "item_sku string, snapshot_date string, current_stock long, warehouse_id string",
    )
    out = joins.join_outer_indicator(a, d, "item_sku")
    flags = Counter((r["item_sku"], r["_merge"]) for r in out.collect())
    assert flags == Counter({("P85", "both"): 9, ("P1", "left_only"): 1, (None, "left_only"): 1, ("P2", "right_only"): 1})
    assert dict(out.dtypes)["current_stock_x"] == "bigint"


# ---------------------------------------------------------------- aggregates, constraints, sampling


def test_top_k_per_group_keeps_ties(spark):
    df = spark.createDataFrame(
        [("a", 1, 10.0), ("a", 2, 10.0), ("a", 3, 9.0), ("a", 4, 8.0), ("a", 5, None), ("b", 6, 1.0)],
        "g string, id long, v double",
    )
    got = rows_of(aggregates.top_k_per_group(df, ["g"], [F.col("v").desc_nulls_last()], 2), "id", "rank")
    assert got == Counter({(1, 1): 1, (2, 1): 1, (6, 1): 1})


def test_key_share_profile_counts_null_keys(spark):
    df = spark.createDataFrame([(1,)] * 5 + [(None,)] * 3 + [(2,)] * 2, "k long")
    got = [tuple(r) for r in aggregates.key_share_profile(df, "k", 2).collect()]
    assert got == [(1, 5, 50.0), (None, 3, 30.0)]


def test_constraints_on_clean_and_broken_enrollments(spark):
    students = spark.createDataFrame([(i,) for i in range(1, 5)], "student_id long")
    enroll = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (3, 3), (4, 1), (4, 4)], "student_id long, course_id long")
    assert constraints.unique_violations(enroll, ["student_id", "course_id"]).count() == 0
    assert constraints.foreign_key_violations(enroll, students, "student_id", "student_id").count() == 0
    broken = enroll.union(spark.createDataFrame([(1, 1), (9, 1), (None, 2)], "student_id long, course_id long"))
    assert rows_of(constraints.unique_violations(broken, ["student_id", "course_id"]), "student_id", "course_id") == Counter({(1, 1): 1})
    assert rows_of(constraints.foreign_key_violations(broken, students, "student_id", "student_id"), "student_id") == Counter({(9,): 1})
    keys = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")
    assert rows_of(constraints.primary_key_violations(keys, ["id"]), "id", "row_count") == Counter({(1, 2): 1, (None, 1): 1})


def test_column_rules_count_characters_not_bytes(spark):
    df = spark.createDataFrame([("é" * 5, None), ("abcdef", "x")], "name string, req string")
    got = rows_of(constraints.column_rule_violations(df, ["req"], {"name": 5}), "rule_column", "rule", "violations")
    assert got == Counter({("req", "required", 1): 1, ("name", "max_length", 1): 1})


def test_sample_exact_is_reproducible_and_a_sub_multiset(spark):
    df = spark.createDataFrame([(i % 40,) for i in range(100)], "v long")
    a = [tuple(r) for r in sampling.sample_exact(df, 10, 5).collect()]
    b = [tuple(r) for r in sampling.sample_exact(df.repartition(7), 10, 5).collect()]
    assert len(a) == 10 and Counter(a) == Counter(b)
    pool = Counter(tuple(r) for r in df.collect())
    assert all(pool[k] >= n for k, n in Counter(a).items())
    assert sampling.sample_exact(df, 1000, 5).count() == 100


def test_sample_with_replacement_draws_exactly_n(spark):
    df = spark.createDataFrame([(i,) for i in range(5)], "v long")
    drawn = sampling.sample_with_replacement(df, 50, 1)
    rows = drawn.collect()
    assert sorted(r["draw"] for r in rows) == list(range(1, 51))
    assert {r["v"] for r in rows} <= set(range(5)) and len({r["v"] for r in rows}) > 1
    again = sampling.sample_with_replacement(df.repartition(3), 50, 1)
    assert rows_of(drawn, "draw", "v") == rows_of(again, "draw", "v")


# ---------------------------------------------------------------- scalar functions


def test_text_cleaning_examples(spark):
    # Status values below are made up for the test, padded with spaces and tabs on purpose.
    df = spark.createDataFrame(
        [(" Completed",), ("in-progress",), ("complete d",), ("",), (None,), ("COMPLETED ",), ("pending\t",), ("\tOK\n",)],
        "s string",
    )
    out = df.select("s", normalize_token("s").alias("n"), lower_trim("s").alias("t")).collect()
    norm = {r["s"]: r["n"] for r in out}
    trimmed = {r["s"]: r["t"] for r in out}
    assert norm[" Completed"] == "completed" and norm["in-progress"] == "in_progress"
    assert norm["complete d"] == "complete_d" and norm[""] == "" and norm[None] == "unknown"
    assert norm["\tOK\n"] == "ok"
    assert trimmed["COMPLETED "] == "completed" and trimmed["pending\t"] == "pending\t" and trimmed[None] is None


def test_bucket_edges_and_rounding(spark):
    df = spark.createDataFrame([(99.99,), (100.0,), (499.99,), (500.0,), (None,), (1.005,), (2.675,)], "x double")
    out = df.select(
        "x",
        bucketize("x", ORDER_SIZE_EDGES, ORDER_SIZE_LABELS, "left").alias("l"),
        bucketize("x", ORDER_SIZE_EDGES, ORDER_SIZE_LABELS, "right").alias("r"),
        round_half_up("x", 2).alias("r2"),
    ).collect()
    left = {r["x"]: r["l"] for r in out}
    right = {r["x"]: r["r"] for r in out}
    assert (left[100.0], left[500.0], left[None]) == ("medium", "large", None)
    assert (right[100.0], right[500.0], right[99.99]) == ("small", "medium", "small")
    rounded = spark.createDataFrame([(1.005,), (2.675,), (-1.005,)], "x double").select(round_half_up("x", 2).alias("r"))
    assert [r["r"] for r in rounded.collect()] == [1.01, 2.68, -1.01]


def test_masking_roles(spark):
    # Card numbers and security codes below are made up for the test.
    sales = spark.createDataFrame([(1, "4000123412341234", "123"), (2, None, None)], "transaction_id long, card_number string, cvv string")
    for role in ("admin", "ADMIN", "Admin"):
        assert rows_of(inventory.masked_for(sales, role), "card_number", "cvv") == rows_of(sales, "card_number", "cvv")
    for role in (" admin", None, "analyst"):
        got = rows_of(inventory.masked_for(sales, role), "card_number", "cvv")
        assert got == Counter({("****", "****"): 2})


def test_dedup_keeps_one_copy(spark):
    df = spark.createDataFrame([("a", 1)] * 2 + [("b", 2)] * 3 + [("c", None)], "n string, v long")
    assert df.distinct().count() == 3


def test_dense_grid_fills_unobserved_cells_and_keeps_null_keys(spark):
    df = spark.createDataFrame(
        [("c1", "A", 2.0), ("c1", "A", 4.0), ("c2", "B", 1.0), ("c2", None, 3.0)], "cust string, cat string, v double"
    )
    out = aggregates.dense_grid(df, "cust", "cat", {"n": F.count(F.lit(1)), "s": F.sum("v"), "m": F.avg("v")}, {"n": 0, "s": 0.0})
    got = {(r["cust"], r["cat"]): (r["n"], r["s"], r["m"]) for r in out.collect()}
    assert got == {
        ("c1", "A"): (2, 6.0, 3.0), ("c1", "B"): (0, 0.0, None), ("c1", None): (0, 0.0, None),
        ("c2", "A"): (0, 0.0, None), ("c2", "B"): (1, 1.0, 1.0), ("c2", None): (1, 3.0, 3.0),
    }


def test_multiset_fingerprint_tells_repeats_apart(spark):
    from tessera.operators.checks import same_rows

    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k long, v string")
    b = spark.createDataFrame([(2, None), (1, "x"), (1, "x")], "k long, v string").repartition(3)
    c = spark.createDataFrame([(1, "x"), (2, None), (2, None)], "k long, v string")
    d = spark.createDataFrame([(1, "x"), (1, "x"), (2, "")], "k long, v string")
    assert same_rows(a, b)
    assert not same_rows(a, c) and not same_rows(a, d)
    assert same_rows(a.select("v", "k"), b)


def test_running_scan_splits_a_huge_group_of_identical_rows(spark):
    df = spark.createDataFrame([("k", 1, 1.0)] * 3000 + [("k", 2, 1.0)] * 10, "k string, t int, x double")
    out = scans.running_scan(df, ["k"], ["t"], {"c": (scans.COUNT, F.lit(1))}, partitions=6)
    assert sorted(r["c"] for r in out.collect()) == list(range(1, 3011))
    layout = scans.running_scan(df, ["k"], ["t"], {"c": (scans.COUNT, F.lit(1))}, partitions=6)
    assert layout.filter(F.col("t") == 2).agg(F.min("c")).first()[0] == 3001


def test_outer_indicator_null_safe_option(spark):
    a = spark.createDataFrame([(None, 1), ("k", 2)], "key string, v long")
    b = spark.createDataFrame([(None, 3), ("z", 4)], "key string, v long")
    plain = Counter((r["key"], r["_merge"]) for r in joins.join_outer_indicator(a, b, "key").collect())
    assert plain == Counter({(None, "left_only"): 1, (None, "right_only"): 1, ("k", "left_only"): 1, ("z", "right_only"): 1})
    safe = Counter((r["key"], r["v_x"], r["v_y"], r["_merge"]) for r in joins.join_outer_indicator(a, b, "key", null_safe=True).collect())
    assert safe == Counter({(None, 1, 3, "both"): 1, ("k", 2, None, "left_only"): 1, ("z", None, 4, "right_only"): 1})


def test_running_scan_with_ranges_merged_by_adaptive_execution(spark):
    saved = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "40")
        rng = random.Random(11)
        data = [(i, "hot" if i % 4 else rng.choice(["a", None]), rng.randint(0, 50), float(rng.randint(1, 9))) for i in range(4000)]
        df = spark.createDataFrame(data, "id long, k string, t int, x double")
        out = scans.running_scan(df, ["k"], ["t", "id"], {"s": (scans.SUM, F.col("x"))})
        w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
        expected = df.select("id", F.sum("x").over(w).alias("s"))
        assert rows_of(out, "id", "s") == rows_of(expected, "id", "s")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved)


def test_sampling_empty_input(spark):
    empty = spark.createDataFrame([], "v long")
    assert sampling.sample_with_replacement(empty, 5, 1).count() == 0
    assert sampling.sample_exact(empty, 5, 1).count() == 0
