"""Products bought together, joins over stored buckets, and active users from stored summaries."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

import numpy as np

from tessera.operators.pairs import items_together
from tessera.plans import clicks, shop
from tessera.sources.layout import write_bucketed_table
from tessera.workspace import run_dir
from tests.oracle import duckdb_rows
from tests.plans import plan_text


def test_pairs_equal_a_plain_count_over_many_blocks(spark):
    draw = np.random.default_rng(1)
    sets = {s: {int(x) for x in np.minimum(draw.pareto(0.5, draw.integers(1, 9)), 40)} for s in range(3000)}
    sets[-5], sets[3000] = set(range(-3, 60)), {59}  # one that holds every item, one that holds a single one
    rows = [(s, i) for s, items in sets.items() for i in items]
    rows += rows[:200] + [(None, 1), (7, None)]
    table = spark.createDataFrame(rows, "set long, item int")
    holders, together = Counter(i for x in sets.values() for i in x), Counter(p for x in sets.values() for p in combinations(sorted(x), 2))
    for sizes in ({}, {"rows_at_once": 2500, "items_at_once": 20}):
        out = items_together(table, **sizes).collect()
        assert len(out) == len(together) and {(r[0], r[1]): r[2] for r in out} == together
        assert all(abs(r["lift"] - r["sets"] * len(sets) / (holders[r[0]] * holders[r[1]])) < 1e-9 for r in out)
    assert items_together(table.limit(0)).count() == 0


def test_heavy_customer_is_joined_without_its_bucket_or_a_shuffle(spark):
    orders = [(i, 1 if i % 2 else i, 3, 1.0, "completed") for i in range(4000)] + [(9999, None, 1, 1.0, None), (9998, 77777, 1, 1.0, None)]
    orders = spark.createDataFrame(orders, "order_id long, customer_id long, product_id int, amount double, status string")
    customers = spark.createDataFrame([(i, f"c{i}", "US", None) for i in range(4001)], "customer_id long, name string, country string, tier string")
    folder = run_dir(spark, "buckets")
    tables = [write_bucketed_table(rows, f"{folder}/{name}", "customer_id", 4) for name, rows in (("orders", orders), ("customers", customers))]
    joined = shop.join_stored_buckets(spark, *tables, f"{folder}/orders")
    plan = plan_text(joined, "simple")
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" in plan and "BroadcastHashJoin" in plan
    assert sorted(r["order_id"] for r in joined.collect()) == list(range(4000))
    for table in tables:
        spark.sql(f"DROP TABLE {table}")


def test_bucketed_tables_are_dropped_after_the_join(spark, small_dir):
    before = {t.name for t in spark.catalog.listTables()}
    assert shop.shop_bucketed_join(spark, small_dir).count() > 0
    assert {t.name for t in spark.catalog.listTables()} == before


def test_active_users_of_any_span(spark):
    day = dt.date(2024, 2, 28)
    rows = [(1, day), (1, day), (2, day), (1, day + dt.timedelta(1)), (3, day + dt.timedelta(7)), (4, day + dt.timedelta(30))]
    daily = clicks.daily_user_summaries(spark.createDataFrame(rows, "user_id long, event_date date"))
    out = sorted(map(tuple, clicks.active_users(daily, (1, 7, 30)).collect()))
    assert out == [(day, 2, 2, 2), (day + dt.timedelta(1), 1, 2, 2), (day + dt.timedelta(7), 1, 2, 3), (day + dt.timedelta(30), 1, 1, 3)]


def test_active_users_stay_within_their_error(spark, mid_dir):
    exact = {r[0]: r[1:] for r in duckdb_rows(clicks.ACTIVE_USERS_SQL, mid_dir)[1]}
    got = {r[0]: tuple(r)[1:] for r in clicks.click_active_users(spark, mid_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(a / b - 1) < 0.05 for day in exact for a, b in zip(got[day], exact[day]))

    many = spark.range(300_000).selectExpr("id % 90000 as user_id", "date_add(date'2024-01-01', cast(id % 3 as int)) as event_date")
    for row in clicks.active_users(clicks.daily_user_summaries(many), (1, 2, 3)).collect():
        assert all(abs(a / (30_000 * min(n, row["event_date"].day)) - 1) < 0.05 for n, a in zip((1, 2, 3), tuple(row)[1:]))
