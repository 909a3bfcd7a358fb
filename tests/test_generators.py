"""Generated tables: exact sizes, unique ids, value ranges, reproducibility under any partitioning,
and the documented distribution tolerances."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tessera.generators import tables as gen


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_same_seed_same_rows_whatever_the_partitioning(spark):
    a = gen.skewed_orders(spark, 2000, 0.1, seed=3)
    b = gen.skewed_orders(spark, 2000, 0.1, seed=3).repartition(5)
    assert _rows(a) == _rows(b)
    assert _rows(gen.skewed_orders(spark, 2000, 0.1, seed=4)) != _rows(a)


def test_skewed_orders_shares(spark):
    n = 100_000
    df = gen.skewed_orders(spark, n, 0.1, seed=1)
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("order_id").alias("ids"),
        F.min("order_id").alias("lo"),
        F.max("order_id").alias("hi"),
        F.avg((F.col("customer_id") == 1).cast("double")).alias("hot"),
        F.min("amount").alias("amin"),
        F.max("amount").alias("amax"),
        F.sum(F.col("customer_id").isNull().cast("int")).alias("nulls"),
    ).first()
    assert (stats["n"], stats["ids"], stats["lo"], stats["hi"]) == (n, n, 0, n - 1)
    assert abs(stats["hot"] - 0.1) <= 0.01 and stats["nulls"] == 0
    assert 10 <= stats["amin"] and stats["amax"] <= 1000
    shares = {r["status"]: r["count"] / n for r in df.groupBy("status").count().collect()}
    assert set(shares) == {"completed", "pending", "cancelled"}
    assert all(abs(s - 1 / 3) <= 0.01 for s in shares.values())


def test_click_events_cover_the_year(spark):
    n = 100_000
    df = gen.click_events(spark, n, seed=2)
    assert df.count() == n and df.select("event_id").distinct().count() == n
    span = df.agg(F.min("event_date"), F.max("event_date"), F.min("user_id"), F.max("user_id")).first()
    assert str(span[0]) >= "2024-01-01" and str(span[1]) <= "2024-12-29"
    assert 1 <= span[2] and span[3] <= 50000
    types = df.groupBy("event_type").count().collect()
    assert all(abs(r["count"] / n - 0.25) <= 0.01 for r in types)


def test_people_ages_are_uniform(spark):
    n = 100_000
    ages = gen.people(spark, n, seed=5).groupBy("age").count().collect()
    assert {r["age"] for r in ages} == set(range(18, 81))
    assert all(abs(r["count"] / n - 1 / 63) <= 0.005 for r in ages)


def test_retail_product_names_follow_the_category(spark):
    df = gen.retail_orders(spark, 20_000, seed=6)
    pairs = df.select("Product_Category", "Product_Name").distinct().collect()
    for r in pairs:
        if r["Product_Category"] in gen.CATEGORY_PRODUCTS:
            assert r["Product_Name"] in gen.CATEGORY_PRODUCTS[r["Product_Category"]]
        else:
            assert r["Product_Name"].endswith(" Item")
    assert df.filter(~F.col("Order_ID").rlike(r"^ORD\d{8}$")).count() == 0


def test_employee_emails_and_departments(spark):
    depts = spark.createDataFrame([(d, "x") for d in ["Engineering", "HR", "Sales"]], "department string, category string")
    df = gen.employees(spark, depts, 3000, seed=7)
    assert df.count() == 3000
    assert {r["department"] for r in df.select("department").distinct().collect()} == {"Engineering", "HR", "Sales"}
    bad = df.filter(
        F.col("email") != F.concat(F.lower("first_name"), F.lit("."), F.lower("last_name"), F.col("employee_id").cast("string"), F.lit("@example.com"))
    )
    assert bad.count() == 0


def test_sku_transactions_are_sorted_and_cards_have_16_digits(spark):
    df = gen.sku_transactions(spark, 5000, seed=8)
    dates = [r["transaction_date"] for r in df.collect()]
    assert dates == sorted(dates)
    assert df.filter(~F.col("card_number").rlike(r"^[1-9]\d{15}$")).count() == 0
    assert df.filter(~F.col("item_sku").rlike(r"^PROD-0\d\d$")).count() == 0


def test_inventory_snapshots_per_sku(spark):
    sales = gen.sku_transactions(spark, 20_000, seed=9)
    snaps = gen.inventory_snapshots(sales, seed=9)
    per_sku = snaps.groupBy("item_sku").count()
    stats = per_sku.agg(F.min("count"), F.max("count"), F.count(F.lit(1))).first()
    assert 5 <= stats[0] and stats[1] <= 15
    assert stats[2] == sales.select("item_sku").distinct().count()
    last = sales.groupBy("item_sku").agg(F.max("transaction_date").alias("last"))
    latest = snaps.groupBy("item_sku").agg(F.max(F.to_date("snapshot_date")).alias("snap"))
    gap = last.join(latest, "item_sku").select(F.datediff("last", "snap").alias("d"))
    assert gap.filter((F.col("d") < 1) | (F.col("d") > 10)).count() == 0
