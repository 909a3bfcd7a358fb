"""Reproducible synthetic tables, generated in parallel from ``spark.range``.

Every value is drawn from a hash of (seed, column name, row id), so a row depends only on its id:
the same seed and size give the same rows whatever the partitioning, and no value passes through
the driver. Row counts default to the size of the matching real table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import scans
from tessera.sources.tables import read_table

# Given names and family names used for generated people and staff.
FIRST_NAMES = (
    "Ada", "Ben", "Cleo", "Dara", "Eli", "Fay", "Gus", "Hana", "Ivo", "Jun",
    "Kai", "Lea", "Milo", "Nia", "Otto", "Pia", "Quin", "Rosa", "Sami", "Tess",
)
LAST_NAMES = (
    "Abbott", "Baker", "Chen", "Diaz", "Evans", "Fischer", "Garcia", "Hughes", "Ito", "Jensen",
    "Khan", "Lopez", "Moreau", "Novak", "Okafor", "Price", "Quinn", "Rossi", "Silva", "Tanaka",
)
# Towns used for generated people.
PEOPLE_CITIES = (
    "Ashford", "Brookville", "Cedar Hills", "Dunmore", "Eastwick", "Fairhaven", "Glenrock",
    "Harborview", "Ironwood", "Juniper", "Kingsport", "Lakeside", "Maplewood", "Northgate",
    "Oakridge", "Pinecrest", "Queensbury", "Riverton", "Stonebridge", "Westfield",
)
# Towns used for generated staff.
STAFF_CITIES = ("Ashford", "Brookville", "Dunmore", "Fairhaven", "Kingsport", "Lakeside", "Riverton", "Westfield")
# Shipping towns used for generated retail orders.
SHIPPING_CITIES = ("Ashford", "Brookville", "Cedar Hills", "Dunmore", "Eastwick", "Fairhaven", "Glenrock", "Harborview")

SHOP_STATUSES = ("completed", "pending", "cancelled")
COUNTRIES = ("US", "UK", "DE", "FR", "CA")
TIERS = ("bronze", "silver", "gold")
EVENT_TYPES = ("click", "view", "purchase", "scroll")
STAFF_STATUSES = ("active", "inactive", "on_leave")
REGIONS = ("North", "Central", "South", "West", "East")
WAREHOUSES = ("A", "B", "C", "D")
PAYMENT_METHODS = ("Credit Card", "PayPal", "Bank Transfer", "Cryptocurrency")
RETAIL_CATEGORIES = ("Electronics", "Books", "Clothing", "Home Goods", "Groceries")
# Four product names for each of the first three categories; the others use "<Word> Item".
CATEGORY_PRODUCTS = {
    "Electronics": ("Desk Radio", "Label Printer", "Solar Charger", "Web Camera"),
    "Books": ("Bird Guide", "Chess Primer", "Poetry Reader", "Star Almanac"),
    "Clothing": ("Linen Scarf", "Rain Poncho", "Wool Socks", "Work Gloves"),
}
ITEM_WORDS = ("Basic", "Classic", "Deluxe", "Eco", "Fresh", "Handy", "Prime", "Smart")


def _hash(seed: int, name: str, *cols: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(name), *cols)


def uniform_int(seed: int, name: str, lo: int, hi: int, *cols: Column) -> Column:
    """Integer uniform on ``lo..hi`` inclusive."""
    return (F.lit(lo) + F.pmod(_hash(seed, name, *cols), F.lit(hi - lo + 1))).cast("long")


def uniform_cents(seed: int, name: str, lo: float, hi: float, *cols: Column) -> Column:
    """Amount uniform on ``[lo, hi]`` with two decimal places."""
    steps = int(round((hi - lo) * 100)) + 1
    cents = F.pmod(_hash(seed, name, *cols), F.lit(steps))
    return F.round(F.lit(lo) + cents / F.lit(100.0), 2)


def uniform_choice(seed: int, name: str, values: Sequence, *cols: Column) -> Column:
    """One of ``values``, each equally likely."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), uniform_int(seed, name, 1, len(values), *cols).cast("int"))


def chance(seed: int, name: str, p: float, *cols: Column) -> Column:
    """True with probability ``p`` (resolution one in a million)."""
    return F.pmod(_hash(seed, name, *cols), F.lit(1_000_000)) < F.lit(int(round(p * 1_000_000)))


def uniform_date(seed: int, name: str, start: str, end: str, *cols: Column) -> Column:
    """Date uniform on ``start..end`` inclusive (ISO text bounds)."""
    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days
    return F.date_add(F.lit(start).cast("date"), uniform_int(seed, name, 0, days, *cols).cast("int"))


def _ids(spark: SparkSession, n: int, start: int = 0) -> DataFrame:
    return spark.range(start, start + n)


def skewed_orders(spark: SparkSession, n: int, hot_share: float = 0.1, seed: int = 42) -> DataFrame:
    """Orders ``0..n-1``; customer 1 owns about ``hot_share`` of them, the rest spread over 2-1000."""
    i = F.col("id")
    customer = F.when(chance(seed, "hot", hot_share, i), F.lit(1)).otherwise(uniform_int(seed, "customer", 2, 1000, i))
    return _ids(spark, n).select(
        i.cast("int").alias("order_id"),
        customer.cast("int").alias("customer_id"),
        uniform_int(seed, "product", 1, 500, i).cast("int").alias("product_id"),
        uniform_cents(seed, "amount", 10, 1000, i).alias("amount"),
        uniform_choice(seed, "status", SHOP_STATUSES, i).alias("status"),
    )


def shop_customers(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """Customers ``1..n`` named ``Customer_<id>`` with a uniform country and tier."""
    i = F.col("id")
    return _ids(spark, n, 1).select(
        i.cast("int").alias("customer_id"),
        F.concat(F.lit("Customer_"), i.cast("string")).alias("name"),
        uniform_choice(seed, "country", COUNTRIES, i).alias("country"),
        uniform_choice(seed, "tier", TIERS, i).alias("tier"),
    )


def click_events(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """A year of clicks: ids ``0..n-1``, 50,000 users, dates 2024-01-01 plus 0-363 days."""
    i = F.col("id")
    return _ids(spark, n).select(
        i.cast("int").alias("event_id"),
        uniform_int(seed, "user", 1, 50000, i).cast("int").alias("user_id"),
        uniform_choice(seed, "type", EVENT_TYPES, i).alias("event_type"),
        F.date_add(F.lit("2024-01-01").cast("date"), uniform_int(seed, "day", 0, 363, i).cast("int")).alias("event_date"),
        uniform_int(seed, "duration", 0, 599, i).cast("int").alias("session_duration_sec"),
    )


def people(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """People ``1..n`` with names from fixed lists, age 18-80 and a city, all uniform."""
    i = F.col("id")
    return _ids(spark, n, 1).select(
        i.alias("id"),
        uniform_choice(seed, "first", FIRST_NAMES, i).alias("first_name"),
        uniform_choice(seed, "last", LAST_NAMES, i).alias("last_name"),
        uniform_int(seed, "age", 18, 80, i).alias("age"),
        uniform_choice(seed, "city", PEOPLE_CITIES, i).alias("city"),
    )


def retail_orders(spark: SparkSession, n: int, seed: int = 42, end_date: str = "2025-12-31") -> DataFrame:
    """Orders ``ORD10000001...`` over the two years before ``end_date``; the product name depends on
    the category."""
    i = F.col("id")
    category = uniform_choice(seed, "category", RETAIL_CATEGORIES, i)
    product = uniform_int(seed, "product", 1, 4, i).cast("int")
    name = F.concat(uniform_choice(seed, "word", ITEM_WORDS, i), F.lit(" Item"))
    for cat, names in CATEGORY_PRODUCTS.items():
        name = F.when(category == cat, F.element_at(F.array(*[F.lit(v) for v in names]), product)).otherwise(name)
    start = (dt.date.fromisoformat(end_date) - dt.timedelta(days=729)).isoformat()
    return _ids(spark, n).select(
        F.concat(F.lit("ORD"), (i + 10000001).cast("string")).alias("Order_ID"),
        F.concat(F.lit("CUST"), uniform_int(seed, "customer", 10000, 10999, i).cast("string")).alias("Customer_ID"),
        uniform_date(seed, "date", start, end_date, i).alias("Order_Date"),
        category.alias("Product_Category"),
        name.alias("Product_Name"),
        uniform_int(seed, "quantity", 1, 5, i).cast("smallint").alias("Quantity"),
        uniform_cents(seed, "price", 5, 500, i).alias("Price_USD"),
        uniform_choice(seed, "city", SHIPPING_CITIES, i).alias("Shipping_City"),
        uniform_choice(seed, "payment", PAYMENT_METHODS, i).alias("Payment_Method"),
    )


def employees(spark: SparkSession, departments: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Staff ``1..n`` with departments drawn uniformly from ``departments`` and an email address
    built from the name and id."""
    numbered = scans.serial_ids(departments.select("department").distinct(), ["department"], "_dept_no")
    count = numbered.select(F.count(F.lit(1))).scalar()
    i = F.col("id")
    first = uniform_choice(seed, "first", FIRST_NAMES, i)
    last = uniform_choice(seed, "last", LAST_NAMES, i)
    rows = _ids(spark, n, 1).select(
        i.cast("int").alias("employee_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        F.concat(F.lower(first), F.lit("."), F.lower(last), i.cast("string"), F.lit("@example.com")).alias("email"),
        (F.lit(1) + F.pmod(_hash(seed, "department", i), count)).alias("_dept_no"),
        uniform_choice(seed, "city", STAFF_CITIES, i).alias("city"),
        uniform_cents(seed, "salary", 40000, 150000, i).alias("salary"),
        uniform_date(seed, "hired", "2015-01-01", "2024-12-31", i).alias("hire_date"),
        uniform_choice(seed, "status", STAFF_STATUSES, i).alias("status"),
        uniform_int(seed, "years", 0, 30, i).cast("int").alias("years_experience"),
    )
    joined = rows.join(numbered, "_dept_no")
    return joined.select(
        "employee_id", "first_name", "last_name", "email", "department", "city", "salary", "hire_date", "status",
        "years_experience",
    )


def sku_transactions(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """Sales ``10000...`` of SKUs PROD-000..PROD-099 with fake card fields, sorted by date."""
    i = F.col("id")
    card = F.concat(uniform_int(seed, "card_lead", 1, 9, i).cast("string"),
                    F.lpad(uniform_int(seed, "card_rest", 0, 10**15 - 1, i).cast("string"), 15, "0"))
    rows = _ids(spark, n, 10000).select(
        i.alias("transaction_id"),
        F.concat(F.lit("PROD-"), F.lpad(uniform_int(seed, "sku", 0, 99, i).cast("string"), 3, "0")).alias("item_sku"),
        uniform_choice(seed, "region", REGIONS, i).alias("region"),
        uniform_date(seed, "date", "2023-01-01", "2025-12-31", i).alias("transaction_date"),
        uniform_cents(seed, "price", 10, 500, i).alias("unit_price"),
        uniform_int(seed, "units", 1, 100, i).alias("units_sold"),
        card.alias("card_number"),
        uniform_int(seed, "cvv", 100, 998, i).cast("string").alias("cvv"),
    )
    return rows.orderBy("transaction_date", "transaction_id")


def inventory_snapshots(transactions: DataFrame, seed: int = 42, start: str = "2023-01-01") -> DataFrame:
    """5-15 snapshots per sold SKU at evenly spaced dates from ``start`` to its last sale (both
    ends), each moved back 1-10 days; stock 100-5000, warehouse A-D."""
    last = transactions.filter(F.col("item_sku").isNotNull()).groupBy("item_sku").agg(
        F.max("transaction_date").alias("_last")
    )
    sku = F.col("item_sku")
    k = uniform_int(seed, "k", 5, 15, sku)
    spaced = last.select(
        "item_sku",
        "_last",
        F.datediff("_last", F.lit(start).cast("date")).alias("_span"),
        F.posexplode(F.sequence(F.lit(1), k.cast("int"))).alias("_i", "_unused"),
        k.alias("_k"),
    )
    j = F.col("_i")
    offset = F.round(j * F.col("_span") / (F.col("_k") - 1)).cast("int")
    back = uniform_int(seed, "back", 1, 10, sku, j).cast("int")
    day = F.date_sub(F.date_add(F.lit(start).cast("date"), offset), back)
    return spaced.select(
        "item_sku",
        F.date_format(day, "yyyy-MM-dd").alias("snapshot_date"),
        uniform_int(seed, "stock", 100, 5000, sku, j).alias("current_stock"),
        uniform_choice(seed, "warehouse", WAREHOUSES, sku, j).alias("warehouse_id"),
    )


# --------------------------------------------------------------------------------------------
# Jobs: sizes default to the row count of the matching table in the folder
# --------------------------------------------------------------------------------------------


def _rows(spark: SparkSession, tables_dir: str, name: str, n: int | None) -> int:
    """``n``, or as many rows as the table has."""
    return read_table(spark, tables_dir, name).count() if n is None else n


def gen_skewed_orders(spark: SparkSession, tables_dir: str, seed: int = 42, n: int | None = None) -> DataFrame:
    """Skewed orders as many as the folder's shop_orders table (customer 1 owns 10%)."""
    return skewed_orders(spark, _rows(spark, tables_dir, "shop_orders", n), 0.1, seed)


def gen_shop_customers(spark: SparkSession, tables_dir: str, seed: int = 42, n: int | None = None) -> DataFrame:
    """Customers as many as the folder's shop_customers table."""
    return shop_customers(spark, _rows(spark, tables_dir, "shop_customers", n), seed)


def gen_click_events(spark: SparkSession, tables_dir: str, seed: int = 42, n: int | None = None) -> DataFrame:
    """A year of click events, as many as the folder's click_events table."""
    return click_events(spark, _rows(spark, tables_dir, "click_events", n), seed)


def gen_people(spark: SparkSession, tables_dir: str, seed: int = 42, n: int | None = None) -> DataFrame:
    """People as many as the folder's people table."""
    return people(spark, _rows(spark, tables_dir, "people", n), seed)


def gen_retail_orders(spark: SparkSession, tables_dir: str, seed: int = 42, n: int | None = None) -> DataFrame:
    """Retail orders as many as the folder's retail_orders table."""
    return retail_orders(spark, _rows(spark, tables_dir, "retail_orders", n), seed)


def gen_employees(spark: SparkSession, tables_dir: str, seed: int = 42, n: int | None = None) -> DataFrame:
    """Staff as many as the folder's employees table, over its departments table."""
    return employees(spark, read_table(spark, tables_dir, "departments"), _rows(spark, tables_dir, "employees", n), seed)


def gen_sku_transactions(spark: SparkSession, tables_dir: str, seed: int = 42, n: int | None = None) -> DataFrame:
    """SKU sales as many as the folder's sku_transactions table."""
    return sku_transactions(spark, _rows(spark, tables_dir, "sku_transactions", n), seed)


def gen_inventory_snapshots(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Stock snapshots for every SKU sold in the folder's sku_transactions table."""
    return inventory_snapshots(read_table(spark, tables_dir, "sku_transactions"), seed)
