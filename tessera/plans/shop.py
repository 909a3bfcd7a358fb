"""Shop order reports over a skewed orders table and its customer dimension.

One customer can own a large share of all orders. Aggregates therefore combine map-side before any
shuffle, the revenue report sums orders per customer before joining (the heavy customer becomes one
row), and the join-strategy jobs show the ways to run the raw order-customer join: copying the
customers to every executor while they are small, shuffling both sides, bucketing both tables, salting
the heavy keys, splitting the heavy keys off, or letting adaptive execution split large partitions.
All of them return the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.functions import udfs
from tessera.functions.labels import ORDER_SIZE_EDGES, ORDER_SIZE_LABELS, bucketize
from tessera.functions.text import lower_trim, normalize_token
from tessera.operators import aggregates, joins
from tessera.operators.caching import kept
from tessera.operators.constraints import foreign_key_violations, primary_key_violations
from tessera.operators.pairs import items_together
from tessera.sources import layout
from tessera.sources.tables import read_table

ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "amount", "status"]
CUSTOMER_COLUMNS = ["name", "country", "tier"]
COMPLETED = "completed"


# --------------------------------------------------------------------------------------------
# Transforms
# --------------------------------------------------------------------------------------------


def status_normalized(orders: DataFrame) -> DataFrame:
    """Order id, status and the status as an ``a-z_`` token."""
    return orders.select("order_id", "status", normalize_token("status").alias("status_norm"))


def status_lower_trimmed(orders: DataFrame) -> DataFrame:
    """Order id, status and the status lower-cased with spaces trimmed."""
    return orders.select("order_id", "status", lower_trim("status").alias("status_clean"))


def with_customers(orders: DataFrame, joined: DataFrame) -> DataFrame:
    """The order columns followed by the customer's name, country and tier."""
    return joined.select(*ORDER_COLUMNS, *CUSTOMER_COLUMNS)


def customer_spend(orders: DataFrame) -> DataFrame:
    """Total amount of completed orders per customer (exact status text), highest first."""
    return (
        orders.filter(F.col("status") == COMPLETED)
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("total_spent"))
        .orderBy(F.col("total_spent").desc())
    )


def discounted_totals(orders: DataFrame, factor: float = 0.9) -> DataFrame:
    """Per customer: discounted total and number of completed orders."""
    return (
        orders.filter(F.col("status") == COMPLETED)
        .groupBy("customer_id")
        .agg(
            F.sum(F.col("amount") * factor).alias("total_discounted"),
            F.count(F.lit(1)).alias("order_count"),
        )
    )


def revenue_by_tier(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue of all orders per customer tier.

    Orders are summed per customer first (map-side, so a heavy customer shrinks to one row), then
    joined to the customers and summed per tier.
    """
    per_customer = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("revenue"))
    )
    joined = per_customer.join(customers.select("customer_id", "tier"), "customer_id")
    return joined.groupBy("tier").agg(F.sum("revenue").alias("revenue"))


def tier_revenue_of(joined: DataFrame) -> DataFrame:
    """Sum of order amounts per customer tier of joined order-customer rows."""
    return joined.groupBy("tier").agg(F.sum("amount").alias("revenue"))


def revenue_by_tier_salted(orders: DataFrame, customers: DataFrame, n: int = 8) -> DataFrame:
    """Revenue per tier with every heavy customer's orders spread over ``n`` salts by their order id."""
    heavy = joins.heavy_keys(orders, "customer_id")
    dim = customers.select("customer_id", "tier")
    rows = orders.select("order_id", "customer_id", "amount")
    return tier_revenue_of(joins.join_salted(rows, dim, "customer_id", n, "inner", heavy))


def revenue_by_tier_adaptive(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per tier through a shuffled join that adaptive execution may split when skewed.

    The skew thresholds are the caller's session settings
    (``spark.sql.adaptive.skewJoin.skewedPartitionFactor`` and ``...ThresholdInBytes``).
    """
    joined = joins.join_sort_merge(orders.select("customer_id", "amount"), customers.select("customer_id", "tier"), "customer_id")
    return tier_revenue_of(joined)


def revenue_by_tier_hot_split(orders: DataFrame, customers: DataFrame, hot_keys=(1,)) -> DataFrame:
    """Revenue per tier computed for the hot customers and for the rest, then added per tier."""
    hot_part, rest_part = joins.join_hot_key_split(
        orders.select("customer_id", "amount"), customers.select("customer_id", "tier"), "customer_id", list(hot_keys)
    )
    return aggregates.merge_partials(
        [tier_revenue_of(hot_part), tier_revenue_of(rest_part)], ["tier"], ["revenue"]
    )


def order_size_class(orders: DataFrame, closed: str = "left") -> DataFrame:
    """Small / medium / large by amount; ``closed='right'`` puts exactly 100 and 500 in the lower class."""
    label = bucketize("amount", ORDER_SIZE_EDGES, ORDER_SIZE_LABELS, closed, None)
    return orders.select("order_id", "amount", label.alias("size_class"))


# --------------------------------------------------------------------------------------------
# Jobs over a folder of raw tables
# --------------------------------------------------------------------------------------------


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_orders")


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_customers")


def shop_status_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-text order status as a lower-case ``a-z_`` token (NULL: ``unknown``)."""
    return status_normalized(_orders(spark, tables_dir))


def shop_status_lower_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order status lower-cased with leading and trailing spaces removed."""
    return status_lower_trimmed(_orders(spark, tables_dir))


def shop_order_customer_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with their customer's attributes; customers copied to every executor when small."""
    orders, customers = _orders(spark, tables_dir), _customers(spark, tables_dir)
    return with_customers(orders, joins.join_small_side(orders, customers, "customer_id"))


def shop_order_customer_join_sort_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order-customer join with both sides shuffled and sorted by key."""
    orders, customers = _orders(spark, tables_dir), _customers(spark, tables_dir)
    return with_customers(orders, joins.join_sort_merge(orders, customers, "customer_id"))


def shop_order_customer_join_shuffle_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order-customer join with both sides shuffled and hashed, not sorted."""
    orders, customers = _orders(spark, tables_dir), _customers(spark, tables_dir)
    return with_customers(orders, joins.join_shuffle_hash(orders, customers, "customer_id"))


def join_stored_buckets(spark: SparkSession, orders_table: str, customers_table: str, orders_path: str) -> DataFrame:
    """Join two tables bucketed by customer id, without shuffling either.

    Most customers are joined bucket by bucket. The orders of customers with more than an even share would
    keep one task busy that way, so they are read by file split instead, in as many tasks as their size
    needs, and joined with a copy of these few customers.
    """
    orders, customers = spark.table(orders_table), spark.table(customers_table)
    heavy = F.broadcast(joins.heavy_keys(orders, "customer_id"))  # fewer keys than shuffle partitions
    by_bucket = joins.join_sort_merge(orders.join(heavy, "customer_id", "left_anti"), customers, "customer_id")
    by_split = spark.read.schema(orders.schema).parquet(orders_path).join(heavy, "customer_id", "left_semi")
    by_split = by_split.join(F.broadcast(customers.join(heavy, "customer_id", "left_semi")), "customer_id")
    return with_customers(orders, by_bucket).unionByName(with_customers(orders, by_split))


def shop_bucketed_join(spark: SparkSession, tables_dir: str, buckets: int = 8) -> DataFrame:
    """Store orders and customers bucketed and sorted by customer id, join the stored tables with neither
    side shuffled, store the result, and drop the two tables."""
    out_dir = workspace.run_dir(spark, "bucketed")
    tag = uuid.uuid4().hex[:8]
    tables = {}
    for name, rows in (("orders", _orders(spark, tables_dir)), ("customers", _customers(spark, tables_dir))):
        tables[name] = layout.write_bucketed_table(rows, f"{out_dir}/{name}", "customer_id", buckets, f"shop_{name}_{tag}")
    try:
        joined = join_stored_buckets(spark, tables["orders"], tables["customers"], f"{out_dir}/orders")
        return workspace.write_and_reload(joined, f"{out_dir}/joined")
    finally:
        for table in tables.values():
            spark.sql(f"DROP TABLE IF EXISTS {table}")


def shop_products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that the same customers bought in completed orders, and how far above chance."""
    bought = _orders(spark, tables_dir).where(F.col("status") == COMPLETED)
    pairs = items_together(bought.select(F.col("customer_id").alias("set"), F.col("product_id").alias("item")))
    products = [F.col(f"item_{side}").cast("int").alias(f"product_{side}") for side in ("a", "b")]
    return pairs.select(*products, F.col("sets").alias("customers"), "lift")


def shop_order_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids that are NULL or present more than once, with their row counts."""
    return primary_key_violations(_orders(spark, tables_dir), ["order_id"], "row_count")


def shop_order_customer_fk_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids used by orders that have no customer row, with order counts."""
    return foreign_key_violations(
        _orders(spark, tables_dir), _customers(spark, tables_dir), "customer_id", "customer_id", "order_count"
    )


def shop_orders_by_status_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders registered as a named view and summarised per status by SQL text."""
    view = f"shop_orders_{uuid.uuid4().hex[:8]}"
    _orders(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT status, count(*) AS order_count, sum(amount) AS total_amount FROM {view} GROUP BY status"
    )


def shop_customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total of completed orders per customer, highest spender first."""
    return customer_spend(_orders(spark, tables_dir))


def shop_discounted_totals(spark: SparkSession, tables_dir: str, factor: float = 0.9) -> DataFrame:
    """Discounted totals kept for repeated reads (stored and counted), then released."""
    out_dir = workspace.run_dir(spark, "discounted_totals")
    result = discounted_totals(_orders(spark, tables_dir), factor)
    with kept(result) as totals:
        totals.write.mode("overwrite").parquet(out_dir)
        totals.count()
    return spark.read.parquet(out_dir)


def shop_revenue_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of all orders per customer tier."""
    return revenue_by_tier(_orders(spark, tables_dir), _customers(spark, tables_dir))


def shop_revenue_by_tier_salted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per tier with the heaviest customers spread over eight salts."""
    return revenue_by_tier_salted(_orders(spark, tables_dir), _customers(spark, tables_dir))


def shop_revenue_by_tier_adaptive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per tier through a shuffled join that adaptive execution may split."""
    return revenue_by_tier_adaptive(_orders(spark, tables_dir), _customers(spark, tables_dir))


def shop_revenue_by_tier_hot_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per tier summed separately for customer 1 and the rest, then added."""
    return revenue_by_tier_hot_split(_orders(spark, tables_dir), _customers(spark, tables_dir))


def shop_customer_skew_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the most orders and their share of all orders."""
    return aggregates.key_share_profile(_orders(spark, tables_dir), "customer_id", 10)


def shop_big_spenders(spark: SparkSession, tables_dir: str, threshold: float = 1000.0) -> DataFrame:
    """Customers whose total order amount exceeds ``threshold``."""
    return aggregates.having_total_above(_orders(spark, tables_dir), ["customer_id"], "amount", threshold)


def shop_order_size_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders labelled small / medium / large by amount, lower bounds inclusive."""
    return order_size_class(_orders(spark, tables_dir), "left")


def shop_order_size_class_right_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders labelled small / medium / large by amount, upper bounds inclusive."""
    return order_size_class(_orders(spark, tables_dir), "right")


def shop_order_size_class_python_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lower-bound-inclusive size classes through a row-at-a-time Python UDF."""
    return _orders(spark, tables_dir).select("order_id", "amount", udfs.order_size_udf("amount").alias("size_class"))


def shop_order_size_class_pandas_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upper-bound-inclusive size classes through an Arrow-batched pandas UDF."""
    return _orders(spark, tables_dir).select(
        "order_id", "amount", udfs.order_size_pandas_udf("amount").alias("size_class")
    )


def shop_status_normalize_python_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status tokens through a row-at-a-time Python UDF."""
    return _orders(spark, tables_dir).select("order_id", "status", udfs.normalize_status_udf("status").alias("status_norm"))


def shop_status_normalize_pandas_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status tokens through an Arrow-batched pandas UDF."""
    return _orders(spark, tables_dir).select(
        "order_id", "status", udfs.normalize_status_pandas_udf("status").alias("status_norm")
    )


def shop_orders_by_expression(
    spark: SparkSession, tables_dir: str, predicate: str = "status = 'completed' AND amount >= 500"
) -> DataFrame:
    """Orders matching a predicate given as SQL text; the predicate still reaches the Parquet scan."""
    return _orders(spark, tables_dir).filter(predicate)


# --------------------------------------------------------------------------------------------
# Expected results stated as DuckDB SQL over the raw tables; the tests compare each job with its query
# --------------------------------------------------------------------------------------------

STATUS_NORMALIZE_SQL = r"""
SELECT order_id, status,
       coalesce(regexp_replace(regexp_replace(lower(status), '^\s+|\s+$', '', 'g'), '[^a-z]', '_', 'g'), 'unknown') AS status_norm
FROM shop_orders
"""

STATUS_LOWER_TRIM_SQL = """
SELECT order_id, status, lower(trim(status, ' ')) AS status_clean FROM shop_orders
"""

ORDER_CUSTOMER_JOIN_SQL = """
SELECT o.order_id, o.customer_id, o.product_id, o.amount, o.status, c.name, c.country, c.tier
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
"""

ORDER_KEY_CHECK_SQL = """
SELECT order_id, count(*) AS row_count FROM shop_orders GROUP BY order_id
HAVING count(*) > 1 OR order_id IS NULL
"""

ORDER_CUSTOMER_FK_CHECK_SQL = """
SELECT customer_id, count(*) AS order_count FROM shop_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers)
GROUP BY customer_id
"""

ORDERS_BY_STATUS_SQL = """
SELECT status, count(*) AS order_count, sum(amount) AS total_amount FROM shop_orders GROUP BY status
"""

CUSTOMER_SPEND_SQL = """
SELECT customer_id, sum(amount) AS total_spent FROM shop_orders WHERE status = 'completed'
GROUP BY customer_id ORDER BY total_spent DESC
"""

DISCOUNTED_TOTALS_SQL = """
SELECT customer_id, sum(amount * 0.9) AS total_discounted, count(*) AS order_count
FROM shop_orders WHERE status = 'completed' GROUP BY customer_id
"""

REVENUE_BY_TIER_SQL = """
SELECT c.tier, sum(o.amount) AS revenue
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY c.tier
"""

CUSTOMER_SKEW_PROFILE_SQL = """
SELECT customer_id, count(*) AS count,
       CAST(round(CAST(100.0 * count(*) / (SELECT count(*) FROM shop_orders) AS DECIMAL(28,10)), 2) AS DOUBLE) AS pct
FROM shop_orders GROUP BY customer_id ORDER BY count DESC, customer_id ASC NULLS LAST LIMIT 10
"""

BIG_SPENDERS_SQL = """
SELECT customer_id, sum(amount) AS total FROM shop_orders GROUP BY customer_id HAVING sum(amount) > 1000
"""

ORDER_SIZE_CLASS_SQL = """
SELECT order_id, amount,
       CASE WHEN amount IS NULL THEN NULL WHEN amount < 100 THEN 'small' WHEN amount < 500 THEN 'medium'
            ELSE 'large' END AS size_class
FROM shop_orders
"""

ORDER_SIZE_CLASS_RIGHT_CLOSED_SQL = """
SELECT order_id, amount,
       CASE WHEN amount IS NULL THEN NULL WHEN amount <= 100 THEN 'small' WHEN amount <= 500 THEN 'medium'
            ELSE 'large' END AS size_class
FROM shop_orders
"""

ORDERS_BY_EXPRESSION_SQL = """
SELECT * FROM shop_orders WHERE status = 'completed' AND amount >= 500
"""

BOUGHT_TOGETHER_SQL = """
WITH bought AS (
    SELECT DISTINCT customer_id, product_id FROM shop_orders
    WHERE status = 'completed' AND customer_id IS NOT NULL
),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id
)
SELECT product_a, product_b, customers,
       customers * (SELECT count(DISTINCT customer_id) FROM bought)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN buyers a ON a.product_id = product_a JOIN buyers b ON b.product_id = product_b
"""
