"""Retail order ETL: clean and derive features, summarise per customer and category, export.

The feature step drops incomplete orders and derives revenue, calendar parts and a high-value flag.
Summaries are one map-side-combined aggregate over ``(Customer_ID, Product_Category)``. Serial ids
come from the two-level ordered scan rather than a window over the whole table, and the CSV round
trip writes and reads every file in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.functions.dates import parse_iso_date, weekday_name
from tessera.functions.labels import threshold_flag
from tessera.operators import aggregates, scans
from tessera.operators.constraints import column_rule_violations
from tessera.sources import files
from tessera.sources.schemas import RETAIL_ORDERS_TYPED
from tessera.sources.tables import read_table

ORDER_COLUMNS = [
    "Order_ID",
    "Customer_ID",
    "Order_Date",
    "Product_Category",
    "Product_Name",
    "Quantity",
    "Price_USD",
    "Shipping_City",
    "Payment_Method",
]

# Declared column rules of the retail feed: required fields and maximum text lengths (characters).
REQUIRED_COLUMNS = ["Order_ID", "Customer_ID", "Order_Date", "Product_Category", "Quantity", "Price_USD"]
MAX_LENGTHS = {"Shipping_City": 100, "Product_Name": 50}

HIGH_VALUE_THRESHOLD = 1000.0


# --------------------------------------------------------------------------------------------
# Transforms
# --------------------------------------------------------------------------------------------


def order_features(orders: DataFrame, high_value: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Complete orders only (no NULL field, a valid ``YYYY-MM-DD`` date), with revenue, year,
    month, weekday name and a high-value flag."""
    dated = orders.withColumn("Order_Date", parse_iso_date("Order_Date"))
    complete = dated.na.drop("any", subset=ORDER_COLUMNS)
    revenue = F.col("Quantity") * F.col("Price_USD")
    return complete.withColumns(
        {
            "Total_Revenue": revenue,
            "Order_Year": F.year("Order_Date"),
            "Order_Month": F.month("Order_Date"),
            "Order_DayOfWeek": weekday_name("Order_Date"),
            "Is_High_Value": threshold_flag(revenue, high_value),
        }
    )


def _summary_measures() -> dict:
    return {
        "Total_Orders": F.count(F.lit(1)),
        "Total_Revenue_Category": F.sum("Total_Revenue"),
        "Avg_Price_Per_Unit": F.avg("Price_USD"),
        "First_Order_Date": F.min("Order_Date"),
        "Last_Order_Date": F.max("Order_Date"),
    }


def customer_summary(features: DataFrame) -> DataFrame:
    """Per observed (customer, category): orders, revenue, unweighted mean price, first/last date."""
    return features.groupBy("Customer_ID", "Product_Category").agg(
        *[expr.alias(name) for name, expr in _summary_measures().items()]
    )


def category_totals(summary: DataFrame) -> DataFrame:
    """Orders per category, summed from the customer summary (a count of orders, not money)."""
    return summary.groupBy("Product_Category").agg(F.sum("Total_Orders").alias("order_count"))


def dense_summary(features: DataFrame) -> DataFrame:
    """The customer summary over every customer x category pair seen, unobserved pairs zero-filled."""
    return aggregates.dense_grid(
        features,
        "Customer_ID",
        "Product_Category",
        _summary_measures(),
        {"Total_Orders": 0, "Total_Revenue_Category": 0.0},
    )


def orders_by_city(orders: DataFrame) -> DataFrame:
    """Orders sorted by shipping city (binary order, missing last), then order id."""
    return aggregates.sorted_rows(
        orders.select("Order_ID", "Customer_ID", "Shipping_City", "Price_USD"),
        [F.col("Shipping_City").asc_nulls_last(), F.col("Order_ID").asc()],
    )


def product_name_tokens(orders: DataFrame) -> DataFrame:
    """One row per space-separated piece of the product name, with its 1-based position."""
    pieces = F.posexplode(F.split(F.col("Product_Name"), " ", -1))
    return (
        orders.filter(F.col("Product_Name").isNotNull())
        .select("Order_ID", pieces.alias("pos", "token"))
        .withColumn("pos", (F.col("pos") + 1).cast("int"))
    )


def serial_numbered(orders: DataFrame) -> DataFrame:
    """Consecutive ``serial_id`` 1..N in Order_ID order."""
    narrow = orders.select("Order_ID", "Customer_ID")
    return scans.serial_ids(narrow, ["Order_ID"], "serial_id").select("serial_id", "Order_ID", "Customer_ID")


# --------------------------------------------------------------------------------------------
# Jobs over a folder of raw tables
# --------------------------------------------------------------------------------------------


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "retail_orders")


def retail_order_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete retail orders with revenue, year, month, weekday name and a high-value flag."""
    return order_features(_orders(spark, tables_dir))


def retail_customer_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the customer summary as CSV (header, no row-number column) and return it as loaded."""
    out_dir = out_dir or workspace.run_dir(spark, "retail_summary")
    summary = customer_summary(order_features(_orders(spark, tables_dir)))
    files.write_csv(summary, out_dir)
    return files.read_csv(spark, out_dir, summary.schema)


def retail_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per product category, summed from the stored customer summary."""
    return category_totals(retail_customer_summary(spark, tables_dir))


def monthly_sales(features: DataFrame) -> DataFrame:
    """Per month and category: orders, customers, revenue, and revenue against the calendar month before."""
    month = F.trunc("Order_Date", "month").alias("_month")
    months = features.groupBy(month, "Product_Category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("Customer_ID").alias("customers"),
        F.sum("Total_Revenue").alias("revenue"),
    )
    before = months.select(
        F.add_months("_month", 1).alias("_month"), F.col("Product_Category").alias("_category"),
        F.col("revenue").alias("previous_revenue"),
    )
    same = F.col("Product_Category").eqNullSafe(F.col("_category")) & (F.col("m._month") == F.col("b._month"))
    return months.alias("m").join(before.alias("b"), same, "left").select(
        F.date_format("m._month", "yyyy-MM").alias("month"), "Product_Category", "orders", "customers", "revenue",
        "previous_revenue", F.try_divide("revenue", "previous_revenue").alias("growth"),
    )


def retail_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly orders, customers and revenue per product category, with growth over the month before."""
    return monthly_sales(retail_order_features(spark, tables_dir))


def retail_dense_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer summary over every customer x category pair, unobserved pairs zero-filled."""
    return dense_summary(order_features(_orders(spark, tables_dir)))


def retail_orders_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retail orders sorted by shipping city (missing last), then order id."""
    return orders_by_city(_orders(spark, tables_dir))


def retail_column_rules_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each declared column rule (required fields, maximum lengths)."""
    return column_rule_violations(
        _orders(spark, tables_dir), REQUIRED_COLUMNS, MAX_LENGTHS, empty_is_missing=["Order_Date"]
    )


def retail_order_serial_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive serial ids 1..N in Order_ID order."""
    return serial_numbered(_orders(spark, tables_dir))


def retail_product_name_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names split on spaces, one row per piece with its position."""
    return product_name_tokens(_orders(spark, tables_dir))


def retail_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the orders as CSV with a header and load them back under the declared types."""
    out_dir = workspace.run_dir(spark, "retail_csv")
    files.write_csv(_orders(spark, tables_dir), out_dir)
    return files.read_csv_dropping_repeated_headers(spark, out_dir, RETAIL_ORDERS_TYPED)


# --------------------------------------------------------------------------------------------
# Expected results stated as DuckDB SQL over the raw tables; the tests compare each job with its query
# --------------------------------------------------------------------------------------------

_FEATURES_SQL = r"""
WITH dated AS (
    SELECT Order_ID, Customer_ID,
           CASE WHEN regexp_full_match(Order_Date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(Order_Date AS DATE) END AS Order_Date,
           Product_Category, Product_Name, Quantity, Price_USD, Shipping_City, Payment_Method
    FROM retail_orders
),
features AS (
    SELECT *, Quantity * Price_USD AS Total_Revenue,
           CAST(year(Order_Date) AS INTEGER) AS Order_Year,
           CAST(month(Order_Date) AS INTEGER) AS Order_Month,
           dayname(Order_Date) AS Order_DayOfWeek,
           coalesce(Quantity * Price_USD > 1000, false) AS Is_High_Value
    FROM dated
    WHERE Order_ID IS NOT NULL AND Customer_ID IS NOT NULL AND Order_Date IS NOT NULL
      AND Product_Category IS NOT NULL AND Product_Name IS NOT NULL AND Quantity IS NOT NULL
      AND Price_USD IS NOT NULL AND Shipping_City IS NOT NULL AND Payment_Method IS NOT NULL
),
summary AS (
    SELECT Customer_ID, Product_Category, count(*) AS Total_Orders,
           sum(Total_Revenue) AS Total_Revenue_Category, avg(Price_USD) AS Avg_Price_Per_Unit,
           min(Order_Date) AS First_Order_Date, max(Order_Date) AS Last_Order_Date
    FROM features GROUP BY Customer_ID, Product_Category
)
"""

ORDER_FEATURES_SQL = _FEATURES_SQL + "SELECT * FROM features"

CUSTOMER_SUMMARY_SQL = _FEATURES_SQL + "SELECT * FROM summary"

CATEGORY_TOTALS_SQL = (
    _FEATURES_SQL
    + "SELECT Product_Category, CAST(sum(Total_Orders) AS BIGINT) AS order_count FROM summary GROUP BY Product_Category"
)

DENSE_SUMMARY_SQL = (
    _FEATURES_SQL
    + """SELECT c.Customer_ID, k.Product_Category, coalesce(s.Total_Orders, 0) AS Total_Orders,
       coalesce(s.Total_Revenue_Category, 0.0) AS Total_Revenue_Category, s.Avg_Price_Per_Unit,
       s.First_Order_Date, s.Last_Order_Date
FROM (SELECT DISTINCT Customer_ID FROM features) c
CROSS JOIN (SELECT DISTINCT Product_Category FROM features) k
LEFT JOIN summary s ON s.Customer_ID = c.Customer_ID AND s.Product_Category = k.Product_Category"""
)

ORDERS_BY_CITY_SQL = """
SELECT Order_ID, Customer_ID, Shipping_City, Price_USD FROM retail_orders
ORDER BY Shipping_City ASC NULLS LAST, Order_ID ASC
"""

COLUMN_RULES_SQL = """
SELECT * FROM (VALUES
    ('Order_ID', 'required', (SELECT count(*) FROM retail_orders WHERE Order_ID IS NULL)),
    ('Customer_ID', 'required', (SELECT count(*) FROM retail_orders WHERE Customer_ID IS NULL)),
    ('Order_Date', 'required', (SELECT count(*) FROM retail_orders WHERE Order_Date IS NULL OR Order_Date = '')),
    ('Product_Category', 'required', (SELECT count(*) FROM retail_orders WHERE Product_Category IS NULL)),
    ('Quantity', 'required', (SELECT count(*) FROM retail_orders WHERE Quantity IS NULL)),
    ('Price_USD', 'required', (SELECT count(*) FROM retail_orders WHERE Price_USD IS NULL)),
    ('Shipping_City', 'max_length', (SELECT count(*) FROM retail_orders WHERE length(Shipping_City) > 100)),
    ('Product_Name', 'max_length', (SELECT count(*) FROM retail_orders WHERE length(Product_Name) > 50))
) AS t(rule_column, rule, violations)
"""

SERIAL_IDS_SQL = """
SELECT row_number() OVER (ORDER BY Order_ID) AS serial_id, Order_ID, Customer_ID FROM retail_orders
"""

PRODUCT_NAME_TOKENS_SQL = """
SELECT Order_ID, CAST(pos AS INTEGER) AS pos, parts[pos] AS token
FROM (SELECT Order_ID, string_split(Product_Name, ' ') AS parts FROM retail_orders WHERE Product_Name IS NOT NULL) t,
     range(1, len(parts) + 1) r(pos)
"""

CSV_ROUNDTRIP_SQL = r"""
SELECT Order_ID, Customer_ID,
       CASE WHEN regexp_full_match(Order_Date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(Order_Date AS DATE) END AS Order_Date,
       Product_Category, Product_Name, Quantity, Price_USD, Shipping_City, Payment_Method
FROM retail_orders
"""

MONTHLY_SALES_SQL = f"""
WITH months AS (
    SELECT date_trunc('month', Order_Date) AS m, Product_Category, count(*) AS orders,
           count(DISTINCT Customer_ID) AS customers, sum(Total_Revenue) AS revenue
    FROM ({ORDER_FEATURES_SQL.strip().rstrip(";")}) GROUP BY ALL
)
SELECT strftime(a.m, '%Y-%m') AS month, a.Product_Category, a.orders, a.customers, a.revenue,
       b.revenue AS previous_revenue, a.revenue / nullif(b.revenue, 0) AS growth
FROM months a LEFT JOIN months b
  ON a.Product_Category IS NOT DISTINCT FROM b.Product_Category AND b.m = a.m - INTERVAL 1 MONTH
"""
