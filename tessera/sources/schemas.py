"""Declared schemas of the raw tables, so reads never depend on inference."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


YELLOW_TRIPS = _schema(
    ("trip_id", LongType()),
    ("VendorID", IntegerType()),
    ("tpep_pickup_datetime", TimestampNTZType()),
    ("tpep_dropoff_datetime", TimestampNTZType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", DoubleType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("payment_type", IntegerType()),
    ("fare_amount", DoubleType()),
    ("tip_amount", DoubleType()),
    ("total_amount", DoubleType()),
)

GREEN_TRIPS = _schema(
    ("trip_id", LongType()),
    ("VendorID", IntegerType()),
    ("lpep_pickup_datetime", TimestampNTZType()),
    ("lpep_dropoff_datetime", TimestampNTZType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", DoubleType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("payment_type", IntegerType()),
    ("fare_amount", DoubleType()),
    ("tip_amount", DoubleType()),
    ("total_amount", DoubleType()),
    ("trip_type", IntegerType()),
)

TAXI_ZONES = _schema(
    ("LocationID", IntegerType()),
    ("Borough", StringType()),
    ("Zone", StringType()),
    ("service_zone", StringType()),
)

SHOP_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("product_id", IntegerType()),
    ("amount", DoubleType()),
    ("status", StringType()),
)

SHOP_CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("name", StringType()),
    ("country", StringType()),
    ("tier", StringType()),
)

CLICK_EVENTS = _schema(
    ("event_id", LongType()),
    ("user_id", LongType()),
    ("event_type", StringType()),
    ("event_date", DateType()),
    ("session_duration_sec", IntegerType()),
    ("ingested_at", TimestampNTZType()),
)

# Retail orders as stored: the order date is still text.
RETAIL_ORDERS = _schema(
    ("Order_ID", StringType()),
    ("Customer_ID", StringType()),
    ("Order_Date", StringType()),
    ("Product_Category", StringType()),
    ("Product_Name", StringType()),
    ("Quantity", ShortType()),
    ("Price_USD", DoubleType()),
    ("Shipping_City", StringType()),
    ("Payment_Method", StringType()),
)

# Retail orders as a typed CSV feed: the order date parsed as a date.
RETAIL_ORDERS_TYPED = _schema(
    ("Order_ID", StringType()),
    ("Customer_ID", StringType()),
    ("Order_Date", DateType()),
    ("Product_Category", StringType()),
    ("Product_Name", StringType()),
    ("Quantity", ShortType()),
    ("Price_USD", DoubleType()),
    ("Shipping_City", StringType()),
    ("Payment_Method", StringType()),
)

EMPLOYEES = _schema(
    ("employee_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("department", StringType()),
    ("city", StringType()),
    ("salary", DoubleType()),
    ("hire_date", DateType()),
    ("status", StringType()),
    ("years_experience", IntegerType()),
)

DEPARTMENTS = _schema(("department", StringType()), ("category", StringType()))

PEOPLE = _schema(
    ("id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("age", LongType()),
    ("city", StringType()),
)

SKU_TRANSACTIONS = _schema(
    ("transaction_id", LongType()),
    ("item_sku", StringType()),
    ("region", StringType()),
    ("transaction_date", DateType()),
    ("unit_price", DoubleType()),
    ("units_sold", LongType()),
    ("card_number", StringType()),
    ("cvv", StringType()),
)

INVENTORY_SNAPSHOTS = _schema(
    ("item_sku", StringType()),
    ("snapshot_date", StringType()),
    ("current_stock", LongType()),
    ("warehouse_id", StringType()),
)

# Stock snapshots as a JSON feed: the snapshot date parsed as a date.
INVENTORY_SNAPSHOTS_TYPED = _schema(
    ("item_sku", StringType()),
    ("snapshot_date", DateType()),
    ("current_stock", LongType()),
    ("warehouse_id", StringType()),
)

STUDENTS = _schema(
    ("student_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("enrollment_year", IntegerType()),
)

COURSES = _schema(("course_id", LongType()), ("course_name", StringType()), ("credits", IntegerType()))

ENROLLMENTS = _schema(
    ("enrollment_id", LongType()),
    ("student_id", LongType()),
    ("course_id", LongType()),
    ("grade", StringType()),
)

TABLES = {
    "yellow_trips": YELLOW_TRIPS,
    "green_trips": GREEN_TRIPS,
    "taxi_zones": TAXI_ZONES,
    "shop_orders": SHOP_ORDERS,
    "shop_customers": SHOP_CUSTOMERS,
    "click_events": CLICK_EVENTS,
    "retail_orders": RETAIL_ORDERS,
    "employees": EMPLOYEES,
    "departments": DEPARTMENTS,
    "people": PEOPLE,
    "sku_transactions": SKU_TRANSACTIONS,
    "inventory_snapshots": INVENTORY_SNAPSHOTS,
    "students": STUDENTS,
    "courses": COURSES,
    "enrollments": ENROLLMENTS,
}
