"""File round trips: CSV with awkward text, appends, repeated headers, JSON lines and arrays."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from tessera import workspace
from tessera.sources import files
from tessera.sources.schemas import PEOPLE, RETAIL_ORDERS_TYPED


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _awkward_orders(spark):
    rows = [
        ("ORD1", "CUST1", "2024-01-02", "Books", 'Novel, "Deluxe"', 2, 10.5, "  Zürich ", "PayPal"),
        ("ORD2", "CUST2", "", "Home Goods", "Lamp", None, None, "São Paulo, SP", "Credit Card"),
        ("ORD3", "CUST3", None, None, "Multi\nLine", 1, 5.0, "", "Bank Transfer"),
        ("ORD4", "CUST4", "2024-02-30", "Clothing", "Jacket", 3, 99.99, None, "Cryptocurrency"),
    ]
    schema = "Order_ID string, Customer_ID string, Order_Date string, Product_Category string, Product_Name string, " \
             "Quantity smallint, Price_USD double, Shipping_City string, Payment_Method string"
    return spark.createDataFrame(rows, schema)


def test_csv_round_trip_keeps_awkward_text(spark):
    out_dir = workspace.run_dir(spark, "csv-test")
    orders = _awkward_orders(spark)
    files.write_csv(orders, out_dir)
    back = files.read_csv_dropping_repeated_headers(spark, out_dir, RETAIL_ORDERS_TYPED)
    got = {r["Order_ID"]: r for r in back.collect()}
    assert got["ORD1"]["Product_Name"] == 'Novel, "Deluxe"' and got["ORD1"]["Shipping_City"] == "  Zürich "
    assert str(got["ORD1"]["Order_Date"]) == "2024-01-02"
    assert got["ORD2"]["Order_Date"] is None and got["ORD2"]["Quantity"] is None
    assert got["ORD3"]["Product_Name"] == "Multi\nLine" and got["ORD3"]["Order_Date"] is None
    assert got["ORD4"]["Order_Date"] is None and got["ORD4"]["Shipping_City"] is None
    assert back.count() == 4


def test_repeated_header_lines_are_dropped(spark):
    out_dir = workspace.run_dir(spark, "csv-header-test").removeprefix("file:")
    os.makedirs(out_dir)
    header = "id,first_name,last_name,age,city"
    with open(os.path.join(out_dir, "people.csv"), "w") as fh:
        fh.write(f"{header}\n1,Ada,Stone,30,Ashford\n{header}\n2,Ben,Shaw,,Dunmore\n")
    back = files.read_csv_dropping_repeated_headers(spark, out_dir, PEOPLE)
    assert _rows(back) == Counter({(1, "Ada", "Stone", 30, "Ashford"): 1, (2, "Ben", "Shaw", None, "Dunmore"): 1})


def test_appends_add_files_and_keep_every_row(spark):
    out_dir = workspace.run_dir(spark, "append-test")
    people = spark.createDataFrame([(i, f"F{i}", f"L{i}", 20 + i, None if i == 3 else "Ashford") for i in range(1, 7)], PEOPLE)
    files.write_csv(people.filter("id % 2 = 1"), out_dir, mode="append")
    first = set(os.listdir(out_dir.removeprefix("file:")))
    files.write_csv(people.filter("id % 2 = 0"), out_dir, mode="append")
    assert first <= set(os.listdir(out_dir.removeprefix("file:")))
    assert _rows(files.read_csv(spark, out_dir, PEOPLE)) == _rows(people)


def test_json_lines_and_arrays_read_back_the_same_rows(spark):
    out_dir = workspace.run_dir(spark, "json-test")
    snaps = spark.createDataFrame(
        [("P1", "2024-01-02", 5, "A"), ("P2", "2024-03-04", None, None), ("P1", "2024-01-02", 5, "A")],
        "item_sku string, d string, current_stock long, warehouse_id string",
    ).select("item_sku", F.to_date("d").alias("snapshot_date"), "current_stock", "warehouse_id").repartition(2)
    files.write_json_lines(snaps, f"{out_dir}/lines")
    files.write_json_arrays(snaps, f"{out_dir}/arrays")
    lines = files.read_json(spark, f"{out_dir}/lines", snaps.schema)
    arrays = files.read_json(spark, f"{out_dir}/arrays", snaps.schema, multi_line=True)
    assert _rows(lines) == _rows(snaps) == _rows(arrays)
    text = open(next(p for p in __import__("glob").glob(f"{out_dir.removeprefix('file:')}/arrays/*.txt"))).read()
    assert text.startswith("[\n  {") and text.rstrip().endswith("]")


def test_whole_file_preview(spark):
    out_dir = workspace.run_dir(spark, "preview-test")
    files.write_csv(spark.createDataFrame([(1, "x" * 300)], "id long, t string").coalesce(1), out_dir)
    rows = files.read_whole_files(spark, f"{out_dir}/*.csv", 10).collect()
    assert len(rows) == 1 and rows[0]["preview"] == "id,t\n1,xxx" and rows[0]["chars"] > 300


def test_inferred_csv_types_and_values(spark, odd_dir):
    from tessera.plans import staff
    from tessera.sources.schemas import EMPLOYEES

    inferred = staff.staff_csv_inferred(spark, odd_dir)
    types = dict(inferred.dtypes)
    assert types["employee_id"] == "int" and types["salary"] == "double" and types["hire_date"] == "date"
    typed = inferred.select(*[F.col(f.name).cast(f.dataType) for f in EMPLOYEES.fields])
    source = spark.read.parquet(os.path.join(odd_dir, "employees.parquet"))
    assert _rows(typed) == _rows(source)


def test_text_split_drops_headers_and_keeps_every_line(spark, odd_dir):
    from tessera.plans import staff

    split = staff.staff_text_split(spark, odd_dir)
    source = spark.read.parquet(os.path.join(odd_dir, "employees.parquet"))
    assert split.count() == source.count()
    assert split.filter(F.element_at("fields", 1) == "employee_id").count() == 0


def test_inferred_csv_keeps_rows_with_line_breaks_and_empty_text(spark):
    rows = [(1, "two\nlines", 1.5), (2, None, None), (3, "", 2.5), (4, 'a "quoted" word', 0.0)]  # made up for the test
    path = workspace.run_dir(spark, "inferred-csv")
    files.write_csv(spark.createDataFrame(rows, "id int, text string, amount double"), path)
    back = files.read_csv_inferred(spark, path)
    assert [f.dataType.simpleString() for f in back.schema] == ["int", "string", "double"]
    assert sorted(map(tuple, back.collect())) == rows
