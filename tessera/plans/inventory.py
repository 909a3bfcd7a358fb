"""SKU sales and warehouse stock snapshots: masking, sampling, the as-of stock lookup, warehouse
comparisons and the JSON round trip.

The as-of lookup runs as the two-level ordered scan over sales and snapshots together, so a SKU
with most of the sales is spread over many tasks. Sampling is hashed from a seed, so it is
reproducible and needs no global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.functions.dates import parse_iso_date
from tessera.operators import aggregates, joins, sampling, scans
from tessera.operators.checks import same_rows
from tessera.sources import files
from tessera.sources.schemas import INVENTORY_SNAPSHOTS_TYPED
from tessera.sources.tables import read_table

SNAPSHOT_COLUMNS = ["item_sku", "snapshot_date", "current_stock", "warehouse_id"]

# Card fields hidden from every role except admin.
SENSITIVE_COLUMNS = ("card_number", "cvv")
MASK = "****"


# --------------------------------------------------------------------------------------------
# Transforms
# --------------------------------------------------------------------------------------------


def masked_for(sales: DataFrame, role: str | None, columns=SENSITIVE_COLUMNS) -> DataFrame:
    """Rows unchanged for the ``admin`` role (any letter case, no trimming); otherwise the
    sensitive columns read ``****`` on every row. This shapes output; it is not access control."""
    if role is not None and role.lower() == "admin":
        return sales
    return sales.withColumns({c: F.lit(MASK) for c in columns})


def resample(sales: DataFrame, n: int = 10, seed: int = 42, role: str | None = None) -> DataFrame:
    """``n`` masked sales drawn with replacement, numbered ``draw`` 1..n."""
    drawn = sampling.sample_with_replacement(masked_for(sales, role), n, seed, "draw")
    return drawn.select(
        "draw", "transaction_id", "item_sku", "transaction_date", "unit_price", "units_sold", "card_number", "cvv"
    )


def stock_at_sale(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each sale with the latest snapshot of its SKU taken on or before the sale date.

    Several snapshots of a SKU can share that date (in different warehouses); the one with the
    highest stock, then the highest warehouse id, is taken.
    """
    snaps = snapshots.select(
        "item_sku",
        parse_iso_date("snapshot_date").alias("snapshot_date"),
        "current_stock",
        "warehouse_id",
    )
    left = sales.select("transaction_id", "item_sku", "transaction_date", "units_sold")
    return scans.asof_join(
        left,
        snaps,
        by="item_sku",
        left_time="transaction_date",
        right_time="snapshot_date",
        right_columns=["snapshot_date", "current_stock", "warehouse_id"],
        left_tiebreak=["transaction_id"],
        right_tiebreak=["current_stock", "warehouse_id"],
    )


def sale_date_span(sales: DataFrame) -> DataFrame:
    """Per SKU: first and last sale date and number of sales."""
    return sales.groupBy("item_sku").agg(
        F.min("transaction_date").alias("first_sale"),
        F.max("transaction_date").alias("last_sale"),
        F.count(F.lit(1)).alias("sales"),
    )


def warehouse_slice(snapshots: DataFrame, warehouse: str) -> DataFrame:
    """Snapshots of one warehouse (exact id match)."""
    return snapshots.filter(F.col("warehouse_id") == warehouse)


def warehouse_gap(snapshots: DataFrame, present: str = "D", absent: str = "A") -> DataFrame:
    """Snapshots in ``present`` of SKUs that have no snapshot in ``absent``."""
    seen = warehouse_slice(snapshots, absent).select("item_sku").distinct()
    return warehouse_slice(snapshots, present).join(seen, "item_sku", "left_anti").select(*SNAPSHOT_COLUMNS)


def warehouse_outer_compare(snapshots: DataFrame, left: str = "A", right: str = "D") -> DataFrame:
    """Every same-SKU pair of ``left`` and ``right`` snapshots, plus unpaired rows of either side,
    with a ``_merge`` indicator; ``_x`` columns are ``left``, ``_y`` columns ``right``."""
    return joins.join_outer_indicator(
        warehouse_slice(snapshots, left), warehouse_slice(snapshots, right), "item_sku"
    )


def warehouse_pairs(snapshots: DataFrame, left: str = "D", right: str = "A") -> DataFrame:
    """Every same-SKU pair of a ``left`` and a ``right`` snapshot (``_x`` left, ``_y`` right)."""
    return joins.join_pairs_suffixed(warehouse_slice(snapshots, left), warehouse_slice(snapshots, right), "item_sku")


def side_by_side(snapshots: DataFrame, left: str = "A", right: str = "D") -> DataFrame:
    """The ``left`` and ``right`` slices side by side, aligned on the stored row label.

    The label is fixed at the scan (file split and position), so both slices share one labelling;
    the slices are disjoint, so every output row is filled on one side only.
    """
    labelled = snapshots.withColumn("row_label", F.monotonically_increasing_id())
    sides = [(left, "_x"), (right, "_y")]
    return (
        labelled.filter(F.col("warehouse_id").isin(left, right))
        .select(
            "row_label",
            *[
                F.when(F.col("warehouse_id") == side, F.col(c)).alias(c + suffix)
                for side, suffix in sides
                for c in snapshots.columns
            ],
        )
        .orderBy("row_label")
    )


def latest_stock(snapshots: DataFrame) -> DataFrame:
    """Per SKU and warehouse (NULL is one): the date of the latest snapshot and the highest stock of that date."""
    dated = snapshots.select(
        "item_sku", "warehouse_id", parse_iso_date("snapshot_date").alias("snapshot_date"), "current_stock"
    )
    return aggregates.latest_per_key(dated, ["item_sku", "warehouse_id"], ["snapshot_date", "current_stock"])


def stock_cover(sales: DataFrame, snapshots: DataFrame, days: int = 90) -> DataFrame:
    """Per SKU: stock on hand, units sold in the last ``days`` days of the sales table, and days of cover."""
    stock = latest_stock(snapshots).groupBy("item_sku").agg(F.sum("current_stock").alias("stock_on_hand"))
    end = sales.select(F.max("transaction_date")).scalar()
    recent = F.col("transaction_date") > F.date_sub(end, days)
    once = sales.select("transaction_id", "item_sku", "transaction_date", "units_sold").distinct()
    units = F.coalesce(F.sum(F.when(recent, F.col("units_sold"))), F.lit(0)).cast("long")
    sold = once.groupBy("item_sku").agg(units.alias("units_sold"))
    both = stock.join(sold, "item_sku", "full").withColumn("units_sold", F.coalesce("units_sold", F.lit(0)))
    cover = F.try_divide(F.col("stock_on_hand"), F.col("units_sold") / F.lit(float(days)))
    return both.select("item_sku", "stock_on_hand", "units_sold", cover.alias("days_of_cover"))


# --------------------------------------------------------------------------------------------
# Jobs over a folder of raw tables
# --------------------------------------------------------------------------------------------


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sku_transactions")


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "inventory_snapshots")


def sku_sales_masked(spark: SparkSession, tables_dir: str, role: str | None = "analyst") -> DataFrame:
    """SKU sales with card fields hidden unless ``role`` is admin."""
    return masked_for(_sales(spark, tables_dir), role)


def sku_sales_resample(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """``n`` masked SKU sales drawn with replacement, reproducibly for ``seed``."""
    return resample(_sales(spark, tables_dir), n, seed)


def sku_stock_at_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each SKU sale with the latest stock snapshot of its SKU on or before the sale date."""
    return stock_at_sale(_sales(spark, tables_dir), _snapshots(spark, tables_dir))


def sku_sale_date_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sale date and number of sales per SKU."""
    return sale_date_span(_sales(spark, tables_dir))


def inventory_warehouse_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse D snapshots of SKUs never counted in warehouse A."""
    return warehouse_gap(_snapshots(spark, tables_dir))


def inventory_warehouse_outer_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse A and D snapshots compared by SKU, with a ``_merge`` indicator."""
    return warehouse_outer_compare(_snapshots(spark, tables_dir))


def inventory_warehouse_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pairing of a warehouse D snapshot with an A snapshot of the same SKU."""
    return warehouse_pairs(_snapshots(spark, tables_dir))


def inventory_side_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse A and D snapshot slices side by side, aligned on the stored row label."""
    return side_by_side(_snapshots(spark, tables_dir))


def inventory_latest_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stock per SKU and warehouse, from the latest snapshot of each."""
    return latest_stock(_snapshots(spark, tables_dir))


def sku_stock_cover(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """How many days each SKU's current stock lasts at its recent rate of sale."""
    return stock_cover(_sales(spark, tables_dir), _snapshots(spark, tables_dir), days)


def inventory_sample_rows(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """``n`` stock snapshots drawn without replacement, reproducibly for ``seed``."""
    return sampling.sample_exact(_snapshots(spark, tables_dir), n, seed)


def inventory_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export snapshots as JSON lines (ISO dates) and as indented JSON arrays, load both back under
    the declared schema, raise if they differ, and return the JSON-lines copy."""
    out_dir = workspace.run_dir(spark, "inventory_json")
    typed = _snapshots(spark, tables_dir).withColumn("snapshot_date", parse_iso_date("snapshot_date"))
    files.write_json_lines(typed, f"{out_dir}/lines")
    files.write_json_arrays(typed, f"{out_dir}/arrays")
    lines = files.read_json(spark, f"{out_dir}/lines", INVENTORY_SNAPSHOTS_TYPED)
    arrays = files.read_json(spark, f"{out_dir}/arrays", INVENTORY_SNAPSHOTS_TYPED, multi_line=True)
    if not same_rows(lines, arrays):
        raise AssertionError("JSON lines and JSON arrays read back different rows")
    return lines


# --------------------------------------------------------------------------------------------
# Expected results stated as DuckDB SQL over the raw tables; the tests compare each job with its query
# --------------------------------------------------------------------------------------------

SALES_MASKED_SQL = """
SELECT transaction_id, item_sku, region, transaction_date, unit_price, units_sold,
       '****' AS card_number, '****' AS cvv
FROM sku_transactions
"""

STOCK_AT_SALE_SQL = r"""
WITH snaps AS (
    SELECT item_sku,
           CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(snapshot_date AS DATE) END AS snapshot_date,
           current_stock, warehouse_id
    FROM inventory_snapshots
),
one_per_day AS (
    SELECT item_sku, snapshot_date, current_stock, warehouse_id FROM (
        SELECT *, row_number() OVER (PARTITION BY item_sku, snapshot_date
                                     ORDER BY current_stock DESC NULLS LAST, warehouse_id DESC NULLS LAST) AS rn
        FROM snaps WHERE item_sku IS NOT NULL AND snapshot_date IS NOT NULL
    ) WHERE rn = 1
)
SELECT s.transaction_id, s.item_sku, s.transaction_date, s.units_sold,
       n.snapshot_date, n.current_stock, n.warehouse_id
FROM sku_transactions s
ASOF LEFT JOIN one_per_day n ON s.item_sku = n.item_sku AND s.transaction_date >= n.snapshot_date
"""

SALE_DATE_SPAN_SQL = """
SELECT item_sku, min(transaction_date) AS first_sale, max(transaction_date) AS last_sale, count(*) AS sales
FROM sku_transactions GROUP BY item_sku
"""

WAREHOUSE_GAP_SQL = """
SELECT * FROM inventory_snapshots d
WHERE d.warehouse_id = 'D'
  AND d.item_sku NOT IN (SELECT item_sku FROM inventory_snapshots WHERE warehouse_id = 'A' AND item_sku IS NOT NULL)
"""

WAREHOUSE_OUTER_COMPARE_SQL = """
WITH a AS (SELECT * FROM inventory_snapshots WHERE warehouse_id = 'A'),
     d AS (SELECT * FROM inventory_snapshots WHERE warehouse_id = 'D')
SELECT coalesce(a.item_sku, d.item_sku) AS item_sku,
       a.snapshot_date AS snapshot_date_x, a.current_stock AS current_stock_x, a.warehouse_id AS warehouse_id_x,
       d.snapshot_date AS snapshot_date_y, d.current_stock AS current_stock_y, d.warehouse_id AS warehouse_id_y,
       CASE WHEN a.warehouse_id IS NOT NULL AND d.warehouse_id IS NOT NULL THEN 'both'
            WHEN a.warehouse_id IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS _merge
FROM a FULL OUTER JOIN d ON a.item_sku = d.item_sku
"""

WAREHOUSE_PAIRS_SQL = """
WITH d AS (SELECT * FROM inventory_snapshots WHERE warehouse_id = 'D'),
     a AS (SELECT * FROM inventory_snapshots WHERE warehouse_id = 'A')
SELECT d.item_sku,
       d.snapshot_date AS snapshot_date_x, d.current_stock AS current_stock_x, d.warehouse_id AS warehouse_id_x,
       a.snapshot_date AS snapshot_date_y, a.current_stock AS current_stock_y, a.warehouse_id AS warehouse_id_y
FROM d JOIN a ON d.item_sku = a.item_sku
"""

JSON_ROUNDTRIP_SQL = r"""
SELECT item_sku,
       CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(snapshot_date AS DATE) END AS snapshot_date,
       current_stock, warehouse_id
FROM inventory_snapshots
"""

LATEST_STOCK_SQL = r"""
WITH dated AS (
    SELECT item_sku, warehouse_id, current_stock,
           CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(snapshot_date AS DATE) END AS day
    FROM inventory_snapshots
), latest AS (SELECT item_sku, warehouse_id, max(day) AS day FROM dated GROUP BY ALL)
SELECT l.item_sku, l.warehouse_id, l.day AS snapshot_date, max(d.current_stock) AS current_stock
FROM latest l JOIN dated d ON l.item_sku IS NOT DISTINCT FROM d.item_sku
 AND l.warehouse_id IS NOT DISTINCT FROM d.warehouse_id AND l.day IS NOT DISTINCT FROM d.day
GROUP BY l.item_sku, l.warehouse_id, l.day
"""

STOCK_COVER_SQL = f"""
WITH stock AS (SELECT item_sku, sum(current_stock) AS stock_on_hand FROM ({LATEST_STOCK_SQL}) GROUP BY item_sku),
once AS (SELECT DISTINCT transaction_id, item_sku, transaction_date, units_sold FROM sku_transactions),
sold AS (
    SELECT item_sku, coalesce(sum(units_sold) FILTER (
        WHERE transaction_date > (SELECT max(transaction_date) FROM sku_transactions) - 90), 0) AS units
    FROM once GROUP BY item_sku
)
SELECT coalesce(k.item_sku, s.item_sku) AS item_sku, CAST(stock_on_hand AS BIGINT) AS stock_on_hand,
       CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       stock_on_hand / nullif(coalesce(units, 0) / 90.0, 0) AS days_of_cover
FROM stock k FULL JOIN sold s ON k.item_sku = s.item_sku
"""
