"""Every job with a DuckDB statement of its result returns the same rows as DuckDB running it.

Runs on the ``odd`` table set (NULLs, repeated rows, repeated keys) and, for the main reports, on
``sf0.01``. Sorted reports are also compared in order.
"""

from __future__ import annotations

import pytest

from tessera.plans import clicks, inventory, people, retail, shop, staff, trip_planning, trips, university
from tests.oracle import assert_same_rows

CASES = [
    (trips.trip_feed_harmonize, trips.TRIPS_UNIFIED_SQL),
    (trips.trip_clean, trips.TRIPS_CLEAN_SQL),
    (trips.trip_enrich, trips.TRIPS_ENRICHED_SQL),
    (trips.trip_zone_lookup, trips.TRIPS_ZONED_SQL),
    (trips.trip_borough_report, trips.BOROUGH_REPORT_SQL),
    (trips.trip_demand_heatmap, trips.DEMAND_HEATMAP_SQL),
    (trips.trip_top_fares_by_hour, trips.TOP_FARES_BY_HOUR_SQL),
    (trips.trip_daily_running_fare, trips.DAILY_RUNNING_FARE_SQL),
    (trips.trip_high_tip_pairs, trips.HIGH_TIP_PAIR_COUNTS_SQL),
    (trips.trip_zones_without_high_tips, trips.ZONES_WITHOUT_HIGH_TIPS_SQL),
    (trips.trip_top_pickup_zones, trips.TOP_PICKUP_ZONES_SQL),
    (trips.trip_rush_hour_tips, trips.RUSH_HOUR_TIPS_SQL),
    (trips.trip_top_zones_per_borough, trips.TOP_ZONES_PER_BOROUGH_SQL),
    (trips.trip_distance_class, trips.DISTANCE_CLASS_SQL),
    (trips.trip_location_skew_profile, trips.LOCATION_SKEW_PROFILE_SQL),
    (trips.trip_zone_fk_check, trips.ZONE_FK_CHECK_SQL),
    (trips.trip_join_strategy_parity, trips.ZONE_JOIN_SQL),
    (trips.trip_salted_zone_join, trips.ZONE_JOIN_SQL),
    (trips.trip_zone_flows, trips.ZONE_FLOWS_SQL),
    (trip_planning.trip_under_way, trip_planning.UNDER_WAY_SQL),
    (shop.shop_products_bought_together, shop.BOUGHT_TOGETHER_SQL),
    (university.enrollment_load, university.LOADED_ENROLLMENTS_SQL),
    (retail.retail_monthly_sales, retail.MONTHLY_SALES_SQL),
    (clicks.click_retention, clicks.RETENTION_SQL),
    (clicks.click_purchase_funnel, clicks.PURCHASE_FUNNEL_SQL),
    (inventory.inventory_latest_stock, inventory.LATEST_STOCK_SQL),
    (inventory.sku_stock_cover, inventory.STOCK_COVER_SQL),
    (trips.trip_cached_averages, trips.CACHED_AVERAGES_SQL),
    (trips.trip_borough_export, trips.BOROUGH_EXPORT_SQL),
    (shop.shop_status_normalize, shop.STATUS_NORMALIZE_SQL),
    (shop.shop_status_lower_trim, shop.STATUS_LOWER_TRIM_SQL),
    (shop.shop_order_customer_join, shop.ORDER_CUSTOMER_JOIN_SQL),
    (shop.shop_order_customer_join_sort_merge, shop.ORDER_CUSTOMER_JOIN_SQL),
    (shop.shop_order_customer_join_shuffle_hash, shop.ORDER_CUSTOMER_JOIN_SQL),
    (shop.shop_bucketed_join, shop.ORDER_CUSTOMER_JOIN_SQL),
    (shop.shop_order_key_check, shop.ORDER_KEY_CHECK_SQL),
    (shop.shop_order_customer_fk_check, shop.ORDER_CUSTOMER_FK_CHECK_SQL),
    (shop.shop_orders_by_status_sql, shop.ORDERS_BY_STATUS_SQL),
    (shop.shop_customer_spend, shop.CUSTOMER_SPEND_SQL),
    (shop.shop_discounted_totals, shop.DISCOUNTED_TOTALS_SQL),
    (shop.shop_revenue_by_tier, shop.REVENUE_BY_TIER_SQL),
    (shop.shop_revenue_by_tier_salted, shop.REVENUE_BY_TIER_SQL),
    (shop.shop_revenue_by_tier_adaptive, shop.REVENUE_BY_TIER_SQL),
    (shop.shop_revenue_by_tier_hot_split, shop.REVENUE_BY_TIER_SQL),
    (shop.shop_customer_skew_profile, shop.CUSTOMER_SKEW_PROFILE_SQL),
    (shop.shop_big_spenders, shop.BIG_SPENDERS_SQL),
    (shop.shop_order_size_class, shop.ORDER_SIZE_CLASS_SQL),
    (shop.shop_order_size_class_right_closed, shop.ORDER_SIZE_CLASS_RIGHT_CLOSED_SQL),
    (shop.shop_order_size_class_python_udf, shop.ORDER_SIZE_CLASS_SQL),
    (shop.shop_order_size_class_pandas_udf, shop.ORDER_SIZE_CLASS_RIGHT_CLOSED_SQL),
    (shop.shop_status_normalize_python_udf, shop.STATUS_NORMALIZE_SQL),
    (shop.shop_status_normalize_pandas_udf, shop.STATUS_NORMALIZE_SQL),
    (shop.shop_orders_by_expression, shop.ORDERS_BY_EXPRESSION_SQL),
    (retail.retail_order_features, retail.ORDER_FEATURES_SQL),
    (retail.retail_customer_summary, retail.CUSTOMER_SUMMARY_SQL),
    (retail.retail_category_totals, retail.CATEGORY_TOTALS_SQL),
    (retail.retail_dense_summary, retail.DENSE_SUMMARY_SQL),
    (retail.retail_orders_by_city, retail.ORDERS_BY_CITY_SQL),
    (retail.retail_column_rules_check, retail.COLUMN_RULES_SQL),
    (retail.retail_order_serial_ids, retail.SERIAL_IDS_SQL),
    (retail.retail_product_name_tokens, retail.PRODUCT_NAME_TOKENS_SQL),
    (retail.retail_csv_roundtrip, retail.CSV_ROUNDTRIP_SQL),
    (staff.staff_high_earners, staff.HIGH_EARNERS_SQL),
    (staff.staff_salary_by_department, staff.SALARY_BY_DEPARTMENT_SQL),
    (staff.staff_senior_tech, staff.SENIOR_TECH_SQL),
    (staff.staff_running_salary, staff.RUNNING_SALARY_SQL),
    (staff.staff_dedup, staff.DEDUP_SQL),
    (staff.staff_top_salaries_per_department, staff.TOP_SALARIES_SQL),
    (staff.staff_email_unique_check, staff.EMAIL_UNIQUE_SQL),
    (staff.staff_lookup_by_id, staff.LOOKUP_BY_ID_SQL),
    (staff.staff_ingest_validated, staff.INGEST_VALIDATED_SQL),
    (people.people_city_age_stats, people.CITY_AGE_STATS_SQL),
    (people.people_largest_cities, people.LARGEST_CITIES_SQL),
    (people.people_age_doubled, people.AGE_DOUBLED_SQL),
    (people.people_sql_view, people.SQL_VIEW_SQL),
    (people.people_young_adults, people.YOUNG_ADULTS_SQL),
    (people.people_format_conversion, people.FORMAT_CONVERSION_SQL),
    (people.people_surname_export, people.SURNAME_EXPORT_SQL),
    (people.people_city_export, people.CITY_EXPORT_SQL),
    (people.people_sorted_age_export, people.SORTED_AGE_EXPORT_SQL),
    (people.people_append_batches, people.APPEND_BATCHES_SQL),
    (people.people_csv_strings, people.CSV_STRINGS_SQL),
    (inventory.sku_sales_masked, inventory.SALES_MASKED_SQL),
    (inventory.sku_stock_at_sale, inventory.STOCK_AT_SALE_SQL),
    (inventory.sku_sale_date_span, inventory.SALE_DATE_SPAN_SQL),
    (inventory.inventory_warehouse_gap, inventory.WAREHOUSE_GAP_SQL),
    (inventory.inventory_warehouse_outer_compare, inventory.WAREHOUSE_OUTER_COMPARE_SQL),
    (inventory.inventory_warehouse_pairs, inventory.WAREHOUSE_PAIRS_SQL),
    (inventory.inventory_json_roundtrip, inventory.JSON_ROUNDTRIP_SQL),
    (clicks.click_month_export, clicks.MONTH_EXPORT_SQL),
    (clicks.click_compacted_export, clicks.COMPACTED_EXPORT_SQL),
    (clicks.click_event_type_summary, clicks.EVENT_TYPE_SUMMARY_SQL),
]

ORDERED = {
    trips.trip_demand_heatmap,
    trips.trip_top_pickup_zones,
    trips.trip_location_skew_profile,
    shop.shop_customer_skew_profile,
    people.people_largest_cities,
    retail.retail_orders_by_city,
}


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir, ordered=job in ORDERED)


MAIN_REPORTS = [
    (trips.trip_borough_report, trips.BOROUGH_REPORT_SQL),
    (trips.trip_daily_running_fare, trips.DAILY_RUNNING_FARE_SQL),
    (shop.shop_revenue_by_tier_salted, shop.REVENUE_BY_TIER_SQL),
    (staff.staff_running_salary, staff.RUNNING_SALARY_SQL),
    (retail.retail_order_serial_ids, retail.SERIAL_IDS_SQL),
    (inventory.sku_stock_at_sale, inventory.STOCK_AT_SALE_SQL),
]


@pytest.mark.parametrize("job,sql", MAIN_REPORTS, ids=[job.__name__ for job, _ in MAIN_REPORTS])
def test_mid_tables(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), sql, mid_dir)


def test_sorted_reports_are_ordered(spark, mid_dir):
    report = trips.trip_borough_report(spark, mid_dir).collect()
    totals = [r["total_trips"] for r in report]
    assert totals == sorted(totals, reverse=True) and len(report) > 0
    spend = [r["total_spent"] for r in shop.shop_customer_spend(spark, mid_dir).collect()]
    spend = [s for s in spend if s is not None]
    assert spend == sorted(spend, reverse=True)
    means = [r["avg_salary"] for r in staff.staff_salary_by_department(spark, mid_dir).collect()]
    assert means == sorted(means, reverse=True)
