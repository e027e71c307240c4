"""Queries exposing the cleaning views and lookups of the order model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import model as ops
from marketlens.plans.common import load_model, with_model
from marketlens.sources.tables import read_table

LIFECYCLE_COLUMNS = (
    "order_id", "customer_unique_id", "customer_state", "order_status",
    "order_purchase_timestamp", "purchase_month", "delivered_on_time", "in_analysis_window",
    "item_count", "distinct_sellers", "gmv", "freight",
    "total_payment_value", "dominant_payment_type", "max_installments",
)


def products_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: categories with 'unknown' defaults, dimensions and volume."""
    return load_model(spark, folder).products_clean


def untranslated_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product rows whose category has no translation after the patch."""
    model = load_model(spark, folder)
    return ops.untranslated_product_rows(model.tables.products, model.translation)


def geolocation_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Per zip prefix: mean coordinates and most frequent city and state."""
    return ops.geolocation_centroids(read_table(spark, folder, "geolocation"))


def payments_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: true payment totals and the dominant payment type."""
    return ops.payments_by_order(read_table(spark, folder, "order_payments"))


def payments_by_order_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: the over-counting rollup of payments paired within order and type."""
    return ops.payments_by_order(read_table(spark, folder, "order_payments"), fanout=True)


def orders_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: buyer, buckets, durations, on-time and window flags."""
    return load_model(spark, folder).orders_clean


def order_item_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: item lines, distinct sellers, merchandise value and freight."""
    return ops.order_item_rollup(read_table(spark, folder, "order_items"))


def order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaned order: item measures (0 when absent) and payment measures (NULL when absent)."""
    return load_model(spark, folder).order_lifecycle.select(*LIFECYCLE_COLUMNS)


def latest_review(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: its latest valid review and the response time in days."""
    return ops.latest_review(read_table(spark, folder, "order_reviews"))


def order_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaned order: lifecycle columns plus its latest review."""
    return load_model(spark, folder).order_satisfaction.select(*ops.SATISFACTION_COLUMNS)


def item_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines of in-window orders with their order's status, score and on-time flag."""
    return load_model(spark, folder).item_facts


PRODUCTS_CLEAN_SQL = with_model("SELECT * FROM products_clean")

# Product rows with a category that has no exact translation after the patch.
UNTRANSLATED_PRODUCTS_SQL = with_model(
    """
SELECT count(*) AS untranslated_categories FROM products p
WHERE p.product_category_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM translation_patched t
                  WHERE t.product_category_name = p.product_category_name)"""
)

# Per zip: exact means rounded to 11 places (as a decimal average is), modes with
# ties to the smallest value.
GEOLOCATION_CENTROIDS_SQL = """
WITH sums AS (
    SELECT geolocation_zip_code_prefix AS zip,
           sum(CAST(geolocation_lat * 10000000 AS HUGEINT)) AS lat_n, count(geolocation_lat) AS lat_d,
           sum(CAST(geolocation_lng * 10000000 AS HUGEINT)) AS lng_n, count(geolocation_lng) AS lng_d
    FROM geolocation GROUP BY 1
),
city_counts AS (
    SELECT geolocation_zip_code_prefix AS zip, geolocation_city AS city,
           row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                              ORDER BY count(*) DESC, geolocation_city) AS rk
    FROM geolocation WHERE geolocation_city IS NOT NULL GROUP BY 1, 2
),
state_counts AS (
    SELECT geolocation_zip_code_prefix AS zip, geolocation_state AS state,
           row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                              ORDER BY count(*) DESC, geolocation_state) AS rk
    FROM geolocation WHERE geolocation_state IS NOT NULL GROUP BY 1, 2
)
SELECT s.zip AS zip_code_prefix,
       CASE WHEN lat_d > 0 THEN CAST(sign(lat_n) * ((2 * abs(lat_n) * 10000 + lat_d) // (2 * lat_d)) AS DOUBLE)
            / 100000000000.0 END AS lat,
       CASE WHEN lng_d > 0 THEN CAST(sign(lng_n) * ((2 * abs(lng_n) * 10000 + lng_d) // (2 * lng_d)) AS DOUBLE)
            / 100000000000.0 END AS lng,
       c.city, st.state
FROM sums s
LEFT JOIN city_counts c ON c.zip IS NOT DISTINCT FROM s.zip AND c.rk = 1
LEFT JOIN state_counts st ON st.zip IS NOT DISTINCT FROM s.zip AND st.rk = 1"""

PAYMENTS_BY_ORDER_SQL = with_model(
    """
SELECT order_id, total_payment_value, max_installments, payment_record_count, dominant_payment_type
FROM payments_by_order"""
)

# The over-count, computed by literally pairing payments within (order, type).
PAYMENTS_BY_ORDER_FANOUT_SQL = with_model(
    """
pairs AS (
    SELECT a.order_id, a.payment_value
    FROM valid_payments a JOIN valid_payments b
      ON a.order_id = b.order_id AND a.payment_type = b.payment_type
),
fanned AS (
    SELECT order_id, CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_payment_value,
           count(*) AS payment_record_count
    FROM pairs GROUP BY order_id
)
SELECT f.order_id, f.total_payment_value, p.max_installments, f.payment_record_count,
       p.dominant_payment_type
FROM fanned f JOIN payments_by_order p ON f.order_id = p.order_id"""
)

ORDERS_CLEAN_SQL = with_model("SELECT * FROM orders_clean")

ORDER_ITEM_ROLLUP_SQL = with_model("SELECT * FROM item_rollup")

ORDER_LIFECYCLE_SQL = with_model(f"SELECT {', '.join(LIFECYCLE_COLUMNS)} FROM order_lifecycle")

LATEST_REVIEW_SQL = with_model("SELECT * FROM latest_review")

ORDER_SATISFACTION_SQL = with_model("SELECT * FROM order_satisfaction")

ITEM_FACTS_SQL = with_model("SELECT * FROM item_facts")
