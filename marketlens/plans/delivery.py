"""Delivery-versus-satisfaction queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.exprs import sql_cents as cents
from marketlens.functions.exprs import sql_ratio as r
from marketlens.operators import delivery as ops
from marketlens.operators import lanes
from marketlens.plans.common import load_model, with_model
from marketlens.sources.catalog import output_root
from marketlens.sources.tables import read_table, table_path
from marketlens.sources.versions import new_version
from marketlens.streaming import ontime


def review_by_ontime(spark: SparkSession, folder: str) -> DataFrame:
    """Review profile of delivered, reviewed in-window orders: on time against late."""
    return ops.review_by_ontime(load_model(spark, folder).order_satisfaction)


def review_by_delay_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Review profile per whole day of delay, clamped to +-30."""
    return ops.review_by_delay_bucket(load_model(spark, folder).order_satisfaction, 30)


def delivery_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer state: delivered orders, mean days, on-time rate, review and share."""
    return ops.delivery_by_state(load_model(spark, folder).order_satisfaction)


def on_time_rate(spark: SparkSession, folder: str) -> DataFrame:
    """On-time rate of delivered orders over all dates."""
    return ops.on_time_rate(load_model(spark, folder).orders_clean)


def delay_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Delay buckets without the clamped ends, labelled on time or late."""
    return ops.delay_curve(review_by_delay_bucket(spark, folder), 30)


def state_delivery_bands(spark: SparkSession, folder: str) -> DataFrame:
    """States by mean delivery days, banded by on-time rate."""
    return ops.state_delivery_bands(delivery_by_state(spark, folder))


def shipping_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller state and buyer state: distance, freight and delivery time of the lines shipped."""
    model = load_model(spark, folder)
    tables = model.tables
    return lanes.shipping_lanes(tables.order_items, model.orders_clean, tables.customers, tables.sellers, model.geolocation_centroids)


def ontime_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly on-time rates per buyer state against the target, from the orders read as a stream."""
    out = new_version(f"{output_root(spark)}/ontime_monitor")
    # As a pattern, the path may also name a single file.
    orders = table_path(folder, "market_orders")[:-1] + "[t]"
    ontime.start_monitor(spark, orders, read_table(spark, folder, "customers"), out).awaitTermination()
    return ontime.current_rates(spark, out)


DELIVERY_CTES = f"""
reviewed AS (
    SELECT * FROM order_satisfaction
    WHERE in_analysis_window AND order_status = 'delivered'
      AND review_score IS NOT NULL AND delivered_on_time IS NOT NULL
),
review_by_ontime AS (
    SELECT CASE WHEN delivered_on_time THEN 'on_time' ELSE 'late' END AS delivery_status,
           count(*) AS orders,
           {r('sum(review_score)', 'count(*)', 2)} AS avg_review_score,
           {r('100 * count(*) FILTER (WHERE review_score = 1)', 'count(*)', 1)} AS pct_one_star,
           {r('100 * count(*) FILTER (WHERE review_score = 5)', 'count(*)', 1)} AS pct_five_star,
           {r('100 * count(*) FILTER (WHERE review_score <= 2)', 'count(*)', 1)} AS pct_negative
    FROM reviewed GROUP BY 1
),
review_by_delay_bucket AS (
    SELECT CAST(greatest(-30, least(30, floor(delay_days))) AS INTEGER) AS delay_day_bucket,
           count(*) AS orders,
           {r('sum(review_score)', 'count(*)', 2)} AS avg_review_score,
           {r('100 * count(*) FILTER (WHERE review_score = 1)', 'count(*)', 1)} AS pct_one_star
    FROM reviewed WHERE delay_days IS NOT NULL GROUP BY 1
),
state_sums AS (
    SELECT oc.customer_state, count(*) AS delivered_orders,
           sum(epoch_us(oc.order_delivered_customer_date) - epoch_us(oc.order_purchase_timestamp)) AS d_us,
           sum(epoch_us(oc.order_estimated_delivery_date) - epoch_us(oc.order_purchase_timestamp)) AS e_us,
           count(*) FILTER (WHERE oc.delivered_on_time) AS on_time,
           sum(lr.review_score) AS score_sum, count(lr.review_score) AS score_n
    FROM orders_clean oc LEFT JOIN latest_review lr ON oc.order_id = lr.order_id
    WHERE oc.in_analysis_window AND oc.order_status = 'delivered'
      AND oc.order_delivered_customer_date IS NOT NULL
    GROUP BY 1
),
state_totals AS (SELECT *, sum(delivered_orders) OVER () AS all_orders FROM state_sums),
delivery_by_state AS (
    SELECT customer_state, delivered_orders,
           {r('d_us', 'delivered_orders * 86400000000', 1)} AS avg_delivery_days,
           {r('e_us', 'delivered_orders * 86400000000', 1)} AS avg_estimated_days,
           {r('100 * on_time', 'delivered_orders', 1)} AS on_time_pct,
           {r('score_sum', 'score_n', 2)} AS avg_review_score,
           {r('100 * delivered_orders', 'all_orders', 2)} AS pct_of_orders
    FROM state_totals
)"""

REVIEW_BY_ONTIME_SQL = with_model(
    DELIVERY_CTES + "\nSELECT * FROM review_by_ontime ORDER BY delivery_status <> 'on_time'"
)

REVIEW_BY_DELAY_BUCKET_SQL = with_model(
    DELIVERY_CTES + "\nSELECT * FROM review_by_delay_bucket ORDER BY delay_day_bucket"
)

DELIVERY_BY_STATE_SQL = with_model(
    DELIVERY_CTES + "\nSELECT * FROM delivery_by_state ORDER BY delivered_orders DESC, customer_state"
)

# Delivered orders of all dates with a known delivery time: on time, late, rate.
ON_TIME_RATE_SQL = with_model(
    f"""
counts AS (
    SELECT count(*) FILTER (WHERE delivered_on_time) AS on_time,
           count(*) FILTER (WHERE NOT delivered_on_time) AS late
    FROM orders_clean WHERE order_status = 'delivered'
)
SELECT on_time, late, {r('100 * on_time', 'on_time + late', 2)} AS on_time_pct FROM counts"""
)

DELAY_CURVE_SQL = with_model(
    DELIVERY_CTES
    + """
SELECT *, CASE WHEN delay_day_bucket <= 0 THEN 'On time / early' ELSE 'Late' END AS label
FROM review_by_delay_bucket WHERE abs(delay_day_bucket) < 30 ORDER BY delay_day_bucket"""
)

STATE_DELIVERY_BANDS_SQL = with_model(
    DELIVERY_CTES
    + """
SELECT customer_state, avg_delivery_days, on_time_pct,
       CASE WHEN on_time_pct >= 90 THEN 'good' WHEN on_time_pct >= 80 THEN 'fair' ELSE 'poor' END AS band
FROM delivery_by_state ORDER BY avg_delivery_days, customer_state"""
)


# Delivered orders of all dates per week and buyer state, with the share delivered by the promised instant.
ONTIME_MONITOR_SQL = with_model(
    f"""
weekly AS (
    SELECT purchase_week, customer_state, count(*) AS delivered_orders,
           count(*) FILTER (WHERE delivered_on_time) AS on_time_orders
    FROM orders_clean WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, {r('100 * on_time_orders', 'delivered_orders', 1)} AS on_time_pct,
       100 * on_time_orders >= 95 * delivered_orders AS meets_target
FROM weekly"""
)

# Distances by the spherical law of haversines, line by line.
SHIPPING_LANES_SQL = with_model(
    f"""
places AS (
    SELECT geolocation_zip_code_prefix AS zip, radians(avg(CAST(geolocation_lat AS DOUBLE))) AS lat,
           radians(avg(CAST(geolocation_lng AS DOUBLE))) AS lng
    FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1
),
lines AS (
    SELECT s.seller_state, o.customer_state, i.price, i.freight_value,
           epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS us,
           2 * 6371 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2)
               + cos(a.lat) * cos(b.lat) * pow(sin((b.lng - a.lng) / 2), 2))) AS km
    FROM order_items i
    JOIN orders_clean o ON i.order_id = o.order_id
    JOIN customers c ON o.customer_id = c.customer_id
    JOIN sellers s ON i.seller_id = s.seller_id
    LEFT JOIN places a ON s.seller_zip_code_prefix = a.zip
    LEFT JOIN places b ON c.customer_zip_code_prefix = b.zip
    WHERE o.in_analysis_window AND o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
)
SELECT seller_state, customer_state, count(*) AS items, avg(km) AS avg_distance_km,
       {r(cents('sum(freight_value)'), '100 * count(*)', 2, 20)} AS avg_freight_brl,
       {r('100 * ' + cents('sum(freight_value)'), cents('sum(price)'), 1, 20)} AS freight_pct_of_gmv,
       {r('sum(us)', 'count(*) * 86400000000', 1)} AS avg_delivery_days
FROM lines GROUP BY ALL"""
)
