"""Shared plumbing for the plans: table loading and the SQL form of the clean model."""

from __future__ import annotations

from pyspark.sql import SparkSession

from marketlens.config import DEFAULT_CONFIG, AnalysisConfig
from marketlens.operators.model import OrderModel
from marketlens.sources.tables import MarketTables


def load_model(spark: SparkSession, folder: str, cfg: AnalysisConfig = DEFAULT_CONFIG) -> OrderModel:
    """The lazy clean model over the tables in ``folder``."""
    return OrderModel(MarketTables.from_folder(spark, folder), cfg)


_DAY_US = "CAST(86400000000 AS DOUBLE)"


def _days(start: str, end: str) -> str:
    return f"CAST(epoch_us({end}) - epoch_us({start}) AS DOUBLE) / {_DAY_US}"


# The clean model in DuckDB SQL, as common table expressions over the raw
# tables registered under their own names.  It restates the same rules as the
# Spark operators from the table promises, for use as an independent check.
MODEL_CTES_SQL = f"""
WITH
translation_patched AS (
    SELECT product_category_name, product_category_name_english FROM category_translation
    UNION ALL
    SELECT p.name, p.en
    FROM (VALUES ('pc_gamer', 'pc_gamer'),
                 ('portateis_cozinha_e_preparadores_de_alimentos', 'kitchen_portables_and_food_preparers'))
         AS p(name, en)
    WHERE p.name NOT IN (SELECT product_category_name FROM category_translation)
),
products_clean AS (
    SELECT p.product_id,
           coalesce(p.product_category_name, 'unknown') AS category_pt,
           coalesce(t.product_category_name_english, 'unknown') AS category_en,
           p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
           p.product_photos_qty,
           CAST(p.product_length_cm AS BIGINT) * p.product_height_cm * p.product_width_cm
               AS product_volume_cm3
    FROM products p
    LEFT JOIN translation_patched t ON p.product_category_name = t.product_category_name
),
distinct_orders AS (SELECT DISTINCT * FROM market_orders),
orders_clean AS (
    SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
           o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
           o.order_estimated_delivery_date, c.customer_unique_id, c.customer_state,
           CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month,
           CAST(date_trunc('week', o.order_purchase_timestamp) AS DATE) AS purchase_week,
           {_days('o.order_purchase_timestamp', 'o.order_delivered_customer_date')} AS delivery_days,
           {_days('o.order_purchase_timestamp', 'o.order_estimated_delivery_date')} AS estimated_days,
           {_days('o.order_estimated_delivery_date', 'o.order_delivered_customer_date')} AS delay_days,
           o.order_delivered_customer_date <= o.order_estimated_delivery_date AS delivered_on_time,
           (o.order_purchase_timestamp >= TIMESTAMP '2017-01-01 00:00:00'
            AND o.order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00') AS in_analysis_window
    FROM distinct_orders o JOIN customers c ON o.customer_id = c.customer_id
),
item_rollup AS (
    SELECT order_id, count(*) AS item_count, count(DISTINCT seller_id) AS distinct_sellers,
           CAST(sum(price) AS DECIMAL(20,2)) AS gmv,
           CAST(sum(freight_value) AS DECIMAL(20,2)) AS freight
    FROM order_items GROUP BY order_id
),
valid_payments AS (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY payment_value DESC, payment_sequential) AS pay_rank
    FROM (SELECT DISTINCT * FROM order_payments) WHERE payment_type <> 'not_defined'
),
payments_by_order AS (
    SELECT order_id, CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_payment_value,
           max(payment_installments) AS max_installments, count(*) AS payment_record_count,
           max(CASE WHEN pay_rank = 1 THEN payment_type END) AS dominant_payment_type
    FROM valid_payments GROUP BY order_id
),
order_lifecycle AS (
    SELECT oc.*,
           CAST(coalesce(ir.item_count, 0) AS BIGINT) AS item_count,
           CAST(coalesce(ir.distinct_sellers, 0) AS BIGINT) AS distinct_sellers,
           CAST(coalesce(ir.gmv, 0) AS DECIMAL(20,2)) AS gmv,
           CAST(coalesce(ir.freight, 0) AS DECIMAL(20,2)) AS freight,
           pb.total_payment_value, pb.dominant_payment_type, pb.max_installments
    FROM orders_clean oc
    LEFT JOIN item_rollup ir ON oc.order_id = ir.order_id
    LEFT JOIN payments_by_order pb ON oc.order_id = pb.order_id
),
latest_review AS (
    SELECT order_id, review_id, review_score, review_creation_date, review_answer_timestamp,
           {_days('review_creation_date', 'review_answer_timestamp')} AS review_response_days
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                                       ORDER BY review_creation_date DESC, review_answer_timestamp DESC,
                                                review_id, review_score) AS review_rank
          FROM order_reviews WHERE review_score BETWEEN 1 AND 5)
    WHERE review_rank = 1
),
order_satisfaction AS (
    SELECT ol.order_id, ol.customer_unique_id, ol.customer_state, ol.order_status,
           ol.order_purchase_timestamp, ol.delivery_days, ol.estimated_days, ol.delay_days,
           ol.delivered_on_time, ol.in_analysis_window, ol.item_count, ol.gmv, ol.freight,
           lr.review_score, lr.review_creation_date, lr.review_response_days
    FROM order_lifecycle ol LEFT JOIN latest_review lr ON ol.order_id = lr.order_id
),
item_facts AS (
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
           os.order_status, os.review_score, os.delivered_on_time
    FROM order_items i JOIN order_satisfaction os ON i.order_id = os.order_id
    WHERE os.in_analysis_window
)"""


def with_model(body: str) -> str:
    """A full query: the clean-model CTEs, further CTEs or a SELECT in ``body``."""
    body = body.strip()
    if body.upper().startswith("SELECT"):
        return MODEL_CTES_SQL + "\n" + body
    return MODEL_CTES_SQL + ",\n" + body
