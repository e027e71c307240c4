"""RFM segmentation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.exprs import sql_cents as c
from marketlens.functions.exprs import sql_ratio as r
from marketlens.operators import rfm as ops
from marketlens.plans.common import load_model, with_model


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    model = load_model(spark, folder)
    return ops.rfm_scores(ops.rfm_base(model.order_satisfaction), model.cfg.rfm_tiles)


def rfm_base(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: last purchase, orders, lifetime value, mean review and recency in days."""
    return ops.rfm_base(load_model(spark, folder).order_satisfaction).select(*ops.BASE_COLUMNS)


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: quintile scores, repeat flag and segment."""
    return _scores(spark, folder).select(*ops.SCORE_COLUMNS)


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: size, shares, mean recency, orders, spend and review."""
    return ops.rfm_segments(_scores(spark, folder))


def rfm_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest-spending people with their segment and scores."""
    return ops.rfm_top_customers(_scores(spark, folder), 20)


def rfm_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """People segmented, repeat-segment people and High-Value Lost spend."""
    return ops.rfm_kpis(rfm_segments(spark, folder))



RFM_CTES = f"""
rfm_orders AS (SELECT * FROM order_satisfaction WHERE in_analysis_window),
rfm_base AS (
    SELECT customer_unique_id, max(order_purchase_timestamp) AS last_purchase,
           count(*) AS order_frequency, CAST(sum(gmv) AS DECIMAL(20,2)) AS total_gmv,
           avg(review_score) AS avg_review_score,
           CAST((epoch_us((SELECT max(order_purchase_timestamp) FROM rfm_orders))
                 - epoch_us(max(order_purchase_timestamp))) // 86400000000 AS BIGINT) AS recency_days,
           sum(review_score) AS review_score_sum, count(review_score) AS review_count
    FROM rfm_orders GROUP BY 1
),
rfm_tiles AS (
    SELECT *,
           CAST(6 - ntile(5) OVER (ORDER BY recency_days, customer_unique_id) AS INTEGER) AS r_score,
           CAST(ntile(5) OVER (ORDER BY total_gmv, customer_unique_id) AS INTEGER) AS m_score,
           CAST(CASE WHEN order_frequency > 1 THEN 1 ELSE 0 END AS INTEGER) AS has_repeated
    FROM rfm_base
),
rfm_scored AS (
    SELECT *,
           CASE WHEN has_repeated = 1 AND r_score >= 4 AND m_score >= 4 THEN 'Champions'
                WHEN has_repeated = 1 AND r_score >= 3 THEN 'Loyal'
                WHEN has_repeated = 1 THEN 'At Risk Repeaters'
                WHEN r_score >= 4 AND m_score >= 4 THEN 'New & Promising'
                WHEN r_score >= 4 THEN 'Recent One-Timers'
                WHEN r_score <= 2 AND m_score >= 4 AND avg_review_score <= 2.5 THEN 'High-Value Burnt'
                WHEN r_score <= 2 AND m_score >= 4 THEN 'High-Value Lost'
                WHEN r_score <= 2 THEN 'Hibernating'
                ELSE 'Need Attention' END AS segment
    FROM rfm_tiles
),
segment_sums AS (
    SELECT segment, count(*) AS customers, sum(recency_days) AS rec, sum(order_frequency) AS ord,
           sum(total_gmv) AS gmv,
           sum(CAST(round(avg_review_score * 1e15) AS HUGEINT)) AS review_sum,
           count(avg_review_score) * 1000 AS reviewed
    FROM rfm_scored GROUP BY 1
),
segment_totals AS (
    SELECT *, sum(customers) OVER () AS all_customers, sum(gmv) OVER () AS all_gmv FROM segment_sums
),
rfm_segments AS (
    SELECT segment, customers,
           {r('100 * customers', 'all_customers', 1)} AS pct_of_base,
           {r('rec', 'customers', 0)} AS avg_recency_days,
           {r('ord', 'customers', 2)} AS avg_orders,
           {r(c('gmv'), 'customers * 100', 2, 20)} AS avg_lifetime_gmv,
           CAST(gmv AS DECIMAL(20,2)) AS segment_total_gmv,
           {r('100 * ' + c('gmv'), c('all_gmv'), 1)} AS segment_share_of_gmv,
           -- Of the mean in units of 1e-12, the nearest hundredth.
           CAST(((2 * review_sum + reviewed) // (2 * reviewed) + 5000000000) // 10000000000 * 0.01 AS DECIMAL(10,2))
               AS avg_review_score
    FROM segment_totals
)"""

RFM_BASE_SQL = with_model(
    RFM_CTES
    + """
SELECT customer_unique_id, last_purchase, order_frequency, total_gmv, avg_review_score, recency_days
FROM rfm_base"""
)

RFM_SCORES_SQL = with_model(
    RFM_CTES
    + """
SELECT customer_unique_id, last_purchase, order_frequency, total_gmv, avg_review_score, recency_days,
       r_score, m_score, has_repeated, segment
FROM rfm_scored"""
)

RFM_SEGMENTS_SQL = with_model(
    RFM_CTES + "\nSELECT * FROM rfm_segments ORDER BY segment_total_gmv DESC, segment"
)

RFM_TOP_CUSTOMERS_SQL = with_model(
    RFM_CTES
    + f"""
SELECT CAST(row_number() OVER (ORDER BY total_gmv DESC, customer_unique_id) AS INTEGER) AS rank,
       segment, substr(customer_unique_id, 1, 12) || '...' AS customer_unique_id_short,
       recency_days, order_frequency, total_gmv,
       {r('review_score_sum', 'review_count', 2)} AS avg_review_score, r_score, m_score
FROM rfm_scored ORDER BY rank LIMIT 20"""
)

RFM_KPIS_SQL = with_model(
    RFM_CTES
    + """
SELECT CAST(sum(customers) AS BIGINT) AS customers_segmented,
       CAST(coalesce(sum(customers) FILTER (WHERE segment IN ('Champions', 'Loyal', 'At Risk Repeaters')), 0)
            AS BIGINT) AS repeat_customers,
       max(CASE WHEN segment = 'High-Value Lost' THEN segment_total_gmv END) AS high_value_lost_gmv
FROM rfm_segments"""
)
