"""Category economics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.exprs import sql_cents as c
from marketlens.functions.exprs import sql_ratio as r
from marketlens.operators import categories as ops
from marketlens.plans.common import load_model, with_model


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per English category: orders, items, sellers, value, averages, review, on-time and shares."""
    model = load_model(spark, folder)
    return ops.category_revenue(model.item_facts, model.products_clean)


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 categories with the highest GMV, banded by rounded review score."""
    return ops.top_categories(category_revenue(spark, folder), 15)


def category_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every category ranked by GMV with its share, running share and review band (a top-n view for any n)."""
    return ops.category_ranking(category_revenue(spark, folder))


def installments_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """How buyers of each category use installments."""
    model = load_model(spark, folder)
    return ops.installments_by_category(model.item_facts, model.products_clean, model.payments_by_order)


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """GMV share of the top three categories and the count reviewed below 4.0."""
    return ops.category_summary(category_revenue(spark, folder), 3)


CATEGORY_REVENUE_CTES = f"""
category_lines AS (
    SELECT pc.category_en AS category, count(DISTINCT f.order_id) AS orders, count(*) AS items_sold,
           count(DISTINCT f.seller_id) AS sellers_active, sum(f.price) AS gmv,
           sum(f.freight_value) AS freight, sum(f.review_score) AS score_sum,
           count(f.review_score) AS score_n,
           count(*) FILTER (WHERE f.delivered_on_time) AS on_time_lines
    FROM item_facts f JOIN products_clean pc ON f.product_id = pc.product_id
    GROUP BY 1
),
category_running AS (
    SELECT *, sum(gmv) OVER () AS total_gmv,
           sum(gmv) OVER (ORDER BY gmv DESC, category
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_gmv
    FROM category_lines
),
category_revenue AS (
    SELECT category, orders, items_sold, sellers_active,
           CAST(gmv AS DECIMAL(20,2)) AS gmv_brl, CAST(freight AS DECIMAL(20,2)) AS freight_brl,
           CAST(gmv + freight AS DECIMAL(20,2)) AS revenue_with_freight_brl,
           {r(c('gmv'), 'orders * 100', 2, 20)} AS avg_revenue_per_order_brl,
           {r(c('gmv'), 'items_sold * 100', 2, 20)} AS avg_item_price_brl,
           {r('100 * ' + c('freight'), c('gmv'), 1)} AS freight_pct_of_gmv,
           {r('score_sum', 'score_n', 2)} AS avg_review_score,
           {r('100 * on_time_lines', 'items_sold', 1)} AS on_time_pct,
           {r('100 * ' + c('gmv'), c('total_gmv'), 2)} AS pct_of_total_gmv,
           {r('100 * ' + c('run_gmv'), c('total_gmv'), 2)} AS cum_pct_of_gmv
    FROM category_running
)"""

# Per English category over in-window item lines with a known product.
CATEGORY_REVENUE_SQL = with_model(
    CATEGORY_REVENUE_CTES + "\nSELECT * FROM category_revenue ORDER BY gmv_brl DESC, category"
)

# Top 15 categories by GMV with their review band.
TOP_CATEGORIES_SQL = with_model(
    CATEGORY_REVENUE_CTES
    + """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY gmv_brl DESC, category) AS INTEGER) AS rank,
           category, gmv_brl, avg_review_score,
           CASE WHEN avg_review_score < 4.0 THEN 'low'
                WHEN avg_review_score >= 4.3 THEN 'high' ELSE 'middle' END AS review_band
    FROM category_revenue)
WHERE rank <= 15 ORDER BY rank"""
)

# Every category ranked by GMV, with shares and the review band.
CATEGORY_RANKING_SQL = with_model(
    CATEGORY_REVENUE_CTES
    + """
SELECT CAST(row_number() OVER (ORDER BY gmv_brl DESC, category) AS INTEGER) AS rank,
       category, gmv_brl, pct_of_total_gmv, cum_pct_of_gmv, avg_review_score,
       CASE WHEN avg_review_score < 4.0 THEN 'low'
            WHEN avg_review_score >= 4.3 THEN 'high' ELSE 'middle' END AS review_band
FROM category_revenue ORDER BY rank"""
)

# Share of the top three categories and categories reviewed below 4.0.
CATEGORY_SUMMARY_SQL = with_model(
    CATEGORY_REVENUE_CTES
    + """
SELECT CAST(sum(CASE WHEN rn <= 3 THEN pct_of_total_gmv END) AS DECIMAL(10,2)) AS top3_share,
       count(*) FILTER (WHERE avg_review_score < 4.0) AS low_review_categories
FROM (SELECT *, row_number() OVER (ORDER BY gmv_brl DESC, category) AS rn FROM category_revenue)"""
)

# Orders and their value per category and number of installments.
INSTALLMENTS_BY_CATEGORY_SQL = with_model(
    f"""
plans AS (
    SELECT p.category_en AS category, b.max_installments AS installments, count(DISTINCT f.order_id) AS orders,
           CAST(sum(f.price) AS DECIMAL(20,2)) AS gmv_brl
    FROM item_facts f JOIN products_clean p ON f.product_id = p.product_id JOIN payments_by_order b ON f.order_id = b.order_id
    GROUP BY ALL
),
totals AS (SELECT *, sum(orders) OVER (PARTITION BY category) AS all_orders FROM plans)
SELECT category, installments, orders, gmv_brl, {r(c('gmv_brl'), '100 * orders', 2, 20)} AS aov_brl,
       {r('100 * orders', 'all_orders', 1)} AS pct_of_orders
FROM totals"""
)
