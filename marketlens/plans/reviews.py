"""Queries on what stands behind review scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.exprs import sql_ratio as r
from marketlens.operators import reviews as ops
from marketlens.plans.common import load_model, with_model


def review_score_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """On-time delivery, category, seller, price and installments, ranked by how much of the score each explains."""
    model = load_model(spark, folder)
    return ops.review_score_drivers(model.item_facts, model.products_clean, model.payments_by_order)


def one_star_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words of one-star comments, how common they are there and elsewhere, and the missed promises behind them."""
    model = load_model(spark, folder)
    return ops.one_star_words(model.tables.order_reviews, model.orders_clean)


# One grouping of the rated lines for each driver; squares are summed around the means.
REVIEW_SCORE_DRIVERS_SQL = with_model(
    """
rated AS (
    SELECT f.*, p.category_en, b.max_installments, ntile(10) OVER (ORDER BY price, f.order_id, order_item_id) AS tile
    FROM item_facts f
    LEFT JOIN products_clean p ON f.product_id = p.product_id
    LEFT JOIN payments_by_order b ON f.order_id = b.order_id
    WHERE order_status = 'delivered' AND delivered_on_time IS NOT NULL AND review_score IS NOT NULL
),
grouped AS (
    SELECT d.driver, d.value, review_score AS score
    FROM rated, unnest([
        {'driver': 'on_time', 'value': CAST(delivered_on_time AS VARCHAR)}, {'driver': 'category', 'value': category_en},
        {'driver': 'seller', 'value': seller_id}, {'driver': 'price', 'value': CAST(tile AS VARCHAR)},
        {'driver': 'installments', 'value': CAST(max_installments AS VARCHAR)}]) AS t(d)
),
spread AS (
    SELECT driver, score, avg(score) OVER (PARTITION BY driver, value) AS own_mean, avg(score) OVER (PARTITION BY driver) AS mean, value
    FROM grouped
),
sums AS (
    SELECT driver, count(*) AS n, count(DISTINCT coalesce(value, '?')) AS k,
           sum(pow(score - own_mean, 2)) AS w, sum(pow(score - mean, 2)) AS t
    FROM spread GROUP BY driver
),
explained AS (
    SELECT d.driver, coalesce(k, 0) AS groups, CASE WHEN n > k AND t > 0 THEN 1 - (w / (n - k)) / (t / (n - 1)) END AS explained
    FROM unnest(['on_time', 'category', 'seller', 'price', 'installments']) AS d(driver) LEFT JOIN sums ON sums.driver = d.driver
)
SELECT *, CAST(row_number() OVER (ORDER BY explained DESC NULLS LAST, driver) AS INTEGER) AS rank FROM explained ORDER BY rank"""
)

# Each review's words, as a set.
ONE_STAR_WORDS_SQL = with_model(
    rf"""
commented AS (
    SELECT v.*, coalesce(NOT o.delivered_on_time, true) AS missed
    FROM (SELECT DISTINCT * FROM order_reviews WHERE review_score BETWEEN 1 AND 5 AND review_comment_message IS NOT NULL) v
    JOIN orders_clean o ON v.order_id = o.order_id WHERE o.in_analysis_window
),
totals AS (
    SELECT count(*) FILTER (WHERE review_score = 1) AS ones, count(*) FILTER (WHERE review_score > 1) AS others FROM commented
),
words AS (
    SELECT review_score, missed,
           unnest(list_distinct(regexp_extract_all(lower(review_comment_message), '\p{{L}}[\p{{L}}\p{{M}}]*'))) AS word
    FROM commented
),
counted AS (
    SELECT word, count(*) FILTER (WHERE review_score = 1) AS one_star_reviews, count(*) FILTER (WHERE review_score > 1) AS other_reviews,
           count(*) FILTER (WHERE review_score = 1 AND missed) AS missed
    FROM words GROUP BY word
)
SELECT word, one_star_reviews, other_reviews,
       {r('100 * one_star_reviews', 'ones', 2)} AS one_star_pct, {r('100 * other_reviews', 'others', 2)} AS other_pct,
       {r('100 * missed', 'one_star_reviews', 2)} AS not_on_time_pct
FROM counted, totals WHERE one_star_reviews > 0"""
)
