"""Seller performance, concentration and risk queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.exprs import sql_cents as c
from marketlens.functions.exprs import sql_ratio as r
from marketlens.operators import sellers as ops
from marketlens.plans.common import load_model, with_model


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    model = load_model(spark, folder)
    return ops.seller_metrics(model.item_facts, model.tables.sellers)


def seller_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per known seller: volume, value, price, review, one-star, on-time and cancellation rates."""
    return _metrics(spark, folder).select(*ops.METRIC_COLUMNS)


def seller_rank_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Known sellers ranked by GMV with totals and cumulative GMV."""
    return ops.seller_rank_curve(_metrics(spark, folder))


def seller_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Seller concentration bands over every seller with in-window lines."""
    model = load_model(spark, folder)
    return ops.seller_pareto(model.item_facts, None, model.cfg)


def seller_pareto_known_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Seller concentration bands over sellers present in the seller table."""
    model = load_model(spark, folder)
    return ops.seller_pareto(model.item_facts, model.tables.sellers, model.cfg)


def pareto_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Concentration bands with the running sum of their rounded shares."""
    return ops.pareto_cumulative(seller_pareto(spark, folder))


def top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 known sellers with the highest GMV and their service metrics."""
    return ops.top_sellers(_metrics(spark, folder), 50)


def risk_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Top-quartile sellers with weak reviews or delivery (exact tests), first 50."""
    return ops.risk_sellers(_metrics(spark, folder), limit=50, rounded=False)


def risk_sellers_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """Risk sellers tested on rounded review and on-time rates, first 50."""
    return ops.risk_sellers(_metrics(spark, folder), limit=50, rounded=True)


def risk_sellers_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every risk seller (exact tests), without a row limit."""
    return ops.risk_sellers(_metrics(spark, folder), limit=None, rounded=False)


def risk_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers per risk flag in the published (limited) risk list."""
    return ops.risk_flag_counts(risk_sellers(spark, folder))


_BANDS = ((1, "Top 1%"), (5, "Top 5%"), (10, "Top 10%"), (25, "Top 25%"), (50, "Top 50%"))


def _pareto_sql(line_filter: str) -> str:
    band_case = " ".join(f"WHEN r * 100 <= n * {p} THEN {i}" for i, (p, _) in enumerate(_BANDS))
    name_case = " ".join(f"WHEN {i} THEN '{name}'" for i, (_, name) in enumerate(_BANDS))
    return f"""
pareto_sellers AS (SELECT seller_id, sum(price) AS gmv FROM item_facts {line_filter} GROUP BY 1),
pareto_ranked AS (
    SELECT *, row_number() OVER (ORDER BY gmv DESC, seller_id) AS r, count(*) OVER () AS n
    FROM pareto_sellers
),
pareto_bands AS (
    SELECT CASE {band_case} ELSE {len(_BANDS)} END AS band, gmv FROM pareto_ranked
),
pareto_groups AS (
    SELECT band, count(*) AS sellers, sum(gmv) AS gmv, sum(sum(gmv)) OVER () AS all_gmv
    FROM pareto_bands GROUP BY 1
),
seller_pareto AS (
    SELECT band, CASE band {name_case} ELSE 'Bottom 50%' END AS bucket, sellers,
           CAST(gmv AS DECIMAL(20,2)) AS gmv_brl,
           {r('100 * ' + c('gmv'), c('all_gmv'), 2)} AS pct_of_total_gmv
    FROM pareto_groups
)"""


SELLER_CTES = f"""
seller_lines AS (
    SELECT seller_id, count(DISTINCT order_id) AS orders, count(*) AS items_sold,
           sum(price) AS gmv, sum(freight_value) AS freight,
           sum(review_score) AS score_sum, count(review_score) AS score_n,
           count(*) FILTER (WHERE review_score = 1) AS one_star_lines,
           count(*) FILTER (WHERE delivered_on_time) AS on_time_lines,
           count(*) FILTER (WHERE order_status = 'canceled') AS canceled_lines
    FROM item_facts GROUP BY 1
),
seller_metrics AS (
    SELECT a.seller_id, s.seller_state, a.orders, a.items_sold,
           CAST(a.gmv AS DECIMAL(20,2)) AS gmv_brl, CAST(a.freight AS DECIMAL(20,2)) AS freight_brl,
           {r(c('a.gmv'), 'a.items_sold * 100', 2, 20)} AS avg_item_price,
           {r('a.score_sum', 'a.score_n', 2)} AS avg_review_score,
           {r('100 * a.one_star_lines', 'a.items_sold', 1)} AS pct_one_star,
           {r('100 * a.on_time_lines', 'a.items_sold', 1)} AS on_time_pct,
           {r('100 * a.canceled_lines', 'a.items_sold', 2)} AS cancellation_pct,
           a.score_sum, a.score_n, a.on_time_lines
    FROM seller_lines a JOIN sellers s ON a.seller_id = s.seller_id
),
seller_quartiles AS (
    SELECT *, ntile(4) OVER (ORDER BY gmv_brl, seller_id) AS quartile FROM seller_metrics
),
risk_exact AS (
    SELECT *,
           CASE WHEN score_n > 0 THEN score_sum < 4 * score_n END AS low_review,
           CASE WHEN score_n > 0 THEN 2 * score_sum < 7 * score_n END AS very_low_review,
           100 * on_time_lines < 85 * items_sold AS slow,
           100 * on_time_lines < 80 * items_sold AS very_slow
    FROM seller_quartiles
),
risk_rounded AS (
    SELECT *,
           avg_review_score < 4.0 AS low_review, avg_review_score < 3.5 AS very_low_review,
           on_time_pct < 85 AS slow, on_time_pct < 80 AS very_slow
    FROM seller_quartiles
)"""

_METRIC_COLS = (
    "seller_id, seller_state, orders, items_sold, gmv_brl, freight_brl, avg_item_price, "
    "avg_review_score, pct_one_star, on_time_pct, cancellation_pct"
)


def _risk_sql(source: str, limit: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY gmv_brl DESC, seller_id) AS INTEGER) AS rank,
       substr(seller_id, 1, 12) || '...' AS seller_id_short, seller_state, orders, gmv_brl,
       avg_review_score, on_time_pct, pct_one_star, cancellation_pct,
       CASE WHEN very_low_review AND very_slow THEN 'Critical'
            WHEN low_review THEN 'Low Reviews' ELSE 'Logistics Risk' END AS risk_flag
FROM {source} WHERE quartile = 4 AND (low_review OR slow)
ORDER BY rank {limit}"""


SELLER_METRICS_SQL = with_model(SELLER_CTES + f"\nSELECT {_METRIC_COLS} FROM seller_metrics")

SELLER_RANK_CURVE_SQL = with_model(
    SELLER_CTES
    + """
SELECT seller_id, gmv_brl, row_number() OVER w AS rnk, count(*) OVER () AS total_sellers,
       CAST(sum(gmv_brl) OVER () AS DECIMAL(20,2)) AS total_gmv,
       CAST(sum(gmv_brl) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS cum_gmv
FROM seller_metrics WINDOW w AS (ORDER BY gmv_brl DESC, seller_id)"""
)

SELLER_PARETO_SQL = with_model(
    _pareto_sql("")
    + "\nSELECT bucket, sellers, gmv_brl, pct_of_total_gmv FROM seller_pareto ORDER BY band"
)

SELLER_PARETO_KNOWN_SELLERS_SQL = with_model(
    _pareto_sql("WHERE seller_id IN (SELECT seller_id FROM sellers)")
    + "\nSELECT bucket, sellers, gmv_brl, pct_of_total_gmv FROM seller_pareto ORDER BY band"
)

PARETO_CUMULATIVE_SQL = with_model(
    _pareto_sql("")
    + """
SELECT bucket, sellers, pct_of_total_gmv,
       CAST(sum(pct_of_total_gmv) OVER (ORDER BY band ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(10,2)) AS cumulative_pct
FROM seller_pareto ORDER BY band"""
)

TOP_SELLERS_SQL = with_model(
    SELLER_CTES
    + """
SELECT CAST(row_number() OVER (ORDER BY gmv_brl DESC, seller_id) AS INTEGER) AS rank,
       substr(seller_id, 1, 12) || '...' AS seller_id_short, seller_state, orders, items_sold,
       gmv_brl, avg_item_price, avg_review_score, on_time_pct, pct_one_star
FROM seller_metrics ORDER BY rank LIMIT 50"""
)

RISK_SELLERS_SQL = with_model(SELLER_CTES + _risk_sql("risk_exact", "LIMIT 50"))

RISK_SELLERS_ROUNDED_SQL = with_model(SELLER_CTES + _risk_sql("risk_rounded", "LIMIT 50"))

RISK_SELLERS_ALL_SQL = with_model(SELLER_CTES + _risk_sql("risk_exact", ""))

RISK_FLAG_COUNTS_SQL = with_model(
    SELLER_CTES
    + ",\nrisk_list AS ("
    + _risk_sql("risk_exact", "LIMIT 50")
    + """
)
SELECT risk_flag, count(*) AS sellers, CAST(sum(count(*)) OVER () AS BIGINT) AS list_size
FROM risk_list GROUP BY 1 ORDER BY sellers DESC, risk_flag"""
)
