"""Monthly trend queries over a folder of marketplace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.exprs import sql_cents, sql_ratio
from marketlens.operators import trend as ops
from marketlens.plans.common import load_model, with_model
from marketlens.sources.tables import read_table


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase month over all dates: orders, people, items, value, AOV and growth."""
    model = load_model(spark, folder)
    return ops.monthly_trend(model.order_items_only_lifecycle, model.cfg)


def trend_series(spark: SparkSession, folder: str) -> DataFrame:
    """In-window monthly GMV as a dated series for charting."""
    return ops.trend_series(monthly_trend(spark, folder))


def trend_series_long(spark: SparkSession, folder: str) -> DataFrame:
    """Every month and each charted metric in long form, labelled inside or outside the window."""
    return ops.trend_series_long(monthly_trend(spark, folder))


def trend_summary(spark: SparkSession, folder: str) -> DataFrame:
    """In-window GMV total, peak month and AOV range."""
    return ops.trend_summary(monthly_trend(spark, folder))


def monthly_order_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order count per purchase month."""
    return ops.monthly_order_volume(read_table(spark, folder, "market_orders"))


def date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """First and last purchase and the count of busy and thin months."""
    return ops.date_coverage(read_table(spark, folder, "market_orders"))


MONTHLY_TREND_CTES = f"""
monthly AS (
    SELECT purchase_month, count(*) AS order_count,
           count(DISTINCT customer_unique_id) AS unique_customers,
           sum(item_count) AS items_sold, sum(gmv) AS gmv_sum, sum(freight) AS freight_sum,
           sum(CASE WHEN gmv > 0 THEN gmv END) AS paid_gmv,
           count(*) FILTER (WHERE gmv > 0) AS paid_orders
    FROM order_lifecycle GROUP BY purchase_month
),
lagged AS (SELECT *, lag(gmv_sum) OVER (ORDER BY purchase_month) AS prev_gmv FROM monthly),
monthly_trend AS (
    SELECT strftime(purchase_month, '%Y-%m') AS month,
           (purchase_month >= DATE '2017-01-01' AND purchase_month < DATE '2018-09-01') AS in_window,
           order_count, unique_customers, CAST(items_sold AS BIGINT) AS items_sold,
           CAST(gmv_sum AS DECIMAL(20,2)) AS gmv_brl,
           CAST(freight_sum AS DECIMAL(20,2)) AS freight_brl,
           CAST(gmv_sum + freight_sum AS DECIMAL(20,2)) AS revenue_with_freight_brl,
           {sql_ratio(sql_cents('paid_gmv'), 'paid_orders * 100', 2, 20)} AS aov_brl,
           {sql_ratio('100 * ' + sql_cents('freight_sum'), sql_cents('gmv_sum'), 1)} AS freight_pct_of_gmv,
           {sql_ratio('100 * (' + sql_cents('gmv_sum') + ' - ' + sql_cents('prev_gmv') + ')',
                      sql_cents('prev_gmv'), 1, 20)} AS mom_gmv_growth_pct
    FROM lagged
)"""

# Per purchase month: volume, value, order value and growth on the previous month.
MONTHLY_TREND_SQL = with_model(MONTHLY_TREND_CTES + "\nSELECT * FROM monthly_trend ORDER BY month")

# In-window months as a dated series; millions rounded half to even in integer cents.
TREND_SERIES_SQL = with_model(
    MONTHLY_TREND_CTES
    + """
SELECT CAST(strptime(month, '%Y-%m') AS DATE) AS month_date, 'In window' AS window_label, gmv_brl,
       CAST(CAST((CAST(gmv_brl * 100 AS HUGEINT) // 1000000)
                 + CASE WHEN CAST(gmv_brl * 100 AS HUGEINT) % 1000000 > 500000
                          OR (CAST(gmv_brl * 100 AS HUGEINT) % 1000000 = 500000
                              AND (CAST(gmv_brl * 100 AS HUGEINT) // 1000000) % 2 = 1)
                        THEN 1 ELSE 0 END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS gmv_millions
FROM monthly_trend WHERE in_window ORDER BY month_date"""
)

# Every month, five charted metrics in long form, labelled by the analysis window.
TREND_SERIES_LONG_SQL = with_model(
    MONTHLY_TREND_CTES
    + """
SELECT CAST(strptime(month, '%Y-%m') AS DATE) AS month_date,
       CASE WHEN in_window THEN 'In window' ELSE 'Outside window' END AS window_label,
       metric, value
FROM (
    SELECT month, in_window, 'gmv_brl' AS metric, CAST(gmv_brl AS DECIMAL(20,2)) AS value FROM monthly_trend
    UNION ALL
    SELECT month, in_window, 'order_count' AS metric, CAST(order_count AS DECIMAL(20,2)) AS value FROM monthly_trend
    UNION ALL
    SELECT month, in_window, 'unique_customers' AS metric, CAST(unique_customers AS DECIMAL(20,2)) AS value FROM monthly_trend
    UNION ALL
    SELECT month, in_window, 'aov_brl' AS metric, CAST(aov_brl AS DECIMAL(20,2)) AS value FROM monthly_trend
    UNION ALL
    SELECT month, in_window, 'items_sold' AS metric, CAST(items_sold AS DECIMAL(20,2)) AS value FROM monthly_trend
) AS long_form
ORDER BY metric, month_date"""
)

# In-window totals, earliest peak month and the AOV range.
TREND_SUMMARY_SQL = with_model(
    MONTHLY_TREND_CTES
    + """
SELECT CAST(sum(gmv_brl) AS DECIMAL(20,2)) AS total_gmv,
       arg_min(month, (-gmv_brl, month)) AS peak_month,
       max(gmv_brl) AS peak_gmv, min(aov_brl) AS min_aov, max(aov_brl) AS max_aov
FROM monthly_trend WHERE in_window"""
)

# Order count per purchase month, repeated rows once, no buyer join.
MONTHLY_ORDER_VOLUME_SQL = """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, count(*) AS orders
FROM (SELECT DISTINCT * FROM market_orders) GROUP BY 1 ORDER BY 1"""

# First and last purchase, busy (> 100 orders) and thin (1..100) months.
DATE_COVERAGE_SQL = """
WITH v AS (
    SELECT date_trunc('month', order_purchase_timestamp) AS m, count(*) AS n
    FROM (SELECT DISTINCT * FROM market_orders) GROUP BY 1
)
SELECT (SELECT min(order_purchase_timestamp) FROM market_orders) AS first_purchase,
       (SELECT max(order_purchase_timestamp) FROM market_orders) AS last_purchase,
       (SELECT count(*) FROM v WHERE n > 100) AS busy_months,
       (SELECT count(*) FROM v WHERE n <= 100) AS thin_months"""
