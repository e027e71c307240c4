"""Cohort retention queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.exprs import sql_ratio as r
from marketlens.operators import cohorts as ops
from marketlens.plans.common import load_model, with_model


def cohort_base(spark: SparkSession, folder: str) -> DataFrame:
    """One row per in-window order with the person's cohort month and month offset."""
    return ops.cohort_base(load_model(spark, folder).orders_clean)


def seller_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers still selling, per month of first sale and months since."""
    model = load_model(spark, folder)
    return ops.seller_cohort_retention(model.tables.order_items, model.orders_clean)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort and month offset: cohort size, active people, retention percentage."""
    return ops.cohort_retention(cohort_base(spark, folder))


def cohort_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Retention matrix at offsets 1, 2, 3, 6, 9 and 12 months."""
    return ops.cohort_pivot(cohort_retention(spark, folder))


def cohort_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The retention matrix with its cells labelled M+1 ... M+12 for display."""
    return ops.cohort_matrix(cohort_pivot(spark, folder))


COHORT_CTES = f"""
window_orders AS (
    SELECT order_id, customer_unique_id, purchase_month AS order_month
    FROM orders_clean WHERE in_analysis_window
),
first_months AS (
    SELECT customer_unique_id, min(order_month) AS cohort_month FROM window_orders GROUP BY 1
),
cohort_base AS (
    SELECT w.order_id, w.customer_unique_id, f.cohort_month, w.order_month,
           CAST(12 * (year(w.order_month) - year(f.cohort_month))
                + month(w.order_month) - month(f.cohort_month) AS INTEGER) AS months_since_acq
    FROM window_orders w JOIN first_months f ON w.customer_unique_id = f.customer_unique_id
),
cohort_active AS (
    SELECT cohort_month, months_since_acq, count(DISTINCT customer_unique_id) AS active_customers
    FROM cohort_base GROUP BY 1, 2
),
cohort_retention AS (
    SELECT strftime(a.cohort_month, '%Y-%m') AS cohort_month, s.active_customers AS cohort_customers,
           a.months_since_acq, a.active_customers,
           {r('100 * a.active_customers', 's.active_customers', 2)} AS retention_pct
    FROM cohort_active a
    JOIN cohort_active s ON s.cohort_month = a.cohort_month AND s.months_since_acq = 0
)"""

COHORT_BASE_SQL = with_model(COHORT_CTES + "\nSELECT * FROM cohort_base")

COHORT_RETENTION_SQL = with_model(
    COHORT_CTES + "\nSELECT * FROM cohort_retention ORDER BY cohort_month, months_since_acq"
)

COHORT_PIVOT_SQL = with_model(
    COHORT_CTES
    + "\nSELECT cohort_month AS cohort,\n"
    + "       max(CASE WHEN months_since_acq = 0 THEN cohort_customers END) AS m0_customers,\n"
    + ",\n".join(
        f"       max(CASE WHEN months_since_acq = {k} THEN retention_pct END) AS m{k}_pct"
        for k in (1, 2, 3, 6, 9, 12)
    )
    + "\nFROM cohort_retention GROUP BY 1 ORDER BY 1"
)

COHORT_MATRIX_SQL = with_model(
    COHORT_CTES
    + "\nSELECT cohort_month AS cohort,\n"
    + ",\n".join(
        f"       max(CASE WHEN months_since_acq = {k} THEN retention_pct END) AS \"M+{k}\""
        for k in (1, 2, 3, 6, 9, 12)
    )
    + "\nFROM cohort_retention GROUP BY 1 ORDER BY 1"
)

# Sellers by month of first sale, and those that sold in each later month.
SELLER_COHORT_RETENTION_SQL = with_model(
    f"""
sales AS (
    SELECT DISTINCT i.seller_id, o.purchase_month AS month
    FROM order_items i JOIN orders_clean o ON i.order_id = o.order_id WHERE o.in_analysis_window
),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY seller_id) AS cohort FROM sales),
sizes AS (SELECT cohort, count(DISTINCT seller_id) AS cohort_sellers FROM cohorts GROUP BY cohort),
active AS (SELECT cohort, month, count(*) AS active_sellers FROM cohorts GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since_first_sale,
       cohort_sellers, active_sellers, {r('100 * active_sellers', 'cohort_sellers', 2)} AS retention_pct
FROM active JOIN sizes USING (cohort) ORDER BY cohort, month"""
)
