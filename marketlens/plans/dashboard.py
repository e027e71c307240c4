"""Headline figures that combine several analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import dashboard as ops
from marketlens.operators import delivery, rfm, sellers, trend
from marketlens.plans.common import load_model, with_model
from marketlens.plans.delivery import DELIVERY_CTES
from marketlens.plans.rfm import RFM_CTES
from marketlens.plans.sellers import _pareto_sql
from marketlens.plans.trend import MONTHLY_TREND_CTES


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """In-window GMV and orders, on-time and late review scores and the late negative share."""
    model = load_model(spark, folder)
    monthly = trend.monthly_trend(model.order_items_only_lifecycle, model.cfg)
    return ops.overview_kpis(monthly, delivery.review_by_ontime(model.order_satisfaction))


def headline_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Top 1% seller figures and the High-Value Lost segment's size, spend and review."""
    model = load_model(spark, folder)
    pareto = sellers.seller_pareto(model.item_facts, None, model.cfg)
    segments = rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_base(model.order_satisfaction)))
    return ops.headline_findings(pareto, segments)


OVERVIEW_KPIS_SQL = with_model(
    MONTHLY_TREND_CTES
    + ","
    + DELIVERY_CTES
    + """
SELECT CAST(sum(gmv_brl) AS DECIMAL(20,2)) AS gmv, CAST(sum(order_count) AS BIGINT) AS orders,
       (SELECT avg_review_score FROM review_by_ontime WHERE delivery_status = 'on_time') AS on_time_score,
       (SELECT avg_review_score FROM review_by_ontime WHERE delivery_status = 'late') AS late_score,
       CAST((SELECT avg_review_score FROM review_by_ontime WHERE delivery_status = 'late')
            - (SELECT avg_review_score FROM review_by_ontime WHERE delivery_status = 'on_time')
            AS DECIMAL(10,2)) AS score_gap,
       (SELECT pct_negative FROM review_by_ontime WHERE delivery_status = 'late') AS late_negative_pct
FROM monthly_trend WHERE in_window"""
)

HEADLINE_FINDINGS_SQL = with_model(
    _pareto_sql("")
    + ","
    + RFM_CTES
    + """
SELECT (SELECT sellers FROM seller_pareto WHERE bucket = 'Top 1%') AS top1_sellers,
       (SELECT pct_of_total_gmv FROM seller_pareto WHERE bucket = 'Top 1%') AS top1_gmv_share,
       (SELECT customers FROM rfm_segments WHERE segment = 'High-Value Lost') AS hv_lost_customers,
       (SELECT avg_lifetime_gmv FROM rfm_segments WHERE segment = 'High-Value Lost') AS hv_lost_avg_gmv,
       (SELECT avg_review_score FROM rfm_segments WHERE segment = 'High-Value Lost') AS hv_lost_avg_review"""
)
