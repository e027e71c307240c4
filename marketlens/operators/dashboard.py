"""One-row headline tables that combine several analyses for a dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.model import SUM_MONEY


def _pick(df: DataFrame, key: str, value: str, column: str) -> F.Column:
    """Scalar subquery: ``column`` of the row whose ``key`` equals ``value`` (NULL if absent)."""
    return df.agg(F.max(F.when(F.col(key) == value, F.col(column)))).scalar()


def overview_kpis(trend: DataFrame, by_ontime: DataFrame) -> DataFrame:
    """In-window GMV and orders, on-time and late review scores, their gap, late negative share."""
    on_time = _pick(by_ontime, "delivery_status", "on_time", "avg_review_score")
    late = _pick(by_ontime, "delivery_status", "late", "avg_review_score")
    negative = _pick(by_ontime, "delivery_status", "late", "pct_negative")
    return trend.where("in_window").agg(
        F.sum("gmv_brl").cast(SUM_MONEY).alias("gmv"),
        F.sum("order_count").alias("orders"),
    ).select(
        "gmv",
        "orders",
        on_time.alias("on_time_score"),
        late.alias("late_score"),
        (late - on_time).cast("decimal(10,2)").alias("score_gap"),
        negative.alias("late_negative_pct"),
    )


def headline_findings(pareto: DataFrame, segments: DataFrame) -> DataFrame:
    """Top 1% seller count and GMV share; High-Value Lost size, mean spend and mean review."""
    top = "Top 1%"
    lost = "High-Value Lost"
    return pareto.agg(
        F.max(F.when(F.col("bucket") == top, F.col("sellers"))).alias("top1_sellers"),
        F.max(F.when(F.col("bucket") == top, F.col("pct_of_total_gmv"))).alias("top1_gmv_share"),
    ).select(
        "top1_sellers",
        "top1_gmv_share",
        _pick(segments, "segment", lost, "customers").alias("hv_lost_customers"),
        _pick(segments, "segment", lost, "avg_lifetime_gmv").alias("hv_lost_avg_gmv"),
        _pick(segments, "segment", lost, "avg_review_score").alias("hv_lost_avg_review"),
    )
