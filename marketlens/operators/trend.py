"""Monthly revenue trend and the order-volume profile of the purchase calendar.

Months are few (one row per calendar month), so windows over the monthly
aggregate run in one small task; all heavy work is the partial aggregation
of orders by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.config import DEFAULT_CONFIG, AnalysisConfig
from marketlens.functions.exprs import ratio
from marketlens.operators.model import SUM_MONEY


def monthly_trend(lifecycle: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per purchase month, all orders and statuses: volume, value, order value and growth.

    Growth compares with the previous month present in the output (gaps are
    not filled) and is NULL on the first month or after a month with no GMV.
    """
    gmv = F.col("gmv")
    monthly = lifecycle.groupBy("purchase_month").agg(
        # order_id is unique in the lifecycle, so a plain count is a distinct count.
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("customer_unique_id").alias("unique_customers"),
        F.sum("item_count").alias("items_sold"),
        F.sum(gmv).alias("gmv_sum"),
        F.sum("freight").alias("freight_sum"),
        F.sum(F.when(gmv > 0, gmv)).alias("paid_gmv"),
        F.count_if(gmv > 0).alias("paid_orders"),
    )
    start = F.lit(cfg.window_start.date())
    end = F.lit(cfg.window_end.date())
    return monthly.select(
        F.date_format("purchase_month", "yyyy-MM").alias("month"),
        ((F.col("purchase_month") >= start) & (F.col("purchase_month") < end)).alias("in_window"),
        "order_count",
        "unique_customers",
        F.col("items_sold").cast("long").alias("items_sold"),
        F.col("gmv_sum").cast(SUM_MONEY).alias("gmv_brl"),
        F.col("freight_sum").cast(SUM_MONEY).alias("freight_brl"),
        (F.col("gmv_sum") + F.col("freight_sum")).cast(SUM_MONEY).alias("revenue_with_freight_brl"),
        ratio("paid_gmv", "paid_orders", 2, 20).alias("aov_brl"),
        ratio("freight_sum * 100", "gmv_sum", 1).alias("freight_pct_of_gmv"),
        ratio(
            "(gmv_sum - lag(gmv_sum) OVER (ORDER BY purchase_month)) * 100",
            "lag(gmv_sum) OVER (ORDER BY purchase_month)",
            1,
            20,
        ).alias("mom_gmv_growth_pct"),
    ).orderBy("month")


SERIES_METRICS = ("gmv_brl", "order_count", "unique_customers", "aov_brl", "items_sold")


def trend_series(trend: DataFrame, metric: str = "gmv_brl", include_outside: bool = False) -> DataFrame:
    """Monthly trend as a dated series of one metric, for charting.

    By default only in-window months are kept and GMV also comes in millions
    (rounded half to even).  With ``include_outside`` every month is kept and
    labelled 'In window' or 'Outside window'.
    """
    if metric not in SERIES_METRICS:
        raise ValueError(f"metric must be one of {SERIES_METRICS}")
    rows = trend if include_outside else trend.where("in_window")
    label = F.when(F.col("in_window"), "In window").otherwise("Outside window")
    extra = []
    if metric == "gmv_brl":
        extra.append(
            F.bround(F.col("gmv_brl") / F.lit(1_000_000).cast(DecimalType(7, 0)), 2)
            .cast(SUM_MONEY)
            .alias("gmv_millions")
        )
    return rows.select(
        F.to_date(F.col("month"), "yyyy-MM").alias("month_date"),
        label.alias("window_label"),
        metric,
        *extra,
    ).orderBy("month_date")


def trend_series_long(trend: DataFrame) -> DataFrame:
    """Every month and each charted metric as one (month, metric, value) row.

    One table serves a chart whose metric is picked by the reader: months
    outside the analysis window are kept and labelled so the chart can show or
    hide them, and counts are widened to the money type so that the five
    metrics share one value column.  Rows are ordered by metric, then month.
    """
    label = F.when(F.col("in_window"), "In window").otherwise("Outside window")
    wide = trend.select(
        F.to_date(F.col("month"), "yyyy-MM").alias("month_date"),
        label.alias("window_label"),
        *[F.col(m).cast(SUM_MONEY).alias(m) for m in SERIES_METRICS],
    )
    return wide.unpivot(
        ["month_date", "window_label"], list(SERIES_METRICS), "metric", "value"
    ).orderBy("metric", "month_date")


def trend_summary(trend: DataFrame) -> DataFrame:
    """In-window totals: GMV, peak month (earliest on a tie) and its GMV, AOV range."""
    peak = F.struct(-F.col("gmv_brl"), F.col("month"))
    return trend.where("in_window").agg(
        F.sum("gmv_brl").cast(SUM_MONEY).alias("total_gmv"),
        F.min_by("month", peak).alias("peak_month"),
        F.max("gmv_brl").alias("peak_gmv"),
        F.min("aov_brl").alias("min_aov"),
        F.max("aov_brl").alias("max_aov"),
    )


def monthly_order_volume(orders: DataFrame) -> DataFrame:
    """Raw order count per purchase month: all orders, any status, repeats once.

    Repeated rows are copies sharing order id and month, so a distinct count
    of ids per month equals a count of de-duplicated rows while shuffling only
    (month, order id) pairs.
    """
    return (
        orders.groupBy(F.trunc("order_purchase_timestamp", "month").alias("month"))
        .agg(F.count_distinct("order_id").alias("orders"))
        .orderBy("month")
    )


def date_coverage(orders: DataFrame, threshold: int = DEFAULT_CONFIG.busy_month_threshold) -> DataFrame:
    """First and last purchase; months with more than, and with 1 to, ``threshold`` orders.

    Months without orders count in neither.  The month counts are scalar
    subqueries over the monthly volume, so no join is planned.
    """
    volume = monthly_order_volume(orders)
    busy = volume.agg(F.count_if(F.col("orders") > threshold)).scalar()
    thin = volume.agg(F.count_if(F.col("orders") <= threshold)).scalar()
    return orders.agg(
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    ).select("*", busy.alias("busy_months"), thin.alias("thin_months"))
