"""Delivery performance against review scores.

The review profiles use in-window, delivered, reviewed orders whose on-time
flag is known; the state table needs a delivery time but not a review.
Duration means are computed from exact microsecond sums, so rounding happens
once on the exact value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.functions.exprs import MICROS_PER_DAY, micros_between, ratio


def reviewed_deliveries(satisfaction: DataFrame) -> DataFrame:
    """In-window orders with status 'delivered', a latest review and a known on-time flag."""
    return satisfaction.where(
        F.col("in_analysis_window")
        & (F.col("order_status") == "delivered")
        & F.col("review_score").isNotNull()
        & F.col("delivered_on_time").isNotNull()
    )


def _score_profile(score: F.Column) -> list[F.Column]:
    n = F.count(F.lit(1))
    return [
        n.alias("orders"),
        ratio(F.sum(score), n, 2).alias("avg_review_score"),
        ratio(F.count_if(score == 1) * 100, n, 1).alias("pct_one_star"),
    ]


def review_by_ontime(satisfaction: DataFrame) -> DataFrame:
    """Review profile of on-time and late deliveries, on-time first."""
    score = F.col("review_score")
    n = F.count(F.lit(1))
    status = F.when(F.col("delivered_on_time"), "on_time").otherwise("late")
    return (
        reviewed_deliveries(satisfaction)
        .groupBy(status.alias("delivery_status"))
        .agg(
            *_score_profile(score),
            ratio(F.count_if(score == 5) * 100, n, 1).alias("pct_five_star"),
            ratio(F.count_if(score <= 2) * 100, n, 1).alias("pct_negative"),
        )
        .orderBy(F.col("delivery_status") != "on_time")
    )


def delay_bucket(delay_days: F.Column, cap: int) -> F.Column:
    """Whole days of delay (floor, so -0.5 is -1) clamped to [-cap, cap]."""
    return F.greatest(F.lit(-cap), F.least(F.lit(cap), F.floor(delay_days))).cast("int")


def review_by_delay_bucket(satisfaction: DataFrame, cap: int = 30) -> DataFrame:
    """Review profile per clamped day of delivery delay, ascending."""
    rows = reviewed_deliveries(satisfaction).where(F.col("delay_days").isNotNull())
    return (
        rows.groupBy(delay_bucket(F.col("delay_days"), cap).alias("delay_day_bucket"))
        .agg(*_score_profile(F.col("review_score")))
        .orderBy("delay_day_bucket")
    )


def delivery_by_state(satisfaction: DataFrame) -> DataFrame:
    """Per buyer state: delivered orders, mean actual and promised days, on-time, review, share.

    ``satisfaction`` must carry the order timestamps (the model's internal view does).
    """
    delivered = satisfaction.where(
        F.col("in_analysis_window")
        & (F.col("order_status") == "delivered")
        & F.col("order_delivered_customer_date").isNotNull()
    )
    wide = DecimalType(20, 0)
    per_state = delivered.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum(micros_between("order_purchase_timestamp", "order_delivered_customer_date").cast(wide)).alias("__delivery_us"),
        F.sum(micros_between("order_purchase_timestamp", "order_estimated_delivery_date").cast(wide)).alias("__estimate_us"),
        F.count_if(F.col("delivered_on_time")).alias("__on_time"),
        F.sum("review_score").alias("__score_sum"),
        F.count("review_score").alias("__score_n"),
    )
    # A busy state's microseconds do not fit into 64 bits.
    order_days = F.col("delivered_orders").cast(wide) * F.lit(MICROS_PER_DAY)
    return per_state.select(
        "customer_state",
        "delivered_orders",
        ratio("__delivery_us", order_days, 1).alias("avg_delivery_days"),
        ratio("__estimate_us", order_days, 1).alias("avg_estimated_days"),
        ratio("__on_time * 100", "delivered_orders", 1).alias("on_time_pct"),
        ratio("__score_sum", "__score_n", 2).alias("avg_review_score"),
        ratio("delivered_orders * 100", "sum(delivered_orders) OVER ()", 2).alias("pct_of_orders"),
    ).orderBy(F.col("delivered_orders").desc(), F.col("customer_state").asc_nulls_last())


def on_time_rate(clean_orders: DataFrame) -> DataFrame:
    """Delivered orders of all dates: on time, late and the on-time percentage."""
    delivered = clean_orders.where(F.col("order_status") == "delivered")
    flag = F.col("delivered_on_time")
    return delivered.agg(
        F.count_if(flag).alias("on_time"),
        F.count_if(~flag).alias("late"),
    ).select("on_time", "late", ratio("on_time * 100", "on_time + late", 2).alias("on_time_pct"))


def delay_curve(buckets: DataFrame, cap: int = 30) -> DataFrame:
    """Delay buckets without the two clamped ends, labelled for charting."""
    return (
        buckets.where(F.abs("delay_day_bucket") < cap)
        .withColumn(
            "label",
            F.when(F.col("delay_day_bucket") <= 0, "On time / early").otherwise("Late"),
        )
        .orderBy("delay_day_bucket")
    )


def state_delivery_bands(states: DataFrame) -> DataFrame:
    """States by mean delivery days, banded 'good' (on-time >= 90), 'fair' (>= 80) or 'poor'."""
    pct = F.col("on_time_pct")
    return states.select(
        "customer_state",
        "avg_delivery_days",
        "on_time_pct",
        F.when(pct >= 90, "good").when(pct >= 80, "fair").otherwise("poor").alias("band"),
    ).orderBy("avg_delivery_days", F.col("customer_state").asc_nulls_last())
