"""Acquisition cohorts and month-by-month retention.

A person's cohort is the month of their first in-window purchase.  The first
month is found with a per-person aggregate joined back to the orders rather
than a window over people, so partial aggregation and the adaptive skew join
handle a person with very many orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import months_between_buckets, ratio


def cohort_base(clean_orders: DataFrame) -> DataFrame:
    """One row per in-window order: person, cohort month, order month and month offset."""
    orders = clean_orders.where("in_analysis_window").select(
        "order_id", "customer_unique_id", F.col("purchase_month").alias("order_month")
    )
    first = orders.groupBy("customer_unique_id").agg(F.min("order_month").alias("cohort_month"))
    return orders.join(first, "customer_unique_id").select(
        "order_id",
        "customer_unique_id",
        "cohort_month",
        "order_month",
        months_between_buckets("order_month", "cohort_month").cast("int").alias("months_since_acq"),
    )


def cohort_retention(base: DataFrame) -> DataFrame:
    """Per cohort and observed month offset: cohort size, active people and retention."""
    active = base.groupBy("cohort_month", "months_since_acq").agg(
        F.count_distinct("customer_unique_id").alias("active_customers")
    )
    # Every person is active at offset 0, so that cell is the cohort size.
    cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("months_since_acq") == 0, F.col("active_customers"))).over(cohort)
    return (
        active.withColumn("cohort_customers", size)
        .select(
            F.date_format("cohort_month", "yyyy-MM").alias("cohort_month"),
            "cohort_customers",
            "months_since_acq",
            "active_customers",
            ratio("active_customers * 100", "cohort_customers", 2).alias("retention_pct"),
        )
        .orderBy("cohort_month", "months_since_acq")
    )


def cohort_pivot(retention: DataFrame, offsets: tuple[int, ...] = (1, 2, 3, 6, 9, 12)) -> DataFrame:
    """Retention matrix: per cohort its size and retention at the chosen offsets.

    A missing cell stays NULL: nobody returned, or the month lies beyond the data.
    """
    offset = F.col("months_since_acq")
    cells = [
        F.max(F.when(offset == k, F.col("retention_pct"))).alias(f"m{k}_pct") for k in offsets
    ]
    return (
        retention.groupBy(F.col("cohort_month").alias("cohort"))
        .agg(F.max(F.when(offset == 0, F.col("cohort_customers"))).alias("m0_customers"), *cells)
        .orderBy("cohort")
    )


def cohort_matrix(pivot: DataFrame, offsets: tuple[int, ...] = (1, 2, 3, 6, 9, 12)) -> DataFrame:
    """The pivot's percentages relabelled M+1 ... M+12 for display."""
    return pivot.select("cohort", *[F.col(f"m{k}_pct").alias(f"M+{k}") for k in offsets])


def seller_cohort_retention(items: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Per month of a seller's first in-window sale and month offset: sellers still selling, and their share.

    Sales are folded to one row per seller and month before anything else, so a
    seller with very many lines is combined map-side.
    """
    orders = clean_orders.where("in_analysis_window").select("order_id", "purchase_month")
    sales = items.select("order_id", "seller_id").join(orders, "order_id").select("seller_id", "purchase_month").distinct()
    first = sales.groupBy("seller_id").agg(F.min("purchase_month").alias("cohort"))
    offset = months_between_buckets("purchase_month", "cohort").cast("int").alias("months_since_first_sale")
    active = sales.join(first, "seller_id").groupBy("cohort", offset).agg(F.count(F.lit(1)).alias("active_sellers"))
    # Every seller is active at offset 0, so that cell is the cohort size.
    size = F.max(F.when(F.col("months_since_first_sale") == 0, F.col("active_sellers"))).over(Window.partitionBy("cohort"))
    return (
        active.withColumn("cohort_sellers", size)
        .select(
            F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
            "months_since_first_sale",
            "cohort_sellers",
            "active_sellers",
            ratio("active_sellers * 100", "cohort_sellers", 2).alias("retention_pct"),
        )
        .orderBy("cohort_month", "months_since_first_sale")
    )
