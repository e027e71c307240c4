"""Category economics: merchandise value, freight, reviews and delivery per English category.

Means are per item line, so a three-item order weighs three times.  An
undelivered line counts as not on time.  The category table has one row per
category (a bounded lookup domain), so the share and running-share windows
over it are cheap single-task windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import ratio
from marketlens.operators.model import SUM_MONEY


def category_revenue(item_facts: DataFrame, products: DataFrame) -> DataFrame:
    """Per English category: volume, value, averages, review, on-time rate and GMV shares.

    ``products`` is ``products_clean``; lines whose product is unknown drop.
    Ordered by GMV descending, then category.
    """
    lines = item_facts.join(products.select("product_id", "category_en"), "product_id")
    per_category = lines.groupBy(F.col("category_en").alias("category")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items_sold"),
        F.count_distinct("seller_id").alias("sellers_active"),
        F.sum("price").alias("gmv"),
        F.sum("freight_value").alias("freight"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_n"),
        F.count_if(F.col("delivered_on_time")).alias("on_time_lines"),
    )
    return per_category.select(
        "category",
        "orders",
        "items_sold",
        "sellers_active",
        F.col("gmv").cast(SUM_MONEY).alias("gmv_brl"),
        F.col("freight").cast(SUM_MONEY).alias("freight_brl"),
        (F.col("gmv") + F.col("freight")).cast(SUM_MONEY).alias("revenue_with_freight_brl"),
        ratio("gmv", "orders", 2, 20).alias("avg_revenue_per_order_brl"),
        ratio("gmv", "items_sold", 2, 20).alias("avg_item_price_brl"),
        ratio("freight * 100", "gmv", 1).alias("freight_pct_of_gmv"),
        ratio("score_sum", "score_n", 2).alias("avg_review_score"),
        ratio("on_time_lines * 100", "items_sold", 1).alias("on_time_pct"),
        ratio("gmv * 100", "sum(gmv) OVER ()", 2).alias("pct_of_total_gmv"),
        ratio(
            "sum(gmv) OVER (ORDER BY gmv DESC, category ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100",
            "sum(gmv) OVER ()",
            2,
        ).alias("cum_pct_of_gmv"),
    ).orderBy(F.col("gmv_brl").desc(), "category")


def review_band(score) -> F.Column:
    """'low' below 4.0, 'high' from 4.3, otherwise (NULL included) 'middle'."""
    return F.when(score < 4.0, "low").when(score >= 4.3, "high").otherwise("middle")


def top_categories(categories: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` categories with the highest GMV (ties by name), banded by rounded review."""
    order = Window.orderBy(F.col("gmv_brl").desc(), F.col("category"))
    return (
        categories.select(
            F.row_number().over(order).cast("int").alias("rank"),
            "category",
            "gmv_brl",
            "avg_review_score",
            review_band(F.col("avg_review_score")).alias("review_band"),
        )
        .where(F.col("rank") <= n)
        .orderBy("rank")
    )


def category_ranking(categories: DataFrame) -> DataFrame:
    """Every category ranked by GMV (ties by name), with its share, running share and review band.

    A top-n view for any n is the rows with ``rank <= n``; the running share
    says how much of all GMV those n categories hold.
    """
    order = Window.orderBy(F.col("gmv_brl").desc(), F.col("category"))
    return categories.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "category",
        "gmv_brl",
        "pct_of_total_gmv",
        "cum_pct_of_gmv",
        "avg_review_score",
        review_band(F.col("avg_review_score")).alias("review_band"),
    ).orderBy("rank")


def category_summary(categories: DataFrame, k: int = 3) -> DataFrame:
    """Sum of the top ``k`` rounded GMV shares and the number of categories reviewed below 4.0."""
    order = Window.orderBy(F.col("gmv_brl").desc(), F.col("category"))
    ranked = categories.withColumn("__rn", F.row_number().over(order))
    return ranked.agg(
        F.sum(F.when(F.col("__rn") <= k, F.col("pct_of_total_gmv"))).cast("decimal(10,2)").alias("top3_share"),
        F.count_if(F.col("avg_review_score") < 4.0).alias("low_review_categories"),
    )


def installments_by_category(item_facts: DataFrame, products: DataFrame, payments: DataFrame) -> DataFrame:
    """Per category and number of installments: orders, merchandise value, value per order and share of the category's orders.

    Lines are summed up per order and category first, so an order counts once in
    each of its categories.  Orders without a payment are left out.
    """
    lines = item_facts.join(products.select("product_id", "category_en"), "product_id")
    orders = lines.groupBy("order_id", F.col("category_en").alias("category")).agg(F.sum("price").alias("gmv"))
    paid = orders.join(payments.select("order_id", F.col("max_installments").alias("installments")), "order_id")
    per_plan = paid.groupBy("category", "installments").agg(F.count(F.lit(1)).alias("orders"), F.sum("gmv").cast(SUM_MONEY).alias("gmv_brl"))
    return per_plan.select(
        "category",
        "installments",
        "orders",
        "gmv_brl",
        ratio("gmv_brl", "orders", 2, 20).alias("aov_brl"),
        ratio("orders * 100", "sum(orders) OVER (PARTITION BY category)", 1).alias("pct_of_orders"),
    )
