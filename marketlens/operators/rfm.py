"""RFM (recency, frequency, monetary) scoring and segmentation of people.

People are many, so the quintile scores use the parallel exact ranking and the
tile limits of ``marketlens.functions.ranking`` instead of a global window.  Recency is
measured against the latest in-window purchase of anyone, a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import ratio, short_id, whole_days_between
from marketlens.functions.ranking import add_ntile, tile_of_value
from marketlens.operators.model import SUM_MONEY

BASE_COLUMNS = (
    "customer_unique_id",
    "last_purchase",
    "order_frequency",
    "total_gmv",
    "avg_review_score",
    "recency_days",
)
SCORE_COLUMNS = BASE_COLUMNS + ("r_score", "m_score", "has_repeated", "segment")
REPEAT_SEGMENTS = ("Champions", "Loyal", "At Risk Repeaters")


def rfm_base(satisfaction: DataFrame) -> DataFrame:
    """Per person, over in-window orders of any status (orders without items count, GMV 0).

    Besides the published columns it keeps the review sum and count, so that
    rounded means can be computed exactly downstream.
    """
    orders = satisfaction.where("in_analysis_window")
    anchor = orders.agg(F.max("order_purchase_timestamp")).scalar()
    people = orders.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count(F.lit(1)).alias("order_frequency"),
        F.sum("gmv").cast(SUM_MONEY).alias("total_gmv"),
        F.avg("review_score").alias("avg_review_score"),
        F.sum("review_score").alias("review_score_sum"),
        F.count("review_score").alias("review_count"),
    )
    return people.withColumn("recency_days", whole_days_between("last_purchase", anchor).cast("long"))


def segment_of(has_repeated: F.Column, r: F.Column, m: F.Column, review: F.Column) -> F.Column:
    """The first matching of the nine segment rules."""
    repeat = has_repeated == 1
    return (
        F.when(repeat & (r >= 4) & (m >= 4), "Champions")
        .when(repeat & (r >= 3), "Loyal")
        .when(repeat, "At Risk Repeaters")
        .when((r >= 4) & (m >= 4), "New & Promising")
        .when(r >= 4, "Recent One-Timers")
        .when((r <= 2) & (m >= 4) & (review <= 2.5), "High-Value Burnt")
        .when((r <= 2) & (m >= 4), "High-Value Lost")
        .when(r <= 2, "Hibernating")
        .otherwise("Need Attention")
    )


def rfm_scores(base: DataFrame, tiles: int = 5) -> DataFrame:
    """Quintile scores, repeat flag and segment for every person.

    r_score = tiles + 1 - tile of recency ascending; m_score = tile of GMV
    ascending; ties broken by the person id.  Extra columns of ``base`` are kept.
    People are sorted and stored once, by value; the limits of the recency tiles
    come from the number of people per day.
    """
    by_value = add_ntile(base, [F.col("total_gmv"), F.col("customer_unique_id")], tiles, "m_score")
    by_recency = tile_of_value(by_value, "recency_days", ["customer_unique_id"], tiles, "__r_tile")
    scored = by_recency.withColumn("r_score", (F.lit(tiles + 1) - F.col("__r_tile")).cast("int")).drop("__r_tile")
    scored = scored.withColumn("has_repeated", (F.col("order_frequency") > 1).cast("int"))
    return scored.withColumn(
        "segment",
        segment_of(F.col("has_repeated"), F.col("r_score"), F.col("m_score"), F.col("avg_review_score")),
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Per segment: size, share, mean recency, orders and spend, spend share and mean review.

    The mean review is the mean of per-person means (people without reviews
    skipped).  Thirds and the like are held to 15 places, and the mean to 12
    before it is rounded, so that a mean that is exactly half a hundredth
    rounds away from zero.
    """
    # Whole numbers of the 15th place, so that neither sum nor count needs a narrow type.
    mean = (F.col("avg_review_score").cast("decimal(17,15)") * F.lit(10**15)).cast("decimal(17,0)")
    mean_to_12 = "(2 * __review_sum + if(__review_sum < 0, -1000, 1000) * __reviewed) div nullif(2000 * __reviewed, 0)"
    per_segment = scores.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("recency_days").alias("__recency"),
        F.sum("order_frequency").alias("__orders"),
        F.sum("total_gmv").alias("__gmv"),
        F.sum(mean).alias("__review_sum"),
        F.count(mean).alias("__reviewed"),
    )
    return per_segment.select(
        "segment",
        "customers",
        ratio("customers * 100", "sum(customers) OVER ()", 1).alias("pct_of_base"),
        ratio("__recency", "customers", 0).alias("avg_recency_days"),
        ratio("__orders", "customers", 2).alias("avg_orders"),
        ratio("__gmv", "customers", 2, 20).alias("avg_lifetime_gmv"),
        F.col("__gmv").cast(SUM_MONEY).alias("segment_total_gmv"),
        ratio("__gmv * 100", "sum(__gmv) OVER ()", 1).alias("segment_share_of_gmv"),
        ratio(mean_to_12, F.lit(10**12), 2).alias("avg_review_score"),
    ).orderBy(F.col("segment_total_gmv").desc(), "segment")


def rfm_top_customers(scores: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest-spending people overall (ties by id), with shortened ids.

    Needs the review sum and count that ``rfm_base`` keeps.
    """
    top = scores.orderBy(F.col("total_gmv").desc(), "customer_unique_id").limit(n)
    order = Window.orderBy(F.col("total_gmv").desc(), F.col("customer_unique_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "segment",
        short_id("customer_unique_id").alias("customer_unique_id_short"),
        "recency_days",
        "order_frequency",
        F.col("total_gmv").cast(SUM_MONEY).alias("total_gmv"),
        ratio("review_score_sum", "review_count", 2).alias("avg_review_score"),
        "r_score",
        "m_score",
    ).orderBy("rank")


def rfm_kpis(segments: DataFrame) -> DataFrame:
    """People segmented, people in the repeat segments, and High-Value Lost spend."""
    seg = F.col("segment")
    return segments.agg(
        F.sum("customers").alias("customers_segmented"),
        F.coalesce(F.sum(F.when(seg.isin(*REPEAT_SEGMENTS), F.col("customers"))), F.lit(0)).cast("long").alias(
            "repeat_customers"
        ),
        F.max(F.when(seg == "High-Value Lost", F.col("segment_total_gmv"))).alias("high_value_lost_gmv"),
    )
