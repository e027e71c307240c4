"""Seller performance, concentration (Pareto bands) and risk lists.

Sellers are ranked by merchandise value with the parallel exact ranking
helpers, so no step sends every seller to one task.  Rates are per item line:
an unreviewed line stays in the one-star denominator and an undelivered line
counts as not on time.  Risk thresholds can be tested on the exact rates
(integer comparisons of the underlying counts) or on the rounded rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import DEFAULT_CONFIG, AnalysisConfig
from marketlens.functions.exprs import ratio, short_id
from marketlens.functions.ranking import add_ntile, add_rank
from marketlens.operators.model import SUM_MONEY

METRIC_COLUMNS = (
    "seller_id",
    "seller_state",
    "orders",
    "items_sold",
    "gmv_brl",
    "freight_brl",
    "avg_item_price",
    "avg_review_score",
    "pct_one_star",
    "on_time_pct",
    "cancellation_pct",
)
RISK_COLUMNS = (
    "rank",
    "seller_id_short",
    "seller_state",
    "orders",
    "gmv_brl",
    "avg_review_score",
    "on_time_pct",
    "pct_one_star",
    "cancellation_pct",
    "risk_flag",
)


def seller_metrics(item_facts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per known seller: volume, value, price, review, one-star, on-time and cancellation rates.

    Aggregates lines per seller first, then joins the seller table (lines of
    unknown sellers drop).  The raw counts (``score_sum``, ``score_n``,
    ``one_star_lines``, ``on_time_lines``, ``canceled_lines``) are kept for
    exact threshold tests.
    """
    score = F.col("review_score")
    per_seller = item_facts.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items_sold"),
        F.sum("price").cast(SUM_MONEY).alias("gmv_brl"),
        F.sum("freight_value").cast(SUM_MONEY).alias("freight_brl"),
        F.sum(score).alias("score_sum"),
        F.count(score).alias("score_n"),
        F.count_if(score == 1).alias("one_star_lines"),
        F.count_if(F.col("delivered_on_time")).alias("on_time_lines"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled_lines"),
    )
    known = sellers.select("seller_id", "seller_state")
    return per_seller.join(known, "seller_id").select(
        "seller_id",
        "seller_state",
        "orders",
        "items_sold",
        "gmv_brl",
        "freight_brl",
        ratio("gmv_brl", "items_sold", 2, 20).alias("avg_item_price"),
        ratio("score_sum", "score_n", 2).alias("avg_review_score"),
        ratio("one_star_lines * 100", "items_sold", 1).alias("pct_one_star"),
        ratio("on_time_lines * 100", "items_sold", 1).alias("on_time_pct"),
        ratio("canceled_lines * 100", "items_sold", 2).alias("cancellation_pct"),
        "score_sum",
        "score_n",
        "one_star_lines",
        "on_time_lines",
        "canceled_lines",
    )


def _by_value():
    return [F.col("gmv_brl").desc(), F.col("seller_id")]


def seller_rank_curve(metrics: DataFrame) -> DataFrame:
    """Sellers ranked by GMV (ties by id) with totals and the running cumulative GMV."""
    ranked = add_rank(
        metrics.select("seller_id", "gmv_brl"),
        _by_value(),
        "rnk",
        running_sums={"cum_gmv": "gmv_brl"},
        total_col="total_sellers",
    )
    total_gmv = metrics.agg(F.sum("gmv_brl")).scalar()
    return ranked.select(
        "seller_id",
        "gmv_brl",
        F.col("rnk").cast("long").alias("rnk"),
        F.col("total_sellers").cast("long").alias("total_sellers"),
        total_gmv.cast(SUM_MONEY).alias("total_gmv"),
        F.col("cum_gmv").cast(SUM_MONEY).alias("cum_gmv"),
    )


def seller_pareto(
    item_facts: DataFrame, sellers: DataFrame | None = None, cfg: AnalysisConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sellers and GMV share in exclusive rank bands (Top 1% ... Bottom 50%).

    Every seller with in-window lines counts, unknown ones included, unless
    ``sellers`` is given: then lines of sellers missing from it drop first.
    Band membership compares integers: rank x 100 <= N x percentile.
    """
    lines = item_facts
    if sellers is not None:
        lines = lines.join(sellers.select("seller_id"), "seller_id", "left_semi")
    per_seller = lines.groupBy("seller_id").agg(F.sum("price").alias("gmv_brl"))
    ranked = add_rank(per_seller, _by_value(), "__r", total_col="__n")
    rank100 = F.col("__r") * 100
    band = F.lit(len(cfg.pareto_bands))
    label = F.lit(cfg.pareto_rest_label)
    for position, (name, pct) in reversed(list(enumerate(cfg.pareto_bands))):
        hit = rank100 <= F.col("__n") * pct
        band = F.when(hit, F.lit(position)).otherwise(band)
        label = F.when(hit, F.lit(name)).otherwise(label)
    banded = ranked.select(band.alias("__band"), label.alias("bucket"), "gmv_brl")
    per_band = banded.groupBy("__band", "bucket").agg(
        F.count(F.lit(1)).alias("sellers"), F.sum("gmv_brl").alias("__gmv")
    )
    return per_band.select(
        "__band",
        "bucket",
        "sellers",
        F.col("__gmv").cast(SUM_MONEY).alias("gmv_brl"),
        ratio("__gmv * 100", "sum(__gmv) OVER ()", 2).alias("pct_of_total_gmv"),
    ).orderBy("__band").drop("__band")


def pareto_cumulative(pareto: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pareto bands in band order with the running sum of their rounded shares."""
    names = [name for name, _ in cfg.pareto_bands] + [cfg.pareto_rest_label]
    position = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("bucket"))
    running = F.sum("pct_of_total_gmv").over(
        Window.orderBy(position).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return pareto.select(
        "bucket", "sellers", "pct_of_total_gmv", running.cast("decimal(10,2)").alias("cumulative_pct"), position.alias("__p")
    ).orderBy("__p").drop("__p")


def top_sellers(metrics: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` known sellers with the highest GMV (ties by id) and their service metrics."""
    top = metrics.orderBy(*_by_value()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*_by_value())).cast("int").alias("rank"),
        short_id("seller_id").alias("seller_id_short"),
        "seller_state",
        "orders",
        "items_sold",
        "gmv_brl",
        "avg_item_price",
        "avg_review_score",
        "on_time_pct",
        "pct_one_star",
    ).orderBy("rank")


def _risk_tests(rounded: bool, cfg: AnalysisConfig):
    """(review below x, on-time below y) predicates, exact or on rounded rates."""
    if rounded:
        review, on_time = F.col("avg_review_score"), F.col("on_time_pct")
        return (lambda x: review < x), (lambda y: on_time < y)
    # Exact: mean review < x  <=>  score_sum < x * score_n  (NULL when unreviewed);
    # on-time % < y  <=>  100 * on_time_lines < y * items_sold.
    score_sum, score_n = F.col("score_sum"), F.col("score_n")
    on_time, items = F.col("on_time_lines"), F.col("items_sold")

    def review_below(x: float):
        return F.when(score_n > 0, score_sum.cast("double") < F.lit(x) * score_n)

    def on_time_below(y: float):
        return on_time.cast("double") * 100 < F.lit(y) * items

    return review_below, on_time_below


def risk_sellers(
    metrics: DataFrame,
    limit: int | None = 50,
    rounded: bool = False,
    cfg: AnalysisConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Top-GMV-quartile sellers with weak reviews or delivery, flagged and ranked by GMV.

    The quartile is ``ntile(4)`` by GMV ascending (ties by id) over all sellers.
    Flags, first match: 'Critical' (review < 3.5 and on-time < 80), 'Low
    Reviews' (review < 4.0), 'Logistics Risk'.  A seller without reviews fails
    the review tests.  ``limit`` keeps the first rows; None keeps all.
    """
    review_below, on_time_below = _risk_tests(rounded, cfg)
    tiled = add_ntile(metrics, [F.col("gmv_brl"), F.col("seller_id")], cfg.seller_tiles, "__tile")
    weak_review = review_below(cfg.risk_review_threshold)
    weak_delivery = on_time_below(cfg.risk_on_time_threshold)
    flagged = tiled.where(
        (F.col("__tile") == cfg.seller_tiles) & (weak_review | weak_delivery)
    ).withColumn(
        "risk_flag",
        F.when(
            review_below(cfg.critical_review_threshold) & on_time_below(cfg.critical_on_time_threshold),
            "Critical",
        )
        .when(weak_review, "Low Reviews")
        .otherwise("Logistics Risk"),
    )
    if limit is not None:
        chosen = flagged.orderBy(*_by_value()).limit(limit)
        ranked = chosen.withColumn("rank", F.row_number().over(Window.orderBy(*_by_value())))
    else:
        ranked = add_rank(flagged, _by_value(), "rank")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        short_id("seller_id").alias("seller_id_short"),
        *RISK_COLUMNS[2:],
    ).orderBy("rank")


def risk_flag_counts(risk: DataFrame) -> DataFrame:
    """Number of sellers per risk flag and the size of the whole list."""
    return (
        risk.groupBy("risk_flag")
        .agg(F.count(F.lit(1)).alias("sellers"))
        .withColumn("list_size", F.sum("sellers").over(Window.partitionBy()))
        .orderBy(F.col("sellers").desc(), "risk_flag")
    )
