"""What stands behind review scores: the drivers that explain them, and the words of one-star comments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.checkpoints import reliable_checkpoint
from marketlens.functions.exprs import ratio
from marketlens.functions.ranking import tile_of_value

PRICE_TILES = 10
# A letter, with all letters and combining marks directly after it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def review_score_drivers(lines: DataFrame, products: DataFrame, payments: DataFrame) -> DataFrame:
    """How much of the review score each driver explains, over delivered and reviewed item lines.

    ``lines`` is ``item_facts``, ``products`` is ``products_clean`` and ``payments``
    is ``payments_by_order``.  The drivers are the on-time flag, the category, the
    seller, the number of installments and tenths of lines by price; lines without a
    product or payment form a group of their own.  ``explained`` is the share of the
    variance between groups, adjusted for their number; NULL if there are too few
    lines or all scores are equal.  One pass sums up the scores of every group of
    every driver.
    """
    rated = lines.where((F.col("order_status") == "delivered") & F.col("delivered_on_time").isNotNull() & F.col("review_score").isNotNull())
    rated = reliable_checkpoint(rated.select("order_id", "order_item_id", "product_id", "seller_id", "price", "delivered_on_time", "review_score"))
    rated = tile_of_value(rated, "price", ["order_id", "order_item_id"], PRICE_TILES, "price_tile")
    rated = rated.join(products.select("product_id", "category_en"), "product_id", "left")
    rated = rated.join(payments.select("order_id", "max_installments"), "order_id", "left")
    drivers = {
        "on_time": "delivered_on_time",
        "category": "category_en",
        "seller": "seller_id",
        "installments": "max_installments",
        "price": "price_tile",
    }
    # Each line stands once in a group of every driver.
    groups = F.explode(F.array(*[F.struct(F.lit(name).alias("driver"), F.col(column).cast("string").alias("value")) for name, column in drivers.items()]))
    score = F.col("review_score").cast("long")
    sums = rated.select(groups.alias("g"), score.alias("score")).groupBy("g.driver", "g.value").agg(
        F.count("score").alias("n"), F.sum("score").alias("s"), F.sum(F.col("score") * F.col("score")).alias("q")
    )

    def spread(n: str, s: str, q: str) -> F.Column:
        """Summed squared differences from the mean, from exact sums."""
        return F.col(q) - F.col(s).cast("double") * F.col(s) / F.col(n)

    per_driver = sums.groupBy("driver").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("q").alias("q"), F.sum(spread("n", "s", "q")).alias("within")
    )
    # A driver without any line still has its row.
    names = reduce(DataFrame.union, [lines.sparkSession.range(1).select(F.lit(name).alias("driver")) for name in drivers])
    within = F.col("within") / F.nullif(F.col("n") - F.col("groups"), F.lit(0))
    overall = F.nullif(spread("n", "s", "q"), F.lit(0.0)) / (F.col("n") - 1)
    explained = names.join(per_driver, "driver", "left").select(
        "driver", F.coalesce("groups", F.lit(0)).cast("long").alias("groups"), (1 - within / overall).alias("explained")
    )
    by_share = Window.orderBy(F.col("explained").desc_nulls_last(), "driver")  # five rows
    return explained.withColumn("rank", F.row_number().over(by_share)).orderBy("rank")


def one_star_words(reviews: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Per word of a one-star comment: one-star and other reviews that hold it, and missed promises behind them.

    Counts reviews with a valid score and a message whose order lies in the
    analysis window; exact repeated rows count once, and so does a word within a
    review.  Case does not matter, accents do.  No word is left out for being common
    or rare.
    """
    orders = clean_orders.where("in_analysis_window").select("order_id", F.coalesce(~F.col("delivered_on_time"), F.lit(True)).alias("missed"))
    commented = reviews.where(F.col("review_score").between(1, 5) & F.col("review_comment_message").isNotNull()).distinct().join(orders, "order_id")
    one_star = F.col("review_score") == 1
    totals = commented.agg(F.count_if(one_star).alias("all_one_star"), F.count_if(~one_star).alias("all_others"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_comment_message"), F.lit(WORD), F.lit(0)))
    per_word = (
        commented.select("review_score", "missed", F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count_if(one_star).alias("one_star_reviews"), F.count_if(~one_star).alias("other_reviews"), F.count_if(one_star & F.col("missed")).alias("missed"))
        .where("one_star_reviews > 0")
    )
    return per_word.join(F.broadcast(totals)).select(  # one row of totals
        "word",
        "one_star_reviews",
        "other_reviews",
        ratio("one_star_reviews * 100", "all_one_star", 2).alias("one_star_pct"),
        ratio("other_reviews * 100", "all_others", 2).alias("other_pct"),
        ratio("missed * 100", "one_star_reviews", 2).alias("not_on_time_pct"),
    )
