"""The clean order-level model: lookups, rollups and per-order facts.

Everything here is a pure function from DataFrames to a DataFrame.  Raw
tables may carry exact repeated rows; builders remove them by grouping on every
column.  Rollups are
aggregates before they are joined, so every join below is one-to-one or
many-to-one and Spark can combine partial aggregates map-side, which keeps a
hot key from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.config import DEFAULT_CONFIG, AnalysisConfig
from marketlens.functions.exprs import days_between, micros_between

SUM_MONEY = DecimalType(20, 2)

# The two category translations missing from the source lookup, as
# (source-language category, English category).
TRANSLATION_PATCH: tuple[tuple[str, str], ...] = (
    ("pc_gamer", "pc_gamer"),
    ("portateis_cozinha_e_preparadores_de_alimentos", "kitchen_portables_and_food_preparers"),
)

def insert_missing(lookup: DataFrame, patch: DataFrame, key: str, patch_unique: bool = False) -> DataFrame:
    """``lookup`` plus the ``patch`` rows whose ``key`` it lacks; existing rows always win.

    Idempotent: applying the same patch again adds nothing.  Unless the caller
    knows ``patch`` is unique on ``key`` it is made unique first, so it cannot
    add a key twice.
    """
    if not patch_unique:
        patch = patch.dropDuplicates([key])
    fresh = patch.join(lookup.select(key), key, "left_anti")
    return lookup.unionByName(fresh.select(*lookup.columns))


def patch_category_translation(
    translation: DataFrame, patch: tuple[tuple[str, str], ...] = TRANSLATION_PATCH
) -> DataFrame:
    """The category lookup with the missing translations inserted."""
    spark = translation.sparkSession
    unique = list({name: (name, english) for name, english in reversed(patch)}.values())
    # As literal rows Spark knows how few they are, and can plan the lookup as a broadcast.
    values = ", ".join("('{}', '{}')".format(*(text.replace("'", "\\'") for text in row)) for row in unique)
    rows = spark.sql(f"SELECT * FROM VALUES {values} AS t({', '.join(translation.columns)})")
    return insert_missing(translation, rows, "product_category_name", patch_unique=True)


def products_clean(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Per product: categories with 'unknown' defaults, dimensions and volume.

    ``translation`` should already be patched.  'unknown' in ``category_en``
    covers both a missing category and an untranslated one.
    """
    lookup = translation.select(
        "product_category_name", F.col("product_category_name_english").alias("__en")
    )
    dims = [F.col(c).cast("long") for c in ("product_length_cm", "product_height_cm", "product_width_cm")]
    return products.join(lookup, "product_category_name", "left").select(
        "product_id",
        F.coalesce("product_category_name", F.lit("unknown")).alias("category_pt"),
        F.coalesce("__en", F.lit("unknown")).alias("category_en"),
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "product_photos_qty",
        (dims[0] * dims[1] * dims[2]).alias("product_volume_cm3"),
    )


def untranslated_product_rows(products: DataFrame, translation: DataFrame) -> DataFrame:
    """One row: product rows whose non-NULL category has no exact translation."""
    return (
        products.where(F.col("product_category_name").isNotNull())
        .join(translation.select("product_category_name"), "product_category_name", "left_anti")
        .agg(F.count(F.lit(1)).alias("untranslated_categories"))
    )


def geolocation_centroids(geolocation: DataFrame) -> DataFrame:
    """Per zip prefix: mean coordinates and most frequent city and state.

    Every reading counts, repeats included; a NULL zip is its own group.  The
    two modes are independent, skip NULL and break ties by the smallest value.
    """
    return geolocation.groupBy(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")
    ).agg(
        F.avg("geolocation_lat").cast("double").alias("lat"),
        F.avg("geolocation_lng").cast("double").alias("lng"),
        F.mode("geolocation_city", deterministic=True).alias("city"),
        F.mode("geolocation_state", deterministic=True).alias("state"),
    )


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Payments with exact repeats removed (rows equal in order and sequence are copies).

    De-duplicating on every column keeps filters on any column pushable to the scan.
    """
    return payments.dropDuplicates()


def payments_by_order(payments: DataFrame, fanout: bool = False) -> DataFrame:
    """Per order: payment total, max installments, record count and dominant type.

    ``not_defined`` payments are ignored.  The dominant type is that of the
    largest single payment, the lowest sequence number winning a tie.  With
    ``fanout`` the total and count are those of pairing every payment with each
    payment of the same order and type (a type with k payments counts k times),
    reproducing a known over-count for comparison; the pairs are never built.
    """
    valid = distinct_payments(payments).where(F.col("payment_type") != "not_defined")
    largest = F.struct(-F.col("payment_value"), F.col("payment_sequential"))
    if not fanout:
        return valid.groupBy("order_id").agg(
            F.sum("payment_value").cast(SUM_MONEY).alias("total_payment_value"),
            F.max("payment_installments").alias("max_installments"),
            F.count(F.lit(1)).alias("payment_record_count"),
            F.min_by("payment_type", largest).alias("dominant_payment_type"),
        )
    per_type = valid.groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("payment_value").alias("type_total"),
        F.max("payment_installments").alias("type_installments"),
        F.min(largest).alias("type_largest"),
    )
    return per_type.groupBy("order_id").agg(
        F.sum(F.col("type_total") * F.col("k")).cast(SUM_MONEY).alias("total_payment_value"),
        F.max("type_installments").alias("max_installments"),
        F.sum(F.col("k") * F.col("k")).cast("long").alias("payment_record_count"),
        F.min_by("payment_type", "type_largest").alias("dominant_payment_type"),
    )


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from their items plus freight, with both amounts and the kind of difference.

    ``payments`` is ``payments_by_order``.  A missing side counts as 0; the status is
    NULL for orders that the order table lacks.
    """
    owed = items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("owed"))
    paid = payments.select("order_id", F.col("total_payment_value").alias("paid"))
    status = orders.groupBy("order_id").agg(F.max("order_status").alias("order_status"))
    amounts = [F.coalesce(side, F.lit(0)).cast(SUM_MONEY).alias(f"{side}_brl") for side in ("owed", "paid")]
    issue = (
        F.when(F.col("paid").isNull(), "unpaid")
        .when(F.col("owed").isNull(), "no items")
        .when(F.col("paid_brl") < F.col("owed_brl"), "underpaid")
        .otherwise("overpaid")
    )
    compared = owed.join(paid, "order_id", "full").select("*", *amounts).where("owed_brl <> paid_brl")
    difference = (F.col("paid_brl") - F.col("owed_brl")).cast(SUM_MONEY).alias("difference_brl")
    return compared.join(status, "order_id", "left").select(
        "order_id", "order_status", "owed_brl", "paid_brl", difference, issue.alias("issue")
    )


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Orders with exact repeats removed.

    Rows equal in order_id are copies, so de-duplicating on every column is
    the same as on the key; grouping by every column lets Catalyst push
    filters on any order column (such as the purchase-date window) below the
    de-duplication and into the Parquet scan.
    """
    return orders.dropDuplicates()


def in_window(purchase: Column, cfg: AnalysisConfig = DEFAULT_CONFIG) -> Column:
    """Half-open analysis-window test, written as plain comparisons so it reaches the scan."""
    return (purchase >= F.lit(cfg.window_start).cast("timestamp_ntz")) & (
        purchase < F.lit(cfg.window_end).cast("timestamp_ntz")
    )


def orders_clean(
    orders: DataFrame, customers: DataFrame, cfg: AnalysisConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per order: order fields, buyer, month and week buckets, durations and flags.

    Inner join to the buyer record on ``customer_id``; repeated order rows count
    once.  Durations are fractional days, NULL when a timestamp is missing.
    ``delivered_on_time`` is NULL when there is no delivery time, whatever the
    status.  Rows are flagged for the analysis window, not filtered.
    """
    buyers = customers.select("customer_id", "customer_unique_id", "customer_state")
    purchased = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    promised = F.col("order_estimated_delivery_date")
    # Drop the repeated rows before the join: partial aggregation collapses a
    # large group of copies map-side, and the join stays free to be split by
    # the adaptive skew join when one buyer record holds many orders (its
    # output is shuffled again by order_id, so splitting adds no exchange).
    # Grouping on every column lets the window filter of later steps reach
    # the scan.
    joined = distinct_orders(orders).join(buyers, "customer_id")
    return joined.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "customer_unique_id",
        "customer_state",
        F.trunc(purchased, "month").alias("purchase_month"),
        F.trunc(purchased, "week").alias("purchase_week"),
        days_between(purchased, delivered).alias("delivery_days"),
        days_between(purchased, promised).alias("estimated_days"),
        days_between(promised, delivered).alias("delay_days"),
        (delivered <= promised).alias("delivered_on_time"),
        in_window(purchased, cfg).alias("in_analysis_window"),
    )


def order_item_rollup(items: DataFrame) -> DataFrame:
    """Per order: item lines, distinct sellers, merchandise value and freight."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("seller_id").alias("distinct_sellers"),
        F.sum("price").cast(SUM_MONEY).alias("gmv"),
        F.sum("freight_value").cast(SUM_MONEY).alias("freight"),
    )


def latest_review(reviews: DataFrame) -> DataFrame:
    """Per order: its latest valid review, with the response time in days.

    Scores outside 1..5 are ignored.  Latest means the latest creation date,
    then the latest answer, then the smallest review_id, then the lowest score.
    Computed as a min-by aggregate rather than a ranking window, so partial
    aggregation keeps an order with very many reviews from overloading a task.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    created = F.col("review_creation_date")
    answered = F.col("review_answer_timestamp")
    order_key = F.struct(
        micros_between(created, epoch).alias("c"),
        micros_between(answered, epoch).alias("a"),
        F.col("review_id").alias("i"),
        F.col("review_score").alias("s"),
    )
    payload = F.struct("review_id", "review_score", "review_creation_date", "review_answer_timestamp")
    best = (
        reviews.where(F.col("review_score").between(1, 5))
        .groupBy("order_id")
        .agg(F.min_by(payload, order_key).alias("r"))
    )
    return best.select(
        "order_id",
        "r.review_id",
        "r.review_score",
        "r.review_creation_date",
        "r.review_answer_timestamp",
        days_between("r.review_creation_date", "r.review_answer_timestamp").alias(
            "review_response_days"
        ),
    )


ITEM_MEASURES = ("item_count", "distinct_sellers", "gmv", "freight")
PAYMENT_MEASURES = ("total_payment_value", "dominant_payment_type", "max_installments")


def order_lifecycle(
    clean_orders: DataFrame, item_rollup: DataFrame, payments: DataFrame | None = None
) -> DataFrame:
    """Cleaned orders with item measures (0 when absent) and payment measures (NULL when absent).

    ``payments`` is the output of ``payments_by_order``; pass None when the
    payment columns are not needed, so no payment scan is planned.
    """
    out = clean_orders.join(item_rollup, "order_id", "left")
    out = out.select(
        *clean_orders.columns,
        *[F.coalesce(F.col(c), F.lit(0)).cast(item_rollup.schema[c].dataType).alias(c) for c in ITEM_MEASURES],
    )
    if payments is not None:
        out = out.join(payments.select("order_id", *PAYMENT_MEASURES), "order_id", "left")
    return out


def order_satisfaction(lifecycle: DataFrame, reviews: DataFrame) -> DataFrame:
    """Order lifecycle plus the latest review; unreviewed orders keep NULL review fields.

    ``reviews`` is the output of ``latest_review``.
    """
    review_cols = reviews.select("order_id", "review_score", "review_creation_date", "review_response_days")
    return lifecycle.join(review_cols, "order_id", "left")


def item_facts(items: DataFrame, satisfaction: DataFrame) -> DataFrame:
    """Item lines of in-window orders with their order's status, review score and on-time flag.

    Any status counts.  Lines whose order is not a cleaned order drop.
    """
    orders = satisfaction.where("in_analysis_window").select(
        "order_id", "order_status", "review_score", "delivered_on_time"
    )
    return items.join(orders, "order_id").select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        "order_status",
        "review_score",
        "delivered_on_time",
    )


# The published columns of the order satisfaction view.
SATISFACTION_COLUMNS = (
    "order_id", "customer_unique_id", "customer_state", "order_status",
    "order_purchase_timestamp", "delivery_days", "estimated_days", "delay_days",
    "delivered_on_time", "in_analysis_window", "item_count", "gmv", "freight",
    "review_score", "review_creation_date", "review_response_days",
)


class OrderModel:
    """The cleaning views of one snapshot, built lazily and shared by the analyses.

    Each property is a DataFrame defined once, so an application that persists
    one of them (``with_views``) reuses it in every analysis.
    """

    def __init__(self, tables, cfg: AnalysisConfig = DEFAULT_CONFIG, views: dict[str, DataFrame] | None = None):
        self.tables = tables
        self.cfg = cfg
        self._given = dict(views or {})
        self._cache = dict(self._given)

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def translation(self) -> DataFrame:
        return self._get("translation", lambda: patch_category_translation(self.tables.category_translation))

    @property
    def products_clean(self) -> DataFrame:
        return self._get("products_clean", lambda: products_clean(self.tables.products, self.translation))

    @property
    def geolocation_centroids(self) -> DataFrame:
        return self._get("geolocation_centroids", lambda: geolocation_centroids(self.tables.geolocation))

    @property
    def payments_by_order(self) -> DataFrame:
        return self._get("payments_by_order", lambda: payments_by_order(self.tables.order_payments))

    @property
    def orders_clean(self) -> DataFrame:
        return self._get(
            "orders_clean", lambda: orders_clean(self.tables.orders, self.tables.customers, self.cfg)
        )

    @property
    def item_rollup(self) -> DataFrame:
        return self._get("item_rollup", lambda: order_item_rollup(self.tables.order_items))

    @property
    def order_lifecycle(self) -> DataFrame:
        return self._get(
            "order_lifecycle",
            lambda: order_lifecycle(self.orders_clean, self.item_rollup, self.payments_by_order),
        )

    @property
    def order_items_only_lifecycle(self) -> DataFrame:
        """The lifecycle without payment columns, for analyses that never read them."""
        return self._get(
            "order_items_only_lifecycle",
            lambda: order_lifecycle(self.orders_clean, self.item_rollup, None),
        )

    @property
    def latest_review(self) -> DataFrame:
        return self._get("latest_review", lambda: latest_review(self.tables.order_reviews))

    @property
    def order_satisfaction(self) -> DataFrame:
        return self._get(
            "order_satisfaction",
            lambda: order_satisfaction(self.order_items_only_lifecycle, self.latest_review),
        )

    @property
    def item_facts(self) -> DataFrame:
        return self._get("item_facts", lambda: item_facts(self.tables.order_items, self.order_satisfaction))

    def with_views(self, **views: DataFrame) -> OrderModel:
        """A model in which some views are replaced, e.g. by a persisted or saved copy, and the others built on them."""
        return OrderModel(self.tables, self.cfg, self._given | views)

    def views(self) -> dict[str, DataFrame]:
        """The six named cleaning views."""
        return {
            "products_clean": self.products_clean,
            "geolocation_centroids": self.geolocation_centroids,
            "payments_by_order": self.payments_by_order,
            "orders_clean": self.orders_clean,
            "order_lifecycle": self.order_lifecycle,
            "order_satisfaction": self.order_satisfaction.select(*SATISFACTION_COLUMNS),
        }
