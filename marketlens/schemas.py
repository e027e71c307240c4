"""Fixed schemas of the nine raw marketplace tables and their rules.

Each table has a Spark schema, the columns that must never be NULL, an
optional primary key and the domain rules its values must obey.  The rules are
checked by ``marketlens.operators.quality`` rather than enforced on write,
because Parquet and CSV sources do not enforce constraints.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
COORD = DecimalType(10, 7)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


@dataclass(frozen=True)
class TableSpec:
    """Schema, rules and description of one raw table."""

    name: str
    schema: StructType
    required: tuple[str, ...]
    key: tuple[str, ...] = ()
    # Domain rules as (rule name, SQL predicate that a violating row satisfies).
    domain: tuple[tuple[str, str], ...] = ()
    description: str = ""

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


ORDERS = TableSpec(
    "market_orders",
    _schema(
        ("order_id", StringType()),
        ("customer_id", StringType()),
        ("order_status", StringType()),
        ("order_purchase_timestamp", TimestampNTZType()),
        ("order_approved_at", TimestampNTZType()),
        ("order_delivered_carrier_date", TimestampNTZType()),
        ("order_delivered_customer_date", TimestampNTZType()),
        ("order_estimated_delivery_date", TimestampNTZType()),
    ),
    required=(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_estimated_delivery_date",
    ),
    key=("order_id",),
    description="One row per order with its status and lifecycle timestamps.",
)

CUSTOMERS = TableSpec(
    "customers",
    _schema(
        ("customer_id", StringType()),
        ("customer_unique_id", StringType()),
        ("customer_zip_code_prefix", StringType()),
        ("customer_city", StringType()),
        ("customer_state", StringType()),
    ),
    required=("customer_id", "customer_unique_id", "customer_zip_code_prefix"),
    key=("customer_id",),
    domain=(("domain:customer_state", "length(customer_state) > 2"),),
    description="One buyer record per order; customer_unique_id identifies the person.",
)

SELLERS = TableSpec(
    "sellers",
    _schema(
        ("seller_id", StringType()),
        ("seller_zip_code_prefix", StringType()),
        ("seller_city", StringType()),
        ("seller_state", StringType()),
    ),
    required=("seller_id", "seller_zip_code_prefix"),
    key=("seller_id",),
    domain=(("domain:seller_state", "length(seller_state) > 2"),),
    description="One row per seller with its location.",
)

PRODUCTS = TableSpec(
    "products",
    _schema(
        ("product_id", StringType()),
        ("product_category_name", StringType()),
        ("product_name_lenght", IntegerType()),
        ("product_description_lenght", IntegerType()),
        ("product_photos_qty", IntegerType()),
        ("product_weight_g", IntegerType()),
        ("product_length_cm", IntegerType()),
        ("product_height_cm", IntegerType()),
        ("product_width_cm", IntegerType()),
    ),
    required=("product_id",),
    key=("product_id",),
    description="One row per product with its source-language category and dimensions.",
)

CATEGORY_TRANSLATION = TableSpec(
    "category_translation",
    _schema(
        ("product_category_name", StringType()),
        ("product_category_name_english", StringType()),
    ),
    required=("product_category_name", "product_category_name_english"),
    key=("product_category_name",),
    description="Source-language category to English category lookup.",
)

ORDER_ITEMS = TableSpec(
    "order_items",
    _schema(
        ("order_id", StringType()),
        ("order_item_id", IntegerType()),
        ("product_id", StringType()),
        ("seller_id", StringType()),
        ("shipping_limit_date", TimestampNTZType()),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    required=(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    key=("order_id", "order_item_id"),
    description="One row per item line; two units of a product are two lines.",
)

ORDER_PAYMENTS = TableSpec(
    "order_payments",
    _schema(
        ("order_id", StringType()),
        ("payment_sequential", IntegerType()),
        ("payment_type", StringType()),
        ("payment_installments", IntegerType()),
        ("payment_value", MONEY),
    ),
    required=(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    key=("order_id", "payment_sequential"),
    description="One row per payment; an order may be split over several payments.",
)

ORDER_REVIEWS = TableSpec(
    "order_reviews",
    _schema(
        ("review_id", StringType()),
        ("order_id", StringType()),
        ("review_score", IntegerType()),
        ("review_comment_title", StringType()),
        ("review_comment_message", StringType()),
        ("review_creation_date", TimestampNTZType()),
        ("review_answer_timestamp", TimestampNTZType()),
    ),
    required=(
        "review_id",
        "order_id",
        "review_score",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    domain=(("domain:review_score", "review_score < 1 OR review_score > 5"),),
    description="One row per review; neither review_id nor order_id is unique.",
)

GEOLOCATION = TableSpec(
    "geolocation",
    _schema(
        ("geolocation_zip_code_prefix", StringType()),
        ("geolocation_lat", COORD),
        ("geolocation_lng", COORD),
        ("geolocation_city", StringType()),
        ("geolocation_state", StringType()),
    ),
    required=(),
    domain=(("domain:geolocation_state", "length(geolocation_state) > 2"),),
    description="One row per coordinate reading; zips repeat and rows may repeat.",
)

TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        ORDERS,
        CUSTOMERS,
        SELLERS,
        PRODUCTS,
        CATEGORY_TRANSLATION,
        ORDER_ITEMS,
        ORDER_PAYMENTS,
        ORDER_REVIEWS,
        GEOLOCATION,
    )
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLES)

# Descriptions of the six cleaning views registered by the clean stage.
VIEW_DESCRIPTIONS: dict[str, str] = {
    "products_clean": "Products with source and English category ('unknown' when missing) and volume.",
    "geolocation_centroids": "Per zip prefix: mean coordinates and most frequent city and state.",
    "payments_by_order": "Per order: payment total, max installments, count and dominant type.",
    "orders_clean": "Orders with buyer, month and week buckets, durations and window flag.",
    "order_lifecycle": "Cleaned orders with item measures and payment measures.",
    "order_satisfaction": "Order lifecycle plus the latest review of each order.",
}
