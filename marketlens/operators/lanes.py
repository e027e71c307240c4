"""Shipping lanes between seller and buyer states: distance, freight and delivery time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.functions.exprs import MICROS_PER_DAY, micros_between, ratio

EARTH_RADIUS_KM = 6371


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Shortest distance over a sphere between two points given in degrees; NULL if a coordinate is."""
    north, east = (F.pow(F.sin(F.radians(b - a) / 2), 2) for a, b in ((lat1, lat2), (lng1, lng2)))
    part = north + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * east
    # Rounding may take opposite points just past 1; an unknown point stays unknown.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(part > 1, 1.0).otherwise(part)))


def shipping_lanes(items: DataFrame, clean_orders: DataFrame, customers: DataFrame, sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per seller state and buyer state: item lines, mean distance, freight, its share of the value, and delivery days.

    Counts lines of in-window, delivered orders whose seller is known.  Both ends
    lie at the centroid of their zip prefix; a line with an unknown end counts in all
    but the distance.  Lines are summed up per pair of zip prefixes first, so that
    distances are worked out once per pair and a busy zip is combined map-side.
    """
    delivered = clean_orders.where((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull() & F.col("in_analysis_window"))
    orders = delivered.join(customers.select("customer_id", "customer_zip_code_prefix"), "customer_id").select(
        "order_id",
        "customer_state",
        F.col("customer_zip_code_prefix").alias("to_zip"),
        micros_between("order_purchase_timestamp", "order_delivered_customer_date").alias("micros"),
    )
    origins = sellers.select("seller_id", "seller_state", F.col("seller_zip_code_prefix").alias("from_zip"))
    lines = items.select("order_id", "seller_id", "price", "freight_value").join(orders, "order_id").join(origins, "seller_id")
    measures = {"price": "price", "freight": "freight_value", "micros": F.col("micros").cast(DecimalType(20, 0))}
    pairs = lines.groupBy("seller_state", "customer_state", "from_zip", "to_zip").agg(
        F.count(F.lit(1)).alias("items"), *[F.sum(column).alias(name) for name, column in measures.items()]
    )
    for end in ("from", "to"):
        places = centroids.select(F.col("zip_code_prefix").alias(f"{end}_zip"), F.col("lat").alias(f"{end}_lat"), F.col("lng").alias(f"{end}_lng"))
        pairs = pairs.join(places, f"{end}_zip", "left")
    distance = great_circle_km(*[F.col(f"{end}_{axis}") for end in ("from", "to") for axis in ("lat", "lng")])
    known = pairs.withColumn("km", distance)
    lanes = known.groupBy("seller_state", "customer_state").agg(
        F.sum("items").alias("items"),
        F.sum(F.col("km") * F.col("items")).alias("km"),
        F.sum(F.when(F.col("km").isNotNull(), F.col("items"))).alias("placed"),
        *[F.sum(name).alias(name) for name in measures],
    )
    return lanes.select(
        "seller_state",
        "customer_state",
        "items",
        (F.col("km") / F.col("placed")).alias("avg_distance_km"),
        ratio("freight", "items", 2, 20).alias("avg_freight_brl"),
        ratio("freight * 100", "price", 1, 20).alias("freight_pct_of_gmv"),
        ratio(F.col("micros"), F.col("items").cast("decimal(20,0)") * F.lit(MICROS_PER_DAY), 1).alias("avg_delivery_days"),
    )
