"""Small hand-built table sets for edge-case tests.

Rows are written as Parquet under a scratch folder, one dataset per table,
so the tests drive the same ``(spark, folder)`` entry points as real runs.
Every id, date and amount here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from marketlens.schemas import TABLES
from marketlens.operators.model import OrderModel
from marketlens.sources.tables import MarketTables, table_path

T = dt.datetime
D = Decimal


def order(order_id: str, purchase: dt.datetime, customer_id: str | None = None, status: str = "delivered",
          delivered: dt.datetime | None = None, promised: dt.datetime | None = None) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id or f"c-{order_id}",
        "order_status": status,
        "order_purchase_timestamp": purchase,
        "order_approved_at": None,
        "order_delivered_carrier_date": None,
        "order_delivered_customer_date": delivered,
        "order_estimated_delivery_date": promised or purchase + dt.timedelta(days=10),
    }


def customer(customer_id: str, person: str, state: str = "SP") -> dict:
    return {
        "customer_id": customer_id,
        "customer_unique_id": person,
        "customer_zip_code_prefix": "01037",
        "customer_city": "sao paulo",
        "customer_state": state,
    }


def item(order_id: str, n: int, price: str, seller: str = "s1", product: str = "p1", freight: str = "0.00") -> dict:
    return {
        "order_id": order_id,
        "order_item_id": n,
        "product_id": product,
        "seller_id": seller,
        "shipping_limit_date": T(2017, 1, 1),
        "price": D(price),
        "freight_value": D(freight),
    }


def payment(order_id: str, seq: int, kind: str, value: str, installments: int = 1) -> dict:
    return {
        "order_id": order_id,
        "payment_sequential": seq,
        "payment_type": kind,
        "payment_installments": installments,
        "payment_value": D(value),
    }


def review(review_id: str, order_id: str, score: int, created: dt.datetime, answered: dt.datetime | None = None) -> dict:
    return {
        "review_id": review_id,
        "order_id": order_id,
        "review_score": score,
        "review_comment_title": None,
        "review_comment_message": None,
        "review_creation_date": created,
        "review_answer_timestamp": answered or created + dt.timedelta(hours=5),
    }


def seller(seller_id: str, state: str = "SP") -> dict:
    return {"seller_id": seller_id, "seller_zip_code_prefix": "13000", "seller_city": "campinas", "seller_state": state}


def product(product_id: str, category: str | None = "cat_a", dims=(10, 10, 10)) -> dict:
    return {
        "product_id": product_id,
        "product_category_name": category,
        "product_name_lenght": 10,
        "product_description_lenght": 100,
        "product_photos_qty": 1,
        "product_weight_g": 500,
        "product_length_cm": dims[0],
        "product_height_cm": dims[1],
        "product_width_cm": dims[2],
    }


def make_tables(spark: SparkSession, **rows: list[dict]) -> MarketTables:
    """In-memory tables from the given rows (other tables empty, a one-row lookup by default)."""
    defaults = {
        "category_translation": [{"product_category_name": "cat_a", "product_category_name_english": "cat_a_en"}],
    }
    wanted = {**{name: [] for name in TABLES}, **defaults, **rows}
    frames = {}
    for name, data in wanted.items():
        spec = TABLES[name]
        records = [tuple(r.get(c) for c in spec.columns) for r in data]
        frames[name] = spark.createDataFrame(records, spec.schema)
    return MarketTables(spark, "", frames)


def make_model(spark: SparkSession, **rows: list[dict]) -> OrderModel:
    """The clean model over in-memory tables built from the given rows."""
    return OrderModel(make_tables(spark, **rows))


def write_tables(spark: SparkSession, folder: str, **rows: list[dict]) -> str:
    """Write the given tables as Parquet under ``folder`` and return the folder."""
    tables = make_tables(spark, **rows)
    for name in rows:
        tables.table(name).coalesce(1).write.mode("overwrite").parquet(table_path(folder, name))
    return folder
