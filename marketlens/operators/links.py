"""Audit of the links between raw tables: which rows a join would silently drop.

All tables that share a key are read into one aggregate with a row per key value
and a count per table.  Every link over that key is then a sum over these rows, so
no tables are joined, and a missing key held by very many rows is counted
map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.model import SUM_MONEY

# Columns that hold the same key, by table.
KEYS: dict[str, dict[str, str]] = {
    "order": dict.fromkeys(("market_orders", "order_items", "order_payments", "order_reviews"), "order_id"),
    "buyer": {"market_orders": "customer_id", "customers": "customer_id"},
    "product": {"order_items": "product_id", "products": "product_id"},
    "seller": {"order_items": "seller_id", "sellers": "seller_id"},
    "zip": {
        "customers": "customer_zip_code_prefix",
        "sellers": "seller_zip_code_prefix",
        "geolocation": "geolocation_zip_code_prefix",
    },
}
# Links to check, as (key, table, table in which each of its rows should have a partner).
LINKS: tuple[tuple[str, str, str], ...] = (
    ("order", "market_orders", "order_items"),
    ("order", "market_orders", "order_payments"),
    ("order", "market_orders", "order_reviews"),
    ("order", "order_items", "market_orders"),
    ("order", "order_payments", "market_orders"),
    ("order", "order_reviews", "market_orders"),
    ("buyer", "market_orders", "customers"),
    ("product", "order_items", "products"),
    ("seller", "order_items", "sellers"),
    ("zip", "customers", "geolocation"),
    ("zip", "sellers", "geolocation"),
)


def key_counts(tables: dict[str, DataFrame], columns: dict[str, str]) -> DataFrame:
    """Per value of a shared key: rows of each table (``n_<table>``), and the ``price`` of its item lines."""
    parts = [
        tables[name].select(
            F.col(column).alias("key"),
            F.lit(name).alias("table"),
            (F.col("price") if name == "order_items" else F.lit(None)).cast(SUM_MONEY).alias("price"),
        )
        for name, column in columns.items()
    ]
    counts = [F.count_if(F.col("table") == name).alias(f"n_{name}") for name in columns]
    return reduce(DataFrame.unionByName, parts).groupBy("key").agg(*counts, F.sum("price").alias("price"))


def _links_of(counts: DataFrame, key: str) -> DataFrame:
    """One row per link over a key, from a single aggregate."""
    sums, rows = [], []
    links = [(table, partner) for of, table, partner in LINKS if of == key]
    for at, (table, partner) in enumerate(links):
        own = F.col(f"n_{table}")
        # A missing key has no partner, not even another missing one.
        orphaned = (own > 0) & ((F.col(f"n_{partner}") == 0) | F.col("key").isNull())
        value = F.coalesce(F.sum(F.when(orphaned, F.col("price"))), F.lit(0)) if table == "order_items" else F.max(F.lit(None))
        sums += [
            F.coalesce(F.sum(own), F.lit(0)).alias(f"t{at}"),
            F.coalesce(F.sum(F.when(orphaned, own)), F.lit(0)).alias(f"o{at}"),
            F.count_if(orphaned & F.col("key").isNotNull()).alias(f"k{at}"),
            value.cast(SUM_MONEY).alias(f"g{at}"),
        ]
        rows.append(f"'{table}', '{KEYS[key][table]}', '{partner}', t{at}, o{at}, k{at}, g{at}")
    names = "from_table, from_column, to_table, total_rows, orphan_rows, orphan_keys, orphan_gmv_brl"
    return counts.agg(*sums).selectExpr(f"stack({len(links)}, {', '.join(rows)}) AS ({names})")


def orphan_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per link: rows, rows without a partner, their distinct keys, and the item value a join would drop.

    Repeated rows count each.  ``orphan_gmv_brl`` is NULL for tables without prices.
    """
    return reduce(DataFrame.unionByName, [_links_of(key_counts(tables, columns), key) for key, columns in KEYS.items()])
