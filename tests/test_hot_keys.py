"""Results stay exact when one key holds a third of the rows.

A made-up table set with a hot buyer record (a third of all orders), a hot
person, a hot seller, a hot product, a hot zip, one very large order and one
order repeated a hundred times is written to disk, and the queries are compared with
their DuckDB statements while broadcasts are off and the adaptive skew join is
set to split even tiny partitions, so the skew-handling paths actually run.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketlens.plans import categories, cohorts, model, rfm, sellers, trend
from tests.builders import T, customer, item, order, product, review, seller, write_tables
from tests.compare import assert_matches_sql
from tests.conftest import duckdb_over

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def hot_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hot"))
    orders, custs, items, reviews = [], [], [], []
    for i in range(300):
        oid = f"o{i:04d}"
        purchase = T(2017, 1, 1) + dt.timedelta(days=i * 2, hours=i % 24)
        promised = purchase + dt.timedelta(days=12)
        delivered = purchase + dt.timedelta(days=5 + i % 15)
        buyer = "c-hot" if i % 3 == 0 else f"c-{oid}"
        row = order(oid, purchase, customer_id=buyer, delivered=delivered, promised=promised,
                    status="canceled" if i % 29 == 0 else "delivered")
        orders.extend([row] * (100 if i == 7 else 1))
        if i % 3:
            custs.append(customer(buyer, f"person{i:04d}", state="SP" if i % 2 else "RJ"))
        lines = 40 if i == 7 else 1 + i % 3
        for n in range(1, lines + 1):
            hot = (i + n) % 3 == 0
            items.append(item(oid, n, f"{10 + (i * 7 + n) % 90}.{n % 100:02d}",
                              seller="hot-seller" if hot else f"s{i % 20:02d}",
                              product="hot-product" if hot else f"p{i % 30:02d}", freight="3.10"))
        reviews.append(review(f"r{i:04d}", oid, 1 + i % 5, promised + dt.timedelta(days=1)))
    geo = [
        {"geolocation_zip_code_prefix": "01000" if k % 3 == 0 else f"{k % 50:05d}",
         "geolocation_lat": Decimal(f"-23.{k % 97:07d}"), "geolocation_lng": Decimal(f"-46.{k % 89:07d}"),
         "geolocation_city": ["sao paulo", "Sao Paulo", "sao paulo "][k % 3], "geolocation_state": "SP"}
        for k in range(900)
    ]
    custs.append(customer("c-hot", "hot-person", state="RJ"))
    products = [product("hot-product", "cat_a")] + [product(f"p{j:02d}", f"cat_{j % 4}") for j in range(30)]
    sellers_rows = [seller("hot-seller")] + [seller(f"s{j:02d}") for j in range(20)]
    return write_tables(
        spark, folder, market_orders=orders, customers=custs, order_items=items, order_reviews=reviews,
        products=products, sellers=sellers_rows, geolocation=geo, order_payments=[],
        category_translation=[{"product_category_name": "cat_a", "product_category_name_english": "cat_a_en"}],
    )


@pytest.fixture
def skew_settings(spark):
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize(
    "module, name",
    [
        (cohorts, "cohort_base"), (cohorts, "cohort_retention"), (rfm, "rfm_scores"), (rfm, "rfm_segments"),
        (sellers, "seller_metrics"), (sellers, "seller_pareto"), (sellers, "seller_rank_curve"),
        (sellers, "risk_sellers_all"), (categories, "category_revenue"), (model, "geolocation_centroids"),
        (model, "item_facts"), (model, "orders_clean"), (model, "order_satisfaction"),
        (trend, "monthly_trend"), (cohorts, "cohort_pivot"),
    ],
)
def test_hot_keys_keep_exact_results(spark, hot_folder, skew_settings, module, name):
    query = getattr(module, name)
    sql = getattr(module, name.upper() + "_SQL")
    assert_matches_sql(query(spark, hot_folder), duckdb_over(hot_folder), sql)


def test_hot_buyer_record_is_split_by_the_skew_join(spark, hot_folder, skew_settings):
    # Orders are de-duplicated before the buyer join, so nothing after the join
    # needs its partitioning and the adaptive skew join may split the hot buyer.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = model.order_lifecycle(spark, hot_folder)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert "SortMergeJoin(skew=true) [customer_id" in plan
