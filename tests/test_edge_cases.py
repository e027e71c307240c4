"""Hand-computed edge cases for the order model and the analyses."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.operators import categories, cohorts, delivery, model as model_ops, rfm, sellers, trend
from tests.builders import T, customer, item, make_model, order, payment, product, review, seller


def rows(df):
    return [tuple(r) for r in df.collect()]


def with_buyers(orders):
    return [customer(o["customer_id"], o["order_id"]) for o in orders]


def test_patch_keeps_existing_rows_and_is_idempotent(spark):
    lookup = spark.createDataFrame([("a", "x")], "product_category_name string, product_category_name_english string")
    patch = spark.createDataFrame([("a", "y"), ("b", "z"), ("b", "z")], lookup.schema)
    once = model_ops.insert_missing(lookup, patch, "product_category_name")
    twice = model_ops.insert_missing(once, patch, "product_category_name")
    assert sorted(rows(once)) == [("a", "x"), ("b", "z")]
    assert sorted(rows(twice)) == sorted(rows(once))


def test_translation_patch_adds_two_rows_once(spark):
    lookup = spark.createDataFrame(
        [("pc_gamer", "gaming_pc")], "product_category_name string, product_category_name_english string"
    )
    patched = model_ops.patch_category_translation(model_ops.patch_category_translation(lookup))
    assert dict(rows(patched)) == {
        "pc_gamer": "gaming_pc",
        "portateis_cozinha_e_preparadores_de_alimentos": "kitchen_portables_and_food_preparers",
    }


def test_products_clean_defaults_and_volume(spark):
    m = make_model(
        spark,
        products=[product("p1", None), product("p2", "untranslated"), product("p3", "cat_a", (2, None, 3)),
                  product("p4", "cat_a", (2, 3, 4))],
    )
    got = {r.product_id: r for r in m.products_clean.collect()}
    assert (got["p1"].category_pt, got["p1"].category_en) == ("unknown", "unknown")
    assert (got["p2"].category_pt, got["p2"].category_en) == ("untranslated", "unknown")
    assert got["p3"].product_volume_cm3 is None
    assert got["p4"].product_volume_cm3 == 24 and got["p4"].category_en == "cat_a_en"
    assert rows(model_ops.untranslated_product_rows(m.tables.products, m.translation)) == [(1,)]


def test_geolocation_mean_and_mode(spark):
    geo = [
        {"geolocation_zip_code_prefix": "01000", "geolocation_lat": Decimal(v), "geolocation_lng": Decimal("-46"),
         "geolocation_city": c, "geolocation_state": "SP"}
        for v, c in (("1", "b"), ("2", "a"), ("6", None))
    ]
    (row,) = make_model(spark, geolocation=geo).geolocation_centroids.collect()
    assert (row.lat, row.city, row.state) == (3.0, "a", "SP")


def test_payments_true_total_and_fanout(spark):
    pays = [
        payment("o1", 1, "voucher", "10.00"), payment("o1", 2, "voucher", "20.00"), payment("o1", 3, "credit_card", "50.00"),
        payment("o2", 1, "voucher", "30.00"), payment("o2", 2, "voucher", "30.00"), payment("o2", 3, "credit_card", "50.00"),
        payment("o3", 1, "not_defined", "5.00"),
        payment("o1", 1, "voucher", "10.00"),  # an exact repeat counts once
    ]
    raw = make_model(spark, order_payments=pays).tables.order_payments
    true = {r.order_id: r for r in model_ops.payments_by_order(raw).collect()}
    fan = {r.order_id: r for r in model_ops.payments_by_order(raw, fanout=True).collect()}
    assert (true["o1"].total_payment_value, true["o1"].payment_record_count, true["o1"].dominant_payment_type) == (
        Decimal("80.00"), 3, "credit_card")
    assert (fan["o1"].total_payment_value, fan["o1"].payment_record_count) == (Decimal("110.00"), 5)
    assert fan["o1"].dominant_payment_type == "credit_card"
    assert true["o2"].dominant_payment_type == "credit_card"
    assert "o3" not in true


def test_lifecycle_defaults(spark):
    orders = [order("bare", T(2017, 2, 1))]
    m = make_model(spark, market_orders=orders, customers=with_buyers(orders),
                   order_payments=[payment("bare", 1, "not_defined", "9.00")])
    (row,) = m.order_lifecycle.collect()
    assert (row.item_count, row.distinct_sellers, row.gmv, row.freight) == (0, 0, Decimal("0.00"), Decimal("0.00"))
    assert (row.total_payment_value, row.dominant_payment_type, row.max_installments) == (None, None, None)


def test_window_bounds_and_monday_weeks(spark):
    orders = [order("start", T(2017, 1, 1)), order("end", T(2018, 9, 1)), order("start", T(2017, 1, 1))]
    m = make_model(spark, market_orders=orders, customers=with_buyers(orders[:2]))
    got = {r.order_id: r for r in m.orders_clean.collect()}
    assert len(m.orders_clean.collect()) == 2
    assert got["start"].in_analysis_window is True
    assert got["end"].in_analysis_window is False
    assert got["start"].purchase_week == dt.date(2016, 12, 26)


def test_latest_review_wins(spark):
    reviews = [review("r1", "o1", 1, T(2017, 3, 1)), review("r2", "o1", 5, T(2017, 3, 2)),
               review("r3", "o1", 7, T(2017, 3, 9)),
               review("r5", "o2", 2, T(2017, 3, 2), T(2017, 3, 3)), review("r4", "o2", 3, T(2017, 3, 2), T(2017, 3, 3))]
    got = {r.order_id: r for r in make_model(spark, order_reviews=reviews).latest_review.collect()}
    assert (got["o1"].review_id, got["o1"].review_score) == ("r2", 5)
    assert got["o1"].review_response_days == pytest.approx(5 / 24)
    assert got["o2"].review_id == "r4"


def _delivered(order_id, purchase, delay_seconds):
    promised = purchase + dt.timedelta(days=10)
    return order(order_id, purchase, delivered=promised + dt.timedelta(seconds=delay_seconds), promised=promised)


def test_category_means_and_rates(spark):
    p = T(2017, 5, 1, 12)
    orders = [_delivered("o1", p, -3600), order("o2", p, status="shipped")]
    m = make_model(
        spark, market_orders=orders, customers=with_buyers(orders),
        order_items=[item("o1", 1, "141.64"), item("o1", 2, "141.65"), item("o1", 3, "0.00"), item("o2", 1, "10.00")],
        order_reviews=[review("r1", "o1", 5, T(2017, 6, 1)), review("r2", "o2", 1, T(2017, 6, 1))],
        products=[product("p1")],
    )
    (row,) = categories.category_revenue(m.item_facts, m.products_clean).collect()
    assert row.avg_review_score == Decimal("4.00")
    assert row.on_time_pct == Decimal("75.0")
    assert row.gmv_brl == Decimal("293.29")
    assert row.avg_revenue_per_order_brl == Decimal("146.65")


def test_two_items_mean_price_rounds_exactly(spark):
    orders = [order("o1", T(2017, 5, 1))]
    m = make_model(spark, market_orders=orders, customers=with_buyers(orders),
                   order_items=[item("o1", 1, "141.64"), item("o1", 2, "141.65")], products=[product("p1")])
    (row,) = categories.category_revenue(m.item_facts, m.products_clean).collect()
    assert row.avg_item_price_brl == Decimal("141.65")


def test_delivery_boundaries_and_buckets(spark):
    p = T(2017, 5, 1, 12)
    delays = {"exact": 0, "one_second": 1, "a": -45 * 86400, "b": int(-29.5 * 86400), "c": -43200,
              "d": int(29.9 * 86400), "e": 45 * 86400}
    orders = [_delivered(k, p, v) for k, v in delays.items()] + [order("nodate", p)]
    m = make_model(spark, market_orders=orders, customers=with_buyers(orders),
                   order_reviews=[review(f"r-{o['order_id']}", o["order_id"], 4, T(2017, 7, 1)) for o in orders])
    got = dict((r.delay_day_bucket, r.orders) for r in delivery.review_by_delay_bucket(m.order_satisfaction).collect())
    assert got == {-30: 2, -1: 1, 0: 2, 29: 1, 30: 1}
    by_status = {r.delivery_status: r.orders for r in delivery.review_by_ontime(m.order_satisfaction).collect()}
    assert by_status == {"on_time": 4, "late": 3}
    curve = {r.delay_day_bucket: r.label for r in delivery.delay_curve(delivery.review_by_delay_bucket(m.order_satisfaction)).collect()}
    assert curve == {-1: "On time / early", 0: "On time / early", 29: "Late"}


def test_one_star_share_rounds_once(spark):
    p = T(2017, 5, 1, 12)
    orders = [_delivered(f"o{i:04d}", p, -60) for i in range(2001)]
    m = make_model(spark, market_orders=orders, customers=with_buyers(orders),
                   order_reviews=[review(f"r{i:04d}", o["order_id"], 1 if i == 0 else 5, T(2017, 7, 1))
                                  for i, o in enumerate(orders)])
    (row,) = delivery.review_by_ontime(m.order_satisfaction).collect()
    assert row.pct_one_star == Decimal("0.0")


def test_recency_counts_whole_days(spark):
    orders = [order("late_night", T(2017, 3, 1, 23, 0)), order("anchor", T(2017, 3, 2, 1, 0))]
    m = make_model(spark, market_orders=orders, customers=with_buyers(orders))
    got = {r.customer_unique_id: r.recency_days for r in rfm.rfm_base(m.order_satisfaction).collect()}
    assert got == {"late_night": 0, "anchor": 0}


def test_equal_spend_quintiles_follow_key_order(spark):
    orders = [order(f"o{i}", T(2017, 3, 1 + i)) for i in range(7)]
    m = make_model(spark, market_orders=orders,
                   customers=[customer(o["customer_id"], f"person{i}") for i, o in enumerate(orders)],
                   order_items=[item(o["order_id"], 1, "10.00") for o in orders])
    scores = rfm.rfm_scores(rfm.rfm_base(m.order_satisfaction))
    assert [r.m_score for r in scores.orderBy("customer_unique_id").collect()] == [1, 1, 2, 2, 3, 4, 5]


def test_high_value_segments_split_on_review(spark):
    base = spark.createDataFrame(
        [("a", 1, 5, 0, 2.0), ("b", 1, 5, 0, None)], "customer_unique_id string, r int, m int, rep int, review double"
    )
    seg = base.select(
        "customer_unique_id", rfm.segment_of(F.col("rep"), F.col("r"), F.col("m"), F.col("review")).alias("segment")
    )
    assert dict(rows(seg)) == {"a": "High-Value Burnt", "b": "High-Value Lost"}


@pytest.mark.parametrize("n, sizes", [(100, [1, 4, 5, 15, 25, 50]), (10, [1, 1, 3, 5])])
def test_pareto_bands_are_exclusive(spark, n, sizes):
    orders = [order(f"o{i:03d}", T(2017, 4, 1)) for i in range(n)]
    m = make_model(spark, market_orders=orders, customers=with_buyers(orders),
                   order_items=[item(o["order_id"], 1, f"{1000 - i}.00", seller=f"s{i:03d}") for i, o in enumerate(orders)])
    assert [r.sellers for r in sellers.seller_pareto(m.item_facts).collect()] == sizes


def test_risk_tests_exact_versus_rounded(spark):
    # One top-quartile seller: 1000 reviewed lines averaging 3.996, 90% on time.
    orders, items, reviews = [], [], []
    for i in range(1000):
        oid = f"o{i:04d}"
        orders.append(_delivered(oid, T(2017, 4, 1), -60 if i < 900 else 3600))
        items.append(item(oid, 1, "100.00", seller="big"))
        reviews.append(review(f"r{i:04d}", oid, 4 if i >= 4 else 3, T(2017, 5, 1)))
    for j in range(3):
        oid = f"small{j}"
        orders.append(_delivered(oid, T(2017, 4, 1), -60))
        items.append(item(oid, 1, "1.00", seller=f"tiny{j}"))
    m = make_model(spark, market_orders=orders, customers=with_buyers(orders), order_items=items,
                   order_reviews=reviews, sellers=[seller("big")] + [seller(f"tiny{j}") for j in range(3)])
    metrics = sellers.seller_metrics(m.item_facts, m.tables.sellers)
    exact = rows(sellers.risk_sellers(metrics).select("seller_id_short", "avg_review_score", "risk_flag"))
    assert exact == [("big...", Decimal("4.00"), "Low Reviews")]
    assert rows(sellers.risk_sellers(metrics, rounded=True)) == []


def test_growth_and_aov_edge_months(spark):
    months = {"jan": (T(2017, 1, 5), "100.00"), "mar": (T(2017, 3, 5), "150.00"), "apr": (T(2017, 4, 5), None),
              "may": (T(2017, 5, 5), "10.00")}
    orders = [order(k, ts) for k, (ts, _) in months.items()]
    m = make_model(spark, market_orders=orders, customers=with_buyers(orders),
                   order_items=[item(k, 1, price) for k, (_, price) in months.items() if price])
    got = [(r.month, r.mom_gmv_growth_pct, r.aov_brl) for r in trend.monthly_trend(m.order_items_only_lifecycle).collect()]
    assert got == [
        ("2017-01", None, Decimal("100.00")),
        ("2017-03", Decimal("50.0"), Decimal("150.00")),
        ("2017-04", Decimal("-100.0"), None),
        ("2017-05", None, Decimal("10.00")),
    ]


def test_cohort_starts_inside_window(spark):
    orders = [order("before", T(2016, 12, 15), customer_id="c1"), order("third", T(2017, 3, 15), customer_id="c2")]
    m = make_model(spark, market_orders=orders, customers=[customer("c1", "p"), customer("c2", "p")])
    assert rows(cohorts.cohort_base(m.orders_clean)) == [("third", "p", dt.date(2017, 3, 1), dt.date(2017, 3, 1), 0)]


def test_pivot_keeps_missing_cells_null(spark):
    orders = [order("a1", T(2017, 1, 10), customer_id="ca1"), order("b1", T(2017, 1, 11), customer_id="cb1"),
              order("a2", T(2017, 3, 10), customer_id="ca2"), order("a3", T(2017, 3, 20), customer_id="ca3")]
    m = make_model(spark, market_orders=orders, customers=[
        customer("ca1", "alice"), customer("cb1", "bob"), customer("ca2", "alice"), customer("ca3", "alice")])
    (row,) = cohorts.cohort_pivot(cohorts.cohort_retention(cohorts.cohort_base(m.orders_clean))).collect()
    assert (row.cohort, row.m0_customers, row.m1_pct, row.m2_pct, row.m3_pct) == ("2017-01", 2, None, Decimal("50.00"), None)
