"""Totals that must agree across analyses, on the real test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import categories, cohorts, delivery, rfm, sellers, trend
from marketlens.plans.common import load_model
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def model(spark, request):
    return load_model(spark, os.path.join(data_root(), request.param))


def one(df, expr):
    return df.agg(expr).collect()[0][0]


def test_gmv_agrees_across_segments_sellers_and_trend(model):
    monthly = trend.monthly_trend(model.order_items_only_lifecycle)
    in_window = one(monthly.where("in_window"), F.sum("gmv_brl"))
    segments = rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_base(model.order_satisfaction)))
    pareto = sellers.seller_pareto(model.item_facts)
    assert one(segments, F.sum("segment_total_gmv")) == in_window
    assert one(pareto, F.sum("gmv_brl")) == in_window


def test_order_counts_agree(model):
    by_status = delivery.review_by_ontime(model.order_satisfaction)
    buckets = delivery.review_by_delay_bucket(model.order_satisfaction)
    states = delivery.delivery_by_state(model.order_satisfaction)
    assert one(by_status, F.sum("orders")) == one(buckets, F.sum("orders"))
    assert one(states, F.sum("delivered_orders")) >= one(by_status, F.sum("orders"))
    monthly = trend.monthly_trend(model.order_items_only_lifecycle)
    assert one(monthly, F.sum("order_count")) == model.orders_clean.count()
    assert model.order_lifecycle.count() == model.order_satisfaction.count() == model.orders_clean.count()


def test_people_agree_between_segments_and_cohorts(model):
    segments = rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_base(model.order_satisfaction)))
    pivot = cohorts.cohort_pivot(cohorts.cohort_retention(cohorts.cohort_base(model.orders_clean)))
    assert one(segments, F.sum("customers")) == one(pivot, F.sum("m0_customers"))


def test_long_series_holds_every_month_once_per_metric(model):
    monthly = trend.monthly_trend(model.order_items_only_lifecycle)
    long_form = trend.trend_series_long(monthly)
    months = monthly.count()
    per_metric = {r.metric: r.n for r in long_form.groupBy("metric").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_metric == {m: months for m in trend.SERIES_METRICS}
    gmv_inside = [
        (r.month_date, r.value)
        for r in long_form.where("metric = 'gmv_brl' AND window_label = 'In window'").collect()
    ]
    assert gmv_inside == [(r.month_date, r.gmv_brl) for r in trend.trend_series(monthly).collect()]
    orders = one(long_form.where("metric = 'order_count'"), F.sum("value"))
    assert orders == one(monthly, F.sum("order_count"))


def test_category_ranking_prefix_is_the_top_view(model):
    revenue = categories.category_revenue(model.item_facts, model.products_clean)
    ranking = categories.category_ranking(revenue).collect()
    top = categories.top_categories(revenue, 15).collect()
    columns = ("rank", "category", "gmv_brl", "avg_review_score", "review_band")
    assert [tuple(r[c] for c in columns) for r in ranking[: len(top)]] == [tuple(r) for r in top]
    assert [r["rank"] for r in ranking] == list(range(1, revenue.count() + 1))
