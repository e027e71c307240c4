"""Hand-computed values and row order of every report over one small marketplace.  All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import categories, cohorts, dashboard, delivery, quality, rfm, sellers, trend
from marketlens.operators.model import payment_reconciliation
from marketlens.schemas import TABLE_NAMES
from marketlens.sources.results import read_result_csv, write_result_csv
from tests.builders import D, T, customer, item, make_model, order, payment, product, review, seller


@pytest.fixture(scope="module")
def model(spark):
    o3 = order("o3", T(2017, 2, 11), delivered=T(2017, 2, 13), promised=T(2017, 2, 20))
    return make_model(
        spark,
        market_orders=[
            order("o1", T(2017, 1, 10), delivered=T(2017, 1, 15), promised=T(2017, 1, 20)),
            order("o2", T(2017, 2, 10), delivered=T(2017, 2, 20), promised=T(2017, 2, 15)),
            o3,
            o3,
            order("o4", T(2017, 2, 12), status="canceled"),
            order("o5", T(2018, 10, 1), delivered=T(2018, 10, 2)),
        ],
        customers=[
            customer("c-o1", "ann"), customer("c-o2", "ann"), customer("c-o3", "bob", "RJ"), customer("c-o4", "eva", "RJ"),
            customer("c-o5", "kim", None),
        ],
        sellers=[seller("s1"), seller("s2", "RJ")],
        products=[product("p1"), product("p2", "cat_b"), product("p3", None)],
        order_items=[
            item("o1", 1, "100.00", "s1", "p1", "10.00"), item("o1", 2, "50.00", "s1", "p2", "5.00"), item("o2", 1, "30.00", "s2", "p1", "3.00"),
            item("o3", 1, "20.00", "s1", "p3", "2.00"), item("o4", 1, "10.00", "gone", "p1", "1.00"), item("o5", 1, "5.00", "s2", "p2"),
        ],
        order_payments=[payment("o1", 1, "boleto", "165.00")],
        order_reviews=[review("r1", "o1", 5, T(2017, 1, 16)), review("r2", "o2", 2, T(2017, 2, 21)), review("r3", "o3", 4, T(2017, 2, 14))],
    )


@pytest.fixture(scope="module")
def months(model):
    return trend.monthly_trend(model.order_items_only_lifecycle)


def rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def test_sizes_of_tables_and_views(model):
    counts = {
        "category_translation": 1, "customers": 5, "geolocation": 0, "market_orders": 6, "order_items": 6,
        "order_payments": 1, "order_reviews": 3, "products": 3, "sellers": 2,
    }
    assert rows(quality.table_row_counts(model.tables.by_name())) == sorted(counts.items()) and set(counts) == set(TABLE_NAMES)
    views = {"products_clean": 3, "geolocation_centroids": 0, "payments_by_order": 1, "orders_clean": 5, "order_lifecycle": 5, "order_satisfaction": 5}
    assert dict(rows(quality.view_row_counts(model.views()))) == views


def test_profile_and_column_statistics(model):
    tables = {name: model.tables.table(name) for name in ("customers", "products", "geolocation")}
    # Only a state and a category are missing.
    assert rows(quality.table_profile(tables)) == [("customers", 5, 5, 1), ("products", 3, 9, 1), ("geolocation", 0, 5, 0)]
    found = {row[1]: row[2:] for row in rows(quality.column_statistics({"customers": tables["customers"]}))}
    assert found == {
        "customer_id": (5, 0, 5), "customer_unique_id": (5, 0, 4), "customer_zip_code_prefix": (5, 0, 1), "customer_city": (5, 0, 1),
        "customer_state": (5, 1, 2),
    }


def test_orders_over_time(model):
    assert rows(quality.window_coverage(model.orders_clean)) == [(4, 1)]
    assert rows(trend.monthly_order_volume(model.tables.orders)) == [(dt.date(2017, 1, 1), 1), (dt.date(2017, 2, 1), 3), (dt.date(2018, 10, 1), 1)]
    assert rows(trend.date_coverage(model.tables.orders, 2)) == [(T(2017, 1, 10), T(2018, 10, 1), 1, 2)]
    assert rows(quality.repeat_customer_rate(model.tables.customers)) == [(5, 4, 1, D("25.00"))]


def test_delivery(model):
    assert rows(delivery.on_time_rate(model.orders_clean)) == [(3, 1, D("75.00"))]
    states = delivery.delivery_by_state(model.order_satisfaction)
    assert rows(states) == [
        ("SP", 2, D("7.5"), D("7.5"), D("50.0"), D("3.50"), D("66.67")),
        ("RJ", 1, D("2.0"), D("9.0"), D("100.0"), D("4.00"), D("33.33")),
    ]
    assert rows(delivery.state_delivery_bands(states)) == [("RJ", D("2.0"), D("100.0"), "good"), ("SP", D("7.5"), D("50.0"), "poor")]


def test_a_state_may_have_any_number_of_deliveries(spark):
    day = {name: F.lit(f"2017-03-0{n} 00:00:00").cast("timestamp_ntz") for n, name in ((1, "purchase_timestamp"), (3, "delivered_customer_date"), (5, "estimated_delivery_date"))}
    orders = spark.range(110_000_000).select(
        F.lit("SP").alias("customer_state"), F.lit("delivered").alias("order_status"), F.lit(True).alias("in_analysis_window"),
        F.lit(True).alias("delivered_on_time"), F.lit(4).alias("review_score"), *[value.alias(f"order_{name}") for name, value in day.items()],
    )
    assert rows(delivery.delivery_by_state(orders)) == [("SP", 110_000_000, D("2.0"), D("4.0"), D("100.0"), D("4.00"), D("100.00"))]


def test_category_views(model):
    revenue = categories.category_revenue(model.item_facts, model.products_clean)
    assert rows(categories.top_categories(revenue)) == [(1, "cat_a_en", D("140.00"), D("3.50"), "low"), (2, "unknown", D("70.00"), D("4.50"), "high")]
    assert rows(categories.top_categories(revenue, 1)) == [(1, "cat_a_en", D("140.00"), D("3.50"), "low")]
    assert rows(categories.category_summary(revenue)) == [(D("100.00"), 1)]
    assert rows(categories.category_summary(revenue, 1)) == [(D("66.67"), 1)]


def test_trend_and_overview(model, months):
    assert rows(trend.trend_summary(months)) == [(D("210.00"), "2017-01", D("150.00"), D("20.00"), D("150.00"))]
    by_ontime = delivery.review_by_ontime(model.order_satisfaction)
    assert rows(dashboard.overview_kpis(months, by_ontime)) == [(D("210.00"), 4, D("4.50"), D("2.00"), D("-2.50"), D("100.0"))]


def test_people_by_spend(model):
    scores = rfm.rfm_scores(rfm.rfm_base(model.order_satisfaction))
    assert rows(rfm.rfm_top_customers(scores)) == [
        (1, "Loyal", "ann...", 2, 2, D("180.00"), D("3.50"), 3, 3),
        (2, "Recent One-Timers", "bob...", 1, 1, D("20.00"), D("4.00"), 4, 2),
        (3, "Recent One-Timers", "eva...", 0, 1, D("10.00"), None, 5, 1),
    ]
    assert rows(rfm.rfm_top_customers(scores, 1)) == rows(rfm.rfm_top_customers(scores))[:1]
    assert rows(rfm.rfm_kpis(rfm.rfm_segments(scores))) == [(3, 1, None)]


def test_figures_of_the_lost_segment_and_the_top_sellers(spark):
    columns = "segment string, customers long, avg_lifetime_gmv decimal(20,2), avg_review_score decimal(10,2), segment_total_gmv decimal(20,2)"
    segments = spark.createDataFrame([("High-Value Lost", 7, D("90.10"), D("4.20"), D("630.70")), ("Champions", 2, D("1.00"), None, D("2.00"))], columns)
    assert rows(rfm.rfm_kpis(segments)) == [(9, 2, D("630.70"))]
    pareto = spark.createDataFrame([("Top 1%", 3, D("25.50")), ("Bottom 50%", 150, D("4.00"))], "bucket string, sellers long, pct_of_total_gmv decimal(10,2)")
    assert rows(dashboard.headline_findings(pareto, segments)) == [(3, D("25.50"), 7, D("90.10"), D("4.20"))]
    assert rows(dashboard.headline_findings(pareto.limit(0), segments.limit(0))) == [(None,) * 5]


def test_sellers(spark, model):
    metrics = sellers.seller_metrics(model.item_facts, model.tables.sellers)
    assert rows(sellers.top_sellers(metrics)) == [
        (1, "s1...", "SP", 2, 3, D("170.00"), D("56.67"), D("4.67"), D("100.0"), D("0.0")),
        (2, "s2...", "RJ", 1, 1, D("30.00"), D("30.00"), D("2.00"), D("0.0"), D("0.0")),
    ]
    # The unknown seller counts here.
    assert rows(sellers.pareto_cumulative(sellers.seller_pareto(model.item_facts))) == [
        ("Top 50%", 1, D("80.95"), D("80.95")), ("Bottom 50%", 2, D("19.05"), D("100.00")),
    ]
    flags = spark.createDataFrame([(flag,) for flag in ["Low Reviews", "Critical", "Logistics Risk", "Low Reviews"]], "risk_flag string")
    assert rows(sellers.risk_flag_counts(flags)) == [("Low Reviews", 2, 4), ("Critical", 1, 4), ("Logistics Risk", 1, 4)]


def test_cohort_matrix(model):
    matrix = cohorts.cohort_matrix(cohorts.cohort_pivot(cohorts.cohort_retention(cohorts.cohort_base(model.orders_clean))))
    assert matrix.columns == ["cohort", "M+1", "M+2", "M+3", "M+6", "M+9", "M+12"]
    assert rows(matrix) == [("2017-01", D("100.00"), *[None] * 5), ("2017-02", *[None] * 6)]


def test_result_files_are_read_back_with_inferred_types(spark, scratch_dir):
    made = spark.createDataFrame([("007", 5, D("12.50"), True), ("a b", None, D("0.10"), None)], "name string, n long, amount decimal(10,2), flag boolean")
    write_result_csv(made, f"{scratch_dir}/made")
    back = read_result_csv(spark, f"{scratch_dir}/made")
    assert [kind for _, kind in back.dtypes] == ["string", "int", "double", "string"]
    assert rows(back) == [("007", 5, 12.5, "t"), ("a b", None, 0.1, None)]


def test_payments_that_do_not_match(spark):
    voucher = payment("over", 1, "voucher", "12.00")
    model = make_model(
        spark,
        market_orders=[order(name, T(2017, 1, 1)) for name in ("even", "over", "under", "unpaid", "bare")],
        order_items=[item(name, 1, "10.00", freight="1.00") for name in ("even", "over", "under", "unpaid", "lost")],
        order_payments=[
            voucher, voucher, payment("even", 1, "boleto", "11.00"), payment("under", 1, "boleto", "10.99"), payment("under", 2, "not_defined", "5.00"),
            payment("bare", 1, "boleto", "3.00"),
        ],
    )
    found = payment_reconciliation(model.tables.orders, model.tables.order_items, model.payments_by_order)
    assert sorted(rows(found)) == [
        ("bare", "delivered", D("0.00"), D("3.00"), D("3.00"), "no items"),
        ("lost", None, D("11.00"), D("0.00"), D("-11.00"), "unpaid"),
        ("over", "delivered", D("11.00"), D("12.00"), D("1.00"), "overpaid"),
        ("under", "delivered", D("11.00"), D("10.99"), D("-0.01"), "underpaid"),
        ("unpaid", "delivered", D("11.00"), D("0.00"), D("-11.00"), "unpaid"),
    ]


def test_installments_of_a_category(spark):
    model = make_model(
        spark,
        market_orders=[order(f"o{n}", T(2017, 3, 1)) for n in range(4)],
        customers=[customer(f"c-o{n}", f"p{n}") for n in range(4)],
        products=[product("p1"), product("p2", None)],
        order_items=[item("o0", 1, "10.00"), item("o0", 2, "5.00"), item("o0", 3, "1.00", product="p2"), item("o1", 1, "20.00"), item("o2", 1, "0.05"), item("o3", 1, "9.00")],
        order_payments=[payment("o0", 1, "credit_card", "16.00", 3), payment("o1", 1, "credit_card", "20.00", 3), payment("o2", 1, "boleto", "0.05", 0)],
    )
    found = categories.installments_by_category(model.item_facts, model.products_clean, model.payments_by_order)
    assert sorted(rows(found)) == [
        ("cat_a_en", 0, 1, D("0.05"), D("0.05"), D("33.3")),
        ("cat_a_en", 3, 2, D("35.00"), D("17.50"), D("66.7")),
        ("unknown", 3, 1, D("1.00"), D("1.00"), D("100.0")),
    ]


def test_sellers_that_keep_selling(model):
    # One seller began in January and sold again in February; two others began in February.
    found = cohorts.seller_cohort_retention(model.tables.order_items, model.orders_clean)
    assert rows(found) == [("2017-01", 0, 1, 1, D("100.00")), ("2017-01", 1, 1, 1, D("100.00")), ("2017-02", 0, 2, 2, D("100.00"))]
