"""Hand-computed links between tables and shipping lanes.  All rows are made up."""

from __future__ import annotations

import math

import pytest

from marketlens.operators import lanes, links
from tests.builders import D, T, customer, item, make_model, make_tables, order, payment, product, review, seller


def reading(zip_code: str | None, lat: str, lng: str) -> dict:
    return {"geolocation_zip_code_prefix": zip_code, "geolocation_lat": D(lat), "geolocation_lng": D(lng)}


def test_orphans_are_counted_with_repeats_and_by_key(spark):
    tables = make_tables(
        spark,
        market_orders=[order("o1", T(2017, 1, 2)), order("o1", T(2017, 1, 2)), order("o2", T(2017, 1, 3), "gone"), order("o3", T(2017, 1, 4), "gone")],
        customers=[customer("c-o1", "ann")],
        sellers=[seller("s1")],
        products=[product("p1")],
        # One missing product holds most lines.
        order_items=[item("o1", n, "1.50", product="missing") for n in range(1, 41)] + [item("o1", 41, "9.00"), item("x", 1, "2.00", "s2")],
        order_payments=[payment("o2", 1, "voucher", "1.00"), payment("y", 1, "voucher", "1.00"), payment("y", 2, "voucher", "1.00")],
        order_reviews=[review("r", "o1", 5, T(2017, 2, 1))],
        geolocation=[reading("13000", "-23", "-46"), reading(None, "0", "0")],
    )
    found = {(r.from_table, r.from_column, r.to_table): tuple(r)[3:] for r in links.orphan_audit(tables.by_name()).collect()}
    assert found == {
        ("market_orders", "customer_id", "customers"): (4, 2, 1, None),
        ("market_orders", "order_id", "order_items"): (4, 2, 2, None),
        ("market_orders", "order_id", "order_payments"): (4, 3, 2, None),
        ("market_orders", "order_id", "order_reviews"): (4, 2, 2, None),
        ("order_items", "order_id", "market_orders"): (42, 1, 1, D("2.00")),
        ("order_items", "product_id", "products"): (42, 40, 1, D("60.00")),
        ("order_items", "seller_id", "sellers"): (42, 1, 1, D("2.00")),
        ("order_payments", "order_id", "market_orders"): (3, 2, 1, None),
        ("order_reviews", "order_id", "market_orders"): (1, 0, 0, None),
        ("customers", "customer_zip_code_prefix", "geolocation"): (1, 1, 1, None),
        ("sellers", "seller_zip_code_prefix", "geolocation"): (1, 0, 0, None),
    }


def test_tables_without_rows_still_have_their_links(spark):
    rows = links.orphan_audit(make_tables(spark).by_name()).collect()
    assert len(rows) == len(links.LINKS)
    assert {tuple(r)[3:] for r in rows} == {(0, 0, 0, None), (0, 0, 0, D("0.00"))}


def test_lines_without_a_distance_count_in_all_other_columns(spark):
    far = customer("c-o3", "eva") | {"customer_zip_code_prefix": "99999"}
    model = make_model(
        spark,
        market_orders=[order(f"o{n}", T(2017, 3, 1), delivered=T(2017, 3, 1 + n)) for n in (1, 2, 3)] + [order("o4", T(2017, 3, 1))],
        customers=[customer("c-o1", "ann"), customer("c-o2", "bob", None), far, customer("c-o4", "kim")],
        sellers=[seller("s1", "RJ")],
        order_items=[item("o1", 1, "10.00", freight="1.00"), item("o1", 2, "10.00", freight="2.00"), item("o3", 1, "20.00", freight="3.01")]
        + [item("o2", 1, "0.00", freight="5.00"), item("o4", 1, "7.00"), item("o1", 3, "9.00", "unknown")],
        geolocation=[reading("13000", "0", "0"), reading("01037", "0", "89"), reading("01037", "0", "91")],
    )
    tables = model.tables
    rows = lanes.shipping_lanes(tables.order_items, model.orders_clean, tables.customers, tables.sellers, model.geolocation_centroids).collect()
    found = {(r.seller_state, r.customer_state): tuple(r)[2:] for r in rows}
    quarter = pytest.approx(6371 * math.pi / 2)
    # Freight of 6.01 over three lines and 40.00; one, one and three days.
    assert found == {("RJ", "SP"): (3, quarter, D("2.00"), D("15.0"), D("1.7")), ("RJ", None): (1, quarter, D("5.00"), None, D("2.0"))}
