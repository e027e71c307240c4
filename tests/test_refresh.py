"""Refreshes that replace everything or nothing, from tables and from raw files.

All rows, files and values are made up for the tests.
"""

from __future__ import annotations

import os

import pytest

from marketlens.plans import pipeline
from marketlens.schemas import TABLE_NAMES
from marketlens.sources.results import write_result_csv
from marketlens.sources.versions import latest_version
from tests.builders import T, customer, item, make_tables, order, payment, product, review, seller


def good_rows() -> dict[str, list[dict]]:
    return {
        "market_orders": [
            order("o1", T(2017, 3, 1, 10), delivered=T(2017, 3, 5, 10)),
            order("o2", T(2017, 4, 2, 9), delivered=T(2017, 4, 30)),
        ],
        "customers": [customer("c-o1", "ann"), customer("c-o2", "bob", None)],
        "sellers": [seller("s1")],
        "products": [product("p1")],
        "order_items": [item("o1", 1, "10.00"), item("o2", 1, "30.00")],
        "order_payments": [payment("o1", 1, "voucher", "10.00"), payment("o2", 1, "boleto", "30.00")],
        "order_reviews": [review("r1", "o1", 5, T(2017, 3, 6)), review("r2", "o2", 1, T(2017, 5, 1))],
    }


def files_under(folder: str) -> dict[str, float]:
    return {os.path.join(place, name): os.path.getmtime(os.path.join(place, name)) for place, _, names in os.walk(folder) for name in names}


def test_strict_refresh_publishes_all_or_changes_nothing(spark, scratch_dir):
    root = f"{scratch_dir}/refresh"
    broken = good_rows()
    broken["order_payments"] *= 2
    broken["order_reviews"][0]["review_score"] = 6
    broken["customers"][0]["customer_state"] = "SP "
    expected = [
        ("customers.domain:customer_state", "violated", 1),
        ("order_payments.primary_key", "violated", 2),
        ("order_reviews.domain:review_score", "violated", 1),
    ]
    assert sorted(map(tuple, pipeline.refresh_if_valid(make_tables(spark, **broken), root).collect())) == expected
    assert not os.path.exists(root)

    rows = {tuple(row) for row in pipeline.refresh_if_valid(make_tables(spark, **good_rows()), root).collect()}
    counts = {"delivery_by_state": 2, "review_by_ontime": 2, "category_revenue": 1, "top_sellers": 1, "monthly_trend": 2}
    assert {(name, "published", n) for name, n in counts.items()} < rows and {r[0] for r in rows} == set(pipeline.PUBLISHED)

    before, seen = files_under(root), spark.table("orders_clean").collect()
    assert sorted(map(tuple, pipeline.refresh_if_valid(make_tables(spark, **broken), root).collect())) == expected
    assert files_under(root) == before and spark.table("orders_clean").collect() == seen


def write_files(spark, folder: str, **rows: list[dict]) -> None:
    for name, df in make_tables(spark, **rows).by_name().items():
        write_result_csv(df, f"{folder}/{name}.csv")


def test_raw_files_lead_to_result_lines(spark, scratch_dir):
    raw, root = f"{scratch_dir}/raw", f"{scratch_dir}/refresh"
    write_files(spark, raw, **good_rows())
    lines = {(r["report"], r.line_no): r.line for r in pipeline.refresh_from_files(spark, raw, root).collect()}
    assert lines["review_by_ontime", 1] == "on_time,1,5.00,0.0,100.0,0.0"
    assert lines["review_by_ontime", 2] == "late,1,1.00,100.0,0.0,100.0"
    assert lines["monthly_trend", 1] == "2017-03,t,1,1,1,10.00,0.00,10.00,10.00,0.0,"
    # Equal counts: a missing state comes last.
    assert [lines["delivery_by_state", n].split(",")[0] for n in (1, 2)] == ["SP", ""]

    # A value that is no number stops the run; the results made before stay current.
    current = latest_version(spark, f"{root}/publish")
    with open(f"{scratch_dir}/bad.csv", "w", encoding="utf-8") as handle:
        handle.write("order_id,payment_sequential,payment_type,payment_installments,payment_value\no1,first,voucher,1,10.00\n")
    spark.read.text(f"{scratch_dir}/bad.csv").coalesce(1).write.mode("overwrite").text(f"{raw}/order_payments.csv")
    with pytest.raises(Exception, match="MALFORMED_RECORD|Malformed"):
        pipeline.refresh_from_files(spark, raw, root).collect()
    assert latest_version(spark, f"{root}/publish") == current
    assert set(TABLE_NAMES) == {name.removesuffix(".csv") for name in os.listdir(raw)}
