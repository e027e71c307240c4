"""Validation finds planted violations and a strict load refuses bad tables."""

from __future__ import annotations

import re

import pytest

from marketlens.operators import quality
from marketlens.plans.pipeline import stage_tables
from marketlens.schemas import TABLE_NAMES, TABLES
from marketlens.sources.tables import MarketTables
from tests.builders import T, customer, make_tables, order, payment, review, write_tables


def _planted(spark):
    orders = [order("o1", T(2017, 1, 2)), order("o1", T(2017, 1, 2)), order("o2", T(2017, 1, 3), status=None)]
    return dict(
        market_orders=orders,
        customers=[customer("c-o1", "p1"), customer("c-o2", "p2", state="SP ")],
        order_reviews=[review("r1", "o1", 6, T(2017, 2, 1))],
        order_payments=[payment("o1", 1, "voucher", "1.00"), payment("o1", 1, "voucher", "1.00")],
    )


def test_checks_find_one_violation_each(spark):
    tables = make_tables(spark, **_planted(spark)).by_name()
    report = {(r.table_name, r.rule): r.violations for r in quality.validate_tables(tables).collect()}
    assert report[("market_orders", "not_null:order_status")] == 1
    assert report[("market_orders", "primary_key")] == 1
    assert report[("order_reviews", "domain:review_score")] == 1
    assert report[("customers", "domain:customer_state")] == 1
    assert report[("order_payments", "primary_key")] == 1
    assert report[("sellers", "primary_key")] == 0
    assert sum(report.values()) == 5


def test_strict_load_raises_before_writing(spark, scratch_dir):
    source = write_tables(spark, scratch_dir + "/raw", **_planted(spark), geolocation=[])
    for name in ("sellers", "products", "order_items", "category_translation"):
        write_tables(spark, scratch_dir + "/raw", **{name: []})
    with pytest.raises(quality.ValidationError):
        stage_tables(MarketTables.from_folder(spark, source), scratch_dir + "/staging", strict=True)
    import os

    assert not os.path.exists(scratch_dir + "/staging")


def test_null_key_counts_as_violation(spark):
    df = spark.createDataFrame([("a", 1), (None, 1), ("a", None), ("b", 2)], "order_id string, payment_sequential int")
    (row,) = quality.key_violations(df, ("order_id", "payment_sequential")).collect()
    assert row.violations == 2


def test_statistics_read_each_table_once(spark, scratch_dir):
    # Made-up buyers: a repeated row, and missing, empty and blank text.
    buyers = [customer("c1", "ann"), customer("c1", "ann"), customer("c2", "bob", None), customer("c3", None, ""), customer("c4", "ann", " ")]
    folder = write_tables(spark, scratch_dir, customers=buyers, sellers=[])
    tables = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in ("customers", "sellers")}
    report = quality.column_statistics(tables)
    assert report._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == len(tables)
    found = {(r.table_name, r.column_name): (r.rows, r.nulls, r.distinct_values) for r in report.collect()}
    assert set(found) == {(name, column) for name, df in tables.items() for column in df.columns}
    assert found["customers", "customer_id"] == (5, 0, 4)
    assert found["customers", "customer_unique_id"] == (5, 1, 2)
    assert found["customers", "customer_state"] == (5, 1, 3)
    assert found["sellers", "seller_id"] == (0, 0, 0)


@pytest.mark.parametrize("stored", [True, False])
def test_load_report_reads_only_keys_again(spark, scratch_dir, stored):
    # Made-up rows: a repeated order, a missing status, a missing key, a score of 6 and a state of three characters.
    rows = {name: [] for name in TABLE_NAMES} | _planted(spark)
    rows["customers"] = [*rows["customers"], customer(None, None)]
    folder = write_tables(spark, f"{scratch_dir}/raw", **rows)
    tables = MarketTables.from_folder(spark, folder) if stored else make_tables(spark, **rows)
    report = stage_tables(tables, f"{scratch_dir}/staging")
    plan = report._jdf.queryExecution().executedPlan().toString()
    read = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    keys = [",".join(TABLES[name].key) for name in TABLE_NAMES if TABLES[name].key]
    assert sorted(re.sub(r"#\d+", "", columns) for columns in read) == sorted(keys)
    found = {row[0]: row[1:] for row in map(tuple, report.collect())}
    assert found == {name: (0, 0, 0, 0) for name in TABLE_NAMES} | {
        "market_orders": (3, 1, 1, 0),
        "customers": (3, 1, 1, 1),
        "order_reviews": (1, 0, 0, 1),
        "order_payments": (2, 0, 1, 0),
    }
    alone = [quality.load_summary(tables.table(name), name).first() for name in ("customers", "geolocation")]
    assert {row[0]: row[1:] for row in map(tuple, alone)} == {name: found[name] for name in ("customers", "geolocation")}
    assert report.columns == ["table_name", "rows", "null_violations", "key_violations", "domain_violations"]
