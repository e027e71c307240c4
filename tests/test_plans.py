"""Plan shape: pushdown, no Python in the hot path, no single-task windows over people."""

from __future__ import annotations

import os
import re

import pytest

from marketlens.plans import categories, rfm, sellers, trend
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def plan_text(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_window_filter_reaches_the_order_scan(spark, folder):
    text = plan_text(categories.category_revenue(spark, folder))
    assert "GreaterThanOrEqual(order_purchase_timestamp,2017-01-01T00:00)" in text
    assert "LessThan(order_purchase_timestamp,2018-09-01T00:00)" in text


@pytest.mark.parametrize("query", [categories.category_revenue, rfm.rfm_segments, sellers.risk_sellers, trend.monthly_trend])
def test_no_python_evaluation(spark, folder, query):
    text = plan_text(query(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_people_are_ranked_without_a_global_window(spark, folder):
    # The only single-task step is the window over the per-partition row counts.
    lines = plan_text(rfm.rfm_scores(spark, folder)).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    for i in singles:
        assert "HashAggregate(keys=[__rank_pid" in lines[i + 1]


def test_scan_reads_only_needed_columns(spark, folder):
    text = plan_text(trend.monthly_order_volume(spark, folder))
    assert "order_purchase_timestamp" in text
    assert not {"customer_unique_id", "order_estimated_delivery_date"} & set(re.findall(r"\w+", text.partition("ReadSchema")[2]))
