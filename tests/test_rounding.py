"""Means and rates at the edge of rounding, with their exact results written out."""

from __future__ import annotations

from decimal import Decimal

from marketlens.functions.exprs import ratio
from marketlens.operators.rfm import rfm_segments


def test_a_share_just_below_half_a_hundredth_rounds_down(spark):
    rows = [("500001.00", "100000200.01"), ("283.29", "2"), ("-283.29", "2"), ("1", "0"), (None, "3"), ("1", "3")]
    df = spark.createDataFrame(rows, "n string, d string")
    found = [r[0] for r in df.select(ratio("CAST(n AS DECIMAL(20,2))", "CAST(d AS DECIMAL(20,2))", 2)).collect()]
    assert found == [Decimal("0.00"), Decimal("141.65"), Decimal("-141.65"), None, None, Decimal("0.33")]


def test_a_mean_review_of_exactly_half_a_hundredth_rounds_up(spark):
    # 197 people with a mean of 4 and three with 13/3 average 4.005.
    people = [("Loyal", 1, 1, Decimal(1), 4.0)] * 197 + [("Loyal", 1, 1, Decimal(1), 13 / 3)] * 3
    schema = "segment string, recency_days int, order_frequency int, total_gmv decimal(20,2), avg_review_score double"
    assert rfm_segments(spark.createDataFrame(people, schema)).first().avg_review_score == Decimal("4.01")


def test_a_segment_may_have_more_than_ten_million_people(spark):
    people = spark.range(10_000_001).selectExpr(
        "'Loyal' AS segment", "1 AS recency_days", "1 AS order_frequency", "CAST(1 AS DECIMAL(20,2)) AS total_gmv", "13 / 3D AS avg_review_score"
    )
    found = rfm_segments(people).first()
    assert (found.customers, found.avg_review_score) == (10_000_001, Decimal("4.33"))
