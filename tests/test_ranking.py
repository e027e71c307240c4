"""The parallel ranking helpers agree with Spark's global window functions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.functions.ranking import add_ntile, add_rank, ntile_of_rank, tile_of_value


@pytest.fixture(scope="module")
def tied(spark):
    # Heavily tied values with a unique key, plus one value holding a third of the rows.
    return spark.range(0, 3000).select(
        F.format_string("k%05d", "id").alias("key"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 17).alias("v"),
        (F.col("id") % 5).cast("decimal(10,2)").alias("amount"),
    )


@pytest.mark.parametrize("partitions", [1, 3, 7, 16])
def test_rank_and_running_sum_match_window(spark, tied, partitions):
    order = [F.col("v").desc(), F.col("key")]
    w = Window.orderBy(*order)
    expected = tied.select(
        "key",
        F.row_number().over(w).alias("rank"),
        F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
    )
    got = add_rank(tied, order, "rank", running_sums={"cum": "amount"}, total_col="n", partitions=partitions)
    assert sorted(got.select("key", "rank", "cum").collect()) == sorted(expected.collect())
    assert {r.n for r in got.select("n").distinct().collect()} == {3000}


@pytest.mark.parametrize("tiles, partitions", [(4, 5), (5, 3), (5, 11)])
def test_ntile_matches_window(spark, tied, tiles, partitions):
    order = [F.col("v"), F.col("key")]
    expected = tied.select("key", F.ntile(tiles).over(Window.orderBy(*order)).alias("t"))
    got = add_ntile(tied, order, tiles, "t", partitions=partitions).select("key", "t")
    assert sorted(got.collect()) == sorted(expected.collect())


def test_ntile_formula_on_small_counts(spark):
    for n in range(1, 60):
        for k in (4, 5):
            df = spark.range(1, n + 1).select(F.col("id").alias("r"))
            got = [r.t for r in df.select(ntile_of_rank(F.col("r"), F.lit(n), k).alias("t")).orderBy("r").collect()]
            expected = [r.t for r in df.select(F.ntile(k).over(Window.orderBy("r")).alias("t")).orderBy("r").collect()]
            assert got == expected, (n, k)
        if n > 12:
            break


def test_empty_input(spark):
    empty = spark.range(0).select(F.col("id").alias("v"), F.lit("k").alias("key"))
    assert add_rank(empty, [F.col("v"), F.col("key")]).count() == 0


def test_tiles_from_value_counts_equal_a_window(spark):
    pick = random.Random(8)
    for rows, values, tiles in ((0, 3, 5), (3, 2, 5), (50, 1, 4), (997, 7, 5), (600, 30, 10)):
        df = spark.createDataFrame([(pick.randrange(values), f"{i:04}", i % 3) for i in range(rows)], "day long, person string, n int")
        window = Window.orderBy("day", "person", "n")
        both = tile_of_value(df, "day", ["person", "n"], tiles, "tile").withColumn("expected", F.ntile(tiles).over(window))
        assert both.count() == rows and both.where("tile <> expected").count() == 0
