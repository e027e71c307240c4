"""The result-file dialect and the typed CSV reader."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from marketlens.schemas import CUSTOMERS
from marketlens.sources.results import read_typed_csv, result_lines, write_result_csv


def test_result_dialect(spark, scratch_dir):
    schema = StructType([
        StructField("label", StringType()), StructField("note", StringType()),
        StructField("amount", DecimalType(10, 2)),
    ])
    df = spark.createDataFrame(
        [("a,b", 'say "hi"', Decimal("12.5")), ("two\nlines", "", None)], schema
    ).selectExpr("*", "amount IS NOT NULL AS known")
    write_result_csv(df, f"{scratch_dir}/out")
    lines = [r.line for r in result_lines(spark, f"{scratch_dir}/out").collect()]
    assert lines == ['"a,b","say ""hi""",12.50,t', '"two\nlines","",,f']
    parts = [f for f in os.listdir(f"{scratch_dir}/out") if f.startswith("part-")]
    assert len(parts) == 1


def test_typed_csv_keeps_zip_text_and_multiline_comments(spark, scratch_dir):
    path = f"{scratch_dir}/customers.csv"
    # Made-up buyer rows: a leading-zero zip and a quoted city with a line break and quotes.
    with open(path, "w", encoding="utf-8-sig") as handle:
        handle.write("customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n")
        handle.write('c1,p1,01037,"sao ""paulo""\nnorte",SP\n')
    (row,) = read_typed_csv(spark, path, CUSTOMERS.schema).collect()
    assert row.customer_zip_code_prefix == "01037"
    assert row.customer_city == 'sao "paulo"\nnorte'
    assert row.customer_id == "c1"


def test_csv_folder_loads_all_tables_with_types(spark, scratch_dir):
    from marketlens.schemas import TABLES
    from marketlens.sources.tables import MarketTables

    # Made-up one-row exports: a header line and one data line per table.
    samples = {
        "market_orders": "o1,c1,delivered,2017-03-01 10:00:00,,,,2017-03-20 00:00:00",
        "customers": "c1,p1,01037,sao paulo,SP",
        "sellers": "s1,13000,campinas,SP",
        "products": "p1,cat_a,10,100,1,500,10,10,10",
        "category_translation": "cat_a,cat_a_en",
        "order_items": "o1,1,p1,s1,2017-03-05 00:00:00,10.50,2.25",
        "order_payments": "o1,1,credit_card,3,12.75",
        "order_reviews": 'r1,o1,5,,"ok, ""great""",2017-03-21 00:00:00,2017-03-22 10:00:00',
        "geolocation": "01037,-23.5456,-46.6395,sao paulo,SP",
    }
    for name, line in samples.items():
        with open(f"{scratch_dir}/{name}.csv", "w", encoding="utf-8") as handle:
            handle.write(",".join(TABLES[name].columns) + "\n" + line + "\n")
    tables = MarketTables.from_csv_folder(spark, scratch_dir)
    (item_row,) = tables.order_items.collect()
    assert item_row.price == Decimal("10.50") and item_row.order_item_id == 1
    (rev,) = tables.order_reviews.collect()
    assert rev.review_comment_message == 'ok, "great"' and rev.review_comment_title is None
    assert tables.orders.schema == TABLES["market_orders"].schema


def test_large_csv_is_read_in_parts_with_the_same_rows(spark, scratch_dir):
    schema = StructType([StructField(name, StringType()) for name in ("id", "note", "last")]).add("amount", DecimalType(10, 2))
    # Made-up notes: quotes, commas and line breaks at every distance, some longer than a part, some like other records.
    notes = ["", '""', "plain", '5" wide', '"a ""b"" c"', '"x\ny"', '"\n\n"', '"1,2\n3,""4""\r\n5"', '"ends with ""\n"" begins"', '","', '"' + "long\n" * 50 + '"']
    records = [f"{n},{notes[n * 7 % 11]},{notes[n * n % 11]},{n}.50" for n in range(60)]
    whole, small = spark.conf.get("spark.sql.files.maxPartitionBytes"), 101
    for end in ("\n", "\r\n"):
        path = f"{scratch_dir}/notes{len(end)}.csv"
        with open(path, "w", encoding="utf-8-sig", newline="") as handle:
            handle.write(end.join(["id,note,last,amount", *records[:30], "", *records[30:]]) + end)
        expected = sorted(map(repr, read_typed_csv(spark, path, schema).collect()))
        assert len(expected) == 60
        spark.conf.set("spark.sql.files.maxPartitionBytes", small)
        try:
            parts = read_typed_csv(spark, path, schema, whole_file_bytes=small)
            assert sorted(map(repr, parts.collect())) == expected
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", whole)
    with open(path, "a", encoding="utf-8", newline="") as handle:
        handle.write("61,a,b,no number\r\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|Malformed"):
        read_typed_csv(spark, path, schema, whole_file_bytes=small).collect()


def test_large_csv_is_read_by_many_tasks_of_one_or_more_parts(spark, scratch_dir):
    path, schema = f"{scratch_dir}/readings.csv", StructType([StructField("id", StringType()), StructField("place", StringType())])
    places = ["plain", "two\nlines", "a,b\n\n"]
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("id,place\n" + "".join(f'{n},"{places[n % 3]}"\n' for n in range(300)))
    settings = {"spark.sql.files.maxPartitionBytes": "200", "spark.sql.files.openCostInBytes": "0"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        for most in (1000, 5):
            spark.conf.set("spark.sql.files.maxPartitionNum", most)
            rows = read_typed_csv(spark, path, schema, whole_file_bytes=200)
            assert sorted((int(r.id), r.place) for r in rows.collect()) == [(n, places[n % 3]) for n in range(300)]
            assert rows.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        for name in (*settings, "spark.sql.files.maxPartitionNum"):
            spark.conf.unset(name)
