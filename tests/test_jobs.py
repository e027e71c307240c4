"""Jobs that write: published results, saved tables and the restartable refresh."""

from __future__ import annotations

import dataclasses
import os
import shutil

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from marketlens.config import DEFAULT_CONFIG
from marketlens.operators.model import SATISFACTION_COLUMNS, OrderModel
from marketlens.operators.quality import ValidationError
from marketlens.plans import jobs, pipeline, reports
from marketlens.plans.common import load_model
from marketlens.sources.catalog import save_table
from marketlens.sources.tables import read_table
from marketlens.sources.versions import latest_version
from tests.builders import T, customer, item, make_tables, order, payment, product, review, write_tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def small(spark):
    return os.path.join(data_root(), "sf0.001")


def _files(folder):
    out = {}
    for name in sorted(os.listdir(folder)):
        path = os.path.join(folder, name)
        if os.path.isdir(path):
            parts = [p for p in os.listdir(path) if p.startswith("part-")]
            if parts:
                with open(os.path.join(path, parts[0]), encoding="utf-8") as handle:
                    out[name] = handle.read()
    return out


def copy_tables(source: str, folder: str, only: str = "", without: str | None = None) -> None:
    """Copy the contents of tables, but not their file modes, so that copies of read-only tables can be replaced."""
    for place, _, names in os.walk(source):
        target = os.path.join(folder, os.path.relpath(place, source))
        os.makedirs(target, exist_ok=True)
        for name in names:
            if name.startswith(only) and not (without and name.startswith(without)):
                shutil.copyfile(os.path.join(place, name), os.path.join(target, name))


def test_publish_writes_eleven_files_with_headers(spark, small, scratch_dir):
    report = {r.report: r.rows for r in pipeline.publish(load_model(spark, small), scratch_dir).collect()}
    assert set(report) == set(pipeline.PUBLISHED)
    files = _files(scratch_dir)
    assert set(files) == set(pipeline.PUBLISHED)
    assert files["monthly_trend"].splitlines()[0].startswith("month,in_window,order_count")
    assert report["review_by_ontime"] == 2
    first = _files(scratch_dir)
    pipeline.publish(load_model(spark, small), scratch_dir)
    assert _files(scratch_dir) == first


@pytest.fixture
def sources(monkeypatch):
    """Per written Parquet dataset, filled as it is written: the datasets its rows are read from."""
    found, write = {}, DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        found[os.path.basename(path)] = {file.split("/")[-2].removesuffix(".parquet") for file in self._df.inputFiles()}
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    return found


def odd_rows() -> dict[str, list[dict]]:
    """Made-up tables with repeated rows, missing values and rows without a partner."""
    return {
        "market_orders": [order("o1", T(2017, 3, 1), delivered=T(2017, 3, 5))] * 2
        + [order("o2", T(2017, 4, 2)), order("o3", T(2019, 1, 1), "nobody"), order("o4", T(2018, 1, 1), status=None)],
        "customers": [customer("c-o1", "ann"), customer("c-o2", "bob", None), customer("c-o4", "ann", "")],
        "products": [product("p1"), product("p2", None), product("p3", "pc_gamer"), product("p4", "no_such_category")],
        "order_items": [item("o1", 1, "10.00"), item("o1", 2, "5.50", "s2"), item("o9", 1, "1.00")],
        "order_payments": [payment("o1", 1, "voucher", "10.00")] * 2 + [payment("o4", 1, "not_defined", "0.00")],
        "order_reviews": [review("r1", "o1", 2, T(2017, 3, 6)), review("r2", "o1", 5, T(2017, 3, 7)), review("r3", "o2", 9, T(2017, 5, 1))],
        "geolocation": [],
    }


def test_clean_views_are_built_on_written_ones(spark, scratch_dir, sources):
    folder, out = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "clean")
    tables = make_tables(spark, **odd_rows())
    write_tables(spark, folder, **odd_rows(), category_translation=[])
    model = load_model(spark, folder)
    pipeline.write_clean_stage(model, out)
    assert sources["order_lifecycle.parquet"] == {"orders_clean", "payments_by_order", "order_items"}
    assert sources["order_satisfaction.parquet"] == {"order_lifecycle", "order_reviews"}
    assert sources["products_clean.parquet"] == {"category_translation", "products"}

    # The written rows are those of the views that are computed from the tables alone.
    for name, expected in OrderModel(tables.replace(category_translation=model.tables.category_translation)).views().items():
        written = spark.read.parquet(f"{out}/views/{name}.parquet")
        assert written.columns == expected.columns
        assert sorted(map(repr, written.collect())) == sorted(map(repr, expected.collect())), name


def test_refresh_resumes_after_a_stop(spark, small, scratch_dir, monkeypatch):
    root = os.path.join(scratch_dir, "refresh")
    real_publish = pipeline.publish

    def stopped(*args, **kwargs):
        raise KeyboardInterrupt("stopped during publish")

    monkeypatch.setattr(pipeline, "publish", stopped)
    with pytest.raises(KeyboardInterrupt):
        pipeline.run_refresh(spark, small, root)
    assert latest_version(spark, f"{root}/load")
    assert not latest_version(spark, f"{root}/publish")

    monkeypatch.setattr(pipeline, "publish", real_publish)
    statuses = {r.stage: (r.status, r.outputs) for r in pipeline.run_refresh(spark, small, root).collect()}
    assert statuses == {"load": ("skipped", 9), "clean": ("skipped", 7), "publish": ("done", 11)}

    clean_root = os.path.join(scratch_dir, "uninterrupted")
    pipeline.run_refresh(spark, small, clean_root)
    published = [latest_version(spark, f"{r}/publish").removeprefix("file:") for r in (root, clean_root)]
    assert _files(published[0]) == _files(published[1]) != {}
    assert spark.table("order_satisfaction").columns == list(SATISFACTION_COLUMNS)
    again = {r.stage: r.status for r in pipeline.run_refresh(spark, small, root).collect()}
    assert set(again.values()) == {"skipped"}


def test_refresh_notices_changed_tables_and_settings(spark, small, scratch_dir):
    folder, root = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "refresh")
    copy_tables(small, folder)
    pipeline.run_refresh(spark, folder, root)
    narrow = dataclasses.replace(DEFAULT_CONFIG, risk_limit=1)
    assert {r.status for r in pipeline.run_refresh(spark, folder, root, narrow).collect()} == {"done"}
    copy_tables(os.path.join(data_root(), "sf0.01"), folder, only="market_orders")
    assert {r.status for r in pipeline.run_refresh(spark, folder, root).collect()} == {"done"}


def test_strict_refresh_writes_nothing_from_tables_that_break_their_rules(spark, small, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    copy_tables(small, folder, without="order_reviews")
    reviews = spark.read.parquet(os.path.join(small, "order_reviews.parquet")).withColumn("review_score", F.lit(9))
    reviews.write.parquet(os.path.join(folder, "order_reviews.parquet"))
    with pytest.raises(ValidationError):
        pipeline.run_refresh(spark, folder, os.path.join(scratch_dir, "strict"), strict=True)
    assert not os.path.exists(os.path.join(scratch_dir, "strict"))


def test_a_new_session_replaces_a_saved_table(spark):
    save_table(spark.range(3), "replaced_table")
    spark.sql("DROP TABLE replaced_table")  # the folder stays, as it does for a catalog that has forgotten the table
    assert save_table(spark.range(5), "replaced_table").count() == 5


def test_a_reader_keeps_its_rows_while_the_table_is_saved_again(spark):
    early = save_table(spark.range(3), "shared_table")
    by_name = spark.table("shared_table")
    late = save_table(spark.range(5), "shared_table")
    save_table(spark.range(2).selectExpr("id", "'new' AS extra"), "shared_table", "With another column.")
    assert [df.count() for df in (early, by_name, late, spark.table("shared_table"))] == [3, 3, 5, 2]
    assert spark.table("shared_table").columns == ["id", "extra"]


def test_a_missing_column_stops_the_load(spark, small, scratch_dir):
    customers = spark.read.parquet(os.path.join(small, "customers.parquet"))
    customers.drop("customer_city").write.parquet(os.path.join(scratch_dir, "customers.parquet"))
    with pytest.raises(ValueError, match="customer_city"):
        read_table(spark, scratch_dir, "customers")


def test_export_lines_match_trend(spark, small, scratch_dir):
    lines = reports.export_monthly_trend(load_model(spark, small), scratch_dir).collect()
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    assert lines[0].line.split(",")[1] in ("t", "f")


def test_rfm_report_reads_the_saved_table(spark, small, scratch_dir):
    segments = reports.write_rfm_report(load_model(spark, small), scratch_dir)
    assert "rfm_scored" in [t.name for t in spark.catalog.listTables()]
    assert segments.count() == len(_files(scratch_dir)["rfm_segments"].splitlines()) - 1


def test_concurrent_publish_writes_the_same_files_as_serial(spark, small, scratch_dir):
    serial = os.path.join(scratch_dir, "serial")
    together = os.path.join(scratch_dir, "together")
    pipeline.publish(load_model(spark, small), serial, parallelism=1)
    pipeline.publish(load_model(spark, small), together, parallelism=6)
    assert _files(serial) == _files(together)
    assert len(_files(together)) == len(pipeline.PUBLISHED)


def test_run_together_keeps_order_and_raises_a_failure(spark):
    work = {name: (lambda n=n: spark.range(n).count()) for n, name in enumerate("abcde", start=1)}
    assert list(jobs.run_together(spark, work, 3).items()) == [("a", 1), ("b", 2), ("c", 3), ("d", 4), ("e", 5)]

    def broken():
        raise ValueError("bad job")

    with pytest.raises(ValueError, match="bad job"):
        jobs.run_together(spark, {"ok": lambda: spark.range(3).count(), "bad": broken}, 2)
