"""The end-to-end batch: load and validate raw tables, build the clean model, publish results.

Stages:

* ``load``: typed read of the nine raw tables, validation, and a staging copy
  of each (overwritten, so a rerun leaves one copy), followed by column
  statistics of the staged tables.
* ``clean``: the patched category lookup and the six cleaning views,
  registered by name with descriptions and written under the stage folder.
* ``publish``: the eleven result files, with the reused intermediate tables
  saved once.

Independent writes inside a stage (staging copies, view copies, saved tables,
result files) are submitted together, ``marketlens.publish.parallelism`` at a
time (``marketlens.plans.jobs``).

``run_refresh`` runs the stages so that a run stopped at any point and
started again ends with the same outputs as one uninterrupted run: each attempt
at a stage writes a new version of its outputs and marks it complete at the end
(``marketlens.sources.versions``), and only complete versions are read.
``refresh_from_files`` starts from raw CSV files, and ``strict_refresh`` replaces
nothing unless every table keeps its rules.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.config import DEFAULT_CONFIG, AnalysisConfig
from marketlens.operators import categories, cohorts, delivery, model as model_ops, quality, rfm, sellers, trend
from marketlens.operators.model import OrderModel
from marketlens.plans.common import load_model
from marketlens.plans.jobs import publish_parallelism, run_together
from marketlens.plans.reports import (
    COHORT_BASE_DESCRIPTION,
    RFM_SCORED_DESCRIPTION,
    SELLER_METRICS_DESCRIPTION,
    scored_people,
)
from marketlens.schemas import TABLE_NAMES, TABLES, VIEW_DESCRIPTIONS
from marketlens.sources.catalog import output_root, register_view, row_count, save_table
from marketlens.sources.results import result_lines, write_result_csv
from marketlens.sources.tables import MarketTables, csv_path, table_path
from marketlens.sources.versions import Files, latest_version, mark_complete, new_version

PUBLISHED = (
    "category_revenue",
    "review_by_ontime",
    "review_by_delay_bucket",
    "delivery_by_state",
    "rfm_segments",
    "seller_pareto",
    "top_sellers",
    "risk_sellers",
    "monthly_trend",
    "cohort_retention",
    "cohort_pivot",
)


# ---------------------------------------------------------------- load


def load_report(tables: dict[str, DataFrame], counted: dict[str, dict[str, int]]) -> DataFrame:
    """Per table: rows read and rows breaking the not-null, key and domain rules.

    ``counted`` holds what was counted per table while its rows were written.
    """
    return reduce(DataFrame.unionByName, [quality.load_summary(df, n, counted[n]) for n, df in tables.items()])


def stage_tables(tables: MarketTables, staging: str, strict: bool = False) -> DataFrame:
    """Typed read of the nine raw tables, validation, and a staging copy of each.

    With ``strict`` any rule violation raises before a staging table is
    written.  Staging keeps every row as read.  Column statistics of the
    staged tables are written to ``<staging>/_column_statistics``.  Returns the
    per-table report: rows and broken rules are counted as the rows are written,
    repeated keys over the staged copies.
    """
    spark, frames = tables.spark, tables.by_name()
    if strict:
        quality.raise_on_violations(quality.validate_tables(frames))

    def stage(name: str, df: DataFrame) -> dict[str, int]:
        counted = Observation()
        df.observe(counted, *quality.row_summary(name)).write.mode("overwrite").parquet(table_path(staging, name))
        return counted.get

    writes = {name: (lambda name=name, df=df: stage(name, df)) for name, df in frames.items()}
    counted = run_together(spark, writes, publish_parallelism(spark))
    staged = MarketTables.from_folder(spark, staging).by_name()
    quality.column_statistics(staged).write.mode("overwrite").parquet(f"{staging}/_column_statistics")
    return load_report(staged, counted)


def load_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load, validate and stage the nine raw tables as the current version under the output folder."""
    staging = new_version(f"{output_root(spark)}/staging")
    report = stage_tables(MarketTables.from_folder(spark, folder), staging)
    mark_complete(spark, staging)
    return report


# ---------------------------------------------------------------- clean


def register_model(model: OrderModel) -> dict[str, DataFrame]:
    """Register the six cleaning views by name, each with its description."""
    views = model.views()
    for name, df in views.items():
        register_view(df, name, VIEW_DESCRIPTIONS[name])
    return views


def clean_report(model: OrderModel) -> DataFrame:
    """Row counts of the six views plus the window, on-time and translation sanity checks."""
    views = model.views()
    counts = [row_count(df, "name", name) for name, df in views.items()]
    coverage = quality.window_coverage(model.orders_clean)
    on_time = delivery.on_time_rate(model.orders_clean)
    untranslated = model_ops.untranslated_product_rows(model.tables.products, model.translation)
    checks = [
        coverage.select(F.lit("in_window_orders").alias("name"), F.col("in_window_orders").alias("rows")),
        coverage.select(F.lit("out_window_orders").alias("name"), F.col("out_window_orders").alias("rows")),
        on_time.select(F.lit("on_time_orders").alias("name"), F.col("on_time").alias("rows")),
        on_time.select(F.lit("late_orders").alias("name"), F.col("late").alias("rows")),
        untranslated.select(
            F.lit("untranslated_product_rows").alias("name"), F.col("untranslated_categories").alias("rows")
        ),
    ]
    return reduce(DataFrame.unionByName, counts + checks).select("name", F.col("rows").cast("long"))


def build_clean_model(spark: SparkSession, folder: str) -> DataFrame:
    """Patch the lookup, register the six cleaning views and report their sizes and sanity checks."""
    model = load_model(spark, folder)
    register_model(model)
    return clean_report(model)


def write_clean_stage(model: OrderModel, out: str) -> None:
    """Write the patched lookup and the six cleaning views under ``out``.

    A view that others are built on is written before them, and they read its
    written rows instead of computing them again.  Writes that don't need each
    other run concurrently.
    """
    spark = model.tables.spark

    def write(model: OrderModel, *names: str) -> OrderModel:
        """Write some views; returns the model with its other views built on the written rows."""

        def save(name: str) -> DataFrame:
            path = table_path(out, "category_translation") if name == "translation" else f"{out}/views/{name}.parquet"
            views[name].write.mode("overwrite").parquet(path)
            return spark.read.schema(views[name].schema).parquet(path)

        views = {"translation": model.translation, **model.views()}
        saves = {name: (lambda name=name: save(name)) for name in names}
        return model.with_views(**run_together(spark, saves, publish_parallelism(spark)))

    model = write(model, "translation", "orders_clean", "payments_by_order")
    model = write(model, "order_lifecycle", "products_clean")
    write(model.with_views(order_items_only_lifecycle=model.order_lifecycle), "order_satisfaction", "geolocation_centroids")


def register_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Register the nine raw tables and six cleaning views with descriptions; list them with sizes."""
    model = load_model(spark, folder)
    listed = []
    for name, df in model.tables.by_name().items():
        register_view(df, name, TABLES[name].description)
        listed.append((name, "table", TABLES[name].description))
    for name, df in register_model(model).items():
        listed.append((name, "view", VIEW_DESCRIPTIONS[name]))
    sizes = [
        row_count(spark.table(name), "name", name).select(
            "name", F.lit(kind).alias("kind"), F.lit(text).alias("description"), "rows"
        )
        for name, kind, text in listed
    ]
    return reduce(DataFrame.unionByName, sizes)


# ---------------------------------------------------------------- publish


def save_intermediates(model: OrderModel, parallelism: int = 1, folder: str | None = None) -> dict[str, DataFrame]:
    """Save the scored RFM base, seller metrics and cohort base as tables in place of earlier copies.

    Their rows lie under ``folder``, or under the output folder if none is given.
    """
    metrics = sellers.seller_metrics(model.item_facts, model.tables.sellers)
    bases = {
        "rfm_scored": (lambda: scored_people(model), RFM_SCORED_DESCRIPTION),
        "seller_metrics": (lambda: metrics, SELLER_METRICS_DESCRIPTION),
        "cohort_base": (lambda: cohorts.cohort_base(model.orders_clean), COHORT_BASE_DESCRIPTION),
    }
    saves = {
        name: (lambda name=name, build=build, text=text: save_table(build(), name, text, folder))
        for name, (build, text) in bases.items()
    }
    return run_together(model.tables.spark, saves, parallelism)


def materialize_intermediates(spark: SparkSession, folder: str) -> DataFrame:
    """Save the three reused intermediate tables and report their row counts."""
    saved = save_intermediates(load_model(spark, folder), publish_parallelism(spark))
    return reduce(
        DataFrame.unionByName,
        [row_count(df, "table_name", name) for name, df in saved.items()],
    )


def published_results(model: OrderModel, saved: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eleven published results, built on the saved intermediate tables."""
    cfg = model.cfg
    satisfaction = model.order_satisfaction
    retention = cohorts.cohort_retention(saved["cohort_base"])
    return {
        "category_revenue": categories.category_revenue(model.item_facts, model.products_clean),
        "review_by_ontime": delivery.review_by_ontime(satisfaction),
        "review_by_delay_bucket": delivery.review_by_delay_bucket(satisfaction, cfg.delay_cap_days),
        "delivery_by_state": delivery.delivery_by_state(satisfaction),
        "rfm_segments": rfm.rfm_segments(saved["rfm_scored"]),
        "seller_pareto": sellers.seller_pareto(model.item_facts, None, cfg),
        "top_sellers": sellers.top_sellers(saved["seller_metrics"], cfg.top_sellers_limit),
        "risk_sellers": sellers.risk_sellers(saved["seller_metrics"], cfg.risk_limit, rounded=False, cfg=cfg),
        "monthly_trend": trend.monthly_trend(model.order_items_only_lifecycle, cfg),
        "cohort_retention": retention,
        "cohort_pivot": cohorts.cohort_pivot(retention, cfg.cohort_offsets),
    }


# What the published results and their saved bases read of an order and of an item line.
_ORDER_COLUMNS = (
    "order_id", "customer_unique_id", "customer_state", "order_status", "order_purchase_timestamp",
    "order_delivered_customer_date", "order_estimated_delivery_date", "purchase_month", "delay_days",
    "delivered_on_time", "in_analysis_window", "item_count", "gmv", "freight", "review_score",
)
_LINE_COLUMNS = (
    "order_id", "product_id", "seller_id", "price", "freight_value", "order_status", "review_score", "delivered_on_time",
)


def publish(model: OrderModel, out_dir: str, parallelism: int | None = None) -> DataFrame:
    """Write the eleven results as header files under ``out_dir``, one folder each.

    The orders and item lines that the results share are computed once and
    persisted, and the RFM, seller and cohort bases are saved as tables under
    ``<out_dir>/_tables`` first.  Independent saves and writes run concurrently,
    ``parallelism`` at a time (default: the ``marketlens.publish.parallelism``
    session setting).  Returns one row per report with the data rows written.
    """
    spark = model.tables.spark
    parallelism = publish_parallelism(spark) if parallelism is None else parallelism
    orders = model.order_satisfaction.select(*_ORDER_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    shared = model.with_views(order_satisfaction=orders, order_items_only_lifecycle=orders, orders_clean=orders)
    lines = shared.item_facts.select(*_LINE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    shared = shared.with_views(item_facts=lines)
    try:
        # Filled before the writes start together, or each would compute the rows for itself.
        orders.count()
        lines.count()
        saved = save_intermediates(shared, parallelism, f"{out_dir}/_tables")
        writes = {
            name: (lambda df=df, name=name: write_result_csv(df, f"{out_dir}/{name}"))
            for name, df in published_results(shared, saved).items()
        }
        written = list(run_together(spark, writes, parallelism).items())
    finally:
        lines.unpersist()
        orders.unpersist()
    return spark.createDataFrame(written, "report string, rows bigint")


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and write the eleven published results as the current version under the output folder."""
    out = new_version(f"{output_root(spark)}/results")
    report = publish(load_model(spark, folder), out)
    mark_complete(spark, out)
    return report


# ---------------------------------------------------------------- restartable refresh


STAGE_OUTPUTS = {"load": len(TABLE_NAMES), "clean": 1 + len(VIEW_DESCRIPTIONS), "publish": len(PUBLISHED)}


@dataclass(frozen=True)
class StageRun:
    """The complete version of a stage's outputs, and whether an earlier run had left it."""

    folder: str
    skipped: bool


def input_version(spark: SparkSession, paths: list[str], *settings: object) -> str:
    """A name for the state of some input files and for the settings they are used with."""
    state = [line for path in paths for line in Files(spark, path).described(path)]
    return hashlib.sha256("\n".join([*state, *map(repr, settings)]).encode()).hexdigest()[:16]


def refresh_stages(
    tables: MarketTables, root: str, label: str, cfg: AnalysisConfig = DEFAULT_CONFIG, strict: bool = False
) -> dict[str, StageRun]:
    """Run load, clean and publish into ``root``, except for stages that are complete under ``label``.

    After it the six cleaning views are registered over the written rows.
    """
    spark, runs = tables.spark, {}

    def run(stage: str, write: Callable[[str], object]) -> str:
        done = latest_version(spark, f"{root}/{stage}", label)
        folder = done or new_version(f"{root}/{stage}", label)
        if not done:
            write(folder)
            mark_complete(spark, folder)
        runs[stage] = StageRun(folder, done is not None)
        return folder

    staging = run("load", lambda out: stage_tables(tables, out, strict))
    staged = MarketTables.from_folder(spark, staging)
    clean = run("clean", lambda out: write_clean_stage(OrderModel(staged, cfg), out))

    views = {name: spark.read.parquet(f"{clean}/views/{name}.parquet") for name in VIEW_DESCRIPTIONS}
    translation = spark.read.parquet(table_path(clean, "category_translation"))
    model = OrderModel(staged, cfg).with_views(
        translation=translation, products_clean=views["products_clean"], orders_clean=views["orders_clean"]
    )
    run("publish", lambda out: publish(model, out))
    for name, df in views.items():
        register_view(df, name, VIEW_DESCRIPTIONS[name])
    return runs


def run_refresh(
    spark: SparkSession, folder: str, root: str, cfg: AnalysisConfig = DEFAULT_CONFIG, strict: bool = False
) -> DataFrame:
    """Run load, clean and publish into ``root``, skipping stages completed by an earlier attempt.

    A stage is skipped only if it was completed for the same input files and
    settings; changed tables or another analysis window are computed anew.  With
    ``strict`` any broken table rule stops the refresh before it writes.  Returns
    one row per stage: status ``done`` or ``skipped`` and the number of outputs
    it leaves.
    """
    label = input_version(spark, [table_path(folder, name) for name in TABLE_NAMES], cfg, strict)
    runs = refresh_stages(MarketTables.from_folder(spark, folder), root, label, cfg, strict)
    statuses = [(stage, "skipped" if run.skipped else "done", STAGE_OUTPUTS[stage]) for stage, run in runs.items()]
    return spark.createDataFrame(statuses, "stage string, status string, outputs bigint")


def refresh_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Restartable end-to-end refresh under the output folder."""
    return run_refresh(spark, folder, f"{output_root(spark)}/refresh")


def published_lines(spark: SparkSession, results: str) -> DataFrame:
    """Every data record of the eleven result files under a folder: ``report``, ``line_no`` and ``line``."""
    parts = [result_lines(spark, f"{results}/{name}").select(F.lit(name).alias("report"), "line_no", "line") for name in PUBLISHED]
    return reduce(DataFrame.unionByName, parts)


def refresh_from_files(spark: SparkSession, folder: str, root: str, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """From the nine raw CSV files ``<folder>/<table>.csv`` to the eleven result files, in one restartable run.

    A value that does not fit its column's type stops the run before anything
    counts as loaded, and earlier results stay current.  Returns the records of the
    result files (see ``published_lines``).
    """
    label = input_version(spark, [csv_path(folder, name) for name in TABLE_NAMES], cfg)
    runs = refresh_stages(MarketTables.from_csv_folder(spark, folder), root, label, cfg)
    return published_lines(spark, runs["publish"].folder)


def refresh_if_valid(tables: MarketTables, root: str, cfg: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish from the nine tables if all of them keep their rules; otherwise change nothing and name the broken rules.

    Returns either one row per broken rule (``<table>.<rule>``, ``violated``, its
    violations) or one per result (its name, ``published``, its data rows).
    """
    spark, schema = tables.spark, "name string, status string, rows bigint"
    broken = quality.validate_tables(tables.by_name()).where("violations > 0")
    refused = broken.select(F.concat_ws(".", "table_name", "rule"), F.lit("violated"), "violations").collect()
    if refused:
        return spark.createDataFrame(refused, schema)
    runs = refresh_stages(tables, root, uuid.uuid4().hex, cfg)
    lines = published_lines(spark, runs["publish"].folder).groupBy("report").count().collect()
    rows = {name: 0 for name in PUBLISHED} | {line["report"]: line["count"] for line in lines}
    return spark.createDataFrame([(name, "published", count) for name, count in rows.items()], schema)


def strict_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the outputs under the output folder, unless a raw table breaks one of its rules."""
    return refresh_if_valid(MarketTables.from_folder(spark, folder), f"{output_root(spark)}/refresh")


# ---------------------------------------------------------------- statements for checking


def _load_sql(name: str) -> str:
    spec = TABLES[name]
    nulls = " OR ".join(f"{c} IS NULL" for c in spec.required) or "false"
    domain = " OR ".join(f"coalesce({p}, false)" for _, p in spec.domain) or "false"
    if spec.key:
        any_null = " OR ".join(f"{k} IS NULL" for k in spec.key)
        cols = ", ".join(spec.key)
        keys = (
            f"(SELECT count(*) FROM {name}) - "
            f"(SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {name} WHERE NOT ({any_null})))"
        )
    else:
        keys = "0"
    return (
        f"SELECT '{name}' AS table_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE {nulls}) AS null_violations, "
        f"CAST(({keys}) AS BIGINT) AS key_violations, "
        f"count(*) FILTER (WHERE {domain}) AS domain_violations FROM {name}"
    )


# Per raw table: rows read and rows breaking the not-null, key and domain rules.
LOAD_RAW_TABLES_SQL = "\nUNION ALL\n".join(_load_sql(n) for n in TABLE_NAMES)


def _clean_sql() -> str:
    from marketlens.plans.quality import VIEW_ROW_COUNTS_SQL

    return f"""
WITH view_counts AS ({VIEW_ROW_COUNTS_SQL}),
checks AS ({quality_checks_sql()})
SELECT view AS name, count AS rows FROM view_counts
UNION ALL SELECT name, rows FROM checks"""


def quality_checks_sql() -> str:
    from marketlens.plans.common import with_model

    return with_model(
        """
SELECT 'in_window_orders' AS name, count(*) FILTER (WHERE in_analysis_window) AS rows FROM orders_clean
UNION ALL SELECT 'out_window_orders', count(*) FILTER (WHERE NOT in_analysis_window) FROM orders_clean
UNION ALL SELECT 'on_time_orders', count(*) FILTER (WHERE order_status = 'delivered' AND delivered_on_time)
    FROM orders_clean
UNION ALL SELECT 'late_orders', count(*) FILTER (WHERE order_status = 'delivered' AND NOT delivered_on_time)
    FROM orders_clean
UNION ALL SELECT 'untranslated_product_rows', count(*) FROM products p
    WHERE p.product_category_name IS NOT NULL
      AND p.product_category_name NOT IN (SELECT product_category_name FROM translation_patched)"""
    )


# Sizes of the six cleaning views and the four sanity checks.
BUILD_CLEAN_MODEL_SQL = _clean_sql()


def _published_sql() -> str:
    from marketlens.plans.reports import REPORT_SQL, _count_sql

    return "\nUNION ALL\n".join(_count_sql("report", n, REPORT_SQL[n]) for n in PUBLISHED)


# Data rows of each of the eleven published result files.
PUBLISH_REPORTS_SQL = _published_sql()


def _strict_refresh_sql() -> str:
    from marketlens.plans.quality import VALIDATE_RAW_TABLES_SQL

    return f"""
WITH broken AS (SELECT * FROM ({VALIDATE_RAW_TABLES_SQL}) WHERE violations > 0)
SELECT table_name || '.' || rule AS name, 'violated' AS status, violations AS rows FROM broken
UNION ALL
SELECT report, 'published', rows FROM ({PUBLISH_REPORTS_SQL}) WHERE NOT EXISTS (SELECT * FROM broken)"""


# Broken table rules if there are any, otherwise the data rows of the published results.
STRICT_REFRESH_SQL = _strict_refresh_sql()


def _intermediates_sql() -> str:
    from marketlens.plans.reports import REPORT_SQL, _count_sql

    names = {"rfm_scored": "rfm_scores", "seller_metrics": "seller_metrics", "cohort_base": "cohort_base"}
    return "\nUNION ALL\n".join(_count_sql("table_name", t, REPORT_SQL[q]) for t, q in names.items())


# Rows of the three saved intermediate tables.
MATERIALIZE_INTERMEDIATES_SQL = _intermediates_sql()
