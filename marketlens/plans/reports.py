"""Report jobs: compute a family of results once and write them as result files.

Each job takes an output folder; the ``(spark, folder)`` forms write a new version
of the job's outputs under ``marketlens.sources.catalog.output_root``.  Shared
inputs are computed once per job: the order model is persisted, and the reused
intermediate tables (seller metrics, scored RFM base, cohort base) are saved as
tables and read back, which also cuts their lineage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import categories, cohorts, delivery, rfm, sellers, trend
from marketlens.operators.model import OrderModel
from marketlens.operators.model import patch_category_translation as patch_lookup
from marketlens.plans.common import load_model
from marketlens.plans.jobs import publish_parallelism, run_together
from marketlens.sources.catalog import output_root, row_count, save_table
from marketlens.sources.results import read_result_csv, result_lines, write_result_csv
from marketlens.sources.tables import read_table, table_path
from marketlens.sources.versions import mark_complete, new_version

SELLER_METRICS_DESCRIPTION = "Per known seller: volume, value, service rates and raw counts."
RFM_SCORED_DESCRIPTION = "Per person: recency, frequency and value with quintile scores and segment."
COHORT_BASE_DESCRIPTION = "Per in-window order: the person's cohort month and month offset."


@contextmanager
def computed_once(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` persisted and filled, so that jobs that start together don't each compute it; released at the end."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept.count()
        yield kept
    finally:
        kept.unpersist()


def as_new_version(spark: SparkSession, job: str, write: Callable[[str], DataFrame]) -> DataFrame:
    """Let a job write a new version of its outputs and make it the current one."""
    out = new_version(f"{output_root(spark)}/{job}")
    report = write(out)
    mark_complete(spark, out)
    return report


def _write_all(spark: SparkSession, outputs: dict[str, DataFrame], out_dir: str, label: str) -> DataFrame:
    """Write each result to ``out_dir/<name>`` and return one row per file: name and data rows.

    The writes are independent jobs and run concurrently (``publish_parallelism``).
    """
    writes = {
        name: (lambda df=df, name=name: write_result_csv(df, f"{out_dir}/{name}")) for name, df in outputs.items()
    }
    written = list(run_together(spark, writes, publish_parallelism(spark)).items())
    return spark.createDataFrame(written, f"{label} string, rows bigint")


def write_seller_report(model: OrderModel, out_dir: str) -> DataFrame:
    """Save seller metrics as table ``seller_metrics``; write the Pareto, top-seller and risk files."""
    columns = ["order_id", "seller_id", "price", "freight_value", "order_status", "review_score", "delivered_on_time"]
    with computed_once(model.item_facts.select(*columns)) as lines:
        metrics = sellers.seller_metrics(lines, model.tables.sellers)
        saved = save_table(metrics, "seller_metrics", SELLER_METRICS_DESCRIPTION)
        outputs = {
            "seller_pareto": sellers.seller_pareto(lines, None, model.cfg),
            "top_sellers": sellers.top_sellers(saved, model.cfg.top_sellers_limit),
            "risk_sellers": sellers.risk_sellers(saved, model.cfg.risk_limit, rounded=False, cfg=model.cfg),
        }
        files = _write_all(model.tables.spark, outputs, out_dir, "name")
    return row_count(saved, "name", "seller_metrics").unionByName(files)


def write_category_report(model: OrderModel, out_dir: str) -> DataFrame:
    """Write the category economics and its top-15 view (the lookup patch is applied first).

    The per-category table (one row per category) is persisted so that both
    files come from one pass over the item lines.
    """
    with computed_once(categories.category_revenue(model.item_facts, model.products_clean)) as revenue:
        outputs = {
            "category_revenue": revenue,
            "top_categories": categories.top_categories(revenue, model.cfg.top_categories_limit),
        }
        return _write_all(model.tables.spark, outputs, out_dir, "name")


def write_delivery_report(model: OrderModel, out_dir: str) -> DataFrame:
    """Write the three delivery-versus-satisfaction results from one persisted order model."""
    columns = [
        "customer_state", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
        "order_estimated_delivery_date", "delay_days", "delivered_on_time", "in_analysis_window", "review_score",
    ]
    with computed_once(model.order_satisfaction.select(*columns)) as shared:
        outputs = {
            "review_by_ontime": delivery.review_by_ontime(shared),
            "review_by_delay_bucket": delivery.review_by_delay_bucket(shared, model.cfg.delay_cap_days),
            "delivery_by_state": delivery.delivery_by_state(shared),
        }
        return _write_all(model.tables.spark, outputs, out_dir, "report")


def scored_people(model: OrderModel) -> DataFrame:
    """The scored RFM base with the published columns."""
    base = rfm.rfm_base(model.order_satisfaction)
    return rfm.rfm_scores(base, model.cfg.rfm_tiles).select(*rfm.SCORE_COLUMNS)


def write_rfm_report(model: OrderModel, out_dir: str) -> DataFrame:
    """Save the scored base as table ``rfm_scored``; write the segment summary from the saved table."""
    saved = save_table(scored_people(model), "rfm_scored", RFM_SCORED_DESCRIPTION)
    segments = rfm.rfm_segments(saved)
    write_result_csv(segments, f"{out_dir}/rfm_segments")
    return segments


def write_cohort_report(model: OrderModel, out_dir: str) -> DataFrame:
    """Save table ``cohort_base``; write the long and pivoted retention files from it."""
    spark = model.tables.spark
    saved = save_table(cohorts.cohort_base(model.orders_clean), "cohort_base", COHORT_BASE_DESCRIPTION)
    retention = cohorts.cohort_retention(saved)
    outputs = {
        "cohort_retention": retention,
        "cohort_pivot": cohorts.cohort_pivot(retention, model.cfg.cohort_offsets),
    }
    files = _write_all(spark, outputs, out_dir, "name")
    return row_count(saved, "name", "cohort_base").unionByName(files)


def export_monthly_trend(model: OrderModel, out_dir: str) -> DataFrame:
    """Write the monthly trend as a result file and return its data lines as text."""
    spark = model.tables.spark
    path = f"{out_dir}/monthly_trend"
    write_result_csv(trend.monthly_trend(model.order_items_only_lifecycle, model.cfg), path)
    return result_lines(spark, path)


def seller_report(spark: SparkSession, folder: str) -> DataFrame:
    """Seller metrics saved once; Pareto, top-seller and risk files written from them."""
    return as_new_version(spark, "seller_report", lambda out: write_seller_report(load_model(spark, folder), out))


def category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Category economics and its top-15 view written as result files."""
    return as_new_version(spark, "category_report", lambda out: write_category_report(load_model(spark, folder), out))


def delivery_satisfaction_report(spark: SparkSession, folder: str) -> DataFrame:
    """The three delivery-versus-satisfaction results written from one shared order model."""
    return as_new_version(spark, "delivery_report", lambda out: write_delivery_report(load_model(spark, folder), out))


def rfm_report(spark: SparkSession, folder: str) -> DataFrame:
    """People scored once and saved; the segment summary written and returned."""
    return as_new_version(spark, "rfm_report", lambda out: write_rfm_report(load_model(spark, folder), out))


def cohort_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort base saved once; long and pivoted retention written."""
    return as_new_version(spark, "cohort_report", lambda out: write_cohort_report(load_model(spark, folder), out))


def export_result_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly trend exported as a result file, returned as its numbered data lines."""
    return as_new_version(spark, "exports", lambda out: export_monthly_trend(load_model(spark, folder), out))


def load_result_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The exported monthly trend read back with inferred column types."""

    def export_and_load(out: str) -> DataFrame:
        export_monthly_trend(load_model(spark, folder), out)
        return read_result_csv(spark, f"{out}/monthly_trend", infer=True)

    return as_new_version(spark, "exports", export_and_load)


def patch_category_translation(spark: SparkSession, folder: str) -> DataFrame:
    """Write the patched category lookup in place of an earlier copy and return it as written."""

    def write(out: str) -> DataFrame:
        path = table_path(out, "category_translation")
        patch_lookup(read_table(spark, folder, "category_translation")).write.parquet(path)
        return spark.read.parquet(path)

    return as_new_version(spark, "lookup", write)


def _count_sql(label: str, name: str, sql: str, column: str = "rows") -> str:
    return f"SELECT '{name}' AS {label}, (SELECT count(*) FROM ({sql})) AS {column}"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _report_sqls():
    from marketlens.plans import categories as cat_plans
    from marketlens.plans import cohorts as cohort_plans
    from marketlens.plans import delivery as delivery_plans
    from marketlens.plans import rfm as rfm_plans
    from marketlens.plans import sellers as seller_plans
    from marketlens.plans import trend as trend_plans

    return {
        "category_revenue": cat_plans.CATEGORY_REVENUE_SQL,
        "top_categories": cat_plans.TOP_CATEGORIES_SQL,
        "review_by_ontime": delivery_plans.REVIEW_BY_ONTIME_SQL,
        "review_by_delay_bucket": delivery_plans.REVIEW_BY_DELAY_BUCKET_SQL,
        "delivery_by_state": delivery_plans.DELIVERY_BY_STATE_SQL,
        "rfm_scores": rfm_plans.RFM_SCORES_SQL,
        "rfm_segments": rfm_plans.RFM_SEGMENTS_SQL,
        "seller_metrics": seller_plans.SELLER_METRICS_SQL,
        "seller_pareto": seller_plans.SELLER_PARETO_SQL,
        "top_sellers": seller_plans.TOP_SELLERS_SQL,
        "risk_sellers": seller_plans.RISK_SELLERS_SQL,
        "monthly_trend": trend_plans.MONTHLY_TREND_SQL,
        "cohort_base": cohort_plans.COHORT_BASE_SQL,
        "cohort_retention": cohort_plans.COHORT_RETENTION_SQL,
        "cohort_pivot": cohort_plans.COHORT_PIVOT_SQL,
    }


REPORT_SQL = _report_sqls()

# Rows of the saved seller table and of the three seller result files.
SELLER_REPORT_SQL = _union(
    [_count_sql("name", n, REPORT_SQL[n]) for n in ("seller_metrics", "seller_pareto", "top_sellers", "risk_sellers")]
)

# Rows of the two category result files.
CATEGORY_REPORT_SQL = _union([_count_sql("name", n, REPORT_SQL[n]) for n in ("category_revenue", "top_categories")])

# Rows of the three delivery result files.
DELIVERY_SATISFACTION_REPORT_SQL = _union(
    [_count_sql("report", n, REPORT_SQL[n]) for n in ("review_by_ontime", "review_by_delay_bucket", "delivery_by_state")]
)

# The segment summary written from the saved scores.
RFM_REPORT_SQL = REPORT_SQL["rfm_segments"]

# Rows of the saved cohort base and of the two retention files.
COHORT_REPORT_SQL = _union(
    [_count_sql("name", n, REPORT_SQL[n]) for n in ("cohort_base", "cohort_retention", "cohort_pivot")]
)


def _csv_field(expr: str) -> str:
    return f"coalesce(CAST({expr} AS VARCHAR), '')"


# The monthly trend as the exact text lines of its result file.
EXPORT_RESULT_CSV_SQL = f"""
SELECT row_number() OVER (ORDER BY month) AS line_no,
       concat_ws(',', month, CASE WHEN in_window THEN 't' ELSE 'f' END,
                 {', '.join(_csv_field(c) for c in ('order_count', 'unique_customers', 'items_sold', 'gmv_brl', 'freight_brl', 'revenue_with_freight_brl', 'aov_brl', 'freight_pct_of_gmv', 'mom_gmv_growth_pct'))}) AS line
FROM ({REPORT_SQL['monthly_trend']}) ORDER BY line_no"""


def _patch_sql() -> str:
    from marketlens.plans.common import with_model

    return with_model("SELECT * FROM translation_patched")


# The patched lookup: every source row plus the patch rows it lacks.
PATCH_CATEGORY_TRANSLATION_SQL = _patch_sql()
