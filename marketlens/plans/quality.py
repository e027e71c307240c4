"""Validation and profiling queries over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.exprs import sql_ratio as r
from marketlens.operators import links
from marketlens.operators import quality as ops
from marketlens.operators.model import payment_reconciliation as reconcile_payments
from marketlens.plans.common import load_model, with_model
from marketlens.schemas import TABLE_NAMES, TABLES
from marketlens.sources.tables import MarketTables, read_table

_DOMAIN_TABLES = ("order_reviews", "customers", "sellers", "geolocation")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the required columns of the orders table."""
    return ops.check_not_null(read_table(spark, folder, "market_orders"), "market_orders")


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated or NULL (order_id, payment_sequential) keys of the payments table."""
    return ops.check_primary_key(read_table(spark, folder, "order_payments"), "order_payments")


def check_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Review scores outside 1..5 and states longer than two characters."""
    from functools import reduce

    parts = [ops.check_domain(read_table(spark, folder, t), t) for t in _DOMAIN_TABLES]
    return reduce(DataFrame.unionByName, parts)


def validate_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every not-null, primary-key and domain rule of the nine tables, zero counts included."""
    return ops.validate_tables(MarketTables.from_folder(spark, folder).by_name())


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each raw table, ordered by name."""
    return ops.table_row_counts(MarketTables.from_folder(spark, folder).by_name())


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table: rows, columns and columns holding NULLs."""
    return ops.table_profile(MarketTables.from_folder(spark, folder).by_name())


def collect_table_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table and column: rows, NULLs and exact distinct values."""
    return ops.column_statistics(MarketTables.from_folder(spark, folder).by_name())


def view_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each of the six cleaning views."""
    return ops.view_row_counts(load_model(spark, folder).views())


def window_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned orders inside and outside the analysis window."""
    return ops.window_coverage(load_model(spark, folder).orders_clean)


def repeat_customer_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyer records and people, and the share of people with several records."""
    return ops.repeat_customer_rate(read_table(spark, folder, "customers"))


def orphan_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per link between raw tables: rows without a partner, and the item value that joins would drop."""
    return links.orphan_audit(MarketTables.from_folder(spark, folder).by_name())


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose payments don't match their items plus freight."""
    model = load_model(spark, folder)
    return reconcile_payments(model.tables.orders, model.tables.order_items, model.payments_by_order)


def _rule_sql(table: str, rule: str, violating: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, "
        f"CAST(count(*) FILTER (WHERE {violating}) AS BIGINT) AS violations FROM {table}"
    )


def _key_sql(table: str) -> str:
    key = TABLES[table].key
    any_null = " OR ".join(f"{k} IS NULL" for k in key)
    cols = ", ".join(key)
    return (
        f"SELECT '{table}' AS table_name, 'primary_key' AS rule, CAST("
        f"(SELECT count(*) FROM {table} WHERE {any_null}) + "
        f"(SELECT count(*) FROM {table} WHERE NOT ({any_null})) - "
        f"(SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table} WHERE NOT ({any_null}))) "
        f"AS BIGINT) AS violations"
    )


def _domain_sql(table: str) -> list[str]:
    return [_rule_sql(table, name, f"coalesce({pred}, false)") for name, pred in TABLES[table].domain]


# NULL counts of the required order columns.
CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    _rule_sql("market_orders", f"not_null:{col}", f"{col} IS NULL") for col in TABLES["market_orders"].required
)

# Repeated or NULL payment keys; exact repeated rows count.
CHECK_PRIMARY_KEY_SQL = _key_sql("order_payments")

# Scores outside 1..5 and states longer than two characters; NULL passes.
CHECK_DOMAIN_SQL = "\nUNION ALL\n".join(q for t in _DOMAIN_TABLES for q in _domain_sql(t))


def _validate_sql() -> str:
    parts = []
    for name in TABLE_NAMES:
        spec = TABLES[name]
        parts += [_rule_sql(name, f"not_null:{c}", f"{c} IS NULL") for c in spec.required]
        parts += _domain_sql(name)
        if spec.key:
            parts.append(_key_sql(name))
    return "\nUNION ALL\n".join(parts)


# Every rule of every raw table.
VALIDATE_RAW_TABLES_SQL = _validate_sql()

TABLE_ROW_COUNTS_SQL = (
    "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in TABLE_NAMES)
    + "\nORDER BY table_name"
)


def _profile_sql(table: str) -> str:
    cols = TABLES[table].columns
    null_cols = " + ".join(f"CASE WHEN count({c}) < count(*) THEN 1 ELSE 0 END" for c in cols)
    return (
        f"SELECT '{table}' AS table_name, count(*) AS rows, CAST({len(cols)} AS INTEGER) AS cols, "
        f"CAST({null_cols} AS INTEGER) AS null_cols FROM {table}"
    )


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t) for t in TABLE_NAMES)

COLLECT_TABLE_STATISTICS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(DISTINCT {c}) AS distinct_values FROM {t}"
    for t in TABLE_NAMES
    for c in TABLES[t].columns
)

VIEW_ROW_COUNTS_SQL = with_model(
    """
SELECT 'products_clean' AS view, count(*) AS count FROM products_clean
UNION ALL SELECT 'geolocation_centroids', count(DISTINCT geolocation_zip_code_prefix)
    + CASE WHEN count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) > 0 THEN 1 ELSE 0 END
    FROM geolocation
UNION ALL SELECT 'payments_by_order', count(*) FROM payments_by_order
UNION ALL SELECT 'orders_clean', count(*) FROM orders_clean
UNION ALL SELECT 'order_lifecycle', count(*) FROM order_lifecycle
UNION ALL SELECT 'order_satisfaction', count(*) FROM order_satisfaction"""
)

WINDOW_COVERAGE_SQL = with_model(
    """
SELECT count(*) FILTER (WHERE in_analysis_window) AS in_window_orders,
       count(*) FILTER (WHERE NOT in_analysis_window) AS out_window_orders
FROM orders_clean"""
)

REPEAT_CUSTOMER_RATE_SQL = f"""
WITH people AS (SELECT customer_unique_id, count(*) AS n FROM customers GROUP BY 1),
counts AS (
    SELECT (SELECT count(DISTINCT customer_id) FROM customers) AS customer_ids,
           count(*) AS unique_customers, count(*) FILTER (WHERE n > 1) AS repeat_customers
    FROM people
)
SELECT customer_ids, unique_customers, repeat_customers,
       {r('100 * repeat_customers', 'unique_customers', 2)} AS repeat_pct
FROM counts"""


def _link_sql(key: str, table: str, partner: str) -> str:
    own, other = links.KEYS[key][table], links.KEYS[key][partner]
    value = "coalesce(sum(f.price), 0)" if table == "order_items" else "max(NULL)"
    orphans = f"FROM {table} f WHERE NOT EXISTS (SELECT 1 FROM {partner} t WHERE t.{other} = f.{own})"
    return (
        f"SELECT '{table}' AS from_table, '{own}' AS from_column, '{partner}' AS to_table, "
        f"(SELECT count(*) FROM {table}) AS total_rows, (SELECT count(*) {orphans}) AS orphan_rows, "
        f"(SELECT count(DISTINCT f.{own}) {orphans}) AS orphan_keys, "
        f"CAST((SELECT {value} {orphans}) AS DECIMAL(20,2)) AS orphan_gmv_brl"
    )


# Each link checked for itself, by searching the partner table for every row.
ORPHAN_AUDIT_SQL = "\nUNION ALL\n".join(_link_sql(*link) for link in links.LINKS)

# Items and payments of every order side by side, in whole cents.
PAYMENT_RECONCILIATION_SQL = with_model(
    """
sides AS (
    SELECT order_id, sum(price + freight_value) AS owed, NULL AS paid FROM order_items GROUP BY order_id
    UNION ALL SELECT order_id, NULL, total_payment_value FROM payments_by_order
),
orders_seen AS (
    SELECT order_id, sum(owed) AS owed, sum(paid) AS paid FROM sides GROUP BY order_id
)
SELECT s.order_id, (SELECT max(order_status) FROM market_orders o WHERE o.order_id = s.order_id) AS order_status,
       CAST(coalesce(owed, 0) AS DECIMAL(20,2)) AS owed_brl, CAST(coalesce(paid, 0) AS DECIMAL(20,2)) AS paid_brl,
       CAST(coalesce(paid, 0) - coalesce(owed, 0) AS DECIMAL(20,2)) AS difference_brl,
       CASE WHEN paid IS NULL THEN 'unpaid' WHEN owed IS NULL THEN 'no items' WHEN paid < owed THEN 'underpaid' ELSE 'overpaid' END AS issue
FROM orders_seen s WHERE coalesce(owed, 0) <> coalesce(paid, 0)"""
)
