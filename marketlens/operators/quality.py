"""Validation and profiling of the raw tables.

Constraints the storage does not enforce (NOT NULL, primary keys, value
domains) are checked as aggregate jobs that report violation counts; a strict
load raises on any positive count before it publishes a table.  Each check is
one pass of partial aggregates, so it scales with the table and is safe for a
hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.schemas import TABLES, TableSpec

RULE_COLUMNS = ("table_name", "rule", "violations")


class ValidationError(RuntimeError):
    """Raised by a strict load when a table breaks one of its rules."""


def _rules_frame(df: DataFrame, table: str, rules: list[tuple[str, F.Column]]) -> DataFrame:
    """One row per rule with its violation count, from a single aggregate pass."""
    counts = df.agg(*[expr.alias(f"r{i}") for i, (_, expr) in enumerate(rules)])
    stacked = ", ".join(f"'{name}', r{i}" for i, (name, _) in enumerate(rules))
    return counts.selectExpr(
        f"'{table}' AS table_name", f"stack({len(rules)}, {stacked}) AS (rule, violations)"
    ).select("table_name", "rule", F.col("violations").cast("long"))


def not_null_rules(spec: TableSpec, columns: tuple[str, ...] | None = None) -> list[tuple[str, F.Column]]:
    cols = spec.required if columns is None else columns
    return [(f"not_null:{c}", F.count_if(F.col(c).isNull())) for c in cols]


def domain_rules(spec: TableSpec) -> list[tuple[str, F.Column]]:
    return [(name, F.count_if(F.coalesce(F.expr(pred), F.lit(False)))) for name, pred in spec.domain]


def check_not_null(df: DataFrame, table: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """NULL count of each required column (every row counts, repeats included)."""
    return _rules_frame(df, table, not_null_rules(TABLES[table], columns))


def key_violations(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row, ``violations``: rows beyond the first per key value plus rows with a NULL key part."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.max(any_null).alias("has_null"))
    return per_key.agg(
        F.coalesce(
            F.sum(F.when(F.col("has_null"), F.col("n")).otherwise(F.col("n") - 1)), F.lit(0)
        ).cast("long").alias("violations")
    )


def check_primary_key(df: DataFrame, table: str) -> DataFrame:
    """Primary-key violations of ``table``: repeated key values and NULL key parts."""
    spec = TABLES[table]
    return key_violations(df, spec.key).select(
        F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"), "violations"
    )


def check_domain(df: DataFrame, table: str) -> DataFrame:
    """Rows breaking each domain rule of ``table`` (NULL passes)."""
    return _rules_frame(df, table, domain_rules(TABLES[table]))


def validate_table(df: DataFrame, table: str) -> DataFrame:
    """Every not-null, primary-key and domain rule of one table, zero counts included."""
    spec = TABLES[table]
    parts = []
    row_rules = not_null_rules(spec) + domain_rules(spec)
    if row_rules:
        parts.append(_rules_frame(df, table, row_rules))
    if spec.key:
        parts.append(check_primary_key(df, table))
    return reduce(DataFrame.unionByName, parts)


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Every rule of every table, one row per (table, rule)."""
    return reduce(DataFrame.unionByName, [validate_table(df, name) for name, df in tables.items()])


def raise_on_violations(report: DataFrame) -> None:
    """Strict mode: raise ``ValidationError`` listing every rule with a positive count."""
    bad = report.where(F.col("violations") > 0).collect()
    if bad:
        details = ", ".join(f"{r.table_name}.{r.rule}={r.violations}" for r in bad)
        raise ValidationError(f"raw tables break their rules: {details}")


def row_summary(table: str) -> list[Column]:
    """Aggregates over the rows of ``table``: their number, and how many break its not-null and its domain rules."""
    spec = TABLES[table]
    broken = {
        "null_violations": [F.col(c).isNull() for c in spec.required],
        "domain_violations": [F.coalesce(F.expr(p), F.lit(False)) for _, p in spec.domain],
    }
    counts = [F.count_if(reduce(lambda a, b: a | b, tests, F.lit(False))).alias(name) for name, tests in broken.items()]
    return [F.count(F.lit(1)).alias("rows"), *counts]


def load_summary(df: DataFrame, table: str, counted: dict[str, int] | None = None) -> DataFrame:
    """Per table: rows read and rows breaking the not-null, key and domain rules.

    ``counted`` holds the values of ``row_summary`` if an earlier pass over the
    rows has observed them; then only the key is read.
    """
    spec = TABLES[table]
    if counted is None:
        row_level = df.agg(*row_summary(table))
    else:
        row_level = df.sparkSession.range(0, 1, 1, 1).select(*[F.lit(n).cast("long").alias(name) for name, n in counted.items()])
    keys = key_violations(df, spec.key).scalar() if spec.key else F.lit(0).cast("long")
    return row_level.select(
        F.lit(table).alias("table_name"), "rows", "null_violations", keys.alias("key_violations"), "domain_violations"
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table as read, repeats included, ordered by name."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, df in tables.items()]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name")


def view_row_counts(views: dict[str, DataFrame]) -> DataFrame:
    """Rows of each named view."""
    parts = [df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(n).alias("view"), "count") for n, df in views.items()]
    return reduce(DataFrame.unionByName, parts)


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, columns and the number of columns holding at least one NULL."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(f"__c{i}") for i, c in enumerate(df.columns)])
        with_nulls = sum((F.col(f"__c{i}") < F.col("__rows")).cast("int") for i in range(len(df.columns)))
        parts.append(
            counts.select(
                F.lit(name).alias("table_name"),
                F.col("__rows").alias("rows"),
                F.lit(len(df.columns)).alias("cols"),
                with_nulls.cast("int").alias("null_cols"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def column_statistics(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs and the exact number of distinct non-NULL values.

    Each table is read once and unpivoted to (column, value) pairs.  The number
    of rows per distinct pair, NULL included, gives all three figures by
    shuffle-friendly group-bys rather than one expanded aggregate per column.
    """
    spark = next(iter(tables.values())).sparkSession
    # Columns go by their place in this list, which keeps the many pairs short.
    columns = [(name, column) for name, df in tables.items() for column in df.columns]
    # A pair without rows for each column, so that those of an empty table are listed too.
    parts = [spark.range(0, len(columns), 1, 1).selectExpr("int(id) AS place", "string(NULL) AS value", "0L AS n")]
    for name, df in tables.items():
        pairs = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(columns.index((name, c))).alias("place"), F.col(c).cast("string").alias("value")) for c in df.columns])
            ).alias("p")
        ).select("p.place", "p.value")
        parts.append(pairs.groupBy("place", "value").agg(F.count(F.lit(1)).alias("n")))
    counts = reduce(DataFrame.unionByName, parts).groupBy("place").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )
    names = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(column).alias("column_name")) for name, column in columns])
    return counts.select(F.get(names, F.col("place")).alias("of"), "*").select("of.*", "rows", "nulls", "distinct_values")


def window_coverage(clean_orders: DataFrame) -> DataFrame:
    """Cleaned orders inside and outside the analysis window."""
    flag = F.col("in_analysis_window")
    return clean_orders.agg(
        F.count_if(flag).alias("in_window_orders"),
        F.count_if(~flag).alias("out_window_orders"),
    )


def repeat_customer_rate(customers: DataFrame) -> DataFrame:
    """Distinct buyer records and people, people with more than one record, and their share."""
    from marketlens.functions.exprs import ratio

    per_person = customers.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n"))
    records = customers.agg(F.count_distinct("customer_id")).scalar()
    return per_person.agg(
        F.count(F.lit(1)).alias("unique_customers"),
        F.count_if(F.col("n") > 1).alias("repeat_customers"),
    ).select(
        records.alias("customer_ids"),
        "unique_customers",
        "repeat_customers",
        ratio("repeat_customers * 100", "unique_customers", 2).alias("repeat_pct"),
    )
