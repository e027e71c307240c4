"""Every query that has a DuckDB statement returns the same rows as that statement.

The statements restate each query independently in SQL (window functions,
literal pairings, integer rounding), so agreement on the test tables - and on
the small copy with NULLs, repeated rows and repeated keys - checks the
Spark plans, including the parallel ranking helpers, against a single-node
engine.
"""

from __future__ import annotations

import importlib
import os

import pytest

from tests.compare import assert_matches_sql
from tests.conftest import data_root, duckdb_over

MODULES = (
    "categories",
    "cohorts",
    "dashboard",
    "delivery",
    "model",
    "pipeline",
    "quality",
    "reports",
    "reviews",
    "rfm",
    "sellers",
    "trend",
)


def _pairs():
    pairs = []
    for module_name in MODULES:
        module = importlib.import_module(f"marketlens.plans.{module_name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    pairs.append(pytest.param(fn, getattr(module, attr), id=f"{module_name}.{fn.__name__}"))
    return pairs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def table_set(request):
    folder = os.path.join(data_root(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("query, sql", _pairs())
def test_query_matches_statement(spark, table_set, query, sql):
    folder, con = table_set
    assert_matches_sql(query(spark, folder), con, sql)
