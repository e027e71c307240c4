"""Concurrent submission of independent Spark jobs from one application.

A publish step writes many small results.  Each is a short job whose final
stage often runs as one task (a single-partition sort, a one-file write), so
running them one after another leaves most executors idle.  Submitting them
from a few driver threads lets their stages share the cluster.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

T = TypeVar("T")

# Session setting: how many independent result jobs a publish step keeps in flight at once.
PUBLISH_PARALLELISM_CONF = "marketlens.publish.parallelism"
DEFAULT_PUBLISH_PARALLELISM = 4


def publish_parallelism(spark: SparkSession) -> int:
    """Independent publish jobs kept in flight at once (session setting, at least 1)."""
    value = spark.conf.get(PUBLISH_PARALLELISM_CONF, None)
    return max(1, int(value)) if value else DEFAULT_PUBLISH_PARALLELISM


def run_together(spark: SparkSession, jobs: dict[str, Callable[[], T]], parallelism: int) -> dict[str, T]:
    """Run independent Spark actions from a pool of driver threads; results keep the jobs' order.

    Spark's scheduler accepts jobs from several threads of one application, so
    the short final stages of one small result (a single-partition sort, a
    one-file write) overlap with the scans and shuffles of the others instead
    of leaving executors idle.  Each thread inherits the caller's local
    properties and tags (job group, pool).  The first failure is raised once
    every job has ended.
    """
    if parallelism <= 1 or len(jobs) <= 1:
        return {name: job() for name, job in jobs.items()}
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=min(parallelism, len(jobs))) as pool:
        futures = {name: pool.submit(inherit(job)) for name, job in jobs.items()}
    return {name: future.result() for name, future in futures.items()}
