"""Stored copies of intermediate rows that every executor can read and that survive a lost one.

A copy is a Parquet table in the folder the cluster names in
``spark.checkpoint.dir``.  A job can remove copies that it is done with
(:func:`remove_copy`, :func:`stored_alone`); all others go when the Python process
exits.
"""

from __future__ import annotations

import atexit
import contextlib
import threading
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

# Lets Spark remove the shuffle files of a query as soon as it ends.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders this process has made and not yet removed: the session that can remove them, and the thread that made them.
_made: dict[str, tuple[SparkSession, int]] = {}


def runs_locally(spark: SparkSession) -> bool:
    """True when driver and executors are one process, so that a local folder is shared."""
    master = spark.sparkContext.master
    return master.startswith("local") and not master.startswith("local-cluster")


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all executors share.

    When the session names none and runs locally, ``_checkpoints`` under the
    table warehouse is used.  On a cluster a missing setting is an error: a
    local folder would leave each executor with its own part of the rows.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not runs_locally(spark):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str = "copy") -> str:
    """A path in the checkpoint folder that nothing uses yet; removed like any other copy."""
    path = f"{checkpoint_folder(spark)}/marketlens-{purpose}-{uuid.uuid4().hex}"
    _made[path] = spark, threading.get_ident()
    return path


@contextlib.contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query in the block when it ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the checkpoint folder and read it back.

    The returned DataFrame's lineage starts at the written files, so every
    later branch - and any task recomputed after an executor is lost - reads
    exactly the same rows.  Parquet keeps the copy columnar and compressed.
    The shuffle files that led to it are not needed any more and go at once.
    """
    path = new_folder(df.sparkSession)
    with _shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _remove(path: str) -> None:
    spark, _ = _made.pop(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def remove_copy(copy: DataFrame) -> None:
    """Remove a stored copy that nothing reads any more."""
    name = copy.inputFiles()[0].split("/")[-2]
    _remove(next(path for path in _made if path.endswith(name)))


def stored_alone(build: Callable[[], DataFrame]) -> DataFrame:
    """Store the rows that ``build`` returns, and remove all copies that it made on the way.

    Nothing else may read those copies.  Copies made by other threads stay.
    """
    before = set(_made)
    result = build()
    steps = [path for path, (_, thread) in _made.items() if path not in before and thread == threading.get_ident()]
    result = reliable_checkpoint(result)
    for path in steps:
        _remove(path)
    return result


@atexit.register
def _remove_all() -> None:
    for path in list(_made):
        with contextlib.suppress(Exception):  # the session's JVM may be gone already
            _remove(path)
