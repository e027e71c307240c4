"""Outputs in versions, so that a new run never touches what someone still reads.

Each run writes into a folder of its own and marks it complete at the end.  The
newest complete version is the current one; a run that stops leaves an unmarked
folder, which nobody reads.  Earlier versions stay until the storage's own
retention removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"


class Files:
    """Marker files and listings on the file system of a folder (HDFS, object store or local)."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def touch(self, path: str) -> None:
        self.fs.create(self._path(path), True).close()

    def matching(self, pattern: str) -> list[str]:
        return sorted(str(found.getPath()) for found in self.fs.globStatus(self._path(pattern)) or [])

    def sizes(self, folder: str) -> dict[str, int]:
        """Bytes of every data file in a folder, or of a single file; names that begin with ``_`` or ``.`` are no data."""
        places = self.fs.globStatus(self._path(folder)) or []
        files = [file for place in places for file in (self.fs.listStatus(place.getPath()) if place.isDirectory() else [place])]
        found = {str(file.getPath()): file.getLen() for file in files if file.isFile()}
        return {path: size for path, size in found.items() if path.rpartition("/")[2][0] not in "_."}

    def described(self, folder: str) -> list[str]:
        """Path, size and time of change of every file under a folder, or of a single file."""
        found, files = [], self.fs.listFiles(self._path(folder), True)
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
        return sorted(found)


def new_version(folder: str, label: str = "run") -> str:
    """A path under ``folder`` that no other run uses; ``label`` says what the version was made from."""
    made = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{folder}/{label}-{made}-{uuid.uuid4().hex[:12]}"


def mark_complete(spark: SparkSession, version: str) -> None:
    """Make a finished version the current one."""
    Files(spark, version).touch(f"{version}/{COMPLETE_MARKER}")


def latest_version(spark: SparkSession, folder: str, label: str = "*") -> str | None:
    """The newest complete version under ``folder``; None if there is none."""
    found = [marker.rpartition("/")[0] for marker in Files(spark, folder).matching(f"{folder}/{label}-*/{COMPLETE_MARKER}")]
    return max(found, key=lambda version: version.split("-")[-2:], default=None)
