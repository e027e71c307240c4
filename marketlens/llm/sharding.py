"""Contiguous shards of nearly equal byte size.

Rows are put in one global order, and each row's place on the line of all bytes
is the sum of what comes before it: the total of earlier partitions plus the
sizes before it in its own.  Only those per-partition totals are gathered, one
row for each partition.  The line is cut at equal distances, and a row belongs to
the shard that holds its middle, so that a shard differs from its share by less
than one row at either end.

Defined results: rows that are equal in the whole order may swap places, which
changes nothing but which of two equal rows comes first; NULL sorts first; an
empty table gives no rows.  A row larger than a shard's share leaves other shards
small or empty, since rows are never cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.ranking import add_rank

SHARDS = 16


def assign_shards(rows: DataFrame, size: str, order: Sequence[Column], shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the place in the shard from 0.

    ``size`` names a column of positive whole numbers.  Columns called ``shard``
    or ``slot`` are replaced.
    """
    placed = add_rank(
        rows.drop("shard", "slot").withColumn("__size", F.col(size).cast("decimal(38,0)")),
        order,
        rank_col="__place",
        running_sums={"__end": "__size"},
    )
    total = rows.agg(F.sum(F.col(size).cast("decimal(38,0)")).alias("__all"))
    # Twice the distances, so that the middle of a row is a whole number.
    middle = 2 * F.col("__end") - F.col("__size")
    # Divided in whole numbers: a rounded quotient would put a small last row past the last shard.
    shard = F.call_function("div", middle * shards, 2 * F.col("__all")).cast("int")
    sharded = placed.join(F.broadcast(total)).withColumn("shard", shard)
    # One row for each shard.
    starts = sharded.groupBy("shard").agg(F.min("__place").alias("__first"))
    slotted = sharded.join(F.broadcast(starts), "shard").withColumn("slot", F.col("__place") - F.col("__first"))
    return slotted.select(*[c for c in rows.columns if c not in ("shard", "slot")], "shard", "slot")


def write_shards(rows: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own under ``path``, its rows in order of their slots."""
    rows.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Spread all documents over 16 shards of nearly equal bytes, in order of their ids."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return assign_shards(docs, "size", [F.col(c) for c in docs.columns]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
