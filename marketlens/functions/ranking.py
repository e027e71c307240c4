"""Exact global ranks, tiles and running sums without a single-partition window.

``Window.orderBy`` with no partition key moves every row to one task, which
does not survive a table of people or sellers at scale.  These helpers give
the same answers as ``row_number``, ``ntile`` and a running ``sum`` over a
global order, computed in parallel:

1. range-partition the rows on the full sort order and sort each partition;
2. record each row's partition and position and write the rows to the
   session's checkpoint folder, so every later branch reads the same
   partitions (range bounds come from sampling and would otherwise differ
   between evaluations);
3. count rows (and sum measures) per partition - a table with one row per
   partition - and turn the counts into offsets;
4. broadcast the offsets back: rank = offset of the partition + position.

The sort order must be total (end it with a unique key) so that ranks are
deterministic; ties are then broken exactly as the order says.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.checkpoints import reliable_checkpoint

_PID = "__rank_pid"
_POS = "__rank_pos"
_OFF = "__rank_offset"
_TOTAL = "__rank_total"


def _partitions(spark: SparkSession, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def add_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    running_sums: dict[str, str] | None = None,
    total_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``rank_col`` (``row_number`` semantics) over the total ``order``.

    ``running_sums`` maps an output column to a measure column; each output is
    the sum of the measure over ranks 1..rank.  ``total_col`` adds the number
    of rows.  The ranked rows are read back from the checkpoint folder and
    carry no partitioning promise.
    """
    spark = df.sparkSession
    running_sums = running_sums or {}
    ranged = (
        df.repartitionByRange(_partitions(spark, partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        # monotonically_increasing_id is (partition << 33) + index within the partition.
        .withColumn(
            _POS,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33),
        )
    )
    fixed = reliable_checkpoint(ranged)

    sizes = fixed.groupBy(_PID).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.sum(measure).alias(f"__s_{out}") for out, measure in running_sums.items()],
    )
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # One row per partition: the only data that is broadcast.
    offsets = sizes.select(
        _PID,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFF),
        F.sum("__n").over(everything).alias(_TOTAL),
        *[
            F.sum(f"__s_{out}").over(before).alias(f"__off_{out}")
            for out in running_sums
        ],
    )
    ranked = fixed.join(F.broadcast(offsets), _PID).withColumn(
        rank_col, F.col(_OFF) + F.col(_POS) + F.lit(1)
    )
    if running_sums:
        within = Window.partitionBy(_PID).orderBy(_POS).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        for out, measure in running_sums.items():
            earlier = F.col(f"__off_{out}")
            local = F.sum(measure).over(within)
            ranked = ranked.withColumn(
                out, F.when(earlier.isNull(), local).otherwise(local + earlier)
            )
    if total_col:
        ranked = ranked.withColumn(total_col, F.col(_TOTAL))
    drop = [_PID, _POS, _OFF, _TOTAL] + [f"__off_{out}" for out in running_sums]
    return ranked.drop(*drop)


def ntile_of_rank(rank: Column, total: Column, tiles: int) -> Column:
    """The ``ntile(tiles)`` bucket of a 1-based rank among ``total`` rows.

    Tile sizes differ by at most one and the earlier tiles take the remainder,
    as SQL ``NTILE`` does.
    """
    k = F.lit(tiles).cast("long")
    size = F.floor(total / k).cast("long")
    extra = total % k
    big_rows = extra * (size + 1)
    return (
        F.when(rank <= big_rows, F.floor((rank - 1) / (size + 1)) + 1)
        .otherwise(extra + F.floor((rank - 1 - big_rows) / F.greatest(size, F.lit(1))) + 1)
        .cast("int")
    )


def add_ntile(
    df: DataFrame,
    order: Sequence[Column],
    tiles: int,
    tile_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``tile_col`` = ``ntile(tiles)`` over the total ``order``, computed in parallel."""
    ranked = add_rank(df, order, "__tile_rank", total_col="__tile_total", partitions=partitions)
    return ranked.withColumn(
        tile_col, ntile_of_rank(F.col("__tile_rank"), F.col("__tile_total"), tiles)
    ).drop("__tile_rank", "__tile_total")


def tile_of_value(df: DataFrame, value: str, ties: Sequence[str], tiles: int, tile_col: str) -> DataFrame:
    """Add ``tile_col`` = ``ntile(tiles)`` over (``value``, ``ties``), for a value with few distinct ones, like a day.

    Counting the rows of each distinct value tells in which value each tile ends;
    only the rows of those values are sorted, to find the last row of each tile.
    All others are compared with these few rows, and neither moved nor stored.
    ``value`` is not NULL.  ``df`` is read three times, so it should be cheap to read.
    """
    everything = Window.partitionBy()
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    ends = counts.withColumn("end", F.sum("n").over(Window.orderBy(value))).withColumn("total", F.sum("n").over(everything))
    last = F.expr(f"tile * (total div {tiles}) + least(tile, total % {tiles})")
    limits = ends.withColumn("tile", F.explode(F.sequence(F.lit(1), F.lit(tiles - 1)))).withColumn("last", last)
    limits = limits.where("end - n < last AND last <= end").orderBy("tile").collect()

    # Tiles end in few values; the place of each tile's last row among the rows of those values.
    rows_of = {limit[value]: limit["n"] for limit in limits}
    places = [limit["last"] - limit["end"] + sum(n for v, n in rows_of.items() if v <= limit[value]) for limit in limits]
    tile = F.lit(1)
    if places:
        tied = df.where(F.col(value).isin(list(rows_of))).select(value, *ties)
        ranked = add_rank(tied, [F.col(value), *map(F.col, ties)], "__place")
        last_rows = {row["__place"]: row for row in ranked.where(F.col("__place").isin(places)).collect()}
        for row in map(last_rows.get, places):
            behind = F.struct(*ties) > F.struct(*[F.lit(row[name]) for name in ties])
            tile += ((F.col(value) > F.lit(row[value])) | ((F.col(value) == F.lit(row[value])) & behind)).cast("int")
    return df.withColumn(tile_col, tile)
