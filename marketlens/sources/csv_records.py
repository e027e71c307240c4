"""The records of one large CSV file, read by many tasks.

A line break inside quotes does not end a record, so a task that starts in the
middle of a file can't tell where the next record begins.  Each task therefore
follows its lines twice, as if its part began outside and inside quotes.  The
state at the end of each part - one row per part - then tells which of the two
was right.  A record that is one line needs nothing more; only the lines of
longer records are brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.checkpoints import reliable_checkpoint

# The inside of a quoted field up to its closing quote, and the fields that a comma ends.
_INSIDE = r'[^"]*+(?:""[^"]*+)*+'
_FIELDS = rf'(?:(?:"{_INSIDE}"[^,]*+|[^",][^,]*+)?+,)*+'
# Lines that end inside quotes, if they begin outside or inside them.
_OPENS = rf'\A{_FIELDS}"{_INSIDE}\z'
_STAYS_OPEN = rf'\A{_INSIDE}(?:"[^,]*+,{_FIELDS}"{_INSIDE})?+\z'

_BEGINS = ("outside", "inside")
_LINES = "part long, line long, value string, " + ", ".join(f"{b}_open boolean, {b}_head long" for b in _BEGINS)


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per line of a part, for both ways in which the part may begin: is a quote open behind it, and where its record begins.

    The record begins at line ``head`` of the part, or before the part if that is -1.
    ``head`` is NULL where the line is a whole record.
    """
    part, seen = None, 0
    state = {"outside": (False, -1), "inside": (True, -1)}
    for batch in batches:
        if not batch.num_rows:
            continue
        part = batch["part"][0].as_py() if part is None else part
        opens, stays = (batch[name].to_numpy(zero_copy_only=False) for name in ("opens", "stays_open"))
        at = np.arange(batch.num_rows)
        # Behind a line that ends alike however it begins, the state is known; others keep or turn it.
        turns = np.cumsum(opens & ~stays)
        known = np.maximum.accumulate(np.where(opens == stays, at, -1))
        columns = [pa.array(np.full(len(at), part)), pa.array(seen + at), batch["value"]]
        for begins, (was_open, head) in state.items():
            turned = np.where(known < 0, turns, turns - turns[known]) % 2 == 1
            is_open = np.where(known < 0, was_open, opens[known]) ^ turned
            before = np.concatenate([[was_open], is_open[:-1]])
            heads = np.maximum.accumulate(np.where(before, -1, seen + at))
            heads = np.maximum(heads, head)
            columns += [pa.array(is_open), pa.array(heads, mask=~before & ~is_open)]
            state[begins] = bool(is_open[-1]), int(heads[-1])
        seen += batch.num_rows
        yield pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in _LINES.split(", ")])


def csv_records(spark: SparkSession, file: str) -> DataFrame:
    """The records of a CSV file with a header, as text in the column ``value``; header and blank lines are left out.

    The lines are stored once, because both the states and the records are read from them.
    """
    # Line breaks are of the kind that ends the header; within quotes, those of two characters become one.
    header = spark.read.option("lineSep", "\n").text(file).first()
    line_end = "\r\n" if header and header["value"].endswith("\r") else "\n"
    text = spark.read.option("lineSep", line_end).text(file).select(F.col("_metadata.file_block_start").alias("part"), "value")
    quotes = F.contains("value", F.lit('"'))
    marked = text.select("*", (quotes & F.col("value").rlike(_OPENS)).alias("opens"), (~quotes | F.col("value").rlike(_STAYS_OPEN)).alias("stays_open"))
    lines = reliable_checkpoint(marked.mapInArrow(_follow, _LINES))

    ends = lines.groupBy("part").agg(F.max_by(F.struct(*[f"{b}_{end}" for b in _BEGINS for end in ("open", "head")]), "line").alias("end"))
    begins, is_open, record = [], False, (0, 0)
    for part, end in ends.orderBy("part").collect():
        begins.append((part, is_open, *record))
        way = _BEGINS[is_open]
        is_open, head = end[f"{way}_open"], end[f"{way}_head"]
        if is_open and head >= 0:
            record = part, head
    states = spark.createDataFrame(begins, "part long, begins_open boolean, open_part long, open_head long")

    head = F.when(F.col("begins_open"), F.col("inside_head")).otherwise(F.col("outside_head"))
    placed = lines.join(F.broadcast(states), "part").withColumn("head", head)
    single = placed.where("head IS NULL AND NOT (part = 0 AND line = 0) AND value <> ''").select("value")
    before = F.col("head") < 0
    longer = placed.where("head IS NOT NULL").groupBy(
        F.when(before, F.col("open_part")).otherwise(F.col("part")).alias("first_part"),
        F.when(before, F.col("open_head")).otherwise(F.col("head")).alias("first_line"),
    )
    pieces = F.array_sort(F.collect_list(F.struct("part", "line", "value")))
    joined = longer.agg(F.array_join(pieces["value"], "\n").alias("value")).where("NOT (first_part = 0 AND first_line = 0)")
    return single.unionByName(joined.select("value"))
