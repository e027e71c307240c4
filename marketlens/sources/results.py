"""CSV exchange of result tables, and typed CSV loading of raw tables.

Result files follow a fixed dialect: a header line, comma separators, NULL as
an empty field, an empty string as ``""``, booleans as ``t``/``f``, decimals
with their full scale, and text holding commas, quotes or line breaks quoted
with doubled quotes.  Results are small summaries, so each is written as a
single file in its table's row order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StringType, StructType

from marketlens.sources.csv_records import csv_records
from marketlens.sources.versions import Files

_DIALECT = {"header": "true", "sep": ",", "quote": '"', "escape": '"'}
# A record: text outside quotes up to a line break, and anything inside quotes.
_RECORD = r"""(?:[^"\n]++|"[^"]*+")++"""


def csv_record(df: DataFrame) -> Column:
    """The columns of ``df`` as one record of the result dialect."""

    def field(name: str, kind: DataType) -> Column:
        column = F.col(f"`{name}`")
        if isinstance(kind, BooleanType):
            text = F.when(column, "t").when(~column, "f")
        else:
            text = column.cast("string")
            if isinstance(kind, StringType):
                quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
                text = F.when((text == "") | text.rlike('[",\r\n]'), quoted).otherwise(text)
        return F.coalesce(text, F.lit(""))

    return F.concat_ws(",", *[field(f.name, f.dataType) for f in df.schema])


def write_result_csv(df: DataFrame, path: str, byte_order_mark: bool = False) -> int:
    """Write ``df`` (already in its row order) as one header CSV file under ``path``, replacing it.

    Returns the number of data rows written, observed during the write itself
    rather than by a second job.
    """
    written = Observation("rows_written")
    header = ("\ufeff" if byte_order_mark else "") + ",".join(df.columns)
    lines = df.select(csv_record(df).alias("value"), F.monotonically_increasing_id().alias("place"))
    lines = lines.observe(written, F.count(F.lit(1)).alias("rows"))
    head = df.sparkSession.range(1).select(F.lit(header).alias("value"), F.lit(-1).cast("long").alias("place"))
    # The order of partitions is not kept when they are read as one, so the file is put in order again.
    head.union(lines).coalesce(1).sortWithinPartitions("place").select("value").write.mode("overwrite").text(path)
    return int(written.get["rows"])


def read_result_csv(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """Read a result file back; with ``infer`` the column types are inferred from the text."""
    return (
        spark.read.options(**_DIALECT)
        .option("multiLine", "true")
        .option("inferSchema", "true" if infer else "false")
        .csv(path)
    )


def result_row_count(spark: SparkSession, path: str) -> DataFrame:
    """One row, ``rows``: data rows of a written result file (header excluded)."""
    return read_result_csv(spark, path, infer=False).agg(F.count(F.lit(1)).alias("rows"))


def result_lines(spark: SparkSession, path: str) -> DataFrame:
    """The data records of a written result file as text, numbered from 1 in file order (header excluded)."""
    whole = spark.read.text(path, wholetext=True)
    records = whole.select(F.posexplode(F.regexp_extract_all("value", F.lit(_RECORD), F.lit(0))).alias("line_no", "line"))
    return records.where("line_no > 0").select(F.col("line_no").cast("long").alias("line_no"), "line")


def read_typed_csv(spark: SparkSession, path: str, schema: StructType, whole_file_bytes: int = 64 << 20) -> DataFrame:
    """Read a raw header CSV into a fixed schema, binding columns by position.

    Quoted fields may hold line breaks and doubled quotes; an empty quoted
    field stays an empty string; a value that does not fit its type stops the
    read.  One task reads a file of up to ``whole_file_bytes``; larger ones are
    read in parts (``marketlens.sources.csv_records``).
    """
    options = {
        **_DIALECT, "multiLine": "true", "mode": "FAILFAST", "nullValue": "\u0000", "emptyValue": "", "enforceSchema": "true",
    }
    reader = spark.read.schema(schema).options(**options)
    sizes = Files(spark, path).sizes(path)
    large = [file for file, size in sizes.items() if size > whole_file_bytes]
    if not large:
        return reader.csv(path)
    others = [file for file in sizes if file not in large]
    parts = [reader.csv(others)] if others else []
    for file in large:
        parts.append(csv_records(spark, file).select(F.from_csv("value", schema.simpleString(), options).alias("row")).select("row.*"))
    return reduce(DataFrame.unionByName, parts)
