"""Named tables and views: registration with descriptions, saved tables and output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.versions import mark_complete, new_version

OUTPUT_DIR_KEY = "marketlens.output.dir"


def output_root(spark: SparkSession) -> str:
    """Folder for written outputs: ``marketlens.output.dir`` if set, else under the warehouse."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/marketlens"


def register_view(df: DataFrame, name: str, description: str) -> None:
    """Register ``df`` as temporary view ``name`` carrying ``description``, replacing any earlier one."""
    spark = df.sparkSession
    frame = f"{name}__frame"
    df.createOrReplaceTempView(frame)
    comment = description.replace("'", "''")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` COMMENT '{comment}' AS SELECT * FROM `{frame}`")


def _point_table(spark: SparkSession, name: str, path: str, df: DataFrame) -> None:
    """Let table ``name`` read the rows at ``path``."""
    columns = [(field.name, field.dataType) for field in df.schema]
    if spark.catalog.tableExists(name) and [(f.name, f.dataType) for f in spark.table(name).schema] == columns:
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)


def save_table(df: DataFrame, name: str, description: str | None = None, folder: str | None = None) -> DataFrame:
    """Save ``df`` as table ``name`` in place of an earlier copy, and return the saved rows.

    The rows go to a new version under ``folder`` (default: the output folder)
    and the table is then pointed there, so whoever reads the earlier copy keeps
    its rows.  Reading the saved rows back cuts the lineage, so later steps reuse
    them instead of computing them again.
    """
    spark = df.sparkSession
    path = new_version(f"{folder or output_root(spark) + '/tables'}/{name}")
    df.write.parquet(path)
    mark_complete(spark, path)
    _point_table(spark, name, path, df)
    if description:
        comment = description.replace("'", "''")
        spark.sql(f"ALTER TABLE `{name}` SET TBLPROPERTIES ('comment' = '{comment}')")
    return spark.read.schema(df.schema).parquet(path)


def row_count(df: DataFrame, label_col: str, label: str, count_col: str = "rows") -> DataFrame:
    """One row: ``label`` and the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(label).alias(label_col), count_col)
