"""Typed scans of the nine raw marketplace tables.

Tables are read from a folder holding one Parquet dataset per table, named
after the table (``<folder>/<name>.parquet``).  The fixed schema from
``marketlens.schemas`` is imposed on the read, so a column whose stored type
does not fit fails the scan instead of turning into NULLs, and Catalyst can
push filters and column pruning straight into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.schemas import TABLES
from marketlens.sources.results import read_typed_csv


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def csv_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.csv"


def read_table(spark: SparkSession, folder: str, name: str, typed: bool = True) -> DataFrame:
    """Read table ``name`` from ``folder``; impose its declared schema when ``typed``."""
    reader = spark.read
    spec = TABLES.get(name)
    path = table_path(folder, name)
    if typed and spec is not None:
        # Under an imposed schema an absent column would be read as NULLs.
        missing = set(spec.schema.fieldNames()) - set(reader.parquet(path).columns)
        if missing:
            raise ValueError(f"table {name} lacks the columns {sorted(missing)}")
        reader = spark.read.schema(spec.schema)
    return reader.parquet(path)


def read_csv_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from its CSV export in ``folder`` into its declared schema."""
    return read_typed_csv(spark, csv_path(folder, name), TABLES[name].schema)


class MarketTables:
    """The nine raw tables of one marketplace snapshot, read lazily on first use.

    Only the tables an analysis touches are opened, so building a query does
    not list or read the footers of tables it never scans.  ``overrides``
    replaces a table by an already built DataFrame (for example a patched
    lookup read from a later stage).
    """

    NAMES = {
        "orders": "market_orders",
        "customers": "customers",
        "sellers": "sellers",
        "products": "products",
        "category_translation": "category_translation",
        "order_items": "order_items",
        "order_payments": "order_payments",
        "order_reviews": "order_reviews",
        "geolocation": "geolocation",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        overrides: dict[str, DataFrame] | None = None,
        read: Callable[[SparkSession, str, str], DataFrame] = read_table,
    ):
        self.spark = spark
        self.folder = folder
        self._read = read
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "MarketTables":
        """Tables stored as Parquet datasets ``<folder>/<name>.parquet``."""
        return cls(spark, folder)

    @classmethod
    def from_csv_folder(cls, spark: SparkSession, folder: str) -> "MarketTables":
        """Tables exported as header CSV files ``<folder>/<name>.csv``, read into the fixed schemas.

        Columns bind by position; quoted line breaks and doubled quotes are
        kept; a value that does not fit its type stops the read.
        """
        return cls(spark, folder, read=read_csv_table)

    def replace(self, **frames: DataFrame) -> "MarketTables":
        """A copy with some tables replaced, keyed by attribute name (e.g. ``category_translation``)."""
        merged = {self.NAMES[k]: v for k, v in frames.items()}
        return MarketTables(self.spark, self.folder, {**self._frames, **merged}, self._read)

    def table(self, name: str) -> DataFrame:
        """The table with source name ``name``."""
        if name not in self._frames:
            self._frames[name] = self._read(self.spark, self.folder, name)
        return self._frames[name]

    def __getattr__(self, attr: str) -> DataFrame:
        names = type(self).NAMES
        if attr in names:
            return self.table(names[attr])
        raise AttributeError(attr)

    def by_name(self) -> dict[str, DataFrame]:
        """The tables keyed by their source names, in the catalog's order."""
        return {name: self.table(name) for name in self.NAMES.values()}
