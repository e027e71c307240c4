"""Readers and writers: typed table scans, CSV exchange and the table catalog."""

from marketlens.sources.tables import MarketTables, read_table

__all__ = ["MarketTables", "read_table"]
