"""Readers for the raw platform tables."""

from learnlytics.sources.tables import PLATFORM_TABLES, JdbcSource, read_table, read_tables, table_path

__all__ = ["PLATFORM_TABLES", "JdbcSource", "read_table", "read_tables", "table_path"]
