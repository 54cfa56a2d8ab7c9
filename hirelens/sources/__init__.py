"""Readers and writers of the stored tables and CSV reports."""

from hirelens.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
