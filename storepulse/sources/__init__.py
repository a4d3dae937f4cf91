"""Readers for the raw tables, as batches and as streams."""

from storepulse.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
