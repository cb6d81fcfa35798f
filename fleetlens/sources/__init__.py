"""Readers for the stored tables and message tables."""

from fleetlens.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
