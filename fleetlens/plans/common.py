"""Shared helpers for jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.tables import read_table, table_path


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored table from ``base_dir`` with its declared schema."""
    return read_table(spark, name, table_path(base_dir, name))
