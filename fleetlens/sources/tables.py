"""Read tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schemas import TABLE_DDL, schema


def table_path(base_dir: str, name: str) -> str:
    """Location of a table inside a folder holding one Parquet dataset per table."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Scan one table with its declared schema (no inference)."""
    if name not in TABLE_DDL:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(schema(name)).parquet(path)


def read_stream(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Open a table folder as a streaming file source with its declared schema.

    A micro-batch takes all files that have arrived since the last one, however many
    they are, so that a backlog reads and writes the stream's state once.
    """
    return spark.readStream.schema(schema(name)).parquet(path)
