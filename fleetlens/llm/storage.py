"""Intermediate tables in the shared folder of the session, and tables with columns of their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import output_dir


def saved(table: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh shared folder and read it back.

    What is built on it starts from the files, so a lost executor doesn't
    repeat the work before, and two readers see the same rows.
    """
    path = output_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def set_aside(table: DataFrame, added: set[str]) -> tuple[DataFrame, list[Column]]:
    """Rename columns that clash with those that an operator adds; the list gives the table's own columns back."""
    other = {c: f"{c} of the table" for c in table.columns if c.lower() in added}
    return table.withColumnsRenamed(other), [F.col(f"`{other.get(c, c)}`").alias(c) for c in table.columns]
