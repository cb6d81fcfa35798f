"""Constraint checks over the four stored tables.

Each table is scanned once for the row-level checks (NULLs, lengths, JSON
objects), with all counts computed in a single aggregation; uniqueness is
a group-by on the checked column. Offending rows are returned for
quarantine together with the names of the checks they fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.ipaddr import MAX_IP_LENGTH
from fleetlens.functions.jsonfields import is_json_object_text
from fleetlens.schemas import NOT_NULL, PRIMARY_KEY

MAX_NAME_LENGTH = 255
NAME_COLUMN = {"credentialprofiles": "credential_profile_name", "discoveryprofiles": "discovery_profile_name"}
IP_TABLES = ["discoveryprofiles", "provision"]
JSON_COLUMN = {"credentialprofiles": "credentialconfig", "systemdata": "system_info"}


def _row_checks(name: str) -> list[tuple[str, str, Column]]:
    """(check, column, offending-row predicate) for the row-level checks of a table."""
    checks = [("not_null", c, F.col(c).isNull()) for c in NOT_NULL[name]]
    if name in NAME_COLUMN:
        checks.append(("name_length", NAME_COLUMN[name], F.coalesce(F.length(NAME_COLUMN[name]) > MAX_NAME_LENGTH,
                                                                    F.lit(False))))
    if name in IP_TABLES:
        checks.append(("ip_length", "ip", F.coalesce(F.length("ip") > MAX_IP_LENGTH, F.lit(False))))
    if name in JSON_COLUMN:
        col = JSON_COLUMN[name]
        checks.append(("json_object", col, F.col(col).isNotNull()
                       & ~F.coalesce(is_json_object_text(F.col(col)), F.lit(False))))
    return checks


def _unique_checks(name: str) -> list[tuple[str, str]]:
    checks = [("unique_key", PRIMARY_KEY[name])]
    if name in NAME_COLUMN:
        checks.append(("unique_name", NAME_COLUMN[name]))
    return checks


def _repeated(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n")) \
        .filter(F.col("_n") > 1).select(col, F.lit(True).alias(f"_rep_{col}"))


def table_checks(name: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(violation counts, offending rows) for one stored table."""
    flagged = df
    for col in {c for _, c in _unique_checks(name)}:
        flagged = flagged.join(_repeated(df, col), col, "left")
    all_checks = [(chk, col, pred) for chk, col, pred in _row_checks(name)]
    all_checks += [(chk, col, F.coalesce(F.col(f"_rep_{col}"), F.lit(False))) for chk, col in _unique_checks(name)]
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.sum(pred.cast("long")).alias(f"v{i}")
                                                for i, (_, _, pred) in enumerate(all_checks)]
    totals = flagged.agg(*aggs)
    stack = ", ".join(f"'{chk}', '{col}', v{i}" for i, (chk, col, _) in enumerate(all_checks))
    counts = totals.selectExpr(f"'{name}' AS table_name", "rows",
                               f"stack({len(all_checks)}, {stack}) AS (check_name, column_name, violations)")
    counts = counts.select("table_name", "check_name", "column_name", "rows",
                           F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"))
    failed = F.array_compact(F.array(*[F.when(pred, F.lit(f"{chk}:{col}")) for chk, col, pred in all_checks]))
    bad = flagged.withColumn("failed_checks", failed).filter(F.size("failed_checks") > 0) \
        .select(*df.columns, "failed_checks")
    return counts, bad
