"""Typed host metrics read from a sample document.

A sample document (``system_info``) is a JSON object. It is parsed once
with ``from_json`` into string fields: a JSON string gives its content, any
other JSON value its JSON text, a missing key or JSON null gives NULL, and of
duplicated keys the last one wins. The text is then cast with ``try_cast``,
so a value that fails its cast (words, NaN, a fraction for an integer, an
out-of-range number) becomes NULL instead of failing the job.

Everything stays in JVM expressions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERCENT = "decimal(18,6)"
COUNT = "int"
BYTES = "bigint"
TEXT = "string"

# Document keys of a collector result, the column each becomes, and its type.
METRICS = [
    ("SystemName", "system_name", TEXT),
    ("SystemCPUType", "cpu_type", TEXT),
    ("SystemCPUPercent", "current_cpu_usage", PERCENT),
    ("SystemCPUUserPercent", "user_cpu_usage", PERCENT),
    ("SystemThreads", "running_threads", COUNT),
    ("SystemNetworkTCPConnections", "tcp_connections", COUNT),
    ("SystemProcessorQueueLength", "processor_queue_length", COUNT),
    ("SystemContextSwitchesPerSec", "context_switches_per_sec", COUNT),
    ("SystemDiskFreePercent", "disk_free_percent", PERCENT),
    ("SystemDiskUsedPercent", "disk_used_percent", PERCENT),
    ("SystemMemoryFreeBytes", "memory_free_bytes", BYTES),
    ("SystemMemoryUsedBytes", "memory_used_bytes", BYTES),
    ("SystemMemoryCommittedBytes", "committed_memory_bytes", BYTES),
    ("SystemMemoryInstalledBytes", "total_memory_bytes", BYTES),
]

METRIC_KEYS = [key for key, _, _ in METRICS]
METRIC_COLUMNS = [column for _, column, _ in METRICS]
NUMERIC_METRICS = [(key, column, kind) for key, column, kind in METRICS if kind != TEXT]

# Order of the typed columns in extract_metrics-style outputs.
METRIC_OUTPUT = METRIC_COLUMNS

_BY_COLUMN = {column: (key, kind) for key, column, kind in METRICS}

# Memory-pressure thresholds: under 500 MiB free and over 90% of installed memory committed.
LOW_FREE_BYTES = 524288000
COMMIT_RATIO_NUM, COMMIT_RATIO_DEN = 9, 10

# A CPU rise above this many percentage points over the previous reading is a spike.
SPIKE_POINTS = 40


def _schema_for(keys: list[str]) -> str:
    return ", ".join(f"`{key}` STRING" for key in keys)


def metric_text(doc: Column, keys: list[str] | None = None) -> Column:
    """Parse ``doc`` once into a struct of the listed keys as text."""
    return F.from_json(doc, _schema_for(keys or METRIC_KEYS))


def cast_metric(text: Column, kind: str) -> Column:
    """Cast metric text to its type; a failing cast gives NULL."""
    if kind == TEXT:
        return text
    return text.try_cast(kind)


def with_metrics(df: DataFrame, doc_col: str = "system_info", columns: list[str] | None = None,
                 parsed_name: str = "_metric_text") -> DataFrame:
    """Add typed metric columns (all fourteen, or the listed ones) parsed from ``doc_col``."""
    wanted = columns or METRIC_COLUMNS
    keys = [_BY_COLUMN[c][0] for c in wanted]
    parsed = df.withColumn(parsed_name, metric_text(F.col(doc_col), keys))
    typed = [cast_metric(F.col(f"{parsed_name}.`{_BY_COLUMN[c][0]}`"), _BY_COLUMN[c][1]).alias(c)
             for c in wanted]
    return parsed.select(*[F.col(f"`{c}`") for c in df.columns], *typed)


def doc_keys(doc: Column) -> Column:
    """Top-level keys of a JSON object (NULL when the text is not a JSON object)."""
    return F.json_object_keys(doc)


def has_key(doc: Column, key: str) -> Column:
    """True when the JSON object has ``key`` at top level, even with a null value."""
    return F.coalesce(F.array_contains(doc_keys(doc), F.lit(key)), F.lit(False))


def is_error_document(doc: Column) -> Column:
    """True when the document is a collector error object (top-level key ``error``)."""
    return has_key(doc, "error")


def lacks_all_metrics(doc: Column) -> Column:
    """True when none of the fourteen metric keys is present at top level."""
    keys = doc_keys(doc)
    overlap = F.arrays_overlap(keys, F.array(*[F.lit(k) for k in METRIC_KEYS]))
    return ~F.coalesce(overlap, F.lit(False))


def memory_pressure_condition(free: Column, committed: Column, installed: Column,
                              max_free_bytes: int = LOW_FREE_BYTES) -> Column:
    """Exact integer test: free < 500 MiB and committed > 0.9 x installed.

    The ratio is compared as ``10 * committed > 9 * installed`` in decimal so
    that no floating point or 64-bit overflow is involved. NULL in any input
    yields NULL (treated as false by filters).
    """
    dec = "decimal(38,0)"
    return ((free < F.lit(max_free_bytes))
            & (committed.cast(dec) * F.lit(COMMIT_RATIO_DEN) > installed.cast(dec) * F.lit(COMMIT_RATIO_NUM)))
