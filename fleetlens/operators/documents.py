"""What stored sample documents contain: their keys, and the errors that they report."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import jsonfields as jf
from fleetlens.functions import metrics as mx

TYPES = ["strings", "numbers", "booleans", "nulls", "objects", "arrays"]
_KIND = {str: 0, int: 1, float: 1, bool: 2, type(None): 3, dict: 4, list: 5}
_KEY_COUNTS = ("key_name string, monitor_id bigint, " + ", ".join(f"{t} bigint" for t in TYPES)
               + ", first_fetched_at bigint, last_fetched_at bigint")
HELD_KEYS = 1 << 16  # pairs of key and monitor that a task counts before it hands them on


def _no_json(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def top_level(doc: str | None) -> dict:
    """The members of a JSON object; of a repeated name the last. Other text has none."""
    try:
        members = json.loads(doc or "", parse_constant=_no_json)
    except (ValueError, RecursionError):
        return {}
    return members if isinstance(members, dict) else {}


def count_keys(samples: DataFrame) -> DataFrame:
    """Count each key of each monitor's documents by the type of its value, within each task.

    Spark's own functions need the keys beforehand, or take text and numbers for the same.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, int | None], list] = {}
        for batch in batches:
            for monitor, doc, at in zip(*(batch.column(c).to_pylist() for c in ("monitor_id", "system_info", "fetched_at"))):
                for key, value in top_level(doc).items():
                    counts = held.setdefault((key, monitor), [0] * len(TYPES) + [None, None])
                    counts[_KIND[type(value)]] += 1
                    if at is not None:
                        counts[-2] = at if counts[-2] is None else min(at, counts[-2])
                        counts[-1] = at if counts[-1] is None else max(at, counts[-1])
            if len(held) >= HELD_KEYS:
                yield as_batch(held)
                held = {}
        yield as_batch(held)

    def as_batch(held: dict) -> pa.RecordBatch:
        # A lone half of a surrogate pair can be escaped in JSON but not stored as text.
        names = pa.array([k.encode("utf-8", "replace").decode("utf-8") for k, _ in held], pa.string())
        counts = list(zip(*held.values())) or [[]] * (len(TYPES) + 2)
        return pa.RecordBatch.from_arrays(
            [names, pa.array([m for _, m in held], pa.int64()), *(pa.array(c, pa.int64()) for c in counts)],
            [c.split()[0] for c in _KEY_COUNTS.split(", ")])

    return samples.select("monitor_id", "system_info", "fetched_at").mapInArrow(count, _KEY_COUNTS)


def sample_key_profile(samples: DataFrame) -> DataFrame:
    """Every key of the stored documents: how often, with which types, of how many monitors, and since when.

    Counts are added up per monitor first, so distinct monitors are counted exactly
    and a key that all documents have is spread over many tasks.
    """
    times = [F.min("first_fetched_at").alias("first_fetched_at"), F.max("last_fetched_at").alias("last_fetched_at")]
    counts = [F.sum(t).alias(t) for t in TYPES]
    by_monitor = count_keys(samples).groupBy("key_name", "monitor_id").agg(*counts, *times)
    total = by_monitor.groupBy("key_name").agg(*counts, F.count("monitor_id").alias("monitors"), *times)
    samples_of_key = sum((F.col(t) for t in TYPES), F.lit(0).cast("bigint"))
    return total.select("key_name", samples_of_key.alias("samples"), *TYPES, "monitors", "first_fetched_at", "last_fetched_at")


def poll_failure_causes(samples: DataFrame, monitors: DataFrame, credentials: DataFrame) -> DataFrame:
    """Failed polls by credential and the first line of their error, with the monitors affected.

    Failures are added up by monitor and cause before any join, so a cause behind most
    of them is no larger than its monitors, each of which then counts once.
    """
    error = jf.string_value(jf.parse_fields(F.col("system_info"), ["error"])["error"])
    failures = samples.where(mx.is_error_document(F.col("system_info"))).select(
        "monitor_id", "fetched_at", F.substring_index(error, "\n", 1).alias("cause"))
    by_monitor = failures.groupBy("monitor_id", "cause").agg(
        F.count("*").alias("samples"), F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    causes = (by_monitor.join(monitors.select("monitor_id", "credential_id"), "monitor_id", "left")
              .groupBy("credential_id", "cause")
              .agg(F.sum("samples").alias("samples"), F.count("monitor_id").alias("monitors"),
                   F.min("first").alias("first_fetched_at"), F.max("last").alias("last_fetched_at")))
    names = credentials.select(F.col("id").alias("credential_id"), "credential_profile_name")
    return causes.join(names, "credential_id", "left").select(
        "credential_id", "credential_profile_name", "cause", "samples", "monitors", "first_fetched_at", "last_fetched_at")
