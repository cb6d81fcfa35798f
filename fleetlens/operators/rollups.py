"""Downsampling, sketches and the typed sample table.

Every aggregate here is algebraic or a mergeable sketch (count, sum, min,
max, KLL-style quantile digests, HyperLogLog++), so Spark combines partial
results on each task before the shuffle and a busy monitor never gathers
its raw rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import metrics as mx
from fleetlens.functions.timefmt import hour_start, utc_day

CPU = "current_cpu_usage"
QUANTILES = [0.5, 0.95, 0.99]
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# approx_count_distinct relative standard deviation.
DISTINCT_RSD = 0.005


def hourly_metric_rollup(samples: DataFrame) -> DataFrame:
    """Hourly CPU and memory summary per monitor (rows with a fetch time only)."""
    typed = mx.with_metrics(
        samples.filter(F.col("fetched_at").isNotNull()).select("monitor_id", "fetched_at", "system_info"),
        columns=[CPU, "memory_free_bytes"])
    return (typed.groupBy("monitor_id", hour_start(F.col("fetched_at")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.count(CPU).alias("cpu_samples"),
                 F.avg(CPU).cast("double").alias("avg_cpu"),
                 F.max(CPU).alias("max_cpu"),
                 F.min("memory_free_bytes").alias("min_memory_free_bytes")))


def write_hourly_rollup(rollup: DataFrame, path: str) -> None:
    """Write a rollup partitioned by UTC day; rerunning replaces the days it covers."""
    (rollup.withColumn("day", utc_day(F.col("hour_start")))
     .repartitionByRange("day", "monitor_id", "hour_start")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def cpu_percentiles_by_monitor(samples: DataFrame) -> DataFrame:
    """Approximate median and tail CPU of every monitor over its whole history."""
    typed = mx.with_metrics(samples.select("monitor_id", "system_info"), columns=[CPU]) \
        .filter(F.col(CPU).isNotNull())
    q = F.percentile_approx(CPU, QUANTILES, QUANTILE_ACCURACY)
    agg = typed.groupBy("monitor_id").agg(F.count(F.lit(1)).alias("cpu_samples"), q.alias("_q"),
                                          F.max(CPU).alias("max_cpu"))
    return agg.select("monitor_id", "cpu_samples", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"), "max_cpu")


def active_monitors_per_hour(samples: DataFrame) -> DataFrame:
    """Samples and approximate distinct reporting monitors per UTC hour."""
    timed = samples.filter(F.col("fetched_at").isNotNull())
    return (timed.groupBy(hour_start(F.col("fetched_at")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.approx_count_distinct("monitor_id", DISTINCT_RSD).alias("monitors")))


MATERIALIZED_COLUMNS = ["id", "monitor_id", "fetched_at", "fetched_date", "is_error", "system_info",
                        *mx.METRIC_OUTPUT]


def typed_samples(samples: DataFrame) -> DataFrame:
    """Samples with their typed metrics, error flag and UTC fetch date.

    ``has_cpu`` tells a null CPU reading from a missing one.
    """
    typed = mx.with_metrics(samples.select("id", "monitor_id", "fetched_at", "system_info"))
    return typed.select("id", "monitor_id", "fetched_at", utc_day(F.col("fetched_at")).alias("fetched_date"),
                        mx.lacks_all_metrics(F.col("system_info")).alias("is_error"),
                        mx.has_key(F.col("system_info"), "SystemCPUPercent").alias("has_cpu"), "system_info",
                        *mx.METRIC_OUTPUT)


def write_typed_samples(typed: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> None:
    """Write typed samples as Parquet partitioned by fetched_date.

    Rows are range-partitioned on (fetched_date, monitor_id, fetched_at):
    each task writes a contiguous, sorted slice of one or a few days, so
    Parquet min/max statistics on monitor_id and fetched_at prune well and
    no day is funnelled through a single task. Dynamic partition overwrite
    makes a rerun replace the days it writes instead of adding copies.
    """
    (typed.repartitionByRange("fetched_date", "monitor_id", F.col("fetched_at").asc_nulls_last(), "id")
     .sortWithinPartitions("fetched_date", "monitor_id", F.col("fetched_at").asc_nulls_last(), "id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", str(max_records_per_file))
     .partitionBy("fetched_date").parquet(path))
