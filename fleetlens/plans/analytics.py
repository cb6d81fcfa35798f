"""Jobs over stored samples: metrics, pressure, spikes, history, rollups."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import analytics as an
from fleetlens.operators import documents, health, insights, outages
from fleetlens.operators import rollups as ru
from fleetlens.plans.common import table
from fleetlens.session import output_dir


def extract_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.extract_metrics(table(spark, base_dir, "systemdata"))


def memory_pressure(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.memory_pressure(table(spark, base_dir, "systemdata"))


def cpu_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.cpu_deltas(table(spark, base_dir, "systemdata"))


def cpu_spikes(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.cpu_spikes(table(spark, base_dir, "systemdata"))


def top_cpu_spikes(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.top_cpu_spikes(table(spark, base_dir, "systemdata"))


def spike_counts_by_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.spike_counts_by_monitor(table(spark, base_dir, "systemdata"))


def memory_pressure_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.memory_pressure_episodes(table(spark, base_dir, "systemdata"))


def monitor_history(spark: SparkSession, base_dir: str) -> DataFrame:
    wanted = an.history_requests(table(spark, base_dir, "api_calls"))
    return an.monitor_history(table(spark, base_dir, "systemdata"), wanted)


def monitor_latest_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.monitor_latest_sample(table(spark, base_dir, "systemdata"))


def stale_monitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.stale_monitors(table(spark, base_dir, "provision"), table(spark, base_dir, "systemdata"))


def poll_error_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.poll_error_rate(table(spark, base_dir, "systemdata"))


def orphan_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.orphan_samples(table(spark, base_dir, "systemdata"), table(spark, base_dir, "provision"))


def duplicate_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.duplicate_samples(table(spark, base_dir, "systemdata"))


def hourly_metric_rollup(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Compute the hourly rollup, write it partitioned by UTC day, return what was written."""
    path = os.path.join(output_dir(spark, "hourly_metric_rollup", root), "rollup")
    ru.write_hourly_rollup(ru.hourly_metric_rollup(table(spark, base_dir, "systemdata")), path)
    return spark.read.parquet(path).select("monitor_id", "hour_start", "samples", "cpu_samples",
                                           "avg_cpu", "max_cpu", "min_memory_free_bytes")


def cpu_percentiles_by_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    return ru.cpu_percentiles_by_monitor(table(spark, base_dir, "systemdata"))


def active_monitors_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return ru.active_monitors_per_hour(table(spark, base_dir, "systemdata"))


def materialize_metrics(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write the typed sample table partitioned by day and return it as read back."""
    path = os.path.join(output_dir(spark, "materialize_metrics", root), "samples")
    ru.write_typed_samples(ru.typed_samples(table(spark, base_dir, "systemdata")), path)
    return spark.read.parquet(path).select(*ru.MATERIALIZED_COLUMNS)


def daily_fleet_health(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Daily health of the whole fleet; with the ``root`` of an earlier call it goes on from there."""
    return health.daily_fleet_health(table(spark, base_dir, "systemdata"), output_dir(spark, "daily_fleet_health", root))


def monitor_cpu_zscores(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.monitor_cpu_zscores(table(spark, base_dir, "systemdata"))


def sample_key_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.sample_key_profile(table(spark, base_dir, "systemdata"))


def poll_failure_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.poll_failure_causes(*(table(spark, base_dir, n) for n in ("systemdata", "provision", "credentialprofiles")))


def monitor_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    return outages.monitor_outages(table(spark, base_dir, "requests"), table(spark, base_dir, "replies"))


def fleet_outage_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return outages.fleet_outage_timeline(monitor_outages(spark, base_dir))


def cpu_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.cpu_anomaly_scores(table(spark, base_dir, "systemdata"))


def memory_exhaustion_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.memory_exhaustion_forecast(table(spark, base_dir, "systemdata"))


def monitor_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.monitor_clusters(table(spark, base_dir, "systemdata"))
