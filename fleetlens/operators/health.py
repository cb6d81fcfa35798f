"""Daily fleet reports from the stored metrics, carried on from the last day.

Under one folder lie ``metrics`` (the typed samples), ``day_ends`` (each monitor's last
readings of a day), the reports ``memory_pressure``, ``cpu_spikes`` and ``cpu_changes`` (the
largest of each day), ``daily`` (one row per day) and ``top_cpu_spikes``. All but the last are
partitioned by UTC day. An update parses the documents of days with new samples and
makes the reports anew from the first such day on; what monitors read before it comes
from ``day_ends``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.timefmt import utc_day
from fleetlens.operators import analytics as an
from fleetlens.operators.rollups import typed_samples, write_typed_samples
from fleetlens.operators.samples import path_exists

DAY = "fetched_date"
CPU = an.CPU
TOP = 5
REPORT_COLUMNS = ["day", "samples", "monitors", "error_samples", "pressure_samples", "cpu_spikes", "max_cpu"]


def replace_days(rows: DataFrame, path: str, days: DataFrame) -> None:
    """Write ``rows`` by day in place of what is stored for ``days``; days without rows become empty."""
    spark = rows.sparkSession
    # One row per day at most is brought to the driver.
    stored = ({r[0] for r in spark.read.parquet(path).select(DAY).distinct().intersect(days).collect()}
              if path_exists(spark, path) else set())
    rows.persist()
    (rows.repartitionByRange(DAY, "id" if "id" in rows.columns else DAY).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path))
    for day in stored - {r[0] for r in rows.select(DAY).distinct().collect()}:
        rows.limit(0).drop(DAY).write.mode("overwrite").parquet(
            os.path.join(path, f"{DAY}={day or '__HIVE_DEFAULT_PARTITION__'}"))
    rows.unpersist()


def store_metrics(samples: DataFrame, root: str) -> DataFrame:
    """Bring ``metrics`` up to date with the samples; return the days that changed.

    Ids rise in the order in which samples are stored, so new ones lie above the highest
    id of the last update. Their days are written anew as a whole.
    """
    spark = samples.sparkSession
    mark, path = os.path.join(root, "last_id"), os.path.join(root, "metrics")
    last = spark.read.parquet(mark).first()[0] if path_exists(spark, mark) else None
    new = samples if last is None else samples.where(F.col("id") > last)
    day = utc_day(F.col("fetched_at"))
    days = [r[0] for r in new.select(day).distinct().collect()]
    if days:
        dated = [d for d in days if d is not None]
        touched = samples.where(day.isin(dated) | (day.isNull() & F.lit(None in days)))
        write_typed_samples(typed_samples(touched), path)
    return spark.createDataFrame([(d,) for d in days], f"{DAY} date")


def day_ends(metrics: DataFrame) -> DataFrame:
    """Each monitor's last sample of each day, and its last one with a CPU reading."""
    place = F.struct("fetched_at", "id")
    row = F.struct("id", "fetched_at", "has_cpu", CPU)
    ends = metrics.where("fetched_at is not null").groupBy(DAY, "monitor_id").agg(
        F.max_by(row, place).alias("last"), F.max_by(row, F.when(F.col("has_cpu"), place)).alias("last_cpu"))
    return ends.select(DAY, "monitor_id", F.explode(F.array_distinct(F.array_compact(F.array("last", "last_cpu")))).alias("r")) \
        .select(DAY, "monitor_id", "r.*")


def _from(day: str | None) -> F.Column:
    """Days from one on; samples without a time come last."""
    return F.col(DAY).isNull() | (F.lit(False) if day is None else F.col(DAY) >= F.lit(day).cast("date"))


def update_reports(spark: SparkSession, root: str, changed: DataFrame) -> None:
    """Make all reports anew from the first changed day on, from the stored metrics alone."""
    def stored(name: str) -> str:
        return os.path.join(root, name)

    first = changed.agg(F.min(DAY).cast("string")).first()[0]
    metrics = spark.read.parquet(stored("metrics"))
    rows = metrics.where(_from(first))
    days = rows.select(DAY).distinct()
    replace_days(day_ends(rows), stored("day_ends"), days)

    ends = spark.read.parquet(stored("day_ends")).where(~_from(first))
    place = F.struct("fetched_at", "id")
    kind = F.struct("id", "fetched_at", "has_cpu", CPU)
    before = (ends.groupBy("monitor_id").agg(F.max_by(kind, place).alias("last"),
                                             F.max_by(kind, F.when(F.col("has_cpu"), place)).alias("last_cpu"))
              .select("monitor_id", F.explode(F.array_distinct(F.array_compact(F.array("last", "last_cpu")))).alias("r"))
              .select("monitor_id", "r.*"))
    sequence = rows.drop("system_info", DAY).unionByName(before, allowMissingColumns=True)

    def by_day(report: DataFrame) -> DataFrame:
        return report.withColumn(DAY, utc_day(F.col("fetched_at"))).where(_from(first))

    replace_days(by_day(an.memory_pressure(rows)), stored("memory_pressure"), days)
    replace_days(by_day(an.cpu_spikes(sequence)), stored("cpu_spikes"), days)
    order = Window.partitionBy(DAY).orderBy(F.col("cpu_spike").desc(), F.col("id").desc())
    changes = by_day(an.cpu_changes(sequence)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
    replace_days(changes.drop("rank"), stored("cpu_changes"), days)
    top = an.largest_changes(spark.read.parquet(stored("cpu_changes")), TOP)
    top.select(an.TOP_COLUMNS).write.mode("overwrite").parquet(stored("top_cpu_spikes"))

    monitors = rows.groupBy(DAY, "monitor_id").agg(
        F.count("*").alias("samples"), F.count_if("is_error").alias("error_samples"), F.max(CPU).alias("max_cpu"))
    daily = monitors.groupBy(DAY).agg(F.sum("samples").alias("samples"), F.count("*").alias("monitors"),
                                      F.sum("error_samples").alias("error_samples"), F.max("max_cpu").alias("max_cpu"))
    for report, name in (("memory_pressure", "pressure_samples"), ("cpu_spikes", "cpu_spikes")):
        found = spark.read.parquet(stored(report)).where(_from(first)).groupBy(DAY).agg(F.count("*").alias(name))
        daily = daily.join(found.withColumnRenamed(DAY, "found_day"), F.col(DAY).eqNullSafe(F.col("found_day")), "left") \
            .drop("found_day").fillna({name: 0})
    replace_days(daily, stored("daily"), days)


def daily_fleet_health(samples: DataFrame, root: str) -> DataFrame:
    """Update the stored metrics and reports under ``root`` with new samples; return one row per day."""
    spark = samples.sparkSession
    changed = store_metrics(samples, root)
    if not changed.isEmpty():
        update_reports(spark, root, changed)
        # Last, so that an update that stopped halfway is done again.
        samples.agg(F.max("id").alias("last_id")).coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "last_id"))
    return spark.read.parquet(os.path.join(root, "daily")).withColumnRenamed(DAY, "day").select(REPORT_COLUMNS)
