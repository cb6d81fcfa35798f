"""Jobs over collector replies: decode, route, correlate, build, check and store samples."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timefmt import DAY_MS, utc_day
from fleetlens.operators import replies as rp
from fleetlens.operators import samples as sm
from fleetlens.plans.common import table
from fleetlens.session import output_dir


def decode_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.decode_replies(table(spark, base_dir, "replies"))


def route_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.route_replies(table(spark, base_dir, "replies"))


def correlate_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.correlate_replies(table(spark, base_dir, "replies"), table(spark, base_dir, "requests"))


def unmatched_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.unmatched_replies(table(spark, base_dir, "replies"), table(spark, base_dir, "requests"))


def replies_to_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.replies_to_samples(table(spark, base_dir, "replies"), table(spark, base_dir, "requests"))


def enforce_sample_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check every stored sample, write accepted and rejected rows apart, return the verdicts."""
    out = output_dir(spark, "enforce_sample_contract")
    checked = sm.enforce_sample_contract(table(spark, base_dir, "systemdata"))
    sm.split_samples(checked, out)
    return (spark.read.schema("id bigint, reasons array<string>, accepted boolean").parquet(out)
            .select("id", "accepted", "reasons"))


def ingest_batch(spark: SparkSession, replies: DataFrame, requests: DataFrame, root: str, batch: str = "replies",
                 match_window_ms: int | None = None) -> DataFrame:
    """Classify a batch of replies, store its samples and quarantine the rest; return all outcomes.

    ``batch`` names it: doing a batch again replaces what it wrote under ``root`` and
    stores nothing twice. The outcomes are written once, and samples and
    quarantine are filled from there.
    """
    path = sm.batch_path(os.path.join(root, "outcomes"), batch)
    rp.classify(replies, requests, match_window_ms).write.mode("overwrite").parquet(path)
    outcomes = spark.read.parquet(path)
    sm.append_samples(spark, outcomes.where("outcome = 'stored'"), os.path.join(root, "samples"), batch)
    (outcomes.where("outcome <> 'stored'").write.mode("overwrite")
     .parquet(sm.batch_path(os.path.join(root, "quarantine"), batch)))
    return outcomes


def ingest_replies_batch(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    out = output_dir(spark, "ingest_replies_batch", root)
    outcomes = ingest_batch(spark, table(spark, base_dir, "replies"), table(spark, base_dir, "requests"), out)
    return outcomes.select("reply_seq", "outcome", "monitor_id", "system_info", "fetched_at")


def append_samples(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Begin a sample table with the stored samples, append those of the replies, return the table."""
    out = output_dir(spark, "append_samples", root)
    samples = begin_sample_table(spark, base_dir, out)
    ingest_batch(spark, table(spark, base_dir, "replies"), table(spark, base_dir, "requests"), out)
    return sm.read_sample_table(spark, samples).select("id", "monitor_id", "system_info", "fetched_at", "fetched_date")


def begin_sample_table(spark: SparkSession, base_dir: str, root: str) -> str:
    """Fill a new sample table under ``root`` with the stored samples; leave one that exists as it is."""
    samples = os.path.join(root, "samples")
    if sm.batch_log(spark, samples).isEmpty():
        sm.write_batch(table(spark, base_dir, "systemdata"), samples, "base")
    return samples


RUN_LOG = "run_day date, deliveries bigint, stored bigint, quarantined bigint, table_rows bigint"


def ingest_day(spark: SparkSession, replies: DataFrame, requests: DataFrame, root: str, day: date | None) -> None:
    """Ingest the replies received on a UTC day (or without a time) and log the run under ``root``.

    The log row comes last: without it the run isn't finished, and doing it again
    replaces what it had written.
    """
    if day is None:
        received = replies.where("received_at is null")
    else:
        start = (day - date(1970, 1, 1)).days * DAY_MS
        received = replies.where(F.col("received_at").between(start, start + DAY_MS - 1))
    batch = f"day-{day or 'unknown'}"
    outcomes = ingest_batch(spark, received, requests, root, batch)
    deliveries, stored = outcomes.agg(F.count("*"), F.count_if(F.col("outcome") == "stored")).first()
    log = sm.batch_log(spark, os.path.join(root, "samples"))
    number = log.where(F.col("batch") == batch).first().number
    rows = log.where(F.col("number") <= number).agg(F.sum("samples")).first()[0]
    (spark.createDataFrame([(day, deliveries, stored, deliveries - stored, rows)], RUN_LOG).coalesce(1)
     .write.mode("overwrite").parquet(os.path.join(root, "runs", batch)))


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """The finished daily runs under ``root``."""
    runs = os.path.join(root, "runs")
    if not sm.path_exists(spark, runs):
        return spark.createDataFrame([], RUN_LOG)
    return spark.read.schema(RUN_LOG).parquet(os.path.join(runs, "*"))


def daily_ingest_runs(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Ingest replies day by day into one lasting sample table under ``root``; return the log of runs.

    Days with a finished run are left as they are, so calling this again goes on
    where it stopped. ``samples``, ``quarantine`` and ``runs`` lie under ``root``.
    """
    out = output_dir(spark, "daily_ingest_runs", root)
    begin_sample_table(spark, base_dir, out)
    replies, requests = table(spark, base_dir, "replies"), table(spark, base_dir, "requests")
    days = {r.day for r in replies.select(utc_day(F.col("received_at")).alias("day")).distinct().collect()}
    done = {r.run_day for r in run_log(spark, out).select("run_day").collect()}
    for day in sorted(days - done, key=lambda d: (d is None, d)):
        ingest_day(spark, replies, requests, out, day)
    return run_log(spark, out)
