"""Daily jobs on one lasting folder: repeated, interrupted and continued runs leave what one run would."""

import json
import os
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import analytics as an
from fleetlens.operators import health
from fleetlens.operators import samples as sm
from fleetlens.plans import ingest
from fleetlens.plans.common import table
from tests.conftest import samples_df

DAY = 86_400_000


def rows_of(df):
    return Counter(map(repr, df.collect()))


def table_of(spark, root):
    return rows_of(sm.read_sample_table(spark, os.path.join(root, "samples")))


def test_daily_runs_resumed_and_repeated(spark, data_root, scratch, monkeypatch):
    base = os.path.join(data_root, "odd")
    whole, root = os.path.join(scratch, "whole"), os.path.join(scratch, "broken")
    log = rows_of(ingest.daily_ingest_runs(spark, base, whole))
    samples = table_of(spark, whole)

    # The third run stops after its samples were written, before they count.
    create, calls = sm.batch_log, []

    def stop_once(*args):
        calls.append(args)
        if len(calls) == 8:
            raise OSError("stopped for the test")
        return create(*args)

    monkeypatch.setattr(sm, "batch_log", stop_once)
    with pytest.raises(OSError):
        ingest.daily_ingest_runs(spark, base, root)
    monkeypatch.undo()
    assert rows_of(ingest.daily_ingest_runs(spark, base, root)) == log
    assert table_of(spark, root) == samples
    replies, requests = table(spark, base, "replies"), table(spark, base, "requests")
    for day in (date(2026, 6, 2), None):
        ingest.ingest_day(spark, replies, requests, root, day)
    assert rows_of(ingest.run_log(spark, root)) == log
    assert table_of(spark, root) == samples

    outcomes = ingest.ingest_replies_batch(spark, base).select("outcome", "monitor_id", "system_info", "fetched_at")
    stored = outcomes.where("outcome = 'stored'").drop("outcome")
    old = table(spark, base, "systemdata").select("monitor_id", "system_info", "fetched_at")
    got = sm.read_sample_table(spark, os.path.join(root, "samples"))
    assert rows_of(got.select(stored.columns)) == rows_of(old.union(stored))
    assert got.select("id").distinct().count() == got.count()
    quarantine = spark.read.parquet(os.path.join(root, "quarantine")).groupBy("outcome").count()
    assert rows_of(quarantine) == rows_of(outcomes.where("outcome <> 'stored'").groupBy("outcome").count())


def cpu(value, free=10**10):
    """A made-up sample document."""
    return json.dumps({"SystemCPUPercent": value, "SystemMemoryFreeBytes": free, "SystemMemoryCommittedBytes": 99,
                       "SystemMemoryInstalledBytes": 100})


def test_health_goes_on_from_the_last_day(spark, scratch):
    first = [(1, 1, cpu(10), 5), (2, 1, cpu(60, 7), DAY + 5), (3, 2, '{"error": "x"}', 9), (4, 2, cpu(None), None)]
    # A late reading takes the second day's only spike away; monitor 2 rises over a day before the last update.
    later = [(5, 1, cpu(55), DAY + 1), (6, 2, cpu(30), 2 * DAY), (7, 2, cpu(75), 2 * DAY + 1), (8, 1, cpu(99), 3 * DAY)]
    got = {r.day: tuple(r)[1:] for r in health.daily_fleet_health(samples_df(spark, first), scratch).collect()}
    assert got == {date(1970, 1, 1): (2, 2, 1, 0, 0, 10), date(1970, 1, 2): (1, 1, 0, 1, 1, 60), None: (1, 1, 0, 0, 0, None)}
    for _ in range(2):
        got = {r.day: tuple(r)[1:] for r in health.daily_fleet_health(samples_df(spark, first + later), scratch).collect()}
        assert got == {date(1970, 1, 1): (2, 2, 1, 0, 0, 10), date(1970, 1, 2): (2, 1, 0, 1, 1, 60),
                       date(1970, 1, 3): (2, 1, 0, 0, 1, 75), date(1970, 1, 4): (1, 1, 0, 0, 0, 99), None: (1, 1, 0, 0, 0, None)}
    samples = samples_df(spark, first + later)
    for name, whole in (("memory_pressure", an.memory_pressure(samples)), ("cpu_spikes", an.cpu_spikes(samples)),
                        ("top_cpu_spikes", an.top_cpu_spikes(samples))):
        assert rows_of(spark.read.parquet(os.path.join(scratch, name)).select(whole.columns)) == rows_of(whole), name


def test_health_adds_up_and_reports_parse_nothing(spark, data_root, scratch):
    samples = table(spark, os.path.join(data_root, "odd"), "systemdata")
    half = samples.agg(F.percentile_approx("id", 0.5)).first()[0]
    health.daily_fleet_health(samples.where(F.col("id") < half), scratch)
    total = health.daily_fleet_health(samples, scratch).agg(*map(F.sum, ("samples", "pressure_samples", "cpu_spikes"))).first()
    assert tuple(total) == (samples.count(), an.memory_pressure(samples).count(), an.cpu_spikes(samples).count())
    metrics = spark.read.parquet(os.path.join(scratch, "metrics"))
    for report in (an.memory_pressure(metrics), an.cpu_spikes(metrics), an.top_cpu_spikes(metrics)):
        assert "json" not in report._jdf.queryExecution().optimizedPlan().toString().lower()
