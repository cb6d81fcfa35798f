"""Appends and ingest batches can be retried without storing anything twice."""

import os

from pyspark.sql import functions as F

from fleetlens.operators import samples as sm
from fleetlens.plans.ingest import ingest_batch
from fleetlens.sources.tables import read_table, table_path


def test_ingest_batch_twice_stores_once(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    replies = read_table(spark, "replies", table_path(base, "replies"))
    requests = read_table(spark, "requests", table_path(base, "requests"))
    samples_root = os.path.join(scratch, "samples")
    sm.write_batch(read_table(spark, "systemdata", table_path(base, "systemdata")), samples_root, "base")
    log1 = ingest_batch(spark, replies, requests, scratch)
    stored = log1.filter(F.col("outcome") == "stored").count()
    logged = log1.count()
    first = sorted(tuple(r) for r in sm.read_sample_table(spark, samples_root).drop("batch").collect())
    ingest_batch(spark, replies, requests, scratch)
    second = sorted(tuple(r) for r in sm.read_sample_table(spark, samples_root).drop("batch").collect())
    assert first == second
    assert len(first) == 700 + stored
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))
    assert logged == replies.select("reply_seq").distinct().count()


def test_enforce_contract_reasons(spark):
    rows = [(1, None, '{"SystemThreads":"7"}', 0), (2, 5, None, 0), (3, 5, '[1]', 0),
            (4, 5, '{"SystemThreads":12.5,"SystemCPUPercent":"NaN","SystemMemoryFreeBytes":"1e3"}', 0),
            (5, 5, '{"SystemCPUPercent":1234567890123,"SystemThreads":null}', 0), (6, 5, '{}', 0)]
    df = spark.createDataFrame(rows, "id bigint, monitor_id bigint, system_info string, fetched_at bigint")
    got = {r.id: (r.accepted, r.reasons) for r in sm.enforce_sample_contract(df).collect()}
    assert got[1] == (False, ["null_monitor"])
    assert got[2] == (False, ["null_payload"]) and got[3] == (False, ["null_payload"])
    assert got[4] == (False, ["SystemCPUPercent", "SystemThreads", "SystemMemoryFreeBytes"])
    assert got[5] == (False, ["SystemCPUPercent"]) and got[6] == (True, [])
