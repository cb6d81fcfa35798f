"""Reply streams: outcomes wait for the window, state is freed, and results equal the batch operators."""

import json
import os

import pytest
from pyspark.sql import functions as F
from fleetlens.schemas import schema
from fleetlens.streaming import replies as live

T = 1_000_000_000


def add(spark, folder, name, rows):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, schema(name)).coalesce(1).write.mode("append").parquet(path)
    return path


def reply(seq, request_id, at, kind="provisioning", status="success"):
    """A made-up collector message."""
    body = {"requestID": request_id, "status": status, "RequestType": kind, "monitor_id": 7, "result": {"a": 1}}
    return seq, json.dumps(json.dumps(body)), at


def newest(spark, root, name):
    rows = spark.read.parquet(os.path.join(root, name))
    return rows.where(F.col("batch") == rows.agg(F.max("batch")).scalar())


def test_reply_before_its_request_is_stored_and_state_is_freed(spark, scratch):
    root = os.path.join(scratch, "out")
    reqs = add(spark, scratch, "requests", [("other", "provisioning", 7, None, T)])
    reps = add(spark, scratch, "replies", [reply(1, "a", T + 5000), reply(2, "never", T + 5000), reply(3, "a", None)])

    def run():
        return {r.reply_seq: r.outcome for r in live.ingest_replies_stream(spark, reps, reqs, root).collect()}

    assert run() == {1: "unmatched", 2: "unmatched", 3: "unmatched"}
    add(spark, scratch, "requests", [("a", "provisioning", 7, None, T + 1000)])
    assert run() == {1: "stored", 2: "unmatched", 3: "unmatched"}
    assert run() == {1: "stored", 2: "unmatched", 3: "unmatched"}
    # A day later all of this is settled and let go; a message older than the mark is kept apart.
    day = T + 86_400_000
    add(spark, scratch, "requests", [("b", "provisioning", 7, None, day)])
    add(spark, scratch, "replies", [reply(4, "b", day + 1), reply(1, "a", T + 5000)])
    assert run() == {1: "stored", 2: "unmatched", 3: "unmatched", 4: "stored"}
    assert newest(spark, root, "held").count() == 2
    add(spark, scratch, "replies", [reply(5, "a", T + 6000)])
    assert run() == {1: "stored", 2: "unmatched", 3: "unmatched", 4: "stored", 5: "stored"}
    assert run()[5] == "stored"
    assert [r.reply.reply_seq for r in newest(spark, root, "late").collect()] == [5]
    stored = spark.read.parquet(os.path.join(root, "samples"))
    assert stored.count() == stored.select("id").distinct().count() == 3


def test_discovery_outcome_waits_for_the_reply(spark, scratch):
    root = os.path.join(scratch, "out")
    reqs = add(spark, scratch, "requests", [("a", "discovery", None, 1, T), ("b", "discovery", None, 2, T)])
    reps = add(spark, scratch, "replies", [reply(1, "x", T)])

    def run():
        return {r.request_id: r.outcome for r in live.discovery_outcomes_stream(spark, reqs, reps, None, root).collect()}

    assert run() == {"a": "timeout", "b": "timeout"}
    add(spark, scratch, "replies", [reply(2, "a", T + 5000, "discovery"), reply(3, "b", T + 40_001, "discovery")])
    assert run() == {"a": "success", "b": "timeout"}
    assert run() == {"a": "success", "b": "timeout"}


@pytest.mark.parametrize("job", ["correlate", "discovery", "ingest"])
def test_a_backlog_is_judged_in_one_micro_batch(spark, scratch, job):
    root = os.path.join(scratch, "out")
    for k in range(3):
        reqs = add(spark, scratch, "requests", [(f"r{k}", "discovery", None, k, T + k)])
        reps = add(spark, scratch, "replies", [reply(k, f"r{k}", T + k + 1, "discovery")])
    got = {"correlate": lambda: live.correlate_stream(spark, reps, reqs, root),
           "discovery": lambda: live.discovery_outcomes_stream(spark, reqs, reps, None, root),
           "ingest": lambda: live.ingest_replies_stream(spark, reps, reqs, root)}[job]()
    assert got.count() == 3
    assert [r.batch for r in spark.read.parquet(os.path.join(root, "judged")).select("batch").distinct().collect()] == [0]
