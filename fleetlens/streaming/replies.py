"""Reply matching on live streams: correlation, ingest and discovery outcomes.

New replies and new requests arrive in one stream. Each micro-batch joins them
with the rows that are still held, because their counterpart may come later. The
mark is the event time that both streams have passed, less the disorder allowed:
an outcome is settled, and a row let go, only when the mark has passed its window.
So what is held is bounded by the traffic of one window plus the disorder.

Tables under ``root``, one folder for each micro-batch, written again as a whole
if Spark repeats the batch:

- ``judged`` – outcomes, with ``settled``; those not settled are judged again later;
- ``held`` – rows that the next micro-batch needs; only the newest folder is read;
- ``late`` – rows that came after the mark had passed them, so that none is lost;
- ``corrected`` – outcomes that late rows add or change, judged against the whole
  stored tables when all available input has been read.

A finite input ends with rows whose window is still open. Results hold the settled
outcomes and, for open rows, the outcome at the end of the input. They don't depend on
the order in which a stored table's files are read.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import discovery
from fleetlens.operators import replies as rp
from fleetlens.operators import samples as sm
from fleetlens.sources.tables import read_stream, read_table
from fleetlens.streaming.runner import batch_folder, run_available, write_batch

# How far rows may arrive behind the newest event time of both streams.
DISORDER_MS = 600_000
BEGINNING = -(1 << 62)
END = 1 << 62
# Late outcomes are delivered under the last micro-batch's number plus this.
LATE_BATCHES = 10 ** 11


def _key(reply_seq: Column, request_id: Column, side: Column) -> Column:
    return F.struct(side.alias("side"), reply_seq.alias("reply_seq"), request_id.alias("request_id"))


def _newest(rows: DataFrame) -> tuple[int | None, int | None]:
    """Newest event time of the replies and of the requests."""
    return tuple(rows.agg(F.max("reply.received_at"), F.max("request.sent_at")).first())


def _mark(newest: tuple[int | None, int | None], disorder_ms: int) -> int:
    return BEGINNING if None in newest else min(newest) - disorder_ms


def _later(a: int | None, b: int | None) -> int | None:
    return max((t for t in (a, b) if t is not None), default=None)


def judge_available(spark: SparkSession, replies_source: str, requests_source: str, root: str, judged_side: str,
                    window_ms: int, disorder_ms: int, judge: Callable[[DataFrame, DataFrame, int], DataFrame],
                    deliver: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Judge the rows of one side (``reply`` or ``request``) against the other side.

    ``judge(replies, requests, mark)`` gets the rows of the judged side that are not
    settled and all held rows of the other side. It returns outcomes with the
    side's key and ``settled``. ``deliver`` gets each batch's settled outcomes, and at
    the end those that late rows have added or changed.
    """
    judged_root, held_root, late_root, corrected_root = (
        os.path.join(root, n) for n in ("judged", "held", "late", "corrected"))
    replies = rp.decode_rows(read_stream(spark, "replies", replies_source))
    requests = read_stream(spark, "requests", requests_source)
    arrivals = replies.select(F.struct("*").alias("reply")).unionByName(
        requests.select(F.struct("*").alias("request")), allowMissingColumns=True)
    no_seq, no_id = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    judged_key = (_key(F.col("reply_seq"), no_id, F.lit("reply")) if judged_side == "reply"
                  else _key(no_seq, F.col("request_id"), F.lit("request")))

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        held = spark.read.parquet(batch_folder(held_root, batch_id - 1)) if batch_id else None
        before = _newest(held) if held else (None, None)
        newest = tuple(map(_later, before, _newest(batch)))
        passed, mark = _mark(before, disorder_ms), _mark(newest, disorder_ms)

        # A row without a time counts as coming now.
        at = F.coalesce("reply.received_at", "request.sent_at", F.lit(_later(*newest) or 0))
        key = _key(F.col("reply.reply_seq"), F.col("request.request_id"),
                   F.when(F.col("reply").isNotNull(), "reply").otherwise("request"))
        arrived = batch.select("reply", "request", at.alias("at"), key.alias("key"), F.lit(False).alias("settled"))
        write_batch(arrived.where(F.col("at") < passed).select("reply", "request"), late_root, batch_id)

        def rows(wanted: Column) -> DataFrame:
            new = arrived.where((F.col("at") >= passed) & wanted).dropDuplicates(["key"])
            return held.where(wanted).unionByName(new.join(held.select("key"), "key", "left_anti")) if held else new

        def side(name: str) -> DataFrame:
            wanted = rows(F.col(name).isNotNull())
            return (wanted.where("not settled") if name == judged_side else wanted).select(f"{name}.*")

        write_batch(judge(side("reply"), side("request"), mark), judged_root, batch_id)
        settled = spark.read.parquet(batch_folder(judged_root, batch_id)).where("settled")
        if deliver:
            deliver(settled.drop("settled"), batch_id)
        done = settled.select(judged_key.alias("key")).distinct().withColumn("done", F.lit(True))
        still = rows(F.col("at") + window_ms >= mark).join(done, "key", "left")
        still = still.withColumn("settled", F.col("settled") | F.col("done").isNotNull()).drop("done")
        write_batch(still, held_root, batch_id)
        batch.unpersist()

    run_available(arrivals.writeStream.foreachBatch(step), os.path.join(root, "checkpoint"))
    last = spark.read.parquet(held_root).agg(F.max("batch")).first()[0]
    judged = spark.read.parquet(judged_root)
    result = judged.where(F.col("settled") | (F.col("batch") == last)).drop("settled", "batch")
    late = spark.read.parquet(late_root)
    if late.isEmpty():
        return result

    # Late rows can change the outcomes of all rows with their request ids.
    ids = late.select(F.coalesce("reply.request_id", "request.request_id").alias("request_id")).distinct()
    answers = rp.decode_rows(read_table(spark, "replies", replies_source)).join(ids, "request_id", "left_semi")
    without_id = late.where("reply is not null and reply.request_id is null").select("reply.*")
    asked = read_table(spark, "requests", requests_source).join(ids, "request_id", "left_semi")
    again = judge(rp.deliveries(answers.unionByName(without_id)), asked.dropDuplicates(["request_id"]), END)
    write_batch(again.drop("settled"), corrected_root, last)
    corrected = spark.read.parquet(batch_folder(corrected_root, last))
    if deliver:
        before = spark.read.parquet(corrected_root).where(F.col("batch") < last)
        known = judged.where("settled").select(judged_key.alias("key"), "outcome").unionByName(
            before.select(judged_key.alias("key"), "outcome"))
        new = corrected.withColumn("key", judged_key).join(known, ["key", "outcome"], "left_anti").drop("key")
        deliver(new, LATE_BATCHES + last)
    changed = corrected.select(judged_key.alias("key"))
    return result.withColumn("key", judged_key).join(changed, "key", "left_anti").drop("key").unionByName(corrected)


def correlate_stream(spark: SparkSession, replies_source: str, requests_source: str, root: str,
                     window_ms: int = discovery.POLL_TIMEOUT_MS, disorder_ms: int = DISORDER_MS) -> DataFrame:
    """Replies that answer a request within the window, each once."""
    def judge(replies: DataFrame, requests: DataFrame, mark: int) -> DataFrame:
        matches = rp.correlate(replies, requests).where(discovery.within(window_ms))
        return matches.withColumn("settled", F.lit(True))

    return judge_available(spark, replies_source, requests_source, root, "reply", window_ms, disorder_ms, judge)


def ingest_replies_stream(spark: SparkSession, replies_source: str, requests_source: str, root: str,
                          window_ms: int = discovery.POLL_TIMEOUT_MS, disorder_ms: int = DISORDER_MS) -> DataFrame:
    """Store matched poll replies as samples and write rejects to a second sink.

    A reply without a request stays open until no request for it can come.
    Stored samples go to ``samples``, rejects with their outcome to ``rejects``.
    A reject that a late request turns into a sample stays among the rejects too.
    Returns the outcome of every delivery.
    """
    def judge(replies: DataFrame, requests: DataFrame, mark: int) -> DataFrame:
        judged = rp.outcomes(rp.with_issued(replies, requests, window_ms))
        return judged.withColumn("settled", (F.col("outcome") != "unmatched")
                                 | F.col("fetched_at").isNull() | (F.col("fetched_at") < mark))

    def deliver(settled: DataFrame, batch_id: int) -> None:
        sm.append_samples(spark, settled.where("outcome = 'stored'"), os.path.join(root, "samples"), f"{batch_id:012d}")
        write_batch(settled.where("outcome <> 'stored'"), os.path.join(root, "rejects"), batch_id)

    return judge_available(spark, replies_source, requests_source, root, "reply", window_ms, disorder_ms,
                           judge, deliver)


def discovery_outcomes_stream(spark: SparkSession, requests_source: str, replies_source: str,
                              reachability: DataFrame | None, root: str,
                              window_ms: int = discovery.DISCOVERY_TIMEOUT_MS,
                              disorder_ms: int = DISORDER_MS) -> DataFrame:
    """Outcome of every discovery request, settled once its reply window has closed."""
    def judge(replies: DataFrame, requests: DataFrame, mark: int) -> DataFrame:
        judged = discovery.judge_requests(requests, replies, reachability, window_ms)
        return judged.select("request_id", "profile_id", "outcome", "reply_seq",
                             (F.col("sent_at") + window_ms < mark).alias("settled"))

    return judge_available(spark, replies_source, requests_source, root, "request", window_ms, disorder_ms, judge)
