"""Outages: runs of polls that got no success in time, per monitor and over the whole fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators import replies as rp
from fleetlens.operators.discovery import POLL_TIMEOUT_MS
from fleetlens.operators.sequence import ordered_scan, time_segment


def poll_results(requests: DataFrame, replies: DataFrame, timeout_ms: int = POLL_TIMEOUT_MS) -> DataFrame:
    """``monitor_id, request_id, sent_at, answered, succeeded`` of every poll, judged by replies within the timeout."""
    polls = (requests.where("request_type = 'provisioning' and monitor_id is not null").dropDuplicates(["request_id"])
             .select("request_id", "monitor_id", "sent_at"))
    answers = rp.answers(rp.decode_rows(replies)).select(
        F.col("request_id").alias("answered_id"), "received_at", (F.lower("status") == "success").alias("success"))
    in_time = (F.col("answered_id") == F.col("request_id")) & F.col("received_at").between(
        F.col("sent_at"), F.col("sent_at") + timeout_ms)
    return (polls.join(answers, in_time, "left").groupBy("request_id", "monitor_id", "sent_at")
            .agg(F.count("answered_id").cast("boolean").alias("answered"),
                 F.coalesce(F.max("success"), F.lit(False)).alias("succeeded")))


def monitor_outages(requests: DataFrame, replies: DataFrame, timeout_ms: int = POLL_TIMEOUT_MS) -> DataFrame:
    """Every run of consecutive failed polls of a monitor, with the successful poll that ends it.

    The number of successes before a failed poll names its run, and the success that
    comes next belongs to it. So runs are put together by an aggregation, however long
    they are and however many segments of the ordered scan they cross.
    """
    polls = ordered_scan(poll_results(requests, replies, timeout_ms), "monitor_id", ["sent_at", "request_id"],
                         time_segment("sent_at"), count_flags=["succeeded"])
    run = F.col("cum_succeeded") - F.col("succeeded").cast("bigint")
    failed = ~F.col("succeeded")
    first = F.min(F.when(failed, F.struct("sent_at", "request_id")))
    return (polls.groupBy("monitor_id", run.alias("run"))
            .agg(first.alias("first"), F.count_if(failed).alias("failed_polls"),
                 F.count_if(failed & ~F.col("answered")).alias("unanswered"),
                 F.max(F.when(F.col("succeeded"), F.col("sent_at"))).alias("recovered_at"))
            .where("failed_polls > 0")
            .select("monitor_id", F.col("first.request_id").alias("first_request_id"), F.col("first.sent_at").alias("started_at"),
                    "failed_polls", "unanswered", "recovered_at"))


def fleet_outage_timeline(outages: DataFrame) -> DataFrame:
    """How many monitors were down from each moment to the next change.

    Starts and recoveries are added up by moment first, so those that cancel out make no
    period. The next change is the one before in an ordered scan from the end.
    """
    moments = outages.select(F.explode(F.array(
        F.struct(F.col("started_at").alias("from_at"), F.lit(1).alias("change")),
        F.struct(F.col("recovered_at").alias("from_at"), F.lit(-1).alias("change")))).alias("m")).select("m.*")
    changes = (moments.where("from_at is not null").groupBy("from_at").agg(F.sum("change").alias("change"))
               .where("change <> 0").withColumn("fleet", F.lit(0)))
    counted = ordered_scan(changes, "fleet", ["from_at"], time_segment("from_at"), count_flags=["change"])
    backwards = counted.select("fleet", "from_at", F.col("cum_change").alias("monitors_down"), (-F.col("from_at")).alias("back"))
    return ordered_scan(backwards, "fleet", ["back"], time_segment("back"), lag_columns=["from_at"]).select(
        "from_at", F.col("prev_from_at").alias("until_at"), "monitors_down")
