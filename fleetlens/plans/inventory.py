"""Jobs over the inventory tables and API calls."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import analytics as an
from fleetlens.operators import discovery as dv
from fleetlens.operators import inventory as inv
from fleetlens.plans.common import table
from fleetlens.session import output_dir


def _t(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [table(spark, base_dir, n) for n in names]


def validate_credentials(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.validate_credentials(table(spark, base_dir, "api_calls"))


def validate_discovery_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.validate_discovery_profiles(table(spark, base_dir, "api_calls"))


def validate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.validate_keys(table(spark, base_dir, "api_calls"))


def validate_ip_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.validate_ip_addresses(*_t(spark, base_dir, "discoveryprofiles", "provision"))


def check_unique_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.check_unique_names(*_t(spark, base_dir, "api_calls", "credentialprofiles", "discoveryprofiles"))


def check_references(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.check_references(*_t(spark, base_dir, "discoveryprofiles", "provision", "credentialprofiles"))


def credentials_in_use(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.credentials_in_use(*_t(spark, base_dir, "credentialprofiles", "discoveryprofiles", "provision"))


def _export(spark: SparkSession, job: str, records: DataFrame) -> DataFrame:
    """Write records as JSON lines (one record per line) and return them as written."""
    path = os.path.join(output_dir(spark, job), "records")
    records.write.mode("overwrite").parquet(path + "_table")
    written = spark.read.parquet(path + "_table")
    written.select("record").write.mode("overwrite").text(path)
    return written


def list_credential_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return _export(spark, "list_credential_profiles",
                   inv.list_credential_profiles(table(spark, base_dir, "credentialprofiles")))


def list_discovery_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return _export(spark, "list_discovery_profiles",
                   inv.list_discovery_profiles(table(spark, base_dir, "discoveryprofiles")))


def lookup_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.lookup_profiles(*_t(spark, base_dir, "api_calls", "credentialprofiles", "discoveryprofiles"))


def poll_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.poll_targets(*_t(spark, base_dir, "provision", "credentialprofiles"))


def issue_poll_requests(spark: SparkSession, base_dir: str, round_id: str = "round-0",
                        sent_at: int | None = None) -> DataFrame:
    """Build one polling round's requests and write them to a request table; return the round."""
    monitors, creds = _t(spark, base_dir, "provision", "credentialprofiles")
    reqs = inv.issue_poll_requests(monitors, creds, round_id)
    root = output_dir(spark, "issue_poll_requests")
    path = os.path.join(root, "round")
    reqs.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    send_time = F.lit(sent_at).cast("bigint") if sent_at is not None else F.unix_millis(F.current_timestamp())
    (written.select("request_id", "request_type", "monitor_id", F.lit(None).cast("bigint").alias("profile_id"),
                    send_time.alias("sent_at"))
     .write.mode("overwrite").parquet(os.path.join(root, "requests", f"round={round_id}")))
    return written


def discovery_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.discovery_targets(*_t(spark, base_dir, "discoveryprofiles", "credentialprofiles"))


def run_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serve discovery-run calls: write every outcome and append requested rows as discovery requests."""
    calls, disc, creds = _t(spark, base_dir, "api_calls", "discoveryprofiles", "credentialprofiles")
    root = output_dir(spark, "run_discovery")
    path = os.path.join(root, "outcomes")
    inv.run_discovery(calls, disc, creds).write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    (out.filter(F.col("outcome") == "requested").join(calls.select("call_seq", "called_at"), "call_seq")
     .select("request_id", F.lit("discovery").alias("request_type"), F.lit(None).cast("bigint").alias("monitor_id"),
             "profile_id", F.col("called_at").alias("sent_at"))
     .write.mode("overwrite").parquet(os.path.join(root, "requests")))
    return out


def duplicate_address_monitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.duplicate_address_monitors(table(spark, base_dir, "provision"))


def fleet_inventory_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.fleet_inventory_report(*_t(spark, base_dir, "provision", "credentialprofiles", "systemdata"))


def discovery_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return dv.discovery_outcomes(*_t(spark, base_dir, "requests", "replies", "reachability"))


def apply_discovery_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mark profiles with a successful discovery; write the new table and the outcomes."""
    disc, reqs, reps, reach = _t(spark, base_dir, "discoveryprofiles", "requests", "replies", "reachability")
    new_table, outcomes = dv.apply_discovery_status(disc, dv.discovery_successes(
        dv.discovery_outcomes(reqs, reps, reach)))
    root = output_dir(spark, "apply_discovery_status")
    new_table.write.mode("overwrite").parquet(os.path.join(root, "discoveryprofiles"))
    outcomes.write.mode("overwrite").parquet(os.path.join(root, "outcomes"))
    return spark.read.parquet(os.path.join(root, "discoveryprofiles"))


def poll_request_timeouts(spark: SparkSession, base_dir: str) -> DataFrame:
    return dv.poll_request_timeouts(*_t(spark, base_dir, "requests", "replies"))


def poll_reply_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return dv.poll_reply_latency(*_t(spark, base_dir, "requests", "replies"))


def monitor_latest_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.monitor_latest_sample(table(spark, base_dir, "systemdata"))
