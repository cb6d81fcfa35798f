"""Inventory tables: body validation, references, exports, lookups and targets.

The management API validates one request at a time; here each rule is a
column expression applied to a whole batch of calls or a whole table.
Lookups against the credential, profile and monitor tables are joins; the
planner (with adaptive execution) broadcasts a side only when its measured
size is under the broadcast threshold and uses a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import jsonfields as jf
from fleetlens.functions import keys as keyfn
from fleetlens.functions.ipaddr import MAX_IP_LENGTH, ip_family, is_valid_ip

MAX_NAME_LENGTH = 255
MASK = "********"

# Defaults of a poll request when the monitor's credential or a field is missing.
POLL_DEFAULTS = {"username": "default_user", "password": "default_password", "system_type": "unknown",
                 "ip": "0.0.0.0", "port": 5985}

CREDENTIAL_FIELDS = ["username", "password", "system_type"]


def _arr(*items: Column) -> Column:
    return F.array_compact(F.array(*items))


def _name_errors(name_v: Column) -> list[Column]:
    name = jf.string_value(name_v)
    return [F.when(name.isNull(), F.lit("name_missing")),
            F.when(name == F.lit(""), F.lit("name_empty")),
            F.when(F.length(name) > F.lit(MAX_NAME_LENGTH), F.lit("name_too_long"))]


def _object_field(body: Column, field: str) -> tuple[Column, Column]:
    """(is_object, raw JSON text) of an object-valued field of ``body``."""
    typed = jf.parse_fields(body, [field])[field]
    text = jf.parse_fields(body, [field], [field])[field]
    is_obj = (F.coalesce(F.startswith(jf.json_type(typed), F.lit("OBJECT")), F.lit(False))
              | (typed.isNull() & F.coalesce(jf.is_json_object_text(text), F.lit(False))))
    return is_obj, text


def credential_body_errors(body: Column) -> Column:
    """Errors of a credential create/update body, in a fixed order."""
    is_body = F.coalesce(jf.is_json_object_text(body), F.lit(False))
    fields = jf.parse_fields(body, ["credential_profile_name"])
    cfg_ok, cfg_text = _object_field(body, "credentialconfig")
    cfg = jf.parse_fields(cfg_text, CREDENTIAL_FIELDS)
    cfg_errors = [F.when(cfg_ok & jf.is_json_null_or_absent(cfg[f]), F.lit(f"{f}_missing"))
                  for f in CREDENTIAL_FIELDS]
    checks = _arr(*_name_errors(fields["credential_profile_name"]),
                  F.when(~cfg_ok, F.lit("config_missing")), *cfg_errors)
    return F.when(~is_body, F.array(F.lit("body_missing"))).otherwise(checks)


def discovery_body_errors(body: Column) -> Column:
    """Errors of a discovery-profile create/update body, in a fixed order."""
    is_body = F.coalesce(jf.is_json_object_text(body), F.lit(False))
    f = jf.parse_fields(body, ["discovery_profile_name", "credential_profile_id", "ip", "port"])
    cred = jf.integer_value(f["credential_profile_id"])
    ip = jf.string_value(f["ip"])
    port = jf.integer_value(f["port"])
    checks = _arr(
        *_name_errors(f["discovery_profile_name"]),
        F.when(cred.isNull() | (cred <= 0), F.lit("credential_invalid")),
        F.when(ip.isNull(), F.lit("ip_missing")),
        F.when(ip.isNotNull() & ~is_valid_ip(ip), F.lit("ip_invalid")),
        F.when(F.length(ip) > F.lit(MAX_IP_LENGTH), F.lit("ip_too_long")),
        F.when(jf.is_json_null_or_absent(f["port"]), F.lit("port_missing")),
        F.when(~jf.is_json_null_or_absent(f["port"]) & (port.isNull() | ~port.between(1, 65535)),
               F.lit("port_invalid")))
    return F.when(~is_body, F.array(F.lit("body_missing"))).otherwise(checks)


def credential_body_values(body: Column) -> list[Column]:
    """Stored columns of a credential body: name and config (raw JSON object text)."""
    f = jf.parse_fields(body, ["credential_profile_name", "credentialconfig"], ["credentialconfig"])
    return [jf.string_value(jf.parse_fields(body, ["credential_profile_name"])["credential_profile_name"])
            .alias("credential_profile_name"), f["credentialconfig"].alias("credentialconfig")]


def discovery_body_values(body: Column) -> list[Column]:
    """Stored columns of a discovery body: name, credential id, ip and port."""
    f = jf.parse_fields(body, ["discovery_profile_name", "credential_profile_id", "ip", "port"])
    return [jf.string_value(f["discovery_profile_name"]).alias("discovery_profile_name"),
            jf.integer_value(f["credential_profile_id"]).alias("credential_profile_id"),
            jf.string_value(f["ip"]).alias("ip"),
            jf.integer_value(f["port"]).cast("int").alias("port")]


def calls_of(api_calls: DataFrame, resource: str | list[str], actions: list[str]) -> DataFrame:
    res = [resource] if isinstance(resource, str) else resource
    return api_calls.filter(F.col("resource").isin(*res) & F.col("action").isin(*actions))


def validate_credentials(api_calls: DataFrame) -> DataFrame:
    calls = calls_of(api_calls, "credential", ["create", "update"])
    out = calls.select("call_seq", credential_body_errors(F.col("body")).alias("errors"))
    return out.select("call_seq", (F.size("errors") == 0).alias("valid"), "errors")


def validate_discovery_profiles(api_calls: DataFrame) -> DataFrame:
    calls = calls_of(api_calls, "discovery", ["create", "update"])
    out = calls.select("call_seq", discovery_body_errors(F.col("body")).alias("errors"))
    return out.select("call_seq", (F.size("errors") == 0).alias("valid"), "errors")


KEYED_ACTIONS = ["update", "delete", "get", "run", "provision", "deactivate", "history"]


def validate_keys(api_calls: DataFrame) -> DataFrame:
    calls = api_calls.filter(F.col("action").isin(*KEYED_ACTIONS))
    key = F.col("path_key")
    return calls.select("call_seq", "path_key", keyfn.key_value(key).isNotNull().alias("valid"),
                        keyfn.key_value(key).alias("key_value"), keyfn.key_reason(key).alias("reason"))


def validate_ip_addresses(discovery: DataFrame, monitors: DataFrame) -> DataFrame:
    rows = (discovery.select(F.lit("discovery").alias("source"), F.col("id").alias("row_id"), "ip")
            .unionByName(monitors.select(F.lit("monitor").alias("source"), F.col("monitor_id").alias("row_id"), "ip")))
    return rows.select("source", "row_id", "ip", is_valid_ip(F.col("ip")).alias("valid"),
                       ip_family(F.col("ip")).alias("family"))


NAME_FIELD = {"credential": "credential_profile_name", "discovery": "discovery_profile_name"}


def check_unique_names(api_calls: DataFrame, credentials: DataFrame, discovery: DataFrame) -> DataFrame:
    """Create calls whose name is taken by the table ('existing') or by an earlier call ('earlier_call')."""
    calls = calls_of(api_calls, ["credential", "discovery"], ["create"])
    name = F.when(F.col("resource") == "credential",
                  jf.string_value(jf.parse_fields(F.col("body"), ["credential_profile_name"])["credential_profile_name"])) \
        .otherwise(jf.string_value(jf.parse_fields(F.col("body"), ["discovery_profile_name"])["discovery_profile_name"]))
    named = calls.select("call_seq", "resource", name.alias("name")).filter(F.col("name").isNotNull())
    taken = (credentials.select(F.lit("credential").alias("resource"), F.col("credential_profile_name").alias("name"))
             .unionByName(discovery.select(F.lit("discovery").alias("resource"),
                                           F.col("discovery_profile_name").alias("name")))
             .distinct().withColumn("_taken", F.lit(True)))
    first = named.groupBy("resource", "name").agg(F.min("call_seq").alias("_first"))
    out = named.join(taken, ["resource", "name"], "left").join(first, ["resource", "name"], "left")
    conflict = (F.when(F.col("_taken"), F.lit("existing"))
                .when(F.col("_first") < F.col("call_seq"), F.lit("earlier_call")))
    return out.select("call_seq", "resource", "name", conflict.alias("conflict"))


def check_references(discovery: DataFrame, monitors: DataFrame, credentials: DataFrame) -> DataFrame:
    """Stored rows naming a credential id that does not exist."""
    ids = credentials.select(F.col("id").alias("credential_id"))
    d = (discovery.select(F.lit("discovery").alias("source"), F.col("id").alias("row_id"),
                          F.col("credential_profile_id").alias("credential_id"),
                          F.lit(None).cast("boolean").alias("active"))
         .join(ids, "credential_id", "left_anti"))
    m = (monitors.select(F.lit("monitor").alias("source"), F.col("monitor_id").alias("row_id"), "credential_id",
                         F.col("is_active").alias("active"))
         .join(ids, "credential_id", "left_anti"))
    return d.unionByName(m).select("source", "row_id", "credential_id", "active")


def credential_usage(credentials: DataFrame, discovery: DataFrame, monitors: DataFrame) -> DataFrame:
    """Per credential: active and inactive monitors and discovery profiles that use it."""
    mon = monitors.groupBy(F.col("credential_id").alias("id")).agg(
        F.sum(F.col("is_active").cast("long")).alias("active_monitors"),
        F.sum((~F.col("is_active")).cast("long")).alias("inactive_monitors"))
    dis = discovery.groupBy(F.col("credential_profile_id").alias("id")).agg(
        F.count(F.lit(1)).alias("discovery_profiles"))
    out = credentials.select("id").join(mon, "id", "left").join(dis, "id", "left")
    out = out.select("id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                             for c in ["active_monitors", "inactive_monitors", "discovery_profiles"]])
    blocked = (F.when(F.col("active_monitors") > 0, F.lit("active_monitor"))
               .when(F.col("discovery_profiles") > 0, F.lit("referenced")))
    return out.withColumn("blocked_by", blocked)


def credentials_in_use(credentials: DataFrame, discovery: DataFrame, monitors: DataFrame) -> DataFrame:
    return credential_usage(credentials, discovery, monitors)


def credential_record(mask_password: bool = True) -> Column:
    """JSON record of a credential row with credentialconfig nested (password masked)."""
    cfg = F.from_json(jf.with_single_keys(F.col("credentialconfig")), "map<string,variant>")
    if mask_password:
        cfg = F.transform_values(cfg, lambda k, v: F.when(k == F.lit("password"),
                                                          F.parse_json(F.lit(f'"{MASK}"'))).otherwise(v))
    opts = {"ignoreNullFields": "false"}
    as_obj = F.to_json(F.struct("id", "credential_profile_name", cfg.alias("credentialconfig")), opts)
    as_text = F.to_json(F.struct("id", "credential_profile_name", "credentialconfig"), opts)
    is_obj = F.coalesce(jf.is_json_object_text(F.col("credentialconfig")), F.lit(False))
    return F.when(is_obj, as_obj).otherwise(as_text)


DISCOVERY_COLUMNS = ["id", "discovery_profile_name", "credential_profile_id", "ip", "port", "discovery_status"]


def discovery_record() -> Column:
    return F.to_json(F.struct(*DISCOVERY_COLUMNS), {"ignoreNullFields": "false"})


def list_credential_profiles(credentials: DataFrame) -> DataFrame:
    return credentials.select("id", credential_record().alias("record"))


def list_discovery_profiles(discovery: DataFrame) -> DataFrame:
    return discovery.select("id", discovery_record().alias("record"))


def lookup_profiles(api_calls: DataFrame, credentials: DataFrame, discovery: DataFrame) -> DataFrame:
    """Get-by-id calls answered in bulk against the tables as given."""
    calls = calls_of(api_calls, ["credential", "discovery"], ["get"]) \
        .select("call_seq", "resource", keyfn.key_value(F.col("path_key")).alias("id"))
    records = (list_credential_profiles(credentials).withColumn("resource", F.lit("credential"))
               .unionByName(list_discovery_profiles(discovery).withColumn("resource", F.lit("discovery"))))
    out = calls.join(records, ["resource", "id"], "left")
    outcome = (F.when(F.col("id").isNull(), F.lit("invalid_key"))
               .when(F.col("record").isNull(), F.lit("not_found")).otherwise(F.lit("found")))
    return out.select("call_seq", "resource", outcome.alias("outcome"), "record")


def login_fields(config: Column, default: str | dict[str, str]) -> list[Column]:
    """username, password, system_type from a credential config; JSON strings only, else the default."""
    f = jf.parse_fields(config, CREDENTIAL_FIELDS)
    out = []
    for name in CREDENTIAL_FIELDS:
        d = default[name] if isinstance(default, dict) else default
        out.append(F.coalesce(jf.string_value(f[name]), F.lit(d)).alias(name))
    return out


def poll_targets(monitors: DataFrame, credentials: DataFrame) -> DataFrame:
    """Every active monitor with its credential's login fields (defaults where missing)."""
    creds = credentials.select(F.col("id").alias("credential_id"), "credentialconfig",
                               F.lit(True).alias("_found"))
    active = monitors.filter(F.col("is_active"))
    joined = active.join(creds, "credential_id", "left")
    return joined.select("monitor_id", "ip", "port", *login_fields(F.col("credentialconfig"), POLL_DEFAULTS),
                         F.coalesce(F.col("_found"), F.lit(False)).alias("credential_found"))


def stable_request_id(*parts: Column) -> Column:
    """A UUID-shaped id derived from the parts, identical on every retry."""
    h = F.sha2(F.concat_ws(":", *[p.cast("string") for p in parts]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def issue_poll_requests(monitors: DataFrame, credentials: DataFrame, round_id: str) -> DataFrame:
    """One poll request per active monitor for polling round ``round_id``."""
    t = poll_targets(monitors, credentials)
    return t.select(
        "monitor_id",
        stable_request_id(F.lit("provisioning"), F.col("monitor_id"), F.lit(round_id)).alias("request_id"),
        F.lit("provisioning").alias("request_type"),
        F.coalesce(F.col("ip"), F.lit(POLL_DEFAULTS["ip"])).alias("ip"),
        F.coalesce(F.col("port"), F.lit(POLL_DEFAULTS["port"])).alias("port"),
        "username", "password", "system_type", "credential_found")


def discovery_targets(discovery: DataFrame, credentials: DataFrame) -> DataFrame:
    """Every discovery profile joined to its credential ('' for missing login fields)."""
    creds = credentials.select(F.col("id").alias("credential_profile_id"), "credentialconfig")
    j = discovery.join(creds, "credential_profile_id", "inner")
    return j.select(F.col("id").alias("profile_id"), "ip", "port", *login_fields(F.col("credentialconfig"), ""))


def run_discovery(api_calls: DataFrame, discovery: DataFrame, credentials: DataFrame) -> DataFrame:
    """Discovery-run calls: one discovery request per valid call whose profile and credential exist."""
    calls = calls_of(api_calls, "discovery", ["run"]).select(
        "call_seq", keyfn.key_value(F.col("path_key")).alias("profile_id"))
    targets = discovery_targets(discovery, credentials)
    j = calls.join(targets, "profile_id", "left")
    outcome = (F.when(F.col("profile_id").isNull(), F.lit("invalid_key"))
               .when(F.col("ip").isNull(), F.lit("not_found")).otherwise(F.lit("requested")))
    req = F.col("outcome") == "requested"
    out = j.withColumn("outcome", outcome)
    return out.select(
        "call_seq", "outcome", F.when(req, F.col("profile_id")).alias("profile_id"),
        F.when(req, stable_request_id(F.lit("discovery"), F.col("call_seq"), F.col("profile_id"))).alias("request_id"),
        *[F.when(req, F.col(c)).alias(c) for c in ["ip", "port", "username", "password", "system_type"]])


def duplicate_address_monitors(monitors: DataFrame) -> DataFrame:
    """Addresses with two or more active monitors, with their ids ascending."""
    active = monitors.filter(F.col("is_active"))
    g = active.groupBy("ip").agg(F.count(F.lit(1)).alias("active_monitors"),
                                 F.array_sort(F.collect_list("monitor_id")).alias("monitor_ids"))
    return g.filter(F.col("active_monitors") >= 2)


def fleet_inventory_report(monitors: DataFrame, credentials: DataFrame, samples: DataFrame) -> DataFrame:
    """One row per monitor: address, credential name, status and sample counts."""
    from fleetlens.functions.metrics import is_error_document
    stats = samples.groupBy("monitor_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum(is_error_document(F.col("system_info")).cast("long")).alias("error_samples"),
        F.max("fetched_at").alias("last_fetched_at"))
    names = credentials.select(F.col("id").alias("credential_id"), "credential_profile_name")
    out = monitors.join(names, "credential_id", "left").join(stats, "monitor_id", "left")
    return out.select("monitor_id", "ip", "port", "is_active", "credential_id", "credential_profile_name",
                      F.coalesce(F.col("samples"), F.lit(0)).cast("long").alias("samples"),
                      F.coalesce(F.col("error_samples"), F.lit(0)).cast("long").alias("error_samples"),
                      "last_fetched_at")
