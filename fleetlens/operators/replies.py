"""From raw collector messages to sample rows.

A reply is a JSON *string literal* whose content is a JSON object (the
envelope): ``{requestID, status, RequestType, monitor_id, result{}, errors{}}``.
Decoding parses the literal, then the envelope, with duplicate keys keeping
the last value. Everything is column expressions; a bad message never fails
a task, it only gets a reject outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import jsonfields as jf
from fleetlens.functions import metrics as mx

ENVELOPE_FIELDS = ["requestID", "status", "RequestType", "monitor_id", "result", "errors"]
HEALTH_STATUS = "OK"


def deliveries(replies: DataFrame) -> DataFrame:
    """One row per reply_seq (rows repeating a reply_seq are copies of one delivery)."""
    return replies.dropDuplicates(["reply_seq"])


def _blank(raw: Column) -> Column:
    return F.coalesce(raw.rlike(r"\A\s*\z"), F.lit(True))


def decode(replies: DataFrame) -> DataFrame:
    """Decode every delivery once.

    Copies are removed after decoding, so only the decoded columns that a query
    uses are shuffled, never the raw text.
    """
    return deliveries(decode_rows(replies))


def decode_rows(replies: DataFrame, *also: str) -> DataFrame:
    """Envelope columns of every row, with its ``reply_seq``, ``received_at`` and the columns ``also``.

    Added columns: ``blank``, ``decoded``, ``request_id``, ``status``,
    ``request_type``, ``monitor_id`` (JSON integer within 64 bits),
    ``monitor_id_present``, ``result``, ``errors`` (JSON text of objects).
    """
    outer = F.try_parse_json(F.col("raw"))
    content = F.when(F.schema_of_variant(outer) == F.lit("STRING"), F.try_variant_get(outer, "$", "string"))
    df = replies.withColumn("_content", content)
    df = df.withColumn("_env", jf.parse_fields(F.col("_content"), ENVELOPE_FIELDS, ["result", "errors"]))
    env = F.col("_env")
    mid = env["monitor_id"]
    return df.select(
        "reply_seq", "received_at", *also,
        _blank(F.col("raw")).alias("blank"),
        (F.col("_content").isNotNull() & jf.is_json_object_text(F.col("_content"))).alias("decoded"),
        jf.string_value(env["requestID"]).alias("request_id"),
        jf.string_value(env["status"]).alias("status"),
        jf.string_value(env["RequestType"]).alias("request_type"),
        jf.integer_value(mid).alias("monitor_id"),
        (~jf.is_json_null_or_absent(mid)).alias("monitor_id_present"),
        _object_text(F.col("_content"), env, "result").alias("result"),
        _object_text(F.col("_content"), env, "errors").alias("errors"))


def _object_text(content: Column, env: Column, field: str) -> Column:
    """JSON text of a field that holds an object; a string with such text inside is none."""
    kind = F.from_json(content, f"`{field}` STRUCT<`_`: STRING>")[field]
    return F.when(kind.isNotNull() & jf.is_json_object_text(env[field]), env[field])


def decode_replies(replies: DataFrame) -> DataFrame:
    """Envelope fields of every decoded, non-blank delivery."""
    d = decode(replies).filter(~F.col("blank") & F.col("decoded"))
    return d.select("reply_seq", "request_id", "status", "request_type", "monitor_id", "result", "errors",
                    "received_at")


def route(decoded: DataFrame) -> Column:
    """malformed, health, provisioning, discovery or dropped."""
    rtype = F.lower(F.col("request_type"))
    return (F.when(~F.col("decoded") | F.col("status").isNull(), F.lit("malformed"))
            .when(F.col("status") == F.lit(HEALTH_STATUS), F.lit("health"))
            .when(rtype == F.lit("provisioning"), F.lit("provisioning"))
            .when(rtype == F.lit("discovery"), F.lit("discovery"))
            .otherwise(F.lit("dropped")))


def route_replies(replies: DataFrame) -> DataFrame:
    """Route of every non-blank delivery; request matching plays no part."""
    d = decode(replies).filter(~F.col("blank"))
    return d.select("reply_seq", route(d).alias("route"))


def candidates(replies: DataFrame) -> DataFrame:
    """Decoded deliveries with a string status other than the health status."""
    return answers(decode(replies))


def answers(decoded: DataFrame) -> DataFrame:
    """The candidates among decoded deliveries."""
    return decoded.filter(F.col("decoded") & F.col("status").isNotNull() & (F.col("status") != F.lit(HEALTH_STATUS)))


def issued(requests: DataFrame, request_type: str | None = None) -> DataFrame:
    """Distinct issued requests (rows repeating a request_id are copies)."""
    r = requests if request_type is None else requests.filter(F.col("request_type") == request_type)
    return r.dropDuplicates(["request_id"]).select(
        "request_id", F.col("request_type").alias("issued_type"),
        F.col("monitor_id").alias("request_monitor_id"), "profile_id", "sent_at")


def correlate_replies(replies: DataFrame, requests: DataFrame) -> DataFrame:
    """Candidate replies whose request id was issued, with the request's send time."""
    return correlate(decode(replies), requests)


def correlate(decoded: DataFrame, requests: DataFrame) -> DataFrame:
    """As :func:`correlate_replies`, for decoded deliveries."""
    m = answers(decoded).join(issued(requests), "request_id", "inner")
    return m.select("reply_seq", "request_id", "request_type", "monitor_id", "sent_at", "received_at")


def unmatched_replies(replies: DataFrame, requests: DataFrame) -> DataFrame:
    """Candidate replies whose request id is missing or was never issued."""
    c = candidates(replies)
    u = c.join(issued(requests).select("request_id"), "request_id", "left_anti")
    return u.select("reply_seq", "request_id", "received_at")


def payload(status: Column) -> Column:
    """result on success (any case), else errors; a missing or empty object gives NULL."""
    chosen = F.when(F.lower(status) == F.lit("success"), F.col("result")).otherwise(F.col("errors"))
    return F.when(jf.is_nonempty_object_text(chosen), chosen)


def sample_monitor_id() -> Column:
    """The reply's monitor id, -1 when it is missing or JSON null."""
    return F.when(~F.col("monitor_id_present"), F.lit(-1).cast("bigint")).otherwise(F.col("monitor_id"))


def replies_to_samples(replies: DataFrame, requests: DataFrame) -> DataFrame:
    """Sample rows from matched poll replies (no metric check)."""
    c = candidates(replies).filter(F.lower(F.col("request_type")) == F.lit("provisioning"))
    m = c.join(issued(requests).select("request_id"), "request_id", "left_semi")
    return m.select("reply_seq", sample_monitor_id().alias("monitor_id"),
                    payload(F.col("status")).alias("system_info"), F.col("received_at").alias("fetched_at"))


def metric_cast_failures(doc: Column) -> Column:
    """Names of numeric metric keys whose non-null value fails its cast, in key order."""
    def failures(text: Column) -> Column:
        return F.array_compact(F.array(*[
            F.when(text[key].isNotNull() & mx.cast_metric(text[key], kind).isNull(), F.lit(key))
            for key, _, kind in mx.NUMERIC_METRICS]))

    # As an element of an array the document is parsed once, not again for each key.
    return F.transform(F.array(mx.metric_text(doc, [k for k, _, _ in mx.NUMERIC_METRICS])), failures)[0]


OUTCOMES = ["blank", "malformed", "health", "unmatched", "discovery", "other_type", "empty_payload",
            "invalid_sample", "stored"]


ABSENT_ID_BUCKETS = 256


def with_issued(decoded: DataFrame, requests: DataFrame, match_window_ms: int | None = None) -> DataFrame:
    """Add ``issued``: whether a request has the delivery's requestID (and was sent within the window when given).

    Deliveries without a requestID are spread over the join's partitions, however many they are.
    """
    sent = issued(requests).select("request_id", F.lit(0).alias("bucket"), "sent_at", F.lit(True).alias("known"))
    bucket = F.when(F.col("request_id").isNull(), F.pmod("reply_seq", F.lit(ABSENT_ID_BUCKETS)).cast("int")).otherwise(0)
    joined = decoded.withColumn("bucket", bucket).join(sent, ["request_id", "bucket"], "left")
    in_time = F.lit(True) if match_window_ms is None else F.col("received_at").between(
        F.col("sent_at"), F.col("sent_at") + match_window_ms)
    return joined.withColumn("issued", F.coalesce(F.col("known") & in_time, F.lit(False))).drop("bucket", "sent_at", "known")


def classify(replies: DataFrame, requests: DataFrame, match_window_ms: int | None = None) -> DataFrame:
    """One outcome per delivery: what ingest does with it, first rule that applies.

    With ``match_window_ms`` a reply matches only a request with the same id
    sent at most that long before it was received (and not after it).
    """
    return outcomes(with_issued(decode(replies), requests, match_window_ms))


def outcomes(matched: DataFrame) -> DataFrame:
    """Outcome, monitor id, payload and fetch time of decoded deliveries with ``issued``."""
    rtype = F.lower(F.col("request_type"))
    pl = payload(F.col("status"))
    bad_monitor = F.col("monitor_id_present") & F.col("monitor_id").isNull()
    outcome = (F.when(F.col("blank"), F.lit("blank"))
               .when(~F.col("decoded") | F.col("status").isNull(), F.lit("malformed"))
               .when(F.col("status") == F.lit(HEALTH_STATUS), F.lit("health"))
               .when(~F.col("issued"), F.lit("unmatched"))
               .when(F.coalesce(rtype == F.lit("discovery"), F.lit(False)), F.lit("discovery"))
               .when(F.coalesce(rtype != F.lit("provisioning"), F.lit(True)), F.lit("other_type"))
               .when(pl.isNull(), F.lit("empty_payload"))
               .when((F.size(metric_cast_failures(pl)) > 0) | bad_monitor, F.lit("invalid_sample"))
               .otherwise(F.lit("stored")))
    out = matched.withColumn("outcome", outcome)
    keep_doc = F.col("outcome").isin("stored", "invalid_sample")
    return out.select(
        "reply_seq", "outcome",
        F.when(F.col("decoded"), sample_monitor_id()).alias("monitor_id"),
        F.when(keep_doc, pl).alias("system_info"),
        F.col("received_at").alias("fetched_at"))
