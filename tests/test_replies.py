import json
import os

from fleetlens.operators import replies as rp
from fleetlens.sources.tables import read_table, table_path

REPLY_SCHEMA = "reply_seq bigint, raw string, received_at bigint"
REQUEST_SCHEMA = "request_id string, request_type string, monitor_id bigint, profile_id bigint, sent_at bigint"


def wrap(obj) -> str:
    """A reply as the collector sends it: a JSON string literal holding the envelope."""
    return json.dumps(obj if isinstance(obj, str) else json.dumps(obj))


# Made-up collector traffic for the reply rules.
RESULT = {"SystemName": "h", "SystemCPUPercent": 10}
REPLIES = [
    (1, wrap({"requestID": "a", "status": "Success", "RequestType": "provisioning", "monitor_id": 7, "result": RESULT}), 100),
    (2, wrap({"requestID": "b", "status": "fail", "RequestType": "PROVISIONING", "monitor_id": 7,
              "errors": {"error": "timeout"}}), 100),
    (3, wrap({"requestID": "c", "status": "success", "RequestType": "provisioning", "result": {},
              "errors": {"error": "x"}}), 100),
    (4, wrap({"requestID": "d", "status": "success", "RequestType": "provisioning", "result": RESULT}), 100),
    (5, wrap({"status": "OK", "RequestType": "health", "requestID": ""}), 100),
    (6, wrap({"requestID": "e", "status": "ok", "RequestType": "provisioning", "monitor_id": 1}), 100),
    (7, wrap({"requestID": "f", "RequestType": "provisioning"}), 100),
    (8, '"{\\"status\\":\\"x\\"', 100),
    (9, wrap({"requestID": "zzz", "status": "success", "RequestType": "provisioning", "result": RESULT}), 100),
    (10, wrap({"requestID": "g", "status": "success", "RequestType": "discovery", "result": RESULT}), 100),
    (11, "   ", 100),
    (12, json.dumps({"requestID": "a", "status": "success"}), 100),
    (13, wrap({"requestID": "h", "status": "success", "RequestType": "provisioning", "monitor_id": 3,
               "result": {"SystemThreads": 12.5}}), 100),
    (14, wrap({"requestID": "i", "status": "success", "RequestType": "other", "result": RESULT}), 100),
    (1, wrap({"requestID": "a", "status": "Success", "RequestType": "provisioning", "monitor_id": 7, "result": RESULT}), 100),
    (15, wrap({"requestID": "a", "status": "Success", "RequestType": "provisioning", "monitor_id": 7, "result": RESULT}), 100),
]
REQUESTS = [(r, "provisioning", 7, None, 50) for r in "abcdefhi"] + [("g", "discovery", None, 3, 50),
                                                                       ("a", "provisioning", 7, None, 50)]


def _frames(spark):
    return spark.createDataFrame(REPLIES, REPLY_SCHEMA), spark.createDataFrame(REQUESTS, REQUEST_SCHEMA)


def test_classify_outcomes(spark):
    replies, requests = _frames(spark)
    got = {r.reply_seq: r for r in rp.classify(replies, requests).collect()}
    # Status "ok" is a failed poll whose errors payload is absent, so row 6 has an empty payload.
    expected = {1: "stored", 2: "stored", 3: "empty_payload", 4: "stored", 5: "health", 6: "empty_payload",
                7: "malformed", 8: "malformed", 9: "unmatched", 10: "discovery", 11: "blank",
                12: "malformed", 13: "invalid_sample", 14: "other_type", 15: "stored"}
    assert {k: v.outcome for k, v in got.items()} == expected
    assert got[4].monitor_id == -1
    assert json.loads(got[2].system_info) == {"error": "timeout"}
    assert json.loads(got[1].system_info) == RESULT


def test_route_and_correlate(spark):
    replies, requests = _frames(spark)
    routes = {r.reply_seq: r.route for r in rp.route_replies(replies).collect()}
    assert routes[5] == "health" and routes[8] == "malformed" and routes[12] == "malformed"
    assert routes[14] == "dropped" and routes[10] == "discovery" and 11 not in routes
    matched = {r.reply_seq for r in rp.correlate_replies(replies, requests).collect()}
    unmatched = {r.reply_seq for r in rp.unmatched_replies(replies, requests).collect()}
    assert 9 in unmatched and 9 not in matched and 5 not in matched | unmatched
    assert {1, 15} <= matched


def _python_route(raw):
    if raw.strip() == "":
        return None
    try:
        inner = json.loads(raw)
        env = json.loads(inner) if isinstance(inner, str) else None
    except ValueError:
        env = None
    if not isinstance(env, dict) or not isinstance(env.get("status"), str):
        return "malformed"
    if env["status"] == "OK":
        return "health"
    t = env.get("RequestType")
    t = t.lower() if isinstance(t, str) else None
    return t if t in ("provisioning", "discovery") else "dropped"


def test_route_matches_python_decoder_on_tables(spark, data_root):
    base = os.path.join(data_root, "odd")
    replies = read_table(spark, "replies", table_path(base, "replies"))
    got = {r.reply_seq: r.route for r in rp.route_replies(replies).collect()}
    exp = {}
    for r in replies.dropDuplicates(["reply_seq"]).collect():
        route = _python_route(r.raw)
        if route is not None:
            exp[r.reply_seq] = route
    assert got == exp
