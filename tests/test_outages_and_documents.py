"""Outages, document keys and failure causes against plain loops over all rows."""

import json
import math
import os
import random
from collections import defaultdict

import pytest

from fleetlens.operators import documents, insights, outages
from fleetlens.plans import analytics
from fleetlens.plans.common import table
from fleetlens.schemas import schema
from tests.conftest import samples_df

HOUR = 3_600_000


def members(text):
    """Members of a JSON object, the last of each name; text in text is not taken apart."""
    try:
        found = json.loads(text)
    except (TypeError, ValueError):
        return {}
    return found if isinstance(found, dict) else {}


def outages_of(requests, replies):
    """Outages by walking through each monitor's polls."""
    answers = defaultdict(list)
    for r in replies:
        try:
            outer = json.loads(r.raw)
        except (TypeError, ValueError):
            continue
        body = members(outer) if isinstance(outer, str) else {}
        if isinstance(body.get("status"), str) and body["status"] != "OK" and r.received_at is not None:
            answers[json.dumps(body.get("requestID"))].append((r.received_at, body["status"].lower() == "success"))
    polls = defaultdict(set)
    for r in requests:
        if r.request_type == "provisioning" and r.monitor_id is not None:
            polls[r.monitor_id].add((r.sent_at, r.request_id))
    out = set()
    for monitor, some in polls.items():
        run = []
        for sent, request in sorted(some):
            timely = [ok for at, ok in answers[json.dumps(request)] if sent <= at <= sent + 120_000]
            if any(timely):
                if run:
                    out.add((monitor, run[0][1], run[0][0], len(run), sum(not t for *_, t in run), sent))
                run = []
            else:
                run.append((sent, request, bool(timely)))
        if run:
            out.add((monitor, run[0][1], run[0][0], len(run), sum(not t for *_, t in run), None))
    return out


def periods_of(found):
    """Periods with an unchanged number of outages, by counting at every moment."""
    moments = sorted({t for *_, start, _, _, end in found for t in (start, end) if t is not None})
    rows = []
    for at in moments:
        down = sum(start <= at and (end is None or at < end) for *_, start, _, _, end in found)
        if down != (rows[-1][1] if rows else 0):
            rows.append((at, down))
    return [(at, after, down) for (at, down), after in zip(rows, [*(r[0] for r in rows[1:]), None])]


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_outages_equal_a_loop(spark, data_root, size):
    base = os.path.join(data_root, size)
    want = outages_of(table(spark, base, "requests").collect(), table(spark, base, "replies").collect())
    got = analytics.monitor_outages(spark, base).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 50
    timeline = analytics.fleet_outage_timeline(spark, base).orderBy("from_at").collect()
    assert [tuple(r) for r in timeline] == periods_of(want)


def test_outages_cross_hours_and_cancel_out(spark):
    # Made-up polls over two days; long outages span many hours, some start as others end.
    pick = random.Random(8)
    requests, replies = [], []
    for monitor in range(4):
        down = False
        for k in range(300):
            down = pick.random() < (0.97 if down else 0.05)
            name = f"{monitor}-{k}"
            requests.append((name, "provisioning", monitor, None, k * HOUR // 6))
            if not down:
                body = {"requestID": name, "status": "Success"}
                replies.append((len(replies), json.dumps(json.dumps(body)), k * HOUR // 6 + 5))
    tables = spark.createDataFrame(requests, schema("requests")), spark.createDataFrame(replies, schema("replies"))
    found = outages.monitor_outages(*tables)
    want = outages_of(*(t.collect() for t in tables))
    assert {tuple(r) for r in found.collect()} == want and max(r[3] for r in want) > 12
    assert [tuple(r) for r in outages.fleet_outage_timeline(found).orderBy("from_at").collect()] == periods_of(want)
    assert outages.fleet_outage_timeline(found.limit(0)).count() == 0


def test_key_profile_equals_a_json_reader(spark, data_root):
    samples = table(spark, os.path.join(data_root, "odd"), "systemdata")
    # Documents made up for the test: repeated, escaped and null keys, and text that is no object.
    odd = samples_df(spark, [(1, 5, '{"a": 1, "a": {"b": 1, "b": 2}, "\\u0061b": "1"}', 7), (2, None, '{"a": null, " a": [], "": NaN}', 8),
                             (3, 6, '{"a": null, "A": true, "ab": 1.5e3}', None), (4, 5, '[{"a": 1}]', 1), (5, 5, None, 1), (6, 5, "{", 1)])
    both = samples.unionByName(odd)
    types = {str: 1, int: 2, float: 2, bool: 3, type(None): 4, dict: 5, list: 6}
    want = {}
    for r in both.collect():
        for key, value in members(r.system_info.replace("NaN", "?") if r.system_info else None).items():
            row = want.setdefault(key, [0] * 7 + [set(), []])
            row[0] += 1
            row[types[type(value)]] += 1
            row[7] |= {r.monitor_id} - {None}
            row[8] += [r.fetched_at] * (r.fetched_at is not None)
    rows = {k: (*r[:7], len(r[7]), min(r[8], default=None), max(r[8], default=None)) for k, r in want.items()}
    got = {r[0]: tuple(r)[1:] for r in documents.sample_key_profile(both).collect()}
    assert got == rows
    assert all(r[0] == sum(r[1:7]) for r in got.values())


def test_failure_causes_equal_a_count(spark, data_root):
    base = os.path.join(data_root, "odd")
    samples, monitors, credentials = (table(spark, base, n) for n in ("systemdata", "provision", "credentialprofiles"))
    # One made-up cause holds most rows.
    many = [(k, k % 50, json.dumps({"error": "down\nat line 7" if k % 9 else {"code": 1}}), k or None) for k in range(5000)]
    both = samples.unionByName(samples_df(spark, many))
    of_monitor = {m.monitor_id: m.credential_id for m in monitors.collect()}
    names = {c.id: c.credential_profile_name for c in credentials.collect()}
    want = defaultdict(lambda: [0, set(), []])
    for r in both.collect():
        doc = members(r.system_info)
        if "error" in doc:
            cause = doc["error"].split("\n")[0] if isinstance(doc["error"], str) else None
            row = want[of_monitor.get(r.monitor_id), cause]
            row[0] += 1
            row[1].add(r.monitor_id)
            row[2] += [r.fetched_at] * (r.fetched_at is not None)
    rows = {(c, names.get(c), cause, n, len(m), min(t, default=None), max(t, default=None)) for (c, cause), (n, m, t) in want.items()}
    got = documents.poll_failure_causes(both, monitors, credentials).collect()
    assert {tuple(r) for r in got} == rows and len(got) == len(rows)


def test_zscores(spark):
    readings = {1: [10, 20, None, 60], 2: [5, 5], 3: [None]}
    rows = [(10 * m + k, m, json.dumps({"SystemCPUPercent": v}), k or None) for m, some in readings.items() for k, v in enumerate(some)]
    for r in insights.monitor_cpu_zscores(samples_df(spark, rows)).collect():
        some = [v for v in readings[r.monitor_id] if v is not None]
        mean = sum(some) / len(some) if some else None
        spread = math.sqrt(sum((v - mean) ** 2 for v in some) / len(some)) if some else None
        assert (r.mean_cpu, r.stddev_cpu) == (pytest.approx(mean), pytest.approx(spread))
        value = r.current_cpu_usage
        assert r.zscore == (pytest.approx((float(value) - mean) / spread) if value is not None and spread else None)
