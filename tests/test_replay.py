"""Replayed API calls against a loop that applies them one at a time."""

import json
import os
import random

import pytest
from fleetlens.operators.sequence import latest_before
from fleetlens.plans.common import table
from fleetlens.schemas import schema


def key_of(text):
    return int(text) if text and text.isascii() and text.isdigit() and int(text) < 1 << 63 else None


def loop(calls, rows, used, known=None):
    """Apply profile calls to ``rows`` (id: name and values) in order; ``used`` blocks deletes."""
    top, out = max(rows, default=0), {}
    for c in calls:
        key, valid, name, values = key_of(c.path_key), not c.errors, c.name, c["values"]
        if c.action != "create" and key is None:
            outcome, key = "invalid_key", None
        elif c.action != "delete" and not valid:
            outcome, key = "invalid", None
        elif c.action != "create" and key not in rows:
            outcome = "not_found"
        elif c.action == "delete":
            outcome = used.get(key, "deleted")
            if outcome == "deleted":
                del rows[key]
        elif any(n == name and k != key for k, (n, _) in rows.items()):
            outcome = "duplicate_name"
        elif known is not None and values[0] not in known:
            outcome = "unknown_credential"
        elif c.action == "create":
            outcome, top = "created", top + 1
            key = top
            rows[key] = name, values
        else:
            outcome = "no_change" if rows[key] == (name, values) else "updated"
            rows[key] = name, values
        out[c.call_seq] = outcome, None if c.action == "create" and outcome != "created" else key
    return out


def some_calls(pick, resource, body, keys, count=250):
    """Calls made up for the test, which often meet on the same names and ids."""
    rows = []
    for k in range(count):
        action = pick.choice(["create", "create", "update", "update", "delete"])
        rows.append((3 * k, resource, action, None if action == "create" else pick.choice([*map(str, keys), "x", None, "007"]),
                     None if action == "delete" else body(), 0))
    pick.shuffle(rows)
    return rows


def config(pick):
    return {"username": pick.choice("uv"), "password": "p", "system_type": "linux"}


class Call(dict):
    __getattr__ = dict.__getitem__


def body_of(body, name, *fields):
    """Name and other values of a call's body, as far as it has any."""
    try:
        members = json.loads(body)
    except (TypeError, ValueError):
        members = {}
    members = members if isinstance(members, dict) else {}
    values = tuple(members.get(f) for f in fields)
    return {"name": members.get(name), "values": values if len(fields) > 1 else values[0]}


def monitor_loop(calls, monitors, profiles):
    """Apply provisioning and deactivation calls to ``monitors`` (id: ip, port, credential, active) in order."""
    top, out = max(monitors, default=0), {}
    for c in calls:
        key, monitor = key_of(c.path_key), None
        if key is None:
            outcome = "invalid_key"
        elif c.action == "deactivate":
            outcome = "not_found"
            if key in monitors:
                monitor, outcome = key, "deactivated" if monitors[key][3] else "already_inactive"
                monitors[key][3] = False
        elif key not in profiles:
            outcome = "not_found"
        elif not profiles[key][3]:
            outcome = "not_eligible"
        else:
            ip, port, credential, _ = profiles[key]
            idle = [m for m, row in monitors.items() if row[0] == ip and not row[3]]
            monitor, outcome = (min(idle), "reactivated") if idle else (top + 1, "created")
            top = max(top, monitor)
            monitors[monitor] = [ip, port, credential, True]
        out[c.call_seq] = outcome, monitor
    return out


def test_latest_before_crosses_blocks(spark):
    pick = random.Random(9)
    rows = [(pick.choice("aaaab"), k, pick.choice([None, None, k])) for k in pick.sample(range(1000), 200)]
    last, want = {}, {}
    for key, at, value in sorted(rows, key=lambda r: r[1]):
        want[at] = last.get(key)
        last[key] = value if value is not None else last.get(key)
    got = latest_before(spark.createDataFrame(rows, "key string, at bigint, value bigint"), "key", "at", "value", block=20)
    assert {r["at"]: r.latest_value for r in got.collect()} == want
