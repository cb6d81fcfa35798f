"""Inventory and discovery jobs on small made-up tables, with the expected rows written by hand."""

import json

import pytest

from fleetlens.operators import analytics, insights
from fleetlens.operators import inventory as inv
from fleetlens.schemas import schema


@pytest.fixture(scope="module")
def tables(spark):
    # Credentials, devices and calls below are made up for the test.
    rows = {
        "credentialprofiles": [
            (1, "a", '{"username":" u ","password":"p","system_type":"linux"}'),
            (2, "b", '{"username":null,"password":5}')],
        "discoveryprofiles": [(10, "d1", 1, "10.0.0.1", 22, True), (11, "d2", 9, "10.0.0.2", 22, False),
                              (12, "d3", 2, "10.0.0.3", 5985, False)],
        "provision": [(20, 1, "10.0.0.1", 22, True), (21, 2, "10.0.0.1", 22, True), (22, 8, "10.0.0.4", 22, True),
                      (23, 8, "10.0.0.1", 22, False)],
        "api_calls": [(1, "discovery", "get", "0010", None, 0), (2, "discovery", "get", "99", None, 0),
                      (3, "credential", "get", " 1", None, 0), (4, "credential", "get", "1", None, 0),
                      (5, "monitor", "get", "20", None, 0),
                      (6, "credential", "create", None, '{"credential_profile_name":"a"}', 0),
                      (7, "credential", "create", None, '{"credential_profile_name":"A"}', 0),
                      (8, "credential", "create", None, '{"credential_profile_name":"A"}', 0),
                      (9, "discovery", "create", None, '{"discovery_profile_name":"a"}', 0),
                      (10, "discovery", "create", None, '{"discovery_profile_name":3}', 0)],
    }
    return {name: spark.createDataFrame(r, schema(name)) for name, r in rows.items()}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_targets_take_login_fields_from_the_credential(tables):
    assert rows(inv.poll_targets(tables["provision"], tables["credentialprofiles"])) == [
        (20, "10.0.0.1", 22, " u ", "p", "linux", True),
        (21, "10.0.0.1", 22, "default_user", "default_password", "unknown", True),
        (22, "10.0.0.4", 22, "default_user", "default_password", "unknown", False)]
    assert rows(inv.discovery_targets(tables["discoveryprofiles"], tables["credentialprofiles"])) == [
        (10, "10.0.0.1", 22, " u ", "p", "linux"), (12, "10.0.0.3", 5985, "", "", "")]


def test_unknown_credentials_and_shared_addresses_are_listed(tables):
    got = inv.check_references(tables["discoveryprofiles"], tables["provision"], tables["credentialprofiles"])
    assert rows(got) == [("discovery", 11, 9, None), ("monitor", 22, 8, True), ("monitor", 23, 8, False)]
    assert rows(inv.duplicate_address_monitors(tables["provision"])) == [("10.0.0.1", 2, [20, 21])]


def test_lookups_answer_each_call(tables):
    got = inv.lookup_profiles(tables["api_calls"], tables["credentialprofiles"], tables["discoveryprofiles"]).collect()
    assert {r.call_seq: r.outcome for r in got} == {1: "found", 2: "not_found", 3: "invalid_key", 4: "found"}
    record = {r.call_seq: r.record and json.loads(r.record) for r in got}
    assert record[1]["discovery_profile_name"] == "d1" and record[2] is None
    assert record[4]["credentialconfig"]["username"] == " u " and record[4]["credentialconfig"]["password"] != "p"


def test_names_conflict_with_the_table_or_an_earlier_call(tables):
    got = inv.check_unique_names(tables["api_calls"], tables["credentialprofiles"], tables["discoveryprofiles"])
    assert {r.call_seq: r.conflict for r in got.collect()} == {6: "existing", 7: None, 8: "earlier_call", 9: None}


def test_latest_sample_and_clusters(spark):
    cpu = '{"SystemCPUPercent":%d}'
    samples = spark.createDataFrame(
        [(1, 1, cpu % 5, 10), (2, 1, cpu % 6, 10), (3, 1, cpu % 7, None), (4, 2, cpu % 90, 5),
         (5, 2, '{"error":"x"}', 6), (6, 3, cpu % 6, 1)], schema("systemdata"))
    got = {r.monitor_id: (r.id, r.is_error, r.current_cpu_usage) for r in
           analytics.monitor_latest_sample(samples).collect()}
    assert got == {1: (2, False, 6), 2: (5, True, None), 3: (6, False, 6)}
    group = {r.monitor_id: r.cluster for r in insights.monitor_clusters(samples, k=2).collect()}
    assert group[1] == group[3] != group[2]
