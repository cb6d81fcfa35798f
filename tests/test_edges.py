"""Edge forms of addresses, messages and documents, with expected values written by hand."""

import json
import os

import pytest
from pyspark.sql import functions as F
from fleetlens.operators import analytics, inventory, replies
from fleetlens.operators.samples import enforce_sample_contract, split_samples
from tests.conftest import SAMPLE_SCHEMA, samples_df


def test_text_after_an_object_and_objects_inside_strings(spark):
    # Messages made up for the test.
    good = {"requestID": "r", "status": "success", "result": {"a": 1}}
    inner = [json.dumps(good), json.dumps(good) + " trailing", json.dumps(good | {"result": '{"a":1}'}), json.dumps(good) * 2]
    rows = [(k, json.dumps(text), 5) for k, text in enumerate([*inner, inner[0]])] + [(0, json.dumps(inner[0]), 5)]
    got = replies.decode_replies(spark.createDataFrame(rows, "reply_seq bigint, raw string, received_at bigint")).collect()
    assert {r.reply_seq: r.result for r in got} == {0: '{"a":1}', 2: None, 4: '{"a":1}'}
    assert len(got) == 3


def test_history_sets_fetched_at_once(spark):
    documents = ['{"fetched_at":"old","a":1.50,"b":{"c":[1,"x"]}}', '{"a":1}', "{}", '{"fetched_at":1}']
    rows = [(k, 7, d, 0) for k, d in enumerate(documents)]
    samples = spark.createDataFrame(rows, "id bigint, monitor_id bigint, system_info string, fetched_at bigint")
    got = analytics.monitor_history(samples, samples.select("monitor_id")).collect()
    keys = [[k for k, _ in json.loads(r.system_info, object_pairs_hook=list)] for r in got]
    assert [sorted(k) for k in keys] == [["a", "b", "fetched_at"], ["a", "fetched_at"], ["fetched_at"], ["fetched_at"]]
    assert json.loads(got[0].system_info)["b"] == {"c": [1, "x"]} and json.loads(got[0].system_info)["a"] == 1.5


def test_history_of_documents_with_repeated_keys_inside(spark):
    rows = [(1, 7, '{"fetched_at":"old","b":{"x":1,"x":2}}', 0)]
    samples = spark.createDataFrame(rows, "id bigint, monitor_id bigint, system_info string, fetched_at bigint")
    got = analytics.monitor_history(samples, samples.select("monitor_id")).first()
    assert json.loads(got.system_info) == {"fetched_at": "1970-01-01 00:00:00", "b": {"x": 2}}


def test_credential_configs_keep_other_keys(spark):
    # Credentials made up for the test.
    configs = ['{"username":"u","password":"secret","more":{"a":1,"a":"2"},"n":1.50}', '{"password":"secret","password":"s2"}',
               '{"username":"u","tags":["x"]}']
    rows = [(k, f"p{k}", c) for k, c in enumerate(configs)]
    table = spark.createDataFrame(rows, "id bigint, credential_profile_name string, credentialconfig string")
    records = {r.id: json.loads(r.record) for r in inventory.list_credential_profiles(table).collect()}
    mask = inventory.MASK
    assert [records[k]["credentialconfig"] for k in range(3)] == [
        {"username": "u", "password": mask, "more": {"a": "2"}, "n": 1.5}, {"password": mask}, {"username": "u", "tags": ["x"]}]


def test_documents_are_compared_as_json_values(spark):
    groups = [['{"a":100,"b":1}', '{"b":1.0,"a":1e2}', '{"a":1,"a":100.00,"b":10E-1}'], ['{"a":2}', '{"a":1,"a":2}'],
              ['{"a":"1e2"}'], ['{"a":"100"}'], ['{"a":[1,2]}', '{"a" : [1, 2]}'], ['{"a":[2,1]}'], ["not json"], ["1e"],
              ['{"a":1e60}', '{"a":10e59}'], ['{"a":1.5e-7}', '{"a":0.00000015}'], ['{"a":"\\u00e9"}', '{"a":"é"}']]
    rows = [(10 * g + k, 7, text, 0) for g, texts in enumerate(groups) for k, text in enumerate(texts)]
    samples = spark.createDataFrame(rows, "id bigint, monitor_id bigint, system_info string, fetched_at bigint")
    got = {(r.min_id, r.max_id, r.copies) for r in analytics.duplicate_samples(samples).collect()}
    assert got == {(10 * g, 10 * g + len(t) - 1, len(t)) for g, t in enumerate(groups) if len(t) > 1}


def test_a_sample_is_parsed_once_for_all_metric_checks(spark):
    docs = spark.createDataFrame([('{"SystemCPUPercent":"x","SystemThreads":1.5,"SystemDiskFreePercent":null}',), (None,)], "doc string")
    failures = docs.select(replies.metric_cast_failures(F.col("doc")).alias("f"))
    assert [r.f for r in failures.collect()] == [["SystemCPUPercent", "SystemThreads"], []]
    assert failures._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


@pytest.mark.parametrize("rows", [[(1, 7, '{"a":1}', 5), (2, 7, "[]", 5), (3, 7, '{"SystemThreads":"x"}', None)], []])
def test_accepted_and_rejected_samples_are_the_input(spark, scratch, rows):
    root = os.path.join(scratch, "out")
    split_samples(enforce_sample_contract(samples_df(spark, rows)), root)
    written = spark.read.schema(f"{SAMPLE_SCHEMA}, accepted boolean").parquet(root)
    assert sorted(map(tuple, written.drop("accepted").collect())) == rows
    assert [r.id for r in written.where("accepted").collect()] == [r[0] for r in rows[:1]]
