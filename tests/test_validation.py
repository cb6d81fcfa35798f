import json
from fleetlens.operators import inventory as inv

CALLS = "call_seq bigint, resource string, action string, path_key string, body string, called_at bigint"


def _calls(spark, resource, bodies):
    return spark.createDataFrame([(i, resource, "create", None, b, 0) for i, b in enumerate(bodies)], CALLS)


def test_discovery_body_errors(spark):
    base = {"discovery_profile_name": "n", "credential_profile_id": 3, "ip": "10.0.0.1", "port": 22}
    cases = [base, {**base, "port": "80"}, {**base, "port": 0}, {**base, "port": 65536}, {**base, "port": 22.5},
             {**base, "port": None}, {**base, "ip": None}, {**base, "ip": "1.2.3"}, {**base, "credential_profile_id": 0},
             {**base, "discovery_profile_name": ""}, {**base, "discovery_profile_name": "x" * 256}]
    bodies = [json.dumps(c) for c in cases] + ["not json", None]
    got = {r.call_seq: r.errors for r in inv.validate_discovery_profiles(_calls(spark, "discovery", bodies)).collect()}
    assert got[0] == [] and got[1] == ["port_invalid"] and got[2] == ["port_invalid"] and got[3] == ["port_invalid"]
    assert got[4] == ["port_invalid"] and got[5] == ["port_missing"] and got[6] == ["ip_missing"]
    assert got[7] == ["ip_invalid"] and got[8] == ["credential_invalid"] and got[9] == ["name_empty"]
    assert got[10] == ["name_too_long"] and got[11] == ["body_missing"] and got[12] == ["body_missing"]


def test_credential_body_errors(spark):
    cfg = {"username": "", "password": "", "system_type": ""}
    cases = [{"credential_profile_name": " ", "credentialconfig": cfg},
             {"credential_profile_name": "a", "credentialconfig": {"username": "u", "password": None}},
             {"credentialconfig": "text"}, {"credential_profile_name": "x" * 255, "credentialconfig": cfg}]
    got = {r.call_seq: r.errors for r in
           inv.validate_credentials(_calls(spark, "credential", [json.dumps(c) for c in cases])).collect()}
    assert got[0] == [] and got[3] == []
    assert got[1] == ["password_missing", "system_type_missing"]
    assert got[2] == ["name_missing", "config_missing"]


def test_credential_record_masks_password(spark):
    # Made-up credential rows; the passwords are placeholders.
    creds = spark.createDataFrame([(1, "a", '{"username":"u","password":"placeholder-1","domain":"d"}'),
                                   (2, "b", "not an object")],
                                  "id bigint, credential_profile_name string, credentialconfig string")
    got = {r.id: json.loads(r.record) for r in inv.list_credential_profiles(creds).collect()}
    assert got[1]["credentialconfig"] == {"username": "u", "password": "********", "domain": "d"}
    assert got[2]["credentialconfig"] == "not an object"
