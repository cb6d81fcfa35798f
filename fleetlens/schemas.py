"""Declared schemas of the stored tables and message tables.

Tables are always read with these schemas, never inferred, so a malformed
file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_DDL = {
    # Login profiles; credentialconfig is a JSON object {username, password, system_type}.
    "credentialprofiles": "id BIGINT, credential_profile_name STRING, credentialconfig STRING",
    # Candidate devices found by discovery.
    "discoveryprofiles": ("id BIGINT, discovery_profile_name STRING, credential_profile_id BIGINT, "
                          "ip STRING, port INT, discovery_status BOOLEAN"),
    # Monitored devices; is_active false is a soft delete.
    "provision": "monitor_id BIGINT, credential_id BIGINT, ip STRING, port INT, is_active BOOLEAN",
    # Stored samples: one collector result or error document per poll.
    "systemdata": "id BIGINT, monitor_id BIGINT, system_info STRING, fetched_at BIGINT",
    # Issued collector requests.
    "requests": ("request_id STRING, request_type STRING, monitor_id BIGINT, profile_id BIGINT, "
                 "sent_at BIGINT"),
    # Raw collector messages in arrival order.
    "replies": "reply_seq BIGINT, raw STRING, received_at BIGINT",
    # Reachability probes made before discovery requests.
    "reachability": "request_id STRING, ip STRING, port INT, reachable BOOLEAN, probed_at BIGINT",
    # Calls received by the management API.
    "api_calls": ("call_seq BIGINT, resource STRING, action STRING, path_key STRING, body STRING, "
                  "called_at BIGINT"),
}

# Columns the stored tables declare NOT NULL.
NOT_NULL = {
    "credentialprofiles": ["id", "credential_profile_name", "credentialconfig"],
    "discoveryprofiles": ["id", "discovery_profile_name", "credential_profile_id", "ip", "port",
                          "discovery_status"],
    "provision": ["monitor_id", "credential_id", "ip", "port", "is_active"],
    "systemdata": ["id", "monitor_id", "system_info"],
}

PRIMARY_KEY = {
    "credentialprofiles": "id",
    "discoveryprofiles": "id",
    "provision": "monitor_id",
    "systemdata": "id",
}


def schema(name: str) -> StructType:
    """The declared schema of a table as a StructType."""
    return StructType.fromDDL(TABLE_DDL[name])
