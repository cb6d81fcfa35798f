"""Analytics over the sf0.01 tables against independent DuckDB statements."""

import decimal
import os

import duckdb
import pytest

from fleetlens.operators import analytics_sql as S
from fleetlens.plans import analytics as A

TABLES = ["systemdata", "provision", "api_calls"]
CASES = [("extract_metrics", S.EXTRACT_METRICS_SQL), ("memory_pressure", S.MEMORY_PRESSURE_SQL),
         ("cpu_deltas", S.CPU_DELTAS_SQL), ("cpu_spikes", S.CPU_SPIKES_SQL), ("top_cpu_spikes", S.TOP_CPU_SPIKES_SQL),
         ("spike_counts_by_monitor", S.SPIKE_COUNTS_BY_MONITOR_SQL),
         ("memory_pressure_episodes", S.MEMORY_PRESSURE_EPISODES_SQL),
         ("hourly_metric_rollup", S.HOURLY_METRIC_ROLLUP_SQL), ("monitor_latest_sample", S.MONITOR_LATEST_SAMPLE_SQL),
         ("stale_monitors", S.STALE_MONITORS_SQL), ("poll_error_rate", S.POLL_ERROR_RATE_SQL),
         ("orphan_samples", S.ORPHAN_SAMPLES_SQL)]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return float("%.9g" % v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return path, con


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_duckdb(spark, base, name, sql):
    path, con = base
    got = sorted(repr(tuple(_norm(v) for v in r)) for r in getattr(A, name)(spark, path).collect())
    exp = sorted(repr(tuple(_norm(v) for v in r)) for r in con.sql(sql).fetchall())
    assert got == exp


def test_history_rows_match_duckdb(spark, base):
    path, con = base
    got = [(r.monitor_id, r.id, r.fetched_at) for r in A.monitor_history(spark, path).collect()]
    assert got == [tuple(r) for r in con.sql(S.MONITOR_HISTORY_ROWS_SQL).fetchall()]
