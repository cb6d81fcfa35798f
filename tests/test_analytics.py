from decimal import Decimal

from fleetlens.operators import analytics as an
from fleetlens.operators import rollups as ru
from tests.conftest import samples_df

# Edge cases of the spike and pressure rules (made-up samples).
EDGE_ROWS = [
    (1, 1, '{"SystemName":"a","SystemCPUPercent":50}', 1000),
    (2, 1, '{"SystemName":"a","SystemCPUPercent":90}', 2000),
    (3, 1, '{"error":"timeout"}', 3000),
    (4, 1, '{"SystemName":"a","SystemCPUPercent":"91.5"}', 4000),
    (5, 2, '{"SystemName":"b","SystemCPUPercent":24.04}', 1500),
    (6, 2, '{"SystemName":"b","SystemCPUPercent":64.04}', 2500),
    (7, 2, '{"SystemName":"b","SystemCPUPercent":null}', 3500),
    (8, 2, '{"SystemName":"b","SystemCPUPercent":45}', 4500),
    (9, 3, '{"SystemMemoryFreeBytes":524287999,"SystemMemoryCommittedBytes":901,"SystemMemoryInstalledBytes":1000}', 1000),
    (10, 3, '{"SystemMemoryFreeBytes":524288000,"SystemMemoryCommittedBytes":901,"SystemMemoryInstalledBytes":1000}', 2000),
    (11, 3, '{"SystemMemoryFreeBytes":1,"SystemMemoryCommittedBytes":900,"SystemMemoryInstalledBytes":1000}', 3000),
]


def test_memory_pressure_edges(spark):
    out = an.memory_pressure(samples_df(spark, EDGE_ROWS)).collect()
    assert [r.id for r in out] == [9]


def test_cpu_spikes_edges_and_order(spark):
    out = an.cpu_spikes(samples_df(spark, EDGE_ROWS)).collect()
    assert [r.id for r in out] == [8, 4, 1]
    assert all(r.previous_cpu_usage is None for r in out)


def test_top_cpu_spikes_edges(spark):
    df = samples_df(spark, EDGE_ROWS)
    out = an.top_cpu_spikes(df).collect()
    assert [r.cpu_spike for r in out] == [Decimal("50"), Decimal("45"), Decimal("40"), Decimal("40"), Decimal("24.04")]
    # The tie at 40 goes to the higher id (row 6 before row 2).
    assert [r.fetched_at for r in out[2:4]] == [2500, 2000]
    seven = an.top_cpu_spikes(df, k=7).collect()
    assert [r.cpu_spike for r in seven[5:]] == [Decimal("1.5"), Decimal("-64.04")]


def test_metric_casts(spark):
    rows = [(1, 1, '{"SystemThreads":"7","SystemNetworkTCPConnections":12.5,"SystemProcessorQueueLength":3000000000,'
                   '"SystemCPUPercent":"37.50","SystemCPUUserPercent":"NaN","SystemMemoryUsedBytes":"n/a",'
                   '"SystemDiskFreePercent":12.3456785,"SystemName":7,"SystemContextSwitchesPerSec":7}', 1),
            (2, 1, '{"SystemCPUPercent":1,"SystemCPUPercent":2}', 2),
            (3, 1, 'not json', 3)]
    out = {r.id: r for r in an.extract_metrics(samples_df(spark, rows)).collect()}
    r = out[1]
    assert r.running_threads == 7 and r.tcp_connections is None and r.processor_queue_length is None
    assert r.current_cpu_usage == Decimal("37.5") and r.user_cpu_usage is None and r.memory_used_bytes is None
    assert r.disk_free_percent == Decimal("12.345679") and r.system_name == "7" and r.context_switches_per_sec == 7
    assert out[2].current_cpu_usage == Decimal("2")
    assert out[3].current_cpu_usage is None and out[3].system_name is None


def test_episodes_and_rollup(spark):
    p = '{"SystemMemoryFreeBytes":1,"SystemMemoryCommittedBytes":950,"SystemMemoryInstalledBytes":1000}'
    q = '{"SystemMemoryFreeBytes":1,"SystemMemoryCommittedBytes":10,"SystemMemoryInstalledBytes":1000}'
    rows = [(1, 5, p, 10), (2, 5, p, 20), (3, 5, '{"error":"x"}', 30), (4, 5, p, 40), (5, 5, q, 50),
            (6, 5, p, None), (7, 6, p, 5)]
    eps = sorted((r.first_id, r.last_id, r.samples, r.start_fetched_at, r.end_fetched_at)
                 for r in an.memory_pressure_episodes(samples_df(spark, rows)).collect())
    assert eps == [(1, 2, 2, 10, 20), (4, 4, 1, 40, 40), (6, 6, 1, None, None), (7, 7, 1, 5, 5)]
    roll = ru.hourly_metric_rollup(samples_df(spark, rows)).collect()
    assert sum(r.samples for r in roll) == 6


def test_monitor_history_sets_fetched_at(spark):
    import json
    rows = [(1, 9, '{"a":1,"fetched_at":5}', 0), (2, 9, '{}', None), (3, 8, '{"b":2}', 1)]
    wanted = spark.createDataFrame([(9,), (9,)], "monitor_id bigint")
    out = an.monitor_history(samples_df(spark, rows), wanted).collect()
    assert [r.id for r in out] == [1, 2]
    assert json.loads(out[0].system_info) == {"a": 1, "fetched_at": "1970-01-01 00:00:00"}
    assert json.loads(out[1].system_info) == {"fetched_at": None}


def test_duplicates_compare_json_values(spark):
    rows = [(1, 1, '{"a":1.50,"b":"X"}', 7), (2, 1, '{"b":"X","a":1.5}', 7), (3, 1, '{"b":"x","a":1.5}', 7),
            (4, 1, '{"a":1}', None), (5, 1, '{"a":1}', None)]
    out = sorted((r.min_id, r.max_id, r.copies) for r in an.duplicate_samples(samples_df(spark, rows)).collect())
    assert out == [(1, 2, 2), (4, 5, 2)]
