import statistics

from fleetlens.operators import insights as ins
from tests.conftest import samples_df


def test_anomaly_scores_match_brute_force(spark):
    vals = [10, 12, 11, 13, 90, 12, 11]
    rows = [(i + 1, 1, '{"SystemCPUPercent":%d}' % v, i) for i, v in enumerate(vals)] + [(20, 2, '{"error":"x"}', 1)]
    got = {r.id: r for r in ins.cpu_anomaly_scores(samples_df(spark, rows)).collect()}
    mean, sd = statistics.mean(vals), statistics.stdev(vals)
    for i, v in enumerate(vals):
        assert abs(got[i + 1].z_score - (v - mean) / sd) < 1e-9
    assert 20 not in got
    # A 3-sigma rule on seven points flags nothing; a lower threshold flags the outlier only.
    low = {r.id for r in ins.cpu_anomaly_scores(samples_df(spark, rows), threshold=2.0).collect() if r.is_anomaly}
    assert low == {5}


def test_forecast_of_linear_decline(spark):
    hour = 3_600_000
    # Free memory falls by 100 MiB per hour from 1000 MiB; it crosses 500 MiB at hour 5.
    rows = [(h + 1, 1, '{"SystemMemoryFreeBytes":%d}' % ((1000 - 100 * h) * 1048576), h * hour) for h in range(4)]
    rows += [(10, 2, '{"SystemMemoryFreeBytes":%d}' % (2000 * 1048576), 0),
             (11, 2, '{"SystemMemoryFreeBytes":%d}' % (2100 * 1048576), hour)]
    got = {r.monitor_id: r for r in ins.memory_exhaustion_forecast(samples_df(spark, rows)).collect()}
    assert abs(got[1].forecast_at - 5 * hour) <= 1
    assert abs(got[1].hours_to_limit - 2.0) < 1e-6
    assert got[2].forecast_at is None


def test_clusters_separate_distinct_hosts(spark):
    rows, i = [], 0
    for m in range(1, 9):
        busy = m <= 4
        for t in range(6):
            i += 1
            cpu = 90 + t if busy else 5 + t
            rows.append((i, m, '{"SystemCPUPercent":%d,"SystemMemoryCommittedBytes":%d,"SystemMemoryInstalledBytes":100}'
                         % (cpu, 95 if busy else 20), t))
    got = {r.monitor_id: r.cluster for r in ins.monitor_clusters(samples_df(spark, rows), k=2).collect()}
    assert len({got[m] for m in range(1, 5)}) == 1 and len({got[m] for m in range(5, 9)}) == 1
    assert got[1] != got[5]
