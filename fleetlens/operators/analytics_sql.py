"""DuckDB statements that state what the sample analytics return.

They run over views named after the stored tables and serve as independent
checks of the Spark operators in :mod:`fleetlens.operators.analytics` and
:mod:`fleetlens.operators.rollups`. Integer metrics are guarded by a regular
expression because DuckDB would round ``'12.5'`` to 13 instead of failing.
"""

# Typed metrics of every sample (shared prefix of the statements below).
TYPED_SAMPLES_CTE = r"""
WITH raw AS (
  SELECT id, monitor_id, fetched_at, system_info,
    json_extract_string(system_info, '$.SystemName') AS system_name,
    json_extract_string(system_info, '$.SystemCPUType') AS cpu_type,
    json_extract_string(system_info, '$.SystemCPUPercent') AS t_cpu,
    json_extract_string(system_info, '$.SystemCPUUserPercent') AS t_user,
    json_extract_string(system_info, '$.SystemThreads') AS t_threads,
    json_extract_string(system_info, '$.SystemNetworkTCPConnections') AS t_tcp,
    json_extract_string(system_info, '$.SystemProcessorQueueLength') AS t_queue,
    json_extract_string(system_info, '$.SystemContextSwitchesPerSec') AS t_ctx,
    json_extract_string(system_info, '$.SystemDiskFreePercent') AS t_dfree,
    json_extract_string(system_info, '$.SystemDiskUsedPercent') AS t_dused,
    json_extract_string(system_info, '$.SystemMemoryFreeBytes') AS t_mfree,
    json_extract_string(system_info, '$.SystemMemoryUsedBytes') AS t_mused,
    json_extract_string(system_info, '$.SystemMemoryCommittedBytes') AS t_mcommit,
    json_extract_string(system_info, '$.SystemMemoryInstalledBytes') AS t_minst,
    json_exists(system_info, '$.SystemCPUPercent') AS has_cpu_key
  FROM systemdata
), typed AS (
  SELECT id, monitor_id, fetched_at, system_info, system_name, cpu_type, has_cpu_key,
    TRY_CAST(t_cpu AS DECIMAL(18,6)) AS current_cpu_usage,
    TRY_CAST(t_user AS DECIMAL(18,6)) AS user_cpu_usage,
    CASE WHEN regexp_full_match(trim(t_threads), '[+-]?[0-9]+') THEN TRY_CAST(t_threads AS INTEGER) END AS running_threads,
    CASE WHEN regexp_full_match(trim(t_tcp), '[+-]?[0-9]+') THEN TRY_CAST(t_tcp AS INTEGER) END AS tcp_connections,
    CASE WHEN regexp_full_match(trim(t_queue), '[+-]?[0-9]+') THEN TRY_CAST(t_queue AS INTEGER) END AS processor_queue_length,
    CASE WHEN regexp_full_match(trim(t_ctx), '[+-]?[0-9]+') THEN TRY_CAST(t_ctx AS INTEGER) END AS context_switches_per_sec,
    TRY_CAST(t_dfree AS DECIMAL(18,6)) AS disk_free_percent,
    TRY_CAST(t_dused AS DECIMAL(18,6)) AS disk_used_percent,
    CASE WHEN regexp_full_match(trim(t_mfree), '[+-]?[0-9]+') THEN TRY_CAST(t_mfree AS BIGINT) END AS memory_free_bytes,
    CASE WHEN regexp_full_match(trim(t_mused), '[+-]?[0-9]+') THEN TRY_CAST(t_mused AS BIGINT) END AS memory_used_bytes,
    CASE WHEN regexp_full_match(trim(t_mcommit), '[+-]?[0-9]+') THEN TRY_CAST(t_mcommit AS BIGINT) END AS committed_memory_bytes,
    CASE WHEN regexp_full_match(trim(t_minst), '[+-]?[0-9]+') THEN TRY_CAST(t_minst AS BIGINT) END AS total_memory_bytes
  FROM raw
)
"""

EXTRACT_METRICS_SQL = TYPED_SAMPLES_CTE + r"""
SELECT id, monitor_id, fetched_at, system_name, cpu_type, current_cpu_usage, user_cpu_usage,
  running_threads, tcp_connections, processor_queue_length, context_switches_per_sec,
  disk_free_percent, disk_used_percent, memory_free_bytes, memory_used_bytes,
  committed_memory_bytes, total_memory_bytes
FROM typed
"""

MEMORY_PRESSURE_SQL = TYPED_SAMPLES_CTE + r"""
SELECT id, monitor_id, system_name, memory_free_bytes, committed_memory_bytes, total_memory_bytes, fetched_at
FROM typed
WHERE memory_free_bytes < 524288000
  AND CAST(committed_memory_bytes AS HUGEINT) * 10 > CAST(total_memory_bytes AS HUGEINT) * 9
"""

CPU_DELTAS_SQL = TYPED_SAMPLES_CTE + r"""
SELECT id, monitor_id, fetched_at, current_cpu_usage, previous_cpu_usage,
  CAST(current_cpu_usage - previous_cpu_usage AS DECIMAL(18,6)) AS cpu_change
FROM (SELECT *, LAG(current_cpu_usage) OVER (PARTITION BY monitor_id ORDER BY fetched_at ASC NULLS LAST, id)
                AS previous_cpu_usage FROM typed)
"""

CPU_SPIKES_SQL = TYPED_SAMPLES_CTE + r"""
SELECT id, monitor_id, system_name, cpu_type, current_cpu_usage, user_cpu_usage, previous_cpu_usage,
  running_threads, tcp_connections, processor_queue_length, context_switches_per_sec,
  disk_free_percent, disk_used_percent, memory_free_bytes, memory_used_bytes, fetched_at
FROM (SELECT *, LAG(current_cpu_usage) OVER (PARTITION BY monitor_id ORDER BY fetched_at ASC NULLS LAST, id)
                AS previous_cpu_usage FROM typed)
WHERE current_cpu_usage IS NOT NULL AND current_cpu_usage - COALESCE(previous_cpu_usage, 0) > 40
ORDER BY fetched_at DESC NULLS FIRST, id DESC
"""

TOP_CPU_SPIKES_SQL = TYPED_SAMPLES_CTE + r"""
SELECT system_name, current_cpu_usage, previous_cpu_usage,
  CAST(current_cpu_usage - previous_cpu_usage AS DECIMAL(18,6)) AS cpu_spike, fetched_at
FROM (
  SELECT id, system_name, fetched_at, COALESCE(current_cpu_usage, 0) AS current_cpu_usage,
    COALESCE(LAG(COALESCE(current_cpu_usage, 0)) OVER (PARTITION BY monitor_id ORDER BY fetched_at ASC NULLS LAST, id), 0)
      AS previous_cpu_usage
  FROM typed WHERE has_cpu_key)
ORDER BY current_cpu_usage - previous_cpu_usage DESC, id DESC
LIMIT 5
"""

SPIKE_COUNTS_BY_MONITOR_SQL = TYPED_SAMPLES_CTE + r"""
SELECT monitor_id, CAST(make_timestamp(fetched_at * 1000) AS DATE) AS day, COUNT(*) AS spikes,
  MAX(CAST(current_cpu_usage - COALESCE(previous_cpu_usage, 0) AS DECIMAL(18,6))) AS max_rise
FROM (SELECT *, LAG(current_cpu_usage) OVER (PARTITION BY monitor_id ORDER BY fetched_at ASC NULLS LAST, id)
                AS previous_cpu_usage FROM typed)
WHERE current_cpu_usage IS NOT NULL AND current_cpu_usage - COALESCE(previous_cpu_usage, 0) > 40
  AND fetched_at IS NOT NULL
GROUP BY ALL
"""

MEMORY_PRESSURE_EPISODES_SQL = TYPED_SAMPLES_CTE + r"""
, flagged AS (
  SELECT id, monitor_id, fetched_at,
    COALESCE(memory_free_bytes < 524288000
      AND CAST(committed_memory_bytes AS HUGEINT) * 10 > CAST(total_memory_bytes AS HUGEINT) * 9, FALSE) AS p,
    ROW_NUMBER() OVER (PARTITION BY monitor_id ORDER BY fetched_at ASC NULLS LAST, id) AS pos
  FROM typed
), runs AS (
  SELECT *, pos - ROW_NUMBER() OVER (PARTITION BY monitor_id ORDER BY pos) AS grp FROM flagged WHERE p
)
SELECT monitor_id, arg_min(id, pos) AS first_id, arg_max(id, pos) AS last_id, COUNT(*) AS samples,
  arg_min_null(fetched_at, pos) AS start_fetched_at, arg_max_null(fetched_at, pos) AS end_fetched_at
FROM runs GROUP BY monitor_id, grp
"""

HOURLY_METRIC_ROLLUP_SQL = TYPED_SAMPLES_CTE + r"""
SELECT monitor_id, fetched_at - (fetched_at % 3600000) AS hour_start, COUNT(*) AS samples,
  COUNT(current_cpu_usage) AS cpu_samples, AVG(CAST(current_cpu_usage AS DOUBLE)) AS avg_cpu,
  MAX(current_cpu_usage) AS max_cpu, MIN(memory_free_bytes) AS min_memory_free_bytes
FROM typed WHERE fetched_at IS NOT NULL GROUP BY ALL
"""

MONITOR_LATEST_SAMPLE_SQL = TYPED_SAMPLES_CTE + r"""
SELECT monitor_id, id, fetched_at,
  NOT (json_exists(system_info, '$.SystemName') OR json_exists(system_info, '$.SystemCPUType')
    OR json_exists(system_info, '$.SystemCPUPercent') OR json_exists(system_info, '$.SystemCPUUserPercent')
    OR json_exists(system_info, '$.SystemThreads') OR json_exists(system_info, '$.SystemNetworkTCPConnections')
    OR json_exists(system_info, '$.SystemProcessorQueueLength') OR json_exists(system_info, '$.SystemContextSwitchesPerSec')
    OR json_exists(system_info, '$.SystemDiskFreePercent') OR json_exists(system_info, '$.SystemDiskUsedPercent')
    OR json_exists(system_info, '$.SystemMemoryFreeBytes') OR json_exists(system_info, '$.SystemMemoryUsedBytes')
    OR json_exists(system_info, '$.SystemMemoryCommittedBytes') OR json_exists(system_info, '$.SystemMemoryInstalledBytes'))
    AS is_error,
  current_cpu_usage, memory_free_bytes
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY monitor_id ORDER BY fetched_at DESC, id DESC) AS rn
      FROM typed WHERE fetched_at IS NOT NULL)
WHERE rn = 1
"""

STALE_MONITORS_SQL = r"""
WITH last AS (SELECT monitor_id, MAX(fetched_at) AS last_fetched_at FROM systemdata GROUP BY monitor_id),
newest AS (SELECT MAX(fetched_at) AS as_of FROM systemdata)
SELECT p.monitor_id, l.last_fetched_at, a.as_of - l.last_fetched_at AS silent_ms
FROM provision p LEFT JOIN last l USING (monitor_id), newest a
WHERE p.is_active AND (l.last_fetched_at IS NULL OR l.last_fetched_at < a.as_of - 3600000)
"""

POLL_ERROR_RATE_SQL = r"""
SELECT monitor_id, CAST(make_timestamp(fetched_at * 1000) AS DATE) AS day, COUNT(*) AS samples,
  SUM(CASE WHEN json_exists(system_info, '$.error') THEN 1 ELSE 0 END) AS error_samples,
  SUM(CASE WHEN json_exists(system_info, '$.error') THEN 1 ELSE 0 END) / COUNT(*) AS error_rate
FROM systemdata WHERE fetched_at IS NOT NULL GROUP BY ALL
"""

ORPHAN_SAMPLES_SQL = r"""
SELECT monitor_id, COUNT(*) AS samples, MIN(fetched_at) AS first_fetched_at, MAX(fetched_at) AS last_fetched_at
FROM systemdata WHERE monitor_id NOT IN (SELECT monitor_id FROM provision) GROUP BY monitor_id
"""

MONITOR_HISTORY_ROWS_SQL = r"""
SELECT s.monitor_id, s.id, s.fetched_at
FROM systemdata s
WHERE s.monitor_id IN (
  SELECT TRY_CAST(path_key AS BIGINT) FROM api_calls
  WHERE resource = 'monitor' AND action = 'history' AND regexp_full_match(path_key, '[0-9]+'))
ORDER BY s.monitor_id, s.fetched_at NULLS LAST, s.id
"""
