WITH windowed AS (
    SELECT *, (floor(start_time / 3e8)::BIGINT - unnest([0, 1, 2])) * 300000000 AS window_start
    FROM (SELECT DISTINCT * FROM task_usage
          WHERE machine_id IS NOT NULL AND mean_cpu_usage_rate IS NOT NULL AND end_time > start_time))
SELECT machine_id, window_start, count(*) AS sample_count,
       sum(mean_cpu_usage_rate * (end_time - start_time) / 1e6) / 900 AS cpu_load, capacity_cpu,
       coalesce(cpu_load - 0.8e0 * capacity_cpu > 1e-9, false) AS is_alert
FROM windowed
LEFT JOIN (SELECT machine_id, max(capacity_cpu) AS capacity_cpu FROM machine_events GROUP BY ALL) USING (machine_id)
GROUP BY machine_id, window_start, capacity_cpu
