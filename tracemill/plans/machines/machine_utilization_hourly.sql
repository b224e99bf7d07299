WITH hours AS (
    SELECT *, unnest(generate_series(start_time // 3600000000 - 1, end_time // 3600000000)) AS hour_no
    FROM (SELECT DISTINCT * FROM task_usage WHERE machine_id IS NOT NULL AND end_time > start_time)),
pieces AS (
    SELECT *, hour_no::HUGEINT * 3600000000 AS hour_start,
           (least(end_time, hour_start + 3600000000) - greatest(start_time, hour_start)) / 3.6e9 AS part
    FROM hours),
used AS (
    SELECT machine_id, hour_no, count(*) AS sample_count, sum(coalesce(mean_cpu_usage_rate, 0) * part) AS cpu_used,
           sum(coalesce(canonical_memory_usage, 0) * part) AS mem_used
    FROM pieces WHERE part > 0 GROUP BY ALL),
sized AS (
    SELECT u.*, last(e.capacity_cpu ORDER BY event_time, seq) FILTER (e.capacity_cpu IS NOT NULL) AS capacity_cpu,
           last(e.capacity_mem ORDER BY event_time, seq) FILTER (e.capacity_mem IS NOT NULL) AS capacity_mem
    FROM used u LEFT JOIN machine_events e
        ON e.machine_id = u.machine_id AND event_time < (hour_no::HUGEINT + 1) * 3600000000
    GROUP BY ALL)
SELECT *, cpu_used / nullif(capacity_cpu, 0) AS cpu_utilization, mem_used / nullif(capacity_mem, 0) AS mem_utilization
FROM sized
