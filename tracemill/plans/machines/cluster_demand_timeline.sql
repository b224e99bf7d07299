WITH marks AS (
    SELECT unnest(generate_series(0, max(event_time), 3600000000)) AS mark_time
    FROM ({{plans/recorded_task_events}}) WHERE event_type BETWEEN 1 AND 6),
spans AS (
    SELECT start_time, end_time, capacity_cpu, capacity_mem FROM ({{plans/machines/machine_spans}}) WHERE NOT down
    UNION ALL BY NAME
    SELECT start_time, end_time, resource_req_cpu, resource_req_ram FROM ({{plans/tasks/runs}})
    UNION ALL BY NAME
    SELECT DISTINCT * FROM task_usage WHERE end_time > start_time)
SELECT mark_time,
       coalesce(sum(capacity_cpu), 0) AS cpu_online, coalesce(sum(resource_req_cpu), 0) AS cpu_requested,
       coalesce(sum(mean_cpu_usage_rate), 0) AS cpu_used,
       coalesce(sum(capacity_mem), 0) AS mem_online, coalesce(sum(resource_req_ram), 0) AS mem_requested,
       coalesce(sum(canonical_memory_usage), 0) AS mem_used
FROM marks LEFT JOIN spans ON start_time <= mark_time AND mark_time < coalesce(end_time, 9223372036854775807)
GROUP BY mark_time
