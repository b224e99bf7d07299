SELECT e.job_id, e.task_index, e.event_time, count(DISTINCT u.end_time) AS period_count,
       max(mean_cpu_usage_rate) AS peak_cpu, max(max_memory_usage) AS peak_memory,
       max(mean_local_disk_space_used) AS peak_disk
FROM ({{plans/recorded_task_events}}) e
LEFT JOIN task_usage u ON u.job_id = e.job_id AND u.task_index = e.task_index
                      AND u.end_time BETWEEN e.event_time - 600000000 AND e.event_time
WHERE e.event_type = 2
GROUP BY ALL
