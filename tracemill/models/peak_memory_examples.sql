SELECT *, job_id % 5 = 0 AS held_out
FROM (SELECT job_id, task_index, first(resource_req_ram ORDER BY event_time, seq) AS requested
      FROM ({{plans/recorded_task_events}}) WHERE resource_req_ram IS NOT NULL GROUP BY ALL)
JOIN (SELECT job_id, task_index, max(max_memory_usage) AS actual_peak
      FROM task_usage WHERE max_memory_usage IS NOT NULL GROUP BY ALL) USING (job_id, task_index)
