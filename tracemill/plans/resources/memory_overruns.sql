WITH samples AS (
    SELECT job_id, task_index, start_time, end_time, max(max_memory_usage) AS memory
    FROM task_usage WHERE max_memory_usage IS NOT NULL AND end_time > start_time GROUP BY ALL),
limited AS (
    SELECT s.*, last(e.resource_req_ram ORDER BY e.event_time, e.seq) AS allowed
    FROM samples s JOIN task_events e USING (job_id, task_index)
    WHERE e.event_time < s.end_time AND e.resource_req_ram IS NOT NULL
    GROUP BY ALL)
SELECT job_id, task_index, count(*) AS sample_count, count(*) FILTER (memory > allowed) AS overrun_samples,
       min(start_time) FILTER (memory > allowed) AS first_overrun_time, max(memory / allowed) AS worst_ratio
FROM limited WHERE allowed > 0
GROUP BY job_id, task_index
HAVING overrun_samples > 0
