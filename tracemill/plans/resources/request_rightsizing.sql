WITH tasks AS (
    SELECT logical_job_name, request, peak
    FROM (SELECT job_id, task_index, max(resource_req_ram) AS request FROM task_events GROUP BY ALL)
    JOIN (SELECT job_id, task_index, max(max_memory_usage) AS peak FROM task_usage GROUP BY ALL)
        USING (job_id, task_index)
    JOIN (SELECT job_id, arg_min(logical_job_name, seq) AS logical_job_name
          FROM job_events WHERE logical_job_name IS NOT NULL GROUP BY job_id) USING (job_id)
    WHERE request IS NOT NULL AND peak IS NOT NULL),
programs AS (
    SELECT logical_job_name, list(peak ORDER BY peak)[ceil(95 * count(*) / 100)::BIGINT] AS recommended_ram
    FROM tasks GROUP BY logical_job_name HAVING count(*) >= 20)
SELECT logical_job_name, count(*) AS task_count, avg(request) AS mean_request, recommended_ram,
       count(*) FILTER (peak > request) AS under_requested_tasks,
       sum(greatest(request - recommended_ram, 0)) AS reclaimable_ram
FROM tasks JOIN programs USING (logical_job_name)
GROUP BY logical_job_name, recommended_ram
