WITH jobs AS (
    SELECT job_id, first(user_name ORDER BY event_time, seq) AS user_name,
           first(scheduling_class ORDER BY event_time, seq) AS scheduling_class,
           first(logical_job_name ORDER BY event_time, seq) AS logical_job_name,
           min(event_time) FILTER (event_type = 0) AS submit_time,
           min(event_time) FILTER (event_type = 1) AS schedule_time,
           max(event_time) AS last_time, last(event_type ORDER BY event_time, seq) AS last_type
    FROM job_events WHERE job_id IS NOT NULL AND event_time < 9223372036854775807 GROUP BY job_id),
tasks AS (
    SELECT job_id, count(DISTINCT task_index) AS tasks,
           count(DISTINCT task_index) FILTER (event_type = 2) AS evicted,
           count(DISTINCT task_index) FILTER (event_type = 4) AS finished
    FROM task_events GROUP BY job_id),
memory AS (SELECT job_id, max(max_memory_usage) AS peak_memory FROM task_usage GROUP BY job_id)
SELECT job_id, user_name, scheduling_class, logical_job_name, submit_time, schedule_time,
       if(last_type BETWEEN 2 AND 6, last_time, NULL) AS end_time,
       if(last_type BETWEEN 2 AND 6, last_type, NULL) AS end_type,
       coalesce(tasks, 0) AS task_count, coalesce(evicted, 0) AS evicted_tasks,
       coalesce(finished, 0) AS finished_tasks, peak_memory
FROM jobs LEFT JOIN tasks USING (job_id) LEFT JOIN memory USING (job_id)
