WITH records AS (
    SELECT * EXCLUDE (seq), count(*) AS jobs, 0 AS tasks FROM job_events GROUP BY ALL
    UNION ALL BY NAME
    SELECT * EXCLUDE (seq), 0 AS jobs, count(*) AS tasks FROM task_events GROUP BY ALL)
SELECT floor(event_time / 3.6e9)::BIGINT AS hour_no, scheduling_class, sum(jobs)::BIGINT AS job_rows,
       sum(tasks)::BIGINT AS task_rows, job_rows + task_rows AS event_count, count(*) AS distinct_events
FROM records WHERE scheduling_class IS NOT NULL AND event_time < 9223372036854775807
GROUP BY hour_no, scheduling_class
