WITH preceded AS (
    SELECT *, lag(event_type) OVER task AS prior_type, lag(event_time) OVER task AS prior_time
    FROM ({{plans/recorded_task_events}}) WHERE event_type BETWEEN 0 AND 8
    WINDOW task AS (PARTITION BY job_id, task_index ORDER BY event_time, seq))
SELECT seq, job_id, task_index, event_time, event_type,
       CASE WHEN prior_type IS NULL THEN 'new' WHEN prior_type IN (0, 7) THEN 'pending'
            WHEN prior_type IN (1, 8) THEN 'running' ELSE 'dead' END AS prior_state,
       prior_type, coalesce(prior_type = event_type AND prior_time = event_time, false) AS is_repeat
FROM preceded
WHERE NOT CASE prior_state WHEN 'pending' THEN event_type IN (1, 3, 5, 6, 7)
                           WHEN 'running' THEN event_type IN (2, 3, 4, 5, 6, 8) ELSE event_type = 0 END
