SELECT job_id, task_index, job_id || '_' || task_index AS task_id,
       event_time, event_type, machine_id, scheduling_class,
       CASE WHEN event_type IN (0, 7) THEN 'pending' WHEN event_type IN (1, 8) THEN 'running'
            WHEN event_type BETWEEN 2 AND 6 THEN 'dead' ELSE 'unknown' END AS state,
       count(*) OVER (PARTITION BY job_id, task_index) AS event_count
FROM ({{plans/recorded_task_events}})
QUALIFY row_number() OVER (PARTITION BY job_id, task_index ORDER BY event_time DESC, seq DESC) = 1
