WITH spans AS (
    SELECT scheduling_class, event_type, event_time,
           lead(event_time, 1, 9223372036854775807)
               OVER (PARTITION BY job_id, task_index ORDER BY event_time, seq) AS next_time
    FROM ({{plans/recorded_task_events}}) WHERE event_type BETWEEN 0 AND 8),
marks AS (SELECT unnest(generate_series(0, max(event_time), 300000000)) AS mark_time FROM spans),
counts AS (
    SELECT mark_time, scheduling_class, count(*) FILTER (event_type IN (0, 7)) AS pending,
           count(*) FILTER (event_type IN (1, 8)) AS running
    FROM marks JOIN spans ON event_time <= mark_time AND mark_time < next_time
    WHERE event_type IN (0, 1, 7, 8)
    GROUP BY ALL)
SELECT m.mark_time, k.scheduling_class,
       coalesce(pending, 0) AS pending_tasks, coalesce(running, 0) AS running_tasks
FROM marks m
JOIN (SELECT DISTINCT scheduling_class FROM spans) k ON true
LEFT JOIN counts c ON c.mark_time = m.mark_time AND c.scheduling_class IS NOT DISTINCT FROM k.scheduling_class
