SELECT scheduling_class, count(*) AS event_count
FROM (SELECT scheduling_class FROM job_events UNION ALL SELECT scheduling_class FROM task_events)
WHERE scheduling_class IS NOT NULL
GROUP BY scheduling_class
