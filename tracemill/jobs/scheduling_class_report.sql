WITH job_events AS ({{sources/parsed_job_lines}}), task_events AS ({{sources/parsed_task_lines}})
SELECT *, 'scheduling class: ' || scheduling_class || ', count: ' || event_count AS report_line
FROM ({{plans/overview/scheduling_class_distribution}})
