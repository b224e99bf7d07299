WITH jobs AS (
    SELECT scheduling_class FROM job_events WHERE job_id IS NOT NULL AND scheduling_class IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY event_time NULLS LAST, seq) = 1),
tasks AS (
    SELECT scheduling_class FROM task_events
    WHERE job_id IS NOT NULL AND task_index IS NOT NULL AND scheduling_class IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id, task_index ORDER BY event_time NULLS LAST, seq) = 1),
counts AS (
    SELECT scheduling_class,
           (SELECT count(*) FROM jobs WHERE scheduling_class = c.scheduling_class) AS job_count,
           (SELECT count(*) FROM tasks WHERE scheduling_class = c.scheduling_class) AS task_count
    FROM (SELECT scheduling_class FROM job_events UNION SELECT scheduling_class FROM task_events) c
    WHERE scheduling_class IS NOT NULL)
SELECT *, 100 * job_count / nullif(sum(job_count) OVER (), 0) AS job_pct,
       100 * task_count / nullif(sum(task_count) OVER (), 0) AS task_pct
FROM counts
