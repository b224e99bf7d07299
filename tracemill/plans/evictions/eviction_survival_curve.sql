WITH horizon AS (
    SELECT max(event_time) FROM ({{plans/recorded_task_events}}) WHERE event_type BETWEEN 1 AND 6),
minutes AS (
    SELECT scheduling_class, (coalesce(end_time, (FROM horizon)) - start_time) // 60000000 AS minute_no,
           count(*) FILTER (end_type = 2) AS evicted, count(*) FILTER (end_type IS DISTINCT FROM 2) AS censored
    FROM ({{plans/tasks/runs}}) GROUP BY 1, 2),
risks AS (
    SELECT scheduling_class, minute_no,
           sum(evicted + censored) OVER (PARTITION BY scheduling_class ORDER BY minute_no DESC)::BIGINT AS at_risk,
           evicted, censored
    FROM minutes)
SELECT *, product(1 - evicted / at_risk) OVER (PARTITION BY scheduling_class ORDER BY minute_no) AS survival
FROM risks
