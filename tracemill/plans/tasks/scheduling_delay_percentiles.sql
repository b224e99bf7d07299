WITH waits AS (
    SELECT scheduling_class, priority, (lead(event_time) OVER task - event_time) / 1e6 AS delay
    FROM ({{plans/recorded_task_events}}) WHERE event_type BETWEEN 0 AND 6
    WINDOW task AS (PARTITION BY job_id, task_index ORDER BY event_time, seq)
    QUALIFY event_type = 0 AND lead(event_type) OVER task = 1 AND event_time <> 0)
SELECT scheduling_class, priority, count(*) AS wait_count, avg(delay) AS mean_s,
       list(delay ORDER BY delay)[ceil(50 * count(*) / 100)::BIGINT] AS p50_s,
       list(delay ORDER BY delay)[ceil(90 * count(*) / 100)::BIGINT] AS p90_s,
       list(delay ORDER BY delay)[ceil(99 * count(*) / 100)::BIGINT] AS p99_s,
       max(delay) AS max_s
FROM waits
GROUP BY scheduling_class, priority
