WITH counted AS (
    SELECT scheduling_class, priority, floor(event_time / 8.64e10)::BIGINT AS day_no,
           lead(event_type) OVER (PARTITION BY job_id, task_index ORDER BY event_time, seq) AS next_type
    FROM ({{plans/recorded_task_events}})
    QUALIFY event_type IN (1, 8) AND next_type IN (2, 4, 5, 6))
SELECT grouping(scheduling_class, priority, day_no)::INTEGER AS grouping_level, scheduling_class, priority, day_no,
       count(*) FILTER (next_type = 2) AS evicted, count(*) FILTER (next_type <> 2) AS non_evicted,
       evicted / count(*) AS eviction_probability
FROM counted
GROUP BY CUBE (scheduling_class, priority, day_no)
HAVING count(*) > 0
