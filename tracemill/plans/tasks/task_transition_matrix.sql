SELECT scheduling_class, from_type, to_type, count(*) AS pair_count,
       count(*) / sum(count(*)) OVER (PARTITION BY scheduling_class, from_type) AS probability,
       avg(gap) / 1e6 AS mean_gap_s
FROM (SELECT scheduling_class, event_type AS from_type, lead(event_type) OVER task AS to_type,
             lead(event_time) OVER task - event_time AS gap
      FROM ({{plans/recorded_task_events}}) WHERE event_type IS NOT NULL
      WINDOW task AS (PARTITION BY job_id, task_index ORDER BY event_time, seq))
WHERE to_type IS NOT NULL
GROUP BY scheduling_class, from_type, to_type
