SELECT scheduling_class,
       count(*) FILTER (event_type IN (1, 8) AND next_type = 2) AS evicted,
       count(*) FILTER (event_type IN (1, 8) AND next_type IN (4, 5, 6)) AS non_evicted,
       coalesce(evicted / nullif(evicted + non_evicted, 0), 0) AS eviction_probability
FROM (SELECT scheduling_class, event_type,
             lead(event_type) OVER (PARTITION BY job_id, task_index
                                    ORDER BY event_time NULLS FIRST, seq) AS next_type
      FROM task_events)
GROUP BY scheduling_class
