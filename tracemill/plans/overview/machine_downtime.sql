SELECT *, 100 * time_down::DOUBLE / nullif(time_running + time_down, 0)::DOUBLE AS lost_pct
FROM (SELECT coalesce(sum(gap) FILTER (event_type IS DISTINCT FROM 1), 0)::DECIMAL(38, 0) AS time_running,
             coalesce(sum(gap) FILTER (event_type = 1), 0)::DECIMAL(38, 0) AS time_down
      FROM (SELECT event_type,
                   lead(event_time::HUGEINT) OVER (PARTITION BY machine_id ORDER BY event_time, seq)
                       - event_time AS gap
            FROM machine_events WHERE event_time IS NOT NULL))
