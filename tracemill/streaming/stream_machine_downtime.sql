SELECT machine_id, coalesce(sum(end_time - start_time) FILTER (NOT down), 0)::BIGINT AS time_running,
       coalesce(sum(end_time - start_time) FILTER (down), 0)::BIGINT AS time_down,
       max(start_time) AS last_time, NOT last(down ORDER BY start_time, seq) AS is_up
FROM ({{plans/machines/machine_spans}})
GROUP BY machine_id
