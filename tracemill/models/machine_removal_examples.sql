SELECT machine_id, (count(*) FILTER (event_type = 1 AND event_day = day_no) > 0)::INTEGER AS label,
       day_no = 3 AS held_out
FROM (SELECT *, floor(event_time / 8.64e10) AS event_day, unnest([1, 2, 3]) AS day_no
      FROM machine_events WHERE machine_id IS NOT NULL)
GROUP BY machine_id, day_no
HAVING min(event_day) < day_no
