SELECT machine_id, (place - 1) // 1000 + 1 AS page_no,
       count(*) AS event_count, min(event_time) AS first_time, max(event_time) AS last_time,
       list({event_time: event_time, seq: seq, event_type: event_type} ORDER BY place) AS history
FROM (SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY event_time NULLS FIRST, seq) AS place
      FROM machine_events WHERE machine_id IS NOT NULL)
GROUP BY machine_id, page_no
