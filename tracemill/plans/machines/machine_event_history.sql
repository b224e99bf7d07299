SELECT machine_id, count(*) AS event_count, min(event_time) AS first_time, max(event_time) AS last_time,
       list({event_time: event_time, seq: seq, event_type: event_type} ORDER BY event_time NULLS FIRST, seq)
           AS history
FROM machine_events WHERE machine_id IS NOT NULL
GROUP BY machine_id
