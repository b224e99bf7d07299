-- Each recorded machine event with the next one's time and type, and the latest known configuration.
SELECT seq, machine_id, event_time AS start_time, event_type IS NOT DISTINCT FROM 1 AS down,
       lead(event_time) OVER machine AS end_time, lead(event_type) OVER machine AS next_type,
       last_value(platform_id IGNORE NULLS) OVER machine AS platform_id,
       last_value(capacity_cpu IGNORE NULLS) OVER machine AS capacity_cpu,
       last_value(capacity_mem IGNORE NULLS) OVER machine AS capacity_mem
FROM machine_events
WHERE machine_id IS NOT NULL AND event_time < 9223372036854775807
WINDOW machine AS (PARTITION BY machine_id ORDER BY event_time, seq)
