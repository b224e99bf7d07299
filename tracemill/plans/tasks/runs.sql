-- Every scheduling that is directly followed by an ending, or by nothing.
SELECT *, seq AS start_seq, event_time AS start_time,
       lead(event_time) OVER task AS end_time, lead(event_type) OVER task AS end_type
FROM ({{plans/recorded_task_events}})
WHERE event_type BETWEEN 1 AND 6
WINDOW task AS (PARTITION BY job_id, task_index ORDER BY event_time, seq)
QUALIFY event_type = 1 AND end_type IS DISTINCT FROM 1
