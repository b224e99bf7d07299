-- Every eviction with its cause, and with the eviction that the cause's task had just suffered.
WITH kept AS (
    SELECT * FROM ({{plans/recorded_task_events}})
    WHERE machine_id IS NOT NULL AND priority IS NOT NULL AND event_type BETWEEN 1 AND 6
    QUALIFY row_number() OVER (PARTITION BY job_id, task_index, event_time, event_type ORDER BY seq) = 1),
preceded AS (
    SELECT *, lag({seq: seq, time: event_time, type: event_type})
                  OVER (PARTITION BY job_id, task_index ORDER BY event_time, seq) AS prior
    FROM kept)
SELECT e.seq, e.job_id, e.task_index, e.priority AS victim_priority, c.seq AS cause_seq, c.priority AS cause_priority,
       CASE WHEN c.prior.type = 2 AND c.prior.time < e.event_time THEN c.prior.seq END AS parent_seq
FROM (FROM kept WHERE event_type = 2) e
LEFT JOIN (FROM preceded WHERE event_type = 1) c
  ON c.machine_id = e.machine_id AND c.priority > e.priority
 AND (c.job_id <> e.job_id OR c.task_index <> e.task_index)
 AND c.event_time - e.event_time BETWEEN 0 AND 1000000
QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY c.event_time, c.seq) = 1
