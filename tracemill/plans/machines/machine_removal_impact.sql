WITH removals AS (
    SELECT DISTINCT machine_id, event_time AS removal_time FROM machine_events
    WHERE event_type = 1 AND machine_id IS NOT NULL AND event_time < 9223372036854775807),
hits AS (
    SELECT m.*, r.job_id, r.end_time - r.start_time AS length,
           r.end_type = 2 AND r.end_time - removal_time <= 60000000 AS evicted
    FROM removals m LEFT JOIN ({{plans/tasks/runs}}) r
      ON r.machine_id = m.machine_id AND removal_time BETWEEN r.start_time AND r.end_time)
SELECT machine_id, removal_time, count(job_id) AS runs_hit, count(DISTINCT job_id) AS jobs_hit,
       count(*) FILTER (evicted) AS runs_evicted, coalesce(sum(length) FILTER (evicted), 0) / 1e6 AS lost_s
FROM hits
GROUP BY machine_id, removal_time
