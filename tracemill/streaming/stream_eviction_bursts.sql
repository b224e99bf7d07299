WITH evicted AS (
    SELECT DISTINCT machine_id, job_id, task_index, event_time FROM ({{plans/recorded_task_events}})
    WHERE event_type = 2 AND machine_id IS NOT NULL),
gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY machine_id ORDER BY event_time) AS gap FROM evicted),
numbered AS (
    SELECT *, count(*) FILTER (gap >= 300000000) OVER (PARTITION BY machine_id ORDER BY event_time) AS burst
    FROM gaps)
SELECT machine_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS evictions,
       count(DISTINCT job_id) AS job_count
FROM numbered
GROUP BY machine_id, burst
HAVING count(*) >= 2
