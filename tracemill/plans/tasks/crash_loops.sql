WITH runs AS (
    SELECT *, lead(end_type) OVER task AS following, count(*) FILTER (end_type <> 3) OVER task AS streak
    FROM ({{plans/tasks/runs}}) WHERE end_type IS NOT NULL
    WINDOW task AS (PARTITION BY job_id, task_index ORDER BY start_time, start_seq))
SELECT first(start_seq ORDER BY start_time, start_seq) AS first_seq, job_id, task_index,
       min(start_time) AS start_time, max(end_time) AS end_time, count(*) AS failures,
       count(DISTINCT machine_id) AS machine_count,
       last(following ORDER BY start_time, start_seq) AS next_end_type
FROM runs WHERE end_type = 3
GROUP BY job_id, task_index, streak
HAVING count(*) >= 3
