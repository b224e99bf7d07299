WITH runs AS (SELECT * FROM ({{plans/tasks/runs}}) WHERE end_type IS NOT NULL AND machine_id IS NOT NULL),
top AS (
    SELECT job_id, machine_id AS top_machine_id, count(DISTINCT task_index) AS top_tasks
    FROM runs GROUP BY job_id, machine_id
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY top_tasks DESC, machine_id) = 1),
judged AS (
    SELECT *, constraint_flag = 1 AND EXISTS (
        FROM runs o WHERE o.job_id = r.job_id AND o.machine_id = r.machine_id AND o.task_index <> r.task_index
                      AND o.start_time < r.start_time AND r.start_time < o.end_time) AS violates
    FROM runs r)
SELECT job_id, count(*) AS run_count, count(DISTINCT task_index) AS task_count,
       count(DISTINCT machine_id) AS machine_count, top_machine_id, top_tasks / task_count AS top_machine_share,
       count(*) FILTER (violates) AS violations
FROM judged JOIN top USING (job_id)
GROUP BY job_id, top_machine_id, top_tasks
