WITH finished AS (
    SELECT *, end_time - start_time AS duration FROM ({{plans/tasks/runs}}) WHERE start_time > 0 AND end_type = 4),
jobs AS (SELECT job_id, median(duration) AS middle FROM finished GROUP BY job_id HAVING count(*) >= 5)
SELECT start_seq, job_id, task_index, machine_id, duration / 1e6 AS duration_s, middle / 1e6 AS median_s,
       duration / nullif(middle, 0) AS slowdown
FROM finished JOIN jobs USING (job_id)
WHERE duration > 1.5e0 * middle
